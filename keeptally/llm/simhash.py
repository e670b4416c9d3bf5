"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint is embedded as the number of set bits in each of its segments of three bits. The
Manhattan distance of two embeddings never exceeds the number of differing bits, so
fingerprints that share no grid cell around their embeddings cannot be close. Those that
do are compared exactly: two fingerprints differ in at most two bits just when some
64-bit value lies within one bit of both. At most 65 fingerprints lie around one value,
so no group grows with the data, however many near copies there are.
"""

from __future__ import annotations

from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from keeptally.llm.components import connected_components
from keeptally.llm.text import offsets, send_batches_of, slices
from keeptally.session import materialize

SEED = 42
SEGMENT_BITS = 3
LOW_BIT_OF_BYTES = np.uint64(0x0101010101010101)


def fingerprints(texts: list[str], shingle: int) -> np.ndarray:
    """SimHash of each text's word shingles; texts without words have fingerprint zero."""
    hashes, counts = [], []
    for text in texts:
        words = text.encode("utf-8", "replace").lower().split()
        if len(words) > shingle:
            parts = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
            count = len(words) - shingle + 1
        else:
            parts, count = [b" ".join(words)], min(1, len(words))
        hashes.append(np.fromiter(map(xxh64_intdigest, parts, repeat(SEED)), np.uint64, count)
                      if count else np.zeros(0, np.uint64))
        counts.append(count)
    counts = np.array(counts, np.int64)
    full = counts > 0
    out = np.zeros(len(texts), np.uint64)
    if full.any():
        out[full] = majority_bits(np.concatenate(hashes), counts[full])
    return out.view(np.int64)


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For groups of 64-bit hashes, the bits that are set in over half of each group.

    Bits are counted in byte lanes, so a group is summed in blocks of at most 255 hashes.
    """
    blocks = -(-counts // 255)
    group_of_block = np.repeat(np.arange(len(counts)), blocks)
    first_block = offsets(blocks)[:-1]
    starts = offsets(counts)[group_of_block] + 255 * (
        np.arange(len(group_of_block)) - first_block[group_of_block])
    out = np.zeros(len(counts), np.uint64)
    for shift in range(8):
        lanes = (hashes >> np.uint64(shift)) & LOW_BIT_OF_BYTES
        sums = np.add.reduceat(lanes, starts).view(np.uint8).reshape(-1, 8)
        set_bits = np.add.reduceat(sums, first_block, axis=0, dtype=np.int64)
        for byte in range(8):
            over_half = 2 * set_bits[:, byte] > counts
            out |= over_half.astype(np.uint64) << np.uint64(8 * byte + shift)
    return out


def with_fingerprint(df: DataFrame, text: str = "text", name: str = "fingerprint",
                     shingle: int = 3) -> DataFrame:
    """Add each whole text's 64-bit fingerprint; a column of that name is replaced."""
    send_batches_of(df)

    def of_batch(column: pa.Array) -> pa.Array:
        parts = [fingerprints(texts, shingle) for texts in slices(column)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0, np.int64), pa.int64())

    return df.withColumn(name, F.arrow_udf(of_batch, LongType())(F.col(text)))


def _bit(position: int) -> int:
    return 1 << position if position < 63 else -(1 << 63)


def _segment_counts(value: Column) -> Column:
    """Set bits of every segment, each in that segment's own bits of one number."""
    lowest = sum(_bit(i) for i in range(0, 64, SEGMENT_BITS))
    return reduce(Column.__add__, [
        F.shiftrightunsigned(value, i).bitwiseAND(F.lit(lowest))
        for i in range(SEGMENT_BITS)])


def close_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Edges (src, dst) that connect exactly the fingerprints ``max_bits`` or fewer apart.

    ``prints`` has one distinct ``fingerprint`` a row. Edges form stars: fingerprints that
    are all close to each other are linked to the smallest of them.
    """
    if max_bits not in (1, 2):
        raise ValueError("fingerprints are linked at one or two differing bits")
    counts = F.col("counts")
    around = [counts]
    for i in range(0, 63, SEGMENT_BITS):
        set_bits = F.shiftrightunsigned(counts, i).bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1))
        around.append(F.when(set_bits < SEGMENT_BITS, counts + F.lit(1 << i)))
        around.append(F.when(set_bits > 0, counts - F.lit(1 << i)))
    around.append(counts.bitwiseXOR(F.lit(_bit(63))))  # the last segment is a single bit
    cells = (prints.select("fingerprint", _segment_counts(F.col("fingerprint")).alias("counts"))
             .select("fingerprint", F.explode(F.array(*around)).alias("cell"))
             .where("cell is not null"))
    shared = cells.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1").select("cell")
    candidates = cells.join(shared, "cell", "left_semi").select("fingerprint").distinct()
    value = F.col("fingerprint")
    between = F.array(value, *[value.bitwiseXOR(F.lit(_bit(i))) for i in range(64)])
    around_middle = (candidates.select("fingerprint", F.explode(between).alias("middle"))
                     .groupBy("middle").agg(F.collect_list("fingerprint").alias("near"))
                     .where(F.size("near") > 1))
    if max_bits == 1:
        around_middle = around_middle.where(F.array_contains("near", F.col("middle")))
    centre = F.array_min("near") if max_bits == 2 else F.col("middle")
    return (around_middle.select(F.explode("near").alias("src"), centre.alias("dst"))
            .where("src <> dst").distinct())


def near_duplicate_groups(df: DataFrame, id: str = "doc_id", text: str = "text",
                          shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The near-duplicate group of every document: (id, fingerprint, component_id).

    Documents whose fingerprints differ in ``max_bits`` or fewer bits are linked;
    ``component_id`` is the smallest id that links lead to, the document's own included.
    Null, empty and wordless texts have fingerprint zero and are linked like any other.
    Repeated rows are returned as often as they occur; a null id gets a component but
    never names one. Other columns are ignored.
    """
    found = materialize(with_fingerprint(
        df.select(F.col(id).alias("id"), F.col(text).alias("text")), shingle=shingle).drop("text"))
    prints = materialize(found.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    labels = connected_components(close_fingerprints(prints.select("fingerprint"), max_bits))
    linked = prints.join(labels, prints.fingerprint == labels.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    first = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = linked.join(first, "component").select("fingerprint", "component_id")
    return found.join(groups, "fingerprint").select(
        F.col("id").alias(id), "fingerprint", "component_id")


def drop_near_duplicates(df: DataFrame, id: str = "doc_id", text: str = "text",
                         shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id.

    Rows without an id are kept, as are repeated rows of a kept id.
    """
    groups = near_duplicate_groups(df, id, text, shingle, max_bits)
    return df.join(groups.where(F.col(id) != F.col("component_id")).select(id), id, "left_anti")


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    return near_duplicate_groups(documents).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")
