"""Remove passages of words that already occurred, in the same or another document."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keeptally.llm.repeats import Hashes, Repeats, covered, earlier_windows
from keeptally.llm.text import offsets, slices

SPACES = np.zeros(256, bool)
SPACES[[32, *range(9, 14)]] = True
RESULT = pa.struct([("kept", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])


def hashed_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of all texts, and the number of words of each text."""
    data = [t.encode("utf-8", "replace") for t in texts]
    flat = np.frombuffer(b" ".join(data) + b" ", np.uint8)
    space = SPACES[flat]
    before = np.concatenate(([True], space[:-1]))
    starts, ends = np.flatnonzero(before & ~space), np.flatnonzero(~before & space)
    bounds = offsets(np.array([len(d) + 1 for d in data], np.int64))
    hashes = Hashes(flat.astype(np.uint64) + np.uint64(1)).of(starts, ends)
    return hashes, np.diff(np.searchsorted(starts, bounds))


def remove_repeated_passages(df: DataFrame, window: int = 20, id: str = "doc_id",
                             text: str = "text") -> DataFrame:
    """Remove each word that lies in ``window`` consecutive words which also start earlier.

    Earlier means in a document with a smaller id, or before in the same document; windows are
    judged on the input. Returns (id, kept, n_words, n_removed) with the kept words joined by
    one space. Null and empty texts have no words. Rows without id keep all their words.
    Repeated ids count as one document. Other columns are ignored.
    """
    rule = Repeats(hashed_words, window, within=True)
    found = earlier_windows(df.select(F.col(id).alias("id"), F.col(text).alias("text")), rule)

    def of_batch(column: pa.Array, stretches: pa.Array) -> pa.Array:
        rows, lists = [], iter(stretches)
        for texts in slices(column):
            for content, places in zip(texts, lists):
                words = content.encode("utf-8", "replace").split()
                kept, done = [], 0
                for start, end in covered(places.as_py(), window):
                    kept += words[done:start]
                    done = end
                kept += words[done:]
                rows.append({"kept": b" ".join(kept).decode(), "n_words": len(words),
                             "n_removed": len(words) - len(kept)})
        return pa.array(rows, RESULT)

    result = F.arrow_udf(of_batch, "struct<kept:string,n_words:long,n_removed:long>")
    return found.select(F.col("id").alias(id), result("text", "places").alias("r")).select(id, "r.*")


def document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that repeat earlier passages, with a digest of those kept."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    return remove_repeated_passages(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
