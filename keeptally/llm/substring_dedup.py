"""Remove strings of bytes that already occurred in an earlier document."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keeptally.llm.repeats import Repeats, covered, earlier_windows, mixed
from keeptally.llm.text import slices

BYTE_HASHES = mixed(np.arange(1, 257, dtype=np.uint64))
RESULT = pa.struct([("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                    ("n_spans", pa.int64())])


def hashed_bytes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every UTF-8 byte of all texts, and the number of bytes of each text."""
    data = [t.encode("utf-8", "replace") for t in texts]
    return (BYTE_HASHES[np.frombuffer(b"".join(data), np.uint8)],
            np.array([len(d) for d in data], np.int64))


def remove_repeated_strings(df: DataFrame, length: int = 50, id: str = "doc_id",
                            text: str = "text") -> DataFrame:
    """Remove each byte that lies in ``length`` bytes which a document with a smaller id holds.

    Strings are judged on the input and never cross documents. Returns (id, kept, n_bytes,
    n_removed, n_spans): the remaining bytes joined, which may cut a character, and the number
    of separate runs removed. Null and empty texts have no bytes. Rows without id keep all.
    Repeated ids count as one document. Other columns are ignored.
    """
    rule = Repeats(hashed_bytes, length, within=False)
    found = earlier_windows(df.select(F.col(id).alias("id"), F.col(text).alias("text")), rule)

    def of_batch(column: pa.Array, stretches: pa.Array) -> pa.Array:
        rows, lists = [], iter(stretches)
        for texts in slices(column):
            for content, places in zip(texts, lists):
                data = content.encode("utf-8", "replace")
                removed = covered(places.as_py(), length)
                kept, done = [], 0
                for start, end in removed:
                    kept.append(data[done:start])
                    done = end
                kept = b"".join([*kept, data[done:]])
                rows.append({"kept": kept, "n_bytes": len(data),
                             "n_removed": len(data) - len(kept), "n_spans": len(removed)})
        return pa.array(rows, RESULT)

    result = F.arrow_udf(of_batch, "struct<kept:binary,n_bytes:long,n_removed:long,n_spans:long>")
    return found.select(F.col("id").alias(id), result("text", "places").alias("r")).select(id, "r.*")


def document_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes of every document that repeat earlier documents, with a digest of those kept."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    return remove_repeated_strings(documents).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
