"""Helpers for Arrow functions over text columns: bounded slices and flat arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICE_BYTES = 4 << 20
TEXTS_PER_BATCH = 1_000


def send_batches_of(df: DataFrame, rows: int = TEXTS_PER_BATCH) -> None:
    """Let the session send at most so many rows at a time to Python functions.

    A batch is held several times over, by Spark and by Python. With whole texts, Spark's usual
    10,000 rows can take most of an executor's memory. The setting stays, since results are
    computed after the operators return.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[list[str]]:
    """Cut a string column into consecutive lists of whole texts of about ``slice_bytes``.

    A text is never cut; one longer than the limit forms a slice of its own. Nulls are
    returned as empty texts. Work arrays of a slice stay small however large the batch is.
    """
    column = column.cast(pa.large_string())
    sizes = np.diff(np.frombuffer(column.buffers()[1], np.int64)[
        column.offset:column.offset + len(column) + 1]) if len(column) else np.zeros(0, np.int64)
    block = np.cumsum(sizes) // slice_bytes
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(column)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield [text or "" for text in column[start:end].to_pylist()]
    pa.default_memory_pool().release_unused()


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices ``starts[i] .. starts[i] + lengths[i] - 1`` for every i, in one flat array."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Start of every group and the end of the last, for groups of the given lengths."""
    return np.concatenate(([0], np.cumsum(lengths)))
