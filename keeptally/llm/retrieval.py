"""Exact top-k search by inner product in buckets of vectors of similar length.

Vectors are sorted by length and read in buckets. A query's k-th best score so far, divided
by its own length and the bucket's largest one, is the cosine that a vector of the bucket
must reach. Above 1, the query skips the bucket. A high cosine confines the vector's
coordinate along the query's strongest one to a narrow range, which is looked up in sorted
order; a low one only rules out short vectors. What remains is multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keeptally.llm.text import send_batches_of
from keeptally.session import materialize

SCALE = 64
QUERIES_PER_BLOCK = 20_000
FIRST_VECTORS = 2_048
BUCKET = 10_000
QUERIES_AT_ONCE = 256
COORDINATE_FROM = 0.8
ROUNDING = 1e-9


def usable(vector: Column) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, bad), F.lit(False))


def matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Quantised vectors as rows, cut or filled with zeros to ``width`` columns."""
    lengths = np.array(pa.compute.list_value_length(vectors), np.int64)
    values = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    width = int(lengths.max(initial=0)) if width is None else width
    out = np.zeros((len(lengths), width))
    column = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    row = np.repeat(np.arange(len(lengths)), lengths)
    out[row[column < width], column[column < width]] = values[column < width]
    return out


class Queries:
    """A block of queries with the score that a candidate must at least reach for each."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.lengths = np.linalg.norm(vectors, axis=1)
        self.floor = np.full(len(ids), -np.inf)

    def raise_floor(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take the k-th best score among some first vectors, the query's own row left out."""
        for start in range(0, len(self.ids), QUERIES_AT_ONCE):
            part = slice(start, start + QUERIES_AT_ONCE)
            scores = self.vectors[part] @ vectors.T
            scores[self.ids[part, None] == ids] = -np.inf
            if scores.shape[1] >= self.k:
                self.floor[part] = np.partition(scores, -self.k, axis=1)[:, -self.k]

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> Iterator[tuple]:
        """Best candidates of one bucket for each query: (query, candidate ids, scores)."""
        lengths = np.linalg.norm(vectors, axis=1)
        order = np.argsort(-lengths, kind="stable")
        ids, vectors, lengths = ids[order], vectors[order], lengths[order]
        longest = lengths[0] if len(lengths) else 0.0
        reach = self.lengths * longest
        cosine = np.where(reach > 0, self.floor / np.where(reach > 0, reach, 1),
                          np.where(self.floor > 0, np.inf, -np.inf))
        narrow = (cosine > COORDINATE_FROM) & (cosine <= 1 + ROUNDING)
        yield from self.by_coordinate(np.flatnonzero(narrow), cosine, ids, vectors, lengths)
        yield from self.by_length(np.flatnonzero(cosine <= COORDINATE_FROM), ids, vectors, lengths)

    def by_length(self, chosen, ids, vectors, lengths) -> Iterator[tuple]:
        for start in range(0, len(chosen), QUERIES_AT_ONCE):
            part = chosen[start:start + QUERIES_AT_ONCE]
            own = self.lengths[part]
            needed = np.where(own > 0, self.floor[part] / np.where(own > 0, own, 1), -np.inf)
            count = np.searchsorted(-lengths, -needed.min() * (1 - ROUNDING), side="right") \
                if needed.min() > 0 else len(ids)
            scores = self.vectors[part] @ vectors[:count].T
            for query, row in zip(part, scores):
                yield from self.best(query, ids[:count], row)

    def by_coordinate(self, chosen, cosine, ids, vectors, lengths) -> Iterator[tuple]:
        if not len(chosen):
            return
        unit = vectors / np.where(lengths > 0, lengths, 1)[:, None]
        strongest = np.abs(self.vectors[chosen]).argmax(1)
        for axis in np.unique(strongest):
            order = np.argsort(unit[:, axis])
            along = unit[order, axis]
            for query in chosen[strongest == axis]:
                share = self.vectors[query, axis] / self.lengths[query]
                need = min(cosine[query], 1.0)
                spread = np.sqrt(max(0.0, (1 - need ** 2) * (1 - share ** 2))) + 1e-6
                # The range is widest at the lowest cosine unless the axis itself lies within it.
                low = -1.0 if share < 0 and -share >= need else share * need - spread
                high = 1.0 if share > 0 and share >= need else share * need + spread
                inside = order[np.searchsorted(along, low):np.searchsorted(along, high, "right")]
                yield from self.best(query, ids[inside], vectors[inside] @ self.vectors[query])

    def best(self, query: int, ids: np.ndarray, scores: np.ndarray) -> Iterator[tuple]:
        at = np.flatnonzero((scores >= self.floor[query]) & (ids != self.ids[query]))
        if len(at) > self.k:
            at = at[np.lexsort((ids[at], -scores[at]))[:self.k]]
        if len(at):
            yield self.ids[query], ids[at], scores[at].astype(np.int64)


def nearest(df: DataFrame, is_query: Column, k: int = 20, id: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """The ``k`` highest inner products of every query row with all other rows.

    Returns (query_id, rank, id, score): components count as floor(64 x), ties go to the
    smaller id. Rows without id, without vector or with a component that is null or not
    finite take no part; a shorter vector counts as filled up with zeros. Queries are handled
    in blocks of at most about QUERIES_PER_BLOCK, each compared with all rows.
    """
    send_batches_of(df, BUCKET)
    rows = df.where(usable(F.col(vector)) & F.col(id).isNotNull()).select(
        F.col(id).cast("long").alias("id"), F.col(vector).alias("vector"), is_query.alias("is_query"))
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") ** 2)
    rows = materialize(rows.withColumn("length", length).repartitionByRange(F.desc("length"), "id")
                       .sortWithinPartitions(F.desc("length")))
    first = rows.orderBy(F.desc("length"), "id").limit(FIRST_VECTORS).select("id", "vector").toArrow()
    blocks = 1 + rows.where("is_query").count() // QUERIES_PER_BLOCK
    found = None
    for block in range(blocks):
        mine = F.pmod(F.xxhash64("id"), F.lit(blocks)) == block
        hits = _search_block(rows, rows.where(F.col("is_query") & mine), first, k)
        found = hits if found is None else found.union(hits)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id), "score"))


def _search_block(rows: DataFrame, queries: DataFrame, first: pa.Table, k: int) -> DataFrame:
    asked = queries.select("id", "vector").toArrow()
    vectors = matrix(asked["vector"].combine_chunks())
    block = Queries(np.array(asked["id"], np.int64), vectors, k)
    block.raise_floor(np.array(first["id"], np.int64),
                      matrix(first["vector"].combine_chunks(), vectors.shape[1]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = list(block.search(np.array(batch["id"], np.int64),
                                     matrix(batch["vector"], vectors.shape[1])))
            if hits:
                asked_ids, ids, scores = zip(*hits)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(asked_ids, [len(i) for i in ids])),
                     pa.array(np.concatenate(ids)), pa.array(np.concatenate(scores))],
                    ["query_id", "id", "score"])

    return rows.select("id", "vector").mapInArrow(search, "query_id long, id long, score long")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, among all."""
    return nearest(spark.read.parquet(f"{base_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
