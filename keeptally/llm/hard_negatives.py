"""Mine hard negatives: rows of other labels that score just below an anchor's positives.

An anchor's positives are its best-scoring rows of the same label. A negative of a positive
scores at most as high as it does, and at least a given share of that. So the positives' scores
are the upper limits of windows that overlap. Taken together they cut the scores into slots that
don't: every slot reaches from one limit down to the next. Tasks keep only the best few rows of
each slot. The best of a window are then the best of its own slot, followed by those of the slots
below, so the slots' few rows answer all windows.

Anchors are handled in blocks of bounded size. Each block is sent to all tasks that read the rows,
once for the positives and once for the negatives; rows themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keeptally.llm.retrieval import usable
from keeptally.llm.text import send_batches_of
from keeptally.session import materialize

ANCHORS_PER_BLOCK = 20_000
ANCHORS_AT_ONCE = 256
ROWS_PER_BATCH = 10_000
HITS = "anchor_id long, slot int, score long, id long"


def whole_numbers(vectors: pa.Array, scale: int, width: int | None = None) -> np.ndarray:
    """Vectors as rows of floor(scale x component), cut or filled with zeros to ``width``."""
    lengths = np.array(pc.list_value_length(vectors), np.int64)
    values = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    width = int(lengths.max(initial=0)) if width is None else width
    row = np.repeat(np.arange(len(lengths)), lengths)
    column = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = np.zeros((len(lengths), width))
    fits = column < width
    out[row[fits], column[fits]] = values[fits]
    return out


@dataclass
class Slots:
    """The best ``k`` rows found so far for each anchor and slot."""

    anchors: int
    slots: int
    k: int
    found: np.ndarray = field(init=False)  # columns: anchor x slot, score, id
    least: np.ndarray = field(init=False)  # score that a row must reach, by anchor and slot

    def __post_init__(self) -> None:
        self.found = np.empty((0, 3), np.int64)
        self.least = np.full(self.anchors * self.slots, np.iinfo(np.int64).min)

    def add(self, place: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in rows for their places; equal rows count once, ties go to the smaller id."""
        good = scores >= self.least[place]
        new = np.stack((place[good], scores[good], ids[good]), axis=1)
        rows = np.concatenate((self.found, new))
        rows = rows[np.lexsort((rows[:, 2], -rows[:, 1], rows[:, 0]))]
        if len(rows):
            rows = rows[np.append(True, (rows[1:] != rows[:-1]).any(1))]
        first = np.flatnonzero(np.append(True, rows[1:, 0] != rows[:-1, 0])) if len(rows) else []
        rank = np.arange(len(rows)) - np.repeat(first, np.diff(np.append(first, len(rows))).astype(int))
        self.found = rows[rank < self.k]
        last = rows[rank == self.k - 1]
        self.least[last[:, 0]] = last[:, 1]

    def batch(self, anchor_ids: np.ndarray) -> pa.RecordBatch:
        anchor, slot = np.divmod(self.found[:, 0], self.slots)
        return pa.RecordBatch.from_arrays(
            [pa.array(anchor_ids[anchor]), pa.array(slot.astype(np.int32)),
             pa.array(self.found[:, 1]), pa.array(self.found[:, 2])], ["anchor_id", "slot", "score", "id"])


@dataclass
class Anchors:
    """A block of anchors and the limits that their positives set, highest first."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    limits: np.ndarray   # one row for each anchor; -1 for missing positives
    bottom: np.ndarray   # lowest score that any window of the anchor reaches

    def scores(self, part: slice, vectors: np.ndarray) -> np.ndarray:
        return (self.vectors[part] @ vectors.T).astype(np.int64)

    def positives(self, found: Slots, ids, labels, vectors) -> None:
        """Add rows of the anchors' own labels to ``found``, but not the anchors themselves."""
        for start in range(0, len(self.ids), ANCHORS_AT_ONCE):
            part = slice(start, start + ANCHORS_AT_ONCE)
            scores = self.scores(part, vectors)
            fits = ((self.labels[part, None] == labels) & (self.ids[part, None] != ids)
                    & (scores >= found.least[part, None]))
            anchor, row = np.nonzero(fits)
            found.add(anchor + start, scores[anchor, row], ids[row])

    def negatives(self, found: Slots, ids, labels, vectors) -> None:
        """Add rows of other labels to the slot that their score falls into."""
        for start in range(0, len(self.ids), ANCHORS_AT_ONCE):
            part = slice(start, start + ANCHORS_AT_ONCE)
            scores = self.scores(part, vectors)
            fits = ((self.labels[part, None] != labels) & (scores <= self.limits[part, :1])
                    & (scores >= self.bottom[part, None]))
            anchor, row = np.nonzero(fits)
            score = scores[anchor, row]
            slot = (score[:, None] <= self.limits[part][anchor]).sum(1) - 1
            found.add((anchor + start) * found.slots + slot, score, ids[row])


def search(rows: DataFrame, anchors: Anchors, scale: int, slots: int, k: int, kind: str) -> DataFrame:
    """The best ``k`` rows for each anchor and slot among all rows, tasks' own choices merged."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Slots(len(anchors.ids), slots, k)
        add = getattr(anchors, kind)
        for batch in batches:
            add(best, batch["id"].to_numpy(), batch["label"].to_numpy(),
                whole_numbers(batch["vector"], scale, anchors.vectors.shape[1]))
        yield best.batch(anchors.ids)

    hits = rows.select("id", "label", "vector").mapInArrow(found, HITS).distinct()
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return hits.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def mine(df: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
         lowest_percent: int = 80, scale: int = 256, id: str = "vec_id",
         vector: str = "embedding", label: str = "label") -> DataFrame:
    """Hard negatives of every anchor and each of its positives, best first.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score). A score
    is the inner product with the anchor, components counting as floor(scale x). An anchor's
    positives are the ``positives`` best other rows of its label. Of the rows of other labels that
    score from ``lowest_percent`` to 100 percent of a positive, the best ``negatives`` are returned.
    Ties go to the smaller id; anchors without positives, and positives without negatives, have no
    rows. A positive below zero has none, since its window is empty.

    Rows without id, label or vector, or with a component that is null or not finite, take no part.
    A shorter vector counts as filled up with zeros. Exact copies of a row count once. Scores are
    exact up to 2^53.
    """
    if not 0 < lowest_percent <= 100:
        raise ValueError("lowest_percent must be above 0 and at most 100")
    send_batches_of(df, ROWS_PER_BATCH)
    rows = materialize(
        df.where(usable(F.col(vector)) & F.col(id).isNotNull() & F.col(label).isNotNull())
        .select(F.col(id).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                F.col(vector).alias("vector"), is_anchor.alias("is_anchor")))
    anchors = rows.where("is_anchor").drop("is_anchor")
    blocks = 1 + anchors.count() // ANCHORS_PER_BLOCK
    mined = None
    for block in range(blocks):
        mine_here = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)
        found = _mine_block(rows, mine_here, positives, negatives, lowest_percent, scale)
        mined = found if mined is None else mined.union(found)
    return mined


def _mine_block(rows: DataFrame, anchors: DataFrame, positives: int, negatives: int,
                lowest_percent: int, scale: int) -> DataFrame:
    table = anchors.dropDuplicates(["id"]).toArrow()
    ids = np.array(table["id"], np.int64)
    block = Anchors(ids, np.array(table["label"], np.int64),
                    whole_numbers(table["vector"].combine_chunks(), scale),
                    np.empty((len(ids), 0)), np.empty(0))
    best = materialize(search(rows, block, scale, 1, positives, "positives"))

    # Only positives from zero up have a window; below, a limit of -1 stands for none.
    limits = np.full((len(ids), positives), -1)
    set_by = best.where(F.col("score") >= 0).select("anchor_id", "place", "score").toArrow()
    order = np.argsort(ids)
    at = order[np.searchsorted(ids[order], set_by["anchor_id"].to_numpy())]
    limits[at, set_by["place"].to_numpy() - 1] = set_by["score"].to_numpy()
    never = np.iinfo(np.int64).max
    lowest = np.where(limits < 0, never, limits).min(1)
    block.limits = limits
    block.bottom = np.full(len(ids), never)
    block.bottom[lowest < never] = -(-lowest[lowest < never] * lowest_percent // 100)
    slots = search(rows, block, scale, positives, negatives, "negatives")

    # A window's best are those of its slot and, where these are too few, of the slots below.
    sorted_slots = slots.groupBy("anchor_id").agg(F.sort_array(F.collect_list(
        F.struct((-F.col("score")).alias("below"), "id"))).alias("slots"))
    upper = F.col("score")
    inside = F.slice(F.filter("slots", lambda s: (-s["below"] <= upper)
                              & (-s["below"] * 100 >= upper * lowest_percent)), 1, negatives)
    return (best.select("anchor_id", F.col("id").alias("positive_id"), "score")
            .join(sorted_slots, "anchor_id")
            .select("anchor_id", "positive_id", "score", F.posexplode(inside).alias("at", "found"))
            .select("anchor_id", "positive_id", (F.col("at") + 1).alias("rank"),
                    F.col("found.id").alias("negative_id"), F.col("score").alias("positive_score"),
                    (-F.col("found.below")).alias("negative_score")))
