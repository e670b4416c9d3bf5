"""Windows of a sequence that already occurred in an earlier document or place.

Works on any units (bytes, hashed words). Every window contains a mark: the smallest hash
among its runs of a few units. Equal windows have equal marks, so only places with the same
mark need comparing. Neighbouring windows with one mark form a piece. Of equal pieces all but
the first are repeats as a whole. Where a mark occurs in different pieces, the first
occurrence of each stays open, and its windows are compared again by marks of longer runs, at
last by whole windows; no other place can hold a window first. So nearly all is settled with
one shuffled row for each piece, about a twentieth of the units.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keeptally.llm.text import offsets, ragged, send_batches_of, slices
from keeptally.session import new_work_dir

SLICE_BYTES = 1 << 20
BROADCAST_PLACES = 8_000_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(FACTOR), -1, 1 << 64))
COUNT_BITS = 12
PIECES = pa.struct([("mark", pa.int64()), ("content", pa.int64()), ("place", pa.int64())])


@dataclass(frozen=True)
class Repeats:
    """What counts as a repeat.

    ``units`` turns texts into hashed units and the number of units of each text. A window has
    ``window`` of them. With ``within`` a document's own earlier windows count as well, not
    only those of documents with smaller ids.
    """

    units: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]
    window: int
    within: bool

    @property
    def runs(self) -> list[int]:
        """Lengths of the runs that marks are taken from, step by step."""
        return sorted({max(1, self.window * 2 // 5), max(1, self.window * 4 // 5), self.window})


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Hashes:
    """Hashes of any stretch of a sequence from its running sums."""

    def __init__(self, units: np.ndarray):
        count = len(units) + 1
        powers = np.full(count, FACTOR, np.uint64)
        powers[0] = 1
        inverse = np.full(count, INVERSE, np.uint64)
        inverse[0] = 1
        self.inverse = np.cumprod(inverse)
        self.sums = np.zeros(count, np.uint64)
        np.cumsum(units * np.cumprod(powers)[:-1], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def of_length(self, length: int) -> np.ndarray:
        """Hashes of all stretches of one length."""
        count = max(0, len(self.sums) - length)
        return mixed((self.sums[length:] - self.sums[:count]) * self.inverse[:count])


def smallest_of(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def pieces(rule: Repeats, run: int, texts: list[str],
           places: np.ndarray | None = None, counts: np.ndarray | None = None) -> tuple:
    """Pieces of all texts: (text, mark, content hash, place of first and number of windows).

    ``places`` lists packed pieces of an earlier step, ``counts`` how many each text has; by
    default all windows are taken.
    """
    units, lengths = rule.units(texts)
    starts = offsets(lengths)
    hashes = Hashes(units)
    if places is None:
        text = np.arange(len(texts))
        first, windows = np.zeros(len(texts), np.int64), np.maximum(lengths - rule.window + 1, 0)
    else:
        text = np.repeat(np.arange(len(texts)), counts)
        first, windows = unpacked(places)
    at, text = ragged(starts[text] + first, windows), np.repeat(text, windows)
    if not len(at):
        return (np.zeros(0, np.int64),) * 4
    width = rule.window - run + 1
    marks = smallest_of(hashes.of_length(run), width)[at]
    begins = np.flatnonzero(np.concatenate(
        ([True], (marks[1:] != marks[:-1]) | (at[1:] != at[:-1] + 1) | (text[1:] != text[:-1]))))
    size = np.diff(np.append(begins, len(at)))
    # One run of units lies in at most ``width`` windows; a longer piece repeats itself.
    parts = -(-size // width)
    skipped = ragged(np.zeros(len(size), np.int64), parts) * width
    count = np.minimum(np.repeat(size, parts) - skipped, width)
    begins = np.repeat(begins, parts) + skipped
    place, text = at[begins], text[begins]
    content = hashes.of(place, place + count - 1 + rule.window) + count.astype(np.uint64)
    return text, marks[begins].view(np.int64), content.view(np.int64), packed(
        place - starts[text], count)


def packed(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The place of a first window and the number of windows in one number."""
    return (start << COUNT_BITS) | count


def unpacked(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return place >> COUNT_BITS, place & ((1 << COUNT_BITS) - 1)


def close_repeats(rule: Repeats, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Windows (text, place) that repeat one fewer units before than a piece can be long."""
    units, lengths = rule.units(texts)
    hashes = Hashes(units).of_length(rule.window)
    windows = np.maximum(lengths - rule.window + 1, 0)
    at = ragged(offsets(lengths)[:-1], windows)
    hashes, text = hashes[at], np.repeat(np.arange(len(texts)), windows)
    found = np.zeros(len(at), bool)
    for shift in range(1, rule.window - rule.runs[0] + 1):
        found[shift:] |= (hashes[shift:] == hashes[:-shift]) & (text[shift:] == text[:-shift])
    return text[found], (at - offsets(lengths)[text])[found]


def listed(text: np.ndarray, count: int, values: tuple[np.ndarray, ...]) -> pa.Array:
    """Pieces sorted by text as one list for each of ``count`` texts."""
    rows = pa.StructArray.from_arrays([pa.array(v) for v in values], fields=list(PIECES))
    bounds = offsets(np.bincount(text, minlength=count))
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), rows)


def add_pieces(df: DataFrame, rule: Repeats, run: int) -> DataFrame:
    """One row for each piece of each document, or of its open ``places`` where given.

    Windows that repeat others close before them in the same document are settled here; they
    have no content.
    """

    def settled(texts: list[str], found: tuple) -> tuple:
        text, place = close_repeats(rule, texts)
        mark = mixed((text * 1_000_003 + place).astype(np.uint64)).view(np.int64)
        more = (text, mark, np.zeros_like(place), -packed(place, np.ones_like(place)))
        order = np.argsort(np.concatenate((found[0], text)), kind="stable")
        return tuple(np.concatenate(pair)[order] for pair in zip(found, more))

    def of_batch(column: pa.Array, open_places: pa.Array | None = None) -> pa.Array:
        parts, done = [], 0
        for texts in slices(column, SLICE_BYTES):
            given = ()
            if open_places is not None:
                lists = open_places[done:done + len(texts)]
                given = (lists.flatten().to_numpy(), pa.compute.list_value_length(lists).to_numpy())
            done += len(texts)
            found = pieces(rule, run, texts, *given)
            if rule.within and open_places is None:
                found = settled(texts, found)
            parts.append(listed(found[0], len(texts), found[1:]))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(PIECES))

    def of_texts(column: pa.Array) -> pa.Array:
        return of_batch(column)

    def of_places(column: pa.Array, places: pa.Array) -> pa.Array:
        return of_batch(column, places)

    kind = "array<struct<mark:long,content:long,place:long>>"
    found = (F.arrow_udf(of_places, kind)("text", "places") if "places" in df.columns
             else F.arrow_udf(of_texts, kind)("text"))
    return df.select("id", F.explode(found).alias("piece")).select("id", "piece.*")


def compared(rows: DataFrame, rule: Repeats) -> DataFrame:
    """Pieces that are repeats (``again``), and those that stay open for the next step."""
    same = Window.partitionBy("mark", "content").orderBy("id", "place")
    if rule.within:
        again = F.row_number().over(same) > 1
    else:
        again = F.col("id") > F.first("id").over(
            same.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    content = Window.partitionBy("mark")
    return (rows.repartition("mark")
            .withColumn("again", (F.col("place") < 0) | again)
            .withColumn("open", F.min("content").over(content) != F.max("content").over(content))
            .where("again or open").select("id", F.abs("place").alias("place"), "again"))


def with_places(documents: DataFrame, places: DataFrame, how: str) -> DataFrame:
    """Bring each document's list of ``places`` to its text; few are broadcast, by their count."""
    few = places.select(F.sum(F.size("places"))).first()[0] or 0
    return documents.join(F.broadcast(places) if few <= BROADCAST_PLACES else places, "id", how)


def merged(places: DataFrame) -> DataFrame:
    """Join neighbouring and overlapping places of each document to as few as possible."""

    def of_batch(column: pa.Array) -> pa.Array:
        return pa.array([joined(x) for x in column.to_pylist()], pa.list_(pa.int64()))

    return places.select("id", F.arrow_udf(of_batch, "array<long>")("places").alias("places"))


def joined(places: list[int]) -> list[int]:
    """Sorted places as starts and ends of stretches of windows, in turn."""
    out: list[int] = []
    for place in places:
        start, count = unpacked(place)
        if out and start <= out[-1]:
            out[-1] = max(out[-1], start + count)
        else:
            out += (start, start + count)
    return out


def earlier_windows(documents: DataFrame, rule: Repeats) -> DataFrame:
    """Documents (id, text) with ``places``: stretches of windows that occurred earlier, or null.

    Stretches are given by their starts and ends in turn. Documents without id have none and
    do not count as earlier ones. Tables of pieces are written to the shared checkpoint folder.
    """
    send_batches_of(documents)
    folder = new_work_dir(documents.sparkSession, "repeats")
    with_id = documents.where("id is not null")
    by_document = F.sort_array(F.collect_list("place")).alias("places")
    still_open, repeats = with_id, None
    for run in rule.runs:
        rows = written(compared(add_pieces(still_open, rule, run), rule), f"{folder}/{run}")
        again = rows.where("again").select("id", "place")
        repeats = again if repeats is None else repeats.union(again)
        if run < rule.window:
            lists = written(rows.where("not again").groupBy("id").agg(by_document),
                            f"{folder}/open-{run}")
            still_open = with_places(with_id, lists, "inner")
    lists = written(merged(repeats.groupBy("id").agg(by_document)), f"{folder}/repeats")
    return with_places(documents, lists, "left")


def written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def covered(places: list[int] | None, window: int) -> list[tuple[int, int]]:
    """Separate stretches of units (start, end) that lie in stretches of windows."""
    out: list[tuple[int, int]] = []
    for start, end in zip((places or ())[::2], (places or ())[1::2]):
        end += window - 1
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], end)
        else:
            out.append((start, end))
    return out
