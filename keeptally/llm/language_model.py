"""Score texts with a hierarchical Pitman-Yor language model.

Every word has a restaurant that serves the words after it; the end of a text stands before a
text's first word. A customer there either joins a table that serves its word or opens a new one,
which is a customer of the restaurant of single words. That one's new tables are spelled out by
character restaurants, one for each context of up to three characters; each has the next shorter
context as its parent. The seatings of word pairs, single words and characters are sampled together by
Gibbs sweeps: each sweep seats the pairs by the state that the sweep before left, then the single words
by the pairs' tables, then the characters by the words' tables. How strongly the restaurants of pairs
and of single words lean on their parents is sampled too. Probabilities are averaged over samples.

Texts are kept in slices with their words as numbers. What a slice must know of its words and word
pairs it asks of buckets, each of which sees all that slices hold of its share of hashes. A pair that
no other slice holds needs no answer, and most are such. The seating of a pair is drawn from its hash
and the sweep's number, so all slices that hold it come to the same tables without being told. Nothing
is sent to all tasks but the character restaurants, whose size is fixed.

A word that training never met is a new table that the character restaurants spell.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count, repeat
from math import gamma

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from keeptally.llm.repeats import FACTOR, mixed, written
from keeptally.llm.text import offsets, send_batches_of, slices
from keeptally.session import new_work_dir, shuffles_deleted

END = b" "  # stands for the end of a text; no word holds a space
SYMBOLS = 40  # the end of a word, digits of code points and frequent characters
CONTEXT = 3
CODE_POINTS = 0x110000
SEED = 42
SWEEPS, BURN_IN = 3, 1
STRENGTH = 1.0
STRENGTHS = 2.0 ** np.arange(-3, 14)  # among which those of pairs and single words are sampled
CHARACTER_DISCOUNT = 0.5
PAIR_DISCOUNT = 0.8
BUCKET_KEYS = 2_000_000
SLICES_PER_BATCH = 1
SCORED_PARTS = 4  # many texts are scored in so many jobs, since each job's shuffle holds all its texts
SLICES_PER_PART = 16  # at least
DIGITS = 16  # symbols that spell the code points of characters without a symbol of their own


def words_of(text: str) -> list[bytes]:
    """Words of a text with A-Z in lower case."""
    return text.encode("utf-8", "replace").lower().split()


def count_words(numbered: DataFrame) -> DataFrame:
    """How often each word occurs in training texts, with one end for each text: (word, n)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, counts in zip(batch["words"].to_pylist(), batch["counts"].to_pylist()):
                n = unpacked(counts, np.uint32)
                known = pa.array(n > 0)
                names = pa.array(words_in(words), pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [names.filter(known), pa.array(n.astype(np.int64)).filter(known)], ["word", "n"])

    return (numbered.select("words", "counts").mapInArrow(counted, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def by_generator(rng: np.random.Generator) -> Callable[..., np.ndarray]:
    """Draws of how many of a group open a table, one after another."""
    return lambda chosen, group, odds: rng.binomial(group.astype(np.int64), odds)


def by_hash(keys: np.ndarray, sweep: int) -> Callable[..., np.ndarray]:
    """Such draws made from the keys and the sweep's number alone, alike wherever they are made.

    A group of several is drawn from the normal distribution of the same mean and spread.
    """
    step = count(1 + (sweep << 32))

    def uniform(chosen: np.ndarray) -> np.ndarray:
        salt = np.array([next(step)], np.uint64) * FACTOR
        return (mixed(keys[chosen] + salt) >> np.uint64(11)) * 2.0 ** -53

    def draw(chosen: np.ndarray, group: np.ndarray, odds: np.ndarray) -> np.ndarray:
        first = uniform(chosen)
        opened = (first < odds).astype(np.float64)
        several = np.flatnonzero(group > 1)
        second = uniform(chosen[several])
        group, odds = group[several], odds[several]
        normal = np.sqrt(-2 * np.log1p(-first[several])) * np.cos(2 * np.pi * second)
        opened[several] = np.clip(np.rint(group * odds + normal * np.sqrt(group * odds * (1 - odds))), 0, group)
        return opened

    return draw


def open_tables(customers: np.ndarray, new_weight: np.ndarray, discount: float,
                draw: Callable[..., np.ndarray]) -> np.ndarray:
    """Number of tables after seating the customers of each dish.

    The first few sit down one by one. Later ones come in groups of a quarter of those seated,
    over which the odds of a new table hardly change.
    """
    tables = (customers > 0).astype(np.float64)
    left = np.flatnonzero(customers > 1)
    # Of the dishes that customers still wait for.
    waiting, weight = customers[left] - 1, new_weight[left]
    seated, opened = np.ones(len(left)), np.ones(len(left))
    while len(left):
        group = np.minimum(waiting, np.maximum(1, seated // 4))
        opened += draw(left, group, weight / (weight + (seated - discount * opened)))
        seated += group
        waiting = waiting - group
        more = waiting > 0
        if not more.all():
            tables[left[~more]] = opened[~more]
            left, waiting, weight, seated, opened = (v[more] for v in (left, waiting, weight, seated, opened))
    return tables


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function of positive numbers, by Stirling's series from x + 8 down."""
    z = x + 8.0
    series = (z - 0.5) * np.log(z) - z + 0.5 * np.log(2 * np.pi) + 1 / (12 * z) - 1 / (360 * z ** 3)
    return series - np.log(np.prod([x + i for i in range(8)], axis=0))


def fit_of_strengths(customers: np.ndarray, tables: np.ndarray, discount: float) -> np.ndarray:
    """Log-likelihood of each of ``STRENGTHS``, given customers and tables of restaurants."""
    return np.array([np.sum(log_gamma(s / discount + tables) - log_gamma(s / discount + 1)
                            - log_gamma(s + customers) + log_gamma(s + 1)) for s in STRENGTHS])


def draw_strength(fits: np.ndarray, rng: np.random.Generator) -> float:
    odds = np.exp(fits - fits.max())
    return float(rng.choice(STRENGTHS, p=odds / odds.sum()))


@dataclass
class Spelling:
    """Probabilities of characters after the three before, from one sampled seating."""

    alphabet: str
    probability: np.ndarray  # flat, by the codes of four characters

    def __getstate__(self) -> tuple:
        """Each different row once: contexts that no word holds have those of their parents."""
        rows, which = np.unique(self.probability.reshape(-1, SYMBOLS), axis=0, return_inverse=True)
        return self.alphabet, rows, which.ravel().astype(np.int32)

    def __setstate__(self, state: tuple) -> None:
        self.alphabet, rows, which = state
        self.probability = rows[which].ravel()

    def codes(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Codes of each symbol with its context, and how many symbols a word has with its end.

        A character without a symbol of its own is spelled by the digits of its code point.
        """
        joined = "\0".join(w.replace("\0", "\1") for w in words) + "\0"
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        symbol_of = np.full(CODE_POINTS, -1)
        symbol_of[[0, *map(ord, self.alphabet)]] = [0, *range(DIGITS + 1, DIGITS + 1 + len(self.alphabet))]
        symbols = symbol_of[points]
        size = np.where(symbols < 0, 2 + (points >= 1 << 8) + (points >= 1 << 12) + 2 * (points >= 1 << 16), 1)
        at = np.repeat(np.arange(len(points)), size)
        place = np.repeat(np.cumsum(size), size) - np.arange(len(at)) - 1  # of a digit, from the last
        symbols = np.where(symbols[at] < 0, 1 + (points[at] >> 4 * place) % DIGITS, symbols[at])

        ends = np.flatnonzero(points[at] == 0)
        lengths = np.diff(ends, prepend=-1)
        within = np.arange(len(at)) - np.repeat(ends - lengths + 1, lengths)
        runs = np.zeros(len(at), np.int64)
        for back in range(CONTEXT, -1, -1):
            # Before a word's first symbol stand ends of words.
            before = np.roll(symbols, back)
            runs = runs * SYMBOLS + np.where(within >= back, before, 0)
        return runs, lengths

    def of_words(self, runs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Probability that the character restaurants spell each of the words with these codes."""
        logs = np.log(self.probability)[runs] if len(runs) > len(self.probability) else np.log(
            self.probability[runs])
        return np.exp(np.add.reduceat(logs, offsets(lengths)[:-1])) if len(lengths) else logs


def seat_characters(customers: np.ndarray, before: Spelling, rng: np.random.Generator) -> Spelling:
    """Sample seatings of all character restaurants and take their probabilities.

    Every table of a restaurant is a customer of its parent, so seating starts at the longest
    contexts; probabilities are then built from the empty context up.
    """
    shape = (SYMBOLS,) * (CONTEXT + 1)
    guess = before.probability.reshape(shape)
    seated = []
    here = customers.reshape(shape).astype(np.float64)
    for depth in range(CONTEXT, -1, -1):
        guess = guess.mean(0) if depth else np.full(SYMBOLS, 1 / SYMBOLS)
        contexts = CHARACTER_DISCOUNT * (here > 0).sum(-1, keepdims=True) + STRENGTH
        weight = np.broadcast_to(contexts * guess, here.shape)
        dishes = np.nonzero(here)
        tables = np.zeros(here.shape)
        tables[dishes] = open_tables(here[dishes], weight[dishes], CHARACTER_DISCOUNT,
                                     by_generator(rng))
        seated.append((here, tables))
        here = tables.sum(0) if depth else tables
    found = np.full(SYMBOLS, 1 / SYMBOLS)
    for here, tables in reversed(seated):
        opened = STRENGTH + CHARACTER_DISCOUNT * tables.sum(-1, keepdims=True)
        found = ((here - CHARACTER_DISCOUNT * tables + opened * found)
                 / (STRENGTH + here.sum(-1, keepdims=True)))
    return Spelling(before.alphabet, found.ravel())


@dataclass
class Sample:
    """One state of the sampler, from which word probabilities follow."""

    number: int
    spelling: Spelling
    discount: float
    tables: float     # of all words together
    customers: float
    strength: float
    pair_strength: float

    def seat(self, words: list[str], n: np.ndarray, codes: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Tables of each word, drawn alike in every run, and the word's spelling probability."""
        spelled = self.spelling.of_words(*codes)
        seed = [self.number, len(words), xxh64_intdigest(words[0].encode("utf-8", "replace"))]
        weight = (self.strength + self.discount * self.tables) * spelled
        draw = by_generator(np.random.default_rng(seed))
        return open_tables(n, weight, self.discount, draw), spelled

    def probability(self, n: np.ndarray, tables: np.ndarray, spelled: np.ndarray) -> np.ndarray:
        new = (self.strength + self.discount * self.tables) * spelled
        return (n - self.discount * tables + new) / (self.strength + self.customers)

    def of_new(self, codes: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Probability of words that training never met, from the codes of their characters."""
        return self.probability(0.0, 0.0, self.spelling.of_words(*codes))


def frequent_characters(words: DataFrame) -> str:
    """The characters that most different words hold, as many as there are symbols for."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(CODE_POINTS, np.int64)
        for batch in batches:
            points = np.frombuffer("".join(batch.column(0).to_pylist()).encode("utf-32-le"), np.uint32)
            some = np.bincount(points)
            n[:len(some)] += some
        found = np.flatnonzero(n[1:]) + 1
        yield pa.RecordBatch.from_arrays([pa.array(list(map(chr, found)), pa.string()), pa.array(n[found])],
                                         ["c", "n"])

    top = (words.select("word").mapInArrow(counted, "c string, n long").groupBy("c")
           .agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "c").limit(SYMBOLS - 1 - DIGITS))
    return "".join(r.c for r in top.collect())


def seat_words(words: DataFrame, sample: Sample) -> tuple[np.ndarray, float]:
    """Seat all words; returns the characters that their tables spell and the tables' number.

    Each task adds up what its words spell in an array of fixed size before anything moves.
    """

    def seated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = np.zeros(SYMBOLS ** (CONTEXT + 1))
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                names = batch.column(0).to_pylist()
                runs, lengths = sample.spelling.codes(names)
                tables, _ = sample.seat(names, batch.column(1).to_numpy().astype(np.float64), (runs, lengths))
                spelled += np.bincount(runs, np.repeat(tables, lengths), len(spelled))
                total += tables.sum()
        runs = np.flatnonzero(spelled)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(runs, -1)), pa.array(np.append(spelled[runs], total))], ["run", "n"])

    rows = (words.select("word", "n").mapInArrow(seated, "run long, n double")
            .groupBy("run").agg(F.sum("n").alias("n")).toArrow())
    runs, n = rows["run"].to_numpy(), rows["n"].to_numpy()
    spelled = np.zeros(SYMBOLS ** (CONTEXT + 1))
    spelled[runs[runs >= 0]] = n[runs >= 0]
    return spelled, float(n[runs == -1].sum())


def sample_pair_strength(words: DataFrame, rng: np.random.Generator) -> float:
    """Draw the strength that all restaurants of pairs share, from their customers and tables."""

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fits = sum(fit_of_strengths(*(c.to_numpy().astype(np.float64) for c in batch.columns), PAIR_DISCOUNT)
                   for batch in batches if batch.num_rows) + np.zeros(len(STRENGTHS))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(fits))), pa.array(fits)], ["place", "fit"])

    rows = (words.where("followers > 0 and occurrences > 1").select("occurrences", "followers").mapInArrow(fitted, "place long, fit double")
            .groupBy("place").agg(F.sum("fit").alias("fit")).orderBy("place").collect())
    return draw_strength(np.array([r.fit for r in rows]), rng)


def add_probability(words: DataFrame, sample: Sample) -> DataFrame:
    """What pairs must know of each served word: (hash, p, opening).

    ``p`` is its probability in the restaurant of single words and ``opening`` the weight of a new
    table in the restaurant of the words after it.
    """

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                names, n = batch.column(0).to_pylist(), batch.column(1).to_numpy().astype(np.float64)
                p = sample.probability(n, *sample.seat(names, n, sample.spelling.codes(names)))
                yield pa.RecordBatch.from_arrays([batch.column(2), pa.array(p), batch.column(3)],
                                                 ["hash", "p", "opening"])

    opening = (F.lit(sample.pair_strength) + PAIR_DISCOUNT * F.col("followers")).alias("opening")
    return words.select("word", "n", "hash", opening).mapInArrow(
        added, "hash long, p double, opening double")


def packed(values: np.ndarray) -> bytes:
    """Numbers as few bytes: the first bytes of all, then the second ones and so on, compressed."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(
        np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def words_in(words: bytes) -> list[bytes]:
    """Words of a slice by their numbers; the first is the end of a text."""
    return [END, *unpacked(words, np.uint8).tobytes().split()]


def number_words(rows: DataFrame) -> DataFrame:
    """Slices of texts with their words as numbers, the words, and their counts in training texts."""

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            done = 0
            for texts in slices(batch.column(2)):
                found = [END]
                ends = [0]
                for content in texts:
                    found += words_of(content)
                    found.append(END)
                    ends.append(len(found) - 1)
                # Numbers follow the order in which words first occur.
                coded = pa.array(found, pa.binary()).dictionary_encode()
                names = coded.dictionary.to_pylist()
                part = batch.slice(done, len(texts))
                done += len(texts)
                lengths = np.diff(ends)
                flat = coded.indices.to_numpy()[1:].astype(np.uint32)
                training = ~np.repeat(part.column(1).to_numpy(zero_copy_only=False), lengths)
                counts = np.bincount(flat[training], minlength=len(names)).astype(np.uint32)
                lists = [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for v in (
                    pa.concat_arrays([part.column(0)]), pa.concat_arrays([part.column(1)]),
                    pa.array(lengths, pa.int64()))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([next(place)]), *lists, pa.array([len(names)], pa.int64()),
                     *(pa.array([v], pa.binary()) for v in (
                         packed(np.frombuffer(b" ".join(names[1:]), np.uint8)), packed(counts), packed(flat)))],
                    ["slice", "id", "held_out", "lengths", "kinds", "words", "counts", "codes"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.select("id", "held_out", "text").mapInArrow(
        numbered, f"slice long, id array<{kind}>, held_out array<boolean>, lengths array<long>, "
                  "kinds long, words binary, counts binary, codes binary")


def hashes_of(words: bytes) -> np.ndarray:
    names = words_in(words)
    return np.fromiter(map(xxh64_intdigest, names, repeat(SEED)), np.uint64, len(names))


def pairs_of(words: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sorted hashes of all word pairs of a slice, the place of one of each, and each place's pair.

    The word before a text's first is the end of a text.
    """
    keys = pair_keys(words[np.roll(codes, 1)], words[codes])
    order = np.argsort(keys)
    keys = keys[order]
    first = np.append(True, keys[1:] != keys[:-1])
    pair = np.empty(len(keys), np.int64)
    pair[order] = np.cumsum(first) - 1
    return keys[first], order[first], pair


def pair_keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mixed(context * FACTOR + word)


# --- questions of slices to buckets of hashes --------------------------------------------------

def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def bucket_column(key: Column, buckets: int) -> Column:
    return F.shiftright(F.shiftrightunsigned(key, 32) * F.lit(buckets), 32)


def dealt(number: int, keys: np.ndarray, buckets: int, **values: np.ndarray) -> pa.RecordBatch:
    """A slice's sorted keys and their values, one row for each bucket that has any."""
    bucket = bucket_of(keys, buckets)
    starts = np.flatnonzero(np.diff(bucket, prepend=-1))
    parts = {"keys": [np.diff(part, prepend=np.uint64(0)) for part in np.split(keys, starts[1:])]}
    parts |= {name: np.split(v, starts[1:]) for name, v in values.items()}
    return pa.RecordBatch.from_arrays(
        [pa.array([number] * len(starts), pa.int64()), pa.array(bucket[starts]),
         *(pa.array([packed(v) for v in part], pa.binary()) for part in parts.values())],
        ["slice", "bucket", *parts])


def joined(table: pa.Table, name: str, kind: type) -> np.ndarray:
    """Values of all of a bucket's rows, one after another."""
    return np.concatenate([unpacked(v, kind) for v in table[name].to_pylist()] or [np.empty(0, kind)])


def sent_keys(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all of a bucket's rows, and where each row but the first begins."""
    keys = [np.cumsum(unpacked(steps, np.uint64), dtype=np.uint64) for steps in table["keys"].to_pylist()]
    return (np.concatenate(keys or [np.empty(0, np.uint64)]),
            np.cumsum([len(k) for k in keys])[:-1].astype(np.int64))


def collected(answers: DataFrame, name: str, *values: str) -> DataFrame:
    """Answers of all buckets to each slice, in the order of its keys."""
    return answers.groupBy("slice").agg(
        F.sort_array(F.collect_list(F.struct("bucket", *values))).alias(name))


def told(parts: list[dict], name: str, kind: type) -> np.ndarray:
    return np.concatenate([unpacked(part[name], kind) for part in parts])


def word_questions(numbered: DataFrame, buckets: int) -> DataFrame:
    """The words of every slice by hash, dealt to buckets: (slice, bucket, keys)."""

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, words in zip(batch["slice"].to_pylist(), batch["words"].to_pylist()):
                yield dealt(number, np.sort(hashes_of(words)), buckets)

    return numbered.select("slice", "words").mapInArrow(asked, "slice long, bucket long, keys binary")


def ask_words(questions: DataFrame, table: DataFrame, name: str, values: list[str],
              buckets: int) -> DataFrame:
    """Let every slice look its words up in a table by ``hash``: (slice, ``name``).

    The answers are numbers in the order of the words' hashes, 0 for words that the table lacks.
    """

    def answer(questions: pa.Table, known: pa.Table) -> pa.Table:
        keys, cuts = sent_keys(questions)
        own = known["hash"].to_numpy().view(np.uint64)
        order = np.argsort(own)
        at = np.minimum(np.searchsorted(own[order], keys), max(0, len(own) - 1))
        there = own[order][at] == keys if len(own) else np.zeros(len(keys), bool)
        columns = []
        for value in values:
            found = np.zeros(len(keys), np.float32 if value != "n" else np.float64)
            found[there] = known[value].to_numpy()[order][at[there]]
            columns.append(pa.array([packed(v) for v in np.split(found, cuts)][:questions.num_rows], pa.binary()))
        return pa.table([questions["slice"], questions["bucket"], *columns], ["slice", "bucket", *values])

    known = table.select("hash", *values, bucket_column(F.col("hash"), buckets).alias("bucket"))
    answers = questions.groupBy("bucket").cogroup(known.groupBy("bucket")).applyInArrow(
        answer, ", ".join(["slice long, bucket long", *(f"{v} binary" for v in values)]))
    return collected(answers, name, *values)


def ask_pairs(numbered: DataFrame, buckets: int) -> DataFrame:
    """Tell every slice how often its word pairs occur in all training texts: (slice, pairs).

    The answer ``all`` is 0 for a pair that no other slice holds. For others it is twice the count and
    two more, and one more than that for one of the slices, which is to report the pair's tables.
    """

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                codes = unpacked(row["codes"], np.uint32)
                keys, _, pair = pairs_of(hashes_of(row["words"]), codes)
                training = np.repeat(~np.array(row["held_out"], bool), row["lengths"])
                n = np.bincount(pair[training], minlength=len(keys))
                yield dealt(row["slice"], keys, buckets, n=n.astype(np.uint32))

    def answer(table: pa.Table) -> pa.Table:
        sent, cuts = sent_keys(table)
        keys, first, pair, holders = np.unique(sent, return_index=True, return_inverse=True,
                                               return_counts=True)
        customers = np.bincount(pair, joined(table, "n", np.uint32), len(keys)).astype(np.uint64)
        found = np.where(holders > 1, 2 * customers + np.uint64(2), np.uint64(0))[pair]
        found[first[holders > 1]] += np.uint64(1)
        return pa.table([table["slice"], table["bucket"],
                         pa.array([packed(v) for v in np.split(found, cuts)], pa.binary())],
                        ["slice", "bucket", "all"])

    questions = numbered.select("slice", "held_out", "lengths", "words", "codes").mapInArrow(
        asked, "slice long, bucket long, keys binary, n binary")
    return collected(questions.groupBy("bucket").applyInArrow(answer, "slice long, bucket long, `all` binary"),
                     "pairs", "all")


@dataclass
class SlicePairs:
    """A slice's words and word pairs with their customers. Words stand in the order of their hashes."""

    words: np.ndarray    # hashes
    n: np.ndarray        # training count of each word
    place: np.ndarray    # of each word, by its number
    keys: np.ndarray
    context: np.ndarray
    word: np.ndarray     # places of the two words of each pair
    pair: np.ndarray     # pair at each place of the texts
    customers: np.ndarray
    reports: np.ndarray  # whether this slice reports the pair's tables

    @classmethod
    def of(cls, row: dict) -> SlicePairs:
        words, codes = hashes_of(row["words"]), unpacked(row["codes"], np.uint32)
        order = np.argsort(words)
        place = np.empty(len(words), np.int64)
        place[order] = np.arange(len(words))
        keys, first, pair = pairs_of(words, codes)
        training = np.repeat(~np.array(row["held_out"], bool), row["lengths"])
        own = np.bincount(pair[training], minlength=len(keys)).astype(np.float64)
        everywhere = told(row["pairs"], "all", np.uint64)
        customers = np.where(everywhere > 0, (everywhere // np.uint64(2)).astype(np.float64) - 1, own)
        return cls(words[order], told(row["counts_of_words"], "n", np.float64), place, keys,
                   place[codes[first - 1]], place[codes[first]], pair, customers,
                   (everywhere == 0) | (everywhere % np.uint64(2) == 1))


def weights_before(row: dict, sweep: int, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Weight of a new table after each word of a slice, and each word's probability, as a sweep finds them.

    The first sweep takes as many tables in a word's restaurant as its customers are expected to
    open, and the word's share of all words.
    """
    if sweep:
        return tuple(told(row[f"values_{sweep - 1}"], name, np.float32).astype(np.float64)
                     for name in ("opening", "p"))
    n = told(row["counts_of_words"], "n", np.float64)
    return n ** PAIR_DISCOUNT / gamma(1 + PAIR_DISCOUNT), n / max(1, total)


def gather_pairs(answered: DataFrame) -> DataFrame:
    """What sweeps need of the pairs that each slice reports.

    A pair with one customer has one table in every sweep, so such pairs are only counted, by context
    (``followers``) and by word (``served``).
    """

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own = SlicePairs.of(row)
                once = own.reports & (own.customers == 1)
                several = own.reports & (own.customers > 1)
                columns = [np.diff(own.words, prepend=np.uint64(0)),
                           *(np.bincount(of[once], minlength=len(own.words)).astype(np.uint32)
                             for of in (own.context, own.word)),
                           *(v[several].astype(np.uint32) for v in (own.context, own.word, own.customers))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["slice"]]), *(pa.array([packed(v)], pa.binary()) for v in columns)],
                    ["slice", "hashes", "followers", "served", "context", "word", "customers"])

    return answered.select("slice", "held_out", "lengths", "words", "codes", "pairs", "counts_of_words").mapInArrow(
        gathered, "slice long, hashes binary, followers binary, served binary, context binary, word binary, "
                  "customers binary")


def count_tables(pairs: DataFrame, sweep: int, total: int, buckets: int) -> DataFrame:
    """Seat all pairs; returns the tables after each word and those that serve it: (hash, followers, n)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words = np.cumsum(unpacked(row["hashes"], np.uint64), dtype=np.uint64)
                context, word, customers = (unpacked(row[name], np.uint32) for name in (
                    "context", "word", "customers"))
                opening, p = weights_before(row, sweep, total)
                tables = open_tables(customers.astype(np.float64), opening[context] * p[word], PAIR_DISCOUNT,
                                     by_hash(pair_keys(words[context], words[word]), sweep))
                followers, served = (
                    unpacked(row[name], np.uint32) + np.bincount(of, tables, len(words)).astype(np.uint32)
                    for name, of in (("followers", context), ("served", word)))
                yield dealt(row["slice"], words, buckets, followers=followers, served=served)

    def summed(table: pa.Table) -> pa.Table:
        keys, word = np.unique(sent_keys(table)[0], return_inverse=True)
        sums = [np.bincount(word, joined(table, name, np.uint32), len(keys)).astype(np.int64)
                for name in ("followers", "served")]
        some = sums[1] > 0
        return pa.table([keys[some].view(np.int64), *(v[some] for v in sums)], ["hash", "followers", "n"])

    sent = pairs.mapInArrow(counted, "slice long, bucket long, keys binary, followers binary, served binary")
    return sent.groupBy("bucket").applyInArrow(summed, "hash long, followers long, n long")


def fit(pairs: DataFrame, known: DataFrame, counts: DataFrame, questions: DataFrame, total: int,
        buckets: int, folder: str) -> tuple[list[Sample], list[DataFrame]]:
    """Sample seatings of all restaurants. The table ``pairs`` is deleted after the last sweep's.

    Returns the state of each sweep and, for each, what it tells slices of their words.
    """
    rng = np.random.default_rng(SEED)
    send_batches_of(pairs, 10_000)  # words are short
    spelling = Spelling(frequent_characters(counts), np.full(SYMBOLS ** (CONTEXT + 1), 1 / SYMBOLS))
    tables, discount, strength = None, None, STRENGTH
    samples, values = [], []
    for sweep in range(SWEEPS):
        send_batches_of(pairs, SLICES_PER_BATCH)
        seated = written(count_tables(pairs.join(values[-1] if values else known, "slice"), sweep, total, buckets),
                         f"{folder}/tables-{sweep}")
        send_batches_of(pairs, 10_000)
        served = written(counts.withColumnRenamed("n", "occurrences").join(seated, "hash"), f"{folder}/served-{sweep}")
        remove_tables(pairs.sparkSession, folder, f"tables-{sweep}")
        if sweep == SWEEPS - 1:
            remove_tables(pairs.sparkSession, folder, "gathered")
        customers, kinds, once, twice = served.agg(
            F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
        if not sweep:
            discount = min(0.95, max(0.05, once / max(1, once + 2 * twice)))
            tables = float(kinds)
        samples.append(Sample(sweep, spelling, discount, tables, float(customers), strength,
                              sample_pair_strength(served, rng)))
        spelled, tables = seat_words(served, samples[-1])
        strength = draw_strength(fit_of_strengths(np.array([customers]), np.array([tables]), discount), rng)
        spelling = seat_characters(spelled, spelling, rng)
        values.append(written_by_slice(
            ask_words(questions, add_probability(served, samples[-1]), f"values_{sweep}", ["p", "opening"], buckets),
            f"{folder}/values-{sweep}"))
        remove_tables(pairs.sparkSession, folder, f"served-{sweep}")
    return samples, values


def score_slices(answered: DataFrame, samples: list[Sample], total: int, kinds: int) -> DataFrame:
    """Sums over the words of each text: (id, held_out, n_tokens, n_known, base, score).

    A pair's probability is the average over the samples after the first sweeps, each with its own
    tables of the pair.
    """

    def log_probability(row: dict, own: SlicePairs) -> np.ndarray:
        names = words_in(row["words"])
        new = np.flatnonzero(own.n[own.place] == 0)
        codes = samples[0].spelling.codes([names[i].decode() for i in new])  # alike in all samples
        several = np.flatnonzero(own.customers > 1)
        context, word = own.context[several], own.word[several]
        average = np.zeros(len(own.keys))
        for sample in samples[BURN_IN:]:
            tables = (own.customers > 0).astype(np.float64)
            opening, p = weights_before(row, sample.number, total)
            tables[several] = open_tables(own.customers[several], opening[context] * p[word], PAIR_DISCOUNT,
                                          by_hash(own.keys[several], sample.number))
            opening, p = weights_before(row, sample.number + 1, total)
            opening[opening == 0] = sample.pair_strength
            if len(new):
                p[own.place[new]] = sample.of_new(codes)
            average += ((own.customers - PAIR_DISCOUNT * tables + opening[own.context] * p[own.word])
                        / (sample.pair_strength + own.n[own.context]))
        return np.log10(average / len(samples[BURN_IN:]))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, held_out = batch["id"], batch["held_out"]
            for i, row in enumerate(batch.drop_columns(["id"]).to_pylist()):
                own = SlicePairs.of(row)
                at = own.place[unpacked(row["codes"], np.uint32)]
                logs = log_probability(row, own) if samples else np.zeros(len(own.keys))
                base = np.log10((own.n + 1) / (total + kinds + 1))
                starts = offsets(np.array(row["lengths"]))[:-1]
                yield pa.RecordBatch.from_arrays(
                    [ids[i].values, held_out[i].values, pa.array(row["lengths"], pa.int64()),
                     *(pa.array(np.add.reduceat(v, starts)) for v in (
                         (own.n > 0).astype(np.int64)[at], base[at], logs[own.pair]))],
                    ["id", "held_out", "n_tokens", "n_known", "base", "score"])

    kind = answered.schema["id"].dataType.elementType.simpleString()
    return answered.drop("counts").mapInArrow(
        scored, f"id {kind}, held_out boolean, n_tokens long, n_known long, base double, score double")


def written_by_slice(df: DataFrame, path: str) -> DataFrame:
    """Write a table in as many buckets of slices as a shuffle has, so that joins by slice needn't move it.

    Spark keeps buckets only for tables with a name; this one has it until the table can be read.
    """
    spark = df.sparkSession
    name = re.sub(r"\W", "_", "_".join(path.split("/")[-2:]))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.format("parquet").bucketBy(buckets, "slice").option("path", path).saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the files stay
    return table


def remove_tables(spark: SparkSession, folder: str, *names: str) -> None:
    """Delete work tables that this run wrote and no longer reads."""
    for name in names:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def score(df: DataFrame, training: Column, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text with a model learned from the rows that ``training`` selects.

    Returns (id, held_out, n_tokens, n_known, train_tokens, base_score, score). Tokens are the
    words and one end for each text; null texts are empty. ``base_score`` is the log10
    probability under single-word counts with one added to each, ``score`` that of the
    Pitman-Yor model. Without training rows both models know no word: all words are then equally
    likely to the first, and ``score`` is null. Repeated rows are scored each.
    """
    send_batches_of(df, 10_000)  # words are short, and texts are counted across a batch
    folder = new_work_dir(df.sparkSession, "language-model")
    rows = df.select(F.col(id).alias("id"), F.col(text).alias("text"),
                     (~F.coalesce(training, F.lit(True))).alias("held_out"))
    with shuffles_deleted(df.sparkSession):
        numbered = written(number_words(rows), f"{folder}/slices")
        send_batches_of(df, SLICES_PER_BATCH)
        counts = written(count_words(numbered).withColumn("hash", F.xxhash64("word")), f"{folder}/counts")
        total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        in_slice = F.aggregate("lengths", F.lit(0).cast("long"), lambda s, n: s + n)
        tokens, words, last, n_slices = numbered.agg(
            F.sum(in_slice), F.sum("kinds"), F.max("slice"), F.count("*")).first()
        of_pairs, of_words = 1 + (tokens or 0) // BUCKET_KEYS, 1 + (words or 0) // BUCKET_KEYS

        pairs = written_by_slice(ask_pairs(numbered, of_pairs), f"{folder}/pairs")
        questions = written(word_questions(numbered, of_words), f"{folder}/questions")
        send_batches_of(df, 10_000)
        known = written_by_slice(ask_words(questions, counts, "counts_of_words", ["n"], of_words), f"{folder}/known")
        send_batches_of(df, SLICES_PER_BATCH)
        answered = numbered.join(pairs, "slice").join(known, "slice")
        samples, values = [], []
        if total:
            gathered = written_by_slice(gather_pairs(answered), f"{folder}/gathered")
            samples, values = fit(gathered, known, counts, questions, total, of_words, folder)
        remove_tables(df.sparkSession, folder, "counts", "questions")

        send_batches_of(df, SLICES_PER_BATCH)
        for told_of_words in values:
            answered = answered.join(told_of_words, "slice")
        # Slices are numbered by file, so a job reads a range of files.
        parts = min(SCORED_PARTS, 1 + n_slices // SLICES_PER_PART)
        width = 1 + (last or 0) // parts
        for part in range(parts):
            own = answered.where(F.col("slice").between(part * width, (part + 1) * width - 1))
            written(score_slices(own, samples, total, kinds), f"{folder}/texts/part={part}")
        texts = df.sparkSession.read.parquet(f"{folder}/texts")
        remove_tables(df.sparkSession, folder, "slices", "pairs", "known",
                      *(f"values-{sample.number}" for sample in samples))
    send_batches_of(df, 10_000)
    return texts.select(
        F.col("id").alias(id), "held_out", "n_tokens", "n_known",
        F.lit(total).cast("long").alias("train_tokens"), F.col("base").alias("base_score"),
        (F.col("score") if samples else F.lit(None).cast("double")).alias("score"))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document with a model learned from six sevenths of them.

    Documents whose checksum of the id leaves remainder 2 modulo 7 are held out.
    """
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    return score(documents, F.crc32(F.col("doc_id").cast("string")) % 7 != 2)
