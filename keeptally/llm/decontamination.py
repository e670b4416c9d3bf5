"""Documents that hold benchmark questions, also with other numbers, names or units.

Texts become templates: numbers, names and units turn into typed placeholders, other words
are lower-cased and lose the punctuation around them. A capitalised word that starts a sentence
is looked up both as a name and as a word. Windows of template words are looked
up in the hashed windows of the benchmark. A question counts as found where enough of its
windows occur in a document and its slots are filled consistently: a value that the question
repeats must be replaced by one and the same value. Copies of a question in one document may
have different values.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from keeptally.llm.text import offsets, send_batches_of, slices

WINDOW = 5
SIMILARITY = 0.8
WORDS_KEPT = 300_000
BLOCK_CHARACTERS = 4_000_000

PUNCTUATION = ".,;:!?\"'()[]{}<>*|_-–—…«»„“”‘’¿¡&#~=+/\\"
NUMBER = re.compile(r"[$€£]?\d[\d.,:/]*%?")
NUMBER_WORDS = frozenset("two three four five six seven eight nine ten eleven twelve twenty "
                         "thirty forty fifty sixty seventy eighty ninety hundred".split())
UNITS = frozenset("mm cm m km in ft yd mi mile miles metre metres meter meters inch inches foot "
                  "feet g kg mg lb lbs oz gram grams ton tons l ml litre litres liter liters s sec "
                  "second seconds min minute minutes h hour hours day days week weeks month months "
                  "year years dollar dollars euro euros cent cents percent degrees".split())

# The low bits of a word's code tell what its neighbours need to know.
ENDS_SENTENCE, CAPITAL, UNIT_WORD, IS_NUMBER = (np.uint64(1 << i) for i in range(4))
FLAGS = np.uint64(15)
NUMBER_CODE, NAME_CODE, UNIT_CODE = (np.uint64(16 * i) for i in (1, 2, 3))
FACTOR = 0x9E3779B97F4A7C15
FILTER_BITS = 20


class WordCodes(dict):
    """Code of each word, worked out when the word is first met."""

    def __missing__(self, word: str) -> int:
        bare = word.strip(PUNCTUATION)
        if NUMBER.fullmatch(bare) or bare.lower() in NUMBER_WORDS:
            code = int(NUMBER_CODE | IS_NUMBER)
        else:
            lower = bare.lower()
            code = xxh64_intdigest(lower.encode("utf-8", "replace")) & ~int(FLAGS)
            code |= int(CAPITAL) if bare[:1].isupper() and bare[1:].islower() else 0
            code |= int(UNIT_WORD) if lower in UNITS else 0
        if word[-1] in ".!?:":
            code |= int(ENDS_SENTENCE)
        self[word] = code
        return code


def templates(texts: list[str], codes: WordCodes) -> tuple[
        list[list[str]], np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text, all their template codes in one array, which of them may be names as
    well, and where each text starts.

    A capitalised word is a name; one that starts a sentence may be a name or any other word,
    and its code is that of the word. A unit follows a number.
    """
    words = [t.split() for t in texts]
    starts = offsets(np.array([len(w) for w in words], np.int64))
    raw = np.empty(starts[-1], np.uint64)
    for found, start in zip(words, starts.tolist()):
        raw[start:start + len(found)] = np.fromiter(
            map(codes.__getitem__, found), np.uint64, len(found))
    before = np.concatenate((raw[:1], raw[:-1])) if len(raw) else raw
    opens = (before & ENDS_SENTENCE) > 0
    opens[starts[:-1][starts[:-1] < len(raw)]] = True
    template = raw & ~FLAGS
    capital = (raw & CAPITAL) > 0
    template[capital & ~opens] = NAME_CODE
    template[((raw & UNIT_WORD) > 0) & ((before & IS_NUMBER) > 0) & ~opens] = UNIT_CODE
    return words, template, capital & opens, starts


def window_hashes(template: np.ndarray, openers: np.ndarray, size: int) -> tuple[
        np.ndarray, np.ndarray]:
    """Positions and hashes of all windows of ``size`` template codes.

    A window with sentence openers that may be names has a hash for each way to read them.
    """
    count = max(0, len(template) - size + 1)
    codes = template >> np.uint64(4)
    sums = np.zeros(count, np.uint64)
    for i in range(size):
        sums = sums * np.uint64(FACTOR) + codes[i:i + count]
    readings = [(np.arange(count), sums)]
    for i in range(size):
        power = np.uint64(pow(FACTOR, size - 1 - i, 1 << 64))
        for at, value in readings[:]:
            named = np.flatnonzero(openers[at + i])
            if len(named):
                at = at[named]
                as_name = (NAME_CODE >> np.uint64(4)) - codes[at + i]
                readings.append((at, value[named] + as_name * power))
    at, out = (np.concatenate(part) for part in zip(*readings))
    return at, out ^ (out >> np.uint64(31))


class Benchmark:
    """Hashed template windows of a block of questions.

    A question shorter than a window is one window of its own length.
    """

    def __init__(self, items: list[tuple[int, str]]):
        self.places: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(
            lambda: defaultdict(list))
        self.words: list[list[str]] = []
        self.codes: list[np.ndarray] = []
        self.openers: list[np.ndarray] = []
        self.ids: list[int] = []
        self.windows: list[int] = []
        word_codes = WordCodes()
        for item_id, text in items:
            (words,), template, openers, _ = templates([text], word_codes)
            if not words:
                continue
            size = min(WINDOW, len(words))
            for place, value in zip(*(x.tolist() for x in window_hashes(template, openers, size))):
                self.places[size][value].append((len(self.ids), place))
            self.ids.append(item_id)
            self.words.append(words)
            self.codes.append(template)
            self.openers.append(openers)
            self.windows.append(len(words) - size + 1)
        self.places = {size: dict(found) for size, found in self.places.items()}
        self.filters = {}
        for size, found in self.places.items():
            marks = np.zeros(1 << FILTER_BITS, bool)
            marks[np.array(list(found), np.uint64) & np.uint64((1 << FILTER_BITS) - 1)] = True
            self.filters[size] = marks

    def search(self, texts: list[str], codes: WordCodes) -> list[list[dict]]:
        """The questions found in each text, with the share of their windows found."""
        words, template, openers, starts = templates(texts, codes)
        hits: dict[tuple[int, int], set[tuple[int, int]]] = defaultdict(set)
        for size, marks in self.filters.items():
            places, hashes = window_hashes(template, openers, size)
            maybe = marks[hashes & np.uint64((1 << FILTER_BITS) - 1)]
            places, hashes = places[maybe], hashes[maybe]
            text_of = np.searchsorted(starts, places, side="right") - 1
            inside = places + size <= starts[text_of + 1]
            for at, text, value in zip(places[inside].tolist(), text_of[inside].tolist(),
                                       hashes[inside].tolist()):
                for item, place in self.places[size].get(value, ()):
                    hits[text, item].add((at - int(starts[text]), place))
        found: list[list[dict]] = [[] for _ in texts]
        for (text, item), pairs in hits.items():
            if len({p for _, p in pairs}) >= SIMILARITY * self.windows[item]:
                share = self.best_share(words[text], item, sorted(pairs))
                if share >= SIMILARITY:
                    found[text].append({"item_id": self.ids[item], "similarity": share})
        return found

    def best_share(self, words: list[str], item: int, pairs: list[tuple[int, int]]) -> float:
        """Largest consistent share of the whole text or of one occurrence of the question.

        An occurrence has the hits that place the question's start at one word, or at most a
        question's length after it, as where words were put in. Copies that follow each other
        start further apart, so each keeps its own values. A question in scattered parts shows
        only in the whole text.
        """
        best = self.consistent_share(words, item, pairs)
        by_start = sorted(pairs, key=lambda pair: pair[0] - pair[1])
        starts = [at - place for at, place in by_start]
        for start in dict.fromkeys(starts):
            first = bisect_left(starts, start)
            for reach in (1, len(self.words[item])):
                hits = by_start[first:bisect_left(starts, start + reach)]
                if best == 1:
                    return best
                if len({place for _, place in hits}) > best * self.windows[item]:
                    best = max(best, self.consistent_share(words, item, hits))
        return best

    def consistent_share(self, words: list[str], item: int, pairs: list[tuple[int, int]]) -> float:
        """Share of a question's windows found whose slots agree on one value for each value.

        A sentence opener is a slot where another word stands in its place.
        """
        size = min(WINDOW, len(self.words[item]))
        openers = self.openers[item]
        slots = [i for i, c in enumerate(self.codes[item])
                 if c in (NUMBER_CODE, NAME_CODE, UNIT_CODE) or openers[i]]
        bare = lambda word: word.strip(PUNCTUATION)
        filled: dict[str, Counter] = defaultdict(Counter)
        filling = []
        for at, place in pairs:
            values = [(i, bare(self.words[item][i]), bare(words[at + i - place]))
                      for i in slots if place <= i < place + size]
            values = [(value, new) for i, value, new in values
                      if not (openers[i] and value.lower() == new.lower())]
            filling.append((place, values))
            for value, new in values:
                filled[value][new] += 1
        chosen = {value: max(sorted(news), key=news.get) for value, news in filled.items()}
        agreeing = {place for place, values in filling
                    if all(chosen[value] == new for value, new in values)}
        return len(agreeing) / self.windows[item]


def contaminated(df: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text",
                 item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Questions of ``benchmark`` found in whole documents: (id, item_id, similarity).

    A question is found in a document that holds 0.8 or more of its windows of five template
    words (fewer, if the question is shorter). Null and empty texts hold nothing. The
    questions travel to the tasks in blocks of about BLOCK_CHARACTERS, so a benchmark of any
    size works; each block is one pass over the documents. Repeated rows give repeated rows.
    """
    items = benchmark.select(F.col(item_id).cast("long").alias("item"),
                             F.col(item_text).alias("text")).where("text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_CHARACTERS
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        hits = _search(df, [tuple(r) for r in part.collect()], id, text)
        found = hits if found is None else found.union(hits)
    return found


def drop_contaminated(df: DataFrame, benchmark: DataFrame, id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Keep the documents in which no benchmark question is found; rows without an id stay."""
    return df.join(contaminated(df, benchmark, id, text).select(id), id, "left_anti")


def _search(df: DataFrame, items: list[tuple[int, str]], id: str, text: str) -> DataFrame:
    send_batches_of(df)
    ready: dict[str, object] = {}
    result = pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64())]))

    def of_batch(column: pa.Array) -> pa.Array:
        if not ready:
            ready.update(benchmark=Benchmark(items), codes=WordCodes())
        found = []
        for texts in slices(column):
            if len(ready["codes"]) > WORDS_KEPT:
                ready["codes"].clear()
            found.extend(ready["benchmark"].search(texts, ready["codes"]))
        return pa.array(found, result)

    udf = F.arrow_udf(of_batch, "array<struct<item_id:long,similarity:double>>")
    # Exploded at once: a filter on a named list would make Spark search every text twice.
    return df.select(F.col(id), F.explode(udf(F.col(text))).alias("found")).select(id, "found.*")


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a benchmark question, with the question and their similarity."""
    return contaminated(spark.read.parquet(f"{base_dir}/documents.parquet"),
                        spark.read.parquet(f"{base_dir}/benchmark.parquet"))
