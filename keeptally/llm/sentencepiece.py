"""Encoding and decoding with a SentencePiece BPE model by vectorised merge rounds.

The vocabulary file is read once on Spark's driver; the merge tables travel with the
function. Inside a task, texts are cut into words that no piece can cross, each distinct
word of a slice is encoded once, and all of them are merged together: every round finds
each word's best adjacent pair, merges its occurrences from the left, and drops finished
words, until no pair is left.
"""

from __future__ import annotations

import codecs
import os
import re
from collections import defaultdict
from dataclasses import dataclass
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from keeptally.llm.text import offsets, ragged, send_batches_of, slices

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
WORDS_KEPT = 200_000
NO_PAIR = np.iinfo(np.int32).max


@dataclass
class Vocabulary:
    """Merge and decoding tables of one model. Symbols are numbered by merge priority."""

    pair_keys: np.ndarray      # left symbol * size + right symbol, sorted
    pair_symbols: np.ndarray   # the symbol each pair merges into
    one_by_one: np.ndarray     # whether merging a symbol can bring up a better pair
    symbol_ids: np.ndarray     # piece id of each symbol
    characters: dict[str, int]
    byte_ids: np.ndarray       # piece id of each byte value
    space_runs: dict[int, int]  # piece id by number of spaces
    piece_bytes: np.ndarray    # decoded bytes of all pieces, joined
    piece_starts: np.ndarray


def read_vocabulary(path: str) -> Vocabulary:
    """Read a BPE model with byte fallback, identity normalisation and a leading space."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]
    special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
               for i in range(len(pieces))]
    normal = {p: i for i, p in enumerate(pieces) if not special[i]}
    runs = {len(p): i for p, i in normal.items() if set(p) == {SPACE}}
    words = [p for p in normal if len(p) > 1 and set(p) != {SPACE}]
    if any(SPACE in p[1:] for p in words):
        raise ValueError("pieces must hold a space only at their start")
    if any("\n" in p for p in words):
        raise ValueError("pieces must not hold line breaks")
    words.sort(key=lambda p: -model.get_score(normal[p]))
    if len({model.get_score(normal[p]) for p in words}) < len(words):
        raise ValueError("pieces must have distinct scores")
    missing = {c for p in words for c in p} - set(normal)
    if missing:
        raise ValueError("every character of a piece must be a piece itself")
    symbols = words + [p for p in normal if len(p) == 1]
    number = {p: i for i, p in enumerate(symbols)}
    size = len(symbols)
    pairs = {}
    one_by_one = np.zeros(size, bool)
    for merged, piece in enumerate(words):
        for cut in range(1, len(piece)):
            left, right = number.get(piece[:cut]), number.get(piece[cut:])
            if left is not None and right is not None:
                pairs[left * size + right] = merged
                one_by_one[[x for x in (left, right) if x > merged]] = True
    keys = np.array(sorted(pairs), np.int64)
    decoded = [b"" if model.is_control(i) else " ⁇ ".encode() if model.is_unknown(i)
               else bytes([int(p[3:5], 16)]) if model.is_byte(i)
               else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
    return Vocabulary(
        pair_keys=keys,
        pair_symbols=np.array([pairs[k] for k in keys.tolist()], np.int32),
        one_by_one=one_by_one,
        symbol_ids=np.array([normal[p] for p in symbols], np.int32),
        characters={p: number[p] for p in symbols if len(p) == 1},
        byte_ids=np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32),
        space_runs=runs,
        piece_bytes=np.frombuffer(b"".join(decoded), np.uint8),
        piece_starts=offsets(np.array([len(d) for d in decoded])),
    )


class Encoder:
    """Encodes lists of texts with one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        self.size = len(vocabulary.symbol_ids)
        self.of_character = np.full(0x110000, -1, np.int32)
        for character, symbol in vocabulary.characters.items():
            self.of_character[ord(character)] = symbol
        self.spaced = re.compile("\n| *[^ \n]+| +")
        self.forget()

    def forget(self) -> None:
        """Start with no encoded words."""
        self.numbers: dict[str, int] = defaultdict(count().__next__)
        self.ids = np.zeros(0, np.int32)
        self.lengths = np.zeros(0, np.int64)

    def words(self, text: str) -> list[str]:
        """Cut a text into words that no piece crosses.

        A plain word stands for itself after one space; a word after a line break is
        marked by a break before it, and a break is written twice.
        """
        if text[0] != " " and "  " not in text:
            return text.replace("\n", " \n\n \n").split(" ")
        return [w[1:] if w[0] == " " else "\n\n" if w == "\n" else "\n" + w
                for w in self.spaced.findall(" " + text)]

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in one array, and the number of ids of each text.

        Encoded words are kept for the next call until there are WORDS_KEPT of them.
        """
        if len(self.numbers) > WORDS_KEPT:
            self.forget()
        codes, counts = [], []
        for text in texts:
            found = self.words(text.replace(SPACE, " ")) if text else []
            codes.append(np.fromiter(map(self.numbers.__getitem__, found), np.int64, len(found)))
            counts.append(len(found))
        new = list(islice(self.numbers, len(self.lengths), None))
        ids, lengths = self.encode_words(
            ["\n" if w == "\n\n" else w[1:] if w[:1] == "\n" else " " + w for w in new])
        self.ids = np.concatenate((self.ids, ids))
        self.lengths = np.concatenate((self.lengths, lengths))
        starts = offsets(self.lengths)
        code = np.concatenate(codes) if codes else np.zeros(0, np.int64)
        sizes = self.lengths[code]
        return (self.ids[ragged(starts[code], sizes)],
                np.diff(offsets(sizes)[offsets(np.array(counts, np.int64))]))

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of distinct words, each with any number of leading spaces."""
        bodies = [w if w[:2] != "  " else w[len(w) - len(w.lstrip(" ")) - 1:] for w in words]
        text = "".join(bodies).replace(" ", SPACE)
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        word = np.repeat(np.arange(len(words)), [len(b) for b in bodies])
        symbols = self.of_character[points]
        symbols = np.where(symbols < 0, -1 - points.astype(np.int64), symbols)
        symbols, word = self.merge(symbols, word)
        ids, word = self.to_ids(symbols, word)
        lengths = np.bincount(word, minlength=len(words))
        spaced = [i for i, w in enumerate(words) if w[:2] == "  "]
        return self.with_spaces(words, spaced, ids, lengths) if spaced else (ids, lengths)

    def pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The symbol each adjacent pair merges into, or NO_PAIR."""
        keys = np.where((left >= 0) & (right >= 0), left * self.size + right, -1)
        at = np.searchsorted(self.v.pair_keys, keys)
        at[at == len(self.v.pair_keys)] = 0
        return np.where(self.v.pair_keys[at] == keys, self.v.pair_symbols[at], NO_PAIR)

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge rounds over all words until no pair remains."""
        done_symbols, done_words = [], []
        best = np.full(len(symbols), NO_PAIR, np.int32)
        same = word[:-1] == word[1:]
        best[:-1][same] = self.pairs(symbols[:-1][same], symbols[1:][same])
        while len(symbols):
            first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            lengths = np.diff(np.append(first, len(word)))
            lowest = np.minimum.reduceat(best, first)
            lowest_here = np.repeat(lowest, lengths)
            open_here = lowest_here != NO_PAIR
            done_symbols.append(symbols[~open_here])
            done_words.append(word[~open_here])
            symbols, word, best = symbols[open_here], word[open_here], best[open_here]
            if not len(symbols):
                break
            hits = np.flatnonzero(best == lowest_here[open_here])
            hits = self.leftmost(hits, word[hits], best[hits])
            symbols[hits] = best[hits]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            at = (np.cumsum(keep) - 1)[hits]
            symbols, word, best = symbols[keep], word[keep], best[keep]
            changed = np.concatenate((at, at[at > 0] - 1))
            best[changed] = NO_PAIR
            changed = changed[changed < len(word) - 1]
            changed = changed[word[changed] == word[changed + 1]]
            best[changed] = self.pairs(symbols[changed], symbols[changed + 1])
        words = np.concatenate(done_words) if done_words else word
        order = np.argsort(words, kind="stable")
        return (np.concatenate(done_symbols) if done_symbols else symbols)[order], words[order]

    def leftmost(self, hits: np.ndarray, word: np.ndarray, merged: np.ndarray) -> np.ndarray:
        """Of equal pairs in a word, those that merge in one round, taken from the left."""
        index = np.arange(len(hits))
        new_word = np.concatenate(([True], word[1:] != word[:-1]))
        touching = np.concatenate(([False], hits[1:] == hits[:-1] + 1)) & ~new_word
        run_start = np.maximum.accumulate(np.where(touching, 0, index))
        chosen = (index - run_start) % 2 == 0
        return hits[chosen & (new_word | ~self.v.one_by_one[merged])]

    def to_ids(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of symbols; a character outside the vocabulary becomes its UTF-8 bytes."""
        ids = self.v.symbol_ids[np.maximum(symbols, 0)]
        unknown = np.flatnonzero(symbols < 0)
        if not len(unknown):
            return ids, word
        encoded = [chr(-1 - s).encode("utf-8", "replace") for s in symbols[unknown].tolist()]
        lengths = np.ones(len(ids), np.int64)
        lengths[unknown] = [len(e) for e in encoded]
        ids = np.repeat(ids, lengths)
        ids[ragged(offsets(lengths)[unknown], lengths[unknown])] = self.v.byte_ids[
            np.frombuffer(b"".join(encoded), np.uint8)]
        return ids, np.repeat(word, lengths)

    def with_spaces(self, words, spaced, ids, lengths):
        """Put the pieces of longer runs of spaces before the words that follow them."""
        parts = np.split(ids, np.cumsum(lengths)[:-1])
        lone = self.v.symbol_ids[self.v.characters[SPACE]]
        for i in spaced:
            spaces = len(words[i]) - len(words[i].lstrip(" "))
            kept = parts[i][1:] if parts[i][0] == lone else parts[i]
            run = self.space_run(spaces - (parts[i][0] != lone))
            parts[i] = np.concatenate((run, kept)).astype(np.int32)
        return np.concatenate(parts), np.array([len(p) for p in parts])

    def space_run(self, spaces: int) -> list[int]:
        """Runs of spaces have equal scores, so the leftmost pair always merges first."""
        stack: list[int] = []
        for _ in range(spaces):
            stack.append(1)
            while len(stack) > 1 and stack[-2] + stack[-1] in self.v.space_runs:
                last = stack.pop()
                stack[-1] += last
        return [self.v.space_runs[n] for n in stack]


def decode_ids(vocabulary: Vocabulary, ids: np.ndarray, lengths: np.ndarray) -> list[str]:
    """Texts of groups of piece ids. Bytes that form no character become U+FFFD each."""
    sizes = np.diff(vocabulary.piece_starts)[ids]
    data = vocabulary.piece_bytes[ragged(vocabulary.piece_starts[ids], sizes)].tobytes()
    bounds = offsets(sizes)[offsets(lengths)].tolist()
    texts = [data[a:b].decode("utf-8", "each_byte") for a, b in zip(bounds, bounds[1:])]
    return [t[1:] if t[:1] == " " else t for t in texts]


codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


def model_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode(df: DataFrame, text: str = "text", ids: str = "ids",
           path: str | None = None) -> DataFrame:
    """Add the piece ids of each whole text as an array of integers named ``ids``.

    Null and empty texts give an empty array. A column already named ``ids`` is replaced;
    all others are kept. ``path`` is the model file; it defaults to the 32k BPE model in
    the folder that TOKENIZER_DIR names.
    """
    send_batches_of(df)
    vocabulary = read_vocabulary(model_path(path))
    ready: list[Encoder] = []

    def encode_batch(column: pa.Array) -> pa.Array:
        if not ready:
            ready.append(Encoder(vocabulary))
        parts = [ready[0](texts) for texts in slices(column)]
        lengths = np.concatenate([p[1] for p in parts]) if parts else np.zeros(0, np.int64)
        values = np.concatenate([p[0] for p in parts]) if parts else np.zeros(0, np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()),
                                        pa.array(values, pa.int32()))

    udf = F.arrow_udf(encode_batch, ArrayType(IntegerType()))
    return df.withColumn(ids, udf(F.col(text)))


def decode(df: DataFrame, ids: str = "ids", text: str = "decoded",
           path: str | None = None) -> DataFrame:
    """Add the text that each array of piece ids stands for, as a column named ``text``.

    Null arrays give an empty text, null elements are skipped. A column already named
    ``text`` is replaced; all others are kept.
    """
    send_batches_of(df)
    vocabulary = read_vocabulary(model_path(path))

    def decode_batch(column: pa.Array) -> pa.Array:
        texts: list[str] = []
        for start in range(0, len(column), 256):
            part = column[start:start + 256]
            lengths = np.array([len(x) if x.is_valid else 0 for x in part], np.int64)
            values = part.flatten().to_numpy(zero_copy_only=False)
            texts.extend(decode_ids(vocabulary, values, lengths))
        return pa.array(texts, pa.string())

    udf = F.arrow_udf(decode_batch, StringType())
    return df.withColumn(text, udf(F.filter(F.col(ids), lambda x: x.isNotNull())))


def token_digests(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of its decoded text."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode(documents, path=path).drop("text")
    decoded = decode(encoded, path=path)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
