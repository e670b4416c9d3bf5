"""Personal data in texts, also where it is disguised, with spans in source characters.

Plain e-mail addresses, IP addresses, card and phone numbers are found first. Then small
transducers rewrite disguises (look-alike letters, spelled digits, "at" and "dot") and
remember for every rewritten character which source characters it stands for. The same
detectors run over the rewritten text, and what they find is mapped back to the source.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from keeptally.llm.text import send_batches_of, slices

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMBERS = re.compile(r"[0-9][0-9 .()-]*[0-9]")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Letters of other scripts that look like Latin ones, and the full-width forms of ASCII.
LOOK_ALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j",
    "ѕ": "s", "к": "k", "м": "m", "т": "t", "А": "A", "В": "B", "Е": "E", "К": "K", "М": "M",
    "Н": "H", "О": "O", "Р": "P", "С": "C", "Т": "T", "Х": "X", "ο": "o", "α": "a", "ν": "v",
    "ι": "i", "Α": "A", "Β": "B", "Ε": "E", "Ι": "I", "Κ": "K", "Μ": "M", "Ν": "N", "Ο": "O",
    "Ρ": "P", "Τ": "T", "Χ": "X",
} | {chr(0xFF01 + i): chr(0x21 + i) for i in range(94)}
LOOK_ALIKE = re.compile("[" + re.escape("".join(LOOK_ALIKES)) + "]")
DIGIT_WORDS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5",
               "six": "6", "seven": "7", "eight": "8", "nine": "9"}
DIGIT_WORD = re.compile(r"\b(?a:" + "|".join(DIGIT_WORDS) + r")\b", re.IGNORECASE)
SPELLED_PLUS = re.compile(r"\b(?a:plus)\s+(?=[0-9])", re.IGNORECASE)
BRACKETED_AT = re.compile(r"\s{0,3}[(\[{<]\s{0,3}at\s{0,3}[)\]}>]\s{0,3}", re.IGNORECASE)
BRACKETED_DOT = re.compile(r"\s{0,3}[(\[{<]\s{0,3}(?:dot|\.)\s{0,3}[)\]}>]\s{0,3}", re.IGNORECASE)
# A bare "at" counts only where the domain after it spells its dots as well.
SPELLED_AT = re.compile(r"(?<=\w)\s{1,3}at\s{1,3}(?=[a-z0-9-]{1,63}\s{1,3}dot\s{1,3}[a-z0-9])",
                        re.IGNORECASE)
SPELLED_DOT = re.compile(r"(?<=[a-z0-9])\s{1,3}dot\s{1,3}(?=[a-z0-9])", re.IGNORECASE)


def emails(text: str) -> Iterator[Span]:
    """Leftmost, non-overlapping addresses, found from their @ outwards in linear time."""
    floor, at = 0, text.find("@")
    while at >= 0:
        before = text[floor:at]
        start = floor + len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        floor = at + 1
        if domain:
            yield start, domain.end()
            floor = domain.end()
        at = text.find("@", floor)


def ips(text: str, zones: list[Span]) -> Iterator[Span]:
    for zone in zones:
        for m in IP.finditer(text, *zone):
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255
                   for p in m[0].split(".")):
                yield m.span()


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def only_digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def cards(text: str, zones: list[Span]) -> Iterator[Span]:
    for zone in zones:
        if zone[1] - zone[0] >= 16:
            for m in CARD.finditer(text, *zone):
                if m.end() - m.start() < 40 and 16 <= len(d := only_digits(m[0])) <= 19 \
                        and passes_luhn(d):
                    yield m.span()


def phones(text: str) -> Iterator[Span]:
    for m in PHONE.finditer(text):
        if 8 <= len(only_digits(m[0])) <= 15:
            yield m.span()


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """All undisguised identifiers as (number of the kind, start, end), by kind and start."""
    zones = [m.span() for m in NUMBERS.finditer(text)]
    found = (emails(text), ips(text, zones), cards(text, zones), phones(text))
    return [(kind, *span) for kind, spans in enumerate(found) for span in spans]


class Rewriting:
    """A text being rewritten, with the source span of each of its characters."""

    def __init__(self, text: str):
        self.text = text
        self.starts = list(range(len(text)))
        self.ends = list(range(1, len(text) + 1))

    def apply(self, pattern: re.Pattern, output: Callable[[str], str]) -> None:
        """Replace every match by one character that stands for the match's source."""
        texts, starts, ends, done = [], [], [], 0
        for m in pattern.finditer(self.text):
            a, b = m.span()
            texts += (self.text[done:a], output(m[0]))
            starts += self.starts[done:a] + [self.starts[a]]
            ends += self.ends[done:a] + [self.ends[b - 1]]
            done = b
        if done:
            self.text = "".join(texts) + self.text[done:]
            self.starts = starts + self.starts[done:]
            self.ends = ends + self.ends[done:]


# Every disguise in the order of rewriting: its pattern, what it stands for, and groups of
# strings, one of each of which a lower-case text holds wherever the pattern matches.
OPENING = ("(", "[", "{", "<")
DISGUISES = (
    (LOOK_ALIKE, LOOK_ALIKES.__getitem__, ()),
    (BRACKETED_AT, lambda _: "@", (("at",), OPENING)),
    (BRACKETED_DOT, lambda _: ".", (("dot", "."), OPENING)),
    (SPELLED_AT, lambda _: "@", (("at",), ("dot",))),
    (SPELLED_DOT, lambda _: ".", (("dot",),)),
    (DIGIT_WORD, lambda word: DIGIT_WORDS[word.lower()], (tuple(DIGIT_WORDS),)),
    (SPELLED_PLUS, lambda _: "+", (("plus",),)),
)


def may_hide(text: str) -> bool:
    """Whether a text holds any disguise at all; a cheap test that most texts fail."""
    lower, plain = text.lower(), text.isascii()
    return any(all(any(hint in lower for hint in group) for group in hints)
               and pattern.search(text) is not None
               for pattern, _, hints in DISGUISES if not plain or pattern is not LOOK_ALIKE)


def disguised_spans(text: str, plain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Identifiers that show only after rewriting, or that rewriting extends.

    One that cuts into a plain identifier, or equals it, is left out.
    """
    rewriting = Rewriting(text)
    for pattern, output, _ in DISGUISES:
        rewriting.apply(pattern, output)
    taken = [(a, b) for _, a, b in plain]
    added = []
    for kind, a, b in plain_spans(rewriting.text):
        start, end = rewriting.starts[a], rewriting.ends[b - 1]
        touched = [(x, y) for x, y in taken if x < end and start < y]
        if text[start:end] != rewriting.text[a:b] and (start, end) not in touched and all(
                start <= x and y <= end for x, y in touched):
            added.append((kind, start, end))
    return added


def find(text: str) -> list[dict]:
    """Every identifier of a text; ``plain`` tells those that need no rewriting."""
    plain = plain_spans(text)
    hidden = disguised_spans(text, plain) if may_hide(text) else []
    found = sorted([(*s, True) for s in plain] + [(*s, False) for s in hidden])
    return [{"kind": KINDS[k], "start": a, "end": b, "plain": p} for k, a, b, p in found]


def redact_text(text: str) -> str:
    """The text with each identifier, or run of overlapping ones, replaced by its kind."""
    parts, done = [], 0
    for span in sorted(find(text), key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= done:
            parts += (text[done:span["start"]], f"[{span['kind']}]")
        done = max(done, span["end"])
    return "".join(parts) + text[done:] if parts else text


SPANS_TYPE = "array<struct<kind:string,start:int,end:int,plain:boolean>>"
ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                  ("end", pa.int32()), ("plain", pa.bool_())]))


def personal_data(df: DataFrame, text: str = "text", name: str = "spans") -> DataFrame:
    """Add the spans of personal data in each whole text, by kind and start.

    A span has its kind, its start and end in characters (end exclusive) and whether it was
    plain. Null and empty texts have none. A column of that name is replaced.
    """
    send_batches_of(df)

    def of_batch(column: pa.Array) -> pa.Array:
        return pa.array([find(t) for texts in slices(column) for t in texts], ARROW_SPANS)

    return df.withColumn(name, F.arrow_udf(of_batch, SPANS_TYPE)(F.col(text)))


def redact(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace personal data in a text column by its kind in brackets; nulls stay null."""
    send_batches_of(df)

    def of_batch(column: pa.Array) -> pa.Array:
        texts = [redact_text(t) for part in slices(column) for t in part]
        return pa.array(texts, pa.string())

    udf = F.arrow_udf(of_batch, StringType())
    return df.withColumn(text, F.when(F.col(text).isNotNull(), udf(F.col(text))))


def document_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and spans of personal data of every document, with a digest of the plain spans."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    found = personal_data(documents).drop("text")
    written = lambda spans: F.concat_ws(",", F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(written(F.filter("spans", lambda s: s["plain"])), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"))
