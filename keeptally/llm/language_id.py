"""Language identification with a small convolutional network over bytes.

A text is cut into fixed-length windows of UTF-8 bytes. Each byte is embedded, filters of
several widths run over the window, every filter keeps its largest response, and a softmax
layer turns the responses into language probabilities. A text's prediction is the average
over all of its windows. The network is trained in numpy on a bounded sample of labelled
excerpts, the same number for each language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keeptally.llm.text import offsets, send_batches_of, slices

WIDTHS = (2, 3, 4)
FILTERS = 8
EMBEDDING = 8
WINDOW = 128
UNDETERMINED = "und"
SLICE_BYTES = 1 << 20
WINDOWS_AT_ONCE = 16_384


@dataclass
class Network:
    """Weights of the network; ``languages`` names the output columns."""

    languages: list[str]
    embedding: np.ndarray  # byte value x EMBEDDING
    filters: np.ndarray    # (widest filter * EMBEDDING) x number of filters
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def filter_mask() -> np.ndarray:
    """Which weights a filter of each width uses; narrower filters see fewer bytes."""
    mask = np.zeros((max(WIDTHS) * EMBEDDING, FILTERS * len(WIDTHS)), np.float32)
    for i, width in enumerate(WIDTHS):
        mask[:width * EMBEDDING, i * FILTERS:(i + 1) * FILTERS] = 1
    return mask


def windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts, each padded to whole windows, and the number of windows of each.

    The padding leaves room for the widest filter at the end of every text; the array ends
    with a few more zeros for the filters of the last window.
    """
    data = [t.encode("utf-8", "replace") for t in texts]
    spare = max(WIDTHS) - 1
    counts = np.array([-(-(len(d) + spare) // WINDOW) for d in data], np.int64)
    padded = b"".join(d.ljust(n * WINDOW, b"\0") for d, n in zip(data, counts.tolist()))
    return np.frombuffer(padded + bytes(WINDOW), np.uint8), counts


def responses(net: Network, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Largest response of every filter in every window, and the byte where it occurs.

    The filters start at every byte; those that start at each fourth byte form one matrix
    product over the embedded bytes without copying them.
    """
    width = max(WIDTHS)
    count = len(data) // WINDOW - 1
    embedded = net.embedding[data]
    best = np.full((count, len(net.bias)), -np.inf, np.float32)
    where = np.zeros((count, len(net.bias)), np.int64)
    for shift in range(width):
        part = embedded[shift:shift + count * WINDOW].reshape(-1, width * EMBEDDING)
        found = (part @ net.filters).reshape(count, WINDOW // width, -1)
        at = found.argmax(1)
        top = np.take_along_axis(found, at[:, None], 1)[:, 0]
        where = np.where(top > best, at * width + shift, where)
        best = np.maximum(best, top)
    return best + net.bias, where


def largest_responses(net: Network, data: np.ndarray) -> np.ndarray:
    """As ``responses``, without positions: all that prediction needs.

    Windows are worked through in blocks, so a very long text takes no more memory than many short.
    """
    count = len(data) // WINDOW - 1
    return np.concatenate([
        _largest_in_block(net, data[start * WINDOW:(min(start + WINDOWS_AT_ONCE, count) + 1) * WINDOW])
        for start in range(0, max(count, 1), WINDOWS_AT_ONCE)])


def _largest_in_block(net: Network, data: np.ndarray) -> np.ndarray:
    width = max(WIDTHS)
    count = len(data) // WINDOW - 1
    embedded = net.embedding[data]
    best = None
    for shift in range(width):
        part = embedded[shift:shift + count * WINDOW].reshape(-1, width * EMBEDDING)
        top = (part @ net.filters).reshape(count, WINDOW // width, -1).max(1)
        best = top if best is None else np.maximum(best, top)
    return best + net.bias


def softmax(scores: np.ndarray) -> np.ndarray:
    shifted = np.exp(scores - scores.max(1, keepdims=True))
    return shifted / shifted.sum(1, keepdims=True)


def train(texts: list[str], labels: list[str], passes: int = 12, batch: int = 64,
          rate: float = 0.01, seed: int = 0) -> Network:
    """Fit the network with Adam on every window of the labelled texts."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    data, counts = windows(texts)
    rows = data[:-WINDOW].reshape(-1, WINDOW)
    target = np.repeat([languages.index(x) for x in labels], counts)
    mask = filter_mask()
    hidden = FILTERS * len(WIDTHS)
    net = Network(languages, rng.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
                  rng.normal(0, 0.2, mask.shape).astype(np.float32) * mask,
                  np.zeros(hidden, np.float32),
                  rng.normal(0, 0.2, (hidden, len(languages))).astype(np.float32),
                  np.zeros(len(languages), np.float32))
    names = ("embedding", "filters", "bias", "output", "output_bias")
    mean = {n: np.zeros_like(getattr(net, n)) for n in names}
    square = {n: np.zeros_like(getattr(net, n)) for n in names}
    reach = np.arange(max(WIDTHS))
    step = 0
    for _ in range(passes):
        order = rng.permutation(len(rows))
        for start in range(0, len(order), batch):
            chosen = order[start:start + batch]
            # Each window stands alone here: the next one's bytes are zeros.
            block = np.zeros((len(chosen) + 1, WINDOW), np.uint8)
            block[:-1] = rows[chosen]
            flat = block.reshape(-1)
            raw, where = responses(net, flat)
            active = np.maximum(raw, 0)
            error = softmax(active @ net.output + net.output_bias)
            error[np.arange(len(chosen)), target[chosen]] -= 1
            error /= len(chosen)
            back = (error @ net.output.T) * (raw > 0)
            seen = flat[(np.arange(len(chosen))[:, None] * WINDOW + where)[..., None] + reach]
            patches = net.embedding[seen].reshape(len(chosen), hidden, -1)
            to_embedding = np.zeros_like(net.embedding)
            spread = (back[..., None] * net.filters.T).reshape(*seen.shape, EMBEDDING)
            np.add.at(to_embedding, seen.reshape(-1), spread.reshape(-1, EMBEDDING))
            slopes = {"embedding": to_embedding,
                      "filters": np.einsum("nh,nhk->kh", back, patches) * mask,
                      "bias": back.sum(0), "output": active.T @ error,
                      "output_bias": error.sum(0)}
            step += 1
            for n in names:
                mean[n] += 0.1 * (slopes[n] - mean[n])
                square[n] += 0.001 * (slopes[n] ** 2 - square[n])
                change = rate * (mean[n] / (1 - 0.9 ** step)) / (
                    np.sqrt(square[n] / (1 - 0.999 ** step)) + 1e-8)
                setattr(net, n, (getattr(net, n) - change).astype(np.float32))
    return net


def predict(net: Network, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Index of the likeliest language of each text, and its average probability."""
    data, counts = windows(texts)
    hidden = np.maximum(largest_responses(net, data), 0)
    by_window = softmax(hidden @ net.output + net.output_bias)
    average = np.add.reduceat(by_window, offsets(counts)[:-1], axis=0) / counts[:, None]
    best = average.argmax(1)
    return best, average[np.arange(len(best)), best]


def labelled_excerpts(df: DataFrame, id: str, text: str, language: str,
                      per_language: int, excerpt: int) -> DataFrame:
    """About ``per_language`` documents of each language, one excerpt at a random place of each.

    Languages are counted first, so the sample has a bounded size however many documents,
    partitions or copies there are.
    """
    labelled = df.select(F.col(id).alias("id"), F.col(text).alias("text"),
                         F.col(language).alias("language")).dropna(subset=["text", "language"])
    counts = labelled.groupBy("language").agg(F.count("*").alias("n"))
    draw = F.pmod(F.xxhash64("id", F.lit("draw")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    length = F.greatest(F.length("text") - excerpt, F.lit(0))
    place = F.pmod(F.xxhash64("id", F.lit("place")), F.lit(1 << 30)) % (length + 1)
    return (labelled.join(F.broadcast(counts), "language").where(draw * F.col("n") < per_language)
            .select("language", F.col("text").substr((place + 1).cast("int"), F.lit(excerpt))
                    .alias("excerpt")))


def fit(df: DataFrame, id: str = "doc_id", text: str = "text", language: str = "lang",
        per_language: int = 400, excerpt: int = 512) -> Network | None:
    """Train a network on at most about ``per_language`` excerpts of each language.

    Rows without text or language are left out. Without any labelled row there is no
    network, and every text is undetermined.
    """
    sample = sorted(map(tuple, labelled_excerpts(
        df, id, text, language, per_language, excerpt).collect()))
    return train([t for _, t in sample], [x for x, _ in sample]) if sample else None


def identify(df: DataFrame, net: Network | None, text: str = "text",
             name: str = "language") -> DataFrame:
    """Add the predicted language and its score (0 to 1) of each whole text as a struct.

    Null texts and texts without any letter are ``und`` with score 0. A column of the
    given name is replaced; all others are kept.
    """
    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if net is None:
        return df.withColumn(name, nothing)
    send_batches_of(df)

    def of_batch(column: pa.Array) -> pa.Array:
        best, scores = [np.zeros(0, np.int64)], [np.zeros(0)]
        for texts in slices(column, SLICE_BYTES):
            found = predict(net, texts)
            best.append(found[0])
            scores.append(found[1].astype(np.float64))
        languages = pa.array(net.languages, pa.string()).take(pa.array(np.concatenate(best)))
        return pa.StructArray.from_arrays(
            [languages, pa.array(np.minimum(np.concatenate(scores), 1.0))], ["lang", "score"])

    # Declared so, or a filter on the result would make Spark predict every text twice.
    predict_once = F.arrow_udf(of_batch, "lang string, score double").asNondeterministic()
    predicted = predict_once(F.col(text))
    return df.withColumn(name, F.when(has_letter(F.col(text)), predicted).otherwise(nothing))


def drop_unidentified(df: DataFrame, id: str = "doc_id", text: str = "text",
                      language: str = "lang", min_score: float = 0.3) -> DataFrame:
    """Keep documents written in a language, told by a network fitted on those labelled.

    Null texts, texts without letters and texts that score below ``min_score`` in every
    language go. A missing label is filled in with the prediction. If no text is labelled there
    is nothing to compare with, and all texts with letters stay. Other columns are kept.
    """
    net = fit(df, id, text, language)
    if net is None:
        return df.where(has_letter(F.col(text)))
    name = "identified"
    while name in df.columns:
        name += "_"
    found = identify(df, net, text, name)
    return (found.where((F.col(f"{name}.lang") != UNDETERMINED) & (F.col(f"{name}.score") >= min_score))
            .withColumn(language, F.coalesce(F.col(language), F.col(f"{name}.lang"))).drop(name))


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them.

    Documents whose checksum of the id leaves remainder 1 modulo 3 are held out of training.
    """
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select(
        "doc_id", "text", "lang",
        F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)).alias("held_out"))
    net = fit(documents.where(~F.col("held_out")))
    return identify(documents.drop("lang"), net).select(
        "doc_id", "held_out", F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"))
