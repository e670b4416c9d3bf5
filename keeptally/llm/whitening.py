"""Whiten vectors: project them on their principal components, each scaled to variance one.

The components are eigenvectors of the covariance, found by contour integration. The wanted part
of the spectrum is cut into intervals that hold few eigenvalues. For each interval, solves with
the covariance shifted to points on a circle around it are added up; this projects a few random
vectors on the eigenvectors inside. A Rayleigh-Ritz step then takes the components out of their
span. How many eigenvalues an interval must hold follows from the signs of the pivots when the
covariance, less the interval's end, is eliminated; a missing one is searched for again.

Only sums go through the driver: one number for each pair of dimensions. They are taken of
centred entries, so a mean far from zero costs no digits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keeptally.llm.retrieval import usable

SEED = 42
NODES = 8
IN_AN_INTERVAL = 8
ROUNDS = 30
CUTS = (0.5, 0.49, 0.52, 0.47)  # of an interval, should an eigenvalue lie next to the first
EXACT = 1 << 62


def eigenvalues_below(matrix: np.ndarray, shift: float) -> tuple[int, float]:
    """How many eigenvalues of a symmetric matrix lie below ``shift``, and the smallest pivot.

    Elimination leaves as many negative pivots as there are such eigenvalues. A pivot close to zero
    tells that one lies next to the shift, where rounding could decide its sign.
    """
    left = matrix - shift * np.eye(len(matrix))
    tiny = np.finfo(float).eps * np.abs(left).max(initial=np.finfo(float).tiny)
    pivots = np.empty(len(left))
    for k in range(len(left)):
        largest = k + np.abs(np.diag(left)[k:]).argmax()
        left[[k, largest]] = left[[largest, k]]
        left[:, [k, largest]] = left[:, [largest, k]]
        pivots[k] = left[k, k] if abs(left[k, k]) > tiny else tiny
        left[k + 1:, k + 1:] -= np.outer(left[k + 1:, k], left[k, k + 1:] / pivots[k])
    return int((pivots < 0).sum()), float(np.abs(pivots).min())


def intervals(matrix: np.ndarray, wanted: int) -> list[tuple[float, float, int]]:
    """Intervals (low, high, eigenvalues inside) that together hold the ``wanted`` largest.

    An interval is cut in two until it holds few eigenvalues. Equal ones can't be told apart; their
    interval stays whole once it is narrow.
    """
    top = np.abs(matrix).sum(1).max() * 1.001
    found, left = [], [(-1e-3 * top, top, 0, len(matrix))]
    while left and sum(count for *_, count in found) < wanted:
        low, high, below_low, below_high = left.pop()
        count = below_high - below_low
        if count > IN_AN_INTERVAL and high - low > 1e-9 * top:
            for share in CUTS:
                middle = low + share * (high - low)
                below, nearest = eigenvalues_below(matrix, middle)
                if nearest > 1e-12 * top:
                    break
            left += [(low, middle, below_low, below), (middle, high, below, below_high)]
        elif count:
            found.append((low, high, count))
    return found


def project(matrix: np.ndarray, low: float, high: float, start: np.ndarray) -> np.ndarray:
    """Contour integral of the resolvent around (low, high), applied to the start vectors."""
    middle, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(NODES)
    out = np.zeros_like(start)
    for node, weight in zip(nodes, weights):
        turn = np.exp(1j * np.pi * (1 - node) / 2)  # upper half; the lower one is its mirror image
        solved = np.linalg.solve((middle + radius * turn) * np.eye(len(matrix)) - matrix,
                                 start.astype(complex))
        out += weight / 2 * (radius * turn * solved).real
    return out


def ritz(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and unit eigenvectors that the span of the vectors holds."""
    basis = np.linalg.qr(vectors)[0]
    values, inner = np.linalg.eigh(basis.T @ matrix @ basis)
    return values, basis @ inner


def inside(matrix: np.ndarray, low: float, high: float, count: int,
           rng: np.random.Generator) -> np.ndarray:
    """The ``count`` eigenvectors whose eigenvalues lie in (low, high)."""
    size = len(matrix)
    vectors = rng.normal(size=(size, min(size, 2 * count + 4)))
    scale = np.linalg.norm(matrix)
    for _ in range(ROUNDS):
        values, vectors = ritz(matrix, project(matrix, low, high, vectors))
        error = np.linalg.norm(matrix @ vectors - vectors * values, axis=0)
        held = (values > low) & (values <= high) & (error < 1e-15 * size * scale)
        if held.sum() == count:
            return vectors[:, held]
        if vectors.shape[1] < size:
            # Directions in which an eigenvalue may still hide.
            vectors = np.hstack((vectors, rng.normal(size=(size, 1))))
    raise RuntimeError(f"found {held.sum()} of {count} eigenvalues in ({low}, {high})")


def principal_components(covariance: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns.

    Directions without variance, up to rounding, are no components.
    """
    trace = np.trace(covariance)
    if not trace > 0:
        return np.empty(0), np.empty((len(covariance), 0))
    scaled = covariance / trace
    rng = np.random.default_rng(SEED)
    parts = [inside(scaled, *interval, rng) for interval in intervals(scaled, min(wanted, len(scaled)))]
    # Eigenvectors of neighbouring intervals are at right angles only up to rounding; one more
    # step over all of them makes them so.
    values, vectors = ritz(scaled, np.hstack(parts))
    order = np.argsort(-values)[:wanted]
    order = order[values[order] > len(scaled) * 1e-14]
    return values[order] * trace, vectors[:, order]


def summed(rows: DataFrame, values: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Sum over all rows of an array worked out from each batch of vectors.

    Each task adds up its own batches first, so one array for each task is shuffled.
    """

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = values(entries(batch["vector"], width)).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)],
                                             ["place", "value"])

    table = (rows.select("vector").mapInArrow(added, "place long, value double").groupBy("place")
             .agg(F.sum("value").alias("value")).orderBy("place").toArrow())
    return table["value"].to_numpy()


def entries(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows, filled up with zeros to ``width`` columns."""
    lengths = np.array(pc.list_value_length(vectors), np.int64)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (lengths == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(lengths), width))
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[np.repeat(np.arange(len(lengths)), lengths), place] = values
    return out


def whiten(df: DataFrame, components: int = 32, vector: str = "embedding",
           id: str = "vec_id") -> DataFrame:
    """Project every vector on the principal components of all, scaled to variance one.

    Returns (id, n, deviation, whitened, explained, identity_error). ``n`` is the number of
    vectors; ``whitened`` has one entry for each component, by falling variance, and ``explained``
    that component's share of all variance. ``deviation`` is the sum over dimensions of
    (n x entry - sum of entries)^2; for whole-numbered entries it is exact. ``identity_error`` is
    how far the covariance of the whitened vectors is from the identity, at most, over all entries.

    Rows whose vector is null or holds a null or non-finite entry are dropped. A shorter vector
    counts as filled up with zeros. Rows repeated or without id take part like others. Directions
    without variance are no components: equal vectors have empty lists, and an empty table stays
    empty.
    """
    rows = df.where(usable(F.col(vector))).select(F.col(id), F.col(vector).alias("vector"))
    n, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    middle = rough = rest = np.zeros(width)
    values, axes, explained = np.empty(0), np.empty((width, 0)), np.empty(0)
    if n and width:
        middle = summed(rows, lambda x: x.sum(0), width) / n
        rough = np.rint(middle)
        centred = summed(rows, lambda x: np.concatenate(
            ((x - rough).sum(0), (x - middle).sum(0), ((x - middle).T @ (x - middle)).ravel())), width)
        rest, off, products = np.split(centred, (width, 2 * width))
        covariance = products.reshape(width, width) / n - np.outer(off, off) / n ** 2
        middle = middle + off / n
        values, axes = principal_components(covariance, components)
        explained = values / np.trace(covariance)
    scaled_axes = axes / np.sqrt(values)
    found = len(values)
    project_on = lambda x: (x - middle) @ scaled_axes
    error = 0.0
    if found:
        sums = summed(rows, lambda x: np.vstack(
            (project_on(x).sum(0), project_on(x).T @ project_on(x))), width).reshape(-1, found) / n
        error = float(np.abs(sums[1:] - np.outer(sums[0], sums[0]) - np.eye(found)).max())

    def transformed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = entries(batch["vector"], width)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(project_on(x).ravel()), found) if found \
                else pa.array([[]] * len(x), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays(
                [batch[id], pa.array(deviations(x - rough, n, rest), pa.decimal128(38, 0)),
                 lists.cast(pa.list_(pa.float64()))], [id, "deviation", "whitened"])

    kind = rows.schema[id].dataType.simpleString()
    out = rows.mapInArrow(transformed, f"`{id}` {kind}, deviation decimal(38,0), whitened array<double>")
    return out.select(id, F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                      F.array(*map(F.lit, explained.tolist())).cast("array<double>").alias("explained"),
                      F.lit(error).alias("identity_error"))


def deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int]:
    """Sum over dimensions of (n x - sums)^2, in whole numbers where 64 bits can't hold it."""
    distance = n * x - sums
    if len(x) and (distance ** 2).sum(1).max() < EXACT:
        return (distance.astype(np.int64) ** 2).sum(1).tolist()
    return [sum(int(d) ** 2 for d in row) for row in distance.tolist()]
