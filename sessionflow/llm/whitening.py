"""Whiten embeddings: their leading principal components, each with variance one.

The covariance comes from whole numbers, so it does not depend on the order of
rows or on how they are spread.  Entries are scaled and rounded down.  Each
task shifts every dimension to start at zero and packs its bit planes, one
bit per row, into 64-bit words.  The product sum of two dimensions is then a
sum over their planes: the rows that have both bits set, times the planes'
weights.  Shifts are taken out and sums are centred as whole numbers; only
the finished covariance becomes floating point.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.staging import Stage

#: Vectors whose bit planes are packed together.
BLOCK_ROWS = 1 << 13
#: Part of the whole variance below which a component is rounding noise.
LEAST_SHARE = 1e-12
_WORD = 64
_TOTALS = "a int, b int, total decimal(38,0)"


def scaled_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and x, the entries times `scale` rounded down.

    Vectors that are NULL or empty, or hold a NULL, NaN or infinite entry, are left out.
    """
    usable = lambda c: F.coalesce(F.abs(c) < F.lit(float("inf")), F.lit(False))
    entries = F.transform("embedding", lambda c: c.cast("double"))
    entries = vectors.select("vec_id", entries.alias("c")).filter(F.size("c") > 0).filter(F.forall("c", usable))
    return entries.select("vec_id", F.transform("c", lambda c: F.floor(c * scale)).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def scatter(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums and product sums of the columns of a matrix of 64-bit whole numbers, as Python's exact ones."""
    low = x.min(axis=0)
    shifted = x.view(np.uint64) - low.view(np.uint64)
    planes = []
    for k in range(int(shifted.max()).bit_length()):
        bits = np.ascontiguousarray(((shifted >> np.uint64(k)) & np.uint64(1)).astype(np.uint8).T)
        packed = np.packbits(np.pad(bits, ((0, 0), (0, -len(x) % _WORD))), axis=1)
        planes.append(np.ascontiguousarray(packed).view(np.uint64))
    size = x.shape[1]
    sums, products = np.zeros(size, object), np.zeros((size, size), object)
    for k, plane in enumerate(planes):
        sums += np.bitwise_count(plane).sum(axis=1, dtype=np.int64).astype(object) << k
    for weight in range(2 * len(planes) - 1):
        both = np.zeros((size, size), np.int64)
        for k in range(max(0, weight - len(planes) + 1), min(weight, len(planes) - 1) + 1):
            for i in range(size):
                both[i] += np.bitwise_count(planes[k][i] & planes[weight - k]).sum(axis=1, dtype=np.int64)
        products += both.astype(object) << weight
    low = low.astype(object)
    products += np.outer(low, sums) + np.outer(sums, low) + len(x) * np.outer(low, low)
    return sums + len(x) * low, products


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of one task: product sums at (a, b) with a <= b, sums at (a, -1), the number of rows at (-1, -1)."""
    rows, sums, products = 0, 0, 0
    for batch in batches:
        x = _matrix(batch.column("x"))
        for at in range(0, len(x), BLOCK_ROWS):
            more = scatter(np.ascontiguousarray(x[at : at + BLOCK_ROWS]))
            rows, sums, products = rows + len(x[at : at + BLOCK_ROWS]), sums + more[0], products + more[1]
    if rows:
        a, b = np.triu_indices(len(sums))
        size = range(len(sums))
        columns = [-1, *size, *a.tolist()], [-1, *[-1 for _ in size], *b.tolist()], [rows, *sums, *products[a, b]]
        kinds = pa.int32(), pa.int32(), pa.decimal128(38, 0)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["a", "b", "total"])


class Whitening:
    """Sizes, sums, components (one per row) and eigenvalues of a list of vectors."""

    def __init__(self, rows: int, sums: np.ndarray, products: np.ndarray, components: int):
        self.rows, self.sums = rows, sums
        covariance = ((rows * products - np.outer(sums, sums)) / rows**2).astype(float)
        values, vectors = np.linalg.eigh(covariance)
        order = np.argsort(-values)[:components]
        self.values, self.vectors = values[order], vectors[:, order].T
        self.whole = float(np.trace(covariance))
        self.usable = self.values > self.whole * LEAST_SHARE

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened components of the rows of `x`; NaN where all vectors agree."""
        with np.errstate(divide="ignore", invalid="ignore"):
            scale = np.where(self.usable, 1 / np.sqrt(np.abs(self.values)), np.nan)
        return (x - (self.sums / self.rows).astype(float)) @ self.vectors.T * scale

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """Squared distance from the mean times the squared number of rows; None beyond 63 bits."""
        farthest = max(abs(int(x.max())), abs(int(x.min()))) * self.rows + max(abs(s) for s in self.sums)
        kind = np.int64 if farthest**2 * x.shape[1] < 1 << 63 else object
        away = x.astype(kind) * self.rows - self.sums.astype(kind)
        return [d if d < 1 << 63 else None for d in (away * away).sum(axis=1).tolist()]


def fit_whitening(fit: DataFrame, components: int) -> Whitening | None:
    """The whitening of the vectors `x`, each row counted; None without rows.

    What reaches the driver is one number for every two dimensions.
    """
    totals = fit.select("x").mapInArrow(_totals, _TOTALS).groupBy("a", "b").agg(F.sum("total").alias("total"))
    found = {(r["a"], r["b"]): int(r["total"]) for r in totals.collect()}
    if not found:
        return None
    size = max(a for a, _ in found) + 1
    sums = np.array([found[a, -1] for a in range(size)], object)
    products = np.array([[found[min(a, b), max(a, b)] for b in range(size)] for a in range(size)], object)
    return Whitening(found[-1, -1], sums, products, components)


def _identity_error(fit: DataFrame, model: Whitening) -> float | None:
    """Largest entry of the whitened vectors' covariance minus the identity."""
    usable = np.flatnonzero(model.usable)
    if not len(usable):
        return None

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                z = model.apply(_matrix(batch.column("x")))[:, usable]
                a, b = np.indices((len(usable), len(usable))).reshape(2, -1)
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in (a, b, (z.T @ z).ravel())], ["a", "b", "total"])

    sums = fit.select("x").mapInArrow(products, "a long, b long, total double").groupBy("a", "b").agg(F.sum("total"))
    return max(abs(total / model.rows - (a == b)) for a, b, total in sums.collect())


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256) -> DataFrame:
    """One row per vector and component: vec_id, component, n, deviation, whitened, explained, identity_error.

    `vectors` needs vec_id and embedding, all of one length.  The fit counts each
    distinct vector once; n is their number.  `deviation` is the squared
    distance from their mean in units of 1/n.  `explained` is the component's
    part of the whole variance, and `identity_error` says how far the whitened
    vectors are from uncorrelated with variance one.

    Unusable vectors (see `scaled_vectors`) have no rows; repeated vec_ids
    have rows each.  A component without variance has `whitened` NULL, and
    all-equal vectors have `explained` NULL.  An empty table gives no rows.
    """
    stage = Stage(vectors.sparkSession, "whitening")
    scaled = scaled_vectors(vectors, scale)
    fit = stage.keep(scaled.select("x").distinct(), "fit")
    model = fit_whitening(fit, components)
    schema = (
        "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    error = _identity_error(fit, model)
    explained = model.values / model.whole if model.whole > 0 else np.full(len(model.values), np.nan)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, each = _matrix(batch.column("x")), len(model.values)
            again = np.repeat(np.arange(len(x)), each)
            columns = [
                batch.column("vec_id").cast(pa.int64()).take(pa.array(again)),
                pa.array(np.tile(np.arange(1, each + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(again), model.rows)),
                pa.array(model.deviation(x), pa.int64()).take(pa.array(again)),
                pa.array(model.apply(x).ravel(), from_pandas=True),
                pa.array(np.tile(explained, len(x)), from_pandas=True),
                pa.array([error] * len(again), pa.float64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in schema.split(", ")])

    return scaled.mapInArrow(apply, schema)
