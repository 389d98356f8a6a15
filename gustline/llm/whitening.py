"""Whitening of embeddings: directions of equal variance without correlation, from exact sums."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.tables import load, stage_parquet

#: Entries count in steps of 1/64, moved up so that usual ones are positive.
STEPS, ORIGIN = 64, 1_000_000
#: Steps beyond this are taken as this many, which keeps all sums within 38 digits.
FURTHEST = 2**31


@dataclass(frozen=True)
class Whitening:
    """What is known of the distinct vectors: their number, sums, and principal components.

    ``variances`` fall, and column i of ``components`` is the unit direction of the i-th.
    """

    count: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """``count`` times the distance from the mean, in whole numbers."""
        return self.count * vectors - self.sums

    def whitened(self, vectors: np.ndarray, k: int) -> np.ndarray:
        return (self.centred(vectors) / self.count) @ (self.components[:, :k] / np.sqrt(self.variances[:k]))


def on_grid(embeddings: DataFrame, column: str = "embedding") -> DataFrame:
    """The usable rows with ``column`` as whole steps of 1/64.

    Copies that differ only by rounding noise become equal, and sums over whole numbers are exact
    in any order. Vectors that are null, empty, or hold a null or non-finite entry are dropped.
    """
    finite = F.forall(column, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    far = F.lit(float(FURTHEST))
    steps = F.transform(column, lambda c: F.floor(F.greatest(-far, F.least(far, c.cast("double") * STEPS))) + ORIGIN)
    return embeddings.filter((F.size(column) > 0) & finite).withColumn(column, steps)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _exact_products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` in whole numbers of any size; doubles do where they can't round."""
    largest = int(np.abs(rows).max(initial=0))
    if largest * largest * len(rows) < 2**53:
        return (rows.T.astype(float) @ rows.astype(float)).astype(np.int64).astype(object)
    return rows.T.astype(object) @ rows.astype(object)


def _summed_products(vectors: DataFrame, products: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``products`` over all vectors: each task sends one matrix, Spark adds up its cells."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = products(_matrix(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            i, j = np.triu_indices(len(total))
            values = total[i, j].tolist()
            value = pa.array(values, pa.float64()) if kind == "double" else pa.array(map(Decimal, values), pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), value], ["i", "j", "value"])

    found = vectors.mapInArrow(cells, f"i int, j int, value {kind}").groupBy("i", "j").agg(F.sum("value").alias("value")).collect()
    size = max(r.i for r in found) + 1
    total = np.zeros((size, size), float if kind == "double" else object)
    for r in found:
        total[r.i, r.j] = total[r.j, r.i] = r.value if kind == "double" else int(r.value)
    return total


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``factor`` with ``factor @ factor.T == matrix``; its rows in pivot order form a triangle.

    The largest variance left is taken next. It ends where only rounding noise is left, so the
    factor has as many columns as the matrix has rank.
    """
    size = len(matrix)
    factor, left = np.zeros((size, size)), matrix.diagonal().copy()
    least = size * np.finfo(float).eps * left.max(initial=0)
    taken = np.zeros(size, bool)
    for k in range(size):
        pivot = int(np.argmax(np.where(taken, -np.inf, left)))
        if left[pivot] <= least:
            return factor[:, :k]
        column = (matrix[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(left[pivot])
        factor[:, k] = np.where(taken, 0, column)
        taken[pivot] = True
        left -= factor[:, k] ** 2
    return factor


def one_sided_jacobi(factor: np.ndarray, sweeps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Turn the columns of ``factor`` until all are orthogonal: squared lengths, falling, and unit columns.

    Each sweep meets every pair of columns once, in rounds of disjoint pairs that turn together.
    """
    rank = factor.shape[1]
    columns = np.pad(factor, ((0, 0), (0, rank % 2)))
    seats, exact = np.arange(columns.shape[1]), np.sqrt(len(factor)) * np.finfo(float).eps
    for _ in range(sweeps if rank > 1 else 0):
        turned = False
        for _ in range(len(seats) - 1):
            a, b = seats[: len(seats) // 2], seats[: len(seats) // 2 - 1 : -1]
            left, right = columns[:, a], columns[:, b]
            p, q, shared = (left**2).sum(0), (right**2).sum(0), (left * right).sum(0)
            skew = np.abs(shared) > exact * np.sqrt(p * q)
            turned |= bool(skew.any())
            slope = (q - p) / np.where(skew, 2 * shared, 1)
            tangent = np.where(skew, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope)), 0)
            cosine = 1 / np.hypot(1, tangent)
            columns[:, a], columns[:, b] = cosine * (left - tangent * right), cosine * (right + tangent * left)
            seats = np.concatenate([seats[:1], np.roll(seats[1:], 1)])
        if not turned:
            break
    lengths = (columns**2).sum(0)
    order = np.argsort(-lengths, kind="stable")[:rank]
    units = columns[:, order] / np.sqrt(lengths[order])
    return lengths[order], units * np.where(units[np.abs(units).argmax(0), np.arange(rank)] < 0, -1, 1)


def fit_whitening(distinct: DataFrame) -> Whitening | None:
    """Principal components of whole-number vectors, the only column; None where there are none.

    Products are taken of distances from the rounded mean, so they are small and their sums exact; what
    rounding the mean left over is taken off in whole numbers too. The covariance is thus
    right to the last bit of a double, however the vectors were dealt to tasks.
    """
    name = distinct.columns[0]
    dims = distinct.select(F.posexplode(name)).groupBy("pos").agg(F.count("*").alias("n"), F.sum("col").alias("sum")).orderBy("pos").collect()
    if not dims:
        return None
    if dims[0].n != dims[-1].n:
        raise ValueError("the vectors differ in length")
    n, sums = dims[0].n, np.array([r.sum for r in dims], np.int64)
    near = np.array([round(int(s) / n) for s in sums], np.int64)
    products = _summed_products(distinct, lambda x: _exact_products(x - near), "decimal(38,0)")
    rest = (sums - n * near).astype(object)
    covariance = ((n * products - np.outer(rest, rest)) / n**2).astype(float)
    variances, components = one_sided_jacobi(pivoted_cholesky(covariance))
    return Whitening(n, sums, variances, components, float(covariance.trace()))


def whitened_embeddings(embeddings: DataFrame, column: str = "embedding", k: int = 16) -> DataFrame:
    """The usable rows with ``deviation, whitened, explained, fitted, identity_error`` added.

    ``whitened`` holds up to ``k`` coordinates along the principal components, each of variance one over the
    distinct vectors; ``explained`` is each component's share of the variance. ``deviation``
    is the exact squared distance from the mean, times ``fitted`` squared, where ``fitted`` counts
    the distinct vectors. ``identity_error`` says how far the covariance of the whitened vectors is from
    the identity.

    Copies of a vector count once in the fit, but every row is whitened. There are fewer than ``k`` components where
    the vectors span fewer directions, none where all are equal. Columns of the input whose names
    are taken are replaced. Vectors of different lengths raise ValueError.
    """
    names = ("deviation", "whitened", "explained", "fitted", "identity_error")
    usable = on_grid(embeddings, column).drop(*names)
    distinct = stage_parquet(usable.select(column).distinct(), "distinct-vectors")
    model = fit_whitening(distinct)
    null = [F.lit(None).cast(t).alias(c) for c, t in zip(names, ("decimal(38,0)", "array<double>", "array<double>", "long", "double"))]
    if model is None:
        return usable.select("*", *null)
    k = min(k, len(model.variances))
    error = 0.0
    if k:
        covariance = _summed_products(distinct, lambda x: model.whitened(x, k).T @ model.whitened(x, k), "double") / model.count
        error = float(np.abs(covariance - np.eye(k)).max())

    @F.arrow_udf("deviation decimal(38,0), whitened array<double>")
    def placed(column: pa.Array) -> pa.Array:
        vectors = _matrix(column)
        centred = model.centred(vectors)
        if int(np.abs(centred).max(initial=0)) ** 2 * centred.shape[1] >= 2**63:
            centred = centred.astype(object)
        deviation = pa.array(map(Decimal, (centred**2).sum(1).tolist()), pa.decimal128(38, 0))
        rows = pa.array(list(model.whitened(vectors, k)), pa.list_(pa.float64()))
        return pa.StructArray.from_arrays([deviation, rows], ["deviation", "whitened"])

    shares = (model.variances[:k] / model.total_variance).tolist() if k else []
    return usable.withColumn("_placed", placed(column)).select(
        *usable.columns,
        "_placed.*",
        F.lit(shares).cast("array<double>").alias("explained"),
        F.lit(model.count).cast("long").alias("fitted"),
        F.lit(error).alias("identity_error"),
    )


def whitening_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's coordinates along the first 16 components, one row per component."""
    placed = whitened_embeddings(load(spark, folder, "embeddings"))
    parts = F.posexplode(F.arrays_zip("whitened", "explained"))
    return placed.select("vec_id", "fitted", "deviation", "identity_error", parts.alias("pos", "part")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.col("fitted").alias("n"),
        F.col("deviation").cast("long").alias("deviation"),
        "part.whitened",
        "part.explained",
        "identity_error",
    )
