"""Principal components that turn vectors into uncorrelated ones of unit variance.

The centred vectors form one tall matrix X over all tasks. Its factor R, with
X = QR and orthonormal columns in Q, comes from three passes of shifted Cholesky
QR: a pass solves for the rows of Q so far, adds up their Gram matrix and takes
its Cholesky factor; the factors of all passes multiply to R. The right singular
vectors of R are the components, so their accuracy does not suffer from a
squared condition number. Only matrices of the vectors' length meet on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_output_path, prepare
from .vectors import LIMIT, common_length, grid, matrices, of_length

PASSES = 3
NO_VARIANCE = 1e-20


@dataclass(frozen=True)
class Whitening:
    """Learned from ``n`` different vectors with component sums ``sums``, on a grid of ``steps`` with ``shift`` added.

    Column ``k`` of ``components`` is a unit vector, the one with the
    ``k``-th largest variance; ``explained`` is that variance as a share of all.
    ``identity_error`` is the largest difference between the covariances of the
    whitened vectors and the identity matrix, measured over all of them.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float
    steps: int
    shift: int

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        return (self.n * vectors - self.sums) / self.n @ (self.components / np.sqrt(self.variances))


def _total(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``measure`` over all rows. Tasks send one array each, which a few tasks add up before the driver does."""

    def add(batches: Iterator[pa.RecordBatch], read: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for found in read(batch):
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.astype(kind).tobytes()], pa.binary())], names=["total"])

    def measured(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return map(measure, matrices(batch.column("vector"), pa.int64()))

    def stored(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (np.frombuffer(t, dtype=kind) for t in batch.column("total").to_pylist())

    few = max(1, round(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) ** 0.5))
    parts = rows.mapInArrow(lambda b: add(b, measured), "total binary").repartition(few).mapInArrow(lambda b: add(b, stored), "total binary")
    return sum(np.frombuffer(r.total, dtype=kind) for r in parts.collect())


def _solve(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Q with QR = rows for an upper triangular R, column by column."""
    known = np.empty(rows.shape[::-1])
    for k, column in enumerate(rows.T):
        known[k] = (column - upper[:k, k] @ known[:k]) / upper[k, k]
    return known.T


def fit_whitening(vectors: DataFrame, vector: str = "embedding", most: int = 16, steps: int = 64, shift: int = 0) -> Whitening | None:
    """Learn up to ``most`` components; each different vector on the grid counts once, however often it occurs.

    Vectors that are not usable or have another length than most are not
    learned from. Directions in which the vectors do not differ give no
    component. Without any vector the result is None.
    """
    spark = prepare(vectors.sparkSession)
    length, path = common_length(vectors, vector), new_output_path(spark, "vectors")
    on_grid = F.transform(of_length(F.col(vector), length), lambda c: F.floor(
        steps * F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), c.cast("double")))) + shift)
    vectors.select(on_grid.alias("vector")).where("vector is not null").distinct().write.parquet(path)
    fit = spark.read.schema("vector array<long>").parquet(path)

    sums = _total(fit, lambda x: np.array([len(x), *x.sum(axis=0)]), "<i8")
    if not np.any(sums) or length == 0:
        return None
    n, sums = int(sums[0]), sums[1:]

    factors: list[np.ndarray] = []

    def gram(x: np.ndarray) -> np.ndarray:
        rows = (n * x - sums) / n
        for factor in factors:
            rows = _solve(rows, factor)
        return (rows.T @ rows).ravel()

    whole = np.eye(length)
    for turn in range(PASSES):
        square = _total(fit, gram, "<f8").reshape(length, length)
        slack = 11 * length * ((n + length + 1) * np.trace(square) if turn == 0 else 1)
        square += np.eye(length) * max(slack * np.finfo(float).eps / 2, np.finfo(float).tiny)
        factor = np.linalg.cholesky(square).T
        factors, whole = [*factors, factor], factor @ whole
    _, singular, turned = np.linalg.svd(whole)
    variances = singular ** 2 / n
    kept = np.flatnonzero(variances > NO_VARIANCE * max(variances.sum(), NO_VARIANCE))[:most]
    found = Whitening(n, sums, turned[kept].T, variances[kept], variances[kept] / variances.sum(), 0.0, steps, shift)

    def moments(x: np.ndarray) -> np.ndarray:
        white = found.whiten(x)
        return np.concatenate([(white.T @ white).ravel(), white.sum(axis=0)])

    k = len(kept)
    seen = _total(fit, moments, "<f8") / n
    covariance = seen[:k * k].reshape(k, k) - np.outer(seen[k * k:], seen[k * k:])
    error = float(np.abs(covariance - np.eye(k)).max(initial=0.0))
    return Whitening(n, sums, found.components, found.variances, found.explained, error, steps, shift)


def whiten_vectors(vectors: DataFrame, model: Whitening | None, vector: str = "embedding") -> DataFrame:
    """Add ``whitened``, one number for each component, and ``deviation``, the exact squared distance from the mean times n².

    Both are null for a vector that is not usable or has another length than
    those learned from. Columns with these names are replaced, all others stay.
    """
    kind = "decimal(38,0)"
    if model is None:
        return vectors.withColumns({"whitened": F.lit(None).cast("array<double>"), "deviation": F.lit(None).cast(kind)})

    @F.arrow_udf(f"struct<whitened array<double>, deviation {kind}>")
    def whiten(column: pa.Array) -> pa.Array:
        white, far = [np.zeros(0)], []
        for rows in grid(column.drop_null(), model.steps, model.shift):
            white.append(model.whiten(rows).ravel())
            apart = model.n * rows - model.sums
            small = np.abs(apart).max(initial=0) ** 2.0 * rows.shape[1] < 2.0 ** 62
            far += (np.square(apart) if small else apart.astype(object) ** 2).sum(axis=1).tolist()
        there, missing = column.is_valid().to_numpy(zero_copy_only=False), column.is_null()
        offsets = np.concatenate([[0], np.cumsum(there)]) * len(model.variances)
        place = pa.array(np.cumsum(there) - 1, mask=~there)
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(white)), mask=missing)
        return pa.StructArray.from_arrays([lists, pa.array(far, pa.decimal128(38, 0)).take(place)], names=["whitened", "deviation"])

    done = vectors.withColumn("whitened", whiten(of_length(F.col(vector), len(model.sums))))
    return done.withColumns({"whitened": F.col("whitened.whitened"), "deviation": F.col("whitened.deviation")})
