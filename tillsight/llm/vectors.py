"""Vectors on an integer grid, so that distances, sums and means over a whole collection are exact.

A vector is usable if it is not null and holds neither null nor non-finite
components. Vectors of a collection should have one length; see ``common_length``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LIMIT = float(1 << 18)
SLICE_BYTES = 4 << 20


def usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < F.lit(float("inf"))))
    return F.coalesce(finite, F.lit(False))


def common_length(vectors: DataFrame, vector: str) -> int:
    """The length that most usable vectors have, the smaller one of equally frequent lengths; 0 if there are none."""
    sizes = vectors.where(usable(F.col(vector))).groupBy(F.size(vector).alias("length")).count()
    first = sizes.orderBy(F.desc("count"), "length").first()
    return first["length"] if first else 0


def of_length(vector: Column, length: int) -> Column:
    """The vector if it is usable and of this length, else null."""
    return F.when(usable(vector) & (F.size(vector) == length), vector)


def matrices(column: pa.Array, kind: pa.DataType) -> Iterator[np.ndarray]:
    """The vectors of a column without nulls as rows of matrices of a few megabytes."""
    length = len(column[0]) if len(column) else 0
    rows = max(1, SLICE_BYTES // (8 * max(1, length)))
    for start in range(0, len(column), rows):
        part = column.slice(start, rows)
        yield part.flatten().cast(kind).to_numpy(zero_copy_only=False).reshape(len(part), length)


def grid(column: pa.Array, steps: int, shift: int = 0) -> Iterator[np.ndarray]:
    """The same with floor(steps * component) + shift; components beyond ``LIMIT`` on either side count as ``LIMIT``."""
    for values in matrices(column, pa.float64()):
        yield np.floor(steps * np.clip(values, -LIMIT, LIMIT)).astype(np.int64) + shift
