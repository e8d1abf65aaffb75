"""Short codes for vectors: each part of a vector is replaced by the index of a similar entry in a small codebook.

Codebooks are trained by Lloyd's rounds over members that stay where they are.
A part of a vector lives with the owner of its entry, the partition of
(position, entry, salt). Owners sum up their members to renew the entries; then
only parts that another entry now fits better move, in the next shuffle. Parts
travel in blocks, one for each position and entry of some thousand vectors.
The salt spreads the members of one entry over many owners.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import prepare, work_dir
from .vectors import common_length, grid, of_length

_BLOCK = "position int, entry int, salt int, moved boolean, n long, sums array<long>, members binary"


@dataclass(frozen=True)
class Codebooks:
    """``entries[p, e]`` is entry ``e`` for part ``p``, in steps of ``1 / steps``; ``length`` is that of the vectors."""

    entries: np.ndarray
    steps: int
    length: int

    def split(self, vectors: np.ndarray) -> np.ndarray:
        """Rows cut into (row, part, component); zeros fill up the last part."""
        parts, _, width = self.entries.shape
        padded = np.zeros((len(vectors), parts * width), dtype=np.int64)
        padded[:, :vectors.shape[1]] = vectors
        return padded.reshape(len(vectors), parts, width)


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point the index of the nearest entry, the lowest among equals, and its squared distance."""
    best, least = np.zeros(len(points), dtype=np.int64), np.zeros(len(points), dtype=np.int64)
    for start in range(0, len(points), 4096):
        part = points[start:start + 4096]
        far = np.zeros((len(part), len(entries)), dtype=np.int64)
        for k in range(points.shape[1]):
            apart = part[:, k, None] - entries[None, :, k]
            apart *= apart
            far += apart
        at = far.argmin(axis=1)
        best[start:start + 4096], least[start:start + 4096] = at, far[np.arange(len(part)), at]
    return best, least


def _blocks(points: np.ndarray, entries: np.ndarray, position: int, salt: int, home: int = -1) -> Iterator[tuple]:
    """One row for each entry that is nearest to some of the points; those of entry ``home`` have not moved."""
    best, _ = nearest(points, entries)
    order = np.argsort(best, kind="stable")
    found, starts = np.unique(best[order], return_index=True)
    for entry, members in zip(found.tolist(), np.split(points[order], starts[1:])):
        yield position, entry, salt, entry != home, len(members), members.sum(axis=0), members.astype("<i4").tobytes()


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.int32(), pa.int32(), pa.bool_(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
    columns = zip(*rows) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)],
                                      names=[field.split()[0] for field in _BLOCK.split(", ")])


def _renewed(books: Codebooks, members: DataFrame) -> Codebooks:
    """Every entry as the mean of its members, rounded down; an entry without members stays. One row per entry comes back."""
    width = books.entries.shape[2]
    sums = members.groupBy("position", "entry").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.get("sums", F.lit(k))) for k in range(width)]).alias("sums"))
    entries = books.entries.copy()
    for position, entry, n, total in sums.collect():
        entries[position, entry] = np.array(total, dtype=np.int64) // n
    return Codebooks(entries, books.steps, books.length)


def train_codebooks(vectors: DataFrame, order: str, vector: str = "embedding", parts: int = 16, entries: int = 64,
                    rounds: int = 2, steps: int = 256) -> Codebooks | None:
    """Learn ``entries`` (256 at most) codebook entries for each of ``parts`` equal parts of the vectors.

    Codebooks start as the parts of the first vectors by column ``order``, which
    should have no equal values; fewer vectors give fewer entries. Vectors that
    are not usable or have another length than most are not learned from. If
    none is left, there are no codebooks and the result is None.
    """
    spark = prepare(vectors.sparkSession)
    work_dir(spark)
    length = common_length(vectors, vector)
    known = vectors.select(F.col(order).alias("at"), of_length(F.col(vector), length).alias("vector")).where("vector is not null")
    first = known.orderBy("at", "vector").limit(entries).select("vector").toArrow()["vector"].combine_chunks()
    if len(first) == 0:
        return None
    width = max(1, -(-length // parts))
    books = Codebooks(np.zeros((parts, len(first), width), dtype=np.int64), steps, length)
    books = Codebooks(np.concatenate([books.split(x) for x in grid(first, steps)]).swapaxes(0, 1).copy(), steps, length)
    salts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = TaskContext.get().partitionId()
        for batch in batches:
            for rows in grid(batch.column("vector"), steps):
                salt, cut = salt + 1, books.split(rows)
                yield _batch([b for p in range(parts) for b in _blocks(cut[:, p], books.entries[p], p, salt % salts)])

    def settle(members: DataFrame) -> DataFrame:
        return members.repartition("position", "entry", "salt")

    def review(books: Codebooks):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                for position, entry, salt, members in zip(*(batch.column(c).to_pylist() for c in ("position", "entry", "salt", "members"))):
                    points = np.frombuffer(members, dtype="<i4").reshape(-1, width).astype(np.int64)
                    rows += _blocks(points, books.entries[position], position, salt, entry)
                yield _batch(rows)
        return run

    members = settle(known.select("vector").mapInArrow(place, _BLOCK)).checkpoint()
    for left in reversed(range(rounds)):
        books = _renewed(books, members)
        if left:
            seen = members.mapInArrow(review(books), _BLOCK).checkpoint()
            members = seen.where("not moved").union(settle(seen.where("moved")))
    return books


def encode_vectors(vectors: DataFrame, books: Codebooks | None, vector: str = "embedding") -> DataFrame:
    """Add ``code``, one byte for each part, and ``error``, the squared distance from the entries in steps.

    Both are null if the vector is not usable, has another length than the
    codebooks or there are no codebooks. Columns with these names are replaced,
    all others stay.
    """
    if books is None:
        return vectors.withColumns({"code": F.lit(None).cast("binary"), "error": F.lit(None).cast("long")})

    @F.arrow_udf("struct<code binary, error long>")
    def encode(column: pa.Array) -> pa.Array:
        codes, errors = [], []
        for rows in grid(column.drop_null(), books.steps):
            found = [nearest(points, entries) for points, entries in zip(books.split(rows).swapaxes(0, 1), books.entries)]
            codes += [row.tobytes() for row in np.stack([best for best, _ in found], axis=1).astype(np.uint8)]
            errors.append(sum(far for _, far in found))
        place = pa.array(np.cumsum(column.is_valid().to_numpy(zero_copy_only=False)) - 1, mask=column.is_null().to_numpy(zero_copy_only=False))
        errors = np.concatenate(errors) if errors else np.zeros(0, dtype=np.int64)
        return pa.StructArray.from_arrays([pa.array(codes, pa.binary()).take(place), pa.array(errors, pa.int64()).take(place)],
                                          names=["code", "error"])

    coded = vectors.withColumn("code", encode(of_length(F.col(vector), books.length)))
    return coded.withColumns({"code": F.col("code.code"), "error": F.col("code.error")})


def decode_vectors(coded: DataFrame, books: Codebooks, code: str = "code") -> DataFrame:
    """Add ``decoded``: for each code the vector at the middle of its entries' steps; null for a missing code."""

    @F.arrow_udf("array<double>")
    def decode(column: pa.Array) -> pa.Array:
        parts = len(books.entries)
        codes = np.frombuffer(b"".join(column.drop_null().to_pylist()), dtype=np.uint8).reshape(-1, parts)
        values = (books.entries[np.arange(parts), codes].reshape(len(codes), -1)[:, :books.length] + 0.5) / books.steps
        offsets = np.concatenate([[0], np.cumsum(column.is_valid().to_numpy(zero_copy_only=False))]) * books.length
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.ravel()), mask=column.is_null())

    return coded.withColumn("decoded", decode(F.col(code)))
