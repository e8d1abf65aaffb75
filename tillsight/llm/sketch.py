"""Tables of fixed size, indexed by hash, that tell a scan something about the whole collection.

A table has one cell for each value of a hash and the same size whatever the
data, so every task can hold it. Two keys can share a cell: a table may let a
key pass that it should not, and never stops one that it should let pass. An
exact join or comparison always follows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CELLS = 1 << 14
BITS = 24
PYTHON_BITS = 27
CHUNK_BITS = PYTHON_BITS - 16


def cell(*keys: Column) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(CELLS)).cast("int")


def _place(*keys: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*keys), 64 - BITS)


def _shared(spark: SparkSession, values: np.ndarray) -> Column:
    """The array as a scalar subquery: evaluated once and read in place by every expression."""
    row = pa.table({"cells": pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))})
    return spark.createDataFrame(row).select("cells").scalar()


def seen(keys: DataFrame) -> Column:
    """The rows of ``keys`` as a bitmap of 2 MB; see ``has``."""
    place = _place(*[F.col(c) for c in keys.columns])
    found = (keys.select(F.shiftright(place, 6).alias("at"), F.expr("1L").alias("one"), place.bitwiseAND(F.lit(63)).cast("int").alias("by"))
             .groupBy("at").agg(F.bit_or(F.call_function("shiftleft", "one", "by")).alias("bits")).toArrow())
    values = np.zeros(1 << BITS - 6, dtype=np.int64)
    values[found["at"].to_numpy()] = found["bits"].to_numpy()
    return _shared(keys.sparkSession, values)


def has(bits: Column, *keys: Column) -> Column:
    """Whether a key may be among those given to ``seen``; always true for those that are, false for missing keys."""
    place = _place(*keys)
    word = F.get(bits, F.shiftright(place, 6).cast("int"))
    found = F.call_function("getbit", word, place.bitwiseAND(F.lit(63)).cast("int")) == 1
    return found & keys[0].isNotNull()


def without(df: DataFrame, keys: DataFrame, key: Column) -> DataFrame:
    """The rows of ``df`` whose ``key`` is not in the single column of ``keys``; only rows that may be are shuffled."""
    maybe, named = has(seen(keys), key), keys.toDF("_without")
    return df.where(~maybe).union(df.where(maybe).join(named, key == named["_without"], "left_anti"))


def rarity(keys: DataFrame) -> Column:
    """How common the rows of ``keys`` are, by ``cell``: eight steps for each doubling of their number.

    The array is a constant, so functions that run on the elements of arrays can use it too.
    """
    found = (keys.select(cell(*[F.col(c) for c in keys.columns]).alias("cell")).groupBy("cell")
             .agg(F.count("*").alias("n")).toArrow())
    steps = np.zeros(CELLS, dtype=np.int64)
    steps[found["cell"].to_numpy()] = 8 * np.log2(found["n"].to_numpy()) + 1
    return F.split(F.lit(",".join(map(str, steps.tolist()))), ",").cast("array<long>")


def bitmap(keys: DataFrame) -> Broadcast:
    """Hashes in the single column of ``keys`` as a bitmap of 16 MB for Python tasks; see ``marked``.

    Each task packs the bits of some chunks, so the driver receives the finished bitmap only.
    """
    place = F.shiftrightunsigned(F.col(keys.columns[0]), 64 - PYTHON_BITS)
    places = keys.select(F.shiftright(place, 16).alias("chunk"), place.bitwiseAND(F.lit(65535)).alias("bit")).distinct()

    def pack(chunk: pa.Table) -> pa.Table:
        return chunk_of(chunk["chunk"][0].as_py(), chunk["bit"].to_numpy())

    return joined(places.groupBy("chunk").applyInArrow(pack, "chunk long, bits binary"))


def chunk_of(chunk: int, marks: np.ndarray) -> pa.Table:
    """A part of a ``bitmap`` for Python tasks: hashes that begin with the bits of ``chunk`` and go on with the 16 of a mark."""
    bits = np.zeros(65536, dtype=np.uint8)
    bits[marks] = 1
    return pa.table({"chunk": [chunk], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()])})


def joined(chunks: DataFrame) -> Broadcast:
    """The bitmap that consists of these parts."""
    packed = chunks.toArrow()
    whole = np.zeros((1 << CHUNK_BITS, 8192), dtype=np.uint8)
    for chunk, bits in zip(packed["chunk"].to_pylist(), packed["bits"].to_pylist()):
        whole[chunk] = np.frombuffer(bits, dtype=np.uint8)
    return chunks.sparkSession.sparkContext.broadcast(whole.ravel())


def marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which unsigned hashes may be in a bitmap; those that went in always are."""
    place = hashes >> np.uint64(64 - PYTHON_BITS)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """The columns ``used``, and all others as one struct ``_row``, where no column that an operator adds can clash with them."""
    return docs.select(F.struct(F.lit(0).alias("_"), *[c for c in docs.columns if c not in used]).alias("_row"), *used)


def brought_back(docs: DataFrame, columns: list[str], *added: str) -> DataFrame:
    """``columns`` in their order, as they were before ``set_aside``, and then the columns ``added`` under their own names."""
    aside = docs.schema["_row"].dataType.names
    return docs.select(*[F.col("_row")[c].alias(c) if c in aside else F.col(c) for c in columns if c not in added], *added)
