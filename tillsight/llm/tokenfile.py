"""Token ids of a text collection as directly addressable codes.

Each id is cut into chunks of eight bits. Level ``k`` holds the ``k``-th chunk
of every id that has one, and a bitmap says which of them go on at the next
level. A directory of counts over the bitmap gives the place of an id's next
chunk, so any token can be read without decoding those before it.

A collection is a Parquet table whose files and rows follow the order of the
document ids; each row holds the codes of a few documents. Spark's writers and
readers handle storage, retries and lost executors.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import prepare
from .bpe import ENCODE_BYTES, encoder_for, read_tokenizer
from .blocks import split_batch

DIRECTORY_STEP = 512


class DirectCodes:
    """A sequence of non-negative integers below 2**32 with random access."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        self.levels = levels

    @classmethod
    def of(cls, values: np.ndarray) -> DirectCodes:
        levels, rest = [], values.astype(np.uint32)
        while len(rest) or not levels:
            more = rest > 255
            padded = np.zeros(-(-len(rest) // DIRECTORY_STEP) * DIRECTORY_STEP, dtype=np.uint8)
            padded[:len(rest)] = more
            counts = padded.reshape(-1, DIRECTORY_STEP).sum(axis=1, dtype=np.uint32)
            levels.append((rest.astype(np.uint8), np.packbits(more), (np.cumsum(counts) - counts).astype(np.uint32)))
            rest = rest[more] >> np.uint32(8)
        return cls(levels)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, at: int) -> int:
        value, shift = 0, 0
        for chunks, bits, directory in self.levels:
            value |= int(chunks[at]) << shift
            if not bits[at >> 3] >> (7 - (at & 7)) & 1:
                return value
            block = at // DIRECTORY_STEP
            before = np.unpackbits(bits[block * DIRECTORY_STEP // 8:at // 8 + 1])[:at - block * DIRECTORY_STEP]
            at, shift = int(directory[block]) + int(before.sum()), shift + 8
        raise ValueError("the codes end early")

    def all(self) -> np.ndarray:
        """Every value, decoded level by level from the last."""
        values = np.zeros(0, dtype=np.uint32)
        for chunks, bits, _ in reversed(self.levels):
            here = chunks.astype(np.uint32)
            here[np.unpackbits(bits, count=len(chunks)).astype(bool)] |= values << np.uint32(8)
            values = here
        return values

    def to_bytes(self) -> bytes:
        """The number of levels, then for each its length, chunks, bitmap and directory; little-endian."""
        out = [struct.pack("<B", len(self.levels))]
        for chunks, bits, directory in self.levels:
            out += [struct.pack("<Q", len(chunks)), chunks.tobytes(), bits.tobytes(), directory.astype("<u4").tobytes()]
        return b"".join(out)

    @classmethod
    def from_bytes(cls, data: bytes) -> DirectCodes:
        levels, at = [], 1
        for _ in range(data[0]):
            n, = struct.unpack_from("<Q", data, at)
            parts, at = [], at + 8
            for kind, count in (("u1", n), ("u1", -(-n // 8)), ("<u4", -(-n // DIRECTORY_STEP))):
                parts.append(np.frombuffer(data, dtype=kind, count=count, offset=at))
                at += count * np.dtype(kind).itemsize
            levels.append(tuple(parts))
        return cls(levels)


_FILE = "part int, first long, doc_ids array<long>, sizes array<long>, codes binary"


def write_token_table(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, doc_id: str = "doc_id",
                      text: str = "text") -> None:
    """Encode every whole text, append ``end_id`` to each and write all ids to a new table at ``path``.

    Documents stand in ascending order of their ids, those without an id first;
    rows with equal ids stay separate documents. A missing or empty text has
    only the end id. ``first`` is a row's place among the ids of its part.
    """
    spark = prepare(docs.sparkSession)
    source = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first = encoder_for(source.value, words_only=True), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in split_batch(batch, "text", ENCODE_BYTES):
                ids, sizes = encoder.encode(rows.column("text"))
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                one = [[part], [first], [rows.column("doc_id").to_pylist()], [sizes + 1], [DirectCodes.of(ids).to_bytes()]]
                kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(one, kinds)],
                                                 names=["part", "first", "doc_ids", "sizes", "codes"])
                first += len(ids)

    ordered = (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(encode, _FILE).write.option("compression", "zstd").parquet(path)


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """The table's rows with ``start``: how many ids stand before the row in the whole collection.

    Only one total per part meets in a single task and is sent to all tasks.
    """
    rows = spark.read.schema(_FILE).parquet(path)
    totals = rows.groupBy("part").agg(
        F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n)).alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(starts), "part").select((F.col("before") + F.col("first")).alias("start"), "doc_ids", "sizes", "codes")


def _documents(rows: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, starts, sizes and token ids of each stored row."""
    for start, doc_ids, sizes, codes in zip(*rows.columns):
        sizes = sizes.values.to_numpy(zero_copy_only=False)
        yield doc_ids.values, start.as_py() + np.cumsum(sizes) - sizes, sizes, DirectCodes.from_bytes(codes.as_py()).all()


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: doc_id, start, and token_ids with the end id."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, starts, sizes, ids in _documents(batch):
                offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.array(starts), pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int64()))],
                    names=["doc_id", "start", "token_ids"])

    return read_token_table(spark, path).mapInArrow(decode, "doc_id long, start long, token_ids array<long>")


def document_digests(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: doc_id, start, n_tokens, and the CRC-32 of its ids as little-endian 32-bit integers."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, starts, sizes, ids in _documents(batch):
                data, ends = memoryview(ids.astype("<u4").tobytes()), 4 * np.cumsum(sizes)
                sums = [zlib.crc32(data[a:b]) for a, b in zip(ends - 4 * sizes, ends)]
                yield pa.RecordBatch.from_arrays([doc_ids, pa.array(starts), pa.array(sizes), pa.array(sums, pa.int64())],
                                                 names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return read_token_table(spark, path).mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
