"""Scores texts by a word-pair language model whose pair counts live in log-frequency Bloom filters.

A filter holds each pair once for every step that its count reaches. A count is
read by probing for one step after another until a probe fails. It is rounded
down to a step, and one pair in some 1,500 that never occurred is taken for one
that did. Words have exact counts.

What the model holds grows with the texts it learned from, so no task holds all
of it. It is a table of shards, each with the words and pairs whose hashes begin
alike. Texts are read in blocks: a block asks every shard once for all its
different words and pairs, however often they occur, and gets a byte for each
pair. So frequent words and pairs cost no more than rare ones, and all follow
one rule. Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import new_output_path, prepare
from .blocks import TextBlock, mix, signed, split_batch

# The weight of single words against the followers seen after a word, in occurrences of that word.
MASS = 300
# Bytes of text in a block, and those that a shard learns from.
BLOCK = 1 << 21
SHARD = 1 << 23
END = np.uint64(0x5851F42D4C957F2D)
# 1, 2, 3, 4, 6, 8, 12, ...: two steps for each doubling.
STEPS = np.array(sorted({1} | {a << i for a in (2, 3) for i in range(60)}), dtype=np.int64)


class LogFrequencyFilter:
    """Counts of hashed keys, rounded down to ``STEPS``, in about two bytes for each step of a key."""

    BITS, PROBES = 16, 11

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray) -> LogFrequencyFilter:
        reached = np.searchsorted(STEPS, counts, side="right")
        found = cls(np.zeros(8 * int(cls.BITS * reached.sum() // 8 + 8), dtype=bool))
        for step in range(int(reached.max(initial=0))):
            for place in cls._places(keys[reached > step], step, len(found.bits)):
                found.bits[place] = True
        found.bits = np.packbits(found.bits, bitorder="little")
        return found

    @classmethod
    def _places(cls, keys: np.ndarray, step: int, size: int) -> Iterator[np.ndarray]:
        a = mix(keys + np.uint64((step + 1) << 32))
        b = mix(a) | np.uint64(1)
        for i in range(cls.PROBES):
            yield (a + np.uint64(i) * b) % np.uint64(size)

    def steps(self, keys: np.ndarray) -> np.ndarray:
        """How many steps each key's count reaches; 0 for keys that were not entered."""
        found, left = np.zeros(len(keys), dtype=np.int8), np.arange(len(keys))
        for step in range(len(STEPS) if len(self.bits) else 0):
            there = np.ones(len(left), dtype=bool)
            for place in self._places(keys[left], step, 8 * len(self.bits)):
                there &= (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            left = left[there]
            if not len(left):
                break
            found[left] = step + 1
        return found


@dataclass
class FluencyModel:
    """The path of the table of shards, how many leading bits of a hash name one, and all tokens and different words learned."""

    path: str
    shard_bits: int
    tokens: int
    vocabulary: int


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end token after each text, and the bounds of the texts."""
    block = TextBlock(texts, lower=True)
    bounds = block.word_offsets
    return np.insert(block.word_hashes(), bounds[1:], END), bounds + np.arange(len(bounds))


# The columns that travel between blocks and shards: their integers, and whether they are sorted.
TRAVELLING = {"words": (np.uint64, True), "pairs": (np.uint32, True), "places": (np.uint32, False), "counts": (np.int64, False),
              "word_counts": (np.int32, False), "pair_counts": (np.int32, False), "steps": (np.int8, False)}


def _packed(name: str, values: np.ndarray) -> bytes:
    """Integers as compressed bytes: steps between sorted ones, and bytes of equal weight side by side."""
    kind, ordered = TRAVELLING[name]
    values = values.astype(kind)
    if ordered:
        values = np.diff(values, prepend=kind(0))
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(name: str, data: bytes) -> np.ndarray:
    kind, ordered = TRAVELLING[name]
    planes = np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True), dtype=np.uint8)
    values = np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()
    return np.cumsum(values, dtype=kind) if ordered else values


def _pairs(tokens: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A key for each token that follows another one of its text, and the places of these tokens."""
    follows = np.ones(len(tokens), dtype=bool)
    follows[bounds[:-1]] = False
    at = np.flatnonzero(follows)
    return mix(tokens[at - 1] * np.uint64(3) + mix(tokens[at])), at


def _by_shard(bits: int, *groups: tuple[np.ndarray, dict[str, np.ndarray]]) -> pa.RecordBatch:
    """One row for each shard, from sorted hashes that tell the shard and the columns that belong to them."""
    shards = [(hashes >> np.uint64(63 - bits) >> np.uint64(1)).astype(np.int64) for hashes, _ in groups]
    present = np.unique(np.concatenate(shards))
    columns = {"shard": pa.array(present)}
    for (_, values), owner in zip(groups, shards):
        ends = np.append(np.searchsorted(owner, present), len(owner))
        columns |= {name: pa.array([_packed(name, v[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.binary()) for name, v in values.items()}
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def _short(pairs: np.ndarray, bits: int) -> np.ndarray:
    """The 32 bits of a pair's key after those that name its shard."""
    return (pairs << np.uint64(bits) >> np.uint64(32)).astype(np.uint32)


def _all(table: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    """The values of all rows of a packed column one after another, and where each row begins."""
    rows = [_unpacked(name, data.as_py()) for data in table[name]]
    return np.concatenate([np.zeros(0, dtype=TRAVELLING[name][0]), *rows]), np.append(0, np.cumsum([len(r) for r in rows], dtype=np.int64))


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, at = np.unique(keys, return_inverse=True)
    return found, np.bincount(at, counts, len(found)).astype(np.int64)


def _learn(rows: pa.Table) -> pa.Table:
    words, word_counts, pairs, pair_counts = (_all(rows, c)[0] for c in ("words", "word_counts", "pairs", "pair_counts"))
    words, counts = _summed(words, word_counts)
    pairs = LogFrequencyFilter.of(*_summed(pairs.astype(np.uint64), pair_counts))
    return pa.table({"shard": rows["shard"][:1], "tokens": [int(counts.sum())], "vocabulary": [len(words)], "known": [_packed("words", words)],
                     "counts": [_packed("counts", counts)], "filter": [pairs.bits.tobytes()]})


def train(docs: DataFrame, text: str = "text") -> FluencyModel:
    """Count all words and word pairs of all given texts; missing texts count as empty."""
    spark = prepare(docs.sparkSession)
    docs = docs.select(F.col(text).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = (size // SHARD).bit_length()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in split_batch(batch, "text", BLOCK):
                tokens, bounds = _tokens(part.column("text"))
                words, n = np.unique(tokens, return_counts=True)
                pairs, m = np.unique(_pairs(tokens, bounds)[0], return_counts=True)
                yield _by_shard(bits, (words, {"words": words, "word_counts": n}), (pairs, {"pairs": _short(pairs, bits), "pair_counts": m}))

    counted = docs.mapInArrow(count, "shard long, words binary, word_counts binary, pairs binary, pair_counts binary")
    path = new_output_path(spark, "fluency")
    schema = "shard long, tokens long, vocabulary long, known binary, counts binary, filter binary"
    counted.groupBy("shard").applyInArrow(_learn, schema).write.parquet(path)
    tokens, vocabulary = spark.read.parquet(path).agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "vocabulary")]).first()
    return FluencyModel(path, bits, tokens, vocabulary)


def _answer(asked: pa.Table, model: pa.Table) -> pa.Table:
    """The count of every word and the step of every pair that blocks ask one shard for."""
    (words, word_ends), (pairs, pair_ends) = _all(asked, "words"), _all(asked, "pairs")
    counts, steps = np.zeros(len(words), dtype=np.int64), np.zeros(len(pairs), dtype=np.int8)
    if len(model):
        known, n = _unpacked("words", model["known"][0].as_py()), _unpacked("counts", model["counts"][0].as_py())
        if len(known):
            at = np.minimum(np.searchsorted(known, words), len(known) - 1)
            counts = np.where(known[at] == words, n[at], 0)
        steps = LogFrequencyFilter(np.frombuffer(model["filter"][0].as_py(), dtype=np.uint8)).steps(pairs.astype(np.uint64))
    answers = {name: pa.array([_packed(name, values[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.binary())
               for name, values, ends in (("counts", counts, word_ends), ("steps", steps, pair_ends))}
    return pa.table({"block": asked["block"], "shard": asked["shard"], **answers})


def score_texts(docs: DataFrame, model: FluencyModel, text: str = "text") -> DataFrame:
    """Replace every text by its log10 probabilities under single words and under word pairs.

    Adds ``n_tokens`` (words and one end), ``n_known`` (tokens seen in
    training), ``base_score`` (single words with one added to each count) and
    ``score``: each word's probability after the one before it, from the count
    of the pair and, with the weight of ``MASS`` occurrences, that of the single
    word. A missing text has only its end. Rows keep their number, other columns
    stay, those named like added ones are replaced.
    """
    spark = prepare(docs.sparkSession)
    size, bits = model.tokens + model.vocabulary + 1, model.shard_bits
    added = ("n_tokens", "n_known", "base_score", "score")
    kept = [c for c in docs.columns if c != text and c not in added]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *kept).alias("row"), F.col(text).alias("text"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in split_batch(batch, "text", BLOCK):
                tokens, bounds = _tokens(part.column("text"))
                words, at = np.unique(tokens, return_inverse=True)
                lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in (part.column("row"), pa.array(bounds))]
                yield pa.RecordBatch.from_arrays([*lists, *[pa.array([_packed(*c)]) for c in (("words", words), ("places", at))]],
                                                 names=["rows", "bounds", "words", "places"])

    schema = T.StructType([T.StructField("rows", T.ArrayType(rows.schema["row"].dataType)), T.StructField("bounds", T.ArrayType(T.LongType())),
                           T.StructField("words", T.BinaryType()), T.StructField("places", T.BinaryType())])
    path = new_output_path(spark, "text-blocks")
    rows.mapInArrow(read, schema).withColumn("block", F.monotonically_increasing_id()).write.parquet(path)
    blocks = spark.read.parquet(path)

    def block_tokens(batch: pa.RecordBatch, i: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        words, places = (_unpacked(c, batch.column(c)[i].as_py()) for c in ("words", "places"))
        return words, places, batch.column("bounds")[i].values.to_numpy(), words[places]

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                words, _, bounds, tokens = block_tokens(batch, i)
                pairs = np.unique(_pairs(tokens, bounds)[0])
                found = _by_shard(bits, (words, {"words": words}), (pairs, {"pairs": _short(pairs, bits)}))
                yield found.append_column("block", pa.array(np.full(len(found), batch.column("block")[i].as_py())))

    # Many more texts than the model learned from are spread over copies of its shards.
    copies = 1 + (blocks.count() * BLOCK >> bits) // (2 * SHARD)
    asked = blocks.select("block", "bounds", "words", "places").mapInArrow(ask, "shard long, words binary, pairs binary, block long")
    asked = asked.withColumn("copy", F.pmod("block", F.lit(copies)))
    shards = spark.read.parquet(model.path).withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))))
    answers = asked.groupBy("shard", "copy").cogroup(shards.groupBy("shard", "copy")).applyInArrow(
        _answer, "block long, shard long, counts binary, steps binary")
    answers = answers.groupBy("block").agg(F.collect_list(F.struct("shard", "counts", "steps")).alias("answers"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.append(0, STEPS)
        for batch in batches:
            for i in range(batch.num_rows):
                _, places, bounds, tokens = block_tokens(batch, i)
                found = pa.Table.from_struct_array(batch.column("answers")[i].values).sort_by("shard")
                n = _all(found, "counts")[0][places]
                keys, at = _pairs(tokens, bounds)
                together = sizes[_all(found, "steps")[0]][np.unique(keys, return_inverse=True)[1]]
                single = (n + 1) / size
                chance = single.copy()
                chance[at] = (np.minimum(together, n[at - 1]) + MASS * single[at]) / (n[at - 1] + MASS)
                totals = [np.add.reduceat(x, bounds[:-1]) for x in ((n > 0).astype(np.int64), np.log10(single), np.log10(chance))]
                yield pa.RecordBatch.from_arrays([batch.column("rows")[i].values, pa.array(np.diff(bounds)), *map(pa.array, totals)], names=["row", *added])

    schema = T.StructType([rows.schema["row"]] + [T.StructField(c, T.LongType() if c.startswith("n_") else T.DoubleType()) for c in added])
    return blocks.join(answers, "block").mapInArrow(score, schema).select(*[F.col("row")[c].alias(c) for c in kept], *added)
