"""Groups of near-duplicate texts by b-bit MinHash, confirmed on full shingle sets.

A text is the set of its distinct runs of five words. Texts whose smallest
hashes agree throughout a band are candidates. Two low bits of every smallest
hash, packed into four integers, estimate the similarity of a candidate pair by
counting bits, with the chance of equal bits taken out. A small map of the cells
that a set's hashes fall in bounds how much two sets differ at least. Pairs that
pass both are compared on their full sets.

Equal sets are one node from the start, so exact copies cost nothing more.
Within a band's bucket every node is first compared with one hub only: the node
that meets most others in all its buckets. Of many edited copies of a text that
is the one closest to the original, to which every copy is at least as similar
as to the other copies. Nodes still in another component than their hub are then
compared with the rest of the bucket, unless too few of their shingles occur
elsewhere: no pair that could still join two components is left out, and a large
group of copies never yields all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import new_output_path, prepare, work_dir
from . import sketch
from .blocks import TextBlock, mix, range_hashes, signed, split_batch, window_hashes

SHINGLE = 5
BANDS, ROWS = 32, 4
HASHES = BANDS * ROWS
BITS = 2
# Over four standard deviations of the estimate at the threshold, for 128 hashes of two bits.
ESTIMATE_MARGIN = 0.2
CELL_BITS = 11

_SEEDS = np.random.Generator(np.random.PCG64(7)).integers(1, 2**32, (2, HASHES), dtype=np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of all texts in one array, and the size of each set."""
    block = TextBlock(texts, lower=True)
    words, bounds = block.word_hashes(), block.word_offsets
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(block)), sizes)
    windows = window_hashes(words, SHINGLE)
    inside = owner[:len(windows)] == owner[SHINGLE - 1:]
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE))
    owner = np.concatenate([owner[:len(windows)][inside], short])
    hashes = np.concatenate([windows[inside], range_hashes(words, bounds[short], bounds[short + 1])])
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[fresh], np.bincount(owner[fresh], minlength=len(block))


def _set_ids(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One id for each non-empty set, equal for equal sets."""
    return mix(np.add.reduceat(mix(hashes), np.cumsum(sizes) - sizes) + sizes.astype(np.uint64))


def _signatures(hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Set id, band keys, and packed low bits followed by the map of cells, for each non-empty set."""
    first = np.cumsum(sizes) - sizes
    folded = (hashes ^ (hashes >> np.uint64(32))).astype(np.uint32)
    least = np.stack([np.minimum.reduceat(folded * a + b, first) for a, b in _SEEDS.T], axis=1)
    mixed = mix(least.astype(np.uint64) + (np.arange(HASHES, dtype=np.uint64) << np.uint64(32)))
    keys = mix(np.add.reduce(mixed.reshape(-1, BANDS, ROWS) * np.array([1, 3, 5, 7], dtype=np.uint64), axis=2))
    low = (mixed & np.uint64(2**BITS - 1)).reshape(-1, HASHES * BITS // 64, 64 // BITS)
    packed = np.bitwise_or.reduce(low << np.arange(0, 64, BITS, dtype=np.uint64), axis=2)
    cells = np.zeros((len(sizes), 1 << CELL_BITS), dtype=bool)
    cells[np.repeat(np.arange(len(sizes)), sizes), hashes >> np.uint64(64 - CELL_BITS)] = True
    cells = np.packbits(cells, axis=1, bitorder="little").view(np.int64)
    return signed(_set_ids(hashes, sizes)), signed(keys), np.concatenate([signed(packed), cells], axis=1)


_SIGNED = "doc_id long, text_key long, n_shingles long, set_id long, bands array<long>, bits array<long>"


def _lists(values: np.ndarray, rows: np.ndarray, n: int) -> pa.Array:
    """One list per row; rows without a value get an empty list."""
    sizes = np.zeros(n, dtype=np.int64)
    sizes[rows] = values.shape[1]
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values.ravel()))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in split_batch(batch, "text"):
            hashes, sizes = shingle_sets(part.column("text"))
            filled = np.flatnonzero(sizes)
            found = _signatures(hashes, sizes[filled]) if len(filled) else (np.zeros(0, np.int64), *[np.zeros((0, 1), np.int64)] * 2)
            ids = np.zeros(len(sizes), dtype=np.int64)
            ids[filled] = found[0]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_key"), pa.array(sizes, pa.int64()), pa.array(ids, mask=sizes == 0),
                 _lists(found[1], filled, len(sizes)), _lists(found[2], filled, len(sizes))],
                names=["doc_id", "text_key", "n_shingles", "set_id", "bands", "bits"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in split_batch(batch, "text"):
            hashes, sizes = shingle_sets(part.column("text"))
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
            yield pa.RecordBatch.from_arrays([part.column("set_id"), pa.ListArray.from_arrays(offsets, pa.array(signed(hashes)))],
                                             names=["set_id", "shingles"])


def estimate(a: Column, b: Column) -> Column:
    """The Jaccard similarity that two packed signatures suggest, without the share of bits equal by chance."""
    low = int("01" * (64 // BITS), 2)

    def unequal(i: int) -> Column:
        differs = F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))
        return F.bit_count(differs.bitwiseOR(F.shiftrightunsigned(differs, 1)).bitwiseAND(F.lit(low)))

    equal = 1 - sum(unequal(i) for i in range(HASHES * BITS // 64)) / HASHES
    return (equal - 2**-BITS) / (1 - 2**-BITS)


def least_difference(a: Column, b: Column) -> Column:
    """How many shingles at least only one of two sets has: a cell that one of them leaves empty holds such a shingle."""
    first = HASHES * BITS // 64
    return sum(F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))) for i in range(first, first + (1 << CELL_BITS) // 64))


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, from links ``a``-``b``.

    Alternates two steps that connect every node's neighbours with the smallest
    of them, until only stars are left. Minima are combined before the shuffle,
    so a node may have any number of links.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    before = None
    while (now := state(links)) != before:
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        small = links.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                                                F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        links = small.select("e.*").where("a > b").distinct().checkpoint()
    return links.select(F.col("a").alias("set_id"), F.col("b").alias("component"))


def _full_sets(ids: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``shingles`` of every ``set_id`` in ``ids``."""
    wanted = ids.distinct().join(nodes.select("set_id", "text_key"), "set_id").checkpoint()
    texts = texts.where(sketch.has(sketch.seen(wanted.select("text_key")), F.col("text_key")))
    found = texts.join(wanted, "text_key").dropDuplicates(["set_id"]).select("set_id", "text")
    return found.mapInArrow(_sets, "set_id long, shingles array<long>").checkpoint()


def _in_common(ids: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """For every ``set_id`` in ``ids`` how many of its shingles any other set has too, as ``common``; sets without one are left out."""
    own = _full_sets(ids, nodes, texts).select("set_id", F.explode("shingles").alias("shingle"))
    wanted = sketch.bitmap(own.select("shingle"))

    def owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The least and greatest set with each wanted shingle, so that copies in a block give one row."""
        for batch in batches:
            for part in split_batch(batch, "text"):
                hashes, sizes = shingle_sets(part.column("text"))
                sizes = sizes[sizes > 0]
                if not len(sizes):
                    continue
                at = sketch.marked(wanted.value, hashes)
                owner, hashes = signed(np.repeat(_set_ids(hashes, sizes), sizes))[at], hashes[at]
                order = np.lexsort((owner, hashes))
                owner, hashes = owner[order], hashes[order]
                edge = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)])
                last = np.append(edge[1:], len(hashes))[:len(edge)] - 1
                yield pa.RecordBatch.from_arrays([pa.array(signed(hashes[edge])), pa.array(owner[edge]), pa.array(owner[last])],
                                                 names=["shingle", "low", "high"])

    shared = (texts.select("text").mapInArrow(owners, "shingle long, low long, high long").groupBy("shingle")
              .agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low != high").select("shingle"))
    return own.join(shared, "shingle").groupBy("set_id").agg(F.count("*").alias("common"))


def _confirmed(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full shingle sets are similar enough."""
    sets = _full_sets(pairs.select(F.explode(F.array("a", "b")).alias("set_id")), nodes, texts)
    both = (pairs.join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("y")), "b"))
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """For every row its id, ``n_shingles`` and ``component_id``, the smallest id among its near duplicates.

    ``text_key`` is a hash of the text, ``first`` marks the row with the smallest id (and then key) of its group.

    Two texts are linked if their sets share at least ``percent`` of all their
    shingles; groups follow links of links. A text of fewer than five words is
    one shingle. A text without words has none and is linked with nothing.
    Repeated rows stay and fall into one group; ids are ignored in comparisons.
    A pair right at the threshold is missed about once in 50,000 cases.
    """
    spark = prepare(docs.sparkSession)
    work_dir(spark)
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_key"))
    path = new_output_path(spark, "signatures")
    texts.mapInArrow(_sign, _SIGNED).write.parquet(path)
    rows = spark.read.parquet(path)

    nodes = rows.where("set_id is not null").dropDuplicates(["set_id"]).select(
        "set_id", "text_key", "n_shingles", "bands", "bits").checkpoint()
    places = nodes.select("set_id", F.explode("bands").alias("band"))
    sizes = places.groupBy("band").agg(F.count("*").alias("met")).where("met > 1")
    buckets = places.join(sizes, "band").checkpoint()
    known = buckets.groupBy("set_id").agg(F.sum("met").alias("met"))
    hubs = buckets.drop("met").join(known, "set_id").groupBy("band").agg(F.max(F.struct("met", "set_id"))["set_id"].alias("hub"))
    buckets = buckets.drop("met").join(hubs, "band").checkpoint()
    bits = nodes.select("set_id", "bits", "n_shingles")
    # Sets of n and m shingles that are similar share at least this part of n + m.
    share = percent / (100 + percent)

    def alike(x: str, n: str, y: str, m: str) -> Column:
        differ = least_difference(F.col(x), F.col(y)) <= (1 - 2 * share) * (F.col(n) + F.col(m)) + 1e-6
        return (estimate(F.col(x), F.col(y)) >= percent / 100 - ESTIMATE_MARGIN) & differ

    pairs = buckets.where("set_id != hub").select(F.col("set_id").alias("a"), F.col("hub").alias("b")).distinct()
    pairs = (pairs.join(bits.toDF("a", "x", "n"), "a").join(bits.toDF("b", "y", "m"), "b").where(alike("x", "n", "y", "m")).select("a", "b").checkpoint())
    links = _confirmed(pairs, nodes, texts, percent).checkpoint()

    labels = components(links)
    placed = (buckets.join(labels, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
              .join(labels.toDF("hub", "hub_component"), "hub", "left")
              .withColumn("hub_component", F.coalesce("hub_component", "hub")).join(bits, "set_id"))
    apart = placed.where("component != hub_component").select(
        "band", F.col("set_id").alias("a"), F.col("component").alias("ca"), F.col("bits").alias("x"), F.col("n_shingles").alias("n")).checkpoint()

    common = _in_common(apart.select(F.col("a").alias("set_id")), nodes, texts).withColumnRenamed("set_id", "a")
    apart = apart.join(common, "a").where(100 * F.col("common") >= percent * F.col("n"))
    others = placed.where("set_id != hub").select(
        "band", F.col("set_id").alias("b"), F.col("component").alias("cb"), F.col("bits").alias("y"), F.col("n_shingles").alias("m"))
    possible = F.least("common", "m") >= share * (F.col("n") + F.col("m")) - 1e-6
    pairs = apart.join(others, "band").where((F.col("ca") != F.col("cb")) & possible & alike("x", "n", "y", "m"))
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    labels = components(links.union(_confirmed(pairs, nodes, texts, percent)))

    known = rows.where("set_id is not null").join(labels, "set_id", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("component", "set_id").alias("component"))
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    first = known.groupBy("component").agg(F.min("doc_id").alias("component_id"), F.min(rank).alias("first"))
    grouped = known.join(first, "component").select("doc_id", "text_key", "n_shingles", "component_id", (rank == F.col("first")).alias("first"))
    return grouped.union(rows.where("set_id is null").select("doc_id", "text_key", "n_shingles", "doc_id", F.lit(True)))


def keep_first_of_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of near duplicates: that with the smallest id, and of rows with equal ids and texts any one.

    Texts without words all stay, also missing ones. Columns stay as they are.
    """
    groups = near_duplicate_groups(docs, doc_id, text).withColumn("_drop", F.xxhash64("doc_id", "text_key")).checkpoint()
    key = F.xxhash64(F.col(doc_id).cast("long"), F.xxhash64(text))
    docs = sketch.without(docs, groups.where("not first").select("_drop").distinct(), key)
    again = groups.where("first and n_shingles > 0").groupBy("_drop").agg(F.count("*").alias("n")).where("n > 1")
    repeated = sketch.has(sketch.seen(again.select("_drop")), key) & F.col(text).rlike("[^ \\t-\\r]")
    repeated = F.coalesce(repeated, F.lit(False))
    return docs.where(~repeated).union(docs.where(repeated).dropDuplicates([doc_id, text]))
