"""Removal of lines that nearly repeat an earlier one, by an exact set-similarity join.

A line is the set of its distinct runs of five words. All runs are ordered from
rare to common. Two similar sets must share one of their rarest runs, their
prefixes, so only prefixes are joined; lengths and the places of the shared run
rule out most other pairs, and the full sets decide the rest.

Equal lines count as one from the start. Each run first compares all its lines
with the earliest line that has it. Only lines that this leaves without a match
are then compared with the other earlier lines of their runs, so a large group
of similar lines does not yield all its pairs. Python tasks hash and order the
runs of a block of lines at once; everything between lines is a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_output_path, prepare, work_dir
from . import sketch
from .blocks import signed, split_batch
from .near_duplicates import shingle_sets

SIMILARITY = 0.75
CELL_BITS = 14
PACKED_RUNS = 1 << 20


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from split_batch(batch, "line")


def _earliest(part: pa.RecordBatch) -> pa.RecordBatch:
    """Each line of a block once, at its first place."""
    keys = part.column("line_key")
    if pc.count_distinct(keys).as_py() == len(keys):
        return part
    places = dict(zip(("doc", "key", "no"), part.column("place").flatten()))
    order = pc.sort_indices(pa.table({"line": keys} | places), null_placement="at_start",
                            sort_keys=[(name, "ascending") for name in ("line", *places)])
    part = part.take(order)
    keys = part.column("line_key").to_numpy()
    return part.filter(pa.array(np.append(True, keys[1:] != keys[:-1])))


def _rarity(lines: DataFrame) -> Broadcast:
    """How common runs are, by the first bits of their hash: eight steps for each doubling of their number."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(1 << CELL_BITS, dtype=np.int64)
        for part in _blocks(batches):
            n += np.bincount(_cells(shingle_sets(part.column("line"))[0]), minlength=len(n))
        found = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n[found])], names=["cell", "n"])

    found = lines.select("line").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    steps = np.zeros(1 << CELL_BITS, dtype=np.int16)
    steps[found["cell"].to_numpy()] = 8 * np.log2(found["n"].to_numpy()) + 1
    return lines.sparkSession.sparkContext.broadcast(steps)


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _prefixes(lines: pa.Array, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The rarest runs of each line, the line and place in its order of each, and the sizes of all sets."""
    hashes, sizes = shingle_sets(lines)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((hashes, steps[_cells(hashes)], owner))
    places = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    rare = places <= np.repeat(sizes - np.ceil(SIMILARITY * sizes), sizes)
    return hashes[order][rare], owner[rare], places[rare], sizes


def _packed(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Pairs of a run and a line, each once: 32 bits of the run after those that name the chunk, then 32 of the line."""
    runs, lines = map(np.concatenate, zip(*found))
    order = np.argsort(runs)
    runs, lines = runs[order], lines[order].astype(np.uint64)
    chunks = (runs >> np.uint64(64 - sketch.CHUNK_BITS)).astype(np.int64)
    pairs = (runs << np.uint64(sketch.CHUNK_BITS)) >> np.uint64(32) << np.uint64(32) | lines
    starts = np.flatnonzero(np.append(True, chunks[1:] != chunks[:-1]))
    parts = [np.unique(x).tobytes() for x in np.split(pairs, starts[1:])]
    return pa.RecordBatch.from_arrays([pa.array(chunks[starts]), pa.array(parts, pa.binary())], names=["chunk", "found"])


def _shared_runs(chunk: pa.Table) -> pa.Table:
    """The bitmap of a chunk's runs that two lines or more have."""
    pairs = np.unique(np.frombuffer(b"".join(chunk["found"].to_pylist()), dtype=np.uint64))
    runs = pairs >> np.uint64(32)
    return sketch.chunk_of(chunk["chunk"][0].as_py(), runs[1:][runs[1:] == runs[:-1]] >> np.uint64(16))


def _could_match(n: str, i: str, m: str, j: str) -> Column:
    """Length and positional bounds for sets of sizes ``n`` and ``m`` whose first common run has places ``i`` and ``j``."""
    n, i, m, j = map(F.col, (n, i, m, j))
    shared = F.least(n - i, m - j)
    return (F.least(n, m) >= SIMILARITY * F.greatest(n, m)) & (shared * (1 + SIMILARITY) >= SIMILARITY * (n + m) - 1e-6)


def _matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines whose full sets are similar to those of their partners."""
    for part in _blocks(batches):
        (left, n), (right, m) = shingle_sets(part.column("line")), shingle_sets(part.column("other_line"))
        runs, pair = np.concatenate([left, right]), np.concatenate([np.repeat(np.arange(len(x)), x) for x in (n, m)])
        order = np.lexsort((runs, pair))
        runs, pair = runs[order], pair[order]
        shared = np.bincount(pair[1:][(runs[1:] == runs[:-1]) & (pair[1:] == pair[:-1])], minlength=len(n))
        yield part.select(["line_key"]).filter(pa.array(shared >= SIMILARITY * (n + m - shared)))


def _similar(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """The ``line_key`` of pairs whose full sets are similar to those of ``other``."""
    wanted = pairs.select(F.explode(F.array("line_key", "other")).alias("line_key")).distinct()
    texts = lines.where(sketch.has(sketch.seen(wanted), F.col("line_key"))).select("line_key", F.lower("line").alias("line"))
    texts = texts.dropDuplicates(["line_key"]).checkpoint()
    both = pairs.join(texts, "line_key").join(texts.toDF("other", "other_line"), "other")
    return both.select("line_key", "line", "other_line").mapInArrow(_matches, "line_key long").distinct()


def remove_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Take out every line similar to an earlier one, and count them in ``n_removed_lines``.

    Earlier means a smaller document id, or a smaller line number in the same
    document; missing ids come first. Similar means that two lines share three
    quarters of all their runs, without regard to case and spacing. Lines
    without words stay. Rows that repeat both id and text count as one document
    and all keep their first lines. A missing text stays missing. Rows keep
    their number, other columns stay; one named ``n_removed_lines`` is replaced.
    """
    work_dir(prepare(docs.sparkSession))
    cut = _without_repeated_lines(sketch.set_aside(docs, doc_id, text), doc_id, text)
    return sketch.brought_back(cut, docs.columns, "n_removed_lines")


def _without_repeated_lines(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    keyed = docs.withColumn("_key", F.xxhash64(F.col(doc_id), F.col(text)))
    lines = (keyed.select(F.col(doc_id).alias("doc"), "_key", F.posexplode(F.split(F.col(text), "\n")).alias("no", "line"))
             .where(F.col("line").rlike("[^ \t-\r]")).withColumn("line_key", F.xxhash64("line"))
             .withColumn("place", F.struct("doc", "_key", "no")))
    plain = lines.select("line_key", "place", F.lower("line").alias("line"))
    common = _rarity(plain)

    def owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Runs with the lines that have them, in 64 bits each and packed by the runs' first bits."""
        found, size = [], 0
        for part in _blocks(batches):
            runs, owner, *_ = _prefixes(part.column("line"), common.value)
            found.append((runs, (part.column("line_key").to_numpy() >> 32).astype(np.uint32)[owner]))
            size += len(runs)
            if size >= PACKED_RUNS:
                yield _packed(found)
                found, size = [], 0
        if size:
            yield _packed(found)

    # A run matters only if lines that differ have it.
    wanted = sketch.joined(plain.select("line_key", "line").mapInArrow(owners, "chunk long, found binary")
                           .groupBy("chunk").applyInArrow(_shared_runs, "chunk long, bits binary"))

    def entries_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in map(_earliest, _blocks(batches)):
            runs, owner, places, sizes = _prefixes(part.column("line"), common.value)
            at = sketch.marked(wanted.value, runs)
            runs, owner, places = runs[at], owner[at], places[at]
            rows = part.select(["line_key", "place"]).take(pa.array(owner))
            yield pa.RecordBatch.from_arrays([pa.array(signed(runs)), *rows.columns, pa.array(sizes[owner], pa.int32()), pa.array(places, pa.int32())],
                                             names=["run", "line_key", "place", "n", "i"])

    schema = f"run long, line_key long, place {lines.schema['place'].dataType.simpleString()}, n int, i int"
    path = new_output_path(docs.sparkSession, "prefixes")
    in_order = Window.partitionBy("run").orderBy("place")
    (plain.mapInArrow(entries_of, schema).repartition("run").groupBy("run", "line_key")
     .agg(F.min("place").alias("place"), F.first("n").alias("n"), F.first("i").alias("i"))
     .select("run", "line_key", "n", "i", F.row_number().over(in_order).alias("at"),
             *[F.first(c).over(in_order).alias(name) for c, name in (("line_key", "other"), ("n", "m"), ("i", "j"))])
     .where("at > 1").write.parquet(path))
    later = docs.sparkSession.read.parquet(path)  # all lines of a run but its first, which they carry along

    pairs = later.where(_could_match("n", "i", "m", "j")).select("line_key", "other").distinct().checkpoint()
    similar = _similar(pairs, lines).checkpoint()

    left = sketch.without(later.where("at > 2").select("run", "line_key", "at", "n", "i"), similar, F.col("line_key"))
    others = later.select("run", F.col("line_key").alias("other"), F.col("at").alias("before"), F.col("n").alias("m"), F.col("i").alias("j"))
    pairs = left.join(others, "run").where((F.col("before") < F.col("at")) & _could_match("n", "i", "m", "j"))
    similar = similar.union(_similar(pairs.select("line_key", "other").distinct().checkpoint(), lines)).select(
        "line_key", F.lit(None).cast(lines.schema["place"].dataType).alias("first"))

    repeated = lines.groupBy("line_key").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first < last")
    # A similar earlier line removes all copies of a line; without one its first copy stays.
    doomed = repeated.select("line_key", "first").union(similar).checkpoint()
    gone = (lines.where(sketch.has(sketch.seen(doomed.select("line_key")), F.col("line_key"))).select("line_key", "place")
            .join(doomed, "line_key").where(F.col("first").isNull() | (F.col("place") > F.col("first")))
            .groupBy(F.col("place._key").alias("_key")).agg(F.collect_set("place.no").alias("_gone")).checkpoint())

    touched = sketch.has(sketch.seen(gone.select("_key")), F.col("_key"))
    stays = F.filter(F.split(F.col(text), "\n"), lambda line, i: ~F.array_contains("_gone", i))
    cut = keyed.where(touched).join(gone, "_key", "left").withColumn("n_removed_lines", F.coalesce(F.size("_gone"), F.lit(0))).withColumn(
        text, F.when(F.col("_gone").isNull(), F.col(text)).otherwise(F.array_join(stays, "\n")))
    columns = [*docs.columns, "n_removed_lines"]
    return cut.select(columns).union(keyed.where(~touched).withColumn("n_removed_lines", F.lit(0)).select(columns))
