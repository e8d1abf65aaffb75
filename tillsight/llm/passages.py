"""Removal of passages that stand in more than one place, by seeding and extending matches.

Every window of 35 words is represented by one of its 18-word runs, the one
with the smallest hash. Neighbouring windows mostly share that run, which is
their anchor. Two equal windows have the same anchor, so anchors that occur
twice are the seeds of all repeats.

Places with the same anchor are joined with one of them, their model, and the
match is extended word by word both ways. It is kept if it reaches 35 words,
on either side. A window that the model does not have can only repeat in places
that differ from the model in the same words; such windows meet each other by a
hash of what surrounds the anchor. So every repeat is found, and a passage may
occur in any number of texts without its pairs being formed.

Equal texts take part once. Windows are equal if the hashes of their words are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import new_output_path, prepare, work_dir
from . import sketch
from .blocks import TextBlock, mix, signed, split_batch, window_hashes
from .bpe import copy_ranges

WINDOW = 35
ANCHOR = 18
# A window reaches so many words beyond its anchor, on both sides together.
REACH = WINDOW - ANCHOR
WHOLE = -1


class Anchors:
    """The anchors of a block of texts: their hashes, texts, word positions, and the windows that each stands for."""

    def __init__(self, texts: pa.Array):
        block = TextBlock(texts)
        self.words, self.bounds = block.word_hashes(), block.word_offsets
        owner = np.repeat(np.arange(len(block)), np.diff(self.bounds))
        n = max(0, len(self.words) - WINDOW + 1)
        starts = np.flatnonzero(owner[:n] == owner[WINDOW - 1:]) if n else np.zeros(0, dtype=np.int64)
        runs, picks = window_hashes(self.words, ANCHOR), starts
        if n:
            choices = np.lib.stride_tricks.sliding_window_view(runs, REACH + 1)
            picks = (np.arange(n) + choices.argmin(axis=1))[starts]
        new = np.ones(len(starts), dtype=bool)
        new[1:] = (picks[1:] != picks[:-1]) | (starts[1:] != starts[:-1] + 1)
        first = np.flatnonzero(new)
        self.at = picks[first]
        self.hashes = runs[self.at]
        self.first = starts[first]
        self.count = np.diff(np.append(first, len(starts)))
        self.owner = owner[self.first]

    def surroundings(self, chosen: np.ndarray) -> np.ndarray:
        """For each chosen anchor the codes of the words before and after it that its windows can reach; 0 past the text's ends."""
        steps = np.append(np.arange(-REACH, 0), np.arange(ANCHOR, ANCHOR + REACH))
        places = self.at[chosen, None] + steps
        start, end = (self.bounds[self.owner[chosen] + i][:, None] for i in (0, 1))
        inside = (places >= start) & (places < end)
        codes = (self.words >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        return np.where(inside, codes[np.clip(places, 0, len(codes) - 1)], np.uint32(0))


def _batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], names=list(columns))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from split_batch(batch, "text")


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in _parts(batches):
        hashes, n = np.unique(Anchors(part.column("text")).hashes, return_counts=True)
        yield _batch(anchor=signed(hashes), n=n)


def _codes(column: pa.Array) -> np.ndarray:
    """Surroundings stored as bytes, one row for each place."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint32).reshape(-1, 2 * REACH)


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word ranges in which a place and its model match, and the windows of the place that its model does not have."""
    for batch in batches:
        if not batch.num_rows:
            continue
        here, model = _codes(batch.column("around")), _codes(batch.column("model").field("around"))
        differ = np.ones((len(here), 2 * REACH + 2), dtype=bool)
        differ[:, 1:-1] = (here != model) | (here == 0)
        left, right = differ[:, REACH::-1].argmax(axis=1), differ[:, REACH + 1:].argmax(axis=1)
        long = np.flatnonzero(left + right >= REACH)
        at, other = batch.column("at").to_numpy(), batch.column("model").field("at").to_numpy()
        for keys, places in ((batch.column("text_key"), at), (batch.column("model").field("text_key"), other)):
            yield _batch(text_key=keys.take(pa.array(long)), first=(places - left)[long], end=(places + right)[long] + ANCHOR,
                         window=pa.nulls(len(long), pa.int64()))

        first, count = batch.column("first").to_numpy(), batch.column("count").to_numpy()
        row = np.repeat(np.arange(len(here)), count)
        start = copy_ranges(np.arange(WINDOW), first - at + REACH, count)
        open_ = (start < REACH - left[row]) | (start > right[row])
        row, start = row[open_], start[open_]
        total = np.zeros((len(here), 2 * REACH + 1), dtype=np.uint64)
        powers = np.cumprod(np.full(2 * REACH, 0xD1342543DE82EF95, dtype=np.uint64))
        np.cumsum(mix(here.astype(np.uint64)) * powers, axis=1, out=total[:, 1:])
        anchor = batch.column("anchor").to_numpy().view(np.uint64)[row]
        window = mix(mix(total[row, start + REACH] - total[row, start]) + anchor + start.astype(np.uint64))
        places = (at[row] + start - REACH)
        yield _batch(text_key=batch.column("text_key").take(pa.array(row)), first=places, end=places + WINDOW, window=signed(window))


def repeated_ranges(texts: DataFrame) -> DataFrame:
    """The word ranges of repeated windows, as rows of ``text_key``, ``first`` and ``end``, from different texts with their ``text_key``."""
    spark = texts.sparkSession
    seeds = texts.mapInArrow(_seeds, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1")
    likely = sketch.bitmap(seeds.select("anchor"))

    def places_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            found = Anchors(part.column("text"))
            at = np.flatnonzero(sketch.marked(likely.value, found.hashes))
            around, offset = found.surroundings(at), found.bounds[found.owner[at]]
            yield _batch(anchor=signed(found.hashes[at]), text_key=part.column("text_key").take(pa.array(found.owner[at])),
                         at=found.at[at] - offset, first=found.first[at] - offset, count=found.count[at],
                         around=pa.array([row.tobytes() for row in around], pa.binary()))

    path = new_output_path(spark, "anchors")
    texts.mapInArrow(places_of, "anchor long, text_key long, at long, first long, count long, around binary").write.parquet(path)
    places = spark.read.parquet(path)
    # The model is the place with the smallest key; fetching its words by a join keeps them out of the aggregation.
    place = F.xxhash64("text_key", "at")
    models = places.groupBy("anchor").agg(F.min(place).alias("place"), F.count("*").alias("n")).where("n > 1").drop("n")
    models = (places.withColumn("place", place).join(models, ["anchor", "place"])
              .select("anchor", F.struct("text_key", "at", "around").alias("model")))
    others = places.join(models, "anchor").where("text_key != model.text_key or at != model.at")
    path = new_output_path(spark, "matches")
    others.mapInArrow(_extend, "text_key long, first long, end long, window long").write.parquet(path)
    matches = spark.read.parquet(path)
    again = matches.where("window is not null").groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    columns = "text_key", "first", "end"
    return matches.where("window is null").select(*columns).union(matches.join(again, "window").select(*columns)).distinct()


def _different(texts: DataFrame, copied: DataFrame) -> DataFrame:
    """Every text once, from rows of ``text_key`` and ``text`` and the keys that occur more than once."""
    maybe = sketch.has(sketch.seen(copied), F.col("text_key"))
    path = new_output_path(texts.sparkSession, "copied-texts")
    texts.where(maybe).dropDuplicates(["text_key"]).write.parquet(path)
    return texts.where(~maybe).union(texts.sparkSession.read.parquet(path))


def remove_repeated_passages(docs: DataFrame, text: str = "text") -> DataFrame:
    """Take out every word covered by a window of 35 words that also starts anywhere else.

    All windows are judged on the texts as given, also those within one text, so
    every copy of a passage goes, and of two equal rows nothing is left if they
    have 35 words. The text becomes its remaining words joined by single spaces;
    ``n_words`` and ``n_removed`` count the words before and those taken out.
    Missing and empty texts become empty. Rows keep their number, other columns
    stay; those named like added ones are replaced.
    """
    spark = prepare(docs.sparkSession)
    work_dir(spark)
    kept = [c for c in docs.columns if c not in (text, "n_words", "n_removed")]
    whole = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.select(F.struct(F.lit(0).alias("_"), *kept).alias("row"), whole.alias("text"), F.xxhash64(whole).alias("text_key"))
    texts = keyed.select("text_key", "text")
    copied = texts.groupBy("text_key").agg(F.count("*").alias("n")).where("n > 1").select("text_key").checkpoint()
    ranges = repeated_ranges(_different(texts, copied)).union(copied.select("text_key", F.lit(0), F.lit(WHOLE)))
    path = new_output_path(spark, "repeats")
    ranges.groupBy("text_key").agg(F.collect_list(F.struct("first", "end")).alias("ranges")).write.parquet(path)
    ranges = spark.read.parquet(path)
    touched = sketch.has(sketch.seen(ranges.select("text_key")), F.col("text_key"))
    rows = keyed.where(touched).join(ranges, "text_key", "left").select("row", "text", "ranges")
    rows = rows.union(keyed.where(~touched).select("row", "text", F.lit(None).cast(ranges.schema["ranges"].dataType)))
    rows = rows.select(*[F.col("row")[c].alias(c) for c in kept], F.col("text").alias(text), F.col("ranges.first").alias("_first"),
                       F.col("ranges.end").alias("_end"))
    schema = T.StructType([docs.schema[c] for c in kept] + [T.StructField(text, T.StringType())]
                          + [T.StructField(c, T.LongType()) for c in ("n_words", "n_removed")])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in split_batch(batch, text):
                block = TextBlock(part.column(text))
                bounds, edges = block.word_offsets, np.zeros(len(block.spans[0]) + 1, dtype=np.int64)
                n = np.diff(bounds)
                for column, step in ((len(kept) + 1, 1), (len(kept) + 2, -1)):
                    lists = part.column(column)
                    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
                    places = lists.flatten().to_numpy()
                    whole = np.repeat(np.where(n >= WINDOW, n, 0), sizes)
                    np.add.at(edges, np.where(places == WHOLE, whole, places) + np.repeat(bounds[:-1], sizes), step)
                stays = np.cumsum(edges[:-1]) == 0
                starts, ends = (x[stays] for x in block.spans)
                joined = copy_ranges(np.append(block.data, 32).astype(np.uint8), starts, ends - starts + 1)
                after = np.concatenate([[0], np.cumsum(ends - starts + 1)])
                joined = joined.copy()
                joined[after[1:] - 1] = 32
                left = np.concatenate([[0], np.cumsum(stays)])[bounds]
                data = joined.tobytes()
                texts = [data[after[a]:max(after[a], after[b] - 1)].decode() for a, b in zip(left[:-1], left[1:])]
                values = [pa.array(texts, pa.string()), pa.array(n), pa.array(n - np.diff(left))]
                yield pa.RecordBatch.from_arrays(part.columns[:len(kept)] + values, names=schema.names)

    return rows.mapInArrow(cut, schema)
