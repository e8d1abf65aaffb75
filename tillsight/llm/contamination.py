"""Benchmark passages inside training texts, found by a prefix-filtered set join.

A text contains a window of an item only if it contains the window's rarest
word. So each item is reduced to the rarest words of its windows, the anchors.
Texts are joined with items on anchors alone, and around each joined place the
words are compared in both directions, which verifies every window exactly.
All steps are column expressions and joins.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import prepare
from . import sketch

WINDOW = 13


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and leave all other letters alone."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def plain_words(text: Column) -> Column:
    """Runs of a to z, digits and characters beyond ASCII, after lower-casing A to Z."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _anchors(items: DataFrame, common: Column, window: int) -> DataFrame:
    """One row per item and anchor: the word, the words before it (nearest first) and those after it."""
    ranked = F.transform("words", lambda w, i: F.struct(F.get(common, sketch.cell(w)).alias("n"), w.alias("word"), i.alias("at")))
    items = items.withColumn("size", F.size("words")).where("size > 0").withColumn("ranked", ranked)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.col("size") - window + 1))
    items = items.withColumn("anchor", F.explode(F.array_distinct(
        F.transform(starts, lambda s: F.array_min(F.slice("ranked", s, window))))))
    at = F.col("anchor.at")
    return items.select(
        "item_id", F.col("anchor.word").alias("word"), F.least("size", F.lit(window)).alias("needed"),
        *_around("words", at, window))


def _around(words: str, at: Column, window: int) -> list[Column]:
    first = F.greatest(F.lit(0), at - (window - 1))
    return [F.reverse(F.slice(words, first + 1, at - first)).alias("left"), F.slice(words, at + 2, window - 1).alias("right")]


def _equal_run(a: Column, b: Column) -> Column:
    """How many leading elements of two arrays are equal."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    end = F.array_position(same, False)
    return F.when(end > 0, end - 1).otherwise(F.size(same)).cast("int")


def find_contamination(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Replace the text of every row by its number of words, the words hit and the items found.

    A window is ``window`` consecutive words of an item, or the whole item if it
    is shorter. ``n_hit`` counts the words of a text that lie in any occurrence
    of a window; ``items`` lists the items with an occurrence. Texts and items
    without words, also missing ones, hit nothing. Rows keep their number, also
    repeated ones; other columns stay, those named like added ones are replaced.
    """
    prepare(docs.sparkSession)
    kept = [c for c in docs.columns if c not in (text, "n_words", "n_hit", "items")]
    docs = docs.select(F.struct(*kept).alias("row"), plain_words(F.col(text)).alias("words"))
    items = items.select(F.col(item_id).alias("item_id"), plain_words(F.col(item_text)).alias("words"))
    # An outer explode saves a filter for empty texts that would split each text once more.
    common = sketch.rarity(docs.select(F.explode_outer("words")))
    anchors = _anchors(items, common, window)
    wanted = sketch.seen(anchors.select("word"))

    found = (docs.withColumn("id", F.monotonically_increasing_id()).withColumn("n_words", F.size("words"))
             .select("*", F.posexplode_outer("words").alias("at", "word"))
             .withColumn("anchor", sketch.has(wanted, F.col("word"))))
    # The first word of each text stays in any case, so that every text has a row. It gets a key of its own
    # unless it may be an anchor; texts without anchors thus spread over all tasks of the join.
    found = found.where(F.col("anchor") | (F.coalesce("at", F.lit(0)) == 0)).select(
        "id", "row", "n_words", "at", F.when(F.col("anchor"), F.col("word")).otherwise(F.concat(F.lit(" "), "id")).alias("word"),
        *_around("words", F.col("at"), window))

    a, b = found.alias("a"), anchors.alias("b")
    joined = a.join(b, F.col("a.word") == F.col("b.word"), "left").select(
        "id", "row", "n_words", "at", "item_id", "needed", _equal_run(F.col("a.left"), F.col("b.left")).alias("before"),
        _equal_run(F.col("a.right"), F.col("b.right")).alias("after"))
    hit = F.col("before") + F.col("after") + 1 >= F.col("needed")
    run = F.when(hit, F.struct((F.col("at") - F.col("before")).alias("start"), (F.col("at") + F.col("after") + 1).alias("end")))
    grouped = joined.groupBy("id").agg(
        F.first("row").alias("row"), F.first("n_words").alias("n_words"), F.collect_set(run).alias("runs"),
        F.collect_set(F.when(hit, F.col("item_id"))).alias("items"))

    def cover(done: Column, run: Column) -> Column:
        fresh = F.greatest(F.lit(0), run["end"] - F.greatest(run["start"], done["end"]))
        return F.struct(F.greatest(done["end"], run["end"]).alias("end"), (done["n"] + fresh).alias("n"))

    covered = F.aggregate(F.array_sort("runs"), F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), cover)["n"]
    return grouped.select("row.*", F.col("n_words").cast("long"), covered.cast("long").alias("n_hit"), "items")


def contaminated(n_hit: str = "n_hit", n_words: str = "n_words") -> Column:
    """Whether at least a twentieth of a text's words, and any at all, come from benchmark items."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))
