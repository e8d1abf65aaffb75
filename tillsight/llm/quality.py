"""Text quality by weak supervision: simple rules vote, and their agreement tells how far to trust each.

Rules vote for good, for bad, or abstain. Expectation-maximisation over the
votes on all documents estimates how often each rule votes which way on good
and on bad texts; a document's quality is then its posterior probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import new_output_path, prepare
from .blocks import TextBlock, _range_hashes, mix, split_batch, window_hashes

WINDOW = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_digits")

_CAPITAL, _SYMBOL, _MARK, _DIGIT = (np.isin(np.arange(256), np.frombuffer(chars, dtype=np.uint8)) for chars in (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#*$%&|<>", b"!?", b"0123456789"))


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys equal an earlier one, and which equal any other."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, any_other = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    later[order[1:][same]] = True
    any_other[order[1:][same]] = any_other[order[:-1][same]] = True
    return later, any_other


def measure_block(block: TextBlock) -> dict[str, np.ndarray]:
    """The measures of each text of a block."""
    data, offsets, words = block.data, block.offsets, block.word_offsets
    owner = np.arange(len(block), dtype=np.uint64)

    def count(flags: np.ndarray, bounds: np.ndarray = offsets) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])

    starts, ends = block.spans
    in_word = np.zeros(len(data) + 1, dtype=np.int8)
    in_word[starts] += 1
    np.add.at(in_word, ends, -1)
    in_word = np.cumsum(in_word[:-1], dtype=np.int8).astype(bool)

    breaks = np.unique(np.concatenate([offsets, np.flatnonzero(data == 10) + 1]))
    line_starts = breaks[:-1]
    line_ends = breaks[1:] - (data[breaks[1:] - 1] == 10)
    full = np.searchsorted(starts, line_starts) < np.searchsorted(starts, line_ends)
    line_starts, line_ends = line_starts[full], line_ends[full]
    line_owner = np.searchsorted(offsets, line_starts, side="right") - 1
    keys = mix(_range_hashes(mix(data.astype(np.uint64) + np.uint64(1)), line_starts, line_ends, 0x9E3779B97F4A7C15)
               ^ mix(line_owner.astype(np.uint64) + np.uint64(1)))
    dup_lines = np.bincount(line_owner[_repeated(keys)[0]], minlength=len(block))

    windows = window_hashes(block.word_hashes(), WINDOW)
    word_owner = np.repeat(owner, np.diff(words))
    inside = word_owner[:len(windows)] == word_owner[WINDOW - 1:]
    at = np.flatnonzero(inside)
    repeated = at[_repeated(mix(windows[at] ^ mix(word_owner[at] + np.uint64(1))))[1]]
    covered = np.zeros(len(word_owner) + 1, dtype=np.int64)
    covered[repeated] += 1
    np.add.at(covered, repeated + WINDOW, -1)
    return {
        "n_words": np.diff(words), "word_chars": count(in_word & (data & 0xC0 != 0x80)), "n_symbols": count(_SYMBOL[data]),
        "n_dup_lines": dup_lines, "n_repeat_words": count(np.cumsum(covered[:-1]) > 0, words),
        "n_capitals": count(_CAPITAL[data]), "n_marks": count(_MARK[data]), "n_digits": count(_DIGIT[data]),
    }


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text by its measures; a missing text has no words. Other columns stay."""
    prepare(docs.sparkSession)
    kept = [c for c in docs.columns if c != text and c not in MEASURES]
    schema = T.StructType([docs.schema[c] for c in kept] + [T.StructField(m, T.LongType()) for m in MEASURES])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in split_batch(batch, text):
                found = measure_block(TextBlock(part.column(text)))
                yield pa.RecordBatch.from_arrays([part.column(c) for c in kept] + [
                    pa.array(found[m].astype(np.int64)) for m in MEASURES], names=schema.names)

    return docs.mapInArrow(run, schema)


def _vote(value: Column, good: Column, bad: Column) -> Column:
    return F.when(value.isNull(), "-").when(bad, "0").when(good, "1").otherwise("-")


def rule_votes() -> dict[str, Column]:
    """Each rule's vote from the measures: 1 for good, 0 for bad, - where it abstains."""
    words, chars = F.col("n_words"), F.col("word_chars")
    share = {m: F.try_divide(F.col(m), chars) for m in ("n_symbols", "n_capitals", "n_marks", "n_digits")}
    repeat, mean = F.try_divide(F.col("n_repeat_words"), words), F.try_divide(chars, words)
    tagged = F.try_divide(F.col("n_symbols") + F.col("n_marks"), words)
    other = share["n_symbols"] + share["n_marks"] + share["n_digits"]
    return {
        "length": _vote(words, words >= 50, words < 20),
        "word_length": _vote(mean, mean.between(3, 9), (mean < 2) | (mean > 12)),
        "symbols": _vote(share["n_symbols"], share["n_symbols"] < 0.002, share["n_symbols"] > 0.02),
        "tagged_words": _vote(tagged, tagged < 0.05, tagged > 0.25),
        "plain_characters": _vote(other, other < 0.03, other > 0.1),
        "capitals": _vote(share["n_capitals"], share["n_capitals"] < 0.1, share["n_capitals"] > 0.3),
        "repeated_lines": _vote(words, F.col("n_dup_lines") == 0, F.col("n_dup_lines") >= 3),
        "repeated_words": _vote(repeat, repeat < 0.05, repeat > 0.2),
    }


def posterior(patterns: dict[str, int], steps: int = 50) -> dict[str, float]:
    """The probability that a document with each pattern of votes is good.

    Starts from the majority of votes. Rules are taken as independent given the
    quality. Each is expected to be right more often than wrong: that belief
    weighs as much as votes on a twentieth of the documents.
    """
    if not patterns:
        return {}
    names, n = list(patterns), np.array(list(patterns.values()), dtype=float)
    votes = np.array([["01-".index(v) for v in p] for p in names])
    choice = np.eye(3)[votes]
    good = (1 + (votes == 1).sum(axis=1)) / (2 + (votes < 2).sum(axis=1))
    for _ in range(steps):
        logs = []
        for weight, belief in ((n * good, (0.1, 0.6, 0.3)), (n * (1 - good), (0.6, 0.1, 0.3))):
            chance = np.einsum("p,prv->rv", weight, choice) + (1 + n.sum() / 20) * np.array(belief)
            chance /= chance.sum(axis=1, keepdims=True)
            logs.append(np.einsum("prv,rv->p", choice, np.log(chance)) + np.log(weight.sum() + 1))
        good = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500)))
    return dict(zip(names, good.tolist()))


def score_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text by its measures, the rules' ``votes`` and ``quality``, the probability of a good text.

    The measures are written once to the shared work folder. Only the count of
    each pattern of votes, at most three to the power of the number of rules,
    meets on the driver. Rows keep their number, also where ids repeat. Other
    columns stay, those named like added ones are replaced.
    """
    spark, docs = docs.sparkSession, docs.drop("votes", "quality")
    path = new_output_path(spark, "quality")
    measure(docs, text).withColumn("votes", F.concat(*rule_votes().values())).write.parquet(path)
    rows = spark.read.parquet(path)
    good = posterior({r["votes"]: r["count"] for r in rows.groupBy("votes").count().collect()})
    table = spark.createDataFrame(list(good.items()), "votes string, quality double")
    return rows.join(F.broadcast(table), "votes", "left")
