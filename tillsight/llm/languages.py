"""Language shares of texts by expectation-maximisation over byte n-grams.

Training counts hashed byte trigrams per language. A text is then a mixture:
EM finds the share of each language that explains its trigrams best, and a
penalty on the likelihood decides how many languages the text really has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import prepare
from .blocks import TextBlock, split_batch

BUCKETS = 1 << 16
UNKNOWN = "und"
BLOCK_BYTES = 1 << 18


def _trigrams(block: TextBlock) -> np.ndarray:
    """A bucket for the trigram that starts at each byte; past a text's end stands a space."""
    padded = np.concatenate([block.data, [32, 32]]).astype(np.uint32)
    second, third = padded[1:-1].copy(), padded[2:].copy()
    ends = block.offsets[1:][np.diff(block.offsets) > 0]
    second[ends - 1] = 32
    third[ends - 1] = 32
    long_ends = block.offsets[1:][np.diff(block.offsets) > 1]
    third[long_ends - 2] = 32
    code = (padded[:-2] << np.uint32(16) | second << np.uint32(8) | third) * np.uint32(2654435761)
    return code >> np.uint32(16)


class LanguageModel:
    """Log probabilities of every trigram bucket in each language."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        smoothed = counts + 0.5
        self.chances = (smoothed / smoothed.sum(axis=1, keepdims=True)).astype(np.float32)

    def shares(self, texts: pa.Array, steps: int = 6) -> np.ndarray:
        """For each text (column) the share of every language (row); languages outside the chosen set have none."""
        block, n_languages = TextBlock(texts, lower=True), len(self.languages)
        shares = np.full((n_languages, len(block)), 1 / max(1, n_languages))
        if not len(block.data) or not n_languages:
            return shares
        sizes = np.diff(block.offsets)
        filled = np.flatnonzero(sizes)
        first, sizes = block.offsets[:-1][filled], sizes[filled]
        chances = self.chances[:, _trigrams(block)]

        def totals(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, first, axis=-1)

        def spread(shares: np.ndarray) -> np.ndarray:
            return np.repeat(shares.astype(np.float32), sizes, axis=1)

        def fit(shares: np.ndarray, steps: int) -> np.ndarray:
            for _ in range(steps):
                parts = chances * spread(shares)
                parts /= parts.sum(axis=0)
                shares = totals(parts) / sizes
            return shares

        singles = totals(np.log(chances)) / 3  # each byte lies in three trigrams
        best, score = np.eye(n_languages)[:, singles.argmax(axis=0)], singles.max(axis=0)
        full = fit(shares[:, filled], steps)
        order = np.argsort(-full, axis=0, kind="stable")
        for size in range(2, n_languages + 1):
            kept = full.copy()
            np.put_along_axis(kept, order[size:], 0, axis=0)
            kept = fit(kept / kept.sum(axis=0), 1)
            fits = totals(np.log((chances * spread(kept)).sum(axis=0))) / 3
            penalised = fits - (size - 1) * 3 * np.log(sizes + 1)
            better = penalised > score
            best[:, better], score[better] = kept[:, better], penalised[better]
        shares[:, filled] = best
        return shares


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", max_rows: int = 20_000) -> LanguageModel:
    """Count trigrams per language over a sample of labelled texts.

    The sample holds about ``max_rows`` texts of each language, picked by a hash
    of the text. Rows without text or language are ignored; without any rows
    the model knows no language.
    """
    prepare(docs.sparkSession)
    docs = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, BUCKETS)))
    cells = 1 << 20
    limits = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(cells, cells * max_rows // n + 1))])
    sample = docs.where(F.pmod(F.xxhash64("text"), F.lit(cells)) < limits[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in split_batch(batch, "text"):
                langs = part.column("lang").to_numpy(zero_copy_only=False)
                block = TextBlock(part.column("text"), lower=True)
                grams, owners = _trigrams(block), np.repeat(langs, np.diff(block.offsets))
                for name in set(langs):
                    found[name] = found.get(name, 0) + np.bincount(grams[owners == name], minlength=BUCKETS)
        for name, counts in found.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at, pa.int32()),
                                              pa.array(counts[at], pa.int64())], names=["lang", "bucket", "n"])

    languages = sorted(sizes)
    rows = (sample.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket")
            .agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros((len(languages), BUCKETS))
    column = {name: i for i, name in enumerate(languages)}
    at = [column[name] for name in rows["lang"].to_pylist()]
    counts[at, rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return LanguageModel(languages, counts)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (its share of the text) and ``lang_shares`` to every row.

    The prediction is the language with the largest share. Texts that are
    missing or hold no letter get ``und`` with score 0 and no shares. If the
    model knows no language, all other texts get a null prediction and score.
    Columns with these names are replaced, all others stay.
    """
    spark = prepare(docs.sparkSession)
    sent = spark.sparkContext.broadcast(model)
    added = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                          T.StructField("lang_shares", T.MapType(T.StringType(), T.DoubleType()))])
    kept = [c for c in docs.columns if c not in added.names]
    schema = T.StructType([docs.schema[c] for c in kept] + added.fields)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for batch in batches:
            for part in split_batch(batch, text, BLOCK_BYTES):
                shares = known.shares(part.column(text)).T
                letters = [any(map(str.isalpha, t.as_py() or "")) for t in part.column(text)]
                names, scores, maps = [], [], []
                for row, readable in zip(shares, letters):
                    found = readable and len(row) > 0
                    unread = (None, None) if readable else (UNKNOWN, 0.0)
                    names.append(known.languages[row.argmax()] if found else unread[0])
                    scores.append(min(1.0, float(row.max())) if found else unread[1])
                    maps.append([(known.languages[i], float(row[i])) for i in np.flatnonzero(row)] if found else [])
                values = [pa.array(names, pa.string()), pa.array(scores), pa.array(maps, pa.map_(pa.string(), pa.float64()))]
                yield pa.RecordBatch.from_arrays([part.column(c) for c in kept] + values, names=schema.names)

    return docs.mapInArrow(identify, schema)
