"""Runnable jobs over the tables of a data folder: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_output_path
from ..sources.tables import read_table
from . import bpe, contamination, fluency, languages, lines, near_duplicates, passages, personal, quality, tokenfile, vector_codes, whitening
from .vectors import usable


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out(folds: int) -> Column:
    """Whether a document belongs to the fold that models never learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 2, F.lit(False))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans, and a digest of the plainly matched ones."""
    found = personal.find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    found = found.select("doc_id", "personal_data", F.filter("personal_data", lambda s: s["plain"]).alias("plain"))

    def count(kind: str) -> Column:
        return F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(personal.span_codes(F.col("plain")), 256).alias("base_sha256"),
                        personal.span_codes(F.col("personal_data")).alias("spans"))


def token_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids as directly addressable codes and report each document as read back."""
    path = new_output_path(spark, "tokens")
    tokenfile.write_token_table(read_table(spark, data_dir, "documents"), path, _tokenizer("word_bpe_49k.json"), end_id=2)
    return tokenfile.document_digests(spark, path)


def byte_pair_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode it again, and report token counts with digests of ids and text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    path = _tokenizer("byte_bpe_50k.json")
    coded = bpe.decode_ids(bpe.encode_texts(docs, path).drop("text"), path)
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", _held_out(4).alias("held_out"))
    model = languages.fit_languages(docs.where("not held_out"))
    found = languages.identify_languages(docs.select("doc_id", "text", "held_out"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether to keep it: hard limits first, then the rules' weighted vote."""
    found = quality.score_quality(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the words that repeat benchmark passages, the items they come from, and a verdict."""
    found = contamination.find_contamination(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                                             read_table(spark, data_dir, "benchmark"))
    items = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), contamination.contaminated().alias("contaminated"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document; the one with the smallest id is kept."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id").withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document repeat a passage found elsewhere, and a digest of the words that stay."""
    cleaned = passages.remove_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probabilities of every document under models learned outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", _held_out(7).alias("held_out"))
    model = fluency.train(docs.where("not held_out"))
    return fluency.score_texts(docs, model).withColumn("train_tokens", F.lit(model.tokens).cast("long"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that nearly repeat an earlier line of the collection."""
    return lines.remove_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 16-byte code for every usable embedding, the error it makes, and the error of its label's embeddings in all."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label").where(usable(F.col("embedding")))
    books = vector_codes.train_codebooks(vectors, order="vec_id")
    path = new_output_path(spark, "codes")
    vector_codes.encode_vectors(vectors, books).drop("embedding").write.parquet(path)
    coded = spark.read.parquet(path)
    # Read back, the totals have a known size, by which the join is planned.
    coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")).write.parquet(f"{path}-labels")
    found = coded.join(spark.read.parquet(f"{path}-labels"), F.col("label").eqNullSafe(F.col("of")))
    digest = hashlib.sha256(",".join(map(str, books.entries.ravel().tolist() if books else [])).encode()).hexdigest()
    return found.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def white_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding in up to 16 uncorrelated components of unit variance, one row for each."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding").where(usable(F.col("embedding")))
    model = whitening.fit_whitening(vectors, most=16, steps=64, shift=1_000_000)
    white = whitening.whiten_vectors(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    explained = F.lit(model.explained.tolist() if model else []).cast("array<double>")
    return white.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"),
                        F.expr("try_cast(deviation as long)").alias("deviation"), "whitened", F.get(explained, "at").alias("explained"),
                        F.lit(model.identity_error if model else None).cast("double").alias("identity_error"))
