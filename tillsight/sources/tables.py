"""Parquet tables of the shop data, read by name from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import limit_task_size, prepare

SHOP_TABLES = ("invoice_lines", "sales_feed", "tag_map", "scan_lines", "frames", "invoice_shops")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare(spark)
    if name in SHOP_TABLES:
        limit_task_size(spark)
    return spark.read.parquet(table_path(data_dir, name))


def table_state(spark: SparkSession, data_dir: str, name: str) -> str:
    """A digest of the names, sizes and times of a table's files: it changes when the table does."""
    files = read_table(spark, data_dir, name).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    digest, count = files.agg(F.bit_xor(F.xxhash64(*files.columns)), F.count(F.lit(1))).first()
    return f"{count}-{(digest or 0) & (1 << 64) - 1:016x}"


def once_per(df: DataFrame, key: str | list[str], columns: list[str] | None = None) -> DataFrame:
    """Keep one copy of rows repeated under the same key.

    Copies are identical, so projecting (and filtering) before the shuffle is
    safe and keeps the shuffle as narrow as the query needs.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if columns is not None:
        df = df.select(*dict.fromkeys(keys + list(columns)))
    return df.dropDuplicates(keys)


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


def tag_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tag_map")


def scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scan_lines")


def frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "frames")


def sales_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_feed")


def max_value(df: DataFrame, column: str):
    """The greatest value of a column as a scalar-subquery Column (no collect)."""
    return df.select(F.max(column)).scalar()
