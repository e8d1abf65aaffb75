"""Jobs over the landed sales files (``sales_feed``)."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ..session import table_path
from ..sources import sales_feed as feed_ops
from ..sources.tables import sales_feed


def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_ops.required_columns_check(sales_feed(spark, data_dir))


def read_sales_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_ops.read_sales_tolerant(sales_feed(spark, data_dir))


def _append_new(df: DataFrame, path: str, keys: list[str]) -> None:
    """Append rows whose keys the table at ``path`` does not hold yet (idempotent reruns)."""
    spark = df.sparkSession
    try:
        existing = spark.read.parquet(path).select(*keys)
    except AnalysisException:
        existing = None  # first run: nothing stored yet
    new = df if existing is None else df.join(existing, keys, "left_anti")
    new.write.mode("append").parquet(path)


def ingest_sales_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the landed files; store accepted lines, quarantined lines and rejected files.

    Every table takes only lines and files that it does not hold yet, so a rerun
    over the same files adds nothing. Returns the stored sales lines.
    """
    root = out_dir or table_path(spark, "sales_ingest", data_dir)
    feed = sales_feed(spark, data_dir)
    lines = ["file_name", "line_no"]
    _append_new(feed_ops.parse_sales_feed(feed), os.path.join(root, "parsed"), lines)
    parsed = spark.read.parquet(os.path.join(root, "parsed"))
    _append_new(feed_ops.accepted_lines(parsed), os.path.join(root, "sales_lines"), lines)
    _append_new(feed_ops.quarantined_lines(parsed), os.path.join(root, "quarantine"), lines)
    _append_new(feed_ops.required_columns_check(feed).where("NOT ok"), os.path.join(root, "rejected_files"), ["file_name"])
    return spark.read.parquet(os.path.join(root, "sales_lines")).select(*feed_ops.SALES_COLUMNS)
