"""A stored table of demand models that is kept current product by product.

Fits are appended; a product's newest fit counts. A product whose newest fit
failed has no model, and is fitted again once that attempt is as old as a
model may get. What a stopped run has already appended is not fitted again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import seconds_interval
from ..session import work_dir
from . import demand

FITS = f"trained_at timestamp, {demand.MODEL_SCHEMA}"


class ModelStore:
    def __init__(self, spark: SparkSession, path: str):
        work_dir(spark)
        self.spark, self.path = spark, path

    def newest_fits(self) -> DataFrame:
        """One row per product that was ever fitted, failed fits included."""
        try:
            fits = self.spark.read.schema(FITS).parquet(self.path)
        except AnalysisException:  # nothing was stored yet
            return self.spark.createDataFrame([], FITS)
        newest = fits.groupBy("stock_code").agg(F.max("trained_at").alias("trained_at"))
        return fits.join(newest, ["stock_code", "trained_at"], "left_semi").dropDuplicates(["stock_code"])

    def models(self) -> DataFrame:
        """The current model of every product that has one."""
        return self.newest_fits().where("status = 'ok'")

    def refresh(self, scans: DataFrame, rows: DataFrame, max_age_seconds: int = 3600) -> int:
        """Fit the products that were scanned without a model young enough; return how many fits were stored.

        ``scans`` hold ``scan_id, stock_code, ts``, and ages are taken at the time
        of a scan. ``rows`` are the lag rows of all products; a model learns
        only from days that were over when it was fitted.
        """
        newest = self.newest_fits()
        known = newest.select("stock_code", "trained_at")
        due = F.col("trained_at").isNull() | (F.col("ts") >= F.col("trained_at") + seconds_interval(max_age_seconds))
        stale = scans.join(known, "stock_code", "left").where(due)
        refits = (demand.refresh_schedule(stale, max_age_seconds).groupBy("stock_code").agg(F.max("ts").alias("trained_at"))).checkpoint()
        n = refits.count()
        if n:
            fitted = demand.train_demand_models(demand.known_at_fit(rows, refits))
            (refits.join(fitted, "stock_code", "left").withColumn("status", F.coalesce("status", F.lit("short")))
             .select(*newest.columns).write.mode("append").parquet(self.path))
        return n
