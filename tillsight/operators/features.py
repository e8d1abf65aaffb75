"""Model inputs from the daily panel: lag features, next-step rows, splits and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import strip_edges

MEASURE_LAGS = (("quantity", "quantity"), ("avg_people_count", "people"), ("avg_time_spent", "time"))
N_LAGS = 3


def lag_names(n_lags: int = N_LAGS) -> list[str]:
    return [f"{short}_lag_{k}" for _, short in MEASURE_LAGS for k in range(1, n_lags + 1)]


FEATURES = lag_names()


def lag_features(series: DataFrame, n_lags: int = N_LAGS, key: str = "stock_code",
                 order: str = "date", drop_nulls: bool = False) -> DataFrame:
    """Lags 1..n of quantity, people and time per key in date order, as training rows.

    Rows lacking a lag (the first ``n_lags`` of each key) are dropped; with
    ``drop_nulls`` rows holding any NULL measure are dropped as well.
    """
    w = Window.partitionBy(key).orderBy(order)
    cols = [F.lag(src, k).over(w).alias(f"{short}_lag_{k}")
            for src, short in MEASURE_LAGS for k in range(1, n_lags + 1)]
    rows = series.select(key, order, "quantity", "avg_people_count",
                         F.row_number().over(w).alias("_rn"), *cols).where(F.col("_rn") > n_lags)
    if drop_nulls:
        rows = rows.dropna(subset=["quantity"] + lag_names(n_lags))
    return rows.drop("_rn")


def next_step_features(panel: DataFrame, n_lags: int = N_LAGS) -> DataFrame:
    """One row per code with at least ``n_lags`` panel rows: features for the next day."""
    w = Window.partitionBy("stock_code").orderBy("date")
    cols = [(F.col(src) if k == 1 else F.lag(src, k - 1).over(w)).alias(f"{short}_lag_{k}")
            for src, short in MEASURE_LAGS for k in range(1, n_lags + 1)]
    rows = panel.select("stock_code", "date", F.row_number().over(w.orderBy(F.col("date").desc())).alias("_last"),
                        *cols)
    return (rows.where((F.col("_last") == 1) & F.col(f"quantity_lag_{n_lags}").isNotNull())
            .select("stock_code", F.date_add("date", 1).alias("date"), *lag_names(n_lags)))


def chronological_split(rows: DataFrame, test_share: float = 0.2) -> DataFrame:
    """Mark the last ceil(share x n) rows of each code as 'test', the rest 'train'."""
    by_code = Window.partitionBy("stock_code")
    rn = F.row_number().over(by_code.orderBy("date"))
    n = F.count(F.lit(1)).over(by_code)
    n_test = F.ceil(F.lit(test_share) * n)
    return rows.select("stock_code", "date",
                       F.when(rn > n - n_test, F.lit("test")).otherwise(F.lit("train")).alias("part"))


def folded_rows(rows: DataFrame, folds: int, min_rows: int, together: int = 1) -> DataFrame:
    """Each row once for every group of ``together`` folds that needs it, of codes with ``min_rows`` rows or more.

    Fold f tests the row with number ``_n - folds + 1 + f`` of the code's ``_n``
    rows in date order, so the last fold tests the last row. A group needs all
    rows up to its last test row. Adds ``_group``, ``_rn`` and ``_n``.
    """
    by_code = Window.partitionBy("stock_code")
    ranked = (rows.withColumn("_rn", F.row_number().over(by_code.orderBy("date")))
              .withColumn("_n", F.count(F.lit(1)).over(by_code))
              .where(F.col("_n") >= min_rows))
    first_fold = F.greatest(F.lit(0), F.col("_rn") - (F.col("_n") - folds + 1))
    return ranked.withColumn("_group", F.explode(F.sequence(F.floor(first_fold / together).cast("int"),
                                                            F.lit((folds - 1) // together))))


def walk_forward_folds(rows: DataFrame, folds: int = 30, min_rows: int = 45) -> DataFrame:
    """Thirty one-day-ahead tests: each fold tests one of the last rows and trains on every earlier row.

    Each row is spread only over the folds it belongs to: row r is training data
    for folds whose test row comes after it, and the test row of at most one.
    Returns ``stock_code, fold, date, role`` plus the input's columns.
    """
    test = F.col("_n") - folds + 1 + F.col("fold")
    spread = folded_rows(rows, folds, min_rows).withColumnRenamed("_group", "fold").where(F.col("_rn") <= test)
    is_test = F.col("_rn") == test
    return spread.withColumn("role", F.when(is_test, F.lit("test")).otherwise(F.lit("train"))).drop("_rn", "_n")


def history_gate(panel: DataFrame, weekly: DataFrame, hourly: DataFrame) -> DataFrame:
    """Per trimmed panel code: history lengths and which models it qualifies for."""
    days = panel.groupBy("stock_code").agg(F.count(F.lit(1)).alias("panel_days"))
    weeks = (weekly.groupBy(strip_edges("stock_code").alias("stock_code"))
             .agg(F.count(F.lit(1)).alias("weeks")))
    hours = (hourly.groupBy(strip_edges("stock_code").alias("stock_code"))
             .agg(F.count(F.lit(1)).alias("hours")))
    g = (days.join(weeks, "stock_code", "left").join(hours, "stock_code", "left")
         .select("stock_code", "panel_days", F.coalesce("weeks", F.lit(0)).cast("bigint").alias("weeks"),
                 F.coalesce("hours", F.lit(0)).cast("bigint").alias("hours")))
    return g.select("*", (F.col("panel_days") >= 15).alias("next_day_ok"),
                    (F.col("weeks") >= 10).alias("weekly_ok"), (F.col("hours") >= 24).alias("hourly_ok"),
                    (F.col("panel_days") >= 48).alias("backtest_ok"))


def live_dwell_features(resolved: DataFrame, next_rows: DataFrame, scan_dwell: DataFrame,
                        target: str = "people_lag_1") -> DataFrame:
    """Next-step features of each mapped scan's product, with live dwell in ``target``.

    Dwell seconds overwrite a people-count lag by design; ``target`` picks the lag.
    """
    scans = (resolved.where("mapped")
             .select("scan_id", strip_edges("stock_code").alias("stock_code"))
             .join(scan_dwell.select("scan_id", "dwell_sec"), "scan_id"))
    joined = scans.join(next_rows, "stock_code")
    cols = [F.col("dwell_sec").alias(c) if c == target else F.col(c) for c in FEATURES]
    return joined.select("scan_id", "stock_code", "date", *cols)
