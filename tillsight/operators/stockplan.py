"""Multi-day stock plans: a weekly-seasonal model per product, with a flat fallback."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import round_half_even, strip_edges, utc_date, zero_if_missing
from ..session import new_output_path
from .arima import order_grid, seasonal_search
from .cleaning import dated_lines
from .series import trailing_daily

DAILY_GRID = order_grid(3, 3, 2, 2)
SERIES_DAYS = 90
FALLBACK_DAYS = 30


def plan_lines(lines: DataFrame) -> DataFrame:
    """Dated lines with trimmed codes, a missing quantity as 0: ``stock_code, invoice_ts, quantity``."""
    clean = dated_lines(lines, ["stock_code", "invoice_ts", "quantity"])
    return clean.select(strip_edges("stock_code").alias("stock_code"), "invoice_ts", zero_if_missing("quantity").alias("quantity"))


def stored_plan_lines(lines: DataFrame) -> DataFrame:
    """``plan_lines`` written once, for jobs that read them for models and for plans."""
    path = new_output_path(lines.sparkSession, "plan_lines")
    plan_lines(lines).write.parquet(path)
    return lines.sparkSession.read.parquet(path)


def plan_series(lines: DataFrame) -> DataFrame:
    """The daily net quantities that plans are made from; see ``trailing_daily``."""
    return trailing_daily(plan_lines(lines), SERIES_DAYS)


def daily_seasonal_models(series: DataFrame, horizon: int = 14, min_active_days: int = 14) -> DataFrame:
    """Seasonal ARIMA (period 7, d = D = 1) per product with enough days with sales, with fit time."""
    active = (series.groupBy("stock_code").agg(F.count_if("has_lines").alias("active_days"))
              .where(F.col("active_days") >= min_active_days))
    eligible = series.join(active.select("stock_code"), "stock_code", "left_semi")
    return (seasonal_search(eligible, 7, horizon, DAILY_GRID, d=1, D=1)
            .withColumn("fitted_at", F.current_timestamp()))


def stock_plan(lines: DataFrame, start, horizon: int = 14, min_active_days: int = 14, models: DataFrame | None = None,
               sold: DataFrame | None = None):
    """Per-day plan rows and the model table.

    Days are ``start`` .. ``start + horizon - 1``. Model days need
    ``max(0, round_half_even(forecast))``. In the fallback the daily mean of the
    last 31 days, 1 at least, is the average need, and each day needs it
    rounded. A stored model table can be passed in ``models`` to plan without
    refitting, and stored plan lines in ``sold`` so that lines are not cleaned again.
    """
    sold = plan_lines(lines) if sold is None else sold
    if models is None:
        models = daily_seasonal_models(trailing_daily(sold, SERIES_DAYS), horizon, min_active_days)
    per_code = trailing_daily(sold, FALLBACK_DAYS).groupBy("stock_code").agg(
        F.greatest(F.lit(1.0), F.avg("quantity")).alias("recent_mean"), F.max(utc_date("last_ts")).alias("history_end"))
    fitted = models.where(F.col("status") == "ok").select("stock_code", "forecast")
    joined = per_code.join(fitted, "stock_code", "left")
    is_model = F.col("forecast").isNotNull()
    fallback = round_half_even("recent_mean").cast("bigint")
    need = F.transform(F.sequence(F.lit(0), F.lit(horizon - 1)),
                       lambda k: F.when(is_model, F.greatest(F.lit(0), round_half_even(F.col("forecast")[k]).cast("bigint")))
                       .otherwise(fallback))
    with_need = joined.select("stock_code", "history_end", "recent_mean", need.alias("need"),
                              F.when(is_model, F.lit("model")).otherwise(F.lit("fallback")).alias("method"))
    total = F.aggregate("need", F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    days_df = with_need.select("stock_code", "history_end", "method", total.alias("total_stock_needed"),
                               F.when(F.col("method") == "model", total / F.lit(horizon)).otherwise(F.col("recent_mean")).alias("avg_daily_need"),
                               F.posexplode("need").alias("k", "predicted_quantity"))
    plan = days_df.select("stock_code", F.date_add(start, F.col("k")).alias("date"), "predicted_quantity",
                          "total_stock_needed", "avg_daily_need", "method", "history_end")
    return plan, models
