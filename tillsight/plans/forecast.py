"""Forecast jobs: ARIMA, weekly forecasts and rankings, seasonal stock plans,
hourly forecasts with a band, holdout scores and display timelines."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import strip_edges, utc_date
from ..operators import reports, series
from ..operators.arima import ar_difference_forecast, order_grid, seasonal_search
from ..operators.stockplan import daily_seasonal_models, plan_series, stored_plan_lines
from ..operators.stockplan import stock_plan as _stock_plan
from ..session import table_path
from ..sources.sinks import read_keyed_table, write_keyed_table
from ..sources.tables import invoice_lines

HOURLY_GRID = order_grid(2, 2, 1, 1)
BAND = 0.2


def arima_forecast(spark: SparkSession, data_dir: str, horizon: int = 1) -> DataFrame:
    sparse = series.daily_sparse(invoice_lines(spark, data_dir))
    f = ar_difference_forecast(sparse, horizon=horizon)
    return f.where(F.col("status") == "ok").select("stock_code", "step", "forecast")


def weekly_forecast_of(weekly: DataFrame, horizon: int = 1) -> DataFrame:
    f = ar_difference_forecast(weekly, horizon=horizon, order="week_end")
    return f.select("stock_code", "step", F.date_add("last_order", 7 * F.col("step")).alias("week_end"),
                    F.when(F.col("status") == "ok", F.greatest(F.lit(0.0), F.col("forecast"))).alias("forecast"),
                    "status")


def weekly_forecast(spark: SparkSession, data_dir: str, horizon: int = 1) -> DataFrame:
    return weekly_forecast_of(series.weekly_series(invoice_lines(spark, data_dir)), horizon)


def _ranked_candidates(spark: SparkSession, data_dir: str, descending: bool) -> DataFrame:
    lines = invoice_lines(spark, data_dir)
    cands = reports.recent_frequent_codes(lines)
    weekly = series.weekly_series(lines.join(cands.select("stock_code"), "stock_code", "left_semi"))
    fc = weekly_forecast_of(weekly).where((F.col("status") == "ok") & (F.col("step") == 1))
    desc = series.first_descriptions(lines)
    labelled = (fc.withColumn("_code", strip_edges("stock_code"))
                .join(desc.withColumnRenamed("stock_code", "_code"), "_code", "left")
                .select("stock_code", "forecast",
                        F.concat(F.coalesce("description", F.lit("Unknown")), F.lit(" ("), F.col("stock_code"),
                                 F.lit(")")).alias("label")))
    if not descending:
        labelled = (labelled.withColumn("_top", F.max("forecast").over(Window.partitionBy()))
                    .where((F.col("_top") <= 0) | (F.col("forecast") > 0)).drop("_top"))
    order = [F.col("forecast").desc() if descending else F.col("forecast").asc(), F.col("stock_code")]
    ranked = labelled.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.where(F.col("rank") <= 10).select("rank", "stock_code", "label", "forecast")


def forecast_top(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ranked_candidates(spark, data_dir, True)


def forecast_bottom(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ranked_candidates(spark, data_dir, False)


def _plan_start(lines: DataFrame):
    return F.date_add(lines.select(F.max(utc_date("invoice_ts"))).scalar(), 1)


def daily_seasonal_model(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = invoice_lines(spark, data_dir)
    return daily_seasonal_models(plan_series(lines))


def stock_plan(spark: SparkSession, data_dir: str, horizon: int = 14, out_dir: str | None = None) -> DataFrame:
    """Plan every product; store the model table and the per-day and per-product plans.

    Returns the stored per-day plan.
    """
    lines = invoice_lines(spark, data_dir)
    sold = stored_plan_lines(lines)
    plan, models = _stock_plan(lines, _plan_start(lines), horizon, sold=sold)
    root = out_dir or os.path.dirname(table_path(spark, "stock_plan", data_dir))
    write_keyed_table(models, os.path.join(root, "stock_plan_models"), ["stock_code"])
    stored_models = read_keyed_table(spark, os.path.join(root, "stock_plan_models"))
    plan, _ = _stock_plan(lines, _plan_start(lines), horizon, models=stored_models, sold=sold)
    write_keyed_table(plan, os.path.join(root, "stock_plan_days"), ["stock_code", "date"])
    days = read_keyed_table(spark, os.path.join(root, "stock_plan_days"))
    products = days.groupBy("stock_code").agg(
        F.first("total_stock_needed").alias("total_stock_needed"), F.first("avg_daily_need").alias("avg_daily_need"),
        F.first("method").alias("method"), F.first("history_end").alias("history_end"))
    write_keyed_table(products, os.path.join(root, "stock_plan_products"), ["stock_code"])
    return days


def forecast_timeline(spark: SparkSession, data_dir: str, history_days: int = 30) -> DataFrame:
    """The last days of the series that each product's plan is made from, followed by the planned days."""
    lines = invoice_lines(spark, data_dir)
    plan, _ = _stock_plan(lines, _plan_start(lines), 14)
    recent = (plan_series(lines).where(F.col("date") > F.date_sub(utc_date("last_ts"), history_days))
              .select("stock_code", "date", F.lit("history").alias("kind"), "quantity"))
    ahead = plan.select("stock_code", "date", F.lit("forecast").alias("kind"),
                        F.col("predicted_quantity").cast("double").alias("quantity"))
    return recent.unionByName(ahead)


def _hourly_fits(spark: SparkSession, data_dir: str, holdout: int, min_points: int) -> DataFrame:
    hourly = series.hourly_series(invoice_lines(spark, data_dir))
    eligible = hourly.join(hourly.groupBy("stock_code").count().where(F.col("count") >= min_points)
                           .select("stock_code"), "stock_code", "left_semi")
    fits = seasonal_search(eligible, 24, 24, HOURLY_GRID, holdout=holdout, min_points=min_points, order="hour")
    last = hourly.groupBy("stock_code").agg(F.max("hour").alias("last_hour"))
    return fits.join(last, "stock_code")


def hourly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    fits = _hourly_fits(spark, data_dir, 0, 24).where(F.col("status") == "ok")
    rows = fits.select("stock_code", "last_hour", F.posexplode("forecast").alias("k", "f"))
    fc = F.greatest(F.lit(0.0), F.col("f"))
    return rows.select("stock_code",
                       (F.col("last_hour") + F.make_dt_interval(F.lit(0), F.col("k") + 1)).alias("hour"),
                       fc.alias("forecast"), (fc * (1 - BAND)).alias("lower"), (fc * (1 + BAND)).alias("upper"))


def holdout_evaluation(spark: SparkSession, data_dir: str, holdout: int = 24) -> DataFrame:
    fits = _hourly_fits(spark, data_dir, holdout, 2 * holdout).where(F.col("status") == "ok")
    pairs = F.arrays_zip("actual", "forecast")
    sq = F.aggregate(pairs, F.lit(0.0), lambda acc, z: acc + (z["actual"] - z["forecast"]) ** 2)
    ape = F.aggregate(pairs, F.lit(0.0),
                      lambda acc, z: acc + F.abs((z["actual"] - z["forecast"]) / (z["actual"] + 1)))
    return fits.select("stock_code", F.col("n_points").alias("n_hours"),
                       F.sqrt(sq / holdout).alias("rmse"), (F.lit(100.0) * ape / holdout).alias("mape"))
