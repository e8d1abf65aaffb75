"""Boosted-tree demand jobs: model tables, next-day need, footfall scenarios,
walk-forward backtests and model upkeep for scanned products."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import strip_edges, utc_date
from ..operators import demand, features, series, shared, tags
from ..operators.modelstore import ModelStore
from ..session import new_output_path, table_path
from ..sources.sinks import computed_once
from ..sources.tables import invoice_lines, scan_lines, table_state, tag_map
from .footfall import scan_dwell_hold


def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.build_daily_panel(invoice_lines(spark, data_dir))


def train_demand_models(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = features.lag_features(_panel(spark, data_dir))
    return demand.train_demand_models(rows).withColumn("trained_at", F.current_timestamp())


def next_day_need(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = _panel(spark, data_dir)
    return demand.next_day_need(panel, features.next_step_features(panel))


def footfall_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    sparse = series.daily_sparse(invoice_lines(spark, data_dir))
    return demand.people_scenarios(sparse, "sweep").select("stock_code", "point", "people_value", "prediction")


def footfall_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    sparse = series.daily_sparse(invoice_lines(spark, data_dir))
    return demand.people_scenarios(sparse, "scenarios").select(
        "stock_code", F.col("label").alias("scenario"), "people_value", "prediction")


def backtest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All backtest predictions, stored with their models' importances; they are made anew only when the lines change."""
    path = os.path.join(table_path(spark, "backtest_predictions", data_dir), table_state(spark, data_dir, "invoice_lines"))
    return computed_once(spark, path, lambda: demand.walk_forward_backtest(features.lag_features(_panel(spark, data_dir))))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest_predictions(spark, data_dir).select("stock_code", "fold", "date", "actual", "predicted")


def backtest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.backtest_metrics(backtest_predictions(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.feature_importance(backtest_predictions(spark, data_dir))


def footfall_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether footfall and dwell improve next-day forecasts over sales history alone, product by product."""
    sales = [c for c in features.FEATURES if c.startswith("quantity_")]
    path = os.path.join(table_path(spark, "sales_only_predictions", data_dir), table_state(spark, data_dir, "invoice_lines"))
    plain = computed_once(spark, path, lambda: demand.walk_forward_backtest(features.lag_features(_panel(spark, data_dir)), inputs=sales))
    return demand.footfall_uplift(backtest_predictions(spark, data_dir), plain)


def live_need_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the live forecast for all days on which a product was scanned."""
    events = tags.scan_events(scan_lines(spark, data_dir))
    scans = tags.resolve_tags(events, tags.latest_tag_map(tag_map(spark, data_dir))).where("mapped")
    dwell = scan_dwell_hold(spark, data_dir).select("scan_id", "dwell_sec")
    scanned = scans.join(dwell, "scan_id").groupBy(strip_edges("stock_code").alias("stock_code"), F.date_add(utc_date("ts"), 1).alias("date")).agg(
        F.count(F.lit(1)).alias("scans"), F.max_by("dwell_sec", F.struct("ts", "scan_id")).alias("live_dwell"))
    return demand.live_need_backtest(features.lag_features(_panel(spark, data_dir)), scanned)


def shared_demand_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecast every product, however new, by one model of all products; the model is saved for later use."""
    root = out_dir or new_output_path(spark, "shared_model")
    panel = _panel(spark, data_dir)
    for name, rows in (("rows", features.lag_features(panel)), ("next_rows", features.next_step_features(panel))):
        rows.write.parquet(os.path.join(root, name))
    rows, next_rows = (spark.read.parquet(os.path.join(root, name)) for name in ("rows", "next_rows"))
    last = rows.select(F.max("date")).first()[0]
    if last is None:
        return next_rows.select("stock_code", "date").selectExpr("*", "0L as need", "0L as test_days", "double(null) as mae", "double(null) as mae_naive")
    earlier = rows.where(F.col("date") <= F.date_sub(F.lit(last), shared.TEST_DAYS))
    model = shared.fit_shared_model(rows)
    model.save(os.path.join(root, "model"))
    return shared.shared_forecast(rows, next_rows, model, None if earlier.isEmpty() else shared.fit_shared_model(earlier))


def refresh_stale_models(spark: SparkSession, data_dir: str, max_age_seconds: int = 3600, root: str | None = None) -> DataFrame:
    """Keep the stored model table current for scanned products, and return it.

    A scan has its product's model fitted when none exists or the model is older
    than ``max_age_seconds`` at the scan's time. Models stored by an earlier run
    are used as long as they are young enough.
    """
    events = tags.scan_events(scan_lines(spark, data_dir))
    resolved = tags.resolve_tags(events, tags.latest_tag_map(tag_map(spark, data_dir)))
    scans = resolved.where("mapped").select("scan_id", strip_edges("stock_code").alias("stock_code"), "ts")
    store = ModelStore(spark, root or table_path(spark, "demand_models", data_dir))
    store.refresh(scans, features.lag_features(_panel(spark, data_dir)), max_age_seconds)
    return store.models()
