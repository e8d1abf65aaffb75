"""End-to-end report jobs that combine the building blocks into one table each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import demand, footfall, profiling, reports, series, tags
from ..operators.cleaning import report_lines
from ..operators.arima import seasonal_search
from ..session import new_output_path
from ..sources.sinks import read_keyed_table, write_csv_report, write_keyed_table
from ..sources.tables import frames, invoice_lines, tag_map
from .demand import backtest_predictions
from .forecast import HOURLY_GRID, _ranked_candidates, weekly_forecast_of


def _long(df: DataFrame, section: str | Column, code, item, metrics: dict) -> DataFrame:
    """Rows ``section, stock_code, item, metric, value`` from named numeric columns."""
    parts = [F.struct(F.lit(name).alias("metric"), F.col(col).cast("double").alias("value"))
             for name, col in metrics.items()]
    return df.select(F.lit(section).alias("section"), code.cast("string").alias("stock_code"),
                     item.cast("string").alias("item"), F.inline(F.array(*parts)))


def dwell_tracking(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rolling dwell ticks per camera (stored table) and the final dwell report (CSV).

    Returns the dwell report, one row per tracked person.
    """
    root = out_dir or new_output_path(spark, "dwell_tracking")
    f = frames(spark, data_dir)
    det = footfall.person_detections(f, dedupe=False)
    ticks = footfall.rolling_average_dwell(f, det)
    write_keyed_table(ticks, os.path.join(root, "dwell_ticks"), ["camera_id", "tick"])
    return write_csv_report(footfall.track_dwell(det), os.path.join(root, "dwell_report"), ["camera_id", "track_id"])


def metrics_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Data profile with statistics and histograms of the measures, stockout rates, tag coverage and the
    walk-forward backtest, as one long table."""
    root = out_dir or new_output_path(spark, "metrics_report")
    lines = invoice_lines(spark, data_dir)
    panel_path = os.path.join(root, "daily_panel")
    write_keyed_table(series.build_daily_panel(lines), panel_path, ["stock_code", "date"])
    panel = read_keyed_table(spark, panel_path)
    overview = profiling.dataset_overview(lines, report_lines(lines).select(F.count(F.lit(1))).scalar(),
                                          panel.select(F.count(F.lit(1))).scalar())
    values, stats = profiling.summarise_measures(lines)
    bins = F.format_string("%s %s", "measure", "bin")
    parts = [
        _long(profiling.category_distribution(lines), "categories", F.lit(None), F.col("category"), {"lines": "lines"}),
        _long(stats, "measures", F.lit(None), F.col("measure"), {c: c for c in stats.columns[1:]}),
        _long(profiling.histograms(values, stats), "histograms", F.lit(None), bins, {c: c for c in ("lower", "upper", "count")}),
        _long(overview, "profile", F.lit(None), F.lit("sales"),
              {c: c for c in ["raw_rows", "delivered_rows", "dated_rows", "report_rows", "products", "panel_rows"]}),
        _long(profiling.lines_per_product(lines), "profile", F.lit(None), F.lit("sales"),
              {"mean_lines_per_product": "mean_lines"}),
        _long(profiling.missing_values(lines), "missing_values", F.lit(None), F.col("column"),
              {"pct_missing": "pct_missing"}),
        _long(profiling.stockout_rate(panel), "stockout", F.lit(None), F.lit("all"),
              {"stockout_pct": "stockout_pct", "stockout_days": "stockout_days"}),
        _long(profiling.stockout_by_product(panel), "stockout", F.col("stock_code"), F.lit("product"),
              {"stockout_pct": "stockout_pct", "panel_days": "panel_days"}),
        _long(tags.tag_coverage(lines, tag_map(spark, data_dir)), "tags", F.lit(None), F.lit("map"),
              {c: c for c in ["map_rows", "mapped_products", "unmapped_products"]}),
    ]
    preds = backtest_predictions(spark, data_dir)
    parts.append(_long(demand.backtest_metrics(preds), "backtest", F.col("stock_code"), F.lit("metrics"),
                       {"mae": "mae", "rmse": "rmse", "r2": "r2"}))
    parts.append(_long(demand.feature_importance(preds), "importance", F.col("stock_code"), F.col("feature"),
                       {"importance": "importance"}))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def weekly_forecast_report(spark: SparkSession, data_dir: str, horizon: int = 4) -> DataFrame:
    """Product comparison, foot traffic against sales, launch dates of the products that sold least and most, a
    multi-week forecast for the latter, and the forecast rankings of recently frequent codes."""
    lines = invoice_lines(spark, data_dir)
    compare = reports.compare_products(lines)
    extremes = reports.volume_extremes(lines)
    launches = reports.launch_vs_volume(lines).join(extremes.select("kind", "description"), "description").select(
        "kind", "description", F.unix_date("first_sale").alias("first_sale_day"))
    chosen = reports.code_for_description(lines).join(extremes.where("kind = 'highest'"), "description")
    weekly = series.weekly_series(lines).join(chosen.select("stock_code"), "stock_code", "left_semi")
    fc = weekly_forecast_of(weekly, horizon).where(F.col("status") == "ok")
    return (_long(compare, "compare_products", F.lit(None), F.col("description"), {"total_quantity": "total_quantity"})
            .unionByName(_long(extremes, "volume_extremes", F.lit(None), F.concat_ws(": ", "kind", "description"),
                               {"total_quantity": "total_quantity"}))
            .unionByName(_long(launches, "launches", F.lit(None), F.concat_ws(": ", "kind", "description"),
                               {"first_sale_day": "first_sale_day"}))
            .unionByName(_long(reports.traffic_vs_sales(lines), "traffic_vs_sales", F.lit(None), F.col("date"),
                               {"people": "people", "invoices": "invoices"}))
            .unionByName(_long(fc, "weekly_forecast", F.col("stock_code"), F.col("week_end"), {"forecast": "forecast"}))
            .unionByName(_long(_ranked_candidates(spark, data_dir, True), "forecast_top", F.col("stock_code"),
                               F.col("label"), {"rank": "rank", "forecast": "forecast"}))
            .unionByName(_long(_ranked_candidates(spark, data_dir, False), "forecast_bottom", F.col("stock_code"),
                               F.col("label"), {"rank": "rank", "forecast": "forecast"})))


def hourly_forecast_notebook(spark: SparkSession, data_dir: str, top_n: int = 5, hours: int = 24) -> DataFrame:
    """For the top codes: 24-hour forecast with a +/-20% band and the 24-hour holdout score."""
    lines = invoice_lines(spark, data_dir)
    top = reports.top_codes(lines, top_n)
    hourly = series.hourly_series(lines).join(top.select("stock_code"), "stock_code", "left_semi")
    last = hourly.groupBy("stock_code").agg(F.max("hour").alias("last_hour"))
    fits = seasonal_search(hourly, 24, hours, HOURLY_GRID, min_points=hours, order="hour")
    held = seasonal_search(hourly, 24, hours, HOURLY_GRID, min_points=2 * hours, holdout=hours, order="hour")
    pairs = F.arrays_zip("actual", "forecast")
    score = held.where(F.col("status") == "ok").select(
        "stock_code",
        F.sqrt(F.aggregate(pairs, F.lit(0.0), lambda a, z: a + (z["actual"] - z["forecast"]) ** 2) / hours)
        .alias("holdout_rmse"),
        (F.lit(100.0) * F.aggregate(pairs, F.lit(0.0), lambda a, z: a + F.abs((z["actual"] - z["forecast"])
                                                                               / (z["actual"] + 1))) / hours)
        .alias("holdout_mape"))
    rows = fits.where(F.col("status") == "ok").join(last, "stock_code").select(
        "stock_code", "last_hour", F.posexplode("forecast").alias("k", "f"))
    fc = F.greatest(F.lit(0.0), F.col("f"))
    out = rows.select("stock_code", (F.col("last_hour") + F.make_dt_interval(F.lit(0), F.col("k") + 1)).alias("hour"),
                      fc.alias("forecast"), (fc * 0.8).alias("lower"), (fc * 1.2).alias("upper"))
    return top.select("rank", "stock_code").join(out, "stock_code").join(score, "stock_code", "left")


def footfall_scenario_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: correlation of daily people count and quantity, the ten-point sweep and three scenarios."""
    sparse = series.daily_sparse(invoice_lines(spark, data_dir))
    corr = reports.footfall_correlation(sparse)
    found = demand.people_scenarios(sparse, "both")
    section = F.when(F.col("label").isNull(), "sweep").otherwise("scenario")
    return (_long(corr, "correlation", F.col("stock_code"), F.lit("people_vs_quantity"),
                  {"correlation": "correlation", "n_days": "n_days"})
            .unionByName(_long(found, section, F.col("stock_code"), F.coalesce("label", F.col("point").cast("string")),
                               {"people_value": "people_value", "prediction": "prediction"})))
