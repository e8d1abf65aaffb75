"""Data profile and stockout jobs over ``invoice_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, profiling, series
from ..sources.tables import invoice_lines
from .sales import _LINES, _REPORT, _STRIP, DAILY_PANEL_SQL


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = invoice_lines(spark, data_dir)
    report_rows = cleaning.report_lines(lines).select(F.count(F.lit(1))).scalar()
    panel_rows = series.daily_panel_size(lines).scalar()
    return profiling.dataset_overview(lines, report_rows, panel_rows)


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.missing_values(invoice_lines(spark, data_dir))


def lines_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.lines_per_product(invoice_lines(spark, data_dir))


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.category_distribution(invoice_lines(spark, data_dir))


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_measures(invoice_lines(spark, data_dir))


def approx_describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_describe_measures(invoice_lines(spark, data_dir))


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.histograms(*profiling.summarise_measures(invoice_lines(spark, data_dir)))


def stockout_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.stockout_rate(series.build_daily_panel(invoice_lines(spark, data_dir)))


def stockout_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.stockout_by_product(series.build_daily_panel(invoice_lines(spark, data_dir)))


_MEASURES_LONG = f"""(SELECT m.measure, m.v FROM {_LINES} x,
  LATERAL (VALUES ('quantity', CASE WHEN isnan(quantity) THEN NULL ELSE quantity END),
                  ('price', CAST(price AS DOUBLE)),
                  ('people_count', CASE WHEN isnan(people_count) THEN NULL ELSE people_count END),
                  ('time_spent', CASE WHEN isnan(time_spent) THEN NULL ELSE time_spent END)) m(measure, v)
  WHERE invoice_ts IS NOT NULL AND m.v IS NOT NULL)"""

DATASET_OVERVIEW_SQL = f"""
SELECT (SELECT count(DISTINCT line_id) FROM invoice_lines) AS raw_rows,
       (SELECT count(*) FROM invoice_lines) AS delivered_rows,
       (SELECT count(DISTINCT line_id) FROM invoice_lines WHERE invoice_ts IS NOT NULL) AS dated_rows,
       (SELECT count(*) FROM {_REPORT} r) AS report_rows,
       (SELECT timezone('UTC', min(invoice_ts)) FROM invoice_lines) AS first_ts,
       (SELECT timezone('UTC', max(invoice_ts)) FROM invoice_lines) AS last_ts,
       (SELECT count(DISTINCT {_STRIP.format('stock_code')}) FROM invoice_lines) AS products,
       (SELECT count(*) FROM ({DAILY_PANEL_SQL}) p) AS panel_rows
"""

MISSING_VALUES_SQL = f"""
WITH l AS {_LINES},
c AS (SELECT * FROM (SELECT count(*) AS n,
  count(*) FILTER (WHERE line_id IS NULL) AS line_id, count(*) FILTER (WHERE invoice IS NULL) AS invoice,
  count(*) FILTER (WHERE invoice_ts IS NULL) AS invoice_ts, count(*) FILTER (WHERE stock_code IS NULL) AS stock_code,
  count(*) FILTER (WHERE description IS NULL) AS description,
  count(*) FILTER (WHERE quantity IS NULL OR isnan(quantity)) AS quantity,
  count(*) FILTER (WHERE price IS NULL) AS price,
  count(*) FILTER (WHERE people_count IS NULL OR isnan(people_count)) AS people_count,
  count(*) FILTER (WHERE time_spent IS NULL OR isnan(time_spent)) AS time_spent,
  count(*) FILTER (WHERE customer_id IS NULL) AS customer_id, count(*) FILTER (WHERE country IS NULL) AS country,
  count(*) FILTER (WHERE category IS NULL) AS category FROM l))
SELECT "column", missing, 100.0 * missing / n AS pct_missing
FROM (UNPIVOT c ON COLUMNS(* EXCLUDE (n)) INTO NAME "column" VALUE missing) WHERE missing > 0
"""

LINES_PER_PRODUCT_SQL = f"""
SELECT count(DISTINCT {_STRIP.format('stock_code')}) AS products,
       CASE WHEN count(DISTINCT {_STRIP.format('stock_code')}) > 0
            THEN count(*) / count(DISTINCT {_STRIP.format('stock_code')}) END AS mean_lines
FROM {_LINES} x WHERE invoice_ts IS NOT NULL
"""

CATEGORY_DISTRIBUTION_SQL = f"""
SELECT category, count(*) AS lines FROM {_LINES} x
WHERE invoice_ts IS NOT NULL AND category IS NOT NULL GROUP BY 1
"""

DESCRIBE_MEASURES_SQL = f"""
SELECT measure, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM {_MEASURES_LONG} x GROUP BY 1
"""

HISTOGRAMS_SQL = f"""
WITH v AS {_MEASURES_LONG},
s AS (SELECT measure, count(*) AS n, min(v) AS lo, max(v) AS hi,
             quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr FROM v GROUP BY 1),
b AS (SELECT *, hi - lo AS r,
        CASE WHEN hi = lo THEN 1 ELSE greatest(1, CAST(ceil((hi - lo) / (CASE WHEN iqr > 0
          THEN least((hi - lo) / (ceil(log2(n)) + 1), 2 * iqr * pow(n, -1.0 / 3))
          ELSE (hi - lo) / (ceil(log2(n)) + 1) END)) AS INTEGER)) END AS bins FROM s),
e AS (SELECT measure, lo, hi, bins, CAST(unnest(range(bins)) AS INTEGER) AS bin FROM b),
edges AS (SELECT *, CASE WHEN hi = lo THEN lo - 0.5 ELSE lo + bin * ((hi - lo) / bins) END AS lower,
               CASE WHEN hi = lo THEN hi + 0.5 WHEN bin = bins - 1 THEN hi
                    ELSE lo + (bin + 1) * ((hi - lo) / bins) END AS upper FROM e)
SELECT edges.measure, bin, lower, upper,
       (SELECT count(*) FROM v WHERE v.measure = edges.measure AND v.v >= edges.lower
          AND (v.v < edges.upper OR (edges.bin = edges.bins - 1 AND v.v <= edges.upper))) AS count
FROM edges
"""

STOCKOUT_RATE_SQL = f"""
SELECT count(*) AS panel_rows, count(*) FILTER (WHERE quantity <= 0) AS stockout_days,
       coalesce(100.0 * count(*) FILTER (WHERE quantity <= 0) / nullif(count(*), 0), 0.0) AS stockout_pct
FROM ({DAILY_PANEL_SQL}) p
"""

STOCKOUT_BY_PRODUCT_SQL = f"""
SELECT stock_code, count(*) AS panel_days, count(*) FILTER (WHERE quantity <= 0) AS stockout_days,
       100.0 * count(*) FILTER (WHERE quantity <= 0) / count(*) AS stockout_pct
FROM ({DAILY_PANEL_SQL}) p GROUP BY 1 ORDER BY panel_days DESC, stock_code LIMIT 20
"""
