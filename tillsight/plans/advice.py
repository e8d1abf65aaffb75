"""Flat forecasts, best-seller stock plans and stocking advice over ``invoice_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import utc_date, zero_if_missing
from ..operators import advice, reports
from ..operators.cleaning import dated_lines
from ..operators.fallback import fallback_forecast as _fallback
from ..sources.tables import invoice_lines
from .sales import _LINES, _UTC_DATE, _ZERO, AVERAGE_LINE_QUANTITY_SQL, TOP_SELLERS_SQL


def _fallback_from_lines(lines: DataFrame, horizon: int = 14) -> DataFrame:
    clean = dated_lines(lines, ["stock_code", "invoice_ts", "quantity"]).select(
        "stock_code", "invoice_ts", zero_if_missing("quantity").alias("quantity"))
    last_date = lines.select(F.max(utc_date("invoice_ts"))).scalar()
    return _fallback(clean, F.date_add(last_date, 1), horizon)


def fallback_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fallback_from_lines(invoice_lines(spark, data_dir))


def best_seller_stock_plan(spark: SparkSession, data_dir: str, horizon: int = 14) -> DataFrame:
    lines = invoice_lines(spark, data_dir)
    per_code = (_fallback_from_lines(lines, horizon).groupBy("stock_code")
                .agg(F.sum("predicted_quantity").alias("total_stock_needed"),
                     F.first("mean_daily").alias("avg_daily_need")))
    return (reports.top_sellers(lines).join(per_code, "stock_code", "left")
            .select("rank", "stock_code", "description", F.col("total_stock_needed").cast("bigint"),
                    "avg_daily_need"))


def advice_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return advice.advice_report(invoice_lines(spark, data_dir))


def _first_day(forecast: DataFrame) -> DataFrame:
    return (forecast.groupBy("stock_code")
            .agg(F.min_by("predicted_quantity", "date").alias("quantity")))


def advice_class(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = invoice_lines(spark, data_dir)
    return advice.advice_class(reports.average_line_quantity(lines), _first_day(_fallback_from_lines(lines)))


def advice_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return advice.advice_requests(advice_class(spark, data_dir))


FALLBACK_FORECAST_SQL = f"""
WITH l AS (SELECT stock_code, timezone('UTC', invoice_ts) AS invoice_ts, {_ZERO.format('quantity')} AS q
           FROM {_LINES} x WHERE invoice_ts IS NOT NULL),
last AS (SELECT stock_code, max(invoice_ts) AS last_ts FROM l GROUP BY 1),
trail AS (SELECT l.stock_code, sum(q) / 31.0 AS mean_daily FROM l JOIN last USING (stock_code)
          WHERE l.invoice_ts >= last.last_ts - INTERVAL 30 DAY GROUP BY 1),
d AS (SELECT max({_UTC_DATE.format('invoice_ts')}) AS d FROM invoice_lines)
SELECT stock_code, CAST(d.d + (k + 1) * INTERVAL 1 DAY AS DATE) AS date,
       CAST(round_even(greatest(1.0, mean_daily), 0) AS BIGINT) AS predicted_quantity, mean_daily
FROM trail, d, range(14) r(k)
"""

BEST_SELLER_STOCK_PLAN_SQL = f"""
SELECT t.rank, t.stock_code, t.description, 14 * f.predicted_quantity AS total_stock_needed,
       f.mean_daily AS avg_daily_need
FROM ({TOP_SELLERS_SQL}) t LEFT JOIN (SELECT DISTINCT stock_code, predicted_quantity, mean_daily
                                      FROM ({FALLBACK_FORECAST_SQL})) f USING (stock_code)
"""

ADVICE_REPORT_SQL = f"""
WITH l AS (SELECT stock_code, {_UTC_DATE.format('invoice_ts')} AS date, CAST(trunc(quantity) AS BIGINT) AS q
           FROM {_LINES} x WHERE quantity IS NOT NULL AND NOT isnan(quantity)),
a AS (SELECT stock_code, count(*) AS n_lines, avg(q) AS avg_line_quantity, max(date) AS last_date FROM l GROUP BY 1),
c AS (SELECT l.stock_code, CAST(sum(q) AS DOUBLE) AS current_quantity FROM l JOIN a
        ON l.stock_code = a.stock_code AND l.date = a.last_date GROUP BY 1)
SELECT a.stock_code, n_lines, avg_line_quantity, c.current_quantity,
       CASE WHEN avg_line_quantity = 0 THEN 'no_history'
            WHEN c.current_quantity < avg_line_quantity THEN 'boost_sales' ELSE 'restock' END AS advice
FROM a LEFT JOIN c USING (stock_code)
"""

ADVICE_CLASS_SQL = f"""
SELECT a.stock_code, f.predicted_quantity AS quantity, a.avg_line_quantity, a.n_lines,
       CASE WHEN a.avg_line_quantity = 0 THEN 'no_history'
            WHEN f.predicted_quantity < a.avg_line_quantity THEN 'boost_sales' ELSE 'restock' END AS advice
FROM ({AVERAGE_LINE_QUANTITY_SQL}) a
JOIN (SELECT DISTINCT stock_code, predicted_quantity FROM ({FALLBACK_FORECAST_SQL})) f USING (stock_code)
"""

ADVICE_REQUESTS_SQL = f"""
SELECT stock_code, advice,
       CASE advice WHEN 'restock' THEN 'Restock ' || stock_code || ': ' || quantity || ' units expected, average '
                                       || printf('%.2f', round(avg_line_quantity, 2)) || ' per line.'
                   WHEN 'boost_sales' THEN 'Boost sales of ' || stock_code || ': ' || quantity
                                       || ' units expected, average ' || printf('%.2f', round(avg_line_quantity, 2))
                                       || ' per line.'
                   ELSE 'No sales history for ' || stock_code || '.' END AS request
FROM ({ADVICE_CLASS_SQL}) c
"""
