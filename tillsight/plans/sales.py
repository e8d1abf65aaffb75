"""Sales series and reports as jobs over the ``invoice_lines`` table.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. The SQL
constants state the same results in DuckDB over views named after the
tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import cleaning, reports, series
from ..operators.features import history_gate as _history_gate
from ..session import table_path
from ..sources.sinks import read_keyed_table, write_keyed_table
from ..sources.tables import invoice_lines


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.report_lines(invoice_lines(spark, data_dir))


def daily_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.daily_sparse(invoice_lines(spark, data_dir))


def build_daily_panel(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Build the dense daily panel, store it keyed by (stock_code, date), return the stored table.

    A rebuild overwrites the stored panel whole.
    """
    path = path or table_path(spark, "daily_panel", data_dir)
    panel = series.build_daily_panel(invoice_lines(spark, data_dir))
    write_keyed_table(panel, path, ["stock_code", "date"])
    return read_keyed_table(spark, path)


def daily_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.daily_trailing(invoice_lines(spark, data_dir))


def hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.hourly_series(invoice_lines(spark, data_dir))


def weekly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.weekly_series(invoice_lines(spark, data_dir))


def first_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.first_descriptions(invoice_lines(spark, data_dir))


def history_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = invoice_lines(spark, data_dir)
    return _history_gate(series.build_daily_panel(lines), series.weekly_series(lines),
                         series.hourly_series(lines))


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_summary(invoice_lines(spark, data_dir))


def average_line_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.average_line_quantity(invoice_lines(spark, data_dir))


def compare_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.compare_products(invoice_lines(spark, data_dir))


def traffic_vs_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.traffic_vs_sales(invoice_lines(spark, data_dir))


def launch_vs_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.launch_vs_volume(invoice_lines(spark, data_dir))


def daily_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_total(series.build_daily_panel(invoice_lines(spark, data_dir)))


def footfall_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.footfall_correlation(series.daily_sparse(invoice_lines(spark, data_dir)))


def code_for_description(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.code_for_description(invoice_lines(spark, data_dir))


def volume_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.volume_extremes(invoice_lines(spark, data_dir))


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_sellers(invoice_lines(spark, data_dir))


def top_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_codes(invoice_lines(spark, data_dir))


def recent_frequent_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.recent_frequent_codes(invoice_lines(spark, data_dir))


def first_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.first_codes(invoice_lines(spark, data_dir))


def sales_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sales_by_weekday_hour(invoice_lines(spark, data_dir))


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL over views named after the tables.
# ---------------------------------------------------------------------------

_LINES = "(SELECT DISTINCT ON (line_id) * FROM invoice_lines)"
_STRIP = "regexp_replace({0}, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')"
_UTC_DATE = "CAST(timezone('UTC', {0}) AS DATE)"
_ZERO = "coalesce(CASE WHEN isnan({0}) THEN 0.0 ELSE {0} END, 0.0)"
_REPORT = f"""(SELECT *, {_UTC_DATE.format('invoice_ts')} AS date FROM {_LINES}
  WHERE invoice_ts IS NOT NULL AND quantity IS NOT NULL AND NOT isnan(quantity) AND price IS NOT NULL
    AND people_count IS NOT NULL AND NOT isnan(people_count) AND time_spent IS NOT NULL
    AND NOT isnan(time_spent) AND quantity > 0 AND description IS NOT NULL)"""

REPORT_LINES_SQL = f"""
SELECT line_id, invoice, timezone('UTC', invoice_ts) AS invoice_ts, stock_code, description, quantity, price,
       people_count, time_spent, date, CAST(hour(timezone('UTC', invoice_ts)) AS INTEGER) AS hour,
       dayname(timezone('UTC', invoice_ts)) AS day_name,
       CAST(weekofyear(timezone('UTC', invoice_ts)) AS INTEGER) AS iso_week,
       CAST(year(timezone('UTC', invoice_ts)) AS INTEGER) AS year,
       quantity * CAST(price AS DOUBLE) AS revenue
FROM {_REPORT} r
"""

DAILY_SPARSE_SQL = f"""
SELECT stock_code, {_UTC_DATE.format('invoice_ts')} AS date, sum(quantity) AS quantity,
       avg(CASE WHEN isnan(people_count) THEN NULL ELSE people_count END) AS avg_people_count,
       avg(CASE WHEN isnan(time_spent) THEN NULL ELSE time_spent END) AS avg_time_spent
FROM {_LINES} l
WHERE invoice_ts IS NOT NULL AND quantity IS NOT NULL AND NOT isnan(quantity)
GROUP BY 1, 2
"""

DAILY_PANEL_SQL = f"""
WITH l AS (
  SELECT {_STRIP.format('stock_code')} AS code, {_STRIP.format('description')} AS description,
         {_UTC_DATE.format('invoice_ts')} AS date, line_id,
         {_ZERO.format('quantity')} AS q, {_ZERO.format('people_count')} AS p, {_ZERO.format('time_spent')} AS t
  FROM {_LINES} x WHERE invoice_ts IS NOT NULL AND stock_code IS NOT NULL),
s1 AS (SELECT code, description, date, sum(q) AS q, avg(p) AS p, avg(t) AS t FROM l GROUP BY ALL),
s2 AS (SELECT code, date, sum(q) AS quantity, avg(p) AS avg_people_count, avg(t) AS avg_time_spent
       FROM s1 GROUP BY ALL),
first_desc AS (SELECT code, coalesce(arg_min_null(description, line_id), 'Unknown') AS description
               FROM l GROUP BY code),
spans AS (SELECT code, min(date) AS d0, max(date) AS d1 FROM s2 GROUP BY code),
days AS (SELECT code, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS date FROM spans)
SELECT d.code AS stock_code, d.date, coalesce(s2.quantity, 0.0) AS quantity,
       coalesce(s2.avg_people_count, 0.0) AS avg_people_count,
       coalesce(s2.avg_time_spent, 0.0) AS avg_time_spent, f.description
FROM days d LEFT JOIN s2 USING (code, date) JOIN first_desc f USING (code)
"""

DAILY_TRAILING_SQL = f"""
WITH l AS (SELECT stock_code, timezone('UTC', invoice_ts) AS invoice_ts, {_ZERO.format('quantity')} AS q
           FROM {_LINES} x WHERE invoice_ts IS NOT NULL),
last AS (SELECT stock_code, max(invoice_ts) AS last_ts FROM l GROUP BY 1),
sums AS (SELECT l.stock_code, CAST(l.invoice_ts AS DATE) AS date, sum(q) AS q
         FROM l JOIN last USING (stock_code) WHERE l.invoice_ts >= last.last_ts - INTERVAL 90 DAY GROUP BY 1, 2),
days AS (SELECT stock_code, CAST(unnest(generate_series(CAST(last_ts AS DATE) - INTERVAL 90 DAY,
                CAST(last_ts AS DATE), INTERVAL 1 DAY)) AS DATE) AS date FROM last)
SELECT d.stock_code, d.date, coalesce(sums.q, 0.0) AS quantity FROM days d LEFT JOIN sums USING (stock_code, date)
"""

HOURLY_SERIES_SQL = f"""
WITH h AS (SELECT stock_code, date_trunc('hour', timezone('UTC', invoice_ts)) AS hour, sum(quantity) AS q
           FROM {_LINES} x WHERE invoice_ts IS NOT NULL AND quantity > 0 AND NOT isnan(quantity) AND price > 0
           GROUP BY 1, 2),
spans AS (SELECT stock_code, min(hour) AS h0, max(hour) AS h1 FROM h GROUP BY 1),
hours AS (SELECT stock_code, unnest(generate_series(h0, h1, INTERVAL 1 HOUR)) AS hour FROM spans)
SELECT s.stock_code, s.hour, coalesce(h.q, 0.0) AS quantity FROM hours s LEFT JOIN h USING (stock_code, hour)
"""

WEEKLY_SERIES_SQL = f"""
WITH w AS (SELECT stock_code, CAST(date + ((7 - isodow(date)) % 7) * INTERVAL 1 DAY AS DATE) AS week_end,
                  sum(quantity) AS q FROM {_REPORT} r GROUP BY 1, 2),
spans AS (SELECT stock_code, min(week_end) AS w0, max(week_end) AS w1 FROM w GROUP BY 1),
weeks AS (SELECT stock_code, CAST(unnest(generate_series(w0, w1, INTERVAL 7 DAY)) AS DATE) AS week_end FROM spans)
SELECT k.stock_code, k.week_end, coalesce(w.q, 0.0) AS quantity FROM weeks k LEFT JOIN w USING (stock_code, week_end)
"""

FIRST_DESCRIPTIONS_SQL = f"""
SELECT {_STRIP.format('stock_code')} AS stock_code,
       coalesce({_STRIP.format('arg_min_null(description, line_id)')}, 'Unknown') AS description
FROM {_LINES} x WHERE stock_code IS NOT NULL GROUP BY 1
"""

PRODUCT_SUMMARY_SQL = f"""
WITH l AS (SELECT stock_code, description, line_id, timezone('UTC', invoice_ts) AS invoice_ts,
                  {_ZERO.format('quantity')} AS q FROM {_LINES} x WHERE invoice_ts IS NOT NULL),
last AS (SELECT stock_code, max(invoice_ts) AS last_ts FROM l GROUP BY 1),
trail AS (SELECT l.stock_code, sum(q) AS s FROM l JOIN last USING (stock_code)
          WHERE l.invoice_ts >= last.last_ts - INTERVAL 90 DAY GROUP BY 1)
SELECT stock_code, {_STRIP.format('arg_min_null(description, line_id)')} AS description, sum(q) AS total_quantity,
       any_value(trail.s) / 91.0 AS daily_average
FROM l JOIN trail USING (stock_code) GROUP BY stock_code
"""

AVERAGE_LINE_QUANTITY_SQL = f"""
SELECT stock_code, count(*) AS n_lines, avg(CAST(trunc(quantity) AS BIGINT)) AS avg_line_quantity
FROM {_LINES} x WHERE quantity IS NOT NULL AND NOT isnan(quantity) GROUP BY 1
"""

COMPARE_PRODUCTS_SQL = f"""
WITH d AS (SELECT description, count(*) AS n, sum(quantity) AS total_quantity FROM {_REPORT} r GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY n DESC, description) AS pos FROM d),
packs AS (SELECT CASE WHEN count(*) > 2 THEN count(*) FILTER (WHERE pos <= 2 AND starts_with(description, 'PACK OF')) ELSE 0 END AS k FROM r)
SELECT CAST(CASE WHEN pos = 1 THEN 1 ELSE 2 END AS INTEGER) AS slot, description, total_quantity
FROM r, packs WHERE pos = 1 OR (pos = 2 AND k < 2) OR (pos = 3 AND k = 2)
"""

TRAFFIC_VS_SALES_SQL = f"""
SELECT date, sum(people_count) AS people, count(DISTINCT invoice) AS invoices FROM {_REPORT} r GROUP BY 1
"""

LAUNCH_VS_VOLUME_SQL = f"""
SELECT description, min(date) AS first_sale, sum(quantity) AS total_quantity FROM {_REPORT} r GROUP BY 1
"""

DAILY_TOTAL_SQL = f"""
SELECT date, sum(quantity) AS quantity FROM ({DAILY_PANEL_SQL}) p GROUP BY 1
"""

FOOTFALL_CORRELATION_SQL = f"""
WITH s AS ({DAILY_SPARSE_SQL})
SELECT stock_code, count(*) AS n_days,
       CASE WHEN stddev_samp(avg_people_count) FILTER (WHERE quantity IS NOT NULL) > 0
             AND stddev_samp(quantity) FILTER (WHERE avg_people_count IS NOT NULL) > 0
            THEN corr(quantity, avg_people_count) END AS correlation
FROM s GROUP BY 1 HAVING count(*) >= 10
"""

CODE_FOR_DESCRIPTION_SQL = f"""
SELECT description, arg_min_null(stock_code, line_id) AS stock_code FROM {_REPORT} r GROUP BY 1
"""

VOLUME_EXTREMES_SQL = f"""
WITH v AS ({LAUNCH_VS_VOLUME_SQL})
(SELECT 'lowest' AS kind, description, total_quantity FROM v ORDER BY total_quantity, description LIMIT 1)
UNION ALL
(SELECT 'highest' AS kind, description, total_quantity FROM v ORDER BY total_quantity DESC, description LIMIT 1)
"""

TOP_SELLERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY net_quantity DESC, stock_code, description) AS INTEGER) AS rank,
       stock_code, description, net_quantity
FROM (SELECT stock_code, description, sum({_ZERO.format('quantity')}) AS net_quantity FROM {_LINES} x
      WHERE invoice_ts IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL GROUP BY 1, 2)
ORDER BY rank LIMIT 10
"""

TOP_CODES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY quantity DESC, stock_code) AS INTEGER) AS rank, stock_code, quantity
FROM (SELECT stock_code, sum(quantity) AS quantity FROM {_LINES} x
      WHERE invoice_ts IS NOT NULL AND quantity > 0 AND NOT isnan(quantity) AND price > 0 GROUP BY 1)
ORDER BY rank LIMIT 5
"""

RECENT_FREQUENT_CODES_SQL = f"""
WITH r AS {_REPORT}
SELECT CAST(row_number() OVER (ORDER BY lines DESC, stock_code) AS INTEGER) AS rank, stock_code, lines
FROM (SELECT stock_code, count(*) AS lines FROM r
      WHERE date >= (SELECT max(date) FROM r) - INTERVAL 84 DAY GROUP BY 1)
ORDER BY rank LIMIT 5
"""

FIRST_CODES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY stock_code) AS INTEGER) AS rank, stock_code
FROM (SELECT DISTINCT stock_code FROM invoice_lines
      WHERE invoice_ts IS NOT NULL AND quantity IS NOT NULL AND NOT isnan(quantity))
ORDER BY rank LIMIT 5
"""

HISTORY_GATE_SQL = f"""
WITH p AS (SELECT stock_code, count(*) AS panel_days FROM ({DAILY_PANEL_SQL}) x GROUP BY 1),
w AS (SELECT {_STRIP.format('stock_code')} AS stock_code, count(*) AS weeks FROM ({WEEKLY_SERIES_SQL}) x GROUP BY 1),
h AS (SELECT {_STRIP.format('stock_code')} AS stock_code, count(*) AS hours FROM ({HOURLY_SERIES_SQL}) x GROUP BY 1)
SELECT p.stock_code, panel_days, coalesce(weeks, 0) AS weeks, coalesce(hours, 0) AS hours,
       panel_days >= 15 AS next_day_ok, coalesce(weeks, 0) >= 10 AS weekly_ok,
       coalesce(hours, 0) >= 24 AS hourly_ok, panel_days >= 48 AS backtest_ok
FROM p LEFT JOIN w USING (stock_code) LEFT JOIN h USING (stock_code)
"""

SALES_BY_WEEKDAY_HOUR_SQL = f"""
SELECT dayname(timezone('UTC', invoice_ts)) AS day_name, CAST(hour(timezone('UTC', invoice_ts)) AS INTEGER) AS hour,
       count(*) AS lines, sum(quantity) AS quantity, sum(quantity * CAST(price AS DOUBLE)) AS revenue,
       avg(people_count) AS mean_people
FROM {_REPORT} r GROUP BY 1, 2
"""
