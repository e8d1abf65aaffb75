"""Jobs over products: the clean catalogue, days without sales and the sales that returns came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import products
from ..session import table_path
from ..sources.sinks import write_keyed_table
from ..sources.tables import invoice_lines
from .sales import _LINES, _STRIP, DAILY_PANEL_SQL


def product_catalogue(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One clean record per product; a table from every stored code spelling to its clean code is written beside it."""
    lines = invoice_lines(spark, data_dir)
    spellings = lines.select(F.col("stock_code").alias("spelling"), products.clean_code("stock_code").alias("stock_code")).distinct()
    write_keyed_table(spellings, out_dir or table_path(spark, "code_spellings", data_dir), ["stock_code", "spelling"])
    return products.product_catalogue(lines)


def stockout_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.stockout_runs(invoice_lines(spark, data_dir))


def match_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.match_returns(invoice_lines(spark, data_dir))


_CLEAN = f"regexp_replace({_STRIP}, '[ \\t\\r\\n]+', ' ', 'g')"
_UPPER = "translate({0}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"

PRODUCT_CATALOGUE_SQL = f"""
WITH l AS (SELECT *, {_UPPER.format(_STRIP.format('stock_code'))} AS code, quantity > 0 AND NOT isnan(quantity) AS sale,
                  nullif({_UPPER.format(_CLEAN.format('description'))}, '') AS text, CAST(timezone('UTC', invoice_ts) AS DATE) AS day
           FROM {_LINES} x),
d AS (SELECT code, text, row_number() OVER (PARTITION BY code ORDER BY count(*) DESC, text) AS r FROM l WHERE sale AND text IS NOT NULL GROUP BY code, text),
c AS (SELECT code, category, row_number() OVER (PARTITION BY code ORDER BY count(*) DESC, category) AS r FROM l WHERE category IS NOT NULL GROUP BY code, category),
p AS (SELECT code, price, row_number() OVER (PARTITION BY code ORDER BY invoice_ts DESC, line_id DESC) AS r
      FROM l WHERE sale AND price > 0 AND invoice_ts IS NOT NULL)
SELECT l.code AS stock_code, any_value(d.text) AS description, any_value(c.category) AS category, any_value(p.price) AS price,
       min(day) FILTER (WHERE sale) AS first_sale, max(day) FILTER (WHERE sale) AS last_sale, count(DISTINCT stock_code) AS code_spellings
FROM l LEFT JOIN d ON d.code = l.code AND d.r = 1 LEFT JOIN c ON c.code = l.code AND c.r = 1 LEFT JOIN p ON p.code = l.code AND p.r = 1
GROUP BY l.code
"""

STOCKOUT_RUNS_SQL = f"""
WITH p AS (SELECT stock_code, date, quantity FROM ({DAILY_PANEL_SQL})),
e AS (SELECT max(CAST(timezone('UTC', invoice_ts) AS DATE)) AS last FROM invoice_lines),
a AS (SELECT * FROM p UNION ALL
      SELECT stock_code, CAST(unnest(generate_series(max(date) + 1, (SELECT last FROM e), INTERVAL 1 DAY)) AS DATE), 0 FROM p GROUP BY 1),
w AS (SELECT *, avg(quantity) OVER b AS usual, count(*) FILTER (WHERE quantity > 0) OVER b AS selling,
             count(*) FILTER (WHERE quantity > 0) OVER (PARTITION BY stock_code ORDER BY date) AS run
      FROM a WINDOW b AS (PARTITION BY stock_code ORDER BY date ROWS BETWEEN 31 PRECEDING AND 1 PRECEDING))
SELECT stock_code, min(date) AS first_day, max(date) AS last_day, count(*) AS days, max(date) = (SELECT last FROM e) AS ongoing,
       arg_min(selling, date) AS selling_days, arg_min_null(usual, date) AS usual_daily,
       CASE WHEN arg_min_null(usual, date) IS NOT NULL THEN greatest(0, count(*) * arg_min_null(usual, date)) END AS missed_units
FROM w WHERE quantity <= 0 GROUP BY stock_code, run
"""
