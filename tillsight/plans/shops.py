"""Jobs that bring sales, footfall and tags together, and stock plans for chosen products and for judging the plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import strip_edges, utc_date, zero_if_missing
from ..operators import measured, series, shops, tags
from ..operators import footfall as footfall_ops
from ..operators.cleaning import dated_lines
from ..operators.series import trailing_daily
from ..operators.stockplan import SERIES_DAYS, daily_seasonal_models, stock_plan, stored_plan_lines
from ..session import table_path
from ..sources.sinks import read_keyed_table, write_keyed_table
from ..sources.tables import frames, invoice_lines, read_table, scan_lines, tag_map
from . import footfall, forecast
from . import tags as tag_jobs


def shop_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    seen = frames(spark, data_dir)
    per_day = footfall_ops.daily_footfall(seen, footfall_ops.person_detections(seen))
    return shops.shop_conversion(invoice_lines(spark, data_dir), read_table(spark, data_dir, "invoice_shops"), per_day)


def product_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = tags.debounce_scans(tags.scan_events(scan_lines(spark, data_dir)))
    mapped = tags.resolve_tags(kept, tags.latest_tag_map(tag_map(spark, data_dir))).where("mapped")
    dwell = footfall.scan_dwell_hold(spark, data_dir).select("scan_id", "store_id", "dwell_sec")
    return shops.product_interest(mapped.join(dwell, "scan_id"), invoice_lines(spark, data_dir),
                                  read_table(spark, data_dir, "invoice_shops"))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return shops.bought_together(invoice_lines(spark, data_dir))


def chosen_products_plan(spark: SparkSession, data_dir: str, codes: list[str] | None = None, horizon: int = 14,
                         out_dir: str | None = None) -> DataFrame:
    """Stock plan for chosen products, by default those that carry tags; only their lines are read into models.

    The needs of each day are stored as a table. A code that was never sold has the method 'none'.
    """
    lines = invoice_lines(spark, data_dir)
    given = tag_map(spark, data_dir) if codes is None else spark.createDataFrame([(c,) for c in codes], "stock_code string")
    chosen = given.select(strip_edges("stock_code").alias("stock_code")).where("stock_code IS NOT NULL").distinct()
    start = F.date_add(lines.select(F.max(utc_date("invoice_ts"))).scalar(), 1)
    wanted = lines.withColumn("stock_code", strip_edges("stock_code")).join(chosen, "stock_code", "left_semi")
    path = out_dir or table_path(spark, "chosen_products_days", data_dir)
    write_keyed_table(stock_plan(wanted, start, horizon)[0], path, ["stock_code", "date"])
    total = read_keyed_table(spark, path).groupBy("stock_code").agg(
        F.first("method").alias("method"), F.first("history_end").alias("history_end"), F.min("date").alias("first_day"),
        F.first("total_stock_needed").alias("total_stock_needed"), F.first("avg_daily_need").alias("avg_daily_need"))
    described = total.join(series.first_descriptions(wanted), "stock_code", "left")
    return chosen.join(described, "stock_code", "left").select(
        "stock_code", "description", F.coalesce("method", F.lit("none")).alias("method"), "history_end", "first_day",
        "total_stock_needed", "avg_daily_need")


def stock_plan_backtest(spark: SparkSession, data_dir: str, horizon: int = 14) -> DataFrame:
    """Plan every product as of ``horizon`` days before the data ends, by model and by fallback, and compare with sales."""
    lines = invoice_lines(spark, data_dir)
    cut = F.date_sub(lines.select(F.max(utc_date("invoice_ts"))).scalar(), horizon)
    known = lines.where(utc_date("invoice_ts") <= cut)
    path = table_path(spark, "backtest_models", data_dir)
    sold = stored_plan_lines(known)
    write_keyed_table(daily_seasonal_models(trailing_daily(sold, SERIES_DAYS), horizon), path, ["stock_code"])
    models = read_keyed_table(spark, path)
    start = F.date_add(cut, 1)
    plans = stock_plan(known, start, horizon, models=models, sold=sold)[0].where("method = 'model'").unionByName(
        stock_plan(known, start, horizon, models=models.limit(0), sold=sold)[0])
    later = dated_lines(lines.where(utc_date("invoice_ts") > cut), ["stock_code", "invoice_ts", "quantity"])
    sold = later.groupBy(strip_edges("stock_code").alias("stock_code"), utc_date("invoice_ts").alias("date")).agg(
        F.sum(zero_if_missing("quantity")).alias("sold"))
    actual = F.coalesce("sold", F.lit(0.0))
    judged = plans.join(sold, ["stock_code", "date"], "left").groupBy("stock_code", "method").agg(
        F.sum("predicted_quantity").alias("planned_total"), F.sum(actual).alias("actual_total"),
        F.avg(F.abs(F.col("predicted_quantity") - actual)).alias("mae"))
    place = F.row_number().over(Window.partitionBy("stock_code").orderBy("mae", "method"))
    return judged.withColumn("best", place == 1)


def shop_stock_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stock plan of every product, split among the shops that sell it."""
    totals = forecast.stock_plan(spark, data_dir).select("stock_code", "total_stock_needed").distinct()
    return shops.shop_stock_plan(totals, invoice_lines(spark, data_dir), read_table(spark, data_dir, "invoice_shops"))


def measured_footfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """The people and dwell that cameras measured in the five minutes up to every sales line."""
    return measured.measured_footfall(invoice_lines(spark, data_dir), read_table(spark, data_dir, "invoice_shops"), frames(spark, data_dir))


_SHOP = "(SELECT invoice, arg_min(struct_pack(s := store_id), receipt_id).s AS store_id FROM invoice_shops GROUP BY 1)"
_LINES = "(SELECT DISTINCT ON (line_id) *, CAST(timezone('UTC', invoice_ts) AS DATE) AS date FROM invoice_lines)"


def _trimmed(column: str) -> str:
    return f"regexp_replace({column}, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')"


SHOP_CONVERSION_SQL = f"""
WITH f AS ({footfall.DAILY_FOOTFALL_SQL}),
s AS (SELECT store_id, date, count(*) AS lines_sold, count(DISTINCT invoice) AS invoices
      FROM {_LINES} l JOIN {_SHOP} r USING (invoice)
      WHERE store_id IS NOT NULL AND date IS NOT NULL AND quantity > 0 AND NOT isnan(quantity) GROUP BY ALL)
SELECT store_id, date, visitors, mean_dwell_sec, coalesce(lines_sold, 0) AS lines_sold, coalesce(invoices, 0) AS invoices,
       CASE WHEN visitors > 0 THEN coalesce(invoices, 0) / visitors END AS conversion
FROM f FULL JOIN s USING (store_id, date)
"""

PRODUCT_INTEREST_SQL = f"""
WITH u AS (SELECT store_id, {_trimmed('stock_code')} AS stock_code, date,
                  sum(CASE WHEN isnan(quantity) THEN 0 ELSE coalesce(quantity, 0) END) AS units
           FROM {_LINES} l JOIN {_SHOP} r USING (invoice) WHERE store_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL),
i AS (SELECT h.store_id, {_trimmed('m.stock_code')} AS stock_code, CAST(h.ts AS DATE) AS date, count(*) AS scans,
             count(DISTINCT k.rfid_uid) AS tags, avg(h.dwell_sec) AS mean_dwell_sec
      FROM ({tag_jobs.DEBOUNCE_SCANS_SQL}) k JOIN ({footfall.SCAN_DWELL_HOLD_SQL}) h USING (scan_id)
      JOIN ({tag_jobs.LATEST_TAG_MAP_SQL}) m USING (rfid_uid) GROUP BY ALL)
SELECT i.*, coalesce(a.units, 0.0) AS units_same_day,
       CASE WHEN i.date < (SELECT max(date) FROM {_LINES} l) THEN coalesce(b.units, 0.0) END AS units_next_day
FROM i LEFT JOIN u a ON a.store_id = i.store_id AND a.stock_code = i.stock_code AND a.date = i.date
LEFT JOIN u b ON b.store_id = i.store_id AND b.stock_code = i.stock_code AND b.date = i.date + 1
"""

BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT invoice, {_trimmed('stock_code')} AS code FROM invoice_lines
           WHERE quantity > 0 AND NOT isnan(quantity) AND invoice IS NOT NULL),
n AS (SELECT code, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.code AS code_a, y.code AS code_b, count(*) AS invoices_both
      FROM b x JOIN b y ON x.invoice = y.invoice AND x.code < y.code GROUP BY ALL)
SELECT code_a, code_b, invoices_both, na.n AS invoices_a, nb.n AS invoices_b,
       invoices_both * (SELECT count(DISTINCT invoice) FROM b) / (na.n * nb.n) AS lift
FROM p JOIN n na ON na.code = code_a JOIN n nb ON nb.code = code_b
"""

MEASURED_FOOTFALL_SQL = f"""
WITH o AS ({footfall.FRAME_OCCUPANCY_SQL}), d AS ({footfall.PERSON_DETECTIONS_SQL}),
l AS (SELECT line_id, store_id, timezone('UTC', invoice_ts) AS t FROM {_LINES} x LEFT JOIN {_SHOP} r USING (invoice)),
c AS (SELECT line_id, camera_id, count(*) AS n, avg(people) AS people
      FROM l JOIN (SELECT DISTINCT store_id, camera_id FROM frames) USING (store_id) JOIN o USING (camera_id)
      WHERE o.ts BETWEEN t - INTERVAL 300 SECOND AND t GROUP BY ALL),
k AS (SELECT line_id, t, d.camera_id, d.track_id FROM l JOIN d USING (store_id) WHERE d.ts BETWEEN t - INTERVAL 300 SECOND AND t GROUP BY ALL),
s AS (SELECT line_id, camera_id, track_id, epoch_us(max(d.ts)) - epoch_us(min(d.ts)) AS span
      FROM k JOIN d USING (camera_id, track_id) WHERE d.ts <= t GROUP BY ALL)
SELECT l.line_id, l.store_id, coalesce((SELECT sum(n) FROM c WHERE c.line_id = l.line_id), 0)::BIGINT AS frames,
       (SELECT sum(people) FROM c WHERE c.line_id = l.line_id) AS people_count,
       CASE WHEN EXISTS (SELECT 1 FROM c WHERE c.line_id = l.line_id)
            THEN coalesce((SELECT avg(span) / 1e6 FROM s WHERE s.line_id = l.line_id), 0) END AS time_spent
FROM l
"""
