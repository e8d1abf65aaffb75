"""Tag jobs over ``scan_lines``, ``tag_map`` and ``invoice_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import tags
from ..sources.tables import invoice_lines, scan_lines, tag_map
from .sales import _LINES, _STRIP, _ZERO


def scan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.scan_events(scan_lines(spark, data_dir))


def debounce_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.debounce_scans(tags.scan_events(scan_lines(spark, data_dir)))


def latest_tag_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.latest_tag_map(tag_map(spark, data_dir))


def resolve_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    events = tags.scan_events(scan_lines(spark, data_dir))
    resolved = tags.resolve_tags(events, tags.latest_tag_map(tag_map(spark, data_dir)))
    return resolved.select("scan_id", "rfid_uid", "stock_code", "description", "mapped")


def best_unmapped_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.best_unmapped_product(invoice_lines(spark, data_dir), tag_map(spark, data_dir))


def assign_new_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    events = tags.scan_events(scan_lines(spark, data_dir))
    return tags.assign_new_tags(events, tag_map(spark, data_dir), invoice_lines(spark, data_dir))


def unmapped_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.unmapped_products(invoice_lines(spark, data_dir), tag_map(spark, data_dir))


def tag_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.tag_coverage(invoice_lines(spark, data_dir), tag_map(spark, data_dir))


def approx_daily_distinct_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.daily_distinct_tags(tags.scan_events(scan_lines(spark, data_dir)))


SCAN_EVENTS_SQL = f"""
WITH s AS (SELECT scan_id, store_id, reader_id, ts, {_STRIP.format('line')} AS x
           FROM (SELECT DISTINCT ON (scan_id) * FROM scan_lines))
SELECT scan_id, store_id, reader_id, timezone('UTC', ts) AS ts, {_STRIP.format('substr(x, 10)')} AS rfid_uid
FROM s WHERE starts_with(x, 'RFID_UID:') AND length({_STRIP.format('substr(x, 10)')}) > 0
"""

DEBOUNCE_SCANS_SQL = f"""
WITH RECURSIVE e AS (SELECT *, row_number() OVER (PARTITION BY reader_id ORDER BY ts, scan_id) AS rn
                     FROM ({SCAN_EVENTS_SQL})),
k(reader_id, rn, last_kept, kept) AS (
  SELECT reader_id, rn, ts, true FROM e WHERE rn = 1
  UNION ALL
  SELECT e.reader_id, e.rn,
         CASE WHEN e.ts >= k.last_kept + INTERVAL 1 SECOND THEN e.ts ELSE k.last_kept END,
         e.ts >= k.last_kept + INTERVAL 1 SECOND
  FROM k JOIN e ON e.reader_id = k.reader_id AND e.rn = k.rn + 1)
SELECT e.scan_id, e.reader_id, e.ts, e.rfid_uid FROM k JOIN e USING (reader_id, rn) WHERE kept
"""

LATEST_TAG_MAP_SQL = """
SELECT rfid_uid, arg_min_null(stock_code, entry_no) AS stock_code, arg_min_null(description, entry_no) AS description,
       min(entry_no) AS entry_no
FROM tag_map GROUP BY 1
"""

RESOLVE_TAGS_SQL = f"""
SELECT e.scan_id, e.rfid_uid, m.stock_code,
       CASE WHEN m.rfid_uid IS NULL THEN 'Not Mapped' ELSE m.description END AS description,
       m.rfid_uid IS NOT NULL AS mapped
FROM ({SCAN_EVENTS_SQL}) e LEFT JOIN ({LATEST_TAG_MAP_SQL}) m USING (rfid_uid)
"""

_CANDIDATES = f"""(SELECT {_STRIP.format('stock_code')} AS stock_code,
       coalesce({_STRIP.format('arg_min_null(description, line_id)')}, 'Unknown') AS description,
       sum({_ZERO.format('quantity')}) AS net_quantity
  FROM {_LINES} x WHERE invoice_ts IS NOT NULL
  GROUP BY {_STRIP.format('stock_code')}
  HAVING {_STRIP.format('stock_code')} NOT IN (SELECT {_STRIP.format('stock_code')} FROM tag_map
                                               WHERE stock_code IS NOT NULL))"""

BEST_UNMAPPED_PRODUCT_SQL = f"""
SELECT stock_code, description, net_quantity FROM {_CANDIDATES} c ORDER BY net_quantity DESC, stock_code LIMIT 1
"""

ASSIGN_NEW_TAGS_SQL = f"""
WITH t AS (SELECT rfid_uid, min(scan_id) AS first_scan_id FROM ({SCAN_EVENTS_SQL}) e
           WHERE rfid_uid NOT IN (SELECT rfid_uid FROM tag_map) GROUP BY 1),
rt AS (SELECT *, row_number() OVER (ORDER BY first_scan_id, rfid_uid) AS rank FROM t),
rc AS (SELECT *, row_number() OVER (ORDER BY net_quantity DESC, stock_code) AS pos FROM {_CANDIDATES} c)
SELECT rt.rfid_uid, rt.rank, rt.first_scan_id, rc.stock_code, rc.description
FROM rt LEFT JOIN rc ON rc.pos = rt.rank
"""

UNMAPPED_PRODUCTS_SQL = f"""
SELECT {_STRIP.format('stock_code')} AS stock_code FROM invoice_lines WHERE stock_code IS NOT NULL
EXCEPT
SELECT {_STRIP.format('stock_code')} FROM tag_map
"""

TAG_COVERAGE_SQL = f"""
SELECT (SELECT count(*) FROM tag_map) AS map_rows,
       (SELECT count(DISTINCT {_STRIP.format('stock_code')}) FROM tag_map) AS mapped_products,
       (SELECT count(*) FROM ({UNMAPPED_PRODUCTS_SQL})) AS unmapped_products
"""
