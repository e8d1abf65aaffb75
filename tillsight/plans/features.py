"""Model-input jobs: lag rows, next-step rows, live-dwell rows, splits and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import features, series, tags
from ..operators.asof import attach_latest
from ..operators.footfall import person_detections, rolling_average_dwell, store_dwell_ticks
from ..sources.tables import frames, invoice_lines, scan_lines, tag_map
from .footfall import SCAN_DWELL_HOLD_SQL
from .sales import DAILY_PANEL_SQL
from .tags import RESOLVE_TAGS_SQL

LAG_COLUMNS = ["stock_code", "date", "quantity", *features.FEATURES]


def panel_lag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.lag_features(series.build_daily_panel(invoice_lines(spark, data_dir)))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_lag_rows(spark, data_dir).select(*LAG_COLUMNS)


def next_step_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.next_step_features(series.build_daily_panel(invoice_lines(spark, data_dir)))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.chronological_split(panel_lag_rows(spark, data_dir))


def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.walk_forward_folds(panel_lag_rows(spark, data_dir)).select("stock_code", "fold", "date", "role")


def live_dwell_features(spark: SparkSession, data_dir: str) -> DataFrame:
    events = tags.scan_events(scan_lines(spark, data_dir))
    resolved = tags.resolve_tags(events, tags.latest_tag_map(tag_map(spark, data_dir)))
    f = frames(spark, data_dir)
    ticks = store_dwell_ticks(rolling_average_dwell(f, person_detections(f, dedupe=False)))
    dwell = attach_latest(events, ticks, mode="hold")
    nxt = features.next_step_features(series.build_daily_panel(invoice_lines(spark, data_dir)))
    return features.live_dwell_features(resolved, nxt, dwell)


_LAGS = ", ".join(
    f"lag({src}, {k}) OVER w AS {short}_lag_{k}"
    for src, short in (("quantity", "quantity"), ("avg_people_count", "people"), ("avg_time_spent", "time"))
    for k in (1, 2, 3))

LAG_FEATURES_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT stock_code, date, quantity, {_LAGS}, row_number() OVER w AS rn
  FROM ({DAILY_PANEL_SQL}) p WINDOW w AS (PARTITION BY stock_code ORDER BY date))
WHERE rn > 3
"""

_NEXT = ", ".join(
    f"{'' if k == 1 else 'lag('}{src}{'' if k == 1 else f', {k - 1})'}{'' if k == 1 else ' OVER w'} AS {short}_lag_{k}"
    for src, short in (("quantity", "quantity"), ("avg_people_count", "people"), ("avg_time_spent", "time"))
    for k in (1, 2, 3))

NEXT_STEP_FEATURES_SQL = f"""
SELECT stock_code, CAST(date + INTERVAL 1 DAY AS DATE) AS date, * EXCLUDE (stock_code, date, last, n) FROM (
  SELECT stock_code, date, {_NEXT}, row_number() OVER (PARTITION BY stock_code ORDER BY date DESC) AS last,
         count(*) OVER (PARTITION BY stock_code) AS n
  FROM ({DAILY_PANEL_SQL}) p WINDOW w AS (PARTITION BY stock_code ORDER BY date))
WHERE last = 1 AND n >= 3
"""

CHRONOLOGICAL_SPLIT_SQL = f"""
SELECT stock_code, date, CASE WHEN rn > n - ceil(0.2 * n) THEN 'test' ELSE 'train' END AS part
FROM (SELECT stock_code, date, row_number() OVER (PARTITION BY stock_code ORDER BY date) AS rn,
             count(*) OVER (PARTITION BY stock_code) AS n FROM ({LAG_FEATURES_SQL}) l)
"""

WALK_FORWARD_FOLDS_SQL = f"""
WITH r AS (SELECT stock_code, date, row_number() OVER (PARTITION BY stock_code ORDER BY date) AS rn,
                  count(*) OVER (PARTITION BY stock_code) AS n FROM ({LAG_FEATURES_SQL}) l),
f AS (SELECT stock_code, n, CAST(unnest(range(30)) AS INTEGER) AS fold FROM (SELECT DISTINCT stock_code, n FROM r)
      WHERE n >= 45)
SELECT f.stock_code, f.fold, r.date, CASE WHEN r.rn = f.n - 29 + f.fold THEN 'test' ELSE 'train' END AS role
FROM f JOIN r ON r.stock_code = f.stock_code AND r.rn <= f.n - 29 + f.fold
"""

LIVE_DWELL_FEATURES_SQL = f"""
SELECT r.scan_id, n.stock_code, n.date, n.quantity_lag_1, n.quantity_lag_2, n.quantity_lag_3,
       h.dwell_sec AS people_lag_1, n.people_lag_2, n.people_lag_3, n.time_lag_1, n.time_lag_2, n.time_lag_3
FROM ({RESOLVE_TAGS_SQL}) r JOIN ({NEXT_STEP_FEATURES_SQL}) n
  ON regexp_replace(r.stock_code, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') = n.stock_code
JOIN ({SCAN_DWELL_HOLD_SQL}) h ON h.scan_id = r.scan_id
WHERE r.mapped
"""
