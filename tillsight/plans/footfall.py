"""Footfall jobs over ``frames`` (and ``scan_lines`` for dwell at scan time)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import footfall, tags
from ..operators.asof import attach_latest
from ..session import new_output_path
from ..sources.sinks import write_csv_report
from ..sources.tables import frames, scan_lines


def person_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    return footfall.person_detections(frames(spark, data_dir))


def track_dwell(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dwell of every tracked person; also written as a CSV report ordered by camera and track."""
    report = footfall.track_dwell(footfall.person_detections(frames(spark, data_dir), dedupe=False))
    return write_csv_report(report, out_dir or new_output_path(spark, "dwell_report"), ["camera_id", "track_id"])


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return footfall.unique_visitors(frames(spark, data_dir))


def approx_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return footfall.approx_unique_visitors(footfall.person_detections(frames(spark, data_dir), dedupe=False))


def frame_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return footfall.frame_occupancy(frames(spark, data_dir))


def feed_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    return footfall.feed_throughput(frames(spark, data_dir))


def running_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    return footfall.running_dwell(footfall.person_detections(frames(spark, data_dir)))


def camera_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    f = frames(spark, data_dir)
    return footfall.rolling_average_dwell(f, footfall.person_detections(f, dedupe=False))


def rolling_average_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    return camera_dwell(spark, data_dir).select("camera_id", "tick", "avg_dwell_sec", "n_tracks")


def store_dwell_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return footfall.store_dwell_ticks(camera_dwell(spark, data_dir))


def daily_footfall(spark: SparkSession, data_dir: str) -> DataFrame:
    f = frames(spark, data_dir)
    return footfall.daily_footfall(f, footfall.person_detections(f, dedupe=False))


def _scan_dwell(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    events = tags.scan_events(scan_lines(spark, data_dir))
    return attach_latest(events, store_dwell_ticks(spark, data_dir), mode=mode)


def scan_dwell_hold(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scan_dwell(spark, data_dir, "hold")


def scan_dwell_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scan_dwell(spark, data_dir, "consume")


_FRAMES = "(SELECT DISTINCT ON (frame_id) * FROM frames)"

PERSON_DETECTIONS_SQL = f"""
SELECT frame_id, camera_id, store_id, frame_no, timezone('UTC', ts) AS ts, track_ids[i] AS track_id,
       confidences[i] AS confidence
FROM (SELECT *, unnest(range(1, len(track_ids) + 1)) AS i FROM {_FRAMES} f)
WHERE class_ids[i] = 0 AND confidences[i] > 0.4 AND track_ids[i] IS NOT NULL
"""

TRACK_DWELL_SQL = f"""
WITH t AS (SELECT camera_id, track_id, min(ts) AS t0, max(ts) AS t1, count(DISTINCT frame_id) AS total_frames,
                  epoch_us(max(ts)) - epoch_us(min(ts)) AS us
           FROM ({PERSON_DETECTIONS_SQL}) d GROUP BY 1, 2)
SELECT camera_id, track_id, strftime(t0, '%Y-%m-%d %H:%M:%S') AS start_time,
       strftime(t1, '%Y-%m-%d %H:%M:%S') AS end_time,
       CASE WHEN us <= 0 THEN 0.03
            ELSE (us // 10000 + CASE WHEN us % 10000 > 5000 OR (us % 10000 = 5000 AND (us // 10000) % 2 = 1)
                                     THEN 1 ELSE 0 END) / 100.0 END AS dwell_time_sec,
       total_frames
FROM t
"""

UNIQUE_VISITORS_SQL = f"""
SELECT c.camera_id, count(DISTINCT d.track_id) AS visitors
FROM (SELECT DISTINCT camera_id FROM frames) c LEFT JOIN ({PERSON_DETECTIONS_SQL}) d USING (camera_id)
GROUP BY 1
"""

FRAME_OCCUPANCY_SQL = f"""
SELECT f.frame_id, f.camera_id, timezone('UTC', f.ts) AS ts, count(DISTINCT d.track_id) AS people
FROM {_FRAMES} f LEFT JOIN ({PERSON_DETECTIONS_SQL}) d USING (frame_id) GROUP BY 1, 2, 3
"""

FEED_THROUGHPUT_SQL = """
SELECT camera_id, count(DISTINCT frame_id) AS frames,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS elapsed_sec,
       CASE WHEN max(ts) > min(ts) THEN count(DISTINCT frame_id) / ((epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6)
            ELSE 0.0 END AS fps
FROM frames GROUP BY 1
"""

RUNNING_DWELL_SQL = f"""
SELECT frame_id, camera_id, track_id, ts,
       (epoch_us(ts) - epoch_us(min(ts) OVER (PARTITION BY camera_id, track_id))) / 1e6 AS dwell_sec
FROM ({PERSON_DETECTIONS_SQL}) d
"""

CAMERA_DWELL_SQL = f"""
WITH d AS ({PERSON_DETECTIONS_SQL}),
ticks AS (SELECT DISTINCT store_id, camera_id, date_trunc('second', timezone('UTC', ts)) AS tick FROM frames),
firsts AS (SELECT camera_id, track_id, min(ts) AS first FROM d GROUP BY 1, 2),
act AS (SELECT k.camera_id, k.tick, d.track_id, max(d.ts) AS last
        FROM ticks k JOIN d ON d.camera_id = k.camera_id AND d.ts <= k.tick AND d.ts >= k.tick - INTERVAL 300 SECOND
        GROUP BY 1, 2, 3),
per AS (SELECT a.camera_id, a.tick, avg((epoch_us(a.last) - epoch_us(f.first)) / 1e6) AS avg_dwell_sec,
               count(*) AS n_tracks FROM act a JOIN firsts f USING (camera_id, track_id) GROUP BY 1, 2)
SELECT k.store_id, k.camera_id, k.tick, coalesce(per.avg_dwell_sec, 0.0) AS avg_dwell_sec,
       coalesce(per.n_tracks, 0) AS n_tracks
FROM ticks k LEFT JOIN per USING (camera_id, tick)
"""

ROLLING_AVERAGE_DWELL_SQL = f"""
SELECT camera_id, tick, avg_dwell_sec, n_tracks FROM ({CAMERA_DWELL_SQL}) c
"""

STORE_DWELL_TICKS_SQL = f"""
SELECT store_id, tick, CASE WHEN sum(n_tracks) > 0 THEN sum(avg_dwell_sec * n_tracks) / sum(n_tracks)
                            ELSE 0.0 END AS avg_dwell_sec, sum(n_tracks) AS n_tracks
FROM ({CAMERA_DWELL_SQL}) c GROUP BY 1, 2
"""

_SCANS = """(SELECT scan_id, store_id, timezone('UTC', ts) AS ts FROM (SELECT DISTINCT ON (scan_id) * FROM scan_lines)
  WHERE starts_with(regexp_replace(line, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g'), 'RFID_UID:')
    AND length(regexp_replace(substr(regexp_replace(line, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g'), 10),
               '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')) > 0)"""

SCAN_DWELL_HOLD_SQL = f"""
SELECT s.scan_id, s.store_id, s.ts, coalesce(t.avg_dwell_sec, 0.0) AS dwell_sec
FROM {_SCANS} s ASOF LEFT JOIN ({STORE_DWELL_TICKS_SQL}) t ON s.store_id = t.store_id AND s.ts >= t.tick
"""

SCAN_DWELL_CONSUME_SQL = f"""
WITH a AS (SELECT s.scan_id, s.store_id, s.ts, t.tick, t.avg_dwell_sec
           FROM {_SCANS} s ASOF LEFT JOIN ({STORE_DWELL_TICKS_SQL}) t ON s.store_id = t.store_id AND s.ts >= t.tick)
SELECT scan_id, store_id, ts,
       CASE WHEN tick IS NOT NULL AND row_number() OVER (PARTITION BY store_id, tick ORDER BY ts, scan_id) = 1
            THEN avg_dwell_sec ELSE 0.0 END AS dwell_sec
FROM a
"""

DAILY_FOOTFALL_SQL = f"""
WITH f AS (SELECT frame_id, store_id, camera_id, CAST(timezone('UTC', ts) AS DATE) AS date FROM {_FRAMES} x),
d AS ({PERSON_DETECTIONS_SQL}),
occ AS (SELECT f.frame_id, f.store_id, f.camera_id, f.date, count(DISTINCT d.track_id) AS people
        FROM f LEFT JOIN d USING (frame_id) GROUP BY ALL),
per_day AS (SELECT store_id, date, count(DISTINCT camera_id) AS cameras, count(*) AS frames,
                   max(people) AS peak_people FROM occ GROUP BY ALL),
tracks AS (SELECT store_id, CAST(ts AS DATE) AS date, camera_id, track_id, epoch_us(max(ts)) - epoch_us(min(ts)) AS span
           FROM d GROUP BY ALL),
people AS (SELECT store_id, date, count(*) AS visitors, avg(span) / 1e6 AS mean_dwell_sec FROM tracks GROUP BY ALL)
SELECT p.store_id, p.date, p.cameras, p.frames, coalesce(q.visitors, 0) AS visitors, q.mean_dwell_sec, p.peak_people
FROM per_day p LEFT JOIN people q USING (store_id, date)
"""
