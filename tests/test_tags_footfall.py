"""Tag and footfall jobs agree with their DuckDB statements."""

from __future__ import annotations

import datetime as dt

import pytest

from tillsight.operators.footfall import rolling_average_dwell
from tillsight.plans import footfall, tags

from .compare import assert_same_rows, rows_of_duck, rows_of_spark
from .conftest import data_dir, duck

CASES = {
    "scan_events": (tags.scan_events, tags.SCAN_EVENTS_SQL),
    "debounce_scans": (tags.debounce_scans, tags.DEBOUNCE_SCANS_SQL),
    "latest_tag_map": (tags.latest_tag_map, tags.LATEST_TAG_MAP_SQL),
    "resolve_tags": (tags.resolve_tags, tags.RESOLVE_TAGS_SQL),
    "best_unmapped_product": (tags.best_unmapped_product, tags.BEST_UNMAPPED_PRODUCT_SQL),
    "assign_new_tags": (tags.assign_new_tags, tags.ASSIGN_NEW_TAGS_SQL),
    "unmapped_products": (tags.unmapped_products, tags.UNMAPPED_PRODUCTS_SQL),
    "tag_coverage": (tags.tag_coverage, tags.TAG_COVERAGE_SQL),
    "person_detections": (footfall.person_detections, footfall.PERSON_DETECTIONS_SQL),
    "track_dwell": (footfall.track_dwell, footfall.TRACK_DWELL_SQL),
    "unique_visitors": (footfall.unique_visitors, footfall.UNIQUE_VISITORS_SQL),
    "frame_occupancy": (footfall.frame_occupancy, footfall.FRAME_OCCUPANCY_SQL),
    "feed_throughput": (footfall.feed_throughput, footfall.FEED_THROUGHPUT_SQL),
    "running_dwell": (footfall.running_dwell, footfall.RUNNING_DWELL_SQL),
    "rolling_average_dwell": (footfall.rolling_average_dwell, footfall.ROLLING_AVERAGE_DWELL_SQL),
    "camera_dwell": (footfall.camera_dwell, footfall.CAMERA_DWELL_SQL),
    "store_dwell_ticks": (footfall.store_dwell_ticks, footfall.STORE_DWELL_TICKS_SQL),
    "scan_dwell_hold": (footfall.scan_dwell_hold, footfall.SCAN_DWELL_HOLD_SQL),
    "scan_dwell_consume": (footfall.scan_dwell_consume, footfall.SCAN_DWELL_CONSUME_SQL),
    "daily_footfall": (footfall.daily_footfall, footfall.DAILY_FOOTFALL_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    d = data_dir(folder)
    df = job(spark, d)
    cols = df.columns
    assert_same_rows(rows_of_spark(df, cols), rows_of_duck(duck(d), sql, cols), context=f"{name}@{folder}")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_distinct_within_bounds(spark, folder):
    d = data_dir(folder)
    con = duck(d)
    exact = dict(((s, str(dt)), n) for s, dt, n in con.execute(
        f"SELECT store_id, CAST(ts AS DATE), count(DISTINCT rfid_uid) FROM ({tags.SCAN_EVENTS_SQL}) GROUP BY 1, 2"
    ).fetchall())
    got = {(r["store_id"], str(r["date"])): r["distinct_tags"]
           for r in tags.approx_daily_distinct_tags(spark, d).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (1 if n < 20 else 0.05 * n)
    exact_v = dict(((c, str(dt)), n) for c, dt, n in con.execute(
        f"SELECT camera_id, CAST(ts AS DATE), count(DISTINCT track_id) FROM ({footfall.PERSON_DETECTIONS_SQL}) GROUP BY 1, 2"
    ).fetchall())
    got_v = {(r["camera_id"], str(r["date"])): r["visitors"] for r in footfall.approx_unique_visitors(spark, d).collect()}
    assert set(got_v) == set(exact_v)
    for k, n in exact_v.items():
        assert abs(got_v[k] - n) <= (1 if n < 20 else 0.05 * n)


def test_rolling_dwell_with_many_frames_a_second(spark):
    # Made-up frames: ten a second for three seconds, the same person in each.
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    times = [start + dt.timedelta(milliseconds=100 * i) for i in range(30)]
    frames = spark.createDataFrame([("S", "C", t) for t in times], "store_id string, camera_id string, ts timestamp")
    seen = spark.createDataFrame([("C", 1, t) for t in times], "camera_id string, track_id long, ts timestamp")
    found = rolling_average_dwell(frames, seen).orderBy("tick").select("avg_dwell_sec", "n_tracks").collect()
    assert [tuple(r) for r in found] == [(0.0, 1), (1.0, 1), (2.0, 1)]
