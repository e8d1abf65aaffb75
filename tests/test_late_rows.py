"""Rows that arrive hours late, and calls repeated over the same files, leave stored results right."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tillsight.operators import tags
from tillsight.plans import feed, footfall, streams
from tillsight.sources import sales_feed

from .conftest import data_dir

FRAMES = ("frame_id long, camera_id string, store_id string, frame_no long, ts timestamp, track_ids array<long>, "
          "class_ids array<int>, confidences array<double>")

NOON = datetime(2024, 3, 1, 12)


def _land(spark, parts, schema):
    """Made-up rows, each part in a file of its own."""
    folder = os.path.join(tempfile.mkdtemp(prefix="late-"), "landed")
    for rows in parts:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
    return folder


def _named(spark, parts, table):
    """The same rows as a table in a data folder."""
    folder = tempfile.mkdtemp(prefix="data-")
    spark.createDataFrame([r for part in parts for r in part], FRAMES).write.parquet(os.path.join(folder, f"{table}.parquet"))
    return folder


def test_tracks_keep_frames_five_hours_late(spark):
    times = [0, 5 * 3600, 1, 5 * 3600 + 1, 2]
    parts = [[(i, "c", "s", i, NOON + timedelta(seconds=t), [7], [0], [0.9])] for i, t in enumerate(times)]
    folder = _land(spark, parts + [parts[2]], FRAMES)
    for _ in range(2):  # the second call resumes in the same folder and finds nothing new
        rows = streams.stream_track_state(spark, "unused", 1, landed=folder).collect()
        assert [(r.first_seen, r.last_seen, r.sightings) for r in rows] == [(NOON, NOON + timedelta(seconds=times[3]), 5)]


def test_average_dwell_does_not_depend_on_batches(spark):
    # Track 7 comes back after six hours; track 8 is seen half an hour late, before it was known; one frame comes twice.
    seen = [(0, [7]), (2, [7, 8]), (100, []), (400, [9]), (3000, [9]), (2990, [8]), (1500, [8]), (6 * 3600, [7]), (6 * 3600 + 5, [7, 9])]
    parts = [[(i, "c", "s", i, NOON + timedelta(seconds=t + 0.25), ids, [0] * len(ids), [0.9] * len(ids))] for i, (t, ids) in enumerate(seen)]
    parts.append(parts[1 + 6])
    want = footfall.rolling_average_dwell(spark, _named(spark, parts, "frames")).collect()
    assert max(r.avg_dwell_sec for r in want) > 6 * 3600 - 2000
    for files in (1, None):
        folder = _land(spark, parts, FRAMES)
        for _ in range(2):
            rows = streams.stream_average_dwell(spark, "unused", files, landed=folder).collect()
            assert sorted(map(tuple, rows)) == sorted(map(tuple, want))


def test_lockout_keeps_scans_five_hours_late(spark):
    schema = "scan_id long, store_id string, reader_id string, ts timestamp, line string"
    times = [0.6, 5 * 3600, 0, 5 * 3600 - 0.5, 1.2]
    parts = [[(i, "s", "r", NOON + timedelta(seconds=t), "RFID_UID:A1")] for i, t in enumerate(times)]
    folder = _land(spark, parts, schema)
    got = streams.stream_debounce_scans(spark, "unused", 1, landed=folder)
    want = tags.debounce_scans(tags.scan_events(spark.read.parquet(folder)))
    assert sorted(r.scan_id for r in got.collect()) == sorted(r.scan_id for r in want.collect()) == [2, 3, 4]


def test_ingest_again_adds_nothing(spark):
    out = tempfile.mkdtemp(prefix="ingest-")
    counts = []
    for _ in range(2):
        feed.ingest_sales_feed(spark, data_dir("sf0.001"), out_dir=out)
        counts.append([spark.read.parquet(os.path.join(out, t)).count() for t in ("parsed", "sales_lines", "quarantine", "rejected_files")])
    assert counts[0] == counts[1]


def test_long_lines_with_many_quotes(spark):
    text = 'a,"' + '""x,' * 30_000 + '",,5" plate,"open, end'
    fields = spark.createDataFrame([(text,), ("",), (",",)], "t string").select(sales_feed.split_fields(F.col("t"))).collect()
    assert fields[0][0] == ["a", '"x,' * 30_000, "", '5" plate', "open, end"]
    assert fields[1][0] == [""] and fields[2][0] == ["", ""]


def test_later_calls_use_what_is_known_by_then(spark):
    # Made-up sales, frames and scans; the second product and its day come after the first call.
    data = tempfile.mkdtemp(prefix="later-")
    landed = os.path.join(data, "landed")
    sold = ("line_id long, invoice string, invoice_ts timestamp, stock_code string, description string, quantity double, "
            "price decimal(18,4), people_count double, time_spent double, customer_id string, country string, category string")
    tables = {"tag_map": "entry_no long, rfid_uid string, stock_code string, description string",
              "invoice_lines": sold, "frames": FRAMES}
    spark.createDataFrame([], tables["tag_map"]).write.parquet(os.path.join(data, "tag_map.parquet"))
    for i, (code, seconds) in enumerate([("P1", 10), ("P2", 50)]):
        day = NOON + timedelta(days=i)
        rows = {"invoice_lines": [(i, "1", day, code, code, 4.0 + i, None, 1.0, 1.0, "c", "x", "y")],
                "frames": [(10 * i + k, "c", "s", 10 * i + k, day + timedelta(seconds=k * seconds), [i], [0], [0.9]) for k in (0, 1)]}
        for name, new in rows.items():
            spark.createDataFrame(new, tables[name]).write.mode("append").parquet(os.path.join(data, f"{name}.parquet"))
        scan = (i, "s", "r", day + timedelta(minutes=10), f"RFID_UID:A{i}")
        spark.createDataFrame([scan], "scan_id long, store_id string, reader_id string, ts timestamp, line string").write.mode(
            "append").parquet(landed)
        registry = streams.tag_registry_stream(spark, data, landed=landed).collect()
        found = streams.live_scan_recommendations(spark, data, landed=landed).orderBy("scan_id").collect()
    assert {r.rfid_uid: r.stock_code for r in registry} == {"A0": "P1", "A1": "P2"}
    assert [(r.stock_code, r.avg_line_quantity) for r in found] == [("P1", 4.0), ("P2", 5.0)]
    assert found[0].dwell_sec != found[1].dwell_sec


def test_scan_delivered_again_is_recommended_once(spark):
    d = data_dir("sf0.001")
    scans = spark.read.parquet(os.path.join(d, "scan_lines.parquet")).coalesce(1)
    folder = os.path.join(tempfile.mkdtemp(prefix="late-"), "landed")
    for _ in range(2):
        scans.write.mode("append").parquet(folder)
    got = [r.scan_id for r in streams.live_scan_recommendations(spark, d, 1, landed=folder).select("scan_id").collect()]
    assert sorted(got) == sorted(r.scan_id for r in tags.scan_events(scans).select("scan_id").collect())
