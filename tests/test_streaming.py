"""Streaming jobs give the batch result across micro-batches, late files and restarts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tillsight.operators import footfall as ff
from tillsight.operators import tags as tag_ops
from tillsight.plans import footfall, streams
from tillsight.plans import tags as tag_jobs
from tillsight.sources.tables import frames, scan_lines, tag_map

from .compare import assert_same_rows, rows_of_spark
from .conftest import data_dir


def _land(df, folder, parts, column, order):
    """Write ``df`` as ``parts`` files, landing them in ``order`` (file times follow the order)."""
    os.makedirs(folder, exist_ok=True)
    bucketed = df.withColumn("_b", F.abs(F.hash(column)) % parts)
    for i, b in enumerate(order):
        path = os.path.join(folder, f"part-{i:03d}")
        bucketed.where(F.col("_b") == b).drop("_b").coalesce(1).write.mode("overwrite").parquet(path + ".tmp")
        for name in os.listdir(path + ".tmp"):
            if name.endswith(".parquet"):
                os.replace(os.path.join(path + ".tmp", name), path + ".parquet")
    return folder


def test_track_state_and_dwell_across_batches_and_restart(spark):
    d = data_dir("sf0.001")
    base = tempfile.mkdtemp(prefix="stream-")
    f = frames(spark, d)
    # Re-deliver some frames and land the files out of time order.
    landed = f.unionByName(f.where(F.col("frame_id") % 7 == 0))
    first, rest = [2, 0], [3, 1]
    folder = os.path.join(base, "landed")
    _land(landed, folder, 4, "frame_id", first)
    root_t, root_d = os.path.join(base, "tracks"), os.path.join(base, "dwell")
    streams.stream_track_state(spark, d, 1, root=root_t, landed=folder)
    streams.stream_average_dwell(spark, d, 1, root=root_d, landed=folder)
    more = os.path.join(base, "more")
    _land(landed, more, 4, "frame_id", rest)
    for name in os.listdir(more):
        os.replace(os.path.join(more, name), os.path.join(folder, "late-" + name))
    got_t = streams.stream_track_state(spark, d, 1, root=root_t, landed=folder)
    got_d = streams.stream_average_dwell(spark, d, 1, root=root_d, landed=folder)
    det = ff.person_detections(f)
    want_t = det.groupBy("camera_id", "track_id").agg(
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
        F.count_distinct("frame_id").alias("sightings"))
    assert_same_rows(rows_of_spark(got_t, got_t.columns), rows_of_spark(want_t, got_t.columns), context="tracks")
    want_d = footfall.rolling_average_dwell(spark, d)
    assert_same_rows(rows_of_spark(got_d, got_d.columns), rows_of_spark(want_d, got_d.columns), context="dwell")


def test_scan_streams_equal_batch(spark):
    d = data_dir("sf0.001")
    base = tempfile.mkdtemp(prefix="stream-")
    s = scan_lines(spark, d)
    folder = _land(s, os.path.join(base, "landed"), 3, "scan_id", [0, 1, 2])
    status = streams.latest_status(spark, d, 1, root=os.path.join(base, "status"), landed=folder)
    events = tag_ops.resolve_tags(tag_ops.scan_events(s), tag_ops.latest_tag_map(tag_map(spark, d)))
    want = (events.groupBy("store_id").agg(F.max_by(F.struct("scan_id", "ts", "rfid_uid", "stock_code",
                                                             "description"), F.struct("ts", "scan_id")).alias("s"))
            .select("store_id", "s.*"))
    assert_same_rows(rows_of_spark(status, want.columns), rows_of_spark(want, want.columns), context="status")


def test_registry_equals_batch_assignment(spark):
    d = data_dir("sf0.001")
    base = tempfile.mkdtemp(prefix="stream-")
    s = scan_lines(spark, d)
    folder = os.path.join(base, "landed")
    os.makedirs(folder)
    # Files land in arrival order (by scan_id ranges), so each micro-batch holds later scans.
    bounds = [r[0] for r in s.select(F.percentile("scan_id", [0.33, 0.66]).alias("p")).select(
        F.explode("p")).collect()]
    cuts = [(None, bounds[0]), (bounds[0], bounds[1]), (bounds[1], None)]
    for i, (lo, hi) in enumerate(cuts):
        part = s
        if lo is not None:
            part = part.where(F.col("scan_id") > lo)
        if hi is not None:
            part = part.where(F.col("scan_id") <= hi)
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(base, f"p{i}"))
        for name in os.listdir(os.path.join(base, f"p{i}")):
            if name.endswith(".parquet"):
                os.replace(os.path.join(base, f"p{i}", name), os.path.join(folder, f"part-{i}.parquet"))
    got = streams.tag_registry_stream(spark, d, 1, root=os.path.join(base, "registry"), landed=folder)
    assigned = tag_jobs.assign_new_tags(spark, d).where("stock_code IS NOT NULL")
    top = tag_map(spark, d).select(F.max("entry_no")).first()[0]
    want = (tag_map(spark, d).select("entry_no", "rfid_uid", "stock_code", "description", F.lit("map").alias("source"))
            .unionByName(assigned.select((F.lit(top) + F.col("rank")).alias("entry_no"), "rfid_uid", "stock_code",
                                         "description", F.lit("assigned").alias("source"))))
    assert_same_rows(rows_of_spark(got, want.columns), rows_of_spark(want, want.columns), context="registry")


def test_stream_lockout_equals_batch_with_late_files(spark):
    d = data_dir("odd")
    base = tempfile.mkdtemp(prefix="stream-")
    s = scan_lines(spark, d)
    folder = os.path.join(base, "landed")
    _land(s, folder, 3, "scan_id", [1, 0])
    root = os.path.join(base, "lockout")
    streams.stream_debounce_scans(spark, d, 1, root=root, landed=folder)
    more = os.path.join(base, "more")
    _land(s, more, 3, "scan_id", [2])
    for name in os.listdir(more):
        os.replace(os.path.join(more, name), os.path.join(folder, "late-" + name))
    got = streams.stream_debounce_scans(spark, d, 1, root=root, landed=folder)
    want = tag_jobs.debounce_scans(spark, d)
    assert_same_rows(rows_of_spark(got, want.columns), rows_of_spark(want, want.columns), context="lockout")
