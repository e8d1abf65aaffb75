"""Footfall from person-tracker output: detections, dwell, occupancy and
rolling average dwell per camera and per shop, and the as-of attachment of
published dwell to tag scans.

Track ids belong to one camera, so every track key is ``(camera_id, track_id)``.
Per-track aggregates (min, max, distinct frames) are insensitive to
re-delivered frames, so those jobs skip the frame de-duplication shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import micros_between, round_seconds_2dp, seconds_between, utc_date
from ..sources.tables import once_per

PERSON_CLASS = 0
MIN_CONFIDENCE = 0.4
DEFAULT_FPS = 30.0
DWELL_WINDOW_SECONDS = 300

FRAME_COLUMNS = ["frame_id", "camera_id", "store_id", "frame_no", "ts"]


def _is_person(d) -> F.Column:
    return (d["class_id"] == PERSON_CLASS) & (d["confidence"] > MIN_CONFIDENCE) & d["track_id"].isNotNull()


def _detections(frames: DataFrame) -> F.Column:
    return F.arrays_zip(F.col("track_ids").alias("track_id"), F.col("class_ids").alias("class_id"),
                        F.col("confidences").alias("confidence"))


def person_detections(frames: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per person detection with a track id (class 0, confidence > 0.4)."""
    src = once_per(frames, "frame_id") if dedupe else frames
    kept = F.filter(_detections(src), _is_person)
    return (src.select(*FRAME_COLUMNS, F.explode(kept).alias("d"))
            .select(*FRAME_COLUMNS, F.col("d.track_id").alias("track_id"),
                    F.col("d.confidence").alias("confidence")))


def track_dwell(detections: DataFrame, fps: float = DEFAULT_FPS) -> DataFrame:
    """Final dwell report per (camera, track): first/last seen, dwell seconds, frames seen.

    A zero-length dwell reads as one frame interval (1/fps, or 0.1 if fps <= 0).
    """
    floor_sec = round(1.0 / fps, 2) if fps > 0 else 0.1
    per = detections.groupBy("camera_id", "track_id").agg(
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
        F.count_distinct("frame_id").alias("total_frames"))
    span = micros_between("first_seen", "last_seen")
    return per.select(
        "camera_id", "track_id",
        F.date_format("first_seen", "yyyy-MM-dd HH:mm:ss").alias("start_time"),
        F.date_format("last_seen", "yyyy-MM-dd HH:mm:ss").alias("end_time"),
        F.when(span <= 0, F.lit(floor_sec)).otherwise(round_seconds_2dp(span)).alias("dwell_time_sec"),
        "total_frames")


def unique_visitors(frames: DataFrame) -> DataFrame:
    """Distinct person tracks per camera; 0 for a camera that saw nobody."""
    tracks = F.transform(F.filter(_detections(frames), _is_person), lambda d: d["track_id"])
    per_frame = frames.select("camera_id", F.explode_outer(tracks).alias("track_id"))
    return per_frame.groupBy("camera_id").agg(F.count_distinct("track_id").alias("visitors"))


def approx_unique_visitors(detections: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct tracks per camera and UTC day, in fixed memory."""
    return (detections.groupBy("camera_id", utc_date("ts").alias("date"))
            .agg(F.approx_count_distinct("track_id", rsd).alias("visitors")))


def frame_occupancy(frames: DataFrame) -> DataFrame:
    """Distinct people per frame, 0 for empty frames; counted per row before de-duplication."""
    tracks = F.transform(F.filter(_detections(frames), _is_person), lambda d: d["track_id"])
    per_row = frames.select("frame_id", "camera_id", "ts",
                            F.size(F.array_distinct(tracks)).cast("bigint").alias("people"))
    return per_row.dropDuplicates(["frame_id"])


def feed_throughput(frames: DataFrame) -> DataFrame:
    """Frames, elapsed seconds and frames per second per camera."""
    per = frames.groupBy("camera_id").agg(F.count_distinct("frame_id").alias("frames"),
                                          F.min("ts").alias("t0"), F.max("ts").alias("t1"))
    elapsed = seconds_between("t0", "t1")
    return per.select("camera_id", "frames", elapsed.alias("elapsed_sec"),
                      F.when(elapsed > 0, F.col("frames") / elapsed).otherwise(F.lit(0.0)).alias("fps"))


def running_dwell(detections: DataFrame) -> DataFrame:
    """Seconds since the detection's track was first seen."""
    first = F.min("ts").over(Window.partitionBy("camera_id", "track_id"))
    return detections.select("frame_id", "camera_id", "track_id", "ts",
                             seconds_between(first, F.col("ts")).alias("dwell_sec"))


def camera_ticks(frames: DataFrame) -> DataFrame:
    """Whole UTC seconds in which each camera produced a frame."""
    return frames.select("store_id", "camera_id",
                         F.unix_seconds(F.date_trunc("second", "ts")).alias("tick_s")).distinct()


def rolling_average_dwell(frames: DataFrame, detections: DataFrame,
                          window_seconds: int = DWELL_WINDOW_SECONDS) -> DataFrame:
    """Each second a camera runs: mean dwell of tracks last seen within the window.

    At tick t a track's dwell is (latest sighting at or before t) minus (first
    sighting). A sighting is the latest of its track for the ticks from its own
    time up to (not including) the track's next sighting, and it keeps the track
    active for ``window_seconds``. Each sighting is therefore spread over those
    ticks only (one row per active track and tick) instead of range-joining
    every tick with every track. Of the sightings between two ticks only the
    last can count, so the others are dropped before any rows are exchanged. Returns ``store_id, camera_id, tick, avg_dwell_sec, n_tracks``.
    """
    t_us = F.unix_micros("ts")
    # ticks t (whole seconds) with ts <= t, t < next sighting, t <= ts + window
    first_tick = F.ceil(t_us / F.lit(1_000_000)).cast("bigint")
    by_track = Window.partitionBy("camera_id", "track_id")
    s = (detections.groupBy("camera_id", "track_id", first_tick.alias("lo")).agg(F.max(t_us).alias("t_us"), F.min(t_us).alias("least_us"))
         .withColumn("first_us", F.min("least_us").over(by_track))
         .withColumn("next_lo", F.lead("lo").over(by_track.orderBy("lo"))))
    lo, hi_window = F.col("lo"), F.floor((F.col("t_us") + window_seconds * 1_000_000) / F.lit(1_000_000)).cast("bigint")
    hi = F.least(hi_window, F.col("next_lo") - 1)  # a missing next sighting sets no limit
    spread = (s.where(lo <= hi)
              .select("camera_id", F.explode(F.sequence(lo, hi)).alias("tick_s"),
                      ((F.col("t_us") - F.col("first_us")) / F.lit(1_000_000.0)).alias("dwell")))
    per_tick = spread.groupBy("camera_id", "tick_s").agg(F.avg("dwell").alias("avg_dwell_sec"),
                                                         F.count(F.lit(1)).alias("n_tracks"))
    ticks = camera_ticks(frames)
    return (ticks.join(per_tick, ["camera_id", "tick_s"], "left")
            .select("store_id", "camera_id", F.timestamp_seconds("tick_s").alias("tick"),
                    F.coalesce("avg_dwell_sec", F.lit(0.0)).alias("avg_dwell_sec"),
                    F.coalesce("n_tracks", F.lit(0)).cast("bigint").alias("n_tracks")))


def store_dwell_ticks(camera_dwell: DataFrame) -> DataFrame:
    """Shop-level dwell per tick: track-weighted mean over the shop's cameras."""
    return (camera_dwell.groupBy("store_id", "tick")
            .agg(F.sum("n_tracks").alias("n_tracks"),
                 F.sum(F.col("avg_dwell_sec") * F.col("n_tracks")).alias("_w"))
            .select("store_id", "tick",
                    F.when(F.col("n_tracks") > 0, F.col("_w") / F.col("n_tracks")).otherwise(F.lit(0.0))
                    .alias("avg_dwell_sec"),
                    F.col("n_tracks").cast("bigint").alias("n_tracks")))


def daily_footfall(frames: DataFrame, detections: DataFrame) -> DataFrame:
    """Per shop and UTC day: cameras and frames seen, distinct people, mean dwell and peak occupancy.

    A person is a (camera, track) with a detection that day; their dwell is the
    span of that day's sightings. Peak occupancy is the most people in one frame.
    """
    tracks_in_frame = F.transform(F.filter(_detections(frames), _is_person), lambda d: d["track_id"])
    occupancy = (frames.select("frame_id", "store_id", "camera_id", "ts",
                               F.size(F.array_distinct(tracks_in_frame)).alias("people"))
                 .dropDuplicates(["frame_id"]))
    per_day = occupancy.groupBy("store_id", utc_date("ts").alias("date")).agg(
        F.count_distinct("camera_id").alias("cameras"), F.count(F.lit(1)).alias("frames"),
        F.max("people").alias("peak_people"))
    tracks = (detections.groupBy("store_id", utc_date("ts").alias("date"), "camera_id", "track_id")
              .agg(micros_between(F.min("ts"), F.max("ts")).alias("_span")))
    people = tracks.groupBy("store_id", "date").agg(
        F.count(F.lit(1)).alias("visitors"), (F.avg("_span") / F.lit(1_000_000.0)).alias("mean_dwell_sec"))
    return (per_day.join(people, ["store_id", "date"], "left")
            .select("store_id", "date", "cameras", "frames", F.coalesce("visitors", F.lit(0)).alias("visitors"),
                    "mean_dwell_sec", "peak_people"))
