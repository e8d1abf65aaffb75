"""Streaming footfall: per-track state and the rolling average dwell per camera.

Track state keeps every sighting, however late. For the rolling dwell, frames may
arrive late by up to the allowed lateness (default one hour). Late frames within
it revise the ticks they touch; the revised ticks are emitted again and the
changelog keeps the latest value. Frames later than the watermark are left out.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from ..operators.footfall import DWELL_WINDOW_SECONDS, person_detections

LATENESS = "1 hour"
TRACKS_TOGETHER = 256


def track_sightings(frames: DataFrame) -> DataFrame:
    """One row per sighting of a tracked person, as the frames arrive."""
    return person_detections(frames, dedupe=False).select("camera_id", "track_id", "frame_id", "ts")


def track_state(sightings: DataFrame) -> DataFrame:
    """Per (camera, track): first seen, last seen and distinct frames, over all stored sightings.

    The result depends neither on the order in which frames came nor on how late
    they were, and a frame delivered twice counts once.
    """
    return sightings.groupBy("camera_id", "track_id").agg(
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"), F.count_distinct("frame_id").alias("sightings"))


DWELL_OUT = "camera_id string, store_id string, tick timestamp, avg_dwell_sec double, n_tracks bigint"


def _spread(det: pd.DataFrame, start_s: int, window_s: int) -> pd.DataFrame:
    """(tick, dwell) rows: each sighting is its track's latest for the ticks up to its next sighting."""
    if det.empty:
        return pd.DataFrame({"tick": np.array([], np.int64), "dwell": np.array([], float)})
    det = det.sort_values(["track", "t_us"])
    t = det["t_us"].to_numpy(np.int64)
    nxt = det.groupby("track")["t_us"].shift(-1).to_numpy(dtype=float, na_value=np.nan)
    lo = np.maximum(-(-t // 1_000_000), start_s)
    hi = (t + window_s * 1_000_000) // 1_000_000
    has_next = ~np.isnan(nxt)
    nxt_hi = np.where(has_next, -(-np.nan_to_num(nxt).astype(np.int64) // 1_000_000) - 1, hi)
    hi = np.minimum(hi, nxt_hi)
    n = np.maximum(hi - lo + 1, 0)
    dwell = (t - det["first_us"].to_numpy(np.int64)) / 1_000_000.0
    ticks = np.repeat(lo, n) + (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n))
    return pd.DataFrame({"tick": ticks, "dwell": np.repeat(dwell, n)})


class RollingDwell(StatefulProcessor):
    """Per camera: sightings of the last minutes, and when each track was first seen.

    Sightings are kept minute by minute, until event time has passed them by the
    window; a timer then removes them. The first sighting of a track, one number,
    stays, so the dwell of a track that returns after hours counts from there
    whichever micro-batches its frames came in. Tracks are numbered as they
    appear, so the first sightings of neighbours are stored together.
    """

    def __init__(self, window_s: int):
        self.window_s = window_s

    def init(self, handle) -> None:
        self.handle = handle
        self.first_seen = handle.getMapState("first_seen", "block long", "times binary")
        self.minutes = handle.getMapState("minutes", "minute long", "tracks binary, times binary, ticks binary")

    def _add(self, new: pd.DataFrame) -> None:
        for minute, rows in new.groupby(new["t_us"] // 60_000_000):
            seen = rows.dropna(subset=["track_id"])
            parts = [seen["track_id"].to_numpy(np.int64), seen["t_us"].to_numpy(np.int64), rows["t_us"].to_numpy(np.int64) // 1_000_000]
            if stored := self.minutes.getValue((int(minute),)):
                parts = [np.concatenate([np.frombuffer(old, np.int64), part]) for old, part in zip(stored, parts)]
            else:
                self.handle.registerTimer((int(minute + 1) * 60 + self.window_s) * 1000)
            tracks, times = np.unique(np.stack(parts[:2]), axis=1)
            self.minutes.updateValue((int(minute),), (tracks.tobytes(), times.tobytes(), np.unique(parts[2]).tobytes()))

    def _first(self, tracks: np.ndarray, times: np.ndarray) -> np.ndarray:
        """When the track of each sighting was first seen; these sightings count, too."""
        found = np.empty_like(times)
        for block in np.unique(tracks // TRACKS_TOGETHER):
            own = tracks // TRACKS_TOGETHER == block
            stored = self.first_seen.getValue((int(block),))
            first = np.frombuffer(stored[0], np.int64).copy() if stored else np.full(TRACKS_TOGETHER, np.iinfo(np.int64).max)
            np.minimum.at(first, tracks[own] % TRACKS_TOGETHER, times[own])
            if not stored or first.tobytes() != stored[0]:
                self.first_seen.updateValue((int(block),), (first.tobytes(),))
            found[own] = first[tracks[own] % TRACKS_TOGETHER]
        return found

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        new = pd.concat(list(rows), ignore_index=True)
        new = new[new["t_us"] >= timerValues.getCurrentWatermarkInMs() * 1000]
        if new.empty:
            return
        self._add(new)
        start_s = int(new["t_us"].min()) // 1_000_000
        stored = [v for (minute,), v in self.minutes.iterator() if (minute + 1) * 60 >= start_s - self.window_s]
        tracks, times, ticks = (np.concatenate([np.frombuffer(part, np.int64) for part in parts]) for parts in zip(*stored))
        seen = pd.DataFrame({"track": tracks, "t_us": times, "first_us": self._first(tracks, times)})
        means = _spread(seen, start_s, self.window_s).groupby("tick")["dwell"].agg(["mean", "count"])
        out = pd.DataFrame({"tick": np.unique(ticks[ticks >= start_s])}).merge(means, left_on="tick", right_index=True, how="left")
        yield pd.DataFrame({"camera_id": key[0], "store_id": new["store_id"].iloc[0], "tick": pd.to_datetime(out["tick"], unit="s"),
                            "avg_dwell_sec": out["mean"].fillna(0.0), "n_tracks": out["count"].fillna(0).astype(np.int64)})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        minute = (expiredTimerInfo.getExpiryTimeInMs() // 1000 - self.window_s) // 60 - 1
        self.minutes.removeKey((minute,))
        return iter([])

    def close(self) -> None:
        pass


def average_dwell(frames: DataFrame, window_s: int = DWELL_WINDOW_SECONDS, lateness: str = LATENESS) -> DataFrame:
    """Rolling average dwell per camera and tick, as revisable updates (key: camera, tick)."""
    tracks = F.transform(F.filter(F.arrays_zip(F.col("track_ids").alias("track_id"),
                                               F.col("class_ids").alias("class_id"),
                                               F.col("confidences").alias("confidence")),
                                  lambda d: (d["class_id"] == 0) & (d["confidence"] > 0.4) & d["track_id"].isNotNull()),
                         lambda d: d["track_id"])
    rows = (frames.withWatermark("ts", lateness)
            .select("camera_id", "store_id", "ts", F.unix_micros("ts").alias("t_us"),
                    F.explode_outer(tracks).alias("track_id")))
    # Streams also set up their state in a process beside the driver, which cannot import this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return rows.groupBy("camera_id").transformWithStateInPandas(RollingDwell(window_s), DWELL_OUT, "Update", "EventTime")
