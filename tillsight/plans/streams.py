"""Streaming jobs run over the landed tables until all available input is processed.

Each returns the final table of what it stored. Stored rows and checkpoints live in
a folder of the shared work folder that belongs to the job and its input, so a
stopped job resumes where it left off and a repeated call reads only new files.
Tables derived from other inputs are written anew on each call, so new scans meet
the products, models and dwell known by then.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import demand, features, footfall, reports, series
from ..operators import tags as stream_tags_ops
from ..functions import strip_edges
from ..session import new_output_path, table_path
from ..sources.tables import frames, invoice_lines, once_per, tag_map
from ..streaming import footfall as stream_footfall
from ..streaming import tags as stream_tags
from ..streaming.io import Changelog, read_stream
from ..streaming.recommendations import Recommender
from ..operators.asof import daily_last


def _source(spark: SparkSession, data_dir: str, table: str, landed: str | None, max_files: int | None) -> DataFrame:
    """The table's rows as a stream: ``<data_dir>/<table>.parquet``, or every file landed in ``landed``."""
    if landed:
        return read_stream(spark, landed, None, max_files)
    return read_stream(spark, data_dir, table, max_files)


def stream_track_state(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                       root: str | None = None, landed: str | None = None) -> DataFrame:
    frames = _source(spark, data_dir, "frames", landed, max_files_per_trigger)
    log = Changelog(spark, root or table_path(spark, "track_state", landed or data_dir))
    log.run(stream_footfall.track_sightings(frames), "append")
    return stream_footfall.track_state(log.all_rows())


def stream_average_dwell(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                         root: str | None = None, landed: str | None = None) -> DataFrame:
    frames = _source(spark, data_dir, "frames", landed, max_files_per_trigger)
    log = Changelog(spark, root or table_path(spark, "dwell_ticks", landed or data_dir))
    log.run(stream_footfall.average_dwell(frames))
    return log.current(["camera_id", "tick"]).select("camera_id", "tick", "avg_dwell_sec", "n_tracks")


def latest_status(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                  root: str | None = None, landed: str | None = None) -> DataFrame:
    scans = _source(spark, data_dir, "scan_lines", landed, max_files_per_trigger)
    effective = stream_tags_ops.latest_tag_map(tag_map(spark, data_dir))
    log = Changelog(spark, root or table_path(spark, "latest_status", landed or data_dir))
    log.run(stream_tags.latest_status(scans, effective))
    return log.current(["store_id"])


def tag_registry_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                        root: str | None = None, landed: str | None = None) -> DataFrame:
    """Keep the tag map current as scans arrive; return the newest version."""
    root = root or table_path(spark, "tag_registry", landed or data_dir)
    no_tags = spark.createDataFrame([], "stock_code string")
    cand_path = new_output_path(spark, "candidates")
    stream_tags_ops.unmapped_candidates(invoice_lines(spark, data_dir), no_tags).write.parquet(cand_path)
    registry = stream_tags.TagRegistry(spark, root, tag_map(spark, data_dir), spark.read.parquet(cand_path))
    registry.initialise()
    scans = _source(spark, data_dir, "scan_lines", landed, max_files_per_trigger)
    query = (scans.writeStream.foreachBatch(registry.process)
             .option("checkpointLocation", os.path.join(root, "checkpoint")).trigger(availableNow=True).start())
    query.awaitTermination()
    return registry.newest()


def live_scan_recommendations(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                              root: str | None = None, landed: str | None = None) -> DataFrame:
    """Per scan as it arrives: product (assigning new tags), live dwell, next-day need and advice."""
    root = root or table_path(spark, "live_recommendations", landed or data_dir)
    lines = invoice_lines(spark, data_dir)
    panel = series.build_daily_panel(lines)
    static = new_output_path(spark, "live_inputs")
    steps = demand.need_steps(features.next_step_features(panel), demand.train_demand_models(features.lag_features(panel)))
    trimmed = lines.withColumn("stock_code", strip_edges("stock_code"))
    (reports.average_line_quantity(trimmed).join(steps, "stock_code", "full")
     .write.parquet(os.path.join(static, "products")))
    f = frames(spark, data_dir)
    ticks = footfall.store_dwell_ticks(footfall.rolling_average_dwell(f, footfall.person_detections(f, dedupe=False)))
    (ticks.withColumn("day", F.to_date("tick")).write.partitionBy("store_id", "day")
     .parquet(os.path.join(static, "ticks")))
    daily_last(spark.read.parquet(os.path.join(static, "ticks"))).write.parquet(os.path.join(static, "tick_days"))
    no_tags = spark.createDataFrame([], "stock_code string")
    stream_tags_ops.unmapped_candidates(lines, no_tags).write.parquet(os.path.join(static, "cands"))
    registry = stream_tags.TagRegistry(spark, root, tag_map(spark, data_dir),
                                       spark.read.parquet(os.path.join(static, "cands")))
    registry.initialise()
    stored = {name: spark.read.parquet(os.path.join(static, name))
              for name in ("products", "ticks", "tick_days")}
    rec = Recommender(spark, root, registry, stored["products"], stored["ticks"], stored["tick_days"])
    scans = _source(spark, data_dir, "scan_lines", landed, max_files_per_trigger)
    query = (scans.writeStream.foreachBatch(rec.process)
             .option("checkpointLocation", os.path.join(root, "checkpoint")).trigger(availableNow=True).start())
    query.awaitTermination()
    # A scan delivered again in a later batch keeps its first recommendation.
    rows = spark.read.parquet(rec.out)
    first = F.min_by(F.struct(*[c for c in rows.columns if c != "batch"]), "batch")
    return rows.groupBy("scan_id").agg(first.alias("r")).select("r.*")


def stream_debounce_scans(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                          root: str | None = None, landed: str | None = None) -> DataFrame:
    """The one-second reader lockout over scan lines read as a stream; the kept scans.

    A late scan can change which later ones are kept, so the stream stores all
    scan events and the lockout is decided over them when the result is read.
    """
    scans = _source(spark, data_dir, "scan_lines", landed, max_files_per_trigger)
    log = Changelog(spark, root or table_path(spark, "lockout", landed or data_dir))
    log.run(stream_tags_ops.scan_events(scans, dedupe=False), "append")
    return stream_tags_ops.debounce_scans(once_per(log.all_rows().drop("batch"), "scan_id"))
