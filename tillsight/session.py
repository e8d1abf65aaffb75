"""Spark session helpers shared by every job."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar arithmetic and adaptive execution,
# which re-plans joins from measured shuffle sizes (runtime broadcast of small
# sides, skew splitting of hot keys, coalescing of small partitions).
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}
# Streams with timers keep their state in RocksDB, on disk rather than on the heap.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Python tasks receive rows in pieces of this size, so long texts need little memory on either side.
ARROW_BATCH = "8m"
# Shuffles start in many parts, and small ones are joined up to this size; files are read in pieces
# of the same size. So a task's memory stays the same while tables grow.
TASK_SIZES = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "512",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def build_session(app_name: str = "tillsight", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session configured for these jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Make sure calendar functions see UTC, streams can use timers, and Python tasks get small pieces and can import this package."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH)
    ship_package(spark)
    return spark


def limit_task_size(spark: SparkSession) -> None:
    """Have files read in small pieces, and shuffles split by size rather than into a fixed number of parts."""
    for key, value in TASK_SIZES.items():
        spark.conf.set(key, value)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors once per application (like ``--py-files``).

    Grouped model fits run in Python workers, which must import the package.
    An installed package (under site-packages) is assumed present everywhere.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    if app in _SHIPPED or "site-packages" in pkg_dir:
        return
    archive = os.path.join(tempfile.mkdtemp(prefix="tillsight-pkg-"), "tillsight.zip")
    root = os.path.dirname(pkg_dir)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def fit_partitions(spark: SparkSession) -> int:
    """Partitions for grouped model fits: enough tasks to keep every core busy.

    Fit inputs are small (aggregated series) while each group costs real CPU,
    so size-based coalescing would put all fits into one task; the fit stages
    therefore repartition explicitly to at least three tasks per core.
    """
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle, 3 * spark.sparkContext.defaultParallelism)


def for_fits(df, *keys: str):
    """Hash-partition ``df`` on the group keys with a fixed task count (not coalesced)."""
    return df.repartition(fit_partitions(df.sparkSession), *keys)


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stream state and written tables.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session
    without that setting gets a fresh private folder of its own.
    """
    conf = spark.sparkContext.getConf()
    path = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="tillsight-")
        spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def table_path(spark: SparkSession, name: str, data_dir: str) -> str:
    """Stable folder for a table derived from ``data_dir`` (rebuilds replace it)."""
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:16]
    return os.path.join(work_dir(spark), "tables", tag, name)


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under the shared work folder."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
