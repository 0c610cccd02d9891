"""Session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every orderlake session wants: UTC data time, adaptive execution
# (partition coalescing and skew splitting at run time) and no web UI.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

# Spark's settings for the most paths that the driver lists itself, and for the most tasks that list more paths.
LISTED_BY_DRIVER = "spark.sql.sources.parallelPartitionDiscovery.threshold"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
DRIVER_PATHS = 100_000

# Spark's settings for the parts of a shuffle, and for the bytes up to which small parts are joined for one task.
SHUFFLE_PARTS = "spark.sql.shuffle.partitions"
JOINED_PARTS = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
ROWS_IN_A_PART = 500_000


def build_session(
    app_name: str = "orderlake", master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Create or get a session with :data:`SESSION_DEFAULTS` plus ``conf``.

    Set ``spark.checkpoint.dir`` to a folder every executor shares; jobs keep
    their tables and stream checkpoints below it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(SESSION_DEFAULTS)
    settings.update({k: str(v) for k, v in (conf or {}).items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs put their tables and stream checkpoints below it, so every executor
    and a restarted driver see the same files. A session running in local
    mode without one gets a fresh temporary folder, since its driver and
    executors share one machine; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderlake-"))
        folder = sc.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return folder.rstrip("/")


@contextmanager
def temporary_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Give the session setting ``key`` another value within a ``with`` block."""
    previous = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous)


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """List up to :data:`DRIVER_PATHS` paths without tasks, and more in a few tasks for each core, within a ``with`` block.

    The driver holds the name of every listed file anyway. By default tasks
    list more than 32 paths, one task for each, and send it several times as
    much as the names.
    """
    tasks = 4 * spark.sparkContext.defaultParallelism
    with temporary_setting(spark, LISTED_BY_DRIVER, str(DRIVER_PATHS)), temporary_setting(spark, LISTING_TASKS, str(tasks)):
        yield


@contextmanager
def parts_for_rows(spark: SparkSession, rows: int) -> Iterator[None]:
    """Shuffle ``rows`` rows in parts of at most :data:`ROWS_IN_A_PART` on average, within a ``with`` block.

    With a fixed number of parts, a task that groups many keys needs more
    memory the larger the input is.
    """
    parts = max(int(spark.conf.get(SHUFFLE_PARTS)), -(-rows // ROWS_IN_A_PART))
    with temporary_setting(spark, SHUFFLE_PARTS, str(parts)), temporary_setting(spark, JOINED_PARTS, "8m"):
        yield


def unique_name(prefix: str) -> str:
    """A name no earlier run has used: ``prefix`` plus a random suffix."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
