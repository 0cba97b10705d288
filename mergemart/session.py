"""Spark session configuration, and helpers for checkpointing and caching intermediate results."""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from mergemart.sources.filesystem import Folder

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Shuffled rows are narrow and compress well, so Spark's default sizes put too many rows in a partition.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Listing a year of daily partitions on the driver is faster than running a job with one task for each.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "400",
    # Cached batches are only read two or three times, so compression is not worth the overhead.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # A load generates a few hundred classes, which the next batch reuses.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Observed row counts arrive as listener events, which a full queue would drop on a large cluster.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    # The default, INT96, has no column statistics, so timestamp filters cannot skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

PARQUET_CODEC = "zstd"

_ADAPTIVE_CACHING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_ADAPTIVE_CACHING_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which affect performance but not results."""
    builder = SparkSession.builder.appName("mergemart").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path under ``spark.checkpoint.dir``, which must be accessible to every executor.

    The checkpoint directory is optional only in local mode, where it defaults to a temporary directory.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = f"file://{_local_temp_dir().name}"
    return f"{root.rstrip('/')}/mergemart-{uuid.uuid4().hex}"


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="mergemart-", ignore_cleanup_errors=True)


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of ``rows`` by writing them to the checkpoint directory and reading them back.

    The checkpoint survives executor loss, and its file size gives the planner a size estimate.
    """
    return _write_checkpoint(rows, scratch_path(rows.sparkSession))


@contextmanager
def written(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the checkpoint when the context exits."""
    path = scratch_path(rows.sparkSession)
    checkpoint_df = _write_checkpoint(rows, path)
    try:
        yield checkpoint_df
    finally:
        _remove_checkpoint(rows.sparkSession, path)


class IterationCheckpointer:
    """Checkpoints each iteration of an iterative computation, retaining only the latest checkpoint."""

    def __init__(self) -> None:
        self._latest: str | None = None

    def write(self, rows: DataFrame) -> DataFrame:
        """Like ``materialize``, but delete the previous checkpoint, which invalidates its DataFrame."""
        previous_path, self._latest = self._latest, scratch_path(rows.sparkSession)
        checkpoint_df = _write_checkpoint(rows, self._latest)
        if previous_path:
            _remove_checkpoint(rows.sparkSession, previous_path)
        return checkpoint_df


def _write_checkpoint(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, compression=PARQUET_CODEC)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _remove_checkpoint(spark: SparkSession, path: str) -> None:
    root, _, name = path.rpartition("/")
    Folder(spark, root).remove(name)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions and unpersist on exit. Lost partitions are recomputed."""
    # Spark shares a cache between identical plans. A unique, always-true filter keeps this one private to the block.
    cached_df = _persist_adaptively(rows.filter(f"'{uuid.uuid4().hex}' IS NOT NULL"))
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


def _persist_adaptively(rows: DataFrame) -> DataFrame:
    """Persist with AQE partition coalescing enabled.

    By default a cache keeps every shuffle partition, so even a small batch would run thousands of tasks.
    """
    conf = rows.sparkSession.conf
    with _ADAPTIVE_CACHING_LOCK:
        previous_value = conf.get(_ADAPTIVE_CACHING)
        conf.set(_ADAPTIVE_CACHING, "true")
        try:
            return rows.persist()
        finally:
            conf.set(_ADAPTIVE_CACHING, previous_value)
