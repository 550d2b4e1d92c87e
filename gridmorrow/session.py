"""Spark session setup and the shared checkpoint directory, where intermediate results survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# A JSON object with duplicate keys is still valid; the last value is used.
LENIENT_JSON_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}
# Without a watermark, streaming state grows unbounded, so keep it off the JVM heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
SESSION_DEFAULTS = LENIENT_JSON_SETTINGS | {
    # Readings compress to a few bytes each, so Spark's 4 MB minimum split holds millions of rows and
    # a modest input would be read by one core. Split sizes for large inputs are unaffected.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the default encoding, this one has the min/max statistics needed for data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A streaming job reuses more plans per micro-batch than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, none of which affect results."""
    builder = SparkSession.builder.appName("gridmorrow")
    if master:
        builder = builder.master(master)
    return builder.config(map=SESSION_DEFAULTS | (settings or {})).getOrCreate()


def apply_default_settings(spark: SparkSession, settings: dict[str, str]) -> list[str]:
    """Apply the settings that are not already set on the session and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def defaulting_to(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply defaults with :func:`apply_default_settings` and unset them when the block exits."""
    applied_keys = apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def is_cluster_mode(spark: SparkSession) -> bool:
    return not spark.sparkContext.master.startswith("local")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it on the SparkContext if needed.

    It must be configured on a cluster. Local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if not sc.getCheckpointDir():
        if not configured_dir and is_cluster_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or _create_temp_dir())
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def _create_temp_dir() -> str:
    """Create a local temporary directory that is removed when the process exits."""
    temp_dir = tempfile.mkdtemp(prefix="gridmorrow-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` so that several steps can read the result without recomputing it."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def repartition_across_cores(
    rows: DataFrame, *keys: str, tasks_per_core: int = 1
) -> DataFrame:
    """Repartition ``rows`` across all cores before a step that is expensive relative to its input size.

    Adaptive query execution (AQE) sizes partitions by bytes, so it would run an explode or a model
    fit in only a few tasks. An explicit partition count prevents AQE from coalescing the partitions.
    """
    return rows.repartition(
        get_partition_count(rows.sparkSession, tasks_per_core), *keys
    )


def get_partition_count(spark: SparkSession, tasks_per_core: int = 1) -> int:
    """Return the partition count for a step that AQE does not resize. Spark's default does not suit local mode."""
    configured = (
        spark.conf.get(PARTITIONS_SETTING)
        if is_cluster_mode(spark)
        else spark.conf.get(PARTITIONS_SETTING, None)
    )
    return max(
        int(configured or 0), tasks_per_core * spark.sparkContext.defaultParallelism
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that a small one does not leave the cluster idle.

    Returns their results in order. If one fails, the others finish before the error is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
