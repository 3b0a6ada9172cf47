"""Spark session configuration and a helper for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These only affect performance and memory usage, never the data a session reads or writes.
DEFAULT_SETTINGS = {
    # Splitting a skewed join key is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # HTML compresses about 15x, so even a small file or shuffle benefits from several tasks.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A single page can take up hundreds of kilobytes of a scan batch.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # The streams accept arbitrarily late data, so their state must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# These only apply to sessions created by the library.
NEW_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the call site of every column operator doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run generates several hundred classes, which are reused across stages and micro-batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Unlike the INT96 default, this type has min/max statistics and is readable by every tool.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def apply_missing_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Apply the `settings` that are not already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def apply_default_settings(spark: SparkSession) -> SparkSession:
    """Apply the library defaults without overriding user-configured values."""
    defaults = dict(DEFAULT_SETTINGS)
    if is_local(spark):
        # A stream keeps one state store per partition, and the default of 200 is far too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return apply_missing_settings(spark, defaults)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session with the web UI disabled. Master and resources come from `settings` or spark-submit."""
    builder = SparkSession.builder.appName("courseloom").config(
        map={**NEW_SESSION_SETTINGS, **(settings or {})}
    )
    return apply_default_settings(builder.getOrCreate())


def map_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Call `action` on each item concurrently, so that small tables don't wait for large ones."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
