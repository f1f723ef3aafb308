"""SparkSession setup and the configuration that the jobs read or depend on."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

HOT_KEY_ROWS_CONF = "spark.matinee.hotKeyRows"
MAX_BROADCAST_BYTES_CONF = "spark.matinee.maxBroadcastBytes"
JOIN_BLOCK_BYTES_CONF = "spark.matinee.joinBlockBytes"
SEARCH_BLOCK_BYTES_CONF = "spark.matinee.searchBlockBytes"
STREAM_BATCH_BYTES_CONF = "spark.matinee.streamBatchBytes"
IN_FILTER_THRESHOLD_CONF = "spark.sql.parquet.pushdown.inFilterThreshold"

_SESSION_DEFAULTS = {
    # JSON objects with duplicate keys are still valid; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each sample has two large vectors, so the default 4096-row batch would use 150 MB per task.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # For longer IN lists, Parquet uses only the min and max values to skip pages.
    IN_FILTER_THRESHOLD_CONF: "100",
    # Avoid a sort when writing to only a few partitions, such as train, val and test.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Session and user state never expires, so streaming state must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # No consumer's output waits for a watermark, and state eviction can wait until the next batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def create_session(
    app_name: str = "matinee",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a configured session. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.sql.session.timeZone": "UTC",
            # Unlike the default INT96, this type has statistics, so time filters skip row groups.
            "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "1000",
            "spark.ui.enabled": "false",
            **(settings or {}),
        }
    )
    return configure((builder.master(master) if master else builder).getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the job defaults to an existing session without overriding settings it already has."""
    local_defaults = {
        "spark.sql.shuffle.partitions": get_core_count(spark),
        # The overhead of one task per directory far exceeds the cost of listing it.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_core_count(
            spark
        ),
    }
    for key, value in (
        _SESSION_DEFAULTS | (local_defaults if is_local(spark) else {})
    ).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is treated as skewed and split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, None) or 200_000)


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold (default: 1/16 of the smallest heap, capped at 512 MiB)."""
    if configured := spark.conf.get(MAX_BROADCAST_BYTES_CONF, None):
        return int(configured)
    heap_bytes = spark._jvm.Runtime.getRuntime().maxMemory()
    if not is_local(spark):
        heap_bytes = min(
            heap_bytes, spark.sparkContext._jsc.sc().executorMemory() * 2**20
        )
    return min(heap_bytes // 16, 512 * 2**20)


def get_join_block_bytes(spark: SparkSession) -> int:
    """Return the join block size per task (default: 1/6 of its heap share, capped at 256 MiB)."""
    if configured := spark.conf.get(JOIN_BLOCK_BYTES_CONF, None):
        return int(configured)
    if is_local(spark):
        heap_bytes = spark._jvm.Runtime.getRuntime().maxMemory()
        task_slots = get_core_count(spark)
    else:
        heap_bytes = spark.sparkContext._jsc.sc().executorMemory() * 2**20
        task_slots = int(spark.conf.get("spark.executor.cores", None) or 4)
    return min(heap_bytes // (6 * task_slots), 256 * 2**20)


def get_search_block_bytes(spark: SparkSession) -> int:
    """Return the size of the query and movie blocks that each search task holds in memory."""
    return int(spark.conf.get(SEARCH_BLOCK_BYTES_CONF, None) or 64 * 2**20)


def get_stream_batch_bytes(spark: SparkSession) -> int:
    """Return how many bytes of a file backlog a stream reads per batch (default: 1 GiB per core)."""
    return int(
        spark.conf.get(STREAM_BATCH_BYTES_CONF, None) or get_core_count(spark) * 2**30
    )


def get_in_filter_threshold(spark: SparkSession) -> int:
    """Return the maximum IN list length for which a scan checks each value against the page index."""
    return int(spark.conf.get(IN_FILTER_THRESHOLD_CONF))


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_core_count(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for stages whose input size is a poor predictor of their cost."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), get_core_count(spark)
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently in the caller's job group; return results in input order."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
