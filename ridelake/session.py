"""SparkSession setup and configuration defaults for the jobs."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

_TIMESTAMP_TYPE_KEY = "spark.sql.parquet.outputTimestampType"
_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

# These settings only affect performance and display; results are the same in any session.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default encoding, this one has column statistics, so timestamp filters can skip row groups.
    _TIMESTAMP_TYPE_KEY: "TIMESTAMP_MICROS",
    # Let a task write a few day partitions concurrently instead of sorting its rows first.
    _MAX_FILE_WRITERS_KEY: "16",
    # Split skewed join partitions and oversized day partitions at runtime.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON compresses so well that a partition of the default minimum size takes seconds to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Delete checkpoint files from the shared directory once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column costs more than planning a five-minute load.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # So does rendering the full query plan on every adaptive execution update.
    "spark.sql.ui.explainMode": "simple",
    # Loads and batches repeat the same query plans, so let them reuse generated code and Python workers.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("ridelake").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def pickle_module_by_value(module_name: str) -> None:
    """Serialize the module's code with each task that uses it, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set ``key`` to ``value``, unless it is already set in the session.

    The change is visible to other threads, so only use this for settings that cannot affect results.
    """
    if spark.conf.get(key, None):
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def use_microsecond_timestamps(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily default to microsecond timestamps for Parquet writes. Readers support either encoding."""
    return default_setting(spark, _TIMESTAMP_TYPE_KEY, SETTINGS[_TIMESTAMP_TYPE_KEY])


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Enable concurrent file writers, unless already configured, so tasks can write a few partitions without sorting.

    The setting is never reverted, as that would fail a write that another thread has just planned without a sort.
    """
    if not spark.conf.get(_MAX_FILE_WRITERS_KEY, None):
        spark.conf.set(_MAX_FILE_WRITERS_KEY, SETTINGS[_MAX_FILE_WRITERS_KEY])
