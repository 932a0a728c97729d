"""Spark session configuration and concurrent submission of independent actions."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# By default, Spark does not split a skewed join partition if that would add a shuffle downstream.
# With hot keys such as guest accounts or best-selling products, the shuffle is cheaper than the skew.
SKEW_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
}

# In local mode, a partition can hold a third of a job's data and still be below cluster-scale thresholds.
LOCAL_SKEW_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}

# These settings do not affect results. Recurring runs and micro-batches repeat the same plans, so
# generated code is worth caching. Recording a Python call site for every column slows down planning.
STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_settings_lock = RLock()


def build_session(
    app_name: str = "tillhouse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Configure the master and resources through spark-submit or ``settings``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    configure_skew_handling(spark)
    return spark


def configure_skew_handling(spark: SparkSession) -> None:
    """Configure adaptive query execution (AQE) to split skewed partitions, without overriding explicit settings."""
    apply_defaults(
        spark, SKEW_SETTINGS | LOCAL_SKEW_SETTINGS if is_local(spark) else SKEW_SETTINGS
    )


def table_codec(spark: SparkSession) -> str:
    """Return the compression codec for persistent tables: the explicitly configured codec, or zstd."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode (a single JVM)."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def apply_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the settings that are not already set on the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply settings with :func:`apply_defaults` for the duration of a ``with`` block."""
    with _settings_lock:
        applied_keys = apply_defaults(spark, settings)
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)


def run_in_parallel(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle.

    Waits for all actions, then returns their results in order or raises the first failure.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
