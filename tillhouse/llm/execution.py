"""Execution helpers for corpus operators: shipping code to executors, checkpointing and partitioning."""

import gc
import io
import zipfile
from collections.abc import Callable
from pathlib import Path
from threading import Lock
from typing import Generic, TypeVar
from uuid import uuid4
from weakref import WeakSet

from pyspark.sql import DataFrame, GroupedData, SparkSession

import tillhouse
from tillhouse.session import (
    apply_defaults,
    configure_skew_handling,
    temporary_defaults,
)
from tillhouse.storage.files import TemporaryFolder
from tillhouse.storage.scratch import materialize, get_checkpoint_dir

# Text lengths vary by orders of magnitude, so limit Arrow batches by size in bytes.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_package_recipients: WeakSet = WeakSet()
_package_lock = Lock()

Value = TypeVar("Value")
_worker_cache: dict[str, object] = {}


class WorkerLocal(Generic[Value]):
    """A value lazily initialized once per Python worker, reused across a job's tasks and evicted by the next job's value."""

    def __init__(self, factory: Callable[[], Value]):
        self._make, self._job = factory, uuid4().hex

    def get(self) -> Value:
        if self._job not in _worker_cache:
            _worker_cache.clear()
            gc.collect()
            _worker_cache[self._job] = self._make()
        return _worker_cache[self._job]


def prepare_session(spark: SparkSession) -> None:
    """Apply defaults for Python operators and ship the package to the executors. Explicit settings are preserved."""
    configure_skew_handling(spark)
    apply_defaults(spark, BATCH_SETTINGS)
    with _package_lock:
        if spark.sparkContext not in _package_recipients:
            folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
            folder.create("tillhouse-code.zip", _build_package_archive())
            spark.sparkContext.addPyFile(f"{folder.location}/tillhouse-code.zip")
            _package_recipients.add(spark.sparkContext)


def _build_package_archive() -> bytes:
    package_dir = Path(tillhouse.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    return buffer.getvalue()


def checkpoint_to_scratch(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and clean up the shuffle files used to compute it."""
    with temporary_defaults(df.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        return materialize(df)


def repartition_small_table(df: DataFrame) -> DataFrame:
    """Repartition a table of a few megabytes across cores. It is often a single row group, which one task would read."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_mb = (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) >> 20
    )
    return (
        df.repartition(min(num_cores, size_mb)) if 2 <= size_mb < 4 * num_cores else df
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_slice_count(spark: SparkSession, total_size: int, per_slice: int) -> int:
    """Return the number of slices of size ``per_slice`` needed, rounded up to a multiple of the shuffle partition count."""
    num_partitions = get_shuffle_partitions(spark)
    return num_partitions * max(1, -(-total_size // (num_partitions * per_slice)))


def group_by_slice(df: DataFrame) -> GroupedData:
    """Group by ``slice``, assigning slices to partitions round-robin. Hash partitioning would distribute them unevenly."""
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), "slice").groupBy(
        "slice"
    )
