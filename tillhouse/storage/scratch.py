"""Materialize intermediate results in the cluster's shared checkpoint directory.

DataFrames that a job reuses or iterates on are written there as Parquet. This truncates lineage,
survives executor loss, and gives the optimizer accurate size statistics for choosing join strategies.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import is_local
from tillhouse.storage.files import TemporaryFolder

_scoped_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "made_in_scope", default=None
)
_folder_by_df: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted when the enclosing :func:`scratch_scope` or the application exits."""
    return _new_folder(spark).location


def _new_folder(spark: SparkSession) -> TemporaryFolder:
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
    tracked_folders = _scoped_folders.get()
    if tracked_folders is not None:
        tracked_folders.append(folder)
    return folder


def materialize(
    rows: DataFrame, partition_by: str | None = None, spark: SparkSession | None = None
) -> DataFrame:
    """Eagerly write ``rows`` to scratch space and read them back, using ``spark`` or the DataFrame's own session."""
    spark = spark or rows.sparkSession
    folder = _new_folder(spark)
    location = f"{folder.location}/rows"
    rows.write.parquet(location, partitionBy=partition_by)
    materialized_df = spark.read.schema(rows.schema).parquet(location)
    _folder_by_df[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`materialize`. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _folder_by_df.pop(df, None):
            folder.remove()


def advance(previous: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize the next state of an iteration, then release the ``previous`` one."""
    materialized_df = materialize(rows)
    release(previous)
    return materialized_df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block when it exits.

    Use this for work that persists its results within the block, such as one micro-batch of a long-running stream.
    """
    tracked_folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()
