"""Write streams to the warehouse with exactly-once semantics.

Spark's checkpoint records the input of each micro-batch, and the last batch may be replayed after
a restart. Each batch's changes are committed together with its batch ID, so replays are skipped.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.frames import create_local_df, union_all
from tillhouse.session import is_local, temporary_defaults
from tillhouse.storage.changes import Change, Mark, Replace
from tillhouse.storage.files import Folder
from tillhouse.storage.scratch import materialize, scratch_scope
from tillhouse.storage.warehouse import Warehouse

# Late rows must never be dropped, so there is no watermark to evict state and it must be stored off-heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that converts each micro-batch of ``rows`` into warehouse changes and commits them."""

    name: str
    warehouse: Warehouse
    rows: DataFrame
    changes_of: Callable[[DataFrame], Sequence[Change]]

    @property
    def checkpoint(self) -> str:
        return f"{self.warehouse.location}/_checkpoints/{self.name}"

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as ``"1 minute"``, or ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.rows.writeStream.outputMode("update")
            .foreachBatch(self._commit_batch)
            .trigger(**trigger)
        )
        spark = self.warehouse.spark
        settings = dict(STATE_SETTINGS)
        if is_local(spark):
            # AQE never coalesces state partitions, and the default 200 state stores are excessive in local mode.
            settings["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        with temporary_defaults(spark, settings):
            return writer.start(checkpointLocation=self.checkpoint)

    def catch_up(self) -> None:
        """Process all new input since the last run. Create empty tables if no input has ever arrived."""
        self.start().awaitTermination()
        if self.warehouse.mark(f"{self.name}.stream") is None:
            with scratch_scope():
                self.warehouse.commit(
                    *self.changes_of(
                        create_local_df(self.warehouse.spark, [], self.rows.schema)
                    )
                )

    def _commit_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.warehouse.spark
        progress_key = f"{self.name}.stream"
        stream_id = json.loads(Folder(spark, self.checkpoint).read_text("metadata"))[
            "id"
        ]
        progress = self.warehouse.mark(progress_key, {"id": stream_id, "batch_id": -1})
        if progress["id"] != stream_id:
            raise RuntimeError(
                f"{self.checkpoint} is not the checkpoint that {self.name} was filled from"
            )
        with scratch_scope():
            # Evaluate the batch exactly once to update Spark's state store, even on a replay. Reading it
            # back outside the streaming session re-enables AQE, including skew handling.
            materialized_batch = materialize(batch, spark=spark)
            if batch_id > progress["batch_id"]:
                self.warehouse.commit(
                    *self.changes_of(materialized_batch),
                    Mark(progress_key, {"id": stream_id, "batch_id": batch_id}),
                )


def deduplicate_stream(stream: DataFrame, *timestamp_cols: str) -> DataFrame:
    """Emit each distinct row of a stream once, in the micro-batch in which it first arrives.

    Columns in ``timestamp_cols`` are excluded from the deduplication key and keep their earliest value.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task. Partial aggregation combines
    duplicates before the shuffle; a row is new when all its occurrences have the current batch's timestamp.
    """
    grouped = stream.withColumn("batch_time", current_timestamp()).groupBy(
        *stream.drop(*timestamp_cols).columns
    )
    is_new = F.min("batch_time") == F.max("batch_time")
    min_timestamps = [F.min(name).alias(name) for name in timestamp_cols]
    return (
        grouped.agg(*min_timestamps, is_new.alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def compute_updated_totals(
    warehouse: Warehouse, table: str, increments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the totals in ``table`` plus ``increments``, summed by ``keys``. Intended for small aggregate tables."""
    existing_totals = (
        [warehouse.read(table).select(*increments.columns)]
        if table in warehouse
        else []
    )
    sum_exprs = [
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in increments.dtypes
        if name not in keys
    ]
    return union_all([*existing_totals, increments]).groupBy(*keys).agg(*sum_exprs)


def add_to_totals(
    warehouse: Warehouse, table: str, increments: DataFrame, keys: Sequence[str]
) -> Replace:
    """Return a change that overwrites ``table`` with the result of :func:`compute_updated_totals`."""
    return Replace(table, compute_updated_totals(warehouse, table, increments, keys))
