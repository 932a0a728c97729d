"""Deduplication, incremental filtering and upserts."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct, when

from tillhouse.functions.dates import utc_literal
from tillhouse.operators.joins import distinct_keys, flag_existing_keys, lookup_join
from tillhouse.operators.key_sets import KeySet

CURSOR_FLOOR = datetime(1900, 1, 1)


class InvalidBatchError(ValueError):
    """Raised when a batch cannot be merged because it has null or duplicate keys."""


def latest_per_key(df: DataFrame, key: str, version_col: str) -> DataFrame:
    """Return the row with the highest ``version_col`` for each key. Also works on streams, in update mode.

    Uses an aggregate rather than a window, so a hot key is partially aggregated before the shuffle.
    """
    value_cols = [name for name in df.columns if name != key]
    latest = df.groupBy(key).agg(
        max_by(struct(*value_cols), version_col).alias("latest")
    )
    return latest.select(key, "latest.*").select(*df.columns)


def apply_increments(base: DataFrame, increments: DataFrame, key: str) -> DataFrame:
    """Replace the base rows of each key in ``increments`` with the non-deleted rows of its highest ``load_no``.

    Keys must be integers.
    """
    latest_loads = increments.groupBy(key).agg(F.max("load_no").alias("newest_load"))
    non_deleted = increments.filter(~col("is_deleted"))
    current = lookup_join(
        non_deleted,
        latest_loads,
        key,
        "left_semi",
        col("load_no") >= col("newest_load"),
    )
    return (
        KeySet(increments, key)
        .outside(base, key)
        .unionByName(current.select(*base.columns))
    )


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, with its ``row_count`` and whether its duplicates differ (``conflict``).

    Exact duplicates collapse to one row; a conflict keeps the values of its minimum row. Conflicts are
    detected by comparing the min and max rows, which allows partial aggregation before the shuffle.
    """
    values = struct(*[name for name in df.columns if name not in keys])
    deduplicated = df.groupBy(*keys).agg(
        F.min(values).alias("least"),
        (F.min(values) != F.max(values)).alias("conflict"),
        count("*").alias("row_count"),
    )
    return deduplicated.select(*keys, "least.*", "conflict", "row_count")


def high_water_mark(target: DataFrame, cursor_col: str) -> DataFrame:
    """Return one row with ``cursor_at``: the target's maximum cursor value, or ``CURSOR_FLOOR`` if it has none."""
    return target.agg(
        coalesce(F.max(cursor_col), utc_literal(CURSOR_FLOOR)).alias("cursor_at")
    )


def filter_above_high_water_mark(
    incoming: DataFrame, target: DataFrame | None, cursor_col: str
) -> DataFrame:
    """Return the incoming rows strictly above the target's high-water mark, which is added as ``cursor_at``.

    Without a target table this is an initial load, and all rows are returned.
    """
    if target is None:
        return incoming.withColumn("cursor_at", lit(None).cast("timestamp_ntz"))
    with_cursor = incoming.withColumn(
        "cursor_at", high_water_mark(target, cursor_col).scalar()
    )
    return with_cursor.filter(col(cursor_col) > col("cursor_at"))


def require_unique_keys(batch: DataFrame, key: str) -> None:
    """Raise :class:`InvalidBatchError` if the batch has null or duplicate keys."""
    violation = (
        batch.groupBy(key)
        .count()
        .filter(col(key).isNull() | (col("count") > 1))
        .first()
    )
    if violation is not None:
        raise InvalidBatchError(
            f"The batch has {violation['count']} row(s) with {key} = {violation[key]}"
        )


def upsert(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Replace the target's rows by key, insert new keys and keep the rest.

    ``merge_action`` records the outcome for each row. A batch with null or duplicate keys is rejected.
    """
    require_unique_keys(batch, key)
    batch_keys = batch.select(key)
    matched_keys = distinct_keys(lookup_join(target, batch_keys, key, "left_semi"), key)
    action = when(col("matched"), "updated").otherwise("inserted")
    upserted = (
        flag_existing_keys(batch, matched_keys, "matched")
        .withColumn("merge_action", action)
        .drop("matched")
    )
    unchanged = lookup_join(target, batch_keys, key, "left_anti").withColumn(
        "merge_action", lit("kept")
    )
    return unchanged.unionByName(upserted)
