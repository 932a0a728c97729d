"""Running totals, lag values and exact quantiles over groups of any size.

A window puts each group in one task, which fails for a guest account with a third of all orders
or for a ranking of the whole catalog. Here the rows are range-partitioned evenly, so a large
group spans several partitions. Each partition is scanned independently, and then adjusted with
carry values from the group's other partitions.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    get,
    greatest,
    lag,
    lit,
    spark_partition_id,
    struct,
    when,
)

from tillhouse.functions.money import zero_if_null
from tillhouse.storage.scratch import materialize


def with_running_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    sum_cols: Sequence[str] = (),
    peaks: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregates per group in ascending ``order_by``, which must be unique within a group.

    Adds ``previous``, a struct of the preceding row's ``order_by`` values or null, and for each non-null
    column in ``sum_cols`` its inclusive ``running_<name>`` and its group's ``total_<name>``.
    Each column in ``peaks`` gets ``peak_<name>``, its maximum over the preceding rows or null.
    """
    if not group_by:
        return with_running_aggregates(
            df.withColumn("_whole", lit(True)), ["_whole"], order_by, sum_cols, peaks
        ).drop("_whole")

    # Materialize, because range partition bounds are sampled and must not change between reads.
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    partition_cols = ["_slice", *group_by]
    join_condition = reduce(
        and_, [col(name).eqNullSafe(col(f"_of_{name}")) for name in partition_cols]
    )
    # Only a partition's first and last group can cross its boundaries, so this is at most two rows per partition.
    carries = broadcast(
        _compute_partition_carries(partitioned, group_by, order_by, sum_cols, peaks)
    )

    local_window = Window.partitionBy(*partition_cols).orderBy(*order_by)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    new_cols = [
        coalesce(lag(struct(*order_by)).over(local_window), "_previous").alias(
            "previous"
        )
    ]
    for name in sum_cols:
        new_cols.append(
            (F.sum(name).over(running_window) + zero_if_null(f"_before_{name}")).alias(
                f"running_{name}"
            )
        )
        new_cols.append(
            coalesce(f"_total_{name}", F.sum(name).over(full_window)).alias(
                f"total_{name}"
            )
        )
    for name in peaks:
        local_max = F.max(name).over(
            local_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        new_cols.append(greatest(local_max, f"_peak_{name}").alias(f"peak_{name}"))
    return partitioned.join(carries, join_condition, "left").select(
        *df.columns, *new_cols
    )


def _compute_partition_carries(
    partitioned: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    sum_cols: Sequence[str],
    peaks: Sequence[str],
) -> DataFrame:
    """Compute the cross-partition carry values for the first and last group of each partition."""
    group_key = struct(*group_by)
    # One row per range partition, so no more rows than there are shuffle partitions.
    boundaries = partitioned.groupBy("_slice").agg(
        F.min(group_key).alias("_first_group"), F.max(group_key).alias("_last_group")
    )
    agg_exprs = [
        *[F.sum(name).alias(name) for name in sum_cols],
        *[F.max(name).alias(f"_max_{name}") for name in peaks],
    ]
    partial_aggs = (
        partitioned.join(broadcast(boundaries), "_slice")
        .filter((group_key == col("_first_group")) | (group_key == col("_last_group")))
        .groupBy("_slice", *group_by)
        .agg(F.max(struct(*order_by)).alias("_last"), *agg_exprs)
    )
    group_window = Window.partitionBy(*group_by).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return partial_aggs.select(
        *[col(name).alias(f"_of_{name}") for name in ("_slice", *group_by)],
        lag("_last").over(group_window).alias("_previous"),
        *[
            F.sum(name).over(preceding_window).alias(f"_before_{name}")
            for name in sum_cols
        ],
        *[F.sum(name).over(full_window).alias(f"_total_{name}") for name in sum_cols],
        *[
            F.max(f"_max_{name}").over(preceding_window).alias(f"_peak_{name}")
            for name in peaks
        ],
    )


def cumulative_histogram(
    df: DataFrame, group_by: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and distinct value, with its ``row_count``.

    ``counted`` is the same but 0 for null, ``running_counted`` is its cumulative sum in ascending order
    of value, and ``total_counted`` is the group's number of non-null values.
    """
    histogram = df.groupBy(*group_by, value_col).agg(
        count("*").alias("row_count"), count(value_col).alias("counted")
    )
    return with_running_aggregates(histogram, group_by, [value_col], ["counted"])


def exact_percentiles(
    df: DataFrame, group_by: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return each group's ``row_count``, non-null count (``counted``) and a ``p<percent>`` column per percentile.

    A percentile is the smallest value with at least that percentage of the non-null values at or below it.
    """
    running = col("running_counted")
    total = col("total_counted")
    return (
        cumulative_histogram(df, group_by, value_col)
        .groupBy(*group_by)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("counted").alias("counted"),
            *[
                F.min(when(running * 100 >= total * p, col(value_col))).alias(f"p{p}")
                for p in percentiles
            ],
        )
    )


def bucket_index(value: Column, bounds: Sequence) -> Column:
    """Count how many of the ascending ``bounds`` are below ``value``, using binary search. Returns 0 for null."""
    if not bounds:
        return lit(0)
    bounds_array = lit(list(bounds))
    steps = lit([1 << power for power in reversed(range(len(bounds).bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda low, step: when(
            get(bounds_array, low + step - 1) < value, low + step
        ).otherwise(low),
    )
