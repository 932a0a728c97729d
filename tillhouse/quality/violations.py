"""Return the rows and values that fail a data quality check, for remediation. Valid data yields no violations."""

from collections.abc import Collection, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    when,
)

from tillhouse.functions.money import total, sum_where
from tillhouse.operators.joins import distinct_keys, lookup_join

# SQL predicates that match order items with inconsistent statuses or timestamps.
LIFECYCLE_RULES = {
    "shipped_before_created": "shipped_at < item_created_at",
    "delivered_before_shipped": "delivered_at < shipped_at",
    "returned_before_delivered": "returned_at < delivered_at",
    "delivered_not_shipped": "delivered_at is not null and shipped_at is null",
    "return_without_time": "item_status = 'Returned' and returned_at is null",
    "return_without_status": "returned_at is not null and item_status is distinct from 'Returned'",
}


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null."""
    return df.filter(isnull(column))


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicate key with its row count and distinct row count (``variants``).

    Keys are counted first so that full rows are compared only for duplicate keys.
    """
    duplicate_keys_df = df.groupBy(key).count().filter("count > 1").select(key)
    return (
        lookup_join(df, duplicate_keys_df, key, "left_semi")
        .groupBy(*df.columns)
        .count()
        .groupBy(col(key).alias("key_value"))
        .agg(F.sum("count").alias("row_count"), count("*").alias("variants"))
    )


def orphan_rows(
    child_df: DataFrame,
    column: str,
    parent_df: DataFrame,
    parent_column: str | None = None,
) -> DataFrame:
    """Return child rows whose non-null foreign key has no match in ``parent_column`` (defaults to ``column``)."""
    parent_keys_df = distinct_keys(parent_df, parent_column or column, column)
    return lookup_join(
        child_df.filter(isnotnull(column)), parent_keys_df, column, "left_anti"
    )


def unaccepted_values(
    df: DataFrame, column: str, accepted_values: Collection[str]
) -> DataFrame:
    """Return each non-null value that is not in ``accepted_values``, with its row count."""
    invalid_df = df.filter(~col(column).isin(*accepted_values))
    return invalid_df.groupBy(col(column).alias("value")).agg(
        count("*").alias("row_count")
    )


def grain_summary(df: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Return a one-row summary of whether ``grain`` is a unique, non-null key, with violation counts."""
    has_complete_key = reduce(and_, map(isnotnull, grain))
    is_duplicate = has_complete_key & (col("count") > 1)
    summary_df = (
        df.groupBy(*grain)
        .count()
        .agg(
            total("count").alias("row_count"),
            sum_where(~has_complete_key, "count").alias("null_key_rows"),
            count_if(is_duplicate).alias("repeated_keys"),
            sum_where(is_duplicate, col("count") - 1).alias("surplus_rows"),
        )
    )
    return summary_df.withColumn(
        "passed", expr("repeated_keys = 0 and null_key_rows = 0")
    )


def lifecycle_violations(items_df: DataFrame) -> DataFrame:
    """Return one row per staged item and violated lifecycle rule, with the number of violating rows."""
    violated_rules = array_compact(
        array(*[when(expr(rule), name) for name, rule in LIFECYCLE_RULES.items()])
    )
    invalid_df = items_df.filter(
        " or ".join(f"({rule})" for rule in LIFECYCLE_RULES.values())
    )
    violations_df = invalid_df.select(
        "order_item_key", explode(violated_rules).alias("rule")
    )
    return violations_df.groupBy("order_item_key", "rule").agg(
        count("*").alias("row_count")
    )
