"""Reconciliation checks that explain discrepancies between related tables."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.money import zero_if_null, total
from tillhouse.models.catalog import REVENUE_COLUMNS, TABLES, Models
from tillhouse.operators.frames import create_local_df, union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.quality.declarations import COMPOSITE_GRAINS, PRIMARY_KEYS
from tillhouse.session import run_in_parallel


def reconcile_revenue(models: Models) -> DataFrame:
    """Reconcile units and revenue from staging through the item fact to both finance marts.

    Adjustment lines are derived from key counts, which avoids join fan-out. The fact and mart
    totals are measured directly, so the lines balance only if those tables are correct.
    """
    items = _with_parent_key_counts(
        models["stg_order_items"], models["stg_orders"], "order_key", "orders"
    )
    items = _with_parent_key_counts(
        items, models["stg_products"], "product_key", "products"
    )
    facts = _with_parent_key_counts(
        models["fct_order_items"], models["stg_customers"], "customer_key", "customers"
    )
    order_count = col("orders")
    product_count = col("products")
    customer_count = col("customers")
    staging_lines = {
        "staged": lit(1),
        "orphan_items": when(order_count == 0, -1),
        "repeated_orders": when(order_count > 1, order_count - 1),
        "repeated_products": when(product_count > 1, order_count * (product_count - 1)),
    }
    fact_lines = {
        "item_fact": lit(1),
        "unknown_customers": when(customer_count == 0, -1),
        "repeated_customers": when(customer_count > 1, customer_count - 1),
    }
    return union_all(
        [
            _weighted_lines(items, staging_lines),
            _weighted_lines(facts, fact_lines),
            _mart_line("segment_mart", models["mart_revenue_by_segment"]),
            _mart_line("category_mart", models["mart_product_category_margin"]),
        ]
    )


def _with_parent_key_counts(
    df: DataFrame, parent_df: DataFrame, key: str, count_col: str
) -> DataFrame:
    key_counts = parent_df.groupBy(key).agg(count("*").alias(count_col))
    return lookup_join(df, key_counts, key, "left").withColumn(
        count_col, zero_if_null(count_col)
    )


def _weighted_lines(df: DataFrame, weights: Mapping[str, Column]) -> DataFrame:
    lines = [
        struct(
            lit(line).alias("line"),
            total(weight).alias("units"),
            total(weight * col("sale_price")).alias("revenue"),
        )
        for line, weight in weights.items()
    ]
    return df.agg(array(*lines).alias("lines")).select(inline("lines"))


def _mart_line(line: str, mart: DataFrame) -> DataFrame:
    units = total("units_sold")
    revenue = total("total_revenue")
    return mart.agg(
        lit(line).alias("line"), units.alias("units"), revenue.alias("revenue")
    )


def reconcile_headers(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return staged orders with no header, no items, or a unit count or customer mismatch between the two."""
    # Each row has a customer key or an item key, never both, so a single groupBy deduplicates both.
    order_refs = union_all(
        [
            orders.select(
                "order_key", "customer_key", "num_items", lit(True).alias("has_header")
            ),
            items.select("order_key", "customer_key"),
            items.select("order_key", "order_item_key"),
        ]
    )
    per_order = (
        order_refs.filter(isnotnull("order_key"))
        .groupBy("order_key", "customer_key", "order_item_key")
        .agg(
            bool_or("has_header").alias("has_header"),
            F.max("num_items").alias("num_items"),
        )
        .groupBy("order_key")
        .agg(
            bool_or("has_header").alias("has_header"),
            F.max("num_items").alias("declared_units"),
            count("order_item_key").alias("item_units"),
            count("customer_key").alias("customers"),
        )
    )
    issue = (
        when(isnull("has_header"), "no_header")
        .when(col("item_units") == 0, "no_items")
        .when(col("declared_units") != col("item_units"), "count_differs")
        .when(col("customers") > 1, "customer_differs")
    )
    checked = per_order.select(
        "order_key", issue.alias("issue"), "declared_units", "item_units", "customers"
    )
    return checked.filter(isnotnull("issue"))


def item_fact_drift(stored_df: DataFrame, rebuilt_df: DataFrame) -> DataFrame:
    """Return items whose column values or row counts differ between the stored and rebuilt item fact."""
    drift = (
        when(col("old_rows") == 0, "missing")
        .when(col("new_rows") == 0, "removed")
        .otherwise("stale")
    )
    mismatches = compare_by_key(
        stored_df, rebuilt_df, ["order_item_key"], "sale_price"
    ).filter("differs")
    return mismatches.select(
        "order_item_key",
        drift.alias("drift"),
        col("old_rows").alias("stored_rows"),
        col("new_rows").alias("fresh_rows"),
        col("amount_change").alias("revenue_gap"),
    )


def compare_builds(current: Models, proposed: Models) -> DataFrame:
    """Diff the current and proposed builds for review before publishing, returning one summary row per table."""

    def summarize_diff(name: str) -> Row:
        old_rows = col("old_rows")
        new_rows = col("new_rows")
        grain = [PRIMARY_KEYS[name]] if name in PRIMARY_KEYS else COMPOSITE_GRAINS[name]
        key_diffs = compare_by_key(
            current[name], proposed[name], grain, REVENUE_COLUMNS.get(name)
        )
        return key_diffs.agg(
            lit(name),
            total(old_rows),
            total(new_rows),
            count_if(old_rows == 0),
            count_if(new_rows == 0),
            count_if(col("differs") & (old_rows > 0) & (new_rows > 0)),
            total("amount_change").cast("decimal(38,2)"),
        ).first()

    spark = current.sources.spark
    schema = """model string, current_rows bigint, proposed_rows bigint,
        added_keys bigint, removed_keys bigint, changed_keys bigint, revenue_change decimal(38,2)"""
    return create_local_df(
        spark,
        run_in_parallel(spark, [partial(summarize_diff, name) for name in TABLES]),
        schema,
    )


def compare_by_key(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    amount_col: str | None = None,
) -> DataFrame:
    """Compare each key's rows as multisets, returning ``differs``, both row counts and the change in ``amount_col``.

    Rows are compared by a 128-bit hash of all columns, so only the hash, keys and amount are shuffled.
    """
    is_new = col("is_new")
    combined = old_df.withColumn("is_new", lit(False)).unionByName(
        new_df.withColumn("is_new", lit(True))
    )
    # xxhash64 skips nulls, so include a null flag for each column.
    hash_inputs = [*new_df.columns, *map(isnull, new_df.columns)]
    hash_cols = [
        xxhash64(lit(seed), *hash_inputs).alias(f"half_{seed}") for seed in (1, 2)
    ]
    group_cols = [name for name in new_df.columns if name in (*keys, amount_col)]
    variants = combined.groupBy(*group_cols, *hash_cols).agg(
        count_if(~is_new).alias("old"), count_if(is_new).alias("new")
    )
    count_diff = col("new") - col("old")
    return variants.groupBy(*keys).agg(
        bool_or(count_diff != 0).alias("differs"),
        F.sum("old").alias("old_rows"),
        F.sum("new").alias("new_rows"),
        (total(count_diff * col(amount_col)) if amount_col else lit(0)).alias(
            "amount_change"
        ),
    )
