"""Intermediate transformations shared by several models. They are never stored as tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull

Join = Callable[[DataFrame, DataFrame, str, str], DataFrame]

# Output columns of an enriched order line, in order.
ENRICHED_COLUMNS = (
    "order_item_key",
    "order_key",
    "customer_key",
    "product_key",
    "product_name",
    "brand",
    "category",
    "department",
    "distribution_center_key",
    "distribution_center_name",
    "order_status",
    "item_status",
    "order_date",
    "item_created_at",
    "shipped_at",
    "delivered_at",
    "returned_at",
    "sale_price",
    "unit_cost",
    "gross_margin",
    "is_returned",
)


def enrich_items_with_costs(
    items: DataFrame, products: DataFrame, join: Join = DataFrame.join
) -> DataFrame:
    """Add product attributes, gross margin and a return flag to items.

    Items with no matching product are kept with null cost and margin. ``is_returned`` depends on ``returned_at``,
    not status. The product catalog grows over time, so ``join`` decides whether to broadcast it based on size.
    """
    return join(
        items, products.withColumnRenamed("cost", "unit_cost"), "product_key", "left"
    ).withColumns(
        {
            "gross_margin": col("sale_price") - col("unit_cost"),
            "is_returned": isnotnull("returned_at"),
        }
    )


def build_order_lines(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Inner join items to orders and add costs. Duplicate join keys fan out rows, which the data tests catch."""
    return enrich_items_with_costs(
        items.join(orders.select("order_key", "order_status"), "order_key"), products
    )


def with_center_name(df: DataFrame, centers: DataFrame) -> DataFrame:
    """Add ``distribution_center_name``, which is null when no center matches."""
    center_names = centers.select("distribution_center_key", "distribution_center_name")
    return df.join(center_names, "distribution_center_key", "left")


def enriched_items(
    items: DataFrame, orders: DataFrame, products: DataFrame, centers: DataFrame
) -> DataFrame:
    """Return order lines enriched with order, product and distribution center attributes."""
    return with_center_name(
        build_order_lines(items, orders, products), centers
    ).selectExpr(*ENRICHED_COLUMNS)


def lifetime_measures(order_count: Column) -> list[Column]:
    """Return customer lifetime aggregates over staged items, using the given ``order_count`` expression."""
    return [
        order_count.alias("lifetime_order_count"),
        count("order_item_key").alias("lifetime_units"),
        F.sum("sale_price").alias("lifetime_order_value"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("most_recent_order_date"),
    ]


def customer_lifetimes(items: DataFrame) -> DataFrame:
    """Aggregate items into lifetime measures per customer, including cancelled, returned and orphan items."""
    return items.groupBy("customer_key").agg(
        *lifetime_measures(count_distinct("order_key"))
    )
