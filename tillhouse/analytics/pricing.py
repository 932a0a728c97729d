"""Point-in-time analysis of sales against historical prices and costs."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lag, lead

from tillhouse.functions.dates import month_of
from tillhouse.functions.money import sum_where
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import point_in_time_join, lookup_join


def _product_version_window() -> WindowSpec:
    return Window.partitionBy("product_key").orderBy("valid_from")


def join_product_versions(items: DataFrame, history: DataFrame) -> DataFrame:
    """Join each staged item to the product version valid at the time of sale and add the discount off list price."""
    sales = items.select(
        "order_item_key", "product_key", "item_created_at", "sale_price"
    )
    versions = history.select(
        "product_key",
        "valid_from",
        "valid_to",
        "category",
        "department",
        "retail_price",
    )
    joined = point_in_time_join(sales, versions, "product_key", "item_created_at").drop(
        "valid_to"
    )
    return joined.withColumn("discount", col("retail_price") - col("sale_price"))


def build_cost_history(extracts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each product's ``historic_cost`` from staged extracts, ignoring null costs."""
    costs = (
        extracts.filter(isnotnull("cost"))
        .groupBy("product_key", col("extracted_at").alias("valid_from"))
        .agg(F.max("cost").alias("historic_cost"))
    )
    is_unchanged = col("historic_cost").eqNullSafe(
        lag("historic_cost").over(_product_version_window())
    )
    cost_changes = (
        costs.withColumn("unchanged", is_unchanged)
        .filter("not unchanged")
        .drop("unchanged")
    )
    return cost_changes.withColumn(
        "valid_to", lead("valid_from").over(_product_version_window())
    )


def restate_margin(facts: DataFrame, extracts: DataFrame) -> DataFrame:
    """Compare monthly margin per category at current and point-in-time cost, over the fact rows that have both."""
    dated_facts = facts.filter(isnotnull("order_date"))
    facts_with_cost = point_in_time_join(
        dated_facts, build_cost_history(extracts), "product_key", "item_created_at"
    )
    is_comparable = isnotnull("gross_margin") & isnotnull("historic_cost")
    margins = facts_with_cost.groupBy(
        month_of("order_date").alias("month"), "category"
    ).agg(
        count("*").alias("units"),
        count_if(is_comparable).alias("compared_units"),
        sum_where(is_comparable, "gross_margin").alias("current_margin"),
        sum_where(is_comparable, col("sale_price") - col("historic_cost")).alias(
            "historic_margin"
        ),
    )
    return margins.withColumn(
        "restatement", col("historic_margin") - col("current_margin")
    )


def compare_sales_around_price_changes(
    items: DataFrame, history: DataFrame, span: timedelta
) -> DataFrame:
    """Compute a product's units and revenue in the ``span`` before and after each list price change."""
    price_changes = history.select(
        "product_key",
        col("valid_from").alias("changed_at"),
        lag("retail_price").over(_product_version_window()).alias("old_price"),
        col("retail_price").alias("new_price"),
    ).filter("old_price != new_price")
    sold_at = col("item_created_at")
    changed_at = col("changed_at")
    within_span = (sold_at >= changed_at - span) & (sold_at < changed_at + span)
    sales = lookup_join(
        items.select("product_key", sold_at, "sale_price"),
        price_changes,
        "product_key",
        "inner",
        within_span,
    )
    # The union keeps price changes with no sales; an outer join from their side could not split a skewed product key.
    return (
        union_all([sales, price_changes])
        .groupBy(*price_changes.columns)
        .agg(
            count_if(sold_at < changed_at).alias("units_before"),
            count_if(sold_at >= changed_at).alias("units_after"),
            sum_where(sold_at < changed_at, "sale_price").alias("revenue_before"),
            sum_where(sold_at >= changed_at, "sale_price").alias("revenue_after"),
        )
    )
