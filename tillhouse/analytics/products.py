"""Product rankings by revenue. Every function takes the order item fact table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    row_number,
    when,
)

from tillhouse.functions.money import ratio, total
from tillhouse.operators.ordering import with_running_aggregates


def get_best_sellers(facts: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` products by revenue in each department and category.

    Spark applies the rank limit in every task before the shuffle, so a large category does not cause skew.
    """
    products = (
        facts.filter(isnotnull("product_key"))
        .groupBy("department", "category", "product_key")
        .agg(
            count("*").alias("units"),
            count_if("is_returned").alias("units_returned"),
            total("sale_price").alias("revenue"),
            total("gross_margin").alias("margin"),
        )
    )
    rank_window = Window.partitionBy("department", "category").orderBy(
        desc("revenue"), "product_key"
    )
    top_products = products.withColumn(
        "revenue_rank", row_number().over(rank_window)
    ).filter(col("revenue_rank") <= top_n)
    return top_products.select(
        "department",
        "category",
        col("revenue_rank").cast("bigint"),
        *products.columns[2:]
    )


def assign_abc_classes(
    facts: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by the revenue share of higher-ranked products."""
    products = (
        facts.filter(isnotnull("product_key"))
        .groupBy("product_key")
        .agg(F.sum("sale_price").alias("revenue"))
        .filter("revenue > 0")
        .withColumns({"best_first": -col("revenue"), "products": lit(1)})
    )
    ranked = with_running_aggregates(
        products, [], ["best_first", "product_key"], ["revenue", "products"]
    )
    running_total = col("running_revenue")
    grand_total = col("total_revenue")
    prior_total_x100 = (running_total - col("revenue")) * 100
    return ranked.select(
        "product_key",
        "revenue",
        col("running_products").alias("revenue_rank"),
        ratio(running_total, grand_total).alias("cumulative_share"),
        when(prior_total_x100 < grand_total * a_percent, "A")
        .when(prior_total_x100 < grand_total * b_percent, "B")
        .otherwise("C")
        .alias("abc_class"),
    )
