"""Market basket analysis and duplicate order detection."""

from datetime import timedelta
from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    isnotnull,
    lit,
    size,
    sort_array,
    try_divide,
    xxhash64,
)

from tillhouse.operators.cooccurrence import neighbour_counts, page_rank, repeated_pairs
from tillhouse.operators.frames import create_local_df
from tillhouse.operators.joins import distinct_keys, lookup_join
from tillhouse.operators.ordering import with_running_aggregates
from tillhouse.storage.scratch import materialize


def _get_basket_items(items: DataFrame) -> DataFrame:
    return materialize(
        items.selectExpr("order_key as basket", "product_key as item")
        .dropna()
        .distinct()
    )


def compute_product_pair_metrics(items: DataFrame) -> DataFrame:
    """Compute support, confidence and lift from staged items for product pairs that share at least two orders."""
    basket_items = _get_basket_items(items)
    order_counts = basket_items.groupBy("item").count()
    pairs = repeated_pairs(basket_items)
    for side in ("a", "b"):
        pairs = lookup_join(pairs, order_counts.toDF(side, f"orders_{side}"), side)
    basket_count = distinct_keys(basket_items, "basket").agg(count("*")).scalar()
    pair_orders = col("weight")
    orders_a = col("orders_a")
    orders_b = col("orders_b")
    return pairs.select(
        col("a").alias("product_a"),
        col("b").alias("product_b"),
        pair_orders.alias("pair_orders"),
        orders_a,
        orders_b,
        (pair_orders / orders_a).alias("confidence_a_to_b"),
        (pair_orders / orders_b).alias("confidence_b_to_a"),
        (
            pair_orders.cast("double")
            * basket_count
            / (orders_a.cast("double") * orders_b)
        ).alias("lift"),
    )


def compute_copurchase_rank(
    items: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each product's neighbour count and weighted PageRank in the co-purchase graph."""
    basket_items = _get_basket_items(items)
    centrality = neighbour_counts(basket_items).join(
        page_rank(basket_items, iterations, damping), "item"
    )
    return centrality.toDF("product_key", "neighbour_count", "score")


def find_frequent_category_sets(
    facts: DataFrame, min_orders: int = 5, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Mine frequent category itemsets of any size with FP-Growth. Each category counts once per order."""
    baskets = materialize(
        facts.filter(isnotnull("category"))
        .groupBy("order_key")
        .agg(collect_set("category").alias("items"))
    )
    basket_count = baskets.count()
    min_count = max(min_orders, ceil(min_support * basket_count))
    if min_count > basket_count:
        itemsets = create_local_df(
            facts.sparkSession, [], "items array<string>, freq bigint"
        )
    else:
        # FPGrowth uses ceil(minSupport * basket_count); subtracting 0.5 yields exactly min_count despite float error.
        itemsets = (
            FPGrowth(minSupport=(min_count - 0.5) / basket_count)
            .fit(baskets)
            .freqItemsets
        )
    return itemsets.select(
        array_join(sort_array("items"), "|").alias("categories"),
        size("items").cast("bigint").alias("set_size"),
        col("freq").alias("order_count"),
        try_divide("freq", lit(basket_count)).alias("support"),
    )


def find_resubmitted_orders(
    items: DataFrame, max_gap: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Find orders placed within ``max_gap`` of the same customer's previous order with an identical basket.

    Baskets are compared by size and a 128-bit sum of product hashes. Unlike a list of products, the sum
    is partially aggregated before the shuffle and stays small regardless of order size.
    """
    order_items = (
        items.dropna(
            subset=["customer_key", "order_key", "product_key", "item_created_at"]
        )
        .groupBy("customer_key", "order_key", "order_item_key", "product_key")
        .agg(F.min("item_created_at").alias("sold_at"))
    )
    orders = order_items.groupBy("customer_key", "order_key").agg(
        F.min("sold_at").alias("ordered_at"),
        count("*").alias("units"),
        _hash_sum("first").alias("first_hash"),
        _hash_sum("second").alias("second_hash"),
    )
    basket_key_cols = ["customer_key", "units", "first_hash", "second_hash"]
    sequenced = with_running_aggregates(
        orders, basket_key_cols, ["ordered_at", "order_key"]
    )
    return sequenced.filter(
        col("ordered_at") - col("previous.ordered_at") <= max_gap
    ).select(
        "customer_key",
        "order_key",
        "ordered_at",
        col("previous.order_key").alias("previous_order_key"),
        col("previous.ordered_at").alias("previous_ordered_at"),
        "units",
    )


def _hash_sum(seed: str) -> Column:
    return F.sum(xxhash64("product_key", lit(seed)).cast("decimal(20,0)"))
