"""Deterministic sampling of source tables for dev builds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from tillhouse.functions.money import total
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import distinct_keys, lookup_join
from tillhouse.sources.reader import Sources
from tillhouse.sources.schemas import CENTERS, ORDER_ITEMS, ORDERS, PRODUCTS, USERS
from tillhouse.sources.writer import write_sources

HASH_BUCKETS = 1_000_000


def sample_customers(
    sources: Sources, location: str, share: float = 0.1, seed: int = 0
) -> Sources:
    """Write a sample of customers with all their orders and items, plus all products and distribution centers.

    Customers are sampled by a seeded hash of their id, so the sample is reproducible and
    adding customers does not affect which existing ones are selected.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"share must lie between 0 and 1, not {share}")

    def is_sampled(column: str) -> Column:
        return pmod(xxhash64(column, lit(seed)), lit(HASH_BUCKETS)) < round(
            share * HASH_BUCKETS
        )

    users = sources.with_undeclared(USERS).filter(is_sampled("id"))
    # Filter out most orders by hash first, so the semi join only has to drop orders of unknown users.
    sampled_orders = sources.with_undeclared(ORDERS).filter(is_sampled("user_id"))
    orders = lookup_join(
        sampled_orders, distinct_keys(users, "id", "user_id"), "user_id", "left_semi"
    )
    order_ids = distinct_keys(orders, "order_id")
    items = lookup_join(
        sources.with_undeclared(ORDER_ITEMS), order_ids, "order_id", "left_semi"
    )
    full_tables = {name: sources.with_undeclared(name) for name in (PRODUCTS, CENTERS)}
    return write_sources(
        sources.spark,
        {USERS: users, ORDERS: orders, ORDER_ITEMS: items, **full_tables},
        location,
    )


def rows_per_customer(sources: Sources) -> DataFrame:
    """Count user, order and item rows per customer. Items are attributed to the customer on their order."""
    users = sources.table(USERS).selectExpr("id as user_id", "1 as user_rows")
    orders = (
        sources.table(ORDERS)
        .groupBy("user_id", "order_id")
        .agg(count("*").alias("order_rows"))
    )
    items = (
        sources.table(ORDER_ITEMS)
        .groupBy("order_id")
        .agg(count("*").alias("item_rows"))
    )
    return (
        union_all([users, lookup_join(orders, items, "order_id", "left")])
        .groupBy(col("user_id").alias("customer_key"))
        .agg(
            *[
                total(name).alias(name)
                for name in ("user_rows", "order_rows", "item_rows")
            ]
        )
    )
