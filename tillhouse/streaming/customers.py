"""Incrementally update customer lifetime measures from the order item stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit, max_by

from tillhouse.models.intermediate import lifetime_measures
from tillhouse.models.staging import stage_order_items
from tillhouse.operators.frames import union_all
from tillhouse.sources.reader import Sources
from tillhouse.sources.schemas import ORDER_ITEMS
from tillhouse.storage.changes import Append, Change
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.runner import StreamJob, deduplicate_stream

LIFETIME_UPDATES = "customer_lifetime_updates"
RUNNING_MEASURES = (
    "lifetime_units",
    "lifetime_order_value",
    "first_order_date",
    "most_recent_order_date",
)


def customer_lifetime_job(sources: Sources, warehouse: Warehouse) -> StreamJob:
    """Build a job that appends updated customer measures per batch. Read them with :func:`current_lifetimes`.

    The state store holds each customer's running measures and the orders seen so far. Each order is counted
    once regardless of how far apart its items arrive, and batches never read previously written output.
    """

    def plan_batch_changes(batch_df: DataFrame) -> list[Change]:
        return [Append(LIFETIME_UPDATES, _aggregate_customer_updates(batch_df))]

    items_df = stage_order_items(sources.stream(ORDER_ITEMS))
    measures_df = (
        items_df.groupBy("customer_key")
        .agg(*lifetime_measures(lit(0)))
        .select("customer_key", *RUNNING_MEASURES)
    )
    orders_df = deduplicate_stream(items_df.select("customer_key", "order_key"))
    new_orders_df = orders_df.select(
        "customer_key", isnotnull("order_key").cast("bigint").alias("new_orders")
    )
    return StreamJob(
        LIFETIME_UPDATES,
        warehouse,
        union_all([measures_df, new_orders_df]),
        plan_batch_changes,
    )


def current_lifetimes(warehouse: Warehouse) -> DataFrame:
    """Return the equivalent of ``int_customer_orders`` for all items processed so far."""
    return _aggregate_customer_updates(
        warehouse.read(LIFETIME_UPDATES)
    ).withColumnRenamed("new_orders", "lifetime_order_count")


def _aggregate_customer_updates(updates_df: DataFrame) -> DataFrame:
    """Sum new orders per customer and take the other measures from the latest update (highest ``lifetime_units``)."""
    latest_measures = [
        max_by(name, "lifetime_units").alias(name) for name in RUNNING_MEASURES
    ]
    return updates_df.groupBy("customer_key").agg(
        F.sum("new_orders").alias("new_orders"), *latest_measures
    )
