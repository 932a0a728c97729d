"""Join the order item stream to the order header stream, regardless of arrival order.

Late-arriving data must still match, so every row has to be retained. A stream-stream join without
a watermark would keep both tables in executor state and send a skewed order key to a single task.
Instead, previously seen rows are stored in tables partitioned by month. Each batch reads only the
partitions within its join window and uses a regular batch join, where Spark can split skewed partitions.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, isnotnull

from tillhouse.models.staging import stage_order_items, stage_orders
from tillhouse.operators.frames import union_all
from tillhouse.sources.reader import Sources
from tillhouse.sources.schemas import ORDER_ITEMS, ORDERS
from tillhouse.storage.changes import Append, Change, by_month
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.runner import StreamJob

MATCHES = "order_item_matches"
SEEN_ITEMS = "order_item_matches_items"
SEEN_ORDERS = "order_item_matches_orders"

ITEM_COLUMNS = (
    "order_item_key",
    "order_key",
    "customer_key",
    "product_key",
    "item_created_at",
    "sale_price",
)
ORDER_COLUMNS = ("order_key", "order_status", "order_created_at")

# Join window: how long before or after its order an item may be created.
MAX_ITEM_LEAD = timedelta(hours=6)
MAX_ITEM_LAG = timedelta(hours=72)


def order_item_match_job(sources: Sources, warehouse: Warehouse) -> StreamJob:
    """Build a job that appends each item joined to its order header to ``order_item_matches`` once both arrive."""

    def plan_batch_changes(batch_df: DataFrame) -> list[Change]:
        items_df = batch_df.filter(isnotnull("item_created_at")).select(*ITEM_COLUMNS)
        orders_df = batch_df.filter(isnotnull("order_created_at")).select(
            *ORDER_COLUMNS
        )
        matches_df = _matches(items_df, orders_df)
        if MATCHES in warehouse:
            months = _months_in_join_window(batch_df)
            seen_items_df = warehouse.read(SEEN_ITEMS, months)
            seen_orders_df = warehouse.read(SEEN_ORDERS, months)
            matches_df = _matches(
                items_df, orders_df.unionByName(seen_orders_df)
            ).unionByName(_matches(seen_items_df, orders_df))
        return [
            Append(MATCHES, matches_df, by_month("item_created_at")),
            Append(SEEN_ITEMS, items_df, by_month("item_created_at")),
            Append(SEEN_ORDERS, orders_df, by_month("order_created_at")),
        ]

    streams = [
        stage_order_items(sources.stream(ORDER_ITEMS)).select(*ITEM_COLUMNS),
        stage_orders(sources.stream(ORDERS)).select(*ORDER_COLUMNS),
    ]
    return StreamJob(
        MATCHES,
        warehouse,
        union_all(streams).filter(isnotnull("order_key")),
        plan_batch_changes,
    )


def _matches(items_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    ordered_at = col("order_created_at")
    in_join_window = col("item_created_at").between(
        ordered_at - MAX_ITEM_LEAD, ordered_at + MAX_ITEM_LAG
    )
    return (
        items_df.join(orders_df, "order_key")
        .filter(in_join_window)
        .select(*ITEM_COLUMNS, *ORDER_COLUMNS[1:])
    )


def _months_in_join_window(batch_df: DataFrame) -> set[str]:
    created_at = coalesce("item_created_at", "order_created_at")
    max_offset = max(MAX_ITEM_LEAD, MAX_ITEM_LAG)
    bounds_df = batch_df.select(
        explode(array(created_at - max_offset, created_at + max_offset)).alias("bound")
    )
    return {
        month
        for (month,) in bounds_df.selectExpr(by_month("bound")).distinct().collect()
    }
