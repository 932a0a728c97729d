"""Streaming jobs that incrementally aggregate revenue from order items."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    isnotnull,
    lit,
    struct,
    when,
)

from tillhouse.functions.dates import hour_of, to_utc_ntz, utc_literal
from tillhouse.functions.money import total
from tillhouse.models.catalog import Models
from tillhouse.models.facts import BY_ORDER_MONTH
from tillhouse.models.marts import SEGMENT, SEGMENT_METRICS, with_segment
from tillhouse.models.metrics import measures_for, metric
from tillhouse.models.staging import stage_order_items
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join, filter_by_key_ranges
from tillhouse.quality.lateness import (
    CLOCK_SKEW_TOLERANCE,
    is_future_dated,
    with_max_event_time,
)
from tillhouse.sources.reader import Sources
from tillhouse.sources.schemas import ITEM_ARRIVALS, ORDER_ITEMS
from tillhouse.storage.changes import Append, Change, Mark, Replace
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.runner import (
    StreamJob,
    add_to_totals,
    deduplicate_stream,
    compute_updated_totals,
)

SEGMENT_REVENUE = "live_revenue_by_segment"
COUNTED_ORDERS = "live_segment_orders"
DAILY_REVENUE = "live_daily_category_revenue"
CLOSED_HOURS = "hourly_revenue"
CLOSED_HOURS_BY_ARRIVAL = "hourly_revenue_by_arrival"

WATERMARK_DELAY = timedelta(hours=6)
_SALE_COLUMNS = (
    "order_item_key",
    "order_key",
    "item_created_at",
    "order_date",
    "sale_price",
    "arrived_at",
)


def segment_revenue_job(sources: Sources, warehouse: Warehouse) -> StreamJob:
    """Build a job that incrementally maintains the segment mart in ``live_revenue_by_segment``.

    Additive measures are summed across batches. An order is counted once per segment, however far apart
    its items arrive. Spark's state store identifies new orders. Only the few previously seen orders need
    a lookup of the segments they were already counted in, which uses a table sorted by order key.
    """
    additive_measures = ("units_sold", "total_revenue", "total_gross_margin")

    def build_changes(batch: DataFrame) -> list[Change]:
        models = Models(sources.reopened())
        facts = with_segment(models.facts_of(batch), models["stg_customers"])
        orders = materialize(
            facts.groupBy("order_key", *SEGMENT).agg(*measures_for(additive_measures))
            # Use a struct as the join key so that channel and country are compared null-safely.
            .withColumn("segment", struct(*SEGMENT))
        )
        new_orders = orders.select("order_key", "segment")
        if COUNTED_ORDERS in warehouse:
            seen_orders = orders.join(
                batch.selectExpr("first_seen as order_key").dropna(),
                "order_key",
                "left_anti",
            )
            counted_orders = filter_by_key_ranges(
                warehouse.read(COUNTED_ORDERS), seen_orders, "order_key"
            )
            new_orders = new_orders.join(
                counted_orders, ["order_key", "segment"], "left_anti"
            )
        increments = union_all(
            [
                orders.select(*SEGMENT, *additive_measures),
                new_orders.selectExpr("segment.*", "1L as order_count"),
            ]
        )
        mart = compute_updated_totals(
            warehouse, SEGMENT_REVENUE, increments, SEGMENT
        ).select(*SEGMENT, *map(metric, SEGMENT_METRICS))
        return [
            Replace(SEGMENT_REVENUE, mart),
            Append(COUNTED_ORDERS, new_orders.sort("order_key")),
        ]

    items = stage_order_items(sources.stream(ORDER_ITEMS))
    first_seen = deduplicate_stream(items.selectExpr("order_key as first_seen"))
    return StreamJob(
        SEGMENT_REVENUE, warehouse, union_all([items, first_seen]), build_changes
    )


def daily_category_revenue_job(sources: Sources, warehouse: Warehouse) -> StreamJob:
    """Build a job that maintains units and revenue per day and category in ``live_daily_category_revenue``.

    Redelivered rows are deduplicated. A product with several categories is assigned the first in sort order.
    """

    def build_changes(items: DataFrame) -> list[Change]:
        products = Models(sources.reopened())["stg_products"]
        categories = products.groupBy("product_key").agg(
            F.min("category").alias("category")
        )
        increments = (
            lookup_join(items, categories, "product_key", "left")
            .groupBy("order_date", "category")
            .agg(*_units_and_revenue())
        )
        return [
            add_to_totals(
                warehouse, DAILY_REVENUE, increments, ["order_date", "category"]
            )
        ]

    items = stage_order_items(
        deduplicate_stream(sources.stream(ORDER_ITEMS).filter(isnotnull("created_at")))
    )
    return StreamJob(
        DAILY_REVENUE,
        warehouse,
        items.select("order_date", "product_key", "sale_price"),
        build_changes,
    )


def hourly_revenue_job(
    sources: Sources,
    warehouse: Warehouse,
    wait: timedelta = WATERMARK_DELAY,
    leeway: timedelta = CLOCK_SKEW_TOLERANCE,
) -> StreamJob:
    """Build a job that appends each hour's units and revenue to ``hourly_revenue`` once and never updates them.

    An hourly window closes once the maximum event time is at least ``wait`` past the window's end.
    Rejected items are quarantined in ``hourly_revenue_late_items`` with a ``reason``: ``closed`` (arrived
    after the window closed), ``undated`` (null event time) or ``future`` (event time more than ``leeway``
    ahead of processing time). They never advance the watermark. Spark's built-in watermark would silently
    drop them or advance on their invalid timestamps, so the job stores its own watermark in the warehouse.
    """

    def build_changes(items: DataFrame) -> list[Change]:
        # A micro-batch is a single delivery, so lateness depends only on the stored watermark.
        items_with_null_clock = items.withColumn(
            "clock", lit(None).cast("timestamp_ntz")
        )
        return _close_hourly_windows(
            warehouse, CLOSED_HOURS, items_with_null_clock, wait, leeway
        )

    # The batch timestamp is checkpointed, so a replayed batch classifies its items the same way.
    arrived_at = to_utc_ntz(current_timestamp())
    items = stage_order_items(sources.stream(ORDER_ITEMS)).withColumn(
        "arrived_at", arrived_at
    )
    return StreamJob(
        CLOSED_HOURS, warehouse, items.select(*_SALE_COLUMNS), build_changes
    )


def hourly_revenue_by_arrival_job(
    sources: Sources,
    warehouse: Warehouse,
    wait: timedelta = WATERMARK_DELAY,
    leeway: timedelta = CLOCK_SKEW_TOLERANCE,
) -> StreamJob:
    """Like :func:`hourly_revenue_job`, for items with an arrival timestamp. Writes ``hourly_revenue_by_arrival``.

    Deliveries within a micro-batch are evaluated in arrival order, so a replay or backfill publishes the
    same results as a live run, and a future-dated item is quarantined even after its date has passed.
    Redelivered rows are deduplicated. An out-of-order delivery is evaluated against the current watermark.
    """

    def build_changes(items: DataFrame) -> list[Change]:
        items_with_max_event_time = materialize(with_max_event_time(items, leeway))
        return _close_hourly_windows(
            warehouse, CLOSED_HOURS_BY_ARRIVAL, items_with_max_event_time, wait, leeway
        )

    items = stage_order_items(
        deduplicate_stream(sources.stream(ITEM_ARRIVALS), "arrived_at")
    )
    return StreamJob(
        CLOSED_HOURS_BY_ARRIVAL, warehouse, items.select(*_SALE_COLUMNS), build_changes
    )


def open_hours_table_name(table: str) -> str:
    """Return the name of the table holding the open hourly windows not yet published to ``table``."""
    return f"{table}_open"


def late_items_table_name(table: str) -> str:
    """Return the name of the quarantine table for items excluded from ``table``."""
    return f"{table}_late_items"


def _close_hourly_windows(
    warehouse: Warehouse,
    table: str,
    items: DataFrame,
    wait: timedelta,
    leeway: timedelta,
) -> list[Change]:
    """Return the changes that aggregate or quarantine a batch's items and publish newly closed windows.

    The ``clock`` column holds the batch's maximum event time as of each item's arrival, or null.
    """
    watermark_key = f"{table}.closed_until"
    previous_watermark = datetime.fromisoformat(
        warehouse.mark(watermark_key, datetime.min.isoformat())
    )
    created_at = col("item_created_at")
    closes_at = hour_of("item_created_at") + (timedelta(hours=1) + wait)
    reason = (
        when(created_at.isNull(), "undated")
        .when(is_future_dated(leeway), "future")
        .when(
            (created_at < utc_literal(previous_watermark))
            | (closes_at <= col("clock")),
            "closed",
        )
    )
    valid_items = items.filter(reason.isNull())
    quarantined_items = items.withColumn("reason", reason).dropna(subset="reason")
    hourly_totals = materialize(
        compute_updated_totals(
            warehouse,
            open_hours_table_name(table),
            _aggregate_by_hour(valid_items),
            ["hour_start"],
        )
    )

    (max_event_time,) = valid_items.agg(F.max(created_at)).first()
    watermark = previous_watermark
    if max_event_time is not None and max_event_time - previous_watermark > wait:
        watermark = (max_event_time - wait).replace(minute=0, second=0, microsecond=0)
    is_closed = col("hour_start") < utc_literal(watermark)
    return [
        Append(table, hourly_totals.filter(is_closed), "year(date(hour_start))"),
        Replace(open_hours_table_name(table), hourly_totals.filter(~is_closed)),
        Append(
            late_items_table_name(table),
            quarantined_items.drop("clock"),
            BY_ORDER_MONTH,
        ),
        Mark(watermark_key, watermark.isoformat()),
    ]


def hourly_revenue_by_status(
    warehouse: Warehouse, table: str = CLOSED_HOURS
) -> DataFrame:
    """Return hourly totals by status: ``published``, ``open``, or quarantined as ``late`` or ``future``."""
    quarantined_items = warehouse.read(late_items_table_name(table))
    totals_by_status = {
        "published": warehouse.read(table),
        "open": warehouse.read(open_hours_table_name(table)),
        "late": _aggregate_by_hour(quarantined_items.filter("reason != 'future'")),
        "future": _aggregate_by_hour(quarantined_items.filter("reason = 'future'")),
    }
    return union_all(
        df.withColumn("status", lit(status)) for status, df in totals_by_status.items()
    )


def _aggregate_by_hour(items: DataFrame) -> DataFrame:
    return items.groupBy(hour_of("item_created_at").alias("hour_start")).agg(
        *_units_and_revenue()
    )


def _units_and_revenue() -> list[Column]:
    return [count("*").alias("units"), total("sale_price").alias("revenue")]
