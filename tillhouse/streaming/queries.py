"""Queries that run a streaming job over all available input in ``source_dir`` and return its output table.

Pass a ``warehouse`` to resume from an earlier call; by default each query uses a new temporary warehouse.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.models.snapshots import PRODUCT_HISTORY
from tillhouse.models.staging import stage_products
from tillhouse.models.stored import StoredModels
from tillhouse.operators.frames import create_local_df
from tillhouse.plans.snapshot import read_history
from tillhouse.sources.reader import Sources
from tillhouse.sources.schemas import PRODUCT_EXTRACTS, declared_schema
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming import customers, item_changes, matching, products, revenue
from tillhouse.streaming.runner import StreamJob


def stream_item_fact_upsert(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the item fact table after applying the change feed, including late rows, returns and deletes."""
    warehouse = _run_until_caught_up(
        item_changes.item_fact_job, spark, source_dir, warehouse
    )
    return cast_decimals_to_double(StoredModels(warehouse)[item_changes.LIVE_ITEM_FACT])


def stream_feed_quality(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine invalid changes and return counts of changes and delivered rows per delivery and verdict."""
    return _run_until_caught_up(
        item_changes.feed_quality_job, spark, source_dir, warehouse
    ).read(item_changes.VERDICT_COUNTS)


def stream_late_shipment_alerts(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the units not shipped within 72 hours, as of the feed's latest change."""
    return item_changes.current_alerts(
        _run_until_caught_up(
            item_changes.late_shipment_job, spark, source_dir, warehouse
        )
    )


def stream_revenue_by_segment(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return revenue, order count and average order value by channel and country from the order item stream."""
    warehouse = _run_until_caught_up(
        revenue.segment_revenue_job, spark, source_dir, warehouse
    )
    return cast_decimals_to_double(warehouse.read(revenue.SEGMENT_REVENUE))


def stream_daily_category_revenue(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return daily units and revenue per category, deduplicating redelivered rows."""
    warehouse = _run_until_caught_up(
        revenue.daily_category_revenue_job, spark, source_dir, warehouse
    )
    return cast_decimals_to_double(warehouse.read(revenue.DAILY_REVENUE))


def stream_hourly_revenue_closed(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return hourly revenue by status, covering published windows, open windows and quarantined items."""
    warehouse = _run_until_caught_up(
        revenue.hourly_revenue_job, spark, source_dir, warehouse
    )
    return cast_decimals_to_double(revenue.hourly_revenue_by_status(warehouse))


def stream_hourly_revenue_by_arrival(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return published, open and quarantined revenue per hour, processing deliveries in arrival order."""
    warehouse = _run_until_caught_up(
        revenue.hourly_revenue_by_arrival_job, spark, source_dir, warehouse
    )
    return cast_decimals_to_double(
        revenue.hourly_revenue_by_status(warehouse, revenue.CLOSED_HOURS_BY_ARRIVAL)
    )


def stream_customer_lifetime(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return lifetime measures for each customer from the order item stream."""
    warehouse = _run_until_caught_up(
        customers.customer_lifetime_job, spark, source_dir, warehouse
    )
    return cast_decimals_to_double(customers.current_lifetimes(warehouse))


def stream_order_item_match(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Match the order item stream with the order header stream and return the result."""
    warehouse = _run_until_caught_up(
        matching.order_item_match_job, spark, source_dir, warehouse
    )
    return cast_decimals_to_double(warehouse.read(matching.MATCHES))


def stream_product_history(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the SCD Type 2 product history built from the stream of catalog extracts."""
    warehouse = _run_until_caught_up(
        products.product_history_job, spark, source_dir, warehouse
    )
    empty_extracts = stage_products(
        create_local_df(spark, [], declared_schema(PRODUCT_EXTRACTS))
    )
    return cast_decimals_to_double(
        read_history(warehouse, PRODUCT_HISTORY, empty_extracts).drop(
            "scd_id", "updated_at"
        )
    )


def _run_until_caught_up(
    job_factory: Callable[[Sources, Warehouse], StreamJob],
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None,
) -> Warehouse:
    warehouse = warehouse or Warehouse.temporary(spark)
    job_factory(Sources(spark, source_dir), warehouse).catch_up()
    return warehouse
