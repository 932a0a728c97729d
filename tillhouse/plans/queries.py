"""Entry points that run the warehouse jobs end to end on the raw tables in ``source_dir``.

Each call runs in its own temporary environment. To persist the tables, call the job directly
with a :class:`~tillhouse.storage.warehouse.Warehouse`.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.models.catalog import STAGING, TABLES
from tillhouse.models.documentation import build_data_dictionary
from tillhouse.models.facts import ITEM_FACT
from tillhouse.models.snapshots import PRODUCT_HISTORY, PRODUCT_HISTORY_WITH_DELETES
from tillhouse.models.staging import stage_products
from tillhouse.models.stored import StoredModels, run_sql
from tillhouse.operators.frames import create_local_df, union_all
from tillhouse.operators.history import HistorySpec
from tillhouse.operators.merge import filter_above_high_water_mark
from tillhouse.plans import upkeep
from tillhouse.plans.item_fact import (
    backfill_item_fact,
    load_each_delivery,
    load_item_fact,
)
from tillhouse.plans.merge import merge_into
from tillhouse.plans.promotion import promote
from tillhouse.plans.sampling import rows_per_customer, sample_customers
from tillhouse.plans.snapshot import read_history, snapshot_each_extract
from tillhouse.quality.quarantine import quarantine_sources
from tillhouse.sources.reader import Sources
from tillhouse.sources.schemas import ITEM_FEED, ORDER_ITEMS, PRODUCT_EXTRACTS
from tillhouse.storage.changes import Replace
from tillhouse.storage.scratch import create_scratch_folder
from tillhouse.storage.warehouse import Warehouse

DEFAULT_RUN_AT = datetime(2025, 1, 29)

QUARTERLY_CENTER_SALES = """
SELECT year, quarter, is_weekend, distribution_center_name,
    count(DISTINCT order_key) AS order_count, count(*) AS units_sold, sum(sale_price) AS total_revenue
FROM fct_order_items
LEFT JOIN dim_dates ON date_key = order_date
LEFT JOIN dim_distribution_centers USING (distribution_center_key)
GROUP BY ALL
"""


def fct_order_items_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the item fact table after an initial load and one incremental load per change feed batch."""
    warehouse = Warehouse.temporary(spark)
    load_each_delivery(Sources(spark, source_dir), warehouse)
    return cast_decimals_to_double(StoredModels(warehouse)[ITEM_FACT])


def incremental_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the change feed rows created after the item source's high-water mark."""
    sources = Sources(spark, source_dir)
    feed = sources.table(ITEM_FEED)
    incoming = feed.select(
        "change_id",
        "batch_no",
        "is_deleted",
        "id",
        "order_id",
        "sale_price",
        "created_at",
    )
    return cast_decimals_to_double(
        filter_above_high_water_mark(incoming, sources.table(ORDER_ITEMS), "created_at")
    )


def snap_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build SCD Type 2 product history from the catalog extracts, tracking price, category and department."""
    return _build_history_from_extracts(spark, source_dir, PRODUCT_HISTORY)


def snap_products_with_deletes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build product history that also tracks cost, and closes the versions of products deleted from the catalog."""
    return _build_history_from_extracts(
        spark, source_dir, PRODUCT_HISTORY_WITH_DELETES
    ).drop("scd_id", "updated_at")


def dev_customer_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write a deterministic 10% customer sample as sources for dev builds, and return row counts per customer."""
    return rows_per_customer(
        sample_customers(Sources(spark, source_dir), create_scratch_folder(spark))
    )


def _build_history_from_extracts(
    spark: SparkSession, source_dir: str, spec: HistorySpec
) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    extracts = stage_products(Sources(spark, source_dir).table(PRODUCT_EXTRACTS))
    snapshot_each_extract(warehouse, spec, extracts)
    return cast_decimals_to_double(read_history(warehouse, spec, extracts))
