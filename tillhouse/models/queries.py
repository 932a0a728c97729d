"""Entry points that build individual star schema models from the raw tables in ``source_dir``.

Staging models are registered as temporary views. Dimensions, facts and marts overwrite their table in
``warehouse`` (a temporary environment by default) and are read back from it.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.models.catalog import Models
from tillhouse.models.stored import StoredModels
from tillhouse.sources.reader import Sources
from tillhouse.storage.warehouse import Warehouse


def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage customer accounts with warehouse column names."""
    return _view(spark, source_dir, "stg_customers")


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage order headers with warehouse column names and a UTC order date."""
    return _view(spark, source_dir, "stg_orders")


def stg_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage order items with warehouse column names and an item-level UTC order date."""
    return _view(spark, source_dir, "stg_order_items")


def stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage products with warehouse column names."""
    return _view(spark, source_dir, "stg_products")


def stg_distribution_centers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage distribution centers with warehouse column names."""
    return _view(spark, source_dir, "stg_distribution_centers")


def int_order_items_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return items with order status, product attributes, distribution center, cost, margin and return flag."""
    return cast_decimals_to_double(
        Models(Sources(spark, source_dir))["int_order_items_enriched"]
    )


def int_customer_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return lifetime orders, units, value, and first and latest order dates per customer with purchases."""
    return cast_decimals_to_double(
        Models(Sources(spark, source_dir))["int_customer_orders"]
    )


def dim_customers(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the customer dimension with attributes, geography and lifetime measures."""
    return _table(spark, source_dir, warehouse, "dim_customers")


def dim_products(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the product dimension with attributes, list margin and distribution center."""
    return _table(spark, source_dir, warehouse, "dim_products")


def dim_distribution_centers(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the distribution center dimension and register its staging view."""
    stg_distribution_centers(spark, source_dir)
    return _table(spark, source_dir, warehouse, "dim_distribution_centers")


def dim_dates(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the date dimension from dates with a sale, shipment or delivery."""
    return _table(spark, source_dir, warehouse, "dim_dates")


def dim_date_spine(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the date dimension for the full observed date range, including dates with no activity."""
    return _table(spark, source_dir, warehouse, "dim_date_spine")


def fct_orders(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the order fact with total units, revenue, margin and returns for each order header."""
    return _table(spark, source_dir, warehouse, "fct_orders")


def fct_order_items(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fully refresh the item fact, with one row per sold unit."""
    return _table(spark, source_dir, warehouse, "fct_order_items")


def mart_revenue_by_segment(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the mart of orders, units, revenue, margin and average order value by acquisition channel and country."""
    return _table(spark, source_dir, warehouse, "mart_revenue_by_segment")


def mart_product_category_margin(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the mart of units, revenue, margin and return rate by department and category."""
    return _table(spark, source_dir, warehouse, "mart_product_category_margin")


def _view(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return cast_decimals_to_double(Models(Sources(spark, source_dir)).expose(name))


def _table(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None, name: str
) -> DataFrame:
    warehouse = warehouse or Warehouse.temporary(spark)
    warehouse.commit(*Models(Sources(spark, source_dir)).rebuild(name))
    return cast_decimals_to_double(StoredModels(warehouse)[name])
