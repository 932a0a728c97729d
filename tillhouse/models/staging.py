"""Staging models that map source columns to warehouse names without filtering rows or changing values.

Unmapped columns pass through, so the same functions can stage the change feed
and the catalog extracts along with their extra columns.
"""

from pyspark.sql import DataFrame

from tillhouse.functions.dates import date_of


def stage_customers(users: DataFrame) -> DataFrame:
    """Stage customer accounts, keyed by ``customer_key``."""
    return users.withColumnsRenamed(
        {"id": "customer_key", "created_at": "customer_created_at"}
    )


def stage_orders(orders: DataFrame) -> DataFrame:
    """Stage order headers, keyed by ``order_key``, and add the UTC order date."""
    column_mapping = {
        "order_id": "order_key",
        "user_id": "customer_key",
        "status": "order_status",
        "num_of_item": "num_items",
        "created_at": "order_created_at",
    }
    return _with_order_date(orders).withColumnsRenamed(column_mapping)


def stage_order_items(items: DataFrame) -> DataFrame:
    """Stage order items. ``order_date`` comes from the item's ``created_at`` and can differ from the order's date."""
    column_mapping = {
        "id": "order_item_key",
        "order_id": "order_key",
        "user_id": "customer_key",
        "product_id": "product_key",
        "status": "item_status",
        "created_at": "item_created_at",
    }
    return _with_order_date(items).withColumnsRenamed(column_mapping)


def stage_products(products: DataFrame) -> DataFrame:
    """Stage products, keyed by ``product_key``."""
    return products.withColumnsRenamed(
        {
            "id": "product_key",
            "name": "product_name",
            "distribution_center_id": "distribution_center_key",
        }
    )


def stage_centers(centers: DataFrame) -> DataFrame:
    """Stage distribution centers, keyed by ``distribution_center_key``."""
    return centers.withColumnsRenamed(
        {"id": "distribution_center_key", "name": "distribution_center_name"}
    )


def _with_order_date(df: DataFrame) -> DataFrame:
    columns = df.columns
    insert_index = columns.index("created_at") + 1
    return df.select(
        *columns[:insert_index],
        date_of("created_at").alias("order_date"),
        *columns[insert_index:]
    )
