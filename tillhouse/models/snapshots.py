"""SCD Type 2 snapshots of the product catalog."""

from pyspark.sql import DataFrame

from tillhouse.models.staging import stage_products
from tillhouse.operators.history import (
    HistorySpec,
    deduplicate_extracts,
    build_scd2_versions,
)

PRODUCT_HISTORY = HistorySpec(
    table="snap_products",
    key="product_key",
    columns=("product_name", "category", "department", "cost", "retail_price"),
    tracked=("category", "department", "retail_price"),
)

PRODUCT_HISTORY_WITH_DELETES = HistorySpec(
    table="snap_products_with_deletes",
    key="product_key",
    columns=("category", "department", "cost", "retail_price"),
    tracked=("category", "department", "cost", "retail_price"),
    closes_absent=True,
)


def build_product_history(extracts: DataFrame) -> DataFrame:
    """Build SCD Type 2 product history from archived catalog extracts in one pass, without storing it."""
    return build_scd2_versions(
        deduplicate_extracts(stage_products(extracts), PRODUCT_HISTORY), PRODUCT_HISTORY
    )
