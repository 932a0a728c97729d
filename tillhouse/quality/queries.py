"""Predefined data quality checks on the raw tables in ``source_dir``. Failed checks do not raise."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.models.catalog import FACTS, STAGING, TABLES, Models
from tillhouse.models.facts import ITEM_FACT
from tillhouse.models.snapshots import PRODUCT_HISTORY
from tillhouse.models.staging import stage_products
from tillhouse.models.stored import StoredModels
from tillhouse.operators.frames import union_all
from tillhouse.plans.item_fact import load_each_delivery
from tillhouse.plans.snapshot import read_history, snapshot_each_extract
from tillhouse.quality import reconciliation, violations
from tillhouse.quality.declarations import (
    ACCEPTED_VALUES,
    COMPOSITE_GRAINS,
    DATA_TESTS,
    NOT_NULL,
    PRIMARY_KEYS,
    RELATIONSHIPS,
    DataTest,
)
from tillhouse.quality.freshness import change_ages, check_freshness
from tillhouse.quality.history_audit import audit_history
from tillhouse.quality.lateness import late_sales_by_watermark_delay
from tillhouse.quality.profile import profile_text_columns
from tillhouse.quality.quarantine import quarantine_sources
from tillhouse.session import run_in_parallel
from tillhouse.sources.reader import Sources
from tillhouse.sources.schemas import (
    ITEM_ARRIVALS,
    ITEM_FEED,
    ORDER_ITEMS,
    PRODUCT_EXTRACTS,
    WAREHOUSE_SOURCES,
)
from tillhouse.storage.scratch import materialize, create_scratch_folder
from tillhouse.storage.warehouse import Warehouse


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return duplicate primary keys in staging. A ``variants`` of 1 means the rows are exact duplicates."""
    models = Models(Sources(spark, source_dir))
    return union_all(
        violations.repeated_keys(models[name], PRIMARY_KEYS[name]).select(
            lit(name).alias("model"), "*"
        )
        for name in ("stg_customers", "stg_orders", "stg_order_items", "stg_products")
    )


def check_relationships(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return staging and fact rows whose foreign key has no match in the parent table."""
    models = _models_with_shared_item_fact(spark, source_dir, warehouse)
    return union_all(
        _with_test_labels(
            test,
            violations.orphan_rows(
                models[test.model], test.column, models[test.parent], test.parent_column
            ).select(
                col(PRIMARY_KEYS[test.model]).alias("row_key"),
                col(test.column).alias("missing_value"),
            ),
        )
        for test in DATA_TESTS
        if test.kind == RELATIONSHIPS
    )


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order statuses and genders that are not accepted values, with their frequencies."""
    models = Models(Sources(spark, source_dir))
    return union_all(
        _with_test_labels(
            test,
            violations.unaccepted_values(models[test.model], test.column, test.values),
        )
        for test in DATA_TESTS
        if test.kind == ACCEPTED_VALUES
    )


def check_composite_grain(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Check that each composite grain is unique, to detect join fan-out."""
    models = _models_with_shared_item_fact(spark, source_dir, warehouse)
    return union_all(
        violations.grain_summary(models[name], grain).select(
            lit(name).alias("model"), "*"
        )
        for name, grain in COMPOSITE_GRAINS.items()
    )


def source_freshness(
    spark: SparkSession, source_dir: str, checked_at: datetime = datetime(2025, 1, 29)
) -> DataFrame:
    """Return the age of each timestamped source's latest row, with a pass, warn or error status."""
    return check_freshness(Sources(spark, source_dir), checked_at).frame


def source_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile each source string column for nulls, blanks, padding, cardinality and most frequent value."""
    sources = Sources(spark, source_dir)
    return profile_text_columns(
        spark, {name: sources.with_undeclared(name) for name in WAREHOUSE_SOURCES}
    )


def quarantine_bad_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write cleaned sources, quarantine invalid rows, and return each rejected key with its reason."""
    return quarantine_sources(
        Sources(spark, source_dir), create_scratch_folder(spark)
    ).rejected_keys


def item_lifecycle_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order items whose status and lifecycle timestamps are inconsistent."""
    return violations.lifecycle_violations(
        Models(Sources(spark, source_dir))["stg_order_items"]
    )


def order_header_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders with no header, no items, or a unit count or customer mismatch between the two."""
    models = Models(Sources(spark, source_dir))
    return reconciliation.reconcile_headers(
        models["stg_orders"], models["stg_order_items"]
    )


def product_history_audit(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Audit the stored product history for corruption and drift from the current catalog.

    If no ``warehouse`` is given, first build the history in a temporary one, with one run per catalog extract.
    """
    models = Models(Sources(spark, source_dir))
    if warehouse:
        history = warehouse.read(PRODUCT_HISTORY.table)
    else:
        warehouse = Warehouse.temporary(spark)
        extracts = stage_products(models[PRODUCT_EXTRACTS])
        snapshot_each_extract(warehouse, PRODUCT_HISTORY, extracts)
        history = read_history(warehouse, PRODUCT_HISTORY, extracts)
    return audit_history(history, models["stg_products"], PRODUCT_HISTORY)


def feed_change_ages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize the age in days of the items changed in each feed batch, to help choose a backfill range."""
    return change_ages(Sources(spark, source_dir).table(ITEM_FEED))


def closing_wait_tradeoff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the units and revenue that hourly windows would miss at each watermark delay, to help tune it."""
    return cast_decimals_to_double(
        late_sales_by_watermark_delay(Sources(spark, source_dir).table(ITEM_ARRIVALS))
    )


def _models_with_shared_item_fact(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None
) -> Models:
    return Models(Sources(spark, source_dir), warehouse).computed_once(ITEM_FACT)


def _with_test_labels(test: DataTest, df: DataFrame) -> DataFrame:
    return df.select(
        lit(test.model).alias("model"), lit(test.column).alias("column_name"), "*"
    )
