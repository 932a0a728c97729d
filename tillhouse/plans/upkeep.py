"""Incremental maintenance of category totals from the item change feed.

An append-only journal records each item's contribution. A change reverses the item's existing
entries and adds new ones, and only that delta is applied to the totals. Reversing the recorded
amounts keeps the totals correct even if the catalog has since changed. Entries are sorted by
item key, so a batch reads only the key ranges of the journal that cover its items.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillhouse.functions.money import MONEY_TOTAL_TYPE, total
from tillhouse.models.catalog import Models
from tillhouse.models.facts import ITEM_FACT
from tillhouse.models.marts import CATEGORY
from tillhouse.models.staging import stage_order_items
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join, filter_by_key_ranges
from tillhouse.sources.feed import winning_changes
from tillhouse.sources.reader import Sources
from tillhouse.storage.changes import Append, Replace
from tillhouse.storage.scratch import materialize, scratch_scope
from tillhouse.storage.warehouse import Warehouse

JOURNAL = "category_journal"
TOTALS = "category_totals"
KEY = "order_item_key"

# Each fact row's contribution to the totals. The last two counts distinguish an all-null sum from zero.
CONTRIBUTIONS = {
    "revenue": ("sale_price", MONEY_TOTAL_TYPE),
    "margin": ("gross_margin", MONEY_TOTAL_TYPE),
    "units_sold": ("1", "bigint"),
    "units_returned": ("is_returned", "bigint"),
    "priced_units": ("sale_price is not null", "bigint"),
    "costed_units": ("gross_margin is not null", "bigint"),
}


def init_category_totals(sources: Sources, warehouse: Warehouse) -> None:
    """Initialize the journal and totals from the full item source, unless the totals already exist."""
    if TOTALS not in warehouse:
        entries = _to_journal_entries(
            Models(sources)[ITEM_FACT].withColumn("change_id", lit(None).cast("bigint"))
        )
        warehouse.commit(Replace(JOURNAL, entries.sort(KEY)))
        warehouse.commit(
            Replace(TOTALS, warehouse.read(JOURNAL).groupBy(*CATEGORY).agg(*_sums()))
        )


def apply_item_changes(
    sources: Sources, warehouse: Warehouse, changes: DataFrame
) -> None:
    """Apply change feed rows to the totals, ignoring any that are not newer than the item's last applied change."""
    with scratch_scope():
        entries = materialize(
            _new_journal_entries(Models(sources), warehouse.read(JOURNAL), changes)
        )
        totals = (
            union_all([warehouse.read(TOTALS), entries])
            .groupBy(*CATEGORY)
            .agg(*_sums())
        )
        journal_append = Append(JOURNAL, entries.sortWithinPartitions(KEY))
        warehouse.commit(
            journal_append, Replace(TOTALS, totals.filter("units_sold > 0"))
        )


def category_totals(warehouse: Warehouse) -> DataFrame:
    """Return the stored totals with the category mart's column names and null semantics."""
    return warehouse.read(TOTALS).select(
        *CATEGORY,
        "units_sold",
        "units_returned",
        when(col("priced_units") > 0, col("revenue")).alias("total_revenue"),
        when(col("costed_units") > 0, col("margin")).alias("total_gross_margin"),
    )


def _new_journal_entries(
    models: Models, journal: DataFrame, changes: DataFrame
) -> DataFrame:
    latest_changes = materialize(stage_order_items(winning_changes(changes)))
    existing = lookup_join(
        filter_by_key_ranges(journal, latest_changes, KEY),
        latest_changes.select(KEY),
        KEY,
        "left_semi",
    )
    reversals = existing.withColumnRenamed("change_id", "booked_id").withColumns(
        {name: -col(name) for name in CONTRIBUTIONS}
    )
    upserts = latest_changes.filter(~col("is_deleted"))
    new_entries = _to_journal_entries(models.facts_of(upserts, "change_id"))
    # Every change gets an entry, even an empty tombstone, so an older change cannot restore a deleted item.
    change_markers = latest_changes.select(KEY, "change_id")
    deltas = (
        union_all([reversals, new_entries, change_markers])
        .groupBy(KEY, *CATEGORY)
        .agg(
            F.max("change_id").alias("change_id"),
            F.max("booked_id").alias("booked_id"),
            *_sums(),
        )
    )
    item_window = Window.partitionBy(KEY)
    versioned = deltas.withColumns(
        {name: F.max(name).over(item_window) for name in ("change_id", "booked_id")}
    )
    return versioned.filter("booked_id is null or change_id > booked_id").drop(
        "booked_id"
    )


def _to_journal_entries(facts: DataFrame) -> DataFrame:
    amounts = [
        F.expr(expr).cast(dtype).alias(name)
        for name, (expr, dtype) in CONTRIBUTIONS.items()
    ]
    return facts.select(KEY, *CATEGORY, "change_id", *amounts)


def _sums() -> list[Column]:
    return [
        total(name).cast(dtype).alias(name)
        for name, (_, dtype) in CONTRIBUTIONS.items()
    ]
