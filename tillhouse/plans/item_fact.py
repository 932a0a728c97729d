"""Incremental loads, full refreshes and backfills of the item fact table.

A load appends its items as an increment without reading the older rows they replace. Increments are
merged on read by anti-join and union. A full refresh or a backfill compacts them into the base table.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.functions.dates import utc_literal
from tillhouse.models.catalog import Models
from tillhouse.models.facts import BY_ORDER_MONTH, ITEM_FACT, ITEM_FACT_COLUMNS
from tillhouse.models.staging import stage_order_items
from tillhouse.models.stored import (
    ITEM_KEY,
    ItemTable,
    build_increment,
    open_environment,
)
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import distinct_keys, lookup_join, filter_by_key_ranges
from tillhouse.operators.merge import deduplicate_by_key, high_water_mark
from tillhouse.sources.feed import batch_numbers, sources_after
from tillhouse.sources.reader import Sources
from tillhouse.sources.schemas import ITEM_FEED, ORDER_ITEMS
from tillhouse.storage.changes import UNDATED, Append, Change, Replace
from tillhouse.storage.scratch import materialize, scratch_scope
from tillhouse.storage.warehouse import Warehouse

REJECTED_ITEMS = "fct_order_items_rejected"
# Load number of the increment written by a backfill. Incremental loads are numbered from 1.
BACKFILL_LOAD = 0


def load_item_fact(
    sources: Sources, warehouse: Warehouse, full_refresh: bool = False
) -> None:
    """Merge the items created after the high-water mark into the item fact table.

    An initial load, or a ``full_refresh``, builds the whole table instead. The cursor is the creation
    time, so late-arriving rows, later returns and deletes need a backfill or a full refresh. An item
    whose new rows conflict with each other is quarantined in ``fct_order_items_rejected``.
    """
    with scratch_scope():
        warehouse.commit(*plan_load_changes(sources, warehouse, full_refresh))
    open_environment(warehouse)


def plan_load_changes(
    sources: Sources, warehouse: Warehouse, full_refresh: bool = False
) -> list[Change]:
    """Return the changes of one :func:`load_item_fact` run, so a caller can commit them together with others."""
    models = Models(sources, warehouse)
    fact = ItemTable(warehouse, ITEM_FACT)
    if full_refresh or fact.base not in warehouse:
        return models.rebuild(ITEM_FACT)

    cursor = _get_high_water_mark(fact)
    new_items = sources.created_between(ORDER_ITEMS, cursor.date(), None).filter(
        col("created_at") > utc_literal(cursor)
    )
    candidates = materialize(models.facts_of(materialize(stage_order_items(new_items))))
    deduplicated = deduplicate_by_key(candidates, [ITEM_KEY])
    accepted = deduplicated.filter(~col("conflict")).selectExpr(*ITEM_FACT_COLUMNS)
    rejected = lookup_join(
        candidates,
        deduplicated.filter("conflict").select(ITEM_KEY),
        ITEM_KEY,
        "left_semi",
    )
    return [fact.load(accepted), _quarantine_rejected_rows(warehouse, rejected, cursor)]


def _get_high_water_mark(fact: ItemTable) -> datetime:
    """Return the table's latest creation time, from its last load or else its last month with a current row."""

    def get_max_created_at(df: DataFrame) -> datetime:
        return high_water_mark(df, "item_created_at").first().cursor_at

    last_load = max(fact.loads(), default=BACKFILL_LOAD)
    if last_load != BACKFILL_LOAD:
        return get_max_created_at(
            fact.warehouse.read(fact.increments, [str(last_load)])
        )
    for month in sorted(
        fact.warehouse.partitions(fact.base).keys() - {UNDATED}, reverse=True
    ):
        if _month(cursor := get_max_created_at(fact.read([month]))) >= month:
            return cursor
    return get_max_created_at(fact.read([]))


def _month(day: date) -> str:
    return day.isoformat()[:7]


def _quarantine_rejected_rows(
    warehouse: Warehouse, rejected: DataFrame, cursor: datetime
) -> Append:
    """Build an append of only the newly rejected rows, since a row can stay above the cursor for several runs."""
    if REJECTED_ITEMS in warehouse:
        months = [
            month
            for month in warehouse.partitions(REJECTED_ITEMS)
            if month >= _month(cursor)
        ]
        rejected = rejected.subtract(warehouse.read(REJECTED_ITEMS, months))
    return Append(REJECTED_ITEMS, rejected, BY_ORDER_MONTH)


def load_each_delivery(sources: Sources, warehouse: Warehouse) -> None:
    """Load the item source, then run an incremental load after applying each batch of its change feed."""
    load_item_fact(sources, warehouse)
    for batch_no in batch_numbers(sources.table(ITEM_FEED)):
        load_item_fact(sources_after(sources, batch_no), warehouse)


def backfill_item_fact(
    sources: Sources, warehouse: Warehouse, start_date: date, end_date: date
) -> None:
    """Backfill the item fact table so that it matches a full refresh for an inclusive range of order dates.

    If an item has moved into the range, its rows outside it are removed. Only the month partitions that overlap
    the range are rewritten, all in one commit, so a backfill is idempotent. The increments are compacted
    into the base table, except for the few items that still have a stale row in another month.
    """
    if start_date > end_date:
        raise ValueError(
            f"The range starts on {start_date}, after its end on {end_date}"
        )
    fact = ItemTable(warehouse, ITEM_FACT)
    stored_months = warehouse.partitions(fact.base).keys()
    affected_months = [
        month
        for month in stored_months
        if _month(start_date) <= month <= _month(end_date)
    ]
    with scratch_scope():
        items = materialize(
            stage_order_items(
                sources.created_between(ORDER_ITEMS, start_date, end_date)
            )
        )
        rebuilt = materialize(Models(sources).facts_of(items))
        out_of_range = fact.read(affected_months).filter(
            ~col("order_date").between(start_date, end_date).eqNullSafe(True)
        )
        merged = lookup_join(
            out_of_range, distinct_keys(rebuilt, ITEM_KEY), ITEM_KEY, "left_anti"
        ).unionByName(rebuilt)

        changed = union_all(
            [rebuilt, warehouse.read(fact.increments)] if fact.loads() else [rebuilt]
        )
        other_month_keys = filter_by_key_ranges(
            warehouse.read(fact.base, stored_months - affected_months).select(ITEM_KEY),
            changed,
            ITEM_KEY,
        )
        stale_keys = materialize(
            lookup_join(
                other_month_keys,
                distinct_keys(changed, ITEM_KEY),
                ITEM_KEY,
                "left_semi",
            ).distinct()
        )
        compacted, pending = (
            lookup_join(merged, stale_keys, ITEM_KEY, how)
            for how in ("left_anti", "left_semi")
        )
        warehouse.commit(
            Append(fact.base, compacted, BY_ORDER_MONTH, dropping=affected_months),
            Replace(
                fact.increments,
                build_increment(pending, stale_keys, BACKFILL_LOAD),
                "load_no",
            ),
        )
    open_environment(warehouse)
