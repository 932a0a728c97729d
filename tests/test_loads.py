"""Tests for incrementally maintained tables: the item fact table, product history and category totals."""

import re
from datetime import date, datetime, timedelta, timezone

import pytest

from tests import shop
from tests.support import collect_sorted
from tillhouse import Models, StoredModels
from tillhouse.models.facts import ITEM_FACT
from tillhouse.models.snapshots import PRODUCT_HISTORY, PRODUCT_HISTORY_WITH_DELETES
from tillhouse.models.staging import stage_products
from tillhouse.models.stored import ItemTable
from tillhouse.operators.frames import create_local_df
from tillhouse.operators.merge import InvalidBatchError
from tillhouse.plans import upkeep
from tillhouse.plans.item_fact import REJECTED_ITEMS, backfill_item_fact, load_item_fact
from tillhouse.plans.merge import merge_into
from tillhouse.plans.snapshot import (
    CLOSED,
    StaleRunError,
    snapshot_each_extract,
    take_snapshot,
)
from tillhouse.sources.schemas import ITEM_FEED, ORDER_ITEMS, PRODUCT_EXTRACTS
from tillhouse.storage.changes import Replace

JANUARY, FEBRUARY, MARCH = (datetime(2024, month, 1) for month in (1, 2, 3))


def test_incremental_load_only_ingests_rows_created_after_cursor(sources_of, warehouse):
    tables = shop.flawed()
    load_item_fact(sources_of(**tables), warehouse)

    items = {row["id"]: row for row in tables["raw_order_items"] if row["id"] != 4}
    items[1] |= {"returned_at": "2024-01-25"}
    items[3] |= {"created_at": "2024-01-11 10:00", "sale_price": "40.00"}
    new_item_timestamps = {
        8: "2024-01-10 09:00",
        9: "2024-01-08 12:00",
        10: "2024-01-06 12:00",
        11: None,
    }
    items |= {
        id: shop.item(id, 103, created_at=created_at)
        for id, created_at in new_item_timestamps.items()
    }
    updated_sources = sources_of(**tables | {"raw_order_items": list(items.values())})

    for _ in range(2):
        load_item_fact(updated_sources, warehouse)
        fact_df = StoredModels(warehouse)[ITEM_FACT]
        rows_by_key = {row.order_item_key: row for row in fact_df.collect()}
        assert collect_sorted(fact_df, "order_item_key") == [
            (1,),
            (2,),
            (3,),
            (4,),
            (5,),
            (7,),
            (8,),
        ]
        assert rows_by_key[3].sale_price == 40 and not rows_by_key[1].is_returned

    load_item_fact(updated_sources, warehouse, full_refresh=True)
    assert collect_sorted(StoredModels(warehouse)[ITEM_FACT]) == collect_sorted(
        Models(updated_sources)[ITEM_FACT]
    )


def test_conflicting_duplicates_are_quarantined_once(sources_of, warehouse):
    tables = shop.make_clean_tables()
    load_item_fact(sources_of(**tables), warehouse)
    exact_duplicates = [shop.item(4, created_at="2024-03-01")] * 2
    conflicting_rows = [
        shop.item(5, created_at="2024-03-02", sale_price=price) for price in ("1", "2")
    ]
    updated_sources = sources_of(
        **tables | {"raw_order_items": exact_duplicates + conflicting_rows}
    )
    for _ in range(2):
        load_item_fact(updated_sources, warehouse)
    assert collect_sorted(StoredModels(warehouse)[ITEM_FACT], "order_item_key") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert collect_sorted(
        warehouse.read(REJECTED_ITEMS), "order_item_key", "sale_price"
    ) == [(5, 1), (5, 2)]


def test_backfill_reloads_date_range_without_rewriting_other_partitions(
    sources_of, warehouse
):
    def make_sources(dates_by_id, sale_price):
        items = [
            shop.item(id, created_at=day, sale_price=sale_price)
            for id, day in dates_by_id.items()
        ]
        return sources_of(**shop.make_clean_tables() | {"raw_order_items": items})

    initial_dates = {
        1: "2024-01-05",
        2: "2024-01-06",
        3: "2024-02-09",
        4: "2024-02-10",
        5: None,
    }
    load_item_fact(make_sources(initial_dates, "1"), warehouse)
    base_table = ItemTable(warehouse, ITEM_FACT).base
    other_partitions = {
        month: warehouse.partitions(base_table)[month]
        for month in ("2024-01", "undated")
    }

    updated_sources = make_sources(
        {1: "2024-01-05", 2: "2024-02-20 23:59", 3: "2024-02-09", 6: "2024-02-11"}, "2"
    )
    for _ in range(2):
        backfill_item_fact(
            updated_sources, warehouse, date(2024, 2, 10), date(2024, 2, 20)
        )
        stored_rows = collect_sorted(
            StoredModels(warehouse)[ITEM_FACT], "order_item_key", "sale_price"
        )
        assert stored_rows == [(1, 1), (2, 2), (3, 1), (5, 1), (6, 2)]
    assert other_partitions.items() <= warehouse.partitions(base_table).items()


def test_cursor_skips_month_emptied_by_backfill(sources_of, warehouse):
    def make_sources(**item_dates):
        items = [
            shop.item(item_id, created_at=day)
            for item_id, day in enumerate(item_dates.values())
        ]
        return sources_of(**shop.make_clean_tables() | {"raw_order_items": items})

    load_item_fact(make_sources(first="2024-01-05", misdated="2024-06-01"), warehouse)
    corrected_sources = make_sources(first="2024-01-05", fixed="2024-01-06")
    backfill_item_fact(corrected_sources, warehouse, date(2024, 1, 1), date(2024, 1, 9))
    load_item_fact(
        make_sources(
            first="2024-01-05", fixed="2024-01-06", late="2024-01-02", new="2024-01-07"
        ),
        warehouse,
    )
    assert collect_sorted(StoredModels(warehouse)[ITEM_FACT], "order_item_key") == [
        (0,),
        (1,),
        (3,),
    ]


def test_backfill_compacts_increments_without_restoring_superseded_rows(
    sources_of, warehouse
):
    def make_sources(dates_by_id):
        return sources_of(
            **shop.make_clean_tables()
            | {
                ORDER_ITEMS: [
                    shop.item(id, created_at=day) for id, day in dates_by_id.items()
                ]
            }
        )

    fact_table = ItemTable(warehouse, ITEM_FACT)
    load_item_fact(make_sources({1: "2024-01-05", 2: "2024-01-06"}), warehouse)
    load_item_fact(
        make_sources(
            {1: "2024-02-05", 2: "2024-01-06", 3: "2024-02-06", 4: "2024-03-01"}
        ),
        warehouse,
    )
    sources_after_delete = make_sources(
        {2: "2024-01-06", 3: "2024-02-06", 4: "2024-03-01"}
    )
    backfill_item_fact(
        sources_after_delete, warehouse, date(2024, 2, 1), date(2024, 2, 29)
    )
    assert collect_sorted(fact_table.read(), "order_item_key") == [(2,), (3,), (4,)]
    assert collect_sorted(
        warehouse.read(fact_table.increments), "order_item_key", "is_deleted"
    ) == [(1, True)]


def test_merge_is_idempotent_and_invalid_batch_leaves_table_unchanged(spark, warehouse):
    def make_df(*rows):
        return create_local_df(spark, rows, "key int, value string")

    warehouse.commit(Replace("t", make_df((1, "a"), (2, "a"))))
    for _ in range(2):
        merge_into(warehouse, "t", make_df((2, "b"), (3, "b")), "key")
    with pytest.raises(InvalidBatchError):
        merge_into(warehouse, "t", make_df((1, "b"), (1, "c")), "key")
    assert collect_sorted(warehouse.read("t")) == [
        (1, "a", "kept"),
        (2, "b", "updated"),
        (3, "b", "updated"),
    ]


@pytest.fixture
def snapshot(sources_of, warehouse):
    def run_snapshot(run_at, *products, history=PRODUCT_HISTORY):
        take_snapshot(
            warehouse,
            history,
            Models(sources_of(raw_products=list(products)))["stg_products"],
            run_at,
        )
        return warehouse.read(history.table)

    return run_snapshot


def test_snapshot_creates_versions_only_for_tracked_column_changes(snapshot, warehouse):
    snapshot(JANUARY, *map(shop.product, (1, 2, 3, 4)))
    conflicting_rows = [shop.product(4, retail_price=price) for price in ("1", "2")]
    history_df = snapshot(
        FEBRUARY,
        shop.product(1, category=None),
        shop.product(2, cost="1"),
        *conflicting_rows,
        shop.product(5)
    )
    assert collect_sorted(
        history_df, "product_key", "valid_from", "valid_to", "category", "cost"
    ) == [
        (1, JANUARY, FEBRUARY, "Jeans", 20),
        (1, FEBRUARY, None, None, 20),
        (2, JANUARY, None, "Jeans", 20),
        (3, JANUARY, None, "Jeans", 20),
        (4, JANUARY, None, "Jeans", 20),
        (5, FEBRUARY, None, "Jeans", 20),
    ]
    assert collect_sorted(
        warehouse.read("snap_products_rejected"), "product_key", "retail_price"
    ) == [(4, 1), (4, 2)]

    closed_partition = warehouse.partitions("snap_products")[CLOSED]
    snapshot(MARCH, shop.product(1))
    assert warehouse.partitions("snap_products")[CLOSED][:1] == closed_partition


def test_snapshot_is_idempotent_and_rejects_stale_runs(snapshot):
    first_run_rows = collect_sorted(snapshot(FEBRUARY, shop.product(1)))
    same_instant = datetime(2024, 2, 1, 2, tzinfo=timezone(timedelta(hours=2)))
    assert collect_sorted(snapshot(same_instant, shop.product(1))) == first_run_rows
    with pytest.raises(StaleRunError):
        snapshot(JANUARY, shop.product(1))


def test_deleted_and_reinserted_product_has_validity_gap(snapshot):
    snapshot(JANUARY, shop.product(1), history=PRODUCT_HISTORY_WITH_DELETES)
    snapshot(FEBRUARY, history=PRODUCT_HISTORY_WITH_DELETES)
    history_df = snapshot(MARCH, shop.product(1), history=PRODUCT_HISTORY_WITH_DELETES)
    assert collect_sorted(history_df, "valid_from", "valid_to", "end_reason") == [
        (JANUARY, FEBRUARY, "deleted"),
        (MARCH, None, None),
    ]


def test_snapshot_catch_up_skips_processed_extracts(sources_of, warehouse):
    timestamps = [
        JANUARY,
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(2024, 3, 10, 2, 30, 0, 2),
    ]
    extract_rows = [
        shop.product(1, retail_price=str(price), extracted_at=ts)
        for price, ts in enumerate(timestamps)
    ]
    for available_rows in (extract_rows[:2], extract_rows, extract_rows):
        extracts_df = stage_products(
            sources_of(product_extracts=available_rows).table(PRODUCT_EXTRACTS)
        )
        snapshot_each_extract(warehouse, PRODUCT_HISTORY, extracts_df)
    assert collect_sorted(
        warehouse.read("snap_products"), "valid_from", "valid_to"
    ) == list(zip(timestamps, [*timestamps[1:], None]))


def test_category_totals_ignore_replayed_changes_and_retract_previous_values(
    sources_of, warehouse
):
    tables = shop.make_clean_tables()
    upkeep.init_category_totals(sources_of(**tables), warehouse)

    def apply_changes(*changes):
        recategorized = [
            shop.product(10, category="Denim"),
            shop.product(11, category="Socks"),
        ]
        sources = sources_of(
            **tables | {"raw_products": recategorized, "order_item_feed": list(changes)}
        )
        upkeep.apply_item_changes(sources, warehouse, sources.table(ITEM_FEED))
        return collect_sorted(
            upkeep.category_totals(warehouse), "category", "units_sold", "total_revenue"
        )

    batch = [
        shop.change(8, 1, shop.item(1, sale_price=None)),
        shop.change(9, 1, shop.item(2), is_deleted=True),
    ]
    expected = [("Denim", 1, None), ("Jeans", 1, 50)]
    assert apply_changes(*batch) == expected
    assert apply_changes(*batch) == expected
    assert apply_changes(shop.change(3, 2, shop.item(2))) == expected
