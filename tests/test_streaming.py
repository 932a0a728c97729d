"""Streams end with the batch answer, however their rows arrive and wherever they were stopped."""

import random
from datetime import datetime, timedelta
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import shop
from tests.support import assert_matches_sql, fetch_rows, sort_rows, collect_sorted
from tillhouse import Sources
from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.models.snapshots import PRODUCT_HISTORY, PRODUCT_HISTORY_WITH_DELETES
from tillhouse.sources.schemas import ITEM_FEED, ORDER_ITEMS, ORDERS, PRODUCT_EXTRACTS
from tillhouse.statements import render_statement
from tillhouse.storage.changes import Mark
from tillhouse.streaming import item_changes, queries, revenue
from tillhouse.streaming.products import product_history_job
from tillhouse.streaming.runner import StreamJob

LATE_ITEMS = revenue.late_items_table_name(revenue.CLOSED_HOURS)
STREAMED_TABLES = {
    queries.stream_item_fact_upsert: [ITEM_FEED],
    queries.stream_feed_quality: [ITEM_FEED],
    queries.stream_late_shipment_alerts: [ITEM_FEED],
    queries.stream_revenue_by_segment: [ORDER_ITEMS],
    queries.stream_daily_category_revenue: [ORDER_ITEMS],
    queries.stream_customer_lifetime: [ORDER_ITEMS],
    queries.stream_order_item_match: [ORDER_ITEMS, ORDERS],
}


def inject_commit_failure(monkeypatch, warehouse, once_committed):
    """Make the next micro-batch fail just before or just after it commits to the warehouse."""
    commit = warehouse.commit

    def dying(*changes):
        is_batch = any(isinstance(change, Mark) for change in changes)
        if once_committed or not is_batch:
            commit(*changes)
        if is_batch:
            monkeypatch.undo()
            raise SystemError("stopped for the test")

    monkeypatch.setattr(warehouse, "commit", dying)


@pytest.mark.parametrize("query", STREAMED_TABLES, ids=lambda query: query.__name__)
def test_an_empty_start_shuffled_deliveries_and_restarts_change_nothing(
    spark, tmp_path, warehouse, monkeypatch, query
):
    tables = shop.messy(seed=1)
    streamed = {name: tables.pop(name) for name in STREAMED_TABLES[query]}
    source_dir = str(tmp_path / "sources")
    for name, rows in tables.items():
        shop.append_rows(source_dir, name, rows)

    def deliver(third):
        for name, rows in streamed.items():
            shop.append_rows(
                source_dir, name, random.Random(0).sample(rows, len(rows))[third::3]
            )

    for name in streamed:
        Path(source_dir, f"{name}.parquet").mkdir()
    query(spark, source_dir, warehouse).collect()
    for third, once_committed in enumerate([False, True]):
        deliver(third)
        inject_commit_failure(monkeypatch, warehouse, once_committed)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            query(spark, source_dir, warehouse)
    query(spark, source_dir, warehouse)
    deliver(2)
    assert_matches_sql(
        query(spark, source_dir, warehouse),
        source_dir,
        render_statement(query.__name__),
    )


@pytest.mark.parametrize(
    "history",
    [PRODUCT_HISTORY, PRODUCT_HISTORY_WITH_DELETES],
    ids=lambda history: history.table,
)
def test_any_number_of_extracts_may_share_a_batch(spark, tmp_path, warehouse, history):
    source_dir = str(tmp_path / "sources")
    extracts = groupby(shop.messy(seed=1)[PRODUCT_EXTRACTS], itemgetter("extracted_at"))
    for number, (_, rows) in enumerate(extracts):
        shop.append_rows(source_dir, PRODUCT_EXTRACTS, list(rows))
        if number in (0, 3):
            product_history_job(
                Sources(spark, source_dir), warehouse, history
            ).catch_up()
    stored = cast_decimals_to_double(warehouse.read(history.table))
    if history.closes_absent:
        stored = stored.drop("scd_id", "updated_at")
    assert_matches_sql(stored, source_dir, render_statement(history.table))


@pytest.mark.parametrize(
    "history",
    [PRODUCT_HISTORY, PRODUCT_HISTORY_WITH_DELETES],
    ids=lambda history: history.table,
)
def test_an_extract_of_many_files_is_whole_and_a_late_piece_is_set_aside(
    spark, tmp_path, warehouse, history
):
    def deliver(month, *files):
        for ids in files:
            shop.append_rows(
                tmp_path,
                PRODUCT_EXTRACTS,
                [shop.product(id, extracted_at=f"2024-{month}-01") for id in ids],
            )
        product_history_job(
            Sources(spark, str(tmp_path), files_per_batch=1), warehouse, history
        ).catch_up()

    (tmp_path / f"{PRODUCT_EXTRACTS}.parquet").mkdir()
    assert queries.stream_product_history(spark, str(tmp_path)).isEmpty()
    deliver("01", [1], [2], [3])
    deliver("02", [1], [2], [3])
    deliver("02", [3, 4])
    assert collect_sorted(warehouse.read(history.table), "product_key", "valid_to") == [
        (1, None),
        (2, None),
        (3, None),
    ]
    assert collect_sorted(warehouse.read(f"{history.table}_late"), "product_key") == [
        (4,)
    ]


def test_a_unit_from_the_future_is_diverted_and_later_hours_are_still_published(
    spark, tmp_path, warehouse
):
    for times in (
        ["2024-03-10 02:00", "2099-01-01"],
        ["2099-01-02"],
        ["2024-03-11 05:00", "2024-03-12"],
    ):
        shop.append_rows(
            tmp_path, ORDER_ITEMS, [shop.item(1, created_at=time) for time in times]
        )
        accounts = queries.stream_hourly_revenue_closed(spark, str(tmp_path), warehouse)
    statuses = [
        status for _, status in collect_sorted(accounts, "hour_start", "status")
    ]
    assert statuses == ["published", "published", "open", "future", "future"]
    assert collect_sorted(warehouse.read(LATE_ITEMS), "reason") == [("future",)] * 2


def test_units_that_arrive_after_their_hour_has_closed_are_diverted(
    spark, data_dir, tmp_path, warehouse
):
    items = fetch_rows(data_dir("0.01"), "SELECT id, created_at FROM raw_order_items")
    late, closed_until, size = [], datetime.min, len(items) // 3 + 1
    for start in range(0, len(items), size):
        delivered = items[start : start + size]
        shop.append_rows(
            tmp_path,
            ORDER_ITEMS,
            [shop.item(id, created_at=at) for id, at in delivered],
        )
        revenue.hourly_revenue_job(Sources(spark, str(tmp_path)), warehouse).catch_up()
        late += [(id, at) for id, at in delivered if at is None or at < closed_until]
        newest = max(at for _, at in delivered if at)
        closed_until = max(
            closed_until,
            (newest - timedelta(hours=6)).replace(minute=0, second=0, microsecond=0),
        )
    assert any(at for _, at in late)
    assert collect_sorted(
        warehouse.read(LATE_ITEMS), "order_item_key", "item_created_at"
    ) == sort_rows(late)


def test_an_hour_is_published_once_and_later_units_are_diverted(
    spark, tmp_path, warehouse
):
    def deliver(*times):
        items = [
            shop.item(1, created_at=time and f"2024-03-10 {time}") for time in times
        ]
        shop.append_rows(tmp_path, ORDER_ITEMS, items)
        revenue.hourly_revenue_job(Sources(spark, str(tmp_path)), warehouse).catch_up()
        accounts = revenue.hourly_revenue_by_status(warehouse).selectExpr(
            "hour(hour_start)", "status", "units"
        )
        return collect_sorted(accounts)

    (tmp_path / f"{ORDER_ITEMS}.parquet").mkdir()
    assert queries.stream_hourly_revenue_closed(
        spark, str(tmp_path), warehouse
    ).isEmpty()
    assert deliver("02:10", "08:59:59") == [(2, "open", 1), (8, "open", 1)]
    assert deliver("02:20", "09:00") == [
        (2, "published", 2),
        (8, "open", 1),
        (9, "open", 1),
    ]
    assert deliver("02:59:59", "03:00", None) == [
        (2, "late", 1),
        (2, "published", 2),
        (3, "open", 1),
        (8, "open", 1),
        (9, "open", 1),
        (None, "late", 1),
    ]


def test_an_alert_is_raised_by_time_alone_and_withdrawn_by_a_correction(
    spark, tmp_path, warehouse
):
    def deliver(change_id, changed_at, item):
        shop.append_rows(
            tmp_path,
            ITEM_FEED,
            [shop.change(change_id, 1, item, changed_at=changed_at)],
        )
        item_changes.late_shipment_job(
            Sources(spark, str(tmp_path)), warehouse
        ).catch_up()
        return collect_sorted(
            item_changes.current_alerts(warehouse), "order_item_key", "alert"
        )

    waiting = shop.item(1, created_at="2024-01-01")
    assert deliver(1, "2024-01-04", waiting) == []
    assert deliver(2, "2024-01-04 00:00:01", shop.item(2, created_at="2024-01-04")) == [
        (1, "overdue")
    ]
    assert deliver(4, "2024-01-05", waiting | {"shipped_at": "2024-01-04"}) == []
    assert deliver(3, "2024-01-08", waiting | {"shipped_at": "2024-01-06"}) == [
        (2, "overdue")
    ]


def test_a_stream_that_lost_its_checkpoint_refuses_to_continue(
    sources_of, warehouse, tmp_path, monkeypatch
):
    job = revenue.segment_revenue_job(sources_of(**shop.make_clean_tables()), warehouse)
    job.catch_up()
    monkeypatch.setattr(StreamJob, "checkpoint", str(tmp_path / "another-checkpoint"))
    with pytest.raises(StreamingQueryException, match="is not the checkpoint"):
        job.catch_up()


def test_a_running_stream_sees_orders_that_land_after_its_start(
    spark, tmp_path, warehouse
):
    source_dir = shop.write(tmp_path / "sources", **shop.make_clean_tables())
    running = revenue.segment_revenue_job(
        Sources(spark, source_dir, files_per_batch=1), warehouse
    ).start("1 second")
    try:
        running.processAllAvailable()
        shop.append_rows(
            source_dir, ORDERS, [shop.order(102, created_at=datetime(2024, 3, 1))]
        )
        shop.append_rows(
            source_dir, ORDER_ITEMS, [shop.item(4, 102), shop.item(5, 100)]
        )
        running.processAllAvailable()
    finally:
        running.stop()
    stored = warehouse.read(revenue.SEGMENT_REVENUE)
    assert collect_sorted(stored, "country", "order_count", "units_sold") == [
        ("DE", 1, 1),
        ("US", 2, 4),
    ]
