"""Tests for publishing hourly revenue by recorded arrival time, and for the report used to tune allowed lateness."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests import shop
from tests.support import assert_matches_sql, collect_sorted
from tests.test_streaming import inject_commit_failure
from tillhouse import Sources
from tillhouse.quality.queries import closing_wait_tradeoff
from tillhouse.sources.schemas import ITEM_ARRIVALS
from tillhouse.statements import render_statement
from tillhouse.streaming.queries import stream_hourly_revenue_by_arrival
from tillhouse.streaming.revenue import (
    CLOSED_HOURS_BY_ARRIVAL,
    hourly_revenue_by_status,
    hourly_revenue_by_arrival_job,
)


def arrival(item_id, event_time, arrival_time):
    return shop.item(
        item_id,
        created_at=event_time and f"2024-03-10 {event_time}",
        arrived_at=f"2024-03-10 {arrival_time}",
    )


SAMPLE_ARRIVALS = [
    *[arrival(1, "02:10", "03:00"), arrival(2, "23:00", "03:00")],
    *[
        arrival(3, "09:00", "09:00"),
        arrival(4, "02:20", "09:00"),
        arrival(1, "02:10", "09:00"),
    ],
    *[
        arrival(5, "02:59:59", "10:00"),
        arrival(6, "03:00", "10:00"),
        arrival(7, None, "10:00"),
    ],
    *[arrival(8, "11:00", "10:00"), arrival(4, "02:20", "10:00")],
]


@pytest.mark.parametrize(
    ("hours", "at_two"),
    [(6, [(2, "late", 1), (2, "published", 2)]), (7, [(2, "published", 3)])],
)
def test_replay_classifies_events_as_of_arrival_regardless_of_file_layout(
    spark, tmp_path, warehouse, hours, at_two
):
    for file_rows in (SAMPLE_ARRIVALS[::2], SAMPLE_ARRIVALS[1::2]):
        shop.append_rows(tmp_path, ITEM_ARRIVALS, file_rows)
    sources = Sources(spark, str(tmp_path), files_per_batch=1)
    hourly_revenue_by_arrival_job(sources, warehouse, timedelta(hours=hours)).catch_up()
    revenue_df = hourly_revenue_by_status(warehouse, CLOSED_HOURS_BY_ARRIVAL)
    expected_other_hours = [
        (3, "published", 1),
        (9, "open", 1),
        (11, "open", 1),
        (23, "future", 1),
        (None, "late", 1),
    ]
    assert (
        collect_sorted(revenue_df.selectExpr("hour(hour_start)", "status", "units"))
        == at_two + expected_other_hours
    )


def test_tradeoff_report_shows_missed_sales_per_lateness_threshold(spark, tmp_path):
    shop.append_rows(tmp_path, ITEM_ARRIVALS, SAMPLE_ARRIVALS)
    tradeoff_df = closing_wait_tradeoff(spark, str(tmp_path))
    assert collect_sorted(tradeoff_df) == [
        (0, 4, 2, 100.0, 2 / 6),
        (6, 1, 1, 50.0, 1 / 6),
        (7, 1, 0, 0.0, 0.0),
    ]


def test_restarted_stream_matches_full_replay(spark, tmp_path, warehouse, monkeypatch):
    arrivals = shop.messy(seed=1)[ITEM_ARRIVALS]
    source_dir = str(tmp_path / "sources")
    median_arrival = sorted(row["arrived_at"] for row in arrivals)[len(arrivals) // 2]
    shop.append_rows(
        source_dir,
        ITEM_ARRIVALS,
        [row for row in arrivals if row["arrived_at"] < median_arrival],
    )
    inject_commit_failure(monkeypatch, warehouse, once_committed=False)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        stream_hourly_revenue_by_arrival(spark, source_dir, warehouse)

    shop.append_rows(
        source_dir,
        ITEM_ARRIVALS,
        [row for row in arrivals if row["arrived_at"] >= median_arrival],
    )
    revenue_df = stream_hourly_revenue_by_arrival(spark, source_dir, warehouse)
    assert_matches_sql(
        revenue_df, source_dir, render_statement("stream_hourly_revenue_by_arrival")
    )
