import math
from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from tests import shop
from tests.support import fetch_rows, get_physical_plan, collect_sorted
from tillhouse import Models, Sources
from tillhouse.models.snapshots import PRODUCT_HISTORY
from tillhouse.operators.frames import create_local_df
from tillhouse.operators.history import HistorySpec
from tillhouse.plans.sampling import rows_per_customer, sample_customers
from tillhouse.plans.snapshot import STATE_PARTITION_EXPR, take_snapshot
from tillhouse.quality.freshness import check_freshness
from tillhouse.quality.history_audit import audit_history
from tillhouse.quality.quarantine import VALIDATION_RULES, _validate_rows
from tillhouse.quality.queries import product_history_audit
from tillhouse.sources.schemas import ORDERS, PRODUCTS, USERS, WAREHOUSE_SOURCES
from tillhouse.storage.changes import Append


def test_freshness_thresholds_are_exclusive_and_only_errors_fail(sources_of):
    sources = sources_of(
        raw_users=[shop.user(1, created_at="2024-03-10")],
        raw_orders=[shop.order(1, created_at="2024-03-04")],
        raw_order_items=[shop.item(1, created_at="2024-03-12")],
    )
    report = check_freshness(sources, datetime(2024, 3, 11))
    assert report.passed
    assert collect_sorted(report.frame, "age_hours", "status") == [
        (-24, "pass"),
        (24, "pass"),
        (168, "warn"),
    ]
    assert not check_freshness(sources, datetime(2024, 3, 11, microsecond=1)).passed


def test_history_audit_detects_invalid_periods(spark):
    periods = {
        1: [(1, 2), (2, None)],
        2: [(1, 3), (2, None)],
        3: [(1, 2), (3, None)],
        4: [(1, None), (2, None)],
    }
    periods |= {5: [(1, 1), (2, None)], 6: [(1, 2)]}
    versions = [
        (key, "a", datetime(2024, start, 1), end and datetime(2024, end, 1))
        for key, intervals in periods.items()
        for start, end in intervals
    ]
    history_df = create_local_df(
        spark,
        versions,
        "key int, value string, valid_from timestamp_ntz, valid_to timestamp_ntz",
    )
    findings_df = audit_history(
        history_df, history_df, HistorySpec("history", "key", ("value",), ("value",))
    )
    expected = [
        (2, "overlap"),
        (3, "gap"),
        (4, "overlap"),
        (5, "empty_period"),
        (6, "gap"),
        (6, "unrecorded"),
    ]
    assert collect_sorted(findings_df) == expected


def test_history_audit_reads_stored_snapshot_table(spark, sources_of, warehouse):
    sources = sources_of(**shop.make_clean_tables())
    take_snapshot(
        warehouse,
        PRODUCT_HISTORY,
        Models(sources)["stg_products"],
        datetime(2024, 1, 1),
    )
    assert product_history_audit(spark, sources.location, warehouse).isEmpty()
    # Append a second open version of the product to create an overlap.
    duplicate_df = warehouse.read("snap_products").filter("product_key = 10")
    warehouse.commit(Append("snap_products", duplicate_df, STATE_PARTITION_EXPR))
    assert collect_sorted(
        product_history_audit(spark, sources.location, warehouse)
    ) == [(10, "overlap")]


def test_samples_ten_percent_of_customers_deterministically_with_all_orders_and_items(
    spark, data_dir, tmp_path
):
    sources = Sources(spark, data_dir("0.01"))
    sample = sample_customers(sources, str(tmp_path / "all"))
    sample_counts = collect_sorted(rows_per_customer(sample))
    all_counts = fetch_rows(
        sources.location,
        """SELECT id, count(*) AS users, (SELECT count(*) FROM raw_orders WHERE user_id = u.id) AS orders,
            (SELECT count(*) FROM raw_order_items
                WHERE order_id IN (SELECT order_id FROM raw_orders o WHERE o.user_id = u.id)) AS items
        FROM raw_users u GROUP BY id""",
    )
    assert set(sample_counts) <= set(all_counts)
    assert len(sample_counts) == pytest.approx(
        len(all_counts) / 10, abs=1.5 * math.sqrt(len(all_counts))
    )
    assert sample.table(PRODUCTS).count() == sources.table(PRODUCTS).count()
    assert all(
        sample.with_undeclared(n).dtypes == sources.with_undeclared(n).dtypes
        for n in WAREHOUSE_SOURCES
    )

    subset_sources = sources.replacing(
        USERS, sources.with_undeclared(USERS).filter("id < 1000").repartition(3)
    )
    subset_counts = collect_sorted(
        rows_per_customer(sample_customers(subset_sources, str(tmp_path / "fewer")))
    )
    assert subset_counts == [row for row in sample_counts if row[0] < 1000]


def test_row_validation_avoids_sort_merge_join_and_deduplicates_null_keys(
    spark, sources_of, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1"})
    rows = [
        (1, 1),
        (2, 1),
        (2, 1),
        (3, 1),
        (3, 2),
        (4, 9),
        (5, None),
        (None, 1),
        (None, 2),
    ]
    orders_df = create_local_df(
        spark, rows, "order_id bigint, user_id bigint"
    ).withColumn("status", lit("Shipped"))
    validated_df = _validate_rows(
        orders_df,
        VALIDATION_RULES[ORDERS],
        sources_of(raw_users=[shop.user(1), shop.user(2)]),
    )
    assert "SortMergeJoin" not in get_physical_plan(validated_df)
    expected = [
        (1, "kept"),
        (2, "kept"),
        (3, "conflict"),
        (4, "orphan"),
        (5, "missing_value"),
        (None, "conflict"),
    ]
    assert collect_sorted(validated_df, "order_id", "reason") == expected
