"""Tests for reports against hand-computed results on small datasets, covering ties, nulls and window boundaries."""

from datetime import date, datetime

import pytest

from tests import shop
from tests.support import collect_sorted
from tillhouse.analytics import queries
from tillhouse.quality import queries as quality

JAN, FEB, MAR, APR = (date(2024, month, 1) for month in (1, 2, 3, 4))


@pytest.fixture
def report(spark, sources_of):
    """Run a query on the given sales. By default, each sale is a separate order for the same known product."""

    def run_query(query, *sales, **tables):
        items = [
            shop.item(item_id, item_id) | overrides
            for item_id, overrides in enumerate(sales, start=1)
        ]
        orders = [
            shop.order(order_id) for order_id in {item["order_id"] for item in items}
        ]
        default_tables = {
            "raw_order_items": items,
            "raw_orders": orders,
            "raw_products": [shop.product(10)],
        }
        return query(spark, sources_of(**default_tables | tables).location)

    return run_query


def make_sale(user_id, day, price="10", **overrides):
    return {
        "user_id": user_id,
        "created_at": day and f"2024-{day}",
        "sale_price": price,
    } | overrides


def make_product_extract(day, **overrides):
    return shop.product(10, extracted_at=f"2024-{day}", **overrides)


BUYER_SALES = [
    make_sale(1, "01-31 23:59"),
    make_sale(2, "01-01", "30"),
    make_sale(1, "02-01", None),
    make_sale(2, "04-10", "6"),
    make_sale(3, "04-30", "5"),
    make_sale(None, "04-01"),
    make_sale(3, None),
]


def test_cohort_retention_skips_empty_months_and_accumulates_value(report):
    assert collect_sorted(report(queries.cohort_retention, *BUYER_SALES)) == [
        (JAN, 0, 2, 2, 1.0, 40, 20),
        (JAN, 1, 2, 1, 0.5, 0, 20),
        (JAN, 3, 2, 1, 0.5, 6, 23),
        (APR, 0, 1, 1, 1.0, 5, 5),
    ]


def test_growth_accounting_includes_empty_months(report):
    assert collect_sorted(report(queries.customer_growth_accounting, *BUYER_SALES)) == [
        (JAN, 2, 2, 0, 0, 0, 40, 0),
        (FEB, 1, 0, 1, 0, 1, 0, 0),
        (MAR, 0, 0, 0, 0, 1, 0, 0),
        (APR, 2, 1, 0, 1, 0, 5, 6),
    ]


def test_rfm_scores_ties_equally_and_excludes_scoring_date(report):
    sales = [
        make_sale(1, "12-31 23:59"),
        make_sale(1, "12-01"),
        make_sale(2, "12-30"),
        make_sale(3, "12-30"),
        make_sale(4, "12-22", None),
    ]
    assert collect_sorted(
        report(
            queries.customer_rfm_scores,
            *sales,
            {"user_id": 4, "created_at": "2025-01-01"},
        )
    ) == [
        (1, 1, 2, 20, 4, 4, 4),
        (2, 2, 1, 10, 2, 1, 2),
        (3, 2, 1, 10, 2, 1, 2),
        (4, 10, 1, 0, 1, 1, 1),
    ]


def test_order_sequence_breaks_ties_by_key_and_measures_gaps_in_calendar_days(report):
    sales = [
        make_sale(1, "01-02 00:01", None),
        make_sale(1, "01-01 23:59"),
        make_sale(1, "01-02 00:01"),
        make_sale(1, "03-01", order_id=2),
    ]
    assert collect_sorted(
        report(queries.customer_order_sequence, *sales).drop(
            "customer_key", "ordered_at"
        )
    ) == [
        (1, 0, 2, 1, 20),
        (2, 20, 1, None, 20),
        (3, 10, 3, 0, 30),
    ]


def test_rolling_active_customers_respects_window_boundaries(report):
    user_days = [
        (1, "01-01"),
        (1, "01-01"),
        (2, "01-07 23:59"),
        (3, "01-31"),
        (None, "02-05"),
    ]
    orders = [
        shop.order(1, user_id, created_at=f"2024-{day}") for user_id, day in user_days
    ]
    counts_by_day = {
        day.day: counts
        for day, *counts in collect_sorted(
            report(queries.rolling_active_customers, raw_orders=orders)
        )
    }
    assert len(counts_by_day) == 31
    assert [counts_by_day[day] for day in (7, 8, 30, 31)] == [
        [1, 2, 2, 2],
        [0, 1, 2, 2],
        [0, 0, 2, 2],
        [1, 1, 2, 3],
    ]


def test_product_version_validity_is_start_inclusive_and_end_exclusive(report):
    extracts = [
        make_product_extract("02-01"),
        make_product_extract("03-01", retail_price="8"),
    ]
    sales = [
        make_sale(1, "01-31"),
        make_sale(1, "02-29 23:59:59.999999"),
        make_sale(1, "03-01"),
        make_sale(1, None),
    ]
    result_df = report(
        queries.sales_at_product_version, *sales, product_extracts=extracts
    )
    assert collect_sorted(result_df, "order_item_key", "discount") == [
        (1, None),
        (2, 40),
        (3, -2),
        (4, None),
    ]


def test_historic_cost_uses_max_from_latest_extract_with_non_null_cost(report):
    extracts = [
        make_product_extract("02-01", cost="3"),
        make_product_extract("02-01", cost="4"),
        make_product_extract("03-01", cost=None),
    ]
    sales = [make_sale(1, "01-31"), make_sale(1, "03-05"), make_sale(1, "03-06", None)]
    assert collect_sorted(
        report(queries.margin_at_historic_cost, *sales, product_extracts=extracts)
    ) == [
        (JAN, "Jeans", 1, 0, 0, 0, 0),
        (MAR, "Jeans", 2, 1, -10, 6, 16),
    ]


def test_price_change_impact_compares_28_days_before_and_after(report):
    extracts = [
        make_product_extract("01-01"),
        make_product_extract("03-01", retail_price="40"),
        make_product_extract("04-01", retail_price=None),
    ]
    sales = [
        make_sale(1, day)
        for day in ("02-01 23:59", "02-02", "03-01", "03-28 23:59", "03-29")
    ]
    impact_df = report(queries.price_change_impact, *sales, product_extracts=extracts)
    assert collect_sorted(impact_df) == [
        (10, datetime(2024, 3, 1), 50, 40, 1, 2, 10, 20)
    ]


def test_abc_classes_change_exactly_at_80_and_95_percent(report):
    prices = {1: "5", 2: "40", 3: "40", 4: "15", 5: "-9", None: "70"}
    sales = [
        make_sale(1, "01-01", price, product_id=product_id)
        for product_id, price in prices.items()
    ]
    assert collect_sorted(report(queries.product_abc_classes, *sales)) == [
        (1, 5, 4, 1.0, "C"),
        (2, 40, 1, 0.4, "A"),
        (3, 40, 2, 0.8, "A"),
        (4, 15, 3, 0.95, "B"),
    ]


def test_cube_counts_distinct_orders_when_months_are_rolled_up(report):
    sales = [
        make_sale(1, "01-31", "30"),
        make_sale(1, "02-01", "30", order_id=1),
        make_sale(1, "02-02", "20.01"),
        make_sale(9, "02-02"),
    ]
    cube_df = report(
        queries.governed_metrics_cube, *sales, raw_users=[shop.user(1, country=None)]
    )
    assert collect_sorted(cube_df.filter("rolled_up in (0, 15)")) == [
        (0, JAN, "Search", None, "Men", 1, 1, 30, 10, 30, 0.3333),
        (0, FEB, "Search", None, "Men", 2, 2, 50.01, 10.01, 25.01, 0.2002),
        (15, None, None, None, None, 2, 3, 80.01, 20.01, 40.01, 0.2501),
    ]


def test_reconciliation_reports_only_first_mismatch_per_order(report):
    headers = {2: (2, 5), 3: (2, None), 4: (1, 1), 5: (1, 0)}
    orders = [
        shop.order(order_id, user_id, num_of_item=units)
        for order_id, (user_id, units) in headers.items()
    ]
    assert collect_sorted(
        report(
            quality.order_header_reconciliation,
            *[make_sale(1, "01-01")] * 4,
            raw_orders=orders * 2,
        )
    ) == [
        (1, "no_header", None, 1, 1),
        (2, "count_differs", 5, 1, 2),
        (3, "customer_differs", None, 1, 2),
        (5, "no_items", 0, 0, 1),
    ]
