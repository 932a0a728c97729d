"""Tests for reports with no SQL equivalent, and for report code paths that small datasets don't exercise."""

from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import pytest

from tests import shop
from tests.support import (
    assert_matches_sql,
    brute_force_page_rank,
    fetch_rows,
    sort_rows,
    collect_sorted,
)
from tillhouse import Models, Sources
from tillhouse.analytics import baskets, identity, queries, sketches
from tillhouse.analytics.request_table import evaluate_request_table
from tillhouse.analytics.semantic import MetricRequest, evaluate_request
from tillhouse.models.marts import SEGMENT, SEGMENT_METRICS
from tillhouse.plans.item_fact import load_item_fact
from tillhouse.sources.schemas import METRIC_REQUESTS, USERS
from tillhouse.statements import render_statement


def test_copurchase_rank_matches_brute_force_page_rank(spark, messy_dir):
    baskets_sql = """SELECT list(DISTINCT product_id) FROM raw_order_items
        WHERE product_id NOTNULL AND order_id NOTNULL GROUP BY order_id"""
    weights = Counter(
        pair
        for (basket,) in fetch_rows(messy_dir, baskets_sql)
        for pair in combinations(sorted(basket), 2)
    )
    ranked_rows = queries.product_copurchase_rank(spark, messy_dir).collect()
    scores = {row.product_key: row.score for row in ranked_rows}
    assert scores == pytest.approx(brute_force_page_rank(weights, 20), rel=1e-10)
    assert {row.product_key: row.neighbour_count for row in ranked_rows} == Counter(
        p for pair in weights for p in pair
    )


def test_resubmission_requires_equal_quantities_within_ten_minutes(sources_of):
    orders = {
        1: ("10:00", [7, 7, 8]),
        2: ("10:10", [8, 7, 7]),
        3: ("10:11", [7, 8, 8]),
        4: ("10:20:01", [7, 7, 8]),
    }
    items = [
        shop.item(
            order_id * 10 + index,
            order_id,
            product_id=product_id,
            created_at=f"2024-01-05 {time}",
        )
        for order_id, (time, products) in orders.items()
        for index, product_id in enumerate(products)
    ]
    resubmitted_df = baskets.find_resubmitted_orders(
        Models(sources_of(raw_order_items=items + items[:1]))["stg_order_items"]
    )
    assert collect_sorted(
        resubmitted_df, "order_key", "previous_order_key", "units"
    ) == [(2, 1, 3)]


def test_identity_resolution_ignores_placeholders_and_respects_field_boundaries(
    sources_of,
):
    # All names and addresses are synthetic.
    address = {"street_address": "1 Elm Way", "postal_code": "007"}
    users = [
        shop.user(1, email="ÄNNE@mail.example "),
        shop.user(
            2, email="änne@mail.example", first_name="Änne", last_name="Vey", **address
        ),
        shop.user(
            3, email="none@mail.example", first_name=" änne", last_name="VEY", **address
        ),
        shop.user(
            4, email="None@mail.example", first_name="Änn", last_name="eVey", **address
        ),
        shop.user(5, email="änne@mail.example\t"),
    ]
    identities_df = identity.resolve_identities(
        sources_of(raw_users=users).with_undeclared(USERS)
    )
    assert collect_sorted(identities_df) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
        (5, 5, 1),
    ]


def test_report_reads_stored_fact_table_when_given_a_warehouse(
    spark, sources_of, warehouse
):
    load_item_fact(sources_of(**shop.make_clean_tables()), warehouse)
    bridge_df = queries.net_revenue_bridge(spark, sources_of().location, warehouse)
    assert collect_sorted(bridge_df, "net_revenue") == [(50,), (100,)]


def test_metric_requests_match_marts_and_apply_filters(spark, messy_dir):
    models = Models(Sources(spark, messy_dir))
    segments_df = evaluate_request(models, MetricRequest(SEGMENT_METRICS, SEGMENT))
    assert collect_sorted(segments_df) == collect_sorted(
        models["mart_revenue_by_segment"]
    )

    filters = {"category": ["Socks", None], "brand": [None]}
    request = MetricRequest(
        ["units_sold"], [], "day", filters, date(2024, 2, 29), date(2024, 7, 1)
    )
    expected_sql = f"""SELECT order_date, count(*) FROM ({render_statement("item_facts")})
        WHERE coalesce(category, 'Socks') = 'Socks' AND order_date BETWEEN '2024-02-29' AND '2024-07-01' GROUP BY ALL"""
    assert collect_sorted(evaluate_request(models, request)) == sort_rows(
        fetch_rows(messy_dir, expected_sql)
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ([],),
        (["profit"],),
        (["units_sold"], ["colour"]),
        (["units_sold"], [], "decade"),
    ],
)
def test_rejects_invalid_metric_request(sources_of, arguments):
    with pytest.raises(ValueError):
        evaluate_request(Models(sources_of()), MetricRequest(*arguments))


def test_request_table_returns_results_or_reason_for_every_request(sources_of):
    requests = [
        shop.request(1),
        shop.request(2, group_by=["country", "country"]),
        shop.request(3, ("category", "Socks"), ("category", None), time_grain="month"),
        shop.request(
            4,
            ("category", "Jeans"),
            ("country", "DE"),
            first_day="2024-02-10",
            last_day="2024-02-10",
        ),
        shop.request(
            5, ("category", "jeans"), ("category", "Kids' Corner"), group_by=[]
        ),
        shop.request(6, time_grain="fortnight"),
        shop.request(7, ("colour", "red")),
        shop.request(8, group_by=[None]),
        shop.request(9, first_day="2024-02-10", last_day="2024-02-09"),
    ]
    tables = shop.make_clean_tables()
    tables["raw_order_items"].append(shop.item(4, user_id=99, product_id=77))
    models = Models(sources_of(**tables, metric_requests=requests))
    result_df = evaluate_request_table(models, models[METRIC_REQUESTS], per_pass=2)
    assert collect_sorted(
        result_df,
        "request_id",
        "status",
        "period",
        "country",
        "order_count",
        "total_revenue",
    ) == [
        (1, "answered", None, None, 2, 200),
        (2, "answered", None, "DE", 1, 50),
        (2, "answered", None, "US", 1, 100),
        (3, "answered", date(2024, 1, 1), None, 1, 100),
        (4, "answered", None, None, 1, 50),
        (5, "no_sales", None, None, None, None),
        (6, "unknown_grain", None, None, None, None),
        (7, "unknown_dimension", None, None, None, None),
        (8, "unknown_dimension", None, None, None, None),
        (9, "reversed_days", None, None, None, None),
    ]


def test_small_sketches_are_exact_at_every_grain(spark, messy_dir):
    facts_sql = f"(SELECT *, date_trunc('month', order_date)::DATE AS month FROM ({render_statement('item_facts')}))"
    cube_sql = f"""SELECT ['month_category', 'month', 'category', 'all'][grouping(month, category) + 1] AS grain,
        month, category, count(*) AS units, count(DISTINCT customer_key) AS approx_buyers
        FROM {facts_sql} WHERE customer_key NOTNULL AND order_date NOTNULL GROUP BY CUBE (month, category)"""
    assert_matches_sql(
        queries.approx_distinct_buyers(spark, messy_dir), messy_dir, cube_sql
    )

    buyers = defaultdict(set)
    for category, customer in fetch_rows(
        messy_dir, f"SELECT category, customer_key FROM {facts_sql}"
    ):
        if None not in (category, customer):
            buyers[category].add(customer)
    category_pairs = combinations(sorted(buyers), 2)
    expected_overlaps = [
        (a, b, len(buyers[a] | buyers[b]), len(buyers[a] & buyers[b]))
        for a, b in category_pairs
    ]
    assert (
        collect_sorted(queries.approx_category_buyer_overlap(spark, messy_dir))
        == expected_overlaps
    )


def test_large_sketches_are_within_tolerance_and_ignore_duplicates_and_row_order(spark):
    facts_df = spark.range(400_000).selectExpr(
        "id % 300000 as customer_key",
        "if(id < 200000, 'A', 'B') as category",
        "date '2024-01-01' as order_date",
    )
    duplicated_df = facts_df.union(facts_df).repartition(5)
    buyers_df, recomputed_df = (
        sketches.estimate_distinct_buyers(sketches.buyer_sketches(df)).drop("units")
        for df in (facts_df, duplicated_df)
    )
    assert collect_sorted(buyers_df) == collect_sorted(recomputed_df)
    for row in buyers_df.collect():
        assert row.approx_buyers == pytest.approx(
            200_000 if row.category else 300_000, rel=0.05
        )

    (overlap,) = collect_sorted(sketches.estimate_buyer_overlap(facts_df))
    assert overlap == (
        "A",
        "B",
        pytest.approx(300_000, abs=15_000),
        pytest.approx(100_000, abs=15_000),
    )
    assert collect_sorted(sketches.estimate_buyer_overlap(duplicated_df)) == [overlap]


def test_order_value_quantiles_are_within_rank_error(spark, data_dir):
    monthly_values_sql = f"""SELECT date_trunc('month', order_date)::DATE, list(total_revenue ORDER BY total_revenue)
        FROM ({render_statement("fct_orders")}) WHERE order_date NOTNULL AND total_revenue NOTNULL GROUP BY ALL"""
    values_by_month = dict(fetch_rows(data_dir("0.1"), monthly_values_sql))
    quantiles = queries.approx_order_value_quantiles(spark, data_dir("0.1")).collect()
    assert len(quantiles) == 5 * len(values_by_month)
    for month, percentile, order_count, value in quantiles:
        values = values_by_month[month]
        min_rank = values.index(value) + 1
        tolerance = 0.005 * len(values) + 1
        assert order_count == len(values)
        assert (
            min_rank - tolerance
            <= percentile / 100 * len(values)
            <= min_rank + values.count(value) - 1 + tolerance
        )
