"""Tests for each ML model's holdout accuracy and for target leakage."""

import re
from collections import Counter, defaultdict
from datetime import date
from itertools import islice

import numpy
import pandas
import pytest

from tests import shop
from tests.support import (
    assert_matches_sql,
    fetch_rows,
    get_physical_plan,
    collect_sorted,
)
from tillhouse.ml import queries, repeat_purchase
from tillhouse.ml.features import with_out_of_fold_sums
from tillhouse.ml.recommendations import recommend
from tillhouse.operators.frames import create_local_df
from tillhouse.statements import render_statement

FACTS_SQL = f"({render_statement('item_facts')})"
MODELS = [
    queries.return_risk_model,
    queries.delivery_time_model,
    queries.repeat_purchase_model,
    queries.customer_value_segments,
    queries.product_recommendations,
    queries.category_demand_forecast,
    queries.product_category_imputation,
]


def table(df) -> pandas.DataFrame:
    return df.toArrow().to_pandas()


def area_under_roc(labels: pandas.Series, scores: pandas.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def fetch_sold_item_keys(source_dir, condition):
    sql = f"SELECT order_item_key, min(item_created_at) AS sold_at FROM {FACTS_SQL} GROUP BY ALL HAVING {condition}"
    return {key for key, _ in fetch_rows(source_dir, sql)}


def test_return_risk_meets_holdout_auc_and_calibration_thresholds(spark, data_dir):
    scored = table(queries.return_risk_model(spark, data_dir("0.01")))
    assert sorted(scored.order_item_key) == sorted(
        fetch_sold_item_keys(data_dir("0.01"), "sold_at >= '2024-07-01'")
    )
    assert scored.return_probability.between(0, 1).all()

    matured = scored[
        scored.order_item_key.isin(
            fetch_sold_item_keys(data_dir("0.01"), "sold_at < '2024-11-01'")
        )
    ]
    assert area_under_roc(matured.was_returned, matured.return_probability) >= 0.63
    assert matured.return_probability.mean() == pytest.approx(
        matured.was_returned.mean(), abs=0.04
    )


def test_delivery_time_model_beats_training_median_baseline(spark, data_dir):
    hours_sql = f"""SELECT order_item_key, min(item_created_at) AS sold_at,
        date_diff('microsecond', sold_at, min(delivered_at)) / 3.6e9 AS hours
        FROM {FACTS_SQL} GROUP BY 1 HAVING hours > 0"""
    actual = pandas.DataFrame(
        fetch_rows(data_dir("0.01"), hours_sql),
        columns=["order_item_key", "sold_at", "hours"],
    )
    scored = table(queries.delivery_time_model(spark, data_dir("0.01")))
    assert sorted(scored.order_item_key) == sorted(
        fetch_sold_item_keys(data_dir("0.01"), "sold_at >= '2024-07-01'")
    )
    assert (scored.predicted_hours > 0).all()

    matured = scored.merge(actual[actual.sold_at < "2024-12-01"])
    median = actual.hours[actual.sold_at < "2024-07-01"].median()
    assert numpy.allclose(matured.actual_hours, matured.hours)
    assert (matured.predicted_hours - matured.hours).abs().mean() <= 0.7 * (
        median - matured.hours
    ).abs().mean()


def test_repeat_purchase_meets_holdout_auc_and_calibration_thresholds(spark, data_dir):
    scored_df = queries.repeat_purchase_model(spark, data_dir("0.01"))
    expected_sql = f"""SELECT customer_key, count(DISTINCT order_key) FILTER (order_date < '2024-10-01') AS past_orders,
        bool_or(order_date BETWEEN '2024-10-01' AND '2024-12-31') AS bought_again
        FROM {FACTS_SQL} WHERE customer_key NOTNULL GROUP BY ALL HAVING past_orders > 0"""
    assert_matches_sql(
        scored_df.drop("buy_probability"), data_dir("0.01"), expected_sql
    )
    customers = table(scored_df)
    assert area_under_roc(customers.bought_again, customers.buy_probability) >= 0.76
    assert customers.buy_probability.mean() == pytest.approx(
        customers.bought_again.mean(), abs=0.08
    )


def test_order_aggregation_partition_count_scales_with_sales(spark, monkeypatch):
    plans, advance = [], repeat_purchase.advance
    monkeypatch.setattr(
        repeat_purchase,
        "advance",
        lambda previous, df: plans.append(get_physical_plan(df))
        or advance(previous, df),
    )
    monkeypatch.setattr(repeat_purchase, "SALES_PER_TASK", 10)
    num_tasks = spark.sparkContext.defaultParallelism + 5
    facts_df = spark.range(10 * num_tasks).selectExpr(
        "1 as customer_key", "id as order_key", "date'2024-01-01' as order_date"
    )
    scored_df = repeat_purchase.predict_repeat_purchase(facts_df, date(2024, 10, 1), 92)
    assert collect_sorted(scored_df, "past_orders", "bought_again") == [
        (10 * num_tasks, False)
    ]
    assert re.search(rf"hashpartitioning\(.*order_key#\w+, {num_tasks}\)", plans[0])


@pytest.mark.parametrize("scale", ["0.001", "0.01"])
def test_segments_have_low_inertia_and_are_numbered_by_spend(spark, data_dir, scale):
    segments_df = queries.customer_value_segments(spark, data_dir(scale))
    assert_matches_sql(
        segments_df.drop("segment"),
        data_dir(scale),
        render_statement("purchase_profiles"),
    )
    customers = table(segments_df)
    log_features = numpy.log1p(
        customers[["recency_days", "order_count", "spend"]].clip(lower=0)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(customers.segment).mean()
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert list(customers.groupby("segment").spend.mean().sort_values().index) == [
        1,
        2,
        3,
        4,
        5,
    ]
    assert (
        sq_distances[customers.index, customers.segment - 1].sum()
        <= 0.33 * (scaled_features.to_numpy() ** 2).sum()
    )
    assert (sq_distances.argmin(axis=1) + 1 == customers.segment).mean() >= 0.95


def test_recommendations_beat_best_seller_baseline(spark, data_dir):
    owned = defaultdict(set)
    bought_later = defaultdict(set)
    recommended = defaultdict(list)
    purchases_sql = (
        "SELECT user_id, product_id, created_at < '2024-10-01' FROM raw_order_items"
    )
    for customer, product, is_history in fetch_rows(data_dir("0.1"), purchases_sql):
        if None not in (customer, product, is_history):
            (owned if is_history else bought_later)[customer].add(product)
    ranked = table(queries.product_recommendations(spark, data_dir("0.1"))).sort_values(
        ["customer_key", "list_rank"]
    )
    for customer, product in zip(ranked.customer_key, ranked.product_key):
        recommended[customer].append(product)

    assert list(ranked.list_rank) == list(range(1, 11)) * len(owned)
    assert not (ranked.groupby("customer_key").score.diff() > 0).any()
    assert all(
        len(set(recommended[customer]) - products) == 10
        for customer, products in owned.items()
    )

    buyer_counts = Counter(
        product for products in owned.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = baseline_hits = 0
    for customer in owned.keys() & bought_later.keys():
        baseline_products = islice(
            (product for product in best_sellers if product not in owned[customer]), 10
        )
        baseline_hits += not bought_later[customer].isdisjoint(baseline_products)
        hits += not bought_later[customer].isdisjoint(recommended[customer])
    assert hits >= 1.05 * baseline_hits


def test_recommends_remaining_products_when_customer_owns_nearly_all(spark):
    purchases = [
        *((1, product) for product in range(2_500)),
        *((2, product) for product in range(2_498, 2_503)),
    ]
    recommendations = table(
        recommend(
            create_local_df(spark, purchases, "customer_key bigint, product_key bigint")
        )
    )
    assert set(recommendations.product_key[recommendations.customer_key == 1]) == {
        2_500,
        2_501,
        2_502,
    }
    assert (recommendations.customer_key == 2).sum() == 10


def test_demand_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    daily_sql = f"""SELECT category, order_date, count(*) FROM {FACTS_SQL}
        WHERE category NOTNULL AND order_date NOTNULL GROUP BY ALL"""
    units = Counter(
        {
            (category, day): count
            for category, day, count in fetch_rows(data_dir("0.01"), daily_sql)
        }
    )
    last_week = {
        (c, day.weekday()): n
        for (c, day), n in units.items()
        if "2024-09-24" <= str(day) <= "2024-09-30"
    }
    forecast = queries.category_demand_forecast(spark, data_dir("0.01")).collect()

    assert len(forecast) == 28 * len(
        {category for category, day in units if str(day) < "2024-10-01"}
    )
    assert all(
        actual == units[category, day] and predicted >= 0
        for category, day, actual, predicted in forecast
    )
    error = sum(abs(predicted - actual) for *_, actual, predicted in forecast)
    assert error <= 0.95 * sum(
        abs(last_week.get((c, day.weekday()), 0) - actual)
        for c, day, actual, _ in forecast
    )


def test_category_imputation_recovers_known_categories(spark, data_dir):
    predictions_df = queries.product_category_imputation(spark, data_dir("0.01"))
    expected_sql = "SELECT id AS product_key, min(category) AS known_category FROM raw_products GROUP BY ALL"
    assert_matches_sql(
        predictions_df.drop("predicted_category"), data_dir("0.01"), expected_sql
    )
    products = table(predictions_df)
    labelled = products.dropna(subset="known_category")
    assert products.predicted_category.isin(set(labelled.known_category)).all()
    assert (labelled.predicted_category == labelled.known_category).mean() >= 0.7


def test_category_imputation_excludes_own_label(spark, sources_of):
    jeans = [shop.product(product_id) for product_id in range(10)]
    only_cape = shop.product(10, name="Velvet Cape", category="Capes")
    blank_product = {"id": 11}
    sources = sources_of(raw_products=[*jeans, only_cape, only_cape, blank_product])
    predictions_df = queries.product_category_imputation(spark, sources.location)
    assert collect_sorted(predictions_df, "predicted_category") == [("Jeans",)] * 12


@pytest.mark.parametrize(
    ("query", "cutoff", "outcome"),
    [
        (queries.return_risk_model, "2024-07-01", "was_returned"),
        (queries.delivery_time_model, "2024-07-01", "actual_hours"),
        (queries.repeat_purchase_model, "2024-10-01", "bought_again"),
        (queries.category_demand_forecast, "2024-10-01", "actual_units"),
        (queries.product_recommendations, "2024-10-01", None),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_post_cutoff_outcomes_do_not_leak_into_predictions(
    spark, sources_of, query, cutoff, outcome
):
    tables = shop.messy()
    items = list(
        {
            row["id"]: row for row in tables["raw_order_items"] if row["created_at"]
        }.values()
    )
    past = [row for row in items if str(row["created_at"]) < cutoff]
    future = [row for row in items if str(row["created_at"]) >= cutoff]
    overrides = {
        "status": "Returned",
        "shipped_at": None,
        "delivered_at": "2026-01-01",
        "returned_at": "2026-01-02",
    }
    altered_future = (
        [row | overrides for row in future] if cutoff == "2024-07-01" else []
    )

    def predict(rows):
        return collect_sorted(
            query(
                spark, sources_of(**tables | {"raw_order_items": rows}).location
            ).drop(outcome or "")
        )

    original = predict(past + future)
    altered = predict(past + altered_future)
    assert original and [row[:-1] for row in original] == [row[:-1] for row in altered]
    assert [row[-1] for row in original] == pytest.approx([row[-1] for row in altered])


@pytest.mark.parametrize("query", MODELS, ids=lambda query: query.__name__)
def test_models_handle_empty_and_minimal_input(spark, sources_of, empty_dir, query):
    assert query(spark, empty_dir).count() == 0
    null_key_item = shop.item(2, user_id=None, product_id=None, created_at="2024-08-01")
    items = [shop.item(1, delivered_at="2024-01-08"), null_key_item]
    rows = query(
        spark,
        sources_of(**shop.make_clean_tables() | {"raw_order_items": items}).location,
    ).collect()
    assert all(row[-1] is not None and row[-1] == row[-1] for row in rows)


def test_out_of_fold_sums_exclude_own_fold_at_every_level(spark):
    rows = [
        (1, 10, "a", 0, 1),
        (2, 10, "a", 1, 2),
        (3, 11, "a", 1, 4),
        (4, 12, "a", None, 8),
    ]
    rows += [(5, 13, None, 0, 16), (6, 13, None, 2, 32), (7, None, None, 3, 64)]
    items_df = create_local_df(
        spark, rows, "id int, product int, brand string, fold int, units int"
    )
    sums_df = with_out_of_fold_sums(
        items_df, items_df, "product", ["units"], coarser=["brand"]
    )
    expected = [
        (1, 2, 6),
        (2, 1, 1),
        (3, 0, 1),
        (4, 0, 7),
        (5, 32, 0),
        (6, 16, 0),
        (7, 0, 0),
    ]
    assert collect_sorted(sums_df, "id", "product_units", "brand_units") == expected
