"""Tests for the star schema models, using a small dataset with hand-computed expected results."""

from datetime import date
from decimal import Decimal

import pytest

from tests import shop
from tests.support import collect_sorted
from tillhouse import Models, Sources
from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.models import queries
from tillhouse.models.catalog import STAGING, parents, with_ancestors


@pytest.fixture(scope="module")
def models(spark, tmp_path_factory):
    return Models(
        Sources(spark, shop.write(tmp_path_factory.mktemp("flawed"), **shop.flawed()))
    )


def values(models, model_name, *columns):
    return collect_sorted(cast_decimals_to_double(models[model_name]), *columns)


def january(day):
    return date(2024, 1, day)


def test_item_fact_drops_orphans_and_keeps_unknown_products(models):
    assert values(
        models,
        "fct_order_items",
        "order_item_key",
        "gross_margin",
        "is_returned",
        "order_date",
    ) == [
        (1, 30.0, False, january(5)),
        (2, None, True, january(6)),
        (3, 25.01, False, january(7)),
        (4, -2.0, False, january(8)),
        (5, None, False, january(8)),
        (7, 5.0, False, january(8)),
    ]


def test_lifetime_totals_include_orphan_items(models):
    assert values(models, "int_customer_orders") == [
        (1, 2, 3, 90.0, january(5), january(12)),
        (2, 1, 1, 45.01, january(7), january(7)),
        (3, 1, 2, 0.0, january(8), january(8)),
        (99, 1, 1, 25.0, january(8), january(8)),
    ]


def test_customer_without_items_has_null_measures(models):
    assert values(models, "dim_customers", "customer_key", "lifetime_units") == [
        (1, 3),
        (2, 1),
        (3, 2),
        (4, None),
    ]


def test_product_keeps_unmatched_distribution_center_key(models):
    columns = (
        "product_key",
        "list_margin",
        "distribution_center_key",
        "distribution_center_name",
    )
    assert values(models, "dim_products", *columns) == [
        (10, 30.0, 1, "North"),
        (11, None, 9, None),
        (12, -2.0, 1, "North"),
    ]


def test_date_spine_fills_gaps_in_date_dimension(models):
    assert values(models, "dim_dates", "day_of_month") == [
        (5,),
        (6,),
        (7,),
        (8,),
        (9,),
        (10,),
        (12,),
    ]
    weekend_df = models["dim_dates"].filter("is_weekend")
    assert collect_sorted(weekend_df, "day_of_month", "day_name", "day_of_week") == [
        (6, "Sat", 7),
        (7, "Sun", 1),
    ]
    assert collect_sorted(
        models["dim_date_spine"].filter("not is_observed"), "date_key"
    ) == [(january(11),)]


def test_order_without_items_has_null_measures(models):
    columns = (
        "order_key",
        "item_count",
        "total_revenue",
        "total_gross_margin",
        "returned_item_count",
    )
    assert values(models, "fct_orders", *columns) == [
        (100, 2, 80.0, 30.0, 1),
        (101, 1, 45.01, 25.01, 0),
        (102, 2, 0.0, -2.0, 0),
        (103, None, None, None, None),
        (104, 1, 25.0, 5.0, 0),
    ]


def test_segment_mart_drops_unknown_customers_and_rounds_half_up(models):
    assert values(models, "mart_revenue_by_segment") == [
        ("Email", None, 1, 2, 0.0, -2.0, 0.0),
        ("Search", "US", 2, 3, 125.01, 55.01, 62.51),
    ]


def test_category_mart_computes_ratio_of_sums(models):
    assert values(models, "mart_product_category_margin") == [
        ("Men", "Jeans", 4, 150.01, 60.01, 0.4, 1, 0.25),
        ("Women", "Socks", 1, 0.0, -2.0, None, 0, 0.0),
        (None, None, 1, None, None, None, 0, 0.0),
    ]


def test_duplicate_orders_and_products_fan_out_items(sources_of):
    duplicates = {
        "raw_orders": [shop.order(100)] * 2,
        "raw_products": [shop.product(10)] * 3,
    }
    fanout_models = Models(sources_of(raw_order_items=[shop.item(1)], **duplicates))
    assert fanout_models["fct_order_items"].count() == 6
    assert (
        collect_sorted(fanout_models["fct_orders"], "item_count", "total_revenue")
        == [(6, Decimal(300))] * 2
    )


def test_staging_creates_view_and_dimension_overwrites_table(
    spark, models, sources_of, warehouse
):
    queries.stg_orders(spark, models.sources.location)
    assert (
        spark.sql(
            "select count(*) from stg_orders where order_status = 'Lost'"
        ).first()[0]
        == 1
    )

    queries.dim_products(spark, models.sources.location, warehouse)
    queries.dim_products(
        spark, sources_of(raw_products=[shop.product(5)]).location, warehouse
    )
    assert warehouse.tables() == ["dim_products"]
    assert collect_sorted(
        Models(models.sources, warehouse)["dim_products"], "product_key"
    ) == [(5,)]


def test_lineage():
    assert (
        parents("fct_orders")
        == parents("fct_order_items")
        == set(STAGING) - {"stg_customers"}
    )
    assert with_ancestors("snap_products") == {"snap_products", "stg_products"}
    with pytest.raises(ValueError, match="Unknown model"):
        with_ancestors("mart_of_nothing")
