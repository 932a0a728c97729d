"""Predefined reports on the raw tables in ``source_dir``.

Given a ``warehouse``, a report reads the facts and dimensions stored there. Models that aren't
materialized are computed from the sources on the fly.
"""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import (
    baskets,
    customers,
    identity,
    pricing,
    products,
    request_table,
    revenue,
    semantic,
    sketches,
)
from tillhouse.functions.dates import month_of
from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.models.catalog import Models
from tillhouse.models.marts import with_segment
from tillhouse.models.snapshots import build_product_history
from tillhouse.models.staging import stage_products
from tillhouse.sources.reader import Sources
from tillhouse.sources.schemas import (
    METRIC_REQUESTS,
    ORDER_ITEMS,
    PRODUCT_EXTRACTS,
    USERS,
)
from tillhouse.storage.changes import Replace
from tillhouse.storage.warehouse import Warehouse

YEAR_END = date(2025, 1, 1)


def governed_metrics_cube(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build a cube of revenue, margin and average order value over month, channel, country and department."""
    models = _load_models(spark, source_dir, warehouse)
    facts = with_segment(models["fct_order_items"], models["dim_customers"]).withColumn(
        "month", month_of("order_date")
    )
    return cast_decimals_to_double(
        semantic.build_metrics_cube(
            facts, ("month", "traffic_source", "country", "department")
        )
    )


def governed_metric_requests(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    requests: Mapping[str, semantic.MetricRequest] = semantic.PREDEFINED_REQUESTS,
) -> DataFrame:
    """Evaluate named metric requests, returning one row per period, slice and metric."""
    return semantic.evaluate_requests(
        _load_models(spark, source_dir, warehouse), requests
    )


def submitted_metric_requests(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the finance metrics for each request in the request table, or the reason it cannot be evaluated."""
    models = _load_models(spark, source_dir, warehouse)
    return cast_decimals_to_double(
        request_table.evaluate_request_table(models, models[METRIC_REQUESTS])
    )


def daily_revenue_trend(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return gap-filled daily orders, units and revenue, with trailing and year-to-date totals."""
    return cast_decimals_to_double(
        revenue.compute_daily_trend(_load_item_facts(spark, source_dir, warehouse))
    )


def monthly_category_growth(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compare each category's monthly revenue month over month, year over year and with its department."""
    return cast_decimals_to_double(
        revenue.compute_category_growth(_load_item_facts(spark, source_dir, warehouse))
    )


def net_revenue_bridge(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reconcile the marts' gross revenue to net revenue by deducting cancelled and returned units."""
    return cast_decimals_to_double(
        revenue.compute_gross_to_net(_load_item_facts(spark, source_dir, warehouse))
    )


def price_volume_bridge(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    year: int = 2024,
) -> DataFrame:
    """Decompose each category's year-over-year revenue change into price, volume, new and lost product effects."""
    return cast_decimals_to_double(
        revenue.compute_price_volume_effects(
            _load_item_facts(spark, source_dir, warehouse), year - 1, year
        )
    )


def top_products_per_category(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    count: int = 10,
) -> DataFrame:
    """Return the top ``count`` products by revenue within each department and category."""
    return cast_decimals_to_double(
        products.get_best_sellers(_load_item_facts(spark, source_dir, warehouse), count)
    )


def product_abc_classes(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Classify products as A, B or C by cumulative share of revenue."""
    return cast_decimals_to_double(
        products.assign_abc_classes(_load_item_facts(spark, source_dir, warehouse))
    )


def sales_at_product_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each order item with its product's category and list price as of the time of sale."""
    models = _load_models(spark, source_dir)
    history = build_product_history(models[PRODUCT_EXTRACTS])
    return cast_decimals_to_double(
        pricing.join_product_versions(models["stg_order_items"], history)
    )


def margin_at_historic_cost(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return monthly margin at point-in-time cost and its difference from margin at current cost."""
    models = _load_models(spark, source_dir, warehouse)
    extracts = stage_products(models[PRODUCT_EXTRACTS])
    return cast_decimals_to_double(
        pricing.restate_margin(models["fct_order_items"], extracts)
    )


def price_change_impact(
    spark: SparkSession, source_dir: str, span: timedelta = timedelta(weeks=4)
) -> DataFrame:
    """Compare each product's sales before and after every list price change."""
    models = _load_models(spark, source_dir)
    history = build_product_history(models[PRODUCT_EXTRACTS])
    return cast_decimals_to_double(
        pricing.compare_sales_around_price_changes(
            models["stg_order_items"], history, span
        )
    )


def basket_product_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return product pairs bought together at least twice, with support, confidence and lift."""
    return baskets.compute_product_pair_metrics(
        _load_models(spark, source_dir)["stg_order_items"]
    )


def product_copurchase_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score products by their centrality in the co-purchase graph."""
    return baskets.compute_copurchase_rank(
        _load_models(spark, source_dir)["stg_order_items"]
    )


def frequent_category_sets(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Find all frequent itemsets of categories bought in the same order."""
    return baskets.find_frequent_category_sets(
        _load_item_facts(spark, source_dir, warehouse)
    )


def double_submitted_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate orders that inflate revenue by repeating the same customer's basket within ten minutes."""
    return baskets.find_resubmitted_orders(
        _load_models(spark, source_dir)["stg_order_items"]
    )


def customer_rfm_scores(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    as_of: date = YEAR_END,
) -> DataFrame:
    """Score each customer with a purchase from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return cast_decimals_to_double(
        customers.compute_rfm_scores(
            _load_item_facts(spark, source_dir, warehouse), as_of
        )
    )


def cohort_retention(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return monthly retention and cumulative value per customer for each first-purchase cohort."""
    return cast_decimals_to_double(
        customers.compute_cohort_metrics(_load_item_facts(spark, source_dir, warehouse))
    )


def channel_conversion_value(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return 30-day conversion and 90-day revenue per channel and sign-up month."""
    models = _load_models(spark, source_dir, warehouse)
    return cast_decimals_to_double(
        customers.compute_signup_conversion(
            models["fct_order_items"], models["dim_customers"]
        )
    )


def customer_order_sequence(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Number each customer's orders chronologically, with days since the previous one and running lifetime value."""
    return cast_decimals_to_double(
        customers.build_order_sequence(_load_item_facts(spark, source_dir, warehouse))
    )


def customer_growth_accounting(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count new, retained, reactivated and lapsed customers per month, with new and returning revenue."""
    return cast_decimals_to_double(
        customers.compute_growth_accounting(
            _load_item_facts(spark, source_dir, warehouse)
        )
    )


def rolling_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return exact distinct buyer counts per day and over the trailing 7, 30 and 365 days."""
    return customers.count_rolling_buyers(_load_models(spark, source_dir)["stg_orders"])


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster accounts that belong to one person by transitive matches on email or on name and address."""
    return identity.resolve_identities(
        Sources(spark, source_dir).with_undeclared(USERS)
    )


def approx_distinct_buyers(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store one buyer sketch per month and category, then estimate every rollup level from the sketches alone."""
    warehouse = warehouse or Warehouse.temporary(spark)
    warehouse.commit(
        Replace(
            "buyer_sketches",
            sketches.buyer_sketches(_load_item_facts(spark, source_dir, warehouse)),
        )
    )
    return sketches.estimate_distinct_buyers(warehouse.read("buyer_sketches"))


def approx_order_value_quantiles(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate monthly order value quantiles to show the distribution behind the mart's average."""
    return sketches.estimate_order_value_quantiles(
        _load_models(spark, source_dir, warehouse)["fct_orders"]
    )


def approx_heavy_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find heavy hitters: customer, product and order keys that account for at least 1% of order item rows."""
    return sketches.find_heavy_hitters(
        Sources(spark, source_dir).table(ORDER_ITEMS),
        ("user_id", "product_id", "order_id"),
    )


def approx_category_buyer_overlap(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate the buyer overlap between each pair of categories, for cross-selling."""
    return sketches.estimate_buyer_overlap(
        _load_item_facts(spark, source_dir, warehouse)
    )


def _load_models(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> Models:
    return Models(Sources(spark, source_dir), warehouse)


def _load_item_facts(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    return _load_models(spark, source_dir, warehouse)["fct_order_items"]
