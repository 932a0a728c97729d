"""Entry points that train and score each model on the raw tables in ``source_dir``.

Actual outcomes are returned alongside predictions where available, so each run is also a backtest.
If a ``warehouse`` is given, the item fact table is read from it instead of being recomputed.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.analytics.customers import purchase_profiles
from tillhouse.functions.dates import utc_literal
from tillhouse.functions.money import cast_decimals_to_double
from tillhouse.ml.categories import predict_categories
from tillhouse.ml.delivery import predict_delivery_hours
from tillhouse.ml.demand import forecast_units
from tillhouse.ml.recommendations import recommend
from tillhouse.ml.repeat_purchase import predict_repeat_purchase
from tillhouse.ml.returns import predict_return_risk
from tillhouse.ml.segments import assign_value_segments
from tillhouse.models.catalog import Models
from tillhouse.models.facts import ITEM_FACT
from tillhouse.sources.reader import Sources
from tillhouse.sources.schemas import USERS
from tillhouse.storage.warehouse import Warehouse


def return_risk_model(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: datetime = datetime(2024, 7, 1),
) -> DataFrame:
    """Predict the return probability of each item sold at or after ``cutoff``."""
    models = Models(Sources(spark, source_dir), warehouse)
    return predict_return_risk(
        models[ITEM_FACT], models["stg_products"], models["stg_customers"], cutoff
    )


def delivery_time_model(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: datetime = datetime(2024, 7, 1),
) -> DataFrame:
    """Predict the delivery time in hours of each item sold at or after ``cutoff``."""
    models = Models(Sources(spark, source_dir), warehouse)
    users = models.sources.with_undeclared(USERS)
    return predict_delivery_hours(
        models[ITEM_FACT], users, models["stg_distribution_centers"], cutoff
    )


def repeat_purchase_model(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: date = date(2024, 10, 1),
    horizon_days: int = 92,
) -> DataFrame:
    """Predict the probability that each existing customer buys again in the ``horizon_days`` starting at ``cutoff``."""
    return predict_repeat_purchase(
        Models(Sources(spark, source_dir), warehouse)[ITEM_FACT], cutoff, horizon_days
    )


def customer_value_segments(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    as_of: date = date(2025, 1, 1),
) -> DataFrame:
    """Cluster customers with purchases into five segments by recency, order frequency and spend (RFM)."""
    profiles = purchase_profiles(
        Models(Sources(spark, source_dir), warehouse)[ITEM_FACT], as_of
    )
    return cast_decimals_to_double(assign_value_segments(profiles))


def product_recommendations(
    spark: SparkSession, source_dir: str, cutoff: datetime = datetime(2024, 10, 1)
) -> DataFrame:
    """Recommend ten unpurchased products to each customer, training on all purchases before ``cutoff``."""
    items = Models(Sources(spark, source_dir))["stg_order_items"]
    return recommend(items.filter(col("item_created_at") < utc_literal(cutoff)))


def category_demand_forecast(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    first_day: date = date(2024, 10, 1),
) -> DataFrame:
    """Forecast daily unit sales per category for the four weeks starting on ``first_day``."""
    return forecast_units(
        Models(Sources(spark, source_dir), warehouse)[ITEM_FACT], first_day
    )


def product_category_imputation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each product's category, for imputing missing values and flagging likely mislabelled products."""
    return predict_categories(Models(Sources(spark, source_dir))["stg_products"])
