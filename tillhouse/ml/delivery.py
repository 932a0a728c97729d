"""Predict an item's delivery time at the time of sale."""

from datetime import datetime

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from tillhouse.analytics.fulfillment import CENTER, center_sites, customer_homes
from tillhouse.functions.dates import hours_between, utc_literal
from tillhouse.functions.geo import great_circle_km
from tillhouse.ml.features import get_sold_items
from tillhouse.operators.joins import lookup_join
from tillhouse.storage.scratch import materialize

DEFAULT_DELIVERY_HOURS = 120.0


def predict_delivery_hours(
    facts: DataFrame, users: DataFrame, centers: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on items sold before ``cutoff`` and predict delivery hours for items sold at or after it.

    Delivery time is modeled as a handling time per center plus a time per kilometer. If the distance is unknown,
    the center's typical transit time is used instead. The model is fitted by least squares in a single pass.
    """
    items_with_homes = lookup_join(
        get_sold_items(facts), customer_homes(users), "customer_key", "left"
    )
    km = great_circle_km(col("site"), col("home"))
    hours = hours_between(col("sold_at"), col("delivered_at"))
    center = coalesce(col(CENTER).cast("string"), lit("unknown"))
    items = materialize(
        items_with_homes.join(center_sites(centers), CENTER, "left").select(
            "order_item_key",
            (col("sold_at") < utc_literal(cutoff)).alias("is_training"),
            when(hours > 0, hours).alias("actual_hours"),
            center.alias("center"),
            km.alias("km"),
            when(km.isNull(), center).alias("center_without_km"),
        )
    )
    hasher = FeatureHasher(
        inputCols=["center", "km", "center_without_km"],
        outputCol="features",
        numFeatures=512,
    )
    training_df = items.filter("is_training and actual_hours is not null")
    scoring_df = items.filter("not is_training")

    quantiles = training_df.approxQuantile("actual_hours", [0.005, 0.5], 0.001)
    if not quantiles:
        return scoring_df.select(
            "order_item_key",
            "actual_hours",
            lit(DEFAULT_DELIVERY_HOURS).alias("predicted_hours"),
        )
    lower_bound, median = quantiles

    examples = hasher.transform(training_df).withColumn(
        "weight", _outlier_weight(median)
    )
    model = LinearRegression(
        labelCol="actual_hours", weightCol="weight", solver="normal", regParam=1e-2
    ).fit(examples)
    prediction = greatest("prediction", lit(lower_bound)).alias("predicted_hours")
    return model.transform(hasher.transform(scoring_df)).select(
        "order_item_key", "actual_hours", prediction
    )


def _outlier_weight(median_hours: float) -> Column:
    """Downweight deliveries that took over three times the median, so mistyped dates don't skew the fit."""
    return F.pow(least(lit(1.0), 3 * median_hours / col("actual_hours")), 3)
