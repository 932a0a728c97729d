"""Predict repeat purchases by existing customers."""

from datetime import date, timedelta
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    log1p,
    when,
)

from tillhouse.ml.features import fit_logistic_regression
from tillhouse.storage.scratch import advance, materialize

SALES_PER_TASK = 250_000


def predict_repeat_purchase(
    facts: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Predict each existing customer's probability of buying in the ``horizon_days`` starting at ``cutoff``.

    The model is trained at a cutoff one horizon earlier, for which the labels are already known.
    The returned ``bought_again`` is the actual outcome and is not used in the prediction.
    """
    training_cutoff = cutoff - timedelta(days=horizon_days)
    days_ago = datediff("cutoff", "order_date")
    valid_facts = facts.dropna(subset=["customer_key", "order_date"])
    sales = materialize(valid_facts.select("customer_key", "order_key", "order_date"))
    # A task holds all of its orders in memory, so scale the partition count with the number of sales.
    num_partitions = max(
        facts.sparkSession.sparkContext.defaultParallelism,
        ceil(sales.count() / SALES_PER_TASK),
    )
    orders = (
        sales.repartition(num_partitions, "customer_key", "order_key")
        .withColumn("cutoff", explode(lit([training_cutoff, cutoff])))
        .groupBy("cutoff", "customer_key", "order_key")
        .agg(
            F.min(when(days_ago > 0, days_ago)).alias("days_ago"),
            bool_or(days_ago.between(1 - horizon_days, 0)).alias("in_horizon"),
        )
    )
    profiles = advance(
        sales,
        orders.groupBy("cutoff", "customer_key")
        .agg(
            count("days_ago").alias("past_orders"),
            count_if(col("days_ago") <= horizon_days).alias("recent_orders"),
            count_if(col("days_ago") <= 365).alias("year_orders"),
            F.min("days_ago").alias("recency_days"),
            F.max("days_ago").alias("tenure_days"),
            bool_or("in_horizon").alias("bought_again"),
        )
        .filter("past_orders > 0"),
    )
    probability = fit_logistic_regression(
        profiles.filter(col("cutoff") == training_cutoff),
        _features(),
        col("bought_again"),
    )
    scoring_df = profiles.filter(col("cutoff") == cutoff)
    return scoring_df.select(
        "customer_key",
        "past_orders",
        "bought_again",
        probability.alias("buy_probability"),
    )


def _features() -> list[Column]:
    # Expected number of orders since the customer's last purchase, at their historical order rate.
    expected_orders = col("past_orders") * col("recency_days") / col("tenure_days")
    raw_features = (
        "past_orders",
        "recent_orders",
        "year_orders",
        "recency_days",
        "tenure_days",
        expected_orders,
    )
    return [log1p(feature) for feature in raw_features]
