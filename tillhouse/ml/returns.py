"""Predict an item's return probability at the time of sale."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    log,
    log1p,
    when,
)

from tillhouse.functions.dates import utc_literal
from tillhouse.ml.features import (
    fit_logistic_regression,
    assign_fold,
    get_sold_items,
    with_out_of_fold_sums,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.storage.scratch import materialize

TYPICAL_AGE = 40

# Smoothing strength: the number of units at which the observed return rate and its prior have equal weight.
PRIOR_UNITS = 20


def predict_return_risk(
    facts: DataFrame, products: DataFrame, customers: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on items sold before ``cutoff`` and score items sold at or after it.

    The model is a logistic regression on price, age and the historical return rates of the item's category,
    brand, product and customer. To avoid leakage, labels of scored items are masked before any rate is computed.
    """
    label = when(col("sold_at") < utc_literal(cutoff), col("was_returned"))
    items = materialize(
        _with_attributes(get_sold_items(facts), products, customers).withColumns(
            {
                "returns": label.cast("double"),
                "units": lit(1.0),
                "fold": assign_fold("order_item_key", label),
            }
        )
    )
    num_returns, num_units = items.agg(
        count_if(col("returns") == 1), count("returns")
    ).first()
    overall_rate = lit((num_returns + 1) / (num_units + 2))

    encoded = with_out_of_fold_sums(
        items, items, "product_key", ("returns", "units"), coarser=("category", "brand")
    )
    encoded = with_out_of_fold_sums(
        encoded, items, "customer_key", ("returns", "units")
    )
    category_rate = _smoothed_rate("category", overall_rate)
    features = {
        "category_risk": log(category_rate),
        "brand_risk": log(_smoothed_rate("brand", overall_rate)),
        "product_risk": log(
            _smoothed_rate("product_key", category_rate) / category_rate
        ),
        "customer_risk": log(_smoothed_rate("customer_key", overall_rate)),
        "price": log1p(greatest(col("sale_price").cast("double"), lit(0.0))),
        "age": coalesce("age", lit(TYPICAL_AGE)).cast("double"),
    }
    features_df = materialize(
        encoded.withColumns(features).select(
            "order_item_key", "was_returned", "fold", *features
        )
    )
    probability = fit_logistic_regression(
        features_df.dropna(subset="fold"), list(map(col, features)), col("was_returned")
    )
    scoring_df = features_df.filter(isnull("fold"))
    return scoring_df.select(
        "order_item_key", "was_returned", probability.alias("return_probability")
    )


def _with_attributes(
    items: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    product_attrs = products.groupBy("product_key").agg(
        F.min("category").alias("category"), F.min("brand").alias("brand")
    )
    ages = (
        customers.filter(col("age").between(10, 110))
        .groupBy("customer_key")
        .agg(F.min("age").alias("age"))
    )
    return lookup_join(
        lookup_join(items, product_attrs, "product_key", "left"),
        ages,
        "customer_key",
        "left",
    )


def _smoothed_rate(key: str, prior: Column) -> Column:
    return (col(f"{key}_returns") + PRIOR_UNITS * prior) / (
        col(f"{key}_units") + PRIOR_UNITS
    )
