"""Predict a product's category from its name and attributes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    concat_ws,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    lower,
    regexp_extract_all,
    row_number,
    struct,
    when,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.storage.scratch import materialize


def predict_categories(products: DataFrame) -> DataFrame:
    """Return each staged product's known category and the category predicted from the rest of the catalog.

    Each feature, such as a token in the name, votes for its most common category among the *other*
    products. Votes are weighted by the cube of that category's share, so one discriminative token like "blazer"
    outweighs many generic ones. Counts are leave-one-out, so a product's label never leaks into its prediction.
    """
    unique_products = products.groupBy("product_key").agg(
        F.min("category").alias("known_category"),
        *[
            F.min(name).alias(name)
            for name in ("product_name", "brand", "department", "retail_price")
        ],
    )
    features = materialize(
        unique_products.select(
            "product_key", "known_category", explode(_extract_features()).alias("clue")
        )
    )

    top_category = least(_leave_one_out("first"), _leave_one_out("second"))
    other_labelled_count = col("labelled") - isnotnull("known_category").cast("int")
    weight = F.pow(-top_category["negated_count"] / (other_labelled_count + 1), 3).cast(
        "decimal(18,15)"
    )
    votes = (
        lookup_join(features, _top_categories_per_feature(features), "clue", "left")
        .groupBy(
            "product_key", "known_category", top_category["category"].alias("category")
        )
        .agg(F.sum(weight).alias("votes"))
    )
    prediction = F.max(struct("votes", "category"))["category"]
    return votes.groupBy("product_key", "known_category").agg(
        prediction.alias("predicted_category")
    )


def _extract_features() -> Column:
    tokens = regexp_extract_all(
        lower(concat_ws(" ", "product_name", "brand")), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    price_bucket = floor(2 * log2(1 + greatest("retail_price", lit(0))))
    attributes = [
        concat(lit("department:"), "department"),
        concat(lit("price:"), price_bucket),
    ]
    # Every product gets the feature "*", so one with no other features falls back to the most common category.
    return array_distinct(array_compact(concat(tokens, array(*attributes, lit("*")))))


def _top_categories_per_feature(features: DataFrame) -> DataFrame:
    """Return each feature's number of ``labelled`` products and its two most common categories.

    Leaving one product out lowers a single count by one, so no third category can rank first.
    """
    counts = (
        features.dropna(subset="known_category")
        .groupBy("clue", "known_category")
        .count()
    )
    category_count = struct(
        (-col("count")).alias("negated_count"), col("known_category").alias("category")
    )
    ranked = counts.withColumn(
        "place", row_number().over(Window.partitionBy("clue").orderBy(category_count))
    )
    return ranked.groupBy("clue").agg(
        F.sum("count").alias("labelled"),
        F.min(category_count).alias("first"),
        F.min(when(col("place") == 2, category_count)).alias("second"),
    )


def _leave_one_out(count_col: str) -> Column:
    """Return the category count struct excluding the current product, or null if the count drops to zero."""
    category = col(count_col)["category"]
    negated_count = col(count_col)["negated_count"] + category.eqNullSafe(
        col("known_category")
    ).cast("int")
    return when(
        negated_count < 0,
        struct(negated_count.alias("negated_count"), category.alias("category")),
    )
