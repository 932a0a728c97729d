"""Approximate aggregations using bounded-size sketches, where an exact result would shuffle every key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    explode,
    get,
    grouping_id,
    inline,
    least,
    lit,
    percentile_approx,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
)

from tillhouse.functions.dates import month_of
from tillhouse.operators.ordering import with_running_aggregates

# A Theta sketch of 2**14 hashes is exact up to that many customers and has a standard error of 0.8%
# above that. Unlike HyperLogLog, its merged estimate doesn't depend on row order.
SKETCH_LOG_SIZE = 14


def buyer_sketches(facts: DataFrame) -> DataFrame:
    """Compute exact ``units`` and a mergeable Theta sketch of ``buyers`` per month and category."""
    return (
        facts.dropna(subset=["customer_key", "order_date"])
        .groupBy(month_of("order_date").alias("month"), "category")
        .agg(
            count("*").alias("units"),
            theta_sketch_agg("customer_key", SKETCH_LOG_SIZE).alias("buyers"),
        )
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers from :func:`buyer_sketches` by month and category, by each alone, and overall."""
    grain = get(
        lit(["month_category", "month", "category", "all"]), grouping_id().cast("int")
    )
    approx_buyers = theta_sketch_estimate(theta_union_agg("buyers", SKETCH_LOG_SIZE))
    cube = sketches.cube("month", "category").agg(
        grain.alias("grain"),
        F.sum("units").alias("units"),
        approx_buyers.alias("approx_buyers"),
    )
    return cube.select("grain", "month", "category", "units", "approx_buyers")


def estimate_buyer_overlap(facts: DataFrame) -> DataFrame:
    """Estimate the size of the union and intersection of buyers for each pair of categories.

    Joins the category sketches, one pair per output row, instead of generating category pairs per customer.
    """
    sketches = (
        facts.dropna(subset=["customer_key", "category"])
        .groupBy("category")
        .agg(
            theta_sketch_agg("customer_key", SKETCH_LOG_SIZE).alias("buyers"),
            lit(1).alias("position"),
        )
        # A self-union trims the sketch to its nominal size, making it independent of row order.
        .withColumn("buyers", theta_union("buyers", "buyers", SKETCH_LOG_SIZE))
    )
    numbered = with_running_aggregates(sketches, [], ["category"], ["position"]).select(
        "running_position", "category", "buyers"
    )
    sketches_b = numbered.toDF("b", "category_b", "buyers_b").filter("b > 1")
    pairs = sketches_b.withColumn("a", explode(sequence(lit(1), col("b") - 1))).join(
        numbered.toDF("a", "category_a", "buyers_a"), "a"
    )
    union_size = theta_sketch_estimate(
        theta_union("buyers_a", "buyers_b", SKETCH_LOG_SIZE)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("buyers_a", "buyers_b")
    )
    estimates = pairs.select(
        "category_a",
        "category_b",
        union_size.alias("approx_either"),
        intersection_size.alias("approx_both"),
    )
    return estimates.withColumn("approx_both", least("approx_both", "approx_either"))


def estimate_order_value_quantiles(
    orders: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate monthly revenue quantiles from the order fact table, within a relative rank error of ``1 / accuracy``."""
    quantile_values = percentile_approx(
        col("total_revenue").cast("double"), [p / 100 for p in percentiles], accuracy
    )
    monthly = (
        orders.dropna(subset=["order_date", "total_revenue"])
        .groupBy(month_of("order_date").alias("month"))
        .agg(count("*").alias("order_count"), quantile_values.alias("order_value"))
        .withColumn("percentile", lit(list(percentiles)).cast("array<bigint>"))
    )
    quantiles = monthly.select(
        "month", "order_count", inline(arrays_zip("percentile", "order_value"))
    )
    return quantiles.select("month", "percentile", "order_count", "order_value")


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], inverse_support: int = 100
) -> DataFrame:
    """Find the values of integer columns that occur in at least ``1 / inverse_support`` of all rows.

    A Misra-Gries pass returns at most ``2 * inverse_support`` candidates per column, with no false
    negatives. A second pass counts only those candidates.
    """
    (candidates,) = df.freqItems(
        list(columns), support=1 / (2 * inverse_support)
    ).collect()
    candidate_cols = [
        when(
            col(name).isin([value for value in values or () if value is not None]),
            col(name),
        ).alias(name)
        for name, values in zip(columns, candidates)
    ]
    return (
        df.unpivot([], candidate_cols, "column_name", "key_value")
        .dropna()
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("approx_rows"))
        .withColumn("total_rows", df.agg(count("*")).scalar())
        .filter(col("approx_rows") * inverse_support >= col("total_rows"))
    )
