"""Finance marts, built only from the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or

from tillhouse.functions.money import total
from tillhouse.models.intermediate import Join
from tillhouse.models.metrics import measures_for, metric, summarize
from tillhouse.operators.key_sets import bit_mask, word_index
from tillhouse.operators.lookups import packed_join

SEGMENT = ("traffic_source", "country")
SEGMENT_METRICS = (
    "order_count",
    "units_sold",
    "total_revenue",
    "total_gross_margin",
    "avg_order_value",
)

CATEGORY = ("department", "category")
CATEGORY_METRICS = (
    "units_sold",
    "total_revenue",
    "total_gross_margin",
    "gross_margin_pct",
    "units_returned",
    "return_rate",
)


def with_segment(
    facts: DataFrame, customers: DataFrame, join: Join = DataFrame.join
) -> DataFrame:
    """Add the customer's acquisition channel and country, dropping fact rows with no matching customer."""
    return join(
        facts, customers.select("customer_key", *SEGMENT), "customer_key", "inner"
    )


def segment_mart(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate orders, units, revenue, margin and average order value by acquisition channel and country.

    Distinct orders are counted with a bitmap, which shuffles one row per 64-bit word instead of one per order.
    """
    additive_measures = ("units_sold", "total_revenue", "total_gross_margin")
    partial_totals = (
        with_segment(facts, customers, packed_join)
        .groupBy(*SEGMENT, word_index("order_key"))
        .agg(
            bit_count(bit_or(bit_mask("order_key"))).alias("orders"),
            *measures_for(additive_measures)
        )
    )
    sum_exprs = [
        F.sum(name).cast(partial_totals.schema[name].dataType).alias(name)
        for name in additive_measures
    ]
    totals = partial_totals.groupBy(*SEGMENT).agg(
        total("orders").alias("order_count"), *sum_exprs
    )
    return totals.select(*SEGMENT, *map(metric, SEGMENT_METRICS))


def category_mart(facts: DataFrame) -> DataFrame:
    """Aggregate units, revenue, margin and returns by department and category (both null for unknown products)."""
    return summarize(facts, CATEGORY, CATEGORY_METRICS)
