"""Analysis of late-arriving sales.

Rows with the same ``arrived_at`` form one batch. Lateness is measured in event time, against the latest
sale timestamp in earlier batches. Event time does not advance during an outage, so outages cause no late rows.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, when

from tillhouse.functions.dates import hour_of, hours_between
from tillhouse.functions.money import ratio, total
from tillhouse.models.staging import stage_order_items
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import with_running_aggregates
from tillhouse.storage.scratch import materialize, release

# How far a point-of-sale clock may run ahead before its timestamps are treated as invalid.
CLOCK_SKEW_TOLERANCE = timedelta(hours=1)


def is_future_dated(tolerance: timedelta) -> Column:
    """Return whether a staged item's sale time is more than ``tolerance`` after its arrival, or null if undated."""
    return col("item_created_at") > col("arrived_at") + tolerance


def with_max_event_time(items: DataFrame, tolerance: timedelta) -> DataFrame:
    """Add ``clock``, the max event time of earlier batches (null for the first), ignoring future-dated items."""
    valid_event_time = when(~is_future_dated(tolerance), col("item_created_at"))
    batches = items.groupBy("arrived_at").agg(F.max(valid_event_time).alias("newest"))
    running_max = with_running_aggregates(batches, [], ["arrived_at"], peaks=["newest"])
    return lookup_join(
        items,
        running_max.selectExpr("arrived_at", "peak_newest as clock"),
        "arrived_at",
        "left",
    )


def late_sales_by_watermark_delay(
    arrivals: DataFrame, tolerance: timedelta = CLOCK_SKEW_TOLERANCE
) -> DataFrame:
    """Compute the sales that hourly windows would miss with a watermark delay of ``wait_hours``.

    Returns one row per whole-hour delay that is the minimum needed to capture some ``units``. For a delay
    between two rows, use the row with the shorter delay. Redelivered rows count once, at their first
    arrival. Undated and future-dated units are excluded because no delay would capture them.
    """
    deduped = arrivals.groupBy(*arrivals.drop("arrived_at").columns).agg(
        F.min("arrived_at").alias("arrived_at")
    )
    valid_items = stage_order_items(deduped).filter(~is_future_dated(tolerance))
    items = materialize(
        valid_items.select("item_created_at", "sale_price", "arrived_at")
    )

    lag_hours = hours_between(hour_of("item_created_at"), hour_of("clock")).cast(
        "bigint"
    )
    by_delay = with_max_event_time(items, tolerance).groupBy(
        greatest(lag_hours, lit(0)).alias("wait_hours")
    )
    amounts = by_delay.agg(
        count("*").alias("units"), total("sale_price").alias("revenue")
    )
    running_totals = with_running_aggregates(
        amounts, [], ["wait_hours"], ["units", "revenue"]
    )
    release(items)

    late_amounts = {
        name: col(f"total_{name}") - col(f"running_{name}")
        for name in ("units", "revenue")
    }
    return running_totals.select(
        "wait_hours",
        "units",
        *[amount.alias(f"late_{name}") for name, amount in late_amounts.items()],
        ratio(late_amounts["units"], col("total_units")).alias("late_share"),
    )
