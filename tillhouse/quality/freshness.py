"""Source freshness checks and age statistics for the item change feed."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    datediff,
    lit,
    unix_date,
    when,
)

from tillhouse.functions.dates import date_of, hours_between, utc_literal
from tillhouse.operators.frames import union_all
from tillhouse.operators.ordering import exact_percentiles
from tillhouse.quality.report import Report
from tillhouse.sources.reader import Sources
from tillhouse.sources.schemas import ORDER_ITEMS, ORDERS, USERS

TIMESTAMPED_SOURCES = (USERS, ORDERS, ORDER_ITEMS)


def check_freshness(
    sources: Sources,
    checked_at: datetime,
    warn_after_hours: float = 24,
    error_after_hours: float = 168,
) -> Report:
    """Check the age of each source's latest row. The report fails on errors but not on warnings."""
    latest = union_all(
        sources.table(name).agg(
            lit(name).alias("source"), F.max("created_at").alias("latest_created_at")
        )
        for name in TIMESTAMPED_SOURCES
    )
    age = hours_between(col("latest_created_at"), utc_literal(checked_at))
    status = (
        when(age <= warn_after_hours, "pass")
        .when(age <= error_after_hours, "warn")
        .otherwise("error")
    )
    return Report(
        latest.withColumns({"age_hours": age, "status": status}),
        lambda row: row.status != "error",
    )


def change_ages(feed: DataFrame) -> DataFrame:
    """Compute age percentiles of the changed items in each batch, as of its latest change date (``delivered_on``).

    A cursor-based load misses changes to older items. A backfill from ``p50_first_day`` through ``last_day``
    covers at least 50% of the dated changes, and likewise for p90 and p99. Starting at ``first_day`` covers all.
    """
    changes = feed.select(
        "batch_no", "change_id", date_of("created_at").alias("sold_on")
    ).distinct()
    percentiles = {"p50": 50, "p90": 90, "p99": 99, "max": 100}
    changes_with_age = changes.withColumn("age", -unix_date("sold_on"))
    ages = exact_percentiles(
        changes_with_age, ["batch_no"], "age", list(percentiles.values())
    )
    batches = feed.groupBy("batch_no").agg(
        F.max(date_of("changed_at")).alias("delivered_on"),
        F.max(date_of("created_at")).alias("last_day"),
    )
    first_days = {
        name: date_from_unix_date(-col(f"p{percent}"))
        for name, percent in percentiles.items()
    }
    return ages.join(batches, "batch_no").select(
        "batch_no",
        "delivered_on",
        col("row_count").alias("changes"),
        col("counted").alias("dated_changes"),
        *[
            datediff("delivered_on", day).cast("bigint").alias(f"{name}_days")
            for name, day in first_days.items()
        ],
        *[
            day.alias(f"{name}_first_day".removeprefix("max_"))
            for name, day in first_days.items()
        ],
        "last_day",
    )
