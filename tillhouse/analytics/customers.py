"""Customer analytics: RFM scores, cohort retention, conversion and purchase frequency.

Windows are partitioned by customer only after aggregating to one row per customer and month or day,
which bounds the partition size. Finer grains use :mod:`tillhouse.operators.ordering`.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_max,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    first,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    when,
)

from tillhouse.functions.dates import date_of, month_number, month_of
from tillhouse.functions.money import zero_if_null, ratio, total, sum_where
from tillhouse.operators.frames import build_date_spine, union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import cumulative_histogram, with_running_aggregates
from tillhouse.storage.scratch import materialize

SCORE_LEVELS = 5

# The SQL expression each score ranks by, signed so that higher is better.
RFM_SCORE_INPUTS = {
    "r_score": "-recency_days",
    "f_score": "order_count",
    "m_score": "spend",
}


def purchase_profiles(facts: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's recency, order count and spend from the facts before ``as_of``."""
    return (
        facts.filter(isnotnull("customer_key") & (col("order_date") < as_of))
        .groupBy("customer_key")
        .agg(
            datediff(lit(as_of), F.max("order_date"))
            .cast("bigint")
            .alias("recency_days"),
            count_distinct("order_key").alias("order_count"),
            total("sale_price").alias("spend"),
        )
    )


def compute_rfm_scores(facts: DataFrame, as_of: date) -> DataFrame:
    """Assign RFM scores from 1 to 5 by the share of customers who rank strictly lower; ties get the same score.

    Score thresholds come from a cumulative histogram, which avoids a global sort of customers.
    """
    profiles = materialize(purchase_profiles(facts, as_of))
    metrics = profiles.unpivot(
        [],
        [F.expr(expr).alias(name) for name, expr in RFM_SCORE_INPUTS.items()],
        "name",
        "value",
    )
    level = F.expr(
        f"1 + {SCORE_LEVELS} * (running_counted - counted) div total_counted"
    )
    levels = cumulative_histogram(metrics, ["name"], "value").groupBy(
        "name", level.alias("level")
    )
    thresholds = levels.agg(F.min("value").alias("value")).collect()

    def build_score_column(name: str) -> Column:
        value = F.expr(RFM_SCORE_INPUTS[name])
        levels_reached = [
            when(value >= row.value, row.level)
            for row in thresholds
            if row.name == name
        ]
        return array_max(array(lit(1), *levels_reached)).cast("bigint")

    return profiles.withColumns(
        {name: build_score_column(name) for name in RFM_SCORE_INPUTS}
    )


def _aggregate_customer_months(facts: DataFrame) -> DataFrame:
    return (
        facts.dropna(subset=["customer_key", "order_date"])
        .groupBy("customer_key", month_of("order_date").alias("month"))
        .agg(total("sale_price").alias("revenue"))
    )


def compute_cohort_metrics(facts: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and cumulative value per customer by first-purchase cohort."""
    first_month = F.min("month").over(Window.partitionBy("customer_key"))
    cohort_months = (
        _aggregate_customer_months(facts)
        .withColumn("cohort_month", first_month)
        .groupBy(
            "cohort_month",
            (month_number("month") - month_number("cohort_month")).alias(
                "months_since"
            ),
        )
        .agg(count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_size = first("active_customers").over(cohort_window)
    return cohort_months.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        ratio(col("active_customers"), cohort_size).alias("retention"),
        "revenue",
        ratio(F.sum("revenue").over(cohort_window), cohort_size).alias(
            "value_per_customer"
        ),
    )


def compute_growth_accounting(facts: DataFrame) -> DataFrame:
    """Count new, retained, reactivated and lapsed customers per month, with new and returning revenue."""
    month_index = month_number("month")
    month_gap = month_index - lag(month_index).over(
        Window.partitionBy("customer_key").orderBy("month")
    )
    is_new = isnull("months_away")
    monthly = materialize(
        _aggregate_customer_months(facts)
        .withColumn("months_away", month_gap)
        .groupBy("month")
        .agg(
            count("*").alias("active_customers"),
            count_if(is_new).alias("new_customers"),
            count_if(col("months_away") == 1).alias("retained_customers"),
            count_if(col("months_away") > 1).alias("reactivated_customers"),
            sum_where(is_new, "revenue").alias("new_revenue"),
            sum_where(~is_new, "revenue").alias("returning_revenue"),
        )
    )
    prior_month = monthly.select(
        add_months("month", 1).alias("month"), col("active_customers").alias("before")
    )
    all_months = (
        build_date_spine(monthly, "month", unit="month")
        .join(monthly, "month", "left")
        .join(prior_month, "month", "left")
    )
    return all_months.withColumns(
        {name: zero_if_null(name) for name in all_months.columns if name != "month"}
    ).select(
        "month",
        "active_customers",
        "new_customers",
        "retained_customers",
        "reactivated_customers",
        (col("before") - col("retained_customers")).alias("lapsed_customers"),
        "new_revenue",
        "returning_revenue",
    )


def compute_signup_conversion(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute 30-day conversion and 90-day revenue per channel and sign-up month."""
    signup_cols = ["customer_key", "traffic_source", "customer_created_at"]
    signups = (
        customers.filter(isnotnull("customer_created_at"))
        .select(*signup_cols)
        .distinct()
    )
    account_age = col("item_created_at") - col("customer_created_at")
    within_90_days = (account_age >= timedelta(0)) & (account_age < timedelta(days=90))
    buyers = (
        lookup_join(facts, signups, "customer_key", "inner", within_90_days)
        .groupBy(*signup_cols)
        .agg(
            bool_or(account_age < timedelta(days=30)).alias("converted"),
            F.sum("sale_price").alias("revenue"),
        )
    )
    signup_count = count("is_signup")
    converted_count = count_if("converted")
    revenue = total("revenue")
    return (
        union_all([signups.withColumn("is_signup", lit(True)), buyers])
        .groupBy(
            "traffic_source", month_of("customer_created_at").alias("signup_month")
        )
        .agg(
            signup_count.alias("signups"),
            converted_count.alias("converted_30d"),
            ratio(converted_count, signup_count).alias("conversion_rate"),
            revenue.alias("revenue_90d"),
            ratio(revenue, signup_count).alias("revenue_per_signup"),
        )
    )


def build_order_sequence(facts: DataFrame) -> DataFrame:
    """Number each customer's orders chronologically, adding days since the previous order and cumulative value."""
    orders = (
        facts.dropna(subset=["customer_key", "item_created_at"])
        .groupBy("customer_key", "order_key")
        .agg(
            F.min("item_created_at").alias("ordered_at"),
            total("sale_price").alias("order_value"),
        )
    )
    sequenced = with_running_aggregates(
        orders.withColumn("orders", lit(1)),
        ["customer_key"],
        ["ordered_at", "order_key"],
        ["orders", "order_value"],
    )
    return sequenced.select(
        *orders.columns,
        col("running_orders").alias("order_no"),
        datediff(date_of("ordered_at"), date_of("previous.ordered_at"))
        .cast("bigint")
        .alias("days_since_previous"),
        col("running_order_value").alias("running_value"),
    )


def count_rolling_buyers(
    orders: DataFrame, window_days: Sequence[int] = (1, 7, 30, 365)
) -> DataFrame:
    """Compute exact distinct buyer counts over trailing windows for each day in the staged orders' date range.

    Each customer purchase date emits a +1 delta, then a -1 when it leaves the window or the customer buys again,
    whichever is first. A running sum of the deltas gives the counts without exploding rows across days.
    """
    next_purchase = lead("order_date").over(
        Window.partitionBy("customer_key").orderBy("order_date")
    )
    gap_days = least(datediff(next_purchase, "order_date"), lit(max(window_days)))
    purchases = materialize(
        orders.select("customer_key", "order_date")
        .dropna()
        .distinct()
        .select(col("order_date").alias("calendar_date"), gap_days.alias("gap"))
        .groupBy("calendar_date", "gap")
        .count()
    ).withColumn("days", explode(lit(list(window_days))))
    start_deltas = purchases.selectExpr("days", "calendar_date", "count as change")
    end_deltas = purchases.selectExpr(
        "days", "calendar_date + least(gap, days) as calendar_date", "-count as change"
    )
    date_spine = build_date_spine(purchases, "calendar_date", per=["days"]).withColumn(
        "is_reported", lit(True)
    )
    buyer_count = F.sum("change").over(
        Window.partitionBy("days").orderBy("calendar_date")
    )
    return (
        union_all([start_deltas, end_deltas, date_spine])
        .groupBy("days", "calendar_date")
        .agg(
            F.sum("change").alias("change"), bool_or("is_reported").alias("is_reported")
        )
        .withColumn("buyers", buyer_count)
        .filter("is_reported")
        .groupBy("calendar_date")
        .agg(
            *[
                sum_where(col("days") == days, "buyers").alias(f"buyers_{days}d")
                for days in window_days
            ]
        )
    )
