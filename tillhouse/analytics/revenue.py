"""Revenue trends and revenue bridges. Every public function takes the item fact table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    isnotnull,
    when,
    year,
)

from tillhouse.functions.dates import month_number, month_of
from tillhouse.functions.money import (
    MONEY_TOTAL_TYPE,
    zero_if_null,
    ratio,
    rounded_ratio,
    total,
    sum_where,
)
from tillhouse.models.facts import is_cancelled
from tillhouse.operators.frames import build_date_spine
from tillhouse.storage.scratch import materialize

TRAILING_DAYS = (7, 28)


def compute_daily_trend(facts: DataFrame) -> DataFrame:
    """Compute orders, units and revenue for every day in the date range, with trailing and year-to-date revenue."""
    sales = materialize(
        facts.filter(isnotnull("order_date"))
        .groupBy("order_date")
        .agg(
            count_distinct("order_key").alias("order_count"),
            count("*").alias("units"),
            F.sum("sale_price").alias("revenue"),
        )
    )
    daily = build_date_spine(sales, "order_date").join(sales, "order_date", "left")
    daily = daily.withColumns(
        {name: zero_if_null(name) for name in ("order_count", "units", "revenue")}
    )

    # Partition by year, copying in the last days of the previous year so trailing windows are complete.
    years = array_distinct(
        array(year("order_date"), year(date_add("order_date", max(TRAILING_DAYS))))
    )
    in_year = year("order_date") == col("year")
    year_window = Window.partitionBy("year").orderBy("order_date")
    with_totals = daily.withColumn("year", explode(years)).select(
        "*",
        *[
            F.sum("revenue")
            .over(year_window.rowsBetween(1 - n, 0))
            .alias(f"revenue_{n}d")
            for n in TRAILING_DAYS
        ],
        F.sum(when(in_year, col("revenue"))).over(year_window).alias("revenue_ytd"),
    )
    return with_totals.filter(in_year).drop("year")


def compute_category_growth(facts: DataFrame) -> DataFrame:
    """Compute monthly revenue per category, with month-over-month and year-over-year growth and department share."""
    monthly = (
        facts.filter(isnotnull("order_date"))
        .groupBy("department", "category", month_of("order_date").alias("month"))
        .agg(total("sale_price").alias("revenue"))
    )
    category_window = Window.partitionBy("department", "category").orderBy(
        month_number("month")
    )
    with_prior_periods = monthly.withColumns(
        {
            "previous_revenue": F.max("revenue").over(
                category_window.rangeBetween(-1, -1)
            ),
            "last_year_revenue": F.max("revenue").over(
                category_window.rangeBetween(-12, -12)
            ),
        }
    )
    revenue = col("revenue")
    last_month = col("previous_revenue")
    last_year = col("last_year_revenue")
    return with_prior_periods.withColumns(
        {
            "month_growth": _share(revenue - last_month, last_month),
            "year_growth": _share(revenue - last_year, last_year),
            "department_share": _share(
                revenue, F.sum(revenue).over(Window.partitionBy("department", "month"))
            ),
        }
    )


def _share(numerator: Column, denominator: Column) -> Column:
    return when(denominator > 0, ratio(numerator, denominator))


def compute_gross_to_net(facts: DataFrame) -> DataFrame:
    """Split gross revenue into cancelled, returned and net revenue by order month and department."""
    cancelled = is_cancelled()
    returned = ~cancelled & col("is_returned")
    is_net_sale = ~cancelled & ~col("is_returned")
    return facts.groupBy(month_of("order_date").alias("month"), "department").agg(
        total("sale_price").alias("gross_revenue"),
        sum_where(cancelled, "sale_price").alias("cancelled_revenue"),
        sum_where(returned, "sale_price").alias("returned_revenue"),
        sum_where(is_net_sale, "sale_price").alias("net_revenue"),
        count_if(is_net_sale).alias("net_units"),
        sum_where(is_net_sale, "gross_margin").alias("net_margin"),
    )


def compute_price_volume_effects(
    facts: DataFrame, base_year: int, current_year: int
) -> DataFrame:
    """Decompose each category's revenue change between two years into volume, price, new and lost product effects.

    The volume effect is the change in units at the base year's average price. The price effect is the
    residual change for products sold in both years, so the components sum exactly to the total change.
    """
    in_base = year("order_date") == base_year
    in_current = year("order_date") == current_year
    product_totals = (
        facts.filter(isnotnull("sale_price") & (in_base | in_current))
        .groupBy("category", "product_key")
        .agg(
            count_if(in_base).alias("base_units"),
            count_if(in_current).alias("current_units"),
            sum_where(in_base, "sale_price").alias("base"),
            sum_where(in_current, "sale_price").alias("current"),
        )
    )
    base_revenue = col("base")
    current_revenue = col("current")
    base_units = col("base_units")
    current_units = col("current_units")
    in_both = (base_units > 0) & (current_units > 0)
    volume_effect = rounded_ratio(
        (current_units - base_units) * base_revenue, base_units, 2
    ).cast(MONEY_TOTAL_TYPE)
    return product_totals.groupBy("category").agg(
        total(base_revenue).alias("base_revenue"),
        total(current_revenue).alias("current_revenue"),
        sum_where(in_both, volume_effect).alias("volume_effect"),
        sum_where(in_both, current_revenue - base_revenue - volume_effect).alias(
            "price_effect"
        ),
        sum_where(base_units == 0, current_revenue).alias("new_revenue"),
        sum_where(current_units == 0, base_revenue).alias("lost_revenue"),
    )
