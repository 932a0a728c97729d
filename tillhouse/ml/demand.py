"""Forecast daily unit sales per category."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, explode, get, lit, sequence

from tillhouse.functions.money import zero_if_null, sum_where
from tillhouse.storage.scratch import materialize

# Lookback windows are whole weeks, so every weekday has equal weight.
RECENT_DAYS = 56
TREND_DAYS = 91
YEAR_DAYS = 364


def forecast_units(
    facts: DataFrame, first_day: date, horizon_days: int = 28
) -> DataFrame:
    """Return forecast and actual daily units over ``horizon_days`` for each category with sales before ``first_day``.

    The forecast is the category's level times the store-wide weekday seasonality. The level is a weighted average of
    recent sales and the same weeks a year earlier, scaled by store-wide year-over-year growth. The prior-year term is
    weighted by the fraction of last year's trend window that the history covers.
    """
    if not 0 < horizon_days <= YEAR_DAYS:
        raise ValueError(f"days must lie between 1 and {YEAR_DAYS}, not {horizon_days}")
    daily_units = materialize(
        facts.dropna(subset=["category", "order_date"])
        .groupBy("category", "order_date")
        .count()
    )
    history = daily_units.withColumn(
        "days_ago", datediff(lit(first_day), "order_date")
    ).filter("days_ago > 0")

    store_stats = history.agg(
        F.max("days_ago").alias("history_days"),
        _units_between(1, TREND_DAYS).alias("lately"),
        _units_between(YEAR_DAYS + 1, YEAR_DAYS + TREND_DAYS).alias("a_year_earlier"),
        array(*map(_units_on_weekday, range(7))).alias("weekdays"),
    ).first()
    history_days = store_stats.history_days or 1
    coverage = min(max(history_days - YEAR_DAYS, 0), TREND_DAYS) / TREND_DAYS
    growth = (store_stats.lately * coverage + 1) / (store_stats.a_year_earlier + 1)
    recent_level = _units_between(1, RECENT_DAYS) / min(RECENT_DAYS, history_days)
    prior_year_level = (
        _units_between(YEAR_DAYS - horizon_days + 1, YEAR_DAYS) / horizon_days * growth
    )
    level = (recent_level + coverage * prior_year_level) / (1 + coverage)
    weekday_factors = [
        7 * (units + 1) / (sum(store_stats.weekdays) + 7)
        for units in store_stats.weekdays
    ]

    forecast_dates = sequence(
        lit(first_day), lit(first_day + timedelta(days=horizon_days - 1))
    )
    levels = (
        history.groupBy("category")
        .agg(level.alias("level"))
        .withColumn("order_date", explode(forecast_dates))
    )
    return levels.join(daily_units, ["category", "order_date"], "left").select(
        "category",
        col("order_date").alias("forecast_date"),
        zero_if_null("count").alias("actual_units"),
        (col("level") * get(lit(weekday_factors), F.weekday("order_date"))).alias(
            "forecast_units"
        ),
    )


def _units_between(min_days_ago: int, max_days_ago: int) -> Column:
    return sum_where(col("days_ago").between(min_days_ago, max_days_ago), "count")


def _units_on_weekday(weekday: int) -> Column:
    return sum_where(
        (col("days_ago") <= YEAR_DAYS) & (F.weekday("order_date") == weekday), "count"
    )
