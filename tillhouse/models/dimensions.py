"""Conformed dimensions built from the staging models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    date_format,
    dayname,
    dayofmonth,
    dayofweek,
    explode,
    month,
    quarter,
    year,
)

from tillhouse.functions.dates import date_of
from tillhouse.models.intermediate import customer_lifetimes, with_center_name
from tillhouse.operators.frames import build_date_spine
from tillhouse.operators.joins import flag_existing_keys
from tillhouse.operators.lookups import with_totals
from tillhouse.storage.scratch import materialize

SUNDAY, SATURDAY = 1, 7


def customer_dimension(customers: DataFrame, items: DataFrame) -> DataFrame:
    """Build the customer dimension. Lifetime measures are null for customers with no purchases."""
    return with_totals(customers, customer_lifetimes(items), "customer_key")


def product_dimension(products: DataFrame, centers: DataFrame) -> DataFrame:
    """Build the product dimension, adding the margin at list price and the distribution center name."""
    attribute_columns = [
        name for name in products.columns if name != "distribution_center_key"
    ]
    return with_center_name(products, centers).select(
        *attribute_columns,
        (col("retail_price") - col("cost")).alias("list_margin"),
        "distribution_center_key",
        "distribution_center_name",
    )


def center_dimension(centers: DataFrame) -> DataFrame:
    """Build the distribution center dimension, including centers with no shipments."""
    return centers.select(
        "distribution_center_key", "distribution_center_name", "latitude", "longitude"
    )


def date_dimension(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Build the date dimension from order dates and item sale, shipment and delivery dates."""
    return _observed_dates(orders, items).select(*_calendar_columns())


def date_spine(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Build a date dimension without gaps, where ``is_observed`` flags dates with activity."""
    observed = materialize(_observed_dates(orders, items))
    return flag_existing_keys(
        build_date_spine(observed, "day"), observed, "is_observed"
    ).select(*_calendar_columns(), "is_observed")


def _observed_dates(orders: DataFrame, items: DataFrame) -> DataFrame:
    item_dates = explode(
        array("order_date", date_of("shipped_at"), date_of("delivered_at"))
    )
    dates = items.select(item_dates.alias("day")).union(orders.select("order_date"))
    return dates.dropna().distinct()


def _calendar_columns() -> list[Column]:
    day = col("day")
    return [
        day.alias("date_key"),
        day.alias("calendar_date"),
        year(day).cast("bigint").alias("year"),
        quarter(day).cast("bigint").alias("quarter"),
        month(day).cast("bigint").alias("month"),
        date_format(day, "MMMM").alias("month_name"),
        dayofmonth(day).cast("bigint").alias("day_of_month"),
        dayofweek(day).cast("bigint").alias("day_of_week"),
        dayname(day).alias("day_name"),
        dayofweek(day).isin(SATURDAY, SUNDAY).alias("is_weekend"),
    ]
