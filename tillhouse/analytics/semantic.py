"""Semantic layer for querying governed metrics by any dimensions, filters and time grain, using the mart definitions."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_and,
    col,
    count,
    count_distinct,
    first,
    grouping,
    grouping_id,
    isnull,
    lit,
    row_number,
    size,
    struct,
    to_json,
    trunc,
    when,
)

from tillhouse.functions.money import sum_where
from tillhouse.models.catalog import Models
from tillhouse.models.intermediate import with_center_name
from tillhouse.models.metrics import measures_for, metric, summarize
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join

TIME_GRAINS = ("day", "week", "month", "quarter", "year")
CUSTOMER_DIMENSIONS = ("traffic_source", "country", "state", "city", "gender")
DIMENSIONS = (
    "department",
    "category",
    "item_status",
    "brand",
    "distribution_center_name",
    *CUSTOMER_DIMENSIONS,
)


@dataclass(frozen=True)
class MetricRequest:
    """A request for metrics from :mod:`tillhouse.models.metrics`, with optional grouping and filters.

    ``filters`` maps a dimension to its allowed values, where ``None`` matches null. ``first_day`` and
    ``last_day`` are inclusive bounds on the order date. Setting ``time_grain`` adds a ``period`` column
    with each period's start date.
    """

    metrics: Sequence[str]
    dimensions: Sequence[str] = ()
    time_grain: str | None = None
    filters: Mapping[str, Collection[str | None]] = field(default_factory=dict)
    first_day: date | None = None
    last_day: date | None = None

    def __post_init__(self) -> None:
        unknown = self.named - {*DIMENSIONS}
        if unknown:
            raise ValueError(
                f"Unknown dimension(s) {sorted(unknown)}; choose from {DIMENSIONS}"
            )
        if self.time_grain not in (None, *TIME_GRAINS):
            raise ValueError(
                f"Unknown time grain {self.time_grain!r}; choose from {TIME_GRAINS}"
            )
        if not self.metrics:
            raise ValueError("A request needs at least one metric")

    @property
    def named(self) -> set[str]:
        """The dimensions that the request groups or filters by."""
        return {*self.dimensions, *self.filters}

    def covers(self) -> Column:
        """Return a predicate for fact rows that match the filters and date range."""
        conditions = [
            _null_safe_isin(dimension, values)
            for dimension, values in self.filters.items()
        ]
        if self.first_day:
            conditions.append(col("order_date") >= self.first_day)
        if self.last_day:
            conditions.append(col("order_date") <= self.last_day)
        return reduce(and_, conditions, lit(True))

    def period(self) -> Column:
        """Return the order date truncated to the time grain, or null if no grain is set."""
        if self.time_grain is None:
            return lit(None).cast("date")
        return (
            col("order_date")
            if self.time_grain == "day"
            else trunc("order_date", self.time_grain)
        )


# Standard reports for finance, marketing, merchandising and operations.
PREDEFINED_REQUESTS = {
    "company_totals": MetricRequest(
        ("order_count", "total_revenue", "avg_order_value", "gross_margin_pct")
    ),
    "monthly_channels": MetricRequest(
        ("total_revenue", "avg_order_value"), ("traffic_source",), "month"
    ),
    "quarterly_categories": MetricRequest(
        ("gross_margin_pct", "return_rate"), ("department", "category"), "quarter"
    ),
    "yearly_paid_countries": MetricRequest(
        ("customer_count", "total_revenue"),
        ("country",),
        "year",
        {"traffic_source": ("Search", "Social", "Display")},
    ),
    "weekly_center_output": MetricRequest(
        ("units_sold",),
        ("distribution_center_name",),
        "week",
        {"item_status": ("Shipped", "Complete", "Returned")},
    ),
}


def evaluate_request(models: Models, request: MetricRequest) -> DataFrame:
    """Return one row per period and combination of dimension values, with a column per metric.

    Only the dimension tables that the request references are joined. As in the segment mart, a request
    that uses a customer dimension excludes fact rows with no matching customer.
    """
    facts = with_dimensions(models, request.named).filter(request.covers())
    if request.time_grain is None:
        return summarize(facts, request.dimensions, request.metrics)
    return summarize(
        facts.withColumn("period", request.period()),
        ["period", *request.dimensions],
        request.metrics,
    )


def evaluate_requests(
    models: Models, requests: Mapping[str, MetricRequest]
) -> DataFrame:
    """Evaluate named requests and union the results in long format.

    The output columns are ``request``, ``period``, ``slice`` (dimension values as JSON), ``metric`` and ``value``.
    """
    models.computed_once("fct_order_items")
    return union_all(
        _unpivot_metrics(name, request, evaluate_request(models, request))
        for name, request in requests.items()
    )


def build_metrics_cube(facts: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Build a cube of finance metrics over a few low-cardinality dimensions, with exact order counts.

    ``rolled_up`` is the grouping ID: one bit is set per rolled-up dimension, and the first dimension
    is the most significant bit.

    A naive cube would shuffle every order once per grouping set. However, counts are additive for
    orders whose items differ in at most one dimension: each counts once, plus once per additional cell
    in grouping sets that include that dimension. Only the rare remaining orders need a distinct count.
    """
    additive_metrics = ("units_sold", "total_revenue", "total_gross_margin")
    sums = [F.sum(name).alias(name) for name in additive_metrics]
    order_cells = _with_varying_dimensions(
        facts.groupBy("order_key", *dimensions).agg(*measures_for(additive_metrics)),
        dimensions,
    )
    non_additive_order_key = when(size("varies_in") > 1, col("order_key")).alias(
        "scattered_order"
    )
    cells = order_cells.groupBy(
        *dimensions, "is_first", "varies_in", non_additive_order_key
    ).agg(count("*").alias("orders"), *sums)

    is_additive = isnull("scattered_order")
    order_count = count_distinct("scattered_order") + sum_where(
        is_additive & col("is_first"), "orders"
    )
    for name in dimensions:
        extra_cell_count = sum_where(
            is_additive & ~col("is_first") & array_contains("varies_in", name), "orders"
        )
        order_count += (1 - grouping(name)) * extra_cell_count
    cube = cells.cube(*dimensions).agg(
        grouping_id().alias("rolled_up"), order_count.alias("order_count"), *sums
    )
    ratios = map(metric, ("avg_order_value", "gross_margin_pct"))
    return cube.select(
        "rolled_up", *dimensions, "order_count", *additive_metrics, *ratios
    )


def _with_varying_dimensions(
    order_cells: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Flag each order's first cube cell, and list the dimensions that vary within the order in ``varies_in``."""
    order_window = Window.partitionBy("order_key").orderBy(*dimensions)
    unbounded_window = order_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged = order_cells.select(
        "*",
        (row_number().over(order_window) == 1).alias("is_first"),
        *[
            col(name).eqNullSafe(first(name).over(order_window)).alias(f"same_{name}")
            for name in dimensions
        ],
    )
    varying_dimensions = [
        when(~bool_and(f"same_{name}").over(unbounded_window), name)
        for name in dimensions
    ]
    return flagged.withColumn("varies_in", array_compact(array(*varying_dimensions)))


def with_dimensions(models: Models, dimensions: set[str]) -> DataFrame:
    """Join ``dimensions`` onto the item fact table. Customer dimensions drop rows with no matching customer."""
    facts = models["fct_order_items"]
    customer_cols = [name for name in CUSTOMER_DIMENSIONS if name in dimensions]
    if customer_cols:
        facts = facts.join(
            models["dim_customers"].select("customer_key", *customer_cols),
            "customer_key",
        )
    if "brand" in dimensions:
        # Duplicate product keys have already fanned out the fact rows; deduplicate to avoid a second fan-out.
        brands = (
            models["dim_products"]
            .groupBy("product_key")
            .agg(F.min("brand").alias("brand"))
        )
        facts = lookup_join(facts, brands, "product_key", "left")
    if "distribution_center_name" in dimensions:
        facts = with_center_name(facts, models["dim_distribution_centers"])
    return facts


def _null_safe_isin(dimension: str, values: Collection[str | None]) -> Column:
    in_values = col(dimension).isin([value for value in values if value is not None])
    return in_values | isnull(dimension) if None in values else in_values


def _unpivot_metrics(name: str, request: MetricRequest, result: DataFrame) -> DataFrame:
    wide_df = result.select(
        lit(name).alias("request"),
        (col("period") if request.time_grain else lit(None).cast("date")).alias(
            "period"
        ),
        to_json(struct(*request.dimensions), {"ignoreNullFields": "false"}).alias(
            "slice"
        ),
        *[col(column).cast("double") for column in request.metrics],
    )
    return wide_df.unpivot(
        ["request", "period", "slice"], list(request.metrics), "metric", "value"
    )
