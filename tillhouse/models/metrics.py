"""Canonical business metric definitions, shared by marts, cubes, requests and streams."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tillhouse.functions.money import rounded_ratio


class Ratio(NamedTuple):
    """A ratio of two measures, rounded to ``places`` decimal places."""

    numerator: str
    denominator: str
    places: int


# SQL aggregate expressions over the item fact.
MEASURES = {
    "order_count": "count(distinct order_key)",
    "customer_count": "count(distinct customer_key)",
    "units_sold": "count(*)",
    "units_returned": "count_if(is_returned)",
    "total_revenue": "sum(sale_price)",
    "total_gross_margin": "sum(gross_margin)",
}

# Ratios are computed from aggregated measures, never by averaging ratios.
RATIOS = {
    "avg_order_value": Ratio("total_revenue", "order_count", places=2),
    "gross_margin_pct": Ratio("total_gross_margin", "total_revenue", places=4),
    "return_rate": Ratio("units_returned", "units_sold", places=4),
}


def measures_for(metrics: Iterable[str]) -> list[Column]:
    """Return the deduplicated aggregate expressions required by ``metrics``."""
    required_measures: list[str] = []
    for name in metrics:
        if name in RATIOS:
            required_measures += [RATIOS[name].numerator, RATIOS[name].denominator]
        elif name in MEASURES:
            required_measures.append(name)
        else:
            raise ValueError(
                f"Unknown metric {name!r}; choose from {sorted([*MEASURES, *RATIOS])}"
            )
    return [
        expr(MEASURES[name]).alias(name) for name in dict.fromkeys(required_measures)
    ]


def metric(name: str) -> Column:
    """Return the expression that computes a metric from already aggregated measures."""
    if name not in RATIOS:
        return col(name)
    numerator, denominator, places = RATIOS[name]
    return rounded_ratio(col(numerator), col(denominator), places).alias(name)


def summarize(
    facts: DataFrame, dimensions: Iterable[str], metrics: Iterable[str]
) -> DataFrame:
    """Compute ``metrics`` grouped by ``dimensions``, keeping groups with null dimension values."""
    dimensions = list(dimensions)
    metrics = list(metrics)
    return (
        facts.groupBy(*dimensions)
        .agg(*measures_for(metrics))
        .select(*dimensions, *map(metric, metrics))
    )
