"""Evaluate a table of metric requests in batches, with one scan of the item fact table per batch.

As with grouping sets, each fact row is expanded to one grouping key per matching request, and a single
aggregation pre-aggregates them before the shuffle. Invalid requests are rejected without failing the others.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillhouse.analytics.semantic import (
    CUSTOMER_DIMENSIONS,
    DIMENSIONS,
    TIME_GRAINS,
    MetricRequest,
    with_dimensions,
)
from tillhouse.models.catalog import Models
from tillhouse.models.facts import ITEM_FACT
from tillhouse.models.metrics import summarize
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import distinct_keys
from tillhouse.storage.scratch import materialize

METRICS = (
    "order_count",
    "units_sold",
    "total_revenue",
    "total_gross_margin",
    "avg_order_value",
    "gross_margin_pct",
)
REQUESTS_PER_PASS = 16

_CELL_ARRAY_TYPE = f"array<struct<request_id bigint, period date, {', '.join(f'{name} string' for name in DIMENSIONS)}>>"


def evaluate_request_table(
    models: Models,
    requests: DataFrame,
    metrics: Sequence[str] = METRICS,
    per_pass: int = REQUESTS_PER_PASS,
) -> DataFrame:
    """Compute ``metrics`` for each row of the ``metric_requests`` source, grouped by its period and dimensions.

    ``period`` and the dimensions are null unless the request groups by them. A request with no ``answered``
    rows gets one row with the reason in ``status``: ``unknown_grain``, ``unknown_dimension``, ``reversed_days``
    or ``no_sales``. Null lists are treated as empty, duplicate entries are ignored, and names and values
    must match exactly.
    """
    checked_requests = requests.withColumn("refusal", _rejection_reason())
    models.computed_once(ITEM_FACT)
    batches = _batch_requests(
        checked_requests.filter(isnull("refusal")).toLocalIterator(), metrics, per_pass
    )
    batch_results = [
        materialize(_evaluate_request_batch(models, batch, metrics))
        for batch in batches
    ]
    results = union_all(batch_results or [_evaluate_request_batch(models, {}, metrics)])

    unmatched_requests = checked_requests.join(
        distinct_keys(results, "request_id"), "request_id", "left_anti"
    )
    return union_all(
        [
            unmatched_requests.select(
                "request_id", coalesce("refusal", lit("no_sales")).alias("status")
            ),
            results.withColumn("status", lit("answered")),
        ]
    )


def _rejection_reason() -> Column:
    def is_unknown(dimension: Column) -> Column:
        return dimension.isNull() | ~dimension.isin(*DIMENSIONS)

    return (
        when(~col("time_grain").isin(*TIME_GRAINS), "unknown_grain")
        .when(
            exists("group_by", is_unknown) | exists("filters.dimension", is_unknown),
            "unknown_dimension",
        )
        .when(col("first_day") > col("last_day"), "reversed_days")
    )


def _batch_requests(
    rows: Iterable[Row], metrics: Sequence[str], per_pass: int
) -> Iterator[dict[int, MetricRequest]]:
    """Yield batches of up to ``per_pass`` requests, keyed by request ID.

    Requests that use a customer dimension are batched separately because they exclude unknown customers.
    """
    pending: defaultdict[bool, dict[int, MetricRequest]] = defaultdict(dict)
    for row in rows:
        filters = defaultdict(list)
        for dimension, value in row.filters or ():
            filters[dimension].append(value)
        request = MetricRequest(
            metrics,
            row.group_by or (),
            row.time_grain,
            filters,
            row.first_day,
            row.last_day,
        )
        uses_all_facts = request.named.isdisjoint(CUSTOMER_DIMENSIONS)
        pending[uses_all_facts][row.request_id] = request
        if len(pending[uses_all_facts]) >= per_pass:
            yield pending.pop(uses_all_facts)
    yield from pending.values()


def _evaluate_request_batch(
    models: Models, requests: Mapping[int, MetricRequest], metrics: Sequence[str]
) -> DataFrame:
    def build_grouping_key(request_id: int, request: MetricRequest) -> Column:
        dimension_cols = [
            col(name) if name in request.dimensions else lit(None).alias(name)
            for name in DIMENSIONS
        ]
        id_cols = lit(request_id).alias("request_id"), request.period().alias("period")
        return when(request.covers(), struct(*id_cols, *dimension_cols))

    facts = with_dimensions(
        models, {name for request in requests.values() for name in request.named}
    )
    grouping_keys = array(
        *[build_grouping_key(*entry) for entry in requests.items()]
    ).cast(_CELL_ARRAY_TYPE)
    exploded = (
        facts.withColumn("cell", explode(grouping_keys))
        .filter(isnotnull("cell"))
        .drop(*DIMENSIONS)
    )
    return summarize(
        exploded.select("*", "cell.*"), ["request_id", "period", *DIMENSIONS], metrics
    )
