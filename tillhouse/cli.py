"""Run a warehouse job. The exit status is 1 if its checks fail, and 2 if it cannot run as requested."""

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.analytics import queries as analytics_queries
from tillhouse.analytics.semantic import (
    DIMENSIONS,
    TIME_GRAINS,
    MetricRequest,
    evaluate_request,
)
from tillhouse.ml import queries as ml_queries
from tillhouse.models.catalog import CATALOG, TABLES, Models
from tillhouse.models.documentation import build_data_dictionary
from tillhouse.models.metrics import MEASURES, RATIOS
from tillhouse.models.snapshots import PRODUCT_HISTORY, PRODUCT_HISTORY_WITH_DELETES
from tillhouse.models.staging import stage_products
from tillhouse.models.stored import StoredModels, run_sql
from tillhouse.plans.build import (
    build_gated,
    build_selected,
    build_warehouse,
    resume_build,
    verify,
)
from tillhouse.plans.item_fact import backfill_item_fact, load_item_fact
from tillhouse.plans.promotion import promote
from tillhouse.plans.refresh import refresh_warehouse
from tillhouse.plans.sampling import sample_customers
from tillhouse.plans.snapshot import StaleRunError, snapshot_each_extract, take_snapshot
from tillhouse.plans.upkeep import apply_item_changes, init_category_totals
from tillhouse.quality import queries as quality_queries
from tillhouse.quality.audit import audit_environment
from tillhouse.quality.freshness import check_freshness
from tillhouse.quality.quarantine import quarantine_sources
from tillhouse.quality.reconciliation import compare_builds
from tillhouse.quality.report import Report
from tillhouse.quality.suite import declared_on, run_data_tests
from tillhouse.session import build_session
from tillhouse.sources.feed import sources_after
from tillhouse.sources.reader import SOURCE_FORMATS, SourceError, Sources
from tillhouse.sources.schemas import ITEM_FEED, PRODUCT_EXTRACTS
from tillhouse.storage.warehouse import MissingTableError, Warehouse
from tillhouse.streaming import customers, item_changes, matching, products, revenue

STREAMS = {
    "item-fact": item_changes.item_fact_job,
    "feed-quality": item_changes.feed_quality_job,
    "late-shipments": item_changes.late_shipment_job,
    "segment-revenue": revenue.segment_revenue_job,
    "daily-revenue": revenue.daily_category_revenue_job,
    "hourly-revenue": revenue.hourly_revenue_job,
    "hourly-revenue-by-arrival": revenue.hourly_revenue_by_arrival_job,
    "customer-lifetime": customers.customer_lifetime_job,
    "order-item-match": matching.order_item_match_job,
    "product-history": products.product_history_job,
}

REPORTS = {
    name: query
    for module in (analytics_queries, ml_queries, quality_queries)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, print its report if it has one, and return the exit status."""
    options = _build_parser().parse_args(argv)
    try:
        report = options.job(
            SparkSession.getActiveSession() or build_session(), options
        )
    except (MissingTableError, SourceError, StaleRunError) as error:
        print(f"tillhouse: {error}", file=sys.stderr)
        return 2
    if report is None:
        return 0
    print(*report.frame.columns, sep="\t")
    for row in report.rows:
        print(*row, sep="\t")
    return 0 if report.passed else 1


def _build(spark: SparkSession, options: Namespace) -> Report:
    """Build, test and audit the warehouse."""
    sources = _get_sources(spark, options)
    warehouse = _get_warehouse(spark, options)
    if options.select:
        return build_selected(
            sources, warehouse, options.select, options.run_at, options.full_refresh
        )
    return (build_gated if options.gated else build_warehouse)(
        sources, warehouse, options.run_at, options.full_refresh
    )


def _resume(spark: SparkSession, options: Namespace) -> Report | None:
    """Resume an interrupted build."""
    written_tables, statuses = resume_build(
        _get_sources(spark, options), _get_warehouse(spark, options)
    )
    print(*written_tables, sep="\n")
    return statuses


def _refresh(spark: SparkSession, options: Namespace) -> Report:
    """Rebuild the warehouse after a source refresh, and print its control totals and audits."""
    totals, audits = refresh_warehouse(
        _get_sources(spark, options), _get_warehouse(spark, options)
    )
    for name, value in totals._asdict().items():
        print(name, value, sep="\t")
    return audits


def _promote(spark: SparkSession, options: Namespace) -> Report:
    """Publish the environment's tables if every check passes."""
    prod = Warehouse(spark, options.root, options.to)
    return promote(
        _get_sources(spark, options),
        _get_warehouse(spark, options),
        prod,
        options.approved,
    )


def _diff(spark: SparkSession, options: Namespace) -> None:
    """Show what publishing this environment would change in the target environment."""
    sources = _get_sources(spark, options)
    published = Warehouse(spark, options.root, options.to)
    candidate = _get_warehouse(spark, options)
    for warehouse in (published, candidate):
        StoredModels(warehouse).require(TABLES)
    compare_builds(Models(sources, published), Models(sources, candidate)).show(
        truncate=False
    )


def _load_items(spark: SparkSession, options: Namespace) -> None:
    """Merge new items into the item fact table."""
    load_item_fact(
        _get_sources(spark, options),
        _get_warehouse(spark, options),
        options.full_refresh,
    )


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill a date range of the item fact table."""
    backfill_item_fact(
        _get_sources(spark, options),
        _get_warehouse(spark, options),
        options.first_day,
        options.last_day,
    )


def _snapshot(spark: SparkSession, options: Namespace) -> None:
    """Update the product history from the catalog if --run-at is given, otherwise from all new extracts."""
    models = Models(_get_sources(spark, options))
    warehouse = _get_warehouse(spark, options)
    history = PRODUCT_HISTORY_WITH_DELETES if options.with_deletes else PRODUCT_HISTORY
    if options.run_at:
        take_snapshot(warehouse, history, models["stg_products"], options.run_at)
    else:
        snapshot_each_extract(
            warehouse, history, stage_products(models[PRODUCT_EXTRACTS])
        )


def _upkeep(spark: SparkSession, options: Namespace) -> None:
    """Incrementally update the category totals with one batch of the item feed."""
    sources = _get_sources(spark, options)
    warehouse = _get_warehouse(spark, options)
    init_category_totals(sources, warehouse)
    apply_item_changes(
        sources,
        warehouse,
        sources.table(ITEM_FEED).filter(col("batch_no") == options.batch_no),
    )


def _test(spark: SparkSession, options: Namespace) -> Report:
    """Run the data tests for the selected models, whether or not they are stored."""
    return run_data_tests(
        _get_models(spark, options), declared_on(options.models, available=CATALOG)
    )


def _verify(spark: SparkSession, options: Namespace) -> Report:
    """Run every data test and audit on the stored tables."""
    return verify(_get_sources(spark, options), _get_warehouse(spark, options))


def _audit(spark: SparkSession, options: Namespace) -> Report:
    """Reconcile the stored fact tables with staging."""
    return audit_environment(
        _get_sources(spark, options), _get_warehouse(spark, options)
    )


def _freshness(spark: SparkSession, options: Namespace) -> Report:
    """Check each source's freshness based on its latest row."""
    return check_freshness(_get_sources(spark, options), options.checked_at)


def _quarantine(spark: SparkSession, options: Namespace) -> None:
    """Split the sources into valid and quarantined rows."""
    quarantine_sources(_get_sources(spark, options), options.output)


def _sample(spark: SparkSession, options: Namespace) -> None:
    """Write a deterministic sample of customers as source data for dev builds."""
    sample_customers(_get_sources(spark, options), options.output, options.share)


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on a trigger interval, or until all available data is processed if none is set."""
    sources = Sources(
        spark, options.sources, options.source_format, options.files_per_batch
    )
    STREAMS[options.name](sources, _get_warehouse(spark, options)).start(
        options.interval
    ).awaitTermination()


def _report(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined report, data quality check or predictive model."""
    query = REPORTS[options.name]
    if options.root and "warehouse" in inspect.signature(query).parameters:
        _write_or_show(
            query(spark, options.sources, _get_warehouse(spark, options)), options
        )
    else:
        _write_or_show(query(spark, options.sources), options)


def _metrics(spark: SparkSession, options: Namespace) -> None:
    """Query governed metrics from the semantic layer."""
    filters = {dimension: values for dimension, *values in options.where}
    request = MetricRequest(
        options.metrics,
        options.by,
        options.grain,
        filters,
        options.first_day,
        options.last_day,
    )
    _write_or_show(evaluate_request(_get_models(spark, options), request), options)


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run a SQL query against the stored models."""
    _write_or_show(run_sql(_get_warehouse(spark, options), options.query), options)


def _dictionary(spark: SparkSession, options: Namespace) -> Report:
    """Generate a data dictionary for the stored models."""
    return Report(
        build_data_dictionary(_get_warehouse(spark, options)), lambda row: True
    )


def _get_sources(spark: SparkSession, options: Namespace) -> Sources:
    sources = Sources(spark, options.sources, options.source_format)
    return sources_after(sources) if options.apply_feed else sources


def _get_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.root, options.environment)


def _get_models(spark: SparkSession, options: Namespace) -> Models:
    return Models(
        _get_sources(spark, options),
        _get_warehouse(spark, options) if options.root else None,
    )


def _write_or_show(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    parse_datetime = datetime.fromisoformat
    parse_date = date.fromisoformat

    def add_command(
        name: str, job: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__, parents=list(parents)
        )
        subparser.set_defaults(job=job)
        return subparser

    def make_option(flag: str, *parents: ArgumentParser, **kwargs) -> ArgumentParser:
        option_parser = ArgumentParser(add_help=False, parents=list(parents))
        option_parser.add_argument(flag, **kwargs)
        return option_parser

    source_dir = make_option(
        "--sources", required=True, help="where the raw tables are"
    )
    source_format = make_option(
        "--source-format", source_dir, choices=SOURCE_FORMATS, default="parquet"
    )
    sources = make_option(
        "--apply-feed",
        source_format,
        action="store_true",
        help="bring the items up to date from their feed",
    )
    environment = make_option("--environment", default="dev")
    root = make_option(
        "--root",
        environment,
        required=True,
        help="the folder that holds the environments",
    )
    optional_root = make_option(
        "--root", environment, help="read the models that are stored under this folder"
    )
    output = make_option("--output", required=True, help="a folder for the new tables")
    optional_output = make_option(
        "--output",
        help="a new folder for the whole result; without it, show the first rows",
    )
    full_refresh = make_option(
        "--full-refresh", action="store_true", help="rebuild the item fact as a whole"
    )
    target = make_option("--to", default="prod", help="the environment to publish to")

    build = add_command("build", _build, sources, root, full_refresh)
    build.add_argument(
        "--run-at",
        type=parse_datetime,
        required=True,
        help="the UTC time to record in the product history",
    )
    scope = build.add_mutually_exclusive_group()
    scope.add_argument(
        "--gated",
        action="store_true",
        help="skip whatever depends on a model that fails its tests",
    )
    scope.add_argument(
        "--select", metavar="MODEL", help="build only this model and its ancestors"
    )
    add_command("resume", _resume, sources, root)
    add_command("refresh", _refresh, sources, root)
    add_command("diff", _diff, sources, root, target)
    promotion = add_command("promote", _promote, sources, root, target)
    promotion.add_argument(
        "--approved", action="store_true", help="without this, nothing is published"
    )
    add_command("load-items", _load_items, sources, root, full_refresh)
    backfill = add_command("backfill", _backfill, sources, root)
    backfill.add_argument("first_day", type=parse_date)
    backfill.add_argument("last_day", type=parse_date)
    snapshot = add_command("snapshot", _snapshot, sources, root)
    snapshot.add_argument("--run-at", type=parse_datetime)
    snapshot.add_argument(
        "--with-deletes",
        action="store_true",
        help="keep the history that closes retired products",
    )
    add_command("upkeep", _upkeep, sources, root).add_argument("batch_no", type=int)

    add_command("test", _test, sources, optional_root).add_argument(
        "models", nargs="+", choices=CATALOG
    )
    add_command("verify", _verify, sources, root)
    add_command("audit", _audit, sources, root)
    add_command("freshness", _freshness, sources).add_argument(
        "checked_at", type=parse_datetime
    )
    add_command("quarantine", _quarantine, sources, output)
    add_command("sample", _sample, sources, output).add_argument(
        "--share", type=float, default=0.1
    )

    stream = add_command("stream", _stream, source_format, root)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("--interval", help="for example '1 minute'")
    stream.add_argument("--files-per-batch", type=int)
    add_command(
        "report", _report, source_dir, optional_root, optional_output
    ).add_argument("name", choices=sorted(REPORTS))
    metrics = add_command("metrics", _metrics, sources, optional_root, optional_output)
    metrics.add_argument("metrics", nargs="+", choices=[*MEASURES, *RATIOS])
    metrics.add_argument("--by", nargs="+", choices=DIMENSIONS, default=[])
    metrics.add_argument("--grain", choices=TIME_GRAINS)
    metrics.add_argument(
        "--where",
        nargs="+",
        action="append",
        default=[],
        metavar=("DIMENSION", "VALUE"),
    )
    metrics.add_argument("--first-day", type=parse_date)
    metrics.add_argument("--last-day", type=parse_date)

    add_command("sql", _sql, root, optional_output).add_argument("query")
    add_command("dictionary", _dictionary, root)
    return parser
