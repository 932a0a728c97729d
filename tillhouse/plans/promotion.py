"""Promote a dev build to prod only if it passes validation."""

from functools import partial

from tillhouse.models.catalog import TABLES, Models
from tillhouse.models.stored import StoredModels
from tillhouse.operators.frames import create_local_df
from tillhouse.plans.build import row_counts, verify
from tillhouse.quality.report import Report
from tillhouse.session import run_in_parallel
from tillhouse.sources.reader import Sources
from tillhouse.storage.warehouse import Warehouse


def promote(
    sources: Sources, dev: Warehouse, prod: Warehouse, approved: bool
) -> Report:
    """Copy the tables built in ``dev`` to ``prod``, if approved and every test and audit passes.

    Prod receives all tables in a single commit, or is left untouched. The rows are copied, so prod
    never depends on dev's files. Returns a report with one row per table.
    """
    if dev.location == prod.location:
        raise ValueError(
            f"Dev and prod must be separate locations, but both are {dev.location}"
        )
    dev_models = StoredModels(dev)
    dev_models.require(TABLES)
    dev_counts, checks = run_in_parallel(
        sources.spark,
        [
            partial(row_counts, Models(sources, dev), TABLES),
            partial(verify, sources, dev),
        ],
    )
    promoted = approved and checks.passed
    if promoted:
        prod.copy_from(
            dev, [table for name in TABLES for table in dev_models.tables_of(name)]
        )

    prod_tables = [name for name in TABLES if name in StoredModels(prod)]
    prod_counts = row_counts(Models(sources, prod), prod_tables) if prod_tables else {}
    rows = [
        (name, dev_counts[name], len(checks.failures), promoted, prod_counts.get(name))
        for name in TABLES
    ]
    schema = "model string, dev_rows bigint, failed_checks bigint, promoted boolean, prod_rows bigint"
    return Report(
        create_local_df(sources.spark, rows, schema), lambda row: row.promoted
    )
