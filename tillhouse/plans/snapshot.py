"""Incremental updates to a stored SCD Type 2 history from catalog extracts.

Closed versions are stored in an append-only partition. Each run reads and rewrites only the
open versions, so its cost scales with the size of the catalog, not the length of the history.
"""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from tillhouse.functions.dates import to_naive_utc, utc_literal
from tillhouse.models.stored import open_environment
from tillhouse.operators.history import (
    HistorySpec,
    deduplicate_extracts,
    build_scd2_versions,
)
from tillhouse.operators.joins import distinct_keys, lookup_join
from tillhouse.storage.changes import Append, Change, Mark
from tillhouse.storage.scratch import materialize, scratch_scope
from tillhouse.storage.warehouse import Warehouse

OPEN, CLOSED = "open", "closed"
STATE_PARTITION_EXPR = f"if(valid_to is null, '{OPEN}', '{CLOSED}')"


class StaleRunError(ValueError):
    """Raised when a run predates the latest recorded run and would require rewriting history."""


def take_snapshot(
    warehouse: Warehouse, spec: HistorySpec, current_df: DataFrame, run_at: datetime
) -> None:
    """Record the staged rows in ``current_df`` as the state at ``run_at``. Repeating the latest run is a no-op."""
    warehouse.commit(*plan_snapshot_changes(warehouse, spec, current_df, run_at))
    open_environment(warehouse)


def plan_snapshot_changes(
    warehouse: Warehouse, spec: HistorySpec, current_df: DataFrame, run_at: datetime
) -> list[Change]:
    """Return the changes that one :func:`take_snapshot` run would commit."""
    extract = current_df.withColumn("extracted_at", utc_literal(run_at))
    return plan_extract_changes(warehouse, spec, extract, [to_naive_utc(run_at)])


def plan_extract_changes(
    warehouse: Warehouse,
    spec: HistorySpec,
    extracts: DataFrame,
    run_times: Sequence[datetime],
) -> list[Change]:
    """Return the changes that apply the staged ``extracts``, taken at ``run_times``, to a history table.

    Conflicting rows for a key within one extract go to ``<table>_rejected``. Late-arriving rows for the
    latest recorded extract go to ``<table>_late`` if they would have changed the history.
    """
    last_run_at = get_latest_run_time(warehouse, spec)
    late_changes = []
    if last_run_at is not None and run_times and min(run_times) <= last_run_at:
        if min(run_times) < last_run_at:
            raise StaleRunError(
                f"{spec.table} is at {last_run_at}, and cannot take a run dated {min(run_times)}"
            )
        late_changes = _quarantine_late_rows(
            warehouse,
            spec,
            extracts.filter(col("extracted_at") == utc_literal(last_run_at)),
        )
        run_times = [run_at for run_at in run_times if run_at > last_run_at]
        extracts = extracts.filter(col("extracted_at") > utc_literal(last_run_at))
    if not run_times:
        return late_changes

    deduped = deduplicate_extracts(extracts, spec)
    return [
        *late_changes,
        *_plan_history_update(
            warehouse,
            spec,
            deduped,
            _conflicting_rows(extracts, deduped, spec),
            run_times,
        ),
    ]


def _quarantine_late_rows(
    warehouse: Warehouse, spec: HistorySpec, replayed_extract: DataFrame
) -> list[Change]:
    """Plan to quarantine replayed rows missing from the history, with a warning. Skip rows already quarantined."""
    late_table = f"{spec.table}_late"
    identity = struct(spec.key, *spec.tracked).alias("identity")
    open_versions = warehouse.read(spec.table, [OPEN]).select(identity)
    late_rows = replayed_extract.select(
        spec.key, *spec.columns, "extracted_at", identity
    )
    late_rows = lookup_join(late_rows, open_versions, "identity", "left_anti").drop(
        "identity"
    )
    for table in (f"{spec.table}_rejected", late_table):
        late_rows = (
            late_rows.subtract(warehouse.read(table))
            if table in warehouse
            else late_rows
        )
    if late_rows.isEmpty():
        return []
    logging.getLogger(__name__).warning(
        "Rows came for an extract that is already recorded; see %s", late_table
    )
    return [Append(late_table, late_rows)]


def snapshot_each_extract(
    warehouse: Warehouse, spec: HistorySpec, extracts: DataFrame
) -> None:
    """Run one snapshot for each staged extract that is newer than the latest recorded run.

    The extracts are partitioned by ``extracted_at`` once, so each run reads only its own partition.
    """
    last_run_at = get_latest_run_time(warehouse, spec)
    if last_run_at is not None:
        extracts = extracts.filter(col("extracted_at") > utc_literal(last_run_at))
    with scratch_scope():
        deduped = materialize(
            deduplicate_extracts(extracts, spec), partition_by="extracted_at"
        )
        rejected = materialize(_conflicting_rows(extracts, deduped, spec))
        for run_at in get_extract_times(deduped):
            in_run = col("extracted_at") == utc_literal(run_at)
            warehouse.commit(
                *_plan_history_update(
                    warehouse,
                    spec,
                    deduped.filter(in_run),
                    rejected.filter(in_run),
                    [run_at],
                )
            )
    open_environment(warehouse)


def _conflicting_rows(
    extracts: DataFrame, deduped: DataFrame, spec: HistorySpec
) -> DataFrame:
    conflicts = deduped.filter("conflict").select(
        spec.key, col("extracted_at").alias("conflict_at")
    )
    extract_rows = extracts.select(spec.key, *spec.columns, "extracted_at")
    return lookup_join(
        extract_rows,
        conflicts,
        spec.key,
        "left_semi",
        col("extracted_at") == col("conflict_at"),
    )


def _plan_history_update(
    warehouse: Warehouse,
    spec: HistorySpec,
    deduped: DataFrame,
    rejected: DataFrame,
    run_times: Sequence[datetime],
) -> list[Change]:
    open_versions = (
        warehouse.read(spec.table, [OPEN]) if spec.table in warehouse else None
    )
    return [
        Append(
            spec.table,
            build_scd2_versions(deduped, spec, open_versions, run_times),
            STATE_PARTITION_EXPR,
            dropping=[OPEN],
        ),
        Append(f"{spec.table}_rejected", rejected),
        Mark(f"{spec.table}.run_at", max(run_times).isoformat()),
    ]


def get_latest_run_time(warehouse: Warehouse, spec: HistorySpec) -> datetime | None:
    """Return the timestamp of the latest recorded run, or None if there are no runs."""
    marker = warehouse.mark(f"{spec.table}.run_at")
    return None if marker is None else datetime.fromisoformat(marker)


def get_extract_times(extracts: DataFrame) -> list[datetime]:
    """Return the distinct extract timestamps in ascending order, collecting only one row per extract."""
    return sorted(
        row.extracted_at for row in distinct_keys(extracts, "extracted_at").collect()
    )


def read_history(
    warehouse: Warehouse, spec: HistorySpec, extracts: DataFrame
) -> DataFrame:
    """Read the history table. Before the first run, return an empty one with column types from ``extracts``."""
    if spec.table in warehouse:
        return warehouse.read(spec.table)
    return build_scd2_versions(
        deduplicate_extracts(extracts.filter(lit(False)), spec), spec
    )
