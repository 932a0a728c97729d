"""SCD Type 2 history: one row per version of a key, with its validity period."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    get,
    lag,
    lead,
    lit,
    md5,
    struct,
    when,
)

from tillhouse.functions.dates import utc_literal
from tillhouse.operators.frames import union_all
from tillhouse.operators.merge import deduplicate_by_key


@dataclass(frozen=True)
class HistorySpec:
    """The columns and change detection rules of an SCD Type 2 table.

    A version stores ``columns`` as of the time it opened. Only a change in one of the
    ``tracked`` columns opens a new version. With ``closes_absent``, a key that is missing from an
    extract is treated as a hard delete, which closes its version.
    """

    table: str
    key: str
    columns: tuple[str, ...]
    tracked: tuple[str, ...]
    closes_absent: bool = False


def deduplicate_extracts(extracts: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return one row per key and ``extracted_at``, setting ``conflict`` where the duplicates differ."""
    keys = [spec.key, "extracted_at"]
    return deduplicate_by_key(extracts.select(*keys, *spec.columns), keys).drop(
        "row_count"
    )


def build_scd2_versions(
    extracts: DataFrame,
    spec: HistorySpec,
    open_versions: DataFrame | None = None,
    run_times: Sequence[datetime] = (),
) -> DataFrame:
    """Build SCD Type 2 versions from the :func:`deduplicate_extracts` output for any number of extracts.

    ``open_versions`` come from an existing history and are returned, closed or still open, with the
    new versions. Conflicting records change nothing. ``run_times`` lists the extract times, and is
    needed only to detect deletes. Window partitions hold one row per extract, even for a hot key.
    """
    events = extracts.withColumnRenamed("extracted_at", "valid_from")
    if open_versions is not None:
        open_events = open_versions.select(
            spec.key, *spec.columns, "valid_from", lit(False).alias("conflict")
        )
        events = union_all([events, open_events])
    key_window = Window.partitionBy(spec.key).orderBy("valid_from")
    if spec.closes_absent:
        events = _with_delete_events(
            events.withColumn("next_seen", lead("valid_from").over(key_window)),
            run_times,
        )
    else:
        events = events.withColumn("absent", lit(False))

    tracked_values = when(~col("absent"), struct(*spec.tracked))
    changes = (
        events.filter(col("absent") | ~col("conflict"))
        .withColumn(
            "changed", ~tracked_values.eqNullSafe(lag(tracked_values).over(key_window))
        )
        .filter("changed")
    )
    next_is_delete = lead("absent").over(key_window)
    periods = changes.withColumns(
        {
            "valid_to": lead("valid_from").over(key_window),
            "end_reason": when(next_is_delete, "deleted").when(
                ~next_is_delete, "changed"
            ),
        }
    )
    return periods.filter(~col("absent")).select(
        spec.key,
        *spec.columns,
        md5(concat_ws("|", spec.key, "valid_from")).alias("scd_id"),
        col("valid_from").alias("updated_at"),
        "valid_from",
        "valid_to",
        *(["end_reason"] if spec.closes_absent else []),
    )


def _with_delete_events(events: DataFrame, run_times: Sequence[datetime]) -> DataFrame:
    """Add a delete event (``absent``) after each record whose key is missing from the next extract."""
    runs = array(*[utc_literal(run) for run in sorted(run_times)]).cast(
        "array<timestamp_ntz>"
    )
    next_run = get(F.filter(runs, lambda run: run > col("valid_from")), 0)
    missing_next = ~col("next_run").eqNullSafe(col("next_seen"))
    return (
        events.withColumn("next_run", next_run)
        .withColumn(
            "absent",
            explode(when(missing_next, lit([False, True])).otherwise(lit([False]))),
        )
        .withColumn(
            "valid_from",
            when(col("absent"), col("next_run")).otherwise(col("valid_from")),
        )
    )
