"""Integrity checks for SCD Type 2 history, which cannot be rebuilt if corruption goes unnoticed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, isnull, lead, lit, struct, when

from tillhouse.operators.frames import union_all
from tillhouse.operators.history import HistorySpec
from tillhouse.operators.merge import deduplicate_by_key


def audit_history(
    history_df: DataFrame, current_df: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Audit a history table against the current staged rows, returning one row per key and ``finding``.

    ``overlap``, ``gap`` and ``empty_period`` indicate corrupt validity intervals. The rest indicate drift from
    the source: ``unrecorded`` (no open version), ``outdated`` (tracked columns differ), ``retired`` (removed
    from the source but still open) and ``ambiguous`` (source rows conflict and will be rejected).
    """
    return (
        union_all(
            [
                _find_validity_errors(history_df, spec),
                _find_stale_keys(history_df, current_df, spec),
            ]
        )
        .dropna()
        .distinct()
    )


def _find_validity_errors(history_df: DataFrame, spec: HistorySpec) -> DataFrame:
    start = col("valid_from")
    end = col("valid_to")
    next_start = lead(start).over(Window.partitionBy(spec.key).orderBy(start))
    finding = when(end <= start, "empty_period").when(
        next_start.isNotNull() & (end.isNull() | (end > next_start)), "overlap"
    )
    gap_allowed = (
        col("end_reason").eqNullSafe("deleted") if spec.closes_absent else lit(False)
    )
    return history_df.select(
        spec.key,
        finding.when(~end.eqNullSafe(next_start) & ~gap_allowed, "gap").alias(
            "finding"
        ),
    )


def _find_stale_keys(
    history_df: DataFrame, current_df: DataFrame, spec: HistorySpec
) -> DataFrame:
    tracked = struct(*spec.tracked)
    open_versions = history_df.filter(isnull("valid_to")).select(
        spec.key, tracked.alias("recorded")
    )
    deduped = deduplicate_by_key(current_df.select(spec.key, *spec.columns), [spec.key])
    finding = (
        when(col("conflict"), "ambiguous")
        .when(isnull("recorded"), "unrecorded")
        .when(isnull("conflict"), "retired")
        .when(col("recorded") != tracked, "outdated")
    )
    return deduped.join(open_versions, spec.key, "full").select(
        spec.key, finding.alias("finding")
    )
