"""Skew-tolerant joins, for data where one key holds a large share of the rows."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log2, signum

_LOOKUP_KEY = "_lookup_key"
_UNLIMITED_PARTITIONS = 2**31 - 1
_KEY_RANGES = 16


def prepare_for_skew_join(lookup: DataFrame) -> DataFrame:
    """Prepare a grouped or windowed DataFrame for a join whose other side may have a hot key.

    AQE splits a skewed partition across tasks only if both sides come directly from a shuffle.
    A DataFrame grouped by the join key is already partitioned by it and gets no extra shuffle,
    which leaves the hot key in one task. This coalesce merges no partitions, but discards the known
    output partitioning. A DataFrame that turns out to be small at runtime is still broadcast.
    """
    return lookup.coalesce(_UNLIMITED_PARTITIONS)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup`` using :func:`prepare_for_skew_join`, preserving column order."""
    join_condition = col(key) == col(_LOOKUP_KEY)
    if condition is not None:
        join_condition &= condition
    return df.join(
        prepare_for_skew_join(lookup.withColumnRenamed(key, _LOOKUP_KEY)),
        join_condition,
        how,
    ).drop(_LOOKUP_KEY)


def point_in_time_join(
    df: DataFrame, versions: DataFrame, key: str, timestamp_col: str
) -> DataFrame:
    """Left join each row to the version of its key that was valid at ``timestamp_col``.

    Versions are valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null while open).
    """
    as_of = col(timestamp_col)
    start = col("valid_from")
    end = col("valid_to")
    return lookup_join(
        df, versions, key, "left", (start <= as_of) & (end.isNull() | (as_of < end))
    )


def distinct_keys(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """Return the distinct values of a column, so that duplicates on this side cannot fan out or skew a join."""
    return df.select(col(column).alias(alias or column)).distinct()


def flag_existing_keys(df: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add ``flag_col``, true if the row's key exists in ``keys``, which must be one column of distinct values."""
    (key,) = keys.columns
    flagged = lookup_join(df, keys.withColumn(flag_col, lit(True)), key, "left")
    return flagged.withColumn(flag_col, col(flag_col).isNotNull())


def filter_by_key_ranges(df: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to a few ranges covering all of a batch's integer keys, keeping every row that could join to it.

    The bounds are literals, so a table roughly sorted by key skips most of its row groups and
    pages, and the cost of looking up a small batch of recent keys does not grow with the history.
    """
    # 64 log-scale buckets per doubling of the key, so at most about 8,000 rows are collected.
    bucket = signum(key) * floor(log2(F.abs(col(key).cast("double")) + 1) * 64)
    bounds = sorted(
        row[1:]
        for row in batch.dropna(subset=key)
        .groupBy(bucket)
        .agg(F.min(key), F.max(key))
        .collect()
    )
    largest_gaps = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )[: _KEY_RANGES - 1]
    splits = sorted({0, *largest_gaps, len(bounds)})
    ranges = [
        col(key).between(bounds[start][0], bounds[end - 1][1])
        for start, end in zip(splits, splits[1:])
    ]
    return df.filter(reduce(or_, ranges, lit(False)))
