"""Bitmap membership tests on integer keys that avoid shuffling wide rows where possible."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    isnotnull,
    lit,
    shiftright,
)

from tillhouse.operators.joins import prepare_for_skew_join

BROADCAST_WORDS = 2_000_000
_TOO_SMALL_TO_COUNT = 4 << 20


class KeySet:
    """A sparse bitmap of an integer column's non-null values, with one 64-bit word per non-empty range of 64 keys.

    Up to ``BROADCAST_WORDS`` words are broadcast, unless the session has disabled broadcast joins. A larger
    set falls back to a shuffle join, with the same result.
    """

    def __init__(self, df: DataFrame, key: str):
        keys = df.select(key).dropna()
        words = keys.groupBy(word_index(key).alias("_word")).agg(
            bit_or(bit_mask(key)).alias("_bits")
        )
        broadcast_enabled = not df.sparkSession.conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        ).startswith("-")
        size_bytes = int(
            str(keys._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        )
        can_broadcast = broadcast_enabled and (
            size_bytes <= _TOO_SMALL_TO_COUNT or words.count() <= BROADCAST_WORDS
        )
        self._words = (
            broadcast(words) if can_broadcast else prepare_for_skew_join(words)
        )

    def inside(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` is in the set."""
        return self._join(df, key, "left_semi")

    def outside(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` is null or not in the set."""
        return self._join(df, key, "left_anti")

    def flag(self, df: DataFrame, key: str, flag_col: str) -> DataFrame:
        """Add ``flag_col``, true if the row's ``key`` is in the set."""
        return (
            self._join(df, key, "left")
            .withColumn(flag_col, isnotnull("_word"))
            .drop("_word", "_bits")
        )

    def _join(self, df: DataFrame, key: str, how: str) -> DataFrame:
        return df.join(self._words, bitmap_contains(key), how)


def bitmap_contains(key: str) -> Column:
    """Return a condition that is true if ``key`` maps to ``_word`` and its bit is set in ``_bits``."""
    return (word_index(key) == col("_word")) & (
        bit_mask(key).bitwiseAND(col("_bits")) != 0
    )


def word_index(key: str) -> Column:
    return shiftright(col(key).cast("bigint"), 6)


def bit_mask(key: str) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("bigint"), col(key).bitwiseAND(63).cast("int")
    )
