"""Joins that check a large table's size or skew first, to avoid unnecessary shuffles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    octet_length,
    pmod,
    row_number,
    sort_array,
    struct,
    try_element_at,
)
from pyspark.sql.types import IntegralType

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.key_sets import bit_mask, bitmap_contains, word_index

BROADCAST_BYTES = 128 << 20
MOST_LABELS = 500
HOT_KEY_ROWS = 100_000
_WORD_BYTES, _ARRAY_BYTES = 56, 24
_KEY_BUCKETS = 1024


def exceeds_broadcast_threshold(rows: DataFrame) -> bool:
    """Return whether broadcast joins are enabled but the estimated size of ``rows`` exceeds the threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        0
        <= threshold
        < int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    )


def packed_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join many wide ``rows`` to a ``lookup`` of a few scalar columns, which may have duplicate keys.

    A lookup that is too large to broadcast as is gets packed into a ``KeySet``-style bitmap, with an array per
    column and dictionary-encoded low-cardinality strings. If that fits ``BROADCAST_BYTES``, it is broadcast and
    ``rows`` is not shuffled. Otherwise this falls back to a regular join, with the same result.
    """
    has_integer_keys = all(
        isinstance(side.schema[key].dataType, IntegralType) for side in (rows, lookup)
    )
    if not (has_integer_keys and exceeds_broadcast_threshold(lookup)):
        return rows.join(lookup, key, how)
    dictionaries = _build_string_dictionaries(lookup)
    encoded = lookup.dropna(subset=key).withColumns(
        {
            name: array_position(dictionary, col(name).cast("binary")).cast("smallint")
            for name, dictionary in dictionaries.items()
        }
    )
    if _estimate_packed_bytes(encoded, key) > BROADCAST_BYTES:
        return rows.join(lookup, key, how)

    bits_up_to_key = call_function(
        "shiftleft", col("_bits"), 63 - col(key).bitwiseAND(63).cast("int")
    )
    # Unlike element_at, try_element_at returns null for a null index even in an array without nulls.
    values = {
        name: try_element_at(name, bit_count(bits_up_to_key))
        for name in lookup.drop(key).columns
    }
    values |= {
        name: try_element_at(dictionaries[name], values[name].cast("int")).cast(
            "string"
        )
        for name in dictionaries
    }
    joined = rows.join(broadcast(_pack_lookup(encoded, key)), bitmap_contains(key), how)
    return joined.select(
        key,
        *rows.drop(key).columns,
        *[value.alias(name) for name, value in values.items()],
    )


def _build_string_dictionaries(lookup: DataFrame) -> dict[str, Column]:
    """Map each low-cardinality string column to an array of its distinct values."""
    dictionaries = {}
    for name in [name for name, dtype in lookup.dtypes if dtype == "string"]:
        distinct_values = (
            lookup.select(col(name).cast("binary"))
            .dropna()
            .distinct()
            .take(MOST_LABELS + 1)
        )
        if 0 < len(distinct_values) <= MOST_LABELS:
            dictionaries[name] = array(*[lit(value) for (value,) in distinct_values])
    return dictionaries


def _pack_lookup(lookup: DataFrame, key: str) -> DataFrame:
    """Pack the keys into bitmap words with value arrays in key order. Duplicates go in separate copies of a word."""
    by_word = lookup.withColumn("_word", word_index(key)).repartition("_word")
    numbered = by_word.withColumn(
        "_copy", row_number().over(Window.partitionBy("_word", key).orderBy(key))
    )
    value_cols = lookup.drop(key).columns
    entries = sort_array(collect_list(struct(key, *value_cols)))
    arrays = [entries[name].alias(name) for name in value_cols]
    return (
        numbered.groupBy("_word", "_copy")
        .agg(bit_or(bit_mask(key)).alias("_bits"), *arrays)
        .drop("_copy")
    )


def _estimate_packed_bytes(lookup: DataFrame, key: str) -> int:
    """Estimate the in-memory size of the packed lookup, assuming each duplicate of a key takes its own word."""
    column_bytes = [
        (
            16 + coalesce(octet_length(name), lit(0))
            if dtype == "string"
            else lit(2 if dtype == "smallint" else 8)
        )
        for name, dtype in lookup.drop(key).dtypes
    ]
    num_words = count("*") - bit_count(bit_or(bit_mask(key))) + 1
    size_bytes = num_words * (_WORD_BYTES + _ARRAY_BYTES * len(column_bytes)) + F.sum(
        sum(column_bytes, lit(0))
    )
    return (
        lookup.groupBy(word_index(key))
        .agg(size_bytes.alias("size"))
        .agg(F.sum("size"))
        .first()[0]
        or 0
    )


def with_totals(rows: DataFrame, totals: DataFrame, key: str) -> DataFrame:
    """Left join ``totals`` aggregated by ``key``, reshuffling them only to let Spark split a hot key."""
    if exceeds_broadcast_threshold(rows) and not _has_hot_key(rows, key):
        return rows.join(totals, key, "left").select(
            *rows.columns, *totals.drop(key).columns
        )
    return lookup_join(rows, totals, key, "left")


def _has_hot_key(rows: DataFrame, key: str) -> bool:
    bucket_counts = rows.groupBy(pmod(F.hash(key), lit(_KEY_BUCKETS))).count()
    return bool(
        bucket_counts.agg(
            F.max("count") - F.sum("count") / _KEY_BUCKETS > HOT_KEY_ROWS
        ).first()[0]
    )
