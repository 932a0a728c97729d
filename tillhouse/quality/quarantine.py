"""Source validation that keeps rows fit for a build and quarantines the rest with a rejection reason."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when

from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.key_sets import KeySet
from tillhouse.operators.merge import deduplicate_by_key
from tillhouse.quality.declarations import GENDERS, ORDER_STATUSES
from tillhouse.session import run_in_parallel, table_codec
from tillhouse.sources.reader import Sources
from tillhouse.sources.schemas import CENTERS, ORDER_ITEMS, ORDERS, PRODUCTS, USERS
from tillhouse.sources.writer import write_sources
from tillhouse.storage.files import Folder
from tillhouse.storage.scratch import materialize, scratch_scope

VALID = "kept"


@dataclass(frozen=True)
class ValidationRules:
    """Validation rules for one source. ``parents`` maps each foreign key column to the source it references."""

    key: str
    required: tuple[str, ...] = ()
    accepted: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    parents: Mapping[str, str] = field(default_factory=dict)


VALIDATION_RULES = {
    USERS: ValidationRules("id", accepted={"gender": GENDERS}),
    PRODUCTS: ValidationRules("id"),
    ORDERS: ValidationRules(
        "order_id",
        required=("user_id",),
        accepted={"status": ORDER_STATUSES},
        parents={"user_id": USERS},
    ),
    ORDER_ITEMS: ValidationRules(
        "id",
        required=("order_id", "user_id", "product_id", "sale_price"),
        parents={"order_id": ORDERS, "product_id": PRODUCTS},
    ),
}

# Validate parent tables before their children so that rejections cascade.
VALIDATION_STAGES = ((USERS, PRODUCTS), (ORDERS,), (ORDER_ITEMS,))


@dataclass(frozen=True)
class QuarantineResult:
    """The valid (``kept``) sources, the ``rejected`` rows with a ``reason`` column, and one row per rejected key."""

    kept: Sources
    rejected: Sources
    rejected_keys: DataFrame


def quarantine_sources(sources: Sources, location: str) -> QuarantineResult:
    """Write valid rows to ``<location>/kept`` and rejected rows to ``<location>/quarantine``.

    Exact duplicates are deduplicated. If a key fails validation, all its rows are rejected with the
    first reason that applies: ``conflict``, ``missing_value``, ``bad_value`` or ``orphan``.

    Each source is written once to ``<location>/screened``, partitioned by ``reason``, and the valid
    partition is published with a rename. One row per rejected key remains in that directory.
    """
    spark = sources.spark
    valid_sources = write_sources(
        spark, {CENTERS: sources.with_undeclared(CENTERS)}, f"{location}/{VALID}"
    )

    def split_source(name: str) -> DataFrame:
        df = sources.with_undeclared(name)
        key = VALIDATION_RULES[name].key
        with scratch_scope():
            invalid_df = _publish_valid_rows(
                _validate_rows(df, VALIDATION_RULES[name], valid_sources),
                location,
                name,
            )
        return lookup_join(
            KeySet(invalid_df, key).inside(df, key),
            invalid_df.select(key, "reason"),
            key,
        )

    rejected_rows: dict[str, DataFrame] = {}
    for names in VALIDATION_STAGES:
        rejected_rows.update(
            zip(
                names,
                run_in_parallel(spark, [partial(split_source, name) for name in names]),
            )
        )
    rejected = write_sources(spark, rejected_rows, f"{location}/quarantine")
    return QuarantineResult(
        valid_sources,
        rejected,
        union_all(_rejected_keys(rejected, name) for name in VALIDATION_RULES),
    )


def _validate_rows(
    df: DataFrame, rules: ValidationRules, valid_sources: Sources
) -> DataFrame:
    """Return one row per key, with ``reason`` set to its rejection reason or to ``kept`` if it is valid."""
    deduped = _deduplicate_with_conflict_flag(df, rules.key)
    reason = when(col("conflict"), "conflict")
    for column in rules.required:
        reason = reason.when(isnull(column), "missing_value")
    for column, values in rules.accepted.items():
        reason = reason.when(~col(column).isin(*values), "bad_value")
    for column, parent in rules.parents.items():
        deduped = KeySet(
            valid_sources.table(parent), VALIDATION_RULES[parent].key
        ).flag(deduped, column, f"{column}_is_kept")
        reason = reason.when(~col(f"{column}_is_kept"), "orphan")
    return deduped.select(*df.columns, reason.otherwise(VALID).alias("reason"))


def _deduplicate_with_conflict_flag(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by key and add ``conflict``. Keys are counted first to avoid shuffling rows with a unique key."""
    duplicate_keys = KeySet(
        materialize(df.groupBy(key).count().filter("count > 1")), key
    )
    unique_df = duplicate_keys.outside(df.filter(isnotnull(key)), key).withColumn(
        "conflict", lit(False)
    )
    duplicate_or_null_df = duplicate_keys.inside(df, key).unionByName(
        df.filter(isnull(key))
    )
    return unique_df.unionByName(
        deduplicate_by_key(duplicate_or_null_df, [key]).drop("row_count")
    )


def _publish_valid_rows(validated_df: DataFrame, location: str, name: str) -> DataFrame:
    """Write the validated rows, publish the valid partition as a source, and return the rejected rows."""
    spark = validated_df.sparkSession
    staging_path = f"screened/{name}"
    validated_df.write.parquet(
        f"{location}/{staging_path}",
        partitionBy="reason",
        compression=table_codec(spark),
    )
    folder = Folder(spark, location)
    if folder.exists(f"{staging_path}/reason={VALID}"):
        folder.publish(f"{staging_path}/reason={VALID}", f"{VALID}/{name}.parquet")
    else:
        write_sources(
            spark, {name: validated_df.drop("reason").limit(0)}, f"{location}/{VALID}"
        )
    return spark.read.schema(validated_df.schema).parquet(f"{location}/{staging_path}")


def _rejected_keys(rejected: Sources, name: str) -> DataFrame:
    group_cols = (
        lit(name).alias("source"),
        col(VALIDATION_RULES[name].key).alias("row_key"),
        "reason",
    )
    return (
        rejected.with_undeclared(name)
        .groupBy(*group_cols)
        .agg(count("*").alias("row_count"))
    )
