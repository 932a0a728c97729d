"""Helpers for reading document tables and joining annotations back to their rows.

Ids may be null or duplicated, so a row is identified by its ``doc_id`` and its ``row_key``, a hash
of the id and text. Rows that match on both are the same document and get the same annotation.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from tillhouse.operators.joins import prepare_for_skew_join


def utf8_bytes(column: str) -> Column:
    """Cast a text column to binary, treating null as empty text."""
    return coalesce(col(column).cast("binary"), lit(b""))


def doc_id() -> Column:
    return col("doc_id").cast("long")


def row_key() -> Column:
    return xxhash64(doc_id(), "text")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column, *fields: str) -> DataFrame:
    """Evaluate ``struct`` once, and add or replace a column for each of the named fields."""
    struct_col = unique_column_name(df, "fields")
    return (
        df.withColumn(struct_col, struct)
        .withColumns({field: col(struct_col)[field] for field in fields})
        .drop(struct_col)
    )


def apply_annotations(
    documents_df: DataFrame,
    annotations_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add or replace the columns that ``build_columns`` derives from each document's annotation.

    ``annotations_df`` must have at most one row per ``doc_id`` and ``row_key``. That row is passed to
    ``build_columns`` as a struct, which is null for a document without an annotation.
    """
    key_col = unique_column_name(documents_df, "own_key")
    annotation_col = unique_column_name(documents_df, "note")
    annotation = col(annotation_col)
    join_condition = (col(key_col) == annotation["row_key"]) & doc_id().eqNullSafe(
        annotation["doc_id"]
    )
    # Avoid a broadcast: annotations grow with the corpus, and their arrays compress so well that size estimates are too low.
    lookup_df = prepare_for_skew_join(
        annotations_df.select(F.struct("*").alias(annotation_col))
    ).hint("merge")
    annotated_df = documents_df.withColumn(key_col, row_key()).join(
        lookup_df, join_condition, "left"
    )
    return annotated_df.withColumns(dict(build_columns(annotation))).drop(
        key_col, annotation_col
    )
