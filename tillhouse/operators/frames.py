"""Building blocks for assembling DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, least, sequence, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SPINE_CHUNK_SIZE = 1000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a run report. Reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def build_date_spine(
    df: DataFrame, date_col: str, unit: str = "day", per: Sequence[str] = ()
) -> DataFrame:
    """Generate every day or month from the global min to max of ``date_col``, for each ``per`` group if given.

    Dates are generated in chunks, so an outlier date does not put millions of entries into a single array.
    """

    def interval(count: int) -> Column:
        return expr(f"interval {count} {unit}")

    date_range = df.agg(
        struct(F.min(date_col).alias("first"), F.max(date_col).alias("last")).alias(
            "span"
        )
    )
    if per:
        date_range = df.select(*per).distinct().withColumn("span", date_range.scalar())
    chunks = date_range.withColumn(
        "start",
        explode(sequence("span.first", "span.last", interval(_SPINE_CHUNK_SIZE))),
    )
    dates = sequence(
        "start",
        least("span.last", col("start") + interval(_SPINE_CHUNK_SIZE - 1)),
        interval(1),
    )
    return chunks.select(*per, explode(dates).alias(date_col))
