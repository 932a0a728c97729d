"""String column profiling, for inspecting data before declaring tests on it."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, struct, trim, when

from tillhouse.functions.money import total, sum_where
from tillhouse.operators.frames import create_local_df, union_all


def profile_text_columns(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute null, blank, padded and distinct counts, max length and most frequent value per string column.

    Each table is scanned once, and all statistics are derived from the value frequencies.
    """
    text_columns = {
        name: [c for c, dtype in df.dtypes if dtype == "string"]
        for name, df in tables.items()
    }
    unpivoted = union_all(
        tables[name]
        .unpivot([], columns, "column_name", "value")
        .withColumn("source", lit(name))
        for name, columns in text_columns.items()
        if columns
    )
    # Add a zero count per column so that columns of empty tables still appear in the result.
    zero_counts = create_local_df(
        spark,
        [
            (name, column, 0)
            for name, columns in text_columns.items()
            for column in columns
        ],
        "source string, column_name string, count bigint",
    )
    frequencies = union_all(
        [unpivoted.groupBy("source", "column_name", "value").count(), zero_counts]
    )

    value, count = col("value"), col("count")
    is_blank = trim(value) == ""
    most_frequent = F.min(
        when(value.isNotNull(), struct((-count).alias("negated_count"), value))
    )
    return frequencies.groupBy("source", "column_name").agg(
        total(count).alias("row_count"),
        sum_where(value.isNull(), count).alias("null_count"),
        sum_where(is_blank, count).alias("blank_count"),
        sum_where(~is_blank & (trim(value) != value), count).alias("padded_count"),
        F.count(value).alias("distinct_count"),
        F.max(length(value)).cast("bigint").alias("max_length"),
        most_frequent["value"].alias("top_value"),
        (-most_frequent["negated_count"]).alias("top_count"),
    )
