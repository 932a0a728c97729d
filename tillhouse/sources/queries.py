"""Predefined queries on the raw tables in ``source_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, count_if, inline, isnull, lit, struct

from tillhouse.operators.frames import union_all
from tillhouse.sources.reader import Sources
from tillhouse.sources.schemas import WAREHOUSE_SOURCES


def source_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the warehouse sources, returning each declared column's data type, row count and null count."""
    sources = Sources(spark, source_dir)
    return union_all(
        _column_counts(name, sources.table(name)) for name in WAREHOUSE_SOURCES
    )


def _column_counts(source_name: str, df: DataFrame) -> DataFrame:
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_count"),
        )
        for name, data_type in df.dtypes
    ]
    return df.agg(array(*column_stats).alias("columns")).select(
        lit(source_name).alias("source"), inline("columns")
    )
