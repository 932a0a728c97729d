"""Write tables in the layout that :class:`~tillhouse.sources.reader.Sources` reads."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import run_in_parallel
from tillhouse.sources.reader import Sources


def write_sources(
    spark: SparkSession, tables: Mapping[str, DataFrame], location: str
) -> Sources:
    """Write each table to ``<location>/<name>.parquet``. Fails rather than overwriting an existing table."""
    run_in_parallel(
        spark,
        [
            partial(df.write.parquet, f"{location}/{name}.parquet")
            for name, df in tables.items()
        ],
    )
    return Sources(spark, location)
