"""Read the raw tables using their declared schemas."""

from copy import copy
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions.dates import date_of, to_utc_ntz
from tillhouse.session import configure_skew_handling
from tillhouse.sources.schemas import (
    CREATED_DATE,
    SOURCE_SCHEMAS,
    ATOMIC_DELIVERY_SOURCES,
    TIMESTAMP_TYPE,
    declared_schema,
)
from tillhouse.storage.files import Folder

SOURCE_FORMATS = ("parquet", "orc", "catalog")


class SourceError(Exception):
    """Raised when a source table or one of its declared columns is missing."""


class Sources:
    """Batch and streaming reader for the raw tables at one location.

    A table is the file or folder ``<location>/<name>.<source_format>``. With the format
    ``catalog``, ``location`` is a database and the table is ``<location>.<name>``.
    ``files_per_batch`` limits the number of files per micro-batch. It does not apply to product
    extracts or item arrivals, because all files in a delivery must be processed together.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        source_format: str = "parquet",
        files_per_batch: int | None = None,
    ):
        if source_format not in SOURCE_FORMATS:
            raise ValueError(
                f"source_format must be one of {SOURCE_FORMATS}, not {source_format!r}"
            )
        configure_skew_handling(spark)
        self.spark = spark
        self.location = location.rstrip("/")
        self.source_format = source_format
        self.files_per_batch = files_per_batch
        self._opened: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared columns and types, without filtering or cleaning rows."""
        return self.with_undeclared(name).selectExpr(*SOURCE_SCHEMAS[name])

    def with_undeclared(self, name: str) -> DataFrame:
        """Read a table like :meth:`table`, but pass undeclared columns through unchanged."""
        return _cast_to_declared_schema(self._open(name), name)

    def created_between(
        self, name: str, start_date: date, end_date: date | None
    ) -> DataFrame:
        """Read the rows created in an inclusive date range, pruning ``created_date`` partitions if present."""
        df = self.with_undeclared(name)
        for date_col in (
            date_of(column)
            for column in ("created_at", CREATED_DATE)
            if column in df.columns
        ):
            df = df.filter(
                date_col.between(start_date, end_date)
                if end_date
                else date_col >= start_date
            )
        return df.selectExpr(*SOURCE_SCHEMAS[name])

    def stream(self, name: str) -> DataFrame:
        """Read a table as a file stream with its declared schema. The landing folder may be empty."""
        reader = self.spark.readStream
        if self.files_per_batch and name not in ATOMIC_DELIVERY_SOURCES:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if self.source_format == "catalog":
            return _cast_to_declared_schema(
                reader.table(f"{self.location}.{name}"), name
            ).selectExpr(*SOURCE_SCHEMAS[name])

        folder = Folder(self.spark, self.location)
        entry = f"{name}.{self.source_format}"
        if not folder.exists(entry):
            raise SourceError(f"Source {name} has no landing folder at {self.location}")
        if folder.is_file(entry) or folder.names(f"{entry}/[!._]*"):
            self.table(
                name
            )  # Fail fast on missing declared columns, which the stream would read as null.
        # A file stream rejects a path to a single file, but accepts a glob pattern that matches one.
        pattern = f"{{{entry}}}" if folder.is_file(entry) else entry
        return reader.load(
            f"{self.location}/{pattern}", self.source_format, declared_schema(name)
        )

    def replacing(self, name: str, df: DataFrame) -> "Sources":
        """Return a copy in which ``df`` overrides the named table for batch reads."""
        sources_copy = copy(self)
        sources_copy._opened = {**self._opened, name: df}
        return sources_copy

    def reopened(self) -> "Sources":
        """Return a new reader without cached file listings, so that long-running jobs see refreshed sources."""
        return Sources(
            self.spark, self.location, self.source_format, self.files_per_batch
        )

    def _open(self, name: str) -> DataFrame:
        if name not in self._opened:
            try:
                if self.source_format == "catalog":
                    df = self.spark.table(f"{self.location}.{name}")
                else:
                    df = self.spark.read.load(
                        f"{self.location}/{name}.{self.source_format}",
                        self.source_format,
                    )
            except AnalysisException as error:
                raise SourceError(
                    f"Cannot read source {name} at {self.location}"
                ) from error
            self._opened[name] = df
        return self._opened[name]


def _cast_to_declared_schema(df: DataFrame, name: str) -> DataFrame:
    actual_types = dict(df.dtypes)
    missing_columns = [
        column for column in SOURCE_SCHEMAS[name] if column not in actual_types
    ]
    if missing_columns:
        raise SourceError(
            f"Source {name} lacks the declared column(s) {', '.join(missing_columns)}"
        )
    casts = {}
    for column, declared_type in SOURCE_SCHEMAS[name].items():
        if (actual_types[column], declared_type) == ("timestamp", TIMESTAMP_TYPE):
            casts[column] = to_utc_ntz(col(column))
        elif actual_types[column] != declared_type:
            casts[column] = col(column).cast(declared_type)
    return df.withColumns(casts) if casts else df
