"""Read and write the Parquet folders that make up a table. Every write goes to a new folder."""

from collections.abc import Collection
from dataclasses import dataclass, field, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tillhouse.operators.frames import create_local_df
from tillhouse.session import table_codec
from tillhouse.storage.changes import Append, Replace
from tillhouse.storage.files import Folder

_DEFAULT_PARTITION = "all"


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot at one commit. Its data is the union of ``folders``, which is keyed by partition value."""

    schema: dict
    partition: str | None
    description: str | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)


@dataclass(frozen=True)
class TableFiles:
    """Reads and writes the table folders under one location."""

    spark: SparkSession
    location: str

    def read(
        self, version: TableVersion, partitions: Collection[str] | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        selected_partitions = [
            partition
            for partition in version.folders
            if partitions is None or partition in partitions
        ]
        paths = [
            f"{self.location}/{folder}"
            for partition in selected_partitions
            for folder in version.folders[partition]
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_df(self.spark, [], schema)
        )

    def write(
        self, change: Replace | Append, stored: TableVersion | None
    ) -> TableVersion:
        """Write a change's rows and return the next table version after ``stored``."""
        empty_version = TableVersion(change.rows.schema.jsonValue(), change.partition)
        if isinstance(change, Replace):
            return self._add(
                change,
                replace(empty_version, description=change.description),
                change.rebalance,
            )
        if stored is None:
            return self._add(change, empty_version)

        stored_layout = (
            StructType.fromJson(stored.schema).simpleString(),
            stored.partition,
        )
        incoming_layout = change.rows.schema.simpleString(), change.partition
        if stored_layout != incoming_layout:
            raise ValueError(
                f"{change.table} holds the columns and partitioning {stored_layout}, not {incoming_layout}"
            )
        retained_folders = {
            partition: folders
            for partition, folders in stored.folders.items()
            if partition not in change.dropping
        }
        return self._add(change, replace(stored, folders=retained_folders))

    def _add(
        self, change: Replace | Append, version: TableVersion, rebalance: bool = True
    ) -> TableVersion:
        folder = f"{change.table}/{uuid4().hex}"
        location = f"{self.location}/{folder}"
        if version.partition is None:
            change.rows.write.parquet(location, compression=table_codec(self.spark))
            new_folders = {_DEFAULT_PARTITION: folder}
        else:
            output_df = change.rows.withColumn("part", expr(version.partition))
            if rebalance:
                # Write one file per small partition and split large partitions across tasks.
                output_df = output_df.hint("rebalance", "part")
            output_df.write.parquet(
                location, partitionBy="part", compression=table_codec(self.spark)
            )
            folder_names = Folder(self.spark, location).names("part=*")
            new_folders = {
                name.removeprefix("part="): f"{folder}/{name}" for name in folder_names
            }
        updated_folders = {
            partition: [*version.folders.get(partition, []), path]
            for partition, path in new_folders.items()
        }
        return replace(version, folders=version.folders | updated_folders)
