"""Table storage for one environment, using plain Parquet with atomic commits.

Overwriting a Parquet folder deletes the old data before the new data is written. Instead, every write
goes to a new folder and becomes visible once a small numbered manifest references it::

    <root>/<environment>/_commits/0000000007.json
    <root>/<environment>/fct_order_items_base/<write id>/part=2024-12/*.parquet

A job that fails midway therefore leaves the previous table versions readable. Files are never deleted.
Each environment supports one writer process at a time, which may run concurrent jobs on different tables.
"""

import json
from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass, field
from functools import partial
from threading import RLock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.session import configure_skew_handling, run_in_parallel
from tillhouse.storage.changes import Append, Change, Drop, Mark, Replace
from tillhouse.storage.files import Folder
from tillhouse.storage.scratch import create_scratch_folder
from tillhouse.storage.tables import TableFiles, TableVersion


class MissingTableError(LookupError):
    """Raised when a table does not exist in the environment."""


class ConcurrentChangeError(RuntimeError):
    """Raised when another job commits to a table while this job is writing to it."""


@dataclass(frozen=True)
class _Manifest:
    number: int = 0
    tables: dict[str, TableVersion] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> "_Manifest":
        fields = json.loads(text)
        tables = {
            name: TableVersion(**version) for name, version in fields["tables"].items()
        }
        return cls(fields["number"], tables, fields["marks"])

    @property
    def next_file(self) -> str:
        return f"{self.number + 1:010d}.json"


class Warehouse:
    """Reads and commits the tables under ``root/environment``."""

    def __init__(self, spark: SparkSession, root: str, environment: str = "dev"):
        configure_skew_handling(spark)
        self.spark = spark
        self.location = f"{root.rstrip('/')}/{environment}"
        self._files = TableFiles(spark, self.location)
        self._commits = Folder(spark, f"{self.location}/_commits")
        self._lock = RLock()
        self._manifest = _Manifest()

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty dev environment in scratch space."""
        return cls(spark, create_scratch_folder(spark))

    def __contains__(self, table: str) -> bool:
        return table in self._current().tables

    def tables(self) -> list[str]:
        return sorted(self._current().tables)

    def mark(self, name: str, default: Any = None) -> Any:
        """Return the last committed value of a :class:`~tillhouse.storage.changes.Mark`."""
        return self._current().marks.get(name, default)

    def partitions(self, table: str) -> dict[str, list[str]]:
        """Return a mapping of the table's partition values to their folders, relative to :attr:`location`."""
        return self._version(table).folders

    def schema(self, table: str) -> StructType:
        """Return the table's schema, including column comments."""
        return StructType.fromJson(self._version(table).schema)

    def description(self, table: str) -> str | None:
        return self._version(table).description

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table's current snapshot, optionally limited to ``partitions``. Later commits don't affect it."""
        return self._files.read(self._version(table), partitions)

    def commit(self, *changes: Change) -> None:
        """Write the changes in parallel, then commit them all atomically."""
        if not changes:
            return
        markers = {
            change.name: change.value for change in changes if isinstance(change, Mark)
        }
        writes = [change for change in changes if isinstance(change, Replace | Append)]
        tables = [change.table for change in changes if not isinstance(change, Mark)]
        if len(set(tables)) < len(tables):
            raise ValueError("A commit takes one change per table")

        base_versions = self._current().tables
        new_versions = run_in_parallel(
            self.spark,
            [partial(self._files.write, w, base_versions.get(w.table)) for w in writes],
        )
        with self._lock:
            current_manifest = self._current()
            if any(
                current_manifest.tables.get(table) != base_versions.get(table)
                for table in tables
            ):
                raise ConcurrentChangeError(
                    f"One of {tables} in {self.location} has changed meanwhile"
                )
            versions = {
                table: version
                for table, version in current_manifest.tables.items()
                if table not in tables
            }
            versions |= {
                write.table: version for write, version in zip(writes, new_versions)
            }
            new_manifest = _Manifest(
                current_manifest.number + 1, versions, current_manifest.marks | markers
            )
            self._commits.create(
                current_manifest.next_file, json.dumps(asdict(new_manifest)).encode()
            )
            self._manifest = new_manifest

    def copy_from(self, source: "Warehouse", tables: Iterable[str]) -> None:
        """Copy ``tables`` from ``source`` in one commit, without a shuffle. Drop any that are missing from ``source``."""

        def plan_copy(table: str) -> Replace:
            version = source._version(table)
            return Replace(
                table,
                source.read(table),
                version.partition,
                version.description,
                rebalance=False,
            )

        self.commit(
            *[plan_copy(table) if table in source else Drop(table) for table in tables]
        )

    def _version(self, table: str) -> TableVersion:
        version = self._current().tables.get(table)
        if version is None:
            raise MissingTableError(f"{self.location} has no table {table}")
        return version

    def _current(self) -> _Manifest:
        with self._lock:
            if self._commits.exists(self._manifest.next_file):
                self._manifest = _Manifest.from_json(
                    self._commits.read_text(self._commits.last_name("*.json"))
                )
            return self._manifest
