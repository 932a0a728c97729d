"""Access to an environment's stored models by name, from Python and SQL."""

from collections.abc import Iterable
from dataclasses import dataclass
from threading import RLock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.operators.frames import union_all
from tillhouse.operators.merge import apply_increments
from tillhouse.storage.changes import Append, Change, Drop, Replace
from tillhouse.storage.warehouse import MissingTableError, Warehouse

ITEM_KEY = "order_item_key"
_BASE, _INCREMENTS = "_base", "_increments"

# Registered temporary views per session, mapped to their backing directories to detect stale views.
_open_names_by_session: WeakKeyDictionary[SparkSession, dict[str, list]] = (
    WeakKeyDictionary()
)
_open_lock = RLock()


@dataclass(frozen=True)
class ItemTable:
    """A merge-on-read item table with append-only loads, laid out like the item source and its change feed.

    ``<name>_base`` holds the last full refresh and ``<name>_increments`` holds subsequent incremental loads.
    An item's rows from its latest load supersede all of its earlier rows.
    """

    warehouse: Warehouse
    name: str

    @property
    def base(self) -> str:
        return self.name + _BASE

    @property
    def increments(self) -> str:
        return self.name + _INCREMENTS

    def loads(self) -> list[int]:
        """Return the numbers of the non-empty loads since the last full refresh, in ascending order."""
        return (
            sorted(map(int, self.warehouse.partitions(self.increments)))
            if self.increments in self.warehouse
            else []
        )

    def read(self, base_partitions: list[str] | None = None) -> DataFrame:
        """Read the base table with all increments applied. ``base_partitions`` prunes only the base table."""
        base = self.warehouse.read(self.base, base_partitions)
        return (
            apply_increments(base, self.warehouse.read(self.increments), ITEM_KEY)
            if self.loads()
            else base
        )

    def rebuild(
        self,
        df: DataFrame,
        partition: str | None = None,
        description: str | None = None,
    ) -> list[Change]:
        """Return the changes that overwrite the base table with ``df`` and drop the increments."""
        return [Replace(self.base, df, partition, description), Drop(self.increments)]

    def load(self, df: DataFrame, replaced: DataFrame | None = None) -> Append:
        """Return the append that upserts ``df``. Keys in ``replaced`` with no rows in ``df`` are deleted."""
        return Append(
            self.increments,
            build_increment(df, replaced, max(self.loads(), default=0) + 1),
            "load_no",
        )


def build_increment(
    df: DataFrame, replaced: DataFrame | None, load_no: int
) -> DataFrame:
    """Build a change feed batch from ``df``, adding an ``is_deleted`` tombstone for each ``replaced`` key."""
    tombstones = (
        [] if replaced is None else [replaced.withColumn("is_deleted", lit(True))]
    )
    return union_all([df.withColumn("is_deleted", lit(False)), *tombstones]).withColumn(
        "load_no", lit(load_no)
    )


@dataclass(frozen=True)
class StoredModels:
    """Reads the current state of an environment's models, whether fully refreshed or incrementally loaded."""

    warehouse: Warehouse

    def names(self) -> list[str]:
        return sorted(
            {
                table.removesuffix(_BASE).removesuffix(_INCREMENTS)
                for table in self.warehouse.tables()
            }
        )

    def tables_of(self, name: str) -> list[str]:
        """Return a model's backing tables. The first holds its schema and description; others may not exist yet."""
        self.require([name])
        return [name] if name in self.warehouse else [name + _BASE, name + _INCREMENTS]

    def require(self, names: Iterable[str]) -> None:
        """Raise :class:`MissingTableError` unless all of the models are stored."""
        if missing := set(names).difference(self.names()):
            raise MissingTableError(
                f"{self.warehouse.location} has no table {', '.join(sorted(missing))}"
            )

    def __contains__(self, name: str) -> bool:
        return name in self.names()

    def __getitem__(self, name: str) -> DataFrame:
        return (
            self.warehouse.read(name)
            if self.tables_of(name) == [name]
            else ItemTable(self.warehouse, name).read()
        )


def open_environment(warehouse: Warehouse) -> None:
    """Register the current state of each stored model as a temporary view for ``spark.sql``.

    A session has one environment open at a time, so views left over from another are dropped. Builds and
    loads call this automatically. Other sessions must call it to see the environment or pick up later loads.
    """
    spark = warehouse.spark
    stored = StoredModels(warehouse)
    with _open_lock:
        previous_views = _open_names_by_session.get(spark, {})
        current_views = {}
        for name in stored.names():
            tables = [table for table in stored.tables_of(name) if table in warehouse]
            current_views[name] = [
                warehouse.location,
                *map(warehouse.partitions, tables),
            ]
            if previous_views.get(name) != current_views[
                name
            ] or not spark.catalog.tableExists(name):
                stored[name].createOrReplaceTempView(name)
        for name in previous_views.keys() - current_views.keys():
            spark.catalog.dropTempView(name)
        _open_names_by_session[spark] = current_views


def run_sql(warehouse: Warehouse, query: str) -> DataFrame:
    """Run a SQL query against the latest committed state of the environment's models."""
    with _open_lock:
        open_environment(warehouse)
        return warehouse.spark.sql(query)
