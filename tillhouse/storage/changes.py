"""Change types that a job can commit to a warehouse."""

from collections.abc import Collection
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

UNDATED = "undated"


@dataclass(frozen=True)
class Replace:
    """Overwrite a table with ``rows``. ``partition`` is a SQL expression that yields a path-safe partition value.

    Rows read from a table with the same partitioning are already grouped and do not need ``rebalance``.
    """

    table: str
    rows: DataFrame
    partition: str | None = None
    description: str | None = None
    rebalance: bool = True


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to a table, first dropping the existing partitions listed in ``dropping``."""

    table: str
    rows: DataFrame
    partition: str | None = None
    dropping: Collection[str] = ()


@dataclass(frozen=True)
class Drop:
    """Drop a table if it exists. Its data files are retained for reads in progress."""

    table: str


@dataclass(frozen=True)
class Mark:
    """Record a job's progress as a small JSON value, committed atomically with its data."""

    name: str
    value: Any


Change = Replace | Append | Drop | Mark


def by_month(column: str) -> str:
    """Return a partition expression for a date or timestamp column's month (``2024-12``, or ``undated`` if null)."""
    return f"coalesce(substring_index(string(date({column})), '-', 2), '{UNDATED}')"
