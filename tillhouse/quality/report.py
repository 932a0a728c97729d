"""Pass/fail reporting for jobs."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from operator import attrgetter

from pyspark.sql import DataFrame, Row


@dataclass(frozen=True)
class Report:
    """Results with one row per check, model or source, and an overall pass/fail status. Failures do not raise."""

    frame: DataFrame
    is_ok: Callable[[Row], bool] = attrgetter("passed")

    @cached_property
    def rows(self) -> list[Row]:
        """The result rows, collected on first access. The row count does not grow with data volume."""
        return self.frame.collect()

    @property
    def failures(self) -> list[Row]:
        return [row for row in self.rows if not self.is_ok(row)]

    @property
    def passed(self) -> bool:
        return not self.failures
