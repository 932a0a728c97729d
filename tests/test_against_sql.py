"""Every query that has an SQL statement returns what DuckDB makes of that statement."""

import inspect
import re
from functools import partial
from importlib import import_module

import pytest

from tests.support import assert_matches_sql, get_physical_plan
from tillhouse.session import run_in_parallel
from tillhouse.statements import render_statement, statement_files

# Cross joins, Python workers, and sorts or windows in a single task.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython|Sort \[.*\n.*Exchange SinglePartition"
)

QUERIES_WITH_SQL = [
    query
    for name, path in sorted(statement_files().items())
    for module in [import_module(f"tillhouse.{path.parts[-3]}.queries")]
    if inspect.isfunction(query := getattr(module, name, None))
    and query.__module__ == module.__name__
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=lambda query: query.__name__)
def test_query_matches_its_statement(spark, data_dir, messy_dir, empty_dir, query):
    def check(source_dir):
        result = query(spark, source_dir)
        assert_matches_sql(result, source_dir, render_statement(query.__name__))
        assert not UNSCALABLE_PLAN_PATTERN.findall(get_physical_plan(result))

    run_in_parallel(
        spark,
        [
            partial(check, source_dir)
            for source_dir in (data_dir("0.001"), messy_dir, empty_dir)
        ],
    )
