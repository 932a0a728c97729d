"""Tests for reconciling two versions of a table by key."""

from tests.support import get_physical_plan, collect_sorted
from tillhouse.operators.frames import create_local_df
from tillhouse.quality.reconciliation import compare_by_key


def test_compares_all_columns_but_shuffles_only_keys_and_amounts(spark):
    schema = "key int, city string, state string, amount int"
    common_rows = [(1, "a", "b", 5), (None, None, None, None), (4, "a", "b", 2)]
    old_df = create_local_df(
        spark,
        [*common_rows, (2, "a", None, 1), (3, "ab", "c", 1), (5, "", "b", 1)],
        schema,
    )
    new_df = create_local_df(
        spark,
        [
            *common_rows,
            (2, None, "a", 1),
            (3, "a", "bc", 1),
            (5, None, "b", 1),
            common_rows[2],
        ],
        schema,
    )
    diff_df = compare_by_key(old_df, new_df, ["key"], "amount")

    shuffles = [
        line for line in get_physical_plan(diff_df).splitlines() if "Exchange" in line
    ]
    assert shuffles and not any("city" in line for line in shuffles)
    assert collect_sorted(diff_df) == [
        (1, False, 1, 1, 0),
        (2, True, 1, 1, 0),
        (3, True, 1, 1, 0),
        (4, True, 1, 2, 2),
        (5, True, 1, 1, 0),
        (None, False, 1, 1, 0),
    ]
