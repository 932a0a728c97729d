"""Tests for integer key sets, which are used to avoid shuffling tables in membership checks."""

import pytest
from tests.support import sort_rows, get_physical_plan, collect_sorted
from tillhouse.operators import key_sets
from tillhouse.operators.frames import create_local_df
from tillhouse.operators.key_sets import KeySet


@pytest.mark.parametrize(
    ("limit", "join"), [(100, "BroadcastHashJoin"), (2, "SortMergeJoin")]
)
def test_membership_is_exact_and_only_small_sets_are_broadcast(
    spark, settings, monkeypatch, limit, join
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1"})
    monkeypatch.setattr(key_sets, "BROADCAST_WORDS", limit)
    monkeypatch.setattr(key_sets, "_TOO_SMALL_TO_COUNT", 0)
    members = [-(2**63), -65, -1, 0, 63, 63, 64, 2**63 - 1]
    non_members = [None, -64, -2, 1, 31, 127, 2**32, 2**63 - 2]
    key_set = KeySet(create_local_df(spark, zip([*members, None]), "key bigint"), "key")
    df = create_local_df(spark, zip(members + non_members), "id bigint")

    assert collect_sorted(key_set.inside(df, "id")) == sort_rows(zip(members))
    assert collect_sorted(key_set.outside(df, "id")) == sort_rows(zip(non_members))
    assert collect_sorted(key_set.flag(df, "id", "known")) == sort_rows(
        (key, key in members) for key in members + non_members
    )
    assert join in get_physical_plan(key_set.outside(df, "id"))
