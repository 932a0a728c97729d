"""Tests for packed lookup joins, with the broadcast threshold lowered so that small tables exceed it."""

import pytest

from tests.support import get_physical_plan, collect_sorted
from tillhouse import Models, Sources
from tillhouse.operators import lookups
from tillhouse.operators.frames import create_local_df
from tillhouse.storage.changes import Replace

KEYS = [None, -(2**63), -65, -1, 0, 0, 0, 5, 62, 63, 63, 64, 2**63 - 1]


@pytest.mark.parametrize(
    ("how", "limit", "join"),
    [
        ("inner", 10_000, "BroadcastHashJoin"),
        ("left", 10_000, "BroadcastHashJoin"),
        ("left", 100, "SortMergeJoin"),
    ],
)
def test_packed_join_matches_plain_join_and_respects_broadcast_limit(
    spark, settings, monkeypatch, how, limit, join
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1"})
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", limit)
    monkeypatch.setattr(lookups, "MOST_LABELS", 3)
    entries = [
        (i % 5 or None, key, [None, "", "ä", "b"][i % 4], f"n{i}", None)
        for i, key in enumerate(KEYS)
    ]
    lookup_df = create_local_df(
        spark,
        entries[::-1],
        "cost int, key bigint, kind string, name string, blank string",
    )
    df = create_local_df(
        spark, enumerate([*KEYS, 1, -64, 1000]), "line int, key bigint"
    )

    joined_df = lookups.packed_join(df, lookup_df, "key", how)
    expected_df = df.join(lookup_df, "key", how)
    assert join in get_physical_plan(joined_df)
    assert (joined_df.dtypes, collect_sorted(joined_df)) == (
        expected_df.dtypes,
        collect_sorted(expected_df),
    )


@pytest.mark.parametrize("model", ["fct_order_items", "mart_revenue_by_segment"])
def test_order_item_lookups_avoid_sort_merge_join(spark, settings, messy_dir, model):
    expected = collect_sorted(Models(Sources(spark, messy_dir))[model])
    settings({"spark.sql.autoBroadcastJoinThreshold": "1"})
    model_df = Models(Sources(spark, messy_dir))[model]
    assert "SortMergeJoin" not in get_physical_plan(model_df)
    assert collect_sorted(model_df) == expected


def test_tables_use_zstd_unless_codec_is_configured(spark, settings, warehouse):
    warehouse.commit(Replace("plain", spark.range(3)))
    settings({"spark.sql.parquet.compression.codec": "snappy"})
    warehouse.commit(Replace("chosen", spark.range(3)))
    assert warehouse.read("plain").inputFiles()[0].endswith(".zstd.parquet")
    assert warehouse.read("chosen").inputFiles()[0].endswith(".snappy.parquet")
