"""Tests for joining per-key aggregates back to detail rows."""

import pytest

from tests.support import get_physical_plan, collect_sorted
from tillhouse.operators import lookups


@pytest.mark.parametrize(("hot_rows", "shuffles"), [(100, 2), (10, 3)])
def test_totals_are_reshuffled_only_for_hot_keys(
    spark, settings, monkeypatch, hot_rows, shuffles
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1"})
    monkeypatch.setattr(lookups, "HOT_KEY_ROWS", hot_rows)
    detail_df = spark.range(60).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id, 1)) as key"
    )
    totals_df = spark.range(90).selectExpr("id % 20 as key").groupBy("key").count()

    joined_df = lookups.with_totals(detail_df, totals_df, "key")
    assert get_physical_plan(joined_df).count("Exchange hashpartitioning") == shuffles
    assert collect_sorted(joined_df) == collect_sorted(
        detail_df.join(totals_df, "key", "left"), "id", "key", "count"
    )
