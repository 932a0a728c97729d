"""Tests that a recurring refresh avoids redundant per-model and per-order work."""

import re
from tests.support import get_physical_plan, collect_sorted
from tillhouse.models.marts import SEGMENT, SEGMENT_METRICS, segment_mart, with_segment
from tillhouse.models.metrics import summarize


def test_segment_mart_matches_metric_definitions_without_shuffling_by_order_key(spark):
    facts_df = spark.range(-300, 300).selectExpr(
        "pmod(id, 5) as customer_key",
        "if(id % 5 = 0, null, id div 3) as order_key",
        "cast(nullif(id % 7, 1) as decimal(12,2)) as sale_price",
        "cast(id / 4 as decimal(13,2)) as gross_margin",
    )
    customers_df = (
        spark.range(4)
        .selectExpr("id", "'Search'", "if(id > 0, 'Peru', null)")
        .toDF("customer_key", *SEGMENT)
    )
    mart_df = segment_mart(facts_df, customers_df)
    expected_df = summarize(
        with_segment(facts_df, customers_df), SEGMENT, SEGMENT_METRICS
    )
    assert not re.search(r"hashpartitioning\(.*order_key", get_physical_plan(mart_df))
    assert (mart_df.dtypes, collect_sorted(mart_df)) == (
        expected_df.dtypes,
        collect_sorted(expected_df),
    )
