"""Tests for large-scale physical plans, with Spark's size thresholds lowered so that small data triggers them."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit, spark_partition_id, xxhash64

from tests.support import get_physical_plan, collect_sorted
from tillhouse import Models, Sources
from tillhouse.analytics import queries
from tillhouse.operators.joins import lookup_join, filter_by_key_ranges
from tillhouse.operators.ordering import with_running_aggregates
from tillhouse.storage.changes import Replace

ROWS = 90_000


@pytest.fixture
def cluster_limits(settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )


@pytest.fixture
def skewed(spark, cluster_limits):
    """Return a skewed DataFrame in which every third row has key 0."""
    return spark.range(ROWS, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) as key", "xxhash64(id) as value"
    )


def largest_task_share(df):
    partition_sizes_df = (
        df.withColumn("task", spark_partition_id()).groupBy("task").count()
    )
    return max(count for _, count in partition_sizes_df.collect()) / ROWS


def test_lookup_join_to_own_aggregate_splits_skewed_key(skewed):
    joined_df = lookup_join(skewed, skewed.groupBy("key").count(), "key", "left")
    aggregated_df = joined_df.groupBy("key").agg(
        F.max("value").alias("value"), F.max("count").alias("count")
    )
    assert aggregated_df.toArrow().num_rows == ROWS * 2 // 3 + 1
    assert "skew=true" in get_physical_plan(aggregated_df)


def test_running_aggregates_spread_skewed_group_across_partitions(skewed):
    result_df = with_running_aggregates(
        skewed.withColumn("one", lit(1)), ["key"], ["value"], ["one"]
    )
    assert largest_task_share(result_df.filter("running_one > 0")) < 0.2
    hot_key_stats_df = result_df.filter("key = 0").agg(
        count_distinct("running_one"), F.max("running_one")
    )
    assert collect_sorted(hot_key_stats_df) == [(ROWS // 3, ROWS // 3)]


def test_skewed_partition_is_written_by_multiple_tasks(skewed, warehouse):
    warehouse.commit(Replace("t", skewed, "key % 3"))
    assert len(warehouse.read("t", ["0"]).inputFiles()) >= 4


def test_reports_prune_unused_columns(spark, data_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(
        Models(Sources(spark, data_dir("0.001")))["mart_revenue_by_segment"]
    )
    scanned_columns = [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]
    assert sorted(scanned_columns) == [
        ["id", "cost"],
        ["id", "country", "traffic_source"],
        ["order_id"],
        ["order_id", "user_id", "product_id", "sale_price"],
    ]


def test_models_do_not_force_broadcast(spark, data_dir, cluster_limits):
    models = Models(Sources(spark, data_dir("0.001")))
    for name in (
        "int_order_items_enriched",
        "dim_customers",
        "fct_orders",
        "mart_revenue_by_segment",
    ):
        assert "Broadcast" not in get_physical_plan(models[name])


def test_top_products_applies_window_group_limit_before_shuffle(spark, data_dir):
    plan = get_physical_plan(
        queries.top_products_per_category(spark, data_dir("0.001"))
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_recent_key_lookup_scan_stays_bounded_as_history_grows(
    spark, warehouse, settings
):
    def count_scanned_rows(size):
        warehouse.commit(
            Replace(
                "history",
                spark.range(size).withColumn("value", xxhash64("id")).sort("id"),
            )
        )
        matched_df = filter_by_key_ranges(
            warehouse.read("history"), spark.range(size - 50, size), "id"
        )
        assert len(matched_df.collect()) == 50
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert (
        0 < count_scanned_rows(2_000_000) <= 2 * count_scanned_rows(200_000) <= 50_000
    )
