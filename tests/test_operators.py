"""Tests for the generic operators against brute-force reference implementations in plain Python."""

import math
import random
from collections import Counter
from datetime import datetime
from decimal import Decimal
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import col, count, count_distinct, lit, spark_partition_id

from tests.support import brute_force_page_rank, sort_rows, collect_sorted
from tillhouse.functions.money import rounded_ratio
from tillhouse.operators import cooccurrence
from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import (
    neighbour_counts,
    page_rank,
    pairs_in_baskets,
    repeated_pairs,
)
from tillhouse.operators.frames import create_local_df, build_date_spine
from tillhouse.operators.joins import filter_by_key_ranges
from tillhouse.operators.merge import (
    InvalidBatchError,
    deduplicate_by_key,
    filter_above_high_water_mark,
    upsert,
)
from tillhouse.operators.ordering import (
    exact_percentiles,
    bucket_index,
    with_running_aggregates,
)


def test_rounded_ratio_rounds_exact_quotient_half_away_from_zero(spark):
    just_below_half = ("4999999999999.99", "100000000000000000.00")
    cases = [
        ("0.01", "200"),
        ("-0.01", "200"),
        ("0.01", "-200"),
        ("2", "3"),
        ("0", "5"),
        just_below_half,
    ]
    rows = [(Decimal(n), Decimal(d)) for n, d in cases]
    undefined_rows = [(Decimal(1), Decimal(0)), (None, Decimal(1))]
    df = create_local_df(
        spark, rows + undefined_rows, "n decimal(28,2), d decimal(28,2)"
    )

    def round_half_up(quotient):
        return Fraction(
            math.floor(abs(quotient) * 10**4 + Fraction(1, 2)), 10**4
        ) * (1 if quotient > 0 else -1)

    actual = [
        row[0] for row in df.select(rounded_ratio(col("n"), col("d"), 4)).collect()
    ]
    assert actual == [
        *(round_half_up(Fraction(n) / Fraction(d)) for n, d in rows),
        None,
        None,
    ]


def test_deduplicate_removes_duplicates_and_flags_conflicts_null_safely(spark):
    df = create_local_df(
        spark,
        [(1, None), (1, None), (2, None), (2, "a"), (3, "a"), (3, "A")],
        "key int, value string",
    )
    assert collect_sorted(deduplicate_by_key(df, ["key"]), "key", "conflict") == [
        (1, False),
        (2, True),
        (3, True),
    ]


def test_high_water_mark_is_exclusive_and_initial_load_keeps_all_rows(spark):
    times = [
        datetime(1899, 1, 1),
        datetime(2024, 1, 1),
        datetime(2024, 1, 1, microsecond=1),
        None,
    ]
    incoming_df = create_local_df(spark, zip(times), "at timestamp_ntz")
    target_df = create_local_df(spark, [(times[1],)], "at timestamp_ntz")
    assert collect_sorted(
        filter_above_high_water_mark(incoming_df, target_df, "at"), "at"
    ) == [(times[2],)]
    assert collect_sorted(
        filter_above_high_water_mark(incoming_df, target_df.filter("false"), "at"), "at"
    ) == [(times[1],), (times[2],)]
    assert filter_above_high_water_mark(incoming_df, None, "at").count() == 4


def test_upsert_is_idempotent_and_rejects_duplicate_or_null_batch_keys(spark):
    def make_df(*rows):
        return create_local_df(spark, rows, "key int, value string")

    batch_df = make_df((1, None), (3, "c"))
    merged_df = upsert(make_df((1, "a"), (1, "b"), (2, "a"), (2, "a")), batch_df, "key")
    assert collect_sorted(merged_df) == [
        (1, None, "updated"),
        (2, "a", "kept"),
        (2, "a", "kept"),
        (3, "c", "inserted"),
    ]
    assert collect_sorted(
        upsert(merged_df.drop("merge_action"), batch_df, "key"), "key", "value"
    ) == collect_sorted(merged_df, "key", "value")
    for invalid_df in (make_df((1, "a"), (1, "a")), make_df((None, "a"))):
        with pytest.raises(InvalidBatchError):
            upsert(batch_df, invalid_df, "key")


def test_running_totals_and_previous_rows_carry_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "13",
        }
    )
    rng = random.Random(1)
    rows = [
        (rng.choice([None, 7, rng.randint(0, 40)]), step, rng.randint(-5, 9))
        for step in range(600)
    ]
    expected = []
    for group in {row[0] for row in rows}:
        group_rows = [row for row in rows if row[0] == group]
        for i, (_, step, _) in enumerate(group_rows):
            amounts = [amount for *_, amount in group_rows]
            expected.append(
                (
                    step,
                    group_rows[i - 1][1] if i else None,
                    sum(amounts[: i + 1]),
                    sum(amounts),
                )
            )

    result_df = with_running_aggregates(
        create_local_df(spark, rows, "g int, step int, amount int"),
        ["g"],
        ["step"],
        ["amount"],
    )
    assert collect_sorted(
        result_df, "step", "previous.step", "running_amount", "total_amount"
    ) == sort_rows(expected)


def test_percentiles_are_exact_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(2)
    values = sorted(rng.choice([5, rng.randint(0, 500)]) for _ in range(400))
    df = create_local_df(
        spark,
        [*((1, value) for value in values), (1, None), (2, None)],
        "g int, value int",
    )
    assert collect_sorted(exact_percentiles(df, ["g"], "value", (50, 90, 100))) == [
        (1, 401, 400, values[199], values[359], values[399]),
        (2, 1, 0, None, None, None),
    ]


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = random.Random(3).sample(range(-100, 200), 300)
    star_edges = [(1_000, leaf) for leaf in range(500, 700)]
    edges = [
        *zip(chain, chain[1:]),
        *star_edges,
        (2_000, 2_001),
        (2_001, 2_000),
        (3_000, 3_000),
    ]
    expected = [(node, -100) for node in range(-99, 200)] + [
        (node, 500) for node in [*range(501, 700), 1_000]
    ]
    assert collect_sorted(
        connected_components(create_local_df(spark, edges, "a bigint, b bigint"))
    ) == [*expected, (2_001, 2_000)]


def random_baskets():
    rng = random.Random(4)
    sizes = [60, 45, 30, 12, 12, 10, 9, 6, 5, 5, *rng.choices([1, 2, 3], k=40)]
    baskets = [{rng.choice([0, 1]), *rng.sample(range(80), size - 1)} for size in sizes]
    return [*baskets, set(range(100, 112)), set(range(100, 112)), {500}]


@pytest.mark.parametrize("block", [4, 100])
def test_cooccurrence_matches_brute_force_for_any_block_size(spark, block):
    baskets = random_baskets()
    weights = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    items_df = create_local_df(spark, rows, "basket bigint, item bigint")

    assert collect_sorted(repeated_pairs(items_df, block)) == sorted(
        (*pair, n) for pair, n in weights.items() if n >= 2
    )
    assert dict(neighbour_counts(items_df, block).collect()) == Counter(
        item for pair in weights for item in pair
    )
    scores = dict(page_rank(items_df, 7, 0.85, block).collect())
    assert scores == pytest.approx(brute_force_page_rank(weights, 7), rel=1e-10)


def test_page_rank_joins_scores_to_bounded_adjacency_lists(spark, monkeypatch):
    link_dfs, original_flows = [], cooccurrence._flows
    monkeypatch.setattr(
        cooccurrence,
        "_flows",
        lambda df, *args: link_dfs.append(df) or original_flows(df, *args),
    )
    star_df = spark.range(1, 3_001).selectExpr(
        "id as basket", "explode(array(0L, id)) as item"
    )
    expected = brute_force_page_rank({(0, item): 1 for item in range(1, 3_001)}, 1)
    assert dict(page_rank(star_df, 1, 0.85).collect()) == pytest.approx(
        expected, rel=1e-10
    )
    assert link_dfs[0].filter("item = 0").count() == 3


def test_oversized_basket_is_not_exploded_into_pairs(spark):
    large_basket_df = spark.range(50_000).selectExpr("0L as basket", "id as item")
    items_df = large_basket_df.union(
        create_local_df(spark, [(1, 3), (1, 4), (1, -1)], "basket bigint, item bigint")
    )
    assert collect_sorted(repeated_pairs(items_df)) == [(3, 4, 2)]
    duplicated_df = items_df.union(large_basket_df.withColumn("basket", lit(2)))
    assert collect_sorted(
        neighbour_counts(duplicated_df).groupBy("neighbours").count()
    ) == [(2, 1), (49_999, 49_998), (50_000, 2)]


def test_large_basket_pairs_are_generated_once_and_spread_across_partitions(spark):
    df = spark.range(1_500).selectExpr(
        "id div 1500 as basket", "id as member", "id < 1000 as is_needed"
    )
    partition_sizes = dict(
        pairs_in_baskets(df, 100).groupBy(spark_partition_id()).count().collect()
    ).values()
    assert sum(partition_sizes) == 1_500 * 1_499 // 2 - 500 * 499 // 2
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_key_range_filter_keeps_batch_keys_and_prunes_most_others(spark):
    keys = [-(2**63), -5, 0, *range(7_000, 7_100), *range(100, 5_000, 150), 2**63 - 1]
    batch_df = create_local_df(spark, [*zip(keys), (None,)], "id bigint")
    matched_keys = {
        key
        for (key,) in filter_by_key_ranges(
            spark.range(-10, 100_000).union(batch_df), batch_df, "id"
        ).collect()
    }
    assert set(keys) <= matched_keys and len(matched_keys) < 5_000
    assert filter_by_key_ranges(batch_df, batch_df.limit(0), "id").isEmpty()


def test_bucket_index_counts_bounds_below_value(spark):
    bounds = [2, 3, 5, 7, 11]
    bucketed_df = spark.range(13).select("id", bucket_index(col("id"), bounds))
    assert collect_sorted(bucketed_df) == [
        (value, sum(bound < value for bound in bounds)) for value in range(13)
    ]


def test_date_spine_contains_each_day_once_across_chunks(spark):
    spine_df = build_date_spine(
        spark.sql("select explode(array(date'2000-01-01', date'2009-12-31')) as day"),
        "day",
    )
    assert collect_sorted(spine_df.agg(count("*"), count_distinct("day"))) == [
        (3653, 3653)
    ]


def test_running_max_carries_across_partitions_and_resets_per_group(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(0)
    rows = [
        (min(step % 10, 2), step, rng.choice([None, rng.randrange(step + 1)]))
        for step in range(300)
    ]
    result_df = with_running_aggregates(
        create_local_df(spark, rows, "key int, step int, size int"),
        ["key"],
        ["step"],
        peaks=["size"],
    )

    def get_prior_max(key, step):
        return max(
            (
                size
                for row_key, _, size in rows[:step]
                if row_key == key and size is not None
            ),
            default=None,
        )

    assert collect_sorted(result_df, "step", "peak_size") == [
        (step, get_prior_max(key, step)) for key, step, _ in rows
    ]
