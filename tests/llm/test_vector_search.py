import math
import random

import numpy as np
import pytest

from tests.llm.corpus import frame
from tests.support import collect_sorted
from tillhouse.llm.vector_search import quantize, top_k_in_block, build_index, search


def brute_force(rows, queries, k):
    def filter_valid(records):
        return [
            (vec_id, tuple(v))
            for vec_id, v in records
            if None not in (vec_id, v) and None not in v and sum(map(abs, v)) < 1e12
        ]

    for query_id, query in set(filter_valid(queries)):
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in filter_valid(rows)
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -score


@pytest.mark.parametrize(
    ("kind", "unit", "bad"), [("long", 1, 2**62), ("double", 0.25, math.nan)]
)
def test_search_matches_brute_force_across_blocks(spark, kind, unit, bad):
    rng = random.Random(0)
    common_vector = [90 * unit] * 6
    rows = [
        (
            vec_id,
            (
                common_vector
                if vec_id % 3 == 0
                else [rng.randint(-99, 99) * unit for _ in range(6)]
            ),
        )
        for vec_id in range(600)
    ]
    rows += [
        rows[20],
        (None, common_vector),
        (700, None),
        (720, [unit, None]),
        (740, [bad]),
        (760, []),
        (780, [500 * unit]),
    ]
    queries = [row for row in rows if not row[0] or row[0] % 20 == 0]
    schema = f"vec_id long, embedding array<{kind}>"
    index = build_index(
        frame(spark, rows, schema).selectExpr("*", "0 as lane"),
        cell_bits=3,
        block_components=1_500,
    )
    result_df = search(index, frame(spark, queries, schema), 7, block_components=120)
    assert collect_sorted(result_df) == sorted(brute_force(rows, queries, 7))


def test_returns_all_candidates_when_fewer_than_k(spark):
    vectors_df = frame(spark, [(1, [2]), (2, [3])], "vec_id int, embedding array<int>")
    assert collect_sorted(
        search(build_index(vectors_df, block_components=1), vectors_df, 20)
    ) == [(1, 1, 2, 6), (2, 1, 1, 6)]


def test_quantization_bounds_prune_most_exact_reads():
    vectors = np.random.default_rng(0).normal(size=(5_000, 32))
    read_counts = []

    class ReadCountingVectors:
        def __getitem__(self, indices):
            read_counts.append(len(indices))
            return vectors[indices]

    cells, lower_bounds, upper_bounds = quantize(vectors, 6)
    lower_bounds, upper_bounds = (
        edges[np.arange(32), cells] for edges in (lower_bounds, upper_bounds)
    )
    assert (lower_bounds <= vectors).all() and (vectors <= upper_bounds).all()
    ((top_indices, _),) = top_k_in_block(
        np.arange(5_000),
        ReadCountingVectors(),
        lower_bounds,
        upper_bounds,
        np.array([-1]),
        vectors[:1],
        10,
    )
    assert top_indices.tolist() == np.argsort(-vectors @ vectors[0])[:10].tolist()
    assert sum(read_counts) < 250
