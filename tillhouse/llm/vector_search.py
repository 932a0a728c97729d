"""Exact top-k inner product search using vector-approximation files (VA-files).

The index stores vectors in blocks. Within a block, each dimension is quantized into cells, so a vector is
approximated by one byte per dimension. A search scans the cells to compute lower and upper bounds on every
score, then scores exact vectors in descending order of upper bound, and stops once the k-th best score
exceeds all remaining upper bounds (Weber, Schek and Blott, "A Quantitative Analysis and Performance
Study for Similarity-Search Methods in High-Dimensional Spaces", 1998).

Every query block is joined with every index block, and each pair emits at most k rows per query. Neither
side is broadcast, and block size is fixed regardless of the data distribution.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    isnotnull,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tillhouse.llm.arrays import batch_by_size, iter_rows
from tillhouse.llm.execution import prepare_session, checkpoint_to_scratch

BLOCK_COMPONENTS = 1 << 19
QUERY_BLOCK_COMPONENTS = 1 << 16
_BOUNDS_PER_BATCH = 1 << 19
_ROUNDING_TOLERANCE = 1e-9


def build_index(
    vectors: DataFrame, cell_bits: int = 6, block_components: int = BLOCK_COMPONENTS
) -> DataFrame:
    """Build a materialized index of all valid (``vec_id``, ``embedding``) rows, as a plain table that can be saved.

    A row is skipped if its id or vector is null, if a component is null or not finite, or if the vector's norm
    is so large that a score could overflow. Integer vectors are scored in 64-bit integers, others in doubles.
    """
    if not 1 <= cell_bits <= 8:
        raise ValueError("A cell number has between 1 and 8 bits.")
    return _partition_into_blocks(vectors, block_components, cell_bits)


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    block_components: int = QUERY_BLOCK_COMPONENTS,
) -> DataFrame:
    """Return up to ``k`` top-scoring matches per query, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ties are broken by ascending ``vec_id``. Rows with the query's own id are excluded, and duplicate index rows
    are ranked separately. Queries are validated like indexed rows and deduplicated. If vector lengths
    differ, missing components are treated as zero.
    """
    if k < 1:
        raise ValueError("Ask for at least one result.")
    query_blocks = _partition_into_blocks(
        queries.select("vec_id", "embedding").distinct(), block_components, None
    )
    query_blocks = query_blocks.toDF(
        *(f"query_{name}" for name in query_blocks.columns)
    )
    dtype = (
        "long"
        if _infer_element_type(index, "vectors")
        == _infer_element_type(query_blocks, "query_vectors")
        == "long"
        else "double"
    )

    def explode_partition_ids(blocks: DataFrame, partition_col: str) -> Column:
        return explode(
            sequence(lit(0), lit(blocks.agg(F.max(partition_col)).first()[0] or 0))
        )

    pairs = index.withColumn(
        "query_lane", explode_partition_ids(query_blocks, "query_lane")
    ).join(
        query_blocks.withColumn("lane", explode_partition_ids(index, "lane")).hint(
            "merge"
        ),
        ["lane", "query_lane"],
    )
    matches = pairs.mapInArrow(
        partial(_search_blocks, k),
        f"query_id long, query_key long, vec_id long, score {dtype}",
    )
    rank_window = Window.partitionBy("query_id", "query_key").orderBy(
        desc("score"), "vec_id"
    )
    ranked = matches.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _infer_element_type(df: DataFrame, column: str) -> str:
    return (
        "long"
        if isinstance(df.schema[column].dataType.elementType, IntegralType)
        else "double"
    )


def _partition_into_blocks(
    vectors: DataFrame, block_components: int, cell_bits: int | None
) -> DataFrame:
    """Repartition the valid vectors evenly, and checkpoint each partition (``lane``) as one or more blocks."""
    prepare_session(vectors.sparkSession)
    dtype = _infer_element_type(vectors, "embedding")
    squared_norm = aggregate("embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_vectors = vectors.filter(
        isnotnull("vec_id") & (squared_norm < (9e18 if dtype == "long" else 1e300))
    ).select(
        col("vec_id").cast("long"),
        xxhash64("embedding"),
        col("embedding").cast(f"array<{dtype}>"),
    )
    num_components = valid_vectors.agg(F.sum(F.size("embedding") + 1)).first()[0] or 1
    schema = f"ids array<long>, keys array<long>, vectors array<{dtype}>"
    schema += (
        ", cells binary, lows array<double>, highs array<double>" if cell_bits else ""
    )
    blocks = valid_vectors.repartition(
        -(-num_components // block_components)
    ).mapInArrow(partial(_make_blocks, 2 * block_components, cell_bits), schema)
    return checkpoint_to_scratch(blocks.withColumn("lane", spark_partition_id()))


def _make_blocks(
    limit: int, cell_bits: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in batch_by_size(iter_rows(batches), lambda row: len(row[2]) + 1, limit):
        for length in {len(row[2]) for row in rows}:
            ids, keys, vectors = map(
                np.array, zip(*(row for row in rows if len(row[2]) == length))
            )
            block = {"ids": ids, "keys": keys, "vectors": vectors.ravel()}
            if cell_bits:
                cells, lows, highs = quantize(vectors, cell_bits)
                block |= {
                    "cells": cells.tobytes(),
                    "lows": lows.ravel(),
                    "highs": highs.ravel(),
                }
            yield pa.record_batch(
                {name: pa.array([value]) for name, value in block.items()}
            )


def quantize(
    vectors: np.ndarray, cell_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split each dimension into quantile cells. Return each component's cell and each cell's minimum and maximum."""
    num_cells, (size, dims) = 1 << cell_bits, vectors.shape
    cells = np.empty(vectors.shape, np.uint8)
    lows = np.empty((dims, num_cells))
    highs = np.empty((dims, num_cells))
    for dim, values in enumerate(vectors.T):
        sorted_values = np.sort(values)
        edges = sorted_values[np.arange(num_cells) * size // num_cells]
        cells[:, dim] = np.searchsorted(edges, values, "right") - 1
        lows[dim], highs[dim] = (
            edges,
            sorted_values[
                np.append(np.searchsorted(sorted_values, edges[1:]), size) - 1
            ],
        )
    return cells, lows, highs


def _search_blocks(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    cols = [
        "ids",
        "vectors",
        "cells",
        "lows",
        "highs",
        "query_ids",
        "query_keys",
        "query_vectors",
    ]
    for ids, vectors, cells, lows, highs, query_ids, query_keys, queries in iter_rows(
        b.select(cols) for b in batches
    ):
        vectors = vectors.reshape(len(ids), -1)
        queries = queries.reshape(len(query_ids), -1)
        dims = vectors.shape[1]
        shared_dims = min(vectors.shape[1], queries.shape[1])
        cell_idx = np.frombuffer(cells, np.uint8).reshape(vectors.shape)
        cell_idx = (cell_idx + np.arange(dims) * (len(lows) // max(1, dims)))[
            :, :shared_dims
        ]
        vectors = vectors[:, :shared_dims]
        queries = queries[:, :shared_dims]
        matches = list(
            top_k_in_block(
                ids, vectors, lows[cell_idx], highs[cell_idx], query_ids, queries, k
            )
        )
        counts = [len(rows) for rows, _ in matches]
        yield pa.record_batch(
            {
                "query_id": np.repeat(query_ids, counts),
                "query_key": np.repeat(query_keys, counts),
                "vec_id": ids[np.concatenate([rows for rows, _ in matches])],
                "score": np.concatenate([scores for _, scores in matches]),
            }
        )


def top_k_in_block(
    ids: np.ndarray,
    vectors: np.ndarray,
    lows: np.ndarray,
    highs: np.ndarray,
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the top ``k`` row indices and scores for each query. ``lows`` and ``highs`` bound each vector component."""
    centers = (lows + highs) / 2
    radii = (highs - lows) / 2 + _ROUNDING_TOLERANCE * np.maximum(
        np.abs(lows), np.abs(highs)
    )
    batch_size = max(1, _BOUNDS_PER_BATCH // len(ids))
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size]
        estimates = batch.astype(float) @ centers.T
        errors = np.abs(batch.astype(float)) @ radii.T
        for query_id, query, estimate, error in zip(
            query_ids[start:], batch, estimates, errors
        ):
            is_self_match = ids == query_id
            estimate[is_self_match] = -np.inf
            kth_lower_bound = np.partition(estimate - error, -min(k, len(ids)))[
                -min(k, len(ids))
            ]
            upper_bound = estimate + error
            candidates = np.flatnonzero(
                (upper_bound >= kth_lower_bound) & ~is_self_match
            )
            yield _refine_candidates(
                candidates[np.argsort(-upper_bound[candidates])],
                upper_bound,
                ids,
                vectors,
                query,
                k,
            )


def _refine_candidates(
    candidates: np.ndarray,
    upper_bound: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    query: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    scores = (vectors[candidates[:k]] * query).sum(axis=1)
    while (num_scored := len(scores)) < len(candidates) and upper_bound[
        candidates[num_scored]
    ] >= np.partition(scores, -k)[-k]:
        scores = np.append(
            scores,
            (vectors[candidates[num_scored : 2 * num_scored]] * query).sum(axis=1),
        )
    top_k = np.lexsort((ids[candidates[:num_scored]], -scores))[:k]
    return candidates[top_k], scores[top_k]
