"""Detect near-duplicate documents using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints are within Hamming distance ``2r`` if and only if some variant is within distance
``r`` of both. Each distinct fingerprint therefore emits all variants within half the maximum
distance. The variants are shuffled, and fingerprints that share one are connected.

The shuffle key is a variant's prefix (its leading bits). All variants of a fingerprint that share a
prefix are shuffled as one row and expanded by the receiving task. For a distance of 4 and an 8-bit
prefix, this shuffles 37 rows instead of 2,081. Skewed prefixes, such as those from a large cluster
of near-duplicates, are extended until each group fits in one task.
"""

from collections.abc import Iterator
from functools import cache, partial
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    to_json,
)
from xxhash import xxh64_intdigest

from tillhouse.llm.arrays import HASH_MULTIPLIERS, expand_runs, find_run_starts
from tillhouse.llm.documents import (
    apply_annotations,
    doc_id,
    row_key,
    unique_column_name,
    utf8_bytes,
)
from tillhouse.llm.execution import prepare_session, checkpoint_to_scratch
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.storage.scratch import release

FINGERPRINT_BITS = 64
SHINGLE_SEED = 42
PREFIX_STEP = 8
VARIANTS_PER_GROUP = 3_000_000
_SHINGLES_PER_BATCH = 65_535


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``row_key``, 64-bit ``fingerprint``, component ``root`` and ``component_id``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. A component's root is
    its minimum fingerprint, and its ID is its minimum ``doc_id``, or null if every ``doc_id`` is null.

    Words are split on ASCII whitespace, and only A-Z is lowercased. Text shorter than one shingle is
    treated as a single shingle. Null or blank text has fingerprint zero and is matched as usual.
    Duplicate input rows are preserved.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word.")
    prepare_session(documents.sparkSession)

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_fingerprint(text, shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    fingerprints = checkpoint_to_scratch(
        documents.select(
            doc_id(),
            row_key().alias("row_key"),
            simhash(utf8_bytes("text")).alias("fingerprint"),
        )
    )
    distinct_fingerprints = checkpoint_to_scratch(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = find_near_duplicate_edges(
        distinct_fingerprints.select("fingerprint"), max_distance
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    release(edges)

    with_roots = distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    components = lookup_join(
        with_roots,
        with_roots.groupBy("root").agg(F.min("first_id").alias("component_id")),
        "root",
    )
    return lookup_join(
        fingerprints,
        components.select("fingerprint", "root", "component_id"),
        "fingerprint",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per group from :func:`find_near_duplicate_groups`, choosing the smallest ``doc_id``.

    Null IDs sort last. Ties are broken by row content.
    """
    sort_key = struct(isnull("doc_id").alias("lacks_id"), "doc_id", "row_key")
    groups = find_near_duplicate_groups(documents, shingle_words, max_distance).groupBy(
        "root"
    )
    representatives = groups.agg(F.min(sort_key).alias("first")).select(
        "first.doc_id", "first.row_key"
    )

    representative_col = unique_column_name(documents, "chosen")
    row_number_col = unique_column_name(documents, "copy")
    representative_rows = apply_annotations(
        documents, representatives, lambda annotation: {representative_col: annotation}
    ).filter(col(representative_col).isNotNull())
    tiebreak_cols = [
        col(f"`{name.replace('`', '``')}`")
        for name in documents.columns
        if name != "text"
    ]
    dedup_window = Window.partitionBy(representative_col).orderBy(
        to_json(struct(*tiebreak_cols))
    )
    return (
        representative_rows.withColumn(row_number_col, row_number().over(dedup_window))
        .filter(col(row_number_col) == 1)
        .drop(representative_col, row_number_col)
    )


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash, setting each bit that is set in over half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, group_limit: int = VARIANTS_PER_GROUP
) -> DataFrame:
    """Return verified edges (``low``, ``high``) that connect all distinct fingerprints within ``max_distance``.

    Redundant edges are pruned, so the edge count of a dense cluster grows linearly with its size.
    No task holds more than ``group_limit`` variants at once.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError("The distance must be between 0 and 6 bits.")
    prepare_session(fingerprints.sparkSession)
    radius = -(-max_distance // 2)
    group_limit = max(group_limit, _hamming_ball_size(FINGERPRINT_BITS, radius))
    expected_groups = (
        fingerprints.count()
        * _hamming_ball_size(FINGERPRINT_BITS, radius)
        * 5
        // (4 * group_limit)
    )

    rows_to_split = fingerprints.select(
        "fingerprint", col("fingerprint").alias("variant")
    )
    groups, checkpoints, width, step = (
        None,
        [],
        0,
        max(PREFIX_STEP, expected_groups.bit_length()),
    )
    while rows_to_split is not None:
        rows, width = _extend_prefix(
            rows_to_split, width, min(FINGERPRINT_BITS, width + step), radius
        ), min(FINGERPRINT_BITS, width + step)
        variant_count = array(
            *[
                lit(_hamming_ball_size(FINGERPRINT_BITS - width, radius - num_flips))
                for num_flips in range(radius + 1)
            ]
        )[_count_flipped_bits()]
        group_sizes = rows.groupBy("prefix").agg(F.sum(variant_count).alias("variants"))
        checkpoints.append(
            skewed_prefixes := checkpoint_to_scratch(
                group_sizes.filter(col("variants") > group_limit).select("prefix")
            )
        )
        rows_to_split, step = None, PREFIX_STEP
        if not skewed_prefixes.isEmpty():
            checkpoints.append(
                rows_to_split := checkpoint_to_scratch(
                    lookup_join(rows, skewed_prefixes, "prefix", "left_semi")
                )
            )
            rows = lookup_join(rows, skewed_prefixes, "prefix", "left_anti")
        groups = rows if groups is None else groups.unionByName(rows)

    def find_edges(group: pa.Table) -> pa.Table:
        return _find_edges_in_group(group, max_distance)

    by_prefix = groups.select(
        "width", "prefix", "fingerprint", _count_flipped_bits().alias("flipped")
    ).groupBy("width", "prefix")
    edges = checkpoint_to_scratch(
        by_prefix.applyInArrow(find_edges, "low long, high long").distinct()
    )
    release(*checkpoints)
    return edges


def _count_flipped_bits() -> Column:
    return bit_count(col("variant").bitwiseXOR(col("fingerprint")))


def _extend_prefix(
    rows: DataFrame, width: int, new_width: int, radius: int
) -> DataFrame:
    """Extend prefixes to ``new_width`` bits, emitting every variant of the added bits within the remaining radius."""
    masks_by_flip_count = [
        (
            _hamming_ball(new_width - width, radius - num_flips)
            << np.uint64(FINGERPRINT_BITS - new_width)
        )
        for num_flips in range(radius + 1)
    ]
    allowed_masks = array(
        *[lit(masks.view(np.int64)) for masks in masks_by_flip_count]
    )[_count_flipped_bits()]
    variant = col("variant").bitwiseXOR(col("mask"))
    return rows.select(
        "fingerprint", "variant", explode(allowed_masks).alias("mask")
    ).select(
        "fingerprint",
        variant.alias("variant"),
        lit(new_width).alias("width"),
        shiftrightunsigned(variant, FINGERPRINT_BITS - new_width).alias("prefix"),
    )


def _hamming_ball_size(bits: int, radius: int) -> int:
    return sum(map(partial(comb, bits), range(radius + 1)))


@cache
def _hamming_ball(bits: int, radius: int) -> np.ndarray:
    """Return all bitmasks of width ``bits`` with at most ``radius`` bits set."""
    bit_combinations = (
        positions
        for count in range(radius + 1)
        for positions in combinations(range(bits), count)
    )
    return np.array(
        [
            sum(1 << position for position in positions)
            for positions in bit_combinations
        ],
        np.uint64,
    )


def _find_edges_in_group(group: pa.Table, max_distance: int) -> pa.Table:
    """Expand the variants for one prefix and return edges connecting fingerprints that share a variant."""
    fingerprints = group["fingerprint"].to_numpy().view(np.uint64)
    flip_counts = group["flipped"].to_numpy()
    suffix_bits = FINGERPRINT_BITS - group["width"][0].as_py()
    radius = -(-max_distance // 2)
    blocks = [
        (
            np.flatnonzero(flip_counts == num_flips),
            _hamming_ball(suffix_bits, radius - num_flips),
        )
        for num_flips in range(radius + 1)
    ]
    suffixes = fingerprints & np.uint64((1 << suffix_bits) - 1)
    variants = np.concatenate(
        [(suffixes[indices, None] ^ masks).ravel() for indices, masks in blocks]
    )
    source_indices = np.concatenate(
        [np.repeat(indices.astype(np.int32), len(masks)) for indices, masks in blocks]
    )

    candidates = _find_duplicate_candidates(variants)
    variants = variants[candidates]
    source_indices = source_indices[candidates]
    # Pair each fingerprint with the one nearest to the variant. For an odd max_distance, the nearest is within
    # max_distance of all the others whenever any pair's distances to this variant sum to at most max_distance.
    order = np.lexsort(
        (
            fingerprints[source_indices],
            flip_counts[source_indices]
            + np.bitwise_count(variants ^ suffixes[source_indices]),
            variants,
        )
    )
    starts = find_run_starts(variants[order])
    source_indices = source_indices[order].astype(np.int64)
    pair_keys = np.unique(
        expand_runs(source_indices[starts], starts, len(source_indices))
        * len(fingerprints)
        + source_indices
    )
    left, right = np.divmod(pair_keys, len(fingerprints))
    is_match = (left != right) & (
        np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
    )

    spanning_forest = np.array(
        list(
            _iter_spanning_edges(
                len(fingerprints), left[is_match].tolist(), right[is_match].tolist()
            )
        ),
        int,
    )
    edges = np.sort(fingerprints.view(np.int64)[spanning_forest.reshape(-1, 2)], axis=1)
    return pa.table({"low": edges[:, 0], "high": edges[:, 1]})


def _find_duplicate_candidates(values: np.ndarray) -> np.ndarray:
    """Return the indices of all duplicates, plus rare false positives, using one sort of packed hash-index keys."""
    position_mask = np.uint64((1 << len(values).bit_length()) - 1)
    sort_keys = values * HASH_MULTIPLIERS[0]
    sort_keys &= ~position_mask
    sort_keys |= np.arange(len(values), dtype=np.uint64)
    sort_keys.sort()
    match_indices = np.flatnonzero((sort_keys[1:] ^ sort_keys[:-1]) <= position_mask)
    return (
        sort_keys[np.union1d(match_indices, match_indices + 1)] & position_mask
    ).astype(np.int64)


def _iter_spanning_edges(
    num_nodes: int, left: list[int], right: list[int]
) -> Iterator[tuple[int, int]]:
    """Yield the edges of a spanning forest, using union-find to skip pairs that are already connected."""
    parent = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in zip(left, right):
        if (left_root := find_root(edge[0])) != (right_root := find_root(edge[1])):
            parent[right_root] = left_root
            yield edge
