import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    frame,
    random_text,
    make_overlapping_documents,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted
from tillhouse.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprint,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    bits = sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )
    return bits - (bits >> 63 << 64)


def reference_component_labels(adjacency, labels):
    while (
        labels
        != (min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
    ).any():
        labels = min_labels
    return labels.tolist()


def hamming_adjacency(fingerprints, max_distance):
    unsigned = np.array(fingerprints).view(np.uint64)
    return np.bitwise_count(unsigned[:, None] ^ unsigned) <= max_distance


def test_groups_match_brute_force(spark):
    rows = make_overlapping_documents()
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = reference_component_labels(
        hamming_adjacency(fingerprints, 4),
        np.array([10**6 if doc_id is None else doc_id for doc_id, _ in rows]),
    )
    groups_df = find_near_duplicate_groups(with_conflicting_columns(frame(spark, rows)))
    expected = zip((doc_id for doc_id, _ in rows), fingerprints, components)
    assert collect_sorted(
        groups_df, "doc_id", "fingerprint", "component_id"
    ) == sort_rows(expected)


def test_fingerprint_of_very_long_text_uses_all_shingles():
    text = "ab " * 70_000 + "cd " * 70_010
    assert (
        compute_fingerprint(text.encode(), 4)
        == reference_fingerprint(text)
        == reference_fingerprint("cd " * 4)
    )


@pytest.mark.parametrize(
    ("distance", "group_limit"), [(4, 3_000_000), (4, 60_000), (3, 3_000_000)]
)
def test_edges_yield_exact_connected_components_for_skewed_fingerprints(
    spark, distance, group_limit
):
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(20)]
    for _ in range(600):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        values.append(rng.choice([values[0], rng.choice(values)]) ^ flip_mask)
    fingerprints = np.unique(np.array(values, np.uint64).view(np.int64))

    edges_df = find_near_duplicate_edges(
        frame(spark, zip(fingerprints.tolist()), "fingerprint long"),
        distance,
        group_limit,
    )
    src, dst = np.searchsorted(fingerprints, collect_sorted(edges_df)).T
    adjacency = np.eye(len(fingerprints), dtype=bool)
    reference_adjacency = hamming_adjacency(fingerprints, distance)
    adjacency[src, dst] = adjacency[dst, src] = True
    assert reference_adjacency[src, dst].all()
    assert reference_component_labels(
        adjacency, fingerprints
    ) == reference_component_labels(reference_adjacency, fingerprints)


def test_keeps_exactly_one_row_per_group(spark):
    first, second, third = (random_text(random.Random(seed), 900) for seed in range(3))
    rows = [(4, first + " end"), (2, first), (2, first), (None, first)]
    rows += [(None, second), (None, third), (7, None), (8, "")]
    docs = with_conflicting_columns(frame(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted(deduped_df, "doc_id", "text") == sort_rows(
        [(2, first), (None, second), (None, third), (7, None)]
    )
