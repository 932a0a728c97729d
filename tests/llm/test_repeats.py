"""Tests for byte-level and word-level deduplication against a brute-force reference."""

import os
import random
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as search
from hypothesis import strategies as some

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    frame,
    random_text,
    make_overlapping_documents,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted
from tillhouse.llm import recompression, suffix_dedup
from tillhouse.llm.arrays import find_run_starts
from tillhouse.llm.passages import (
    COMMON_BUCKET,
    WindowConfig,
    _partition_anchors,
    find_shared_passages,
)
from tillhouse.llm.shards import _match_shards
from tillhouse.llm.suffix_array import compute_lcp_array, sort_suffixes

hypothesis_settings = search(
    max_examples=150,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
small_alphabet_bytes = some.lists(
    some.sampled_from(b"\0\0ab"), min_size=1, max_size=200
).map(bytes)


def brute_force(rows, tokenize, window):
    """Yield each row's ID, tokens (bytes or words), maximal removed spans, and remaining tokens."""
    documents = [
        (doc_id, tuple(tokenize((text or "").encode()))) for doc_id, text in rows
    ]
    first_doc_by_window = {}
    for doc_id, tokens in sorted(
        document for document in documents if document[0] is not None
    ):
        for start in range(len(tokens) - window + 1):
            first_doc_by_window.setdefault(tokens[start : start + window], doc_id)
    for doc_id, tokens in documents:
        removed = np.zeros(len(tokens), bool)
        for start in range(len(tokens) - window + 1 if doc_id is not None else 0):
            removed[start : start + window] |= (
                first_doc_by_window[tokens[start : start + window]] < doc_id
            )
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(tokens)), removed.__getitem__)
            if is_removed
        ]
        yield doc_id, tokens, [(run[0], run[-1] + 1) for run in runs], [
            token for token, is_removed in zip(tokens, removed) if not is_removed
        ]


@hypothesis_settings
@given(small_alphabet_bytes, some.sampled_from([1, 3, 5, 11, 50, 300]))
def test_suffix_and_lcp_arrays_match_reference(data, depth):
    suffix_array = sort_suffixes(data, depth)
    prefixes = [data[start : start + depth] for start in suffix_array]
    padded = [prefix.ljust(depth, b"\0") for prefix in prefixes]
    assert sorted(suffix_array) == list(range(len(data))) and padded == sorted(padded)
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert compute_lcp_array(data, suffix_array, depth).tolist() == expected


@hypothesis_settings
@given(small_alphabet_bytes, small_alphabet_bytes, small_alphabet_bytes)
def test_window_anchor_is_independent_of_context(before, window, after):
    assert suffix_dedup.minimizers(len(window), before + window + after)[
        len(before)
    ] == suffix_dedup.minimizers(len(window), window)
    before, window, after = (
        [bytes([byte]) for byte in part[:25]] for part in (before, window, after)
    )
    expected = recompression.interior_names(len(window), window)
    assert (
        recompression.interior_names(len(window), before + window + after)[len(before)]
        == expected
    )


@pytest.mark.parametrize(("window", "shard_bytes"), [(50, 2_000), (7, 30_000)])
def test_byte_dedup_matches_brute_force_across_shards(spark, window, shard_bytes):
    rows = make_overlapping_documents()
    result_df = suffix_dedup.remove_repeated_bytes(
        with_conflicting_columns(frame(spark, rows)), window, shard_bytes
    )
    expected = [
        (doc_id, spans, bytes(kept_bytes))
        for doc_id, _, spans, kept_bytes in brute_force(rows, bytes, window)
    ]
    assert result_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "removed_spans",
        "kept_bytes",
    ]
    assert collect_sorted(
        result_df, "doc_id", "removed_spans", "kept_bytes"
    ) == sort_rows(expected)


@pytest.mark.parametrize(("window", "shard_words"), [(13, 300), (2, 5_000)])
def test_word_dedup_matches_brute_force_across_shards(spark, window, shard_words):
    rows = make_overlapping_documents(seed=1)
    result_df = recompression.remove_repeated_words(
        with_conflicting_columns(frame(spark, rows)), window, False, shard_words
    )
    expected = [
        (doc_id, len(words), spans, b" ".join(kept_words).decode())
        for doc_id, words, spans, kept_words in brute_force(rows, bytes.split, window)
    ]
    assert collect_sorted(
        result_df, "doc_id", "n_words", "removed_spans", "kept_text"
    ) == sort_rows(expected)


def test_assigns_boilerplate_to_common_bucket_and_excludes_unique_text(spark):
    notice = "All rights reserved. " * 3
    boilerplate_df = spark.range(200, numPartitions=1).selectExpr(
        "id as doc_id", f"'{notice}' as text"
    )
    other_df = frame(
        spark,
        [(500, notice), (501, "This sentence is long enough, but occurs once.!?")],
    )
    passages_df = find_shared_passages(
        boilerplate_df.union(other_df),
        WindowConfig(40),
        lambda data: suffix_dedup.minimizers(40, data),
    )
    assert set(collect_sorted(passages_df, "doc_id", "bucket")) == {
        (doc_id, COMMON_BUCKET) for doc_id in [*range(200), 500]
    }


def test_stripping_long_repeats_respects_utf8_boundaries(spark):
    shared = "".join(f"{i:x}," for i in range(400_000))
    rows = [(1, f"ä{shared}é"), (2, f"xŤ{shared}èy"), (3, None), (4, "untouched")]
    assert collect_sorted(suffix_dedup.strip_repeated_text(frame(spark, rows))) == [
        rows[0],
        (2, "xy"),
        *rows[2:],
    ]


def test_word_dedup_preserves_whitespace(spark):
    rows = [(1, " a b\nc "), (2, "\tx\n\na  b c y\n")]
    assert collect_sorted(
        recompression.remove_repeated_words(frame(spark, rows), 3), "kept_text"
    ) == [
        ("\tx\n\ny\n",),
        (" a b\nc ",),
    ]


def test_shuffles_about_eight_bytes_per_anchor_with_many_slices():
    rng = random.Random(2)
    texts = pa.record_batch(
        {
            "row_key": range(50),
            "text": [random_text(rng, 3_000).encode() for _ in range(50)],
        }
    )
    compute_anchors = partial(suffix_dedup.minimizers, 50)
    num_runs = sum(
        len(find_run_starts(compute_anchors(text)))
        for text in texts["text"].to_pylist()
    )
    assert (
        sum(
            batch.nbytes
            for batch in _partition_anchors(
                WindowConfig(50), compute_anchors, 600, [texts]
            )
        )
        < 9 * num_runs
    )


def test_duplicate_passages_are_matched_once():
    input_sizes = []

    def assign_window_ids(data):
        input_sizes.append(len(data))
        return np.arange(len(data))

    ids = [*range(100, 0, -1), 1]
    columns = {
        "bucket": [5] * 101,
        "doc_id": ids,
        "row_key": range(101),
        "start": [3] * 101,
        "count": [5] * 101,
    }
    batches = _match_shards(
        WindowConfig(4),
        assign_window_ids,
        1_000,
        [pa.record_batch(columns | {"passage": [b"abcdefgh"] * 101})],
    )
    resolved_spans = [
        row
        for row in pa.Table.from_batches(batches).to_pylist()
        if row["window"] is None
    ]
    assert sorted(
        (row["doc_id"], row["start"], row["end"]) for row in resolved_spans
    ) == [(n, 3, 11) for n in range(2, 101)]
    assert input_sizes == [16]


def test_finds_all_repeats_when_doc_id_spans_two_batches(spark):
    long_text = random_text(random.Random(3), 3_000)
    rows = [
        *((doc_id, f"{doc_id:050}") for doc_id in range(4_094)),
        (5_000, long_text),
        (5_001, long_text),
        (5_000, long_text),
    ]
    result_df = suffix_dedup.remove_repeated_bytes(
        frame(spark, [*rows, (-1, long_text[9:])]).coalesce(1)
    )
    modified_df = result_df.filter("size(removed_spans) > 0")
    assert collect_sorted(modified_df, "doc_id", "kept_bytes") == [
        *[(5_000, long_text[:9].encode())] * 2,
        (5_001, b""),
    ]
