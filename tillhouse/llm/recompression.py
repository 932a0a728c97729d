"""Deduplicate word n-grams across documents using recompression.

Each round replaces runs of the same symbol, and then left-right symbol pairs, with new
symbols (Jeż, "Recompression: A Simple and Powerful Technique for Word Equations", 2016). A new
symbol is a hash of the symbols it replaces, and one bit of that hash marks it as left or right. All
tasks therefore produce the same symbols without a shared dictionary or a shuffle between rounds.

Identical windows are parsed the same way in any context, except for about one symbol at each end
per round. The remaining symbols form the window's interior. Each subwindow's anchor is the hash of
its highest-level interior that is still long enough to be rare. Spark shuffles the minimum anchor
(the minimizer), which adjacent windows usually share. Matching minimizers identify candidate
passages (:mod:`.passages`), whose windows are then compared byte for byte (:mod:`.shards`).
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from tillhouse.llm.arrays import HASH_MULTIPLIERS, expand_runs, find_run_starts
from tillhouse.llm.documents import (
    apply_annotations,
    unique_column_name,
    utf8_bytes,
    with_struct_fields,
)
from tillhouse.llm.passages import WindowConfig, find_shared_passages
from tillhouse.llm.shards import (
    SPANS,
    SPANS_TYPE,
    maximal_spans,
    parts_between,
    find_repeated_spans,
)
from tillhouse.llm.words import Words, split_words
from tillhouse.operators.joins import lookup_join

_WORD_WITH_SPACING_PATTERN = re.compile(rb"(?:\A\s*)?\S+\s*")


def remove_repeated_words(
    documents: DataFrame,
    window: int = 13,
    keep_spacing: bool = True,
    shard_words: int = 1 << 17,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and matched against the original input without normalization. Adds
    ``n_words``, ``removed_spans`` (merged, half-open word ranges) and ``kept_text``. With ``keep_spacing``,
    each remaining word keeps its trailing whitespace; otherwise words are joined by a single space.

    Null text is treated as empty. Rows with the same ID are not deduplicated against each other, and rows
    with a null ID are excluded from matching. Long texts are never truncated.
    """
    window_config = WindowConfig(window, of_words=True)
    passages = find_shared_passages(
        documents, window_config, partial(interior_names, window)
    )
    annotations = find_repeated_spans(
        passages,
        window_config,
        partial(_assign_window_ids, window),
        _find_duplicate_windows,
        shard_words,
    )

    @arrow_udf(f"n_words long, removed_spans {SPANS}, kept_text binary")
    def remove_word_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        removed_spans = [
            maximal_spans(row_spans) for row_spans in _iter_span_lists(spans)
        ]
        contents = texts.to_numpy(zero_copy_only=False)
        cleaned_rows = list(
            map(_remove_spans_keep_spacing, contents, removed_spans)
            if keep_spacing
            else map(_remove_spans, split_words(contents), removed_spans)
        )
        word_counts, kept_texts = (
            pa.array([row[i] for row in cleaned_rows], dtype)
            for i, dtype in enumerate((pa.int64(), pa.binary()))
        )
        columns = [word_counts, pa.array(removed_spans, SPANS_TYPE), kept_texts]
        return pa.StructArray.from_arrays(
            columns, ["n_words", "removed_spans", "kept_text"]
        )

    spans_col = unique_column_name(documents, "found")
    annotated = apply_annotations(
        documents, annotations, lambda annotation: {spans_col: annotation["spans"]}
    )
    result = with_struct_fields(
        annotated,
        remove_word_spans(utf8_bytes("text"), spans_col),
        "n_words",
        "removed_spans",
        "kept_text",
    )
    return result.withColumn("kept_text", col("kept_text").cast("string")).drop(
        spans_col
    )


def _iter_span_lists(spans: pa.Array) -> Iterator[list[list[int]]]:
    """Yield each row's spans, or an empty list for null. Uses NumPy to avoid creating an Arrow scalar per value."""
    span_iter = iter(spans.flatten().flatten().to_numpy().reshape(-1, 2).tolist())
    return (
        list(islice(span_iter, size))
        for size in spans.value_lengths().fill_null(0).to_numpy().tolist()
    )


def _remove_spans(words: Words, spans: list[tuple[int, int]]) -> tuple[int, bytes]:
    """Return the original word count and the words outside ``spans``, joined by single spaces."""
    kept_ranges = parts_between(range(len(words)), spans)
    return len(words), b" ".join(
        [
            words.phrase(word_range.start, word_range.stop)
            for word_range in kept_ranges
            if word_range
        ]
    )


def _remove_spans_keep_spacing(
    text: bytes, spans: list[tuple[int, int]]
) -> tuple[int, bytes]:
    """Like :func:`_remove_spans`, but preserve each remaining word's trailing whitespace."""
    if not spans:
        return len(text.split()), text
    words = _WORD_WITH_SPACING_PATTERN.findall(text)
    return len(words), b"".join(chain.from_iterable(parts_between(words, spans)))


def interior_names(window: int, words: Words | Sequence[bytes]) -> np.ndarray:
    """Return each window's minimizer: the minimum anchor over subwindows three quarters of its length."""
    symbols = (words if isinstance(words, Words) else Words.of(words)).hashes()
    anchors = _compute_interior_anchors(window - window // 4, window // 3, symbols)
    covered, num_subwindows = 1, window // 4 + 1
    while covered < num_subwindows:
        step = min(covered, num_subwindows - covered)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        covered = covered + step
    return anchors


def _compute_interior_anchors(
    window: int, length_threshold: int, symbols: np.ndarray
) -> np.ndarray:
    """Hash each window's interior at the last round in which it spans more than ``length_threshold`` words."""
    word_offsets = np.arange(len(symbols) + 1)  # Index of each symbol's first word.
    window_indices = np.arange(len(symbols) - window + 1)
    first = window_indices
    last = window_indices + (window - 1)
    anchors = np.empty(len(window_indices), np.uint64)
    for level in count():
        run_symbols, run_offsets, new_first, new_end = _compress_runs(
            symbols, level, first, last
        )
        next_symbols, pair_offsets, new_first, new_end = _compress_pairs(
            run_symbols, level, new_first, new_end - 1
        )
        word_offsets = word_offsets[run_offsets[pair_offsets]]
        above_threshold = (
            word_offsets[new_end] - word_offsets[new_first] > length_threshold
        )
        active = np.flatnonzero(above_threshold)
        done = np.flatnonzero(~above_threshold)
        if len(done):
            anchors[window_indices[done]] = _hash_sequences(
                symbols, first[done], last[done]
            )
        if not len(active):
            return anchors
        symbols = next_symbols
        window_indices = window_indices[active]
        first = new_first[active]
        last = new_end[active] - 1
        if compacted := _concatenate_interiors(first, last, len(symbols)):
            indices, first, last = compacted
            symbols = symbols[indices]
            word_offsets = np.cumulative_sum(
                word_offsets[1:][indices] - word_offsets[indices], include_initial=True
            )


def _concatenate_interiors(
    first: np.ndarray, last: np.ndarray, num_symbols: int
) -> tuple | None:
    """Return the concatenated symbol indices of all interiors and each interior's inclusive bounds within them.

    Returns None if this would not shrink the symbol array. The other symbols are safe to drop because an
    interior's hashes in later rounds never depend on symbols outside it.
    """
    sizes = last - first + 1
    if sizes.sum() >= num_symbols:
        return None
    ends = np.cumsum(sizes)
    return (
        np.arange(ends[-1]) + np.repeat(last + 1 - ends, sizes),
        ends - sizes,
        ends - 1,
    )


def _compress_runs(
    symbols: np.ndarray, level: int, first: np.ndarray, last: np.ndarray
) -> tuple:
    """Collapse runs and return the new symbols, their input offsets and each interior's new half-open range.

    Boundary symbols that could merge with a symbol outside the window are dropped from its interior.
    """
    is_boundary = np.ones(len(symbols) + 1, bool)
    np.not_equal(symbols[1:], symbols[:-1], out=is_boundary[1:-1])
    starts = np.flatnonzero(is_boundary)
    run_numbers = is_boundary.astype(np.intp).cumsum()
    repeat_indices = np.flatnonzero(~is_boundary)
    next_symbols = symbols[starts[:-1]]
    np.add.at(
        next_symbols,
        run_numbers[repeat_indices] - 1,
        HASH_MULTIPLIERS[0] + np.uint64(2 * level),
    )
    return next_symbols, starts, run_numbers[first], run_numbers[last] - 1


def _compress_pairs(
    symbols: np.ndarray, level: int, first: np.ndarray, last: np.ndarray
) -> tuple:
    """Like :func:`_compress_runs`, but merge adjacent left-right symbol pairs. Empty ranges stay empty."""
    is_left = (symbols & np.uint64(1 << level % 64)) == 0
    is_boundary = np.ones(len(symbols) + 1, bool)
    np.less_equal(is_left[:-1], is_left[1:], out=is_boundary[1:-1])
    starts = np.flatnonzero(is_boundary)
    pair_starts = np.flatnonzero(~is_boundary[1:])
    next_symbols = symbols[starts[:-1]]
    next_symbols[pair_starts - np.arange(len(pair_starts))] = _hash_pairs(
        symbols[pair_starts], symbols[1:][pair_starts]
    )
    # There is always a boundary before a left symbol and after a right symbol, regardless of context.
    stable_boundaries = is_boundary[:-1].astype(np.intp).cumsum() - is_left
    return (
        next_symbols,
        starts,
        stable_boundaries.take(first, mode="clip"),
        stable_boundaries.take(last, mode="clip"),
    )


def _hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    hashes = left * HASH_MULTIPLIERS[0]
    hashes += right
    hashes *= HASH_MULTIPLIERS[1]
    hashes ^= hashes >> np.uint64(29)
    return hashes


def _hash_sequences(
    symbols: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Hash each inclusive range ``[first, last]`` from its first symbol and its adjacent symbol pairs."""
    if compacted := _concatenate_interiors(first, last, len(symbols)):
        indices, first, last = compacted
        symbols = symbols[indices]
    prefix_sums = np.zeros(len(symbols), np.uint64)
    np.cumsum((symbols[:-1] >> np.uint64(1)) * symbols[1:], out=prefix_sums[1:])
    return symbols[first] + prefix_sums[last] - prefix_sums[first]


def _assign_window_ids(window: int, words: Words) -> np.ndarray:
    """Identify each window in a shard by its first occurrence, matching by hash and verifying byte for byte."""
    hashes, covered = words.hashes(), 1
    while covered < window:
        step = min(covered, window - covered)
        hashes = _hash_pairs(hashes[:-step], hashes[step:])
        covered = covered + step
    positions = np.arange(len(hashes))
    position_bits = len(hashes).bit_length()
    sort_keys = np.sort(
        hashes.view(np.int64) >> position_bits << position_bits | positions
    )
    order = sort_keys & (1 << position_bits) - 1
    group_starts = find_run_starts(sort_keys >> position_bits)
    window_ids = np.empty_like(positions)
    window_ids[order] = expand_runs(order[group_starts], group_starts, len(order))

    # Verify consecutive windows as one passage when they are the same distance from their first occurrences.
    distances = positions - window_ids
    starts = find_run_starts(distances)
    runs = np.column_stack(
        [starts, np.append(starts[1:], len(positions)) + window - 1, distances[starts]]
    )
    for start, end, distance in runs[distances[starts] > 0].tolist():
        if words.phrase(start, end) != words.phrase(start - distance, end - distance):
            return _assign_window_ids_by_doubling(window, words)
    return window_ids


def _assign_window_ids_by_doubling(window: int, words: Words) -> np.ndarray:
    """Assign exact window IDs by dictionary encoding and prefix doubling, as a fallback for hash collisions."""
    window_ids = words.to_arrow().dictionary_encode().indices.to_numpy()
    covered = 1
    while covered < window:
        step = min(covered, window - covered)
        pair_keys = window_ids[:-step].astype(np.int64) * len(words) + window_ids[step:]
        window_ids = pa.array(pair_keys).dictionary_encode().indices.to_numpy()
        covered = covered + step
    return window_ids


def _find_duplicate_windows(undecided: DataFrame) -> DataFrame:
    doc_id_ranges = undecided.groupBy("window").agg(
        F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")
    )
    shared_windows = doc_id_ranges.filter("earliest < latest").drop("latest")
    return lookup_join(
        undecided,
        shared_windows,
        "window",
        "left_semi",
        col("earliest") < col("doc_id"),
    ).drop("window")
