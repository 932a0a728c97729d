"""Exact substring deduplication across documents using suffix arrays.

Minimizers first filter out text that cannot be duplicated (:mod:`.passages`). The rest is split into shards
(:mod:`.shards`), and each shard gets a suffix array and a longest common prefix (LCP) array, in which equal
windows are adjacent. Windows that may also occur in other shards are emitted as one sorted run per shard,
and those runs are merged by binary search. Every removal is verified by an exact byte comparison.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    isnull,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import (
    HASH_MULTIPLIERS,
    sliding_uint64,
    pack_slices,
    unpack_slices,
)
from tillhouse.llm.documents import (
    apply_annotations,
    unique_column_name,
    utf8_bytes,
    with_struct_fields,
)
from tillhouse.llm.execution import group_by_slice, compute_slice_count
from tillhouse.llm.passages import WindowConfig, find_shared_passages
from tillhouse.llm.shards import (
    SPAN_SCHEMA,
    SPANS,
    SPANS_TYPE,
    maximal_spans,
    parts_between,
    find_repeated_spans,
)
from tillhouse.llm.suffix_array import compute_lcp_array, sort_suffixes

SHARD_BYTES = 1 << 18
MERGED_BYTES_PER_SLICE = 12 << 20
_WINDOWS_PER_RUN = 1 << 12
_SPAN_COLUMNS = ("doc_id", "row_key", "start", "end")


def remove_repeated_bytes(
    documents: DataFrame, window: int = 50, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every ``window``-byte substring that also occurs in a document with a smaller ``doc_id``.

    Adds ``removed_spans``, the maximal removed spans as half-open byte ranges, and ``kept_bytes``. Matches are
    computed on the original input and never cross document boundaries. A span may split a multi-byte character.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other, and rows with
    a null id are excluded from matching. Texts are never truncated.
    """

    @arrow_udf(f"removed_spans {SPANS}, kept_bytes binary")
    def remove_byte_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        removed_spans = [maximal_spans(row_spans) for row_spans in spans.to_pylist()]
        kept_bytes = [
            b"".join(parts_between(text, ranges))
            for text, ranges in zip(texts.to_pylist(), removed_spans)
        ]
        columns = [
            pa.array(removed_spans, SPANS_TYPE),
            pa.array(kept_bytes, pa.binary()),
        ]
        return pa.StructArray.from_arrays(columns, ["removed_spans", "kept_bytes"])

    df, spans_col = _with_repeated_spans(documents, window, shard_bytes)
    return with_struct_fields(
        df,
        remove_byte_spans(utf8_bytes("text"), spans_col),
        "removed_spans",
        "kept_bytes",
    ).drop(spans_col)


def strip_repeated_text(
    documents: DataFrame, window: int = 50, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Like :func:`remove_repeated_bytes`, but rewrite ``text``, dropping partial characters and preserving nulls."""

    @arrow_udf("string")
    def remove_text_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        segments = map(
            parts_between, texts.to_pylist(), map(maximal_spans, spans.to_pylist())
        )
        return pa.array(
            [
                "".join(part.decode(errors="ignore") for part in parts)
                for parts in segments
            ],
            pa.string(),
        )

    df, spans_col = _with_repeated_spans(documents, window, shard_bytes)
    # Avoid serializing texts without duplicate spans to the Python worker.
    deduped = remove_text_spans(
        when(isnull(spans_col), lit(b"")).otherwise(utf8_bytes("text")), spans_col
    )
    return df.withColumn(
        "text", when(isnull(spans_col), col("text")).otherwise(deduped)
    ).drop(spans_col)


def _with_repeated_spans(
    documents: DataFrame, window: int, shard_bytes: int
) -> tuple[DataFrame, str]:
    """Add a column of repeated spans, and return the DataFrame and the new column's name."""
    config = WindowConfig(window)
    spans_col = unique_column_name(documents, "spans")
    passages = find_shared_passages(documents, config, partial(minimizers, window))
    annotations = find_repeated_spans(
        passages, config, partial(_classify_windows, window), _merge_shards, shard_bytes
    )
    return (
        apply_annotations(
            documents, annotations, lambda annotation: {spans_col: annotation["spans"]}
        ),
        spans_col,
    )


def minimizers(window: int, data: bytes) -> np.ndarray:
    """Return each window's minimum n-gram hash, using n-grams of about half the window length."""
    words = sliding_uint64(data).copy()
    ngram_size = min(window, 8 * max(1, window // 16))
    num_ngrams = len(data) - ngram_size + 1
    hashes = (
        words[:num_ngrams] << np.uint64(8 * max(0, 8 - ngram_size))
    ) * HASH_MULTIPLIERS[0]
    for offset in range(8, ngram_size, 8):
        hashes ^= hashes >> np.uint64(32)
        hashes += words[offset : offset + num_ngrams]
        hashes *= HASH_MULTIPLIERS[1]
    covered = 1
    ngrams_per_window = window - ngram_size + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _classify_windows(window: int, data: bytes) -> np.ndarray:
    """Return the dense lexicographic rank of the window at each position in a shard."""
    suffix_array = sort_suffixes(data, window)
    ranks = np.empty(len(data), np.int32)
    ranks[suffix_array] = (
        np.cumsum(compute_lcp_array(data, suffix_array, window) < window) - 1
    )
    return ranks


def _merge_shards(undecided: DataFrame) -> DataFrame:
    """Hash-partition the shards' sorted runs into slices by window content, then merge the runs in each slice."""
    total_bytes = undecided.agg(F.sum(octet_length("window"))).first()[0] or 0
    num_slices = compute_slice_count(
        undecided.sparkSession, total_bytes, MERGED_BYTES_PER_SLICE
    )
    span_fields = ", ".join(f"{name} array<long>" for name in _SPAN_COLUMNS)
    sliced = undecided.withColumn("slice", pmod(xxhash64("window"), lit(num_slices)))
    runs = sliced.mapInArrow(
        _slice_runs, f"slice int, {span_fields}, window array<binary>"
    )
    return group_by_slice(runs).applyInArrow(_find_duplicate_windows, SPAN_SCHEMA)


def _slice_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in (*_SPAN_COLUMNS, "window")
        }
        yield pack_slices(batch["slice"].to_numpy(), **columns)


def _find_duplicate_windows(packed: pa.Table) -> pa.Table:
    window_bytes, *columns = unpack_slices(packed, "window", *_SPAN_COLUMNS)
    windows = np.frombuffer(b"".join(window_bytes), f"S{len(window_bytes[0])}")
    doc_ids = columns[0]
    unique_windows, min_doc_ids = _merge_runs(list(_coalesce_runs(windows, doc_ids)))
    is_duplicate = min_doc_ids[np.searchsorted(unique_windows, windows)] < doc_ids
    return pa.table(
        {name: column[is_duplicate] for name, column in zip(_SPAN_COLUMNS, columns)}
    )


def _coalesce_runs(
    windows: np.ndarray, documents: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Coalesce adjacent runs into larger sorted runs. With many slices, a shard adds only a window or two to each."""
    for start in range(0, len(windows), _WINDOWS_PER_RUN):
        order = start + np.argsort(
            windows[start : start + _WINDOWS_PER_RUN], kind="stable"
        )
        yield windows[order], documents[order]


def _merge_runs(
    runs: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs, returning the sorted distinct windows and the minimum document id of each."""
    if len(runs) == 1:
        windows, doc_ids = runs[0]
        starts = np.flatnonzero(np.append(True, windows[1:] != windows[:-1]))
        return windows[starts], np.minimum.reduceat(doc_ids, starts)
    mid = len(runs) // 2
    (windows, min_ids), (right_windows, right_ids) = _merge_runs(
        runs[:mid]
    ), _merge_runs(runs[mid:])
    idx = np.searchsorted(windows, right_windows)
    found = windows.take(idx, mode="clip") == right_windows
    min_ids[idx[found]] = np.minimum(min_ids[idx[found]], right_ids[found])
    return np.insert(windows, idx[~found], right_windows[~found]), np.insert(
        min_ids, idx[~found], right_ids[~found]
    )
