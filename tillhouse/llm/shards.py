"""Find windows in candidate passages that also occur in an earlier document, one shard at a time.

Passages are range-partitioned by bucket and split into fixed-size shards, so skewed buckets are
distributed evenly. Identical windows share a bucket. Only buckets that cross a shard boundary need
a second, cross-shard pass, and only for each window's earliest document within the shard.

Byte-identical passages are deduplicated within a shard, keeping the earliest document's copy.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, collect_set, isnotnull, isnull

from tillhouse.llm.arrays import iter_rows, find_run_starts
from tillhouse.llm.execution import checkpoint_to_scratch
from tillhouse.llm.passages import Units, WindowConfig
from tillhouse.storage.scratch import release

SPAN_SCHEMA = "doc_id long, row_key long, start long, end long"
SPANS = "array<struct<start: long, end: long>>"
SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))

WindowClassifier = Callable[[Units], np.ndarray]


def find_repeated_spans(
    passages: DataFrame,
    windows: WindowConfig,
    classes: WindowClassifier,
    match_across_shards: Callable[[DataFrame], DataFrame],
    shard_units: int,
) -> DataFrame:
    """Return the ``spans`` duplicated from earlier documents, per ``doc_id`` and ``row_key``. Releases ``passages``.

    ``classes`` assigns an ID to each position in a shard, such that IDs match if and only if the windows do.
    ``match_across_shards`` receives the unresolved rows with their ``window`` contents, sorted by window ID
    within each shard. It returns the rows whose window also occurs with a smaller ``doc_id``.
    """
    shard_matches = checkpoint_to_scratch(
        passages.repartitionByRange("bucket", "sketch", "row_key", "start")
        .sortWithinPartitions("bucket", "sketch")
        .drop("sketch")
        .mapInArrow(
            partial(_match_shards, windows, classes, shard_units),
            f"{SPAN_SCHEMA}, window binary",
        )
    )
    release(passages)
    resolved_spans = shard_matches.filter(isnull("window")).drop("window")
    spans = resolved_spans.unionByName(
        match_across_shards(shard_matches.filter(isnotnull("window")))
    )
    annotations = checkpoint_to_scratch(
        spans.groupBy("doc_id", "row_key").agg(
            collect_set(array("start", "end")).alias("spans")
        )
    )
    release(shard_matches)
    return annotations


def _split_into_shards(
    rows: Iterator[tuple], overlap: int, shard_units: int
) -> Iterator[tuple[list[tuple], list[tuple], list[int]]]:
    """Split a partition's passages into shards at bucket boundaries, forcing a split at twice the target size.

    Yields each shard with its duplicate passages (locations only, no content) and the buckets that may
    continue in another shard: those at a partition boundary or a forced split.
    """
    earliest_by_passage = {}
    duplicates = []
    shard_size = 0
    boundary_buckets = None
    last_bucket = None
    for row in rows:
        bucket, doc_id, _, _, window_count, passage = row
        if boundary_buckets is None:
            boundary_buckets = [bucket]
        elif shard_size >= shard_units and (
            bucket != last_bucket or shard_size >= 2 * shard_units
        ):
            split_buckets = [bucket] if bucket == last_bucket else []
            yield list(
                chain.from_iterable(earliest_by_passage.values())
            ), duplicates, boundary_buckets + split_buckets
            earliest_by_passage = {}
            duplicates = []
            shard_size = 0
            boundary_buckets = split_buckets
        last_bucket = bucket
        earliest_rows = earliest_by_passage.setdefault(passage, [])
        if not earliest_rows or doc_id == earliest_rows[0][1]:
            earliest_rows.append(row)
            shard_size += window_count + overlap
            continue
        duplicate_rows = [row]
        if doc_id < earliest_rows[0][1]:
            earliest_by_passage[passage], duplicate_rows = duplicate_rows, earliest_rows
        duplicates += [duplicate[1:5] for duplicate in duplicate_rows]
        shard_size += 1
    if earliest_by_passage:
        yield list(chain.from_iterable(earliest_by_passage.values())), duplicates, [
            *boundary_buckets,
            last_bucket,
        ]


def _match_shards(
    windows: WindowConfig,
    classes: WindowClassifier,
    shard_units: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for shard, duplicates, boundary_buckets in _split_into_shards(
        iter_rows(batches), windows.length - 1, shard_units
    ):
        if duplicates:
            doc_ids, row_keys, starts, window_counts = map(np.array, zip(*duplicates))
            yield _build_span_batch(
                doc_ids,
                row_keys,
                starts,
                starts + window_counts + windows.length - 1,
                [None] * len(duplicates),
            )

        *numeric_columns, passages = zip(*shard)
        buckets, doc_ids, row_keys, starts, window_counts = map(
            np.array, numeric_columns
        )
        units = windows.concatenate(passages)

        passage_indices = np.repeat(np.arange(len(shard)), window_counts)
        positions = np.arange(len(passage_indices)) + passage_indices * (
            windows.length - 1
        )
        window_ids = classes(units)[positions]
        window_doc_ids = doc_ids[passage_indices]
        min_doc_ids = np.full(len(units), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, window_ids, window_doc_ids)
        is_duplicate = min_doc_ids[window_ids] < window_doc_ids

        run_starts = find_run_starts(passage_indices, is_duplicate)
        first_windows = run_starts[is_duplicate[run_starts]]
        last_windows = (
            np.append(run_starts[1:], len(passage_indices))[is_duplicate[run_starts]]
            - 1
        )
        unresolved = np.flatnonzero(
            np.isin(buckets, boundary_buckets)[passage_indices] & ~is_duplicate
        )
        unresolved = unresolved[np.argsort(window_ids[unresolved])]
        unresolved_contents = [
            windows.passage(units, position, 1)
            for position in positions[unresolved].tolist()
        ]

        offsets = starts - (np.cumsum(window_counts) - window_counts)
        for first, last, window_contents in (
            (first_windows, last_windows, [None] * len(first_windows)),
            (unresolved, unresolved, unresolved_contents),
        ):
            row_indices = passage_indices[first]
            yield _build_span_batch(
                doc_ids[row_indices],
                row_keys[row_indices],
                first + offsets[row_indices],
                last + offsets[row_indices] + windows.length,
                window_contents,
            )


def _build_span_batch(
    doc_ids: np.ndarray,
    row_keys: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    window_contents: list,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "row_key": row_keys,
            "start": starts,
            "end": ends,
            "window": pa.array(window_contents, pa.binary()),
        }
    )


def maximal_spans(spans: list[list[int]] | None) -> list[tuple[int, int]]:
    """Sort half-open spans and merge any that overlap or are adjacent."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans or ()):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def parts_between(units: Sequence, spans: list[tuple[int, int]]) -> list[Sequence]:
    """Return the slices of ``units`` outside ``spans``, which must already be sorted and merged."""
    boundaries = [0, *(boundary for span in spans for boundary in span), len(units)]
    return [units[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]
