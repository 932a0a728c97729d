"""Find candidate duplicate passages in a corpus, with no false negatives.

Every window of a text gets an anchor: a hash that depends only on the window's content and is usually
shared by adjacent windows. Only anchors are shuffled. Identical windows have identical anchors, so a
window whose anchor occurs in no other document cannot be duplicated in another document.

Each remaining window is assigned a bucket based only on its anchor, so identical windows share a bucket.
The bucket is a hash of one location where the anchor occurs. Copied text therefore stays in one bucket
over a long span, and is shuffled as a single passage rather than as many overlapping windows.

An anchor that a task sees in many documents is common (a hot key). Its occurrences are salted across all slices,
except for one that goes to the anchor's own slice as a marker, so that all of them end up in ``COMMON_BUCKET``.

Texts are split into blocks, which each task groups into bundles. A run of windows with the same anchor is encoded as
an eight-byte record that locates it within its bundle. A directory, sent once per bundle, maps blocks to documents.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, octet_length
from xxhash import xxh3_64_intdigest

from tillhouse.llm.arrays import (
    as_binary,
    from_binary,
    batch_by_size,
    expand_runs,
    iter_rows,
    find_run_starts,
    mix64,
)
from tillhouse.llm.documents import doc_id, row_key, utf8_bytes
from tillhouse.llm.execution import (
    group_by_slice,
    prepare_session,
    checkpoint_to_scratch,
    compute_slice_count,
)
from tillhouse.llm.words import Words, split_words
from tillhouse.storage.scratch import release

COMMON_BUCKET = -1
COMMON_DOC_THRESHOLD = 32
TEXT_BYTES_PER_SLICE = 16 << 20
_UNITS_PER_BATCH = 1 << 15

# A run's span (the "stretch" field) is 32 bits: 12 for the block index, 12 for the offset in the block, 8 for the window count.
_BLOCKS_PER_BUNDLE, _BLOCK_SHIFT = 1 << 12, 20
_LAST_OFFSET, _OFFSET_SHIFT = (1 << 12) - 1, 8
_MAX_RUN_LENGTH = (1 << 8) - 1

# The label holds 31 bits of the anchor before filtering, and the bucket after. It is negative in both stages for common anchors.
_RECORD_DTYPE = np.dtype([("label", "<i4"), ("stretch", "<u4")])
_BLOCK_DTYPE = np.dtype([("row_key", "<i8"), ("start", "<i4")])
_BUNDLE_SCHEMA = "bundle long, records binary, directory binary"
_PASSAGE_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "sketch": pa.int32(),
        "doc_id": pa.int64(),
        "row_key": pa.int64(),
        "start": pa.int32(),
        "count": pa.int32(),
        "passage": pa.binary(),
    }
)

Units = bytes | Words
AnchorFunction = Callable[[Units], np.ndarray]


@dataclass(frozen=True)
class WindowConfig:
    """Sliding window settings for comparing texts. A window is ``length`` consecutive units (bytes or words)."""

    length: int
    of_words: bool = False

    def __post_init__(self):
        if not 1 <= self.length <= 10_000:
            raise ValueError("A window must be between 1 and 10,000 units long.")

    @property
    def per_block(self) -> int:
        """Number of windows per block. This bounds the passage size regardless of text length."""
        return 512 if self.of_words else 4096

    def split(self, texts: Iterable[bytes]) -> Iterable[Units]:
        return split_words(texts) if self.of_words else texts

    def passage(self, units: Units, start: int, count: int) -> bytes:
        """Return the text covered by ``count`` windows from unit ``start``. Identical units yield identical text."""
        end = start + count + self.length - 1
        return units.phrase(start, end) if self.of_words else units[start:end]

    def concatenate(self, passages: Sequence[bytes]) -> Units:
        return Words.of(passages) if self.of_words else b"".join(passages)


def find_shared_passages(
    documents_df: DataFrame, windows: WindowConfig, anchors: AnchorFunction
) -> DataFrame:
    """Return a checkpointed DataFrame of passages covering every window that occurs in at least two documents.

    ``anchors`` maps a sequence of units to one unsigned 64-bit anchor per window. Each row contains the
    ``passage`` covering ``count`` windows from unit ``start`` of a document, their ``bucket``, and a
    ``sketch`` that similar passages tend to share. Rows with a null ``doc_id`` are ignored.
    """
    spark = documents_df.sparkSession
    prepare_session(spark)
    valid_df = documents_df.filter(doc_id().isNotNull())
    texts_df = valid_df.select(
        doc_id(), row_key().alias("row_key"), utf8_bytes("text").alias("text")
    )
    num_slices = compute_slice_count(
        spark,
        texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0,
        TEXT_BYTES_PER_SLICE,
    )

    anchors_df = texts_df.select("row_key", "text").mapInArrow(
        partial(_partition_anchors, windows, anchors, num_slices),
        f"slice int, {_BUNDLE_SCHEMA}",
    )
    shared_anchors_df = group_by_slice(anchors_df).applyInArrow(
        _filter_shared_anchors, _BUNDLE_SCHEMA
    )
    bundle_locations_df = shared_anchors_df.groupBy("bundle").applyInArrow(
        _locate_passages, "row_key long, places binary"
    )
    locations_df = checkpoint_to_scratch(
        bundle_locations_df.groupBy("row_key").agg(
            collect_set("places").alias("places")
        )
    )
    passages_df = checkpoint_to_scratch(
        texts_df.join(locations_df, "row_key").mapInArrow(
            partial(_extract_passages, windows),
            "bucket int, sketch int, doc_id long, row_key long, start int, count int, passage binary",
        )
    )
    release(locations_df)
    return passages_df


def _iter_distinct_documents(
    windows: WindowConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[tuple, Units]]:
    """Yield each row with its text units, deduplicating within each batch by row key (the first column)."""
    for batch in batches:
        rows, text_index = {
            row[0]: row for row in iter_rows([batch])
        }.values(), batch.schema.get_field_index("text")
        yield from zip(rows, windows.split(row[text_index] for row in rows))


def _iter_blocks(
    windows: WindowConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, int, int, bytes]]:
    """Yield the row key, start offset, unit count and text of each block."""
    overlap = windows.length - 1
    for (key, _), units in _iter_distinct_documents(windows, batches):
        num_windows = len(units) - overlap
        for start in range(0, num_windows, windows.per_block):
            count = min(windows.per_block, num_windows - start)
            yield key, start, count + overlap, windows.passage(units, start, count)


def _find_anchor_runs(
    blocks: list[tuple],
    first_block: int,
    windows: WindowConfig,
    anchors: AnchorFunction,
) -> tuple[np.ndarray, ...]:
    """Return the anchor and packed span of each run of windows sharing an anchor, for consecutive blocks of a bundle."""
    _, _, sizes, texts = zip(*blocks)
    anchor_hashes = anchors(windows.concatenate(texts))
    block_offsets = np.cumsum([0, *sizes])
    valid_ends = block_offsets[1:] - windows.length + 1
    is_boundary = np.ones(len(anchor_hashes) + 1, bool)
    np.not_equal(anchor_hashes[1:], anchor_hashes[:-1], out=is_boundary[1:-1])
    is_boundary[block_offsets[:-1]] = is_boundary[valid_ends] = True
    boundaries = np.flatnonzero(is_boundary)
    if np.diff(boundaries).max() > _MAX_RUN_LENGTH:
        is_boundary[::_MAX_RUN_LENGTH] = True
        boundaries = np.flatnonzero(is_boundary)
    block_indices = expand_runs(
        np.arange(len(texts)),
        np.searchsorted(boundaries, block_offsets[:-1]),
        len(boundaries) - 1,
    )
    is_in_block = boundaries[:-1] < valid_ends[block_indices]
    run_starts = boundaries[:-1][is_in_block]
    block_indices = block_indices[is_in_block]
    spans = (
        (first_block + block_indices) << _BLOCK_SHIFT
        | (run_starts - block_offsets[block_indices]) << _OFFSET_SHIFT
        | np.diff(boundaries)[is_in_block]
    )
    return mix64(anchor_hashes[run_starts]), spans.astype(np.uint32)


def _iter_bundles(
    windows: WindowConfig, anchors: AnchorFunction, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the block directory, anchors and packed spans of each bundle."""
    blocks = _iter_blocks(windows, batches)
    for first_block in blocks:
        bundle = chain([first_block], islice(blocks, _BLOCKS_PER_BUNDLE - 1))
        directory = []
        anchor_runs = []
        for chunk in batch_by_size(bundle, lambda block: block[2], _UNITS_PER_BATCH):
            anchor_runs.append(
                _find_anchor_runs(chunk, len(directory), windows, anchors)
            )
            directory += [block[:2] for block in chunk]
        yield np.array(directory, _BLOCK_DTYPE), *map(np.concatenate, zip(*anchor_runs))


def _encode_records(labels: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Pack labels and spans into 64-bit integers that sort by span."""
    records = np.empty(len(labels), _RECORD_DTYPE)
    records["label"], records["stretch"] = labels, spans
    return records.view("<u8")


def _partition_anchors(
    windows: WindowConfig,
    anchors: AnchorFunction,
    slices: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for directory, anchor_hashes, spans in _iter_bundles(windows, anchors, batches):
        bundle_id = xxh3_64_intdigest(directory.tobytes()) >> 1
        common_indices = np.flatnonzero(
            _is_common_anchor(
                anchor_hashes, directory["row_key"][spans >> _BLOCK_SHIFT]
            )
        )
        labels = anchor_hashes.astype(np.int32) & (2**31 - 1)
        labels[common_indices] = ~labels[common_indices]

        salted_indices = np.delete(
            common_indices,
            np.unique(anchor_hashes[common_indices], return_index=True)[1],
        )
        slice_ids = (anchor_hashes >> np.uint64(32)).astype(np.uint32)
        slice_ids[salted_indices] = mix64(spans[salted_indices] + np.uint64(bundle_id))
        slice_ids = (slice_ids % slices).astype(np.min_scalar_type(slices))
        order = np.argsort(slice_ids, kind="stable")
        slice_starts = find_run_starts(slice_ids[order])
        yield pa.record_batch(
            {
                "slice": slice_ids[order[slice_starts]].astype(np.int32),
                "bundle": np.full(len(slice_starts), bundle_id),
                "records": as_binary(
                    _encode_records(labels, spans)[order], slice_starts
                ),
                "directory": pa.array(
                    [
                        (
                            directory.tobytes()
                            if row == bundle_id % len(slice_starts)
                            else None
                        )
                        for row in range(len(slice_starts))
                    ]
                ),
            }
        )


def _is_common_anchor(anchor_hashes: np.ndarray, row_keys: np.ndarray) -> np.ndarray:
    """Flag anchors found in more than ``COMMON_DOC_THRESHOLD`` documents. Each document's anchors must be contiguous."""
    is_common = _occurs_more_than(anchor_hashes, COMMON_DOC_THRESHOLD)
    candidates = np.flatnonzero(is_common)
    candidates = candidates[np.argsort(anchor_hashes[candidates], kind="stable")]
    group_starts = find_run_starts(anchor_hashes[candidates], row_keys[candidates])
    is_common[candidates] = expand_runs(
        _occurs_more_than(
            anchor_hashes[candidates[group_starts]], COMMON_DOC_THRESHOLD
        ),
        group_starts,
        len(candidates),
    )
    return is_common


def _occurs_more_than(values: np.ndarray, threshold: int) -> np.ndarray:
    sorted_values = np.sort(values)
    frequent_values = np.unique(
        sorted_values[threshold:][
            sorted_values[threshold:] == sorted_values[:-threshold]
        ]
    )
    # Prefilter on the low 16 bits so that most values skip the binary search.
    low_bits_filter = np.zeros(1 << 16, bool)
    is_frequent = np.zeros(len(values), bool)
    low_bits_filter[frequent_values.astype(np.uint16)] = True
    candidates = np.flatnonzero(low_bits_filter[values.astype(np.uint16)])
    is_frequent[candidates] = (
        frequent_values[np.searchsorted(frequent_values[:-1], values[candidates])]
        == values[candidates]
    )
    return is_frequent


def _filter_shared_anchors(dealt: pa.Table) -> pa.Table:
    """Assign a bucket to each anchor in a slice, and filter each row to the spans whose anchor is shared."""
    records, row_starts = from_binary(dealt["records"], _RECORD_DTYPE)
    labels = records["label"]
    spans = records["stretch"]
    sorted_keys = np.sort(
        (labels ^ labels >> 31).astype(np.int64) << 32 | np.arange(len(labels))
    )
    anchor_hashes = sorted_keys >> 32
    order = sorted_keys & 0xFFFFFFFF
    matches_next = np.append(anchor_hashes[1:] == anchor_hashes[:-1], False)
    candidates = np.flatnonzero(
        matches_next | np.roll(matches_next, 1) | (labels < 0)[order]
    )
    group_starts = find_run_starts(anchor_hashes[candidates])
    order = order[candidates]

    bundle_ids = expand_runs(
        dealt["bundle"].to_numpy().view(np.uint64), row_starts, len(records)
    )
    location_hashes = mix64(bundle_ids[order] + (spans[order] >> _BLOCK_SHIFT))
    min_location_hashes = np.minimum.reduceat(location_hashes, group_starts)
    min_labels = np.minimum.reduceat(labels[order], group_starts)
    # The low bits of the minimum hash stay uniformly distributed, regardless of how many locations an anchor has.
    buckets = np.where(
        min_labels < 0, min_labels, min_location_hashes.astype(np.int32) & (2**31 - 1)
    )
    is_shared = (
        min_location_hashes != np.maximum.reduceat(location_hashes, group_starts)
    ) | (min_labels < 0)

    assignments = order << 32 | expand_runs(
        buckets.view(np.uint32), group_starts, len(order)
    )
    assignments = np.sort(assignments[expand_runs(is_shared, group_starts, len(order))])
    shared_indices = assignments >> 32
    shared_records = as_binary(
        _encode_records(assignments.astype(np.int32), spans[shared_indices]),
        np.searchsorted(shared_indices, row_starts),
    )
    return pa.table(
        {
            "bundle": dealt["bundle"],
            "records": shared_records,
            "directory": dealt["directory"],
        }
    ).combine_chunks()


def _locate_passages(bundle: pa.Table) -> pa.Table:
    """Merge adjacent spans in the same bucket into passages, returning their bucket, sketch, start and count per document."""
    directories = bundle["directory"].drop_null()
    if not len(directories):
        raise RuntimeError(
            "A repeated task read its documents in another order. Store them before removing repeats."
        )
    directory = np.frombuffer(directories[0].as_py(), _BLOCK_DTYPE)
    records = np.sort(from_binary(bundle["records"], np.dtype("<u8"))[0])
    records = records[find_run_starts(records)].view(_RECORD_DTYPE)
    labels = records["label"]
    spans = records["stretch"].astype(np.int64)
    block_indices = spans >> _BLOCK_SHIFT
    offsets = spans >> _OFFSET_SHIFT & _LAST_OFFSET
    counts = spans & _MAX_RUN_LENGTH
    buckets = np.maximum(labels, COMMON_BUCKET)
    # Gaps and islands: the offset minus the running window count is constant across adjacent spans.
    passage_starts = find_run_starts(
        block_indices, buckets, offsets - (np.cumsum(counts) - counts)
    )
    blocks = directory[block_indices[passage_starts]]
    buckets = buckets[passage_starts]
    counts = np.add.reduceat(counts, passage_starts)
    sketches = np.where(
        buckets == COMMON_BUCKET, np.minimum.reduceat(labels, passage_starts), counts
    )
    locations = np.column_stack(
        [buckets, sketches, blocks["start"] + offsets[passage_starts], counts]
    ).astype("<i4")
    document_starts = find_run_starts(blocks["row_key"])
    return pa.table(
        {
            "row_key": blocks["row_key"][document_starts],
            "places": as_binary(locations.ravel(), 4 * document_starts),
        }
    )


def _extract_passages(
    windows: WindowConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_passages() -> Iterator[tuple]:
        for (key, document_id, _, locations), units in _iter_distinct_documents(
            windows, batches
        ):
            for bucket, sketch, start, count in (
                np.frombuffer(b"".join(locations), "<i4").reshape(-1, 4).tolist()
            ):
                yield bucket, sketch, document_id, key, start, count, windows.passage(
                    units, start, count
                )

    for rows in batch_by_size(iter_passages(), lambda row: len(row[-1]) + 100, 4 << 20):
        yield pa.record_batch(list(zip(*rows)), schema=_PASSAGE_SCHEMA)
