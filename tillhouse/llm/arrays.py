"""NumPy and Arrow helpers that several operators use inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa

Item = TypeVar("Item")

# The odd multipliers of the SplitMix64 generator.
HASH_MULTIPLIERS = (
    np.uint64(0x9E3779B97F4A7C15),
    np.uint64(0xBF58476D1CE4E5B9),
    np.uint64(0x94D049BB133111EB),
)


def batch_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Batch consecutive items, yielding each batch as soon as its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as tuples. Values of list columns without nulls are returned as NumPy arrays."""
    for batch in batches:
        yield from zip(*map(_column_to_list, batch.columns))


def _column_to_list(column: pa.Array) -> list:
    # Converting via NumPy is several times faster, but casts integers to floats if the column contains nulls.
    if column.null_count or pa.types.is_struct(column.type):
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every output bit depends on every input bit."""
    mixed = (values ^ (values >> np.uint64(30))) * HASH_MULTIPLIERS[1]
    mixed = (mixed ^ (mixed >> np.uint64(27))) * HASH_MULTIPLIERS[2]
    return mixed ^ (mixed >> np.uint64(31))


def sliding_uint64(data: bytes, padding: int = 0) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset of ``data`` extended with ``padding`` zero bytes."""
    return np.ndarray(
        len(data) + padding, "<u8", data + bytes(padding + 8), strides=(1,)
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def expand_runs(values: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Repeat each value for the length of its run (run-length decoding)."""
    return np.repeat(values, np.diff(starts, append=size))


def pack_slices(slice_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Group values into one row per ``slice`` with a list per column, preserving input order within each slice.

    This lets Spark shuffle a few large rows instead of millions of small ones.
    """
    sort_indices = np.argsort(
        slice_ids.astype(np.min_scalar_type(slice_ids.max(initial=0))), kind="stable"
    )
    sorted_ids = slice_ids[sort_indices]
    starts = find_run_starts(sorted_ids)
    offsets = pa.array(np.append(starts, len(sort_indices)), pa.int32())
    list_cols = {
        name: pa.ListArray.from_arrays(offsets, pa.array(values[sort_indices]))
        for name, values in columns.items()
    }
    return pa.record_batch({"slice": sorted_ids[starts].astype(np.int32), **list_cols})


def unpack_slices(packed: pa.Table, *col_names: str) -> list[np.ndarray]:
    """Flatten the given list columns of :func:`pack_slices` output into one array each."""
    return [
        packed[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        for name in col_names
    ]


def as_binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split ``values`` at ``starts`` and encode each segment as a binary value.

    Spark copies binary values in bulk, whereas it copies lists element by element.
    """
    offsets = pa.array(np.append(starts, len(values)) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def from_binary(
    column: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode :func:`as_binary` output into a flat array of values and each row's start offset in that array."""
    rows = column.to_numpy()
    sizes = np.fromiter(map(len, rows), np.int64, len(rows)) // dtype.itemsize
    return np.frombuffer(b"".join(rows), dtype), np.cumsum(sizes) - sizes
