"""Arrow and NumPy helpers that operators use on the executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skytally.session import ship_module_to_executors

ship_module_to_executors(__name__)

_Batch = TypeVar("_Batch")


def chunk_bounds(
    values: pa.Array, chunk_bytes: int, row_bytes: int = 256
) -> Iterator[slice]:
    """Yield row slices of about `chunk_bytes`, counting `row_bytes` of overhead per row. Strings are never split."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + row_bytes
    )
    boundaries = np.flatnonzero(np.diff(cumulative_bytes // chunk_bytes)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(values)])
        if start < end
    )


def iter_chunks(
    values: pa.Array, chunk_bytes: int, row_bytes: int = 256
) -> Iterator[pa.Array]:
    """Yield the chunks defined by `chunk_bounds` to keep temporary arrays small."""
    return (
        values[row_slice] for row_slice in chunk_bounds(values, chunk_bytes, row_bytes)
    )


def iter_releasing_memory(batches: Iterable[_Batch]) -> Iterator[_Batch]:
    """Yield batches, releasing unused memory to the OS after each one.

    Python workers are reused across tasks, so their allocators would otherwise retain peak memory in later stages.
    """
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def count_values(
    column: str, arrays: Iterable[np.ndarray | pa.Array]
) -> list[pa.RecordBatch]:
    """Return each distinct value as `column` with its count `n`, holding only one input array in memory at a time."""
    if not (counts := [pc.value_counts(values) for values in arrays]):
        return []
    by_value = pa.Table.from_struct_array(pa.chunked_array(counts)).group_by(
        "values", use_threads=False
    )
    return (
        by_value.aggregate([("counts", "sum")])
        .rename_columns([column, "n"])
        .to_batches()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of non-null strings, and the offset of each string."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray | pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a buffer and offsets without copying the data."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(
    values: np.ndarray | pa.Array,
    offsets: np.ndarray,
    null_mask: pa.Array | None = None,
) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values, mask=null_mask
    )


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return each list's offset in `lists.flatten()`, treating null lists as empty."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of non-null, valid UTF-8 strings, and the offset of each string."""
    joined = str(raw_bytes(texts)[0].data, "utf-8")
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed 64-bit values using the SplitMix64 mixing function."""
    hashes = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's sets in place (union-find). On entry and exit, `roots` maps each item to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
