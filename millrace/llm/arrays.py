"""Indexing and hashing utilities for ragged arrays, stored as flat values plus row offsets."""

import numpy as np
import pyarrow as pa

SPAN_ARRAY_TYPE = "array<struct<start: bigint, end: bigint>>"

# The multipliers of the SplitMix64 finalizer.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def count_true_per_row(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each row of ``mask``."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def window_starts(
    offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and row index of each sliding window that fits within a row."""
    counts = np.maximum(np.diff(offsets) - window_size + 1, 0)
    return concat_ranges(offsets[:-1], counts), np.repeat(
        np.arange(len(counts)), counts
    )


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements that match on all keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow ``ListArray``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def build_span_lists(
    n_rows: int, row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Build a :data:`SPAN_ARRAY_TYPE` column from half-open spans sorted by row index."""
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return list_array(spans, np.searchsorted(row_indices, np.arange(n_rows + 1)))


def merge_span_lists(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge the spans in each row of a :data:`SPAN_ARRAY_TYPE` column and return row indices, starts and ends."""
    flat_spans = spans.flatten()
    row_base = (
        np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0)) << 32
    )
    starts, ends = merge_spans(
        row_base + flat_spans.field("start").to_numpy(),
        row_base + flat_spans.field("end").to_numpy(),
    )
    return starts >> 32, starts % 2**32, ends % 2**32


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into order-sensitive 64-bit hashes."""
    mixed = left * _MIX_FIRST
    mixed += right
    mixed ^= mixed >> np.uint64(29)
    mixed *= _MIX_SECOND
    return mixed


def window_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash for each sliding window of ``window_size`` values."""
    return sliding_reduce(combine, values.astype(np.uint64, copy=False), window_size)


def sliding_reduce(reduce_fn, values: np.ndarray, window_size: int) -> np.ndarray:
    """Reduce each sliding window in O(log ``window_size``) passes.

    Each pass combines two subwindows that may overlap, so a value can contribute more than once.
    """
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = reduce_fn(values[:-step], values[step:])
        current_size = current_size + step
    return values
