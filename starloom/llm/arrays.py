"""Array helpers for code that runs inside tasks.

Rows of varying length are held as in Arrow: one flat array of values, and `offsets` such that row
`i` is `values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

ArrowColumn = pa.Array | pa.ChunkedArray


def combine_chunks(column: ArrowColumn) -> pa.Array:
    """A column as one array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def get_bytes_and_offsets(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a string or binary column, in which null is empty."""
    filled = combine_chunks(column.cast(pa.large_binary()).fill_null(b""))
    if len(filled) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, bounds, content = filled.buffers()
    offsets = np.frombuffer(bounds, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(content, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def get_values_and_offsets(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets of a column of lists of numbers, in which null is empty."""
    lists = combine_chunks(column)
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def build_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A column that holds the raw bytes of each row's values."""
    bounds = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    content = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, bounds, content])


def build_list_column(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """A column with one list per row."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_rows(values: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """A view of each row's values."""
    return (values[start:end] for start, end in pairwise(offsets.tolist()))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of rows with the given lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """The row of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_row_indices(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The row that holds each of some positions."""
    return np.searchsorted(offsets, positions, side="right") - 1


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Whether each position is the first or differs from the one before it in some key."""
    opens = np.zeros(len(keys[0]), bool)
    opens[:1] = True
    for key in keys:
        opens[1:] |= key[1:] != key[:-1]
    return opens


def get_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal keys."""
    return np.append(np.flatnonzero(is_run_start(*keys)), len(keys[0]))


def merge_spans(
    groups: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the spans of each group that overlap or touch.

    Returns the index of each merged span's first part, and its length, by group and start.
    """
    stride = int((starts + lengths).max(initial=0)) + 1
    lows = groups.astype(np.int64) * stride + starts
    order = np.argsort(lows, kind="stable")
    lows = lows[order]
    reach = np.maximum.accumulate(lows + lengths[order])
    opens = np.ones(len(lows), bool)
    opens[1:] = lows[1:] > reach[:-1]
    return order[opens], reach[np.roll(opens, -1)] - lows[opens]


def mask_outside_spans(
    size: int, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Which of `size` positions lie in none of some ascending, disjoint spans."""
    edges = np.concatenate(
        [[0], np.column_stack([starts, starts + lengths]).ravel(), [size]]
    )
    return np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, with the finaliser of SplitMix64."""
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)


def hash_ngrams(symbols: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every `size` consecutive symbols, built by doubling the span."""
    hashes, span = symbols.astype(np.uint64), 1
    while span < size:
        step = min(span, size - span)
        left = hashes[:-step] * np.uint64(pow(0x9E3779B97F4A7C15, span, 1 << 64))
        left ^= left >> 32
        left += hashes[step:]
        hashes, span = left, span + step
    return hashes
