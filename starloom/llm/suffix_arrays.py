"""Suffix array construction by induced sorting, and permuted longest common prefix (LCP) arrays.

Sorting uses SA-IS (Nong, Zhang and Chan, 2009). Its scans are inherently sequential, so they are
vectorised with NumPy in batches, each limited to the part of the array that is already final. The
LCP computation follows Kärkkäinen, Manzini and Puglisi (2009).
"""

import numpy as np

from starloom.llm.arrays import lengths_to_offsets

_PENDING = -1
_MIN_LOOKAHEAD = 256


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a byte array, in lexicographic order."""
    if len(symbols) == 0:
        return np.empty(0, np.int32)
    text = np.zeros(len(symbols) + 1, np.uint16)
    np.add(symbols, 1, out=text[:-1], dtype=np.uint16)
    return _sort_suffixes(text)[1:]


def compute_permuted_lcp(
    symbols: np.ndarray, suffix_array: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's predecessor in `suffix_array` and their LCP length, in text order.

    The smallest suffix is paired with the empty suffix at the end. If two adjacent suffixes are
    preceded by the same byte, their LCP is one less than at the previous position, so only the
    remaining (irreducible) pairs are compared.
    """
    size = len(symbols)
    predecessors = np.empty(size, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    predecessors[suffix_array[:1]] = size
    irreducible = np.ones(size, bool)
    irreducible[1:] = symbols[:-1] != symbols[predecessors[1:] - 1]
    irreducible |= (predecessors == 0) | (predecessors == size)

    padded = np.concatenate([symbols, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(size + 1, "<u8", padded, strides=(1,))
    ends = np.zeros(size, np.int32)
    starts = np.flatnonzero(irreducible).astype(np.int32)
    prev_starts, depth = predecessors[starts], 0
    while len(starts):
        diff_bits = uint64_view[starts + depth] ^ uint64_view[prev_starts + depth]
        n_equal = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        n_equal = np.minimum(n_equal, size - depth - np.maximum(starts, prev_starts))
        ends[starts] = starts + depth + n_equal
        starts = starts[n_equal == 8]
        prev_starts = prev_starts[n_equal == 8]
        depth = depth + 8
    return predecessors, np.maximum.accumulate(ends) - np.arange(size, dtype=np.int32)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text of two or more symbols ending in a unique 0 sentinel."""
    is_s_type = _classify_suffixes(text)
    is_lms = np.zeros(len(text), bool)
    is_lms[1:] = is_s_type[1:] & ~is_s_type[:-1]
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)

    suffix_array = _induced_sort(
        text, is_s_type, lms_positions[np.argsort(text[lms_positions], kind="stable")]
    )
    lms_order = (np.cumsum(is_lms, dtype=np.int32) - 1)[
        suffix_array[is_lms[suffix_array]]
    ]
    del suffix_array
    names = _name_lms_substrings(text, lms_positions, lms_order)
    if names[lms_order[-1]] < len(names) - 1:
        lms_order = _sort_suffixes(names)
    return _induced_sort(text, is_s_type, lms_positions[lms_order])


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next). A run of one symbol is typed by its end."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    run_is_s_type = text[run_ends] < text[run_ends + 1]
    return np.append(np.repeat(run_is_s_type, np.diff(run_ends, prepend=-1)), True)


def _name_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Assign dense ranks to the leftmost S-type (LMS) substrings, as sorted by `lms_order`."""
    starts = lms_positions[lms_order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[lms_order]
    differs = np.zeros(len(starts), bool)
    differs[1:] = lengths[1:] != lengths[:-1]
    unresolved = np.flatnonzero(~differs)[1:]
    depth = 0
    while len(unresolved):
        mismatch = (
            text[starts[unresolved] + depth] != text[starts[unresolved - 1] + depth]
        )
        differs[unresolved[mismatch]] = True
        unresolved = unresolved[~mismatch & (lengths[unresolved] > depth)]
        depth = depth + 1
    names = np.empty(len(starts), np.min_scalar_type(np.count_nonzero(differs)))
    names[lms_order] = np.cumsum(differs, dtype=np.int32)
    return names


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Induce the L-type suffixes from `sorted_lms`, then the S-type suffixes from those."""
    alphabet_size = int(text.max()) + 1
    bucket_sizes = np.bincount(
        2 * text.astype(np.int32) + is_s_type, minlength=2 * alphabet_size
    )
    bucket_offsets = lengths_to_offsets(bucket_sizes)
    is_s_slot = np.repeat(np.tile([False, True], alphabet_size), bucket_sizes)
    heads = bucket_offsets[:-1:2].copy()
    tails = bucket_offsets[2::2]

    suffix_array = np.where(is_s_slot, np.int32(0), np.int32(_PENDING))
    first_symbols = text[sorted_lms]
    cumulative_lms_counts = np.cumsum(
        np.bincount(first_symbols, minlength=alphabet_size)
    )
    suffix_array[
        (tails - cumulative_lms_counts)[first_symbols] + np.arange(len(sorted_lms))
    ] = sorted_lms

    prev_symbols = np.zeros_like(text)
    np.multiply(text[:-1], ~is_s_type[:-1], out=prev_symbols[1:])
    _induce_pass(suffix_array, prev_symbols, heads)
    suffix_array[1:][is_s_slot[1:]] = _PENDING
    np.multiply(text[:-1], is_s_type[:-1], out=prev_symbols[1:])
    reversed_array = suffix_array[::-1].copy()
    _induce_pass(reversed_array, prev_symbols, len(text) - tails)
    return reversed_array[::-1]


def _induce_pass(
    suffix_array: np.ndarray, prev_symbols: np.ndarray, heads: np.ndarray
) -> None:
    """Scan `suffix_array` and, for each suffix i, append suffix i - 1 to its symbol's bucket.

    `prev_symbols[i]` is that symbol, or 0 if this pass does not induce suffix i - 1.
    """
    cursor, lookahead = 0, _MIN_LOOKAHEAD
    while cursor < len(suffix_array):
        batch = suffix_array[cursor : cursor + lookahead]
        stop = batch.argmin()
        if batch[stop] == _PENDING:
            batch = batch[:stop]
        symbols = prev_symbols.take(batch)
        to_induce = symbols.nonzero()[0]
        sort_keys = symbols.take(to_induce).astype(np.int64) << 32 | to_induce
        sort_keys.sort()
        buckets = sort_keys >> 32
        slots = (
            heads.take(buckets)
            + np.arange(len(buckets))
            - buckets.searchsorted(buckets)
        )
        suffix_array.put(slots, batch.take(sort_keys & 0xFFFFFFFF) - 1)
        heads.put(buckets, slots + 1)
        cursor = cursor + len(batch)
        lookahead = _MIN_LOOKAHEAD + lookahead // 2 + 2 * len(batch)
