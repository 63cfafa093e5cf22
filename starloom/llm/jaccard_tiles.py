"""Filter and verify pairs from two bounded blocks of shingle sets using matrix products."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starloom.llm.arrays import (
    get_bytes_and_offsets,
    offsets_to_row_indices,
    get_values_and_offsets,
)
from starloom.llm.frames import Columns

LINKS_SCHEMA = "set_id binary, root binary, linked_weight long"

_MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class _IncidenceMatrix:
    """Sparse set-by-shingle matrix, with the indices of the left and right sets to compare."""

    member: np.ndarray
    code: np.ndarray
    left: np.ndarray
    right: np.ndarray

    def overlaps(self, entries: np.ndarray) -> np.ndarray:
        """Count the shingles shared by each pair of distinct sets among the selected entries."""
        member = self.member[entries]
        code = self.code[entries]
        is_shared = np.bincount(code) > 1
        member = member[is_shared[code]]
        column = (np.cumsum(is_shared) - 1)[code[is_shared[code]]]
        num_sets = max(self.left[-1], self.right[-1]) + 1
        chunk_size = max(_MAX_MATRIX_CELLS // num_sets, 1)
        num_cols = np.count_nonzero(is_shared)
        counts = np.zeros((len(self.left), len(self.right)), np.int64)
        for start in range(0, num_cols, chunk_size):
            in_chunk = (column >= start) & (column < start + chunk_size)
            matrix = np.zeros((num_sets, min(chunk_size, num_cols - start)), np.float32)
            matrix[member[in_chunk], column[in_chunk] - start] = 1
            counts += (matrix[self.left] @ matrix[self.right].T).astype(np.int64)
        return counts


def link_tile(percent: int, orders: int, tile: pa.Table) -> Columns:
    """Return the component root and total neighbour weight of each linked set in the tile."""
    pair_left, pair_right = _find_verified_pairs(percent, orders, tile)
    src = np.append(pair_left, pair_right)
    dst = np.append(pair_right, pair_left)
    weights = np.zeros(len(tile), np.int64)
    np.add.at(weights, src, tile["weight"].to_numpy()[dst])
    linked = np.flatnonzero(weights)
    return {
        "set_id": tile["set_id"].take(linked),
        "root": tile["set_id"].take(_find_component_roots(len(tile), src, dst)[linked]),
        "linked_weight": weights[linked],
    }


def _find_verified_pairs(
    percent: int, orders: int, tile: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    leader, low, high = (tile[name][0].as_py() for name in ("leader", "low", "high"))
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
    )
    if len(left) == 0 or len(right) == 0:
        return left[:0], right[:0]
    prefix_masks, offsets = get_bytes_and_offsets(tile["marks"])
    shingles = pa.array(get_bytes_and_offsets(tile["shingles"])[0].view(np.uint64))
    matrix = _IncidenceMatrix(
        offsets_to_row_indices(offsets),
        shingles.dictionary_encode().indices.to_numpy(),
        left,
        right,
    )

    # A pair that appears in several groups is handled only by the one with the smallest leader.
    positions, prefix_offsets = get_values_and_offsets(tile["led_at"])
    entries = offsets[offsets_to_row_indices(prefix_offsets)] + positions
    leaders = get_values_and_offsets(tile["led_by"])[0]
    candidates = matrix.overlaps(entries[leaders == leader]) > 0
    candidates &= matrix.overlaps(entries[leaders < leader]) == 0
    if low == high:
        candidates = np.triu(candidates, 1)
    for order in range(1, orders):
        candidates &= matrix.overlaps(np.flatnonzero(prefix_masks & (1 << order))) > 0

    rows, columns = np.nonzero(candidates)
    pair_left, pair_right = left[rows], right[columns]
    is_candidate = np.zeros(len(tile), bool)
    is_candidate[pair_left] = is_candidate[pair_right] = True
    overlap = matrix.overlaps(is_candidate[matrix.member])[rows, columns]
    sizes = tile["n_shingles"].to_numpy()
    is_similar = 100 * overlap >= percent * (
        sizes[pair_left] + sizes[pair_right] - overlap
    )
    return pair_left[is_similar], pair_right[is_similar]


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Find the smallest node in each node's component using hooking and pointer jumping."""
    roots = np.arange(num_nodes)
    while np.any(roots[src] != roots[dst]):
        np.minimum.at(roots, roots[src], roots[dst])
        while np.any(roots[roots] != roots):
            roots = roots[roots]
    return roots
