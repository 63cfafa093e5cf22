"""Best-fit decreasing bin packing, with lower bounds for measuring its optimality gap."""

from bisect import bisect_left, insort

import numpy as np

_ROUNDING_ORDERS = range(1, 21)


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return the zero-based bin index assigned to each item.

    Items are placed largest first, each into the fullest bin it fits in. Ties keep their input
    order. Bins are indexed by free space, so the cost per item is independent of the bin count.
    """
    order = np.argsort(-sizes, kind="stable")
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[int]] = {}
    assignments, num_bins = [], 0
    for size in sizes[order].tolist():
        fit_index = bisect_left(free_spaces, size)
        if fit_index == len(free_spaces):
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        else:
            free_space = free_spaces[fit_index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[fit_index], bins_by_free_space[free_space]
        if free_space - size not in bins_by_free_space:
            insort(free_spaces, free_space - size)
        bins_by_free_space.setdefault(free_space - size, []).append(bin_id)
        assignments.append(bin_id)
    bins = np.empty(len(sizes), np.int64)
    bins[order] = assignments
    return bins


def compute_lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Compute a lower bound on the number of bins (Fekete and Schepers, 2001).

    A dual feasible function transforms sizes so that items that fit in one bin still do, which
    makes the transformed total a valid bound too. Each function tried here first maps items below
    a threshold to zero and their complements to full bins, then either leaves the remaining items
    unchanged or rounds them to multiples of 1/k.
    """
    distinct, counts = np.unique(sizes.astype(np.int64), return_counts=True)
    thresholds = np.append(distinct[2 * distinct <= capacity], [0, (capacity + 1) // 2])
    medium_start = np.searchsorted(distinct, thresholds)
    large_start = np.searchsorted(distinct, capacity - thresholds, side="right")

    transforms = [(distinct, capacity)]
    for k in _ROUNDING_ORDERS:
        steps, remainder = np.divmod((k + 1) * distinct, capacity)
        transforms.append(
            (np.where(remainder == 0, k * distinct, steps * capacity), k * capacity)
        )

    full_bins = counts.sum() - np.append(0, np.cumsum(counts))[large_start]
    bound = 0
    for transformed_sizes, scaled_capacity in transforms:
        prefix_sums = np.append(0, np.cumsum(transformed_sizes * counts))
        medium_total = prefix_sums[large_start] - prefix_sums[medium_start]
        bound = max(bound, int((full_bins + -(-medium_total // scaled_capacity)).max()))
    return bound
