"""Find high-scoring segments in a score sequence and estimate their statistical significance."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """A half-open range `[start, end)` and the sum of its scores."""

    start: int
    end: int
    score: float


class _CandidateSegment(NamedTuple):
    start: int
    end: int
    total_before: float
    total_after: float
    lower: int


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Find all maximal-scoring segments, left to right, in linear time (Ruzzo and Tompa, 1999).

    These are the highest-scoring segment and, recursively, the highest-scoring segments on either
    side of it. Each segment on the stack points to the nearest preceding segment that starts at a
    lower prefix sum, which is its only merge candidate.
    """
    prefix_sums = np.append(0, np.cumsum(scores))
    positive_indices = np.flatnonzero(scores > 0)
    positive_steps = zip(
        positive_indices.tolist(),
        prefix_sums[positive_indices].tolist(),
        prefix_sums[positive_indices + 1].tolist(),
    )
    stack: list[_CandidateSegment] = []
    for pos, total_before, total_after in positive_steps:
        start, lower_idx = pos, len(stack) - 1
        while True:
            while lower_idx >= 0 and stack[lower_idx].total_before >= total_before:
                lower_idx = stack[lower_idx].lower
            if lower_idx < 0 or stack[lower_idx].total_after >= total_after:
                break
            merged = stack[lower_idx]
            del stack[lower_idx:]
            start = merged.start
            total_before = merged.total_before
            lower_idx = merged.lower
        stack.append(
            _CandidateSegment(start, pos + 1, total_before, total_after, lower_idx)
        )
    return [
        Segment(segment.start, segment.end, segment.total_after - segment.total_before)
        for segment in stack
    ]


@dataclass(frozen=True)
class ExtremeValues:
    """Extreme value model of segment scores in a random sequence.

    In n positions, the expected number of segments scoring at least s is
    `rate * n * exp(-decay * s)`, so the maximum score follows a Gumbel distribution (Karlin and
    Altschul, 1990).
    """

    rate: float
    decay: float

    @classmethod
    def fit(cls, scores: np.ndarray, positions: int) -> "ExtremeValues":
        """Estimate `rate` and `decay` from background segment scores plus one pseudo-observation.

        The pseudo-observation has a score of 1, which corresponds to the decay of true log-odds.
        """
        count = len(scores) + 1
        return cls(count / (positions + 1), count / (float(scores.sum()) + 1))

    def log_expected(self, scores: np.ndarray, positions: int) -> np.ndarray:
        """Return the log of each score's E-value, the number of segments expected to reach it by chance."""
        return np.log(self.rate * max(positions, 1)) - self.decay * scores

    def surprise(self, scores: np.ndarray, positions: int) -> float:
        """Return the joint significance of a sequence's segments in nats, or 0 if there are none.

        This is the negative log tail probability of the sum statistic for the top r segments
        (Karlin and Altschul, 1993), maximised over r.
        """
        if len(scores) == 0:
            return 0.0
        normalised = -self.log_expected(np.sort(scores)[::-1], positions)
        statistic = np.cumsum(normalised + np.log(np.arange(1, len(scores) + 1))).max()
        return float(np.logaddexp(0, statistic))
