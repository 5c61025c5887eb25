"""Find maximal-scoring segments in a score sequence and estimate their statistical significance."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class _Candidate(NamedTuple):
    first: int
    last: int
    before: float
    after: float
    lower: int


def maximal_segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """Return (first index, last index, sum) for each maximal-scoring segment in linear time (Ruzzo and Tompa 1999).

    Candidates are kept on a stack with the cumulative sums `before` and `after` them. A new candidate merges with the
    nearest one that has a lower starting sum, and all those in between, if it also has a higher ending sum. `lower` is
    a back pointer that caches this search so it is never repeated.
    """
    stack: list[_Candidate] = []
    total = 0.0
    for index, score in enumerate(scores):
        first = index
        total_before = total
        total = total + score
        if score <= 0:
            continue
        lower_idx = len(stack) - 1
        while True:
            while lower_idx >= 0 and stack[lower_idx].before >= total_before:
                lower_idx = stack[lower_idx].lower
            if lower_idx < 0 or stack[lower_idx].after >= total:
                break
            predecessor = stack[lower_idx]
            del stack[lower_idx:]
            first = predecessor.first
            total_before = predecessor.before
            lower_idx = predecessor.lower
        stack.append(_Candidate(first, index, total_before, total, lower_idx))
    return [
        (segment.first, segment.last, segment.after - segment.before)
        for segment in stack
    ]


@dataclass(frozen=True)
class ExtremeValues:
    """Null distribution of segment scores in benign text (Karlin and Altschul 1990).

    Segments occur at `rate` per token, and scores above `floor` have an exponential tail with parameter `decay`. A
    text's maximum score then follows a Gumbel distribution whose location grows with the log of the text length.
    """

    rate: float
    decay: float
    floor: float

    @classmethod
    def fit(cls, scores: np.ndarray, num_tokens: int, floor: float) -> "ExtremeValues":
        """Fit the distribution to all segment scores observed in `num_tokens` tokens of benign text.

        One pseudo-observation with a decay of 1, as exact log-odds would have, keeps the fit defined with no segments.
        """
        num_segments = len(scores) + 1
        total_excess = float(np.sum(scores - floor)) + 1
        return cls(num_segments / (num_tokens + 1), num_segments / total_excess, floor)

    def surprise(self, scores: np.ndarray, num_tokens: np.ndarray) -> np.ndarray:
        """Return the negative log probability that benign text of this length has a segment scoring at least as high."""
        log_expected = np.log(self.rate * num_tokens) - self.decay * (
            scores - self.floor
        )
        # In the far tail the probability equals the expected count. Clip to avoid underflow when computing its log.
        clipped = np.maximum(log_expected, -40)
        return (clipped - log_expected) - np.log(-np.expm1(-np.exp(clipped)))
