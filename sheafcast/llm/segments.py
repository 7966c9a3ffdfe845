"""Find the maximal scoring segments of a score sequence and compute their statistical significance."""

import math
from collections.abc import Sequence
from typing import NamedTuple


class _OpenSegment(NamedTuple):
    """A candidate segment that may still be extended.

    ``before`` and ``after`` are the cumulative scores at its boundaries. ``lower`` is the index of the
    nearest preceding candidate with a smaller ``before``, or -1 if there is none.
    """

    first: int
    last: int
    before: float
    after: float
    lower: int


def find_maximal_segments(scores: Sequence[float]) -> list[tuple[int, int, float]]:
    """Return (first, last, total) for the top-scoring segment and, recursively, for those to its left and right.

    Uses the algorithm of Ruzzo and Tompa, "A Linear Time Algorithm for Finding All Maximal Scoring
    Subsequences". Ties go to the shorter segment, so no segment has a zero-sum prefix or suffix.
    """
    segments: list[_OpenSegment] = []
    total = 0.0
    for position, score in enumerate(scores):
        first = position
        total_before = total
        total = total + score
        if score <= 0:
            continue
        prev_idx = len(segments) - 1
        while prev_idx >= 0:
            prev = segments[prev_idx]
            if prev.before < total_before:
                if prev.after >= total:
                    break
                first, total_before = prev.first, prev.before
                del segments[prev_idx:]
            prev_idx = prev.lower
        segments.append(_OpenSegment(first, position, total_before, total, prev_idx))
    return [
        (segment.first, segment.last, segment.after - segment.before)
        for segment in segments
    ]


def surprise(normalized_scores: Sequence[float]) -> float:
    """Return -ln of the probability that random text has segments scoring at least this high.

    Follows Karlin and Altschul (1990 and 1993). A segment's normalized score is its score minus ln(K n) for a
    text of n tokens. The top score follows a Gumbel distribution, and the sum of the top r has the tail
    probability exp(-t) t^(r-1) / (r! (r-1)!). The result is maximized over r.
    """
    ranked = sorted(normalized_scores, reverse=True)
    if not ranked:
        return 0.0
    total = ranked[0]
    # Above 30, the Gumbel tail equals exp(-score) in double precision and soon underflows.
    best = total if total > 30 else -math.log(-math.expm1(-math.exp(-total)))
    for count, score in enumerate(ranked[1:], 2):
        if score <= 0:
            break
        total += score
        best = max(
            best,
            total
            - (count - 1) * math.log(total + count)
            + math.lgamma(count + 1)
            + math.lgamma(count),
        )
    return best
