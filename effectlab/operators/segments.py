"""Breaks in a series: the best cuts of ordered groups into a given number of runs.

The sums of every group are all that the squared error of a run needs.  Dynamic
programming over the groups finds the least total error for each number of runs:
the best cut into ``k`` runs that ends at a group extends a best cut into ``k - 1``.
"""

from __future__ import annotations

import numpy as np


def best_cuts(n: np.ndarray, sy: np.ndarray, syy: np.ndarray, most: int = 10) -> list[tuple[float, list[int]]]:
    """For 1 to ``most`` runs the least squared error about the runs' means, and where new runs start.

    ``n``, ``sy`` and ``syy`` hold the count and the sums of ``y`` and its square per
    group, in order.  There are never more runs than groups.
    """
    groups, mean = len(n), sy.sum() / max(n.sum(), 1)
    counts, sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (n, sy - n * mean, syy - 2 * mean * sy + n * mean ** 2))
    noise = 1e-13 * max(squares[-1], abs(mean) * 1e-9)

    def errors(end: int) -> np.ndarray:
        """Squared error of the runs that start at groups 0 to ``end - 1`` and stop before ``end``."""
        found = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (counts[end] - counts[:end])
        return np.where(found > noise, found, 0.0)

    most = min(most, groups)
    least, start = np.full((most + 1, groups + 1), np.inf), np.zeros((most + 1, groups + 1), int)
    least[0, 0] = 0
    for end in range(1, groups + 1):
        totals = least[:most, :end] + errors(end)
        start[1:, end] = totals.argmin(axis=1)
        least[1:, end] = totals.min(axis=1)
    cuts = []
    for runs in range(1, most + 1):
        begins, end = [], groups
        for k in range(runs, 0, -1):
            end = int(start[k, end])
            begins.append(end)
        cuts.append((float(least[runs, groups]), begins[::-1][1:]))
    return cuts
