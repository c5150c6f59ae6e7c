"""Penalised natural cubic splines on the sums per distinct value.

The spline is described by its values at the knots.  Between them it is linear in
these values, so all rows enter through one small Gram matrix, and the penalty on
its curvature is a quadratic form in them, too.  Both matrices are brought to
diagonal form once; fits, the trace of the smoother and the restricted likelihood
are then sums over a few numbers for any weight of the penalty.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

KNOTS, POINTS, BAND = 10, 80, 1.96


def natural_spline(knots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Matrices that map values at the knots to second derivatives there and to the integral of their square."""
    gaps, inner = np.diff(knots), len(knots) - 2
    bends, mass = np.zeros((inner, len(knots))), np.zeros((inner, inner))
    for i in range(inner):
        bends[i, i:i + 3] = 1 / gaps[i], -1 / gaps[i] - 1 / gaps[i + 1], 1 / gaps[i + 1]
        mass[i, i] = (gaps[i] + gaps[i + 1]) / 3
        if i:
            mass[i, i - 1] = mass[i - 1, i] = gaps[i] / 6
    curvature = np.zeros((len(knots), len(knots)))
    curvature[1:-1] = np.linalg.solve(mass, bends)
    return curvature, bends.T @ curvature[1:-1]


def spline_rows(x: np.ndarray, knots: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """One row per ``x`` (within the knots) that maps values at the knots to the spline's value."""
    at = np.clip(np.searchsorted(knots, x, side="right") - 1, 0, len(knots) - 2)
    gap = knots[at + 1] - knots[at]
    right = (x - knots[at]) / gap
    left, unit = 1 - right, np.eye(len(knots))
    return (left[:, None] * unit[at] + right[:, None] * unit[at + 1]
            + ((left ** 3 - left) * gap ** 2 / 6)[:, None] * curvature[at]
            + ((right ** 3 - right) * gap ** 2 / 6)[:, None] * curvature[at + 1])


def _lowest(value, grid: np.ndarray) -> tuple[float, float]:
    """The place and value of the minimum near the best grid point, by golden sections."""
    best = int(np.argmin([value(g) for g in grid]))
    low, high = grid[max(best - 1, 0)], grid[min(best + 1, len(grid) - 1)]
    ratio = (np.sqrt(5) - 1) / 2
    while high - low > 1e-6:
        one, other = high - ratio * (high - low), low + ratio * (high - low)
        low, high = (low, other) if value(one) < value(other) else (one, high)
    return (low + high) / 2, value((low + high) / 2)


def spline_trend(x: np.ndarray, n: np.ndarray, sy: np.ndarray, syy: np.ndarray, points: int = POINTS) -> pd.DataFrame:
    """Smoothed mean of ``y`` at evenly spaced ``x`` with a 95% band: columns ``x, fit, lower, upper``.

    ``n``, ``sy`` and ``syy`` hold the count and the sums of ``y`` and its square per
    distinct ``x``, ascending.  The penalty's weight is the restricted maximum
    likelihood choice with unknown residual variance.  If that grows without bound,
    the fit is the least-squares line.  A single ``x`` gives the mean.  The band is
    missing where no degree of freedom is left.
    """
    if not len(x):
        return pd.DataFrame({"x": [], "fit": [], "lower": [], "upper": []})
    total, mean = n.sum(), sy.sum() / n.sum()
    # Centred sums lose fewer digits, and a spline moves along with its data.
    syy, sy = syy - 2 * mean * sy + n * mean ** 2, sy - n * mean
    at = np.linspace(x[0], x[-1], points)
    if len(x) == 1:
        error = np.sqrt(max(syy.sum(), 0) / (total - 1) / total) if total > 1 else np.nan
        return pd.DataFrame({"x": at, "fit": mean, "lower": mean - BAND * error, "upper": mean + BAND * error})
    unit = lambda v: (v - x[0]) / (x[-1] - x[0])
    knots = np.quantile(unit(x), np.linspace(0, 1, KNOTS))
    curvature, penalty = natural_spline(knots)
    design = spline_rows(unit(x), knots, curvature)
    gram = design.T @ (n[:, None] * design)
    # gram + share * penalty has full rank even with few distinct x; in its terms both are diagonal.
    share = np.trace(gram) / np.trace(penalty)
    root = np.linalg.inv(np.linalg.cholesky(gram + share * penalty))
    bend, turn = np.linalg.eigh(root @ penalty @ root.T)
    bend[:2] = 0  # lines have no curvature
    wide = root.T @ turn
    asked = wide.T @ (design.T @ sy)

    def kept(weight: float) -> np.ndarray:
        return 1 / (1 + (weight - share) * bend)

    def likelihood(log_weight: float) -> float:
        """Twice the negative restricted log likelihood, up to a constant."""
        part = kept(np.exp(log_weight))
        left = max(syy.sum() - part @ asked ** 2, 1e-300)
        return (total - 2) * np.log(left) - np.log(part).sum() - (KNOTS - 2) * log_weight

    start = np.log(share)
    log_weight, least = _lowest(likelihood, np.linspace(start - 25, start + 25, 201))
    line = (bend == 0).astype(float)
    straight = (total - 2) * np.log(max(syy.sum() - line @ asked ** 2, 1e-300)) + np.log(bend[2:]).sum()
    scale = kept(np.exp(log_weight)) if least < straight - 1e-9 * abs(straight) else line
    traced = scale @ (1 - share * bend)
    weights = scale * asked
    fitted, free = design @ wide @ weights, total - traced
    residual = max(float((syy - 2 * fitted * sy + n * fitted ** 2).sum()), 0)
    shape = spline_rows(unit(at), knots, curvature) @ wide
    fit = mean + shape @ weights
    error = np.sqrt(residual / free * (shape ** 2 @ scale)) if free > 1e-9 else np.full(points, np.nan)
    return pd.DataFrame({"x": at, "fit": fit, "lower": fit - BAND * error, "upper": fit + BAND * error})
