"""Spline trends against a dense version with another basis, and breaks against planted ones and all cuts."""

from __future__ import annotations

import datetime
from itertools import combinations

import numpy as np
import pytest

from effectlab.operators.segments import best_cuts
from effectlab.operators.spline import spline_trend


def dense_trend(x, y):
    """The same smoother on all rows, from truncated powers and a search over the penalty's weight."""
    days = np.unique(x)
    low, span = days[0], days[-1] - days[0]
    knots = (np.quantile(days, np.linspace(0, 1, 10)) - low) / span

    def basis(v, order):
        power = (lambda u: np.maximum(u, 0) ** 3) if order == 0 else (lambda u: 6 * np.maximum(u, 0))
        d = [(power(v - k) - power(v - knots[-1])) / (knots[-1] - k) for k in knots[:-1]]
        first = [np.ones_like(v), v] if order == 0 else [np.zeros_like(v)] * 2
        return np.column_stack(first + [d[j] - d[-1] for j in range(len(knots) - 2)])

    X = basis((x - low) / span, 0)
    # Second derivatives are straight between knots, so Simpson's rule is exact.
    S = sum((b - a) / 6 * (np.outer(p, p) + 4 * np.outer(q, q) + np.outer(r, r)) for a, b in zip(knots, knots[1:])
            for p, q, r in [basis(np.array([a, (a + b) / 2, b]), 2)])
    A, b, n = X.T @ X, X.T @ y, len(y)

    def cost(log_weight):
        H = A + np.exp(log_weight) * S
        return (n - 2) * np.log(y @ y - b @ np.linalg.solve(H, b)) + np.linalg.slogdet(H)[1] - 8 * log_weight

    grid = np.linspace(-20, 20, 401)
    for _ in range(3):
        best = grid[np.argmin([cost(g) for g in grid])]
        grid = np.linspace(best - (grid[1] - grid[0]), best + (grid[1] - grid[0]), 101)
    H = A + np.exp(best) * S
    beta, at = np.linalg.solve(H, b), basis(np.linspace(0, 1, 80), 0)
    s2 = np.sum((y - X @ beta) ** 2) / (n - np.trace(np.linalg.solve(H, A)))
    error = 1.96 * np.sqrt(s2 * np.einsum("ij,ji->i", at, np.linalg.solve(H, at.T)))
    return at @ beta, error


def sums_of(x, y):
    days, where = np.unique(x, return_inverse=True)
    return (days.astype(float), *(np.bincount(where, v).astype(float) for v in (np.ones_like(y), y, y * y)))


def test_spline_equals_a_dense_version():
    random = np.random.default_rng(1)
    x = random.integers(100, 2000, 3000)
    y = np.sin(x / 250) + random.normal(0, 0.5, len(x))
    curve = spline_trend(*sums_of(x, y))
    fit, error = dense_trend(x, y)
    assert np.allclose(curve["fit"], fit, atol=1e-4) and np.allclose(curve["upper"] - curve["fit"], error, atol=1e-4)


def test_spline_of_straight_and_tiny_series():
    x = np.repeat(np.arange(50.0), 40)
    y = 3 + x / 10 + np.tile([1, -1], 1000)
    line = spline_trend(*sums_of(x, y))
    assert np.allclose(line["fit"], np.polynomial.Polynomial.fit(x, y, 1)(line["x"]), atol=1e-6)
    single = spline_trend(*sums_of(np.array([7.0, 7.0]), np.array([1.0, 3.0])))
    assert (single["fit"] == 2).all() and np.allclose(single["upper"], 2 + 1.96)
    assert spline_trend(*sums_of(np.array([1.0, 2.0]), np.array([1.0, 3.0])))["lower"].isna().all()
    assert len(spline_trend(*[np.array([])] * 4)) == 0


def test_best_cuts_equal_all_cuts():
    random = np.random.default_rng(2)
    n, y = random.integers(1, 5, 9).astype(float), random.normal(0, 1, 9)
    cuts = best_cuts(n, n * y, n * y * y + n, 9)
    error = lambda a, b: (n[a:b] * (y[a:b] - np.average(y[a:b], weights=n[a:b])) ** 2 + n[a:b]).sum()
    for runs, (sse, starts) in enumerate(cuts, 1):
        assert sse == pytest.approx(min(sum(error(a, b) for a, b in zip((0, *c), (*c, 9))) for c in combinations(range(1, 9), runs - 1)))
        assert sse == pytest.approx(sum(error(a, b) for a, b in zip((0, *starts), (*starts, 9))))
