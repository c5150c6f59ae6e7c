"""Error bands against a plain resampling of whole games, and against the leaderboard."""

from __future__ import annotations

import numpy as np
import pytest

from effectlab.operators.bands import alike_groups, rmse_bands
from effectlab.plans.error_bands import STEPS, error_bands
from effectlab.plans.leaderboard import leaderboard


def test_bands_equal_a_plain_resampling_of_groups(spark):
    rng = np.random.default_rng(5)
    n, error = rng.integers(1, 30, 300), rng.gamma(1.0, 40.0, 300)
    rows = [(s, int(g) - 100, int(n[g]), float(error[g] * n[g])) for s in (1, 2) for g in range(300 if s == 1 else 40)]
    found = {r.series: r for r in rmse_bands(spark.createDataFrame(rows, "series int, `group` long, n long, error double")).collect()}
    for series, size in ((1, 300), (2, 40)):
        drawn = rng.integers(0, size, (20_000, size))
        lower, upper = np.quantile(np.sqrt((error * n)[drawn].sum(1) / n[drawn].sum(1)), [0.025, 0.975])
        assert abs(found[series].lower - lower) < 0.1 * (upper - lower) > abs(found[series].upper - upper)


def test_many_groups_need_few_draws_for_the_same_band(spark):
    rng = np.random.default_rng(6)
    n, error = rng.integers(1, 4, 20_000), rng.gamma(1.0, 40.0, 20_000)
    rows = [(1, int(k), float(e * k)) for k, e in zip(n, error)]
    alike = alike_groups(spark.createDataFrame(rows, "series int, n long, error double")).cache()
    assert alike.count() < 4_000 and alike.agg({"groups": "sum"}).first()[0] == 20_000
    found = rmse_bands(alike).first()
    drawn = rng.integers(0, 20_000, (1_000, 20_000))
    lower, upper = np.quantile(np.sqrt((error * n)[drawn].sum(1) / n[drawn].sum(1)), [0.025, 0.975])
    assert abs(found.lower - lower) < 0.15 * (upper - lower) > abs(found.upper - upper)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_errors_are_those_of_the_leaderboard(spark, folder, request):
    folder = request.getfixturevalue(folder)
    bands = {r.step: r for r in error_bands(spark, folder).collect()}
    board = {r.step: r.rmse for r in leaderboard(spark, folder).collect()}
    assert set(bands) == set(board) == set(STEPS)
    for step, row in bands.items():
        assert row.rmse == (None if board[step] is None else pytest.approx(board[step], rel=1e-9))
        if row.rmse is None:
            assert (row.games, row.lower, row.upper) == (None, None, None)
        else:
            assert row.games > 0 and row.lower <= row.upper
