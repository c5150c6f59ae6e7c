"""The cross-validated penalty against a plain loop over folds and penalties."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from effectlab.operators.prepare import prepare_games
from effectlab.plans.cross_validation import cross_validate_penalty, penalty_errors
from effectlab.plans.effects_report import PENALTY_GRID, STAGE_KEYS
from effectlab.session import Workspace
from effectlab.sources.readers import read_source


def test_errors_equal_a_plain_loop(spark, sf001):
    games = prepare_games(read_source(spark, sf001, "games")).select("GAME_ID", "PTS_spread", *STAGE_KEYS).toPandas()
    fold = games["GAME_ID"].map(lambda g: int(hashlib.md5(f"1:fold:{g}".encode()).hexdigest()[:8], 16) % 10)
    got = cross_validate_penalty(spark, sf001).toPandas().set_index("lambda")
    assert list(got.index) == list(PENALTY_GRID)
    errors = {}
    for penalty in PENALTY_GRID:
        squares, unseen = 0.0, 0
        for k in range(10):
            train, test = games[fold != k], games[fold == k]
            mean = train["PTS_spread"].mean()
            rest, total = train["PTS_spread"] - mean, np.zeros(len(test))
            for key in STAGE_KEYS:
                groups = rest.groupby(train[key])
                effect = groups.sum() / (groups.size() + penalty)
                rest = rest - train[key].map(effect)
                total = total + test[key].map(effect).to_numpy()
            unseen += int(np.isnan(total).sum())
            squares += ((test["PTS_spread"] - mean - np.nan_to_num(total)) ** 2).sum()
        errors[penalty] = np.sqrt(squares / len(games))
        assert got.loc[penalty, "rmse"] == pytest.approx(errors[penalty], rel=1e-9)
        assert (got.loc[penalty, "n"], got.loc[penalty, "n_unseen"]) == (len(games), unseen)
    assert got.index[got["best"]].tolist() == [min(errors, key=errors.get)]


def test_no_games_give_no_errors(spark, sf001):
    none = prepare_games(read_source(spark, sf001, "games")).limit(0)
    rows = penalty_errors(none, Workspace.fresh(spark, "test-folds")).collect()
    assert {(r["rmse"], r["n"], r["best"]) for r in rows} == {(None, 0, False)}
