"""Local regression and resampled errors on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest

from effectlab.operators.smooth import backfit, trend
from effectlab.plans import library_models
from effectlab.plans.profiles import trend_smooth
from effectlab.session import Workspace


def test_trend_keeps_a_parabola():
    x = np.arange(0.0, 200.0)
    y = 3 + 0.5 * x - 0.002 * x ** 2
    curve = trend(x, np.ones(200), y, y ** 2, points=9)
    assert curve["fit"].to_numpy() == pytest.approx(3 + 0.5 * curve["x"] - 0.002 * curve["x"] ** 2)
    assert (curve["lo"] <= curve["fit"]).all() and (curve["fit"] <= curve["hi"]).all()


def test_additive_model_finds_its_parts():
    x, z = (a.ravel().astype(float) for a in np.meshgrid(np.linspace(-1, 1, 41), [0, 1]))
    model = backfit(x, np.full(82, 2.0), 2 * (1 + 4 * z + 3 * x), z)
    assert (model.intercept, model.slope) == pytest.approx((1, 4), abs=1e-5)
    assert model.smooth == pytest.approx(3 * model.grid, abs=1e-5)


def test_resampled_additive_and_linear_models(spark, sf001):
    games = library_models.training_games(spark, sf001)
    weights = Workspace.fresh(spark, "test-weights").write(library_models.bootstrap_weights_of(games), "weights")
    errors = {f.__name__: {r["replicate"]: r["rmse"] for r in f(weights).collect()}
              for f in (library_models.bootstrap_linear, library_models.bootstrap_glm, library_models.bootstrap_gam)}
    assert errors["bootstrap_glm"] == pytest.approx(errors["bootstrap_linear"], rel=1e-6)
    assert errors["bootstrap_gam"].keys() == set(range(1, 26))
    assert np.mean(list(errors["bootstrap_gam"].values())) == pytest.approx(
        np.mean(list(errors["bootstrap_linear"].values())), rel=0.25)


def test_trend_has_every_series(spark, sf001):
    rows = trend_smooth(spark, sf001).toPandas()
    assert rows.groupby("series").size().to_dict() == {"home_win_rate": 80, "pts_spread": 80, "fg_pct_spread": 80}
    assert rows["fit"].between(rows["lo"], rows["hi"]).all()
