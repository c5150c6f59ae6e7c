"""Library-style regressors against brute-force NumPy versions on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from effectlab.functions.columns import rmse
from effectlab.operators.forest import tree_predictions
from effectlab.operators.neighbors import collapse_points, knn_predictions
from effectlab.operators.regression import glm_gaussian, least_squares
from effectlab.operators.svr import fit_linear_svr
from effectlab.plans.effects_report import mean_baseline
from effectlab.plans.library_models import (bootstrap_forest, bootstrap_rmse, bootstrap_weights_of, random_forest, svr_linear,
                                            training_games)
from effectlab.session import Workspace


def _frame(spark, x1, x2, y):
    rows = [(int(a), float(b), int(c)) for a, b, c in zip(x1, x2, y)]
    return spark.createDataFrame(rows, "HOME_TEAM_WINS long, FG_PCT_spread double, PTS_spread long")


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(7)
    n = 400
    x1 = rng.integers(0, 2, n)
    x2 = np.round(rng.normal(0, 0.08, n), 3)
    y = np.round(3 + 9 * x1 + 60 * x2 + rng.normal(0, 4, n)).astype(int)
    return x1, x2, y, _frame(spark, x1, x2, y)


def test_least_squares_matches_numpy(planted):
    x1, x2, y, df = planted
    design = np.column_stack([np.ones_like(x2), x1, x2])
    want = np.linalg.lstsq(design, y, rcond=None)[0]
    got = least_squares(df, ["HOME_TEAM_WINS", "FG_PCT_spread"], "PTS_spread")
    assert np.allclose(got, want, rtol=1e-9, atol=1e-9)


def test_glm_equals_least_squares(planted):
    _, _, _, df = planted
    a = least_squares(df, ["HOME_TEAM_WINS", "FG_PCT_spread"], "PTS_spread")
    b = glm_gaussian(df, ["HOME_TEAM_WINS", "FG_PCT_spread"], "PTS_spread")
    assert np.allclose(a, b, rtol=1e-6, atol=1e-6)


def test_singular_design_gives_no_estimates(spark):
    df = _frame(spark, [1, 1, 1, 1], [0.1, 0.2, 0.3, 0.4], [1, 2, 3, 5])
    assert least_squares(df, ["HOME_TEAM_WINS", "FG_PCT_spread"], "PTS_spread") is None


def _svr_objective(theta, z, y, cost=1.0, eps=0.1):
    r = y - z @ theta[:-1] - theta[-1]
    return 0.5 * theta[:-1] @ theta[:-1] + cost * np.maximum(np.abs(r) - eps, 0).sum()


def test_svr_reaches_the_minimum(planted):
    x1, x2, y, df = planted
    fit = fit_linear_svr(df, ["HOME_TEAM_WINS", "FG_PCT_spread"], "PTS_spread")
    z = np.column_stack([(x1 - x1.mean()) / x1.std(ddof=1), (x2 - x2.mean()) / x2.std(ddof=1)])
    ys = (y - y.mean()) / y.std(ddof=1)
    best = _svr_objective(fit.standardised, z, ys)
    # A convex objective: no nearby point may be lower (up to the smoothing tolerance).
    rng = np.random.default_rng(3)
    for scale in (1e-1, 1e-2, 1e-3):
        for _ in range(200):
            other = fit.standardised + rng.normal(0, scale, 3)
            assert _svr_objective(other, z, ys) >= best - 1e-4 * abs(best)
    assert fit.coefficients[1] > 0 and fit.coefficients[2] > 0


def _best_svr(z, y, cost=1.0, eps=0.1):
    """Independent minimum: nested golden-section searches over both slopes, the intercept solved exactly."""
    def golden(f, low, high):
        ratio = (np.sqrt(5) - 1) / 2
        a, b = high - ratio * (high - low), low + ratio * (high - low)
        fa, fb = f(a), f(b)
        for _ in range(45):
            if fa[0] <= fb[0]:
                high, b, fb = b, a, fa
                a = high - ratio * (high - low)
                fa = f(a)
            else:
                low, a, fa = a, b, fb
                b = low + ratio * (high - low)
                fb = f(b)
        return min(fa, fb)

    def at(w1, w2):
        r = y - z @ np.array([w1, w2])
        ends = np.sort(np.concatenate([r - eps, r + eps]))
        b = (ends[len(r) - 1] + ends[len(r)]) / 2
        return _svr_objective(np.array([w1, w2, b]), z, y, cost, eps), w1, w2, b

    return np.array(golden(lambda w1: golden(lambda w2: at(w1, w2), -2, 2), -2, 2)[1:])


@pytest.mark.parametrize("size", ["sf001", "sf01"])
def test_svr_estimates_equal_an_independent_search(spark, size, request):
    folder = request.getfixturevalue(size)
    rows = training_games(spark, folder).toPandas()
    x = rows[["HOME_TEAM_WINS", "FG_PCT_spread"]].to_numpy(float)
    y = rows["PTS_spread"].to_numpy(float)
    mean, sd = x.mean(axis=0), x.std(axis=0, ddof=1)
    w1, w2, b = _best_svr((x - mean) / sd, (y - y.mean()) / y.std(ddof=1))
    slopes = np.array([w1, w2]) * y.std(ddof=1) / sd
    want = [y.mean() + y.std(ddof=1) * b - slopes @ mean, *slopes]
    got = {r["term"]: r["estimate"] for r in svr_linear(spark, folder).collect()}
    assert list(got.values()) == pytest.approx(want, rel=1e-3)


def _brute_knn(px, py, qx, k):
    d = np.sqrt(((px[None, :, :] - qx[:, None, :]) ** 2).sum(axis=2))
    out = []
    for row in d:
        kth = np.sort(row)[k - 1]
        out.append(py[row <= kth].mean())
    return np.array(out)


def test_knn_keeps_ties_and_matches_brute_force(spark):
    # Query 0 against points 0, 1, 1 and 5 with k = 2 uses three points.
    pts = _frame(spark, [0, 0, 0, 0], [0.0, 1.0, 1.0, 5.0], [10, 20, 30, 40])
    ws = Workspace.fresh(spark, "test-knn")
    points = collapse_points(pts, ["HOME_TEAM_WINS", "FG_PCT_spread"], "PTS_spread")
    q = spark.createDataFrame([(0, 0.0)], "HOME_TEAM_WINS long, FG_PCT_spread double")
    got = knn_predictions(points, q, ["HOME_TEAM_WINS", "FG_PCT_spread"], [2], ws).first()["pred_2"]
    assert got == pytest.approx(20.0)


def test_knn_random_points(spark, planted):
    x1, x2, y, df = planted
    ws = Workspace.fresh(spark, "test-knn")
    points = collapse_points(df, ["HOME_TEAM_WINS", "FG_PCT_spread"], "PTS_spread")
    rng = np.random.default_rng(11)
    qx1 = rng.integers(0, 2, 40)
    qx2 = np.round(rng.normal(0, 0.1, 40), 3)
    q = spark.createDataFrame([(int(a), float(b)) for a, b in zip(qx1, qx2)],
                              "HOME_TEAM_WINS long, FG_PCT_spread double")
    got = (knn_predictions(points, q, ["HOME_TEAM_WINS", "FG_PCT_spread"], [5, 7, 9], ws)
           .toPandas().set_index(["HOME_TEAM_WINS", "FG_PCT_spread"]))
    P = np.column_stack([x1, x2]).astype(float)
    Q = np.column_stack([qx1, qx2]).astype(float)
    for k in (5, 7, 9):
        want = _brute_knn(P, y.astype(float), Q, k)
        for (a, b), w in zip(Q, want):
            assert got.loc[(int(a), float(b)), f"pred_{k}"] == pytest.approx(w)


def _plain_tree(x, y, asked, node_size):
    """Predictions of a regression tree for ``asked`` by trying every cut of every feature."""
    def squares(v):
        return ((v - v.mean()) ** 2).sum()

    cuts = []
    for j in range(x.shape[1]):
        values = np.unique(x[:, j])
        for cut in (values[1:] + values[:-1]) / 2:
            left = x[:, j] <= cut
            cuts.append((squares(y[left]) + squares(y[~left]), j, cut))
    if len(y) <= node_size or not cuts or squares(y) - min(cuts)[0] < 1e-9:
        return np.full(len(asked), y.mean())
    _, j, cut = min(cuts)
    left, goes_left = x[:, j] <= cut, asked[:, j] <= cut
    out = np.empty(len(asked))
    for rows, part in ((left, goes_left), (~left, ~goes_left)):
        out[part] = _plain_tree(x[rows], y[rows], asked[part], node_size)
    return out


def test_a_tree_equals_a_plain_one():
    rng = np.random.default_rng(3)
    for _ in range(5):
        values = np.unique(np.column_stack([rng.integers(0, 2, 80), rng.integers(-40, 40, 80)]), axis=0).astype(float)
        draws = rng.poisson(1, len(values))
        target = rng.normal(size=len(values)) + values[:, 0]
        x, y = np.repeat(values, draws, axis=0), np.repeat(target, draws)
        got = tree_predictions(values, draws.astype(float), draws * target, 5)
        assert np.allclose(got, _plain_tree(x, y, values, 5))


def test_forests_are_scored_on_rows_they_did_not_draw(spark, planted):
    # A target that is pure chance: trees that had seen the scored rows would seem to predict it.
    x1, x2, y, _ = planted
    noise = np.random.default_rng(5).permutation(y)
    games = _frame(spark, x1, x2, noise).withColumn("GAME_ID", F.monotonically_increasing_id())
    weights = bootstrap_weights_of(games, replicates=3)
    errors = [r["rmse"] for r in bootstrap_forest(weights, Workspace.fresh(spark, "test-forest"), trees=40).collect()]
    assert len(errors) == 3 and min(errors) > noise.std()


@pytest.mark.parametrize("size", ["sf001", "odd"])
def test_forest_predicts_every_test_row_better_than_the_mean(spark, size, request):
    folder = request.getfixturevalue(size)
    found = random_forest(spark, folder)
    baseline = mean_baseline(spark, folder).first()
    assert found.count() == baseline["n"]
    assert found.agg(rmse("PTS_spread", "prediction")).first()[0] <= baseline["rmse"]


def test_resampled_errors_cover_every_model(spark, sf001):
    found = {r["model"]: r for r in bootstrap_rmse(spark, sf001).where("selected").collect()}
    assert sorted(found) == ["gamLoess", "glm", "knn", "lm", "rf", "svmLinear"]
    assert all(r["replicates"] == 25 and r["rmse"] > 0 for r in found.values())
