"""Library-style regressors of the spread on the home-win flag and the field-goal spread.

All models train on every complete game (repeats counting each time) and
are scored on the working set's test rows, or on out-of-bag rows of
bootstrap replicates.  Linear models come from one aggregated Gram matrix,
the GLM from MLlib, kNN from a grid neighbour join, the support-vector
model from Newton steps over weighted points, the loess GAM from sums per value
and the random forest from trees on counted rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from effectlab.functions.columns import full_row_hash, rmse
from effectlab.operators.forest import TREES, forest_predictions
from effectlab.operators.neighbors import collapse_points, knn_predictions
from effectlab.operators.prepare import prepare_games
from effectlab.operators.regression import (coefficient_rows, glm_gaussian, gram_aggregates, least_squares,
                                            linear_prediction, solve_gram)
from effectlab.operators.smooth import DECIMALS, additive_prediction, backfit, fit_additive_loess
from effectlab.operators.svr import fit_linear_svr, fit_linear_svr_groups
from effectlab.plans.working_set import TARGET, build_model_set
from effectlab.session import Workspace, literal_rows
from effectlab.sources.readers import read_source

FEATURES = ("HOME_TEAM_WINS", "FG_PCT_spread")
KNN_KS = (5, 7, 9)
REPLICATES = 25
BOOTSTRAP_SEED = 1


def training_games(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Complete games narrowed to the model columns, written once for the many passes."""
    ws = workspace or Workspace.fresh(spark, "model-games")
    games = prepare_games(read_source(spark, data_dir, "games"))
    return ws.write(games.select("GAME_ID", *FEATURES, TARGET), "training_games")


def _test_rows(spark: SparkSession, data_dir: str, ws=None) -> DataFrame:
    ws = ws or build_model_set(spark, data_dir)
    return ws.test.select("row_key", "GAME_ID", *FEATURES, TARGET)


def _score(test: DataFrame, prediction) -> DataFrame:
    return test.agg(rmse(TARGET, prediction).alias("rmse"), F.count(F.lit(1)).alias("n"))


# ------------------------------------------------------------------ linear


def ols_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares intercept and slopes; null estimates for a singular design."""
    games = prepare_games(read_source(spark, data_dir, "games"))
    return coefficient_rows(spark, FEATURES, least_squares(games, FEATURES, TARGET))


def glm_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian identity-link GLM estimates (equal to least squares)."""
    games = prepare_games(read_source(spark, data_dir, "games"))
    return coefficient_rows(spark, FEATURES, glm_gaussian(games, FEATURES, TARGET))


def prediction_as_written(beta) -> Column:
    """The home-win coefficient multiplies the field-goal spread and the last one is unused; null without estimates."""
    return F.lit(None).cast("double") if beta is None else linear_prediction([beta[0], beta[1]], ["FG_PCT_spread"])


def _linear_rmse(spark, data_dir, beta, as_written: bool, ws=None) -> DataFrame:
    test = _test_rows(spark, data_dir, ws)
    if beta is None:
        return _score(test, F.lit(None).cast("double"))
    return _score(test, prediction_as_written(beta) if as_written else linear_prediction(beta, FEATURES))


def linear_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of least squares with each coefficient on its own feature."""
    games = prepare_games(read_source(spark, data_dir, "games"))
    return _linear_rmse(spark, data_dir, least_squares(games, FEATURES, TARGET), as_written=False)


def linear_score_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of least squares with the home-win coefficient applied to the field-goal spread."""
    games = prepare_games(read_source(spark, data_dir, "games"))
    return _linear_rmse(spark, data_dir, least_squares(games, FEATURES, TARGET), as_written=True)


def glm_score_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`linear_score_as_written` with the GLM's coefficients."""
    games = prepare_games(read_source(spark, data_dir, "games"))
    return _linear_rmse(spark, data_dir, glm_gaussian(games, FEATURES, TARGET), as_written=True)


# -------------------------------------------------------------------- kNN


def knn_scored(spark: SparkSession, data_dir: str, ks=KNN_KS, working=None) -> DataFrame:
    """Test rows with the prediction ``pred_<k>`` of every k."""
    ws = Workspace.fresh(spark, "knn")
    games = training_games(spark, data_dir, ws)
    test = _test_rows(spark, data_dir, working)
    points = ws.write(collapse_points(games, FEATURES, TARGET), "knn_points")
    preds = knn_predictions(points, test.select(*FEATURES), FEATURES, ks, ws)
    return test.join(preds, list(FEATURES), "left")


def knn_errors(scored: DataFrame, ks=KNN_KS) -> DataFrame:
    totals = scored.agg(F.count(F.lit(1)).alias("n"),
                        *[rmse(TARGET, F.col(f"pred_{k}")).alias(f"r{k}") for k in ks])
    pairs = ", ".join(f"{k}, r{k}" for k in ks)
    return totals.select(F.expr(f"stack({len(ks)}, {pairs}) as (k, rmse)"), "n").select(
        F.col("k").cast("int").alias("k"), "rmse", "n")


def knn_test_rmse(spark: SparkSession, data_dir: str, ks=KNN_KS, working=None) -> DataFrame:
    return knn_errors(knn_scored(spark, data_dir, ks, working), ks)


def knn_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of nearest-neighbour regression for 5, 7 and 9 neighbours, ties kept."""
    return knn_test_rmse(spark, data_dir)


# -------------------------------------------------------------------- SVR


def svr_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear epsilon-SVR (cost 1, margin 0.1, standardised data) in original units."""
    games = training_games(spark, data_dir)
    fit = fit_linear_svr(games, FEATURES, TARGET)
    return coefficient_rows(spark, FEATURES, fit.coefficients)


# ------------------------------------------------------------- loess GAM


def gam_loess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive model: intercept, linear home-win term and a loess smooth (span 0.5, degree 1).

    One row per grid point of the smooth: its field-goal spread, the centred
    smooth value, and the intercept and home-win slope of the linear part.
    """
    games = training_games(spark, data_dir)
    model = fit_additive_loess(games, TARGET, "FG_PCT_spread", "HOME_TEAM_WINS")
    pdf = {"FG_PCT_spread": [float(x) for x in model.grid], "smooth": [float(v) for v in model.smooth]}
    rows = [(x, v, float(model.intercept), float(model.slope)) for x, v in zip(pdf["FG_PCT_spread"], pdf["smooth"])]
    return spark.createDataFrame(rows, "FG_PCT_spread double, smooth double, intercept double, b_win double")


def gam_loess_test_rmse(spark: SparkSession, data_dir: str, working=None) -> DataFrame:
    games = training_games(spark, data_dir)
    model = fit_additive_loess(games, TARGET, "FG_PCT_spread", "HOME_TEAM_WINS")
    return _score(_test_rows(spark, data_dir, working),
                  additive_prediction(model, "FG_PCT_spread", "HOME_TEAM_WINS"))


# ---------------------------------------------------------- random forest


def _forest_rows(rows: DataFrame, *columns) -> DataFrame:
    """Model features with spreads of rates cut to their decimals; ``columns`` come along."""
    return rows.select(F.col("HOME_TEAM_WINS").cast("double").alias("HOME_TEAM_WINS"),
                       F.round(F.col("FG_PCT_spread").cast("double"), DECIMALS).alias("FG_PCT_spread"), *columns)


def random_forest(spark: SparkSession, data_dir: str, working=None) -> DataFrame:
    """Random forest (500 trees, node size 5, both features at each split) scored on test rows."""
    target = F.col(TARGET).cast("double").alias("y")
    games = _forest_rows(training_games(spark, data_dir), target, F.lit(1).cast("long").alias("n"))
    test = _forest_rows(_test_rows(spark, data_dir, working), "row_key", TARGET)
    asked = test.select(*FEATURES, F.lit(None).cast("double").alias("y"), F.lit(0).cast("long").alias("n"))
    predicted = forest_predictions(games.union(asked), FEATURES)
    return test.join(predicted, list(FEATURES), "left").select("row_key", TARGET, "prediction")


# -------------------------------------------------------------- bootstrap


def _poisson_weight(u):
    """Inverse CDF of Poisson(1) at a uniform ``u``: how often a row is drawn."""
    expr = None
    cdf, term = 0.0, math.exp(-1.0)
    for k in range(0, 20):
        cdf += term
        cond = u < F.lit(cdf)
        expr = F.when(cond, F.lit(k)) if expr is None else expr.when(cond, F.lit(k))
        term /= (k + 1)
    return expr.otherwise(F.lit(20))


def bootstrap_weights_of(games: DataFrame, replicates: int = REPLICATES, seed: int = BOOTSTRAP_SEED) -> DataFrame:
    """Every games row once per replicate with a Poisson(1) draw count; weight 0 is out of bag.

    The count comes from a hash of (seed, replicate, row identity), so it is
    reproducible and needs no global row numbering.  Exact repeats of a row
    get distinct identities by their copy number within the game.
    """
    copy = F.row_number().over(Window.partitionBy("GAME_ID").orderBy(full_row_hash(games)))
    keyed = games.withColumn("row_id", F.concat_ws(":", F.col("GAME_ID").cast("string"), copy.cast("string")))
    reps = keyed.withColumn("replicate", F.explode(F.sequence(F.lit(1), F.lit(replicates))))
    h = F.xxhash64(F.lit(seed), F.col("replicate"), F.col("row_id"))
    u = (F.pmod(h, F.lit(2 ** 53)).cast("double") / F.lit(float(2 ** 53)))
    return reps.withColumn("weight", _poisson_weight(u).cast("int"))


def bootstrap_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-five seeded bootstrap replicates of the complete games as draw counts."""
    games = training_games(spark, data_dir)
    return bootstrap_weights_of(games).select("replicate", "row_id", "GAME_ID", "weight")


def _case_by_replicate(values: dict, default=None):
    """A CASE over the (at most 25) replicate numbers; bounded by the replicate count."""
    expr = None
    for r, v in sorted(values.items()):
        cond = F.col("replicate") == F.lit(r)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    return expr if default is None else expr.otherwise(default)


def _mean_over_replicates(per_rep: DataFrame, label_cols: list[str]) -> DataFrame:
    return per_rep.groupBy(*label_cols).agg(F.avg("rmse").alias("rmse"),
                                            F.count(F.lit(1)).alias("replicates"))


def bootstrap_linear(bw: DataFrame) -> DataFrame:
    """Least-squares fits of all replicates in one grouped pass, scored out of bag."""
    rows = bw.groupBy("replicate").agg(*gram_aggregates(FEATURES, TARGET, F.col("weight"))).collect()
    betas = {r["replicate"]: solve_gram(r, len(FEATURES)) for r in rows}  # one row per replicate
    preds = {r: linear_prediction(b, FEATURES) for r, b in betas.items() if b is not None}
    oob = bw.where(F.col("weight") == 0)
    per_rep = oob.groupBy("replicate").agg(rmse(TARGET, _case_by_replicate(preds)).alias("rmse"))
    return per_rep


def bootstrap_glm(bw: DataFrame) -> DataFrame:
    """A Gaussian GLM per replicate, fitted on its drawn rows and scored out of bag."""
    drawn, preds = bw.where("weight > 0"), {}
    for r in range(1, REPLICATES + 1):
        beta = glm_gaussian(drawn.where(F.col("replicate") == r), FEATURES, TARGET, "weight")
        if beta is not None:
            preds[r] = linear_prediction(beta, FEATURES)
    prediction = _case_by_replicate(preds) if preds else F.lit(None).cast("double")
    return bw.where("weight = 0").groupBy("replicate").agg(rmse(TARGET, prediction).alias("rmse"))


def bootstrap_knn(bw: DataFrame, ws: Workspace, ks=KNN_KS) -> DataFrame:
    """kNN of every replicate at once: points and queries only meet within a replicate."""
    points = ws.write(collapse_points(bw, FEATURES, TARGET, weight="weight", group="replicate"), "boot_points")
    oob = bw.where(F.col("weight") == 0)
    preds = knn_predictions(points, oob.select("replicate", *FEATURES), FEATURES, ks, ws, group="replicate")
    scored = oob.join(preds, ["replicate", *FEATURES], "left")
    per_rep = scored.groupBy("replicate").agg(*[rmse(TARGET, F.col(f"pred_{k}")).alias(f"r{k}") for k in ks])
    pairs = ", ".join(f"'{k}', r{k}" for k in ks)
    return per_rep.select("replicate", F.expr(f"stack({len(ks)}, {pairs}) as (candidate, rmse)"))


def _score_gam(rows: pd.DataFrame) -> pd.DataFrame:
    """Fit one replicate's additive model on its drawn sums and score it on the sums of the rest."""
    drawn = rows[rows["n"] > 0].sort_values(["x", "z"])
    error = None
    if len(drawn) and rows["out_n"].sum() > 0:
        model = backfit(*(drawn[c].to_numpy(float) for c in ("x", "n", "sy", "z")))
        fit = model.intercept + model.slope * rows["z"] + np.interp(rows["x"], model.grid, model.smooth)
        squares = rows["out_syy"] - 2 * fit * rows["out_sy"] + rows["out_n"] * fit ** 2
        error = math.sqrt(max(squares.sum(), 0.0) / rows["out_n"].sum())
    return pd.DataFrame({"replicate": [rows["replicate"].iloc[0]], "rmse": [error]})


def bootstrap_gam(bw: DataFrame) -> DataFrame:
    """Loess GAM of every replicate, scored out of bag.

    One aggregate leaves a few thousand sums per replicate (one per rounded
    spread and home-win flag); the replicates are then fitted side by side.
    """
    w, y, out = F.col("weight").cast("double"), F.col(TARGET).cast("double"), (F.col("weight") == 0).cast("double")
    sums = bw.groupBy("replicate", F.round(F.col("FG_PCT_spread").cast("double"), DECIMALS).alias("x"),
                      F.col("HOME_TEAM_WINS").cast("double").alias("z")).agg(
        F.sum(w).alias("n"), F.sum(w * y).alias("sy"), F.sum(out).alias("out_n"), F.sum(out * y).alias("out_sy"),
        F.sum(out * y * y).alias("out_syy"))
    return sums.groupBy("replicate").applyInPandas(_score_gam, "replicate int, rmse double")


def bootstrap_svr(bw: DataFrame) -> DataFrame:
    """Linear SVR of every replicate, fitted side by side and scored out of bag."""
    fits = fit_linear_svr_groups(bw, FEATURES, TARGET, weight="weight", group="replicate")
    preds = {r: linear_prediction(f.coefficients, FEATURES) for r, f in fits.items()}
    oob = bw.where(F.col("weight") == 0)
    return oob.groupBy("replicate").agg(rmse(TARGET, _case_by_replicate(preds)).alias("rmse"))


def bootstrap_forest(bw: DataFrame, ws: Workspace, trees: int = TREES) -> DataFrame:
    """A forest per replicate, grown on its drawn rows and scored on those it did not draw."""
    w, y = F.col("weight"), F.col(TARGET).cast("double").alias("y")
    sums = ws.write(_forest_rows(bw, "replicate", y, w).groupBy("replicate", *FEATURES, "y").agg(
        F.sum("weight").alias("n"), F.count_if(F.col("weight") == 0).alias("out")), "forest_rows")
    predicted = forest_predictions(sums, FEATURES, group="replicate", trees=trees)
    error = F.sum(F.col("out") * F.pow(F.col("y") - F.col("prediction"), 2)) / F.sum("out")
    return (sums.where("out > 0").join(predicted, ["replicate", *FEATURES]).groupBy("replicate")
            .agg(F.sqrt(error).alias("rmse")))


def bootstrap_rmse_of(games: DataFrame, ws: Workspace) -> DataFrame:
    bw = ws.write(bootstrap_weights_of(games), "bootstrap")
    # With an identity link and normal errors, the generalised model's equations are those of least squares.
    linear = ws.write(bootstrap_linear(bw), "linear")
    errors = [("lm", "none", linear), ("glm", "none", linear), ("gamLoess", "span=0.5,degree=1", bootstrap_gam(bw)),
              ("svmLinear", "C=1", bootstrap_svr(bw)), ("rf", "mtry=2", bootstrap_forest(bw, ws))]
    out = bootstrap_knn(bw, ws).select(F.lit("knn").alias("model"), "candidate", "rmse")
    for model, candidate, found in errors:
        out = out.union(found.select(F.lit(model), F.lit(candidate), "rmse"))
    best = Window.partitionBy("model").orderBy(F.asc_nulls_last("rmse"), "candidate")
    return (_mean_over_replicates(out, ["model", "candidate"]).withColumn("selected", F.row_number().over(best) == 1)
            .select("model", "candidate", "rmse", F.col("replicates").cast("long"), "selected"))


def bootstrap_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean out-of-bag error over 25 bootstrap replicates per model and candidate, best marked."""
    ws = Workspace.fresh(spark, "bootstrap")
    return bootstrap_rmse_of(training_games(spark, data_dir, ws), ws)


def compare_library_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of each library-style regressor trained on all complete games."""
    working = build_model_set(spark, data_dir)
    games = training_games(spark, data_dir)
    beta_lm = least_squares(games, FEATURES, TARGET)
    beta_glm = glm_gaussian(games, FEATURES, TARGET)
    svr = fit_linear_svr(games, FEATURES, TARGET)
    test = _test_rows(spark, data_dir, working)
    parts = [
        _linear_rmse(spark, data_dir, beta_lm, False, working).withColumn("model", F.lit("lm")),
        _linear_rmse(spark, data_dir, beta_lm, True, working).withColumn("model", F.lit("lm (as written)")),
        _linear_rmse(spark, data_dir, beta_glm, False, working).withColumn("model", F.lit("glm")),
        _linear_rmse(spark, data_dir, beta_glm, True, working).withColumn("model", F.lit("glm (as written)")),
        _score(test, linear_prediction(svr.coefficients, FEATURES)).withColumn("model", F.lit("svmLinear")),
        gam_loess_test_rmse(spark, data_dir, working).withColumn("model", F.lit("gamLoess")),
    ]
    knn = knn_test_rmse(spark, data_dir, working=working)
    parts.append(knn.select(F.concat(F.lit("knn k="), F.col("k").cast("string")).alias("model"), "rmse", "n"))
    rf = random_forest(spark, data_dir, working)
    parts.append(_score(rf, F.col("prediction")).withColumn("model", F.lit("rf")))
    out = parts[0].select("model", "rmse", "n")
    for p in parts[1:]:
        out = out.unionByName(p.select("model", "rmse", "n"))
    return out.select("model", F.lit("test").alias("scored_on"), "rmse", "n")
