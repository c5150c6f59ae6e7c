"""The table of model errors, in the order the analysis produces them.

``leaderboard`` holds the deterministic rows.  ``leaderboard_full`` adds
the resampled errors of the support-vector, loess and forest models and is
restartable: each row is stored as soon as it is computed, under a folder
named after the source files, and a rerun skips rows already stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effectlab.operators.regression import glm_gaussian, least_squares
from effectlab.plans import effects_report as er
from effectlab.plans import library_models as lm
from effectlab.plans.working_set import TARGET, build_model_set
from effectlab.session import Workspace, literal_rows

SCHEMA = "step int, method string, scored_on string, rmse double, n long"


def _row(step: int, method: str, scored_on: str, df: DataFrame, rmse_col: str = "rmse",
         n_col: str = "n") -> DataFrame:
    return df.select(F.lit(step).cast("int").alias("step"), F.lit(method).alias("method"),
                     F.lit(scored_on).alias("scored_on"), F.col(rmse_col).cast("double").alias("rmse"),
                     F.col(n_col).cast("long").alias("n"))


def _steps(spark: SparkSession, data_dir: str, full: bool):
    """(step, builder) pairs; each builder returns a one-row DataFrame of the table's schema."""
    ws = build_model_set(spark, data_dir)
    own = Workspace.fresh(spark, "leaderboard")
    cache: dict = {}

    def fit():
        if "fit" not in cache:
            cache["fit"] = er.fit_team_model(ws)
        return cache["fit"]

    def ladder():
        if "ladder" not in cache:
            cache["ladder"] = own.write(er.ladder(ws.test, fit()), "ladder")
        return cache["ladder"]

    def sweep():
        if "sweep" not in cache:
            cache["sweep"] = own.write(er.sweep_of(ws), "sweep")
        return cache["sweep"]

    def games():
        if "games" not in cache:
            cache["games"] = lm.training_games(spark, data_dir)
        return cache["games"]

    def best_row():
        best = er.best_of(sweep()).first()
        n = sweep().first()["n"]
        return literal_rows(spark, [(None if best is None else best["rmse"], n)], "rmse double, n long")

    def validation():
        best = er.best_of(sweep()).first()
        out = er.final_validation_of(ws, None if best is None else float(best["lambda"]), fit())
        if best is None:
            return literal_rows(spark, [(None, None)], "rmse double, n long")
        return out

    def linear(beta_fn):
        beta = beta_fn(games(), lm.FEATURES, TARGET)
        return lm._linear_rmse(spark, data_dir, beta, True, ws)

    def knn_best():
        per_k = lm.knn_test_rmse(spark, data_dir, working=ws)
        best = per_k.orderBy(F.asc_nulls_last("rmse"), "k").limit(1)  # the lowest-error k is the result
        return best

    steps = [
        (1, "Mean only", "test", lambda: er.mean_baseline_of(ws)),
    ]
    names = ["Home-win effect", "+ field-goal spread", "+ three-point spread", "+ free-throw spread",
             "+ assist spread", "+ rebound spread"]
    for j, name in enumerate(names, start=1):
        steps.append((j + 1, name, "test", (lambda j=j: ladder().where(F.col("stages") == j))))
    steps += [
        (8, "+ high-scorer points (cohort)", "test_cohort", lambda: er.cohort_effect_of(ws)),
        (9, "Seven stages, best penalty", "test_cohort", best_row),
        (10, "Least squares (as written)", "test", lambda: linear(least_squares)),
        (11, "GLM (as written)", "test", lambda: linear(glm_gaussian)),
    ]
    if full:
        boot = {}

        def bootstrap(model):
            if "table" not in boot:
                boot["ws"] = Workspace.fresh(spark, "leaderboard-bootstrap")
                boot["table"] = boot["ws"].write(lm.bootstrap_rmse_of(games(), boot["ws"]), "bootstrap_rmse")
            t = boot["table"].where((F.col("model") == model) & F.col("selected"))
            return t.select("rmse", F.col("replicates").alias("n"))

        steps += [
            (12, "Linear SVR (out of bag)", "out_of_bag", lambda: bootstrap("svmLinear")),
            (13, "kNN (out of bag)", "out_of_bag", lambda: bootstrap("knn")),
            (14, "Loess GAM (out of bag)", "out_of_bag", lambda: bootstrap("gamLoess")),
            (15, "Random forest (out of bag)", "out_of_bag", lambda: bootstrap("rf")),
        ]
    else:
        steps.append((13, "kNN, best k", "test", knn_best))
    steps.append((16, "Six stages + penalty offset", "validation", validation))
    return steps


def _assemble(spark: SparkSession, data_dir: str, full: bool, store: Workspace | None) -> DataFrame:
    out = None
    for step, method, scored_on, build in _steps(spark, data_dir, full):
        name = f"step={step}"
        if store is not None and store.has(name):
            row = store.read(name)
        else:
            row = _row(step, method, scored_on, build())
            if store is not None:
                row = store.write(row, name)
        out = row if out is None else out.unionByName(row)
    return out


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirteen deterministic model errors with what each was fitted and scored on."""
    return _assemble(spark, data_dir, full=False, store=None)


def leaderboard_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sixteen model errors; finished rows are stored and reused after a stop."""
    store = Workspace.stable(spark, "leaderboard", *er.source_fingerprint(spark, data_dir))
    return _assemble(spark, data_dir, full=True, store=store)
