"""A 95% band for every deterministic model error.

A game appears once per player in the scored rows, all with the same spread, so rows are
far from independent.  The squared errors are summed per game, and games are resampled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from effectlab.operators.bands import alike_groups, rmse_bands
from effectlab.operators.effects import attach_effects, stage_prediction
from effectlab.operators.regression import glm_gaussian, least_squares
from effectlab.plans import effects_report as er
from effectlab.plans import library_models as lm
from effectlab.plans.working_set import TARGET, build_model_set, cohort_predicate
from effectlab.session import Workspace

#: Steps of the leaderboard, by its numbers.
STEPS = (*range(1, 12), 13, 16)


def errors_per_game(rows: DataFrame, predictions: dict[int, Column]) -> DataFrame:
    """``series, n, known, error``: per prediction and game the rows, those with an error, and its squared sum."""
    square = lambda p: F.pow(F.col(TARGET).cast("double") - p.cast("double"), F.lit(2.0))
    each = rows.select("GAME_ID", *(F.nanvl(square(p), F.lit(None).cast("double")).alias(f"e{step}") for step, p in predictions.items()))
    games = each.groupBy("GAME_ID").agg(F.count("*").alias("n"), *(
        F.struct(F.lit(step).alias("series"), F.count(f"e{step}").alias("known"),
                 F.coalesce(F.sum(f"e{step}"), F.lit(0.0)).alias("error")).alias(f"s{step}") for step in predictions))
    return games.select("n", F.inline(F.array(*(f"s{step}" for step in predictions)))).select("series", "n", "known", "error")


def _step_errors(spark: SparkSession, data_dir: str, own: Workspace) -> DataFrame:
    ws = build_model_set(spark, data_dir)
    fit, games = er.fit_team_model(ws), lm.training_games(spark, data_dir, own)
    predictions = {stages + 1: stage_prediction(fit, range(stages))[0] for stages in range(7)}
    for step, model in ((10, least_squares), (11, glm_gaussian)):
        predictions[step] = lm.prediction_as_written(model(games, lm.FEATURES, TARGET))
    parts = [errors_per_game(attach_effects(ws.test, fit, range(6)), predictions)]

    near = own.write(lm.knn_scored(spark, data_dir, working=ws), "knn")
    best_k = lm.knn_errors(near).orderBy(F.asc_nulls_last("rmse"), "k").first()["k"]  # one row per k
    parts.append(errors_per_game(near, {13: F.col(f"pred_{best_k}")}))

    def cohort(step: int, **settings) -> DataFrame:
        seven = er.fit_on_training_rows(ws, store=own, name=f"stages-{step}", **settings)
        scored = er.score_rows(ws.test.where(cohort_predicate()), seven, range(7), on_unseen="null")
        return errors_per_game(scored, {step: F.col("prediction")})

    parts.append(cohort(8, stages=er.seven_stages(cohort_subtract=(0, 1, 2, 3, 4))))
    best = er.best_of(er.sweep_of(ws)).first()  # at most one row
    if best is not None:
        parts.append(cohort(9, stages=er.seven_stages(), penalties=(best["lambda"],)))
        last = er.score_rows(ws.validation, fit, range(6), on_unseen="mean", offset=best["lambda"])
        parts.append(errors_per_game(last, {16: F.col("prediction")}))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every leaderboard step's error with its number of games and a 95% band; all null where the error is."""
    own = Workspace.fresh(spark, "error-bands")
    errors = own.write(alike_groups(_step_errors(spark, data_dir, own), "known"), "errors")
    totals = (errors.groupBy("series").agg(F.sqrt(F.sum("error") / F.sum("n")).alias("rmse"), F.sum("groups").alias("games"),
                                           F.sum(F.col("n") - F.col("known")).alias("missing")).where("missing = 0"))
    steps = spark.range(1).select(F.explode(F.array(*(F.lit(s) for s in STEPS))).alias("series"))
    return steps.join(totals.join(rmse_bands(errors), "series"), "series", "left").select(
        F.col("series").alias("step"), "rmse", "games", "lower", "upper")
