"""Choice of the shrinkage penalty by cross-validation over whole games.

A penalty tuned on rows whose games also train the model looks better than it
is.  Here each game belongs to one of ten folds and is predicted by effects
fitted on the other nine.  All folds and all penalties are fitted together: a
row is repeated for each fold it trains, and the fold is part of every effect's
key, so ten fits cost the seven aggregates of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from effectlab.functions.columns import rmse
from effectlab.operators.effects import attach_effects, fit_effects, prediction_array
from effectlab.operators.prepare import prepare_games
from effectlab.plans.effects_report import PENALTY_GRID, STAGE_KEYS, team_stages
from effectlab.plans.working_set import TARGET
from effectlab.session import Workspace
from effectlab.sources.readers import read_source

FOLDS = 10
SEED = 1


def game_fold(game_id: str = "GAME_ID", folds: int = FOLDS, seed: int = SEED):
    """A game's fold: the first 32 bits of an md5 of the seed and its id, modulo ``folds``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:fold:"), F.col(game_id).cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % folds).cast("int")


def penalty_errors(games: DataFrame, work: Workspace, folds: int = FOLDS) -> DataFrame:
    """Cross-validated error of the six-stage model per penalty, the best one marked.

    ``games`` holds ``GAME_ID``, the target and the stage keys without nulls;
    repeated rows count each time.  A row with a key value unseen outside its
    fold is predicted as the mean.  Where nothing lies outside a fold there is
    no prediction, and the error is null.
    """
    rows = work.write(games.select("GAME_ID", TARGET, *STAGE_KEYS).withColumn("fold", game_fold(folds=folds)), "games")
    others = F.array_remove(F.sequence(F.lit(0), F.lit(folds - 1)), F.col("fold"))
    train = rows.withColumn("held", F.explode(others))
    means = work.write(train.groupBy("held").agg(F.avg(F.col(TARGET).cast("double")).alias("mean")), "means")

    def keyed(df: DataFrame) -> DataFrame:
        return df.withColumns({"centred": F.col(TARGET) - F.col("mean"), **{k: F.struct("held", k) for k in STAGE_KEYS}})

    fit = fit_effects(keyed(train.join(means, "held")), "centred", team_stages(), PENALTY_GRID, store=work)
    asked = keyed(rows.withColumn("held", F.col("fold")).join(means, "held", "left"))
    effects, unseen = prediction_array(fit, range(len(STAGE_KEYS)), "mean")
    scored = attach_effects(asked, fit, range(len(STAGE_KEYS))).select(
        TARGET, "mean", effects.alias("effects"), unseen.alias("unseen"))
    totals = scored.agg(F.count("*").alias("n"), F.count_if("unseen").alias("n_unseen"), F.array(*[
        F.struct(F.lit(p).alias("lambda"), rmse(TARGET, F.col("mean") + F.col("effects")[i]).alias("rmse"))
        for i, p in enumerate(PENALTY_GRID)]).alias("errors"))
    table = totals.select(F.inline("errors"), "n", "n_unseen")
    everything = Window.partitionBy("n")  # one row per penalty
    near = F.col("rmse") <= F.min("rmse").over(everything) * (1 + 1e-9)
    first = F.min(F.when(F.col("near"), F.col("lambda"))).over(everything)
    return table.withColumn("near", near).select(
        "lambda", "rmse", "n", "n_unseen", F.coalesce(F.col("lambda") == first, F.lit(False)).alias("best"))


def cross_validate_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated error of every penalty over all complete games."""
    return penalty_errors(prepare_games(read_source(spark, data_dir, "games")), Workspace.fresh(spark, "cross-validation"))
