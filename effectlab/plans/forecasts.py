"""Forecasts of games from what was known before they began.

The effects models explain a result by the box score of the same game.  These jobs
use only each team's past: they build one row of pre-game facts per game, forecast
every season from the seasons before it, and tell how much arenas, winning streaks
and road trips matter.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effectlab.functions.columns import rmse
from effectlab.operators.history import pregame_features as features_of
from effectlab.operators.history import team_sides
from effectlab.operators.regression import gram_aggregates, solve_gram
from effectlab.plans.working_set import TARGET
from effectlab.session import Workspace, file_signature
from effectlab.sources.readers import read_source, source_path

FORECAST_FEATURES = ("margin_gap", "streak_gap", "away_trip")


def pregame_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stored row of pre-game facts per game; jobs on the same source files share it."""
    tables = ("games", "ranking")
    work = Workspace.stable(spark, "pregame", *(file_signature(spark, source_path(data_dir, t)) for t in tables))
    return work.reuse_or_write("features", lambda: features_of(*(read_source(spark, data_dir, t) for t in tables), work))


def forecast_games(features: DataFrame) -> DataFrame:
    """``features`` of every season but the first with ``forecast`` and ``mean_forecast``.

    One pass sums each season's moments; running sums over the seasons, a few dozen
    rows, then give the fit of all earlier seasons for each.  Where these do not
    determine the coefficients, the forecast is their mean.
    """
    rows = features.withColumns({
        "margin_gap": F.coalesce("home_margin", F.lit(0.0)) - F.coalesce("away_margin", F.lit(0.0)),
        "streak_gap": F.col("home_streak") - F.col("away_streak")})
    moments = rows.groupBy("SEASON").agg(*gram_aggregates(FORECAST_FEATURES, TARGET)).orderBy("SEASON").toPandas().set_index("SEASON")
    earlier = moments.cumsum().shift(1).iloc[1:]
    fits = []
    for season, sums in earlier.iterrows():
        mean = float(sums["_xy_0"] / sums["_xx_0_0"])
        beta = solve_gram(sums, len(FORECAST_FEATURES))
        fits.append((int(season), mean, [float(b) for b in (np.array([mean, 0, 0, 0]) if beta is None else beta)]))
    fitted = features.sparkSession.createDataFrame(fits, "SEASON long, mean_forecast double, beta array<double>")
    prediction = sum((F.col("beta")[i + 1] * F.col(name) for i, name in enumerate(FORECAST_FEATURES)), F.col("beta")[0])
    return rows.join(F.broadcast(fitted), "SEASON").select(*features.columns, prediction.alias("forecast"), "mean_forecast")


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    return forecasts.groupBy("SEASON").agg(F.count("*").alias("n"), rmse(TARGET, "forecast").alias("rmse"),
                                           rmse(TARGET, "mean_forecast").alias("mean_rmse"))


def forecast_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of each season's forecasts, and of forecasting the mean of the earlier seasons."""
    work = Workspace.fresh(spark, "forecasts")
    return forecast_errors(work.write(forecast_games(pregame_features(spark, data_dir)), "forecasts"))


def situations(features: DataFrame, teams: DataFrame) -> DataFrame:
    """Win rate and mean margin by winning streak, length of the road trip and arena capacity.

    Each game is seen from the side that the situation belongs to; streaks belong to both.
    """
    streak = F.when(F.col("home"), F.col("home_streak")).otherwise(F.col("away_streak"))
    arenas = teams.groupBy(F.col("TEAM_ID").alias("team")).agg(F.max("ARENACAPACITY").alias("capacity"))
    facts = team_sides(features, "home_streak", "away_streak", "away_trip").join(arenas, "team", "left")
    seen = F.array(F.struct(F.lit("streak").alias("situation"), streak.alias("value")),
                   F.struct(F.lit("road_trip").alias("situation"), F.when(~F.col("home"), F.col("away_trip")).alias("value")),
                   F.struct(F.lit("arena_capacity").alias("situation"), F.when(F.col("home"), F.col("capacity")).alias("value")))
    return (facts.select("won", "margin", F.inline(seen)).where("value is not null").groupBy("situation", "value")
            .agg(F.count("*").alias("n"), F.avg(F.col("won").cast("double")).alias("win_rate"),
                 F.avg(F.col("margin").cast("double")).alias("mean_margin")))


def situational_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """How arenas, winning streaks and road trips go along with results."""
    return situations(pregame_features(spark, data_dir), read_source(spark, data_dir, "teams"))
