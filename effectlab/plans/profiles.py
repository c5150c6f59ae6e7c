"""Profiles of the working set: sizes, distinct counts, moments, histograms and trends."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effectlab.operators.profile import daily_means, distinct_with_null, histogram as bin_counts, moments
from effectlab.operators.profile import side_profile as side_moments
from effectlab.operators.smooth import trend
from effectlab.plans.working_set import TARGET, WORKING_SET_CTES, build_working_set, cohort_predicate

SET_NAMES = ("pool", "train", "test", "validation")
PROFILED_MEASURES = ("PTS", "FG_PCT", "FG3_PCT", "FT_PCT", "REB")
HIGH_SCORE = 40


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in pool (all but validation), train, test and validation; empty sets give 0."""
    rows = build_working_set(spark, data_dir).rows
    totals = rows.agg(*[F.count_if(cond).alias(n) for n, cond in (
        ("pool", F.col("split") != "validation"), ("train", F.col("split") == "train"),
        ("test", F.col("split") == "test"), ("validation", F.col("split") == "validation"))])
    pairs = ", ".join(f"'{n}', {n}" for n in SET_NAMES)
    return totals.select(F.expr(f"stack({len(SET_NAMES)}, {pairs}) as (set_name, rows)"))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct seasons and home teams in the pool, a null counting as one value."""
    pool = build_working_set(spark, data_dir).pool
    return pool.agg(distinct_with_null("SEASON").alias("seasons"),
                    distinct_with_null("HOME_TEAM_ID").alias("home_teams"))


def target_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, mean and sample standard deviation of the spread over training rows."""
    return moments(build_working_set(spark, data_dir).train, TARGET)


def side_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home and away mean and deviation of points, rates and rebounds over training rows."""
    return side_moments(build_working_set(spark, data_dir).train, PROFILED_MEASURES)


def win_loss_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home wins and losses over pool player rows with at least 40 points."""
    pool = build_working_set(spark, data_dir).pool.where(F.col("PTS") >= HIGH_SCORE)
    return pool.agg(F.coalesce(F.sum("HOME_TEAM_WINS"), F.lit(0)).cast("long").alias("win"),
                    (F.count(F.lit(1)) - F.coalesce(F.sum("HOME_TEAM_WINS"), F.lit(0))).cast("long").alias("loss"))


def histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Twenty-bin histograms of the spread and of home and away points over training rows."""
    train = build_working_set(spark, data_dir).train
    parts = [bin_counts(train, c, bins) for c in (TARGET, "PTS_home", "PTS_away")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def trend_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily row counts and means of the home-win flag and two spreads over training rows."""
    train = build_working_set(spark, data_dir).train
    return daily_means(train, "GAME_DATE_EST", {"home_win_rate": "HOME_TEAM_WINS",
                                                "mean_pts_spread": TARGET,
                                                "mean_fg_pct_spread": "FG_PCT_spread"})


def season_home_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of home wins per season over training rows."""
    train = build_working_set(spark, data_dir).train
    return train.groupBy("SEASON").agg(F.count(F.lit(1)).alias("n"),
                                       F.avg(F.col("HOME_TEAM_WINS").cast("double")).alias("home_win_rate"))


def high_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool player rows with at least 40 points: date, points and home-win flag."""
    pool = build_working_set(spark, data_dir).pool
    return pool.where(F.col("PTS") >= HIGH_SCORE).select("GAME_DATE_EST", "PTS", "HOME_TEAM_WINS")


def hot_shooting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool player rows whose three-point or free-throw rate is above one half but not perfect."""
    pool = build_working_set(spark, data_dir).pool
    parts = []
    for measure in ("FG3_PCT", "FT_PCT"):
        rate = F.col(measure)
        parts.append(pool.where((rate > 0.5) & (rate != 1) & ~F.isnan(rate))
                     .select(F.lit(measure).alias("measure"), rate.alias("rate"), "GAME_DATE_EST", "HOME_TEAM_WINS"))
    return parts[0].unionByName(parts[1])


def cohort_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Working-set rows with at least 40 points in a home win, all columns kept."""
    return build_working_set(spark, data_dir).published.where(cohort_predicate())


def test_train_game_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows whose game also has training rows, and how many such games."""
    ws = build_working_set(spark, data_dir)
    train_games = ws.train.select(F.col("GAME_ID").alias("_g")).distinct().withColumn("_in_train", F.lit(True))
    flagged = ws.test.select("GAME_ID").join(train_games, F.col("GAME_ID") == F.col("_g"), "left")
    hit = F.col("_in_train").isNotNull()
    return flagged.agg(F.count(F.lit(1)).alias("test_rows"), F.count_if(hit).alias("overlap_rows"),
                       F.count_distinct(F.when(hit, F.col("GAME_ID"))).alias("overlap_games"))


def profile_working_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics per scope in one pass: rows for every scope, more for pool and train."""
    rows = build_working_set(spark, data_dir).rows
    scopes = {
        "train": F.col("split") == "train", "test": F.col("split") == "test",
        "validation": F.col("split") == "validation", "returned": F.col("split") == "returned",
        "pool": F.col("split") != "validation",
    }
    aggs, pairs = [], []
    for name, cond in scopes.items():
        aggs.append(F.count_if(cond).cast("double").alias(f"{name}_rows"))
        pairs.append(f"'{name}', 'rows', {name}_rows")
        if name in ("pool", "train"):
            y = F.when(cond, F.col(TARGET).cast("double"))
            metrics = {
                "seasons": F.count_distinct(F.when(cond, F.col("SEASON")))
                + F.when(F.count_if(cond & F.col("SEASON").isNull()) > 0, 1).otherwise(0),
                "home_teams": F.count_distinct(F.when(cond, F.col("HOME_TEAM_ID")))
                + F.when(F.count_if(cond & F.col("HOME_TEAM_ID").isNull()) > 0, 1).otherwise(0),
                "spread_mean": F.avg(y),
                "spread_sd": F.when(F.count(y) >= 2, F.stddev_samp(y)),
                "home_win_rate": F.avg(F.when(cond, F.col("HOME_TEAM_WINS").cast("double"))),
            }
            for metric, expr in metrics.items():
                aggs.append(expr.cast("double").alias(f"{name}_{metric}"))
                pairs.append(f"'{name}', '{metric}', {name}_{metric}")
    totals = rows.agg(*aggs)
    return totals.select(F.expr(f"stack({len(pairs)}, {', '.join(pairs)}) as (scope, metric, value)"))


def approx_distinct_counts(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts of seasons, home teams, games and players (1% error)."""
    rows = build_working_set(spark, data_dir).rows
    names = ("SEASON", "HOME_TEAM_ID", "GAME_ID", "PLAYER_ID")
    totals = rows.agg(*[F.approx_count_distinct(c, rsd).cast("double").alias(c) for c in names])
    pairs = ", ".join(f"'{c}', {c}" for c in names)
    return totals.select(F.expr(f"stack({len(names)}, {pairs}) as (column_name, approx_distinct)"))


def approx_spread_quartiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quartiles of the spread; the ends are the exact minimum and maximum."""
    rows = build_working_set(spark, data_dir).rows
    y = F.col(TARGET).cast("double")
    totals = rows.agg(F.percentile_approx(y, [0.25, 0.5, 0.75], accuracy).alias("q"),
                      F.min(y).alias("lo"), F.max(y).alias("hi"))
    return totals.select(F.expr("stack(5, 0.0D, lo, 0.25D, q[0], 0.5D, q[1], 0.75D, q[2], 1.0D, hi)"
                                " as (probability, value)"))


# Series smoothed over the game date, with the names they are reported under.
TREND_SERIES = {"home_win_rate": "HOME_TEAM_WINS", "pts_spread": TARGET, "fg_pct_spread": "FG_PCT_spread"}


def trend_smooth(spark: SparkSession, data_dir: str, points: int = 80, level: float = 0.95) -> DataFrame:
    """Smoothed trend over date of three training-row series, with a pointwise band.

    One aggregate sums all three series by game date, which leaves one row per
    calendar day; a local regression (span 0.75, degree 2) over those days is
    evaluated at ``points`` evenly spaced dates.
    """
    train = build_working_set(spark, data_dir).train.where(F.col("GAME_DATE_EST").isNotNull())
    sums = [F.sum(F.pow(F.col(c).cast("double"), p)).alias(f"{name}_{p}") for name, c in TREND_SERIES.items() for p in (1, 2)]
    days = (train.groupBy(F.unix_date("GAME_DATE_EST").alias("day")).agg(F.count("*").alias("n"), *sums)
            .orderBy("day").toPandas().astype(float))
    rows = []
    for name in TREND_SERIES:
        curve = trend(*(days[c].to_numpy() for c in ("day", "n", f"{name}_1", f"{name}_2")), points=points, level=level)
        rows += [(name, datetime.date(1970, 1, 1) + datetime.timedelta(days=float(d)), float(f), float(lo), float(hi))
                 for d, f, lo, hi in zip(curve["x"], curve["fit"], curve["lo"], curve["hi"])]
    return spark.createDataFrame(rows, "series string, GAME_DATE_EST date, fit double, lo double, hi double")


# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements of the same profiles over the working-set common table
# expressions; the tests compare them with the DataFrame jobs above.

_WS = "WITH " + WORKING_SET_CTES

SPLIT_SIZES_SQL = _WS + """
SELECT s.set_name, CAST(count(w.split) AS BIGINT) AS rows
FROM (VALUES ('pool'), ('train'), ('test'), ('validation')) s(set_name)
LEFT JOIN working_set w
  ON (s.set_name = 'pool' AND w.split <> 'validation') OR s.set_name = w.split
GROUP BY s.set_name"""

TARGET_MOMENTS_SQL = _WS + """
SELECT CAST(count(*) AS BIGINT) AS n, avg(CAST(PTS_spread AS DOUBLE)) AS mean,
       stddev_samp(CAST(PTS_spread AS DOUBLE)) AS sd
FROM working_set WHERE split = 'train'"""

WIN_LOSS_TALLY_SQL = _WS + """
SELECT CAST(coalesce(sum(HOME_TEAM_WINS), 0) AS BIGINT) AS win,
       CAST(count(*) - coalesce(sum(HOME_TEAM_WINS), 0) AS BIGINT) AS loss
FROM working_set WHERE split <> 'validation' AND PTS >= 40"""

SEASON_HOME_WIN_RATE_SQL = _WS + """
SELECT SEASON, CAST(count(*) AS BIGINT) AS n, avg(CAST(HOME_TEAM_WINS AS DOUBLE)) AS home_win_rate
FROM working_set WHERE split = 'train' GROUP BY SEASON"""

COHORT_FILTER_SQL = _WS + """
SELECT row_key, split, GAME_ID, GAME_DATE_EST, SEASON, HOME_TEAM_ID, VISITOR_TEAM_ID, PTS_home, PTS_away,
       HOME_TEAM_WINS, PTS_spread, FG_PCT_spread, FT_PCT_spread, FG3_PCT_spread, AST_spread, REB_spread,
       PLAYER_ID, PTS, FG3_PCT, FT_PCT
FROM working_set WHERE PTS >= 40 AND HOME_TEAM_WINS = 1"""

HIGH_SCORERS_SQL = _WS + """
SELECT GAME_DATE_EST, PTS, HOME_TEAM_WINS FROM working_set WHERE split <> 'validation' AND PTS >= 40"""

DISTINCT_COUNTS_SQL = _WS + """
SELECT CAST(count(DISTINCT SEASON) + max(CASE WHEN SEASON IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS seasons,
       CAST(count(DISTINCT HOME_TEAM_ID) + max(CASE WHEN HOME_TEAM_ID IS NULL THEN 1 ELSE 0 END) AS BIGINT)
         AS home_teams
FROM working_set WHERE split <> 'validation'"""

TEST_TRAIN_GAME_OVERLAP_SQL = _WS + """
SELECT CAST(count(*) AS BIGINT) AS test_rows,
       CAST(count(*) FILTER (WHERE GAME_ID IN (SELECT GAME_ID FROM working_set WHERE split = 'train')) AS BIGINT)
         AS overlap_rows,
       CAST(count(DISTINCT GAME_ID) FILTER (WHERE GAME_ID IN (SELECT GAME_ID FROM working_set WHERE split = 'train'))
         AS BIGINT) AS overlap_games
FROM working_set WHERE split = 'test'"""

# One branch per profiled measure and side over the training rows.
SIDE_PROFILE_SQL = _WS + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{m}' AS measure, '{side}' AS side, avg(CAST({m}_{side} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({m}_{side} AS DOUBLE)) AS sd FROM working_set WHERE split = 'train'"
    for m in PROFILED_MEASURES for side in ("home", "away"))

HOT_SHOOTING_SQL = _WS + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{m}' AS measure, {m} AS rate, GAME_DATE_EST, HOME_TEAM_WINS FROM working_set "
    f"WHERE split <> 'validation' AND {m} > 0.5 AND {m} <> 1 AND NOT isnan({m})"
    for m in ("FG3_PCT", "FT_PCT"))
