"""Season records of players from the lines of their games."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from effectlab.operators.history import settled_games
from effectlab.session import Workspace
from effectlab.sources.readers import read_source

LINE = ("GAME_ID", "TEAM_ID", "PLAYER_ID", "MIN", "FGM", "FGA", "FG3M", "FG3A", "FTM", "FTA", "PTS")
SHOTS = {"fg_pct": ("FGM", "FGA"), "fg3_pct": ("FG3M", "FG3A"), "ft_pct": ("FTM", "FTA")}
MANY_POINTS = 40


def seconds_played(minutes: str) -> Column:
    """Seconds of a playing time such as ``12:05``, ``12.083333:05`` or ``12``; the part before the colon counts whole minutes."""
    parts = F.split(F.trim(minutes), ":")
    whole, rest = F.floor(parts[0].try_cast("double")), F.try_element_at(parts, F.lit(2)).try_cast("long")
    return F.coalesce(60 * whole, F.lit(0)) + F.coalesce(rest, F.lit(0))


def season_records(games: DataFrame, details: DataFrame, work: Workspace) -> DataFrame:
    """Games, wins, time, points and shooting of every player and season.

    ``games`` are settled games.  Equal lines count once.  Where a player still has
    several lines in a game, none counts; they are stored as ``quarantine``.
    """
    games = games.where("HOME_TEAM_ID <> VISITOR_TEAM_ID").select("GAME_ID", "SEASON", "HOME_TEAM_ID", "VISITOR_TEAM_ID", "HOME_TEAM_WINS")
    lines = (details.where("PTS is not null").select(*LINE).join(games, "GAME_ID")
             .where("TEAM_ID = HOME_TEAM_ID or TEAM_ID = VISITOR_TEAM_ID"))
    # A set holds the different versions of one player's line in one game.
    versions = work.write(lines.groupBy("GAME_ID", "PLAYER_ID").agg(F.collect_set(F.struct(*lines.columns)).alias("lines")), "lines")
    work.write(versions.where(F.size("lines") > 1).select(F.explode("lines").alias("line")).select("line.*"), "quarantine")
    counted = versions.where(F.size("lines") == 1).select(F.col("lines")[0].alias("line")).select("line.*")
    won = (F.col("TEAM_ID") == F.col("HOME_TEAM_ID")) == (F.col("HOME_TEAM_WINS") == 1)

    def rate(made: str, tried: str) -> Column:
        both = F.col(made).isNotNull() & F.col(tried).isNotNull()
        attempts = F.sum(F.when(both, F.col(tried)))
        return F.when(attempts > 0, F.sum(F.when(both, F.col(made))) / attempts)

    return counted.groupBy("PLAYER_ID", "SEASON").agg(
        F.count("*").alias("games"), F.count_if(won).alias("wins"), F.sum(seconds_played("MIN")).cast("long").alias("seconds"),
        F.sum("PTS").alias("points"), F.count_if(F.col("PTS") >= MANY_POINTS).alias("forty_games"),
        *(rate(*shots).alias(name) for name, shots in SHOTS.items()))


def player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season record of every player."""
    return season_records(settled_games(read_source(spark, data_dir, "games")), read_source(spark, data_dir, "games_details"),
                          Workspace.fresh(spark, "player-seasons"))


# The same records stated in SQL over the source tables (DuckDB).
PLAYER_SEASONS_SQL = """
WITH complete AS (
  SELECT DISTINCT g.* FROM games g
  WHERE NOT EXISTS (SELECT 1 FROM (SELECT unnest([
    g.PTS_home, g.PTS_away, g.AST_home, g.AST_away, g.REB_home, g.REB_away, g.HOME_TEAM_WINS,
    g.FG_PCT_home, g.FG_PCT_away, g.FT_PCT_home, g.FT_PCT_away, g.FG3_PCT_home, g.FG3_PCT_away]) AS v) WHERE v IS NULL OR isnan(v))
), settled AS (
  SELECT * FROM complete WHERE HOME_TEAM_ID <> VISITOR_TEAM_ID
    AND GAME_ID IN (SELECT GAME_ID FROM complete GROUP BY GAME_ID HAVING count(*) = 1)
), lines AS (
  SELECT DISTINCT d.GAME_ID, d.TEAM_ID, d.PLAYER_ID, d.MIN, d.FGM, d.FGA, d.FG3M, d.FG3A, d.FTM, d.FTA, d.PTS,
    s.SEASON, (d.TEAM_ID = s.HOME_TEAM_ID) = (s.HOME_TEAM_WINS = 1) AS won
  FROM games_details d JOIN settled s USING (GAME_ID)
  WHERE d.PTS IS NOT NULL AND d.TEAM_ID IN (s.HOME_TEAM_ID, s.VISITOR_TEAM_ID)
), single AS (
  SELECT *, count(*) OVER (PARTITION BY GAME_ID, PLAYER_ID) AS versions FROM lines
)
SELECT PLAYER_ID, SEASON, count(*) AS games, count(*) FILTER (WHERE won) AS wins,
  CAST(sum(coalesce(60 * floor(CAST(split_part(MIN, ':', 1) AS DOUBLE)), 0)
    + coalesce(TRY_CAST(nullif(split_part(MIN, ':', 2), '') AS BIGINT), 0)) AS BIGINT) AS seconds,
  CAST(sum(PTS) AS BIGINT) AS points, count(*) FILTER (WHERE PTS >= 40) AS forty_games,
  sum(FGM) FILTER (WHERE FGA IS NOT NULL) / nullif(sum(FGA) FILTER (WHERE FGM IS NOT NULL), 0) AS fg_pct,
  sum(FG3M) FILTER (WHERE FG3A IS NOT NULL) / nullif(sum(FG3A) FILTER (WHERE FG3M IS NOT NULL), 0) AS fg3_pct,
  sum(FTM) FILTER (WHERE FTA IS NOT NULL) / nullif(sum(FTA) FILTER (WHERE FTM IS NOT NULL), 0) AS ft_pct
FROM single WHERE versions = 1 GROUP BY PLAYER_ID, SEASON"""
