"""Loading, auditing and preparing the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effectlab.operators.prepare import (detail_join as join_details, drop_incomplete as drop_rows_with_missing,
                                         null_audit as audit_nulls, null_counts as count_nulls,
                                         paired_spreads as spreads_of, prepare_games as complete_games)
from effectlab.plans.working_set import WORKING_SET_CTES
from effectlab.session import Workspace
from effectlab.sources.readers import read_source
from effectlab.sources.schemas import SOURCES


def load_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the five tables with their declared schemas, store them typed, and count rows.

    A missing or mistyped column raises :class:`SchemaMismatch` before any
    data is read.  The counts come from the stored copies.
    """
    ws = Workspace.fresh(spark, "sources")
    counts = None
    for name in SOURCES:
        stored = ws.write(read_source(spark, data_dir, name), name)
        part = stored.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"))
        counts = part if counts is None else counts.unionByName(part)
    return counts


def paired_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home-minus-away spreads of the six measures for every games row."""
    return spreads_of(read_source(spark, data_dir, "games"))


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every missing value of the games table as (column, game id, status, occurrences)."""
    return audit_nulls(read_source(spark, data_dir, "games"))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the games and player tables."""
    return (count_nulls(read_source(spark, data_dir, "games"), "games")
            .unionByName(count_nulls(read_source(spark, data_dir, "games_details"), "games_details")))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games rows with no missing value in any column."""
    return drop_rows_with_missing(read_source(spark, data_dir, "games"))


def prepare_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete games rows with spreads, written as the complete-games table."""
    ws = Workspace.fresh(spark, "complete-games")
    return ws.write(complete_games(read_source(spark, data_dir, "games")), "complete_games")


def detail_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete games left-joined to their player rows."""
    joined = join_details(complete_games(read_source(spark, data_dir, "games")),
                          read_source(spark, data_dir, "games_details"))
    return joined.select("GAME_ID", "PTS_spread", "HOME_TEAM_WINS", "PLAYER_ID", "TEAM_ID", "PTS",
                         "FG3_PCT", "FT_PCT")


# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements of the same results; the tests compare them with the jobs above.

PAIRED_SPREADS_SQL = """
SELECT GAME_ID, HOME_TEAM_WINS, PTS_home - PTS_away AS PTS_spread, FG_PCT_home - FG_PCT_away AS FG_PCT_spread,
       FT_PCT_home - FT_PCT_away AS FT_PCT_spread, FG3_PCT_home - FG3_PCT_away AS FG3_PCT_spread,
       AST_home - AST_away AS AST_spread, REB_home - REB_away AS REB_spread
FROM games"""

DROP_INCOMPLETE_SQL = "WITH " + WORKING_SET_CTES + """
SELECT * EXCLUDE (PTS_spread, FG_PCT_spread, FT_PCT_spread, FG3_PCT_spread, AST_spread, REB_spread)
FROM complete"""

DETAIL_JOIN_SQL = "WITH " + WORKING_SET_CTES + """
SELECT c.GAME_ID, c.PTS_spread, c.HOME_TEAM_WINS, d.PLAYER_ID, d.TEAM_ID, d.PTS, d.FG3_PCT, d.FT_PCT
FROM complete c LEFT JOIN games_details d ON c.GAME_ID = d.GAME_ID"""


def _missing_sql(name: str, dtype) -> str:
    test = f"{name} IS NULL"
    if dtype.typeName() == "double":
        test += f" OR isnan({name})"
    return test


# One branch per games column: rows where that column is missing, grouped by row identity.
NULL_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, GAME_ID, GAME_STATUS_TEXT, CAST(count(*) AS BIGINT) AS occurrences "
    f"FROM games WHERE {_missing_sql(f.name, f.dataType)} GROUP BY GAME_ID, GAME_STATUS_TEXT"
    for f in SOURCES["games"].fields)

# One branch per column of games and of games_details: missing values and the table's row count.
NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {_missing_sql(f.name, f.dataType)}) AS BIGINT) AS nulls, "
    f"CAST(count(*) AS BIGINT) AS rows FROM {table}"
    for table in ("games", "games_details") for f in SOURCES[table].fields)
