"""The steps of the working-set split, each as its own result.

These expose the intermediate labels of :mod:`effectlab.plans.working_set`:
the outer stratified holdout, the nested three-way labels, the coverage
test on the holdout and the rows it rejects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effectlab.operators.prepare import prepare_games
from effectlab.operators.split import (coverage_labels, nested_split, null_safe_anti_join, semi_join_coverage,
                                       stratified_holdout)
from effectlab.plans.working_set import (COVERAGE_KEYS, HOLDOUT_SHARE, ROW_KEY, SEED, TARGET, WORKING_SET_COLUMNS,
                                         build_working_set)
from effectlab.session import Workspace
from effectlab.sources.readers import read_source

# Working-set columns without the split label: what "all columns" means
# when holdout rows are matched against the rows the coverage test kept.
ROW_COLUMNS = tuple(c for c in WORKING_SET_COLUMNS if c != "split")


def _sets(ws) -> DataFrame:
    """Working-set rows with the three-way label: holdout, test or train."""
    return ws.rows.withColumn(
        "set", F.when(F.col("split").isin("validation", "returned"), "holdout").otherwise(F.col("split")))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer stratified holdout of the joined rows: stratum and held-out flag per row."""
    ws = build_working_set(spark, data_dir)
    joined = ws.workspace.read("joined")
    return (stratified_holdout(joined, TARGET, ROW_KEY, HOLDOUT_SHARE, SEED, "outer")
            .select(ROW_KEY, "stratum", "held_out"))


def three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested split labels: holdout, then test and train from the rest."""
    return _sets(build_working_set(spark, data_dir)).select(ROW_KEY, "set")


def coverage_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final labels: holdout rows with a team unseen in the rest become returned."""
    return build_working_set(spark, data_dir).rows.select(ROW_KEY, "split")


def _holdout_and_rest(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    sets = _sets(build_working_set(spark, data_dir))
    holdout = sets.where(F.col("set") == "holdout").select(*ROW_COLUMNS)
    rest = sets.where(F.col("set") != "holdout").select(*ROW_COLUMNS)
    return holdout, rest


def coverage_semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout rows whose home team and, separately, visiting team occur in the rest."""
    holdout, rest = _holdout_and_rest(spark, data_dir)
    return semi_join_coverage(holdout, rest, COVERAGE_KEYS).select(ROW_KEY, "HOME_TEAM_ID", "VISITOR_TEAM_ID")


def rejected_rows(holdout: DataFrame, rest: DataFrame) -> DataFrame:
    kept = semi_join_coverage(holdout, rest, COVERAGE_KEYS)
    return null_safe_anti_join(holdout, kept)


def rejected_anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout rows equal in no column-by-column way (nulls equal) to a kept row."""
    holdout, rest = _holdout_and_rest(spark, data_dir)
    return rejected_rows(holdout, rest).select(ROW_KEY, "HOME_TEAM_ID", "VISITOR_TEAM_ID")


def return_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """The working pool: the rest of the rows plus the rejected holdout rows."""
    holdout, rest = _holdout_and_rest(spark, data_dir)
    back = rejected_rows(holdout, rest)
    return (rest.select(ROW_KEY, F.lit("pool").alias("origin"))
            .unionByName(back.select(ROW_KEY, F.lit("returned").alias("origin"))))


def game_level_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same nested split and coverage repair applied to complete games, one row per game row."""
    ws = Workspace.fresh(spark, "game-split")
    games = ws.write(prepare_games(read_source(spark, data_dir, "games"))
                     .withColumn(ROW_KEY, F.concat(F.col("GAME_ID").cast("string"), F.lit(":none"))), "games")
    sets = nested_split(games, TARGET, ROW_KEY, HOLDOUT_SHARE, HOLDOUT_SHARE, SEED, materialize=ws.write)
    return coverage_labels(sets, COVERAGE_KEYS).select(ROW_KEY, "GAME_ID", "split")


def build_working_set_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled working set, written once and returned with its published columns."""
    return build_working_set(spark, data_dir).published
