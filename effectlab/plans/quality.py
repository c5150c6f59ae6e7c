"""Quality checks of the source tables, with quarantine tables and upserts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from effectlab.operators.quality import box_score_mismatches, duplicate_report, latest_report, orphans, split_valid
from effectlab.session import Workspace, complete_tables
from effectlab.sources.readers import read_source


def validate_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games rows that break a basic rule, with the first rule broken.

    Failing rows go to a quarantine table and passing rows to a clean one,
    each written once.
    """
    ws = Workspace.fresh(spark, "validate-games")
    passed, failed = split_valid(read_source(spark, data_dir, "games"))
    ws.write(passed, "games_clean")
    quarantine = ws.write(failed, "games_quarantine")
    return quarantine.select("GAME_ID", "GAME_STATUS_TEXT", "reason")


def duplicate_games_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game ids reported more than once, with row and version counts and their statuses."""
    return duplicate_report(read_source(spark, data_dir, "games"))


def orphan_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player rows whose game id is in no games row; written to a quarantine table."""
    ws = Workspace.fresh(spark, "orphan-details")
    found = orphans(read_source(spark, data_dir, "games_details"), read_source(spark, data_dir, "games"))
    return ws.write(found, "details_quarantine").select("GAME_ID", "TEAM_ID", "PLAYER_ID")


def detail_box_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game sides where player points, assists or rebounds do not add up to the team line."""
    return box_score_mismatches(read_source(spark, data_dir, "games"),
                                read_source(spark, data_dir, "games_details"))


class GameTable:
    """A stored table with one row per game id, updated by merging batches.

    A merge writes the whole table anew, in a folder of its own.  The newest
    complete one counts, so a merge that stops at any point changes nothing and
    can be repeated.  One writer at a time is assumed.
    """

    def __init__(self, workspace: Workspace, name: str = "latest_games"):
        self.ws = workspace
        self.name = name

    def _versions(self) -> list[str]:
        return complete_tables(self.ws.spark, self.ws.path(self.name))

    def read(self, schema: StructType) -> DataFrame:
        versions = self._versions()
        if not versions:
            return self.ws.spark.createDataFrame([], schema)
        return self.ws.spark.read.schema(schema).parquet(self.ws.path(f"{self.name}/{versions[-1]}"))

    def merge(self, batch: DataFrame) -> DataFrame:
        versions = self._versions()
        turn = int(versions[-1].split("-")[0]) + 1 if versions else 1
        self.ws.write(latest_report(self.read(batch.schema).unionByName(batch)),
                      f"{self.name}/{turn:08d}-{uuid.uuid4().hex[:12]}")
        return self.read(batch.schema)


def latest_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """The games table merged into a one-row-per-game table (final reports win)."""
    table = GameTable(Workspace.fresh(spark, "latest-games"))
    return table.merge(read_source(spark, data_dir, "games"))


# DuckDB statement of the orphan report; the tests compare it with the job above.
ORPHAN_DETAILS_SQL = """
SELECT d.GAME_ID, d.TEAM_ID, d.PLAYER_ID FROM games_details d
WHERE NOT EXISTS (SELECT 1 FROM games g WHERE g.GAME_ID = d.GAME_ID)"""
