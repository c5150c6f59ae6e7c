"""A labelled working set that grows season by season and never changes a label already given.

Each season is split by itself.  Seasons that arrive together are split in the same passes
over the rows and stored in one folder.  A season that is already stored is skipped, so a
stopped job goes on after the last folder it finished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effectlab.operators.split import coverage_labels, nested_split
from effectlab.plans.working_set import COVERAGE_KEYS, HOLDOUT_SHARE, ROW_KEY, SEED, TARGET, source_signature, stored_joined_rows
from effectlab.session import Workspace, complete_tables

TEAM_COLUMNS = ("HOME_TEAM_ID", "VISITOR_TEAM_ID")


def grow(store: Workspace, joined: DataFrame, seed: int = SEED, p: float = HOLDOUT_SHARE) -> DataFrame:
    """Add the seasons of ``joined`` that ``store`` lacks and return all stored rows.

    A season's rows get the nested stratified split.  A holdout row is ``validation`` if its
    home team played at home, and its visitor away, among the train and test rows of this or
    an earlier season; else it is ``returned``, for good.
    """
    read, done = store.spark.read.parquet, complete_tables(store.spark, store.path("rows"))
    new = joined
    if done:
        stored = read(*(store.path(f"rows/{n}") for n in done)).select("SEASON").distinct().collect()  # one value per season
        new = joined.where(~F.col("SEASON").isin([r.SEASON for r in stored]))
    if not new.isEmpty():
        name = f"arrival-{len(done):06d}"
        steps = Workspace(store.spark, store.path(f"steps/{name}"))
        sets = nested_split(new, TARGET, ROW_KEY, p, p, seed, materialize=steps.write, group="SEASON")
        store.write(sets.where("set <> 'holdout'").select("SEASON", *TEAM_COLUMNS).distinct(), f"teams/{name}")
        done.append(name)
        teams = read(*(store.path(f"teams/{n}") for n in done))
        store.write(coverage_labels(sets, COVERAGE_KEYS, rest=teams, since="SEASON").drop("set"), f"rows/{name}")
    return read(*(store.path(f"rows/{n}") for n in done)) if done else joined.withColumn("split", F.lit(None).cast("string"))


def grow_working_set(spark: SparkSession, data_dir: str, store: Workspace | None = None) -> DataFrame:
    """The joined rows labelled season by season.

    Pass the ``store`` of an earlier run to extend it; without one, runs on the same source files share a store.
    """
    store = store or Workspace.stable(spark, "grown-set", SEED, HOLDOUT_SHARE, *source_signature(spark, data_dir))
    return grow(store, stored_joined_rows(spark, data_dir)).select(ROW_KEY, "SEASON", "GAME_ID", TARGET, "split")
