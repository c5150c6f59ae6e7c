"""Physical plans of the main jobs: no Python on the row path, pruned and filtered scans."""

from __future__ import annotations

import pytest

from effectlab.plans import effects_report, preparation, profiles
from effectlab.plans.working_set import label_rows, stored_joined_rows
from effectlab.session import Workspace


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [effects_report.effects_ladder, effects_report.penalty_sweep,
                                 effects_report.effects_predict, profiles.side_profile])
def test_no_python_functions_on_rows(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert marker not in plan


def test_player_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(preparation.detail_join(spark, sf001))
    assert "PLAYER_NAME" not in plan and "COMMENT" not in plan


def test_profile_filters_reach_the_scan(spark, sf001):
    plan = _plan(profiles.high_scorers(spark, sf001))
    assert "PTS#" in plan and "DataFilters: [isnotnull(PTS" in plan


def test_labelling_moves_no_holdout_rows(spark, sf001):
    joined = stored_joined_rows(spark, sf001)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Small enough for the table of teams and too small for the joined rows, as on large tables.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "5000")
    try:
        plan = _plan(label_rows(joined, Workspace.fresh(spark, "label-test")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_labelling_reads_the_joined_rows_once(spark, sf001):
    plan = _plan(label_rows(stored_joined_rows(spark, sf001), Workspace.fresh(spark, "label-test")))
    assert plan.count("FileScan parquet [row_key#") == 1
