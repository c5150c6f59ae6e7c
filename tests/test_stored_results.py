"""Stored tables: fingerprints follow every file, results stay readable, stopped merges can be repeated."""

from __future__ import annotations

import os

import pytest

from effectlab.operators.quality import box_score_mismatches, latest_report
from effectlab.operators.regression import glm_gaussian, least_squares
from effectlab.plans.effects_report import tune_and_validate
from effectlab.plans.quality import GameTable
from effectlab.session import Workspace, complete_tables, file_signature


def test_signature_changes_with_a_file_below_a_subfolder(spark, tmp_path):
    inner = tmp_path / "a" / "b"
    inner.mkdir(parents=True)
    (inner / "x").write_text("one")
    before = file_signature(spark, str(tmp_path))
    (inner / "x").write_text("two")
    os.utime(inner / "x", (1, 1))
    assert file_signature(spark, str(tmp_path)) != before


def test_a_second_run_leaves_the_first_result_readable(spark, sf001):
    first, second = tune_and_validate(spark, sf001), tune_and_validate(spark, sf001)
    assert sorted(first.collect()) == sorted(second.collect())


def _reports(spark, rows):
    return spark.createDataFrame(rows, "GAME_ID long, GAME_STATUS_TEXT string, day string").selectExpr(
        "GAME_ID", "GAME_STATUS_TEXT", "cast(day as date) as GAME_DATE_EST")


def test_a_merge_that_stops_before_its_table_is_written_can_be_repeated(spark, monkeypatch):
    table = GameTable(Workspace.fresh(spark, "merge-test"))
    old = _reports(spark, [(1, "PPD", "2020-01-01"), (2, "Final", "2020-01-02")])
    new = _reports(spark, [(1, "Final", "2020-01-03")])
    assert table.merge(old.limit(0)).count() == 0
    table.merge(old)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(table.ws, "write", stop)
        table.merge(new)
    assert {r.GAME_ID: r.GAME_STATUS_TEXT for r in table.read(old.schema).collect()} == {1: "PPD", 2: "Final"}
    assert {r.GAME_ID: r.GAME_STATUS_TEXT for r in table.merge(new).collect()} == {1: "Final", 2: "Final"}


def test_every_merge_leaves_one_plain_table(spark):
    table = GameTable(Workspace.fresh(spark, "plain-test"))
    for day in ("2020-01-01", "2020-01-02"):
        table.merge(_reports(spark, [(1, "PPD", day), (2, "Final", day)]))
    versions = complete_tables(spark, table.ws.path(table.name))
    assert [table.ws.read(f"{table.name}/{v}").count() for v in versions] == [2, 2]


def test_status_is_compared_without_white_space_around_it(spark):
    rows = _reports(spark, [(1, "Final\t", "2020-01-01"), (1, "PPD", "2020-01-05")])
    assert latest_report(rows).first().GAME_STATUS_TEXT == "Final\t"


def test_glm_has_no_estimate_where_least_squares_has_none(spark):
    rows = spark.createDataFrame([(1.0, 2.0, 3.0), (2.0, 4.0, 5.0), (3.0, 6.0, 9.0)], "a double, b double, y double")
    assert least_squares(rows, ["a", "b"], "y") is None
    assert glm_gaussian(rows, ["a", "b"], "y") is None


def test_games_with_two_different_final_reports_are_skipped(spark):
    line = ", ".join(f"{m}_{s} long" for m in ("PTS", "AST", "REB") for s in ("home", "away"))
    schema = f"GAME_ID long, GAME_STATUS_TEXT string, HOME_TEAM_ID long, VISITOR_TEAM_ID long, FG_PCT_home double, {line}"
    games = spark.createDataFrame([(1, "Final", 10, 20, 0.5, 9, 0, 0, 0, 0, 0), (1, "Final", 10, 20, 0.6, 9, 0, 0, 0, 0, 0),
                                   (2, "Final", 10, 20, 0.5, 9, 0, 0, 0, 0, 0)], schema)
    players = spark.createDataFrame([(1, 10, 5, 0, 0), (2, 10, 5, 0, 0)],
                                    "GAME_ID long, TEAM_ID long, PTS long, AST long, REB long")
    found = box_score_mismatches(games, players).collect()
    assert [(r.GAME_ID, r.side, r.measure, r.team_value, r.player_sum) for r in found] == [(2, "home", "PTS", 9, 5)]
