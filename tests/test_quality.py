"""Upserting game reports and the data-quality reports, on small rows built here."""

from __future__ import annotations

from effectlab.operators.quality import box_score_mismatches
from effectlab.operators.quality import duplicate_report, latest_report, orphans
from effectlab.plans.quality import GameTable
from effectlab.session import Workspace

SCHEMA = "GAME_ID long, GAME_DATE_EST date, GAME_STATUS_TEXT string, PTS_home long"


def _rows(spark, rows):
    import datetime
    return spark.createDataFrame([(g, datetime.date(2010, 1, d), s, p) for g, d, s, p in rows], SCHEMA)


# Made-up reports: a postponed row later replaced by a final one, a repeat, a padded status.
BATCH_A = [(1, 5, "PPD", None), (2, 3, "Final", 99), (3, 4, " final ", 101)]
BATCH_B = [(1, 9, "Final", 110), (2, 3, "Final", 99), (4, 2, "PPD", None), (4, 6, "PPD", None)]


def _expected():
    return {1: ("Final", 110), 2: ("Final", 99), 3: (" final ", 101), 4: ("PPD", None)}


def _as_dict(df):
    return {r["GAME_ID"]: (r["GAME_STATUS_TEXT"], r["PTS_home"]) for r in df.collect()}


def test_final_beats_postponed_then_latest_date(spark):
    out = latest_report(_rows(spark, BATCH_A + BATCH_B))
    assert _as_dict(out) == _expected()
    assert out.where("GAME_ID = 4").first()["GAME_DATE_EST"].day == 6


def test_merging_in_any_order_or_twice_gives_the_same_table(spark):
    one = GameTable(Workspace.fresh(spark, "test-latest"))
    one.merge(_rows(spark, BATCH_A))
    one.merge(_rows(spark, BATCH_B))
    twice = one.merge(_rows(spark, BATCH_B))
    other = GameTable(Workspace.fresh(spark, "test-latest"))
    other.merge(_rows(spark, BATCH_B))
    reversed_order = other.merge(_rows(spark, BATCH_A))
    assert _as_dict(twice) == _expected() == _as_dict(reversed_order)
    assert sorted(twice.collect()) == sorted(reversed_order.collect())


def test_duplicates_and_orphans(spark):
    games = _rows(spark, BATCH_A + BATCH_B)
    dups = {r["GAME_ID"] for r in duplicate_report(games).collect()}
    assert dups == {1, 2, 4}
    details = spark.createDataFrame([(1, 7), (9, 8)], "GAME_ID long, PLAYER_ID long")
    assert [r["GAME_ID"] for r in orphans(details, games).collect()] == [9]


def test_box_scores_count_lines_that_differ_in_other_columns(spark):
    games = spark.createDataFrame([(1, "Final", 10, 20, 12, 5, 0, 0, 0, 0)], """GAME_ID long, GAME_STATUS_TEXT string, HOME_TEAM_ID long,
        VISITOR_TEAM_ID long, PTS_home long, PTS_away long, AST_home long, AST_away long, REB_home long, REB_away long""")
    line = (1, 10, 7, 4, 0, 0)
    # The same points three times, once with a null that moved to the next column, and one exact repeat.
    details = spark.createDataFrame([(*line, 3, None), (*line, None, 3), (*line, 3, 3), (*line, 3, 3), (1, 20, 8, 5, 0, 0, 1, 1)],
                                    "GAME_ID long, TEAM_ID long, PLAYER_ID long, PTS long, AST long, REB long, STL long, BLK long")
    assert box_score_mismatches(games, details).count() == 0
    plan = box_score_mismatches(games, details)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [GAME_ID" in plan and not any("STL" in x for x in plan.splitlines() if "Aggregate" in x)
