"""Tables that grow: season-by-season labels and rolling years, against plain loops."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from effectlab.operators.prepare import prepare_games
from effectlab.plans.growth import grow, grow_working_set
from effectlab.plans.working_set import label_rows, stored_joined_rows
from effectlab.session import Workspace, complete_tables


def _rows(df) -> Counter:
    return Counter(tuple(r) for r in df.select("row_key", "SEASON", "PTS_spread", "split").collect())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_later_and_repeated_seasons_change_no_label(spark, folder, request):
    folder = request.getfixturevalue(folder)
    joined = stored_joined_rows(spark, folder)
    cut = sorted(r.SEASON for r in joined.select("SEASON").distinct().collect())[-1]
    store = Workspace.fresh(spark, "grow-test")
    early = _rows(grow(store, joined.where(F.col("SEASON") < cut)))
    # Seasons that arrive again, even with other rows, are skipped.
    late = grow(store, joined.where(F.col("SEASON") == cut).unionByName(joined.where(F.col("SEASON") < cut).limit(5)))
    assert _rows(late.where(F.col("SEASON") < cut)) == early
    assert _rows(late) == _rows(grow_working_set(spark, folder)) and late.count() == joined.count()


def test_labels_equal_a_loop_over_the_seasons(spark, sf001):
    joined = stored_joined_rows(spark, sf001)
    labelled = grow_working_set(spark, sf001)
    home, away = set(), set()
    teams = {r.GAME_ID: (r.HOME_TEAM_ID, r.VISITOR_TEAM_ID) for r in joined.select("GAME_ID", "HOME_TEAM_ID", "VISITOR_TEAM_ID").collect()}
    for season in sorted(r.SEASON for r in joined.select("SEASON").distinct().collect())[:3]:
        own = label_rows(joined.where(F.col("SEASON") == season), Workspace.fresh(spark, "season-test")).collect()
        rest = [teams[r.GAME_ID] for r in own if r.split in ("train", "test")]
        home, away = home | {h for h, _ in rest}, away | {a for _, a in rest}
        want = Counter((r.row_key, r.split if r.split in ("train", "test") else "validation" if
                        teams[r.GAME_ID][0] in home and teams[r.GAME_ID][1] in away else "returned") for r in own)
        assert Counter((r.row_key, r.split) for r in labelled.where(F.col("SEASON") == season).collect()) == want


def test_seasons_that_arrive_together_are_stored_together(spark, sf001):
    store = Workspace.fresh(spark, "together-test")
    grow(store, stored_joined_rows(spark, sf001))
    assert len(complete_tables(spark, store.path("rows"))) == 1


def test_growing_from_nothing(spark, sf001):
    assert grow(Workspace.fresh(spark, "grow-none"), stored_joined_rows(spark, sf001).limit(0)).count() == 0
