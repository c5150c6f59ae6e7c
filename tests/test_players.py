"""Season records of players against their SQL statement and hand-worked playing times."""

from __future__ import annotations

import pytest
from rowcompare import assert_same_rows
from effectlab.plans import players


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_season_records_equal_sql(spark, folder, request):
    folder = request.getfixturevalue(folder)
    assert_same_rows(players.player_seasons(spark, folder), players.PLAYER_SEASONS_SQL, folder)


def test_playing_times(spark):
    rows = spark.createDataFrame([("12:05", 725), ("12.083333:05", 725), ("12", 720), (None, 0), ("0:00", 0)], "MIN string, want int")
    assert all(r.got == r.want for r in rows.withColumn("got", players.seconds_played("MIN")).collect())
