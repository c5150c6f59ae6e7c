"""Pre-game facts, season forecasts and situations against plain loops over the same games."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from effectlab.plans import forecasts
from effectlab.sources.readers import read_source


def plain_features(games, ranking):
    """What each team's past says, game by game in order."""
    past, out = defaultdict(list), {}
    standings = defaultdict(dict)
    for r in ranking:
        known = standings[r.TEAM_ID, r.SEASON_ID - 20000]
        known[r.STANDINGSDATE] = max((x for x in (known.get(r.STANDINGSDATE), r.W_PCT) if x is not None), default=None)
    for g in sorted(games, key=lambda g: (g.GAME_DATE_EST, g.GAME_ID)):
        facts = []
        for team, sign in ((g.HOME_TEAM_ID, 1), (g.VISITOR_TEAM_ID, -1)):
            own = past[g.SEASON, team]
            run = 0
            while run < len(own) and own[-1 - run][1] == own[-1][1]:
                run += 1
            trip = 0
            while trip < len(own) and not own[-1 - trip][2]:
                trip += 1
            dates = [d for d in standings[team, g.SEASON] if d < g.GAME_DATE_EST]
            facts.append((sum(x[0] for x in own) / len(own) if own else None, run * (1 if own and own[-1][1] else -1),
                          (g.GAME_DATE_EST - own[-1][3]).days if own else None, trip + 1,
                          standings[team, g.SEASON][max(dates)] if dates else None))
        for team, sign in ((g.HOME_TEAM_ID, 1), (g.VISITOR_TEAM_ID, -1)):
            past[g.SEASON, team].append((sign * g.PTS_spread, (g.HOME_TEAM_WINS == 1) == (sign == 1), sign == 1, g.GAME_DATE_EST))
        h, a = facts
        out[g.GAME_ID] = (h[0], a[0], h[1], a[1], h[2], a[2], a[3], h[4], a[4])
    return out


@pytest.fixture(scope="module", params=["sf001", "odd"])
def played(request, spark):
    folder = request.getfixturevalue(request.param)
    return folder, forecasts.pregame_features(spark, folder).toPandas().astype(object)


def test_forecasts_equal_least_squares_on_earlier_seasons(spark, played):
    folder, found = played
    rows = found.copy()
    margins = rows[["home_margin", "away_margin"]].astype(float).fillna(0)
    design = np.column_stack([np.ones(len(rows)), margins["home_margin"] - margins["away_margin"],
                              (rows["home_streak"] - rows["away_streak"]).astype(float), rows["away_trip"].astype(float)])
    y, season = rows["PTS_spread"].astype(float).to_numpy(), rows["SEASON"].astype(int).to_numpy()
    errors = {r.SEASON: r for r in forecasts.forecast_seasons(spark, folder).collect()}
    assert sorted(errors) == sorted(set(season))[1:]
    for s, row in errors.items():
        old, new = season < s, season == s
        beta = np.linalg.lstsq(design[old], y[old], rcond=None)[0]
        assert row.n == new.sum()
        assert row.mean_rmse == pytest.approx(np.sqrt(np.mean((y[new] - y[old].mean()) ** 2)))
        if np.linalg.matrix_rank(design[old]) == 4:
            assert row.rmse == pytest.approx(np.sqrt(np.mean((y[new] - design[new] @ beta) ** 2)))
        else:
            assert row.rmse == pytest.approx(row.mean_rmse)


def test_later_seasons_change_no_earlier_forecast(spark, sf001):
    features = forecasts.pregame_features(spark, sf001)
    errors = lambda rows: sorted(forecasts.forecast_errors(forecasts.forecast_games(rows)).where("SEASON < 2012").collect())
    changed = features.withColumn("PTS_spread", F.when(F.col("SEASON") < 2012, F.col("PTS_spread")).otherwise(7))
    for got, want in zip(errors(changed), errors(features), strict=True):
        assert got == pytest.approx(want)


def test_situations_add_up(spark, played):
    folder, found = played
    rows = forecasts.situational_effects(spark, folder).toPandas()
    streaks = rows[rows["situation"] == "streak"]
    assert streaks["n"].sum() == 2 * len(found)
    assert (streaks["n"] * streaks["win_rate"]).sum() == pytest.approx(len(found))
    assert (streaks["n"] * streaks["mean_margin"]).sum() == pytest.approx(0, abs=1e-6)
    trips = rows[rows["situation"] == "road_trip"].set_index("value")
    own = found[found["away_trip"] == 2]
    assert trips.loc[2, "n"] == len(own) and trips.loc[2, "mean_margin"] == pytest.approx(-own["PTS_spread"].astype(float).mean())
    capacity = {r.TEAM_ID: r.ARENACAPACITY for r in read_source(spark, folder, "teams").collect()}
    homes = found["HOME_TEAM_ID"].map(capacity.get).dropna()
    assert rows[rows["situation"] == "arena_capacity"].set_index("value")["n"].to_dict() == homes.astype(int).value_counts().to_dict()
