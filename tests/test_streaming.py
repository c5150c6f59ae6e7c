"""Streaming jobs: stop and restart on the same checkpoint, compared with the batch result."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from effectlab.operators.prepare import prepare_games
from effectlab.session import checkpoint_root
from effectlab.sources.schemas import GAMES
from effectlab.streaming.games_stream import stream_complete_games, stream_season_home_wins


def _game(gid, season, status, wins, pts_home=100):
    # Made-up reports; None stands for a missing box score.
    box = None if wins is None else pts_home
    values = {
        "GAME_ID": gid, "GAME_DATE_EST": None, "GAME_STATUS_TEXT": status, "HOME_TEAM_ID": 1,
        "VISITOR_TEAM_ID": 2, "SEASON": season, "TEAM_ID_home": 1, "PTS_home": box, "FG_PCT_home": 0.5,
        "FT_PCT_home": 0.8, "FG3_PCT_home": 0.3, "AST_home": 20, "REB_home": 40, "TEAM_ID_away": 2,
        "PTS_away": None if wins is None else 95, "FG_PCT_away": 0.45, "FT_PCT_away": 0.7,
        "FG3_PCT_away": 0.35, "AST_away": 18, "REB_away": 41, "HOME_TEAM_WINS": wins,
    }
    return tuple(values[f.name] for f in GAMES.fields)


BATCH_ONE = [_game(1, 2010, "Final", 1), _game(2, 2010, "PPD", None), _game(3, 2011, "Final", 0)]
BATCH_TWO = [_game(1, 2010, "Final", 1), _game(2, 2010, "Final", 0), _game(4, 2011, "Final", 1),
             _game(5, 2011, "Final", None)]


def _folders(spark):
    base = f"{checkpoint_root(spark)}/test-stream-{uuid.uuid4().hex[:8]}"
    return f"{base}/in", f"{base}/table", f"{base}/checkpoint"


def test_complete_games_survive_a_restart(spark):
    source, table, checkpoint = _folders(spark)
    spark.createDataFrame(BATCH_ONE, GAMES).write.mode("append").parquet(source)
    stream_complete_games(spark, source, table, checkpoint)
    spark.createDataFrame(BATCH_TWO, GAMES).write.mode("append").parquet(source)
    stream_complete_games(spark, source, table, checkpoint)
    out = stream_complete_games(spark, source, table, checkpoint)  # nothing new: nothing added
    want = prepare_games(spark.createDataFrame(BATCH_ONE + BATCH_TWO, GAMES))
    assert sorted(out.collect()) == sorted(want.collect())


def test_season_counts_count_each_game_once(spark):
    source, table, checkpoint = _folders(spark)
    spark.createDataFrame(BATCH_ONE, GAMES).write.mode("append").parquet(source)
    stream_season_home_wins(spark, source, table, checkpoint)
    spark.createDataFrame(BATCH_TWO, GAMES).write.mode("append").parquet(source)
    out = stream_season_home_wins(spark, source, table, checkpoint)
    got = {r["SEASON"]: (r["games"], r["home_wins"]) for r in out.collect()}
    assert got == {2010: (2, 1), 2011: (2, 1)}
