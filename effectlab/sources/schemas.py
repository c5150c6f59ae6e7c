"""Declared schemas of the five source tables.

Column names keep the upper-case style of the source files.  Counts are
``bigint``, rates are ``double`` and dates are ``date``.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_D = T.DoubleType()
_S = T.StringType()
_DT = T.DateType()


def _schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


GAMES = _schema([
    ("GAME_ID", _L), ("GAME_DATE_EST", _DT), ("GAME_STATUS_TEXT", _S),
    ("HOME_TEAM_ID", _L), ("VISITOR_TEAM_ID", _L), ("SEASON", _L),
    ("TEAM_ID_home", _L), ("PTS_home", _L), ("FG_PCT_home", _D), ("FT_PCT_home", _D),
    ("FG3_PCT_home", _D), ("AST_home", _L), ("REB_home", _L),
    ("TEAM_ID_away", _L), ("PTS_away", _L), ("FG_PCT_away", _D), ("FT_PCT_away", _D),
    ("FG3_PCT_away", _D), ("AST_away", _L), ("REB_away", _L),
    ("HOME_TEAM_WINS", _L),
])

GAMES_DETAILS = _schema([
    ("GAME_ID", _L), ("TEAM_ID", _L), ("TEAM_ABBREVIATION", _S), ("TEAM_CITY", _S),
    ("PLAYER_ID", _L), ("PLAYER_NAME", _S), ("NICKNAME", _S), ("START_POSITION", _S),
    ("COMMENT", _S), ("MIN", _S),
    ("FGM", _L), ("FGA", _L), ("FG_PCT", _D), ("FG3M", _L), ("FG3A", _L), ("FG3_PCT", _D),
    ("FTM", _L), ("FTA", _L), ("FT_PCT", _D),
    ("OREB", _L), ("DREB", _L), ("REB", _L), ("AST", _L), ("STL", _L), ("BLK", _L),
    ("TOV", _L), ("PF", _L), ("PTS", _L), ("PLUS_MINUS", _L),
])

PLAYERS = _schema([
    ("PLAYER_ID", _L), ("PLAYER_NAME", _S), ("TEAM_ID", _L), ("SEASON", _L),
])

TEAMS = _schema([
    ("TEAM_ID", _L), ("LEAGUE_ID", _S), ("MIN_YEAR", _L), ("MAX_YEAR", _L),
    ("ABBREVIATION", _S), ("NICKNAME", _S), ("YEARFOUNDED", _L), ("CITY", _S),
    ("ARENA", _S), ("ARENACAPACITY", _L), ("OWNER", _S), ("GENERALMANAGER", _S),
    ("HEADCOACH", _S), ("DLEAGUEAFFILIATION", _S),
])

RANKING = _schema([
    ("TEAM_ID", _L), ("LEAGUE_ID", _S), ("SEASON_ID", _L), ("STANDINGSDATE", _DT),
    ("CONFERENCE", _S), ("TEAM", _S), ("G", _L), ("W", _L), ("L", _L), ("W_PCT", _D),
    ("HOME_RECORD", _S), ("ROAD_RECORD", _S), ("RETURNTOPLAY", _L),
])

SOURCES: dict[str, T.StructType] = {
    "games": GAMES,
    "games_details": GAMES_DETAILS,
    "players": PLAYERS,
    "teams": TEAMS,
    "ranking": RANKING,
}

# The six home/away measures whose home-minus-away difference is modelled.
SPREAD_MEASURES = ("PTS", "FG_PCT", "FT_PCT", "FG3_PCT", "AST", "REB")
