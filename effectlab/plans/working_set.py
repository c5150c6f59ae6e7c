"""The labelled working set: complete games joined to players, split three ways.

Steps: keep complete games and add spreads, left-join player rows, hold out
a stratified tenth (the outer holdout), cut a stratified tenth of the rest
as test, and move holdout rows whose home or visiting team never occurs in
the rest to ``returned`` (the others form ``validation``).  The joined rows are
written once with the numbers that order them for both splits, so the passes of
the split read two or three small columns; the labelled result is written next.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effectlab.functions.columns import row_key
from effectlab.operators.prepare import SPREAD_COLUMNS, joined_rows
from effectlab.operators.split import coverage_labels, nested_split, order_columns, with_order_numbers
from effectlab.session import Workspace, file_signature
from effectlab.sources.readers import read_source, source_path

TARGET = "PTS_spread"
ROW_KEY = "row_key"
COVERAGE_KEYS = (("HOME_TEAM_ID", "HOME_TEAM_ID"), ("VISITOR_TEAM_ID", "VISITOR_TEAM_ID"))
SEED = 1
HOLDOUT_SHARE = 0.1

# Columns of the published working set, in order.
WORKING_SET_COLUMNS = (
    "row_key", "split", "GAME_ID", "GAME_DATE_EST", "SEASON", "HOME_TEAM_ID", "VISITOR_TEAM_ID",
    "PTS_home", "PTS_away", "HOME_TEAM_WINS", "PTS_spread", "FG_PCT_spread", "FT_PCT_spread",
    "FG3_PCT_spread", "AST_spread", "REB_spread", "PLAYER_ID", "PTS", "FG3_PCT", "FT_PCT",
)

# What the models read; the row key follows from the two ids.
MODEL_COLUMNS = ("GAME_ID", "PLAYER_ID", "HOME_TEAM_ID", "VISITOR_TEAM_ID", "HOME_TEAM_WINS", *SPREAD_COLUMNS, "PTS")

# The high-scorer cohort: player rows with at least 40 points in home wins.
COHORT_MIN_POINTS = 40


def cohort_predicate():
    return (F.col("PTS") >= COHORT_MIN_POINTS) & (F.col("HOME_TEAM_WINS") == 1)


@dataclass
class WorkingSet:
    """All joined rows with a ``split`` label, read back from storage."""

    rows: DataFrame
    workspace: Workspace

    def split(self, *names: str) -> DataFrame:
        return self.rows.where(F.col("split").isin(*names))

    @property
    def train(self) -> DataFrame:
        return self.split("train")

    @property
    def test(self) -> DataFrame:
        return self.split("test")

    @property
    def validation(self) -> DataFrame:
        return self.split("validation")

    @property
    def pool(self) -> DataFrame:
        """Every row outside validation: train, test and returned rows."""
        return self.split("train", "test", "returned")

    @property
    def published(self) -> DataFrame:
        return self.rows.select(*WORKING_SET_COLUMNS)


def label_rows(joined: DataFrame, workspace: Workspace, seed: int = SEED,
               p: float = HOLDOUT_SHARE) -> DataFrame:
    """Three-way split plus coverage repair of already joined rows.

    The teams seen outside the holdout are stored first: their table is small, so the holdout rows are not shuffled.
    """
    sets = nested_split(joined, TARGET, ROW_KEY, p, p, seed, materialize=workspace.write)
    seen = sets.where("set <> 'holdout'").select(*(column for _, column in COVERAGE_KEYS)).distinct()
    return coverage_labels(sets, COVERAGE_KEYS, rest=workspace.write(seen, "teams")).drop("set")


def source_signature(spark: SparkSession, data_dir: str) -> tuple[str, ...]:
    """Size and modification time of the two tables the working set reads."""
    return tuple(file_signature(spark, source_path(data_dir, t)) for t in ("games", "games_details"))


def _workspace(spark: SparkSession, data_dir: str, seed: int, p: float) -> Workspace:
    return Workspace.stable(spark, "working-set", seed, p, *source_signature(spark, data_dir))


def stored_joined_rows(spark: SparkSession, data_dir: str, workspace: Workspace | None = None, seed: int = SEED) -> DataFrame:
    """Complete games joined to their player rows, written by the first job that needs them."""
    ws = workspace or _workspace(spark, data_dir, SEED, HOLDOUT_SHARE)
    return ws.reuse_or_write("joined", lambda: _numbered_rows(spark, data_dir, seed), order_columns(seed))


def _numbered_rows(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    return with_order_numbers(joined_rows(
        read_source(spark, data_dir, "games"), read_source(spark, data_dir, "games_details")), ROW_KEY, seed)


def build_working_set(spark: SparkSession, data_dir: str, workspace: Workspace | None = None,
                      seed: int = SEED, p: float = HOLDOUT_SHARE) -> WorkingSet:
    """Read ``games`` and ``games_details`` below ``data_dir`` and build the labelled rows.

    The labelled rows are stored in a folder named after the source files,
    the seed and the share, so every job on the same tables reads the same
    stored working set, and a job stopped part way resumes from the last
    table it finished.  Changed source files get a new folder.
    """
    ws = workspace or _workspace(spark, data_dir, seed, p)
    if ws.has("working_set"):
        return WorkingSet(ws.read("working_set"), ws)
    labelled = label_rows(stored_joined_rows(spark, data_dir, ws, seed), ws, seed, p)
    return WorkingSet(ws.write(labelled, "working_set"), ws)


def build_model_set(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> WorkingSet:
    """The rows and labels of :func:`build_working_set` with the columns that models read.

    Most of the time that a working set takes goes into writing its many columns, twice.
    A job that only fits and scores models stores a third of them, unless the whole set is there already.
    """
    ws = workspace or _workspace(spark, data_dir, SEED, HOLDOUT_SHARE)
    if ws.has("working_set"):
        return WorkingSet(ws.read("working_set"), ws)

    def labelled() -> DataFrame:
        numbers = order_columns(SEED)
        joined = ws.read("joined") if ws.has("joined") else ws.reuse_or_write(
            "model_joined", lambda: _numbered_rows(spark, data_dir, SEED).select(*MODEL_COLUMNS, *numbers), numbers)
        keyed = joined.select(*MODEL_COLUMNS, *numbers, row_key().alias(ROW_KEY))
        return label_rows(keyed, ws).select(*MODEL_COLUMNS, "split")

    return WorkingSet(ws.reuse_or_write("model_set", labelled).withColumn(ROW_KEY, row_key()), ws)


def working_set_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled working set with its published columns."""
    return build_working_set(spark, data_dir).published


def _split_ctes(source: str, salt: str, prefix: str) -> str:
    return f"""
{prefix}_q AS (
  SELECT list_distinct(quantile_cont(CAST(PTS_spread AS DOUBLE), [0, 0.25, 0.5, 0.75, 1])) AS q FROM {source}
),
{prefix}_s AS (
  SELECT s.*, greatest(1, len(list_filter(q, lambda b: CAST(s.PTS_spread AS DOUBLE) > b))) AS stratum
  FROM {source} s, {prefix}_q
),
{prefix}_r AS (
  SELECT *,
    row_number() OVER (PARTITION BY stratum ORDER BY md5('1:{salt}:' || row_key), row_key) AS rn,
    count(*) OVER (PARTITION BY stratum) AS n_s
  FROM {prefix}_s
),
{prefix}_l AS (
  SELECT * EXCLUDE (rn, n_s, stratum), rn <= ceil(CAST(0.1 AS DOUBLE) * n_s) AS held_out FROM {prefix}_r
)"""


# DuckDB statement of the working set: complete games, left join to players,
# nested stratified split and coverage repair.  Used by the tests as an
# independent definition of the same rows; other reference statements
# extend these common table expressions.
WORKING_SET_CTES = """
complete AS (
  SELECT *,
    PTS_home - PTS_away AS PTS_spread,
    FG_PCT_home - FG_PCT_away AS FG_PCT_spread,
    FT_PCT_home - FT_PCT_away AS FT_PCT_spread,
    FG3_PCT_home - FG3_PCT_away AS FG3_PCT_spread,
    AST_home - AST_away AS AST_spread,
    REB_home - REB_away AS REB_spread
  FROM games
  WHERE GAME_ID IS NOT NULL AND GAME_DATE_EST IS NOT NULL AND GAME_STATUS_TEXT IS NOT NULL
    AND HOME_TEAM_ID IS NOT NULL AND VISITOR_TEAM_ID IS NOT NULL AND SEASON IS NOT NULL
    AND TEAM_ID_home IS NOT NULL AND PTS_home IS NOT NULL AND AST_home IS NOT NULL AND REB_home IS NOT NULL
    AND TEAM_ID_away IS NOT NULL AND PTS_away IS NOT NULL AND AST_away IS NOT NULL AND REB_away IS NOT NULL
    AND HOME_TEAM_WINS IS NOT NULL
    AND FG_PCT_home IS NOT NULL AND NOT isnan(FG_PCT_home) AND FT_PCT_home IS NOT NULL AND NOT isnan(FT_PCT_home)
    AND FG3_PCT_home IS NOT NULL AND NOT isnan(FG3_PCT_home)
    AND FG_PCT_away IS NOT NULL AND NOT isnan(FG_PCT_away) AND FT_PCT_away IS NOT NULL AND NOT isnan(FT_PCT_away)
    AND FG3_PCT_away IS NOT NULL AND NOT isnan(FG3_PCT_away)
),
joined AS (
  SELECT CAST(c.GAME_ID AS VARCHAR) || ':' || coalesce(CAST(d.PLAYER_ID AS VARCHAR), 'none') AS row_key,
         c.*, d.PLAYER_ID, d.TEAM_ID, d.PTS, d.FG3_PCT, d.FT_PCT
  FROM complete c LEFT JOIN games_details d ON c.GAME_ID = d.GAME_ID
),""" + _split_ctes("joined", "outer", "outer") + """,
rest AS (SELECT * EXCLUDE (held_out) FROM outer_l WHERE NOT held_out),""" + _split_ctes("rest", "inner", "inner") + """,
working_set AS (
  SELECT * EXCLUDE (held_out), CASE WHEN held_out THEN 'test' ELSE 'train' END AS split FROM inner_l
  UNION ALL
  SELECT * EXCLUDE (held_out),
    CASE WHEN HOME_TEAM_ID IN (SELECT HOME_TEAM_ID FROM rest)
          AND VISITOR_TEAM_ID IN (SELECT VISITOR_TEAM_ID FROM rest)
         THEN 'validation' ELSE 'returned' END AS split
  FROM outer_l WHERE held_out
)"""

WORKING_SET_SQL = "WITH " + WORKING_SET_CTES + """
SELECT row_key, split, GAME_ID, GAME_DATE_EST, SEASON, HOME_TEAM_ID, VISITOR_TEAM_ID, PTS_home, PTS_away,
       HOME_TEAM_WINS, PTS_spread, FG_PCT_spread, FT_PCT_spread, FG3_PCT_spread, AST_spread, REB_spread,
       PLAYER_ID, PTS, FG3_PCT, FT_PCT
FROM working_set"""
