"""Data-quality checks, quarantine and idempotent upserts of game reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effectlab.functions.columns import any_missing

RATE_COLUMNS = ("FG_PCT_home", "FT_PCT_home", "FG3_PCT_home", "FG_PCT_away", "FT_PCT_away", "FG3_PCT_away")
COUNT_COLUMNS = ("PTS_home", "PTS_away", "AST_home", "AST_away", "REB_home", "REB_away")


def _any(conditions: Sequence[Column]) -> Column:
    out = conditions[0]
    for c in conditions[1:]:
        out = out | c
    return out


def game_rule_reason(df: DataFrame) -> Column:
    """The first rule a games row breaks, or null when it passes every rule."""
    rate_bad = _any([(F.col(c) < 0) | (F.col(c) > 1) for c in RATE_COLUMNS])
    count_bad = _any([F.col(c) < 0 for c in COUNT_COLUMNS])
    expected_win = F.when(F.col("PTS_home") > F.col("PTS_away"), 1).otherwise(0)
    return (F.when(any_missing(df), "missing")
            .when(rate_bad, "rate_range")
            .when(count_bad, "negative_count")
            .when(F.col("HOME_TEAM_WINS") != expected_win, "win_flag")
            .when(F.col("HOME_TEAM_ID") == F.col("VISITOR_TEAM_ID"), "same_team"))


def split_valid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows passing every rule, unchanged; failing rows with a ``reason`` column)."""
    reasoned = df.withColumn("reason", game_rule_reason(df))
    return (reasoned.where(F.col("reason").isNull()).drop("reason"),
            reasoned.where(F.col("reason").isNotNull()))


def duplicate_report(df: DataFrame, key: str = "GAME_ID", status: str = "GAME_STATUS_TEXT") -> DataFrame:
    """Keys with more than one row: row count, distinct versions and sorted statuses.

    Identical rows are first collapsed by grouping on every column (nulls
    group together), so the per-key step sees one row per version.
    """
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (versions.groupBy(key)
            .agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"),
                 F.sort_array(F.collect_set(status)).alias("statuses"))
            .where(F.col("n_rows") > 1))


def orphans(details: DataFrame, games: DataFrame, key: str = "GAME_ID") -> DataFrame:
    """Rows of ``details`` whose key occurs in no row of ``games``."""
    known = games.select(F.col(key).alias("_known")).distinct()
    return details.join(known, F.col(key) == F.col("_known"), "left_anti")


def _distinct_lines(details: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of every different row of ``details``, without moving its other columns.

    These are told apart by which of them are null and by 96 bits of two hashes, so only
    rows alike in all of ``columns`` could ever be mixed up.
    """
    others = [F.col(c) for c in details.columns if c not in columns]
    if not others:
        return details.select(*columns).distinct()
    # Hashes pass over nulls, so a value in the next column would look the same without this.
    nulls = F.concat(*[F.when(c.isNull(), "1").otherwise("0") for c in others])
    return details.select(*columns, F.xxhash64(nulls, *others).alias("_x"), F.hash(nulls, *others).alias("_y")).distinct().select(*columns)


def box_score_mismatches(games: DataFrame, details: DataFrame,
                         measures: Sequence[str] = ("PTS", "AST", "REB")) -> DataFrame:
    """Game sides whose distinct player rows do not add up to the team line.

    Games are the final reports with every compared value present; a game
    id with two different such reports is skipped.  Player sums treat nulls
    as 0 and count each distinct player row once.  Games with no player rows
    are skipped.
    """
    team_cols = [f"{m}_{s}" for m in measures for s in ("home", "away")]
    finals = (games.where((F.col("GAME_STATUS_TEXT") == "Final")
                          & ~_any([F.col(c).isNull() for c in team_cols]))
              .distinct())
    single = finals.groupBy("GAME_ID").agg(F.count(F.lit(1)).alias("_versions")).where(F.col("_versions") == 1)
    finals = (finals.join(single.select("GAME_ID"), "GAME_ID", "left_semi")
              .select("GAME_ID", "HOME_TEAM_ID", "VISITOR_TEAM_ID", *team_cols))
    sides = finals.select("GAME_ID", F.explode(F.array(
        F.struct(F.lit("home").alias("side"), F.col("HOME_TEAM_ID").alias("TEAM_ID"),
                 *[F.col(f"{m}_home").alias(m) for m in measures]),
        F.struct(F.lit("away").alias("side"), F.col("VISITOR_TEAM_ID").alias("TEAM_ID"),
                 *[F.col(f"{m}_away").alias(m) for m in measures]))).alias("s")).select("GAME_ID", "s.*")
    compared = ("GAME_ID", "TEAM_ID", "PLAYER_ID", *measures)
    players = _distinct_lines(details, [c for c in compared if c in details.columns])
    sums = players.groupBy("GAME_ID", "TEAM_ID").agg(
        *[F.sum(F.coalesce(F.col(m), F.lit(0))).alias(f"_sum_{m}") for m in measures])
    with_players = details.select(F.col("GAME_ID").alias("_g")).distinct()
    joined = (sides.join(with_players, F.col("GAME_ID") == F.col("_g"), "left_semi")
              .join(sums, ["GAME_ID", "TEAM_ID"], "left"))
    pairs = ", ".join(f"'{m}', {m}, coalesce(_sum_{m}, 0L)" for m in measures)
    long = joined.select("GAME_ID", "side", F.expr(
        f"stack({len(measures)}, {pairs}) as (measure, team_value, player_sum)"))
    return (long.where(F.col("team_value") != F.col("player_sum"))
            .select("GAME_ID", "side", "measure", F.col("team_value").cast("long"),
                    F.col("player_sum").cast("long")))


def latest_report(df: DataFrame, key: str = "GAME_ID", status: str = "GAME_STATUS_TEXT",
                  date: str = "GAME_DATE_EST", final: str = "final") -> DataFrame:
    """One row per key: a final report beats any other status, then the latest date wins.

    The winner is the maximum of a struct (priority, date, then every column
    in a fixed order), so the choice is an ordinary map-side-combining
    aggregate and does not depend on the order or grouping of the input:
    merging the same rows in any batches, or twice, gives the same table.
    """
    priority = F.when(F.lower(F.regexp_replace(F.col(status), r"^\s+|\s+$", "")) == final, 1).otherwise(0)
    ranked = F.struct(priority.alias("_p"), F.col(date).alias("_d"),
                      *[F.col(c).alias(f"_c{i}") for i, c in enumerate(df.columns)])
    best = df.groupBy(key).agg(F.max(ranked).alias("_best"))
    return best.select(*[F.col(f"_best._c{i}").alias(c) for i, c in enumerate(df.columns)])
