"""Row-level preparation: spreads, null audits, completeness and the player join.

These operators are projections, filters and one equi-join; none needs a
shuffle except the join and the audits' small aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectlab.functions.columns import any_missing, missing_flags, row_key, spread
from effectlab.sources.schemas import SPREAD_MEASURES

SPREAD_COLUMNS = tuple(f"{m}_spread" for m in SPREAD_MEASURES)

# Player columns the modelling needs after the join.
DETAIL_COLUMNS = ("PLAYER_ID", "TEAM_ID", "PTS", "FG3_PCT", "FT_PCT")


def with_spreads(df: DataFrame, measures: Sequence[str] = SPREAD_MEASURES) -> DataFrame:
    """Add ``<measure>_spread = <measure>_home - <measure>_away`` for each measure.

    Integer measures give integer spreads; rates give the unrounded
    difference of the stored doubles.  A spread is null when a side is.
    """
    return df.withColumns({f"{m}_spread": spread(m) for m in measures})


def paired_spreads(games: DataFrame, measures: Sequence[str] = SPREAD_MEASURES) -> DataFrame:
    """Game id, home-win flag and the six spreads of every games row."""
    return with_spreads(games, measures).select(
        "GAME_ID", "HOME_TEAM_WINS", *[f"{m}_spread" for m in measures])


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep only rows with no null (and no NaN) in any of ``columns`` (default all)."""
    return df.where(~any_missing(df, columns))


def prepare_games(games: DataFrame) -> DataFrame:
    """Complete games rows with their six spreads; repeats are kept."""
    return with_spreads(drop_incomplete(games))


def detail_join(complete_games: DataFrame, details: DataFrame,
                columns: Sequence[str] = DETAIL_COLUMNS, key: str = "GAME_ID") -> DataFrame:
    """Left join of games to player rows: one row per matching player.

    A game without player rows stays as one row with null player columns;
    player rows of unknown or incomplete games disappear.  The player side
    is pruned to the needed columns before the shuffle.  Both sides are large
    tables; the merge hint keeps a compressed player table from being broadcast.
    """
    right = details.select(key, *columns).hint("merge")
    return complete_games.join(right, on=key, how="left")


def null_audit(df: DataFrame, id_columns: Sequence[str] = ("GAME_ID", "GAME_STATUS_TEXT")) -> DataFrame:
    """One row per (column, row identity) holding a missing value.

    The null flags of every column are folded into one array per row,
    exploded and counted, so the table is read once whatever its width.
    """
    flags = missing_flags(df)
    names = F.array(*[F.when(flag, F.lit(name)) for name, flag in flags.items()])
    return (df.select(*id_columns, F.explode(F.filter(names, lambda x: x.isNotNull())).alias("column_name"))
            .groupBy("column_name", *id_columns)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .select("column_name", *id_columns, "occurrences"))


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Missing values per column (null or NaN) with the table's row count, in one pass."""
    flags = missing_flags(df)
    sums = [F.count_if(flag).alias(f"n{i}") for i, flag in enumerate(flags.values())]
    totals = df.agg(F.count(F.lit(1)).alias("rows"), *sums)
    pairs = ", ".join(f"'{name}', n{i}" for i, name in enumerate(flags))
    return totals.select(
        F.lit(table_name).alias("table_name"),
        F.expr(f"stack({len(flags)}, {pairs}) as (column_name, nulls)"),
        F.col("rows"))


def joined_rows(games: DataFrame, details: DataFrame) -> DataFrame:
    """Complete games joined to their player rows, keyed by ``GAME_ID:PLAYER_ID``.

    Every prepared games column is kept (profiles need the home and away
    values); column pruning drops what a later plan does not read.
    """
    joined = detail_join(prepare_games(games), details)
    return joined.select(row_key().alias("row_key"), *[c for c in joined.columns])
