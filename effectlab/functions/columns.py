"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_missing(c: Column | str, dtype: T.DataType | None = None) -> Column:
    """True when the value is null, or NaN for floating-point columns."""
    col = F.col(c) if isinstance(c, str) else c
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def missing_flags(df: DataFrame, columns: Iterable[str] | None = None) -> dict[str, Column]:
    """``{column: is_missing(column)}`` for the given (default: all) columns."""
    types = {f.name: f.dataType for f in df.schema.fields}
    names = list(columns) if columns is not None else list(types)
    return {name: is_missing(name, types[name]) for name in names}


def any_missing(df: DataFrame, columns: Iterable[str] | None = None) -> Column:
    flags = list(missing_flags(df, columns).values())
    out = flags[0]
    for flag in flags[1:]:
        out = out | flag
    return out


def nan_to_null(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def spread(measure: str, home_suffix: str = "_home", away_suffix: str = "_away") -> Column:
    """Home value minus away value of one measure, in the measure's own type."""
    return (F.col(f"{measure}{home_suffix}") - F.col(f"{measure}{away_suffix}")).alias(f"{measure}_spread")


def rmse(truth: Column | str, prediction: Column | str) -> Column:
    """Root mean squared error that is null when any pair is missing.

    Spark's ``avg`` skips nulls silently; this expression instead returns
    null if any truth or prediction is null or NaN, or if there are no rows.
    It is an ordinary partial/final aggregate, so it combines map-side.
    """
    t = F.col(truth) if isinstance(truth, str) else truth
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    t = t.cast("double")
    p = p.cast("double")
    bad = t.isNull() | p.isNull() | F.isnan(t) | F.isnan(p)
    return F.when((F.count(F.lit(1)) > 0) & (F.count_if(bad) == 0),
                  F.sqrt(F.avg(F.pow(t - p, 2))))


def fill_missing(c: Column | str, value: Column | float) -> Column:
    """Replace null or NaN by ``value`` (the training mean, zero, ...)."""
    col = F.col(c) if isinstance(c, str) else c
    fill = value if isinstance(value, Column) else F.lit(float(value))
    return F.when(col.isNull() | F.isnan(col), fill).otherwise(col)


def row_key(game_id: str = "GAME_ID", player_id: str | None = "PLAYER_ID") -> Column:
    """``GAME_ID:PLAYER_ID`` as text, with ``none`` for a missing player."""
    second = F.lit("none") if player_id is None else F.coalesce(F.col(player_id).cast("string"), F.lit("none"))
    return F.concat_ws(":", F.col(game_id).cast("string"), second)


def seeded_hash(seed: int | str, salt: str, key: Column | str) -> Column:
    """Lower-case hex md5 of ``'<seed>:<salt>:<key>'``; a stable random order."""
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:{salt}:"), k))


def full_row_hash(df: DataFrame) -> Column:
    """A 64-bit hash of every column, used only to order otherwise tied rows."""
    return F.xxhash64(*[F.col(c) for c in df.columns])
