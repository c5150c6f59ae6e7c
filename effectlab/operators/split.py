"""Reproducible stratified holdout splits with exact per-stratum counts.

Rows are stratified by the quartiles of a numeric target.  Within each
stratum the rows are put in a seeded pseudo-random order (the md5 of
``'<seed>:<salt>:<row key>'``, then the row key) and the first
``ceil(p * n)`` are held out, as caret's ``createDataPartition`` does.

Ranking every row of a stratum with a window would put a quarter of the
table in one task.  Instead the first 32 bits of the md5 serve as a number.
One aggregate counts rows per (stratum, range of numbers) and finds the range
where the quota runs out, a second one finds the number inside it.  Rows below
that number are held out and rows above it are not, by a plain comparison.
Only rows that share the number (copies of one row) may have to be ranked.
Strata of several groups, such as seasons, are numbered on and found in the same passes.
The result does not depend on row order or partitioning.

The numbers can be stored with the rows (:func:`with_order_numbers`), so that
no pass has to compute an md5 again.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from effectlab.functions.columns import full_row_hash, seeded_hash

QUARTILES = (0.0, 0.25, 0.5, 0.75, 1.0)

#: Salts of the two splits of :func:`nested_split`.
SALTS = ("outer", "inner")


#: Less than any order number.
NOTHING = -2

#: Columns of :func:`with_order_numbers` that tell rows with the same key apart.
ROW_HASH, ROW_ID = "_row_hash", "_row_id"


@dataclass(frozen=True)
class Strata:
    breaks: tuple[float, ...]
    total: int


def _strata(row: Row) -> Strata:
    return Strata(breaks=tuple(sorted({float(b) for b in row["q"] or ()})), total=int(row["n"]))


def _strata_aggregates(target: str, probabilities: Sequence[float], exact: bool, accuracy: int = 100_000) -> list[Column]:
    value = F.col(target).cast("double")
    quantiles = (F.percentile(value, list(probabilities)) if exact
                 else F.percentile_approx(value, list(probabilities), accuracy))
    return [quantiles.alias("q"), F.count(value).alias("n")]


def strata_breaks(df: DataFrame, target: str, probabilities: Sequence[float] = QUARTILES,
                  exact: bool = True, accuracy: int = 100_000) -> Strata:
    """Distinct quantile breaks of ``target`` and the number of non-null rows.

    The exact path uses Spark's ``percentile``, which keeps a map from value to
    frequency and merges it map-side, so it is cheap for targets with few
    distinct values (such as integer score margins).  Set ``exact=False`` for
    continuous targets with very many distinct values.
    """
    return _strata(df.agg(*_strata_aggregates(target, probabilities, exact, accuracy)).first())


def stratum_expr(target: str, breaks: Sequence[float]) -> Column:
    """1-based stratum: intervals ``(b_i, b_i+1]``, the first also holding the minimum."""
    value = F.col(target).cast("double")
    count_below = sum((F.when(value > F.lit(b), 1).otherwise(0) for b in breaks[:-1]), F.lit(0))
    return F.when(value.isNotNull(), F.greatest(F.lit(1), count_below)).cast("int")


def grouped_strata(df: DataFrame, target: str, group: str, probabilities: Sequence[float] = QUARTILES,
                   exact: bool = True) -> tuple[Column, int]:
    """As :func:`stratum_expr` within every value of ``group``, numbered on from value to value; and the rows of the largest."""
    rows = df.groupBy(group).agg(*_strata_aggregates(target, probabilities, exact)).collect()  # one row per group
    strata = {r[group]: _strata(r) for r in rows}
    own, width = sorted(strata), len(probabilities) - 1
    if not own:
        return F.lit(None).cast("int"), 0
    place = F.array_position(F.lit(np.array(own)), F.col(group)).cast("int")
    value = F.col(target).cast("double")
    breaks = np.array([[*strata[g].breaks[:-1], *[math.inf] * width][:width] for g in own]).ravel()
    below = F.size(F.filter(F.slice(F.lit(breaks), (place - 1) * width + 1, width), lambda b: value > b))
    stratum = F.when(value.isNotNull(), (place - 1) * width + F.greatest(F.lit(1), below)).cast("int")
    return stratum, max(s.total for s in strata.values())


def _looked_up(place: Column, values: dict, size: int, default: float) -> Column:
    """The value that belongs to a number from 1 to ``size``, from one constant array."""
    return F.get(F.lit(np.array([values.get(i, default) for i in range(1, size + 1)])), place - 1)


def _prefix_length(total: int) -> int:
    # About sqrt(n) ranges: the counts per range and the rows of the last range
    # both stay near sqrt(n) (a few hundred thousand at 10^11 rows).
    if total <= 1:
        return 1
    return max(1, min(6, math.ceil(math.log(total, 16) / 2)))


def order_column(seed: int | str, salt: str) -> str:
    """Name under which :func:`with_order_numbers` stores the order of one split."""
    return f"_order_{seed}_{salt}"


def order_columns(seed: int | str, salts: Sequence[str] = SALTS) -> list[str]:
    """All columns that :func:`with_order_numbers` adds."""
    return [*(order_column(seed, salt) for salt in salts), ROW_HASH, ROW_ID]


def order_number(seed: int | str, salt: str, key: str) -> Column:
    """The first 32 bits of a row's seeded md5 as a number; rows without a key come first."""
    return F.coalesce(F.conv(F.substring(seeded_hash(seed, salt, key), 1, 8), 16, 10).cast("long"), F.lit(-1).cast("long"))


def with_order_numbers(df: DataFrame, key: str, seed: int | str, salts: Sequence[str] = SALTS) -> DataFrame:
    """``df`` with the numbers that put its rows in order, for splits that read a stored table several times.

    A hash and an id of each row come along, so that copies have an order too.  The ids hold once the table is stored.
    """
    numbered = df.withColumns({order_column(seed, salt): order_number(seed, salt, key) for salt in salts})
    return numbered.withColumns({ROW_HASH: full_row_hash(numbered), ROW_ID: F.monotonically_increasing_id()})


def holdout_quota(p: float, n: int) -> int:
    """``ceil(p * n)`` in double arithmetic, as R computes it; at least one row."""
    return int(math.ceil(p * n)) if n > 0 else 0


@dataclass(frozen=True)
class Cut:
    """The stratum of a row and, given that as column ``stratum``, whether it is held out.

    Of ``shared`` rows the first ``need`` of a stratum are held out too.
    """

    stratum: Column
    held: Column
    shared: Column | None = None
    need: Column | None = None


def holdout_cut(df: DataFrame, target: str, key: str, p: float, seed: int | str, salt: str,
                probabilities: Sequence[float] = QUARTILES, exact_breaks: bool = True, group: str | None = None) -> Cut:
    """Find where the quota of each stratum runs out.  Rows with ids need no further ranking: none of them is ``shared``."""
    if group is None:
        strata = strata_breaks(df, target, probabilities, exact_breaks)
        stratum, total = stratum_expr(target, strata.breaks), strata.total
    else:
        stratum, total = grouped_strata(df, target, group, probabilities, exact_breaks)
    if total == 0:
        return Cut(F.lit(None).cast("int"), F.lit(False))
    stored = order_column(seed, salt)
    number = F.col(stored) if stored in df.columns else order_number(seed, salt, key)
    ends = _quota_ends(df.select(stratum.alias("stratum"), number.alias("_h")).where("stratum is not null"),
                       p, _prefix_length(total))
    own, size = F.col("stratum"), max((r["stratum"] for r in ends), default=1)
    # Where the quota ends among rows with the same number, these are not held out as a whole.
    ties = [r for r in ends if r["_need"] < r["_c"]]
    last = {r["stratum"]: r["_h"] for r in ends} | {r["stratum"]: r["_h"] - 1 for r in ties}
    held = F.coalesce(number <= _looked_up(own, last, size, NOTHING), F.lit(False))
    if not ties:
        return Cut(stratum, held)
    shared = F.coalesce(number == _looked_up(own, {r["stratum"]: r["_h"] for r in ties}, size, NOTHING), F.lit(False))
    need = _looked_up(own, {r["stratum"]: r["_need"] for r in ties}, size, 0)
    if ROW_ID not in df.columns:
        return Cut(stratum, held, shared, need)
    order = F.struct(seeded_hash(seed, salt, key).alias("hash"), F.col(key).alias("key"), ROW_HASH, ROW_ID)
    rank = F.row_number().over(Window.partitionBy("stratum").orderBy("_order"))
    found = (df.withColumn("stratum", stratum).where(shared).select("stratum", need.alias("_need"), order.alias("_order"))
             .withColumn("_rank", rank).where("_rank = _need"))
    marks = {r["stratum"]: r["_order"] for r in found.collect()}  # one row per stratum
    fields = found.schema["_order"].dataType.fields
    # One constant array, so that the expression stays small however many strata there are.
    mark = F.get(F.array(*[F.struct(*(F.lit(marks[i][f.name] if i in marks else None).cast(f.dataType).alias(f.name) for f in fields))
                           for i in range(1, size + 1)]), own - 1)
    return Cut(stratum, held | (shared & (order <= mark)))


def stratified_holdout(df: DataFrame, target: str, key: str, p: float, seed: int | str,
                       salt: str, probabilities: Sequence[float] = QUARTILES,
                       exact_breaks: bool = True, group: str | None = None) -> DataFrame:
    """``df`` plus ``stratum`` (int) and ``held_out`` (boolean).

    ``key`` must identify a row up to rows that are interchangeable; rows
    sharing a key are further ordered by a hash of all their columns so the
    choice is deterministic.  Rows with a null target are never held out.
    With a ``group``, each of its values is split by itself, all in the same passes.
    """
    cut = holdout_cut(df, target, key, p, seed, salt, probabilities, exact_breaks, group)
    tagged = df.withColumn("stratum", cut.stratum)
    if cut.shared is None:
        return tagged.withColumn("held_out", cut.held)
    rank = F.row_number().over(Window.partitionBy("stratum").orderBy(seeded_hash(seed, salt, key), key, full_row_hash(df)))
    return (tagged.where(~cut.shared).withColumn("held_out", cut.held)
            .unionByName(tagged.where(cut.shared).withColumn("held_out", rank <= cut.need)))


def _quota_ends(rows: DataFrame, p: float, digits: int) -> list[Row]:
    """Per stratum the number ``_h`` at which ``ceil(p * n)`` rows are reached, its rows ``_c`` and how many it still gives.

    ``rows`` holds ``stratum`` and ``_h``.  Both aggregates are bounded: ranges of numbers, then numbers of one range.
    """
    def reached(counts: DataFrame, by: str, quota: Column) -> list[Row]:
        running = Window.partitionBy("stratum").orderBy(by).rowsBetween(Window.unboundedPreceding, 0)
        return (counts.withColumns({"_cum": F.sum("_c").over(running), "_quota": quota})
                .where((F.col("_cum") >= F.col("_quota")) & (F.col("_cum") - F.col("_c") < F.col("_quota")))
                .select("stratum", by, (F.col("_quota") - (F.col("_cum") - F.col("_c"))).cast("long").alias("_need"), "_c")
                .collect())  # one row per stratum

    bucket = F.shiftright("_h", 32 - 4 * digits)
    share = F.ceil(F.lit(float(p)) * F.sum("_c").over(Window.partitionBy("stratum")))
    ranges = reached(rows.groupBy("stratum", bucket.alias("_bucket")).agg(F.count("*").alias("_c")), "_bucket", share)
    size = max((r["stratum"] for r in ranges), default=1)
    inside, need = (_looked_up(F.col("stratum"), {r["stratum"]: r[name] for r in ranges}, size, NOTHING) for name in ("_bucket", "_need"))
    return reached(rows.where(bucket == inside).groupBy("stratum", "_h").agg(F.count("*").alias("_c")), "_h", need)


def nested_split(df: DataFrame, target: str, key: str, p_outer: float = 0.1, p_inner: float = 0.1,
                 seed: int | str = 1, materialize=None, group: str | None = None) -> DataFrame:
    """Outer holdout, then a test set cut from the rest, the remainder train.

    Adds ``set`` with values ``'holdout'``, ``'test'`` and ``'train'``.  The
    inner split recomputes its strata on the remaining rows only.
    ``materialize(df, name)`` may write the intermediate table so that the
    inner split's passes do not recompute the outer one.  Rows with stored
    order numbers need no such table: both splits label them in one pass over
    the rows, and the result leaves the numbers out.  With a ``group``, each of
    its values is split by itself.
    """
    stored = order_columns(seed)
    if set(stored) <= set(df.columns):
        outer = holdout_cut(df, target, key, p_outer, seed, "outer", group=group)
        tagged = df.withColumn("stratum", outer.stratum).withColumn("_held", outer.held)
        inner = holdout_cut(tagged.where("not _held").drop("stratum", "_held"), target, key, p_inner, seed, "inner", group=group)
        label = F.when(F.col("_held"), "holdout").when(inner.held, "test").otherwise("train")
        return tagged.withColumn("stratum", inner.stratum).withColumn("set", label).drop("stratum", "_held", *stored)
    outer = stratified_holdout(df, target, key, p_outer, seed, "outer", group=group).drop("stratum")
    if materialize is not None:
        outer = materialize(outer, "outer_split")
    rest = outer.where(~F.col("held_out")).drop("held_out")
    inner = stratified_holdout(rest, target, key, p_inner, seed, "inner", group=group).drop("stratum")
    held = outer.where(F.col("held_out")).drop("held_out").withColumn("set", F.lit("holdout"))
    inner = inner.withColumn("set", F.when(F.col("held_out"), "test").otherwise("train")).drop("held_out")
    return inner.unionByName(held).drop(*stored)


def coverage_labels(split_rows: DataFrame, coverage_keys: Sequence[tuple[str, str]],
                    set_column: str = "set", rest: DataFrame | None = None, since: str | None = None) -> DataFrame:
    """Relabel holdout rows: ``validation`` if every key value occurs in the rest, else ``returned``.

    Each ``(holdout column, rest column)`` pair is tested separately, as two
    semi-joins would.  ``rest`` may name other rows than those outside the holdout.
    With ``since``, only rows of the rest count whose value of that column is no larger.
    A small stored ``rest`` is broadcast, so all rows get their label in one pass where they are.
    """
    if rest is None:
        rest = split_rows.where(F.col(set_column) != "holdout")
    when = F.lit(0) if since is None else F.col(since)
    # One pass finds the pairs of key values; each key's values come from those.
    rest = rest.groupBy(*dict.fromkeys(rest_column for _, rest_column in coverage_keys)).agg(F.min(when).alias("_since"))
    held, labelled, covered = F.col(set_column) == "holdout", split_rows, F.lit(True)
    for i, (column, rest_column) in enumerate(coverage_keys):
        seen = (rest.where(F.col(rest_column).isNotNull()).groupBy(F.col(rest_column).alias(f"_seen{i}"))
                .agg(F.min("_since").alias(f"_since{i}")))
        labelled = labelled.join(seen, held & (F.col(column) == F.col(f"_seen{i}")), "left")
        covered = covered & F.coalesce(F.col(f"_since{i}") <= when, F.lit(False))
    label = F.when(~held, F.col(set_column)).when(covered, "validation").otherwise("returned")
    return labelled.select(*split_rows.columns, label.alias("split"))


def semi_join_coverage(holdout: DataFrame, rest: DataFrame,
                       coverage_keys: Sequence[tuple[str, str]]) -> DataFrame:
    """Holdout rows whose key values each occur in ``rest`` (one semi-join per key)."""
    out = holdout
    for column, rest_column in coverage_keys:
        seen = rest.select(F.col(rest_column).alias("_seen")).distinct()
        out = out.join(seen, F.col(column) == F.col("_seen"), "left_semi")
    return out


def null_safe_anti_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows of ``left`` equal to no row of ``right`` in every column, null equal to null."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in left.columns])
    condition = None
    for c in left.columns:
        term = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        condition = term if condition is None else condition & term
    return left.join(r, condition, "left_anti")
