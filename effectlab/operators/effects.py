"""Sequential additive group-effect models, plain or shrunken.

A model is the training mean ``mu`` plus an ordered list of stages.  Stage
``j`` has a key column; its effect for key value ``v`` is

    sum(residual) / (n_v + penalty)

over the training rows with that value, where the residual is the target
minus ``mu`` minus the effects of earlier stages.  With penalty 0 this is a
group mean.  A prediction is ``mu`` plus the effects at a row's key values.

Many penalties are fitted in the same passes: every effect table holds an
array with one effect per penalty, residuals are arrays, and one grouped
aggregate per stage sums every slot.  A 31-penalty sweep therefore costs
the same number of scans and shuffles as a single fit.

Equal training rows can be counted first (:func:`counted_rows`), which pays where
many rows share their keys and target, as the players of one game do.

Each stage's table is written before the next stage starts.  That cuts the
lineage (otherwise the plan of stage ``j`` contains every earlier stage),
gives the planner the table's true size, and lets a stopped fit resume from
its last finished stage.  Lookups are left joins against these tables.
Because each is read back from storage, the planner knows its size: it is
broadcast while below ``spark.sql.autoBroadcastJoinThreshold`` and
sort-merge joined beyond that, so a table that grows with the data (a key
with millions of distinct values) never has to fit in one executor.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from effectlab.session import Workspace, fingerprint


@dataclass(frozen=True)
class Stage:
    """One stage: its key, the rows it is fitted on and the stages its residual removes.

    ``where`` restricts both fitting and scoring to a cohort.  ``subtract``
    lists the (0-based) earlier stages taken out of the residual; ``None``
    means all earlier stages.
    """

    key: str
    where: Column | None = None
    subtract: tuple[int, ...] | None = None

    def earlier(self, index: int) -> tuple[int, ...]:
        return tuple(range(index)) if self.subtract is None else self.subtract


@dataclass
class EffectsFit:
    """``mu``, the training row count and one effect table per stage.

    A table has columns ``_k`` (the key, in its own type), ``effect``
    (array of doubles, one per penalty) and ``n`` (rows with that key).
    """

    mu: float
    n: int
    penalties: tuple[float, ...]
    stages: list[Stage]
    tables: list[DataFrame] = field(default_factory=list)

    def slot(self, penalty: float) -> int:
        return self.penalties.index(penalty)


def attach_effects(df: DataFrame, fit: EffectsFit, stages: Sequence[int], prefix: str = "_b") -> DataFrame:
    """Left-join the effect arrays of ``stages`` as columns ``<prefix><j>``.

    A key value absent from a stage's table gives a null array.  The row
    count never changes because each table is unique on its key.
    """
    out = df
    for j in stages:
        table = fit.tables[j].select(F.col("_k").alias(f"_k{j}"), F.col("effect").alias(f"{prefix}{j}"))
        out = out.join(table, F.col(fit.stages[j].key) == F.col(f"_k{j}"), "left").drop(f"_k{j}")
    return out


def _residual_array(target: str, mu: float, effect_columns: Sequence[str], slots: int) -> Column:
    """Per-penalty residuals as one array: ``y - mu - b_1[i] - b_2[i] - ...`` for every slot ``i``."""
    r = F.array_repeat(F.col(target).cast("double") - F.lit(mu), slots)
    for c in effect_columns:
        r = F.zip_with(r, F.col(c), lambda x, e: x - e)
    return r


def counted_rows(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows alike in ``columns`` as one row with their number ``_n``; a fit on them takes ``weight="_n"``."""
    return train.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))


def _mean_table(train: DataFrame, target: str, weight: str | None = None) -> DataFrame:
    y = F.col(target).cast("double")
    if weight is None:
        return train.agg(F.avg(y).alias("mu"), F.count(F.lit(1)).alias("n"))
    known = F.sum(F.when(y.isNotNull(), F.col(weight)))
    return train.agg((F.sum(y * F.col(weight)) / known).alias("mu"), F.coalesce(F.sum(weight), F.lit(0)).alias("n"))


def fit_mean(train: DataFrame, target: str) -> tuple[float, int]:
    return _mean_of(_mean_table(train, target).first())


def _mean_of(row) -> tuple[float, int]:
    """Mean and row count; the mean of no rows is NaN."""
    return (float(row["mu"]) if row["mu"] is not None else float("nan")), int(row["n"])


def fit_effects(train: DataFrame, target: str, stages: Sequence[Stage | str],
                penalties: Sequence[float] = (0.0,), store: Workspace | None = None,
                name: str = "effects", weight: str | None = None) -> EffectsFit:
    """Fit the stages in order on ``train``; ``mu`` is never shrunk.

    ``weight`` names a column that says how many equal rows a row stands for.

    With a ``store``, each finished table is kept under ``<name>/stage=<j>``
    and a rerun with the same store reads it instead of refitting.
    """
    stage_list = [s if isinstance(s, Stage) else Stage(s) for s in stages]
    pens = tuple(float(p) for p in penalties)
    if store is not None:
        # A stored fit is only reused for the same stages, cohorts and penalties.
        spec = [(s.key, None if s.where is None else str(s.where), s.subtract) for s in stage_list]
        name = f"{name}-{fingerprint(target, spec, pens)}"
    if store is not None and store.has(f"{name}/stage=0"):
        head = store.read(f"{name}/stage=0").first()
        mu, n = _mean_of(head)
    elif store is not None:
        head = store.write(_mean_table(train, target, weight), f"{name}/stage=0").first()
        mu, n = _mean_of(head)
    else:
        mu, n = _mean_of(_mean_table(train, target, weight).first())
    fit = EffectsFit(mu=mu, n=n, penalties=pens, stages=stage_list)
    for j, stage in enumerate(stage_list):
        table_name = f"{name}/stage={j + 1}"
        if store is not None and store.has(table_name):
            table = store.read(table_name)
        else:
            table = _fit_stage(train, target, fit, j, weight)
            ws = store or Workspace.fresh(train.sparkSession, "effects")
            table = ws.write(table, table_name)
        fit.tables.append(table)
    return fit


def _fit_stage(train: DataFrame, target: str, fit: EffectsFit, j: int, weight: str | None = None) -> DataFrame:
    stage = fit.stages[j]
    rows = train if stage.where is None else train.where(stage.where)
    earlier = stage.earlier(j)
    times = F.lit(1) if weight is None else F.col(weight)
    rows = attach_effects(rows.select(target, times.alias("_n"), stage.key, *[fit.stages[i].key for i in earlier
                                                                               if fit.stages[i].key != stage.key]),
                          fit, earlier)
    columns = [f"_b{i}" for i in earlier]
    slots = len(fit.penalties)
    narrow = rows.select(F.col(stage.key).alias("_k"), "_n",
                         _residual_array(target, fit.mu, columns, slots).alias("_r"))
    sums = [F.sum(F.col("_r")[s] * F.col("_n")).alias(f"_s{s}") for s in range(slots)]
    grouped = narrow.groupBy("_k").agg(F.sum("_n").alias("n"), *sums)
    effect = F.array(*[F.col(f"_s{s}") / (F.col("n") + F.lit(p)) for s, p in enumerate(fit.penalties)])
    return grouped.select("_k", effect.alias("effect"), "n")


def stage_prediction(fit: EffectsFit, stages: Sequence[int], slot: int = 0,
                     on_unseen: str = "mean", offset: float = 0.0, prefix: str = "_b") -> tuple[Column, Column]:
    """(prediction, unseen) over columns attached by :func:`attach_effects`.

    ``on_unseen`` says what a row with a key missing from some stage gets:
    ``'mean'`` gives ``mu`` alone (without the offset), ``'null'`` gives
    null and ``'zero'`` counts the missing effects as 0.
    """
    cols = [F.col(f"{prefix}{j}")[slot] for j in stages]
    unseen = F.lit(False)
    total = F.lit(fit.mu)
    zero_total = F.lit(fit.mu)
    for c in cols:
        unseen = unseen | c.isNull()
        total = total + c
        zero_total = zero_total + F.coalesce(c, F.lit(0.0))
    if offset:
        total = total + F.lit(float(offset))
        zero_total = zero_total + F.lit(float(offset))
    if on_unseen == "mean":
        pred = F.when(unseen, F.lit(fit.mu)).otherwise(total)
    elif on_unseen == "null":
        pred = F.when(~unseen, total)
    elif on_unseen == "zero":
        pred = zero_total
    else:
        raise ValueError(f"on_unseen must be 'mean', 'null' or 'zero', not {on_unseen!r}")
    return pred, unseen


def prediction_array(fit: EffectsFit, stages: Sequence[int], on_unseen: str = "null",
                     prefix: str = "_b") -> tuple[Column, Column]:
    """(predictions for every penalty as one array, unseen) over attached effect columns.

    Used when many penalties are scored at once: the array is built by
    ``zip_with`` so the plan stays small whatever the number of penalties.
    """
    slots = len(fit.penalties)
    total = F.array_repeat(F.lit(fit.mu), slots)
    unseen = F.lit(False)
    for j in stages:
        c = F.col(f"{prefix}{j}")
        unseen = unseen | c.isNull()
        total = F.zip_with(total, c, lambda x, e: x + e)
    if on_unseen == "null":
        return F.when(~unseen, total), unseen
    if on_unseen == "mean":
        return F.when(unseen, F.array_repeat(F.lit(fit.mu), slots)).otherwise(total), unseen
    raise ValueError(f"on_unseen must be 'mean' or 'null' here, not {on_unseen!r}")


def effect_rows(fit: EffectsFit, slot: int = 0, key_names: Sequence[str] | None = None) -> DataFrame:
    """The model as rows ``(stage, key_name, key_value, effect, n)``; stage 0 holds ``mu``."""
    spark = fit.tables[0].sparkSession if fit.tables else SparkSession.getActiveSession()
    names = list(key_names) if key_names is not None else [s.key for s in fit.stages]
    head = spark.range(1).select(
        F.lit(0).cast("int").alias("stage"), F.lit(None).cast("string").alias("key_name"),
        F.lit(None).cast("double").alias("key_value"), F.lit(fit.mu).alias("effect"),
        F.lit(fit.n).cast("long").alias("n"))
    parts = [head]
    for j, table in enumerate(fit.tables):
        parts.append(table.select(
            F.lit(j + 1).cast("int").alias("stage"), F.lit(names[j]).alias("key_name"),
            F.col("_k").cast("double").alias("key_value"), F.col("effect")[slot].alias("effect"),
            F.col("n").cast("long").alias("n")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
