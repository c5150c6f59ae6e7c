"""Error bands that respect groups: whole groups are resampled, never single rows.

Every group is drawn a Poisson(1) number of times, which for many groups equals drawing
them with replacement.  Groups with the same number of rows and nearly the same error are
interchangeable, so they are counted first and the number of their draws comes from one
Poisson distribution.  The work then depends on how much errors differ, not on how many
groups there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESAMPLES = 2000
SEED = 1

#: Steps per unit of the logarithm: groups alike differ by about one percent at most.
FINENESS = 100
#: Tasks that draw; the counted groups are few, but each needs ``RESAMPLES`` draws.
TASKS = 48


def alike_groups(errors: DataFrame, *also: str) -> DataFrame:
    """``series, size, level, groups, n, error``: groups alike in rows and error, counted and summed.

    ``errors`` holds one row per ``series`` (int) and group with its ``n`` rows and the sum
    ``error`` of their squared errors.  The columns ``also`` are summed too.
    """
    step = lambda c: F.round(F.log(F.col(c).cast("double")) * FINENESS).cast("int")
    return errors.groupBy("series", step("n").alias("size"), step("error").alias("level")).agg(
        F.count("*").alias("groups"), *(F.sum(c).alias(c) for c in ("n", "error", *also)))


def _resample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for series, size, level, groups, n, error in batch.itertuples(index=False):
            times = np.random.default_rng([SEED, series, size % (1 << 32), level % (1 << 32)]).poisson(groups, RESAMPLES)
            total = totals.setdefault(series, np.zeros((2, RESAMPLES)))
            total += np.outer((n / groups, error / groups), times)
    for series, (n, error) in totals.items():
        yield pd.DataFrame({"series": series, "resample": np.arange(RESAMPLES), "n": n, "error": error})


def rmse_bands(errors: DataFrame, level: float = 0.95) -> DataFrame:
    """``series, lower, upper``: the band of the root mean squared error of each series.

    ``errors`` is what :func:`alike_groups` takes or, counted already, what it returns.
    """
    alike = errors if "groups" in errors.columns else alike_groups(errors)
    # Groups without any error have no logarithm.
    none = F.lit(-(1 << 31)).cast("int")
    sums = (alike.select("series", F.coalesce("size", none).alias("size"), F.coalesce("level", none).alias("level"), "groups",
                         F.col("n").cast("double"), "error")
            .repartition(TASKS, "series", "size", "level")
            .mapInPandas(_resample, "series int, resample int, n double, error double"))
    drawn = sums.groupBy("series", "resample").agg(F.sqrt(F.try_divide(F.sum("error"), F.sum("n"))).alias("rmse"))
    tail = (1 - level) / 2
    return drawn.groupBy("series").agg(F.percentile("rmse", F.lit(tail)).alias("lower"),
                                       F.percentile("rmse", F.lit(1 - tail)).alias("upper"))
