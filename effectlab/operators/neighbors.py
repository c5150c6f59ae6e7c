"""Exact k-nearest-neighbour regression on two features, without an all-pairs join.

Training rows are first collapsed to distinct points with their count and
target sum, and queries to distinct points.  Both are placed on a square
grid of width ``h``; each query is joined only to the points of its own and
the eight neighbouring cells, which contain every point within distance
``h``.  Per query, candidates are summed per distance and a running count
over increasing distance finds the k-th smallest distance ``d_k``; every
point at distance ``<= d_k`` is used, so ties at the k-th distance are all
kept.  A query is settled when ``d_k <= h``.  Unsettled queries go to the
next round with ``h`` doubled, until the grid covers the whole range, so
the result is exact without a cap on candidates.

``group`` (for example a bootstrap replicate) keeps independent problems
apart: points and queries only meet within the same group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from effectlab.session import Workspace


def collapse_points(df: DataFrame, features: Sequence[str], target: str, weight: str | None = None,
                    group: str | None = None) -> DataFrame:
    w = F.lit(1.0) if weight is None else F.col(weight).cast("double")
    keys = ([group] if group else []) + list(features)
    return (df.where(w > 0).groupBy(*keys)
            .agg(F.sum(w).alias("_c"), F.sum(w * F.col(target).cast("double")).alias("_s")))


def knn_predictions(points: DataFrame, queries: DataFrame, features: Sequence[str], ks: Sequence[int],
                    workspace: Workspace, group: str | None = None) -> DataFrame:
    """Prediction per distinct query point and k: mean target of all points within ``d_k``.

    ``points`` has ``features``, ``_c`` (count) and ``_s`` (target sum) as made
    by :func:`collapse_points`; ``queries`` has the feature columns.  Returns
    the group and feature columns plus ``pred_<k>`` for each k.
    """
    f1, f2 = features
    keys = ([group] if group else [])
    k_max = max(ks)
    stats = points.agg(F.min(f1), F.max(f1), F.min(f2), F.max(f2), F.sum("_c")).first()
    qstats = queries.agg(F.min(f1), F.max(f1), F.min(f2), F.max(f2)).first()
    lo1, hi1, lo2, hi2, total = (float(v) if v is not None else 0.0 for v in stats)
    q = [float(v) if v is not None else 0.0 for v in qstats]
    # The grid must reach from any query to any point once it covers everything.
    span = max(max(hi1, q[1]) - min(lo1, q[0]), max(hi2, q[3]) - min(lo2, q[2]), 1e-12)
    area = max((hi1 - lo1) * (hi2 - lo2), span * span * 1e-6)
    h = max(math.sqrt(2.0 * k_max * area / (math.pi * max(total, 1.0))), span * 1e-6)

    pending = workspace.write(queries.select(*keys, *features).distinct(), "knn_round0")
    done = []
    for rnd in count():
        covers_all = h >= 2.0 * span
        settled = _knn_round(points, pending, f1, f2, ks, keys, h, covers_all)
        settled = workspace.write(settled, f"knn_settled{rnd}")
        done.append(settled.where(F.col("_settled")).drop("_settled"))
        left = settled.where(~F.col("_settled")).select(*keys, f1, f2)
        if covers_all or left.limit(1).count() == 0:
            break
        pending = workspace.write(left, f"knn_round{rnd + 1}")
        h *= 2.0
    out = done[0]
    for d in done[1:]:
        out = out.unionByName(d)
    return out


def _knn_round(points: DataFrame, queries: DataFrame, f1: str, f2: str, ks: Sequence[int],
               keys: list[str], h: float, covers_all: bool) -> DataFrame:
    def cell(c: str):
        return F.floor(F.col(c) / F.lit(h)).cast("long")

    pts = points.select(*keys, F.col(f1).alias("_p1"), F.col(f2).alias("_p2"), "_c", "_s",
                        cell(f1).alias("_cx"), cell(f2).alias("_cy"))
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                        for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    qs = (queries.select(*keys, f1, f2, cell(f1).alias("_qx"), cell(f2).alias("_qy"))
          .withColumn("_o", F.explode(offsets))
          .select(*keys, f1, f2, (F.col("_qx") + F.col("_o.dx")).alias("_cx"),
                  (F.col("_qy") + F.col("_o.dy")).alias("_cy")))
    pairs = qs.join(pts, keys + ["_cx", "_cy"], "inner")
    dist = F.sqrt(F.pow(F.col(f1) - F.col("_p1"), 2) + F.pow(F.col(f2) - F.col("_p2"), 2))
    by_distance = (pairs.groupBy(*keys, f1, f2, dist.alias("_d"))
                   .agg(F.sum("_c").alias("_c"), F.sum("_s").alias("_s")))
    qkey = keys + [f1, f2]
    running = Window.partitionBy(*qkey).orderBy("_d").rowsBetween(Window.unboundedPreceding, 0)
    cum = by_distance.withColumns({"_cc": F.sum("_c").over(running), "_cs": F.sum("_s").over(running)})
    aggs = [F.max("_cc").alias("_total")]
    for k in ks:
        reach = F.when(F.col("_cc") >= k, F.col("_d"))
        aggs.append(F.min_by(F.col("_cs") / F.col("_cc"), reach).alias(f"pred_{k}"))
        aggs.append(F.min(reach).alias(f"_dk_{k}"))
    all_mean = F.max_by(F.col("_cs") / F.col("_cc"), F.col("_d")).alias("_all")
    found = cum.groupBy(*qkey).agg(*aggs, all_mean)
    # Queries without any candidate in their cells stay unsettled.
    per_query = queries.select(*qkey).join(found, qkey, "left")
    k_max = max(ks)
    settled = F.coalesce(F.col(f"_dk_{k_max}") <= F.lit(h), F.lit(False))
    if covers_all:
        settled = F.lit(True)
    preds = {f"pred_{k}": F.coalesce(F.col(f"pred_{k}"), F.col("_all")) if covers_all else F.col(f"pred_{k}")
             for k in ks}
    return per_query.select(*qkey, *[preds[f"pred_{k}"].alias(f"pred_{k}") for k in ks],
                            settled.alias("_settled"))
