"""Random forests of regression trees on collapsed rows.

Rows that agree in features and target are one row with a count.  A tree's
bootstrap sample is a Poisson number of draws for each, so no row is copied, and
what a tree must hold is bounded by the number of distinct values, not by the
table.  Trees grow side by side in Spark groups.  Within a tree all nodes of a
level are split at once, without a limit on depth or on the number of cuts.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TREES, NODE_SIZE, SEED = 500, 5, 1
#: Trees that grow in one Spark group.
TOGETHER = 10


def tree_predictions(values: np.ndarray, draws: np.ndarray, sums: np.ndarray, node_size: int = NODE_SIZE) -> np.ndarray:
    """Predictions of one tree for every row of ``values`` (distinct feature values).

    ``draws`` and ``sums`` say how often a row was drawn and what its targets add up
    to.  Nodes of at most ``node_size`` draws stay leaves.  Each split is the cut of
    any feature that lowers the squared error most, halfway between drawn values.
    """
    found, here, node = np.zeros(len(values)), np.arange(len(values)), np.zeros(len(values), int)
    while len(here):
        size, total = np.bincount(node, draws[here]), np.bincount(node, sums[here])
        best, feature, cut = np.zeros(len(size)), np.zeros(len(size), int), np.zeros(len(size))
        drawn = draws[here] > 0
        for j in range(values.shape[1]):
            order = np.lexsort((values[here[drawn], j], node[drawn]))
            rows, owner = here[drawn][order], node[drawn][order]
            x, first = values[rows, j], np.searchsorted(owner, np.arange(len(size)))
            n, s = (np.concatenate([[0.0], np.cumsum(v[rows])]) for v in (draws, sums))
            left_n, left_s = n[1:-1] - n[first][owner[:-1]], s[1:-1] - s[first][owner[:-1]]
            at = np.flatnonzero((owner[:-1] == owner[1:]) & (x[:-1] < x[1:]))
            own, left_n, left_s = owner[at], left_n[at], left_s[at]
            gain = (left_s ** 2 / left_n + (total[own] - left_s) ** 2 / (size[own] - left_n) - total[own] ** 2 / size[own])
            # By node and gain, so the last entry of a node is its best cut.
            ranked = np.lexsort((gain, own))
            top = ranked[np.flatnonzero(np.diff(own[ranked], append=-1))]
            top = top[gain[top] > best[own[top]] + 1e-9]
            best[own[top]], feature[own[top]], cut[own[top]] = gain[top], j, (x[at[top]] + x[at[top] + 1]) / 2
        split = (size > node_size) & (best > 0)
        goes_on = split[node]
        found[here[~goes_on]] = (total / size)[node[~goes_on]]
        here, node = here[goes_on], node[goes_on]
        node = np.unique(2 * node + (values[here, feature[node]] > cut[node]), return_inverse=True)[1]
    return found


def forest_predictions(rows: DataFrame, features: Sequence[str], group: str | None = None, trees: int = TREES,
                       node_size: int = NODE_SIZE, seed: int = SEED) -> DataFrame:
    """Mean prediction over the trees for all feature values in ``rows``.

    ``rows`` holds the features, a target ``y`` and a count ``n``; rows with count 0
    are only predicted.  With a ``group`` (an integer column), every group has a
    forest of its own.  Without any row to learn from, predictions are null.
    """
    features, group_name = list(features), group or "_forest"
    wide = rows if group else rows.withColumn(group_name, F.lit(0))
    # Equal values of a group arrive as one row.
    wide = wide.groupBy(group_name, *features, "y").agg(F.sum("n").alias("n"))
    batches = -(-trees // TOGETHER)

    def grow(data: pd.DataFrame) -> pd.DataFrame:
        data = data.sort_values([*features, "y"], ignore_index=True)
        cells = data.groupby(features, sort=True).ngroup().to_numpy()
        values = data.drop_duplicates(features)[features].to_numpy(float)
        n, y = data["n"].to_numpy(), data["y"].fillna(0).to_numpy(float)
        batch, own = int(data["_batch"].iloc[0]), int(data[group_name].iloc[0])
        total, grown = np.zeros(len(values)), 0
        for tree in range(batch, trees, batches):
            times = np.random.default_rng([seed, abs(own), tree]).poisson(n).astype(float)
            if times.any():
                total += tree_predictions(values, np.bincount(cells, times), np.bincount(cells, times * y), node_size)
                grown += 1
        out = pd.DataFrame(values, columns=features)
        return out.assign(**{group_name: own, "total": total, "grown": grown})

    types = ", ".join(f"{name} double" for name in features)
    grown = (wide.withColumn("_batch", F.explode(F.sequence(F.lit(0), F.lit(batches - 1)))).groupBy(group_name, "_batch")
             .applyInPandas(grow, f"{types}, {group_name} long, total double, grown long"))
    mean = F.when(F.sum("grown") > 0, F.sum("total") / F.sum("grown"))
    out = grown.groupBy(group_name, *features).agg(mean.alias("prediction"))
    return out if group else out.drop(group_name)
