"""Exact top-k search by integer inner product over impact-ordered postings.

Components become integers, ``floor(256 * x)``.  Each block of rows has one
posting list per dimension, ordered by value.  For a query, a posting's impact
is what it adds to a score above the least its dimension can add.  Segments of
all lists are processed from high to low quantised impact.  After each level,
the postings still to come can add at most a known sum to any row, so rows that
cannot reach the k-th best sum any more are ruled out.  Processing stops when
few possible members are left, or when nothing is; those are scored exactly.

Vectors that are null or hold null or non-finite components take no part.
Vectors of different lengths are never compared.  Rows that repeat a ``vec_id``
count as the same row.  Ties go to the smaller ``vec_id``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from effectlab.llm.vector_blocks import best_of, every, matrix, search_blocks, usable_vectors
from effectlab.session import Workspace

BEST, SCALE = 5, 256
#: Impact levels, as shares of the largest impact, and the number of rows worth scoring at once.
LEVELS, FEW = (0.5, 0.35, 0.25, 0.15, 0.08, 0.0), 256


class ImpactIndex:
    """Posting lists of one block of integer vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.rows = np.argsort(self.vectors, axis=0, kind="stable").T.copy()
        self.values = np.take_along_axis(self.vectors.T, self.rows, axis=1)

    def search(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows other than ``own``."""
        low, high = self.values[:, 0], self.values[:, -1]
        least = np.minimum(query * low, query * high)
        span = np.maximum(query * low, query * high) - least
        sums = np.full(len(self.ids), least.sum())
        sums[self.ids == own] = np.iinfo(np.int64).min // 2
        done = np.zeros(len(query), np.int64)
        possible = np.arange(len(sums))
        for level in LEVELS:
            bar = int(level * span.max())
            for d in np.flatnonzero((span >= bar) & (query != 0)):
                weight, values = int(query[d]), self.values[d]
                # Impacts of at least ``bar`` lie at the end of the list where the query's sign puts them.
                if weight > 0:
                    upto = len(values) - np.searchsorted(values, low[d] + -(-bar // weight))
                    part = slice(len(values) - upto, len(values) - done[d])
                else:
                    upto = np.searchsorted(values, high[d] - -(-bar // -weight), side="right")
                    part = slice(done[d], upto)
                if upto > done[d]:
                    sums[self.rows[d, part]] += weight * values[part] - least[d]
                    done[d] = upto
            to_come = int(np.minimum(span, max(bar - 1, 0))[done < len(self.ids)].sum())
            if len(sums) > k:
                possible = np.flatnonzero(sums + to_come >= np.partition(sums, -k)[-k])
            if len(possible) <= FEW:
                break
        possible = possible[self.ids[possible] != own]
        scores = self.vectors[possible] @ query
        best = np.lexsort((self.ids[possible], -scores))[:k]
        return self.ids[possible][best], scores[best]


def _search_block(rows: pa.Table, queries: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    index = ImpactIndex(rows.column("id").to_numpy(), matrix(rows.column("vector")))
    found = []
    for name, query in zip(queries.column("id").to_numpy(), matrix(queries.column("vector"))):
        ids, scores = index.search(name, query, BEST)
        found.append((np.full(len(ids), name), ids, scores))
    return tuple(np.concatenate(x) for x in zip(*found))


def top_products(table: DataFrame, asked: Column, work: Workspace) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the best rows of ``table`` (``vec_id, embedding``) for rows where ``asked``."""
    rows = work.write(usable_vectors(table, zeros=True).select(
        F.size("vector").cast("long").alias("group"), "id",
        F.transform("vector", lambda x: F.floor(x * SCALE).cast("long")).alias("vector")), "integers")
    return best_of(search_blocks(rows, rows.where(asked), _search_block, "long"), BEST)


def embedding_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best rows for every fiftieth embedding among all others."""
    return top_products(spark.read.parquet(f"{data_dir}/embeddings.parquet"), every(50),
                        Workspace.fresh(spark, "impact-search"))
