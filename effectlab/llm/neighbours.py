"""Approximate nearest neighbours by inner product, with multiprobe p-stable hashing.

Each table projects vectors on a few random directions and cuts the projections
into steps of fixed width.  A query visits its own bucket and neighbouring
ones, in the order in which they are likeliest to hold near vectors: by the
squared distances from its projections to the bucket's borders.  The exact inner
products of all candidates decide, and the tables' results are merged.

One more coordinate makes all stored vectors equally long, so the nearest by
distance are the largest by inner product.  Queries for which too few
candidates turn up are compared with every row, in blocks.

Vectors that are null, zero or hold null or non-finite components take no part.
Vectors of different lengths are never compared.  Rows that repeat a ``vec_id``
count as the same row.  Ties go to the smaller ``vec_id``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from effectlab.llm.vector_blocks import best_of, every, matrix, search_blocks, usable_vectors
from effectlab.session import Workspace

NEAREST = 20
#: Tables, directions per table, step width for vectors of unit length, and buckets visited per table.
TABLES, DIRECTIONS, WIDTH, PROBES = 6, 2, 1.0, 8
SEED = 11


def probe_order(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Steps to neighbouring buckets, and their order per query, likeliest first.

    ``inside`` holds each projection's place within its step, from 0 to 1.
    """
    steps = np.array(list(product((0, -1, 1), repeat=inside.shape[1])))
    below, above = inside[:, None, :], 1 - inside[:, None, :]
    cost = np.where(steps == 0, 0.0, np.where(steps < 0, below, above)) ** 2
    return steps, np.argsort(cost.sum(axis=2), axis=1, kind="stable")


def buckets(vectors: np.ndarray, longest: float, asked: bool) -> np.ndarray:
    """Bucket numbers per vector: one per table, or for queries all that they visit."""
    scaled = vectors / longest
    rest = np.zeros(len(scaled)) if asked else np.sqrt(np.maximum(0.0, 1 - (scaled ** 2).sum(axis=1)))
    if asked:
        scaled = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
    scaled = np.column_stack([scaled, rest])
    random, out = np.random.default_rng(SEED), []
    for table in range(TABLES):
        directions = random.normal(size=(scaled.shape[1], DIRECTIONS))
        places = scaled @ directions / WIDTH + random.uniform(size=DIRECTIONS)
        cells = np.floor(places).astype(np.int64)
        if asked:
            steps, order = probe_order(places - cells)
            cells = cells[:, None, :] + steps[order[:, :PROBES]]
        else:
            cells = cells[:, None, :]
        number = np.full(cells.shape[:2], vectors.shape[1] * TABLES + table, np.int64)
        for i in range(DIRECTIONS):
            number = number * 2048 + cells[:, :, i] + 1024
        out.append(number)
    return np.concatenate(out, axis=1)


def _hashed(rows: DataFrame, longest: float, asked: bool) -> DataFrame:
    """``group, id, vector`` for every bucket of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch.column("vector").offsets.to_numpy())
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                found = buckets(matrix(pa.chunked_array([part.column("vector")])), longest, asked)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("vector"), pa.array(list(found), pa.list_(pa.int64()))],
                    ["id", "vector", "groups"])

    return rows.mapInArrow(run, "id long, vector array<double>, groups array<long>").select(
        F.explode("groups").alias("group"), "id", "vector")


def _largest_products(rows: pa.Table, queries: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest rows of each query within a block."""
    order = np.argsort(rows.column("id").to_numpy(), kind="stable")
    ids, stored = rows.column("id").to_numpy()[order], matrix(rows.column("vector"))[order]
    names, asked = queries.column("id").to_numpy(), matrix(queries.column("vector"))
    found = []
    for at in range(0, len(names), 128):
        scores = np.einsum("ij,kj->ik", asked[at:at + 128], stored, optimize=True)
        scores[names[at:at + 128, None] == ids] = -np.inf
        for name, query, row in zip(names[at:at + 128], asked[at:at + 128], scores):
            least = np.partition(row, -NEAREST)[-NEAREST] if len(row) > NEAREST else -np.inf
            near = np.flatnonzero((row >= least - 1e-9 * np.abs(row[row > -np.inf]).max(initial=0)) & (row > -np.inf))
            # The matrix product rounds differently in every block; this sum gives a pair the same score in each.
            exact = (stored[near] * query).sum(axis=1)
            best = np.argsort(-exact, kind="stable")[:NEAREST]
            found.append((np.full(len(best), name), ids[near][best], exact[best]))
    return tuple(np.concatenate(x) for x in zip(*found))


def nearest_neighbours(table: DataFrame, asked: Column, work: Workspace) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the nearest rows of ``table`` (``vec_id, embedding``) for rows where ``asked``."""
    rows = work.write(usable_vectors(table, zeros=False), "vectors")
    longest = rows.agg(F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)))).first()[0] or 1.0
    queries = rows.where(asked)
    hits = search_blocks(_hashed(rows, longest, False), _hashed(queries, longest, True), _largest_products, "double")
    found = work.write(best_of(hits, NEAREST), "found")

    length = lambda x: x.withColumn("group", F.size("vector").cast("long"))
    enough = found.where(F.col("rank") == NEAREST).select(F.col("query_id").alias("id"))
    short = work.write(length(queries.join(enough, "id", "left_anti")), "short")
    if not short.take(1):
        return found
    rest = search_blocks(length(rows), short, _largest_products, "double")
    return found.join(enough.withColumnRenamed("id", "query_id"), "query_id", "left_semi").union(best_of(rest, NEAREST))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest neighbours of every twentieth embedding among all others."""
    return nearest_neighbours(spark.read.parquet(f"{data_dir}/embeddings.parquet"), every(20),
                              Workspace.fresh(spark, "neighbours"))
