"""Shared steps of searches in blocks: usable vectors, even blocks, and merged results.

A search compares a stated set of queries with stored rows, block by block.
Each group of rows that belong together (a hash bucket, or the whole table) is
cut into blocks of bounded size on both sides, so no task holds more than one
block of rows and one of queries however many rows share a group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS, QUERIES = 8192, 1024
HITS = "query_id long, vec_id long, score {}"


def usable_vectors(table: DataFrame, zeros: bool) -> DataFrame:
    """``id, vector`` (doubles) of rows whose vector is present and finite; zero vectors only if wanted.

    Of the usable vectors that share an id, the smallest counts.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = table.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")).where(
        F.col("id").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", lambda x: bad(x.cast("double"))))
    if not zeros:
        rows = rows.where(F.exists("vector", lambda x: x != 0))
    return rows.groupBy("id").agg(F.min("vector").alias("vector")).select(
        "id", F.transform("vector", lambda x: x.cast("double")).alias("vector"))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """The vectors of a column, all of one length, as the rows of a matrix."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _spread(side: DataFrame, sizes: DataFrame, own: str, other: str, most: dict[str, int]) -> DataFrame:
    """Put each row into one block of its own side and repeat it for every block of the other side."""
    count = lambda name: F.ceil(F.col(f"{name}_rows") / F.lit(most[name]))
    return (side.join(sizes, "group")
            .withColumn(f"{own}_block", F.pmod(F.xxhash64("id"), count(own)).cast("int"))
            .withColumn(f"{other}_block", F.explode(F.sequence(F.lit(0), (count(other) - 1).cast("int"))))
            .select("group", "stored_block", "asked_block", "id", "vector"))


def search_blocks(stored: DataFrame, asked: DataFrame, compare, score_type: str,
                  most_rows: int = ROWS, most_queries: int = QUERIES) -> DataFrame:
    """Run ``compare(rows, queries)`` on every pair of blocks within a ``group``; both sides hold ``group, id, vector``."""
    # Both sides may come from one table; new column identities keep them apart.
    asked = asked.select(*(F.col(c).alias(c, metadata={}) for c in ("group", "id", "vector")))
    rows, queries = (x.groupBy("group").agg(F.count("*").alias(f"{name}_rows"))
                     for x, name in ((stored, "stored"), (asked, "asked")))
    sizes = rows.join(queries, "group")
    most = {"stored": most_rows, "asked": most_queries}
    keys = ("group", "stored_block", "asked_block")
    left = _spread(stored, sizes, "stored", "asked", most).groupBy(*keys)
    right = _spread(asked, sizes, "asked", "stored", most).groupBy(*keys)
    kind = {"double": pa.float64(), "long": pa.int64()}[score_type]

    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = compare(rows, queries) if rows.num_rows and queries.num_rows else ([], [], [])
        return pa.table({"query_id": pa.array(found[0], pa.int64()), "vec_id": pa.array(found[1], pa.int64()),
                         "score": pa.array(found[2], kind)})

    return left.cogroup(right).applyInArrow(run, HITS.format(score_type))


def best_of(hits: DataFrame, k: int) -> DataFrame:
    """The ``k`` best distinct hits of each query, ranked from 1; ties go to the smaller ``vec_id``."""
    rank = F.dense_rank().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (hits.withColumn("rank", rank).where(F.col("rank") <= k).distinct()
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))


def every(n: int) -> Column:
    return F.pmod(F.col("id"), F.lit(n)) == 0
