"""Vector searches against brute force, on small made-up vectors with ties, nulls and unequal norms."""

from __future__ import annotations

import numpy as np
import pytest

from effectlab.llm.impact_search import top_products
from effectlab.llm.neighbours import nearest_neighbours
from effectlab.llm.vector_blocks import every
from effectlab.session import Workspace

SCHEMA = "vec_id long, embedding array<float>, score double, id long"


@pytest.fixture(scope="module")
def vectors():
    rows = np.random.default_rng(2).normal(size=(300, 16)).astype(np.float32) / 4
    rows[40:60] = rows[0]
    return rows


def table(spark, vectors):
    bad = [None, [], [None] * 16, [float("nan")] * 16]
    rows = [(i, v.tolist(), 0.0, 0) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows + [(1000 + i, v, 0.0, 0) for i, v in enumerate(bad)], SCHEMA)


def best(vectors, query, k):
    scores = vectors @ vectors[query]
    order = np.lexsort((np.arange(len(vectors)), -scores))
    return [(int(i), scores[i]) for i in order if i != query][:k]


def test_top_products_are_exact(spark, vectors):
    found = top_products(table(spark, vectors), every(20), Workspace.fresh(spark, "top-test")).collect()
    whole = np.floor(vectors.astype(np.float64) * 256).astype(np.int64)
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in found}
    assert got == {(q, n + 1): hit for q in range(0, 300, 20) for n, hit in enumerate(best(whole, q, 5))}


def test_neighbours_reach_the_recall(spark, vectors):
    found = nearest_neighbours(table(spark, vectors), every(20), Workspace.fresh(spark, "near-test")).collect()
    exact = {(q, i) for q in range(0, 300, 20) for i, _ in best(vectors.astype(np.float64), q, 20)}
    assert len(found) == len(exact)
    assert len({(r.query_id, r.vec_id) for r in found} & exact) >= 0.9 * len(exact)


def test_repeated_rows_take_no_places(spark, vectors):
    once = table(spark, vectors[60:90])
    other = once.selectExpr("vec_id", "transform(embedding, x -> float(x + 9)) as embedding", "score", "id")
    for search in (top_products, nearest_neighbours):
        found = [sorted(search(rows, every(10), Workspace.fresh(spark, "twice-test")).collect())
                 for rows in (once, once.union(once).union(other))]
        assert found[0] == found[1] and found[0]


def test_few_and_no_rows(spark, vectors):
    few, none = table(spark, vectors[:4]), table(spark, vectors[:0])
    for search, kept in ((nearest_neighbours, 3), (top_products, 3)):
        assert search(few, every(50), Workspace.fresh(spark, "few-test")).count() == kept
        assert search(none, every(50), Workspace.fresh(spark, "none-test")).count() == 0
