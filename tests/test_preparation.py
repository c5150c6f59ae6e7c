"""Preparation operators and splits on small rows built here, odd rows included."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from effectlab.operators.prepare import detail_join, drop_incomplete, null_audit, with_spreads
from effectlab.operators.split import nested_split, null_safe_anti_join, stratified_holdout, with_order_numbers
from effectlab.session import Workspace
from effectlab.functions.columns import rmse

GAMES = "GAME_ID long, PTS_home long, PTS_away long, FG_PCT_home double, FG_PCT_away double"


def test_spreads_and_incomplete_rows(spark):
    rows = [(1, 100, 90, 0.5, 0.4), (2, None, 90, 0.5, 0.4), (3, 80, 99, float("nan"), 0.4), (3, 80, 99, 0.3, 0.4)]
    df = spark.createDataFrame(rows, GAMES)
    kept = drop_incomplete(df)
    assert sorted(r["GAME_ID"] for r in kept.collect()) == [1, 3]
    spreads = with_spreads(kept, ["PTS", "FG_PCT"]).orderBy("GAME_ID").collect()
    assert [r["PTS_spread"] for r in spreads] == [10, -19]
    assert spreads[0]["FG_PCT_spread"] == 0.5 - 0.4


def test_null_audit_lists_each_missing_value(spark):
    rows = [(1, None, 90, 0.5, None), (2, 100, 90, float("nan"), 0.4), (2, 100, 90, float("nan"), 0.4)]
    df = spark.createDataFrame(rows, GAMES)
    got = {(r["column_name"], r["GAME_ID"], r["occurrences"]) for r in null_audit(df, ["GAME_ID"]).collect()}
    assert got == {("PTS_home", 1, 1), ("FG_PCT_away", 1, 1), ("FG_PCT_home", 2, 2)}


def test_left_join_keeps_games_without_players(spark):
    games = spark.createDataFrame([(1, 10), (2, 20)], "GAME_ID long, PTS_spread long")
    details = spark.createDataFrame([(1, 7, 30), (1, 8, 12), (9, 1, 5)], "GAME_ID long, PLAYER_ID long, PTS long")
    out = detail_join(games, details, ["PLAYER_ID", "PTS"]).collect()
    assert sorted((r["GAME_ID"], r["PLAYER_ID"]) for r in out) == [(1, 7), (1, 8), (2, None)]


def test_null_safe_anti_join(spark):
    left = spark.createDataFrame([(1, None), (2, "a"), (3, "b")], "k long, v string")
    right = spark.createDataFrame([(1, None), (3, "b")], "k long, v string")
    assert [r["k"] for r in null_safe_anti_join(left, right).collect()] == [2]


def test_rmse_is_missing_when_any_prediction_is(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, None)], "y double, p double")
    assert df.agg(rmse("y", "p")).first()[0] is None
    df = spark.createDataFrame([(1.0, 2.0), (3.0, 1.0)], "y double, p double")
    assert df.agg(rmse("y", "p")).first()[0] == math.sqrt(2.5)


def _rows(spark, n=997):
    # Made-up margins with many repeats and a null target row.
    data = [(f"g{i}", (i * 37) % 41 - 20) for i in range(n)] + [("gnull", None)]
    return spark.createDataFrame(data, "row_key string, PTS_spread long")


def test_holdout_has_exact_counts_per_stratum(spark):
    df = _rows(spark)
    out = stratified_holdout(df, "PTS_spread", "row_key", 0.1, 1, "outer").cache()
    per = out.where(F.col("stratum").isNotNull()).groupBy("stratum").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("held_out").alias("held")).collect()
    for r in per:
        assert r["held"] == math.ceil(0.1 * r["n"])
    assert out.count() == df.count()
    assert out.where(F.col("PTS_spread").isNull()).first()["held_out"] is False


def test_split_does_not_depend_on_partitioning(spark):
    df = _rows(spark)
    a = nested_split(df, "PTS_spread", "row_key", seed=5).select("row_key", "set")
    b = nested_split(df.repartition(7), "PTS_spread", "row_key", seed=5).select("row_key", "set")
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.select("row_key").distinct().count() == df.count()


def test_quota_that_ends_among_copies_of_one_row_is_met_exactly(spark):
    # Five keys with 200 copies each: the tenth ends inside one of them.
    df = spark.createDataFrame([(f"k{i % 5}", 1 + i % 2) for i in range(1000)], "row_key string, PTS_spread long")
    out = stratified_holdout(df, "PTS_spread", "row_key", 0.1, 1, "outer")
    counts = out.groupBy("stratum").agg(F.count("*").alias("n"), F.count_if("held_out").alias("held")).collect()
    assert all(r["held"] == math.ceil(0.1 * r["n"]) for r in counts)


def test_stored_order_numbers_give_the_same_split_without_another_hash(spark):
    df = _rows(spark)
    stored = with_order_numbers(df, "row_key", 5)
    a, b = (nested_split(x, "PTS_spread", "row_key", seed=5).select("row_key", "set") for x in (df, stored))
    assert sorted(a.collect()) == sorted(b.collect())
    held = stratified_holdout(stored.cache(), "PTS_spread", "row_key", 0.1, 5, "outer").select("row_key", "held_out")
    assert "md5" not in held._jdf.queryExecution().optimizedPlan().toString().split("InMemoryRelation")[0]


def test_stored_copies_of_one_row_meet_the_quota_exactly(spark):
    # Made-up rows: five keys with 200 copies each, so that the tenth ends inside one of them.
    df = spark.createDataFrame([(f"k{i % 5}", 1 + i % 2) for i in range(1000)], "row_key string, PTS_spread long")
    stored = Workspace.fresh(spark, "copies-test").write(with_order_numbers(df, "row_key", 1), "rows")
    a, b = (nested_split(x, "PTS_spread", "row_key").groupBy("row_key", "PTS_spread", "set").count() for x in (df, stored))
    assert sorted(a.collect()) == sorted(b.collect())
    assert "Union" not in nested_split(stored, "PTS_spread", "row_key")._jdf.queryExecution().optimizedPlan().toString()
