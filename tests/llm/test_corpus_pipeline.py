"""Stages of the corpus pipeline on rows whose ids are null or repeated."""

from __future__ import annotations

import corpus_pipeline
from effectlab.llm import mixing
from effectlab.session import Workspace

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_rows_without_an_id_of_their_own_are_judged_by_themselves(spark, tmp_path):
    # Made-up sentences; the insults stand for toxic text.
    clean = [f"A plain sentence number {i} about rivers, towns and weather." for i in range(120)]
    toxic = [t + " You worthless idiot, idiot!" for t in clean]
    rows = [(i, t) for i, t in enumerate(clean + toxic)] + [(None, toxic[0]), (None, clean[0]), (3, toxic[3])]
    spark.createDataFrame([(i, int(i >= 120), 1) for i in range(240)], "doc_id long, toxic int, quality int").write.parquet(
        f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], SCHEMA)
    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == sorted([*clean, clean[0]])


def test_a_corpus_loaded_twice_keeps_one_row_of_each_text(spark):
    texts = [" ".join(f"w{i}x{j}" for j in range(20)) for i in range(6)]
    docs = spark.createDataFrame([(i if i < 4 else None, t, "en", "web", len(t)) for i, t in enumerate(texts)], SCHEMA)
    kept = corpus_pipeline.drop_copies(spark, docs.union(docs), "")
    assert sorted(r.text for r in kept.collect()) == sorted(texts)


def test_documents_without_ids_are_drawn_one_by_one(spark):
    docs = spark.range(400).selectExpr("cast(null as long) as doc_id", "concat('text ', id + 1000) as text",
                                       "'web' as source", "'en' as lang")
    assert 100 < mixing.mix(docs, Workspace.fresh(spark, "null-mix-test")).where("_mix_kept").count() < 300
