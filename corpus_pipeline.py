"""Cleaning a document corpus for training, stage by stage.

Each stage takes the documents that the one before it kept, and its result is
stored and read again.  All stages but the last return the columns of the
documents table.  Ids may be null or repeated: every row is judged by itself.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effectlab.llm import mixing, near_duplicates, personal_data, pieces, toxicity
from effectlab.session import Workspace

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = toxicity.score_toxicity(docs.select(*COLUMNS), labels, Workspace.fresh(spark, "toxicity"), whole=True)
    return scored.where("predicted = 0").select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    work = Workspace.fresh(spark, "near-duplicates")
    # The rows' own keys are stored before use, because they can change when they are computed again.
    rows = work.write(docs.select(*COLUMNS, F.monotonically_increasing_id().alias("_row")), "rows")
    found = near_duplicates.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), work)
    copies = found.where("not kept").select(F.col("doc_id").alias("_row"))
    return rows.join(copies, "_row", "left_anti").select(*COLUMNS)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind, and count the characters anew."""
    found = personal_data.find_personal_data(docs, Workspace.fresh(spark, "personal-data"))
    masked = found.withColumn("text", personal_data.mask(F.col("text"), F.col("_spans")))
    return masked.withColumn("n_chars", F.when(F.size("_spans") > 0, F.length("text").cast("long"))
                             .otherwise(F.col("n_chars"))).select(*COLUMNS)


def draw_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and topics reach their target weights."""
    return mixing.mix(docs, Workspace.fresh(spark, "mixing")).where("_mix_kept").select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts into piece ids, with the decoded text's digest as proof."""
    return pieces.encode_pieces(docs, f"{os.environ['TOKENIZER_DIR']}/{pieces.MODEL}").drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("personal_data", mask_personal_data),
    ("mixing", draw_mix),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns what the last one makes."""
    work = Workspace.fresh(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = work.write(stage(spark, docs, sf_dir), name)
    return docs
