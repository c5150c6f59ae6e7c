"""Mixing documents to target token weights per source, language and topic.

Documents are summed into cells, one per combination of source, language and
topic.  Iterative proportional fitting rakes the cells' token weights until
each margin holds its target share; no cell may get more tokens than it has.
A document is then drawn with its cell's share as probability.  The draw
depends on the document's id alone, or on its text if it has none, so it is the
same in every run and for repeated rows.

A table of targets gives the wanted shares.  Values without one share what is
left, and by default everything, in flattened shares: a value's own share to the
power ``FLATTEN``, so that large sources give up weight to small ones.  Null keys
count as empty ones.  Null and empty texts weigh one token.  An empty table
gives an empty result.  Everything runs as column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from effectlab.session import Workspace

MARGINS = ("source", "lang", "topic")
#: Share of all tokens to keep, and the power that flattens shares into targets.
KEEP, FLATTEN = 0.5, 0.7
#: Raking ends when no cell moves by more than this share of its tokens, or after so many rounds.
CLOSE, ROUNDS = 1e-3, 25
BYTES_PER_TOKEN = 4
#: A text's topic is the first whose pattern occurs in it, also when its contact data is masked.
TOPICS = {
    "licences": r"(?i)licen[cs]ed? ",
    "credentials": r"(?i)(?:token|password|secret) ?[:=]",
    "contacts": r"@[A-Za-z0-9-]+\.|\+[0-9]|<(?:email|phone)>",
    "tables": r" \| \S+ \| ",
}
OTHER_TOPIC = "prose"


def topic_of(text: Column) -> Column:
    found = F
    for name, pattern in TOPICS.items():
        found = found.when(text.rlike(pattern), F.lit(name))
    return found.otherwise(F.lit(OTHER_TOPIC))


def token_weight(text: Column) -> Column:
    """Estimated tokens of a text, from its size in bytes."""
    return F.greatest(F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / BYTES_PER_TOKEN), F.lit(1)).cast("double")


def _keys(docs: DataFrame) -> list[Column]:
    """Margin columns of the documents under names that cannot clash with theirs."""
    value = lambda name: topic_of(F.col("text")) if name == "topic" else F.coalesce(F.col(name).cast("string"), F.lit(""))
    return [value(name).alias(f"_mix_{name}") for name in MARGINS]


def _with_targets(values: DataFrame, targets: DataFrame, key: str) -> DataFrame:
    """Put the wanted shares in the place of ``part``; the other values divide the rest by theirs."""
    wanted = targets.groupBy(F.coalesce(F.col("value").cast("string"), F.lit("")).alias(key)).agg(
        F.sum("share").cast("double").alias("wanted"))
    values = values.join(wanted, key, "left")
    given, others = values.agg(F.sum("wanted"), F.sum(F.when(F.col("wanted").isNull(), F.col("part")))).first()
    if given is None:
        return values
    return values.withColumn("part", F.coalesce("wanted", F.col("part") * (max(0.0, 1 - given) / (others or 1.0))))


def rake(cells: DataFrame, work: Workspace, keep: float = KEEP, flatten: float = FLATTEN,
         targets: DataFrame | None = None) -> DataFrame:
    """Cells (``_mix_`` margins and ``tokens``) with ``weight``, the tokens that each should give.

    ``targets`` holds ``margin`` (one of ``MARGINS``), ``value`` and ``share``, from 0 to 1.

    There is a cell per combination of keys that occurs, so the table is small next to the documents.
    """
    of = lambda name, by: F.sum(name).over(Window.partitionBy(*by))
    total = cells.agg(F.sum("tokens")).first()[0] or 0.0
    for name in MARGINS:
        key = f"_mix_{name}"
        values = cells.groupBy(key).agg(F.pow(F.sum("tokens") / F.lit(total or 1.0), F.lit(flatten)).alias("part"))
        if targets is not None:
            values = _with_targets(values, targets.where(F.col("margin") == name), key)
        parts = values.agg(F.sum("part")).first()[0] or 1.0
        cells = cells.join(values.select(key, (F.col("part") / parts * keep * total).alias(f"_target_{name}")), key)
    current = work.write(cells.withColumn("weight", F.col("tokens") * keep), "rake-0")
    for turn in range(1, ROUNDS + 1):
        moved = current.withColumn("before", F.col("weight"))
        for name in MARGINS:
            factor = F.coalesce(F.try_divide(F.col(f"_target_{name}"), of("weight", [f"_mix_{name}"])), F.lit(0.0))
            moved = moved.withColumn("weight", F.least(F.col("weight") * factor, F.col("tokens")))
        current = work.write(moved, f"rake-{turn}")
        step = current.agg(F.max(F.abs(F.col("weight") - F.col("before")) / F.col("tokens"))).first()[0]
        if step is None or step < CLOSE:
            break
    return current


def mix(docs: DataFrame, work: Workspace, keep: float = KEEP, flatten: float = FLATTEN,
        targets: DataFrame | None = None) -> DataFrame:
    """All rows and columns of ``docs`` with ``_mix_`` keys, ``_mix_tokens``, ``_mix_probability`` and ``_mix_kept``."""
    marked = docs.select("*", *_keys(docs), token_weight(F.col("text")).alias("_mix_tokens"))
    keys = [f"_mix_{name}" for name in MARGINS]
    cells = work.write(marked.groupBy(*keys).agg(F.sum("_mix_tokens").alias("tokens")), "cells")
    share = rake(cells, work, keep, flatten, targets).select(
        *keys, (F.col("weight") / F.col("tokens")).alias("_mix_probability"))
    own = F.xxhash64(F.lit("mix"), F.col("doc_id").cast("long"), F.when(F.col("doc_id").isNull(), F.col("text")))
    draw = F.pmod(own, F.lit(1 << 52)) / float(1 << 52)
    return marked.join(share, keys).withColumn("_mix_kept", draw < F.col("_mix_probability"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its keys, tokens, probability and whether it was drawn."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source", "lang")
    mixed = mix(docs, Workspace.fresh(spark, "mixing"))
    return mixed.select("doc_id", *(F.col(f"_mix_{name}").alias(name) for name in MARGINS),
                        F.col("_mix_tokens").cast("long").alias("tokens"),
                        F.col("_mix_probability").alias("probability"), F.col("_mix_kept").alias("kept"))
