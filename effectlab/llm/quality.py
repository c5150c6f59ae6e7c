"""Text quality by the votes of the nearest labelled documents.

A text's terms are the shapes of its words (letters, capitals, digits and signs,
runs shortened) and whether its longer words have occurred in it before.  A
singular value decomposition of the labelled documents' weighted term counts
gives a latent space of a few dimensions.  The labelled vectors are bounded in
number and broadcast; exact cosines of every document with all of them are
computed block by block, and the nearest vote with their similarity as weight.

Null and empty texts have the single term "empty".  Without usable labels every
score is 1, so that nothing is judged bad for want of evidence.  Repeated
rows get equal scores.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effectlab.llm.labelled import id_checksum, labelled_sample

#: Ids whose checksum leaves this remainder are never learnt from.
FOLDS, HELD_OUT = 5, 0
THRESHOLD = 0.3
#: Labelled documents that vote, at most; hashed terms; latent dimensions; voters per document.
LABELLED, TERMS, LATENT, VOTERS = 3_000, 512, 24, 15
BLOCK = 512
_RUNS = [(re.compile(r"[^\W\d_A-ZÀ-ÖØ-ÞŒ]+"), "a"), (re.compile(r"[A-ZÀ-ÖØ-ÞŒ]+"), "A"), (re.compile(r"\d+"), "9"),
         (re.compile(r"([^\w])\1+"), r"\1\1")]
_EMPTY, _NEW, _AGAIN, _TWICE = range(4)
_RESERVED = 4


class WordShapes(dict):
    """Term number of each word's shape, remembered up to a bound."""

    def __missing__(self, word: str) -> int:
        shape = word
        for pattern, sign in _RUNS:
            shape = pattern.sub(sign, shape)
        if len(self) > 300_000:
            self.clear()
        self[word] = found = _RESERVED + zlib.crc32(shape.encode()) % (TERMS - _RESERVED)
        return found


def term_counts(text: str | None, shapes: WordShapes) -> np.ndarray:
    """Logarithmic shares of a text's terms."""
    words = (text or "").split()
    counts = np.bincount(np.fromiter((shapes[w] for w in words), np.int64, len(words)), minlength=TERMS).astype(np.float64)
    if not words:
        counts[_EMPTY] = 1
        return counts
    longer = [w for w in words if len(w) > 4]
    counts[_NEW] = len(set(longer))
    counts[_AGAIN] = len(longer) - counts[_NEW]
    counts[_TWICE] = sum(a == b for a, b in zip(words, words[1:]))
    return np.log1p(100 * counts / len(words))


def _vectors(texts: list[str | None], shapes: WordShapes) -> np.ndarray:
    return np.array([term_counts(t, shapes) for t in texts], np.float64).reshape(-1, TERMS)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``score`` between 0 and 1 and ``predicted``."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes = WordShapes()
        for batch in batches:
            found = _vectors(batch.column("text").to_pylist(), shapes).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), pa.array([x.tobytes() for x in found], pa.binary())],
                ["doc_id", "label", "counts"])

    sample = labelled_sample(docs, labels, "quality", FOLDS, HELD_OUT, LABELLED)
    known = sorted(sample.mapInArrow(count, "doc_id long, label int, counts binary").collect())
    if not known:
        return docs.select("doc_id", F.lit(1.0).alias("score"), F.lit(1).alias("predicted"))
    votes = np.array([r.label for r in known], np.float64)
    rows = np.array([np.frombuffer(r.counts, np.float32) for r in known], np.float64)
    weights = np.log((1 + len(rows)) / (1 + (rows > 0).sum(axis=0))) + 1
    _, _, axes = np.linalg.svd(rows * weights, full_matrices=False)
    latent = weights[:, None] * axes[:LATENT].T
    voters = docs.sparkSession.sparkContext.broadcast((latent, _unit(rows @ latent), votes))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        latent, nearest_to, votes = voters.value
        shapes, k = WordShapes(), min(VOTERS, len(votes))
        for whole in batches:
            for at in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(at, BLOCK)
                cosines = _unit(_vectors(batch.column("text").to_pylist(), shapes) @ latent) @ nearest_to.T
                best = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
                weight = np.maximum(np.take_along_axis(cosines, best, axis=1), 1e-6)
                found = np.clip((weight * votes[best]).sum(axis=1) / weight.sum(axis=1), 0, 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(found), pa.array((found >= THRESHOLD).astype(np.int32))],
                    ["doc_id", "score", "predicted"])

    return docs.mapInArrow(score, "doc_id long, score double, predicted int")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; ``held_out`` marks rows that were never learnt from."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    scored = score_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return scored.select("doc_id", (id_checksum() % FOLDS == HELD_OUT).alias("held_out"), "score", "predicted")
