"""Toxicity scores from boosted trees over a few dense features.

The features of a text are densities of lexicon words, how many of them stand
next to a word in the second person, and the rates of capitals, exclamation
marks and disguised words (letters replaced by digits or signs).

The lexicon is learnt: word beginnings that toxic training documents use far
more often than clean ones, so inflected forms count in every language.  Trees
learn from features that a lexicon of the other half of the documents gives;
isotonic regression on rows that the trees have not seen turns their output
into probabilities.

Null texts count as empty; they have no hits and get the score of such a row.
With no usable labels, or only one label, every score is the share of toxic
labels (0 without labels).  Repeated rows get equal scores.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from effectlab.llm.labelled import id_checksum, labelled_sample
from effectlab.session import Workspace

#: Ids whose checksum leaves this remainder are never learnt from.
FOLDS, HELD_OUT = 4, 2
THRESHOLD = 0.3
#: Labelled documents that lexicon and trees learn from, at most, and terms in the lexicon.
LABELLED, LEXICON = 16_000, 2_000
#: Lengths of the word beginnings that are candidates for the lexicon.
STEMS = range(4, 11)
#: A lexicon term occurs in so many toxic documents and is so many times likelier there.
SUPPORT, LIKELIER = 3, 12.0
#: Words within this distance of a second-person word count as addressed to someone.
NEAR = 3

SECOND_PERSON = frozenset("""you your yours yourself u ur tu te ti toi vous votre vos ton ta tes du dich dir dein deine
    euch euer sie ihr usted ustedes vosotros tus eres""".split())
#: Signs and digits that stand in for letters.
DISGUISES = str.maketrans("013457$@", "oieastsa")
_LETTERS = re.compile(r"[^\W\d_]+")
_INSIDE = re.compile(r"[^\W\d_][^\w\s'’.-]*[\d$@*][^\w\s]*[^\W\d_]")

FEATURES = ["hits", "weight", "hit_density", "weight_density", "addressed", "second_person", "capitals",
            "exclamations", "disguised", "length"]
_HIT, _PERSON, _CAPITALS, _EXCLAIMS, _DISGUISED = 1, 2, 4, 8, 16


def plain_word(word: str) -> str:
    """Lower-case letters of a word, disguises undone and signs around it dropped."""
    found = _LETTERS.findall(word.lower() if not _INSIDE.search(word) else word.lower().translate(DISGUISES))
    return "".join(found)


class WordMarks(dict):
    """Marks of each word (bits, and the lexicon weight in tenths above them), remembered up to a bound."""

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon = lexicon

    def __missing__(self, word: str) -> int:
        plain = plain_word(word)
        weight = max((self.lexicon.get(plain[:n], 0.0) for n in (*STEMS, len(plain))), default=0.0)
        marks = ((_HIT if weight else 0) | (_PERSON if plain in SECOND_PERSON else 0)
                 | (_CAPITALS if len(plain) > 1 and word.isupper() else 0)
                 | (_EXCLAIMS if "!" in word else 0) | (_DISGUISED if _INSIDE.search(word) else 0)
                 | int(10 * weight) << 5)
        if len(self) > 300_000:
            self.clear()
        self[word] = marks
        return marks


def text_features(text: str | None, marks: WordMarks) -> list[float]:
    words = (text or "").split()
    n = max(1, len(words))
    found = np.fromiter((marks[w] for w in words), np.int64, len(words))
    hit, person = found & _HIT > 0, found & _PERSON > 0
    weight, hits = float((found >> 5).sum()) / 10, int(hit.sum())
    addressed = 0
    if hits and person.any():
        at = np.flatnonzero(person)
        near = np.searchsorted(at, np.flatnonzero(hit))
        gaps = np.minimum(np.abs(at[np.minimum(near, len(at) - 1)] - np.flatnonzero(hit)),
                          np.abs(at[np.maximum(near - 1, 0)] - np.flatnonzero(hit)))
        addressed = int((gaps <= NEAR).sum())
    rate = lambda bit: float(np.count_nonzero(found & bit)) / n
    return [hits, weight, hits / n, weight / n, addressed / n, rate(_PERSON), rate(_CAPITALS), rate(_EXCLAIMS),
            rate(_DISGUISED), float(np.log1p(len(words)))]


def features(docs: DataFrame, lexicons: list[dict[str, float]], keep: str = "") -> DataFrame:
    """``doc_id``, the columns of ``keep`` (a schema string) and the features.

    With two lexicons, rows whose ``half`` is 0 are scored with the first.
    """
    schema = f"doc_id long, {keep + ', ' if keep else ''}" + ", ".join(f"{f} double" for f in FEATURES)
    names = StructType.fromDDL(keep).names if keep else []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = [WordMarks(x) for x in lexicons]
        for batch in batches:
            halves = batch.column("half").to_pylist() if len(marks) > 1 else [0] * batch.num_rows
            rows = [text_features(t.as_py(), marks[h]) for t, h in zip(batch.column("text"), halves)]
            columns = np.array(rows, np.float64).reshape(-1, len(FEATURES)).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(batch.column(c) for c in names),
                                              *(pa.array(c) for c in columns)], ["doc_id", *names, *FEATURES])

    return docs.mapInArrow(run, schema)


def learn_lexicons(sample: DataFrame, work: Workspace) -> list[dict[str, float]]:
    """Lexicons of half 1, of half 0 and of all of ``sample`` (``text, label, half``), with log likelihood ratios."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label, half in zip(*(batch.column(c).to_pylist() for c in ("text", "label", "half"))):
                words = {plain_word(w) for w in (text or "").split()}
                found = {w[:n] for w in words for n in (*STEMS, len(w)) if len(w) >= n and len(w[:n]) > 2}
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(found), pa.string()), pa.array([label] * len(found), pa.int32()),
                     pa.array([half] * len(found), pa.int32())], ["term", "label", "half"])

    totals = {(r.label, r.half): r.n for r in sample.groupBy("label", "half").agg(F.count("*").alias("n")).collect()}
    count = lambda label, half: F.count(F.when((F.col("label") == label) & (F.col("half") == half), 1))
    counted = sample.mapInArrow(terms, "term string, label int, half int").groupBy("term").agg(
        *(count(label, half).alias(f"n{label}{half}") for label in (0, 1) for half in (0, 1)))
    # Every lexicon asks for this support, so the terms are counted once and few are stored.
    counted = work.write(counted.where(F.col("n10") + F.col("n11") >= SUPPORT), "terms")
    lexicons = []
    for halves in ((1,), (0,), (0, 1)):
        toxic, clean = (sum((F.col(f"n{label}{h}") for h in halves), F.lit(0)) for label in (1, 0))
        n_toxic, n_clean = (sum(totals.get((label, h), 0) for h in halves) for label in (1, 0))
        ratio = ((toxic + 0.1) / (n_toxic + 1)) / ((clean + 0.5) / (n_clean + 1))
        # A term needs support that chance does not give: its count grows with the sample.
        enough = (toxic >= max(SUPPORT, n_toxic // 200)) & (ratio >= LIKELIER)
        lexicons.append((counted.where(enough).select("term", F.log(ratio).alias("weight"), toxic.alias("n"))
                         .orderBy(F.desc("n"), "term").limit(LEXICON), halves))
    both = None
    for i, (lexicon, _) in enumerate(lexicons):
        lexicon = lexicon.select(F.lit(i).alias("i"), "term", "weight")
        both = lexicon if both is None else both.union(lexicon)
    out: list[dict[str, float]] = [{}, {}, {}]
    for row in both.collect():
        out[row.i][row.term] = row.weight
    return out


def score_toxicity(docs: DataFrame, labels: DataFrame, work: Workspace, whole: bool = False) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``score`` between 0 and 1 and ``predicted``.

    With ``whole``, the struct ``row`` holds the row itself, for callers whose ids may be null or repeated.
    """
    row = [F.struct(*docs.columns).alias("row")] if whole else []
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *row)
    more = ["row"] if whole else []
    schema = f"row {docs.schema['row'].dataType.simpleString()}" if whole else ""
    sample = work.write(labelled_sample(docs, labels, "toxic", FOLDS, HELD_OUT, LABELLED)
                        .withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(8)).cast("int"))
                        .withColumn("half", F.col("fold") % 2), "sample")
    shares = {r.label: r.n for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(shares) < 2:
        score = F.lit(float(next(iter(shares), 0)))
        return docs.select("doc_id", score.alias("score"), (score >= THRESHOLD).cast("int").alias("predicted"), *more)

    lexicons = learn_lexicons(sample, work)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    known = assembler.transform(work.write(
        features(sample, lexicons[:2], "label int, fold int").coalesce(4), "known"))
    fit, rest = known.where("fold < 6"), known.where("fold >= 6")
    if fit.select("label").distinct().count() < 2 or rest.select("label").distinct().count() < 2:
        fit = rest = known
    trees = GBTClassifier(labelCol="label", maxIter=16, maxDepth=3, stepSize=0.3, maxBins=64, minInstancesPerNode=3,
                          seed=7).fit(fit)
    raw = vector_to_array("probability")[1]
    curve = IsotonicRegression(labelCol="label", featuresCol="raw", predictionCol="calibrated").fit(
        trees.transform(rest).select("label", raw.alias("raw")))
    scored = curve.transform(trees.transform(assembler.transform(features(docs, lexicons[2:], schema)))
                             .select("doc_id", raw.alias("raw"), *more))
    # A hundredth of the trees' own output orders rows that share a calibrated step.
    return (scored.withColumn("score", 0.99 * F.col("calibrated") + 0.01 * F.col("raw"))
            .select("doc_id", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), *more))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; ``held_out`` marks rows that were never learnt from."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = score_toxicity(docs, labels, Workspace.fresh(spark, "toxicity"))
    return scored.select("doc_id", (id_checksum() % FOLDS == HELD_OUT).alias("held_out"), "score", "predicted")
