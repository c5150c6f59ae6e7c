"""Near-duplicate documents: bottom-k sketches, inverted lists, exact confirmation.

A document's set holds its distinct five-word shingles as 64-bit hashes.  One
hash function serves everything: the ``SKETCH`` smallest hashes of a set are
its sketch.

1. Documents with equal sets form a class; only one document per class goes on.
2. Neighbouring retained values of a sketch are the keys of inverted lists.
   Two sets that overlap by three quarters share about half of their keys.
3. Every document is compared with one partner, the first document of the lists
   it shares most often: the union of both sketches estimates the overlap and
   discards clear misses, and the full sets decide.  That ties most copies
   together without forming their pairs.
4. Lists that still hold documents of different components tie these into
   groups, whose full sets are compared block by block; only links leave a
   block.  Each document leaves out its most frequent sixth of keys: a pair that
   overlaps enough shares more keys than that, while passages that very many
   documents quote drop out.

Null texts count as empty.  A document without words has an empty set and is
linked with nothing.  Fewer than five words make one shingle.  Repeated rows
get equal results; every row is judged by its own text.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effectlab.llm.components import connected_components
from effectlab.llm.lookups import picked
from effectlab.llm.vector_blocks import search_blocks
from effectlab.session import Workspace

WORDS = 5
PERCENT = 75
SKETCH = 64
#: Share of the union sketch that must be common for a pair to be confirmed on its full sets.
#: A pair at the similarity bound falls below it with a probability under 1e-5.
LEAST_ESTIMATE = 0.5
#: Full sets per block, and shingles compared at once.
BLOCK, COLUMNS = 512, 4096

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], dtype=np.uint64)


def _scatter(x: np.ndarray) -> np.ndarray:
    """Mix 64-bit values so that all of their bits depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles, A-Z in lower case."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    width = min(WORDS, len(words))
    rows = len(words) - width + 1
    total = np.full(rows, width, np.uint64)
    for i in range(width):
        total += hashes[i:i + rows] * _MIX[i]
    return np.unique(_scatter(total))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, classes, kept = [], [], []
        for text in batch.column("text"):
            found = shingle_set(text.as_py())
            sizes.append(len(found))
            classes.append(blake2b(found.tobytes(), digest_size=16).digest())
            kept.append(found[:SKETCH].view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(classes, pa.binary()),
             pa.array(kept, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "class", "sketch"])


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose full sets overlap enough; neighbouring rows often share ``text_b``."""
    last, last_set = None, None
    for batch in batches:
        passed = []
        for one, other in zip(batch.column("text_a"), batch.column("text_b")):
            mine, text = shingle_set(one.as_py()), other.as_py()
            if last_set is None or text != last:
                last, last_set = text, shingle_set(text)
            common = len(np.intersect1d(mine, last_set, assume_unique=True))
            union = len(mine) + len(last_set) - common
            passed.append(common > 0 and 100 * common >= PERCENT * union)
        yield batch.select(["a", "b"]).filter(pa.array(passed, pa.bool_()))


def _confirm(pairs: DataFrame, texts: DataFrame, work: Workspace) -> DataFrame:
    """The pairs ``(a, b)`` that are links by their full sets."""
    pairs = work.write(pairs, "pairs")
    texts = picked(texts, work.write(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "paired"))
    both = (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"))
    return both.select("a", "b", "text_a", "text_b").mapInArrow(_confirmed, "a long, b long").distinct()


def _estimated(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Drop pairs whose union sketch shares too little."""
    side = lambda name: sketches.select(F.col("doc_id").alias(name), F.col("sketch").alias(f"sketch_{name}"))
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b"), _unsigned), 1, SKETCH)
    common = F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), union)
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(F.size(common) >= LEAST_ESTIMATE * F.size(union)).select("a", "b"))


def _unsigned(x, y):
    """Order of the hashes as unsigned numbers, which is the order of the sketch."""
    low = F.lit(-2 ** 63)
    x, y = x.bitwiseXOR(low), y.bitwiseXOR(low)
    return F.when(x < y, -1).when(x > y, 1).otherwise(0)


def near_duplicates(docs: DataFrame, work: Workspace) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): its set size, component and whether it is kept.

    The component id is the smallest ``doc_id`` that links reach; that document is kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = work.write(docs.mapInArrow(
        _sketches, "doc_id long, n_shingles long, class binary, sketch array<long>"), "sketches")
    classes = work.write(rows.where("n_shingles > 0").groupBy("class").agg(
        F.min_by(F.struct("doc_id", "n_shingles", "sketch"), "doc_id").alias("first"))
        .select("class", "first.*"), "classes")

    # Keys are made where they are needed: stored or shuffled beside the sketch, they would double its size.
    n_keys = F.size("sketch") - 1
    keys = F.zip_with(F.slice("sketch", 1, n_keys), F.slice("sketch", 2, n_keys), lambda x, y: F.xxhash64(x, y))
    postings = classes.select("doc_id", F.explode(keys).alias("key"))
    lists = postings.groupBy("key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    shared = work.write(postings.join(lists, "key"), "shared")
    partners = (shared.where("doc_id <> first").groupBy("doc_id", "first").count()
                .groupBy("doc_id").agg(F.max_by("first", F.struct("count", -F.col("first"))).alias("b"))
                .select(F.col("doc_id").alias("a"), "b"))
    links = work.write(_confirm(_estimated(partners, classes), docs, work), "links")
    members = connected_components(links, work, "near")

    rest = _unsettled(shared, members, classes)
    groups = connected_components(rest, work, "unsettled").select(F.col("node").alias("doc_id"), F.col("component").alias("group"))
    groups = work.write(groups, "groups")
    sets = work.write(picked(docs, groups.select("doc_id")).join(groups, "doc_id").select("group", "doc_id", "text").mapInArrow(
        _sets, "group long, id long, vector array<long>"), "sets")
    more = work.write(search_blocks(sets, sets, _links_between, "long", BLOCK, BLOCK)
                      .select(F.col("query_id").alias("a"), F.col("vec_id").alias("b")), "more-links")
    if more.take(1):
        members = connected_components(
            more.union(members.select(F.col("node"), F.col("component"))), work, "all")
    named = classes.select("class", F.col("doc_id").alias("node")).join(members, "node", "left").select(
        "class", F.coalesce("component", "node").alias("component"))
    return (rows.select("doc_id", "n_shingles", "class").join(named, "class", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("component_id") == F.col("doc_id")))


def _unsettled(shared: DataFrame, members: DataFrame, classes: DataFrame) -> DataFrame:
    """Edges from documents to the first of each list that holds several components.

    Each document leaves out its most frequent keys.
    """
    told = (shared.join(members.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .withColumn("component", F.coalesce("component", "doc_id")))
    counted = (told.groupBy("doc_id", "component").agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("lists"))
               .join(classes.select("doc_id", (F.size("sketch") - 1).alias("m")), "doc_id"))
    spare = F.floor(F.col("m") / 6).cast("int")
    entries = counted.select("doc_id", "component", F.explode(F.slice(
        "lists", F.lit(1), F.greatest(F.size("lists") - spare, F.lit(0)))).alias("list")).select(
        "doc_id", "component", F.col("list.key").alias("key"))
    mixed = (entries.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                        F.min("doc_id").alias("b")).where("low <> high").select("key", "b"))
    return entries.join(mixed, "key").select(F.col("doc_id").alias("a"), "b").distinct()


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [shingle_set(t.as_py()).view(np.int64) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("group"), batch.column("doc_id"),
                                          pa.array(found, pa.list_(pa.int64()))], ["group", "id", "vector"])


def _links_between(rows: pa.Table, others: pa.Table) -> tuple[list[int], list[int], list[int]]:
    """Links between two blocks of full sets, without those that earlier ones imply."""
    sides = []
    for table in (rows, others):
        column = table.column("vector").combine_chunks()
        sizes = np.diff(column.offsets.to_numpy())
        sides.append((table.column("id").to_numpy(), sizes, np.repeat(np.arange(len(sizes)), sizes),
                      column.flatten().to_numpy()))
    (ids, sizes, owners, values), (other_ids, other_sizes, other_owners, other_values) = sides
    common = np.intersect1d(values, other_values)
    overlap = np.zeros((len(ids), len(other_ids)), np.float32)
    for at in range(0, len(common), COLUMNS):
        part = common[at:at + COLUMNS]
        marks = []
        for n, owner, value in ((len(ids), owners, values), (len(other_ids), other_owners, other_values)):
            place = np.minimum(np.searchsorted(part, value), len(part) - 1)
            hit = part[place] == value
            marks.append(np.zeros((n, len(part)), np.float32))
            marks[-1][owner[hit], place[hit]] = 1
        overlap += marks[0] @ marks[1].T
    union = sizes[:, None] + other_sizes[None, :] - overlap
    linked = (100 * overlap >= PERCENT * union) & (ids[:, None] > other_ids[None, :])
    root: dict[int, int] = {}

    def top(x: int) -> int:
        while root.get(x, x) != x:
            x = root[x]
        return x

    found = []
    for i, j in zip(*np.nonzero(linked)):
        a, b = int(ids[i]), int(other_ids[j])
        high, low = top(a), top(b)
        if high != low:
            root[max(high, low)] = min(high, low)
            found.append((a, b, int(overlap[i, j])))
    return tuple(map(list, zip(*found))) if found else ([], [], [])


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates(docs, Workspace.fresh(spark, "near-duplicates"))
