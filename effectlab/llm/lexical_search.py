"""Ranked lexical search over bit-sliced Bloom signatures.

Every document has a Bloom signature of its terms.  A term that occurs ``2**i``
times or more is also entered with the mark ``i``, so a signature bounds counts,
too.  Documents of similar size form a block whose signatures are stored in
slices: one bitmap over the block's documents per bit of the signature.

1. For a term, the conjunction of its slices holds every document with the term
   and few others.  The weighted sum of such bitmaps is an upper bound of each
   document's score.
2. The documents with the highest bounds are scored exactly.  The last of an
   item's ``best`` scores among them is a proven floor.
3. Only documents whose bound reaches the floor can be among the best.  All of
   them are scored exactly, from their whole texts.

Terms are runs of ASCII letters, digits and non-ASCII characters; only A-Z are
lower-cased.  A term weighs more the fewer documents hold it, counts for less with
each repeat, and for less in long documents.  Scores are integers.

Items and documents without an id take no part, and null texts have no terms.  Of
items that share an id, the smallest text counts.  Documents that share an id
count each in the statistics, and the best of them is ranked.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from effectlab.llm.lookups import picked
from effectlab.session import Workspace

BEST = 10
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_TERMS = bytes(b | 0x20 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))
#: Signature bits per entry of the block's largest document (rounded up to a power of two), and slices per entry.
BITS, SLICES = 16, 8
#: Documents per block, and bits per block beyond which it gets fewer documents.
BLOCK, BLOCK_BITS = 1024, 1 << 24
#: Distinct terms a task gathers before it hands their counts on, and items that are searched together.
GATHERED, ITEMS = 500_000, 256
#: Documents scored for the floor, per document wanted: the highest bounds include a few that are much too high.
PROBES = 10
#: Length normalisation in percent.
BY_LENGTH = 75

BLOCKS = "doc_ids array<long>, lengths array<long>, width long, slices binary, terms array<string>, holders array<long>"


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_TERMS).split()


def hashed(terms: list[bytes]) -> np.ndarray:
    return pd.util.hash_array(np.array(terms, dtype=object), categorize=False) if terms else np.empty(0, np.uint64)


def marked(hashes: np.ndarray, mark: int) -> np.ndarray:
    """The entries of terms with a mark; mark 0 is the term itself."""
    mixed = (hashes ^ np.uint64(mark * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(31))


def slices_of(entries: np.ndarray, width: int) -> np.ndarray:
    """The ``SLICES`` slice numbers of every entry, one row per entry."""
    first, step = entries & np.uint64(0xFFFFFFFF), (entries >> np.uint64(32)) | np.uint64(1)
    return ((first[:, None] + step[:, None] * np.arange(SLICES, dtype=np.uint64)) % np.uint64(width)).astype(np.int64)


def signature(terms: list[bytes]) -> tuple[Counter, np.ndarray]:
    """A document's term counts and the entries of its signature."""
    counts = Counter(terms)
    hashes, times = hashed(list(counts)), np.fromiter(counts.values(), np.int64, len(counts))
    return counts, np.concatenate([marked(hashes[times >= 1 << i], i) for i in range(int(times.max()).bit_length())])


def sliced(documents: list[tuple[int, int, np.ndarray]], width: int) -> dict:
    """A block of ``(doc_id, length, entries)``: one bitmap over its documents per bit."""
    bits = np.zeros((width, -(-len(documents) // 8) * 8), np.uint8)
    for place, (_, _, entries) in enumerate(documents):
        bits[slices_of(entries, width).ravel(), place] = 1
    return {"doc_ids": [d[0] for d in documents], "lengths": [d[1] for d in documents], "width": width,
            "slices": np.packbits(bits, axis=1).tobytes()}


_BLOCK_SCHEMA = pa.schema([("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("width", pa.int64()),
                           ("slices", pa.binary()), ("terms", pa.list_(pa.string())), ("holders", pa.list_(pa.int64()))])


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def row(**values) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([values], schema=_BLOCK_SCHEMA)

    def counted() -> pa.RecordBatch:
        return row(terms=[t.decode() for t in holders], holders=list(holders.values()))

    holders: Counter = Counter()
    open_blocks: dict[int, list] = {}
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            terms = terms_of(text.as_py())
            if not terms:
                continue
            counts, entries = signature(terms)
            holders.update(counts.keys())
            width = BITS << (len(entries) - 1).bit_length()
            block = open_blocks.setdefault(width, [])
            block.append((doc_id, len(terms), entries))
            if len(block) >= min(BLOCK, max(8, BLOCK_BITS // width)):
                yield row(**sliced(open_blocks.pop(width), width))
            if len(holders) > GATHERED:
                yield counted()
                holders.clear()
    for width, block in open_blocks.items():
        yield row(**sliced(block, width))
    if holders:
        yield counted()


def index_documents(docs: DataFrame) -> DataFrame:
    """Blocks of sliced signatures, and rows with the number of documents that hold each term."""
    return docs.mapInArrow(_indexed, BLOCKS)


def impact(times, lengths, corpus: tuple[int, int]):
    """What a term adds per unit of weight; ``corpus`` holds the documents and the terms of all of them."""
    damping = 100 - BY_LENGTH + BY_LENGTH * lengths * corpus[0] // corpus[1]
    return 1_000_000_000 * times // (1000 * times + 8 * damping)


def upper_bounds(block: dict, asked: list[dict], corpus: tuple[int, int]) -> np.ndarray:
    """An upper bound of the score of every item (row) and document of a block (column)."""
    lengths = np.array(block["lengths"])
    slices = np.frombuffer(block["slices"], np.uint8).reshape(block["width"], -1)
    places = {term: i for i, term in enumerate({t for item in asked for t in item["terms"]})}
    hashes = hashed([t.encode() for t in places])
    # How many marks each document seems to have for each term.
    marks, alive, present = np.zeros((len(places), len(lengths)), np.uint8), np.arange(len(places)), None
    for mark in range(int(lengths.max()).bit_length()):
        found = np.bitwise_and.reduce(slices[slices_of(marked(hashes[alive], mark), block["width"])], axis=1)
        present = found if present is None else found & present
        some = present.any(axis=1)
        alive, present = alive[some], present[some]
        if not len(alive):
            break
        marks[alive] += np.unpackbits(present, axis=1, count=len(lengths))
    most = np.minimum((1 << np.arange(int(marks.max()) + 1))[:, None] - 1, lengths)
    impacts = np.take_along_axis(impact(most, lengths, corpus), marks, axis=0)
    return np.stack([np.array(item["weights"]) @ impacts[[places[t] for t in item["terms"]]] for item in asked])


def _possible(corpus: tuple[int, int], most: int | None):
    """Hits of blocks: those that reach an item's floor, or the ``most`` of each task with the highest bounds."""
    schema = pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("bound", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leading: dict[int, pd.DataFrame] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                bounds, doc_ids = upper_bounds(row, row["asked"], corpus), np.array(row["doc_ids"])
                for item, own in zip(row["asked"], bounds):
                    hit = np.flatnonzero(own >= item["floor"])
                    if most is not None and len(hit) > most:
                        hit = hit[np.argpartition(own[hit], -most)[-most:]]
                    hits = pd.DataFrame({"item_id": item["item_id"], "doc_id": doc_ids[hit], "bound": own[hit]})
                    if most is None:
                        yield pa.RecordBatch.from_pandas(hits, schema=schema, preserve_index=False)
                    else:
                        both = pd.concat([leading[item["item_id"]], hits]) if item["item_id"] in leading else hits
                        leading[item["item_id"]] = both.nlargest(most, "bound")
        for hits in leading.values():
            yield pa.RecordBatch.from_pandas(hits, schema=schema, preserve_index=False)

    return run


def _scored(corpus: tuple[int, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, text, asked in zip(*(batch.column(name) for name in ("doc_id", "text", "asked"))):
                terms = terms_of(text.as_py())
                counts = Counter(terms)
                for item in asked.as_py():
                    score = sum(weight * impact(counts[term], len(terms), corpus) for term, weight in
                                zip(map(str.encode, item["terms"]), item["weights"]) if term in counts)
                    found.append((item["item_id"], doc_id.as_py(), score))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)] if found else
                                             [pa.array([], pa.int64())] * 3, ["item_id", "doc_id", "score"])
    return run


def score_exactly(hits: DataFrame, items: DataFrame, docs: DataFrame, corpus: tuple[int, int], best: int, work: Workspace,
                  name: str) -> DataFrame:
    """``item_id, rank, doc_id, score`` of each item's ``best`` hits (``item_id, doc_id``) with a score above 0."""
    asked = work.write(hits.select("item_id", "doc_id").distinct().join(items, "item_id").groupBy("doc_id", "group")
                       .agg(F.collect_list(F.struct("item_id", "terms", "weights")).alias("asked")), f"{name}-asked")
    texts = picked(docs, work.write(asked.select("doc_id").distinct(), f"{name}-ids"))
    scores = (texts.join(asked, "doc_id").select("doc_id", "text", "asked")
              .mapInArrow(_scored(corpus), "item_id long, doc_id long, score long")
              .where("score > 0").groupBy("item_id", "doc_id").agg(F.max("score").alias("score")))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return scores.select("item_id", rank.alias("rank"), "doc_id", "score").where(F.col("rank") <= best)


def weighted_items(items: DataFrame, index: DataFrame, documents: int, work: Workspace) -> DataFrame:
    """``item_id, group, terms, weights`` of items with a term that any document holds."""
    texts = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    found = F.explode(F.regexp_extract_all("text", F.lit(f"[^{SEPARATORS}]+"), F.lit(0)))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    terms = work.write(texts.where("item_id is not null").groupBy("item_id").agg(F.min("text").alias("text"))
                       .select("item_id", found.alias("term"))
                       .select("item_id", F.translate("term", capitals, capitals.lower()).alias("term"))
                       .groupBy("item_id", "term").agg(F.count("*").alias("times")), "item-terms")
    holders = (index.select(F.explode(F.arrays_zip("terms", "holders")).alias("x")).select(F.col("x.terms").alias("term"), "x.holders")
               .join(terms.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("holders").alias("holders")))
    weight = F.floor(1000 * F.log((2 * F.lit(documents) + 2) / (2 * F.col("holders") + 1))).cast("long")
    groups = -(-terms.select("item_id").distinct().count() // ITEMS)
    return work.write(
        terms.join(holders, "term").withColumn("x", F.struct("term", (F.col("times") * weight).alias("weight")))
        .groupBy("item_id").agg(F.collect_list("x").alias("x"))
        .select("item_id", F.pmod(F.xxhash64("item_id"), F.lit(max(groups, 1))).alias("group"),
                F.col("x.term").alias("terms"), F.col("x.weight").alias("weights")), "items")


def search(docs: DataFrame, items: DataFrame, work: Workspace, best: int = BEST) -> DataFrame:
    """The ``best`` documents (``doc_id, text``) for each item (``item_id, text``), as ``item_id, rank, doc_id, score``."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    index = work.write(index_documents(docs), "index")
    blocks = index.where("slices is not null").select("doc_ids", "lengths", "width", "slices")
    corpus = blocks.agg(F.coalesce(F.sum(F.size("doc_ids")), F.lit(0)),
                        F.coalesce(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda x, y: x + y)), F.lit(0))).first()
    corpus = (int(corpus[0]), int(corpus[1]))
    items = weighted_items(items, index, corpus[0], work)

    def possible(floors: DataFrame, most: int | None) -> DataFrame:
        # Every block of documents meets every group of items; both are bounded.
        groups = floors.groupBy("group").agg(F.collect_list(F.struct("item_id", "terms", "weights", "floor")).alias("asked"))
        return blocks.crossJoin(groups.select("asked")).mapInArrow(_possible(corpus, most), "item_id long, doc_id long, bound long")

    leading = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("bound"), "doc_id"))
    probes = work.write(possible(items.withColumn("floor", F.lit(1).cast("long")), PROBES * best)
                        .withColumn("place", leading).where(F.col("place") <= PROBES * best), "probes")
    floors = (score_exactly(probes, items, docs, corpus, best, work, "probe").where(F.col("rank") == best)
              .select("item_id", F.col("score").alias("floor")))
    floors = work.write(items.join(floors, "item_id", "left").fillna(1, ["floor"]), "floors")
    return score_exactly(possible(floors, None), items, docs, corpus, best, work, "possible")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best of all documents for every benchmark item."""
    return search(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"),
                  Workspace.fresh(spark, "lexical-search"))
