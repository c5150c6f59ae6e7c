"""Grouping of spelling variants by finite-state composition.

Two words are near if one edit (a letter inserted, deleted or replaced) turns one
into the other.  The near pairs are what the vocabulary's acceptor, a one-edit
transducer and the acceptor again accept together.  The composition is split by
its start states: a word is cut into segments of at most ``SEGMENT`` letters, and
words that agree before and after a segment lead to the same start state and on
to the same end, so an edit inside the segment joins only words of one partition.

Each partition's acceptor is minimised, and equal states are shared by all
partitions of a task.  Composition visits only states that both copies can reach.
A partition holds words that differ in ``SEGMENT + 1`` letters at most, however
many words share a beginning or an ending.

A word takes the form of its most frequent near word if that is at least twice as
frequent; its root is where following forms ends.  Null texts hold no words, and
repeated rows count each time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectlab.session import Workspace

SEGMENT, SHORTEST, FEWEST = 4, 5, 3
#: Distinct words a task gathers before it hands their counts on, and states it shares before it starts anew.
GATHERED, STATES = 500_000, 1_000_000

#: Latin-1 bytes: letters stay, A-Z in lower case; everything else becomes a space.
LETTERS = bytes(b | 0x20 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0xC0 else 0x20 for b in range(256))


def letters_of(text: str) -> bytes:
    """One Latin-1 byte per code point: its letter, or a space."""
    return text.encode("latin-1", "replace").translate(LETTERS)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def handed_on(counts: Counter) -> pa.RecordBatch:
        kept = [(word.decode("latin-1"), n) for word, n in counts.items() if len(word) >= SHORTEST]
        return pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()),
                                           pa.array([n for _, n in kept], pa.int64())], ["word", "n"])

    counts: Counter = Counter()
    for batch in batches:
        for text in batch.column("text"):
            counts.update(letters_of(text.as_py() or "").split())
            if len(counts) > GATHERED:
                yield handed_on(counts)
                counts.clear()
    yield handed_on(counts)


def vocabulary(docs: DataFrame) -> DataFrame:
    """``word, n`` of the words with at least ``SHORTEST`` letters and ``FEWEST`` occurrences in all texts."""
    return (docs.select(F.col("text").cast("string").alias("text")).mapInArrow(_counted, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= FEWEST))


class Acceptor:
    """Minimised acyclic acceptors that share equal states."""

    def __init__(self):
        self.numbers: dict[tuple, int] = {}
        self.final: list[bool] = []
        self.arcs: list[dict[str, int]] = []

    def start(self, words: list[str], depth: int = 0) -> int:
        """The state that accepts what follows the first ``depth`` letters of sorted distinct words."""
        final = bool(words) and len(words[0]) == depth
        arcs = tuple((letter, self.start(list(some), depth + 1))
                     for letter, some in groupby(words[final:], itemgetter(depth)))
        number = self.numbers.setdefault((final, arcs), len(self.arcs))
        if number == len(self.arcs):
            self.final.append(final)
            self.arcs.append(dict(arcs))
        return number

    def common(self, one: int, other: int) -> Iterator[str]:
        """What both states accept: the composition after its edit."""
        if self.final[one] and self.final[other]:
            yield ""
        arcs = self.arcs[other]
        for letter, state in self.arcs[one].items():
            if letter in arcs:
                for rest in self.common(state, arcs[letter]):
                    yield letter + rest

    def replaced(self, state: int) -> Iterator[tuple[str, str]]:
        """Pairs of accepted words that differ in one letter."""
        arcs = self.arcs[state]
        for (a, after_a), (b, after_b) in combinations(arcs.items(), 2):
            for rest in self.common(after_a, after_b):
                yield a + rest, b + rest
        for letter, following in arcs.items():
            for one, other in self.replaced(following):
                yield letter + one, letter + other

    def inserted(self, short: int, long: int, last: bool) -> Iterator[tuple[str, str]]:
        """Pairs of a word from ``short`` and one from ``long`` that has one letter more.

        Within equal letters the last one counts as inserted, so no pair comes
        twice.  Only the ``last`` segment may end with the inserted letter.
        """
        arcs = self.arcs[short]
        for letter, following in self.arcs[long].items():
            for rest in self.common(short, following):
                if rest[:1] != letter and (rest or last):
                    yield rest, letter + rest
            if letter in arcs:
                for one, other in self.inserted(arcs[letter], following, last):
                    yield letter + one, letter + other


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of each partition; rows come sorted by partition and middle."""
    def pairs() -> Iterator[tuple]:
        acceptor = Acceptor()
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for part, members in groupby(rows, itemgetter(0)):
            counts = {middle: n for _, middle, n in members}
            if len(counts) == 1:
                continue
            length, before, after = part.split("\t")
            shorter = int(length) - len(before) - len(after)
            short, long = ([m for m in counts if (len(m) > shorter) == more] for more in (False, True))
            if not short:
                continue
            if len(acceptor.arcs) > STATES:
                acceptor = Acceptor()
            start = acceptor.start(short)
            found = list(acceptor.replaced(start))
            if long:
                found += acceptor.inserted(start, acceptor.start(long), not after)
            for one, other in found:
                yield before + one + after, counts[one], before + other + after, counts[other]

    schema = pa.schema([("word", pa.string()), ("n", pa.int64()), ("near", pa.string()), ("near_n", pa.int64())])
    found = []
    for pair in pairs():
        found.append(pair)
        if len(found) == 50_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)
            found = []
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n`` for every pair of words (``word, n``, distinct) one edit apart, in one direction."""
    own = F.length("word")
    # A word meets words of its own length, and as the longer one those that are a letter shorter.
    lengths = words.withColumn("m", F.explode(F.array(own, own - 1))).where(F.col("m") >= SHORTEST)
    segments = F.ceil(F.col("m") / SEGMENT)
    cuts = (lengths.withColumn("i", F.explode(F.sequence(F.lit(0), (segments - 1).cast("int"))))
            .withColumn("from", F.floor(F.col("i") * F.col("m") / segments).cast("int"))
            .withColumn("after", (F.col("m") - F.floor((F.col("i") + 1) * F.col("m") / segments)).cast("int")))
    end = own - F.col("after")
    part = F.concat_ws("\t", "m", F.substring("word", F.lit(1), F.col("from")), F.substring("word", end + 1, F.col("after")))
    return (cuts.select(part.alias("part"), F.substring("word", F.col("from") + 1, end - F.col("from")).alias("middle"), "n")
            .repartition("part").sortWithinPartitions("part", "middle")
            .mapInArrow(_near, "word string, n long, near string, near_n long"))


def follow(forms: DataFrame, work: Workspace) -> DataFrame:
    """``word, root`` for every row of ``forms`` (``word, form``): each turn doubles how far words have followed."""
    links, turn = work.write(forms.select("word", F.col("form").alias("root")), "roots-0"), 0
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        turn += 1
        moved = work.write(links.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"roots-{turn}")
        links = moved.select("word", "root")
        if not moved.where("moved").take(1):
            return links


def spelling_variants(docs: DataFrame, work: Workspace) -> DataFrame:
    """Every word of ``docs`` (``text``) with its form, root and counts."""
    words = work.write(vocabulary(docs), "words")
    pairs = work.write(near_words(words), "pairs")
    both = pairs.select("word", "near", "near_n").union(pairs.select("near", "word", "n"))
    # Ties go to the smaller word.
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("best"))
    known = work.write(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.minus") >= 2 * F.col("n"), F.struct(F.col("best.near").alias("form"), (-F.col("best.minus")).alias("form_n")))
        .alias("taken")).select("word", "n", "n_near", "taken.*"), "forms")
    roots = follow(known.where("form is not null"), work)
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
