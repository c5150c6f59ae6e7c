"""Quality rules for texts: how well public vocabularies fit them, and counts of words, symbols and repeats.

A vocabulary made for ordinary text cuts tables of symbols, shouting, broken
encodings and random characters into more tokens than prose.  Every word is
encoded by itself, as it would be after a space:

* characters per token, by a piece vocabulary and by a many-language vocabulary,
* the share of tokens that stand for single bytes because no piece fits,
* token entropy: bits per token, averaged over runs of ``RUN`` tokens.

All four are means over tokens, so chance moves them less the longer a text is.
A language's band is its median over all documents, give or take ``WIDTH``
robust deviations, which shrink with the root of the number of tokens.  A text
outside a band is rejected.  Rows without a language are judged by their script.

Besides, texts fail that have fewer than ``FEWEST`` words, or where more than half
of the words lie in three-word windows that occur again.  Null texts count as
empty.  Repeated rows get equal results.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from effectlab.session import Workspace

PIECES, RANKS = "piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken"
#: The split pattern that belongs to the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SYMBOLS = b"#*$%&|<>"
FEWEST, RUN, WIDTH = 50, 64, 5.0
#: The least deviation that is taken as usual, per measure and root of a token.
LEAST = 0.2
#: Words after which a worker forgets all it has met.
MEMO_WORDS = 500_000
#: Scripts by the code points of their letters; the script of most letters counts.
SCRIPTS = {"latin": "A-Za-zÀ-ɏ", "greek": "Ͱ-Ͽ", "cyrillic": "Ѐ-ԯ",
           "hebrew": "֐-׿", "arabic": "؀-ۿ", "devanagari": "ऀ-ॿ",
           "kana": "぀-ヿ", "han": "㐀-鿿", "hangul": "가-힯"}

#: What is measured per text: counts, and means over tokens that have a band.
MEASURES = ("piece_chars", "rank_chars", "fallback", "entropy")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens")


class Vocabularies:
    """Words as token ids of the piece vocabulary and token counts of the rank file; frequent words are remembered."""

    def __init__(self, folder: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        self.pieces = SentencePieceProcessor(model_file=f"{folder}/{PIECES}")
        with open(f"{folder}/{RANKS}", "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.ranks = Encoding("many-languages", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.single = np.array([self.pieces.is_byte(i) for i in range(self.pieces.get_piece_size())])
        self.forget()

    def forget(self) -> None:
        self.number: dict[bytes, int] = {}
        self.ids: list[bytes] = []
        self.counts: list[int] = []

    def learn(self, words: set[bytes]) -> None:
        new = [word for word in words if word not in self.number]
        texts = [word.decode("utf-8", "replace") for word in new]
        self.number.update(zip(new, range(len(self.ids), len(self.ids) + len(new))))
        self.ids += [array("i", ids).tobytes() for ids in self.pieces.encode(texts, num_threads=1)]
        self.counts += [len(self.ranks.encode_ordinary(" " + text)) for text in texts]


def repeated_words(words: np.ndarray) -> int:
    """How many words lie in three-word windows that occur more than once."""
    if len(words) < 4:
        return 0
    size, window = int(words.max()) + 1, words[:-2]
    for following in (words[1:-1], words[2:]):
        window = np.unique(window * size + following, return_inverse=True)[1]
    again = np.bincount(window)[window] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:shift + len(again)] |= again
    return int(covered.sum())


def run_entropy(ids: np.ndarray) -> float:
    """Mean entropy, in bits, of the runs of ``RUN`` tokens; a shorter text is one run."""
    width = min(RUN, len(ids))
    runs = np.sort(ids[:len(ids) // width * width].reshape(-1, width), axis=1)
    ends = np.ones(runs.shape, bool)
    ends[:, :-1] = runs[:, 1:] != runs[:, :-1]
    counts = np.diff(np.flatnonzero(ends), prepend=-1)
    return float(np.log2(width) - (counts * np.log2(counts)).sum() / runs.size)


def measure_text(text: str | None, known: Vocabularies) -> tuple:
    """The values of ``COUNTS`` and ``MEASURES`` for one text; no measure without words."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    n_symbols, n_dup_lines = len(raw) - len(raw.translate(None, SYMBOLS)), len(lines) - len(set(lines))
    if not words:
        return 0, 0, n_symbols, 0, 0, 0, None, None, None, None
    if len(known.number) > MEMO_WORDS:
        known.forget()
    known.learn(set(words))
    numbers = [known.number[word] for word in words]
    ids = np.frombuffer(b"".join([known.ids[i] for i in numbers]), np.int32)
    chars = len(b"".join(words).decode())
    return (len(words), chars, n_symbols, n_dup_lines, repeated_words(np.array(numbers)), len(ids), chars / len(ids),
            chars / sum([known.counts[i] for i in numbers]), float(known.single[ids].mean()), run_entropy(ids))


_known: dict[str, Vocabularies] = {}


def measure_texts(docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``band`` (language or script), counts and measures per row of ``docs`` (``doc_id, text, lang``)."""
    fields = ([("doc_id", pa.int64()), ("band", pa.string())] + [(name, pa.int64()) for name in COUNTS]
              + [(name, pa.float64()) for name in MEASURES])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _known.get(folder) or _known.setdefault(folder, Vocabularies(folder))
        for batch in batches:
            found = list(zip(*[measure_text(text.as_py(), known) for text in batch.column("text")])) or [[]] * (len(fields) - 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("band")]
                + [pa.array(column, kind) for column, (_, kind) in zip(found, fields[2:])], schema=pa.schema(fields))

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.coalesce(F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None), script_of("text")).alias("band"))
    return rows.mapInArrow(run, ", ".join(
        ["doc_id long", "band string", *(f"{name} long" for name in COUNTS), *(f"{name} double" for name in MEASURES)]))


def script_of(text: str) -> Column:
    """The script that most letters of a text belong to; ties go to the first."""
    letters = [F.struct(F.length(F.regexp_replace(text, f"[^{span}]+", "")).alias("n"), F.lit(-i).alias("i"), F.lit(name).alias("name"))
               for i, (name, span) in enumerate(SCRIPTS.items())]
    most = F.greatest(*letters)
    return F.when(most["n"] > 0, most["name"]).otherwise("none")


def usual_bands(measured: DataFrame, work: Workspace) -> DataFrame:
    """Per band its number of texts and, for each measure, the median and the usual deviation times the root of a token.

    Values are rounded, so the exact medians gather a bounded number of distinct values.
    """
    worded = measured.where("n_tokens > 0")
    # Stored, the medians have a known size, so a language with most of the texts need not meet them in one task.
    middle = work.write(worded.groupBy("band").agg(F.count("*").alias("texts"), *(
        F.percentile(F.round(name, 4), 0.5).alias(f"{name}_middle") for name in MEASURES)), "medians")
    scales = (F.percentile(F.round(F.abs(deviation(name)), 2), 0.5) for name in MEASURES)
    return middle.join(worded.join(middle, "band").groupBy("band").agg(*(
        F.greatest(1.4826 * scale, F.lit(LEAST)).alias(f"{name}_scale") for name, scale in zip(MEASURES, scales))), "band")


def deviation(name: str) -> Column:
    """How far a text lies from its band's median, times the root of its number of tokens."""
    return (F.col(name) - F.col(f"{name}_middle")) * F.sqrt("n_tokens")


def judge(measured: DataFrame, bands: DataFrame) -> DataFrame:
    """Add ``outside`` (the measures outside their band), ``base_failed`` and ``kept``.

    ``bands`` comes from :func:`usual_bands`, of the same texts or of others.
    Texts whose band is not in it are judged by the base rules alone.
    """
    outside = F.array_compact(F.array(*(
        F.when(F.abs(deviation(name)) > WIDTH * F.col(f"{name}_scale"), F.lit(name)) for name in MEASURES)))
    failed = (F.col("n_words") < FEWEST) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (measured.join(bands, "band", "left").withColumn("outside", outside).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.size("outside") == 0))
            .select("doc_id", *COUNTS[:-1], "base_failed", "kept", "n_tokens", "band", *MEASURES, "outside"))


def document_fertility(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Quality rules applied to the whole documents table."""
    work = Workspace.fresh(spark, "fertility")
    measured = work.write(measure_texts(spark.read.parquet(f"{data_dir}/documents.parquet"),
                                        tokenizer_dir or os.environ["TOKENIZER_DIR"]), "measured")
    return judge(measured, work.write(usual_bands(measured, work), "bands"))
