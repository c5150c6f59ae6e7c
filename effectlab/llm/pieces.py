"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

Text is split into symbols, one per character.  An agenda holds every adjacent
pair whose union is a piece, ordered by the piece's score and then by position;
the best pair is merged and its new neighbours join the agenda until none is
left.  Symbols that are no piece fall back to their UTF-8 bytes.

No merge crosses a place that no piece spans: the start of a run of spaces, a
line break, or a letter before a full stop or comma.  Texts are therefore
encoded word by word, and a worker remembers frequent words.  In every Arrow
batch, the words that are new to the worker are compared with the sentencepiece
library; a difference stops the job.

Null texts count as empty and have no ids.  Repeated rows get equal results.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from hashlib import sha256
from heapq import heapify, heappop, heappush
from operator import add

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
_LETTER = r"[^\W\d_²]"
#: Besides the starts of runs of spaces, places inside words that no piece spans.
_CUT = re.compile(rf"\n|{_LETTER}[.,]")
_WORDS = re.compile(rf"{SPACE}*+{_LETTER}++(?=[.,])|{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
#: New words after which a worker forgets those not met since the last time, and the longest word that is remembered.
MEMO_WORDS, MEMO_CHARS = 300_000, 40
#: New words that are compared with the library in one call.
COMPARED = 1000


class PieceEncoder:
    """Encodes and decodes texts with one model file, without begin or end ids."""

    def __init__(self, model: str):
        from sentencepiece import SentencePieceProcessor

        self.library = lib = SentencePieceProcessor(model_file=model)
        ids = range(lib.get_piece_size())
        plain = [i for i in ids if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i))]
        self.piece_ids = {lib.id_to_piece(i): i for i in plain}
        #: Pieces with their place in the agenda: the best score comes first.
        self.order = {lib.id_to_piece(i): -lib.get_score(i) for i in plain}
        self.byte_ids = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(SPACE in piece.lstrip(SPACE) or _CUT.search(piece) for piece in self.piece_ids):
            raise ValueError(f"{model}: its pieces cross word boundaries")
        self.digits = [str(i) for i in ids]
        #: Packed ids per word: words met lately, and those met before.
        self.memo: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def merge(self, word: str) -> list[int]:
        """The ids of a word by merging the best-scored adjacent pair again and again."""
        order, end = self.order, len(word)
        symbols: list[str | None] = list(word)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        agenda = [(order[union], i, i + 1, union) for i, union in enumerate(map(add, word, word[1:])) if union in order]
        heapify(agenda)
        while agenda:
            _, left, right, union = heappop(agenda)
            first, second = symbols[left], symbols[right]
            if first is None or second is None or first + second != union:
                continue
            symbols[left], symbols[right] = union, None
            after[left] = following = after[right]
            if following < end:
                before[following] = left
                longer = union + symbols[following]
                if longer in order:
                    heappush(agenda, (order[longer], left, following, longer))
            previous = before[left]
            if previous >= 0:
                longer = symbols[previous] + union
                if longer in order:
                    heappush(agenda, (order[longer], previous, left, longer))
        out: list[int] = []
        for symbol in symbols:
            if symbol is not None:
                found = self.piece_ids.get(symbol)
                out.extend([self.byte_ids[b] for b in symbol.encode()] if found is None else [found])
        return out

    def learn(self, words: list[str]) -> None:
        """Encode new words and compare them with the library."""
        line_break = self.merge("\n")
        for at in range(0, len(words), COMPARED):
            some = words[at:at + COMPARED]
            own = [self.merge(word) for word in some]
            # Line breaks keep the words apart, and the first one the library's own space prefix.
            expected = self.library.encode("\n" + "\n".join(some))[1:]
            if expected != [i for ids in own for i in (*line_break, *ids)]:
                raise ValueError(f"ids differ from the library's for a word of {some!r}")
            self.memo.update((word, array("i", ids).tobytes()) for word, ids in zip(some, own))

    def encode(self, texts: list[str | None]) -> Iterator[tuple[list[int], str]]:
        """Per text its ids, as a list and as comma-joined decimals."""
        split = [_WORDS.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        words = set().union(*split)
        if len(self.memo) > MEMO_WORDS:
            self.memo, self.older = {}, self.memo
        new = words.difference(self.memo)
        self.memo.update((word, self.older[word]) for word in new & self.older.keys())
        self.learn(list(new.difference(self.older)))
        for found in split:
            ids = array("i", b"".join(map(self.memo.__getitem__, found))).tolist()
            yield ids, ",".join([self.digits[i] for i in ids])
        for word in new:
            if len(word) > MEMO_CHARS:
                del self.memo[word]

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


_encoders: dict[str, PieceEncoder] = {}


def _encoder(model: str) -> PieceEncoder:
    """One encoder per Python worker, kept between tasks."""
    if model not in _encoders:
        _encoders[model] = PieceEncoder(model)
    return _encoders[model]


def encode_pieces(docs: DataFrame, model: str, keep_ids: bool = True) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): counts and digests, and the ids and decoded text if wanted."""
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    schema += ", ids array<int>, decoded string" if keep_ids else ""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _encoder(model)
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch, out = whole.slice(at, 256), []
                for doc_id, (ids, digits) in zip(batch.column("doc_id").to_pylist(),
                                                 coder.encode(batch.column("text").to_pylist())):
                    text = coder.decode(ids) if ids else ""
                    row = {"doc_id": doc_id, "n_tokens": len(ids), "ids_sha256": sha256(digits.encode()).hexdigest(),
                           "decoded_sha256": sha256(text.encode()).hexdigest()}
                    out.append(row | ({"ids": ids, "decoded": text} if keep_ids else {}))
                yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)

    fields = [("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]
    fields += [("ids", pa.list_(pa.int32())), ("decoded", pa.string())] if keep_ids else []
    arrow_schema = pa.schema(fields)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, schema)


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode the whole documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encode_pieces(docs, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{MODEL}", keep_ids=False)
