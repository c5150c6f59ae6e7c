"""Token-id files that readers can open in the middle.

Every document is one independent zstandard frame of little-endian token ids,
followed by the end-of-text id.  Two skippable frames close a file: the
documents' ids, and a seek table in the layout of the zstandard seekable format
(compressed size, decompressed size and the low 32 bits of XXH64 per frame).  A
reader fetches the tail once and then only the frames it wants.

Files hold the documents in ascending ``doc_id`` order, and file after file
continues that order.  Each writing attempt makes a file under a name of its
own; the manifest, written by Spark, lists the files that count, so a lost or
repeated task leaves no document out and none twice.

Null texts count as empty and hold the end id alone.  Documents without an id come
first.  Repeated rows are written as often as they occur.  An empty table gives no files and an empty manifest.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from effectlab.session import Workspace

VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
#: Stands for a missing document id in files; it sorts first, as null does.
NO_ID = -2 ** 63
#: Words remembered by a worker with their ids, and the longest that is remembered.
MEMO_WORDS, MEMO_CHARS = 1_000_000, 40
#: Texts encoded together.
TEXTS = 256

_SKIPPABLE_IDS, _SKIPPABLE_SEEK, _SEEK_MAGIC, _CHECKSUMS = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1, 0x80
_ENTRY, _FOOTER = struct.Struct("<III"), struct.Struct("<IBI")
_SPACE = r"\t-\r \x85\xa0  -     　"
#: Cuts at which byte-level vocabularies always part a text, so each part can be encoded alone.
_PARTS = re.compile(rf" ?[^\W\d_]++(?=[.,])| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


class TextEncoder:
    """Encodes whole texts with a byte-level vocabulary, remembering frequent words.

    Strings of special tokens inside a text become these tokens, unless ``plain``.
    """

    def __init__(self, vocabulary: str, plain: bool = False):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(vocabulary)
        # Words are encoded as ordinary text, which is faster; only texts with a special token need it found.
        self.tokenizer.encode_special_tokens = True
        self.special = [] if plain else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.line_break = self.tokenizer.encode("\n", add_special_tokens=False).ids[0]
        self.memo: dict[str, bytes] = {}

    def _encode(self, parts: list[str]) -> Iterator[bytes]:
        """Ids of parts that hold no white space but a leading space: one text, cut at its line breaks."""
        found = self.tokenizer.encode_batch_fast(["\n".join(parts)], add_special_tokens=False)[0]
        ids = np.array(found.ids, dtype="<u4")
        cuts = [-1, *np.flatnonzero(ids == self.line_break).tolist(), len(ids)]
        data = ids.tobytes()
        return (data[4 * (low + 1):4 * high] for low, high in zip(cuts, cuts[1:]))

    def _whole(self, text: str, special: bool = False) -> bytes:
        self.tokenizer.encode_special_tokens = not special
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        self.tokenizer.encode_special_tokens = True
        return np.array(ids, dtype="<u4").tobytes()

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        texts = iter(texts)
        while some := list(islice(texts, TEXTS)):
            # A special token parts a text in its own way, so texts with one are not cut.
            marked = {i: self._whole(text, special=True) for i, text in enumerate(some) if any(token in text for token in self.special)}
            split = [[] if i in marked else _PARTS.findall(text) for i, text in enumerate(some)]
            new = {p for parts in split for p in parts if p not in self.memo}
            if len(self.memo) + len(new) > MEMO_WORDS:
                self.memo, new = {}, {p for parts in split for p in parts}
            known, spaces = self.memo, [p for p in new if p.isspace()]
            words = list(new.difference(spaces))
            if words:
                known.update(zip(words, self._encode(words), strict=True))
            for p in spaces:
                known[p] = self._whole(p)
            for i, parts in enumerate(split):
                yield marked[i] if i in marked else b"".join([known[p] for p in parts])
            for p in words:
                if len(p) > MEMO_CHARS:
                    del known[p]


_encoders: dict[str, TextEncoder] = {}


def _encoder(vocabulary: str) -> TextEncoder:
    """One encoder per Python worker, kept between tasks."""
    if vocabulary not in _encoders:
        _encoders[vocabulary] = TextEncoder(vocabulary)
    return _encoders[vocabulary]


def write_file(out, documents: Iterable[tuple[int, bytes]]) -> tuple[int, int]:
    """Write ``(doc_id, ids)`` pairs to a binary stream; return counts of documents and ids."""
    packer = zstandard.ZstdCompressor(level=3, write_checksum=False)
    names, table, total = [], [], 0
    for doc_id, ids in documents:
        frame = packer.compress(ids)
        out.write(frame)
        names.append(doc_id)
        table.append(_ENTRY.pack(len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
        total += len(ids) // 4
    ids = np.array(names, dtype="<i8").tobytes()
    out.write(struct.pack("<II", _SKIPPABLE_IDS, len(ids)) + ids)
    seek = b"".join(table) + _FOOTER.pack(len(table), _CHECKSUMS, _SEEK_MAGIC)
    out.write(struct.pack("<II", _SKIPPABLE_SEEK, len(seek)) + seek)
    return len(names), total


class TokenFile:
    """Random access to one token file: ``ids_of(position)`` reads that document's frame alone."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        n, flags, magic = _FOOTER.unpack(source.read_at(_FOOTER.size, size - _FOOTER.size))
        if magic != _SEEK_MAGIC or flags != _CHECKSUMS:
            raise ValueError("not a token file: its seek table is missing")
        tail = n * _ENTRY.size + _FOOTER.size
        self.table = np.frombuffer(source.read_at(n * _ENTRY.size, size - tail), dtype="<u4").reshape(n, 3)
        self.doc_ids = np.frombuffer(source.read_at(8 * n, size - tail - 8 - 8 * n), dtype="<i8")
        self.starts = np.concatenate([[0], np.cumsum(self.table[:, 0], dtype=np.int64)])
        self.unpacker = zstandard.ZstdDecompressor()

    def ids_of(self, position: int) -> np.ndarray:
        length, full, checksum = (int(x) for x in self.table[position])
        frame = self.source.read_at(length, int(self.starts[position]))
        ids = self.unpacker.decompress(frame, max_output_size=full)
        if len(ids) != full or xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != checksum:
            raise ValueError(f"document {self.doc_ids[position]}: checksum does not match")
        return np.frombuffer(ids, dtype="<u4")


def open_token_file(path: str) -> TokenFile:
    store, inner = fs.FileSystem.from_uri(path)
    return TokenFile(store.open_input_file(inner))


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """Encode ``doc_id, text`` rows into files in ``folder``; one row per file, in document order.

    ``folder`` lies on storage that all executors share; ``vocabulary`` is a file
    that every worker can read.
    """
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        encoder = _encoder(vocabulary)

        def documents():
            batch = first
            while batch is not None:
                texts = (x.as_py() or "" for x in batch.column("text"))
                for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts)):
                    yield NO_ID if doc_id is None else doc_id, ids + end
                batch = next(batches, None)

        part = TaskContext.get().partitionId()
        path = f"{folder}/tokens-{part:06d}-{uuid.uuid4().hex}.zst"
        store, inner = fs.FileSystem.from_uri(path)
        store.create_dir(inner.rpartition("/")[0], recursive=True)
        with store.open_output_stream(inner, compression=None) as out:
            n, total = write_file(out, documents())
        yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "documents": n, "ids": total}])

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return ordered.mapInArrow(write, "part long, path string, documents long, ids long")


def read_index(files: DataFrame) -> DataFrame:
    """Read token files back, verifying every frame: position, length and CRC-32 per document."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                source, start, out = open_token_file(row["path"]), row["start"], []
                for position, doc_id in enumerate(source.doc_ids.tolist()):
                    ids = source.ids_of(position)
                    out.append((None if doc_id == NO_ID else doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
                    start += len(ids)
                columns = list(zip(*out)) or [()] * 4
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32"])

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))
    return files.repartition(max(1, files.count())).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the whole documents table as token files and return their index, read from the files."""
    vocabulary = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{VOCABULARY}"
    work = Workspace.fresh(spark, "token-files")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    manifest = work.write(write_token_files(docs, work.path("files"), vocabulary), "manifest")
    return read_index(manifest)
