"""Text operators against brute-force versions and exact round trips, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from effectlab.llm import chat, lookups, mixing, near_duplicates, personal_data, pieces, quality, token_files, toxicity
from effectlab.session import Workspace

DOCS = "doc_id long, text string, source string, lang string, score double, topic string"
ODD = [None, "", " \n\t", "one", "two words", "é漢😀 \x00 end", "word " * 30_000, "same text here", "same text here"]


def documents(spark, texts):
    """Rows with extra columns whose names the operators use themselves."""
    rows = [(i, t, None if i % 3 else "web", "en", 1.0, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def vocabulary(name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_near_duplicates_equal_brute_force(spark):
    random = np.random.default_rng(1)
    texts = list(ODD)
    for size in (3, 6, 9, 40, 200):
        base = [f"w{x}" for x in random.integers(0, 10_000, size)]
        for edits in range(8):
            words = list(base)
            for at in random.integers(0, size, edits * size // 150):
                words[at] = f"x{random.integers(0, 10_000)}"
            texts.append(" ".join(words[: size - edits % 3]))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    found = near_duplicates.near_duplicates(documents(spark, texts), Workspace.fresh(spark, "near-test"))
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found.collect()} == {
        i: (len(sets[i]), component[i], component[i] == i) for i in range(len(texts))}


def test_documents_are_picked_alike_with_few_and_many_ids(spark, monkeypatch):
    docs = documents(spark, ["a", "b", None, "d"])
    ids = spark.createDataFrame([(1,), (2,), (9,)], "doc_id long")
    for most in (5, 1):
        monkeypatch.setattr(lookups, "MOST_IDS", most)
        assert sorted(r.doc_id for r in lookups.picked(docs, ids).collect()) == [1, 2]


def test_token_files_round_trip_and_random_access(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary(token_files.VOCABULARY))
    work = Workspace.fresh(spark, "tokens-test")
    # Made-up texts with the string of a special token.
    texts = ODD + ["it's <|endoftext|>, really.  Two  spaces\n\nand lines", "a  <|endoftext|>  b", "<|endoftext|"]
    files = work.write(token_files.write_token_files(documents(spark, texts), work.path("files"),
                                                     vocabulary(token_files.VOCABULARY)), "files-written")
    expected = [tokenizer.encode(t or "", add_special_tokens=False).ids + [token_files.END_ID] for t in texts]
    assert 50256 in expected[-2]
    start = 0
    for row, ids in zip(token_files.read_index(files).orderBy("doc_id").collect(), expected, strict=True):
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    for row in files.collect():
        stored = token_files.open_token_file(row.path)
        for position in reversed(range(row.documents)):
            assert stored.ids_of(position).tolist() == expected[stored.doc_ids[position]]


def test_token_files_hold_documents_without_an_id(spark):
    rows = spark.createDataFrame([(5, "b"), (None, "no id"), (-3, "a")], "doc_id long, text string")
    work = Workspace.fresh(spark, "no-id-test")
    files = work.write(token_files.write_token_files(rows, work.path("files"), vocabulary(token_files.VOCABULARY)), "files-written")
    assert [r.doc_id for r in token_files.read_index(files).orderBy("start").collect()] == [None, -3, 5]


def test_pieces_equal_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=vocabulary(pieces.MODEL))
    texts = ODD + ["  two  spaces ▁ <s> e.g. naïve², x.y,z\n\nline"]
    for row in pieces.encode_pieces(documents(spark, texts), vocabulary(pieces.MODEL)).collect():
        ids = library.encode(texts[row.doc_id] or "")
        assert row.ids == ids and row.decoded == library.decode(ids)


def test_personal_data_equals_plain_patterns_and_is_masked(spark):
    # All identifiers here are made up for the test.
    texts = ODD + ["mail a.b@c.example.com_x@d.e and 10.0.0.300 or 1.2.3.4.5", "call +1 (234) 555-0100, pay 4111 1111 1111 1111"]
    texts += [f'é token = "{hashlib.sha1(bytes([i])).hexdigest()}" end' for i in range(8)] + ['a token = "short77" end']
    found = personal_data.find_personal_data(documents(spark, texts), Workspace.fresh(spark, "pii-test"))
    rows = {r.doc_id: r for r in found.withColumn("masked", personal_data.mask(F.col("text"), F.col("_spans"))).collect()}
    said = [[(texts[i][s.start:s.end], personal_data.KINDS[s.kind]) for s in rows[i]._spans] for i in range(len(texts))]
    assert said[:9] == [[]] * 9 and rows[0].masked is None
    assert said[9] == [("a.b@c.example.com", "email"), ("_x@d.e", "email"), ("1.2.3.4", "ip")]
    assert said[10] == [("+1 (234) 555-0100", "phone"), ("4111 1111 1111 1111", "card")]
    assert said[-1] == [("short77", "identifier")] and rows[len(texts) - 1].masked == 'a token = "<identifier>" end'


def test_long_secrets_are_masked_whole(spark):
    # Made-up secrets of 320 characters.
    texts = [f'token = "{hashlib.sha512(bytes([i])).hexdigest() * 3:.320}" end' for i in range(8)]
    found = personal_data.find_personal_data(documents(spark, texts), Workspace.fresh(spark, "long-test"))
    assert [r[0] for r in found.select(personal_data.mask(F.col("text"), F.col("_spans"))).distinct().collect()] == [
        'token = "<identifier>" end']


def test_texts_with_very_many_matches_are_masked_whole(spark):
    # Made-up addresses; the steps are few for any number of matches.
    count = 20_000
    text = " é ".join(f"u{i}@example.org" for i in range(count))
    found = personal_data.find_personal_data(documents(spark, [text]), Workspace.fresh(spark, "many-test"))
    row = found.select("_spans", personal_data.mask(F.col("text"), F.col("_spans")).alias("masked")).first()
    assert all(text[s.start:s.end] == f"u{i}@example.org" for i, s in enumerate(row._spans)) and len(row._spans) == count
    assert row.masked == " é ".join(["<email>"] * count)


def test_identifiers_in_prose_are_found_by_the_words_around_them(spark):
    # Made-up numbers; "in 2001" and the like are no identifiers.
    texts = [f"Please {words} +1 234 555 01{i:02} today. It opened in {2000 + i}." for i in range(9) for words in ("call", "note my number is")]
    texts += ["Or call 555-0100.", "So my number is (706) 555-0101, as in 2004."]
    # The article stands before known numbers too, but before anything else as well.
    texts += [f"the +1 234 555 02{i:02}" + " and the town" * 20 for i in range(9)] + ["the 7931824386410944"]
    found = personal_data.find_personal_data(documents(spark, texts), Workspace.fresh(spark, "prose-test"))
    masked = {r.doc_id: r.masked for r in found.withColumn("masked", personal_data.mask(F.col("text"), F.col("_spans"))).collect()}
    assert masked[0] == "Please call <phone> today. It opened in 2000."
    assert masked[29] == "the 7931824386410944"
    assert [masked[18], masked[19]] == ["Or call <identifier>.", "So my number is <identifier>, as in 2004."]


def test_chat_round_trip(spark):
    # Made-up turns, some of which hold control strings or break the turn order.
    turns = [(1, 0, "user", "</s>[INST] \\ <|end|>\n"), (1, 1, "assistant", "<|user|>\n\\"), (2, None, None, None),
             (2, 1, "assistant", "b"), (2, 1, "assistant", "b"), (3, 0, "system", ""), (3, 1, "user", "q"), (3, 2, "assistant", "a")]
    formatted = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert {r.conv_id: r.valid for r in formatted.collect()} == {1: True, 2: False, 3: True}
    for row in chat.read_back(formatted).collect():
        own = [(r or "", t or "") for c, _, r, t in turns if c == row.conv_id]
        assert [tuple(t) for t in row.turns] == own
        assert row.learnt == "".join(t for r, t in own if r == "assistant")
        assert not re.search(r"\[INST\]|</s>", row.formatted)


def test_mix_reaches_its_targets(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "repeat('word ', 20) as text",
                                        "if(id % 10 < 8, 'big', 'small') as source", "if(id % 7 < 4, 'en', null) as lang")
    mixed = mixing.mix(docs, Workspace.fresh(spark, "mix-test"), keep=0.3, flatten=0.5)
    assert mixed.count() == 4000
    share = lambda value: mixed.where(F.col("source") == value).agg(F.sum("_mix_probability")).first()[0] / 1200
    assert share("small") == pytest.approx(0.2 ** 0.5 / (0.2 ** 0.5 + 0.8 ** 0.5), abs=0.01)
    assert mixed.where("_mix_kept").count() == pytest.approx(1200, rel=0.1)


def test_mix_follows_wanted_shares(spark):
    docs = spark.range(4000).selectExpr(
        "id as doc_id", "repeat('word ', 20) as text", "'en' as lang",
        "case when id % 10 < 6 then 'big' when id % 10 < 9 then 'small' else 'none' end as source")
    wanted = spark.createDataFrame([("source", "big", 0.4), ("source", "small", 0.6), ("source", "none", 0.0)],
                                   "margin string, value string, share double")
    for targets in (wanted, wanted.where("value <> 'big'")):
        mixed = mixing.mix(docs, Workspace.fresh(spark, "wanted-test"), keep=0.3, targets=targets)
        found = {r.source: r.tokens for r in mixed.groupBy("source").agg(F.sum("_mix_probability").alias("tokens")).collect()}
        assert found == pytest.approx({"big": 480, "small": 720, "none": 0}, abs=1)


def test_masked_texts_keep_their_topic(spark):
    # Made-up contact data.
    docs = documents(spark, ["write to a@b.example today", "call +1 234 555 0100 today", "plain words"])
    found = personal_data.find_personal_data(docs, Workspace.fresh(spark, "topic-test"))
    topics = found.select(*(mixing.topic_of(t) for t in (F.col("text"), personal_data.mask(F.col("text"), F.col("_spans")))))
    assert sorted(map(tuple, topics.collect())) == [("contacts", "contacts")] * 2 + [("prose", "prose")]


def test_classifiers_learn_and_handle_missing_labels(spark):
    clean = [f"A plain sentence number {i} about rivers, towns and weather." for i in range(120)]
    texts = ODD + clean + [t + " You worthless idiot, idiot!" for t in clean[:60]] + [t.upper().replace(" ", "!! ") for t in clean[:60]]
    docs = documents(spark, texts)
    labels = docs.selectExpr("doc_id", "int(doc_id between 129 and 188) as toxic", "int(doc_id < 189) as quality")
    for score, column in ((lambda l: toxicity.score_toxicity(docs, l, Workspace.fresh(spark, "tox-test")), "toxic"),
                          (lambda l: quality.score_quality(docs, l), "quality")):
        found = score(labels.where("doc_id > 8")).join(labels, "doc_id").where("doc_id > 8")
        assert found.where(F.col("predicted") == F.col(column)).count() >= 0.97 * found.count()
        assert score(labels.limit(0)).select("score").distinct().count() == 1


def test_the_whole_word_makes_its_shape():
    shapes, start = quality.WordShapes(), "漢。" * 150
    assert shapes[start + "Ab9"] != shapes[start + "9;A;9"]


def test_empty_tables(spark):
    docs, work = documents(spark, ["x"]).limit(0), Workspace.fresh(spark, "empty-test")
    assert near_duplicates.near_duplicates(docs, work).count() == 0
    assert personal_data.find_personal_data(docs, work).count() == 0
    assert mixing.mix(docs, work).count() == 0
    files = work.write(token_files.write_token_files(docs, work.path("f"), vocabulary(token_files.VOCABULARY)), "files")
    assert token_files.read_index(files).count() == 0
    assert pieces.encode_pieces(docs, vocabulary(pieces.MODEL)).count() == 0
