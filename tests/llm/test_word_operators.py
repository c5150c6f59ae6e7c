"""Fertility rules, spelling variants and ranked search against brute-force versions, on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from effectlab.llm import fertility, lexical_search, spelling
from effectlab.session import Workspace
from test_text_operators import ODD, documents, vocabulary


def words_of(count, letters="abcdefgh", seed=1):
    source = random.Random(seed)
    return ["".join(source.choice(letters) for _ in range(source.randint(2, 7))) for _ in range(count)]


def test_fertility_counts_equal_plain_loops(spark):
    folder = vocabulary("")
    texts = ODD + ["a b c a b c\n\na b\n \na b\nx|y #1 <é>\v漢", "x y z w " * 30, "a b c\x0cd"]
    found = {r.doc_id: r for r in fertility.measure_texts(documents(spark, texts), folder).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[j:j + 3]) for j in range(len(words) - 2)]
        times = Counter(windows)
        again = {j + k for j, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert [found[i][c] for c in fertility.COUNTS[:-1]] == [
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)]


def test_fertility_measures_equal_the_libraries(spark):
    folder = vocabulary("")
    known = fertility.Vocabularies(folder)
    row = dict(zip(fertility.COUNTS + fertility.MEASURES, fertility.measure_text("Plain words 漢 plain\nwords", known)))
    ids = [known.pieces.encode(w) for w in ("Plain", "words", "漢", "plain", "words")]
    flat = [i for some in ids for i in some]
    assert row["n_tokens"] == len(flat) and row["piece_chars"] == 22 / len(flat)
    assert row["fallback"] == sum(known.pieces.is_byte(i) for i in flat) / len(flat) > 0
    assert row["entropy"] == pytest.approx(-sum(n / len(flat) * math.log2(n / len(flat)) for n in Counter(flat).values()))


def test_unusual_texts_fall_outside_their_band(spark):
    source = random.Random(2)
    prose = "the of and to in is that it was for on are with they be at one have this from by hot but some what there we can out other".split()
    texts = [" ".join(source.choices(prose, k=source.randint(60, 400))) for _ in range(60)]
    texts += [" ".join(w + "%%%" for w in source.choices(prose, k=200)), " ".join(words_of(300, "qxzjkvw"))]
    docs = documents(spark, texts)
    measured = fertility.measure_texts(docs, vocabulary(""))
    judged = {r.doc_id: r for r in fertility.judge(measured, fertility.usual_bands(measured, Workspace.fresh(spark, "bands-test"))).collect()}
    assert [i for i in judged if not judged[i].kept] == [60, 61]
    # Without a language, the script decides.
    scripts = fertility.measure_texts(docs.drop("lang"), vocabulary("")).select("band").distinct().collect()
    assert [r.band for r in scripts] == ["latin"]


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else a[same:] == b[same + 1:])


def test_spelling_variants_equal_brute_force(spark):
    source = random.Random(3)
    words = {"".join(source.choice("abé") for _ in range(n)) for n in range(4, 14) for _ in range(80)}
    for long in ("ab" * 10, "a" * 33):
        words |= {long[:i] + source.choice(["", "a", "b", "ba"]) + long[i + 1:] for i in range(0, len(long), 2)}
    counts = {w: source.choice([1, 2, 3, 3, 4, 6, 8, 20, 50]) for w in words}
    texts = [" ".join([w.upper() if w.isascii() else w] * n) for w, n in counts.items()] + ODD + ["漢abab漢"]
    counts = Counter(x.lower() for t in texts for x in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    known = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    near = {w: [x for x in known if one_edit(w, x)] for w in known}
    best = {w: min(near[w], key=lambda x: (-known[x], x)) for w in known if near[w]}
    form = {w: x for w, x in best.items() if known[x] >= 2 * known[w]}

    def root(word):
        return root(form[word]) if word in form else word

    found = spelling.spelling_variants(documents(spark, texts), Workspace.fresh(spark, "spelling-test"))
    assert len(form) > 50
    assert {tuple(r) for r in found.collect()} == {
        (w, form.get(w), root(w), n, len(near[w]), known.get(form.get(w))) for w, n in known.items()}


def test_search_equals_brute_force(spark):
    source, vocabulary_words = random.Random(4), words_of(400)
    texts = ODD + [" ".join(source.choices(vocabulary_words, k=int(source.paretovariate(0.8) * 10) % 3000)) for _ in range(300)]
    texts += [texts[20], texts[20].upper().replace(" ", ", "), "rare漢 word"]
    asked = {i: " ".join(source.choices(vocabulary_words, k=12)) for i in range(12)}
    asked |= {20: None, 21: "", 22: "no-such-terms-here", 23: "Rare漢!", 24: "same SAME text"}
    terms = lambda text: [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(f"[^{lexical_search.SEPARATORS}]+", text or "")]
    docs = {i: Counter(terms(t)) for i, t in enumerate(texts) if terms(t)}
    n, total = len(docs), sum(sum(d.values()) for d in docs.values())
    expected = set()
    for item, text in asked.items():
        scores = Counter()
        for term in terms(text):
            holders = [i for i, d in docs.items() if term in d]
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * len(holders) + 1)))
            for i in holders:
                m = 25 + 75 * sum(docs[i].values()) * n // total
                scores[i] += weight * (10 ** 9 * docs[i][term] // (1000 * docs[i][term] + 8 * m))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:10]
        expected |= {(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    items = spark.createDataFrame(list(asked.items()) + [(None, "same text"), (0, asked[0])], "item_id long, text string")
    found = lexical_search.search(documents(spark, texts), items, Workspace.fresh(spark, "search-test"))
    assert {tuple(r) for r in found.collect()} == expected


def test_bounds_are_never_below_a_score():
    texts = words_of(50, "ab", 5)
    docs = [random.Random(i).choices(texts, k=1 + 7 * i) for i in range(40)]
    encoded = [[w.encode() for w in d] for d in docs]
    corpus = (len(docs), sum(map(len, docs)))
    entries = [lexical_search.signature(d)[1] for d in encoded]
    block = lexical_search.sliced([(i, len(d), e) for i, (d, e) in enumerate(zip(docs, entries))], 64)
    bounds = lexical_search.upper_bounds(block, [{"terms": texts[:9], "weights": [5] * 9}], corpus)[0]
    for doc, bound in zip(docs, bounds):
        assert bound >= sum(5 * lexical_search.impact(doc.count(t), len(doc), corpus) for t in set(texts[:9]) if t in doc)


def test_empty_tables(spark):
    docs, work = documents(spark, ["x"]).limit(0), Workspace.fresh(spark, "empty-words-test")
    measured = fertility.measure_texts(docs, vocabulary(""))
    assert fertility.judge(measured, fertility.usual_bands(measured, Workspace.fresh(spark, "bands-test"))).count() == 0
    assert spelling.spelling_variants(docs, work).count() == 0
    items = spark.createDataFrame([(1, "x")], "item_id long, text string")
    assert lexical_search.search(docs, items, work).count() == 0
    assert lexical_search.search(documents(spark, ["x"]), items.limit(0), work).count() == 0
    assert lexical_search.search(documents(spark, ["x"]), items, work).count() == 1
