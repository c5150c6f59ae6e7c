"""Personal data in texts: fixed patterns, and identifiers found by their context.

Email addresses, IP addresses, payment cards and phone numbers are found by
patterns; they are the known entities.  A second search looks at every value
with a digit, in prose (``call 555-0100``) or behind a cue (``token = "..."``).
The words around a value are its lexical patterns: the word or cue before it,
the two before it, and the word after it.  Words that stand beside anything,
such as articles, say nothing about a value: a pattern counts only if a fair
share of its uses is beside a value.  Patterns and values form a graph.
Known entities and long random-looking keys start with score 1.  Each turn, a
pattern's score is the mean score of its distinct instances, and an instance
takes the best score of its patterns.  Values beside patterns that end with a
high score are identifiers too, whatever they look like.

Positions count code points and ends are exclusive.  Null texts count as empty
and have no spans.  Repeated rows get equal results.  Everything runs as column
expressions: matches are numbered inside their row, and only patterns and
values are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from effectlab.session import Workspace

# Character runs are possessive and start only at their first character or where the last
# match ended: the matches are those of the plain patterns, in linear time.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FOUND = "identifier"
KINDS = (*PATTERNS, FOUND)
# A value starts behind a space or sign.  Behind a cue it runs to its delimiter; numbers in groups are one value.
_START, _END = r"(?<![^\s\"',;:=(\[<{|])", r"(?![^\s\"',;:!?.)\]}>])"
_NUMBER = r"\(?[0-9]++(?:[().-]++[0-9]++)*+" + _END
VALUE = "|".join([
    PATTERNS["email"], PATTERNS["phone"], rf"{_START}{_NUMBER}(?:\)? {_NUMBER})*+",
    r"(?<=[\p{L}_] ?[:=] ?[\"']?)[^\s\"',;]{4,}+",
    _START + r"(?![\p{L}_]++[:=])[^\s\"',;:=(\[<{|0-9]*+[0-9](?:[^\s\"',;]*[^\s\"',;.!?)\]}>:])?"])
SHORTEST = 4
_BEFORE = r"(?<![\p{L}_])(?:[\p{L}_]++[^\p{L}_]++)?+[\p{L}_]++[^\p{L}_]*+$"
KEY = r"^(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9+/_=-]{24,}$"
#: Turns of scoring, distinct instances that a pattern needs, and the score that makes it trusted.
TURNS, SUPPORT, TRUSTED = 3, 5, 0.6
#: Least share of a pattern's words in all texts that must stand beside a value.
SPECIFIC = 0.1

#: Code points in a block of text when spans are masked.
BLOCK = 1000

SPAN = "array<struct<start:int,kind:int,end:int>>"


def _parts(text: Column, pattern: str) -> Column:
    """Every match of a pattern (``hit``) with the text before it and after it, up to the next ones."""
    gaps = F.split(text, pattern)
    return F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), 0).alias("hit"),
                        F.slice(gaps, F.lit(2), F.size(gaps)).alias("next"))


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(values: Column, join) -> Column:
    """Running totals of an array under ``join``, which must pass over or return nulls.

    Each turn joins entries twice as far apart as the last one, so an array of n entries takes log n turns.
    """
    return _with(values, lambda v: F.aggregate(
        F.filter(F.array(*(F.lit(1 << k) for k in range(31))), lambda apart: apart < F.size(v)), v,
        lambda sums, apart: F.transform(sums, lambda x, i: F.coalesce(join(x, F.get(sums, i - apart)), x))))


def _matches(text: Column, kind: str, pattern: str, valid) -> Column:
    """Spans of a pattern: the gaps between matches, and the matches, give their positions."""
    def spans(parts: Column) -> Column:
        ends = _running(F.transform(parts, lambda p: F.length(p["gap"]) + F.coalesce(F.length(p["hit"]), F.lit(0))),
                        lambda a, b: a + b)
        return F.array_compact(F.zip_with(parts, ends, lambda p, end: F.when(valid(p), F.struct(
            (end - F.length(p["hit"])).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end")))))

    return _with(_parts(text, pattern), spans).cast(SPAN)


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _luhn(hit: Column) -> Column:
    turned = F.reverse(_digits(hit))
    doubled = F.translate(F.regexp_replace(turned, ".(.?)", "$1"), "0123456789", "0246813579")
    digits = F.concat(F.regexp_replace(turned, "(.).?", "$1"), doubled)
    total = sum((d * (F.length(digits) - F.length(F.replace(digits, F.lit(str(d)), F.lit("")))) for d in range(1, 10)),
                F.lit(0))
    return total % 10 == 0


VALID = {
    "email": lambda hit: hit.isNotNull(),
    "ip": lambda hit: hit.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"),
    "card": lambda hit: F.when(F.length(_digits(hit)).between(12, 19), _luhn(hit)),
    "phone": lambda hit: F.length(_digits(hit)).between(9, 15),
}


def _value_score(value: Column) -> Column:
    known = value.rlike(KEY)
    for kind in PATTERNS:
        known = known | (F.regexp_extract(value, PATTERNS[kind], 0) == value) & F.coalesce(VALID[kind](value), F.lit(False))
    return F.when(known, 1.0).otherwise(0.0)


def _is_candidate(hit: Column) -> Column:
    return (F.length(hit) >= SHORTEST) & (hit.rlike("[0-9]") | hit.contains("@"))


def _contexts(part: Column) -> Column:
    """The lexical patterns around a value: ``word _`` or ``cue= _``, ``two words _`` and ``_ word``."""
    tail = F.lower(F.regexp_extract(part["gap"], _BEFORE, 0))
    words = F.regexp_extract_all(tail, F.lit(r"[\p{L}_]+"), 0)
    sign = F.regexp_extract(tail, r"[\p{L}_] ?([:=]) ?[\"']?$", 1)
    last, after = F.concat(F.get(words, F.size(words) - 1), sign), F.regexp_extract(part["next"], r"^[^\p{L}_]*+([\p{L}_]++)", 1)
    return F.array_compact(F.array(
        F.concat(last, F.lit(" _")), F.when(F.size(words) > 1, F.concat(F.get(words, F.lit(0)), F.lit(" "), last, F.lit(" _"))),
        F.when(after != "", F.concat(F.lit("_ "), F.lower(after)))))


def _specific(edges: DataFrame, texts: DataFrame, work: Workspace) -> DataFrame:
    """Patterns with enough distinct values whose words mostly do not stand elsewhere."""
    words = F.regexp_replace("pattern", "^_ | _$", "")
    # Stored, so that the planner broadcasts the patterns only while they are small.
    able = work.write(edges.groupBy("pattern").agg(F.count("*").alias("n"), F.sum("times").alias("times")).where(
        F.col("n") >= SUPPORT).withColumn("words", words), "supported")
    said = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}_]+"), 0)
    pairs = F.zip_with("said", F.slice("said", F.lit(2), F.size("said")), lambda a, b: F.concat(a, F.lit(" "), b))
    # A cue's sign makes it specific; the words of all other patterns are counted.
    uses = (texts.select(said.alias("said")).select(F.explode(F.concat("said", pairs)).alias("words"))
            .join(able.select("words"), "words", "left_semi").groupBy("words").agg(F.count("*").alias("uses")))
    return able.join(uses, "words", "left").where(
        F.col("words").rlike("[:=]$") | (F.col("times") >= SPECIFIC * F.col("uses"))).select("pattern")


def trusted_patterns(texts: DataFrame, work: Workspace) -> DataFrame:
    """Patterns (``pattern``) whose values are mostly identifiers, from the column ``text``."""
    parts = F.filter(_parts(F.col("text"), VALUE), lambda p: _is_candidate(p["hit"]))
    found = texts.where(F.col("text").rlike("[0-9@]")).select(F.explode(F.transform(parts, lambda p: F.struct(
        p["hit"].alias("value"), _contexts(p).alias("patterns")))).alias("found"))
    edges = work.write(found.select(F.explode("found.patterns").alias("pattern"), "found.value")
                       .groupBy("pattern", "value").agg(F.count("*").alias("times"))
                       .withColumn("known", _value_score(F.col("value"))), "all-edges")
    edges = work.write(edges.join(_specific(edges, texts, work), "pattern", "left_semi"), "edges")
    scores = edges.select("value", F.col("known").alias("score")).distinct()
    for turn in range(TURNS):
        patterns = work.write(edges.join(scores, "value").groupBy("pattern").agg(
            F.avg("score").alias("score"), F.count("*").alias("n")).where(F.col("n") >= SUPPORT), f"patterns-{turn}")
        scores = edges.join(patterns.select("pattern", "score"), "pattern", "left").groupBy("value").agg(
            F.greatest(F.max("known"), F.coalesce(F.max("score"), F.lit(0.0))).alias("score"))
    return patterns.where(F.col("score") >= TRUSTED).select("pattern")


def _apart(spans: Column) -> Column:
    """Sorted spans without the found values that lie inside a known entity.

    A long key may hold a run that looks like a card, so values around a known entity stay.
    """
    known = lambda span: span["kind"] < len(PATTERNS)
    reached = _running(F.transform(spans, lambda s: F.when(known(s), s["end"]).otherwise(0)), F.greatest)
    return F.array_compact(F.zip_with(spans, reached, lambda s, end: F.when(known(s) | (end < s["end"]), s)))


def find_personal_data(docs: DataFrame, work: Workspace) -> DataFrame:
    """All rows and columns of ``docs`` with ``_spans``: sorted by start, then kind (an index into ``KINDS``)."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    patterns = trusted_patterns(docs.select(text.alias("text")), work)
    # Only patterns with support and a high score are gathered.
    trusted = patterns.agg(F.collect_set("pattern").alias("_trusted"))
    # A cheap test first: most texts hold nothing that a pattern could match.
    may = {"email": text.contains("@"), "ip": text.rlike(r"[0-9]\.[0-9]"), "card": text.rlike("[0-9][ -]?[0-9]"),
           "phone": text.contains("+")}
    none = F.array().cast(SPAN)
    known = F.concat(*(F.when(may[kind], _matches(text, kind, pattern, lambda part, kind=kind: VALID[kind](part["hit"]))).otherwise(none)
                       for kind, pattern in PATTERNS.items()))
    beside = lambda part: _is_candidate(part["hit"]) & F.arrays_overlap(_contexts(part), F.col("_trusted"))
    others = F.when((F.size("_trusted") > 0) & text.rlike("[0-9]"), _matches(text, FOUND, VALUE, beside)).otherwise(none)
    found = docs.join(F.broadcast(trusted)).withColumn("_known", known).withColumn("_others", others)
    return found.withColumn("_spans", _with(F.sort_array(F.concat("_known", "_others")), _apart)).drop(
        "_trusted", "_known", "_others")


def _listed(spans: Column) -> Column:
    kinds = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def mask(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; of overlapping spans the first counts.

    The text is cut into blocks first, so that a gap is read without counting from the start of the text.
    """
    kinds = F.array(*(F.lit(f"<{k}>") for k in KINDS))
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), 0)

    def gap(parts: Column, start: Column, end: Column) -> Column:
        first, last = (F.floor(at / BLOCK).cast("int") for at in (start, end))
        return F.substring(F.array_join(F.slice(parts, first + 1, last - first + 1), ""), start % BLOCK + 1, end - start)

    def joined(both: Column) -> Column:
        pieces = F.transform(spans, lambda s, i: _with(F.coalesce(F.get(both["reached"], i - 1), F.lit(0)), lambda at: F.when(
            s["start"] >= at, F.concat(gap(both["blocks"], at, s["start"]), F.get(kinds, s["kind"]))).otherwise("")))
        return F.concat(F.array_join(pieces, ""), F.substring(text, F.array_max(both["reached"]) + 1, F.length(text)))

    reached = _running(F.transform(spans, lambda s: s["end"]), F.greatest)
    return F.when(F.size(spans) == 0, text).otherwise(
        _with(F.struct(blocks.alias("blocks"), reached.alias("reached")), joined))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs, Workspace.fresh(spark, "personal-data"))
    count = lambda kind: F.size(F.filter("_spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    known = F.filter("_spans", lambda s: s["kind"] < len(PATTERNS))
    return found.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in PATTERNS),
                        F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("_spans")).alias("spans"),
                        count(FOUND).alias(f"n_{FOUND}"))
