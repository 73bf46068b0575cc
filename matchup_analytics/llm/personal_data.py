"""Personal data: patterns for e-mails, IP addresses, cards and phones, and the terms that give them away.

A name that always stands beside one e-mail address reveals it as well as the
address itself.  So the corpus is asked which words near a protected value tell
most about it: a term is disclosing if it appears with one value in several
independent texts, if most texts with the term hold that value, and if the
term raises the value's probability by MIN_BITS bits or more.  Texts that mostly
repeat another count once with it, however many there are.  Every word outside the protected
values is judged, user names with digits and names of one character too.  Such terms are
removed wherever they stand, and protected values are replaced by their kind.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchup_analytics.llm.columns import free_name, lookup_table, lower_ascii, may_hold, plain_words, running_sums
from matchup_analytics.session import stage_table
from matchup_analytics.sources.tables import read_table

#: Words on either side of a protected value that may disclose it.
NEIGHBOURS = 4
CONTEXT_CHARS = 120
#: Independent texts that must show a term beside a value.
MIN_SOURCES = 5
#: Share of a term's independent texts with the value beside it.
MIN_SHARE = 0.5
MIN_BITS = 5.0

#: Texts that share this part of their word shingles are one source: edited copies aren't independent.
SAME_SOURCE = 0.5
SHINGLE_WORDS = 5
#: Shingle hashes that are kept of a text, and those at which it meets others.
SKETCH = 64
MEETING_SHINGLES = 16

_SPANS = "array<struct<kind:string,start:int,end:int>>"
_CONTEXTS = "array<struct<value:bigint,before:string,after:string>>"


@dataclass(frozen=True)
class Kind:
    """A pattern and the test that its matches must pass; ``needs`` is a cheap test of the text."""

    name: str
    needs: str
    pattern: str

    def valid(self, match: Column) -> Column:
        if self.name == "ip":
            part = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
            return match.rlike(rf"^{part}(\.{part}){{3}}$")
        digits = F.regexp_replace(match, "[^0-9]", "")
        if self.name == "phone":
            return F.length(digits).between(9, 15)
        if self.name == "card":
            return F.length(digits).between(13, 19) & (_luhn_sum(digits) % 10 == 0)
        return match.isNotNull()


# Possessive runs keep long texts linear.  A run of name characters can only
# match from its start, or from the end of the match before it.
KINDS = (
    Kind(
        "email",
        "@",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Kind("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    Kind("card", r"[0-9][ -]?[0-9]", r"[0-9](?:[ -]?[0-9])++"),
    Kind("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]"),
)


def _luhn_sum(digits: Column) -> Column:
    doubled = F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)))
    signs = F.filter(F.split(F.reverse(digits), ""), lambda c: c != "")
    values = F.transform(signs, lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(F.element_at(doubled, c.cast("int") + 1)))
    return F.aggregate(values, F.lit(0), lambda total, v: total + v)


def _matches(text: Column, kind: Kind) -> tuple[Column, Column]:
    """The matches of a pattern, and the pieces of text around them (one more)."""
    return F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), F.split(text, kind.pattern, -1)


def _without_values(texts: Column) -> Column:
    """An array of texts with a space in place of each protected value."""

    def cut(kind: Kind, text: Column) -> Column:
        matches, pieces = _matches(text, kind)
        parts = F.zip_with(pieces, matches, partial(_generalised, kind, F.lit(" ")))
        return F.when(text.rlike(kind.needs), F.array_join(parts, "")).otherwise(text)

    for kind in KINDS:
        texts = F.transform(texts, partial(cut, kind))
    return texts


def _spans(text: Column, kind: Kind) -> Column:
    """Valid matches as (kind, start, end) in code points."""
    matches, pieces = _matches(text, kind)
    none = F.array().cast(_SPANS)

    def located(found: Column) -> Column:
        gaps = F.zip_with(found["pieces"], found["matches"], lambda p, m: F.length(p) + F.coalesce(F.length(m), F.lit(0)))
        ends = F.slice(running_sums(gaps), F.lit(1), F.size(found["matches"]))
        spans = F.zip_with(
            found["matches"],
            ends,
            lambda m, end: F.when(kind.valid(m), F.struct(F.lit(kind.name).alias("kind"), (end - F.length(m)).alias("start"), end.alias("end"))),
        )
        return F.filter(spans, lambda s: s.isNotNull()).cast(_SPANS)

    found = F.struct(matches.alias("matches"), pieces.alias("pieces"))
    return F.when(text.rlike(kind.needs), _bind(found, located)).otherwise(none)


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _term_spans(text: Column, terms: Column) -> Column:
    """Places of some terms in a text as (start, end, term), in order."""
    lowered = lower_ascii(text)

    def places(term: Column) -> Column:
        # Letters, digits and non-ASCII characters need no quoting in a pattern.
        alone = F.concat(F.lit(r"(?<![0-9a-z\x{80}-\x{10FFFF}])"), term, F.lit(r"(?![0-9a-z\x{80}-\x{10FFFF}])"))
        gaps = F.transform(F.split(lowered, alone, -1), lambda piece: F.length(piece) + F.length(term))
        ends = _bind(gaps, lambda g: F.slice(running_sums(g), F.lit(1), F.size(g) - 1))
        return F.transform(ends, lambda end: F.struct((end - F.length(term)).alias("start"), end.alias("end"), term.alias("term")))

    return F.array_sort(F.flatten(F.transform(terms, places)))


def _sketch(text: Column) -> Column:
    """The SKETCH smallest hashes of a text's distinct word shingles, in order; protected values are left out."""

    def smallest(words: Column) -> Column:
        last = F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(1))
        shingles = F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(words, i, F.lit(SHINGLE_WORDS))))
        return F.slice(F.array_sort(F.array_distinct(shingles)), 1, SKETCH)

    return _bind(plain_words(_without_values(F.array(text))[0]), smallest)


def _agreement(a: Column, b: Column) -> Column:
    """The share of shingles that two texts have in common, estimated from their sketches."""
    smallest = F.slice(F.array_sort(F.array_union(a, b)), 1, SKETCH)
    return F.size(F.array_intersect(smallest, F.array_intersect(a, b))) / F.size(smallest)


def _copies(sketches: DataFrame) -> DataFrame:
    """text_key and source, an earlier text that it mostly repeats, for each text that has one.

    Texts meet at the first text of each of their smallest shingles, never pair by
    pair, so a group of n copies costs n rows for each of these.
    """
    places = sketches.select("text_key", F.explode(F.slice("sketch", 1, MEETING_SHINGLES)).alias("shingle"))
    leads = places.groupBy("shingle").agg(F.min("text_key").alias("source"), F.max("text_key").alias("last"))
    met = places.join(leads.where("source < last").select("shingle", "source"), "shingle")
    met = met.where("source < text_key").select("text_key", "source").distinct()
    other = sketches.select(F.col("text_key").alias("source"), F.col("sketch").alias("other"))
    near = met.join(sketches, "text_key").join(other, "source").where(_agreement(F.col("sketch"), F.col("other")) >= SAME_SOURCE)
    return near.groupBy("text_key").agg(F.min("source").alias("source"))


def _by_source(rows: DataFrame, copies: DataFrame) -> DataFrame:
    """``rows`` with the source of each text in place of its text_key."""
    found = rows.distinct().join(copies, "text_key", "left")
    return found.withColumn("source", F.coalesce("source", "text_key")).drop("text_key")


def _value_contexts(docs: DataFrame) -> DataFrame:
    """text_key, sketch and values, an array of (value, near), of each text with protected values.

    ``near`` has up to NEIGHBOURS words before and after the value.
    """

    def around(kind: Kind) -> Column:
        matches, pieces = _matches(F.col("text"), kind)

        def sides(found: Column) -> Column:
            return F.transform(
                found["matches"],
                lambda m, i: F.when(
                    kind.valid(m),
                    F.struct(
                        F.xxhash64(m).alias("value"),
                        F.substring(F.get(found["pieces"], i), -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                        F.substring(F.get(found["pieces"], i + 1), 1, CONTEXT_CHARS).alias("after"),
                    ),
                ),
            )

        found = _bind(F.struct(matches.alias("matches"), pieces.alias("pieces")), sides)
        return F.when(F.col("text").rlike(kind.needs), F.filter(found, lambda x: x.isNotNull())).otherwise(F.array().cast(_CONTEXTS))

    def words(value: Column) -> Column:
        sides = F.transform(_without_values(F.array(value["before"], value["after"])), plain_words)
        near = _bind(sides, lambda s: F.concat(F.reverse(F.slice(F.reverse(s[0]), 1, NEIGHBOURS)), F.slice(s[1], 1, NEIGHBOURS)))
        return F.struct(value["value"].alias("value"), near.alias("near"))

    def row(values: Column) -> Column:
        return F.when(F.size(values) > 0, F.struct(F.transform(values, words).alias("values"), _sketch(F.col("text")).alias("sketch")))

    # An exploded array drops texts without values, without computing the values again for a filter.
    rows = F.filter(F.transform(F.array(F.concat(*map(around, KINDS))), row), lambda r: r.isNotNull())
    texts = docs.where(F.col("text").rlike("[0-9@]"))
    return texts.select(F.xxhash64("text").alias("text_key"), F.inline(rows)).dropDuplicates(["text_key"])


def _judge_terms(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The disclosing terms (term, bits), and the candidates that each text holds (text_key, term)."""
    contexts = stage_table(_value_contexts(docs), "value-contexts")
    values = contexts.select("text_key", F.explode("values").alias("v")).select("text_key", "v.*")
    pairs = values.select("text_key", "value", F.explode("near").alias("term"))
    often = pairs.groupBy("value", "term").agg(F.count_distinct("text_key").alias("texts")).where(F.col("texts") >= MIN_SOURCES)
    pairs = pairs.join(often.select("term").distinct(), "term")
    copies = stage_table(_copies(contexts.select("text_key", "sketch")), "near-copies")
    pairs = stage_table(_by_source(pairs, copies).distinct(), "disclosure-pairs")
    counted = pairs.groupBy("value", "term").agg(F.count_distinct("source").alias("sources"))
    # A term has at least the sources that show it beside any value, which rules out common words early.
    least = pairs.groupBy("term").agg(F.count_distinct("source").alias("least"))
    candidates = counted.where(F.col("sources") >= MIN_SOURCES).join(least, "term")
    candidates = stage_table(candidates.where(F.col("sources") >= MIN_SHARE * F.col("least")), "disclosure-candidates")
    # How many sources hold each candidate at all, and each value.
    table = lookup_table(candidates.select(F.xxhash64("term").alias("key")).distinct())

    def holds(words: Column) -> Column:
        found = F.filter(F.array_distinct(words), lambda w: may_hold(table, F.xxhash64(w)))
        return _bind(found, lambda f: F.when(F.size(f) > 0, F.struct(f.alias("terms"), _sketch(F.col("text")).alias("sketch"))))

    rows = F.filter(F.transform(F.array(plain_words(F.col("text"))), holds), lambda r: r.isNotNull())
    held = docs.select(F.xxhash64("text").alias("text_key"), F.inline(rows)).dropDuplicates(["text_key"])
    held = stage_table(held, "candidate-texts")
    holders = held.select("text_key", F.explode("terms").alias("term"))
    totals = _by_source(holders, _copies(held.select("text_key", "sketch"))).groupBy("term").agg(
        F.count_distinct("source").alias("term_sources")
    )
    value_sources = _by_source(values.select("text_key", "value"), copies).groupBy("value").agg(
        F.count_distinct("source").alias("value_sources")
    )
    all_texts = docs.select(F.xxhash64("text")).distinct().count()
    share = F.least(F.col("sources") / F.col("term_sources"), F.lit(1.0))
    bits = F.log2(share * F.lit(all_texts) / F.col("value_sources"))
    judged = candidates.join(totals, "term").join(value_sources, "value").select("term", share.alias("share"), bits.alias("bits"))
    judged = judged.where((F.col("share") >= MIN_SHARE) & (F.col("bits") >= MIN_BITS))
    return stage_table(judged.groupBy("term").agg(F.max("bits").alias("bits")), "disclosing-terms"), holders


def disclosing_terms(docs: DataFrame) -> DataFrame:
    """Terms of the corpus that reveal a protected value: term, bits."""
    return _judge_terms(docs)[0]


def _with_disclosures(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with the disclosing terms of each text as column ``name``; null where there are none."""
    terms, holders = _judge_terms(docs)
    found = holders.join(terms, "term").groupBy("text_key").agg(F.sort_array(F.collect_set("term")).alias(name))
    # Few texts have any.  A stored table has a known size, so Spark sends it to the texts, not the texts to it.
    found = stage_table(found, "disclosing-texts")
    return docs.join(found, F.xxhash64(docs["text"]) == found["text_key"], "left").select(docs["*"], found[name])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_email, n_ip, n_card, n_phone, base_sha256 and spans.

    ``docs`` has doc_id and text; other columns are ignored.  Spans are written
    kind:start:end in code points, the end exclusive, by kind and start; those
    of disclosing terms (kind ``term``) come last.  Null and empty texts have no
    spans, and repeated rows give repeated results.
    """
    docs = docs.select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    base = F.concat(*(_spans(text, kind) for kind in KINDS))
    terms = F.when(F.col("terms").isNotNull(), _term_spans(text, F.col("terms")))
    spans = _with_disclosures(docs, "terms").select("doc_id", terms.alias("terms"), base.alias("base"))

    def count(kind: Kind) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind.name)).cast("long").alias(f"n_{kind.name}")

    written = F.transform("base", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    added = F.transform("terms", lambda s: F.concat_ws(":", F.lit("term"), s["start"], s["end"]))
    return spans.select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(F.array_join(written, ","), 256).alias("base_sha256"),
        F.array_join(F.concat(written, F.coalesce(added, F.array().cast("array<string>"))), ",").alias("spans"),
    )


def _generalised(kind: Kind, label: Column, piece: Column, match: Column) -> Column:
    """A piece of text and the match after it, which may be null, with the match replaced if valid."""
    return F.concat(piece, F.when(match.isNull(), "").when(kind.valid(match), label).otherwise(match))


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with protected values in ``text`` replaced by their kind, and disclosing terms by [TERM].

    All rows and columns stay; a null text stays null.
    """
    text = F.col("text")
    for kind in KINDS:
        matches, pieces = _matches(text, kind)
        parts = F.zip_with(pieces, matches, partial(_generalised, kind, F.lit(f"[{kind.name.upper()}]")))
        text = F.when(text.rlike(kind.needs), F.array_join(parts, "")).otherwise(text)
    added = free_name(docs, "terms")
    marked = _with_disclosures(docs, added)
    alone = F.concat(F.lit(r"(?iu)(?<![0-9a-z\x{80}-\x{10FFFF}])("), F.array_join(added, "|"), F.lit(r")(?![0-9a-z\x{80}-\x{10FFFF}])"))
    text = F.when(F.col(added).isNotNull(), F.regexp_replace(text, alone, F.lit("[TERM]"))).otherwise(text)
    return marked.withColumn("text", text).drop(added)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of personal data and of disclosing terms in every document."""
    return find_personal_data(read_table(spark, data_dir, "documents"))
