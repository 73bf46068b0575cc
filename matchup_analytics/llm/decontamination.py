"""Benchmark decontamination: training texts that contain windows of test items.

Every benchmark item is cut into windows of WINDOW words.  A text is first
probed at every few words only: a window of 13 words always holds one of the
five-word anchors that start at every ninth word.  Texts with a known anchor
have all their windows looked up, and the hits are verified in a join with the
benchmark's windows.  Texts are never shuffled, only their counts and hits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchup_analytics.llm.columns import lookup_table, may_hold, plain_words
from matchup_analytics.sources.tables import read_table

WINDOW = 13
ANCHOR = 5
#: A text is contaminated from this share of its words on, as one in so many.
SHARE = 20


def _starts(n_words: Column, size: int, step: int = 1) -> Column:
    """First words (from 1) of the windows of ``size`` words, at every ``step`` words."""
    last = n_words - size + 1
    return F.when(last > 0, F.sequence(F.lit(1), last, F.lit(step))).otherwise(F.array().cast("array<int>"))


def _hash(words: Column, start: Column, size: int) -> Column:
    return F.xxhash64(F.slice(words, start, F.lit(size)))


def _benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """size, item_id, key, check and anchors of every distinct window."""
    items = benchmark.select("item_id", plain_words(F.col("text")).alias("words"))
    items = items.select("*", F.size("words").alias("n")).where("n > 0")
    size = F.least(F.col("n"), F.lit(WINDOW))
    windows = items.select(
        "item_id",
        size.alias("size"),
        F.explode(
            F.transform(F.sequence(F.lit(1), F.col("n") - size + 1), lambda i: F.slice("words", i, size))
        ).alias("window"),
    )
    return windows.select(
        "item_id", "size", "window", F.xxhash64("window").alias("key"), F.hash("window").alias("check")
    ).distinct()


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: doc_id, text_key, n_words, n_hit, n_items, items_sha256, contaminated.

    ``docs`` has doc_id and text, ``benchmark`` has item_id and text; other
    columns are ignored.  Words are runs of letters, digits and non-ASCII
    characters, in lower case.  An item shorter than WINDOW words is one window;
    one without words has none.  Texts that are null or without words have no
    hits, and repeated rows give repeated results.  ``text_key`` is a hash of
    the text, to tell documents with one id apart.
    """
    windows = _benchmark_windows(benchmark)
    sizes = [r["size"] for r in windows.select("size").distinct().collect()]  # at most WINDOW numbers
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.xxhash64("text").alias("text_key"),
        plain_words(F.col("text")).alias("words"),
    ).select("*", F.size("words").alias("n_words"))

    found = [F.array().cast("array<struct<start:int,size:int,key:bigint,check:int>>")]
    for size in sizes:
        anchor = min(ANCHOR, size)
        own = windows.where(F.col("size") == size)
        at_anchor = F.transform(F.sequence(F.lit(1), F.lit(size - anchor + 1)), lambda i: _hash(F.col("window"), i, anchor))
        anchors = lookup_table(own.select(F.explode(at_anchor).alias("key")).distinct())
        keys = lookup_table(own.select("key"))
        probes = _starts(F.col("n_words"), anchor, size - anchor + 1)
        touched = F.exists(probes, lambda i: may_hold(anchors, _hash(F.col("words"), i, anchor)))
        hits = F.filter(_starts(F.col("n_words"), size), lambda i: may_hold(keys, _hash(F.col("words"), i, size)))
        spans = F.transform(
            hits,
            lambda i: F.struct(
                i.alias("start"),
                F.lit(size).alias("size"),
                _hash(F.col("words"), i, size).alias("key"),
                F.hash(F.slice("words", i, F.lit(size))).alias("check"),
            ),
        )
        found.append(F.when(touched, spans).otherwise(found[0]))

    spans = texts.select("row", "doc_id", "text_key", "n_words", F.explode_outer(reduce(F.concat, found)).alias("span"))
    # Rows without a hit get a key of their own, so that they don't meet in one task.
    spans = spans.select(
        "row", "doc_id", "text_key", "n_words", "span.start", "span.size",
        F.coalesce("span.key", F.xxhash64("row")).alias("key"), F.col("span.check").alias("check"),
    )
    joined = spans.join(windows.select("item_id", "key", "check"), ["key", "check"], "left")
    known = F.col("item_id").isNotNull()
    grouped = joined.groupBy("row", "doc_id", "text_key", "n_words").agg(
        F.sort_array(F.collect_set(F.when(known, F.struct("start", "size")))).alias("spans"),
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
    )
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("hit"))
    covered = F.aggregate(
        "spans",
        start,
        lambda s, x: F.struct(
            # A short window may lie inside a longer one before it.
            F.greatest(s["end"], x["start"] + x["size"]).alias("end"),
            (s["hit"] + F.greatest(F.lit(0), x["start"] + x["size"] - F.greatest(s["end"], x["start"]))).alias("hit"),
        ),
        lambda s: s["hit"].cast("long"),
    )
    counted = grouped.select("doc_id", "text_key", F.col("n_words").cast("long"), covered.alias("n_hit"), "items")
    return counted.select(
        "doc_id",
        "text_key",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (SHARE * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated documents, all columns unchanged."""
    bad = find_contamination(docs, benchmark).where("contaminated")
    bad = bad.select("doc_id", "text_key").distinct()
    same = docs["doc_id"].eqNullSafe(bad["doc_id"]) & (F.xxhash64(docs["text"]) == bad["text_key"])
    return docs.join(bad, same, "left_anti")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in windows of benchmark items."""
    return find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
