"""One row of each near-duplicate group, low similarities, and personal data in long texts; all texts are made up."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from matchup_analytics.llm import jaccard_join, personal_data
from matchup_analytics.llm.columns import lookup_table, may_hold

SCHEMA = "doc_id long, text string, key string"


def _text(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(9000)}" for _ in range(words))


def test_a_unique_text_survives_a_shared_id(spark):
    same, other = _text(1), _text(2)
    rows = [(1, same, "a"), (2, same, "b"), (2, other, "c"), (3, other, "d"), (4, None, "e"), (4, None, "f"), (5, _text(3), "g"), (5, _text(3), "g")]
    rows += [(None, _text(4), "h"), (6, _text(4), "i")]
    kept = jaccard_join.keep_one_of_each(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.key for r in kept) == ["a", "c", "e", "f", "g", "h"]


def test_sets_no_group_needs_are_left_out_before_a_shuffle(spark):
    sets = spark.createDataFrame([(k, [k, k + 1]) for k in range(50)], "set_key long, shingles array<long>")
    keys = jaccard_join.KeyFilter(sets.select("set_key").where("set_key % 10 = 3"))
    assert sorted((r.set_key, r.shingles) for r in jaccard_join._held(sets, keys).collect()) == [(k, [k, k + 1]) for k in range(3, 50, 10)]


def test_overlapping_groups_send_each_set_once_and_keep_all_pairs(spark):
    groups = {100 + k: set(range(12)) - {k} for k in range(1, 12)}  # nearly the same members
    groups |= {200 + k: {50, 50 + k} for k in range(1, 9)}  # strangers that meet one set each
    rows = [(bucket, k, k) for bucket, members in groups.items() for k in members]
    found = {}
    for r in jaccard_join._merged_groups(spark.createDataFrame(rows, "bucket long, set_key long, part long")).collect():
        found.setdefault(r.bucket, []).append(r.set_key)
    assert sorted(map(sorted, found.values())) == [list(range(12)), *([50, 50 + k] for k in range(1, 9))]


def test_links_of_low_similarity(spark):
    words = _text(5, 300).split()
    rows = [(1, " ".join(words), ""), (2, " ".join(words[:130]), ""), (3, " ".join(words[:50]), "")]
    found = {r.doc_id: r.component_id for r in jaccard_join.link_documents(spark.createDataFrame(rows, SCHEMA), 5, 40).collect()}
    assert found == {1: 1, 2: 1, 3: 3}


def test_spans_of_long_texts_match_brute_force(spark):
    def found(n: int) -> float:
        text = "é ".join(f"10.{i % 300}.{i % 7}.9 seen" for i in range(n))
        frame = spark.createDataFrame([(1, text, "")], SCHEMA)
        base = F.to_json(personal_data._spans(F.col("text"), personal_data.KINDS[1]))
        start = time.monotonic()
        got = [tuple(map(int, m)) for m in re.findall(r'"start":(\d+),"end":(\d+)', frame.select(base).first()[0])]
        spent = time.monotonic() - start
        assert got == [m.span() for m in re.finditer(r"[0-9.]+", text) if int(m[0].split(".")[1]) < 256]
        return spent

    found(10)
    assert found(40_000) < 20


def test_lookup_tables_of_any_size(spark):
    for n_keys in (0, 1, 1000, 1_000_000):
        table = lookup_table(spark.range(n_keys).select(F.xxhash64("id").alias("key")))
        found = spark.range(n_keys + 20_000).select("id", may_hold(table, F.xxhash64("id")).alias("found"))
        members, others = F.col("id") < n_keys, F.col("id") >= n_keys
        row = found.agg(F.count_if(members & F.col("found")), F.count_if(others & F.col("found"))).first()
        assert row[0] == n_keys and row[1] < 0.05 * 20_000
