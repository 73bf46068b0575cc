"""Source divergences against a brute-force version; all texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction
from math import floor

import pytest

from matchup_analytics.llm import source_divergence as divergence

SCHEMA = "doc_id long, text string, lang string, source string, rank int, value string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _docs() -> list[tuple]:
    rng = random.Random(8)
    words = ["Été", "river", "STONE", "x1y", "漢字", "don't", "Ölig", "tower", "re-do", "end.", "ÉTÉ"]
    made = []
    for i in range(120):
        source = rng.choice(["web", "books", "web", None, "Ärzte"])
        text = " ".join(rng.choice(words[: 4 + i % 8]) for _ in range(rng.randrange(40)))
        made.append((text, rng.choice(["en", "de", None]), source))
    made += [made[0], made[0], (None, "en", "only here"), ("12 34", "fr", "a"), ("", "fr", "b"), ("long " * 30000, "de", "web")]
    return [(i, *row, i, "x") for i, row in enumerate(made)]


def _expected(docs: list[tuple], top: int) -> set[tuple]:
    counts, documents, sources = {}, Counter(), {}
    for _, text, lang, source, *_ in docs:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        counts.setdefault((lang or "", source or ""), Counter()).update(terms)
        documents.update((lang or "", t) for t in set(terms))
        sources.setdefault(lang or "", set()).add(source or "")
    found = set()
    for lang, names in sources.items():
        kept = [t for (own, t), n in documents.items() if own == lang and n >= 3]

        def shares(groups):
            own = {t: sum(counts[lang, g][t] for g in groups) for t in kept}
            total = sum(own.values()) + len(kept)
            return {t: 1 + floor(Fraction(10**9 * (n + 1), total)) for t, n in own.items()}

        common, own = shares(names), {s: shares([s]) for s in names}
        for s in names:
            pair = [(o, sum((own[s][t] - own[o][t]) ** 2 // own[o][t] for t in kept)) for o in names - {s}]
            term = [(t, (own[s][t] - common[t]) ** 2 // common[t]) for t in kept if counts[lang, s][t] and own[s][t] > common[t]]
            for part, items in (("pair", pair), ("term", term)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                found |= {(lang, s, part, *x, k + 1) for k, x in enumerate(items) if part == "pair" or k < top}
    return found


@pytest.mark.parametrize("stripes", [divergence.STRIPES, 5])
def test_divergences_match_brute_force(spark, monkeypatch, stripes):
    monkeypatch.setattr(divergence, "STRIPES", stripes)
    docs = _docs()
    got = divergence.source_divergence(spark.createDataFrame(docs, SCHEMA), top=3).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == _expected(docs, 3)


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []


def test_shares_of_huge_counts_are_exact():
    import numpy as np

    counts, total = np.array([1, 7 * 10**14, 9 * 10**15]), 9 * 10**15
    assert divergence._shares(counts, total).tolist() == [1 + 10**9 * int(c) // total for c in counts]
