"""Whitened embeddings against a plain eigendecomposition; all vectors are made up."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from matchup_analytics.llm.whitening import whiten_embeddings

SCHEMA = "vec_id long, embedding array<float>, n int, component string"


def _rows() -> list[tuple]:
    rng = random.Random(4)
    wide = (3.0, 1.5, 0.8, 0.4, 0.2, 0.1)
    made = [[rng.gauss(k, s) for k, s in enumerate(wide)] for _ in range(300)]
    # The last dimension repeats the first, and one is constant.
    made = [[*v, v[0], 2.5] for v in made]
    odd = [None, [], [1.0] * 3, [None, *made[0][1:]], [math.nan, *made[0][1:]], [math.inf, *made[0][1:]]]
    return [(i, v, 1, "x") for i, v in enumerate([*made, *odd, made[0], made[0]])]


def test_components_match_an_eigendecomposition(spark):
    rows = _rows()
    got = whiten_embeddings(spark.createDataFrame(rows, SCHEMA)).collect()
    kept = [i for i, v, *_ in rows if i < 300 or i >= 306]
    x = {i: np.floor(256 * np.array(rows[i][1], dtype=np.float32).astype(float)).astype(int) for i in kept}
    distinct = np.unique(list(x.values()), axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert sorted((r.vec_id, r.component) for r in got) == [(i, c) for i in kept for c in range(1, 5)]
    signs = {}
    for r in got:
        want = (x[r.vec_id] - sums / n) @ vectors[:, -r.component] / math.sqrt(values[-r.component])
        sign = signs.setdefault(r.component, math.copysign(1, want * r.whitened))
        assert r.whitened == pytest.approx(sign * want, abs=1e-9)
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
        assert (r.n, r.deviation) == (n, sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], sums)))
        assert r.identity_error < 1e-9


def test_few_directions_and_empty_tables(spark):
    line = [(i, [float(i), 2.0 * i], 1, "x") for i in range(5)]
    assert {r.component for r in whiten_embeddings(spark.createDataFrame(line, SCHEMA)).collect()} == {1}
    for rows in ([], line[:1], [(1, None, 1, "x")]):
        assert whiten_embeddings(spark.createDataFrame(rows, SCHEMA)).collect() == []


def test_deviations_beyond_64_bits_are_null(spark):
    far = [(i, [v, 0.0], 1, "x") for i, v in enumerate((0.0, 1.0, 8e6, 3e38))]
    found = {r.vec_id: r.deviation for r in whiten_embeddings(spark.createDataFrame(far, SCHEMA)).collect()}
    assert found[3] is None and set(found) == {0, 1, 2, 3}
