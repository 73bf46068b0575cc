"""Jointly solved team strengths against a dense NumPy solution."""

from __future__ import annotations

import numpy as np
import pytest
from matchup_analytics.operators.strength import opponent_adjusted_ratings

SCHEMA = "game_url string, season int, home_team string, away_team string, home_score int, away_score int"


def dense(games):
    """{(season, team): (games, strength, schedule strength, home edge)} from the normal equations."""
    out = {}
    for season in {g["season"] for g in games}:
        rows = [g for g in games if g["season"] == season and None not in (g["home_score"], g["away_score"])
                and g["home_team"] != g["away_team"]]
        names = sorted({g[c] for g in rows for c in ("home_team", "away_team")})
        x, y = np.zeros((len(rows), len(names) + 1)), np.zeros(len(rows))
        for i, g in enumerate(rows):
            x[i, names.index(g["home_team"])], x[i, names.index(g["away_team"])], x[i, -1] = 1, -1, 1
            y[i] = g["home_score"] - g["away_score"]
        if not rows:
            continue
        solution = np.linalg.solve(x.T @ x + np.diag([1.0] * len(names) + [0.0]), x.T @ y)
        for k, name in enumerate(names):
            met = [g["away_team"] if g["home_team"] == name else g["home_team"] for g in rows if name in (g["home_team"], g["away_team"])]
            out[season, name] = (len(met), solution[k], np.mean([solution[names.index(m)] for m in met]), solution[-1])
    return out


def assert_equals_dense(found, games):
    expected = dense(games)
    assert len(found) == len(expected)
    for r in found:
        assert tuple(r)[2:] == pytest.approx(expected[r.season, r.team], abs=1e-8)


def test_odd_seasons(spark):
    # Made-up games: a season with one game, one that splits into two groups of teams, a team that
    # plays only at home, drawn games, a missing score and a club against itself.
    rows = [("a", 2001, "A", "B", 30, 10)]
    rows += [("b", 2002, "A", "B", 7, 0), ("c", 2002, "A", "B", 3, 9), ("d", 2002, "A", "C", 20, 3), ("e", 2002, "X", "Y", 0, 40)]
    rows += [("f", 2003, "A", "B", 5, 5), ("g", 2003, "B", "C", 5, 5)]
    rows += [("h", 2004, "A", "A", 9, 1), ("i", 2004, "A", "B", None, 1)]
    games = spark.createDataFrame(rows, SCHEMA)
    found = opponent_adjusted_ratings(games).collect()
    assert {r.season for r in found} == {2001, 2002, 2003}
    assert_equals_dense(found, [r.asDict() for r in games.collect()])
    assert opponent_adjusted_ratings(games.limit(0)).collect() == []
