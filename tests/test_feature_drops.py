"""Drop counts of the feature cascade against a plain loop over all rows."""

from __future__ import annotations

import os

import pytest

from matchup_analytics.plans import features, inputs

from .conftest import data_root


def _counts_by_loop(rows: list[dict], n: int) -> list[tuple]:
    def order(row):
        return [(v is not None, v if v is not None else 0) for v in (row["date"], row["game_url"], *row.values())]

    rows = sorted(rows, key=order)
    found = []
    for stage, (name, fields) in enumerate(
        [
            ("win_pct", []),
            ("scoring", ["home_score", "away_score"]),
            ("strength_of_schedule", []),
            ("sacks", ["home_sacked", "away_sacked"]),
        ],
        start=1,
    ):
        no_history, missing, left = 0, 0, []
        for row in rows:
            histories = [
                [r for r in rows if r["date"] < row["date"] and team in (r["home_team"], r["away_team"])][-n:]
                for team in (row["home_team"], row["away_team"])
            ]
            if not all(histories):
                no_history += 1
            elif any(r[f] is None for history in histories for r in history for f in fields):
                missing += 1
            else:
                left.append(row)
        found.append((stage, name, len(rows), no_history, missing, len(left)))
        rows = left
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_drops_of_each_stage(spark, folder):
    path = os.path.join(data_root(), folder)
    rows = [r.asDict() for r in inputs.game_log(spark, path).collect()]
    got = [tuple(r) for r in features.game_feature_drops(spark, path).orderBy("stage").collect()]
    assert got == _counts_by_loop(rows, 10)
    assert got[-1][-1] == features.game_features(spark, path).count()
