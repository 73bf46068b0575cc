"""Backtests see nothing of the games they predict, and line metrics match a plain loop."""

from __future__ import annotations

from pyspark.sql import functions as F

from matchup_analytics.config import FEATURES
from matchup_analytics.operators.model import line_metrics, training_set
from matchup_analytics.operators.pregame import pregame_features
from matchup_analytics.plans import inputs


def test_results_of_a_season_change_no_earlier_row_and_no_feature_of_its_first_games(spark, small_dir):
    games = inputs.game_log(spark, small_dir)
    seasons = sorted(r[0] for r in games.select("season").distinct().collect())
    cut = seasons[len(seasons) // 2]
    # Results made up for the test.
    changed = games.withColumns({
        c: F.when(F.col("season") >= cut, F.col(c) + 7).otherwise(F.col(c))
        for c in ("home_score", "home_rush_yards", "away_pass_ints", "home_sacked")
    })

    def rows(df):
        found = training_set(pregame_features(df), keep=("game_url", "season")).where(F.col("season") < cut)
        return sorted(map(tuple, found.select("game_url", "label", *FEATURES).collect()))

    before = rows(games)
    assert before and before == rows(changed)

    def openers(df):
        first = df.where(F.col("season") == cut).agg(F.min("date")).first()[0]
        found = pregame_features(df).where(F.col("date") == first)
        return sorted(tuple(str(v) for v in r) for r in found.select("game_url", *FEATURES).collect())

    assert openers(games) == openers(changed)


def test_line_metrics(spark):
    # season, home, away, spread, favourite, away minus home margin, prediction
    rows = [
        (2020, "A", "B", -3.0, "A", -7.0, -5.0),  # favourite covers, as picked
        (2020, "A", "B", -3.0, "B", 1.0, 4.0),  # favourite picked, does not cover
        (2020, "A", "B", -3.0, "A", -3.0, 2.0),  # push
        (2020, "A", "B", None, "A", -3.0, 2.0),
        (2020, "A", "B", -3.0, None, -3.0, 2.0),
        (2020, "A", "B", -3.0, "C", -3.0, 2.0),
        (2021, "A", "B", -1.0, "B", 1.0, 0.0),  # only a push
    ]
    df = spark.createDataFrame(rows, "season int, home_team string, away_team string, spread double, favored_team string, label double, prediction double")
    got = {r["season"]: r for r in line_metrics(df).collect()}
    assert tuple(got[2020])[1:5] == (3, 1, 1, 0.5)
    assert abs(got[2020]["model_mae"] - (2 + 3 + 5) / 3) < 1e-9
    assert abs(got[2020]["line_mae"] - (4 + 2 + 0) / 3) < 1e-9
    assert tuple(got[2021])[1:5] == (1, 1, 0, None)
