"""Properties of the history and folds: independence of later games, row order and partitioning."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from matchup_analytics.operators import history as hist
from matchup_analytics.plans import inputs

from .conftest import assert_same_rows

CUT = datetime.date(2016, 1, 1)


def test_later_games_never_change_earlier_history(spark, odd_dir):
    games = inputs.game_log(spark, odd_dir)
    changed = games.withColumns({
        c: F.when(F.col("date") >= F.lit(CUT), F.col(c) + 3).otherwise(F.col(c))
        for c in ("home_score", "away_score", "home_sacked", "away_sacked")
    })
    for fn in (hist.historical_win_pct, hist.historical_scoring, hist.historical_sacks):
        before = fn(games).where(F.col("date") < F.lit(CUT)).drop("row_key").toPandas()
        after = fn(changed).where(F.col("date") < F.lit(CUT)).drop("row_key").toPandas()
        cols = [c for c in before.columns if c.startswith(("home_historical", "away_historical", "home_sack", "away_sack"))]
        assert_same_rows(after, before, ["game_url"] + cols)


def test_history_ignores_row_order_and_partitioning(spark, odd_dir):
    games = inputs.game_log(spark, odd_dir)
    shuffled = games.repartition(7, "home_team").sortWithinPartitions(F.rand(3))
    cols = ["game_url", "home_historical_win_pct", "away_historical_win_pct"]
    assert_same_rows(hist.historical_win_pct(shuffled).toPandas(), hist.historical_win_pct(games).toPandas(), cols)
    cascade = ["game_url", "home_historical_points_for", "away_strength_of_schedule", "home_sack_differential"]
    assert_same_rows(hist.history_cascade(shuffled).toPandas(), hist.history_cascade(games).toPandas(), cascade)
