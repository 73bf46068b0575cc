"""Forecasts of upcoming games, and fits from stored sums; altered games are made up for the tests."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from matchup_analytics.config import FEATURES
from matchup_analytics.operators import model as mdl
from matchup_analytics.operators.history import with_ordered_row_key
from matchup_analytics.operators.predict import team_form
from matchup_analytics.plans import inputs
from matchup_analytics.plans import model as plans


def _with_log(folder: str, change) -> str:
    """A copy of a table folder with a changed game log."""
    copy = tempfile.mkdtemp(prefix="forecast-")
    for name in ("game_pages", "season_pages", "team_codes", "matchups"):
        os.symlink(os.path.join(folder, f"{name}.parquet"), os.path.join(copy, f"{name}.parquet"))
    pq.write_table(change(pq.read_table(os.path.join(folder, "game_log.parquet"))), os.path.join(copy, "game_log.parquet"))
    return copy


def test_form_takes_the_greater_of_differing_copies(spark, sf_dir):
    games = inputs.game_log(spark, sf_dir)
    team = games.select("home_team").first()[0]
    own = games.where((F.col("home_team") == team) | (F.col("away_team") == team))
    last = own.orderBy(F.desc("date"), F.desc("game_url")).limit(1)
    copies = [last.withColumn("home_total_yds", F.lit(y)).withColumn("away_total_yds", F.lit(y)) for y in (50, 900, 10)]
    table = copies[0].unionByName(copies[1]).unionByName(copies[2])
    row = team_form(with_ordered_row_key(table), n=1).where(F.col("team") == team).first()
    plays = last.first()
    attempts = {s: plays[f"{s}_rush_attempts"] + plays[f"{s}_pass_attempts"] for s in ("home", "away")}
    own_side, other = ("home", "away") if plays.home_team == team else ("away", "home")
    assert row.ypp == pytest.approx(900 / attempts[own_side]) and row.defense_ypp == pytest.approx(900 / attempts[other])


def _least_squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    centred = x - x.mean(axis=0)
    weights = np.linalg.solve(centred.T @ centred + np.eye(x.shape[1]), centred.T @ (y - y.mean()))
    return np.append(weights, y.mean() - x.mean(axis=0) @ weights)


def test_rolling_fits_and_the_refresh_of_one_season(spark, sf_dir):
    rows = plans.store_rows(plans.training_rows(spark, sf_dir, extra=("season",)))
    path = os.path.join(tempfile.mkdtemp(prefix="sums-"), "sums")
    plans.write_season_sums(rows, path)

    def fits():
        found = mdl.rolling_coefficients(spark.read.parquet(path)).toPandas()
        return {s: g.set_index("feature")["coef"][[*FEATURES, "intercept"]].to_numpy() for s, g in found.groupby("season")}

    table = rows.toPandas()
    before = fits()
    assert set(before) == set(table["season"])
    for season, coefs in before.items():
        own = table[table["season"].between(season - 4, season)]
        assert np.allclose(coefs, _least_squares(own[FEATURES].to_numpy(), own["label"].to_numpy()), atol=1e-6)
    changed = min(before)
    plans.write_season_sums(rows.where(F.col("season") == changed).withColumn("label", F.col("label") + F.col("home_ypp")), path)
    after = fits()
    for season in before:
        assert np.allclose(before[season], after[season]) == (season > changed + 4)


def test_intervals_match_plain_resampling(spark, sf_dir):
    rows = plans.store_rows(plans.training_rows(spark, sf_dir))
    found = mdl.coefficient_intervals(rows).toPandas().set_index("feature")
    table = rows.toPandas()
    x, y = table[FEATURES].to_numpy(), table["label"].to_numpy()
    assert np.allclose(found["coef"], _least_squares(x, y), atol=1e-6)
    rng = np.random.default_rng(1)
    draws = [rng.integers(0, len(x), len(x)) for _ in range(3000)]
    plain = np.array([_least_squares(x[i], y[i]) for i in draws])
    for k, name in enumerate([*FEATURES, "intercept"]):
        assert 0.01 <= (plain[:, k] < found["low"][name]).mean() <= 0.05
        assert 0.95 <= (plain[:, k] < found["high"][name]).mean() <= 0.99
    assert found["low"]["home_defense_ypp"] == pytest.approx(found["low"]["away_ypp"])
