"""Stored-game writes, reports and predictions checked against brute-force computations."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from matchup_analytics.plans import features, ingest, inputs, model, reports
from matchup_analytics.sources import game_log as log_io


def test_dynamic_overwrite_replaces_only_written_seasons(spark, sf_dir):
    rows = features.read_game_log(spark, sf_dir)
    root = os.path.join(tempfile.mkdtemp(prefix="games-"), "games")
    log_io.write_games(rows.unionByName(rows), root)          # every season twice
    log_io.write_games(features.read_game_log(spark, sf_dir, 2012, 2014), root)
    written = {r.season: r["count"] for r in spark.read.parquet(root).groupBy("season").count().collect()}
    expected = {r.season: r["count"] for r in rows.groupBy("season").count().collect()}
    assert set(written) == set(expected)
    for season, n in expected.items():
        assert written[season] == (n if 2012 <= season <= 2014 else 2 * n)
    # a week-range write goes to its own folder and leaves the season table alone
    week_path = log_io.write_games(rows.where(F.col("week") <= 2), root, start_week=1, end_week=2)
    assert week_path != root and os.path.isdir(week_path)
    again = {r.season: r["count"] for r in spark.read.parquet(root).groupBy("season").count().collect()}
    assert again == written


def test_write_games_query_reads_back_every_season(spark, sf_dir):
    got = {r.season: r.rows for r in features.write_games(spark, sf_dir).collect()}
    expected = {r.season: r.games for r in features.available_seasons(spark, sf_dir).collect()}
    assert got == expected


def test_quartiles_are_within_one_percent_in_rank(spark, sf_dir):
    games = inputs.game_log(spark, sf_dir)
    pdf = games.select("season", "home_total_yds", "away_total_yds", "home_score", "away_score").toPandas()
    values = {}
    for r in pdf.itertuples(index=False):
        for measure, pair in (("total_yds", (r.home_total_yds, r.away_total_yds)), ("points", (r.home_score, r.away_score))):
            for v in pair:
                if v is not None and not (isinstance(v, float) and math.isnan(v)):
                    values.setdefault((r.season, measure), []).append(float(v))
    got = reports.stat_quantiles(spark, sf_dir).collect()
    assert {(r.season, r.measure) for r in got} == set(values)
    for r in got:
        vals = sorted(values[(r.season, r.measure)])
        n = len(vals)
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            target = max(1, math.ceil(q * n))
            lo = sum(x < v for x in vals) + 1
            hi = sum(x <= v for x in vals)
            assert lo <= target + 0.01 * n + 1 and hi >= target - 0.01 * n - 1, (r, q)


def test_game_history_one_row_per_game_with_built_games_first(spark, sf_dir):
    history = reports.game_history(spark, sf_dir)
    built = {r.game_url for r in ingest.built_games(spark, sf_dir).select("game_url").collect()}
    logged = {r.game_url for r in inputs.game_log(spark, sf_dir).select("game_url").distinct().collect()}
    rows = history.select("game_url", "source").collect()
    assert len(rows) == len({r.game_url for r in rows}) == len(built | logged)
    assert {r.game_url for r in rows if r.source == "pages"} == built
    assert {r.game_url for r in rows if r.source == "log"} == logged - built


def test_schedule_coverage_adds_up(spark, sf_dir):
    cov = ingest.schedule_coverage(spark, sf_dir).collect()
    rejected = ingest.rejected_games(spark, sf_dir)
    assert sum(r.rejected for r in cov) == rejected.count()
    assert all(r.scheduled == r.built + r.rejected and r.fetched >= r.built for r in cov)
    reasons = {r.reason for r in rejected.select("reason").distinct().collect()}
    assert reasons <= {"no page", "no tables", "no valid table"}
