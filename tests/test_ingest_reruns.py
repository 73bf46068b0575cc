"""Reruns of the ingest job replace exactly what they processed."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from matchup_analytics.plans import ingest, inputs
from matchup_analytics.plans.ingest import run_build_games
from matchup_analytics.plans.reports import run_game_history


def rows(spark, path):
    return {(r["game_url"], r["season"]): r for r in spark.read.parquet(path).collect()}


@pytest.fixture(scope="module")
def fewer_pages(spark, small_dir, tmp_path_factory):
    """The same tables, without the box-score pages of games played from August 2022 to July 2023."""
    folder = tmp_path_factory.mktemp("tables")
    for name in ("season_pages", "team_codes"):
        os.symlink(os.path.join(small_dir, f"{name}.parquet"), folder / f"{name}.parquet")
    day = F.regexp_extract("page_url", "boxscores/([0-9]{8})", 1)
    pages = spark.read.parquet(os.path.join(small_dir, "game_pages.parquet"))
    pages.where(~day.between("20220801", "20230731")).write.parquet(str(folder / "game_pages.parquet"))
    return str(folder)


def test_games_that_no_longer_build_vanish_and_return(spark, small_dir, fewer_pages, tmp_path):
    out = str(tmp_path)
    paths = run_build_games(spark, small_dir, out)
    first = rows(spark, paths["games"])
    lost = {k for k in first if k[1] == 2022}
    assert lost
    run_build_games(spark, fewer_pages, out)
    assert set(rows(spark, paths["games"])) == set(first) - lost
    outcomes = rows(spark, paths["outcomes"])
    assert {outcomes[k]["reason"] for k in lost} == {"no page"}
    run_build_games(spark, small_dir, out)
    assert rows(spark, paths["games"]) == first
    outcomes = rows(spark, paths["outcomes"])
    assert {k for k, r in outcomes.items() if r["reason"] is None} == set(first)


def test_week_runs_stay_apart_and_add_up(spark, small_dir, tmp_path):
    out = str(tmp_path)
    seasons = run_build_games(spark, small_dir, out, 2021, 2022)
    before = rows(spark, seasons["games"])
    both = rows(spark, run_build_games(spark, small_dir, out, 2021, 2022, 5, 6)["games"])
    assert both == {k: r for k, r in before.items() if r["week"] in (5, 6)}
    single = {}
    for week in (5, 6):
        single |= rows(spark, run_build_games(spark, small_dir, out, 2021, 2022, week, week)["games"])
    assert single == both
    assert rows(spark, seasons["games"]) == before


def test_reasons_come_from_the_pages_as_first_read(spark, small_dir, tmp_path, monkeypatch):
    rejected = {(r["game_url"], r["season"]): r["reason"] for r in ingest.rejected_games(spark, small_dir).collect()}
    assert rejected
    monkeypatch.setattr(ingest, "pick_page_copies", None)  # chooses and reads the pages once more
    outcomes = rows(spark, run_build_games(spark, small_dir, str(tmp_path))["outcomes"])
    assert {k: r["reason"] for k, r in outcomes.items() if r["reason"]} == rejected


def test_a_built_game_without_a_season_is_not_rejected(spark):
    schedule = spark.createDataFrame([("a", None), ("b", None), ("c", 2020), ("d", 2020)], "game_url string, season int")
    pages = spark.createDataFrame([("a", True), ("b", True), ("c", True), (None, True)], "page_url string, has_tables boolean")
    rejected = ingest.rejected_from(schedule, pages, schedule.where("game_url in ('a', 'c')"))
    assert {tuple(r) for r in rejected.collect()} == {("b", None, "no valid table"), ("d", 2020, "no page")}


def test_history_parses_pages_of_scheduled_games_only(spark, small_dir, tmp_path, monkeypatch):
    parsed, parse = [], inputs.parse_pages
    monkeypatch.setattr(inputs, "parse_pages", lambda pages, **options: parsed.append(pages) or parse(pages, **options))
    run_game_history(spark, small_dir, str(tmp_path))
    scheduled = inputs.schedule(spark, small_dir).select(F.col("game_url").alias("page_url"))
    assert len(parsed) == 1 and parsed[0].join(scheduled, "page_url", "left_anti").count() == 0
