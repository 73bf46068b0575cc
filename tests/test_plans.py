"""Physical plans: no nested-loop joins, no Python outside the HTML stage, pruned scans."""

from __future__ import annotations

import pytest
from matchup_analytics.plans import features, ingest, inputs, reports
from matchup_analytics.sources.pages import latest_good_pages
from matchup_analytics.sources.tables import read_table
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "FlatMapCoGroupsInPandas",
                "MapInPandas", "PythonMapInArrow", "MapInArrow")
BAD_JOINS = ("BroadcastNestedLoopJoin", "CartesianProduct")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_html_stage_is_the_only_python_in_ingest(spark, sf_dir):
    text = plan_text(ingest.game_records(spark, sf_dir))
    assert "MapInArrow" in text
    assert not [n for n in BAD_JOINS if n in text]
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scans_read_only_needed_columns(spark, sf_dir):
    df = features.point_differential(spark, sf_dir)
    scans = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line]
    assert scans and all("home_rush_yards" not in s for s in scans)
    seasons = features.available_seasons(spark, sf_dir)
    pushed = seasons._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(season), GreaterThanOrEqual(season,2010), LessThanOrEqual(season,2024)]" in pushed


def test_pages_are_filtered_where_they_are_read(spark, small_dir, monkeypatch):
    """Pages are far larger than their ids, so no join may shuffle or sort them, however many ids there are."""
    pages = read_table(spark, small_dir, "game_pages")
    monkeypatch.setattr("matchup_analytics.sources.pages.spread_pages", lambda found, scan: found)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = plan_text(latest_good_pages(pages, wanted=pages.select("page_url")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert any("BroadcastHashJoin [fetch_id" in line for line in plan.splitlines()[:4])


@pytest.mark.parametrize("query, table", [
    (ingest.final_scores, "scoring"), (ingest.game_info, "game_info"), (ingest.betting_lines, "game_info"),
    (ingest.possession_share, "team_stats"), (ingest.stat_values, "team_stats"), (ingest.team_stats, "team_stats"),
    (ingest.drive_summary, "drives"), (ingest.drive_outcomes, "drives"), (ingest.starter_appearances, "starters"),
    (ingest.schedule_coverage, "scoring"), (ingest.rejected_games, "scoring"), (reports.renamed_team_links, "scoring"),
])
def test_pages_are_read_only_for_the_tables_a_query_uses(spark, small_dir, monkeypatch, query, table):
    asked, parse = [], inputs.parse_pages
    monkeypatch.setattr(inputs, "parse_pages", lambda pages, **options: asked.append(options) or parse(pages, **options))
    query(spark, small_dir)
    assert [t for options in asked for t in options["only_tables"] if table not in t] == [] and asked


@pytest.mark.parametrize("query", [ingest.page_rows, ingest.game_records, ingest.final_scores])
def test_cells_are_named_once_for_each_page(spark, small_dir, query):
    """Spark moves filters below the step that names cells, and those that need its result repeat it."""
    plan = query(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("map_from_arrays") == 1


def test_rejected_games_chooses_copies_and_reads_the_schedule_once(spark, small_dir):
    df = ingest.rejected_games(spark, small_dir)
    df.collect()
    plan = plan_text(df).split("== Initial Plan ==")[0]
    assert plan.count("MapInArrow") == 2  # season pages and box-score pages
    assert plan.count("partial_max(struct(fetched_at") == 2
