"""Ingest jobs: season pages to the schedule, box-score pages to game rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import box_scores
from ..operators.html_tables import parse_pages
from ..operators.schedule import (
    SCHEDULE_COLUMNS,
    combine_schedules as combine_fixtures,
    schedule_drop_reason,
    select_schedule as select_fixtures,
)
from ..sources.csv_files import SCHEDULE_CSV_COLUMNS, read_schedule_csv, write_schedule_csv
from ..session import scratch_path, stage_table
from ..sources.game_log import replace_seasons, write_games
from ..sources.pages import good_fetch, has_table, latest_good_pages, latest_page_copy as pick_page_copies
from ..sources.tables import read_table
from . import inputs


# ---------------------------------------------------------------------------
# Box-score pages


def latest_page_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per box-score URL: the fetch used, its fetch count and whether it has tables."""
    return pick_page_copies(read_table(spark, data_dir, "game_pages"))


def page_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_scores.page_tables(inputs.parsed_pages(spark, data_dir))


def quarantined_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen box-score copies the HTML stage could not read, with the error."""
    return box_scores.quarantined_pages(inputs.parsed_pages(spark, data_dir))


def page_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_scores.page_rows(box_scores.fit_tables(inputs.parsed_pages(spark, data_dir)))


def game_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_scores.game_info(inputs.fitted_pages(spark, data_dir, ["game_info"], whole_if_none=False))


def betting_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_scores.betting_lines(inputs.fitted_pages(spark, data_dir, ["game_info"], whole_if_none=False))


def stat_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_scores.stat_values(inputs.fitted_pages(spark, data_dir, ["team_stats"], whole_if_none=False))


def possession_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_scores.possession_share(inputs.fitted_pages(spark, data_dir, ["team_stats"], whole_if_none=False))


def _shown_first(df: DataFrame, shown) -> DataFrame:
    return df.select(*shown, *[c for c in df.columns if c not in shown])


def team_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _shown_first(box_scores.team_stats(inputs.fitted_pages(spark, data_dir, ["team_stats"], whole_if_none=False)), [
        "page_url", "home_rush_attempts", "away_rush_attempts", "home_pass_yards", "away_pass_yards",
        "home_third_down_attempts", "away_sacked", "home_turnovers"])


def final_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_scores.final_scores(inputs.fitted_pages(spark, data_dir, ["scoring"], whole_if_none=False))


def drive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_scores.drive_summary(inputs.fitted_pages(spark, data_dir, ["home_drives", "vis_drives"]))


def starter_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_scores.starter_slots(inputs.fitted_pages(spark, data_dir, ["home_starters", "vis_starters"], whole_if_none=False))


def game_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return _shown_first(box_scores.game_records(inputs.fitted_pages(spark, data_dir)), [
        "page_url", "home_score", "away_score", "roof", "spread", "home_total_yds", "vis_drives", "starters"])


# ---------------------------------------------------------------------------
# Schedule


def schedule_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.fixture_rows(spark, data_dir).drop("home_points", "away_points")


def game_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.fixture_rows_with_urls(spark, data_dir).select("page_url", "row_idx", "game_url")


def combine_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.schedule(spark, data_dir).select(
        "game_url", "season", "week_label", "week", "date", "home_team", "away_team"
    )


def select_schedule(spark: SparkSession, data_dir: str, first_season: int = 2020,
                    last_season: int = 2022, start_week: int = 0, end_week: int = 4) -> DataFrame:
    return select_fixtures(inputs.schedule(spark, data_dir), first_season, last_season,
                           start_week, end_week).select("game_url", "season", "week")


def schedule_drops(rows_with_urls: DataFrame) -> DataFrame:
    """Fixture rows left out of the schedule, with the reason."""
    return rows_with_urls.withColumn("reason", schedule_drop_reason()).where(
        F.col("reason").isNotNull()
    ).select("page_url", "row_idx", "season", "week_label", "date_text", "home_team", "away_team", "reason")


def schedule_dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixture rows of the latest season pages that the schedule leaves out, with the reason."""
    return schedule_drops(inputs.fixture_rows_with_urls(spark, data_dir))


def run_season_schedule(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Writes the schedule partitioned by season (only the seasons present are
    replaced) and the dropped rows with reasons.  Returns the written paths."""
    rows = inputs.fixture_rows_with_urls(spark, data_dir)
    table = combine_fixtures(rows).select(*SCHEDULE_COLUMNS)
    schedule_path = os.path.join(out_dir, "schedule")
    drops_path = os.path.join(out_dir, "schedule_dropped")
    write_games(table, schedule_path)
    schedule_drops(rows).write.mode("overwrite").parquet(drops_path)
    return {"schedule": schedule_path, "dropped": drops_path}


def season_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole schedule job, written to a fresh folder and read back."""
    paths = run_season_schedule(spark, data_dir, scratch_path(spark, "season_schedule"))
    return spark.read.parquet(paths["schedule"]).select(*SCHEDULE_COLUMNS)


def read_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """The schedule written as CSV, its interchange form, and read back."""
    path = scratch_path(spark, "schedule_csv")
    write_schedule_csv(combine_fixtures(inputs.fixture_rows_with_urls(spark, data_dir)), path)
    return read_schedule_csv(spark, path).select(*SCHEDULE_CSV_COLUMNS)


# ---------------------------------------------------------------------------
# Games

SCHEDULE_FIELDS = ["season", "week", "date", "home_team", "away_team"]


def build_games_from(schedule: DataFrame, fitted: DataFrame) -> DataFrame:
    """Schedule fields joined to the record of each scheduled game's chosen page."""
    return with_records(schedule, box_scores.game_records(fitted))


def with_records(schedule: DataFrame, records: DataFrame) -> DataFrame:
    records = records.withColumnRenamed("page_url", "game_url")
    sched = schedule.select("game_url", *SCHEDULE_FIELDS)
    games = sched.join(records, "game_url", "inner")
    rest = [c for c in records.columns if c != "game_url"]
    return games.select("game_url", *SCHEDULE_FIELDS, *rest)


def rejected_from(schedule: DataFrame, pages: DataFrame, built: DataFrame) -> DataFrame:
    """Scheduled games without a built row: no page, no tables, or no valid table.

    ``pages`` has page_url and has_tables of the chosen copies.
    """
    pages = pages.select(F.col("page_url").alias("game_url"), "has_tables")
    # A game has its season from the schedule.  With the same columns on both sides, a
    # schedule that isn't stored is computed once.
    games, built = (df.select("game_url", "season").alias(name) for df, name in ((schedule, "games"), (built, "built")))
    is_built = (F.col("games.game_url") == F.col("built.game_url")) & F.col("games.season").eqNullSafe(F.col("built.season"))
    missing = games.join(built, is_built, "left_anti")
    reason = (
        F.when(F.col("has_tables").isNull(), F.lit("no page"))
        .when(~F.col("has_tables"), F.lit("no tables"))
        .otherwise(F.lit("no valid table"))
    )
    return missing.join(pages, "game_url", "left").select("game_url", "season", reason.alias("reason"))


def run_build_games(spark: SparkSession, data_dir: str, out_dir: str,
                    first_season: int | None = None, last_season: int | None = None,
                    start_week: int = 0, end_week: int = 0) -> dict:
    """The ingest job, for all seasons or an inclusive range of seasons and weeks.

    Games are written partitioned by season, and a run replaces exactly the
    seasons it processed, also those that no longer have a game.  The outcome
    of every scheduled game is written beside them: ``reason`` is null for a
    game that was built.  A run over weeks has its own folder, named after its
    range, and leaves the season tables as they are.
    """
    sched = inputs.schedule(spark, data_dir)
    if start_week or end_week:
        out_dir = os.path.join(out_dir, f"weeks_{first_season}-{last_season}_{start_week}-{end_week}")
    if first_season is not None or last_season is not None or start_week or end_week:
        sched = select_fixtures(sched, first_season or 0, last_season or 9999, start_week, end_week)
    sched = stage_table(sched, "schedule")
    game_pages = read_table(spark, data_dir, "game_pages")
    # Only pages of scheduled games are parsed.  Those without a valid table stay
    # in the staged records, so the reasons need no second look at the pages.
    pages = latest_good_pages(game_pages, wanted=sched.select(F.col("game_url").alias("page_url")))
    parsed = parse_pages(pages.withColumn("has_tables", has_table()), carry=["has_tables"], only_tables=box_scores.TABLE_IDS)
    pages = stage_table(box_scores.page_records(box_scores.fit_tables(parsed), "has_tables"), "page_records")
    games = with_records(sched, pages.where("valid").drop("valid", "has_tables"))
    rejected = rejected_from(sched, pages, games)
    outcomes = sched.select("game_url", "season").join(rejected.drop("season"), "game_url", "left")
    seasons = {r["season"] for r in sched.select("season").distinct().collect()}
    paths = {"games": os.path.join(out_dir, "games"), "outcomes": os.path.join(out_dir, "game_outcomes")}
    replace_seasons(games, paths["games"], seasons)
    write_games(outcomes, paths["outcomes"])
    return paths


def build_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ingest job, written to a fresh folder and read back."""
    paths = run_build_games(spark, data_dir, scratch_path(spark, "build_games"))
    return read_games(spark, paths["games"])


def weekly_game_ingest(spark: SparkSession, data_dir: str, first_season: int = 2020, last_season: int = 2024,
                       start_week: int = 5, end_week: int = 8) -> DataFrame:
    """The ingest job for a range of weeks, written to its own folder and read back."""
    paths = run_build_games(spark, data_dir, scratch_path(spark, "weekly_games"),
                            first_season, last_season, start_week, end_week)
    return _shown_first(spark.read.parquet(paths["games"]), [
        "game_url", "season", "week", "date", "home_team", "away_team", "home_score", "away_score",
        "home_total_yds", "away_total_yds"])


GAME_SHOWN = [
    "game_url", "season", "week", "date", "home_team", "away_team", "home_score", "away_score", "roof",
    "surface", "spread", "favored_team", "vegas_total", "attendance", "home_possession_pct",
    "away_possession_pct", "home_rush_yards", "away_rush_yards", "home_pass_attempts", "away_pass_attempts",
    "home_drives", "vis_drives",
]


def read_games(spark: SparkSession, path: str) -> DataFrame:
    return _shown_first(spark.read.parquet(path), GAME_SHOWN)


def built_games(spark: SparkSession, data_dir: str, tables=box_scores.TABLE_IDS,
                schedule: DataFrame | None = None, stored: bool = True) -> DataFrame:
    """Game rows of the ingest as a lazy plan (nothing written).

    Only columns from ``tables`` are filled.  Which games have a row doesn't
    depend on them, as a page without any of them is read whole.  With a stored
    ``schedule``, pages of other games aren't parsed; one that isn't ``stored``
    would be computed again for that.
    """
    if schedule is None:
        return build_games_from(inputs.schedule(spark, data_dir), inputs.fitted_pages(spark, data_dir, tables))
    wanted = schedule.select(F.col("game_url").alias("page_url")) if stored else None
    return build_games_from(schedule, inputs.fitted_pages(spark, data_dir, tables, wanted=wanted, with_url=not stored))


def rejected_games(spark: SparkSession, data_dir: str) -> DataFrame:
    sched = inputs.schedule(spark, data_dir)
    built = built_games(spark, data_dir, ["scoring"], schedule=sched, stored=False)
    return rejected_from(sched, pick_page_copies(read_table(spark, data_dir, "game_pages")), built)


# ---------------------------------------------------------------------------
# Crawl and coverage reports


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetches by UTC day and status: rows, distinct pages, status-200 rows without tables."""
    gp = read_table(spark, data_dir, "game_pages")
    no_tables = (F.col("http_status") == 200) & (F.col("html").isNull() | ~has_table())
    return (
        gp.select(F.to_date("fetched_at").alias("day"), "http_status", "page_url", no_tables.alias("_nt"))
        .groupBy("day", "http_status")
        .agg(
            F.count(F.lit(1)).alias("fetches"),
            F.countDistinct("page_url").alias("pages"),
            F.sum(F.col("_nt").cast("bigint")).alias("no_tables"),
        )
    )


def schedule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season: scheduled fixtures, fixtures with a usable fetch, built, rejected."""
    sched = inputs.schedule(spark, data_dir)
    gp = read_table(spark, data_dir, "game_pages")
    fetched = good_fetch(gp).select(F.col("page_url").alias("game_url")).distinct().withColumn("_f", F.lit(1))
    built = built_games(spark, data_dir, ["scoring"]).select("game_url").withColumn("_b", F.lit(1))
    return (
        sched.select("game_url", "season")
        .join(fetched, "game_url", "left")
        .join(built, "game_url", "left")
        .groupBy("season")
        .agg(
            F.count(F.lit(1)).alias("scheduled"),
            F.count("_f").alias("fetched"),
            F.count("_b").alias("built"),
        )
        .withColumn("rejected", F.col("scheduled") - F.col("built"))
    )


def starter_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starts per season, club and player, with the positions played."""
    slots = box_scores.starter_slots(inputs.fitted_pages(spark, data_dir, ["home_starters", "vis_starters"], whole_if_none=False))
    sched = inputs.schedule(spark, data_dir).select(
        F.col("game_url").alias("page_url"), "season", "home_team", "away_team"
    )
    joined = slots.join(sched, "page_url", "inner")
    team = F.when(F.col("slot").startswith("home_"), F.col("home_team")).otherwise(F.col("away_team"))
    position = F.regexp_replace(F.regexp_replace("slot", "^(home|vis)_", ""), "[0-9]+$", "")
    return (
        joined.select("season", team.alias("team"), F.trim("player").alias("player"), "page_url",
                      position.alias("position"))
        .groupBy("season", "team", "player")
        .agg(F.countDistinct("page_url").alias("starts"),
             F.array_sort(F.collect_set("position")).alias("positions"))
    )


def drive_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of drives ending in touchdown, field goal and punt per club and season."""
    drives = box_scores.drive_summary(inputs.fitted_pages(spark, data_dir, ["home_drives", "vis_drives"], whole_if_none=False))
    sched = inputs.schedule(spark, data_dir).select(
        F.col("game_url").alias("page_url"), "season", "home_team", "away_team"
    )
    joined = drives.join(sched, "page_url", "inner")
    sides = []
    for side, team in (("home", "home_team"), ("vis", "away_team")):
        sides.append(F.struct(
            F.col(team).alias("team"),
            *[F.col(f"{side}_{m}").alias(m) for m in ("drives", "touchdowns", "field_goals", "punts")],
        ))
    exploded = joined.select("season", F.inline(F.array(*sides))).where(F.col("drives") > 0)
    return (
        exploded.groupBy("season", "team")
        .agg(F.sum("drives").cast("bigint").alias("drives"),
             F.sum("touchdowns").alias("_td"), F.sum("field_goals").alias("_fg"), F.sum("punts").alias("_p"))
        .select("season", "team", "drives",
                (F.col("_td") / F.col("drives")).alias("td_rate"),
                (F.col("_fg") / F.col("drives")).alias("fg_rate"),
                (F.col("_p") / F.col("drives")).alias("punt_rate"))
    )
