"""Shared inputs of the jobs, built from a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import box_scores
from ..operators.history import with_ordered_row_key
from ..operators.html_tables import parse_pages
from ..operators.schedule import combine_schedules, schedule_rows, with_game_urls
from ..sources.game_log import clean_game_rows
from ..sources.pages import latest_good_pages, latest_season_pages
from ..sources.tables import read_table


def game_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored game row, NaN as null, date as DATE, duplicates kept."""
    return clean_game_rows(read_table(spark, data_dir, "game_log"))


def ordered_game_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of ``game_log`` with a row_key that puts differing copies of a game in order of content."""
    return with_ordered_row_key(game_log(spark, data_dir))


def parsed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables of the chosen copy of every box-score URL."""
    return parse_pages(latest_good_pages(read_table(spark, data_dir, "game_pages")))


def fitted_pages(spark: SparkSession, data_dir: str, tables=box_scores.TABLE_IDS,
                 whole_if_none: bool = True, wanted: DataFrame | None = None,
                 with_url: bool = False) -> DataFrame:
    """Fitted tables of the chosen copies, reading only ``tables``, by default
    those game records use (plus every table of a page where none of those
    survives, unless ``whole_if_none`` is False).  With ``wanted(page_url)``,
    only these pages are read; ``with_url`` leaves out fetches without a URL."""
    game_pages = read_table(spark, data_dir, "game_pages")
    if with_url:
        game_pages = game_pages.where(F.col("page_url").isNotNull())
    pages = latest_good_pages(game_pages, wanted)
    return box_scores.fit_tables(parse_pages(pages, only_tables=tables, whole_if_none=whole_if_none))


def fixture_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule_rows(latest_season_pages(read_table(spark, data_dir, "season_pages")))


def fixture_rows_with_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_game_urls(fixture_rows(spark, data_dir), read_table(spark, data_dir, "team_codes"))


def schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per scheduled game_url over all seasons."""
    return combine_schedules(fixture_rows_with_urls(spark, data_dir))
