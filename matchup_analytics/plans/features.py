"""Feature jobs over the stored game log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import N_GAMES
from ..operators import features as feat
from ..operators import history as hist
from ..session import scratch_path, stage_table
from ..sources import game_log as log_io
from ..sources.csv_files import read_games_csv, write_csv
from ..sources.tables import read_table
from . import inputs


LOG_SHOWN = ["game_url", "season", "date", "home_team", "spread", "home_possession_pct"]


def read_game_log(spark: SparkSession, data_dir: str, first_season: int = 2010,
                  last_season: int = 2024) -> DataFrame:
    """Stored rows of a season range with NaN as null and dates as DATE (all columns)."""
    df = log_io.read_game_log(read_table(spark, data_dir, "game_log"), first_season, last_season)
    return df.select(*LOG_SHOWN, *[c for c in df.columns if c not in LOG_SHOWN])


def available_seasons(spark: SparkSession, data_dir: str, start: int = 2010, end: int = 2024) -> DataFrame:
    return log_io.available_seasons(read_table(spark, data_dir, "game_log"), start, end)


def write_games(spark: SparkSession, data_dir: str, first_season: int = 2012,
                last_season: int = 2014) -> DataFrame:
    """Replaces a season range of a season-partitioned table and reads it back.

    The table first holds every stored season; the second write covers only
    ``first_season..last_season`` (here the stored rows of those seasons),
    and dynamic partition overwrite leaves all other seasons untouched.
    """
    root = os.path.join(scratch_path(spark, "write_games"), "games")
    everything = read_game_log(spark, data_dir)
    log_io.write_games(everything, root)
    log_io.write_games(read_game_log(spark, data_dir, first_season, last_season), root)
    return spark.read.parquet(root).groupBy("season").agg(F.count(F.lit(1)).alias("rows"))


def game_log_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the stored rows as CSV (one folder per season) and reads them
    back, typed like the stored table: the interchange path for game files."""
    rows = read_game_log(spark, data_dir, 0, 9999)
    root = os.path.join(scratch_path(spark, "game_log_csv"), "games")
    write_csv(rows, root)
    back = read_games_csv(spark, root, typed_like=rows)
    return back.select(*rows.columns)


# ---------------------------------------------------------------------------
# Per-game projections


def _project(spark, data_dir, fn, cols):
    return fn(inputs.game_log(spark, data_dir)).select("game_url", *cols)


def point_differential(spark: SparkSession, data_dir: str) -> DataFrame:
    return _project(spark, data_dir, feat.with_point_differential, ["point_differential"])


def yards_per_play(spark: SparkSession, data_dir: str) -> DataFrame:
    return _project(spark, data_dir, feat.with_yards_per_play, ["home_ypp", "away_ypp"])


def defense_yards_per_play(spark: SparkSession, data_dir: str) -> DataFrame:
    return _project(spark, data_dir, feat.with_defense_yards_per_play, ["home_defense_ypp", "away_defense_ypp"])


def completion_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    return _project(spark, data_dir, feat.with_completion_pct, ["home_completion_pct", "away_completion_pct"])


def critical_down_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return _project(spark, data_dir, feat.with_critical_down_rate,
                    ["home_critical_down_rate", "away_critical_down_rate"])


def turnover_differential(spark: SparkSession, data_dir: str) -> DataFrame:
    return _project(spark, data_dir, feat.with_turnover_differential,
                    ["home_turnover_differential", "away_turnover_differential"])


def outdoor_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return _project(spark, data_dir, feat.with_outdoor_flag, ["is_outdoors"])


def grass_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return _project(spark, data_dir, feat.with_grass_flag, ["is_grass"])


# ---------------------------------------------------------------------------
# Team history


def team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.team_games(inputs.game_log(spark, data_dir)).select(
        "game_url", "team", "opponent", "date", "is_home", "points_for", "points_against",
        "win", "sacks_made", "sacks_allowed",
    )


def _sides(names):
    return [f"{s}_{n}" for s in ("home", "away") for n in names]


def historical_win_pct(spark: SparkSession, data_dir: str, n: int = N_GAMES) -> DataFrame:
    return hist.historical_win_pct(inputs.game_log(spark, data_dir), n).select(
        "game_url", *_sides(["historical_win_pct"]))


def historical_scoring(spark: SparkSession, data_dir: str, n: int = N_GAMES) -> DataFrame:
    return hist.historical_scoring(inputs.game_log(spark, data_dir), n).select(
        "game_url", "home_historical_points_for", "home_historical_points_against",
        "away_historical_points_for", "away_historical_points_against")


def historical_sacks(spark: SparkSession, data_dir: str, n: int = N_GAMES) -> DataFrame:
    return hist.historical_sacks(inputs.game_log(spark, data_dir), n).select(
        "game_url", *_sides(["sacks_per_game", "sacks_against_per_game", "sack_differential"]))


def team_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.team_records(hist.team_games(inputs.game_log(spark, data_dir)))


def strength_of_schedule(spark: SparkSession, data_dir: str, n: int = N_GAMES) -> DataFrame:
    return hist.strength_of_schedule(inputs.game_log(spark, data_dir), n).select(
        "game_url", *_sides(["strength_of_schedule"]))


def point_in_time_strength_of_schedule(spark: SparkSession, data_dir: str, n: int = N_GAMES) -> DataFrame:
    return hist.strength_of_schedule(inputs.game_log(spark, data_dir), n, point_in_time=True).select(
        "game_url", *_sides(["strength_of_schedule"]))


def interaction_terms(spark: SparkSession, data_dir: str, n: int = N_GAMES) -> DataFrame:
    return hist.interaction_terms(inputs.game_log(spark, data_dir), n).select(
        "game_url", *_sides(["interaction_term"]))


GAME_FEATURE_COLUMNS = [
    "game_url", "point_differential",
    "home_historical_win_pct", "away_historical_points_for", "home_strength_of_schedule",
    "away_sack_differential", "home_ypp", "away_interaction_term",
    "away_ypp", "home_completion_pct", "away_completion_pct",
    "home_critical_down_rate", "away_critical_down_rate",
    "home_turnover_differential", "away_turnover_differential",
    "away_historical_win_pct",
    "home_historical_points_for", "home_historical_points_against", "away_historical_points_against",
    "away_strength_of_schedule", "home_interaction_term",
    "home_sacks_per_game", "home_sacks_against_per_game", "home_sack_differential",
    "away_sacks_per_game", "away_sacks_against_per_game",
    "home_defense_ypp", "away_defense_ypp",
]


def game_features_from(games: DataFrame, n: int = N_GAMES, extra=()) -> DataFrame:
    """The full feature table: history cascade, then the per-game ratios.

    Keeps ``row_key`` (so repeated game rows stay distinguishable downstream)
    and any ``extra`` game columns.
    """
    cascade = hist.history_cascade(games, n, materialize=lambda df: stage_table(df, "feature_stage"))
    return feat.per_game_features(cascade).select(*GAME_FEATURE_COLUMNS, "row_key", *extra)


def game_features(spark: SparkSession, data_dir: str, n: int = N_GAMES) -> DataFrame:
    return game_features_from(inputs.game_log(spark, data_dir), n).select(*GAME_FEATURE_COLUMNS)


def game_feature_drops(spark: SparkSession, data_dir: str, n: int = N_GAMES) -> DataFrame:
    """Per history stage of the feature table: game rows that enter, are dropped (by reason) and stay."""
    drops = hist.cascade_drops(inputs.game_log(spark, data_dir), n, lambda df: stage_table(df, "drop_stage"))
    return spark.createDataFrame(
        drops, "stage int, name string, rows_in bigint, no_history bigint, missing_value bigint, rows_out bigint")
