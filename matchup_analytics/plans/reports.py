"""Report jobs over stored and newly built games."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import reports as rep
from ..operators import teams
from ..operators import strength
from ..operators.schedule import played_games
from ..session import scratch_path, stage_table
from ..sources.game_log import write_games
from ..sources.tables import read_table
from . import inputs
from .ingest import built_games

HISTORY_SHOWN = ["game_url", "season", "date", "home_team", "away_team", "home_score", "away_score", "source"]


def run_game_history(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Merges the stored log and newly built games into one table keyed by game,
    written by season; stored games with conflicting copies are written apart."""
    log_rows = inputs.game_log(spark, data_dir)
    schedule = stage_table(inputs.schedule(spark, data_dir), "schedule")
    built = stage_table(built_games(spark, data_dir, schedule=schedule), "built_games")
    merged = rep.merge_history(log_rows, built)
    conflicts = rep.game_log_conflicts(log_rows).where(F.col("conflict"))
    quarantine = log_rows.join(conflicts.select("game_url"), "game_url", "left_semi")
    paths = {"history": os.path.join(out_dir, "history"), "conflicts": os.path.join(out_dir, "conflicts")}
    write_games(merged, paths["history"])
    quarantine.write.mode("overwrite").parquet(paths["conflicts"])
    return paths


def game_history(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = run_game_history(spark, data_dir, scratch_path(spark, "game_history"))
    df = spark.read.parquet(paths["history"])
    return df.select(*HISTORY_SHOWN, *[c for c in df.columns if c not in HISTORY_SHOWN])


def games_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backlog for the next crawl: played games missing from the history or stored with another result."""
    built = built_games(spark, data_dir, ["scoring"]).select("game_url", "home_score", "away_score")
    history = rep.merge_history(inputs.game_log(spark, data_dir), stage_table(built, "built_scores"))
    return rep.refetch_backlog(played_games(inputs.fixture_rows_with_urls(spark, data_dir)), history)


def game_log_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies are compared as stored, so a NaN and a null are different values."""
    return rep.game_log_conflicts(read_table(spark, data_dir, "game_log"))


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.season_standings(rep.one_row_per_game(inputs.game_log(spark, data_dir)))


def team_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.team_season_totals(rep.one_row_per_game(inputs.game_log(spark, data_dir)))


def spread_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.spread_results(inputs.game_log(spark, data_dir))


def stat_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.stat_quantiles(inputs.game_log(spark, data_dir))


def renamed_team_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team names of stored and newly built games linked to their club."""
    log_rows = inputs.game_log(spark, data_dir).select("game_url", "season", "date", "home_team", "away_team")
    built = built_games(spark, data_dir, ["scoring"]).select("game_url", "season", "date", "home_team", "away_team")
    return teams.renamed_team_links(log_rows.unionByName(built), read_table(spark, data_dir, "team_codes"))


def team_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elo ratings per team and game over the deduplicated game log, one
    rating period per season."""
    games = stage_table(rep.one_row_per_game(inputs.game_log(spark, data_dir)), "rating_games")
    return teams.team_rating_history(games)


def opponent_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strength of every team in a season, solved jointly with that of its opponents and the home edge."""
    return strength.opponent_adjusted_ratings(rep.one_row_per_game(inputs.game_log(spark, data_dir)))


# ---------------------------------------------------------------------------
# Streaming jobs, drained to completion


def incremental_game_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the fetches into a fresh games log and returns the resulting table."""
    from ..streaming.ingest import current_games, run_incremental_ingest

    root = run_incremental_ingest(spark, data_dir, scratch_path(spark, "incremental_game_ingest"), files_per_batch=None)
    df = current_games(spark, root)
    order = ["game_url", "home_score", "away_score", "home_total_yds", "away_total_yds"]
    return df.select(*order, *[c for c in df.columns if c not in order])


def live_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the fetches through the live-score aggregation and returns the final state."""
    from ..streaming.live_scores import current_scores, run_live_scores

    root = run_live_scores(spark, data_dir, scratch_path(spark, "live_scores"), files_per_batch=None)
    return current_scores(spark, root)


def incremental_game_ingest_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the fetches into a games log, compacts it, and returns the fetch picked for each game."""
    from ..streaming.ingest import compact_log, current_picks, run_incremental_ingest

    root = run_incremental_ingest(spark, data_dir, scratch_path(spark, "compacted_ingest"), files_per_batch=None,
                                  compact_every=1)
    compact_log(spark, root)
    return current_picks(spark, root)


def incremental_game_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the fetches into the feature table of the whole history and returns it."""
    from ..streaming.features import current_features, run_incremental_features

    root = run_incremental_features(spark, data_dir, scratch_path(spark, "incremental_features"), files_per_batch=None)
    return current_features(spark, root)


def live_score_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the fetches and returns every change of each game's score."""
    from ..streaming.score_timeline import current_timeline, run_score_timeline

    root = run_score_timeline(spark, data_dir, scratch_path(spark, "score_timeline"), files_per_batch=None)
    return current_timeline(spark, root)
