"""The stored game log: reading, season discovery and partitioned writes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from ..functions.columns import nan_to_null


def clean_game_rows(df: DataFrame) -> DataFrame:
    """NaN in any floating column becomes null and the ISO date becomes a DATE."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (DoubleType, FloatType)):
            cols.append(nan_to_null(field.name).alias(field.name))
        elif field.name == "date" and field.dataType.simpleString() == "string":
            cols.append(F.try_to_date(F.col("date"), "yyyy-MM-dd").alias("date"))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def read_game_log(game_log: DataFrame, first_season: int = 2010, last_season: int = 2024) -> DataFrame:
    """Stored game rows of an inclusive season range, duplicates kept.

    The season predicate is applied before any projection so it reaches the
    Parquet scan (and prunes partitions of a season-partitioned table).
    """
    rows = game_log.where(F.col("season").between(first_season, last_season))
    return clean_game_rows(rows)


def available_seasons(game_log: DataFrame, start: int = 2010, end: int = 2024) -> DataFrame:
    """Seasons of an inclusive range that hold stored rows, with their row counts."""
    return (
        game_log.where(F.col("season").between(start, end))
        .groupBy("season")
        .agg(F.count(F.lit(1)).alias("games"))
    )


def week_range_path(root: str, start_week: int | None, end_week: int | None) -> str:
    """Week-range writes go to their own folder beside the season table (never
    inside it, where partition discovery would read it as part of the table)."""
    lo = start_week or 0
    hi = end_week or 0
    return f"{root.rstrip('/')}_weeks_{lo}-{hi}"


def write_games(
    games: DataFrame,
    root: str,
    start_week: int | None = None,
    end_week: int | None = None,
) -> str:
    """Write games partitioned by season, replacing only the seasons written.

    Dynamic partition overwrite leaves every other season's folder in place.
    A write restricted to a week range goes to a separate path so it can never
    replace a full season.  Returns the path written.
    """
    path = root
    if start_week or end_week:
        path = week_range_path(root, start_week, end_week)
    (
        games.hint("rebalance", "season")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("season")
        .parquet(path)
    )
    return path


def replace_seasons(games: DataFrame, root: str, seasons: set[int]) -> str:
    """``write_games``, which also empties those of ``seasons`` that no longer have a game."""
    write_games(games, root)
    stored = games.sparkSession.read.schema(games.schema).parquet(root)
    held, new = ({r["season"] for r in df.select("season").distinct().collect()} for df in (stored, games))
    for season in sorted((held & seasons) - new):
        games.drop("season").limit(0).write.mode("overwrite").parquet(f"{root}/season={season}")
    return root
