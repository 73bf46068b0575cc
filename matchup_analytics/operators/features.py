"""Per-game features: projections over one game row, no shuffle.

A zero denominator counts as 1 (so the ratio is its numerator); a null
operand gives null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import ratio_nz

SIDES = ("home", "away")


def _other(side: str) -> str:
    return "away" if side == "home" else "home"


def point_differential_col() -> Column:
    """The training target: away score minus home score."""
    return (F.col("away_score") - F.col("home_score")).cast("int")


def ypp_col(side: str) -> Column:
    yards = F.col(f"{side}_rush_yards") + F.col(f"{side}_pass_yards")
    plays = F.col(f"{side}_rush_attempts") + F.col(f"{side}_pass_attempts")
    return ratio_nz(yards, plays)


def defense_ypp_col(side: str) -> Column:
    return ypp_col(_other(side))


def completion_pct_col(side: str) -> Column:
    return ratio_nz(F.col(f"{side}_pass_completions"), F.col(f"{side}_pass_attempts")) * 100


def critical_down_rate_col(side: str) -> Column:
    conv = F.col(f"{side}_third_down_converted") + F.col(f"{side}_fourth_down_converted")
    att = F.col(f"{side}_third_down_attempts") + F.col(f"{side}_fourth_down_attempts")
    return ratio_nz(conv, att) * 100


def giveaways_col(side: str) -> Column:
    return F.col(f"{side}_pass_ints") + F.col(f"{side}_fumbles_lost")


def turnover_differential_col(side: str) -> Column:
    return (giveaways_col(_other(side)) - giveaways_col(side)).cast("int")


def outdoor_flag_col() -> Column:
    return F.coalesce((F.lower(F.col("roof")) == "outdoors").cast("int"), F.lit(0))


def grass_flag_col() -> Column:
    return F.coalesce((F.lower(F.col("surface")) == "grass").cast("int"), F.lit(0))


def per_side(name: str, fn) -> dict[str, Column]:
    return {f"{side}_{name}": fn(side) for side in SIDES}


def with_point_differential(df: DataFrame) -> DataFrame:
    return df.withColumn("point_differential", point_differential_col())


def with_yards_per_play(df: DataFrame) -> DataFrame:
    return df.withColumns(per_side("ypp", ypp_col))


def with_defense_yards_per_play(df: DataFrame) -> DataFrame:
    return df.withColumns(per_side("defense_ypp", defense_ypp_col))


def with_completion_pct(df: DataFrame) -> DataFrame:
    return df.withColumns(per_side("completion_pct", completion_pct_col))


def with_critical_down_rate(df: DataFrame) -> DataFrame:
    return df.withColumns(per_side("critical_down_rate", critical_down_rate_col))


def with_turnover_differential(df: DataFrame) -> DataFrame:
    return df.withColumns(per_side("turnover_differential", turnover_differential_col))


def with_outdoor_flag(df: DataFrame) -> DataFrame:
    return df.withColumn("is_outdoors", outdoor_flag_col())


def with_grass_flag(df: DataFrame) -> DataFrame:
    return df.withColumn("is_grass", grass_flag_col())


def per_game_features(df: DataFrame) -> DataFrame:
    """All box-score ratios of the model in one projection."""
    cols = {}
    cols.update(per_side("ypp", ypp_col))
    cols.update(per_side("completion_pct", completion_pct_col))
    cols.update(per_side("critical_down_rate", critical_down_rate_col))
    cols.update(per_side("turnover_differential", turnover_differential_col))
    cols.update(per_side("defense_ypp", defense_ypp_col))
    cols["point_differential"] = point_differential_col()
    return df.withColumns(cols)
