"""Model features known before kick-off: what both teams did in their earlier games.

The feature table of the spread model describes the game itself, such as its
yards per play.  A backtest may not use those, nor opponents' records that
include later games.  Here every feature comes from the last n games that a
team played before the date, and opponents count with their record so far.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import N_GAMES
from ..functions.columns import ratio_nz
from .features import point_differential_col
from .history import attach, day_tails, has_history, history_by_day, history_window, with_point_in_time_opponent_record, with_row_key
from .predict import FORM_TO_FEATURE, form_view


def _measures() -> dict[str, Column]:
    """One game's measures from one team's side, on the scale of the feature table."""
    return {
        "ypp": ratio_nz(F.col("rush_yards") + F.col("pass_yards"), F.col("rush_attempts") + F.col("pass_attempts")),
        "completion_pct": ratio_nz("pass_completions", "pass_attempts") * 100,
        "critical_down_rate": ratio_nz(F.col("third_conv") + F.col("fourth_conv"), F.col("third_att") + F.col("fourth_att")) * 100,
        "turnover_differential": F.col("opp_giveaways") - F.col("own_giveaways"),
        "sack_differential": F.col("sacks_made") - F.col("sacks_allowed"),
    }


def pregame_features(games: DataFrame, n: int = N_GAMES) -> DataFrame:
    """Game rows with the model's features from earlier games, and point_differential.

    Features are means over each team's last n earlier games (the sack
    differential is a sum); nulls are skipped.  Games where either team has no
    earlier game are left out.
    """
    games = with_row_key(games)
    measures = _measures()
    tg = form_view(games).withColumns(measures)
    tails = day_tails(tg, n, ["opponent", "win", "points_for", "points_against", *measures])
    tails = with_point_in_time_opponent_record(tails, tg)
    window = history_window(n)
    means = ["win", "opp_win_pct", "points_for", "points_against", *measures]
    values = {f"mean_{c}": F.avg(c).over(window) for c in means}
    values["sum_sack_differential"] = F.sum("sack_differential").over(window)
    values["_has_history"] = F.when(has_history(n), F.lit(True))
    form = history_by_day(tails, values).withColumns({
        "mean_interaction_term": F.col("mean_win") * F.col("mean_opp_win_pct"),
        "mean_sack_differential": F.col("sum_sack_differential"),
    })
    form = form.select("team", "date", "_has_history", *[F.col(f"mean_{v}").alias(k) for k, v in FORM_TO_FEATURE.items()])
    known = attach(games, form, list(FORM_TO_FEATURE), required=["_has_history"])
    return known.withColumns({
        "home_defense_ypp": F.col("away_ypp"),
        "away_defense_ypp": F.col("home_ypp"),
        "point_differential": point_differential_col(),
    })
