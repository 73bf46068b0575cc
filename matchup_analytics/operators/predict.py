"""Current team form and scoring of matchup requests.

Form is computed for every team at once: a per-team top-n window picks the
latest games (Spark plans it as a group limit, so only n rows per team
survive the first stage), then one aggregation per team.  Requests join the
form table, which has one row per team; AQE broadcasts it when its measured
size is small, which also keeps the heavily requested teams from piling up
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import FEATURES, N_GAMES
from ..functions.columns import ratio_nz, ratio_or_zero, round_half_even_exact
from .history import team_games, team_records, with_opponent_record

# Extra team-view columns used by form: name -> (home-side column, away-side column)
FORM_VIEW = {
    "total_yds": ("home_total_yds", "away_total_yds"),
    "opp_total_yds": ("away_total_yds", "home_total_yds"),
    "opp_rush_attempts": ("away_rush_attempts", "home_rush_attempts"),
    "opp_pass_attempts": ("away_pass_attempts", "home_pass_attempts"),
    "rush_attempts": ("home_rush_attempts", "away_rush_attempts"),
    "pass_attempts": ("home_pass_attempts", "away_pass_attempts"),
    "rush_yards": ("home_rush_yards", "away_rush_yards"),
    "pass_yards": ("home_pass_yards", "away_pass_yards"),
    "pass_completions": ("home_pass_completions", "away_pass_completions"),
    "third_conv": ("home_third_down_converted", "away_third_down_converted"),
    "third_att": ("home_third_down_attempts", "away_third_down_attempts"),
    "fourth_conv": ("home_fourth_down_converted", "away_fourth_down_converted"),
    "fourth_att": ("home_fourth_down_attempts", "away_fourth_down_attempts"),
    "own_turnovers": ("home_turnovers", "away_turnovers"),
    "opp_turnovers": ("away_turnovers", "home_turnovers"),
    "own_giveaways": ("_home_giveaways", "_away_giveaways"),
    "opp_giveaways": ("_away_giveaways", "_home_giveaways"),
    "game_home_sacked": ("home_sacked", "home_sacked"),
    "game_away_sacked": ("away_sacked", "away_sacked"),
}


def form_view(games: DataFrame) -> DataFrame:
    g = games.withColumns({
        "_home_giveaways": F.col("home_pass_ints") + F.col("home_fumbles_lost"),
        "_away_giveaways": F.col("away_pass_ints") + F.col("away_fumbles_lost"),
    })
    return team_games(g, FORM_VIEW)


def recent_games(tg: DataFrame, n: int = N_GAMES) -> DataFrame:
    """Each team's latest n games (date, then game_url, descending) with position 1..n.

    Copies of one game are ordered by row_key, so the cut at n never depends on
    how rows arrive; ``history.with_ordered_row_key`` makes that the order of
    their content.
    """
    order = [F.col(c).desc() for c in ("date", "game_url", "row_key")]
    w = Window.partitionBy("team").orderBy(*order)
    return tg.withColumn("pos", F.row_number().over(w).cast("int")).where(F.col("pos") <= n)


FORM_COLUMNS = [
    "team", "win_pct", "points_for", "points_against", "strength_of_schedule", "interaction_term",
    "ypp", "defense_ypp", "completion_pct", "critical_down_rate", "turnover_differential",
    "sacks_per_game", "sack_differential", "sacks_against_per_game",
]


def team_form(games: DataFrame, n: int = N_GAMES, aligned: bool = False) -> DataFrame:
    """Thirteen current-form numbers per team from its latest n games.

    The default follows the prediction formulas: ypp is total yards over
    rush plus pass attempts (the opponents' in defense_ypp), completion and critical-down rates are means of
    per-game ratios on 0..1 (0 for a zero or missing denominator), turnover
    differential is the mean of opponent minus own turnovers, and the sack
    differential is the mean of away minus home sacks in every game.

    ``aligned=True`` puts those five on the training scale and sign: yards
    per play from rush and pass yards with a zero denominator as 1, rates on
    0..100, giveaways from interceptions and fumbles lost, and the sack
    differential as the sum of sacks made minus allowed.
    """
    tg = form_view(games)
    records = team_records(tg)
    recent = with_opponent_record(recent_games(tg, n), records)
    plays = F.col("rush_attempts") + F.col("pass_attempts")
    defense = F.avg(ratio_or_zero("opp_total_yds", F.col("opp_rush_attempts") + F.col("opp_pass_attempts")))
    crit_conv = F.col("third_conv") + F.col("fourth_conv")
    crit_att = F.col("third_att") + F.col("fourth_att")
    if aligned:
        ypp = F.avg(ratio_nz(F.col("rush_yards") + F.col("pass_yards"), plays))
        completion = F.avg(ratio_nz("pass_completions", "pass_attempts") * 100)
        critical = F.avg(ratio_nz(crit_conv, crit_att) * 100)
        turnover = F.avg((F.col("opp_giveaways") - F.col("own_giveaways")).cast("double"))
        sack_diff = F.sum((F.col("sacks_made") - F.col("sacks_allowed")).cast("double"))
    else:
        ypp = F.avg(ratio_or_zero("total_yds", plays))
        completion = F.avg(ratio_or_zero("pass_completions", "pass_attempts"))
        critical = F.avg(ratio_or_zero(crit_conv, crit_att))
        turnover = F.avg((F.col("opp_turnovers") - F.col("own_turnovers")).cast("double"))
        sack_diff = F.avg((F.col("game_away_sacked") - F.col("game_home_sacked")).cast("double"))
    form = recent.groupBy("team").agg(
        F.avg("win").alias("win_pct"),
        F.avg("points_for").alias("points_for"),
        F.avg("points_against").alias("points_against"),
        F.avg("opp_win_pct").alias("strength_of_schedule"),
        ypp.alias("ypp"),
        defense.alias("defense_ypp"),
        completion.alias("completion_pct"),
        critical.alias("critical_down_rate"),
        turnover.alias("turnover_differential"),
        F.sum("sacks_made").cast("double").alias("sacks_per_game"),
        sack_diff.alias("sack_differential"),
        F.sum("sacks_allowed").cast("double").alias("sacks_against_per_game"),
    )
    form = form.withColumn("interaction_term", F.col("win_pct") * F.col("strength_of_schedule"))
    return form.select(*FORM_COLUMNS)


# Training feature name (without side) -> form column
FORM_TO_FEATURE = {
    "ypp": "ypp",
    "completion_pct": "completion_pct",
    "critical_down_rate": "critical_down_rate",
    "turnover_differential": "turnover_differential",
    "historical_points_for": "points_for",
    "historical_points_against": "points_against",
    "sack_differential": "sack_differential",
    "interaction_term": "interaction_term",
}


def clean_requests(matchups: DataFrame) -> DataFrame:
    return matchups.select(
        "request_id", "requested_at",
        F.trim("home_team").alias("home_team"),
        F.trim("away_team").alias("away_team"),
    )


def matchup_features(matchups: DataFrame, form: DataFrame, feature_cols=FEATURES) -> DataFrame:
    """Both teams' form under the training feature names, one row per request.

    Names are trimmed (case kept); a request with an unknown or missing team
    gets no row.  A side's defensive yards per play is the other team's ypp.
    """
    req = with_form(clean_requests(matchups), form)
    return req.select("request_id", "home_team", "away_team", *feature_cols)


def with_form(games: DataFrame, form: DataFrame) -> DataFrame:
    """``games`` between two teams with known form, with both teams' form as model features."""
    req = games
    cols = {}
    for side in ("home", "away"):
        f = form.select(F.col("team").alias(f"{side}_team"),
                        *[F.col(v).alias(f"{side}_{k}") for k, v in FORM_TO_FEATURE.items()])
        req = req.join(f, f"{side}_team", "inner")
    cols["home_defense_ypp"] = F.col("away_ypp")
    cols["away_defense_ypp"] = F.col("home_ypp")
    return req.withColumns(cols)


def favorites(predictions: DataFrame) -> DataFrame:
    """Favourite and margin: home when the predicted spread is negative, else away."""
    return predictions.withColumns({
        "favorite": F.when(F.col("predicted_spread") < 0, F.col("home_team")).otherwise(F.col("away_team")),
        "margin": round_half_even_exact(F.abs("predicted_spread"), 1),
    })


def request_status(matchups: DataFrame, known_teams: DataFrame) -> DataFrame:
    """Validation of each request: missing, same_team, unknown or ok (checked in that order)."""
    req = clean_requests(matchups)
    teams_h = known_teams.select(F.col("team").alias("home_team"), F.lit(True).alias("_hk"))
    teams_a = known_teams.select(F.col("team").alias("away_team"), F.lit(True).alias("_ak"))
    req = req.join(teams_h, "home_team", "left").join(teams_a, "away_team", "left")
    blank = (F.coalesce(F.col("home_team"), F.lit("")) == "") | (F.coalesce(F.col("away_team"), F.lit("")) == "")
    status = (
        F.when(blank, F.lit("missing"))
        .when(F.col("home_team") == F.col("away_team"), F.lit("same_team"))
        .when(F.col("_hk").isNull() | F.col("_ak").isNull(), F.lit("unknown"))
        .otherwise(F.lit("ok"))
    )
    return req.select("request_id", "home_team", "away_team", status.alias("status"))


def unpredicted_reasons(fixtures: DataFrame, form: DataFrame) -> DataFrame:
    """Why fixtures have no prediction: an unknown club, missing form, or no games to learn from."""
    known = form.select("team", F.forall(F.array(*FORM_TO_FEATURE.values()), lambda c: c.isNotNull()).alias("whole"))
    for side in ("home", "away"):
        fixtures = fixtures.join(known.select(F.col("team").alias(f"{side}_team"), F.col("whole").alias(f"_{side}")), f"{side}_team", "left")
    reason = (
        F.when(F.col("_home").isNull() | F.col("_away").isNull(), "unknown club")
        .when(~(F.col("_home") & F.col("_away")), "incomplete form")
        .otherwise("no training rows")
    )
    return fixtures.select("game_url", "season", "date", "home_team", "away_team", reason.alias("reason"))
