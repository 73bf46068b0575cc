"""Defaults shared by the operators: history length, model features, URL rules."""

# Number of earlier games that make up a team's trailing history.
N_GAMES = 10

# Ridge penalty and cross-validation settings of the spread model.
RIDGE_ALPHA = 1.0
N_FOLDS = 5
FOLD_SEED = 42

# Base of box-score URLs: <base>/boxscores/<yyyyMMdd>0<code>.htm
BOXSCORE_BASE = "https://www.gridstats.test"

# The model's 18 features, in the order the coefficients are reported.
FEATURES = [
    "home_ypp", "away_ypp",
    "home_completion_pct", "away_completion_pct",
    "home_critical_down_rate", "away_critical_down_rate",
    "home_turnover_differential", "away_turnover_differential",
    "home_historical_points_for", "away_historical_points_for",
    "home_historical_points_against", "away_historical_points_against",
    "home_sack_differential", "away_sack_differential",
    "home_interaction_term", "away_interaction_term",
    "home_defense_ypp", "away_defense_ypp",
]

# Features that are exact copies (sign +1) or negations (sign -1) of another
# feature by construction: a side's defensive yards per play is the other
# side's offensive yards per play, and the two turnover differentials are
# negatives of each other.  Least-squares fits drop the twin and share the
# coefficient between both columns.
FEATURE_TWINS = {
    "home_defense_ypp": ("away_ypp", 1.0),
    "away_defense_ypp": ("home_ypp", 1.0),
    "away_turnover_differential": ("home_turnover_differential", -1.0),
}

# The 20 integer team measures of a box score, per side.
TEAM_MEASURES = [
    "third_down_converted", "third_down_attempts",
    "fourth_down_converted", "fourth_down_attempts",
    "penalties", "penalties_yds", "turnovers", "sacked", "sacked_yds",
    "total_yds", "fumbles", "fumbles_lost",
    "rush_attempts", "rush_yards", "rush_tds",
    "pass_completions", "pass_attempts", "pass_yards", "pass_tds", "pass_ints",
]

# Drive summary measures, per side (prefixes home_ and vis_).
DRIVE_MEASURES = ["drives", "total_plays", "punts", "field_goals", "touchdowns"]
