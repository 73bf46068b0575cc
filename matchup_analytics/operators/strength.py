"""Team strengths of a season, solved jointly with the strength of every opponent.

The margin of a game is explained by the strengths of both teams and the home
edge.  The best fit is one sparse linear system per season with a row per team.
It is solved by conjugate gradients on DataFrames: a step joins the teams to the
pairs that met, and the driver sees a few sums per season only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stage_table

# Strengths are at most this far, in points, from the exact solution.
TOLERANCE = 1e-10


def season_pairs(games_one: DataFrame) -> DataFrame:
    """What each team did against each opponent of a season, from one row per game.

    Games with a null score or a club against itself are left out.  ``venue``
    counts games at home minus games away, ``margin`` sums the team's points over
    the opponent's, and ``home_margin`` does so for its home games.
    """
    played = games_one.where(
        F.col("home_score").isNotNull() & F.col("away_score").isNotNull() & (F.col("home_team") != F.col("away_team")))
    margin = (F.col("home_score") - F.col("away_score")).cast("bigint")
    home = F.struct(F.col("home_team").alias("team"), F.col("away_team").alias("opponent"),
                    F.lit(1).alias("venue"), margin.alias("margin"), margin.alias("home_margin"))
    away = F.struct(F.col("away_team").alias("team"), F.col("home_team").alias("opponent"),
                    F.lit(-1).alias("venue"), (-margin).alias("margin"), F.lit(0).cast("bigint").alias("home_margin"))
    views = played.select(F.col("season").cast("int").alias("season"), F.inline(F.array(home, away)))
    sums = [F.sum(c).alias(c) for c in ("venue", "margin", "home_margin")]
    return views.groupBy("season", "team", "opponent").agg(F.count(F.lit(1)).alias("games"), *sums)


def _with_opponents(pairs: DataFrame, teams: DataFrame, value: str) -> DataFrame:
    """Adds ``opponents``: the sum of ``value`` over a team's opponents, one met twice counted twice.

    Every step joins all teams, so they are merged on the executors; broadcasts
    would pass them through the driver each time.
    """
    theirs = teams.select("season", F.col("team").alias("opponent"), F.col(value).alias("_theirs"))
    sums = pairs.join(theirs.hint("merge"), ["season", "opponent"]).groupBy("season", "team").agg(
        F.sum(F.col("games") * F.col("_theirs")).alias("opponents"))
    return teams.join(sums.hint("merge"), ["season", "team"])


def _step_sizes(teams: DataFrame, games: dict, tolerance: float) -> list[tuple]:
    """(season, alpha, beta, gamma) of the next step for seasons; empty when all are solved."""
    products = ["rr", "pw", "pv", "rw", "rv", "ww", "wv", "vv"]
    column = {"r": "residual", "p": "direction", "w": "image", "v": "venue"}
    sums = teams.groupBy("season").agg(*[F.sum(F.col(column[a]) * F.col(column[b])).alias(a + b) for a, b in products])
    steps, solved = [], True
    for s in sums.collect():
        if s["rr"] <= tolerance ** 2:
            steps.append((s["season"], 0.0, 0.0, 0.0))
            continue
        solved = False
        gamma = s["pv"] / games[s["season"]]
        alpha = s["rr"] / (s["pw"] - gamma * s["pv"])
        left = s["rr"] - 2 * alpha * (s["rw"] - gamma * s["rv"]) + alpha ** 2 * (s["ww"] - 2 * gamma * s["wv"] + gamma ** 2 * s["vv"])
        steps.append((s["season"], alpha, max(left, 0.0) / s["rr"], gamma))
    return [] if solved else steps


def opponent_adjusted_ratings(games_one: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """season, team, games, strength, schedule_strength (mean strength of the opponents) and home_edge, in points.

    Strengths s and the home edge h of a season minimise the sum over its games
    of (home margin - h - s_home + s_away)^2, plus the sum of all s^2.  With the
    best h for given strengths put in, the system's smallest eigenvalue is at
    least 1, so the length of the residual bounds the error.  Each step is written
    to the checkpoint folder, which keeps plans short and survives lost executors.
    """
    spark = games_one.sparkSession
    pairs = stage_table(season_pairs(games_one), "season_pairs")
    teams = pairs.groupBy("season", "team").agg(*[F.sum(c).alias(c) for c in ("games", "venue", "margin", "home_margin")])
    seasons = teams.groupBy("season").agg((F.sum("games") / 2).alias("played"), F.sum("home_margin").alias("home_points"))
    # One row per season, as are the step sizes below: small enough to broadcast at any number of games.
    start = teams.join(F.broadcast(seasons), "season").withColumn(
        "residual", F.col("margin") - F.col("venue") * F.col("home_points") / F.col("played"))
    teams = start.select("season", "team", "games", "venue", F.lit(0.0).alias("strength"), "residual",
                         F.col("residual").alias("direction"))
    played = {r["season"]: r["played"] for r in seasons.collect()}
    while True:
        image = (F.col("games") + 1) * F.col("direction") - F.col("opponents")
        teams = stage_table(_with_opponents(pairs, teams, "direction").withColumn("image", image).drop("opponents"), "strengths")
        steps = _step_sizes(teams, played, tolerance)
        if not steps:
            break
        sizes = spark.createDataFrame(steps, "season int, alpha double, beta double, gamma double")
        teams = teams.join(F.broadcast(sizes), "season").withColumns({
            "strength": F.col("strength") + F.col("alpha") * F.col("direction"),
            "residual": F.col("residual") - F.col("alpha") * (F.col("image") - F.col("gamma") * F.col("venue")),
        }).withColumn("direction", F.col("residual") + F.col("beta") * F.col("direction")).drop("alpha", "beta", "gamma", "image")
    uneven = teams.groupBy("season").agg(F.sum(F.col("venue") * F.col("strength")).alias("_uneven"))
    edges = seasons.join(uneven, "season").select(
        "season", ((F.col("home_points") - F.col("_uneven")) / F.col("played")).alias("home_edge"))
    return _with_opponents(pairs, teams, "strength").join(F.broadcast(edges), "season").select(
        "season", "team", "games", "strength", (F.col("opponents") / F.col("games")).alias("schedule_strength"), "home_edge")
