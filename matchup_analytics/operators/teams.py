"""Club identity across renames, and game-by-game team ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stage_table

URL_CODE = r"/boxscores/[0-9]{8}0([A-Za-z0-9]+)\.htm$"


def name_codes(games: DataFrame, team_codes: DataFrame) -> DataFrame:
    """Every team name with the club code it plays under.

    The code of a home club is part of its box-score URL; names seen only as
    visitors are matched through the code table by their last two words,
    else their last word.
    """
    from_urls = games.select(
        F.col("home_team").alias("team"),
        F.regexp_extract("game_url", URL_CODE, 1).alias("code"),
    ).where(F.col("code") != "").groupBy("team").agg(F.max("code").alias("url_code"))
    names = games.select(F.col("home_team").alias("team"), "season", "date").unionByName(
        games.select(F.col("away_team").alias("team"), "season", "date"))
    seen = names.groupBy("team").agg(
        F.min("season").alias("first_season"), F.max("season").alias("last_season"),
        F.max("date").alias("last_date"), F.count(F.lit(1)).alias("games"))
    words = F.split(F.trim("team"), r"\s+")
    keyed = seen.withColumns({
        "_w1": F.get(words, F.size(words) - 1),
        "_w2": F.when(F.size(words) >= 2, F.concat_ws(" ", F.slice(words, -2, 2))),
    })
    c1 = team_codes.select(F.col("nickname").alias("_w1"), F.col("code").alias("_c1"))
    c2 = team_codes.select(F.col("nickname").alias("_w2"), F.col("code").alias("_c2"))
    joined = keyed.join(c2, "_w2", "left").join(c1, "_w1", "left").join(from_urls, "team", "left")
    return joined.select(
        "team", F.coalesce("url_code", "_c2", "_c1").alias("code"),
        "first_season", "last_season", "last_date", "games",
    )


def renamed_team_links(games: DataFrame, team_codes: DataFrame) -> DataFrame:
    """Links every team name to its club (the code) and the club's latest name.

    A club renamed or relocated shows up under several names with one code;
    ``club_name`` is the name used most recently, so histories keyed by it
    carry over across the change.  ``renamed`` marks clubs with more than one name.
    """
    nc = name_codes(games, team_codes)
    latest = nc.where(F.col("code").isNotNull()).groupBy("code").agg(
        F.max_by("team", F.struct("last_date", "team")).alias("club_name"),
        F.count(F.lit(1)).alias("_names"),
    )
    return nc.join(latest, "code", "left").select(
        "team", "code", F.coalesce("club_name", "team").alias("club_name"),
        "first_season", "last_season", "games",
        (F.coalesce(F.col("_names"), F.lit(1)) > 1).alias("renamed"),
    )


RATING_COLUMNS = ["team", "season", "date", "game_url", "opponent", "rating_before", "rating_after", "games"]


def _rating_views(games: DataFrame) -> DataFrame:
    """Both teams' view of every scored game: result 1, 0.5 or 0, and the
    home-field side."""
    scored = games.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
                         & F.col("date").isNotNull())
    res = F.when(F.col("home_score") > F.col("away_score"), 1.0).when(
        F.col("home_score") == F.col("away_score"), 0.5).otherwise(0.0)
    views = []
    for side, other, result, home in (("home", "away", res, 1.0), ("away", "home", 1.0 - res, -1.0)):
        views.append(F.struct(
            F.col(f"{side}_team").alias("team"), F.col(f"{other}_team").alias("opponent"),
            result.alias("result"), F.lit(home).alias("home_side"),
        ))
    return scored.select("season", "date", "game_url", F.inline(F.array(*views)))


def _store_ratings(df: DataFrame) -> DataFrame:
    return stage_table(df, "ratings")


def team_rating_history(games: DataFrame, k: float = 20.0, home_edge: float = 50.0, start: float = 1500.0,
                        carry: float = 0.75, materialize=None) -> DataFrame:
    """Elo ratings per team and game, with each season as a rating period.

    ``games`` holds one row per game.  Within a season a team's rating moves
    after every game by k * (result - expected), where the expected result
    comes from both teams' ratings at the start of the season plus
    ``home_edge`` points for the home side; the rating path is a running sum
    per team, so a season is one window job however many teams play.  Between
    seasons ratings regress toward ``start`` by the factor ``carry``.  Only
    the season loop runs on the driver (one job per season, bounded by the
    calendar).  Each season's results and the carried ratings are written to
    the checkpoint folder (``materialize``, by default ``stage_table``), so the
    plan of a season never contains the seasons before it.
    A team is its exact name, so a renamed club starts afresh.
    """
    materialize = materialize or _store_ratings
    views = _rating_views(games)
    seasons = [r.season for r in views.select("season").distinct().orderBy("season").collect()]
    spark = games.sparkSession
    ratings = spark.createDataFrame([], "team string, rating double")
    per_season = []
    for season in seasons:
        rows = views.where(F.col("season") == season)
        own = ratings.select("team", F.col("rating").alias("r_team"))
        opp = ratings.select(F.col("team").alias("opponent"), F.col("rating").alias("r_opp"))
        rows = rows.join(own, "team", "left").join(opp, "opponent", "left").withColumns({
            "r_team": F.coalesce("r_team", F.lit(start)),
            "r_opp": F.coalesce("r_opp", F.lit(start)),
        })
        diff = F.col("r_team") - F.col("r_opp") + F.col("home_side") * F.lit(home_edge)
        expected = 1.0 / (1.0 + F.pow(F.lit(10.0), -diff / 400.0))
        rows = rows.withColumn("delta", F.lit(k) * (F.col("result") - expected))
        path = Window.partitionBy("team").orderBy("date", "game_url").rowsBetween(Window.unboundedPreceding, 0)
        rows = rows.withColumns({
            "rating_after": F.col("r_team") + F.sum("delta").over(path),
            "games": F.count(F.lit(1)).over(path),
        }).withColumn("rating_before", F.col("rating_after") - F.col("delta"))
        done = materialize(rows.select(*RATING_COLUMNS))
        per_season.append(done)
        ends = done.groupBy("team").agg(
            F.max_by("rating_after", F.struct("date", "game_url")).alias("end"))
        regressed = ends.select("team", (F.lit(start) + F.lit(carry) * (F.col("end") - F.lit(start))).alias("rating"))
        ratings = materialize(
            ratings.join(regressed.select("team"), "team", "left_anti").unionByName(regressed))
    if not per_season:
        return spark.createDataFrame([], "team string, season int, date date, game_url string, opponent string, "
                                         "rating_before double, rating_after double, games bigint")
    out = per_season[0]
    for df in per_season[1:]:
        out = out.unionByName(df)
    return out
