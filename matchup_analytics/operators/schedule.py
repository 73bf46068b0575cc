"""Season schedule pages to a typed fixture table keyed by box-score URL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import BOXSCORE_BASE
from ..functions.columns import parse_int
from .html_tables import parse_pages


def schedule_rows(latest_season_pages: DataFrame) -> DataFrame:
    """Fixture rows of the ``games`` table, winner/loser turned into home/away.

    Rows of class ``thead``, rows with fewer than 10 cells and rows whose
    first cell says Week are skipped; hidden rows stay.  When cell 5 holds
    ``@`` the winner (cell 4) was the visitor.  ``row_idx`` is the row's
    position among the table's body rows.
    """
    parsed = parse_pages(latest_season_pages, mode="text")
    games = parsed.select(
        "page_url",
        F.expr("get(filter(tables, t -> t.table_id = 'games'), 0)").alias("t"),
    ).where(F.col("t").isNotNull())
    rows = games.select(
        "page_url",
        F.posexplode(F.arrays_zip(F.col("t.rows").alias("cells"), F.col("t.links").alias("links"))).alias("row_idx", "r"),
    )
    cells = F.col("r.cells")
    links = F.col("r.links")
    week0 = F.get(cells, 0)
    kept = rows.where(
        (F.size(cells) >= 10) & ~(F.coalesce(week0.contains("Week") | week0.contains("week"), F.lit(False)))
    )
    winner = F.coalesce(F.get(links, 4), F.get(cells, 4))
    loser = F.coalesce(F.get(links, 6), F.get(cells, 6))
    away_won = F.coalesce(F.get(cells, 5).contains("@"), F.lit(False))
    return kept.select(
        "page_url",
        F.col("row_idx").cast("int"),
        F.regexp_extract("page_url", r"/([0-9]{4})/games\.htm", 1).try_cast("int").alias("season"),
        week0.alias("week_label"),
        F.get(cells, 2).alias("date_text"),
        F.get(cells, 3).alias("time"),
        F.when(away_won, winner).otherwise(loser).alias("away_team"),
        F.when(away_won, loser).otherwise(winner).alias("home_team"),
        parse_int(F.when(away_won, F.get(cells, 8)).otherwise(F.get(cells, 9))).alias("away_points"),
        parse_int(F.when(away_won, F.get(cells, 9)).otherwise(F.get(cells, 8))).alias("home_points"),
    )


def game_date(date_text) -> "F.Column":
    """The fixture date when the text is an ISO yyyy-MM-dd date, else null."""
    c = F.col(date_text) if isinstance(date_text, str) else date_text
    return F.when(
        c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & ~c.contains("Playoffs"),
        F.try_to_date(c, "yyyy-MM-dd"),
    )


def with_game_urls(rows: DataFrame, team_codes: DataFrame, base: str = BOXSCORE_BASE) -> DataFrame:
    """Adds ``game_url``: <base>/boxscores/<yyyyMMdd>0<code>.htm.

    The code belongs to the home club, looked up by the last two words of its
    name, else by its last word.  Null when the date is not an ISO date (such
    as the Playoffs separator) or no code matches.  The code table is a small
    dimension: AQE broadcasts it after measuring it.
    """
    words = F.split(F.trim(F.col("home_team")), r"\s+")
    codes2 = team_codes.select(F.col("nickname").alias("_nick2"), F.col("code").alias("_code2"))
    codes1 = team_codes.select(F.col("nickname").alias("_nick1"), F.col("code").alias("_code1"))
    keyed = rows.withColumns({
        "_last1": F.get(words, F.size(words) - 1),
        "_last2": F.when(F.size(words) >= 2, F.concat_ws(" ", F.slice(words, -2, 2))),
    })
    joined = (
        keyed.join(codes2, keyed["_last2"] == codes2["_nick2"], "left")
        .join(codes1, keyed["_last1"] == codes1["_nick1"], "left")
    )
    code = F.coalesce("_code2", "_code1")
    date = game_date("date_text")
    url = F.when(
        date.isNotNull() & code.isNotNull(),
        F.concat(F.lit(base), F.lit("/boxscores/"), F.date_format(date, "yyyyMMdd"), F.lit("0"), code, F.lit(".htm")),
    )
    return joined.withColumn("game_url", url).drop("_last1", "_last2", "_nick1", "_nick2", "_code1", "_code2")


def schedule_drop_reason():
    """Why a fixture row cannot be kept (null when it is kept)."""
    return (
        F.when(F.coalesce(F.col("week_label"), F.lit("")) == "", F.lit("no week label"))
        .when(F.coalesce(F.col("date_text").contains("Playoffs"), F.lit(False)), F.lit("separator row"))
        .when(game_date("date_text").isNull(), F.lit("bad date"))
        .when(F.col("game_url").isNull(), F.lit("unknown home club"))
    )


SCHEDULE_COLUMNS = ["season", "week_label", "week", "date", "time", "away_team", "home_team", "game_url"]


def combine_schedules(rows_with_urls: DataFrame) -> DataFrame:
    """All seasons' fixtures with a week label and a key; one row per game_url.

    Identical fixtures collapse; if two rows disagree on anything but the key
    the greatest one is kept, so the result does not depend on row order.
    """
    kept = rows_with_urls.where(
        (F.coalesce(F.col("week_label"), F.lit("")) != "") & F.col("game_url").isNotNull()
    ).select(
        "game_url", "season", "week_label",
        parse_int("week_label").alias("week"),
        game_date("date_text").alias("date"),
        "time", "home_team", "away_team",
    )
    fields = ["season", "week_label", "week", "date", "time", "home_team", "away_team"]
    return (
        kept.groupBy("game_url")
        .agg(F.max(F.struct(*fields)).alias("s"))
        .select("game_url", *[F.col(f"s.{f}").alias(f) for f in fields])
    )


def played_games(rows_with_urls: DataFrame) -> DataFrame:
    """game_url, season, home_points and away_points of fixtures with a result.

    Of several results for one game, the greatest (home, away) counts.
    """
    points = F.struct("home_points", "away_points")
    known = F.col("home_points").isNotNull() & F.col("away_points").isNotNull()
    kept = rows_with_urls.where((F.coalesce(F.col("week_label"), F.lit("")) != "") & F.col("game_url").isNotNull())
    games = kept.groupBy("game_url").agg(F.max("season").alias("season"), F.max(F.when(known, points)).alias("p"))
    return games.where(F.col("p").isNotNull()).select("game_url", "season", "p.*")


def upcoming_games(rows_with_urls: DataFrame) -> DataFrame:
    """Fixtures of the combined schedule that no row gives points for."""
    scored = rows_with_urls.where(F.col("home_points").isNotNull() | F.col("away_points").isNotNull())
    return combine_schedules(rows_with_urls).join(scored.select("game_url").distinct(), "game_url", "left_anti")


def select_schedule(schedule: DataFrame, first_season: int, last_season: int,
                    start_week: int = 0, end_week: int = 0) -> DataFrame:
    """Fixtures of an inclusive season range and optional inclusive week bounds.

    A bound of 0 means none.  With no bound, knockout games (null week) stay;
    with any bound they go.
    """
    out = schedule.where(F.col("season").between(first_season, last_season))
    if start_week:
        out = out.where(F.col("week") >= start_week)
    if end_week:
        out = out.where(F.col("week") <= end_week)
    return out
