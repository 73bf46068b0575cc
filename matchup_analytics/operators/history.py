"""Trailing team history: each team's last n earlier games, as Spark jobs.

A game row is seen from both sides (``team_games``, two rows per game).  A
team's history going into a game is its last <= n games with a strictly
earlier date, home and away together, across seasons, in the order (date,
game_url, row_key).

Because only strictly earlier dates count, every row of one (team, date) gets
the same history, so history is computed per (team, date) and joined back to
the game rows.  The plan is built so that no single team, date or repeated
game can pile up in one task:

1. Only the last n rows of a (team, date) group can ever be part of a later
   history (n rows of the same date follow every other row).  A
   ``row_number() <= n`` filter per (team, date) keeps them; Spark applies
   it as a group limit on both sides of the shuffle, so a group of a million
   copies of one game ships at most n rows per input partition.
2. The trailing row frame ``rowsBetween(-n, -1)`` then runs per team over
   these tails, whose size is bounded by n times the number of dates the team
   played, not by the number of stored rows.
3. The per-(team, date) values join back to the game rows on (team, date)
   for the home and the away side.  They grow with the games, so they are
   merged on the executors: broadcasts would pass them through the driver.
   Adaptive execution splits skewed keys.

Game rows carry no identifier and may repeat, so each row gets ``row_key``,
a hash of its content.  Exact copies share a key and therefore share all
derived values; different rows of the same game_url get different keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from ..config import N_GAMES

ORDER = ["date", "game_url", "row_key"]


def with_row_key(games: DataFrame) -> DataFrame:
    """Adds ``row_key``: a 64-bit hash of the row's content (maps excluded)."""
    if "row_key" in games.columns:
        return games
    cols = [f.name for f in games.schema.fields if not isinstance(f.dataType, MapType)]
    return games.withColumn("row_key", F.xxhash64(*cols))


def with_ordered_row_key(games: DataFrame) -> DataFrame:
    """Adds ``row_key``, which numbers the differing copies of a game in the order of their content.

    Copies are compared by all columns in table order, nulls lowest; exact copies
    share a number.  Only games with differing copies are compared, so few rows
    are shuffled as a whole.
    """
    content = F.struct(*games.columns)
    hashed = games.withColumn("_hash", F.xxhash64(*games.columns))
    spread = hashed.groupBy("game_url").agg(F.min("_hash").alias("low"), F.max("_hash").alias("high"))
    differing = hashed.join(spread.where("low <> high").select("game_url"), "game_url", "left_semi")
    versions = differing.groupBy("game_url", "_hash").agg(F.first(content).alias("content"))
    order = Window.partitionBy("game_url").orderBy("content")
    numbers = versions.select("game_url", "_hash", F.row_number().over(order).cast("bigint").alias("_number"))
    keyed = hashed.join(numbers, ["game_url", "_hash"], "left")
    return keyed.select(*games.columns, F.coalesce("_number", F.lit(0).cast("bigint")).alias("row_key"))


def _view(side: str, other: str) -> dict[str, Column]:
    return {
        "team": F.col(f"{side}_team"),
        "opponent": F.col(f"{other}_team"),
        "is_home": F.lit(side == "home"),
        "points_for": F.col(f"{side}_score"),
        "points_against": F.col(f"{other}_score"),
        "sacks_made": F.col(f"{other}_sacked"),
        "sacks_allowed": F.col(f"{side}_sacked"),
    }


def team_games(games: DataFrame, extra: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Two rows per game row, one from each team's side.

    ``extra`` maps further view columns to (home-side column, away-side column).
    Columns: game_url, row_key, date, season (if present), team, opponent,
    is_home, points_for, points_against, sacks_made, sacks_allowed (+ extra), win.
    """
    games = with_row_key(games)
    views = []
    for side, other in (("home", "away"), ("away", "home")):
        cols = _view(side, other)
        for name, (h, a) in (extra or {}).items():
            cols[name] = F.col(h if side == "home" else a)
        views.append(F.struct(*[c.alias(k) for k, c in cols.items()]))
    carried = [c for c in ("game_url", "row_key", "date", "season") if c in games.columns]
    out = games.select(*carried, F.inline(F.array(*views)))
    win = F.coalesce((F.col("points_for") > F.col("points_against")).cast("int"), F.lit(0))
    return out.withColumn("win", win)


# ---------------------------------------------------------------------------
# History per (team, date)


def history_window(n: int) -> Window:
    """The n tail rows before a row, in (date, position within the date) order."""
    return Window.partitionBy("team").orderBy("date", "_pos").rowsBetween(-n, -1)


def day_tails(tg: DataFrame, n: int, cols: list[str]) -> DataFrame:
    """The last n rows of every (team, date) group: the only rows a later
    history can contain.  Rows without a date belong to no history.

    ``_pos`` numbers the kept rows of a date in (game_url, row_key) order,
    from -n to -1; exact copies of a row get distinct positions, which makes
    the order total.
    """
    w = Window.partitionBy("team", "date").orderBy(F.col("game_url").desc(), F.col("row_key").desc())
    return (
        tg.where(F.col("date").isNotNull())
        .select("team", *ORDER, *cols)
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= n)
        .withColumn("_pos", -F.col("_rank"))
        .drop("_rank")
    )


def history_by_day(tails: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Window values over the history of every (team, date).

    ``values`` maps names to window expressions over ``history_window``.  The
    first tail row of a date has only earlier dates in its frame, so its
    values are those of the whole (team, date) group.
    """
    computed = tails.withColumns(values)
    return computed.groupBy("team", "date").agg(
        *[F.min_by(F.col(k), F.col("_pos")).alias(k) for k in values]
    )


def has_history(n: int) -> Column:
    return F.count(F.lit(1)).over(history_window(n)) > 0


def complete(col: str, n: int) -> Column:
    """True when no value of ``col`` inside the history frame is null."""
    w = history_window(n)
    return F.count(col).over(w) == F.count(F.lit(1)).over(w)


def win_pct_values(n: int) -> dict[str, Column]:
    return {"historical_win_pct": F.when(has_history(n), F.avg("win").over(history_window(n)))}


def scoring_values(n: int) -> dict[str, Column]:
    w = history_window(n)
    ok = has_history(n) & complete("points_for", n) & complete("points_against", n)
    return {
        "historical_points_for": F.when(ok, F.avg("points_for").over(w)),
        "historical_points_against": F.when(ok, F.avg("points_against").over(w)),
    }


def sack_values(n: int) -> dict[str, Column]:
    w = history_window(n)
    ok = has_history(n) & complete("sacks_made", n) & complete("sacks_allowed", n)
    made = F.sum(F.col("sacks_made").cast("bigint")).over(w)
    allowed = F.sum(F.col("sacks_allowed").cast("bigint")).over(w)
    return {
        "sacks_per_game": F.when(ok, made),
        "sacks_against_per_game": F.when(ok, allowed),
        "sack_differential": F.when(ok, made - allowed),
    }


def strength_values(n: int) -> dict[str, Column]:
    w = history_window(n)
    return {
        "strength_of_schedule": F.when(has_history(n), F.avg("opp_win_pct").over(w)),
        "_has_history": F.when(has_history(n), F.lit(True)),
    }


# ---------------------------------------------------------------------------
# Opponent records


def team_records(tg: DataFrame) -> DataFrame:
    """Each team's games, wins and win share over all rows of ``tg``."""
    return tg.groupBy("team").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("win").cast("bigint").alias("wins"),
        F.avg("win").alias("win_pct"),
    )


def with_opponent_record(tg: DataFrame, records: DataFrame) -> DataFrame:
    """Adds the opponent's whole-table win share (one row per team)."""
    opp = records.select(F.col("team").alias("opponent"), F.col("win_pct").alias("opp_win_pct"))
    return tg.join(opp, "opponent", "left")


def point_in_time_records(tg: DataFrame) -> DataFrame:
    """Each team's win share over all its games strictly before each of its dates.

    Wins and games are first summed per (team, date), so the running window
    works on one row per date the team played.
    """
    per_day = tg.where(F.col("date").isNotNull()).groupBy("team", "date").agg(
        F.count(F.lit(1)).alias("_g"), F.sum("win").alias("_w"))
    w = Window.partitionBy("team").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    return per_day.select(
        "team", "date", F.try_divide(F.sum("_w").over(w), F.sum("_g").over(w)).alias("rec"))


def with_point_in_time_opponent_record(rows: DataFrame, tg: DataFrame) -> DataFrame:
    """Adds to ``rows`` the opponent's win share over its games in ``tg`` before the row's date."""
    recs = point_in_time_records(tg).select(
        F.col("team").alias("opponent"), "date", F.col("rec").alias("opp_win_pct"))
    return rows.join(recs.hint("merge"), ["opponent", "date"], "left")


# ---------------------------------------------------------------------------
# Back to game rows


def attach(games: DataFrame, per_day: DataFrame, cols: list[str], required: list[str] | None = None) -> DataFrame:
    """Game rows (every copy) with home_/away_ values of ``cols``.

    Keeps a row only when both teams have every column of ``required``
    (default: all of ``cols``) non-null.
    """
    required = cols if required is None else required
    picked = cols + [c for c in required if c not in cols]
    # Both sides join the very same frame, so Spark computes and ships it once
    # (the second join reuses the first one's exchange).
    values = per_day.select("team", "date", *picked).hint("merge")
    g, h, a = games.alias("_g"), values.alias("_h"), values.alias("_a")
    joined = (
        g.join(h, (F.col("_g.home_team") == F.col("_h.team")) & (F.col("_g.date") == F.col("_h.date")))
        .join(a, (F.col("_g.away_team") == F.col("_a.team")) & (F.col("_g.date") == F.col("_a.date")))
    )
    keep = F.lit(True)
    for c in required:
        keep = keep & F.col(f"_h.{c}").isNotNull() & F.col(f"_a.{c}").isNotNull()
    return joined.where(keep).select(
        "_g.*",
        *[F.col(f"_h.{c}").alias(f"home_{c}") for c in cols],
        *[F.col(f"_a.{c}").alias(f"away_{c}") for c in cols],
    )


def _stage(games: DataFrame, n: int, values, tail_cols, opponents=None) -> DataFrame:
    """History values per (team, date) of one stage over ``games``.

    ``opponents(tails, team games)`` adds the opponents' records, to the tails only.
    """
    tg = team_games(games)
    tails = day_tails(tg, n, tail_cols)
    if opponents is not None:
        tails = opponents(tails, tg)
    return history_by_day(tails, values)


def _whole_table_records(tails: DataFrame, tg: DataFrame) -> DataFrame:
    return with_opponent_record(tails, team_records(tg))


# ---------------------------------------------------------------------------
# Single-stage history measures (each computed over all input rows)


def historical_win_pct(games: DataFrame, n: int = N_GAMES) -> DataFrame:
    games = with_row_key(games)
    per_day = _stage(games, n, win_pct_values(n), ["win"])
    return attach(games, per_day, ["historical_win_pct"])


def historical_scoring(games: DataFrame, n: int = N_GAMES) -> DataFrame:
    games = with_row_key(games)
    cols = ["historical_points_for", "historical_points_against"]
    per_day = _stage(games, n, scoring_values(n), ["points_for", "points_against"])
    return attach(games, per_day, cols)


def historical_sacks(games: DataFrame, n: int = N_GAMES) -> DataFrame:
    games = with_row_key(games)
    cols = ["sacks_per_game", "sacks_against_per_game", "sack_differential"]
    per_day = _stage(games, n, sack_values(n), ["sacks_made", "sacks_allowed"])
    return attach(games, per_day, cols)


def strength_of_schedule(games: DataFrame, n: int = N_GAMES, point_in_time: bool = False) -> DataFrame:
    """Mean record of each team's last n earlier opponents.

    By default an opponent's record covers the whole table, future games
    included; ``point_in_time=True`` uses only the opponent's games before
    the meeting (null if it had none; such opponents are skipped in the mean).
    """
    games = with_row_key(games)
    opponents = with_point_in_time_opponent_record if point_in_time else _whole_table_records
    per_day = _stage(games, n, strength_values(n), ["opponent"], opponents)
    return attach(games, per_day, ["strength_of_schedule"], required=["_has_history"])


def interaction_terms(games: DataFrame, n: int = N_GAMES) -> DataFrame:
    """Win share times strength of schedule, per side, both over all rows."""
    games = with_row_key(games)
    values = dict(win_pct_values(n))
    values.update(strength_values(n))
    per_day = _stage(games, n, values, ["win", "opponent"], _whole_table_records)
    per_day = per_day.withColumn("interaction_term", F.col("historical_win_pct") * F.col("strength_of_schedule"))
    return attach(games, per_day, ["interaction_term"], required=["historical_win_pct", "_has_history"])


# ---------------------------------------------------------------------------
# The cascade of the feature table

# Game columns the history stages read.
HISTORY_INPUTS = ["game_url", "row_key", "date", "season", "home_team", "away_team",
                  "home_score", "away_score", "home_sacked", "away_sacked"]

HISTORY_COLUMNS = [
    "historical_win_pct", "historical_points_for", "historical_points_against",
    "strength_of_schedule", "interaction_term",
    "sacks_per_game", "sacks_against_per_game", "sack_differential",
]


def _keep(df: DataFrame) -> DataFrame:
    return df


def history_cascade(games: DataFrame, n: int = N_GAMES, materialize=_keep) -> DataFrame:
    """History features with the drops cascade.

    Stages run in order (win share, scoring, strength of schedule, sacks);
    each drops games where either team lacks values, and the next stage
    computes its history from the surviving rows only, including the
    opponents' records used by strength of schedule.

    Every stage reads the surviving rows twice (the rows themselves and their
    team view), so a lazy chain would replay the first stage 2^3 times.
    ``materialize`` is applied to each stage's survivors and to its small
    per-(team, date) history table; pass a function that writes them out
    (``session.stage_table``) to make each stage read stored tables instead.

    The stages carry only the columns history needs; the values go back to
    the full game rows at the end, joined on (game_url, row_key) from one row
    per key (copies of a row share their values), so each stored row is
    joined once.
    """
    full = with_row_key(games)
    g0 = full.select(*[c for c in HISTORY_INPUTS if c in full.columns])

    def stage(g, values, tail_cols, cols, required=None, opponents=None):
        per_day = materialize(_stage(g, n, values, tail_cols, opponents))
        return attach(g, per_day, cols, required)

    g1 = materialize(stage(g0, win_pct_values(n), ["win"], ["historical_win_pct"]))
    g2 = materialize(stage(g1, scoring_values(n), ["points_for", "points_against"],
                           ["historical_points_for", "historical_points_against"]))
    g3 = stage(g2, strength_values(n), ["opponent"], ["strength_of_schedule"],
               required=["_has_history"], opponents=_whole_table_records)
    g3 = materialize(g3.withColumns({
        f"{s}_interaction_term": F.col(f"{s}_historical_win_pct") * F.col(f"{s}_strength_of_schedule")
        for s in ("home", "away")
    }))
    g4 = stage(g3, sack_values(n), ["sacks_made", "sacks_allowed"],
               ["sacks_per_game", "sacks_against_per_game", "sack_differential"])
    values = [f"{s}_{c}" for c in HISTORY_COLUMNS for s in ("home", "away")]
    per_key = g4.groupBy("game_url", "row_key").agg(*[F.first(c).alias(c) for c in values])
    return full.join(per_key.hint("merge"), ["game_url", "row_key"], "inner")


def cascade_drops(games: DataFrame, n: int = N_GAMES, materialize=_keep) -> list[tuple]:
    """What each stage of the cascade drops: (stage, name, rows_in, no_history, missing_value, rows_out).

    A row lacks history if either team has no earlier game among the rows that
    enter the stage; it misses a value if a history holds a null score or sack
    count.  Copies of a game that differ are ordered by all their columns, so
    which of them a history ends with never depends on how rows arrive.
    """
    content = F.struct(*games.columns)
    left = games.select(*[c for c in HISTORY_INPUTS if c in games.columns], content.alias("row_key"))
    stages = [
        ("win_pct", win_pct_values(n), ["win"], None),
        ("scoring", scoring_values(n), ["points_for", "points_against"], None),
        ("strength_of_schedule", strength_values(n), ["opponent"], _whole_table_records),
        ("sacks", sack_values(n), ["sacks_made", "sacks_allowed"], None),
    ]
    found, rows_in = [], left.count()
    for number, (name, values, tail_cols, opponents) in enumerate(stages, start=1):
        kept = left.columns
        values = values | {"_has_history": F.when(has_history(n), F.lit(True))}
        cols = [c for c in values if c != "_has_history"]
        per_day = materialize(_stage(left, n, values, tail_cols, opponents))
        known = materialize(attach(left, per_day, cols, required=["_has_history"]))
        left = known.dropna(subset=[f"{s}_{c}" for s in ("home", "away") for c in cols]).select(*kept)
        with_history, rows_out = known.count(), left.count()
        found.append((number, name, rows_in, rows_in - with_history, with_history - rows_out, rows_out))
        rows_in = rows_out
    return found
