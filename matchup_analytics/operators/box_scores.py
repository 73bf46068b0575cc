"""Box-score pages to game records.

The extractor (``html_tables``) leaves one row per page with all of its
tables as arrays.  Every step here works inside that row with Spark's
higher-order array functions (``filter``, ``transform``, ``aggregate``), so
turning a page into a game record needs no shuffle at all: pages are
independent, and the work spreads over any number of executors.  The long
forms (``page_rows``, ``stat_values``, ``starter_slots``) are explodes of the
same per-page values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DRIVE_MEASURES, TEAM_MEASURES
from ..functions.columns import parse_int, parse_number, round_half_even_exact

# ---------------------------------------------------------------------------
# Fitting headers to rows


def _fit_expr() -> str:
    """Headers fitted to the width of the first row: extra names are cut,
    missing ones are Column_<i>; repeated names get the next free suffix from _2 on."""
    raw = (
        "transform(sequence(0, size(t.rows[0]) - 1), "
        "i -> coalesce(get(t.headers, i), concat('Column_', cast(i as string))))"
    )
    suffixed = (
        f"aggregate({raw}, cast(array() as array<string>), (names, h) -> concat(names, array("
        f"if(not array_contains(names, h), h, element_at(filter("
        f"transform(sequence(2, size(t.headers) + size(t.rows[0]) + 2), k -> concat(h, '_', cast(k as string))), "
        f"c -> not array_contains(names, c) and not array_contains({raw}, c)), 1)))))"
    )
    return suffixed


def fit_tables(parsed: DataFrame) -> DataFrame:
    """Adds ``fitted``, the valid tables of each page with named cells, and ``fitted_ids``.

    A table is valid when no row is longer than its first row.  Each row
    becomes a map header -> cell, shorter rows padded with null.  Filters on
    pages should use ``fitted_ids``: Spark moves them below this step, and
    those on ``fitted`` would name the cells once more for each filter.
    """
    valid = "filter(tables, t -> not exists(t.rows, r -> size(r) > size(t.rows[0])))"
    headers = f"transform({valid}, t -> struct(t.table_id as table_id, t.rows as rows, {_fit_expr()} as hdr))"
    fitted = F.expr(
        """
        transform(hdrs, t -> struct(
          t.table_id as table_id,
          transform(t.rows, r -> map_from_arrays(
            t.hdr,
            transform(t.hdr, (h, j) -> get(r, j)))) as cells))
        """
    )
    ids = F.expr(f"transform({valid}, t -> t.table_id)")
    return parsed.withColumns({"hdrs": F.expr(headers), "fitted_ids": ids}).withColumn("fitted", fitted).drop("hdrs")


def page_tables(parsed: DataFrame) -> DataFrame:
    """One row per page and table: page_url, table_id, headers, rows."""
    return parsed.where(F.col("error").isNull()).select(
        "page_url", F.explode("tables").alias("t")
    ).select("page_url", "t.table_id", "t.headers", "t.rows")


def page_rows(fitted: DataFrame) -> DataFrame:
    """One row per page, valid table and row position: named cells."""
    return (
        # A plain explode filters pages by ``fitted`` first, which names all cells again.
        fitted.select("page_url", F.explode_outer("fitted").alias("t"))
        .select("page_url", "t.table_id", F.posexplode("t.cells").alias("row_idx", "cells"))
        .select("page_url", "table_id", F.col("row_idx").cast("int"), "cells")
    )


def quarantined_pages(parsed: DataFrame) -> DataFrame:
    """Pages the extractor could not read, with the reason."""
    return parsed.where(F.col("error").isNotNull()).select("page_url", "fetch_id", "error")


# ---------------------------------------------------------------------------
# Table access helpers (SQL snippets over the ``fitted`` column)


TABLE_IDS = ("scoring", "game_info", "team_stats", "home_drives", "vis_drives",
             "home_starters", "vis_starters")


def _cells(table_id: str) -> str:
    """The staged column holding the named rows of one table (null if absent)."""
    return f"_t_{table_id}"


def prepare(fitted: DataFrame) -> DataFrame:
    """Stages the rows of each used table, the team-stat values and the
    numbered starters as columns, so later expressions read them once."""
    if "_t_scoring" in fitted.columns:
        return fitted
    staged = fitted.withColumns({
        f"_t_{t}": F.expr(f"get(filter(fitted, t -> t.table_id = '{t}'), 0).cells") for t in TABLE_IDS
    })
    staged = staged.withColumn("_stat_rows", F.expr(_STAT_ROWS_EXPR))
    staged = staged.withColumns({
        _stat_value(label, side): _last_valid(label, cell, pattern)
        for label, (pattern, _) in STAT_LABELS.items() for side, cell in SIDES.items()
    })
    for side in ("home", "vis"):
        staged = staged.withColumn(f"_st_{side}", F.expr(_starter_rows_expr(side)))
    for side in ("home", "vis"):
        staged = staged.withColumn(f"_slots_{side}", F.expr(_numbered_expr(side)))
    staged = staged.withColumn("_slots", F.expr("concat(_slots_home, _slots_vis)"))
    return staged


def has_valid(table_id: str):
    return F.array_contains("fitted_ids", table_id)


def _info_value(label: str):
    """Column_1 of the first game_info row whose label is ``label``."""
    return F.expr(f"get(filter({_cells('game_info')}, r -> r['onecell'] = '{label}'), 0)['Column_1']")


# ---------------------------------------------------------------------------
# Game info and betting lines


def game_info_cols():
    roof = F.nullif(F.lower(F.trim(_info_value("Roof"))), F.lit(""))
    surface = F.nullif(F.lower(F.trim(_info_value("Surface"))), F.lit(""))
    attendance = parse_int(F.regexp_replace(_info_value("Attendance"), ",", ""))
    return {"roof": roof, "surface": surface, "attendance": attendance}


def betting_cols():
    line = _info_value("Vegas Line")
    tokens = F.split(F.trim(line), " ")
    last = F.get(tokens, F.size(tokens) - 1)
    spread = parse_number(last)
    favored = F.when(
        spread.isNotNull(),
        F.array_join(F.slice(tokens, 1, F.greatest(F.size(tokens) - 1, F.lit(0))), " "),
    )
    total_text = F.get(F.split(F.trim(_info_value("Over/Under")), r"\s+"), 0)
    return {"favored_team": favored, "spread": spread, "vegas_total": parse_number(total_text)}


def game_info(fitted: DataFrame) -> DataFrame:
    """Roof, surface and attendance of every page with a game-info table."""
    fitted = prepare(fitted)
    cols = game_info_cols()
    return fitted.where(has_valid("game_info")).select("page_url", *[v.alias(k) for k, v in cols.items()])


def betting_lines(fitted: DataFrame) -> DataFrame:
    """Favourite, spread and points total of every page with a game-info table."""
    fitted = prepare(fitted)
    cols = betting_cols()
    return fitted.where(has_valid("game_info")).select("page_url", *[v.alias(k) for k, v in cols.items()])


# ---------------------------------------------------------------------------
# Team stats

_N = r"(-?[0-9]+)"
# label -> (value pattern, measures in capture-group order)
STAT_LABELS = {
    "Third Down Conv.": (rf"^\s*{_N}-{_N}\s*$", ["third_down_converted", "third_down_attempts"]),
    "Fourth Down Conv.": (rf"^\s*{_N}-{_N}\s*$", ["fourth_down_converted", "fourth_down_attempts"]),
    "Penalties-Yards": (rf"^\s*{_N}-{_N}\s*$", ["penalties", "penalties_yds"]),
    "Turnovers": (r"^\s*([+-]?[0-9]+)\s*$", ["turnovers"]),
    "Sacked-Yards": (rf"^\s*{_N}-{_N}\s*$", ["sacked", "sacked_yds"]),
    "Total Yards": (r"^\s*([+-]?[0-9]+)\s*$", ["total_yds"]),
    "Fumbles-Lost": (rf"^\s*{_N}-{_N}\s*$", ["fumbles", "fumbles_lost"]),
    "Rush-Yds-TDs": (rf"^\s*{_N}-{_N}-{_N}(-.*)?$", ["rush_attempts", "rush_yards", "rush_tds"]),
    "Cmp-Att-Yd-TD-INT": (
        rf"^\s*{_N}-{_N}-{_N}-{_N}-{_N}(-.*)?$",
        ["pass_completions", "pass_attempts", "pass_yards", "pass_tds", "pass_ints"],
    ),
}
POSSESSION_LABEL = "Time of Possession"
_CLOCK = r"^\s*([0-9]+):([0-9]+)\s*$"
SIDES = {"home": "home_stat", "away": "vis_stat"}

# Rows of the team-stats table with a label and both values non-empty.
_STAT_ROWS_EXPR = (
    "filter(_t_team_stats, r -> coalesce(r['stat'], '') <> '' "
    "and coalesce(r['vis_stat'], '') <> '' and coalesce(r['home_stat'], '') <> '')"
)
_STAT_ROWS = "_stat_rows"


def _last_valid(label: str, cell: str, pattern: str):
    """The value of ``cell`` in the last row of ``label`` whose value is valid."""
    pat = pattern.replace("\\", "\\\\")
    return F.expr(
        f"get(reverse(filter({_STAT_ROWS}, r -> r['stat'] = '{label}' and r['{cell}'] rlike '{pat}')), 0)['{cell}']"
    )


def _stat_value(label: str, side: str) -> str:
    """The staged column with a side's value of one label."""
    return f"_v_{side}_{STAT_LABELS[label][1][0]}"


def team_stat_cols():
    cols = {}
    for label, (pattern, measures) in STAT_LABELS.items():
        for side in SIDES:
            value = F.col(_stat_value(label, side))
            for i, measure in enumerate(measures, start=1):
                cols[f"{side}_{measure}"] = F.regexp_extract(value, pattern, i).try_cast("int")
    # Possession: the last row where both clocks read MM:SS and the total is positive.
    pat = _CLOCK.replace("\\", "\\\\")
    secs = (
        "(try_cast(regexp_extract(r['{c}'], '{p}', 1) as bigint) * 60 + "
        "try_cast(regexp_extract(r['{c}'], '{p}', 2) as bigint))"
    )
    home_s = secs.format(c="home_stat", p=pat)
    away_s = secs.format(c="vis_stat", p=pat)
    row = F.expr(
        f"get(reverse(filter({_STAT_ROWS}, r -> r['stat'] = '{POSSESSION_LABEL}' "
        f"and r['home_stat'] rlike '{pat}' and r['vis_stat'] rlike '{pat}' "
        f"and {home_s} + {away_s} > 0)), 0)"
    )
    def clock(c, i):
        return F.regexp_extract(row[c], _CLOCK, i).try_cast("bigint")

    home_sec = clock("home_stat", 1) * 60 + clock("home_stat", 2)
    away_sec = clock("vis_stat", 1) * 60 + clock("vis_stat", 2)
    total = home_sec + away_sec
    cols["home_possession_pct"] = round_half_even_exact(home_sec / total, 2)
    cols["away_possession_pct"] = round_half_even_exact(away_sec / total, 2)
    return cols


def team_stat_names():
    names = []
    for side in ("home", "away"):
        names.append(f"{side}_possession_pct")
        names.extend(f"{side}_{m}" for m in TEAM_MEASURES)
    return names


def team_stats(fitted: DataFrame) -> DataFrame:
    """The 21 team measures of both sides, one wide row per page with a team-stats table."""
    fitted = prepare(fitted)
    cols = team_stat_cols()
    return fitted.where(has_valid("team_stats")).select(
        "page_url", *[cols[n].alias(n) for n in team_stat_names()]
    )


def possession_share(fitted: DataFrame) -> DataFrame:
    """Each side's share of possession time, rounded to two places."""
    fitted = prepare(fitted)
    cols = team_stat_cols()
    return fitted.where(has_valid("team_stats")).select(
        "page_url",
        cols["home_possession_pct"].alias("home_possession_pct"),
        cols["away_possession_pct"].alias("away_possession_pct"),
    )


def stat_values(fitted: DataFrame) -> DataFrame:
    """Long form of the team measures: page_url, side, measure, value.

    A row exists for every measure of every label present on the page; a
    value that does not parse is null for its own side only.
    """
    fitted = prepare(fitted)
    cols = team_stat_cols()
    present = F.expr(f"array_distinct(transform({_STAT_ROWS}, r -> r['stat']))")
    entries = []
    for label, (_, measures) in STAT_LABELS.items():
        for side in SIDES:
            for measure in measures:
                entries.append(F.struct(
                    F.lit(label).alias("label"), F.lit(side).alias("side"),
                    F.lit(measure).alias("measure"), cols[f"{side}_{measure}"].alias("value"),
                ))
    return (
        fitted.where(has_valid("team_stats"))
        .select("page_url", present.alias("present"), F.explode(F.array(*entries)).alias("e"))
        .where(F.array_contains("present", F.col("e.label")))
        .select("page_url", "e.side", "e.measure", F.col("e.value").cast("int").alias("value"))
    )


# ---------------------------------------------------------------------------
# Scores, drives, starters


def score_cols():
    last = F.expr(f"get({_cells('scoring')}, size({_cells('scoring')}) - 1)")
    return {
        "home_score": parse_int(last["home_team_score"]),
        "away_score": parse_int(last["vis_team_score"]),
    }


def final_scores(fitted: DataFrame) -> DataFrame:
    """Scores from the last row of the scoring table."""
    fitted = prepare(fitted)
    cols = score_cols()
    return fitted.where(has_valid("scoring")).select("page_url", *[v.alias(k) for k, v in cols.items()])


DRIVE_EVENTS = {"punts": "Punt", "field_goals": "Field Goal", "touchdowns": "Touchdown"}


def drive_cols():
    cols = {}
    for side, table in (("home", "home_drives"), ("vis", "vis_drives")):
        d = _cells(table)
        ok = F.expr(
            f"{d} is not null and forall({d}, r -> coalesce(r['play_count_tip'] rlike '^\\\\s*[+-]?[0-9]+\\\\s*$', false))"
        )
        values = {
            "drives": F.expr(f"size({d})"),
            "total_plays": F.expr(
                f"aggregate({d}, 0L, (acc, r) -> acc + coalesce(try_cast(trim(r['play_count_tip']) as bigint), 0L))"
            ).cast("int"),
        }
        for name, event in DRIVE_EVENTS.items():
            values[name] = F.expr(f"size(filter({d}, r -> r['end_event'] = '{event}'))")
        for name in DRIVE_MEASURES:
            cols[f"{side}_{name}"] = F.when(ok, values[name]).otherwise(F.lit(0)).cast("int")
    return cols


def drive_summary(fitted: DataFrame) -> DataFrame:
    """Drive counts per side for every page with a valid table (0 when absent)."""
    fitted = prepare(fitted)
    cols = drive_cols()
    return fitted.where(F.size("fitted_ids") > 0).select("page_url", *[v.alias(k) for k, v in cols.items()])


OL_POSITIONS = ("OL", "T", "OT", "G", "OG", "C")


def _starter_rows_expr(side: str) -> str:
    return (
        f"filter(transform(coalesce(_t_{side}_starters, array()), r -> struct("
        "upper(trim(r['pos'])) as pos, trim(r['player']) as player)), "
        "x -> x.pos is not null and x.player is not null)"
    )


def _numbered_expr(side: str) -> str:
    """Slots of one side: offensive linemen share the counter ol1, ol2, ...;
    any other position is bare on first use and numbered from its second."""
    ol = ", ".join(f"'{p}'" for p in OL_POSITIONS)
    rows = f"_st_{side}"
    grp_x = f"if(x.pos in ({ol}), 'OL', x.pos)"
    grp_y = f"if(y.pos in ({ol}), 'OL', y.pos)"
    count = f"size(filter(slice({rows}, 1, i + 1), y -> {grp_y} = {grp_x}))"
    label = (
        f"if({grp_x} = 'OL', concat('ol', cast({count} as string)), "
        f"if({count} = 1, lower(x.pos), concat(lower(x.pos), cast({count} as string))))"
    )
    return f"transform({rows}, (x, i) -> struct(concat('{side}_', {label}) as slot, x.player as player))"


def starter_entries():
    """Array of (slot, player) per page, both sides, in row order; a slot seen
    twice keeps its last player."""
    return F.expr(
        "filter(_slots, (e, i) -> not exists(slice(_slots, i + 2, size(_slots)), o -> o.slot = e.slot))"
    )


def starter_slots(fitted: DataFrame) -> DataFrame:
    """One row per page and numbered starter slot."""
    fitted = prepare(fitted)
    return (
        fitted.select("page_url", F.explode(starter_entries()).alias("e"))
        .select("page_url", "e.slot", "e.player")
    )


# ---------------------------------------------------------------------------
# The merged record


def record_columns():
    """Ordered record columns (without page_url) and their expressions."""
    cols = {}
    cols.update(score_cols())
    gi = game_info_cols()
    bl = betting_cols()
    cols.update({
        "roof": gi["roof"], "surface": gi["surface"],
        "spread": bl["spread"], "favored_team": bl["favored_team"],
        "vegas_total": bl["vegas_total"], "attendance": gi["attendance"],
    })
    cols.update({k: v for k, v in zip(team_stat_names(), [team_stat_cols()[n] for n in team_stat_names()])})
    cols.update(drive_cols())
    cols["starters"] = F.map_from_entries(starter_entries())
    return cols


def game_records(fitted: DataFrame) -> DataFrame:
    """One merged record per page with at least one valid table.

    A part whose table is missing leaves its columns null (drive counts 0).
    """
    return page_records(fitted.where(F.size("fitted_ids") > 0)).drop("valid")


def page_records(fitted: DataFrame, *carry: str) -> DataFrame:
    """The record of every page, the ``carry`` columns, and whether the page has a ``valid`` table."""
    fitted = prepare(fitted)
    has = {
        "scoring": has_valid("scoring"), "game_info": has_valid("game_info"), "team_stats": has_valid("team_stats"),
    }
    cols = record_columns()
    out = []
    for name, expr in cols.items():
        if name in ("home_score", "away_score"):
            expr = F.when(has["scoring"], expr)
        elif name in ("roof", "surface", "spread", "favored_team", "vegas_total", "attendance"):
            expr = F.when(has["game_info"], expr)
        out.append(expr.alias(name))
    return fitted.select("page_url", *out, *carry, (F.size("fitted_ids") > 0).alias("valid"))
