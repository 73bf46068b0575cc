"""Round trip: stored game rows rendered as box-score pages, extracted, and compared field by field.

The pages are generated here from the sf0.01 game log; missing values are
rendered as 'N/A' or left out, and the expected result of each rendering is
worked out independently of the extraction code.
"""

from __future__ import annotations

import html
import math

import pytest

from matchup_analytics.operators import box_scores
from matchup_analytics.operators.html_tables import parse_pages
from matchup_analytics.plans import inputs

PAIRS = {
    "Third Down Conv.": ["third_down_converted", "third_down_attempts"],
    "Fourth Down Conv.": ["fourth_down_converted", "fourth_down_attempts"],
    "Penalties-Yards": ["penalties", "penalties_yds"],
    "Sacked-Yards": ["sacked", "sacked_yds"],
    "Fumbles-Lost": ["fumbles", "fumbles_lost"],
    "Rush-Yds-TDs": ["rush_attempts", "rush_yards", "rush_tds"],
    "Cmp-Att-Yd-TD-INT": ["pass_completions", "pass_attempts", "pass_yards", "pass_tds", "pass_ints"],
    "Turnovers": ["turnovers"],
    "Total Yards": ["total_yds"],
}


def missing(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


def td(stat, value):
    return f'<td data-stat="{stat}">{html.escape(str(value))}</td>'


def tbl(table_id, headers, rows):
    head = "".join(f'<th data-stat="{h}">{h}</th>' for h in headers)
    body = "".join("<tr>" + "".join(td(h, v) for h, v in zip(headers, r)) + "</tr>" for r in rows)
    return f'<table id="{table_id}"><thead><tr>{head}</tr></thead><tbody>{body}</tbody></table>'


def render(g):
    """One page for a stored game row, and the record the page should give."""
    want = {}
    parts = []
    hs, as_ = g["home_score"], g["away_score"]
    parts.append(tbl("scoring", ["quarter", "vis_team_score", "home_team_score"],
                     [["1", 0, 0], ["4", "" if missing(as_) else as_, "" if missing(hs) else hs]]))
    want.update(home_score=None if missing(hs) else hs, away_score=None if missing(as_) else as_)

    info = [("Won Toss", "somebody")]
    for label, key in (("Roof", "roof"), ("Surface", "surface")):
        if not missing(g[key]):
            info.append((label, f"  {g[key].upper()} "))
        want[key] = None if missing(g[key]) or not g[key].strip() else g[key].strip().lower()
    if not missing(g["attendance"]):
        info.append(("Attendance", f"{g['attendance']:,}"))
    want["attendance"] = None if missing(g["attendance"]) else g["attendance"]
    if not missing(g["favored_team"]) and not missing(g["spread"]):
        info.append(("Vegas Line", f"{g['favored_team']} {g['spread']:g}"))
        want.update(favored_team=g["favored_team"], spread=float(f"{g['spread']:g}"))
    else:
        info.append(("Vegas Line", "Pick"))
        want.update(favored_team=None, spread=None)
    if not missing(g["vegas_total"]):
        info.append(("Over/Under", f"{g['vegas_total']:g} (over)"))
    want["vegas_total"] = None if missing(g["vegas_total"]) else float(f"{g['vegas_total']:g}")
    rows = "".join(f'<tr><th data-stat="info">{html.escape(k)}</th><td data-stat="stat">{html.escape(v)}</td></tr>'
                   for k, v in info)
    parts.append('<table id="game_info"><thead><tr><th data-stat="onecell" colspan="2">Game Info</th></tr></thead>'
                 f"<tbody>{rows}</tbody></table>")

    stat_rows = [["First Downs", "20", "18"]]
    for label, measures in PAIRS.items():
        cells = {}
        for side, prefix in (("away", "away"), ("home", "home")):
            vals = [g[f"{prefix}_{m}"] for m in measures]
            if any(missing(v) for v in vals):
                cells[side] = "N/A"
                for m in measures:
                    want[f"{side}_{m}"] = None
            else:
                cells[side] = "-".join(str(int(v)) for v in vals)
                for m, v in zip(measures, vals):
                    want[f"{side}_{m}"] = int(v)
        stat_rows.append([label, cells["away"], cells["home"]])
    hp, ap = g["home_possession_pct"], g["away_possession_pct"]
    if missing(hp) or missing(ap) or hp + ap <= 0:
        stat_rows.append(["Time of Possession", "N/A", "N/A"])
        want.update(home_possession_pct=None, away_possession_pct=None)
    else:
        home_s = int(round(hp * 3600))
        away_s = 3600 - home_s
        stat_rows.append(["Time of Possession", f"{away_s // 60}:{away_s % 60:02d}", f"{home_s // 60}:{home_s % 60:02d}"])
        want.update(home_possession_pct=round(home_s / 3600, 2), away_possession_pct=round(away_s / 3600, 2))
    parts.append(tbl("team_stats", ["stat", "vis_stat", "home_stat"], stat_rows))

    for side, table_id in (("home", "home_drives"), ("vis", "vis_drives")):
        d, t = g[f"{side}_drives"], g[f"{side}_total_plays"]
        ends = [("Punt", g[f"{side}_punts"]), ("Field Goal", g[f"{side}_field_goals"]), ("Touchdown", g[f"{side}_touchdowns"])]
        if missing(d) or missing(t) or d <= 0 or any(missing(c) for _, c in ends):
            want.update({f"{side}_{m}": 0 for m in ("drives", "total_plays", "punts", "field_goals", "touchdowns")})
            continue
        events = [e for e, c in ends for _ in range(int(c))][: int(d)]
        events += ["Downs"] * (int(d) - len(events))
        plays = [int(t) // int(d)] * int(d)
        plays[0] += int(t) - sum(plays)
        parts.append(tbl(table_id, ["drive_num", "play_count_tip", "end_event"],
                         [[i + 1, p, e] for i, (p, e) in enumerate(zip(plays, events))]))
        want.update({f"{side}_drives": int(d), f"{side}_total_plays": int(t),
                     f"{side}_punts": events.count("Punt"), f"{side}_field_goals": events.count("Field Goal"),
                     f"{side}_touchdowns": events.count("Touchdown")})
    return "<html><body>" + "".join(f"<div>{p}</div>" for p in parts) + "</body></html>", want


@pytest.fixture(scope="module")
def rendered(spark, sf_dir):
    games = [r.asDict() for r in inputs.game_log(spark, sf_dir).collect()]
    pages, wants = [], {}
    for i, g in enumerate(games):
        url = f"page-{i}"
        body, want = render(g)
        pages.append((url, i, body))
        wants[url] = want
    return pages, wants


def test_rendered_games_come_back_unchanged(spark, rendered):
    pages, wants = rendered
    df = spark.createDataFrame(pages, "page_url string, fetch_id bigint, html string")
    fitted = box_scores.fit_tables(parse_pages(df, only_tables=box_scores.TABLE_IDS))
    got = {r.page_url: r.asDict() for r in box_scores.game_records(fitted).collect()}
    assert set(got) == set(wants)
    bad = []
    for url, want in wants.items():
        for key, value in want.items():
            have = got[url][key]
            same = (have is None and value is None) or (
                have is not None and value is not None and (
                    math.isclose(have, value, abs_tol=1e-12) if isinstance(value, float) else have == value))
            if not same:
                bad.append((url, key, have, value))
    assert not bad, bad[:10]
