"""Box-score and schedule pages built here, extracted, and checked field by field.

All pages, clubs and players below are made up for the tests.
"""

from __future__ import annotations

import datetime

import pytest

from matchup_analytics.operators import box_scores
from matchup_analytics.operators.html_tables import extract_tables, parse_pages
from matchup_analytics.operators.schedule import combine_schedules, schedule_rows, select_schedule, with_game_urls

BASE = "https://www.gridstats.test"


def cell(tag, stat, text, value=None):
    attrs = f' data-stat="{stat}"' if stat else ""
    if value is not None:
        attrs += f' data-value="{value}"'
    return f"<{tag}{attrs}>{text}</{tag}>"


def table(table_id, headers, rows, row_classes=None):
    head = "".join(cell("th", h, h.title()) for h in headers)
    body = []
    for i, row in enumerate(rows):
        klass = (row_classes or {}).get(i)
        attr = f' class="{klass}"' if klass else ""
        cells = "".join(cell("th" if j == 0 else "td", headers[j] if j < len(headers) else None, v)
                        for j, v in enumerate(row))
        body.append(f"<tr{attr}>{cells}</tr>")
    tid = f' id="{table_id}"' if table_id else ""
    return f"<table{tid}><thead><tr>{head}</tr></thead><tbody>{''.join(body)}</tbody></table>"


def info_table(pairs):
    rows = "".join(f'<tr><th data-stat="info">{k}</th><td data-stat="stat">{v}</td></tr>' for k, v in pairs)
    return ('<table id="game_info"><thead><tr><th data-stat="onecell" colspan="2">Game Info</th></tr></thead>'
            f"<tbody>{rows}</tbody></table>")


def stats_table(rows):
    return table("team_stats", ["stat", "vis_stat", "home_stat"], rows)


def page(*tables):
    return "<html><body>" + "".join(f"<div>{t}</div>" for t in tables) + "</body></html>"


def fitted(spark, pages):
    df = spark.createDataFrame(
        [(url, i, html) for i, (url, html) in enumerate(pages.items())], "page_url string, fetch_id bigint, html string")
    return box_scores.fit_tables(parse_pages(df))


# ---------------------------------------------------------------------------
# Table extraction (no Spark)


def test_table_ids_headers_and_rows():
    html = (
        "<table><thead><tr><th>First</th><th data-stat='b'>Ignored text</th><th> </th>"
        "<td data-stat='d'>x</td><td>not a header</td></tr></thead>"
        "<tbody><tr><td>1</td><td data-value='2.5'>two</td><td> &amp; three </td><td></td></tr>"
        "<tr class='thead'><td>Week</td></tr><tr class='row hidden'><td>hidden</td></tr>"
        "<tr><td> </td><td></td></tr></tbody></table>"
        "<table id='empty'><thead><tr><th>a</th></tr></thead><tbody></tbody></table>"
    )
    n, tables = extract_tables(html)
    assert n == 2
    assert [t["table_id"] for t in tables] == ["Table_0"]
    t = tables[0]
    assert t["headers"] == ["First", "b", "Column_2", "d"]
    assert t["rows"] == [["1", "2.5", "& three", ""]]


def test_later_table_with_same_id_replaces_earlier():
    html = table("scoring", ["a"], [["1"]]) + table("other", ["b"], [["x"]]) + table("scoring", ["a"], [["2"]])
    _, tables = extract_tables(html)
    by_id = {t["table_id"]: t["rows"] for t in tables}
    assert by_id == {"scoring": [["2"]], "other": [["x"]]}


def test_text_mode_keeps_hidden_rows_and_reads_links():
    html = ("<table id='games'><thead><tr><th>Week</th></tr></thead><tbody>"
            "<tr class='hidden'><th>1</th><td><a href='/x'>Alpha Club</a> (note)</td><td data-value='9'>7</td></tr>"
            "</tbody></table>")
    _, tables = extract_tables(html, mode="text")
    assert tables[0]["rows"] == [["1", "Alpha Club (note)", "7"]]
    assert tables[0]["links"] == [[None, "Alpha Club", None]]


def test_broken_markup_is_read_leniently():
    html = "<table id='t'><thead><tr><th>a<th>b</thead><tbody><tr><td>1<br><td>2</tbody></table>"
    _, tables = extract_tables(html)
    assert tables[0]["headers"] == ["a", "b"]
    assert tables[0]["rows"] == [["1", "2"]]


# ---------------------------------------------------------------------------
# Fitting headers to rows (Spark)


def test_wanted_tables_read_alike_whatever_surrounds_them():
    # Deliberately broken markup, made up for the test, around and inside one wanted table.
    wanted = table("scoring", ["quarter", "home_team_score"], [["1", "3"], ["2", "10 &amp; up"]])
    other = table("plays", ["detail"], [["<a href='/x'>run</a> for 5"], ["pass <b>deep"]])
    bits = ["", other, "<table id='open'><tr><td>", "</table>", "<!-- <table> ", "-->", "<script>'<table>'</script>", "<td a=\"<table>\">",
            "<td / x>", "text < 5 & more", "<textarea>", "<tr/>", other.replace("</td>", ""), table(None, ["a"], [["b"]])]
    cut = wanted.index("<td")
    for before in bits:
        for inside in bits:
            for after in bits:
                html = other + before + wanted[:cut] + inside + wanted[cut:] + after + other
                count, tables = extract_tables(html)
                expected = [t for t in tables if t["table_id"] == "scoring"]
                assert extract_tables(html, wanted={"scoring"}) == (count, expected), html


def test_page_rows_fit_headers_to_width(spark):
    pages = {
        "p1": page(
            table("wide_headers", ["a", "b", "c"], [["1", "2"], ["3"]]),
            table("dup", ["x", "x", "y", "x"], [["1", "2", "3", "4"]]),
            "<table id='narrow'><thead><tr><th data-stat='a'>A</th></tr></thead>"
            "<tbody><tr><td>1</td><td>2</td></tr></tbody></table>",
            "<table id='too_long'><thead><tr><th data-stat='a'>A</th><th data-stat='b'>B</th></tr></thead>"
            "<tbody><tr><td>1</td><td>2</td></tr><tr><td>1</td><td>2</td><td>3</td></tr></tbody></table>",
        )
    }
    rows = {(r.table_id, r.row_idx): dict(r.cells) for r in box_scores.page_rows(fitted(spark, pages)).collect()}
    assert rows[("wide_headers", 0)] == {"a": "1", "b": "2"}
    assert rows[("wide_headers", 1)] == {"a": "3", "b": None}
    assert rows[("dup", 0)] == {"x": "1", "x_2": "2", "y": "3", "x_3": "4"}
    assert rows[("narrow", 0)] == {"a": "1", "Column_1": "2"}
    assert not [k for k in rows if k[0] == "too_long"]


# ---------------------------------------------------------------------------
# Game parts


@pytest.fixture(scope="module")
def game_page():
    return page(
        table("scoring", ["quarter", "team", "vis_team_score", "home_team_score"],
              [["1", "A", "3", "0"], ["2", "B", "3", "7"], ["4", "A", "10", "7"]]),
        info_table([
            ("Won Toss", "Alpha"), ("Roof", "  OutDoors "), ("Surface", "Grass "), ("Attendance", "61,234"),
            ("Vegas Line", "Stone Creek Alpha -3.5"), ("Over/Under", "44.5 (over)"), ("Roof", "dome"),
        ]),
        stats_table([
            ["First Downs", "20", "18"],
            ["Rush-Yds-TDs", "30-120-1", "25-98-0"],
            ["Cmp-Att-Yd-TD-INT", "20-30-250-2-1-extra", "18-33-201-1-2"],
            ["Sacked-Yards", "3-20", "x-y"],
            ["Total Yards", "370", "N/A"],
            ["Fumbles-Lost", "2-1", "1-1"],
            ["Turnovers", "2", ""],   # skipped whole: one cell is empty
            ["Penalties-Yards", "5-45", "7-60"],
            ["Third Down Conv.", "5-12", "4-11"],
            ["Fourth Down Conv.", "1-2-3", "0-1"],
            ["Time of Possession", "32:42", "27:18"],
            ["Rush-Yds-TDs", "12--3-0", "26-99-1"],
        ]),
        table("home_starters", ["player", "pos"],
              [[" Jo Ann&#39;s ", "QB"], ["B", " lt "], ["C", "ot"], ["D", "C"], ["E", "wr"], ["F", "WR"], ["G", "g"]]),
        table("vis_starters", ["player", "pos"], [["V1", "qb"], ["V2", "WR"]]),
        table("home_drives", ["drive_num", "play_count_tip", "end_event"],
              [["1", "5", "Punt"], ["2", "8", "Touchdown"], ["3", "3", "Field Goal"], ["4", "2", "Punt "]]),  # cells are trimmed
        table("vis_drives", ["drive_num", "play_count_tip", "end_event"], [["1", "5", "Punt"], ["2", "", "Touchdown"]]),
    )


def test_game_info_and_lines(spark, game_page):
    f = fitted(spark, {"g": game_page, "pick": page(info_table([("Vegas Line", "Pick"), ("Over/Under", "N/A")]))})
    info = {r.page_url: r for r in box_scores.game_info(f).collect()}
    assert (info["g"].roof, info["g"].surface, info["g"].attendance) == ("outdoors", "grass", 61234)
    assert info["pick"].roof is None and info["pick"].attendance is None
    lines = {r.page_url: r for r in box_scores.betting_lines(f).collect()}
    assert (lines["g"].favored_team, lines["g"].spread, lines["g"].vegas_total) == ("Stone Creek Alpha", -3.5, 44.5)
    assert (lines["pick"].favored_team, lines["pick"].spread, lines["pick"].vegas_total) == (None, None, None)


def test_stat_values_per_side(spark, game_page):
    values = {(r.side, r.measure): r.value for r in box_scores.stat_values(fitted(spark, {"g": game_page})).collect()}
    # the later valid rushing row replaces the earlier one, negative yards accepted
    assert (values[("away", "rush_attempts")], values[("away", "rush_yards")], values[("away", "rush_tds")]) == (12, -3, 0)
    assert values[("home", "rush_yards")] == 99
    assert values[("away", "pass_ints")] == 1 and values[("home", "pass_ints")] == 2
    # a bad value nulls only its own side
    assert values[("away", "sacked")] == 3 and values[("home", "sacked")] is None
    assert values[("away", "total_yds")] == 370 and values[("home", "total_yds")] is None
    # pairs need exactly two parts; an empty cell skips the whole row
    assert values[("away", "fourth_down_converted")] is None and values[("home", "fourth_down_attempts")] == 1
    assert ("away", "turnovers") not in values and ("home", "turnovers") not in values
    assert ("away", "first_downs") not in values


def test_possession_share_rounds_exact_binary_value(spark):
    pages = {
        "a": page(stats_table([["Time of Possession", "30:18", "29:42"]])),   # 1818/3600 and 1782/3600
        "b": page(stats_table([["Time of Possession", "0:00", "0:00"]])),
        "c": page(stats_table([["Time of Possession", "30:00", "bad"]])),
    }
    got = {r.page_url: (r.home_possession_pct, r.away_possession_pct)
           for r in box_scores.possession_share(fitted(spark, pages)).collect()}
    assert got == {"a": (0.49, 0.51), "b": (None, None), "c": (None, None)}


def test_final_scores_drives_and_starters(spark, game_page):
    f = fitted(spark, {"g": game_page})
    score = box_scores.final_scores(f).first()
    assert (score.home_score, score.away_score) == (7, 10)
    d = box_scores.drive_summary(f).first().asDict()
    assert (d["home_drives"], d["home_total_plays"], d["home_punts"], d["home_field_goals"], d["home_touchdowns"]) == (4, 18, 2, 1, 1)
    assert (d["vis_drives"], d["vis_total_plays"], d["vis_punts"], d["vis_touchdowns"]) == (0, 0, 0, 0)
    slots = {r.slot: r.player for r in box_scores.starter_slots(f).collect()}
    assert slots == {
        "home_qb": "Jo Ann's", "home_lt": "B", "home_ol1": "C", "home_ol2": "D",
        "home_wr": "E", "home_wr2": "F", "home_ol3": "G", "vis_qb": "V1", "vis_wr": "V2",
    }


def test_game_records_merge_parts(spark, game_page):
    pages = {"g": game_page, "only_scores": page(table("scoring", ["vis_team_score", "home_team_score"], [["0", "3"]])),
             "no_valid": page(table("scoring", ["a"], [["1"], ["1", "2"]]))}
    records = {r.page_url: r.asDict() for r in box_scores.game_records(fitted(spark, pages)).collect()}
    assert set(records) == {"g", "only_scores"}
    g = records["g"]
    assert (g["home_score"], g["away_score"], g["roof"], g["spread"], g["home_pass_yards"]) == (7, 10, "outdoors", -3.5, 201)
    assert g["starters"]["home_qb"] == "Jo Ann's"
    o = records["only_scores"]
    assert (o["home_score"], o["roof"], o["home_total_yds"], o["home_drives"]) == (3, None, None, 0)


def test_records_read_only_their_tables_but_keep_pages_with_other_valid_tables(spark, game_page):
    bad_scoring = "<table id='scoring'><thead><tr><th data-stat='a'>A</th></tr></thead><tbody><tr><td>1</td></tr><tr><td>1</td><td>2</td></tr></tbody></table>"
    pages = {
        "g": game_page + table("pbp", ["quarter", "detail"], [["1", "kick"]]),
        "pbp_only": page(bad_scoring, table("pbp", ["quarter", "detail"], [["1", "kick"]])),
        "nothing_valid": page(bad_scoring),
    }
    df = spark.createDataFrame([(u, i, h) for i, (u, h) in enumerate(pages.items())],
                               "page_url string, fetch_id bigint, html string")
    cut = box_scores.fit_tables(parse_pages(df, only_tables=box_scores.TABLE_IDS))
    whole = box_scores.fit_tables(parse_pages(df))
    cols = ["page_url", "home_score", "away_score", "roof", "home_pass_yards", "home_drives", "vis_drives"]
    assert sorted(box_scores.game_records(cut).select(*cols).collect()) == \
        sorted(box_scores.game_records(whole).select(*cols).collect())
    assert {r.page_url for r in box_scores.game_records(cut).collect()} == {"g", "pbp_only"}
    tables_of_g = {r.table_id for r in box_scores.page_tables(parse_pages(df, only_tables=["scoring"])).collect() if r.page_url == "g"}
    assert tables_of_g == {"scoring"}


# ---------------------------------------------------------------------------
# Schedule pages


def season_page(rows):
    head = "<tr>" + "".join(f"<th>{h}</th>" for h in ["Week", "Day", "Date", "Time", "Winner", "", "Loser", "", "Pts", "Pts"]) + "</tr>"
    body = []
    for r in rows:
        klass, cells = r if isinstance(r, tuple) else (None, r)
        attr = f' class="{klass}"' if klass else ""
        body.append(f"<tr{attr}>" + "".join(f"<td>{c}</td>" for c in cells) + "</tr>")
    return f"<table id='games'><thead>{head}</thead><tbody>{''.join(body)}</tbody></table>"


def test_schedule_rows_and_keys(spark):
    link = "<a href='/teams/x'>{}</a>"
    html = season_page([
        ["1", "Sun", "2021-09-12", "1:00PM", link.format("Alpha Comets"), "@", link.format("Beta Rinka Club"), "boxscore", "21", "17"],
        ["1", "Sun", "2021-09-12", "4:00PM", link.format("Gamma Royal Torgejo") + " *", "", link.format("Delta Comets"), "boxscore", "30", "3"],
        ("thead", ["Week", "Day", "Date", "", "", "", "", "", "", ""]),
        ["Week", "Day", "Date", "", "", "", "", "", "", ""],
        ["2", "Mon", "2021-09-20", "8:15PM", "Unknown Club", " N ", "Alpha Comets", "boxscore", "10", "9"],
        ["", "", "Playoffs", "", "", "", "", "", "", ""],
        ["WildCard", "Sat", "2022-01-15", "4:30PM", "Alpha Comets", "", "Gamma Royal Torgejo", "boxscore", "24", "20"],
        ["short", "row"],
    ])
    pages = spark.createDataFrame([(f"{BASE}/leagues/x/2021/games.htm", 1, html)],
                                  "page_url string, fetch_id bigint, html string")
    codes = spark.createDataFrame([("Comets", "cmts"), ("Rinka Club", "rink"), ("Club", "club"),
                                   ("Royal Torgejo", "rytg"), ("Torgejo", "torg")], "nickname string, code string")
    rows = schedule_rows(pages)
    got = [(r.row_idx, r.season, r.week_label, r.date_text, r.away_team, r.home_team)
           for r in rows.orderBy("row_idx").collect()]
    assert got == [
        (0, 2021, "1", "2021-09-12", "Alpha Comets", "Beta Rinka Club"),
        (1, 2021, "1", "2021-09-12", "Delta Comets", "Gamma Royal Torgejo"),
        (3, 2021, "2", "2021-09-20", "Alpha Comets", "Unknown Club"),
        (4, 2021, "", "Playoffs", "", ""),
        (5, 2021, "WildCard", "2022-01-15", "Gamma Royal Torgejo", "Alpha Comets"),
    ]
    urls = {r.row_idx: r.game_url for r in with_game_urls(rows, codes).collect()}
    assert urls == {
        0: f"{BASE}/boxscores/202109120rink.htm",
        1: f"{BASE}/boxscores/202109120rytg.htm",
        3: f"{BASE}/boxscores/202109200club.htm",
        4: None,
        5: f"{BASE}/boxscores/202201150cmts.htm",
    }
    sched = combine_schedules(with_game_urls(rows, codes))
    weeks = {r.game_url[-8:-4]: (r.week_label, r.week, r.date) for r in sched.collect()}
    assert weeks["cmts"] == ("WildCard", None, datetime.date(2022, 1, 15))
    assert weeks["rink"] == ("1", 1, datetime.date(2021, 9, 12))
    assert len(weeks) == 4
    assert select_schedule(sched, 2021, 2021).count() == 4
    assert select_schedule(sched, 2021, 2021, 0, 1).count() == 2
    assert select_schedule(sched, 2021, 2021, 2, 0).count() == 1
