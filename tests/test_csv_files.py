"""CSV interchange: schedule files and game files with differing columns."""

from __future__ import annotations

import datetime
import os
import tempfile

from matchup_analytics.plans import features
from matchup_analytics.sources.csv_files import read_games_csv, read_schedule_csv

from .conftest import assert_same_rows


def test_schedule_csv_keeps_rows_with_named_weeks(spark):
    folder = tempfile.mkdtemp(prefix="sched-csv-")
    path = os.path.join(folder, "schedule.csv")
    with open(path, "w") as f:
        # made-up fixtures for the test
        f.write("season,week,date,time,away_team,home_team,game_url\n")
        f.write("2021,1,2021-09-12,1:00PM,Alpha Comets,Beta Club,u1\n")
        f.write("2021,WildCard,2022-01-15,4:30PM,Beta Club,Alpha Comets,u2\n")
    rows = sorted(read_schedule_csv(spark, path).collect(), key=lambda r: r.game_url)
    assert [(r.season, r.week_label, r.week, r.date) for r in rows] == [
        (2021, "1", 1, datetime.date(2021, 9, 12)), (2021, "WildCard", None, datetime.date(2022, 1, 15))]


def test_game_files_with_different_columns_union_by_name(spark):
    root = tempfile.mkdtemp(prefix="games-csv-")
    for season, header, line in (
        (2019, "game_url,home_score,home_qb", "u1,21,Ann"),
        (2020, "home_score,game_url,home_wr2,away_score", "N/A,u2,Bo,7"),
    ):
        os.makedirs(os.path.join(root, f"season={season}"))
        with open(os.path.join(root, f"season={season}", "part.csv"), "w") as f:
            f.write(header + "\n" + line + "\n")
    rows = {r.game_url: r.asDict() for r in read_games_csv(spark, root).collect()}
    assert rows["u1"] == {"game_url": "u1", "home_score": "21", "home_qb": "Ann", "home_wr2": None,
                          "away_score": None, "season": 2019}
    assert rows["u2"]["home_score"] is None and rows["u2"]["home_wr2"] == "Bo" and rows["u2"]["season"] == 2020


def test_game_log_round_trip_is_exact(spark, sf_dir):
    original = features.read_game_log(spark, sf_dir).toPandas()
    back = features.game_log_csv_roundtrip(spark, sf_dir).toPandas()
    assert_same_rows(back, original, tol=1e-12)
