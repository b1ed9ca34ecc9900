"""A worked season: race 1 in the first delivery, race 2 in the second."""

import datetime as dt

import pytest

from gridline.operators import merge
from gridline.plans import dominance, presentation
from tests.util import rows_of

NOW = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
D1, D2 = "2021-03-21", "2021-03-28"
# (race, driver, team, position, points) of the worked example.
FINISHES = [
    (1, "A", "X", 1, 10.0), (1, "B", "X", 2, 6.0), (1, "C", "Y", 3, 4.5), (1, "F", "Z", 11, 0.0),
    (2, "E", "Z", 1, 12.5), (2, "D", "Y", 2, 4.5), (2, "B", "X", 3, 4.0), (2, "A", "X", None, 0.0),
]
DRIVERS = "ABCDEF"
TEAMS = "XYZ"


@pytest.fixture(scope="module")
def landing(spark):
    circuits = spark.createDataFrame(
        [(1, "c1", "Circuit", "Town", "Land", 0.0, 0.0, 10, "u", D1)],
        "circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, lat DOUBLE, "
        "lng DOUBLE, alt INT, url STRING, file_date STRING")
    races = spark.createDataFrame(
        [(1, 2021, 1, 1, "First GP", dt.date(2021, 3, 21), "14:00:00", "u", D1),
         (2, 2021, 2, 1, "Second GP", dt.date(2021, 3, 28), "14:00:00", "u", D2)],
        "raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date DATE, time STRING, "
        "url STRING, file_date STRING")
    drivers = spark.createDataFrame(
        [(i + 1, d.lower(), None, "\\N", (d, "Racer"), dt.date(1990, 1, 1), "N", "u", D1)
         for i, d in enumerate(DRIVERS)],
        "driverId BIGINT, driverRef STRING, number INT, code STRING, "
        "name STRUCT<forename: STRING, surname: STRING>, dob DATE, nationality STRING, url STRING, "
        "file_date STRING")
    teams = spark.createDataFrame([(i + 1, t.lower(), t, "N", "u", D1) for i, t in enumerate(TEAMS)],
                                  "constructorId BIGINT, constructorRef STRING, name STRING, "
                                  "nationality STRING, url STRING, file_date STRING")
    res = []
    for n, (race, d, t, pos, pts) in enumerate(FINISHES):
        res.append((n + 1, race, DRIVERS.index(d) + 1, TEAMS.index(t) + 1, None, 1, pos,
                    str(pos) if pos else "R", pts, 50, "\\N", None, None, None, "\\N", None, "1",
                    D1 if race == 1 else D2))
    results = spark.createDataFrame(
        res, "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, grid INT, "
             "position INT, positionText STRING, points FLOAT, laps INT, time STRING, milliseconds INT, "
             "fastestLap INT, rank INT, fastestLapTime STRING, fastestLapSpeed FLOAT, statusId STRING, "
             "file_date STRING")
    return {"circuits": circuits, "races": races, "drivers": drivers, "constructors": teams,
            "results": results}


def test_driver_standings(spark, landing):
    got = presentation.driver_standings(landing, None, "s", NOW).select(
        "driver_name", "total_points", "wins", "rank")
    assert rows_of(got) == rows_of(spark.createDataFrame(
        [("E Racer", 12.5, 1, 1), ("A Racer", 10.0, 1, 2), ("B Racer", 10.0, 0, 3),
         ("C Racer", 4.5, 0, 4), ("D Racer", 4.5, 0, 4), ("F Racer", 0.0, 0, 6)],
        "driver_name STRING, total_points DOUBLE, wins BIGINT, rank INT"))


def test_constructor_standings(spark, landing):
    got = presentation.constructor_standings(landing, None, "s", NOW).select("team", "total_points", "wins", "rank")
    assert rows_of(got) == rows_of(spark.createDataFrame(
        [("X", 20.0, 1, 1), ("Z", 12.5, 1, 2), ("Y", 9.0, 0, 3)],
        "team STRING, total_points DOUBLE, wins BIGINT, rank INT"))


def test_scored_finishes_and_dominance(spark, landing):
    calc = presentation.calculated_race_results(landing, None, "s", NOW)
    assert sorted((r["points"], r["calculated_points"]) for r in calc.collect()) == sorted(
        [(10, 10), (6, 9), (4, 8), (12, 10), (4, 9), (4, 8)])
    weighted = presentation.calculated_race_results_weighted(landing, None, "s", NOW)
    top = dominance.dominant_drivers(weighted, min_races=2).collect()
    assert [(r["driver_name"], r["total_races"], r["total_points"], r["avg_points"]) for r in top] == [
        ("B Racer", 2, 17, 8.5)]
    # The same measures from expanded rows.
    top2 = dominance.dominant_drivers(merge.expand(weighted), min_races=2).collect()
    assert [tuple(r) for r in top2] == [tuple(r) for r in top]


def test_ranked_ties_and_trend(spark):
    rows = spark.createDataFrame(
        [(2020, "T", "p", 10), (2020, "U", "q", 10), (2021, "T", "p", 9), (2021, "V", "r", 1)],
        "race_year INT, team_name STRING, driver_name STRING, calculated_points INT")
    ranked = dominance.ranked_teams(rows, min_races=1).collect()
    assert [(r["team_name"], r["team_rank"]) for r in ranked] == [("U", 1), ("T", 2), ("V", 3)]
    trend = dominance.top_team_trend(rows, n=2, min_races=1).collect()
    assert [(r["race_year"], r["team_name"]) for r in trend] == [(2020, "T"), (2020, "U"), (2021, "T")]
