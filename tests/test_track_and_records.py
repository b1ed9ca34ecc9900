"""Lap-by-lap reports and driver comparisons against plain-Python answers on made-up rows."""

import datetime as dt
from itertools import groupby
from random import Random
from statistics import median

from gridline.operators import merge
from gridline.plans import  presentation, records
from gridline.tables import sinks

LAPS = "race_id BIGINT, driver_id BIGINT, lap INT, position INT, time STRING, milliseconds INT"
NOW = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def got(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_record_book_joins_streaks_across_seasons(spark):
    random = Random(6)
    races = [(race, 2000 + race // 4, race % 4) for race in range(24)]
    rows = [(race, year, name, None if name == "B" else "x", random.choice([1, 1, 1, 2, 5, None]), random.choice([1, 2, None]), 1.0, 1)
            for race, year, _ in races for name in "AABC" if random.random() < 0.8]
    results = spark.createDataFrame(rows, "race_id INT, race_year INT, driver_name STRING, driver_nationality STRING, "
                                          "position INT, grid INT, points FLOAT, _w LONG")
    standings = presentation.season_standings(results, ["driver_name", "driver_nationality"])
    champions = [r.driver_name for r in standings.where("rank = 1").collect()]
    expected = []
    for name in "ABC":
        starts = [[r for r in rows if r[0] == race and r[2] == name] for race, *_ in races]
        starts = [s for s in starts if s]
        won = [any(r[4] == 1 for r in s) for s in starts]
        expected.append((name, None if name == "B" else "x", len(starts), sum(won), sum(any((r[4] or 9) <= 3 for r in s) for s in starts),
                         sum(any(r[5] == 1 for r in s) for s in starts),
                         max(len(list(g)) * k for k, g in groupby(won)), champions.count(name)))
    found = records.driver_records(results, spark.createDataFrame(races, "race_id INT, race_year INT, round INT"), standings)
    assert got(found) == expected


def test_teammates_compared_where_both_took_part(spark):
    results = spark.createDataFrame(
        [(1, 7, 1, 3), (1, 7, 1, 3), (1, 7, 2, 5), (2, 7, 1, None), (2, 7, 2, 9), (3, 7, 1, None), (3, 7, 2, None), (4, 7, 1, 1),
         (4, 7, 2, 2), (1, 8, 3, 1), (1, None, 4, 1), (1, None, 5, 2), (1, 7, None, 2)],
        "race_id INT, constructor_id INT, driver_id INT, position INT")
    races = spark.createDataFrame([(1, 2020), (2, 2020), (3, 2020), (4, None)], "race_id INT, race_year INT")
    grid = spark.createDataFrame([(1, 1, 4), (1, 1, 9), (1, 2, 5), (2, 1, 2), (3, 1, 2), (3, 2, 2)],
                                 "race_id INT, driver_id INT, position INT")
    assert got(records.teammate_duels(results, races, grid)) == [(2020, 7, 1, 2, 3, 1, 1, 1, 0)]


def test_standings_changes_compare_successive_standings(spark):
    random = Random(8)
    rows = [(f"d{random.randrange(5)}", race, 2000 + race // 3 if race < 6 else None, name, None, random.choice([None, 5.0, 8.0]),
             random.choice([1, 2])) for race in range(8) for name in "ABC" for _ in range(2)]
    batches = spark.createDataFrame(rows, "file_date STRING, race_id INT, race_year INT, driver_name STRING, "
                                          "driver_nationality STRING, points FLOAT, position INT")
    history = sinks.stage(merge.replay_upserts(batches, ["driver_name", "race_id"]), "made_up_versions")
    expected, before = [], {}
    for date in sorted({r[0] for r in rows}):
        standings = presentation.season_standings(merge.state_at(history, date), records.DRIVER)
        after = {tuple(r)[:3]: tuple(r)[3:] for r in standings.collect()}
        for key in before.keys() | after.keys():
            old, new = before.get(key, (None,) * 3), after.get(key, (None,) * 3)
            if (key in before) != (key in after) or old != new:
                expected.append((date, *key, *(v for pair in zip(old, new) for v in pair)))
        before = after
    assert got(records.standings_changes(history)) == sorted(expected, key=repr)
