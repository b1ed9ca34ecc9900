"""Reports over several loaded tables, on small rows worked out by hand."""

from gridline.plans import dominance, race_reports


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_championship_progress_carries_drivers_through_missed_rounds(spark):
    results = spark.createDataFrame(
        [(1, 2020, "A", "x", 10.0, 1), (1, 2020, "B", None, 6.0, 2), (3, 2020, "B", None, 10.0, 1),
         (4, 2020, "C", "x", None, None), (9, 2020, "C", "x", 5.0, 1), (1, None, "D", "x", 9.0, 1)],
        "race_id INT, race_year INT, driver_name STRING, driver_nationality STRING, points FLOAT, position INT")
    races = spark.createDataFrame([(1, 1), (3, 2), (4, 2), (9, None)], "race_id INT, round INT")
    assert rows(race_reports.championship_progress(results, races), "round", "rank") == [
        (2020, 1, "A", "x", 10.0, 1, 1, 0.0), (2020, 1, "B", None, 6.0, 0, 2, 4.0),
        (2020, 2, "B", None, 16.0, 1, 1, 0.0), (2020, 2, "A", "x", 10.0, 1, 2, 6.0), (2020, 2, "C", "x", 0.0, 0, 3, 16.0)]


def test_stints_split_at_pit_stops(spark):
    laps = spark.createDataFrame(
        [(1, 5, lap, ms) for lap, ms in ((1, 100), (2, 110), (2, 110), (3, None), (4, 90), (6, 95))] + [(1, None, 1, 7)],
        "race_id INT, driver_id INT, lap INT, milliseconds INT")
    stops = spark.createDataFrame([(1, 5, 2), (1, 5, 2), (1, 5, 4), (1, 5, 5), (2, 5, 1)], "race_id INT, driver_id INT, lap INT")
    assert rows(race_reports.stint_pace(laps, stops), "stint") == [
        (1, 5, 1, 1, 2, 2, 105.0, 10.0), (1, 5, 2, 3, 4, 2, 90.0, None), (1, 5, 3, 6, 6, 1, 95.0, None)]


def test_contradictions_between_feeds(spark):
    results = spark.createDataFrame([(1, 1, 3), (1, 2, 2), (1, 3, None), (2, 1, 5), (1, None, 4)],
                                    "race_id INT, driver_id INT, laps INT")
    laps = spark.createDataFrame([(1, 1, 1), (1, 1, 2), (1, 1, 2), (1, 1, 3), (1, 4, 1), (1, 3, 1)],
                                 "race_id INT, driver_id INT, lap INT")
    stops = spark.createDataFrame([(1, 1, 4), (2, 1, 5), (2, 6, 1)], "race_id INT, driver_id INT, lap INT")
    assert rows(race_reports.reconcile_race_feeds(results, laps, stops), "race_id", "driver_id") == [
        (1, 1, "late_stop", 3, 4), (1, 2, "lap_count", 2, 0), (1, 4, "no_result", 1, 0), (2, 6, "no_result", 1, 0)]


def test_dominance_reports_count_shared_seasons_in_both_eras(spark):
    finishes = spark.createDataFrame(
        [(2011, "A", "T", 10), (2011, "A", "T", 8), (2020, "B", "T", 9), (2020, "B", "U", 9), (1990, None, "U", 1),
         (None, None, "U", 3)], "race_year INT, driver_name STRING, team_name STRING, calculated_points INT")
    got = dominance.dominance_reports(finishes, 2, 3).select("kind", "period", "name", "total_races", "total_points", "avg_points", "rank")
    assert rows(got, "kind", "period", "rank", "name") == [
        ("driver", "2001-2011", "A", 2, 18, 9.0, 1), ("driver", "2011-2020", "A", 2, 18, 9.0, 1),
        ("driver", "2011-2020", "B", 2, 18, 9.0, 1), ("driver", "all", "A", 2, 18, 9.0, 1), ("driver", "all", "B", 2, 18, 9.0, 1),
        ("driver", "all", None, 2, 4, 2.0, 3), ("team", "2011-2020", "T", 3, 27, 9.0, 1), ("team", "all", "T", 3, 27, 9.0, 1),
        ("team", "all", "U", 3, 13, 13 / 3, 2)]
