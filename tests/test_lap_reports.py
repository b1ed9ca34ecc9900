"""Lap, pit-stop and qualifying reports against plain-Python answers on small rows."""

from gridline.plans import explore
from tests.util import rows_of

LAPS = [  # race, driver, lap, time, milliseconds
    (1, 10, 1, "1:31.000", 91000), (1, 10, 2, "1:30.000", 90000), (1, 10, 3, "1:30.000", 90000),
    (1, 11, 1, "1:30.000", 90000), (1, 11, 2, None, None), (1, 12, 1, "1:35.500", 95500),
    (2, 10, 1, "1:20.000", 80000), (2, 13, 1, None, None),
]


def test_fastest_laps(spark):
    df = spark.createDataFrame(LAPS, "race_id BIGINT, driver_id BIGINT, lap INT, time STRING, milliseconds INT")
    best = {}
    for race, drv, lap, t, ms in LAPS:
        if ms is None:
            continue
        cur = best.get((race, drv))
        if cur is None or (ms, lap) < (cur[2], cur[0]):
            best[(race, drv)] = (lap, t, ms)
    expected = []
    for (race, drv), (lap, t, ms) in best.items():
        rank = 1 + sum(1 for (r2, _), v in best.items() if r2 == race and v[2] < ms)
        expected.append((race, drv, lap, t, ms, rank))
    cols = ["race_id", "driver_id", "lap", "time", "milliseconds", "rank_in_race"]
    assert rows_of(explore.fastest_laps(df), cols) == rows_of(spark.createDataFrame(expected, ", ".join(
        f"{c} {t}" for c, t in zip(cols, ["BIGINT", "BIGINT", "INT", "STRING", "INT", "INT"]))))


def test_pit_stop_summary(spark):
    rows = [(1, 10, "1", 12, 22000), (1, 10, "2", 30, None), (1, 11, "1", 5, 21000), (1, 11, "1", 5, 21000)]
    df = spark.createDataFrame(rows, "race_id BIGINT, driver_id BIGINT, stop STRING, lap INT, milliseconds INT")
    got = {(r["race_id"], r["driver_id"]): tuple(r)[2:] for r in explore.pit_stop_summary(df).collect()}
    assert got == {(1, 10): (2, 22000, 12, 30), (1, 11): (1, 21000, 5, 5)}


def test_fastest_pit_stops(spark):
    rows = [(1, 10, "1", 12, "14:01", "22.000", 22000), (1, 10, "1", 12, "14:01", "22.000", 22000),
            (1, 11, "1", 13, "14:02", "22.000", 22000), (1, 11, "2", 40, "15:00", "12:30.100", 750100),
            (2, 10, "1", 5, "14:09", None, None)]
    df = spark.createDataFrame(rows, "race_id BIGINT, driver_id BIGINT, stop STRING, lap INT, time STRING, "
                                     "duration STRING, milliseconds INT")
    got = sorted((tuple(r) for r in explore.fastest_pit_stops(df).collect()), key=str)
    assert got == [(1, 10, "1", 12, 22000, 3, 1 / 3), (1, 11, "1", 13, 22000, 3, 1 / 3), (2, None, None, None, None, 1, 0.0)]


def test_repeated_qualifying_entry_counts_once(spark):
    rows = [(1, 1, 10, "1:30.000", None, None)] * 2 + [(2, 1, 11, "1:31.000", None, None)]
    df = spark.createDataFrame(rows, "qualify_id BIGINT, race_id BIGINT, driver_id BIGINT, q1 STRING, q2 STRING, q3 STRING")
    assert {r["qualify_id"]: r["rank_by_time"] for r in explore.qualifying_gap(df).collect()} == {1: 1, 2: 2}
    assert explore.qualifying_gap(df).count() == 2


def test_qualifying_gap(spark):
    # Session times as delivered: a placeholder, an empty string and text that is not a time.
    rows = [(1, 1, 10, "1:30.500", "1:29.900", "\\N"), (2, 1, 11, "1:31.000", "", "1:29.100"),
            (3, 1, 12, "\\N", "\\N", "\\N"), (4, 1, 13, "abc", "1:29.100", None), (5, 2, 10, "0:59.999", None, None)]
    df = spark.createDataFrame(rows, "qualify_id BIGINT, race_id BIGINT, driver_id BIGINT, q1 STRING, q2 STRING, q3 STRING")

    def ms(t):
        try:
            m, rest = t.split(":")
            s, f = rest.split(".")
            if len(s) != 2 or len(f) != 3:
                return None
            return int(m) * 60000 + int(s) * 1000 + int(f)
        except (AttributeError, ValueError):
            return None

    best = {r[0]: min([x for x in (ms(r[3]), ms(r[4]), ms(r[5])) if x is not None], default=None) for r in rows}
    race = {r[0]: r[1] for r in rows}
    out = {r["qualify_id"]: r for r in explore.qualifying_gap(df).collect()}
    for q, b in best.items():
        pole = min(v for k, v in best.items() if race[k] == race[q] and v is not None)
        assert out[q]["best_milliseconds"] == b
        assert out[q]["gap_milliseconds"] == (None if b is None else b - pole)
        faster = sum(1 for k, v in best.items() if race[k] == race[q] and v is not None and (b is None or v < b))
        assert out[q]["rank_by_time"] == faster + 1


def test_lap_position_changes(spark):
    # A repeated lap with two positions (the better one counts), a lap without a position,
    # and a driver with one lap.
    rows = [(1, 10, 1, 5), (1, 10, 2, 3), (1, 10, 3, 2), (1, 10, 3, 4), (1, 11, 1, 1), (1, 11, 2, None),
            (1, 11, 3, 6), (2, 10, 1, 7), (2, 12, None, 3)]
    df = spark.createDataFrame(rows, "race_id BIGINT, driver_id BIGINT, lap INT, position INT")
    expected = {}
    for race, drv, lap, pos in rows:
        if lap is None or pos is None:
            continue
        expected.setdefault((race, drv), []).append((lap, pos))
    want = {}
    for k, laps in expected.items():
        first = min(laps)
        last = max(laps, key=lambda x: (x[0], -x[1]))
        want[k] = (first[0], last[0], first[1], last[1], first[1] - last[1])
    got = {(r["race_id"], r["driver_id"]): (r["first_lap"], r["last_lap"], r["start_position"],
                                            r["end_position"], r["places_gained"])
           for r in explore.lap_position_changes(df).collect()}
    assert got == want
