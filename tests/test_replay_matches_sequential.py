"""The one-pass replays equal running the daily jobs one delivery at a time."""

import datetime as dt

import pytest

from gridline.plans import ingest, presentation
from gridline.sources import raw
from tests import sequential
from tests.util import assert_same

NOW = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
NAIVE_NOW = NOW.replace(tzinfo=None)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    return f"{data_dir}/{request.param}" if request.param != "odd" else data_dir.rstrip("/") + "/odd"


@pytest.mark.parametrize("feed", ["results", "lap_times", "pit_stops", "qualifying"])
def test_fact_load(spark, case, feed):
    land = raw.read_landing(spark, case, feed)
    got = ingest.fact_table(land, feed, None, "src", NOW)
    *_, (last, table) = sequential.fact_states(case, feed)
    cols = [c for c in got.columns if c not in ("data_source", "ingestion_date")]
    assert_same(got, table, cols)


@pytest.fixture(scope="module")
def expected(case):
    return sequential.presentation(case, NAIVE_NOW)


def test_presentation_tables(spark, case, expected):
    land = raw.read_all_landing(spark, case)
    assert_same(presentation.race_results(land, None, "src", NOW), expected["race_results"])
    assert_same(presentation.driver_standings(land, None, "src", NOW), expected["driver_standings"])
    assert_same(presentation.constructor_standings(land, None, "src", NOW), expected["constructor_standings"])
    assert_same(presentation.calculated_race_results(land, None, "src", NOW), expected["calculated_race_results"])


def _measures(rows, key):
    out = {}
    for r in rows:
        k = tuple(r[c] for c in key)
        n, s = out.get(k, (0, 0))
        out[k] = (n + 1, s + r["calculated_points"])
    return out


@pytest.mark.parametrize("min_races", [1, 3, 50])
def test_dominance_reports(spark, case, expected, min_races):
    from gridline.plans import dominance
    land = raw.read_all_landing(spark, case)
    calc = presentation.calculated_race_results_weighted(land, None, "src", NOW)
    rows = expected["calculated_race_results"]
    for entity in ("driver_name", "team_name"):
        m = {k[0]: v for k, v in _measures(rows, [entity]).items() if v[0] >= min_races}
        got = dominance.ranked(calc, entity, min_races, "r").collect()
        assert {r[entity]: (r["total_races"], r["total_points"]) for r in got} == m
        for r in got:
            assert r["r"] == 1 + sum(1 for n, s in m.values() if s / n > r["avg_points"] + 1e-12)
        avgs = [r["avg_points"] for r in got]
        assert avgs == sorted(avgs, reverse=True)
        era = [x for x in rows if x["race_year"] is not None and 2011 <= x["race_year"] <= 2020]
        me = {k[0]: v for k, v in _measures(era, [entity]).items() if v[0] >= min_races}
        got_era = dominance.dominant(calc, entity, min_races, 2011, 2020).collect()
        assert {r[entity]: (r["total_races"], r["total_points"]) for r in got_era} == me
        top = {name for name in m if name is not None and
               1 + sum(1 for n, s in m.values() if s / n > m[name][1] / m[name][0] + 1e-12) <= 3}
        trend = _measures([x for x in rows if x[entity] in top], ["race_year", entity])
        got_trend = dominance.trend(calc, entity, min_races, 3).collect()
        assert {(r["race_year"], r[entity]): (r["total_races"], r["total_points"]) for r in got_trend} == trend


def test_season_totals_and_winners(spark, case, expected):
    from gridline.plans import explore
    land = raw.read_all_landing(spark, case)
    rr = presentation.race_results(land, None, "src", NOW)
    want = {}
    for r in expected["race_results"]:
        k = (r["race_year"], r["driver_name"])
        pts, names = want.get(k, (None, set()))
        if r["points"] is not None:
            pts = (pts or 0.0) + float(r["points"])
        if r["race_name"] is not None:
            names = names | {r["race_name"]}
        want[k] = (pts, names)
    got = {(r["race_year"], r["driver_name"]): (r["total_points"], r["number_of_races"])
           for r in explore.driver_season_totals(rr).collect()}
    assert set(got) == set(want)
    for k, (pts, names) in want.items():
        assert got[k][1] == len(names)
        assert (got[k][0] is None and pts is None) or abs(got[k][0] - pts) < 1e-6
