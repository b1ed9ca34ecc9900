"""Driver ratings against a dense solution, and podium forecasts on made-up seasons."""

from random import Random

import numpy as np
import pytest

from gridline.plans import ratings
from gridline.plans.forecast import podium_forecast
from gridline.plans.ratings import car_adjusted_ratings
from gridline.tables import sinks

FINISHES = "driver_id INT, race_year INT, team_name STRING, calculated_points INT, _w LONG"


def dense(rows):
    """The same estimates from one matrix: an equation for each finish and one for each effect."""
    drivers = sorted({r[0] for r in rows})
    cars = sorted({r[1:3] for r in rows}, key=str)
    mean = sum(r[3] * r[4] for r in rows) / sum(r[4] for r in rows)
    a = np.zeros((len(rows), len(drivers) + len(cars)))
    for i, r in enumerate(rows):
        a[i, [drivers.index(r[0]), len(drivers) + cars.index(r[1:3])]] = 1
    w = np.array([r[4] for r in rows])
    effects = np.linalg.solve((a.T * w) @ a + np.eye(a.shape[1]), (a.T * w) @ (np.array([r[3] for r in rows]) - mean))
    return {d: mean + effects[i] for i, d in enumerate(drivers)}


def test_ratings_match_dense_solution(spark):
    random = Random(2)
    rows = [(d, y, random.choice(["A", "B", None, ""]), random.randrange(1, 11), random.choice([1, 1, 40]))
            for d in range(25) for y in (2000, 2001, None) if random.random() < 0.6 for _ in range(random.randrange(1, 9))]
    found = {r.driver_id: r for r in car_adjusted_ratings(spark.createDataFrame(rows, FINISHES)).collect()}
    expected = dense(rows)
    assert found.keys() == expected.keys()
    for driver, rating in expected.items():
        mine = [(r[3], r[4]) for r in rows if r[0] == driver]
        assert found[driver].rating == pytest.approx(rating, rel=1e-4)
        assert found[driver].finishes == sum(n for _, n in mine)
        assert found[driver].avg_points == pytest.approx(sum(p * n for p, n in mine) / found[driver].finishes)


def test_no_finishes_no_ratings(spark):
    assert car_adjusted_ratings(spark.createDataFrame([], FINISHES)).collect() == []


def seasons(spark, random, later_position=lambda p: p):
    """Made-up seasons in which the front of the grid and driver 0 do best."""
    results, races = [], []
    for race in range(90):
        races.append((race, 2010 + race // 10))
        order = sorted(range(10), key=lambda d: random.gauss(d, 3) - (4 if d == 0 else 0))
        for position, driver in enumerate(order, 1):
            position = position if race < 60 else later_position(position)
            results.append((race * 10 + driver, race, driver if driver != 9 else None, driver // 2, driver + 1, position))
    return (spark.createDataFrame(results, "result_id INT, race_id INT, driver_id INT, constructor_id INT, grid INT, position INT"),
            spark.createDataFrame(races, "race_id INT, race_year INT"))


def test_forecast_beats_base_rate_and_ignores_later_outcomes(spark):
    results, races = seasons(spark, Random(1))
    found = {r.result_id: r.probability for r in podium_forecast(results, races, 2016).collect()}
    outcome = {r.result_id: float(r.position <= 3) for r in results.where("race_id >= 60").collect()}
    assert found.keys() == outcome.keys() and all(0 <= p <= 1 for p in found.values())
    error = np.mean([(found[k] - outcome[k]) ** 2 for k in outcome])
    assert error < 0.9 * np.mean([(0.3 - v) ** 2 for v in outcome.values()])
    changed, _ = seasons(spark, Random(1), lambda p: None if p < 5 else 1)
    assert {r.result_id: r.probability for r in podium_forecast(changed, races, 2016).collect()} == found


def test_forecast_without_past_podiums(spark):
    results, races = seasons(spark, Random(1))
    assert {r.probability for r in podium_forecast(results, races, 2000).collect()} == {0.5}
    never = results.selectExpr("result_id", "race_id", "driver_id", "constructor_id", "grid", "CAST(NULL AS INT) position")
    assert {r.probability for r in podium_forecast(never, races, 2016).collect()} == {0.0}


def test_rating_steps_broadcast_nothing(spark, monkeypatch):
    plans = []

    def stage(df, label):
        if label == "driver_effects":
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return sinks.stage(df, label)

    monkeypatch.setattr(ratings, "stage", stage)
    finishes = spark.createDataFrame([(1, 2020, "a", 10, 1), (2, 2020, "a", 4, 1), (2, 2021, "b", 6, 1)], FINISHES)
    assert ratings.car_adjusted_ratings(finishes).count() == 2
    assert plans and not any("Broadcast" in plan for plan in plans)
