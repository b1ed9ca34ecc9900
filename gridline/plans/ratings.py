"""Telling a driver's share of a score from the car's.

A score is estimated as the overall mean plus an effect of the driver plus an effect of the car,
where a car is a team in a season. Drivers who changed cars tie all effects together, so they
are solved for at once: least squared errors plus the sum of squared effects.

The graph of drivers and cars is first reduced to one edge for each pair. Eliminating the cars
leaves one equation for each driver, which conjugate gradients solve. A step sends every
driver's value to the cars and back, as two joins with groupings, and only four sums reach the
Spark driver. The joins are told to merge sorted rows, since a broadcast in each of many steps
would pass all values through the Spark driver over and over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from gridline.operators.merge import W
from gridline.tables.sinks import stage

TOLERANCE = 1e-5


def car_adjusted_ratings(finishes: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """driver_id, finishes, avg_points and rating: the score to expect of the driver in an average car.

    ``finishes`` holds scored finishes as collapsed rows (``_w`` copies). ``tolerance`` is the share
    of the first residual at which the solver stops.
    """
    # Text keeps unknown teams and seasons apart from others and equal to each other.
    car = F.to_json(F.struct("race_year", "team_name")).alias("car")
    pairs = stage(finishes.where("calculated_points IS NOT NULL").groupBy("driver_id", car).agg(
        F.sum(W).alias("n"), F.sum(F.col("calculated_points") * F.col(W)).alias("points")), "driver_cars")
    count, points = pairs.agg(F.sum("n"), F.sum("points")).first()
    mean = points / count if count else 0.0
    cars = pairs.groupBy("car").agg(F.sum("n").alias("car_n"), F.sum("points").alias("car_points"))
    share = F.col("n") / (F.col("car_n") + 1)
    edges = stage(pairs.join(cars, "car").select(
        "driver_id", "car", "n", "points", share.alias("share"),
        (share * (F.col("car_points") - mean * F.col("car_n"))).alias("car_part")), "driver_car_edges")
    n, points = F.sum("n"), F.sum("points")
    residual = points - mean * n - F.sum("car_part")
    state = edges.groupBy("driver_id").agg(
        n.alias("finishes"), (points / n).alias("avg_points"), (n + 1 - F.sum(F.col("share") * F.col("n"))).alias("scale"),
        F.lit(0.0).alias("effect"), residual.alias("residual")).withColumn("step", F.col("residual") / F.col("scale"))
    first = None
    while True:
        state, sums = _with_product(edges, state)
        left = sums["rr"] or 0.0
        first = left if first is None else first
        if left <= tolerance ** 2 * first:
            break
        length = left / sums["pq"]
        turn = max(left - 2 * length * sums["rq"] + length ** 2 * sums["qq"], 0.0) / left
        residual = F.col("residual") - length * F.col("product")
        state = state.select("driver_id", "finishes", "avg_points", "scale",
                             (F.col("effect") + length * F.col("step")).alias("effect"), residual.alias("residual"),
                             (residual / F.col("scale") + turn * F.col("step")).alias("step"))
    return state.select("driver_id", "finishes", "avg_points", (mean + F.col("effect")).alias("rating"))


def _with_product(edges: DataFrame, state: DataFrame) -> tuple[DataFrame, dict]:
    """``state`` with the product of the equations and its ``step``, and the sums that the next step needs."""
    to_cars = edges.join(state.select("driver_id", "step").hint("merge"), "driver_id").groupBy("car").agg(
        F.sum(F.col("n") * F.col("step")).alias("sent"))
    back = edges.join(to_cars.hint("merge"), "car").groupBy("driver_id").agg(F.sum(F.col("share") * F.col("sent")).alias("back"))
    product = (F.col("finishes") + 1) * F.col("step") - F.col("back")
    sums = Observation()
    r, q, scale = F.col("residual"), F.col("product"), F.col("scale")
    found = state.join(back.hint("merge"), "driver_id").withColumn("product", product).drop("back").observe(
        sums, F.sum(r * r / scale).alias("rr"), F.sum(r * q / scale).alias("rq"), F.sum(q * q / scale).alias("qq"),
        F.sum(F.col("step") * q).alias("pq"))
    return stage(found, "driver_effects"), sums.get
