"""Exploratory queries analysts run on the processed and presentation tables.

Joins of circuits and races, filters in SQL text and column form, whole-table and grouped
aggregates, per-season ranking and repeatable previews. Each is a short composition of
built-in DataFrame operations so Catalyst prunes columns and pushes filters to the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridline.functions.columns import full_name as _full_name
from gridline.functions.columns import upper_case

# The circuits-and-races join examples: circuits with an id below this, races of one season.
CIRCUIT_ID_BELOW = 70
JOIN_SEASON = 2019


def driver_season_totals(rr: DataFrame) -> DataFrame:
    """Points and number of distinct race names per season and driver."""
    return rr.groupBy("race_year", "driver_name").agg(
        F.sum(F.col("points").cast("double")).alias("total_points"),
        F.count_distinct("race_name").alias("number_of_races"))


def driver_career_totals(rr: DataFrame) -> DataFrame:
    """Career points and number of distinct race names per driver (names recurring yearly count once)."""
    return rr.groupBy("driver_name").agg(
        F.sum(F.col("points").cast("double")).alias("total_points"),
        F.count_distinct("race_name").alias("number_of_races"))


def aggregate_basics(rr: DataFrame, season: int) -> DataFrame:
    """Rows, non-null seasons, distinct race names and total points of one season; one row."""
    s = rr.where(F.col("race_year") == F.lit(season))
    return s.agg(F.count(F.lit(1)).alias("rows"), F.count("race_year").alias("non_null_seasons"),
                 F.count_distinct("race_name").alias("distinct_races"),
                 F.sum(F.col("points").cast("double")).alias("total_points"))


def driver_filtered_totals(rr: DataFrame, season: int, driver_name: str) -> DataFrame:
    """One driver's points and distinct races in a season; the name compares exactly."""
    s = rr.where((F.col("race_year") == F.lit(season)) & (F.col("driver_name") == F.lit(driver_name)))
    return s.agg(F.sum(F.col("points").cast("double")).alias("total_points"),
                 F.count_distinct("race_name").alias("number_of_races"))


def season_points_rank(rr: DataFrame, seasons: Sequence[int]) -> DataFrame:
    """Season totals of the chosen seasons ranked by points alone; null totals rank last."""
    totals = driver_season_totals(rr.where(F.col("race_year").isin(list(seasons))))
    w = Window.partitionBy("race_year").orderBy(F.desc_nulls_last("total_points"))
    return totals.withColumn("rank", F.rank().over(w))


def preview_rows(df: DataFrame, n: int, order_by: Sequence) -> DataFrame:
    """The first ``n`` rows in a stated order (top-n, a repeatable preview)."""
    return df.orderBy(*order_by).limit(n)


def upper_case_names(drivers: DataFrame) -> DataFrame:
    """Driver id, birth date and the nested name's parts upper-cased."""
    return drivers.select("driverId", "dob", upper_case("name.forename").alias("forename"),
                          upper_case("name.surname").alias("surname"))


def full_names(drivers: DataFrame) -> DataFrame:
    """Driver id and ``forename surname``, null when either part is null."""
    return drivers.select("driverId", _full_name(F.col("name.forename"), F.col("name.surname")).alias("name"))


def join_sides(circuits: DataFrame, races: DataFrame, below: int = CIRCUIT_ID_BELOW,
               season: int = JOIN_SEASON) -> tuple[DataFrame, DataFrame]:
    """Left side: circuits with a small id; right side: races of one season."""
    left = (circuits.where(F.col("circuit_id") < F.lit(below))
            .withColumnRenamed("name", "circuit_name"))
    right = (races.where(F.col("race_year") == F.lit(season))
             .withColumnRenamed("name", "race_name"))
    return left, right


def circuit_race(circuits: DataFrame, races: DataFrame, how: str, **kw) -> DataFrame:
    """Circuits paired with their races for one join type (inner, left, right, full)."""
    left, right = join_sides(circuits, races, **kw)
    j = left.join(right, left["circuit_id"] == right["circuit_id"], how)
    return j.select(left["circuit_name"], left["location"], left["country"], right["race_name"], right["round"])


def circuits_with_races(circuits: DataFrame, races: DataFrame, **kw) -> DataFrame:
    left, right = join_sides(circuits, races, **kw)
    return left.join(right, ["circuit_id"], "left_semi").select("circuit_name", "location", "country")


def circuits_without_races(circuits: DataFrame, races: DataFrame, **kw) -> DataFrame:
    left, right = join_sides(circuits, races, **kw)
    return left.join(right, ["circuit_id"], "left_anti")


def filter_races_sql(races: DataFrame, season: int, last_round: int) -> DataFrame:
    """Races of a season up to a round, written as SQL text."""
    return races.filter(f"race_year = {int(season)} AND round <= {int(last_round)}")


def filter_races_columns(races: DataFrame, season: int, last_round: int) -> DataFrame:
    """The same filter as a column expression."""
    return races.where((F.col("race_year") == season) & (F.col("round") <= last_round))


def filter_in_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Rows whose column equals a listed value; an empty list keeps nothing."""
    return df.where(F.col(column).isin(list(values)))


def filter_ranges(df: DataFrame, column: str, ranges: Sequence[tuple]) -> DataFrame:
    """Rows whose column lies in any of several inclusive ranges, each row once."""
    cond = F.lit(False)
    for lo, hi in ranges:
        cond = cond | F.col(column).between(lo, hi)
    return df.where(cond)


def fastest_laps(lap_times: DataFrame) -> DataFrame:
    """Each driver's fastest lap in each race, ranked within the race (1 = fastest).

    Reads processed lap times. Laps without a time are ignored; a driver's tie between two
    laps keeps the earlier lap. The per-driver minimum is a grouped ``min`` of a struct led by
    the lap time, which Spark pre-aggregates before the shuffle, so a driver with a very large
    share of laps costs no more than any other group; the rank then sees one row per driver.
    """
    best = (lap_times.where(F.col("milliseconds").isNotNull())
            .groupBy("race_id", "driver_id")
            .agg(F.min(F.struct("milliseconds", "lap", "time")).alias("_b")))
    w = Window.partitionBy("race_id").orderBy(F.asc("_b.milliseconds"))
    return best.select("race_id", "driver_id", F.col("_b.lap").alias("lap"),
                       F.col("_b.time").alias("time"), F.col("_b.milliseconds").alias("milliseconds"),
                       F.rank().over(w).alias("rank_in_race"))


# Qualifying and lap times are delivered as text in this form: minutes, seconds, milliseconds.
LAP_TIME_PATTERN = r"^(\d+):(\d{2})\.(\d{3})$"


def lap_time_millis(text):
    """Milliseconds of an ``m:ss.SSS`` time; null for placeholders, empty or other text."""
    t = F.col(text) if isinstance(text, str) else text
    minutes, seconds, millis = (F.regexp_extract(t, LAP_TIME_PATTERN, i).cast("int") for i in (1, 2, 3))
    return F.when(t.rlike(LAP_TIME_PATTERN), minutes * 60000 + seconds * 1000 + millis)


def pit_stop_summary(pit_stops: DataFrame) -> DataFrame:
    """Stops, total stationary time and first and last stop lap per driver and race.

    Reads processed pit stops. A stop delivered several times counts once: the rows of a race,
    driver and stop number are first reduced to one. Both steps combine map-side.
    """
    stops = (pit_stops.groupBy("race_id", "driver_id", "stop")
             .agg(F.min(F.struct("lap", "milliseconds")).alias("s"))
             .select("race_id", "driver_id", "s.lap", "s.milliseconds"))
    return stops.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("stops"),
        F.sum("milliseconds").cast("long").alias("total_milliseconds"),
        F.min("lap").alias("first_stop_lap"), F.max("lap").alias("last_stop_lap"))


def qualifying_gap(qualifying: DataFrame) -> DataFrame:
    """Each entry's best qualifying time, its gap to the race's pole time and its rank by time.

    Reads processed qualifying; an entry delivered several times counts once. The best time is the fastest valid one of the three sessions;
    entries without any valid time keep a null time and rank last. The window sees one row
    per entry of one race.
    """
    best = F.least(lap_time_millis("q1"), lap_time_millis("q2"), lap_time_millis("q3"))
    rows = (qualifying.groupBy("race_id", "qualify_id")
            .agg(F.min("driver_id").alias("driver_id"), F.min(best).alias("best_milliseconds")))
    w = Window.partitionBy("race_id")
    return rows.select(
        "race_id", "driver_id", "qualify_id", "best_milliseconds",
        (F.col("best_milliseconds") - F.min("best_milliseconds").over(w)).alias("gap_milliseconds"),
        F.rank().over(w.orderBy(F.asc_nulls_last("best_milliseconds"))).alias("rank_by_time"))


def fastest_pit_stops(pit_stops: DataFrame) -> DataFrame:
    """The fastest stops of each race and the share of its stops made under a red flag.

    Reads processed pit stops; equal rows are one stop. Ties give several rows, and a race
    without any measured stop gives one row without a driver. A stop that lasted minutes
    (``m:ss.SSS``) was under a red flag.
    """
    stops = pit_stops.select("race_id", "driver_id", "stop", "lap", "time", "duration", "milliseconds").distinct()
    races = stops.groupBy("race_id").agg(
        F.min("milliseconds").alias("least"), F.count("*").alias("stops"),
        F.avg(F.coalesce(F.col("duration").contains(":"), F.lit(False)).cast("int")).alias("red_flag_share"))
    fastest = stops.select(F.col("race_id").alias("r"), "driver_id", "stop", "lap", "milliseconds")
    return (races.join(fastest, F.col("race_id").eqNullSafe(F.col("r")) & (F.col("milliseconds") == F.col("least")), "left")
            .select("race_id", "driver_id", "stop", "lap", "milliseconds", "stops", "red_flag_share"))


def lap_position_changes(lap_times: DataFrame) -> DataFrame:
    """Places gained (positive) or lost per driver and race, from the running order.

    Compares the position after the first and after the last recorded lap that has a position;
    a lap recorded with two positions counts with the better one. Reads processed lap times; ``min_by``/``max_by`` per group are combined map-side, so a
    driver with a large share of laps is no heavier than any other group.
    """
    laps = lap_times.where(F.col("position").isNotNull() & F.col("lap").isNotNull())
    per = laps.groupBy("race_id", "driver_id").agg(
        F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"),
        F.min_by("position", F.struct("lap", "position")).alias("start_position"),
        F.max_by("position", F.struct("lap", F.col("position") * -1)).alias("end_position"))
    return per.withColumn("places_gained", F.col("start_position") - F.col("end_position"))
