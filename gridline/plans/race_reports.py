"""Reports that put several loaded tables side by side: title race, stints, contradictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ENTRY = ["race_id", "driver_id"]


def championship_progress(race_results: DataFrame, races: DataFrame) -> DataFrame:
    """The driver championship after every round of each season.

    A driver stays in the table, with the same totals, through rounds without a result. Seasons
    have few rounds, so each total is repeated for the rounds up to the driver's next one.
    """
    driver = ["driver_name", "driver_nationality"]
    scores = (race_results.where(F.col("race_year").isNotNull())
              .join(races.where(F.col("round").isNotNull()).select("race_id", "round"), "race_id")
              .groupBy("race_year", *driver, "round")
              .agg(F.sum(F.coalesce(F.col("points").cast("double"), F.lit(0.0))).alias("points"),
                   F.count_if(F.col("position") == 1).alias("won")))
    so_far = Window.partitionBy("race_year", *driver).orderBy("round")
    totals = scores.select("race_year", *driver, "round", F.lead("round").over(so_far).alias("next_round"),
                           F.sum("points").over(so_far).alias("total_points"), F.sum("won").over(so_far).alias("wins"))
    rounds = scores.groupBy("race_year").agg(F.collect_set("round").alias("rounds"))
    standing = F.filter("rounds", lambda r: (r >= F.col("round")) & (F.col("next_round").isNull() | (r < F.col("next_round"))))
    table = Window.partitionBy("race_year", "round")
    return (totals.join(rounds, "race_year")
            .select("race_year", F.explode(standing).alias("round"), *driver, "total_points", "wins")
            .withColumn("rank", F.rank().over(table.orderBy(F.desc("total_points"), F.desc("wins"))))
            .withColumn("points_behind", F.max("total_points").over(table) - F.col("total_points")))


def stint_pace(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Length, median lap time and fade (milliseconds lost per lap) of each stint between pit stops.

    A lap with a pit stop ends a stint, however many stops it has. Repeated lap rows count once.
    """
    laps = (lap_times.where("driver_id IS NOT NULL AND lap IS NOT NULL")
            .select(*ENTRY, "lap", "milliseconds", F.lit(0).alias("stop")).distinct())
    stops = (pit_stops.where("driver_id IS NOT NULL AND lap IS NOT NULL")
             .select(*ENTRY, "lap", F.lit(None).cast("int").alias("milliseconds"), F.lit(1).alias("stop")).distinct())
    race = Window.partitionBy(*ENTRY)
    earlier = race.orderBy("lap").rangeBetween(Window.unboundedPreceding, -1)
    timed = F.when(F.col("milliseconds").isNotNull(), F.col("lap"))
    spread = F.var_pop(timed)
    return (laps.union(stops).withColumn("stops_before", F.coalesce(F.sum("stop").over(earlier), F.lit(0)))
            .where("stop = 0").withColumn("stint", F.dense_rank().over(race.orderBy("stops_before")))
            .groupBy(*ENTRY, "stint")
            .agg(F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"), F.count_distinct("lap").alias("laps"),
                 F.median("milliseconds").alias("median_ms"),
                 F.round(F.when(spread > 0, F.covar_pop(timed, "milliseconds") / spread), 6).alias("fade_ms")))


def reconcile_race_feeds(results: DataFrame, lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Every driver and race on which the loaded feeds contradict each other, with the broken rule.

    no_result: laps or stops without a result. lap_count: the laps timed differ from the laps of
    the result, in races with timed laps. late_stop: a pit stop after the last lap of the result.
    """
    def entries(df: DataFrame, *measures) -> DataFrame:
        return df.where("race_id IS NOT NULL AND driver_id IS NOT NULL").groupBy(*ENTRY).agg(*measures)

    finished = entries(results, F.max("laps").alias("laps"), F.lit(True).alias("has_result"))
    timed = entries(lap_times, F.count_distinct("lap").alias("timed"))
    stopped = entries(pit_stops, F.max("lap").alias("last_stop"))
    timed_races = timed.select("race_id", F.lit(True).alias("race_timed")).distinct()
    found = F.coalesce("timed", F.lit(0))

    def broken(rule: str, when, expected, value):
        return F.when(when, F.struct(F.lit(rule).alias("rule"), expected.cast("long").alias("expected"),
                                     value.cast("long").alias("found")))

    rules = F.array(
        broken("no_result", F.col("has_result").isNull(), F.lit(1), F.lit(0)),
        broken("lap_count", F.col("race_timed") & (found != F.col("laps")), F.col("laps"), found),
        broken("late_stop", F.col("last_stop") > F.col("laps"), F.col("laps"), F.col("last_stop")))
    return (finished.join(timed, ENTRY, "full").join(stopped, ENTRY, "full").join(timed_races, "race_id", "left")
            .select(*ENTRY, F.explode(F.array_compact(rules)).alias("broken")).select(*ENTRY, "broken.*"))
