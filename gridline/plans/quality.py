"""Data checks on raw deliveries: counts, orphans, quarantine, duplicates and late rows.

These are the checks run after each load. Each aggregates before it joins, so the join sees
one row per (delivery, id) rather than one per raw row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridline.operators.merge import W, collapse, expand
from gridline.sources import raw

# How each fact feed names its race id column in the raw deliveries.
FACT_FEEDS = ("results", "qualifying", "pit_stops", "lap_times")


def batch_row_counts(landing: dict) -> DataFrame:
    """Rows per feed and delivery date, repeats included."""
    out = None
    for feed, df in landing.items():
        c = df.groupBy(raw.DATE).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(feed).alias("feed"), raw.DATE, "rows")
        out = c if out is None else out.unionByName(c)
    return out


def orphan_results(landing: dict, file_date: str | None) -> DataFrame:
    """Results rows whose race, driver or team is null or unknown in the version in force
    for the row's own delivery; one row per missing partner."""
    res = raw.until(landing["results"], file_date)
    e = F.col("file_date")
    races = raw.calendar_versions(raw.until(landing["races"], file_date)).select(
        F.col("raceId").alias("_r"), F.col("valid_from").alias("_rf"), F.col("valid_to").alias("_rt"))
    drivers = raw.snapshot_versions(raw.until(landing["drivers"], file_date)).select(
        F.col("driverId").alias("_d"), F.col("valid_from").alias("_df"), F.col("valid_to").alias("_dt"))
    teams = raw.snapshot_versions(raw.until(landing["constructors"], file_date)).select(
        F.col("constructorId").alias("_k"), F.col("valid_from").alias("_kf"), F.col("valid_to").alias("_kt"))
    # Collapse repeats first: each distinct row is checked once and its copies restored after.
    rows = collapse(res.select("resultId", "raceId", "driverId", "constructorId", "file_date"))
    j = (rows.join(races, (F.col("raceId") == F.col("_r")) & raw.in_force("_rf", "_rt", e), "left")
         .join(drivers, (F.col("driverId") == F.col("_d")) & raw.in_force("_df", "_dt", e), "left")
         .join(teams, (F.col("constructorId") == F.col("_k")) & raw.in_force("_kf", "_kt", e), "left"))
    missing = F.array_compact(F.array(
        F.when(F.col("_r").isNull(), F.lit("race")),
        F.when(F.col("_d").isNull(), F.lit("driver")),
        F.when(F.col("_k").isNull(), F.lit("constructor"))))
    out = j.select("resultId", "raceId", "driverId", "constructorId", "file_date", W,
                   F.explode(missing).alias("missing"))
    return expand(out).select("resultId", "raceId", "driverId", "constructorId", "file_date", "missing")


def validate_raw_results(results: DataFrame, file_date: str) -> DataFrame:
    """Label every row of one results delivery: null, ``null_key`` or ``duplicate_entry``.

    A row is a duplicate when another row of the delivery has the same race and driver and a
    lower result id; of exact repeats one copy stays loadable. Copies are counted, not
    windowed row by row, so a heavily repeated row costs one group.
    """
    batch = raw.scan_batch(results, file_date)
    rows = collapse(batch)
    null_key = F.col("resultId").isNull() | F.col("raceId").isNull() | F.col("driverId").isNull()
    lowest = F.min("resultId").over(Window.partitionBy("raceId", "driverId"))
    keyed = rows.where(~null_key).withColumn("_low", lowest)
    beaten = F.col("resultId") > F.col("_low")
    first_copy = keyed.select("resultId", "raceId", "driverId",
                              F.when(beaten, F.lit("duplicate_entry")).alias("reason"),
                              F.lit(1).cast("long").alias(W))
    extra_copies = keyed.where(F.col(W) > 1).select(
        "resultId", "raceId", "driverId", F.lit("duplicate_entry").alias("reason"),
        (F.col(W) - 1).alias(W))
    nulls = rows.where(null_key).select("resultId", "raceId", "driverId",
                                        F.lit("null_key").alias("reason"), W)
    return expand(first_copy.unionByName(extra_copies).unionByName(nulls))


def duplicate_lap_rows(lap_times: DataFrame) -> DataFrame:
    """Lap keys delivered more than once in one delivery, with copies and distinct values.

    Rows of a lap are brought together first, so that counting its distinct values needs no second shuffle.
    """
    return (lap_times.repartition("raceId", "driverId", "lap").groupBy("file_date", "raceId", "driverId", "lap")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct(F.struct("position", "time", "milliseconds")).alias("distinct_values"))
            .where(F.col("copies") > 1))


def late_rows_report(landing: dict) -> DataFrame:
    """Per fact feed and delivery: rows, and rows whose race was first delivered earlier."""
    first = landing["races"].groupBy("raceId").agg(F.min("file_date").alias("_first"))
    out = None
    for feed in FACT_FEEDS:
        per_race = (landing[feed].groupBy("file_date", "raceId").agg(F.count(F.lit(1)).alias("_n")))
        j = per_race.join(first, ["raceId"], "left")
        late = F.when(F.col("_first") < F.col("file_date"), F.col("_n")).otherwise(F.lit(0))
        agg = (j.groupBy("file_date").agg(F.sum("_n").cast("long").alias("rows"),
                                          F.sum(late).cast("long").alias("late_rows"))
               .select(F.lit(feed).alias("feed"), "file_date", "rows", "late_rows"))
        out = agg if out is None else out.unionByName(agg)
    return out
