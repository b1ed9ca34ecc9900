"""Loads of the eight raw feeds into the processed layer.

Dimensions (circuits, constructors, drivers) and the race calendar are full refreshes: the
processed table is the snapshot in force at the load date, renamed and stamped. Facts
(results, pit stops, lap times, qualifying) are incremental: each delivery is renamed,
stamped and merged into the table on its key, and results are first reduced to one row per
race and driver.

Two ways to run a fact load are offered and give the same table:

* :func:`load_delivery` merges one delivery into the stored table, the daily job; and
* :func:`fact_history` replays every delivery up to a date in one pass, which is how a
  rebuild or a catch-up load runs without one job per delivery.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridline.functions.columns import combine_date_time, full_name
from gridline.operators import merge
from gridline.sources import raw, schemas

DEFAULT_SOURCE = "raw_delivery"


@dataclass(frozen=True)
class Feed:
    """How one raw feed becomes a processed table."""

    name: str
    schema: str
    fmt: str                      # csv or json
    file: str                     # file or folder name inside a delivery
    options: dict = field(default_factory=dict)
    renames: dict = field(default_factory=dict)
    columns: tuple = ()           # processed columns, in table order
    keys: tuple = ()              # merge keys; empty for full refreshes
    partition: str | None = None  # partition column of the stored table


FEEDS = {
    "circuits": Feed(
        "circuits", schemas.CIRCUITS, "csv", "circuits.csv", {"header": "true"},
        {"circuitId": "circuit_id", "circuitRef": "circuit_ref", "lat": "latitude",
         "lng": "longitude", "alt": "altitude"},
        ("circuit_id", "circuit_ref", "name", "location", "country", "latitude", "longitude",
         "altitude", "data_source", "file_date", "ingestion_date")),
    "races": Feed(
        "races", schemas.RACES, "csv", "races.csv", {"header": "true"},
        {"raceId": "race_id", "year": "race_year", "circuitId": "circuit_id"},
        ("race_id", "race_year", "round", "circuit_id", "name", "ingestion_date", "race_timestamp"),
        partition="race_year"),
    "constructors": Feed(
        "constructors", schemas.CONSTRUCTORS, "json", "constructors.json", {},
        {"constructorId": "constructor_id", "constructorRef": "constructor_ref"},
        ("constructor_id", "constructor_ref", "name", "nationality", "data_source", "file_date",
         "ingestion_date")),
    "drivers": Feed(
        "drivers", schemas.DRIVERS, "json", "drivers.json", {},
        {"driverId": "driver_id", "driverRef": "driver_ref"},
        ("driver_id", "driver_ref", "number", "code", "name", "dob", "nationality",
         "ingestion_date", "data_source", "file_date")),
    "results": Feed(
        "results", schemas.RESULTS, "json", "results.json", {},
        {"resultId": "result_id", "raceId": "race_id", "driverId": "driver_id",
         "constructorId": "constructor_id", "positionText": "position_text",
         "positionOrder": "position_order", "fastestLap": "fastest_lap",
         "fastestLapTime": "fastest_lap_time", "fastestLapSpeed": "fastest_lap_speed"},
        ("result_id", "race_id", "driver_id", "constructor_id", "number", "grid", "position",
         "position_text", "points", "laps", "time", "milliseconds", "fastest_lap", "rank",
         "fastest_lap_time", "fastest_lap_speed", "data_source", "file_date", "ingestion_date"),
        ("result_id", "race_id"), "race_id"),
    "pit_stops": Feed(
        "pit_stops", schemas.PIT_STOPS, "json", "pit_stops.json", {"multiLine": "true"},
        {"raceId": "race_id", "driverId": "driver_id"},
        ("race_id", "driver_id", "stop", "lap", "time", "duration", "milliseconds",
         "ingestion_date", "data_source", "file_date"),
        ("race_id", "driver_id", "stop"), "race_id"),
    "lap_times": Feed(
        "lap_times", schemas.LAP_TIMES, "csv", "lap_times", {},
        {"raceId": "race_id", "driverId": "driver_id"},
        ("race_id", "driver_id", "lap", "position", "time", "milliseconds", "ingestion_date",
         "data_source", "file_date"),
        ("race_id", "driver_id", "lap"), "race_id"),
    "qualifying": Feed(
        "qualifying", schemas.QUALIFYING, "json", "qualifying", {"multiLine": "true"},
        {"qualifyId": "qualify_id", "raceId": "race_id", "driverId": "driver_id",
         "constructorId": "constructor_id"},
        ("qualify_id", "race_id", "driver_id", "constructor_id", "number", "position", "q1", "q2",
         "q3", "ingestion_date", "data_source", "file_date"),
        ("qualify_id", "race_id"), "race_id"),
}


def prepare(feed: str, df: DataFrame, data_source: str, now, file_date: str | None = None) -> DataFrame:
    """Rename, derive and stamp raw rows of one feed into processed columns.

    ``file_date`` overrides the rows' own delivery date (full refreshes are stamped with the
    load date); otherwise each row keeps the date of the delivery it came in.
    """
    spec = FEEDS[feed]
    if feed == "races":
        df = df.withColumn("race_timestamp", combine_date_time("date", "time"))
    if feed == "drivers":
        df = df.withColumn("name", full_name(F.col("name.forename"), F.col("name.surname")))
    df = df.withColumnsRenamed({k: v for k, v in spec.renames.items() if k in df.columns})
    stamps = {"data_source": F.lit(data_source), "ingestion_date": F.lit(now).cast("timestamp")}
    if file_date is not None:
        stamps["file_date"] = F.lit(file_date)
    df = df.withColumns(stamps)
    return df.select(*spec.columns)


def dedup_results(df: DataFrame, race: str = "race_id", driver: str = "driver_id",
                  result: str = "result_id", batch: str = "file_date") -> DataFrame:
    """One result per race and driver within each delivery; the lowest result id survives.

    Null race or driver ids group together. Written as a grouped ``min`` of a struct led by the
    result id, which Spark pre-aggregates before the shuffle, so a heavily repeated entry is
    reduced map-side. Exact repeats collapse; among differing rows with the same lowest id the
    smallest row wins, so the pick is repeatable.
    """
    others = [c for c in df.columns if c not in (race, driver, result, batch)]
    picked = (df.groupBy(batch, race, driver)
              .agg(F.min(F.struct(F.col(result), *others)).alias("_r")))
    return picked.select(*[F.col(c) if c in (batch, race, driver) else F.col(f"_r.{c}")
                           for c in df.columns])


def dimension_table(raw_df: DataFrame, feed: str, file_date: str, data_source: str, now) -> DataFrame:
    """Processed dimension as a full refresh at ``file_date``: the snapshot in force then,
    stamped with the load date."""
    return prepare(feed, raw.snapshot_in_force(raw_df, file_date), data_source, now, file_date)


def races_table(raw_df: DataFrame, file_date: str | None, now) -> DataFrame:
    """Processed races: the calendar in force at ``file_date``, one row per race."""
    return prepare("races", raw.calendar_in_force(raw_df, file_date), DEFAULT_SOURCE, now)


def fact_batches(raw_df: DataFrame, feed: str, file_date: str | None, data_source: str, now) -> DataFrame:
    """Prepared rows of every delivery up to ``file_date``, as each delivery would be merged."""
    rows = prepare(feed, raw.until(raw_df, file_date), data_source, now)
    if feed == "results":
        rows = dedup_results(rows)
    return rows


def rejected_deliveries(raw_df: DataFrame, feed: str, file_date: str | None = None) -> list:
    """Delivery dates up to ``file_date`` whose load a fact table refuses, found from the key columns."""
    return check_deliveries(raw_df, feed, file_date)[0]


def check_deliveries(raw_df: DataFrame, feed: str, file_date: str | None = None) -> tuple[list, bool]:
    """The refused delivery dates, and whether some key has very many rows."""
    spec = FEEDS[feed]
    names = {new: old for old, new in spec.renames.items()}
    rows = raw.until(raw_df, file_date)
    if feed == "results":
        rows = rows.groupBy(raw.DATE, "raceId", "driverId").agg(F.min("resultId").alias("resultId"))
    rows = rows.select(*[F.col(names.get(k, k)).alias(k) for k in spec.keys], raw.DATE)
    return merge.check_batches(rows, spec.keys, raw.DATE)


def fact_history(raw_df: DataFrame, feed: str, file_date: str | None, data_source: str, now,
                 rejected: list | None = None, together: str | None = None) -> DataFrame:
    """Row versions of a fact table loaded delivery by delivery up to ``file_date``.

    ``rejected`` names the refused deliveries where ``raw_df`` holds only part of each delivery.
    See :func:`gridline.operators.merge.replay_upserts` for the columns and semantics.
    """
    spec = FEEDS[feed]
    repeated = True
    if rejected is None:
        rejected, repeated = check_deliveries(raw_df, feed, file_date)
    # Results are already one row per race, driver and delivery, so no row repeats.
    return merge.replay_upserts(fact_batches(raw_df, feed, file_date, data_source, now), spec.keys, batch="file_date",
                                unique_rows=feed == "results" or not repeated, rejected=rejected, together=together)


def fact_table(raw_df: DataFrame, feed: str, file_date: str | None, data_source: str, now,
               rejected: list | None = None, together: str | None = None) -> DataFrame:
    """Processed fact table after loading every delivery up to ``file_date`` in order.

    With ``together``, rows of equal values of that key column are in one place.
    """
    hist = fact_history(raw_df, feed, file_date, data_source, now, rejected, together)
    return merge.expand(merge.state_at(hist)).select(*FEEDS[feed].columns)


def merge_delivery(current: DataFrame | None, delivery: DataFrame, feed: str, data_source: str,
                   now) -> DataFrame:
    """Next rows of a fact table after merging one raw delivery (daily incremental step).

    Raises on evaluation when the delivery is ambiguous for the stored rows.
    """
    rows = prepare(feed, delivery, data_source, now)
    if feed == "results":
        rows = dedup_results(rows)
    return merge.upsert_all(current, rows, FEEDS[feed].keys)


def continue_fact_history(stored: DataFrame | None, deliveries: DataFrame, feed: str, data_source: str,
                          now) -> DataFrame:
    """Row versions of a fact table after merging ``deliveries`` in date order into ``stored``.

    The stored table is the base state (see :func:`gridline.operators.merge.with_base`); the
    result equals loading every delivery from scratch. The helper column ``_b`` orders the
    batches, so the rows' own ``file_date`` is left untouched.
    """
    spec = FEEDS[feed]
    rows = prepare(feed, deliveries, data_source, now)
    if feed == "results":
        rows = dedup_results(rows)
    rows = rows.select(*spec.columns).withColumn("_b", F.col("file_date"))
    base = stored.select(*spec.columns) if stored is not None else None
    return merge.replay_upserts(rows, spec.keys, batch="_b", base=base)
