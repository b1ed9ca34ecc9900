"""Processed tables, exploratory joins and filters, and the table sinks."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridline.jobs.common import Inputs
from gridline.plans import explore, ingest, presentation
from gridline.session import fresh_dir
from gridline.sources import files, raw
from gridline.tables import sinks

# Seasons used by the table and view examples.
VIEW_SEASON = 2019
GLOBAL_VIEW_SEASON = 2020
OVERWRITTEN_SEASONS = (2021, 2022)
FILTER_SEASON, FILTER_LAST_ROUND = 2019, 5
BATCH_DATE = "2021-03-28"
PREVIEW_ROWS = 20


def _circuits(i: Inputs) -> DataFrame:
    return ingest.dimension_table(i["circuits"], "circuits", i.last_date, i.source, i.now)


def _races(i: Inputs) -> DataFrame:
    return ingest.races_table(i["races"], i.last_date, i.now)


def _database(spark: SparkSession, label: str) -> str:
    name = f"gridline_{label}_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{fresh_dir(spark, label)}'")
    return name


def circuit_race_inner(spark, root):
    i = Inputs(spark, root)
    return explore.circuit_race(_circuits(i), _races(i), "inner")


def circuit_race_left(spark, root):
    i = Inputs(spark, root)
    return explore.circuit_race(_circuits(i), _races(i), "left")


def circuit_race_right(spark, root):
    i = Inputs(spark, root)
    return explore.circuit_race(_circuits(i), _races(i), "right")


def circuit_race_full(spark, root):
    i = Inputs(spark, root)
    return explore.circuit_race(_circuits(i), _races(i), "full")


def circuits_with_races(spark, root):
    i = Inputs(spark, root)
    return explore.circuits_with_races(_circuits(i), _races(i))


def circuits_without_races(spark, root):
    i = Inputs(spark, root)
    return explore.circuits_without_races(_circuits(i), _races(i))


def filter_races_sql(spark, root):
    """Races of one season up to a round; the SQL-text and column forms must agree."""
    races = _races(Inputs(spark, root))
    return explore.filter_races_sql(races, FILTER_SEASON, FILTER_LAST_ROUND)


def preview_rows(spark, root):
    races = _races(Inputs(spark, root))
    return explore.preview_rows(races, PREVIEW_ROWS, [F.asc_nulls_last("race_timestamp"), F.asc("race_id")])


def upper_case_names(spark, root):
    return explore.upper_case_names(raw.snapshot_in_force(Inputs(spark, root)["drivers"], None))


def full_name(spark, root):
    return explore.full_names(raw.snapshot_in_force(Inputs(spark, root)["drivers"], None))


def scan_batch(spark, root):
    """Exactly one delivery of the results feed."""
    return raw.scan_batch(Inputs(spark, root)["results"], BATCH_DATE)


def scan_parquet_partitioned(spark, root):
    """Processed races written partitioned by season and read back with discovery."""
    path = fresh_dir(spark, "races_by_season")
    sinks.write_path(_races(Inputs(spark, root)), path, "errorifexists", partition_by="race_year")
    return files.scan_parquet(spark, path)


def write_path(spark, root):
    """race_results written as files with no catalog entry; a second write to the same path
    in error-if-exists mode is refused, an overwrite replaces."""
    i = Inputs(spark, root)
    rr = presentation.race_results(i.landing, None, i.source, i.now)
    path = fresh_dir(spark, "race_results_files")
    sinks.write_path(rr, path, "errorifexists")
    try:
        sinks.write_path(rr, path, "errorifexists")
        raise AssertionError("write to an existing path was not refused")
    except AnalysisException:
        pass
    sinks.write_path(rr, path, "overwrite")
    return spark.read.parquet(path)


def insert_select(spark, root):
    """Two positional inserts into an empty table; overlapping ids appear twice."""
    i = Inputs(spark, root)
    db = _database(spark, "insert_select")
    table = f"{db}.drivers_merge"
    sinks.create_table(spark, table, "driverId BIGINT, dob DATE, forename STRING, surname STRING, "
                                     "createdDate DATE, updatedDate DATE")
    snap = raw.snapshot_in_force(i["drivers"], "2021-03-21")
    today = F.lit(i.now.date())
    for lo, hi in ((None, 10), (6, 15)):
        cond = F.col("driverId") <= hi if lo is None else F.col("driverId").between(lo, hi)
        sinks.insert_select(table, snap.where(cond).select(
            "driverId", "dob", "name.forename", "name.surname", today, F.lit(None).cast("date")))
    return spark.table(table)


def _races_table(spark, i: Inputs, label: str) -> str:
    db = _database(spark, label)
    table = f"{db}.races"
    sinks.write_table_partitioned(_races(i), table, "race_year")
    return table


def register_external_table(spark, root):
    """Existing partitioned files made queryable by name, partitions discovered."""
    i = Inputs(spark, root)
    path = fresh_dir(spark, "races_files")
    sinks.write_path(_races(i), path, "errorifexists", partition_by="race_year")
    db = _database(spark, "external")
    return sinks.register_external_table(spark, f"{db}.races_external", path, partitioned=True)


def list_partitions(spark, root):
    table = _races_table(spark, Inputs(spark, root), "partitions")
    return sinks.list_partitions(spark, table)


def overwrite_partitions(spark, root):
    """Replace two seasons of the races table; other seasons stay as they were."""
    i = Inputs(spark, root)
    db = _database(spark, "overwrite")
    table = f"{db}.races"
    races = _races(i)
    sinks.overwrite_partitions(races, table, "race_year")
    staged = fresh_dir(spark, "overwrite_stage")
    changed = (spark.table(table).where(F.col("race_year").isin(list(OVERWRITTEN_SEASONS)))
               .withColumn("name", F.upper("name")))
    sinks.write_path(changed, staged, "errorifexists")
    sinks.overwrite_partitions(spark.read.parquet(staged), table, "race_year")
    return spark.table(table)


def query_temp_view(spark, root):
    i = Inputs(spark, root)
    rr = presentation.race_results(i.landing, None, i.source, i.now)
    return sinks.query_temp_view(rr, "v_race_results",
                                 "SELECT * FROM v_race_results WHERE race_year = :y", {"y": VIEW_SEASON})


def query_global_temp_view(spark, root):
    i = Inputs(spark, root)
    rr = presentation.race_results(i.landing, None, i.source, i.now)
    return sinks.query_global_temp_view(rr, "gv_race_results",
                                        "SELECT * FROM global_temp.gv_race_results WHERE race_year = :y",
                                        {"y": GLOBAL_VIEW_SEASON})


# SQL over the raw landing tables stating what the join, scan and name examples return.

_CIRCUITS_NOW = f"""
  SELECT circuitId AS circuit_id, name AS circuit_name, location, country FROM circuits
  WHERE file_date = (SELECT max(file_date) FROM circuits) AND circuitId < {explore.CIRCUIT_ID_BELOW}"""
_RACES_NOW = f"""
  SELECT * FROM (
    SELECT DISTINCT ON (raceId) raceId, year, round, circuitId, name FROM races
    ORDER BY raceId, file_date DESC, year DESC, round DESC, circuitId DESC, name DESC,
             date DESC, time DESC, url DESC)
  WHERE year = {explore.JOIN_SEASON}"""


def _circuit_race_sql(how: str) -> str:
    return (f"WITH c AS ({_CIRCUITS_NOW}), r AS ({_RACES_NOW}) "
            f"SELECT c.circuit_name, c.location, c.country, r.name AS race_name, r.round "
            f"FROM c {how} JOIN r ON c.circuit_id = r.circuitId")


CIRCUIT_RACE_INNER_SQL = _circuit_race_sql("INNER")
CIRCUIT_RACE_LEFT_SQL = _circuit_race_sql("LEFT")
CIRCUIT_RACE_RIGHT_SQL = _circuit_race_sql("RIGHT")
CIRCUIT_RACE_FULL_SQL = _circuit_race_sql("FULL")
CIRCUITS_WITH_RACES_SQL = (f"WITH c AS ({_CIRCUITS_NOW}), r AS ({_RACES_NOW}) "
                           "SELECT circuit_name, location, country FROM c "
                           "WHERE circuit_id IN (SELECT circuitId FROM r)")
SCAN_BATCH_SQL = f"SELECT * FROM results WHERE file_date = '{BATCH_DATE}'"
FULL_NAME_SQL = ("SELECT driverId, name.forename || ' ' || name.surname AS name FROM drivers "
                 "WHERE file_date = (SELECT max(file_date) FROM drivers)")
LIST_PARTITIONS_SQL = """
SELECT DISTINCT 'race_year=' || coalesce(CAST(year AS VARCHAR), '__HIVE_DEFAULT_PARTITION__') AS partition
FROM (SELECT DISTINCT ON (raceId) raceId, year FROM races
      ORDER BY raceId, file_date DESC, year DESC, round DESC, circuitId DESC, name DESC,
               date DESC, time DESC, url DESC)
"""
