"""Data checks over the raw landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridline.jobs.common import Inputs
from gridline.plans import quality
from gridline.session import fresh_dir

VALIDATED_DATE = "2021-03-28"


def batch_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.batch_row_counts(Inputs(spark, root).landing)


def orphan_results(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_results(Inputs(spark, root).landing, None)


def duplicate_lap_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_lap_rows(Inputs(spark, root)["lap_times"])


def late_rows_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_rows_report(Inputs(spark, root).landing)


def validate_raw_results(spark: SparkSession, root: str) -> DataFrame:
    """Label one results delivery and write the quarantined rows apart with their reason."""
    labelled = quality.validate_raw_results(Inputs(spark, root)["results"], VALIDATED_DATE)
    path = fresh_dir(spark, "results_labelled")
    labelled.write.parquet(path)
    stored = spark.read.parquet(path)
    stored.where("reason IS NOT NULL").write.parquet(fresh_dir(spark, "results_quarantine"))
    return stored


# SQL over the raw landing tables (one view per feed) stating what each check returns.

BATCH_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feed, file_date, count(*) AS rows FROM {f} GROUP BY file_date"
    for f in ("circuits", "races", "constructors", "drivers", "results", "pit_stops", "lap_times", "qualifying"))

DUPLICATE_LAP_ROWS_SQL = """
SELECT file_date, raceId, driverId, lap, count(*) AS copies,
       count(DISTINCT {'p': position, 't': time, 'm': milliseconds}) AS distinct_values
FROM lap_times GROUP BY file_date, raceId, driverId, lap HAVING count(*) > 1
"""

LATE_ROWS_SQL = """
WITH first AS (SELECT raceId, min(file_date) AS f FROM races GROUP BY raceId),
facts AS (
  SELECT 'results' AS feed, raceId, file_date FROM results UNION ALL
  SELECT 'qualifying', raceId, file_date FROM qualifying UNION ALL
  SELECT 'pit_stops', raceId, file_date FROM pit_stops UNION ALL
  SELECT 'lap_times', raceId, file_date FROM lap_times)
SELECT feed, facts.file_date, count(*) AS rows,
       count(*) FILTER (WHERE first.f < facts.file_date) AS late_rows
FROM facts LEFT JOIN first ON facts.raceId = first.raceId
GROUP BY feed, facts.file_date
"""

ORPHAN_RESULTS_SQL = """
WITH res AS (SELECT resultId, raceId, driverId, constructorId, file_date FROM results)
SELECT r.*, 'race' AS missing FROM res r
WHERE r.raceId IS NULL OR NOT EXISTS (
  SELECT 1 FROM races x WHERE x.raceId = r.raceId AND x.file_date <= r.file_date)
UNION ALL
SELECT r.*, 'driver' FROM res r
WHERE r.driverId IS NULL OR NOT EXISTS (
  SELECT 1 FROM drivers x WHERE x.driverId = r.driverId
    AND x.file_date = (SELECT max(y.file_date) FROM drivers y WHERE y.file_date <= r.file_date))
UNION ALL
SELECT r.*, 'constructor' FROM res r
WHERE r.constructorId IS NULL OR NOT EXISTS (
  SELECT 1 FROM constructors x WHERE x.constructorId = r.constructorId
    AND x.file_date = (SELECT max(y.file_date) FROM constructors y WHERE y.file_date <= r.file_date))
"""

VALIDATE_RESULTS_SQL = f"""
WITH b AS (SELECT * FROM results WHERE file_date = '{VALIDATED_DATE}'),
n AS (
  SELECT *,
    row_number() OVER (PARTITION BY resultId, raceId, driverId, constructorId, number, grid, position,
      positionText, points, laps, time, milliseconds, fastestLap, rank, fastestLapTime,
      fastestLapSpeed, statusId, file_date) AS copy,
    min(resultId) OVER (PARTITION BY raceId, driverId) AS low
  FROM b)
SELECT resultId, raceId, driverId,
  CASE WHEN resultId IS NULL OR raceId IS NULL OR driverId IS NULL THEN 'null_key'
       WHEN resultId > low OR copy > 1 THEN 'duplicate_entry' END AS reason
FROM n
"""
