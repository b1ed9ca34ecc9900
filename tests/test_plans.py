"""Physical plans: no Python in the data path, pruning reaches the scan, daily merges
rewrite only the partitions a delivery touches."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gridline.jobs import checks, reports, tables
from gridline.plans import ingest, loads, quality
from gridline.sources import raw

NOW = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [reports.race_results, reports.driver_standings, reports.dominant_drivers,
                                 reports.fastest_laps, checks.orphan_results, checks.late_rows_report],
                         ids=lambda j: j.__name__)
def test_no_python_in_plans(spark, data_dir, job):
    text = plan(job(spark, f"{data_dir}/sf0.01"))
    assert not any(n in text for n in PYTHON_NODES), text


def test_partition_filter_reaches_folders(spark, data_dir):
    df = tables.scan_parquet_partitioned(spark, f"{data_dir}/sf0.01").where(F.col("race_year") == 2021)
    assert "PartitionFilters: [isnotnull(race_year" in plan(df)
    assert df.count() == df.where(F.col("race_year") == 2021).count()


def _listing(path):
    out = {}
    for d in sorted(os.listdir(path)):
        if d.startswith("race_id="):
            full = os.path.join(path, d)
            out[d] = sorted((f, os.stat(os.path.join(full, f)).st_mtime_ns) for f in os.listdir(full))
    return out


def test_daily_merge_touches_only_its_partitions(spark, data_dir, tmp_path):
    land = raw.read_landing(spark, f"{data_dir}/sf0.01", "pit_stops")
    last = land.agg(F.max("file_date")).first()[0]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS plan_db LOCATION '{tmp_path}/db'")
    table = "plan_db.pit_stops"
    loads.catch_up(spark, table, land.where(F.col("file_date") < last), "pit_stops", None, "s", NOW)
    location = spark.sql(f"DESCRIBE FORMATTED {table}").where("col_name = 'Location'").first()["data_type"]
    path = location.replace("file:", "")
    before = _listing(path)
    delivery = raw.scan_batch(land, last)
    touched = {f"race_id={r[0]}" for r in delivery.select("raceId").distinct().collect()}
    assert loads.merge_delivery(spark, table, delivery, "pit_stops", "s", NOW)
    after = _listing(path)
    for part, listing in before.items():
        if part not in touched:
            assert after[part] == listing, part
    assert touched <= set(after)


def test_repeated_laps_are_shuffled_once(spark):
    laps = spark.createDataFrame([("2021-01-01", 1, 7, 3, 2, "1:30.000", 90_000), ("2021-01-01", 1, 7, 3, 1, "1:30.000", 90_000),
                                  ("2021-01-08", 1, 7, 3, 1, "1:30.000", 90_000)],
                                 "file_date STRING, raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT")
    found = quality.duplicate_lap_rows(laps)
    assert plan(found).count("Exchange hashpartitioning") == 1
    assert [tuple(r) for r in found.collect()] == [("2021-01-01", 1, 7, 3, 2, 2)]
