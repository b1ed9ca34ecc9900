"""Readers and writers round-trip real files in fresh folders."""

from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from gridline.tables import sinks
from tests.util import rows_of


def test_write_path_modes(spark, tmp_path):
    df = spark.range(5)
    path = str(tmp_path / "p")
    sinks.write_path(df, path, "errorifexists")
    with pytest.raises(AnalysisException):
        sinks.write_path(spark.range(2), path, "errorifexists")
    assert spark.read.parquet(path).count() == 5
    sinks.write_path(spark.range(2), path, "overwrite")
    assert spark.read.parquet(path).count() == 2


def test_partition_overwrite_keeps_other_partitions_and_setting(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS sinks_test")
    table = "sinks_test.parts"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    before = spark.conf.get(sinks.PARTITION_MODE)
    rows = spark.createDataFrame([(1, "a", 2020), (2, "b", 2021), (3, "c", None)], "id INT, v STRING, y INT")
    sinks.overwrite_partitions(rows, table, "y")
    assert spark.table(table).columns[-1] == "y"
    sinks.overwrite_partitions(spark.createDataFrame([("B", 9, 2021)], "v STRING, id INT, y INT"), table, "y")
    assert rows_of(spark.table(table), ["id", "v", "y"]) == rows_of(
        spark.createDataFrame([(1, "a", 2020), (9, "B", 2021), (3, "c", None)], "id INT, v STRING, y INT"))
    assert spark.conf.get(sinks.PARTITION_MODE) == before
    parts = {r[0] for r in sinks.list_partitions(spark, table).collect()}
    assert parts == {"y=2020", "y=2021", "y=__HIVE_DEFAULT_PARTITION__"}
    # Deleting every row of a partition drops it.
    kept = spark.table(table).where("y IS NULL OR y <> 2020")
    staged = spark.createDataFrame(kept.collect(), kept.schema)
    sinks.overwrite_partitions(staged, table, "y")
    sinks.drop_empty_partitions(spark, table, "y", staged)
    assert {r[0] for r in sinks.list_partitions(spark, table).collect()} == {
        "y=2021", "y=__HIVE_DEFAULT_PARTITION__"}


def test_views_bind_parameters(spark):
    df = spark.createDataFrame([(2019, "a"), (2020, "b")], "race_year INT, v STRING")
    out = sinks.query_temp_view(df, "v_years", "SELECT * FROM v_years WHERE race_year = :y", {"y": 2019})
    assert [r["v"] for r in out.collect()] == ["a"]
    other = sinks.query_global_temp_view(df, "gv_years", "SELECT * FROM global_temp.gv_years WHERE race_year = :y",
                                         {"y": 2020})
    assert [r["v"] for r in other.collect()] == ["b"]
    assert not other.sparkSession.catalog.tableExists("v_years")


def test_filters_reach_the_scan(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/sf0.01/results.parquet").where(F.col("file_date") == "2021-03-28")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(file_date), EqualTo(file_date,2021-03-28)]" in plan


def test_new_partitioned_table_knows_its_partitions_and_leaves_nothing_on_failure(spark):
    from gridline.plans import loads
    db = loads.new_database(spark, "made_up")
    rows = spark.createDataFrame([(1, "a"), (None, "b"), (2, "c"), (1, "d")], "k int, v string")
    sinks.write_table_partitioned(rows, f"{db}.t", "k")
    assert sorted(r[0] for r in sinks.list_partitions(spark, f"{db}.t").collect()) == [
        f"k={v}" for v in ("1", "2", sinks.DEFAULT_PARTITION)]
    assert sorted(map(tuple, spark.table(f"{db}.t").select("v", "k").collect())) == [("a", 1), ("b", None), ("c", 2), ("d", 1)]
    bad = rows.withColumn("v", F.when(F.col("k") == 2, F.raise_error(F.lit("made up"))).otherwise(F.col("v")))
    with pytest.raises(Exception, match="made up"):
        sinks.write_table_partitioned(bad, f"{db}.u", "k")
    assert not spark.catalog.tableExists(f"{db}.u")


def test_partition_values_have_one_file_each(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS sinks_test")
    for table in ("sinks_test.saved_files", "sinks_test.declared_files"):
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    sinks.create_table(spark, "sinks_test.declared_files", "v STRING, y BIGINT", partition_by="y")
    rows = spark.range(40).select(F.lit("a").alias("v"), (F.col("id") % 4).alias("y"))
    sinks.write_table_partitioned(rows, "sinks_test.saved_files", "y")
    sinks.add_partitions(rows, "sinks_test.declared_files", "y")
    for table in ("sinks_test.saved_files", "sinks_test.declared_files"):
        assert rows_of(spark.table(table)) == rows_of(rows)
        for file in spark.table(table).inputFiles():
            assert len(list(Path(unquote(urlparse(file).path)).parent.iterdir())) == 1


def test_jobs_list_folders_with_few_tasks(spark):
    before = spark.conf.get(sinks.LISTING)
    assert sinks.lists_folders(lambda session: session.conf.get(sinks.LISTING))(spark) == str(sinks.LISTING_TASKS)
    assert spark.conf.get(sinks.LISTING) == before


def test_small_partitions_are_written_without_a_process_for_each(spark):
    """Spark's own writer starts processes to set the rights of each file; names of its files have more parts."""
    from gridline.plans import loads
    table = f"{loads.new_database(spark, 'many')}.t"
    rows = spark.range(90).select(F.col("id").cast("string").alias("v"), F.timestamp_seconds("id").alias("at"),
                                  F.when(F.col("id") % 30 > 0, F.col("id") % 30).alias("k"))
    for write in (sinks.write_table_partitioned, sinks.overwrite_partitions, sinks.write_table_partitioned):
        write(rows, table, "k")
        assert rows_of(spark.table(table)) == rows_of(rows)
        files = [Path(unquote(urlparse(f).path)) for f in spark.table(table).inputFiles()]
        assert len({f.parent for f in files}) == 30
        assert {f.name.count("-") for f in files} == {2}
