"""Stored loads: write processed tables from deliveries, daily or as a catch-up.

* :func:`refresh_dimension` replaces a dimension (or the race calendar) whole.
* :func:`merge_delivery` is the daily fact load: it reads only the partitions the delivery
  touches, merges, stages the next rows, then overwrites just those partitions. Every merge
  key contains the partition column, so untouched partitions cannot change.
* :func:`update_stored` and :func:`delete_stored` rewrite only the partitions with a matching row.
* :func:`catch_up` writes a fact table as it stands after every delivery up to a date, in
  one pass (see :func:`gridline.plans.ingest.fact_history`).

A failed (ambiguous) daily merge raises before anything is overwritten, so the table is left
as it was. Writes assume a single writer per table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridline.operators import merge
from gridline.plans import ingest
from gridline.session import fresh_dir
from gridline.sources import raw
from gridline.tables import runs, sinks


def refresh_dimension(spark: SparkSession, table: str, raw_df: DataFrame, feed: str, file_date: str,
                      data_source: str, now) -> DataFrame:
    """Full refresh of a dimension or of the race calendar as in force at ``file_date``."""
    if feed == "races":
        rows = ingest.races_table(raw_df, file_date, now)
        sinks.write_table_partitioned(rows, table, "race_year")
    else:
        rows = ingest.dimension_table(raw_df, feed, file_date, data_source, now)
        sinks.write_table_overwrite(rows, table)
    return spark.table(table)


def touched_partitions(stored: DataFrame, rows: DataFrame, by: str) -> DataFrame:
    """Stored rows in the partitions that ``rows`` fall in; other partitions are not read.

    The range of the values prunes the scan when it is planned, and the values themselves prune
    it again when it runs.
    """
    low, high = rows.agg(F.min(by), F.max(by)).first()
    within = stored.where(F.col(by).between(F.lit(low), F.lit(high)))
    return within.join(rows.select(by).where(F.col(by).between(F.lit(low), F.lit(high))).distinct(), by, "left_semi")


def merge_into_partitions(spark: SparkSession, table: str, rows: DataFrame, keys, by: str) -> bool:
    """Merge rows into a stored table on keys that contain its partition column ``by``.

    Reads and rewrites only the partitions of the rows. Rows without a partition value match
    nothing, so they are appended and their partition is not read. Creates the table on first
    use. False, with the table unchanged, when two rows match one stored row.
    """
    staged = fresh_dir(spark, "merge_stage")
    if not spark.catalog.tableExists(table):
        rows.write.parquet(staged)
        sinks.overwrite_partitions(spark.read.parquet(staged), table, by)
        return True
    placed = rows.where(F.col(by).isNotNull())
    current = touched_partitions(spark.table(table), placed, by).select(*rows.columns)
    try:
        merge.upsert_all(current, placed, keys).write.parquet(staged)
    except Exception as error:
        if merge.is_ambiguous_merge(error):
            return False
        raise
    sinks.overwrite_partitions(spark.read.parquet(staged), table, by)
    sinks.insert_select(table, rows.where(F.col(by).isNull()).select(*spark.table(table).columns))
    return True


@sinks.lists_folders
def rewrite_matching(spark: SparkSession, table: str, condition: Column | str, change: Callable, by: str) -> None:
    """Apply ``change`` to the partitions that hold a row matching ``condition``; others keep their files."""
    stored = spark.table(table)
    values = stored.where(condition).select(by).distinct()
    rows = touched_partitions(stored, values, by).select(*stored.columns)
    if not values.where(F.col(by).isNull()).isEmpty():
        rows = rows.union(stored.where(F.col(by).isNull()))
    staged = fresh_dir(spark, "rewrite_stage")
    change(rows).write.parquet(staged)
    sinks.overwrite_partitions(spark.read.parquet(staged), table, by)


def update_stored(spark: SparkSession, table: str, condition: Column | str, assignments: dict, by: str) -> None:
    """Rewrite columns of the matching rows of a stored table that is partitioned by ``by``."""
    if by in assignments:
        raise ValueError(f"an update cannot move rows to another partition: {by}")
    rewrite_matching(spark, table, condition, lambda rows: merge.update_where(rows, condition, assignments), by)


@sinks.lists_folders
def delete_stored(spark: SparkSession, table: str, condition: Column | str, by: str) -> None:
    """Delete the matching rows of a stored table that is partitioned by ``by``; drop emptied partitions."""
    rewrite_matching(spark, table, condition, lambda rows: merge.delete_where(rows, condition), by)
    # An overwrite skips a partition without rows left, so matching rows remain only in those.
    emptied = fresh_dir(spark, "emptied_partitions")
    spark.table(table).where(condition).select(by).distinct().write.parquet(emptied)
    sinks.drop_partitions(spark, table, by, spark.read.parquet(emptied))


def merge_delivery(spark: SparkSession, table: str, delivery: DataFrame, feed: str, data_source: str,
                   now) -> bool:
    """Merge one raw delivery into a stored fact table, rewriting only touched partitions.

    Creates the partitioned table on first use. Returns False, leaving the table unchanged,
    when the delivery is rejected because two delivered rows match one stored row.
    """
    spec = ingest.FEEDS[feed]
    rows = ingest.prepare(feed, delivery, data_source, now)
    if feed == "results":
        rows = ingest.dedup_results(rows)
    return merge_into_partitions(spark, table, rows.select(*spec.columns), spec.keys, spec.partition)


def catch_up(spark: SparkSession, table: str, raw_df: DataFrame, feed: str, file_date: str | None,
             data_source: str, now) -> DataFrame:
    """Write a fact table as it stands after every delivery up to ``file_date``, in one pass."""
    spec = ingest.FEEDS[feed]
    sinks.write_table_partitioned(ingest.fact_table(raw_df, feed, file_date, data_source, now), table, spec.partition)
    return spark.table(table)


def load_run(spark: SparkSession, before: list[runs.Run], deliveries: DataFrame, feed: str, run: runs.Run,
             data_source: str, now) -> DataFrame:
    """Merge deliveries in date order into a fact table kept run by run; returns the row versions.

    Reads and writes only the partition values that the deliveries touch.
    """
    spec = ingest.FEEDS[feed]
    touched = ingest.prepare(feed, deliveries, data_source, now).select(spec.partition)
    stored = runs.read_groups(spark, before, feed, spec.partition, touched)
    history = merge.materialize(ingest.continue_fact_history(stored, deliveries, feed, data_source, now))
    runs.write_groups(merge.expand(merge.state_at(history)).select(*spec.columns), run, feed, spec.partition)
    return history


@sinks.lists_folders
def load_fact_through(spark: SparkSession, table: str, raw_df: DataFrame, feed: str, file_date: str,
                      data_source: str, now) -> DataFrame:
    """The fact table after every delivery up to ``file_date``: earlier deliveries in one
    catch-up pass, then ``file_date`` itself as the daily merge."""
    earlier = raw_df.where(F.col(raw.DATE) < F.lit(file_date))
    catch_up(spark, table, earlier, feed, None, data_source, now)
    merge_delivery(spark, table, raw.scan_batch(raw_df, file_date), feed, data_source, now)
    return spark.table(table)


def new_database(spark: SparkSession, label: str) -> str:
    """A fresh database at a fresh location under the work root."""
    import uuid
    name = f"gridline_{label}_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{fresh_dir(spark, label)}'")
    return name


def adopt_table(spark: SparkSession, source: str, out_root: str, committed_at) -> tuple[DataFrame, DataFrame]:
    """Start row history for an existing Parquet folder or table (``source``).

    Writes ``out_root/history`` (every stored row, repeats kept, opened at version 0) and
    ``out_root/versions`` (one CONVERT entry); the source files are only read.
    """
    from gridline.operators import history
    is_path = "/" in source or ":" in source
    rows = spark.read.parquet(source) if is_path else spark.table(source)
    hist, versions = history.adopt(rows, committed_at)
    hist.write.mode("errorifexists").parquet(f"{out_root}/history")
    versions.write.mode("errorifexists").parquet(f"{out_root}/versions")
    return spark.read.parquet(f"{out_root}/history"), spark.read.parquet(f"{out_root}/versions")
