"""Row history kept in a table, such that recording a version leaves closed rows alone.

The rows still open and the rows that each version closed lie in partitions of their own. A new
version reads the open rows only and writes two new partitions: what stays or becomes open, and
what it closed. It counts once the log table names it, so a stop before that changes nothing, and
partitions that the log does not name are never read. Purging drops whole partitions.

One writer at a time may change a table. A reader that started before a change may have to read again.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridline.operators import history as H
from gridline.tables import sinks

PART = "_part"
LOG_SCHEMA = "version INT, committed_at TIMESTAMP, operation STRING, run STRING, purged_to INT"


def log_name(table: str) -> str:
    return f"{table}_log"


def _placed(rows: DataFrame, version: int, run: str) -> DataFrame:
    """Rows with the name of their partition; ``version`` is the newest one."""
    closed = F.format_string(f"closed-%d-{run}", H.VALID_TO)
    opened = F.lit(f"open-{version}-{run}")
    return rows.withColumn(PART, F.when(F.col(H.VALID_TO).isNull(), opened).otherwise(closed))


def _commit(spark: SparkSession, table: str, entries: DataFrame) -> None:
    entries.select(*[field.split()[0] for field in LOG_SCHEMA.split(", ")]).coalesce(1).write.insertInto(log_name(table))


def store_history(history: DataFrame, versions: DataFrame, table: str) -> None:
    """Create ``table`` from a history and its version list."""
    spark, run = history.sparkSession, uuid.uuid4().hex[:8]
    last = versions.agg(F.max("version")).first()[0]
    _placed(history, last, run).write.format("parquet").partitionBy(PART).saveAsTable(table)
    sinks.create_table(spark, log_name(table), LOG_SCHEMA)
    _commit(spark, table, versions.withColumns({"run": F.lit(run), "purged_to": F.lit(None).cast("int")}))


def read_versions(spark: SparkSession, table: str) -> DataFrame:
    """The version list (version, committed_at, operation) without purged versions."""
    log = spark.table(log_name(table))
    low = log.agg(F.max("purged_to")).first()[0]
    kept = log.where(F.col("version").isNotNull())
    return (kept if low is None else kept.where(F.col("version") >= low)).select("version", "committed_at", "operation")


def _named_parts(spark: SparkSession, table: str) -> tuple[list[str], str]:
    """Partitions of closed rows that the log names and are not purged, and the one of open rows."""
    log = spark.table(log_name(table)).collect()
    low = max((r["purged_to"] for r in log if r["purged_to"] is not None), default=-1)
    recorded = sorted((r["version"], r["run"]) for r in log if r["version"] is not None)
    last, run = recorded[-1]
    return [f"closed-{v}-{r}" for v, r in recorded if v > low], f"open-{last}-{run}"


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """All row versions that are not purged, open and closed."""
    closed, opened = _named_parts(spark, table)
    return spark.table(table).where(F.col(PART).isin([*closed, opened])).drop(PART)


def read_open(spark: SparkSession, table: str) -> DataFrame:
    """History of the current rows alone; closed rows are not read."""
    return spark.table(table).where(F.col(PART) == _named_parts(spark, table)[1]).drop(PART)


def _drop_unnamed(spark: SparkSession, table: str) -> None:
    closed, opened = _named_parts(spark, table)
    stored = sinks.list_partitions(spark, table).select(F.regexp_extract("partition", "=(.*)$", 1).alias(PART))
    sinks.drop_partitions(spark, table, PART, stored.where(~F.col(PART).isin([*closed, opened])))


def save_version(spark: SparkSession, table: str, next_rows: DataFrame, committed_at, operation: str,
                 keys: Sequence[str] | None = None) -> int:
    """Record ``next_rows`` as the table's next version and return its number.

    Which rows stay open, close or open is decided by :func:`gridline.operators.history.record_version`.
    """
    version = read_versions(spark, table).agg(F.max("version")).first()[0] + 1
    run = uuid.uuid4().hex[:8]
    rows = H.record_version(read_open(spark, table), next_rows, version, keys)
    _placed(rows, version, run).select(*spark.table(table).columns).write.insertInto(table)
    _commit(spark, table, spark.createDataFrame([(version, committed_at, operation, run, None)], LOG_SCHEMA))
    _drop_unnamed(spark, table)
    return version


def restore_deleted(spark: SparkSession, table: str, version: int, keys: Sequence[str], committed_at) -> int:
    """Bring back rows of ``version`` whose key is missing now, recorded as the next version."""
    restored, _, _ = H.restore_deleted(read_history(spark, table), read_versions(spark, table), version, keys,
                                       committed_at)
    return save_version(spark, table, restored, committed_at, "RESTORE", keys)


def purge_versions(spark: SparkSession, table: str, cutoff) -> None:
    """Erase row versions superseded at or before the newest version committed by ``cutoff``.

    That version and later ones stay readable; earlier ones leave the version list.
    """
    oldest = H.version_at(read_versions(spark, table), cutoff)
    _commit(spark, table, spark.createDataFrame([(None, None, "PURGE", None, oldest)], LOG_SCHEMA))
    _drop_unnamed(spark, table)
