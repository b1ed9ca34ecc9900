"""Writing and naming tables.

Saving a change is separate from computing it: the operators return next rows, and these
functions store them. Partitions of managed tables on a disk are written by
:mod:`gridline.tables.partition_files`. Elsewhere, overwrites of only some partitions use Spark's
dynamic partition overwrite, set on the session for the one write and restored afterwards,
because the writer option alone is ignored by ``insertInto``.

These writes assume a single writer per table and are not atomic across partitions: a
failed overwrite can leave some partitions replaced and others not. Callers that need to
resume (see :mod:`gridline.plans.pipelines`) write each run's output to a fresh location and
record it once complete.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridline.functions.columns import move_column_last
from gridline.session import fresh_dir
from gridline.tables import partition_files
from gridline.tables.partition_files import DEFAULT_PARTITION

PARTITION_MODE = "spark.sql.sources.partitionOverwriteMode"
# How the files of partitioned tables are made. Tasks move their own files into place, so the driver does
# not move one folder after another. On a local disk, Hadoop puts a checksum file beside every file and may
# start a process to set the rights of each; Parquet pages hold checksums of their own, so these tables,
# with a small file for each of very many values, go without.
MANY_FILES = {
    "mapreduce.fileoutputcommitter.algorithm.version": "2",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
# Tasks that list the folders of a partitioned table. Unless told, Spark starts one for each folder, up to 10,000.
LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS = 64
# Tasks that write the rows without a partition value.
NULL_TASKS = 64


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    """Set a session option for the duration of a block, then restore the previous value."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def lists_folders(job: Callable) -> Callable:
    """Let a job, which takes the session first, list the folders of its tables with few tasks."""
    @functools.wraps(job)
    def run(spark: SparkSession, *args, **kwargs):
        with session_setting(spark, LISTING, str(LISTING_TASKS)):
            return job(spark, *args, **kwargs)
    return run


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate result to a new shared folder and continue from the files."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table_overwrite(df: DataFrame, table: str) -> None:
    """Full refresh of a managed table."""
    df.write.mode("overwrite").format("parquet").saveAsTable(table)


def clustered(df: DataFrame, by: str) -> DataFrame:
    """Rows of one partition value brought to one task, so each folder gets one file.

    Rows without a value have no such bound, so they are spread over several tasks. The number of
    tasks is stated, since few bytes may still make many files, and one task would write them all.
    """
    spread = F.pmod(F.xxhash64(*df.columns), F.lit(NULL_TASKS))
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, F.col(by), F.when(F.col(by).isNull(), spread))


def write_table_partitioned(df: DataFrame, table: str, by: str) -> None:
    """Full refresh of a partitioned table; partitions missing from ``df`` disappear."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        create_partitioned(df, table, by)
        return
    folder = partition_files.disk_folder(spark, table)
    if folder and partition_files.suits(df, by):
        files = partition_files.write_files(clustered(df, by), folder, by)
        create_empty(df, table, by, "overwrite")
        partition_files.put_in_place(spark, files, table, partition_files.disk_folder(spark, table), by, replace=False)
    else:
        (clustered(df, by).write.mode("overwrite").format("parquet").options(**MANY_FILES)
         .partitionBy(by).saveAsTable(table))


def create_empty(df: DataFrame, table: str, by: str, mode: str = "errorifexists") -> None:
    """A partitioned table with the columns of ``df`` and no rows."""
    (df.sparkSession.createDataFrame([], move_column_last(df, by).schema).write.mode(mode).format("parquet")
     .options(**MANY_FILES).partitionBy(by).saveAsTable(table))


def create_partitioned(df: DataFrame, table: str, by: str) -> None:
    """Create a partitioned table with the rows of ``df``.

    The rows go into an empty table, since an insert enters just the partitions that it wrote in the
    catalog, while saving rows as a new table lists all folders to find them.
    """
    create_empty(df, table, by)
    try:
        add_partitions(df, table, by)
    except Exception:
        df.sparkSession.sql(f"DROP TABLE {table}")
        raise


def add_partitions(df: DataFrame, table: str, by: str) -> None:
    """Add rows to a partitioned table that holds none of their partition values yet.

    Nothing is replaced, so no partition has to be dropped first.
    """
    if not save_partitions(df, table, by, replace=False):
        clustered(df.select(*df.sparkSession.table(table).columns), by).write.insertInto(table)


def save_partitions(df: DataFrame, table: str, by: str, replace: bool) -> bool:
    """Add or replace partitions of a table on a disk; False, with nothing done, if it is elsewhere."""
    spark = df.sparkSession
    folder = partition_files.disk_folder(spark, table)
    if not folder or not partition_files.suits(spark.table(table), by):
        return False
    rows = df.select(*[F.col(c.name).cast(c.dataType) for c in spark.table(table).schema])
    files = partition_files.write_files(clustered(rows, by), folder, by)
    partition_files.put_in_place(spark, files, table, folder, by, replace)
    return True


def write_path(df: DataFrame, path: str, mode: str = "errorifexists", partition_by=None) -> None:
    """Write files with no catalog entry; ``overwrite`` replaces, ``errorifexists`` refuses."""
    w = df.write.mode(mode)
    if partition_by:
        w = clustered(df, partition_by).write.mode(mode).partitionBy(partition_by)
    w.parquet(path)


def overwrite_partitions(df: DataFrame, table: str, by: str) -> None:
    """Replace only the partitions present in ``df``; create the table on first use.

    Columns are matched by name and the partition column is stored last. Partitions for
    which ``df`` has no rows are left untouched, so a delete that empties a partition must
    drop it (see :func:`drop_empty_partitions`).
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        create_partitioned(df, table, by)
    elif not save_partitions(df, table, by, replace=True):
        cols = [c for c in spark.table(table).columns]
        ordered = clustered(move_column_last(df.select(*cols), by), by)
        with session_setting(spark, PARTITION_MODE, "dynamic"):
            ordered.write.mode("overwrite").insertInto(table)


def drop_empty_partitions(spark: SparkSession, table: str, by: str, keep: DataFrame) -> None:
    """Drop partitions of ``table`` whose value no longer occurs in ``keep``.

    The partition list comes from the catalog (one row per partition), not from the data.
    """
    listed = list_partitions(spark, table)
    vals = listed.select(F.regexp_extract("partition", f"^{by}=(.*)$", 1).alias("v"))
    present = keep.select(F.coalesce(F.col(by).cast("string"), F.lit(DEFAULT_PARTITION)).alias("v")).distinct()
    gone = vals.join(present, ["v"], "left_anti")
    drop_partitions(spark, table, by, gone.select(F.when(F.col("v") != DEFAULT_PARTITION, F.col("v")).alias(by)))


def drop_partitions(spark: SparkSession, table: str, by: str, values: DataFrame) -> None:
    """Drop the partitions named by the column ``by`` of ``values``, many with each statement.

    ``values`` must not read the files that are dropped. It reaches the driver part by part.
    """
    for some in partition_files.in_groups(values.select(F.col(by).cast("string"))):
        partition_files.change_partitions(spark, table, by, some, "DROP")


def insert_select(table: str, df: DataFrame) -> None:
    """Append a query's rows, matching columns by position."""
    df.write.insertInto(table)


def create_table(spark: SparkSession, table: str, schema_ddl: str, partition_by: str | None = None,
                 location: str | None = None) -> None:
    """Create an empty typed Parquet table unless it exists."""
    options = ", ".join(f"'{k}' '{v}'" for k, v in MANY_FILES.items())
    part = f" OPTIONS ({options}) PARTITIONED BY ({partition_by})" if partition_by else ""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({schema_ddl}) USING PARQUET{part}{loc}")


def register_external_table(spark: SparkSession, table: str, path: str, partitioned: bool = False) -> DataFrame:
    """Make existing Parquet files queryable by name without copying them."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING PARQUET LOCATION '{path}'")
    if partitioned:
        spark.catalog.recoverPartitions(table)
    return spark.table(table)


def list_partitions(spark: SparkSession, table: str) -> DataFrame:
    """A table's partition values, as ``column=value`` text."""
    return spark.sql(f"SHOW PARTITIONS {table}")


def reset_layer(spark: SparkSession, database: str, location: str) -> None:
    """Drop a layer database with its tables and recreate it empty at ``location``."""
    spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{location}'")


def query_temp_view(df: DataFrame, name: str, sql: str, args: dict | None = None) -> DataFrame:
    """Name ``df`` for this session and run SQL on it with bound parameters."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql, args=args or {})


def query_global_temp_view(df: DataFrame, name: str, sql: str, args: dict | None = None,
                           session: SparkSession | None = None) -> DataFrame:
    """Name ``df`` for every session of the application and query it from ``session``
    (a new session when None); the SQL refers to ``global_temp.<name>``."""
    df.createOrReplaceGlobalTempView(name)
    other = session or df.sparkSession.newSession()
    return other.sql(sql, args=args or {})
