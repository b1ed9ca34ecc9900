"""Files of tables with very many small partitions on a local or shared disk.

There, Spark's own writer starts a process for each new folder and file to set its rights, which takes
far longer than writing a few rows. Here the tasks that hold the rows write the Parquet files with
Arrow. The files come into the table's folders only when all are written.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from itertools import islice
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

# Folder name Spark gives the partition of a null value.
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Partitions entered or dropped by one statement.
CHANGED_AT_ONCE = 1000


@dataclass(frozen=True)
class NewFiles:
    """Finished files outside their table: their folder and the partition values, each once."""

    folder: str
    values: DataFrame


def disk_folder(spark: SparkSession, table: str) -> str | None:
    """The folder of a table that Spark manages if it is on a disk, else None.

    Dropping a partition of any other table leaves its files, so new ones cannot take their place.
    """
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name IN ('Location', 'Type')").collect()
    about = {r["col_name"]: r["data_type"] for r in described}
    place = urlparse(about["Location"])
    return unquote(place.path) if place.scheme == "file" and about["Type"] == "MANAGED" else None


def suits(df: DataFrame, by: str) -> bool:
    """Whether folder names are plain numbers, which need no escaping."""
    return isinstance(df.schema[by].dataType, IntegralType)


def _writer(folder: str, by: str, job: str) -> Callable:
    """Writes one file for each value of ``by`` in a task's sorted rows; returns the values.

    File names hold ``job``, so rewritten partitions never reuse the name of a file that is gone.
    A repeated task writes files of the same names again, and each appears only when it is complete.
    """
    def write(batches):
        import pyarrow as pa
        import pyarrow.compute as pc
        import pyarrow.parquet as pq
        from pyspark import TaskContext

        task = TaskContext.get()
        name = f"part-{task.partitionId():05d}-{job}.parquet"
        draft = f".{name}.{task.taskAttemptId()}"
        out, path, value = None, None, None

        def finish():
            out.close()
            os.replace(f"{path}/{draft}", f"{path}/{name}")

        for batch in batches:
            keys = batch.column(by)
            rows = pa.Table.from_batches([batch]).drop_columns([by])
            runs = pc.run_end_encode(keys)
            start, new = 0, []
            for key, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                if out is None or key != value:
                    if out is not None:
                        finish()
                    value = key
                    path = f"{folder}/{by}={DEFAULT_PARTITION if key is None else key}"
                    os.makedirs(path, exist_ok=True)
                    out = pq.ParquetWriter(f"{path}/{draft}", rows.schema, compression="snappy")
                    new.append(key)
                out.write_table(rows.slice(start, end - start))
                start = end
            yield pa.RecordBatch.from_arrays([pa.array(new, keys.type)], [by])
        if out is not None:
            finish()
    return write


def write_files(rows: DataFrame, table_folder: str, by: str) -> NewFiles:
    """Write rows, of which equal values of ``by`` are in one task, to a new folder beside the table's."""
    job = uuid.uuid4().hex[:12]
    folder = f"{table_folder}-new-{job}"
    kind = rows.schema[by].dataType.simpleString()
    written = rows.sortWithinPartitions(by).mapInArrow(_writer(f"{folder}/files", by, job), f"{by} {kind}")
    written.write.parquet(f"{folder}/values")
    return NewFiles(folder, rows.sparkSession.read.schema(written.schema).parquet(f"{folder}/values").distinct())


def change_partitions(spark: SparkSession, table: str, by: str, values: list, how: str) -> None:
    """``ADD`` or ``DROP`` the partitions of some values."""
    specs = [f"PARTITION ({by} = {'NULL' if v is None else repr(str(v))})" for v in values]
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(specs)}" if how == "ADD"
              else f"ALTER TABLE {table} DROP IF EXISTS {', '.join(specs)}")


def in_groups(values: DataFrame):
    """The values of a single column, which reach the driver part by part, as lists for one statement each."""
    found = (r[0] for r in values.toLocalIterator())
    while some := list(islice(found, CHANGED_AT_ONCE)):
        yield some


def put_in_place(spark: SparkSession, files: NewFiles, table: str, table_folder: str, by: str,
                 replace: bool) -> None:
    """Move finished files into their table; with ``replace``, in the place of partitions of equal values."""
    for some in in_groups(files.values):
        if replace:
            change_partitions(spark, table, by, some, "DROP")
        for v in some:
            part = f"{by}={DEFAULT_PARTITION if v is None else v}"
            os.rename(f"{files.folder}/files/{part}", f"{table_folder}/{part}")
        change_partitions(spark, table, by, some, "ADD")
