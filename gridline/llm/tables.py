"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridline.session import fresh_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work folder and read it back, which cuts its lineage."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
