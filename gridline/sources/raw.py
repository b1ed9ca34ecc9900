"""Landing tables of raw deliveries, and what was in force at a date.

A landing table holds every delivery of one feed, each row tagged with ``file_date``
(``yyyy-MM-dd``), the dated delivery it arrived in. Dimensions arrive as complete snapshots;
facts arrive as batches that may repeat, correct or add rows of earlier batches.

Point-in-time views are expressed as validity intervals (``valid_from`` inclusive,
``valid_to`` exclusive, null meaning still valid) so that "the row in force at batch e" is an
equi-join on the id plus a range predicate, never a per-date loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FEEDS = ("circuits", "races", "constructors", "drivers", "results", "pit_stops", "lap_times", "qualifying")
DIMENSIONS = ("circuits", "constructors", "drivers")
FACTS = ("results", "pit_stops", "lap_times", "qualifying")
DATE = "file_date"


def landing_path(root: str, feed: str) -> str:
    """Location of a feed's landing table under ``root`` (one Parquet table per feed)."""
    return f"{root.rstrip('/')}/{feed}.parquet"


def read_landing(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """All deliveries of one feed, as stored in its Parquet landing table."""
    return spark.read.parquet(landing_path(root, feed))


def scan_batch(df: DataFrame, file_date: str) -> DataFrame:
    """Rows of exactly one delivery; a date with no delivery gives no rows."""
    return df.where(F.col(DATE) == F.lit(file_date))


def until(df: DataFrame, file_date: str | None) -> DataFrame:
    """Rows of deliveries on or before ``file_date`` (all rows when it is None)."""
    return df if file_date is None else df.where(F.col(DATE) <= F.lit(file_date))


def in_force(valid_from: str, valid_to: str, at: Column) -> Column:
    """True where a version valid over ``[valid_from, valid_to)`` is the one in force at ``at``."""
    return (F.col(valid_from) <= at) & (F.col(valid_to).isNull() | (F.col(valid_to) > at))


def snapshot_versions(df: DataFrame) -> DataFrame:
    """Tag each snapshot row with the interval of batches it is in force for.

    A snapshot dated s is in force from s until the next snapshot date. The list of distinct
    snapshot dates is one row per delivery day, so its window runs on a tiny input; each row is
    then joined to its own date.
    """
    dates = (df.select(F.col(DATE).alias("valid_from")).distinct()
             .withColumn("valid_to", F.lead("valid_from").over(Window.orderBy("valid_from"))))
    return df.join(F.broadcast(dates), F.col(DATE) == F.col("valid_from"))


def snapshot_in_force(df: DataFrame, file_date: str | None) -> DataFrame:
    """The complete snapshot in force at ``file_date``: rows of the latest snapshot on or before it.

    Empty before the first snapshot. The latest date is a one-row aggregate joined back, so
    the scan still prunes by ``file_date``.
    """
    eligible = until(df, file_date)
    latest = eligible.agg(F.max(DATE).alias("_snap"))
    return eligible.join(F.broadcast(latest), F.col(DATE) == F.col("_snap")).drop("_snap")


def _one_row_per_delivery(races: DataFrame) -> DataFrame:
    """One races row per (raceId, delivery): exact repeats collapse; among differing rows of
    one delivery the greatest wins, so the pick is repeatable."""
    others = [c for c in races.columns if c not in ("raceId", DATE)]
    return (races.groupBy("raceId", DATE)
            .agg(F.max(F.struct(*others)).alias("_r"))
            .select("raceId", *[F.col(f"_r.{c}").alias(c) for c in others], DATE))


def calendar_versions(races: DataFrame) -> DataFrame:
    """Every delivered version of every race with the interval of batches it is in force for."""
    w = Window.partitionBy("raceId").orderBy(DATE)
    return (_one_row_per_delivery(races)
            .withColumn("valid_from", F.col(DATE))
            .withColumn("valid_to", F.lead(DATE).over(w)))


def calendar_in_force(races: DataFrame, file_date: str | None) -> DataFrame:
    """The race calendar as of ``file_date``: per raceId the row of its latest delivery."""
    eligible = until(races, file_date)
    others = [c for c in eligible.columns if c not in ("raceId", DATE)]
    return (eligible.groupBy("raceId")
            .agg(F.max(F.struct(F.col(DATE), *others)).alias("_r"))
            .select("raceId", *[F.col(f"_r.{c}").alias(c) for c in others], F.col(f"_r.{DATE}").alias(DATE)))


def delivery_dates(spark: SparkSession, root: str, feeds=FEEDS) -> DataFrame:
    """Distinct delivery dates over the given feeds' landing tables, one row each."""
    out = None
    for feed in feeds:
        d = read_landing(spark, root, feed).select(DATE)
        out = d if out is None else out.unionByName(d)
    return out.distinct()


def read_all_landing(spark: SparkSession, root: str, feeds=FEEDS) -> dict:
    """Landing tables of several feeds by name."""
    return {f: read_landing(spark, root, f) for f in feeds}


def last_delivery_date(landing: dict) -> str | None:
    """The latest delivery date over the given landing tables (one small aggregate)."""
    out = None
    for df in landing.values():
        d = df.select(F.max(DATE).alias(DATE))
        out = d if out is None else out.unionByName(d)
    return out.agg(F.max(DATE)).first()[0]
