"""Shared inputs of the jobs: landing tables, the last delivery date, clock and source label."""

from __future__ import annotations

from pyspark.sql import SparkSession

from gridline.sources import raw
from gridline.session import run_clock

# Label stamped as data_source on processed rows by the jobs.
DATA_SOURCE = "raw_delivery"


class Inputs:
    """Landing tables of one raw root plus the run's clock, read lazily."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.landing = raw.read_all_landing(spark, root)
        self.now = run_clock(spark)
        self.source = DATA_SOURCE
        self._last = None

    def __getitem__(self, feed: str):
        return self.landing[feed]

    @property
    def last_date(self) -> str:
        if self._last is None:
            self._last = raw.last_delivery_date(self.landing)
        return self._last
