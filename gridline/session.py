"""Session-level helpers: shared work folders and the run clock."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

CLOCK_CONF = "spark.gridline.clock"


def work_root(spark: SparkSession) -> str:
    """Shared folder for staged and intermediate tables.

    Uses the cluster's ``spark.checkpoint.dir`` so intermediate data lands on storage every
    executor can reach. In local mode the session warehouse serves when no folder is set; on a
    cluster that folder may be local to one machine, so a shared one must be named.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under :func:`work_root` for one run of one job."""
    return f"{work_root(spark)}/gridline/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the work root when the session has no folder yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{work_root(spark)}/gridline/checkpoints")


def run_clock(spark: SparkSession) -> _dt.datetime:
    """The load time stamped on rows by one run.

    Taken once per run so every row of a load carries the same instant. A fixed clock can be
    pinned with the ``spark.gridline.clock`` setting (``yyyy-MM-dd HH:mm:ss``, UTC), which
    makes reruns produce identical tables.
    """
    pinned = spark.conf.get(CLOCK_CONF, None)
    if pinned:
        return _dt.datetime.strptime(pinned, "%Y-%m-%d %H:%M:%S").replace(tzinfo=_dt.timezone.utc)
    return _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)
