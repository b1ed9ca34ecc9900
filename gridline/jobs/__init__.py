"""Ready-to-run jobs: each takes ``(spark, raw_root)`` and returns a DataFrame.

``raw_root`` holds one Parquet landing table per feed (``<feed>.parquet``) with every
delivery tagged by ``file_date``. Jobs that store tables write under a fresh folder of the
session's shared work root (``spark.checkpoint.dir``) and return what they wrote, read back.
"""
