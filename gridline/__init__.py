"""gridline: race-data loads, row-level changes and championship analytics on Apache Spark.

The package keeps motor-racing deliveries current in a processed layer (full refresh for
dimensions, keyed upserts for facts), derives a presentation layer (denormalised results,
season standings, scored finishes) and answers dominance questions over it. Everything is
expressed with DataFrame and Spark SQL operations so Catalyst plans the work.

Sub-packages
------------
sources    readers for dated deliveries (CSV, JSON, Parquet) and point-in-time views of them
functions  column-level helpers (names, timestamps, scores, type conformance)
operators  row-level changes (upserts, deletes), replay of many deliveries, ranking, history
tables     sinks: catalog tables, partition overwrites, paths, views
plans      the racing pipelines: loads, presentation tables, dominance reports, data checks
streaming  Structured Streaming versions of the incremental loads
jobs       ready-to-run jobs taking (spark, raw_root)
"""

__version__ = "0.1.0"
