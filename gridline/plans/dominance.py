"""Dominance reports over scored top-ten finishes (``calculated_race_results``).

Measures per group: ``total_races`` counts top-ten finishes (each car counts for a team),
``total_points`` sums ``calculated_points`` and ``avg_points`` is their mean. The input may be
collapsed rows with a copy count ``_w``; the measures then weight by it, which equals
aggregating the expanded rows without generating them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridline.operators.merge import W

# Default thresholds: enough finishes to count as dominant.
MIN_DRIVER_RACES = 50
MIN_TEAM_RACES = 100
# The two eras the reports compare; 2011 belongs to both.
ERAS = ((2011, 2020), (2001, 2011))


def _weight(df: DataFrame):
    return F.col(W) if W in df.columns else F.lit(1)


def measures(df: DataFrame, groups) -> DataFrame:
    """Count, sum and mean of ``calculated_points`` per group."""
    w = _weight(df)
    cp = F.col("calculated_points")
    return (df.groupBy(*groups)
            .agg(F.sum(w).cast("long").alias("total_races"),
                 F.sum(cp * w).cast("long").alias("total_points"),
                 (F.sum(cp * w).cast("double") / F.sum(F.when(cp.isNotNull(), w))).alias("avg_points")))


def dominant(df: DataFrame, entity: str, min_races: int, first: int | None = None,
             last: int | None = None) -> DataFrame:
    """Groups of ``entity`` with at least ``min_races`` finishes, best mean first.

    With ``first``/``last`` only those seasons count (inclusive), and the threshold applies
    after that filter. A null ``entity`` forms one group.
    """
    if first is not None:
        df = df.where(F.col("race_year").between(first, last))
    return (measures(df, [entity]).where(F.col("total_races") >= min_races)
            .orderBy(F.desc("avg_points"), F.asc(entity)))


def ranked(df: DataFrame, entity: str, min_races: int, rank_name: str) -> DataFrame:
    """:func:`dominant` plus a global rank by mean; ties share a rank and leave a gap.

    The rank is taken after aggregation and the threshold, so the single-partition window
    sees one row per kept group, never the finishes themselves.
    """
    kept = measures(df, [entity]).where(F.col("total_races") >= min_races)
    return (kept.withColumn(rank_name, F.rank().over(Window.orderBy(F.desc("avg_points"))))
            .orderBy(F.desc("avg_points"), F.asc(entity)))


def trend(df: DataFrame, entity: str, min_races: int, n: int) -> DataFrame:
    """Season-by-season measures of the groups ranked ``<= n`` overall (ties can add more).

    Selection is a semi join on the entity, as ``IN (subquery)``: a null entity is never
    selected. No per-season threshold applies.
    """
    top = ranked(df, entity, min_races, "_rank").where(F.col("_rank") <= n).select(entity)
    chosen = df.join(top, [entity], "left_semi")
    return (measures(chosen, ["race_year", entity])
            .orderBy(F.asc("race_year"), F.desc("avg_points"), F.asc(entity)))


def dominant_drivers(df, min_races=MIN_DRIVER_RACES):
    return dominant(df, "driver_name", min_races)


def dominant_drivers_by_era(df, first, last, min_races=MIN_DRIVER_RACES):
    return dominant(df, "driver_name", min_races, first, last)


def dominant_teams(df, min_races=MIN_TEAM_RACES):
    return dominant(df, "team_name", min_races)


def dominant_teams_by_era(df, first, last, min_races=MIN_TEAM_RACES):
    return dominant(df, "team_name", min_races, first, last)


def ranked_drivers(df, min_races=MIN_DRIVER_RACES):
    return ranked(df, "driver_name", min_races, "driver_rank")


def ranked_teams(df, min_races=MIN_TEAM_RACES):
    return ranked(df, "team_name", min_races, "team_rank")


def top_driver_trend(df, n=10, min_races=MIN_DRIVER_RACES):
    return trend(df, "driver_name", min_races, n)


def top_team_trend(df, n=10, min_races=MIN_TEAM_RACES):
    return trend(df, "team_name", min_races, n)


def dominance_reports(df: DataFrame, min_driver_races: int = MIN_DRIVER_RACES,
                      min_team_races: int = MIN_TEAM_RACES) -> DataFrame:
    """All dominance lists at once: drivers and teams, over all seasons and in each era, with ranks.

    Each finish is counted in every list that it belongs to, in one pass over the table.
    """
    periods = F.array(F.lit("all"), *[F.when(F.col("race_year").between(a, b), f"{a}-{b}") for a, b in ERAS])
    names = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(column).alias("name"))
                      for kind, column in (("driver", "driver_name"), ("team", "team_name"))])
    finishes = (df.withColumn("period", F.explode(F.array_compact(periods)))
                .withColumn("entity", F.explode(names)).withColumns({"kind": F.col("entity.kind"), "name": F.col("entity.name")}))
    least = F.when(F.col("kind") == "driver", min_driver_races).otherwise(min_team_races)
    best = Window.partitionBy("kind", "period").orderBy(F.desc("avg_points"))
    return (measures(finishes, ["kind", "period", "name"]).where(F.col("total_races") >= least)
            .withColumn("rank", F.rank().over(best)))
