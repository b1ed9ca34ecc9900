"""Drivers compared over whole careers and seasons: the record book, teammates, changes of the standings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridline.operators.merge import FROM, TO, W

DRIVER = ["driver_name", "driver_nationality"]


def driver_records(race_results: DataFrame, races: DataFrame, standings: DataFrame) -> DataFrame:
    """Starts, wins, podiums, poles, longest winning streak and titles of every driver.

    A streak is cut by a start without a win, not by a missed race. Streaks are first found within
    each season, then joined where one season ends and the next begins winning, so a driver who
    enters nearly every race is never sorted as one group. A season still running has a leader,
    who counts as its champion.
    """
    def any_row(condition: str):
        return F.max(F.when(F.expr(condition), 1).otherwise(0))

    starts = (race_results.groupBy(*DRIVER, "race_id")
              .agg(F.min("race_year").alias("race_year"), any_row("position = 1").alias("won"),
                   any_row("position BETWEEN 1 AND 3").alias("podium"), any_row("grid = 1").alias("pole"))
              .join(races.select("race_id", "round"), "race_id", "left"))
    season = Window.partitionBy(*DRIVER, "race_year").orderBy("round", "race_id")
    # Starts lost so far number the streaks of a season: 0 leads in, the last one leads out.
    streaks = (starts.withColumn("lost", F.sum(1 - F.col("won")).over(season))
               .groupBy(*DRIVER, "race_year", "lost")
               .agg(F.count("*").alias("starts"), *[F.sum(c).alias(c) for c in ("won", "podium", "pole")]))
    seasons = streaks.groupBy(*DRIVER, "race_year").agg(
        *[F.sum(c).alias(c) for c in ("starts", "podium", "pole")], F.sum("won").alias("wins"), F.max("won").alias("best"),
        F.coalesce(F.max(F.when(F.col("lost") == 0, F.col("won"))), F.lit(0)).alias("leads_in"),
        F.max_by("won", "lost").alias("leads_out"), F.max("lost").alias("lost"))
    earlier = Window.partitionBy(*DRIVER).orderBy("race_year").rowsBetween(Window.unboundedPreceding, -1)
    lost_before = F.coalesce(F.sum("lost").over(earlier), F.lit(0))
    ends = F.array(F.struct(F.col("lost_before").alias("streak"), F.col("leads_in").alias("won")),
                   F.struct((F.col("lost_before") + F.col("lost")).alias("streak"),
                            F.when(F.col("lost") > 0, F.col("leads_out")).otherwise(0).alias("won")))
    joined = (seasons.withColumn("lost_before", lost_before).select(*DRIVER, F.explode(ends).alias("end"))
              .groupBy(*DRIVER, "end.streak").agg(F.sum("end.won").alias("best")))
    champions = standings.where("rank = 1 AND race_year IS NOT NULL").select(*DRIVER, F.lit(1).alias("titles"))
    return (seasons.unionByName(joined.drop("streak"), allowMissingColumns=True)
            .unionByName(champions, allowMissingColumns=True).groupBy(*DRIVER)
            .agg(F.sum("starts").alias("starts"), F.sum("wins").alias("wins"), F.sum("podium").alias("podiums"),
                 F.sum("pole").alias("poles"), F.max("best").cast("long").alias("win_streak"),
                 F.coalesce(F.sum("titles"), F.lit(0)).cast("long").alias("titles")))


def teammate_duels(results: DataFrame, races: DataFrame, qualifying: DataFrame) -> DataFrame:
    """For each season, team and pair of its drivers: how often each finished and qualified ahead of the other.

    A driver without a place finished behind one who has one. Qualifying counts only where both have a place.
    """
    grid = (qualifying.where("driver_id IS NOT NULL").groupBy("race_id", "driver_id")
            .agg(F.min("position").alias("qualified")))
    entries = (results.where("driver_id IS NOT NULL AND constructor_id IS NOT NULL")
               .groupBy("race_id", "constructor_id", "driver_id").agg(F.min("position").alias("finish"))
               .join(races.where("race_year IS NOT NULL").select("race_id", "race_year"), "race_id")
               .join(grid, ["race_id", "driver_id"], "left"))
    mate = entries.select("race_id", "constructor_id", F.col("driver_id").alias("teammate_id"),
                          F.col("finish").alias("mate_finish"), F.col("qualified").alias("mate_qualified"))
    return (entries.join(mate, ["race_id", "constructor_id"]).where("driver_id < teammate_id")
            .groupBy("race_year", "constructor_id", "driver_id", "teammate_id")
            .agg(F.count("*").alias("races"),
                 F.expr("count_if(finish < mate_finish OR (finish IS NOT NULL AND mate_finish IS NULL))").alias("finished_ahead"),
                 F.expr("count_if(finish > mate_finish OR (finish IS NULL AND mate_finish IS NOT NULL))").alias("finished_behind"),
                 F.expr("count_if(qualified < mate_qualified)").alias("qualified_ahead"),
                 F.expr("count_if(qualified > mate_qualified)").alias("qualified_behind")))


def standings_changes(history: DataFrame) -> DataFrame:
    """Drivers whose points, wins or rank in a season a delivery changed, with old and new values.

    ``history`` holds the versions of the denormalised results. Only seasons in which a delivery
    opened or closed a version are ranked again for its date. A side without the driver is null.
    """
    ends = F.array_compact(F.array(FROM, TO))
    season_dates = (history.select(F.col("race_year").alias("season"), F.explode(ends).alias("d"))
                    .groupBy("season").agg(F.sort_array(F.collect_set("d")).alias("dates")))
    spans = history.groupBy("race_year", *DRIVER, FROM, TO).agg(
        F.sum(F.col("points").cast("double") * F.col(W)).alias("points"),
        F.sum(F.when(F.col("position") == 1, F.col(W)).otherwise(0)).alias("wins"))
    counts = F.filter("dates", lambda d: (d >= F.col(FROM)) & (F.col(TO).isNull() | (d < F.col(TO))))
    after = (spans.join(season_dates, F.col("race_year").eqNullSafe(F.col("season")))
             .select("race_year", *DRIVER, "points", "wins", "dates", F.explode(counts).alias("file_date"))
             .groupBy("race_year", *DRIVER, "file_date")
             .agg(F.sum("points").alias("points"), F.sum("wins").alias("wins"), F.any_value("dates").alias("dates")))
    order = Window.partitionBy("race_year", "file_date").orderBy(F.desc_nulls_last("points"), F.desc("wins"))
    standing = F.struct("points", "wins", "rank")
    none = F.lit(None).cast("struct<points: double, wins: bigint, rank: int>")
    following = F.get(F.filter("dates", lambda d: d > F.col("file_date")), F.lit(0))
    sides = F.array(F.struct(F.col("file_date"), none.alias("old"), standing.alias("new")),
                    F.struct(following.alias("file_date"), standing.alias("old"), none.alias("new")))
    return (after.withColumn("rank", F.rank().over(order))
            .select("race_year", *DRIVER, F.explode(sides).alias("side")).where("side.file_date IS NOT NULL")
            .groupBy("side.file_date", "race_year", *DRIVER).agg(F.max("side.old").alias("old"), F.max("side.new").alias("new"))
            .where(~F.col("old").eqNullSafe(F.col("new")))
            .select("file_date", "race_year", *DRIVER,
                    *[F.col(f"{side}.{c}").alias(f"{c}_{name}") for c in ("points", "wins", "rank")
                      for side, name in (("old", "before"), ("new", "after"))]))
