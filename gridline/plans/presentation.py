"""Presentation tables derived from the processed layer.

* ``race_results``: each batch of results joined to the race, circuit, driver and team in force
  for that batch, merged on driver name and race.
* ``driver_standings`` / ``constructor_standings``: for every season a batch touched, the whole
  season regrouped and ranked, merged on name and season.
* ``calculated_race_results``: top-ten finishes scored as eleven minus position, merged on driver
  and race, updating only the scores.

Every table is computed as the result of running its daily job once per delivery date, in
order, but without a loop over dates: row versions carry the interval of batches they were
current for (see :func:`gridline.operators.merge.replay_upserts`), and "the dimension row in
force for batch e" is an equi-join on the id with a range predicate on ``e``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridline.functions.columns import combine_date_time, full_name, position_points
from gridline.operators import merge
from gridline.operators.merge import FROM, TO, W
from gridline.plans import ingest
from gridline.sources import raw

RACE_RESULTS_COLUMNS = ("race_id", "race_year", "race_name", "race_date", "circuit_location",
                        "driver_name", "driver_number", "driver_nationality", "team", "grid",
                        "fastest_lap", "race_time", "points", "position", "file_date",
                        "created_date")
CALCULATED_COLUMNS = ("race_year", "team_name", "driver_id", "driver_name", "race_id", "position",
                      "points", "calculated_points", "created_date", "updated_date")


def _versions(df: DataFrame, prefix: str) -> DataFrame:
    return df.withColumnsRenamed({"valid_from": f"{prefix}_from", "valid_to": f"{prefix}_to"})


def races_in_force(races: DataFrame) -> DataFrame:
    """Race versions with their batch intervals, in presentation column names."""
    return _versions(raw.calendar_versions(races), "r").select(
        F.col("raceId").alias("r_id"), F.col("year").alias("race_year"),
        F.col("name").alias("race_name"), combine_date_time("date", "time").alias("race_date"),
        F.col("circuitId").alias("r_circuit"), "r_from", "r_to")


def circuits_in_force(circuits: DataFrame) -> DataFrame:
    return _versions(raw.snapshot_versions(circuits), "c").select(
        F.col("circuitId").alias("c_id"), F.col("location").alias("circuit_location"), "c_from", "c_to")


def drivers_in_force(drivers: DataFrame) -> DataFrame:
    return _versions(raw.snapshot_versions(drivers), "d").select(
        F.col("driverId").alias("d_id"),
        full_name(F.col("name.forename"), F.col("name.surname")).alias("driver_name"),
        F.col("number").alias("driver_number"), F.col("nationality").alias("driver_nationality"),
        "d_from", "d_to")


def constructors_in_force(constructors: DataFrame) -> DataFrame:
    return _versions(raw.snapshot_versions(constructors), "k").select(
        F.col("constructorId").alias("k_id"), F.col("name").alias("team"), "k_from", "k_to")


def _batch_rows(landing: dict, file_date: str | None, data_source: str, now) -> DataFrame:
    """Processed results rows as each batch wrote them: ``_from`` is the batch."""
    hist = ingest.fact_history(landing["results"], "results", file_date, data_source, now)
    return hist.where(F.col(FROM) == F.col("file_date")).drop(TO)


def written_rows(history: DataFrame, batch: str = "file_date") -> DataFrame:
    """Rows each new batch wrote into a table, from its row versions (stored rows excluded)."""
    return history.where((F.col(FROM) == F.col(batch)) & (F.col(FROM) != F.lit(merge.BASE))).drop(TO)


def join_race_results(res: DataFrame, landing: dict, file_date: str | None, now) -> DataFrame:
    """Results rows joined to the race, circuit, driver and team in force for their batch."""
    e = F.col("file_date")
    rv = races_in_force(raw.until(landing["races"], file_date))
    cv = circuits_in_force(raw.until(landing["circuits"], file_date))
    dv = drivers_in_force(raw.until(landing["drivers"], file_date))
    kv = constructors_in_force(raw.until(landing["constructors"], file_date))
    j = (res.join(rv, (F.col("race_id") == F.col("r_id")) & raw.in_force("r_from", "r_to", e))
         .join(cv, (F.col("r_circuit") == F.col("c_id")) & raw.in_force("c_from", "c_to", e))
         .join(dv, (F.col("driver_id") == F.col("d_id")) & raw.in_force("d_from", "d_to", e))
         .join(kv, (F.col("constructor_id") == F.col("k_id")) & raw.in_force("k_from", "k_to", e)))
    return j.select("race_id", "race_year", "race_name", "race_date", "circuit_location",
                    "driver_name", "driver_number", "driver_nationality", "team", "grid",
                    "fastest_lap", F.col("time").alias("race_time"), "points", "position",
                    "file_date", F.lit(now).cast("timestamp").alias("created_date"), W)


def race_results_batches(landing: dict, file_date: str | None, data_source: str, now) -> DataFrame:
    """Each batch's results joined to the race, circuit, driver and team in force for it."""
    return join_race_results(_batch_rows(landing, file_date, data_source, now), landing, file_date, now)


def race_results_history(landing: dict, file_date: str | None, data_source: str, now) -> DataFrame:
    """Row versions of ``race_results`` after every batch up to ``file_date``."""
    return merge.replay_upserts(race_results_batches(landing, file_date, data_source, now),
                                ["driver_name", "race_id"], batch="file_date", weight=W)


def race_results(landing: dict, file_date: str | None, data_source: str, now) -> DataFrame:
    """``race_results`` after every batch up to ``file_date``."""
    hist = race_results_history(landing, file_date, data_source, now)
    return merge.expand(merge.state_at(hist)).select(*RACE_RESULTS_COLUMNS)


def season_standings(rows: DataFrame, groups: Sequence[str], season: str = "race_year") -> DataFrame:
    """Points, wins and rank per group within each season, over collapsed rows (``_w`` copies).

    ``total_points`` is the sum of points as a double (null if all are null); ``wins`` counts
    first places; ``rank`` orders points then wins, both descending, ties sharing a rank.
    """
    g = [season, *groups]
    agg = rows.groupBy(*g).agg(
        F.sum(F.col("points").cast("double") * F.col(W)).alias("total_points"),
        F.sum(F.when(F.col("position") == 1, F.col(W)).otherwise(F.lit(0))).cast("long").alias("wins"))
    w = Window.partitionBy(season).orderBy(F.desc_nulls_last("total_points"), F.desc("wins"))
    return agg.withColumn("rank", F.rank().over(w))


def standings_batches(rr_history: DataFrame, groups: Sequence[str]) -> DataFrame:
    """For every batch, the standings of each season it touched, from the table as it stood.

    Row versions are first pre-aggregated per group and validity interval, then joined to the
    (season, batch) pairs a batch touched where the interval covers the batch; summing those
    gives each touched season's standings after each batch without materialising every state.
    """
    g = ["race_year", *groups]
    touched = (rr_history.where(F.col(FROM) != F.lit(merge.BASE))
               .select("race_year", F.col(FROM).alias("_e")).distinct())
    pre = rr_history.groupBy(*g, FROM, TO).agg(
        F.sum(F.col("points").cast("double") * F.col(W)).alias("_pts"),
        F.sum(F.when(F.col("position") == 1, F.col(W)).otherwise(F.lit(0))).alias("_wins"))
    j = pre.join(touched, ["race_year"]).where(raw.in_force(FROM, TO, F.col("_e")))
    agg = j.groupBy(*g, "_e").agg(F.sum("_pts").alias("total_points"),
                                  F.sum("_wins").cast("long").alias("wins"))
    w = Window.partitionBy("race_year", "_e").orderBy(F.desc_nulls_last("total_points"), F.desc("wins"))
    return agg.withColumn("rank", F.rank().over(w))


def driver_standings_history(rr_history: DataFrame, base: DataFrame | None = None) -> DataFrame:
    b = standings_batches(rr_history, ["driver_name", "driver_nationality"])
    return merge.replay_upserts(b, ["driver_name", "race_year"], batch="_e", base=base)


def constructor_standings_history(rr_history: DataFrame, base: DataFrame | None = None) -> DataFrame:
    b = standings_batches(rr_history, ["team"])
    return merge.replay_upserts(b, ["team", "race_year"], batch="_e", base=base)


DRIVER_STANDINGS_COLUMNS = ("race_year", "driver_name", "driver_nationality", "total_points", "wins", "rank")
CONSTRUCTOR_STANDINGS_COLUMNS = ("race_year", "team", "total_points", "wins", "rank")


def driver_standings(landing: dict, file_date: str | None, data_source: str, now) -> DataFrame:
    """Driver standings after every batch up to ``file_date``, each touched season recomputed."""
    rows = merge.materialize(race_results_history(landing, file_date, data_source, now))
    hist = driver_standings_history(rows)
    return merge.expand(merge.state_at(hist)).select(*DRIVER_STANDINGS_COLUMNS)


def constructor_standings(landing: dict, file_date: str | None, data_source: str, now) -> DataFrame:
    """Team standings after every batch up to ``file_date``, each touched season recomputed."""
    rows = merge.materialize(race_results_history(landing, file_date, data_source, now))
    hist = constructor_standings_history(rows)
    return merge.expand(merge.state_at(hist)).select(*CONSTRUCTOR_STANDINGS_COLUMNS)


def calculated_batches(landing: dict, file_date: str | None, data_source: str, now) -> DataFrame:
    """Each batch's top-ten finishes, scored, joined to driver, team and race in force for it.

    Circuits are not joined, so a race at an unknown circuit still scores.
    """
    e = F.col("file_date")
    res = _batch_rows(landing, file_date, data_source, now).where(F.col("position") <= 10)
    rv = races_in_force(raw.until(landing["races"], file_date))
    dv = drivers_in_force(raw.until(landing["drivers"], file_date))
    kv = constructors_in_force(raw.until(landing["constructors"], file_date))
    j = (res.join(dv, (F.col("driver_id") == F.col("d_id")) & raw.in_force("d_from", "d_to", e))
         .join(kv, (F.col("constructor_id") == F.col("k_id")) & raw.in_force("k_from", "k_to", e))
         .join(rv, (F.col("race_id") == F.col("r_id")) & raw.in_force("r_from", "r_to", e)))
    return j.select("race_year", F.col("team").alias("team_name"), "driver_id", "driver_name",
                    "race_id", "position", F.col("points").cast("int").alias("points"),
                    position_points("position").alias("calculated_points"), "file_date", W)


def calculated_race_results_weighted(landing: dict, file_date: str | None, data_source: str, now) -> DataFrame:
    """``calculated_race_results`` after every batch up to ``file_date``, as collapsed rows."""
    b = calculated_batches(landing, file_date, data_source, now)
    return merge.replay_column_upserts(
        b, ["driver_id", "race_id"], ["position", "points", "calculated_points"],
        F.lit(now).cast("timestamp"), batch="file_date", weight=W)


def calculated_race_results(landing: dict, file_date: str | None, data_source: str, now) -> DataFrame:
    """``calculated_race_results`` after every batch up to ``file_date``."""
    return merge.expand(calculated_race_results_weighted(landing, file_date, data_source, now)).select(*CALCULATED_COLUMNS)
