"""Presentation tables, standings and dominance reports over the landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridline.jobs.common import Inputs
from gridline.operators import merge
from gridline.plans import (dominance, explore, forecast, ingest, lap_reports, loads, pipelines, presentation,
                            race_reports, ratings, records)
from gridline.tables import sinks


def _rr(i: Inputs) -> DataFrame:
    return presentation.race_results(i.landing, None, i.source, i.now)


def _calc_weighted(i: Inputs) -> DataFrame:
    return presentation.calculated_race_results_weighted(i.landing, None, i.source, i.now)


def _saved(rows: DataFrame, name: str) -> DataFrame:
    """The rows as read back from a new presentation table, partitioned as the daily merges expect it."""
    spark = rows.sparkSession
    table = f"{loads.new_database(spark, 'presentation')}.{name}"
    if name == "calculated_race_results":
        sinks.create_table(spark, table, pipelines.CALCULATED_DDL, partition_by=pipelines.CALCULATED_PARTITION)
        sinks.add_partitions(rows, table, pipelines.CALCULATED_PARTITION)
    else:
        sinks.write_table_partitioned(rows, table, pipelines.PRESENTATION_KEYS[name][1])
    return spark.table(table).select(*rows.columns)


def race_results(spark: SparkSession, root: str) -> DataFrame:
    """Save the denormalised results after every delivery, merged on driver name and race."""
    return _saved(_rr(Inputs(spark, root)), "race_results")


def driver_standings(spark: SparkSession, root: str) -> DataFrame:
    """Save the driver standings as kept current batch by batch (touched seasons recomputed)."""
    i = Inputs(spark, root)
    return _saved(presentation.driver_standings(i.landing, None, i.source, i.now), "driver_standings")


def constructor_standings(spark: SparkSession, root: str) -> DataFrame:
    """Save the team standings as kept current batch by batch (touched seasons recomputed)."""
    i = Inputs(spark, root)
    return _saved(presentation.constructor_standings(i.landing, None, i.source, i.now), "constructor_standings")


def calculated_race_results(spark: SparkSession, root: str) -> DataFrame:
    """Save top-ten finishes scored eleven minus position, merged on driver and race."""
    i = Inputs(spark, root)
    return _saved(presentation.calculated_race_results(i.landing, None, i.source, i.now), "calculated_race_results")


def standings_all_batches(spark: SparkSession, root: str) -> DataFrame:
    """Who won each season: standings over all of race_results, nothing written."""
    i = Inputs(spark, root)
    rows = merge.state_at(presentation.race_results_history(i.landing, None, i.source, i.now))
    return presentation.season_standings(rows, ["driver_name", "driver_nationality"]).select(
        *presentation.DRIVER_STANDINGS_COLUMNS)


def affected_seasons(spark: SparkSession, root: str) -> DataFrame:
    """All race_results rows of the seasons the last delivery touched, from any batch."""
    i = Inputs(spark, root)
    rr = _rr(i)
    batch = rr.where(F.col("file_date") == F.lit(i.last_date))
    return merge.affected_groups(rr, batch, ["race_year"]).select(*presentation.RACE_RESULTS_COLUMNS)


def dominant_drivers(spark: SparkSession, root: str) -> DataFrame:
    return dominance.dominant_drivers(_calc_weighted(Inputs(spark, root)))


def dominant_drivers_by_era(spark: SparkSession, root: str) -> DataFrame:
    first, last = dominance.ERAS[0]
    return dominance.dominant_drivers_by_era(_calc_weighted(Inputs(spark, root)), first, last)


def dominant_teams(spark: SparkSession, root: str) -> DataFrame:
    return dominance.dominant_teams(_calc_weighted(Inputs(spark, root)))


def dominant_teams_by_era(spark: SparkSession, root: str) -> DataFrame:
    first, last = dominance.ERAS[0]
    return dominance.dominant_teams_by_era(_calc_weighted(Inputs(spark, root)), first, last)


def ranked_drivers(spark: SparkSession, root: str) -> DataFrame:
    return dominance.ranked_drivers(_calc_weighted(Inputs(spark, root)))


def ranked_teams(spark: SparkSession, root: str) -> DataFrame:
    return dominance.ranked_teams(_calc_weighted(Inputs(spark, root)))


def top_driver_trend(spark: SparkSession, root: str) -> DataFrame:
    return dominance.top_driver_trend(_calc_weighted(Inputs(spark, root)), 10)


def top_team_trend(spark: SparkSession, root: str) -> DataFrame:
    return dominance.top_team_trend(_calc_weighted(Inputs(spark, root)), 10)


def dominance_reports(spark: SparkSession, root: str) -> DataFrame:
    """Every dominance list, read from the saved table of scored finishes."""
    i = Inputs(spark, root)
    table = f"{loads.new_database(spark, 'scores')}.calculated_race_results"
    sinks.write_table_overwrite(presentation.calculated_race_results(i.landing, None, i.source, i.now), table)
    return dominance.dominance_reports(spark.table(table))


def filter_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Scored finishes of the two eras, each row once."""
    i = Inputs(spark, root)
    calc = presentation.calculated_race_results(i.landing, None, i.source, i.now)
    return explore.filter_ranges(calc, "race_year", dominance.ERAS)


def driver_season_totals(spark: SparkSession, root: str) -> DataFrame:
    return explore.driver_season_totals(_rr(Inputs(spark, root)))


def driver_career_totals(spark: SparkSession, root: str) -> DataFrame:
    return explore.driver_career_totals(_rr(Inputs(spark, root)))


# Season and seasons the aggregate examples look at.
AGGREGATE_SEASON = 2020
RANKED_SEASONS = (2019, 2020)


def aggregate_basics(spark: SparkSession, root: str) -> DataFrame:
    return explore.aggregate_basics(_rr(Inputs(spark, root)), AGGREGATE_SEASON)


def driver_filtered_totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals of the driver with the most points in the season (first name on a tie)."""
    i = Inputs(spark, root)
    rr = _rr(i)
    season = rr.where(F.col("race_year") == AGGREGATE_SEASON)
    top = (season.groupBy("driver_name").agg(F.sum(F.col("points").cast("double")).alias("p"))
           .where(F.col("driver_name").isNotNull())
           .orderBy(F.desc_nulls_last("p"), "driver_name").limit(1).collect())
    name = top[0]["driver_name"] if top else ""
    return explore.driver_filtered_totals(rr, AGGREGATE_SEASON, name)


def season_points_rank(spark: SparkSession, root: str) -> DataFrame:
    return explore.season_points_rank(_rr(Inputs(spark, root)), RANKED_SEASONS)


def filter_in_values(spark: SparkSession, root: str) -> DataFrame:
    return explore.filter_in_values(_rr(Inputs(spark, root)), "race_year", RANKED_SEASONS)


def fastest_laps(spark: SparkSession, root: str) -> DataFrame:
    """Fastest lap per driver and race, ranked within each race, from processed lap times."""
    i = Inputs(spark, root)
    return explore.fastest_laps(_by_race(i, "lap_times"))


def fastest_pit_stops(spark: SparkSession, root: str) -> DataFrame:
    """Fastest pit stops of each race and its share of red-flag stops, from processed pit stops."""
    i = Inputs(spark, root)
    return explore.fastest_pit_stops(ingest.fact_table(i["pit_stops"], "pit_stops", None, i.source, i.now))


def pit_stop_summary(spark: SparkSession, root: str) -> DataFrame:
    """Stops and stationary time per driver and race, from processed pit stops."""
    i = Inputs(spark, root)
    return explore.pit_stop_summary(ingest.fact_table(i["pit_stops"], "pit_stops", None, i.source, i.now))


def qualifying_gap(spark: SparkSession, root: str) -> DataFrame:
    """Best qualifying time, gap to pole and rank by time per entry, from processed qualifying."""
    i = Inputs(spark, root)
    return explore.qualifying_gap(ingest.fact_table(i["qualifying"], "qualifying", None, i.source, i.now))


def lap_position_changes(spark: SparkSession, root: str) -> DataFrame:
    """Places gained or lost per driver and race, from processed lap times."""
    i = Inputs(spark, root)
    return explore.lap_position_changes(_by_race(i, "lap_times"))


def _loaded(i: Inputs, feed: str) -> DataFrame:
    return ingest.fact_table(i[feed], feed, None, i.source, i.now)


def _by_race(i: Inputs, feed: str) -> DataFrame:
    """A processed table with all rows of a race in one place, for reports that group within races."""
    return ingest.fact_table(i[feed], feed, None, i.source, i.now, together="race_id")


def championship_progress(spark: SparkSession, root: str) -> DataFrame:
    """Points, wins, rank and gap to the leader of every driver after every round."""
    i = Inputs(spark, root)
    return race_reports.championship_progress(_rr(i), ingest.races_table(i["races"], None, i.now))


def stint_pace(spark: SparkSession, root: str) -> DataFrame:
    """Length, median lap time and fade of every stint, from processed lap times and pit stops."""
    i = Inputs(spark, root)
    return race_reports.stint_pace(_by_race(i, "lap_times"), _by_race(i, "pit_stops"))


def reconcile_race_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Drivers and races on which processed results, lap times and pit stops disagree."""
    i = Inputs(spark, root)
    return race_reports.reconcile_race_feeds(*(_by_race(i, feed) for feed in ("results", "lap_times", "pit_stops")))


def driver_car_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Each driver's expected score in an average car, beside the plain mean over their top-ten finishes."""
    i = Inputs(spark, root)
    names = ingest.dimension_table(i["drivers"], "drivers", i.last_date, i.source, i.now)
    names = names.groupBy("driver_id").agg(F.min("name").alias("driver_name"))
    return ratings.car_adjusted_ratings(_calc_weighted(i)).join(names, "driver_id", "left").select(
        "driver_id", "driver_name", "finishes", "avg_points", "rating")


# First season that the podium forecast covers.
FORECAST_SEASON = 2021


def podium_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Probability of a podium for every starter of the later seasons, learned from earlier ones."""
    i = Inputs(spark, root)
    return forecast.podium_forecast(_loaded(i, "results"), ingest.races_table(i["races"], None, i.now), FORECAST_SEASON)


def race_trace(spark: SparkSession, root: str) -> DataFrame:
    """Elapsed time of every driver after every lap, with gaps, from processed lap times."""
    return lap_reports.race_trace(_by_race(Inputs(spark, root), "lap_times"))


def overtakes(spark: SparkSession, root: str) -> DataFrame:
    """Every pass on the track, from processed lap times and pit stops."""
    i = Inputs(spark, root)
    return lap_reports.overtakes(_by_race(i, "lap_times"), _by_race(i, "pit_stops"))


def safety_car_periods(spark: SparkSession, root: str) -> DataFrame:
    """Spells in which a whole field was slowed, from processed lap times."""
    return lap_reports.safety_car_periods(_by_race(Inputs(spark, root), "lap_times"))


def driver_records(spark: SparkSession, root: str) -> DataFrame:
    """The record book of all drivers over all seasons. Race results are computed once and saved in between."""
    i = Inputs(spark, root)
    rows = sinks.stage(merge.state_at(presentation.race_results_history(i.landing, None, i.source, i.now)), "race_results")
    return records.driver_records(rows, ingest.races_table(i["races"], None, i.now),
                                  presentation.season_standings(rows, ["driver_name", "driver_nationality"]))


def teammate_duels(spark: SparkSession, root: str) -> DataFrame:
    """Drivers of the same team compared season by season, from processed results and qualifying."""
    i = Inputs(spark, root)
    return records.teammate_duels(_loaded(i, "results"), ingest.races_table(i["races"], None, i.now), _loaded(i, "qualifying"))


def standings_changes(spark: SparkSession, root: str) -> DataFrame:
    """What each delivery changed in the driver standings. Row versions are saved, as two steps read them."""
    i = Inputs(spark, root)
    return records.standings_changes(sinks.stage(presentation.race_results_history(i.landing, None, i.source, i.now), "versions"))
