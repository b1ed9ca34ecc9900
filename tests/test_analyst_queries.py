"""Filters, joins, totals, ranks and catalog steps on small made-up rows, with answers worked out by hand."""

import json

from pyspark.sql import functions as F
from gridline.plans import explore
from gridline.session import fresh_dir
from gridline.sources import raw
from gridline.tables import sinks

RESULTS = [(2019, "A", "Monza", 10.0), (2019, "A", "Monza", 5.5), (2019, "B", "Spa", 15.5), (2019, None, "Spa", None),
           (2020, "A", "Spa", 1.0), (2020, "a", "Spa", 7.0), (2020, "A", None, None), (2021, "A", "Spa", 3.0)]


def results(spark):
    return spark.createDataFrame(RESULTS, "race_year INT, driver_name STRING, race_name STRING, points FLOAT")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def races(spark):
    return spark.createDataFrame([(1, 2019, 5, "r1", 10), (2, 2019, 6, "r2", 10), (3, 2020, 1, "r3", 11), (4, 2019, None, "r4", None)],
                                 "race_id INT, race_year INT, round INT, name STRING, circuit_id INT")


def test_both_forms_of_the_race_filter(spark):
    for keep in (explore.filter_races_sql, explore.filter_races_columns):
        assert rows(keep(races(spark), 2019, 5).select("race_id")) == [(1,)]


def test_filters_by_list_and_by_ranges(spark):
    years = spark.createDataFrame([(y,) for y in (2001, 2010, 2011, 2011, 2012, 2020, None)], "y INT")
    assert rows(explore.filter_in_values(years, "y", (2011, 2020, 1999))) == [(2011,), (2011,), (2020,)]
    assert rows(explore.filter_in_values(years, "y", ())) == []
    assert rows(explore.filter_ranges(years, "y", [(2001, 2011), (2011, 2012)])) == [(2001,), (2010,), (2011,), (2011,), (2012,)]


def test_circuits_without_a_race_of_the_season(spark):
    circuits = spark.createDataFrame([(10, "Monza", "l", "IT"), (11, "Spa", "l", "BE"), (12, "Imola", "l", "IT"), (70, "Far", "l", "X")],
                                     "circuit_id INT, name STRING, location STRING, country STRING")
    assert rows(explore.circuits_without_races(circuits, races(spark)).select("circuit_name")) == [("Imola",), ("Spa",)]


def test_totals_of_a_season_and_of_one_driver(spark):
    assert rows(explore.aggregate_basics(results(spark), 2019)) == [(4, 4, 2, 31.0)]
    assert rows(explore.aggregate_basics(results(spark), 1900)) == [(0, 0, 0, None)]
    assert rows(explore.driver_filtered_totals(results(spark), 2020, "A")) == [(1.0, 1)]


def test_rank_by_points_shares_ties_and_puts_unknown_totals_last(spark):
    ranked = explore.season_points_rank(results(spark), (2019, 2020)).select("race_year", "driver_name", "total_points", "rank")
    assert rows(ranked) == [(2019, "A", 15.5, 1), (2019, "B", 15.5, 1), (2019, None, None, 3), (2020, "A", 1.0, 2), (2020, "a", 7.0, 1)]


def test_preview_takes_the_first_rows_in_order(spark):
    first = explore.preview_rows(results(spark), 2, [F.desc_nulls_last("points"), "driver_name"])
    assert [r.points for r in first.collect()] == [15.5, 10.0]


def test_external_table_reads_files_in_place_and_a_layer_can_be_reset(spark):
    path, layer = fresh_dir(spark, "external"), "made_up_layer"
    results(spark).write.partitionBy("race_year").parquet(path)
    sinks.reset_layer(spark, layer, fresh_dir(spark, layer))
    table = sinks.register_external_table(spark, f"{layer}.found", path, partitioned=True)
    assert rows(table.groupBy("race_year").count()) == [(2019, 4), (2020, 3), (2021, 1)]
    assert all(file.startswith("file:") and path in file for file in table.inputFiles())
    kept = fresh_dir(spark, "kept")
    sinks.reset_layer(spark, layer, kept)
    assert all(t.isTemporary for t in spark.catalog.listTables(layer)) and kept in spark.catalog.getDatabase(layer).locationUri
    assert spark.read.parquet(path).count() == len(RESULTS)
    spark.sql(f"DROP DATABASE {layer}")


def test_delivery_dates_of_several_feeds(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    expected = {r[0] for feed in ("races", "drivers") for r in raw.read_landing(spark, root, feed).select("file_date").distinct().collect()}
    assert rows(raw.delivery_dates(spark, root, ("races", "drivers"))) == [(d,) for d in sorted(expected)]
