"""Column helpers on small rows, including malformed and missing values."""

import datetime as dt

from pyspark.sql import functions as F

from gridline.functions import columns as C


def test_combine_date_time(spark):
    rows = [("14:10:00", dt.datetime(2021, 3, 28, 14, 10)), ("24:30:00", None), ("14:60:00", None),
            ("14:10", None), ("TBC", None), ("", None), ("\\N", None), (None, None)]
    df = spark.createDataFrame([(dt.date(2021, 3, 28), t) for t, _ in rows], "d DATE, t STRING")
    got = [r[0] for r in df.select(C.combine_date_time("d", "t")).collect()]
    assert got == [e for _, e in rows]


def test_combine_date_time_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.date(2021, 3, 28), "14:10:00")], "d DATE, t STRING")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        epoch = df.select(F.unix_timestamp(C.combine_date_time("d", "t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert epoch == int(dt.datetime(2021, 3, 28, 14, 10, tzinfo=dt.timezone.utc).timestamp())


def test_names(spark):
    df = spark.createDataFrame([(" Åsa ", "ÖBERG"), ("Jo", None), (None, "X")], "f STRING, s STRING")
    assert [r[0] for r in df.select(C.full_name("f", "s")).collect()] == [" Åsa  ÖBERG", None, None]
    assert [r[0] for r in df.select(C.upper_case("f")).collect()] == [" ÅSA ", "JO", None]
    nested = spark.createDataFrame([((" Åsa", "öberg"), 1), (None, 2)],
                                   "name STRUCT<forename: STRING, surname: STRING>, n INT")
    out = nested.select(C.upper_case_struct(nested, "name")).collect()
    assert tuple(out[0][0]) == (" ÅSA", "ÖBERG") and out[1][0] is None


def test_scores_and_types(spark):
    df = spark.createDataFrame([(1, 12.5), (10, 4.0), (None, -1.5)], "position INT, points FLOAT")
    out = df.select(C.position_points("position").alias("cp"),
                    C.flag_when(F.col("position") == 1).alias("win")).collect()
    assert [(r["cp"], r["win"]) for r in out] == [(10, True), (1, None), (None, None)]
    conformed = C.conform_types(df, "position BIGINT, points INT")
    assert [r["points"] for r in conformed.collect()] == [12, 4, -1]
    assert dict(conformed.dtypes) == {"position": "bigint", "points": "int"}


def test_frame_helpers(spark):
    df = spark.createDataFrame([(1, "a", 2020)], "id INT, v STRING, y INT")
    assert C.move_column_last(df, "id").columns == ["v", "y", "id"]
    assert C.rename_columns(df, {"v": "value", "missing": "x"}).columns == ["id", "value", "y"]
    stamped = C.add_ingestion_date(C.add_lineage(df, "src", "2021-03-21"), dt.datetime(2025, 1, 1))
    row = stamped.first()
    assert (row["data_source"], row["file_date"], row["ingestion_date"]) == ("src", "2021-03-21", dt.datetime(2025, 1, 1))
