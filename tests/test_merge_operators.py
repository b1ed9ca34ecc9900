"""Keyed merges, row-level changes and replays on small hand-built tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridline.operators import merge
from tests import sequential
from tests.util import rows_of

SCHEMA = "k BIGINT, v STRING, b STRING"


def df(spark, rows, schema=SCHEMA):
    return spark.createDataFrame(rows, schema)


def test_upsert_all_rules(spark):
    target = df(spark, [(1, "a", "t"), (2, "b", "t"), (None, "n", "t")])
    source = df(spark, [(1, None, "s"), (3, "c", "s"), (3, "c", "s"), (None, "n", "s")])
    out = merge.upsert_all(target, source, ["k"])
    assert rows_of(out) == rows_of(df(spark, [
        (1, None, "s"),            # matched: replaced whole, a source null overwrites
        (2, "b", "t"),             # unmatched target row stays
        (None, "n", "t"), (None, "n", "s"),   # a null key never matches, so it is inserted again
        (3, "c", "s"), (3, "c", "s"),          # unmatched source repeats are all inserted
    ]))


def test_upsert_all_raises_only_when_a_stored_row_matches_twice(spark):
    target = df(spark, [(1, "a", "t")])
    # Repeated key 5 matches nothing stored: allowed. Key 1 twice: ambiguous.
    fine = df(spark, [(5, "x", "s"), (5, "x", "s")])
    assert merge.upsert_all(target, fine, ["k"]).count() == 3
    bad = df(spark, [(1, "x", "s"), (1, "y", "s")])
    with pytest.raises(Exception) as err:
        merge.upsert_all(target, bad, ["k"]).collect()
    assert merge.is_ambiguous_merge(err.value)


def test_upsert_columns_stamps(spark):
    schema = "k BIGINT, v STRING, w STRING, created DATE, updated DATE"
    target = spark.createDataFrame([(1, "a", "keep", dt.date(2021, 1, 1), None)], schema)
    source = spark.createDataFrame([(1, "A", "ignored"), (2, "B", "new")], "k BIGINT, v STRING, w STRING")
    today = F.lit(dt.date(2022, 2, 2))
    out = merge.upsert_columns(target, source, ["k"], ["v"], ["k", "v"], today,
                               created="created", updated="updated")
    assert rows_of(out) == rows_of(spark.createDataFrame([
        (1, "A", "keep", dt.date(2021, 1, 1), dt.date(2022, 2, 2)),
        (2, "B", None, dt.date(2022, 2, 2), None)], schema))


def test_insert_update_delete(spark):
    t = df(spark, [(1, "a", "t"), (2, None, "t"), (3, "c", "t")])
    s = df(spark, [(1, "zz", "s"), (4, "d", "s"), (None, "n", "s")])
    assert rows_of(merge.insert_missing(t, s, ["k"])) == rows_of(
        df(spark, [(1, "a", "t"), (2, None, "t"), (3, "c", "t"), (4, "d", "s"), (None, "n", "s")]))
    # The condition is null for v = null: update leaves the row, delete keeps it.
    up = merge.update_where(t, F.col("v") != "a", {"b": F.lit("u")})
    assert rows_of(up) == rows_of(df(spark, [(1, "a", "t"), (2, None, "t"), (3, "c", "u")]))
    assert rows_of(merge.delete_where(t, F.col("v") != "a")) == rows_of(df(spark, [(1, "a", "t"), (2, None, "t")]))


BATCHES = [
    # batch d1 inserts key 1 twice (two copies) and key 2 once
    (1, "x", "d1"), (1, "x", "d1"), (2, "y", "d1"), (None, "n", "d1"),
    # d2 replaces key 1 (both copies) and adds key 3
    (1, "x2", "d2"), (3, "z", "d2"),
    # d3 is rejected: key 2 arrives twice and is already stored
    (2, "p", "d3"), (2, "q", "d3"), (4, "w", "d3"),
    # d4 brings key 3 twice: allowed only if 3 were new, but it is stored, so rejected too
    (3, "r", "d4"), (3, "r", "d4"),
    # d5 brings key 4 twice: new (d3 was rejected), so both copies are inserted
    (4, "w", "d5"), (4, "w", "d5"), (None, "n", "d5"),
]


def _sequential(rows):
    table = []
    for b in sorted({r[2] for r in rows}):
        src = [{"k": r[0], "v": r[1], "b": r[2]} for r in rows if r[2] == b]
        nxt = sequential.merge_all(table, src, ("k",))
        if nxt is not None:
            table = nxt
    return table


def test_replay_equals_sequential(spark):
    hist = merge.replay_upserts(df(spark, BATCHES), ["k"], batch="b")
    got = rows_of(merge.expand(merge.state_at(hist)))
    exp = rows_of(df(spark, [(r["k"], r["v"], r["b"]) for r in _sequential(BATCHES)]))
    assert got == exp
    # The state after d2 holds two copies of the replacement row of key 1.
    after_d2 = rows_of(merge.expand(merge.state_at(hist, "d2")).where("k = 1"))
    assert after_d2 == rows_of(df(spark, [(1, "x2", "d2"), (1, "x2", "d2")]))


def test_replay_continues_from_stored_state(spark):
    first = [r for r in BATCHES if r[2] <= "d2"]
    rest = [r for r in BATCHES if r[2] > "d2"]
    stored = merge.expand(merge.state_at(merge.replay_upserts(df(spark, first), ["k"], batch="b")))
    new = df(spark, rest).withColumn("_b", F.col("b"))
    cont = merge.replay_upserts(new, ["k"], batch="_b", base=stored)
    got = rows_of(merge.expand(merge.state_at(cont)).drop("_b"))
    assert got == rows_of(df(spark, [(r["k"], r["v"], r["b"]) for r in _sequential(BATCHES)]))


def test_expand_spreads_large_counts(spark, monkeypatch):
    monkeypatch.setattr(merge, "EXPAND_CHUNK", 3)
    counted = spark.createDataFrame([("a", 10), ("b", 2), ("c", 3)], "v STRING, _w LONG")
    out = merge.expand(counted)
    assert sorted(r["v"] for r in out.collect()) == ["a"] * 10 + ["b"] * 2 + ["c"] * 3


def test_is_ambiguous(spark):
    target = df(spark, [(1, "a", "t"), (None, "n", "t")])
    assert not merge.is_ambiguous(target, df(spark, [(2, "x", "s"), (2, "y", "s"), (None, "n", "s"), (None, "m", "s")]), ["k"])
    assert merge.is_ambiguous(target, df(spark, [(1, "x", "s"), (1, "y", "s")]), ["k"])


def test_replay_with_a_heavily_repeated_key(spark, monkeypatch):
    # One key arrives 300,000 times in its first batch (a third of all rows), then a later
    # batch corrects it; every stored copy must take the correction.
    monkeypatch.setattr(merge, "EXPAND_CHUNK", 7_000)
    hot = spark.range(300_000).select(F.lit(1).cast("long").alias("k"), F.lit("x").alias("v"), F.lit("d1").alias("b"))
    rest = spark.range(2, 600_002).select(F.col("id").alias("k"), F.lit("y").alias("v"), F.lit("d1").alias("b"))
    fix = df(spark, [(1, "x2", "d2"), (5, "y2", "d2")])
    hist = merge.replay_upserts(hot.unionByName(rest).unionByName(fix), ["k"], batch="b")
    out = merge.expand(merge.state_at(hist))
    counts = {(r["k"], r["v"]): r["n"] for r in out.where("k IN (1, 5)").groupBy("k", "v")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {(1, "x2"): 300_000, (5, "y2"): 1}
    assert out.count() == 900_000


def exchanges_of_whole_rows(df):
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return plan.count("Aggregate [")


def test_replay_folds_copies_only_where_a_key_has_many(spark, monkeypatch):
    batches = spark.createDataFrame([(1, "a", "1")] * 5 + [(1, "b", "2"), (2, "c", "1")], "k int, v string, b string")
    def table():
        hist = merge.replay_upserts(batches, ["k"], batch="b")
        return exchanges_of_whole_rows(hist), sorted(tuple(r) for r in merge.expand(merge.state_at(hist)).select("k", "v").collect())
    plain, rows = table()
    monkeypatch.setattr(merge, "MANY_ROWS", 4)
    folded, same = table()
    assert plain == 0 and folded > 0
    assert rows == same == [(1, "b")] * 5 + [(2, "c")]
