"""Property: a replay of random batches equals merging them one at a time."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gridline.operators import merge
from tests import sequential
from tests.util import rows_of

ROW = st.tuples(st.one_of(st.none(), st.integers(1, 4)), st.sampled_from(["a", "b", None]),
                st.sampled_from(["d1", "d2", "d3", "d4"]))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, max_size=14))
def test_replay_equals_one_at_a_time(spark, rows):
    schema = "k BIGINT, v STRING, b STRING"
    table = []
    for b in sorted({r[2] for r in rows}):
        src = [{"k": r[0], "v": r[1], "b": r[2]} for r in rows if r[2] == b]
        nxt = sequential.merge_all(table, src, ("k",))
        if nxt is not None:
            table = nxt
    hist = merge.replay_upserts(spark.createDataFrame(rows, schema), ["k"], batch="b")
    got = rows_of(merge.expand(merge.state_at(hist)))
    assert got == rows_of(spark.createDataFrame([(r["k"], r["v"], r["b"]) for r in table], schema))


CROW = st.tuples(st.one_of(st.none(), st.integers(1, 3)), st.sampled_from(["p", "q"]), st.integers(1, 3),
                 st.sampled_from(["d1", "d2", "d3"]))


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(CROW, max_size=10))
def test_column_replay_equals_one_at_a_time(spark, rows):
    import datetime as dt

    from pyspark.sql import functions as F
    now = dt.datetime(2025, 1, 1)
    table = []
    for b in sorted({r[3] for r in rows}):
        src = [{"k": r[0], "name": r[1], "score": r[2]} for r in rows if r[3] == b]
        nxt = sequential.merge_columns(table, src, ("k",), ("score",), now)
        if nxt is not None:
            table = nxt
    df = spark.createDataFrame(rows, "k BIGINT, name STRING, score INT, b STRING")
    got = merge.expand(merge.replay_column_upserts(df, ["k"], ["score"], F.lit(now).cast("timestamp"), batch="b"))
    cols = ["k", "name", "score", "created_date", "updated_date"]
    expected = spark.createDataFrame([tuple(r[c] for c in cols) for r in table],
                                     "k BIGINT, name STRING, score INT, created_date TIMESTAMP, updated_date TIMESTAMP")
    assert rows_of(got, cols) == rows_of(expected, cols)
