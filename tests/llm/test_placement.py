"""Shards of equal bytes, and nearest neighbours against brute force."""

import numpy as np
import pytest

from gridline.llm import neighbours, sharding


def test_shards_are_even_whole_and_numbered(corpus, odd_texts):
    texts = [f"text {i} " * (1 + i % 40) for i in range(3000)] + ["a copy"] * 500 + odd_texts[:7]
    rows = sharding.shard_documents(corpus(texts), shards=10).toPandas()
    assert sorted(rows["doc_id"]) == list(range(len(texts)))
    assert all(rows["size"] == [len((texts[i] or "").encode()) + 16 for i in rows["doc_id"]])
    bytes_in = rows.groupby("shard")["size"].sum()
    assert len(bytes_in) == 10 and bytes_in.max() - bytes_in.min() <= 4 * rows["size"].max()
    for _, own in rows.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))


def test_sharding_an_empty_table(corpus):
    assert sharding.shard_documents(corpus([])).count() == 0


@pytest.mark.parametrize("shard_rows", [5000, 300])
def test_neighbours_match_brute_force(spark, shard_rows):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 16)).astype(np.float32) * rng.uniform(0.5, 2, (1500, 1)).astype(np.float32)
    vectors[700:760] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, []), (2040, [0.0] * 16), (2060, [float("nan")] * 16), (2080, [None] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    index = neighbours.build_index(table, top=10, shard_rows=shard_rows)
    found = neighbours.search_index(index, table.where("vec_id % 20 = 0"), top=10).toPandas()
    assert set(found["query_id"]) == set(range(0, 1500, 20))
    exact, hits = vectors.astype(np.float64) @ vectors.astype(np.float64).T, 0
    for query, own in found.groupby("query_id"):
        order = [i for i in np.lexsort((np.arange(1500), -exact[query].round(9))) if i != query][:10]
        own = own.sort_values("rank")
        hits += len(set(order) & set(own["vec_id"]))
        assert own["rank"].tolist() == list(range(1, 11)) and own["score"].is_monotonic_decreasing
        assert own["score"].to_numpy() == pytest.approx(exact[query, own["vec_id"]])
    assert hits >= 0.95 * 750


def test_no_vectors(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.search_index(neighbours.build_index(table), table).count() == 0
