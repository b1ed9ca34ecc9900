"""Approximate nearest neighbours by inner product, with one navigable small-world graph per shard.

Distinct vectors are dealt to shards of bounded size. Each shard builds a hierarchy of graphs:
every vector is in the lowest level, and each higher level holds a sixteenth of the one below. A
vector is linked to near ones that are not nearer to each other, and they back to it. The graph
is stored as flat arrays in one row of a table. A query walks down the levels to the nearest
vector it can find, then keeps the best vectors seen while it spreads over the lowest level. The
results of all shards are merged, with inner products in double precision on the given vectors.

The largest inner product is the nearest vector after one coordinate is added that brings all
vectors to the same length, so the graphs are built on that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridline.llm.tables import stored

SHARD_ROWS = 1 << 14
QUERY_BLOCK = 1 << 11
LINKS = 24
CANDIDATES = 80
BREADTH = 224
THINNING = 16
TOP = 20


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), np.float32).reshape(-1, width)


def nearest(vectors: np.ndarray, many: int) -> np.ndarray:
    """For each row the ``many`` rows of the largest inner product with it, nearest first, without itself."""
    found = np.empty((len(vectors), many), np.int32)
    for at in range(0, len(vectors), 512):
        block = vectors[at:at + 512] @ vectors.T
        block[np.arange(len(block)), np.arange(at, at + len(block))] = -np.inf
        top = np.argpartition(-block, many - 1, axis=1)[:, :many] if many < len(vectors) else np.argsort(-block, axis=1)
        order = np.argsort(-np.take_along_axis(block, top, 1), axis=1, kind="stable")
        found[at:at + 512] = np.take_along_axis(top, order, 1)[:, :many]
    return found


def link(vectors: np.ndarray) -> np.ndarray:
    """Neighbours of each row, 2 * LINKS wide, -1 where there are fewer.

    A candidate is taken if it is nearer to the row than to every neighbour taken before it.
    """
    n = len(vectors)
    links = np.full((n, 2 * LINKS), -1, np.int32)
    if n < 2:
        return links
    near = nearest(vectors, min(CANDIDATES, n - 1))
    forward = np.full((n, LINKS), -1, np.int32)
    for at in range(0, n, 1024):
        own = near[at:at + 1024]
        around = vectors[own]
        between = around @ around.transpose(0, 2, 1)
        to_row = np.einsum("ijk,ik->ij", around, vectors[at:at + 1024])
        taken = np.zeros(own.shape, bool)
        for j in range(own.shape[1]):
            hidden = (taken[:, :j] & (between[:, j, :j] > to_row[:, j:j + 1])).any(1)
            taken[:, j] = ~hidden & (taken.sum(1) < LINKS)
        taken[:, :4] = True
        order = np.argsort(~taken, axis=1, kind="stable")[:, :LINKS]
        chosen = np.where(np.take_along_axis(taken, order, 1), np.take_along_axis(own, order, 1), -1)
        forward[at:at + 1024, :chosen.shape[1]] = chosen
    source, slot = np.nonzero(forward >= 0)
    target = forward[source, slot]
    pairs = np.concatenate([np.stack([source, slot, target], 1), np.stack([target, slot + LINKS, source], 1)])
    _, first = np.unique(pairs[:, 0] * n + pairs[:, 2], return_index=True)
    pairs = pairs[first]
    pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
    place = np.arange(len(pairs)) - np.searchsorted(pairs[:, 0], pairs[:, 0])
    fits = place < 2 * LINKS
    links[pairs[fits, 0], place[fits]] = pairs[fits, 2]
    return links


def build_levels(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each level, lowest first, its members and their neighbours as positions among the members."""
    lengths = np.einsum("ij,ij->i", vectors, vectors)
    lifted = np.column_stack([vectors, np.sqrt(np.maximum(lengths.max(initial=0) - lengths, 0))]).astype(np.float32)
    members, levels = np.arange(len(vectors), dtype=np.int32), []
    order = np.random.default_rng(11).permutation(len(vectors)).astype(np.int32)
    while len(members):
        levels.append((members, link(lifted[members])))
        if len(members) <= THINNING:
            break
        members = np.sort(order[:len(members) // THINNING])
    return levels


def search(vectors: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]], queries: np.ndarray,
           breadth: int) -> np.ndarray:
    """Positions of the ``breadth`` best vectors found for each query, best first, -1 where there are fewer."""
    each = np.arange(len(queries))
    members, _ = levels[-1]
    at = members[np.argmax(queries @ vectors[members].T, axis=1)]
    for members, links in levels[-2:0:-1]:
        best, moved = np.einsum("ij,ij->i", queries, vectors[at]), each
        while len(moved):
            near = links[np.searchsorted(members, at[moved])]
            ids = members[near]
            score = np.where(near >= 0, np.einsum("ijk,ik->ij", vectors[ids], queries[moved]), -np.inf)
            step = score.argmax(1)
            better = score[np.arange(len(moved)), step] > best[moved]
            at[moved[better]] = ids[np.arange(len(moved)), step][better]
            best[moved[better]] = score.max(1)[better]
            moved = moved[better]
    links = levels[0][1]
    found = np.full((len(queries), breadth), -1, np.int32)
    score = np.full((len(queries), breadth), -np.inf, np.float32)
    spread = np.ones((len(queries), breadth), bool)
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    starts = np.unique(levels[min(1, len(levels) - 1)][0][:8])
    for first in (at[:, None], np.broadcast_to(starts[:breadth - 1], (len(queries), min(len(starts), breadth - 1)))):
        for k in range(first.shape[1]):
            new = ~seen[each, first[:, k]]
            slot = np.argmin(score, axis=1)
            rows = each[new]
            found[rows, slot[new]] = first[new, k]
            score[rows, slot[new]] = np.einsum("ij,ij->i", queries[new], vectors[first[new, k]])
            spread[rows, slot[new]] = False
            seen[rows, first[new, k]] = True
    active = each
    while len(active):
        waiting = np.where(spread[active], -np.inf, score[active])
        slot = waiting.argmax(1)
        going = waiting[np.arange(len(active)), slot] > -np.inf
        active, slot = active[going], slot[going]
        if not len(active):
            break
        spread[active, slot] = True
        near = links[found[active, slot]]
        new = (near >= 0) & ~seen[active[:, None], near]
        seen[active[:, None], near] = True
        gain = np.where(new, np.einsum("ijk,ik->ij", vectors[near], queries[active]), -np.inf)
        scores = np.hstack([score[active], gain])
        ids = np.hstack([found[active], np.where(new, near, -1)])
        done = np.hstack([spread[active], ~new])
        keep = np.argpartition(-scores, breadth - 1, axis=1)[:, :breadth]
        score[active], found[active], spread[active] = (np.take_along_axis(x, keep, 1) for x in (scores, ids, done))
    return np.take_along_axis(found, np.argsort(-score, axis=1, kind="stable"), 1)


def build_index(vectors: DataFrame, top: int = TOP, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row for each shard: its vectors, the vec_ids of each, and its levels as flat arrays.

    Of equal vectors the index keeps the ``top`` + 1 smallest vec_ids. The others can never be
    among the ``top`` nearest of a query, since ties go to smaller ids.
    """
    same = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = (vectors.select("vec_id", "embedding").where(usable(F.col("embedding")))
                .withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= top + 1)
                .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("vec_ids"))
                .withColumn("width", F.size("embedding")))
    distinct = stored(distinct, "vectors")
    shards = max(1, -(-distinct.count() // shard_rows))
    names = ["shard", "width", "vectors", "ids", "copies", "members", "sizes", "links"]

    def build(rows: pa.Table) -> pa.Table:
        width, ids = rows["width"][0].as_py(), rows["vec_ids"].combine_chunks()
        own = matrix(rows["embedding"], width)
        levels = build_levels(own)
        flat = [own, np.asarray(ids.flatten(), np.int64), np.asarray(ids.value_lengths(), np.int32),
                np.concatenate([m for m, _ in levels]), np.array([len(m) for m, _ in levels], np.int32),
                np.concatenate([x for _, x in levels])]
        return pa.table([[rows["shard"][0].as_py()], [width], *([x.tobytes()] for x in flat)],
                        schema=pa.schema([("shard", pa.int32()), ("width", pa.int32()),
                                          *((n, pa.binary()) for n in names[2:])]))

    dealt = distinct.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int"))
    return stored(dealt.groupBy("width", "shard").applyInArrow(
        build, "shard int, width int, " + ", ".join(f"{n} binary" for n in names[2:])), "vector-index")


def search_index(index: DataFrame, queries: DataFrame, top: int = TOP, breadth: int = BREADTH) -> DataFrame:
    """The ``top`` nearest of each query among all indexed vectors but its own row: query_id, rank, vec_id, score.

    Queries go in blocks to every shard that holds vectors of their width. Unusable query vectors
    get no rows.
    """
    def gather(rows: pa.Table) -> pa.Table:
        width = rows["width"][0].as_py()
        return pa.table({"width": pa.array([width], pa.int32()), "block": pa.array([rows["block"][0].as_py()], pa.int32()),
                         "query_ids": [np.asarray(rows["vec_id"], np.int64).tobytes()],
                         "queries": [matrix(rows["embedding"], width).tobytes()]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                width = row["width"]
                vectors = np.frombuffer(row["vectors"], np.float32).reshape(-1, width)
                ids, copies = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["copies"], np.int32)
                members, links = np.frombuffer(row["members"], np.int32), np.frombuffer(row["links"], np.int32)
                cuts = np.cumsum(np.frombuffer(row["sizes"], np.int32))[:-1]
                levels = list(zip(np.split(members, cuts), np.split(links.reshape(-1, 2 * LINKS), cuts)))
                queries = np.frombuffer(row["queries"], np.float32).reshape(-1, width)
                names = np.frombuffer(row["query_ids"], np.int64)
                begins = np.cumsum(copies) - copies
                for at in range(0, len(queries), 256):
                    block, own = queries[at:at + 256], names[at:at + 256]
                    found = search(vectors, levels, block, max(breadth, top + 1))
                    query, slot = np.nonzero(found >= 0)
                    position = found[query, slot]
                    exact = np.einsum("ij,ij->i", block[query].astype(np.float64), vectors[position].astype(np.float64))
                    each = copies[position]
                    query, exact = np.repeat(query, each), np.repeat(exact, each)
                    vec = ids[np.repeat(begins[position] - np.cumsum(each) + each, each) + np.arange(each.sum())]
                    other = vec != own[query]
                    query, exact, vec = query[other], exact[other], vec[other]
                    order = np.lexsort((vec, -exact, query))
                    query, exact, vec = query[order], exact[order], vec[order]
                    first = np.arange(len(query)) - np.searchsorted(query, query) < top
                    yield pa.RecordBatch.from_arrays([pa.array(own[query[first]]), pa.array(vec[first]),
                                                      pa.array(exact[first])], ["query_id", "vec_id", "score"])

    asked = queries.select("vec_id", "embedding").where(usable(F.col("embedding"))).withColumn("width", F.size("embedding"))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    asked = (asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).groupBy("width", "block")
             .applyInArrow(gather, "width int, block int, query_ids binary, queries binary"))
    found = (asked.join(index, "width").repartition("block", "shard")
             .mapInArrow(run, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))
