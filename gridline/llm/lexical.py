"""Ranking documents by the terms they share with search items.

The index keeps a Bloom signature of each document's terms, stored as bit slices: row i of a
block holds bit i of the signatures of up to 256 documents. The documents that may hold a term
are the bitwise AND of a few rows. A term that occurs often enters once for each power of two
that its count reaches, so the rows also bound how often a document holds it.

Summed with the weights of an item's terms, the rows bound the score of every document from
above. A search scores the documents of highest bound exactly, takes the lowest score of their
best as threshold, and then scores exactly every document whose bound reaches it. False hits of
the signatures cost time but never change a result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridline.llm.arrays import BYTE_VALUES, LOWER, Texts, hash_spans, mix, slices, texts_of
from gridline.llm.tables import stored

ITEMS_AT_ONCE = 1000
BLOCK = 256
BLOCK_BITS = 1 << 26
BITS_PER_ENTRY = 12
HASHES = 3
LEVELS = 8

#: Letters, digits and all bytes of characters beyond ASCII.
TERM = np.zeros(256, bool)
TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


@dataclass
class Terms:
    """The terms of some texts in order: their bytes without gaps, where each begins, and its text."""

    data: np.ndarray
    offsets: np.ndarray
    owner: np.ndarray

    @cached_property
    def strings(self) -> pa.Array:
        return pa.Array.from_buffers(pa.large_binary(), len(self.owner), [
            None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)])

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(BYTE_VALUES[self.data], self.offsets[:-1], self.offsets[1:])


def terms_of(texts: Texts) -> Terms:
    inside = TERM[texts.data]
    fresh = np.ones(len(inside) + 1, bool)
    fresh[1:] = ~inside
    fresh[texts.offsets[:-1]] = True
    starts = np.flatnonzero(inside & fresh[:-1])
    before = np.append(0, np.cumsum(inside))
    return Terms(LOWER[texts.data[inside]], np.append(before[starts], before[-1]).astype(np.int64),
                 np.searchsorted(texts.offsets, starts, "right") - 1)


def slice_of(hashes: np.ndarray, level: int, i: int, bits: int) -> np.ndarray:
    """The i-th row that stands for each term occurring at least 2**level times."""
    h = mix(hashes + np.uint64(level))
    return ((h & np.uint64(0xFFFFFFFF)) + np.uint64(i) * (h >> np.uint64(32))) % np.uint64(bits)


def build_index(docs: DataFrame) -> DataFrame:
    """Bit-sliced signatures of the terms of ``docs`` (doc_id, text), in blocks of similar documents.

    Every row counts as a document of its own. One without terms is left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch):
                yield from blocks(np.asarray(rows.column("doc_id")), terms_of(texts), len(texts))

    def blocks(ids: np.ndarray, terms: Terms, n: int) -> Iterator[pa.RecordBatch]:
        order = np.lexsort((terms.hashes, terms.owner))
        owner, hashes = terms.owner[order], terms.hashes[order]
        begins = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1]))[:len(owner)])
        times = np.diff(np.append(begins, len(owner)))
        owner, hashes = owner[begins], hashes[begins]
        levels = [times >> level > 0 for level in range(LEVELS)]
        entries = sum(np.bincount(owner[have], minlength=n) for have in levels)
        lengths = np.bincount(terms.owner, minlength=n)
        left = np.argsort(-entries, kind="stable")[:np.count_nonzero(entries)]
        while len(left):
            bits = BITS_PER_ENTRY * int(entries[left[0]])
            some, left = np.split(left, [max(1, min(BLOCK, BLOCK_BITS // bits))])
            column = np.full(n, -1)
            column[some] = np.arange(len(some))
            table = np.zeros((bits, len(some)), bool)
            for level, have in enumerate(levels):
                have = have & (column[owner] >= 0)
                for i in range(HASHES):
                    table[slice_of(hashes[have], level, i, bits), column[owner[have]]] = True
            yield pa.RecordBatch.from_pylist([{
                "doc_ids": ids[some].tolist(), "lengths": lengths[some].tolist(), "bits": bits,
                "slices": np.packbits(table, axis=1).tobytes()}])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_ids array<long>, lengths array<long>, bits long, slices binary")


@dataclass
class Items:
    """Some search items: the terms of all, and for each item which of them it holds."""

    ids: list
    terms: pa.Array
    hashes: np.ndarray
    members: np.ndarray
    begins: np.ndarray
    weights: np.ndarray | None = None
    documents: int = 0
    words: int = 0

    def totals(self, values: np.ndarray) -> np.ndarray:
        """For each item the weighted sum of the values of its terms."""
        return np.add.reduceat((values.T * self.weights).T[self.members], self.begins)

    def share(self, times: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What a term adds for each unit of its weight, by its count and the document's length."""
        norm = 50 + 50 * lengths * self.documents // self.words
        return 1_000_000_000 * times // (1000 * times + 20 * norm)


def items_of(rows: list) -> Items | None:
    """Items of (item_id, text) rows; those without terms are left out."""
    terms = terms_of(texts_of(pa.array([text for _, text in rows], pa.string())))
    if not len(terms.owner):
        return None
    distinct = terms.strings.unique()
    pairs = np.unique(terms.owner * len(distinct) + np.asarray(pc.index_in(terms.strings, distinct)))
    owner, members = np.divmod(pairs, len(distinct))
    held, begins = np.unique(owner, return_index=True)
    return Items([rows[i][0] for i in held], distinct, terms_of(Texts(
        *_spaced(distinct))).hashes, members, begins)


def _spaced(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    joined = [w.as_py() for w in words]
    return np.frombuffer(b"".join(joined), np.uint8), np.append(0, np.cumsum([len(w) for w in joined]))


def weighted(docs: DataFrame, items: Items) -> Items:
    """The items with term weights, from counts over all documents."""
    terms, n = items.terms, len(items.terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n + 2, np.int64)
        for batch in batches:
            for _, texts in slices(batch):
                found = terms_of(texts)
                at = pc.index_in(found.strings, terms)
                known = np.asarray(at.is_valid())
                pairs = np.unique(found.owner[known] * n + np.asarray(at.drop_null()))
                counts[:n] += np.bincount(pairs % n, minlength=n)
                counts[n:] += len(np.unique(found.owner)), len(found.owner)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(n + 2)), pa.array(counts)], ["term", "n"])

    counts = np.zeros(n + 2, np.int64)
    for term, count in docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        counts[term] = count
    *held, documents, words = counts.tolist()
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in held])
    return Items(items.ids, terms, items.hashes, items.members, items.begins, weights, documents, words)


def bounds(items: Items, bits: int, lengths: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Upper bounds of the scores of one index block, by item and document."""
    rows = rows.reshape(bits, -1)
    shares = np.zeros((len(items.terms), len(lengths)), np.int64)
    some, held, below = np.arange(len(items.terms)), None, np.zeros(len(lengths), np.int64)
    for level in range(LEVELS):
        here = reduce(np.bitwise_and, (rows[slice_of(items.hashes[some], level, i, bits)] for i in range(HASHES)))
        here = here if held is None else here & held
        any_left = here.any(1)
        some, held = some[any_left], here[any_left]
        most = lengths if level == LEVELS - 1 else np.minimum(lengths, (2 << level) - 1)
        share = items.share(most, lengths)
        shares[some] += np.unpackbits(held, axis=1, count=len(lengths)) * (share - below)
        below = share
    return items.totals(shares)


def highest_bounds(index: DataFrame, items: Items, k: int) -> DataFrame:
    """item and doc_id: for each item the k documents of highest bound in each task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((len(items.ids), 0), np.int64)
        ids = best
        for row in (row for batch in batches for row in batch.to_pylist()):
            found = bounds(items, row["bits"], np.array(row["lengths"]), np.frombuffer(row["slices"], np.uint8))
            best = np.hstack([best, found])
            ids = np.hstack([ids, np.broadcast_to(np.array(row["doc_ids"]), found.shape)])
            if best.shape[1] > k:
                top = np.argpartition(-best, k - 1)[:, :k]
                best, ids = np.take_along_axis(best, top, 1), np.take_along_axis(ids, top, 1)
        item, at = np.nonzero(best)
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(ids[item, at]), pa.array(best[item, at])],
                                         ["item", "doc_id", "bound"])

    order = Window.partitionBy("item").orderBy(F.desc("bound"), "doc_id")
    return (index.mapInArrow(run, "item long, doc_id long, bound long")
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).select("item", "doc_id"))


def not_excluded(index: DataFrame, items: Items, least: np.ndarray) -> DataFrame:
    """item and doc_id wherever the bound reaches the item's least score."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            found = bounds(items, row["bits"], np.array(row["lengths"]), np.frombuffer(row["slices"], np.uint8))
            item, at = np.nonzero(found >= least[:, None])
            yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(np.array(row["doc_ids"])[at])], ["item", "doc_id"])

    return index.mapInArrow(run, "item long, doc_id long")


def exact_scores(docs: DataFrame, items: Items) -> DataFrame:
    """item, doc_id and score (above 0) of documents whose column ``items`` lists what to score them for."""
    n = len(items.terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch):
                terms = terms_of(texts)
                at = np.asarray(pc.fill_null(pc.index_in(terms.strings, items.terms), n))
                cuts = np.searchsorted(terms.owner, np.arange(len(texts) + 1))
                found = []
                for doc_id, wanted, a, b in zip(rows.column("doc_id").to_pylist(), rows.column("items").to_pylist(), cuts, cuts[1:]):
                    times = np.bincount(at[a:b], minlength=n + 1)[:n]
                    totals = items.totals(items.share(times, b - a))
                    found += [(item, doc_id, totals[item]) for item in wanted if totals[item] > 0]
                columns = zip(*found) if found else [[]] * 3
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "doc_id", "score"])

    return docs.select("doc_id", "text", "items").mapInArrow(run, "item long, doc_id long, score long")


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 50, index: DataFrame | None = None) -> DataFrame:
    """The k documents of highest score above 0 for each item: item_id, rank (from 1), doc_id, score.

    Terms are runs of letters, digits and characters beyond ASCII, with A to Z in lower case.
    Equal scores rank by doc_id. Every row of ``docs`` counts as a document and every row of
    ``queries`` (item_id, text) as an item. Null and empty texts hold no term: such a document
    is never found, such an item finds nothing. ``queries`` may hold any number of rows; the
    index is read twice for each thousand.
    """
    if index is None:
        index = stored(build_index(docs), "signatures")
    kind, results = queries.schema["item_id"].dataType.simpleString(), []
    for rows in batched(queries.select("item_id", "text").toLocalIterator(), ITEMS_AT_ONCE):
        items = items_of(rows)
        items = items and weighted(docs, items)
        if not items or not items.words:
            continue
        first = highest_bounds(index, items, k).groupBy("doc_id").agg(F.collect_set("item").alias("items"))
        # At most k documents for each of a thousand items.
        scored = exact_scores(docs.select("doc_id", "text").join(F.broadcast(first), "doc_id"), items)
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        last = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == k)
        least = np.ones(len(items.ids), np.int64)
        for item, score in last.select("item", "score").collect():
            least[item] = score
        open_pairs = not_excluded(index, items, least).groupBy("doc_id").agg(F.collect_set("item").alias("items"))
        scored = exact_scores(docs.select("doc_id", "text").join(open_pairs, "doc_id"), items)
        best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = docs.sparkSession.createDataFrame(list(enumerate(items.ids)), f"item long, item_id {kind}")
        results.append(best.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    if results:
        return reduce(DataFrame.union, results)
    return docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
