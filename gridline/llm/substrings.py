"""Removing passages that occur earlier in the corpus.

A window is a run of words of one document. A window of 20 words can only repeat if the short
windows inside it repeat, so the search goes level by level:

1. Of the 5-word windows inside each 20-word window, the one of least hash is its anchor. Equal
   20-word windows have equal anchors, and neighbours mostly share one, so anchors are few.
   Executors count them over all distinct texts, and only repeated ones survive.
2. Windows of 10 words that hold a surviving anchor need not be counted apart: doubling twice
   from the anchor gives the 20-word windows around it, and only those are compared.
3. The first occurrence of each 20-word window stays; every word of a later one goes.

Copies of a whole text are found by their hash first, so they add nothing to the search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridline.llm.arrays import BYTE_VALUES, Texts, hash_spans, over_texts, ragged, repeated, slices, sum_spans
from gridline.llm.tables import stored

WINDOW = 20


def anchored_windows(texts: Texts, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window its first word, its hash and the hash of its anchor, a window of a quarter its size."""
    words = texts.word_hashes()
    size = max(1, window // 4)
    first, hashes = texts.windows(words, size)
    least = np.full(len(words) + window, np.iinfo(np.uint64).max)
    least[first] = hashes
    span, width = window - size + 1, 1
    while 2 * width <= span:
        least[:-width] = np.minimum(least[:-width], least[width:])
        width *= 2
    at, whole = texts.windows(words, window)
    return at, whole, np.minimum(least[at], least[at + span - width])


def signed(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)


def lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.array(values))


def text_keys(texts: Texts) -> np.ndarray:
    return signed(hash_spans(BYTE_VALUES[texts.data], texts.offsets[:-1], texts.offsets[1:]))


def find_anchors(docs: DataFrame, window: int) -> DataFrame:
    """doc_id, a hash of the text, and its anchors: each once, or twice if windows of it repeat in the text."""
    def make(rows: pa.RecordBatch, texts: Texts) -> dict:
        at, hashes, anchors = anchored_windows(texts, window)
        owner = texts.text_of_word[at]
        twice, _ = repeated(hashes, owner)
        _, before = repeated(anchors, owner)
        _, again = repeated(anchors[twice], owner[twice])
        chosen = np.concatenate([np.flatnonzero(~before), np.flatnonzero(twice)[~again]])
        chosen = chosen[np.argsort(owner[chosen], kind="stable")]
        return {"doc_id": rows.column("doc_id"), "text_key": text_keys(texts),
                "anchors": lists(signed(anchors[chosen]), np.bincount(owner[chosen], minlength=len(texts)))}

    return over_texts(docs.select("doc_id", "text"), make, "doc_id long, text_key long, anchors array<long>")


def packed_texts(docs: DataFrame) -> DataFrame:
    """doc_id and the compressed text, for a shuffle that moves about half the bytes."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(1).compress
        for batch in batches:
            for rows, texts in slices(batch):
                data, cuts = memoryview(np.ascontiguousarray(texts.data)), texts.offsets.tolist()
                packed = [squeeze(data[a:b]) for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(packed, pa.binary())], ["doc_id", "packed"])

    return docs.where("text IS NOT NULL").select("doc_id", "text").mapInArrow(pack, "doc_id long, packed binary")


def in_order(ids: np.ndarray, at: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Windows by hash, then by place in the corpus; of a window that repeated rows bring again, one."""
    order = np.lexsort((at, ids, hashes))
    new = np.ones(len(order), bool)
    for column in (ids, at, hashes):
        new[1:] &= column[order][1:] == column[order][:-1]
    new[1:] = ~new[1:]
    return order[new]


def later_windows(texts_with_anchors: DataFrame, window: int) -> DataFrame:
    """doc_id and the first words of windows whose words occur earlier, in any number of rows.

    Each task settles what repeats within its own batch. So of a window that fills the corpus,
    other tasks see one occurrence for each batch, not one for each document.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            found = []
            opened = [unpack(text) for text in batch.column("packed").to_pylist()]
            batch = batch.append_column("text", pa.array(opened, pa.binary()))
            for rows, texts in slices(batch):
                at, hashes, anchors = anchored_windows(texts, window)
                some = np.isin(signed(anchors), np.asarray(rows.column("anchors").flatten()))
                owner = texts.text_of_word[at[some]]
                ids = np.asarray(rows.column("doc_id"))[owner]
                found.append((ids, at[some] - texts.words_from[owner], signed(hashes[some]), signed(anchors[some])))
            ids, at, hashes, anchors = (np.concatenate(x) for x in zip(*found))
            order = in_order(ids, at, hashes)
            ids, at, hashes, anchors = (x[order] for x in (ids, at, hashes, anchors))
            later = np.zeros(len(order), bool)
            later[1:] = hashes[1:] == hashes[:-1]
            yield run_rows(ids, at, hashes, anchors, later)

    def run_rows(ids, at, hashes, anchors, later) -> pa.RecordBatch:
        anchors = np.where(later, ids, anchors)
        order = np.lexsort((at, later, anchors, ids))
        ids, at, hashes, anchors, later = (x[order] for x in (ids, at, hashes, anchors, later))
        new = np.ones(len(ids), bool)
        new[1:] = (ids[1:] != ids[:-1]) | (anchors[1:] != anchors[:-1]) | (later[1:] != later[:-1])
        begins = np.flatnonzero(new)
        counts = np.diff(np.append(begins, len(ids)))
        open_counts = np.where(later[begins], 0, counts)
        return pa.RecordBatch.from_arrays(
            [pa.array(anchors[begins]), pa.array(ids[begins]), lists(at.astype(np.int32), counts),
             lists(hashes[~later], open_counts)], ["anchor", "doc_id", "at", "hashes"])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            ids, at, hashes = (batch.column(c) for c in ("doc_id", "at", "hashes"))
            counts, known = np.asarray(at.value_lengths()), np.asarray(hashes.value_lengths()) == 0
            each = np.repeat(np.asarray(ids), counts)
            done = np.repeat(known, counts)
            where = np.asarray(at.flatten())
            yield grouped(each[done], where[done])
            parts.append((each[~done], where[~done], np.asarray(hashes.flatten())))
        if parts:
            ids, at, hashes = (np.concatenate(x) for x in zip(*parts))
            order = in_order(ids, at, hashes)
            later = order[1:][hashes[order][1:] == hashes[order][:-1]]
            yield grouped(ids[later], at[later])

    def grouped(ids: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((at, ids))
        names, counts = np.unique(ids, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(names), lists(at[order].astype(np.int32), counts)], ["doc_id", "at"])

    return (texts_with_anchors.mapInArrow(compare, "anchor long, doc_id long, at array<int>, hashes array<long>")
            .repartition("anchor").mapInArrow(settle, "doc_id long, at array<int>"))


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows and columns of ``docs`` with the rest of each text, and n_words and n_removed.

    A word goes if a window of ``window`` words that covers it also starts earlier: in a document
    of smaller doc_id, or before in the same one. What stays keeps its white space. A text of
    fewer words never changes, a null text stays null. doc_id names a document: a row that
    repeats one is treated like the other.
    """
    names = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    gone_at, gone_whole = (name + "_" * max(map(len, names)) for name in ("gone_at", "gone_whole"))
    anchors = stored(find_anchors(docs, window), "anchors")
    first = anchors.where("size(anchors) > 0").groupBy("text_key").agg(F.min("doc_id").alias("first_id"))
    marked = anchors.join(first, "text_key")
    copies = marked.where("doc_id <> first_id").select("doc_id", F.lit(True).alias("copy"))
    each = marked.where("doc_id = first_id").select("doc_id", F.explode("anchors").alias("anchor"))
    repeated = each.groupBy("anchor").count().where("count > 1").select("anchor")
    survivors = each.join(repeated, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    later = later_windows(packed_texts(docs).join(survivors, "doc_id"), window)
    gone = (later.select("doc_id", "at", F.lit(False).alias("copy"))
            .unionByName(copies.select("doc_id", F.array().cast("array<int>").alias("at"), "copy"))
            .groupBy("doc_id").agg(F.flatten(F.collect_list("at")).alias("gone_at"), F.max("copy").alias("gone_whole")))
    gone = stored(gone.withColumnsRenamed({"gone_at": gone_at, "gone_whole": gone_whole}), "repeated-windows")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(names).schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch):
                n = texts.word_counts
                at = rows.column(gone_at).fill_null([])
                owner = np.repeat(np.arange(len(texts)), np.asarray(at.value_lengths()))
                start = np.asarray(at.flatten()) + texts.words_from[owner]
                fits = start + window <= texts.words_from[owner + 1]
                edge = np.bincount(start[fits], minlength=n.sum() + 1) - np.bincount(start[fits] + window, minlength=n.sum() + 1)
                gone = np.cumsum(edge)[:-1] > 0
                gone |= np.asarray(rows.column(gone_whole).fill_null(False))[texts.text_of_word]
                removed = sum_spans(gone.astype(np.int64), texts.words_from)
                last = np.append(texts.starts[1:], 0)
                final = texts.words_from[1:][n > 0] - 1
                last[final] = texts.offsets[1:][n > 0]
                keep = np.ones(len(texts.data), bool)
                keep[ragged(texts.starts[gone], (last - texts.starts)[gone])] = False
                left = np.append(0, np.cumsum(keep))[texts.offsets]
                text = pa.Array.from_buffers(pa.string(), len(texts), [
                    None, pa.py_buffer(left.astype(np.int32)), pa.py_buffer(texts.data[keep])])
                text = pa.compute.if_else(rows.column("text").is_null(), None, text)
                columns = [text if c == "text" else rows.column(c) for c in names]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(n.astype(np.int64)), pa.array(removed)],
                                                 [*names, "n_words", "n_removed"])

    return (docs.select(names).join(gone, "doc_id", "left")
            .mapInArrow(cut, f"{schema}, n_words long, n_removed long"))
