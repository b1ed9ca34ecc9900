"""Removing every byte string of a given length that occurs more than once in the corpus.

A window is ``window`` consecutive bytes of one text. Windows repeat only where shorter strings
inside them repeat, which lets Spark bring together what has to be compared:

1. Of the strings of a quarter of the length inside a window, those of least hash are its anchors.
   Equal windows have equal anchors, and neighbours mostly share theirs, so anchors are few.
   They are counted over all distinct texts; only repeated ones go on.
2. Around each place of a repeated anchor the text is cut out, as far as windows reach that hold it.
   Equal cuttings of one batch are settled there, and one of them stands for all elsewhere.
3. Cuttings meet by anchor. The suffixes that begin at the anchors are merge-sorted, and so are the
   reversed texts before them. Two suffixes are compared by their common extension, found by binary
   search over prefix hashes. The finished order is checked byte by byte, so hashes that clash by
   chance cannot change the result.
4. A window repeats if two cuttings agree on enough bytes on both sides of the anchor, which the
   common extensions of neighbours in both orders tell for all cuttings at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridline.llm.arrays import BASE, BYTE_VALUES, INVERSE, Texts, binaries, mix, over_texts, powers, ragged, repeated, slices, sum_spans
from gridline.llm.substrings import lists, packed_texts, signed
from gridline.llm.tables import stored

WINDOW = 200
CUTTINGS_AT_ONCE = 1 << 15
PLACE = "anchor long, doc_id long, at int, before int, cutting binary"


def sliding(best: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """The least or greatest of every ``size`` neighbouring values."""
    out, width = values, 1
    while 2 * width <= size:
        out = best(out[:-width], out[width:])
        width *= 2
    return best(out[:len(values) - size + 1], out[size - width:])


def anchors_of(texts: Texts, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of all anchors and their hashes."""
    size, n = max(1, window // 4), len(texts.data)
    span = window - size + 1
    if n < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.arange(n - size + 1)
    sums = np.append(np.uint64(0), np.cumsum(BYTE_VALUES[texts.data] * powers(BASE, n)))
    # Different strings may share a hash here: that only makes more texts meet.
    hashes = mix((sums[size:] - sums[:-size]) * powers(INVERSE, len(at))) | np.uint64(1)
    least = sliding(np.minimum, hashes, span)
    ends = np.repeat(texts.offsets[1:], np.diff(texts.offsets))
    least[at[:len(least)] + window > ends[:len(least)]] = 0
    padded = np.zeros(len(hashes) + span - 1, np.uint64)
    padded[span - 1:span - 1 + len(least)] = least
    chosen = np.flatnonzero(sliding(np.maximum, padded, span) == hashes)
    return chosen, signed(hashes[chosen])


def owners(texts: Texts, at: np.ndarray) -> np.ndarray:
    return np.searchsorted(texts.offsets, at, "right") - 1


def find_anchors(docs: DataFrame, window: int) -> DataFrame:
    """doc_id, a digest of the text, and its anchors: each once, or twice if it repeats in the text."""
    def make(rows: pa.RecordBatch, texts: Texts) -> dict:
        at, hashes = anchors_of(texts, window)
        owner = owners(texts, at)
        _, before = repeated(hashes, owner)
        _, third = repeated(hashes[before], owner[before])
        keep = ~before
        keep[np.flatnonzero(before)[~third]] = True
        data, cuts = memoryview(np.ascontiguousarray(texts.data)), texts.offsets.tolist()
        digests = [sha256(data[a:b]).digest()[:16] for a, b in zip(cuts, cuts[1:])]
        return {"doc_id": rows.column("doc_id"), "digest": pa.array(digests, pa.binary()),
                "anchors": lists(hashes[keep], np.bincount(owner[keep], minlength=len(texts)))}

    return over_texts(docs.select("doc_id", "text"), make, "doc_id long, digest binary, anchors array<long>")


def cuttings(texts_with_anchors: DataFrame, window: int) -> DataFrame:
    """The text around every repeated anchor, and the places settled on the way.

    Each row holds anchor, doc_id, the place of the anchor in the text, how many bytes of the
    cutting lie before it, and the cutting. Without doc_id a cutting is only there for others to
    meet. Without cutting the row is a result: bytes ``at`` to ``before`` of the document repeat.
    """
    reach = window - max(1, window // 4)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            opened = pa.array([unpack(text) for text in batch.column("packed").to_pylist()], pa.large_binary())
            pieces = []
            for rows, texts in slices(batch.append_column("text", opened)):
                at, anchors = anchors_of(texts, window)
                some = np.isin(anchors, np.asarray(rows.column("anchors").flatten()))
                at, anchors = at[some], anchors[some]
                for i in range(0, len(at), CUTTINGS_AT_ONCE):
                    pieces.append(cut(rows, texts, at[i:i + CUTTINGS_AT_ONCE], anchors[i:i + CUTTINGS_AT_ONCE]))
                    if sum(p.num_rows for p in pieces) > CUTTINGS_AT_ONCE:
                        yield from settled(pa.Table.from_batches(pieces), window)
                        pieces = []
            if pieces:
                yield from settled(pa.Table.from_batches(pieces), window)

    def cut(rows: pa.RecordBatch, texts: Texts, at: np.ndarray, anchors: np.ndarray) -> pa.RecordBatch:
        owner = owners(texts, at)
        begin = np.maximum(at - reach, texts.offsets[owner])
        end = np.minimum(at + window, texts.offsets[owner + 1])
        ids = pc.if_else(rows.column("whole"), None, rows.column("doc_id")).take(pa.array(owner))
        text = binaries(texts.data[ragged(begin, end - begin)], end - begin)
        return pa.RecordBatch.from_arrays([
            pa.array(anchors), ids, pa.array((at - texts.offsets[owner]).astype(np.int32)),
            pa.array((at - begin).astype(np.int32)), text], ["anchor", "doc_id", "at", "before", "cutting"])

    return texts_with_anchors.mapInArrow(run, PLACE)


def settled(table: pa.Table, window: int) -> list[pa.RecordBatch]:
    """Each distinct cutting once, then what is known to repeat because it was there before."""
    text = pa.concat_arrays(table["cutting"].chunks)
    before = np.asarray(table["before"])
    codes = np.asarray(text.dictionary_encode().indices).astype(np.int64) * (window + 1) + before
    _, first, times = np.unique(codes, return_index=True, return_counts=True)
    times, first = times[np.argsort(first)], np.sort(first)
    sent = table.take(pa.array(first))
    sent = sent.set_column(1, "doc_id", pc.if_else(pa.array(times > 1), None, sent["doc_id"]))
    again = np.isin(codes, codes[first[times > 1]]) & np.asarray(table["doc_id"].is_valid())
    ids, at = np.asarray(table["doc_id"].filter(pa.array(again))), np.asarray(table["at"])[again]
    begin = at - before[again]
    return [*sent.combine_chunks().to_batches(), spans(ids, begin, begin + np.asarray(pc.binary_length(text))[again])]


def spans(ids: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    """Results of some documents, overlapping ones joined."""
    order = np.lexsort((begin, ids))
    ids, begin, end = (np.asarray(x)[order].astype(np.int64) for x in (ids, begin, end))
    new = np.ones(len(ids), bool)
    if len(ids):
        room = np.cumsum(np.append(0, ids[1:] != ids[:-1])) * (int(end.max()) + 2)
        reached = np.maximum.accumulate(end + room)
        new[1:] = (begin + room)[1:] > reached[:-1]
        end = np.maximum.reduceat(end, np.flatnonzero(new))
    ids, begin = ids[new], begin[new]
    return pa.RecordBatch.from_arrays(
        [pa.array(ids), pa.array(ids), pa.array(begin.astype(np.int32)), pa.array(end.astype(np.int32)),
         pa.nulls(len(ids), pa.binary())], ["anchor", "doc_id", "at", "before", "cutting"])


class Suffixes:
    """Strings of one byte array, compared by prefix hashes."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int):
        self.data, self.starts, self.lengths = np.append(data, np.uint8(0)), starts, lengths
        values = np.random.default_rng(seed).integers(1, 1 << 63, 256, dtype=np.uint64)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * powers(BASE, len(data)), out=self.sums[1:])
        self.scale = powers(INVERSE, len(data) + 1)
        self.steps = [1 << i for i in reversed(range(int(lengths.max(initial=0)).bit_length()))]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many first bytes suffixes a and b share, by binary search."""
        x, y, most = self.starts[a], self.starts[b], np.minimum(self.lengths[a], self.lengths[b])
        shared = np.zeros(len(a), np.int64)
        for step in self.steps:
            fits = np.flatnonzero(shared + step <= most)
            p, q = x[fits] + shared[fits], y[fits] + shared[fits]
            same = (self.sums[p + step] - self.sums[p]) * self.scale[p] == (self.sums[q + step] - self.sums[q]) * self.scale[q]
            shared[fits[same]] += step
        return shared

    def below(self, a: np.ndarray, b: np.ndarray, shared: np.ndarray) -> np.ndarray:
        """Whether suffix a sorts before b, given what they share."""
        ended = shared == np.minimum(self.lengths[a], self.lengths[b])
        byte = self.data[self.starts[a] + shared] < self.data[self.starts[b] + shared]
        return np.where(ended, self.lengths[a] < self.lengths[b], byte)

    def confirmed(self, a: np.ndarray, b: np.ndarray, shared: np.ndarray) -> bool:
        """Whether a and b really share these bytes and differ in the next."""
        for i in range(0, len(a), CUTTINGS_AT_ONCE):
            x, y, n = (v[i:i + CUTTINGS_AT_ONCE] for v in (self.starts[a], self.starts[b], shared))
            if (self.data[ragged(x, n)] != self.data[ragged(y, n)]).any():
                return False
        inside = shared < np.minimum(self.lengths[a], self.lengths[b])
        return bool((self.data[self.starts[a] + shared] != self.data[self.starts[b] + shared])[inside].all())


def sort_suffixes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
                  groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order within their groups, and how many bytes each shares with the one before it.

    The first of a group shares -1. Runs of all groups are merged side by side: each suffix finds
    its place in the neighbouring run by binary search. Where an order proves wrong because
    hashes clashed, it is built again with other hashes.
    """
    order = np.argsort(groups, kind="stable")
    fresh = np.append(True, groups[order][1:] != groups[order][:-1])[:len(order)]
    begins = np.flatnonzero(fresh)
    sizes = np.diff(np.append(begins, len(order)))
    first, size = np.repeat(begins, sizes), np.repeat(sizes, sizes)
    for seed in count():
        suffixes, sorted_now, run = Suffixes(data, starts, lengths, seed), order.copy(), 1
        while run < sizes.max(initial=0):
            at = np.flatnonzero(size > run)
            place = at - first[at]
            right = place // run % 2 == 1
            block = at - place % (2 * run)
            other = np.minimum(np.where(right, block, block + run), first[at] + size[at])
            low, high = other.copy(), np.minimum(other + run, first[at] + size[at])
            while len(left := np.flatnonzero(low < high)):
                middle = (low[left] + high[left]) // 2
                a, b = sorted_now[middle], sorted_now[at[left]]
                shared = suffixes.common(a, b)
                a_first = np.where(right[left], ~suffixes.below(b, a, shared), suffixes.below(a, b, shared))
                low[left[a_first]] = middle[a_first] + 1
                high[left[~a_first]] = middle[~a_first]
            merged = sorted_now.copy()
            merged[block + place % run + low - other] = sorted_now[at]
            sorted_now, run = merged, 2 * run
        shared = np.full(len(order), -1)
        inner = np.flatnonzero(~fresh)
        a, b = sorted_now[inner - 1], sorted_now[inner]
        shared[inner] = suffixes.common(a, b)
        if suffixes.confirmed(a, b, shared[inner]) and not suffixes.below(b, a, shared[inner]).any():
            return sorted_now, shared


def repeated_around(cutting: Texts, before: np.ndarray, groups: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of repeated windows: the cutting, and the first and last byte after it, counted from the anchor."""
    n, data = len(before), cutting.data
    anchor = cutting.offsets[:-1] + before
    after = cutting.offsets[1:] - anchor
    ahead, shared_ahead = sort_suffixes(data, anchor, after, groups)
    back, shared_back = sort_suffixes(data[::-1], len(data) - anchor, before, groups)

    def classes(order: np.ndarray, shared: np.ndarray, depth: int) -> np.ndarray:
        """Numbers that are equal for cuttings of one group which share ``depth`` bytes."""
        found = np.empty(n, np.int64)
        found[order] = np.cumsum(shared < depth)
        return found

    found = []
    for back_by in range(window - max(1, window // 4) + 1):
        ahead_by = window - back_by
        holds = np.flatnonzero((before >= back_by) & (after >= ahead_by))
        if len(holds):
            both = classes(ahead, shared_ahead, ahead_by)[holds] * (n + 1) + classes(back, shared_back, back_by)[holds]
            ordered = np.argsort(both)
            same = both[ordered][1:] == both[ordered][:-1]
            twice = np.append(same, False) | np.append(False, same)
            found.append((holds[ordered[twice]], np.full(twice.sum(), -back_by)))
    which, start = (np.concatenate(x) for x in zip((np.zeros(0, np.int64),) * 2, *found))
    order = np.lexsort((start, which))
    which, start = which[order], start[order]
    new = np.ones(len(which), bool)
    new[1:] = (which[1:] != which[:-1]) | (start[1:] != start[:-1] + 1)
    return which[new], start[new], start[np.append(new[1:], True)[:len(new)]] + window


def compared(places: DataFrame, window: int) -> DataFrame:
    """doc_id, start and stop of repeated bytes, from cuttings that meet by anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for batch in batches:
            cut = batch.column("cutting").is_valid()
            yield result(batch.filter(pc.invert(cut)))
            waiting.append(batch.filter(cut))
            if sum(b.num_rows for b in waiting) > CUTTINGS_AT_ONCE:
                table = pa.Table.from_batches(waiting)
                anchors = np.asarray(table["anchor"])
                whole = int(np.searchsorted(anchors, anchors[-1]))
                if whole:
                    yield from solve(table.slice(0, whole))
                waiting = table.slice(whole).to_batches()
        if waiting:
            yield from solve(pa.Table.from_batches(waiting))

    def solve(table: pa.Table) -> Iterator[pa.RecordBatch]:
        *distinct, known = settled(table, window)
        yield result(known)
        table = pa.Table.from_batches(distinct)
        groups = np.unique(np.asarray(table["anchor"]), return_inverse=True)[1]
        table = table.filter(pa.array(np.bincount(groups)[groups] > 1))
        if not table.num_rows:
            return
        text = pa.concat_arrays(table["cutting"].chunks).cast(pa.large_binary())
        offsets = np.frombuffer(text.buffers()[1], np.int64)[:len(text) + 1]
        data = np.frombuffer(text.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
        which, begin, end = repeated_around(Texts(data, offsets - offsets[0]), np.asarray(table["before"]).astype(np.int64),
                                            np.asarray(table["anchor"]), window)
        ids = table["doc_id"].take(pa.array(which))
        known = np.asarray(ids.is_valid())
        at = np.asarray(table["at"])[which[known]]
        yield result(spans(np.asarray(ids.drop_null()), at + begin[known], at + end[known]))

    def result(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([batch.column(c) for c in ("doc_id", "at", "before")], ["doc_id", "start", "stop"])

    return (places.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(run, "doc_id long, start int, stop int"))


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """What is left of each text without the strings of ``window`` bytes that occur more than once.

    Takes doc_id and text; returns doc_id, n_bytes, n_removed, n_spans (runs removed) and kept,
    the bytes left. A byte goes if any repeated string covers it, the first occurrence included.
    Strings may overlap, never cross texts, and are judged on the texts as given. ``kept`` may
    begin or end inside a character. A null text counts as empty. Repeated rows are copies of
    each other, so they lose all bytes of a text that is long enough. doc_id names a document:
    rows that share it but not their text are cut at each other's places too.
    """
    docs = docs.select("doc_id", "text")
    found = stored(find_anchors(docs, window), "anchors")
    long = found.where("size(anchors) > 0")
    copies = long.groupBy("digest").agg(F.min("doc_id").alias("first_id"), (F.count("*") > 1).alias("whole"))
    marked = long.join(copies, "digest")
    each = (marked.where("doc_id = first_id").dropDuplicates(["digest"])
            .select("doc_id", "whole", F.explode("anchors").alias("anchor")))
    twice = each.groupBy("anchor").count().where("count > 1").select("anchor")
    survivors = each.join(twice, "anchor").groupBy("doc_id", "whole").agg(F.collect_set("anchor").alias("anchors"))
    places = compared(cuttings(packed_texts(docs).join(survivors, "doc_id"), window), window)
    gone = (places.select("doc_id", "start", "stop")
            .union(marked.where("whole").select("doc_id", F.lit(0), F.lit((1 << 31) - 1)))
            .groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("gone")))
    gone = stored(gone.select("doc_id", F.col("gone.start").alias("starts"), F.col("gone.stop").alias("stops")), "repeated-bytes")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            opened = pa.array([unpack(text) if text else b"" for text in batch.column("packed").to_pylist()], pa.large_binary())
            for rows, texts in slices(batch.append_column("text", opened)):
                start, stop = rows.column("starts").fill_null([]), rows.column("stops").fill_null([])
                owner = np.repeat(np.arange(len(texts)), np.asarray(start.value_lengths()))
                room = texts.offsets[owner + 1]
                edges = np.zeros(len(texts.data) + 1, np.int64)
                np.add.at(edges, np.minimum(texts.offsets[owner] + np.asarray(start.flatten()), room), 1)
                np.add.at(edges, np.minimum(texts.offsets[owner] + np.asarray(stop.flatten()), room), -1)
                gone = np.cumsum(edges)[:-1] > 0
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                firsts = texts.offsets[:-1][np.diff(texts.offsets) > 0]
                begins[firsts] = gone[firsts]
                removed, runs = (sum_spans(x.astype(np.int64), texts.offsets) for x in (gone, begins))
                sizes = np.diff(texts.offsets)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(sizes), pa.array(removed), pa.array(runs),
                     binaries(texts.data[~gone], sizes - removed)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    everything = packed_texts(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    return everything.join(gone, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
