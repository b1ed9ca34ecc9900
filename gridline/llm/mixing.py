"""Corpus language model that codes running text bit by bit, with online logistic context mixing.

A text is a row of words and its end. Each word in common use has a code of bits, the shorter the
more often it occurs. Any other word has the code of "spelled out", and after it its bytes and a
space. Every one of these bits is predicted in the same way:

* Each of several contexts, hashed to a counter, tells how often a 1 followed it in the training
  texts. For the bits of a word's code, contexts are the one and two words before it and the group
  of training texts, such as a language, that the text so far resembles. For the bits of a byte,
  they are the last bytes of the word, this group and the word before.
* The predictions are added as log-odds with weights. A gate chooses the weights, by how many
  contexts are known and by the bit's place. Weights are refined online: every block of training
  text corrects them by the error of its own predictions, with its bits left out of the counters.

So a word's probability follows from the words before it, and the same words in another order
have another score.

Word counts stay a distributed table that grows with the corpus. Codes, counters and weights have a
bounded size. Texts are scored in batches that carry each of their words once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridline.llm.arrays import BYTE_VALUES, LOWER, binaries, hash_spans, mix, ragged, slices, sum_spans, texts_of
from gridline.llm.tables import stored
from gridline.tables.sinks import session_setting

ORDERS = 5
SLOT_BITS = 19
SLOTS = 1 << SLOT_BITS
SPACE = 0x20
HISTORY = 5
MAX_GROUPS = 8
# Words in common use: as many of the most frequent as this, each seen so often at least.
MAX_COMMON = 1 << 16
LEAST_USES = 3
PLACES = 24
BLOCK = 1 << 13
# Words hashed at a time, which bounds the memory for a long list of distinct words.
HASHED_AT_ONCE = 1 << 15


def spellings(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of each word, its space included, the five bytes before it and itself as one number."""
    texts = texts_of(words)
    lengths = np.diff(texts.offsets)
    begins = texts.offsets[:-1] + np.arange(len(lengths))
    data = np.full(len(texts.data) + len(lengths), SPACE, np.uint64)
    data[ragged(begins, lengths)] = texts.data
    place = np.arange(len(data)) - np.repeat(begins, lengths + 1)
    keys = data.copy()
    for back in range(1, HISTORY + 1):
        keys[back:] |= np.where(place[back:] >= back, data[:-back], np.uint64(0)) << np.uint64(8 * back)
    return keys, np.append(begins, len(data))


def hashes_of(words: pa.Array) -> np.ndarray:
    hashes = np.zeros(len(words), np.uint64)
    for at in range(0, len(words), HASHED_AT_ONCE):
        texts = texts_of(words.slice(at, HASHED_AT_ONCE))
        hashes[at:at + HASHED_AT_ONCE] = hash_spans(BYTE_VALUES[texts.data], texts.offsets[:-1], texts.offsets[1:])
    return hashes


@dataclass
class Steps:
    """Codes to predict, longest first: of words (``spelled`` false) and of bytes, each with its contexts and its text."""

    contexts: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray
    spelled: np.ndarray
    owners: np.ndarray

    def bits(self) -> Iterator[tuple[np.ndarray, ...]]:
        """By place: the bits of the steps that have one there, their counters by order, and the places for the gate."""
        kinds = self.spelled * PLACES
        ends = np.searchsorted(-self.lengths, -np.arange(int(self.lengths.max(initial=0))))
        for place, n in enumerate(ends):
            rest = self.lengths[:n] - place
            left = self.codes[:n] >> (rest - 1)
            scattered = ((left >> 1 | 1 << place) * 0x9E3779B1).astype(np.uint32)
            where = (self.contexts[:, :n] ^ scattered) * np.uint32(0x85EBCA6B) >> np.uint32(32 - SLOT_BITS)
            yield left & 1, where.astype(np.int64), kinds[:n] + min(place, PLACES - 1)


@dataclass
class Vocabulary:
    """Words in common use by rising hash, then "spelled out" and the end of a text: codes, and log shares by group."""

    hashes: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray
    shares: np.ndarray
    group_shares: np.ndarray

    def steps(self, words: pa.Array, tokens: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, int, Steps]]:
        """The steps of some texts at a time, with the first text and the one after the last.

        ``tokens`` are positions in ``words``, of one text after another.
        """
        hashes = hashes_of(words)
        spelled_out, end = len(self.hashes), len(self.hashes) + 1
        symbols = np.searchsorted(self.hashes, hashes)
        symbols[np.append(self.hashes, np.uint64(0))[symbols] != hashes] = spelled_out
        offsets = np.append(0, np.cumsum(sizes))
        at = 0
        while at < len(sizes):
            to = max(int(np.searchsorted(offsets, offsets[at] + BLOCK, "right")) - 1, at + 1)
            own = tokens[offsets[at]:offsets[to]]
            counts = sizes[at:to] + 1
            owners = np.repeat(np.arange(to - at), counts)
            worded = np.ones(len(owners), bool)
            worded[np.cumsum(counts) - 1] = False
            symbol, word = np.full(len(owners), end), np.zeros(len(owners), np.int64)
            symbol[worded], word[worded] = symbols[own], own
            before = np.zeros((2, len(owners)), np.uint64)
            before[0, 1:] = np.where(worded, hashes[word] if len(hashes) else np.uint64(0), np.uint64(0))[:-1]
            before[1, 1:] = np.where(worded[:-1], before[0, :-1], np.uint64(0))
            fit = np.cumsum(self.shares[symbol], axis=0, dtype=np.float64) - self.shares[symbol]
            fit -= np.repeat(fit[np.cumsum(counts) - counts], counts, axis=0)
            group = (fit + self.group_shares).argmax(1).astype(np.uint64)
            rare = np.flatnonzero(symbol == spelled_out)
            key, begins = spellings(words.take(pa.array(word[rare])))
            rare = np.repeat(rare, np.diff(begins))
            last = [key >> np.uint64(8) & np.uint64((1 << 8 * n) - 1) for n in range(HISTORY + 1)]
            both = mix(before[0]) + before[1]
            contexts = [np.concatenate(pair) for pair in (
                (np.zeros_like(group), last[2]), (group, last[1] | group[rare] << np.uint64(8)), (before[0], last[3]),
                (both, last[5]), (before[1], last[3] ^ before[0][rare]))]
            spelled = np.arange(len(symbol) + len(key)) >= len(symbol)
            hashed = np.stack([mix(c + np.uint64(n) + spelled * np.uint64(1 << 60)) >> np.uint64(32)
                               for n, c in enumerate(contexts)]).astype(np.uint32)
            sizes_in_bits = np.concatenate([self.lengths[symbol].astype(np.int64), np.full(len(key), 8)])
            falling = np.argsort((-sizes_in_bits).astype(np.int8), kind="stable")
            codes = np.concatenate([self.codes[symbol], (key & np.uint64(0xFF)).astype(np.int64)])
            yield at, to, Steps(hashed[:, falling], codes[falling], sizes_in_bits[falling], spelled[falling],
                                np.concatenate([owners, owners[rare]])[falling])
            at = to


def code_words(words: pa.Array, by_group: np.ndarray, sizes: np.ndarray, texts: np.ndarray) -> Vocabulary:
    """Give codes to ``words`` with their counts by group; ``sizes`` counts all words of each group, ``texts`` its texts."""
    hashes = hashes_of(words)
    order = np.argsort(hashes)
    counts = np.vstack([by_group[order], sizes - by_group.sum(0), texts])
    chances = (counts.sum(1) + 1) / (counts.sum() + len(counts))
    lengths = np.ceil(-np.log2(chances)).astype(np.int64)
    falling = np.argsort(-chances, kind="stable")
    below = np.zeros(len(counts))
    below[falling[1:]] = np.cumsum(chances[falling])[:-1]
    shares = np.log((counts + 0.1) / (counts + 0.1).sum(0)).astype(np.float32)
    return Vocabulary(hashes[order], np.floor(below * 2.0 ** lengths).astype(np.int64), lengths.astype(np.int8), shares,
                      np.log((texts + 1) / (texts + 1).sum()))


def log_odds(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.log((ones.astype(np.float32) + np.float32(0.4)) / (zeros.astype(np.float32) + np.float32(0.4)))


@dataclass
class Mixer:
    """counts: how often each counter of each order saw a 0 and a 1; weights: for each order one for each gate."""

    counts: np.ndarray
    weights: np.ndarray

    @cached_property
    def odds(self) -> np.ndarray:
        return log_odds(*self.counts)

    def mixed(self, odds: list[np.ndarray], places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The gates and the log-odds of a 1, from those by each order."""
        gate = places * (ORDERS + 1)
        for own in odds:
            gate += own != 0
        total = np.zeros(len(gate), np.float32)
        for own, weights in zip(odds, self.weights.astype(np.float32)):
            total += own * weights[gate]
        return gate, np.clip(total, -14, 14)

    def score(self, steps: Steps, texts: int) -> np.ndarray:
        """Natural logarithm of the probability of each text."""
        cost = np.zeros(len(steps.codes))
        for bit, where, places in steps.bits():
            _, mixed = self.mixed([own[at] for own, at in zip(self.odds, where)], places)
            cost[:len(bit)] += np.log(1 + np.exp(mixed * (1 - 2 * bit).astype(np.float32)))
        return -np.bincount(steps.owners, cost, texts)

    def refine(self, steps: Steps, curves: np.ndarray) -> None:
        """Correct the weights by one Newton step; ``curves`` sums up the curvature of all steps so far."""
        slopes = np.zeros_like(self.weights)
        for bit, where, places in steps.bits():
            one = bit.astype(np.float32)
            odds = np.stack([log_odds(np.maximum(zeros[at] - (1 - one), 0), np.maximum(ones[at] - one, 0))
                             for zeros, ones, at in zip(*self.counts, where)])
            gate, mixed = self.mixed(odds, places)
            chance = 1 / (1 + np.exp(-mixed))
            order = np.argsort(gate.astype(np.uint8), kind="stable")
            odds, error, spread = odds[:, order], (one - chance)[order], (chance * (1 - chance))[order]
            ends = np.cumsum(np.bincount(gate, minlength=slopes.shape[1]))
            for own in np.flatnonzero(np.diff(ends, prepend=0)):
                part = slice(ends[own - 1] if own else 0, ends[own])
                slopes[:, own] += odds[:, part] @ error[part]
                curves[own] += (odds[:, part] * spread[part]) @ odds[:, part].T
        self.weights += np.linalg.solve(curves, slopes.T[:, :, None])[:, :, 0].T


def blank_mixer() -> Mixer:
    return Mixer(np.zeros((2, ORDERS, SLOTS), np.uint32), np.full((ORDERS, (PLACES + 8) * (ORDERS + 1)), 1.5 / ORDERS))


def refined_weights(mixer: Mixer, texts: Iterable[Steps]) -> tuple[int, np.ndarray]:
    """The weights after correction by all of ``texts``, and how many words and ends these hold."""
    own = Mixer(mixer.counts, mixer.weights.copy())
    curves = np.tile(10 * np.eye(ORDERS), (own.weights.shape[1], 1, 1))
    n = 0
    for steps in texts:
        own.refine(steps, curves)
        n += int((~steps.spelled).sum())
    return n, own.weights


def training_steps(batch: pa.RecordBatch, vocabulary: Vocabulary) -> Iterator[Steps]:
    """The steps of all training texts in rows of ``gather_words``."""
    for row in range(len(batch)):
        words, tokens, sizes, held_out = (batch.column(n)[row].values for n in ("words", "tokens", "sizes", "held_out"))
        sizes, learned = np.asarray(sizes), ~np.asarray(held_out)
        own = np.asarray(tokens)[np.repeat(learned, sizes)]
        for _, _, steps in vocabulary.steps(words, own, sizes[learned]):
            yield steps


def learn_contexts(batches: DataFrame, coded: Broadcast[Vocabulary]) -> tuple[Broadcast[Mixer], np.ndarray]:
    """Count what follows each context in all training texts of ``batches``, then refine the weights.

    Returns the counts, as executors hold them already, and the refined weights.
    One task for each core counts, so that the tables to add up do not grow with the corpus.
    """
    context = batches.sparkSession.sparkContext
    texts = batches.select("words", "tokens", "sizes", "held_out").coalesce(context.defaultParallelism)
    piece = 1 << 16

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = np.zeros((ORDERS, 2 * SLOTS), np.uint32)
        for part in parts:
            for steps in training_steps(part, coded.value):
                for bit, where, _ in steps.bits():
                    for own, at in zip(sides, where):
                        np.add.at(own, at + bit * SLOTS, np.uint32(1))
        counts = sides.reshape(ORDERS, 2, SLOTS).transpose(1, 0, 2)
        for number, own in enumerate(counts.reshape(-1, piece)):
            if own.any():
                yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([own.tobytes()], pa.binary())], ["piece", "counts"])

    def add(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(own.as_buffer(), np.uint32).astype(np.uint64) for own in parts["counts"])
        total = np.minimum(total, np.uint64((1 << 32) - 1)).astype(np.uint32)
        return pa.table({"piece": parts["piece"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    mixer = blank_mixer()
    counted = texts.mapInArrow(count, "piece long, counts binary").groupBy("piece").applyInArrow(add, "piece long, counts binary")
    for row in counted.toLocalIterator():
        mixer.counts.reshape(-1, piece)[row["piece"]] = np.frombuffer(row["counts"], np.uint32)
    shared = context.broadcast(mixer)

    def refine(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, weights = refined_weights(shared.value, (s for part in parts for s in training_steps(part, coded.value)))
        yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([weights.ravel().tolist()])], ["n", "weights"])

    found = texts.mapInArrow(refine, "n long, weights array<double>").where("n > 0").toArrow()
    if not len(found):
        return shared, mixer.weights
    weights = np.average(np.array(found["weights"].to_pylist()), 0, np.asarray(found["n"]))
    return shared, weights.reshape(mixer.weights.shape)


def gather_words(docs: DataFrame, groups: int) -> DataFrame:
    """Batches of texts: each holds its distinct words in lower case, and its texts as positions among them."""
    names = [f"n{group}" for group in range(groups)]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches):
            hashes, counts, own_hashes, own_words = [], [], [], []
            for _, texts in slices(batch):
                words = texts.word_hashes(lower=True)
                distinct, first = np.unique(words, return_index=True)
                lengths = (texts.ends - texts.starts)[first]
                own_words.append(binaries(LOWER[texts.data[ragged(texts.starts[first], lengths)]], lengths))
                own_hashes.append(distinct)
                hashes.append(words)
                counts.append(texts.word_counts)
            if not counts:
                continue
            distinct, first = np.unique(np.concatenate(own_hashes), return_index=True)
            words = pa.chunked_array(own_words, pa.binary()).take(pa.array(first)).combine_chunks()
            tokens, counts = np.searchsorted(distinct, np.concatenate(hashes)), np.concatenate(counts)
            learned = np.repeat(~np.asarray(batch.column("held_out")), counts)
            group = np.repeat(np.asarray(batch.column("group")), counts)
            train = np.bincount((tokens * groups + group)[learned], minlength=len(distinct) * groups).reshape(-1, groups)
            key = (TaskContext.get().partitionId() << 32) + number
            whole = [np.array([0, n], np.int32) for n in (len(batch), len(tokens), len(distinct))]
            column = lambda values, n: pa.ListArray.from_arrays(pa.array(whole[n]), values)
            yield pa.RecordBatch.from_arrays(
                [pa.array([key]), column(batch.column("doc_id"), 0), column(batch.column("held_out"), 0),
                 column(pa.array(counts), 0), column(pa.array(tokens.astype(np.int32)), 1), column(words, 2),
                 *(column(pa.array(n), 2) for n in train.T)],
                ["batch", "doc_ids", "held_out", "sizes", "tokens", "words", *names])

    return docs.mapInArrow(pack, "batch long, doc_ids array<long>, held_out array<boolean>, sizes array<long>, "
                                 "tokens array<int>, words array<binary>, " + ", ".join(f"{n} array<long>" for n in names))


def group_of(docs: DataFrame, column: str) -> tuple[Column, int]:
    """The place of a row's value among the most frequent ones, 0 for any other, and the number of groups."""
    known = docs.where(F.col(column).isNotNull()).groupBy(column).count().orderBy(F.desc("count"), column)
    values = [row[0] for row in known.limit(MAX_GROUPS - 1).collect()]
    place = F.coalesce(F.array_position(F.lit(values), F.col(column)), F.lit(0)) if values else F.lit(0)
    return place.cast("int"), len(values) + 1


def common_words(words: DataFrame, names: list[str]) -> pa.Table:
    """The most frequent words with their counts by group, as many as have codes of their own."""
    counted = words.withColumn("n", sum((F.col(n) for n in names), F.lit(0))).where(F.col("n") >= LEAST_USES)
    kinds = counted.groupBy("n").count().toPandas().sort_values("n", ascending=False)
    fitting = kinds["n"][kinds["count"].cumsum() <= MAX_COMMON]
    return counted.where(F.col("n") >= int(fitting.min() if len(fitting) else 1 << 62)).select("word", *names).toArrow()


def score_texts(docs: DataFrame, held_out: Column, group_by: str = "lang") -> DataFrame:
    """Score every whole text by a model of those where ``held_out`` is false.

    Training texts are grouped by the column ``group_by``; scores depend on the text alone.
    Returns doc_id, held_out, n_tokens (words and one end), n_known (those seen in training),
    train_tokens, base_score (log10 probability by word counts with one added) and score (log10
    probability by the mixing model), bits_per_byte. A null text is empty: it has its end alone.
    """
    held_out = F.coalesce(held_out, F.lit(False))
    group, groups = group_of(docs.where(~held_out), group_by)
    names = [f"n{g}" for g in range(groups)]
    batches = stored(gather_words(docs.select("doc_id", "text", held_out.alias("held_out"), group.alias("group")),
                                  groups), "word-batches")
    listed = batches.select("batch", F.posexplode(F.arrays_zip("words", *names)).alias("at", "w")).select(
        "batch", "at", F.col("w.words").alias("word"), *(F.col(f"w.{n}").alias(n) for n in names))
    words = stored(listed.groupBy("word").agg(*(F.sum(n).alias(n) for n in names)), "words")
    everywhere = sum((F.col(n) for n in names), F.lit(0))
    seen = words.agg(F.sum((everywhere > 0).cast("long")), *(F.sum(n) for n in names)).first()
    ends = docs.where(~held_out).groupBy(group.alias("group")).count().collect()
    texts = np.zeros(groups)
    texts[[row["group"] for row in ends]] = [row["count"] for row in ends]
    sizes = np.array([x or 0 for x in seen[1:]])
    train_tokens, kinds = int(sizes.sum() + texts.sum()), (seen[0] or 0) + int(texts.sum() > 0)
    common = common_words(words, names)
    by_group = np.stack([np.asarray(common[n], np.float64) for n in names], axis=1)
    coded = docs.sparkSession.sparkContext.broadcast(
        code_words(common["word"].combine_chunks(), by_group, sizes, texts))
    # A row holds thousands of texts, so the tasks that read many take them one at a time.
    with session_setting(docs.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch", "1"):
        counts, weights = learn_contexts(batches, coded)

    def score(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer = Mixer(counts.value.counts, weights)
        for part in parts:
            for at in range(len(part)):
                row = part.slice(at, 1)
                words, tokens, lengths = (row.column(n).flatten() for n in ("words", "tokens", "sizes"))
                found = np.zeros(len(lengths))
                for lo, hi, steps in coded.value.steps(words, np.asarray(tokens), np.asarray(lengths)):
                    found[lo:hi] = mixer.score(steps, hi - lo) / np.log(10)
                scores = pa.ListArray.from_arrays(pa.array([0, len(found)], pa.int32()), pa.array(found))
                yield pa.RecordBatch.from_arrays([*(row.column(n) for n in kept), scores], [*kept, "scores"])

    kept = ["batch", "doc_ids", "held_out", "sizes", "tokens"]
    scored = batches.select(*kept, "words").mapInArrow(
        score, "batch long, doc_ids array<long>, held_out array<boolean>, sizes array<long>, tokens array<int>, "
               "scores array<double>")
    looked_up = listed.select("batch", "at", "word").join(words.select("word", everywhere.alias("n")), "word").select(
        F.col("batch").alias("of_batch"), "at", "n",
        F.octet_length("word").alias("bytes"))

    def total(whole: pa.Table, counted: pa.Table) -> pa.Table:
        row = {name: whole[name].combine_chunks().flatten() for name in ("doc_ids", "held_out", "sizes", "tokens", "scores")}
        order = np.argsort(np.asarray(counted["at"]))
        n, size = np.asarray(counted["n"])[order], np.asarray(counted["bytes"])[order].astype(np.int64)
        lengths, tokens = np.asarray(row["sizes"]), np.asarray(row["tokens"])
        offsets = np.append(0, np.cumsum(lengths))

        def add(values: np.ndarray) -> np.ndarray:
            return sum_spans(values[tokens] if len(tokens) else np.zeros(0, values.dtype), offsets)

        score = np.asarray(row["scores"])
        base = np.log10((np.append(n, texts.sum()) + 1) / (train_tokens + kinds + 1))
        return pa.table({"doc_id": row["doc_ids"], "held_out": row["held_out"], "n_tokens": lengths + 1,
                         "n_known": add((n > 0).astype(np.int64)) + int(texts.sum() > 0),
                         "train_tokens": np.full(len(score), train_tokens), "base_score": add(base[:-1]) + base[-1],
                         "score": score, "bits_per_byte": -score * np.log2(10) / (add(size + 1) + 1)})

    return (scored.groupBy("batch").cogroup(looked_up.groupBy("of_batch")).applyInArrow(
        total, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double, bits_per_byte double"))
