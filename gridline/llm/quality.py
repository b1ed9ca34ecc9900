"""Quality grades with ordinal cumulative-link regression over hashed text features.

One weight for each hashed feature gives a text a single score, and ordered thresholds cut the
scores into grades: P(grade > k) = logistic(score - threshold[k]). All grades share the weights,
so a few ratings of a rare grade suffice. A text gets its expected grade and the probability of
the top grade, by which texts are selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridline.llm.arrays import LOWER, Texts, mix, over_texts, slices

BUCKETS = 1 << 20
MAX_RATED = 20_000
LEAST_TOP = 0.7
EPOCHS = 12
STEP = 0.4
THRESHOLD_STEP = 1.0
# Pull of every weight towards 0, which a feature must outweigh to count.
PENALTY = 1e-3
# A feature takes part if the mean grade of its texts, of which there are some, is so many standard errors
# below the mean of all. The penalty then sorts out those that are low by chance.
LEAST_SIGNAL = 2.5
LEAST_TEXTS = 3


def joined_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` (up to 7) bytes of each span as one number; shorter spans end in zeros."""
    joined = np.zeros(len(starts), np.uint64)
    for k in range(n):
        inside = starts + k < ends
        joined[inside] |= data[starts[inside] + k].astype(np.uint64) << np.uint64(8 * k)
    return joined


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The feature buckets that occur in each text, each once, and for each text the number before it.

    Features are words in lower case, the first five, the first six and the last three bytes of words,
    and whether over a fifth of all words repeat the one before.
    """
    starts, ends, owner = texts.starts, texts.ends, texts.text_of_word
    words = texts.word_hashes(lower=True)
    six = joined_bytes(LOWER[texts.data], starts, ends, 6)
    heads = [mix((six & np.uint64((1 << 8 * n) - 1)) + np.uint64(n << 56)) for n in (5, 6)]
    tails = joined_bytes(texts.data, np.maximum(ends - 3, starts), ends, 3)
    again = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    again = np.flatnonzero(5 * np.bincount(owner[1:][again], minlength=len(texts)) > texts.word_counts)
    kinds = (words, *heads, mix(tails + np.uint64(3 << 56)), np.full(len(again), 1, np.uint64))
    buckets = np.concatenate([k % np.uint64(BUCKETS) for k in kinds]).astype(np.int64)
    owners = np.concatenate([owner, owner, owner, owner, again])
    found = np.unique(owners * BUCKETS + buckets)
    return found % BUCKETS, np.searchsorted(found // BUCKETS, np.arange(len(texts) + 1))


@dataclass
class GradeModel:
    """weights by feature bucket; thresholds between the grades, in rising order."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, texts: Texts) -> np.ndarray:
        """For each text the probabilities that its grade exceeds 0, 1, ..."""
        buckets, begins = features(texts)
        score = span_sums(self.weights[buckets], begins)
        return 1 / (1 + np.exp(self.thresholds[None, :] - score[:, None]))


def span_sums(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    total = np.append(0, np.cumsum(values, dtype=np.float64))
    return np.diff(total[begins])


def fit_grades(buckets: np.ndarray, begins: np.ndarray, grades: np.ndarray) -> GradeModel:
    """Stochastic gradient descent with steps adapted to each weight.

    Weights stay at 0 or below. So a text has the top grade until something in it lowers that,
    and short and long texts are equal. Thresholds move fast enough to part: a middle grade between
    close ones would never be the likeliest.
    """
    levels = int(grades.max(initial=0))
    weights, seen = np.zeros(BUCKETS), np.full(BUCKETS, 1e-3)
    counts = np.bincount(grades, minlength=levels + 1) + 1.0
    over = np.cumsum(counts[::-1])[::-1][1:] / counts.sum()
    thresholds = np.log(1 / over - 1)
    rng = np.random.default_rng(7)
    for _ in range(EPOCHS if levels else 0):
        order = rng.permutation(len(grades))
        for batch in np.array_split(order, max(1, len(order) // 64)):
            lengths = begins[batch + 1] - begins[batch]
            owner = np.repeat(np.arange(len(batch)), lengths)
            own = buckets[np.repeat(begins[batch] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())]
            score = np.bincount(owner, weights[own], len(batch))
            above = 1 / (1 + np.exp(np.clip(thresholds[None, :] - score[:, None], -30, 30)))
            error = above - (grades[batch][:, None] > np.arange(levels))
            touched, where = np.unique(own, return_inverse=True)
            slope = np.bincount(where, error.sum(1)[owner]) / len(batch)
            seen[touched] += slope ** 2
            weights[touched] = np.minimum(weights[touched] - STEP * (slope - PENALTY) / np.sqrt(seen[touched]), 0)
            thresholds = np.maximum.accumulate(thresholds + THRESHOLD_STEP * error.mean(0))
    return GradeModel(weights.astype(np.float32), thresholds)


def faults(rated: DataFrame) -> np.ndarray:
    """Whether each feature bucket is one that speaks against a text.

    Executors sum up, for each bucket, its texts and their grades; two more buckets hold the sums
    over all texts of the grades and of their squares.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, BUCKETS + 2), np.int64)
        for batch in batches:
            for rows, texts in slices(batch):
                buckets, begins = features(texts)
                grades = np.asarray(rows.column("grade"), np.int64)
                sums[0] += np.bincount(buckets, minlength=BUCKETS + 2)
                sums[1] += np.bincount(buckets, np.repeat(grades, np.diff(begins)), BUCKETS + 2).astype(np.int64)
                sums[:, BUCKETS:] += [[len(grades), len(grades)], [grades.sum(), (grades ** 2).sum()]]
        some = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_arrays([pa.array(some), *map(pa.array, sums[:, some])], ["bucket", "texts", "total"])

    found = (rated.mapInArrow(count, "bucket long, texts long, total long").groupBy("bucket")
             .agg(F.sum("texts").alias("texts"), F.sum("total").alias("total")).toArrow())
    texts, total = np.zeros((2, BUCKETS + 2))
    where = np.asarray(found["bucket"])
    texts[where], total[where] = np.asarray(found["texts"]), np.asarray(found["total"])
    mean, square = total[BUCKETS:] / np.maximum(texts[BUCKETS:], 1)
    spread = np.sqrt(max(square - mean ** 2, 0))
    low = texts * mean - total > LEAST_SIGNAL * spread * np.sqrt(texts)
    return (low & (texts >= LEAST_TEXTS))[:BUCKETS]


def learn_grades(docs: DataFrame, ratings: DataFrame, max_rated: int = MAX_RATED) -> GradeModel:
    """Fit on the texts rated in ``ratings`` (doc_id, grade from 0 up).

    At most ``max_rated`` rated documents are used, chosen by a hash of doc_id; that bounds the
    model's fitting, not its use. Null grades and null texts teach nothing.
    """
    chosen = (ratings.select("doc_id", F.col("grade").cast("int").alias("grade")).where("grade IS NOT NULL")
              .groupBy("doc_id").agg(F.min("grade").alias("grade"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rated))
    rated = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
    telling = np.flatnonzero(faults(rated))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch):
                buckets, begins = features(texts)
                some = np.isin(buckets, telling)
                begins = np.append(0, np.cumsum(some))[begins]
                own = pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(buckets[some].astype(np.int32)))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("grade"), own],
                                                 ["doc_id", "grade", "buckets"])

    found = rated.mapInArrow(collect, "doc_id long, grade int, buckets array<int>").toArrow().sort_by("doc_id")
    own = found["buckets"].combine_chunks()
    begins = np.append(0, np.cumsum(np.asarray(own.value_lengths(), np.int64)))
    return fit_grades(np.asarray(own.flatten(), np.int64), begins, np.asarray(found["grade"], np.int64))


def grade_texts(docs: DataFrame, model: GradeModel) -> DataFrame:
    """doc_id, expected_grade, top_probability and kept for every row, repeated ones too.

    A text that is null or without words is never kept; an empty table gives an empty result.
    """
    def make(rows: pa.RecordBatch, texts: Texts) -> dict:
        above = model.above(texts)
        top = above[:, -1] if above.shape[1] else np.ones(len(texts))
        return {"doc_id": rows.column("doc_id"), "expected_grade": above.sum(1), "top_probability": top,
                "kept": (top >= LEAST_TOP) & (texts.word_counts > 0)}

    return over_texts(docs.select("doc_id", "text"), make,
                      "doc_id long, expected_grade double, top_probability double, kept boolean")


def keep_top_grade(docs: DataFrame, model: GradeModel) -> DataFrame:
    """The rows of ``docs``, unchanged, that have words and are likely (LEAST_TOP) of the top grade."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch):
                above = model.above(texts)
                top = above[:, -1] >= LEAST_TOP if above.shape[1] else np.ones(len(texts), bool)
                yield rows.filter(pa.array(top & (texts.word_counts > 0)))

    return docs.mapInArrow(run, docs.schema)


def grades_of(labels: DataFrame) -> DataFrame:
    """Grades from two judgements: 0 poor text, 1 good text that is toxic, 2 good and clean."""
    return labels.select("doc_id", F.expr("CASE WHEN quality = 0 THEN 0 WHEN toxic = 1 THEN 1 "
                                          "WHEN quality = 1 AND toxic = 0 THEN 2 END").alias("grade"))
