"""Quality rules: counted properties of a text, and its distance from the texts of each language.

Every language has a reference of two histograms over the corpus: kinds of characters, and its
most common words in groups of about equal use, with all other words in one more bin. A text is
kept if, for some language, both its histograms lie near the reference by Jensen-Shannon distance.
For words, near means well below the distance of a text that has no common word of the language.
Short texts have ragged histograms, so a histogram counts only from a least number of bytes or
words on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridline.llm.arrays import BYTE_VALUES, Texts, hash_spans, over_texts, repeated, slices, sum_spans

COMMON_WORDS = 100
# Few groups keep the histogram of a text of LEAST_WORDS words steady.
WORD_GROUPS = 8
WORD_BUCKETS = 1 << 14
LEAST_BYTES = 200
LEAST_WORDS = 60
CHARACTER_LIMIT = 0.25
# Share of the distance of a text without any common word.
WORD_LIMIT = 0.7
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

# Kinds of bytes: 0 other signs, 1 small letters, 2 capitals, 3 digits, 4 white space, 5 the marks of
# prose, 6 bytes of letters outside ASCII.
KINDS = np.zeros(256, np.int64)
KINDS[0x61:0x7B] = 1
KINDS[0x41:0x5B] = 2
KINDS[0x30:0x3A] = 3
KINDS[[0x20, *range(0x09, 0x0E)]] = 4
KINDS[list(b".,;:'\"!?()-")] = 5
KINDS[0x80:] = 6
N_KINDS = 7


def kind_counts(texts: Texts, groups: np.ndarray, n: int) -> np.ndarray:
    """Bytes of each kind in each of ``n`` groups of texts."""
    where = np.repeat(groups * N_KINDS, np.diff(texts.offsets)) + KINDS[texts.data]
    return np.bincount(where, minlength=n * N_KINDS).reshape(n, N_KINDS)


def word_buckets(texts: Texts) -> np.ndarray:
    return (texts.word_hashes(lower=True) % np.uint64(WORD_BUCKETS)).astype(np.int64)


def distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of counts from one distribution."""
    p = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    m = (p + reference) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        total = np.where(p > 0, p * np.log2(p / m), 0).sum(1)
        total += np.where(reference > 0, reference * np.log2(reference / m), 0).sum(1)
    return np.sqrt(np.maximum(total / 2, 0))


@dataclass
class Reference:
    """kinds: share of each kind of byte; bins: for each word bucket its bin; words: share of each bin.

    word_limit: the largest distance of words at which a text counts as near.
    """

    kinds: np.ndarray
    bins: np.ndarray
    words: np.ndarray
    word_limit: float


def word_reference(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Bin of each word bucket, share of each bin and limit of distance, from a language's word counts."""
    common = np.argsort(-words, kind="stable")[:COMMON_WORDS]
    before = np.cumsum(words[common]) - words[common]
    bins = np.full(len(words), WORD_GROUPS)
    bins[common] = before * WORD_GROUPS // words[common].sum()
    bins[words == 0] = WORD_GROUPS
    shares = np.bincount(bins, words, WORD_GROUPS + 1) / words.sum()
    without = distance(np.eye(WORD_GROUPS + 1)[-1:], shares)[0]
    return bins, shares, WORD_LIMIT * without


def learn_references(docs: DataFrame) -> dict[str, Reference]:
    """One reference for each language, over all texts of ``docs`` that state their ``lang``."""
    width = N_KINDS + WORD_BUCKETS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for rows, texts in slices(batch):
                langs = pc.dictionary_encode(rows.column("lang"))
                names, code = langs.dictionary.to_pylist(), np.asarray(langs.indices).astype(np.int64)
                kinds = kind_counts(texts, code, len(names))
                words = np.bincount(code[texts.text_of_word] * WORD_BUCKETS + word_buckets(texts),
                                    minlength=len(names) * WORD_BUCKETS).reshape(len(names), -1)
                for name, own in zip(names, np.hstack([kinds, words])):
                    totals[name] = totals.get(name, 0) + own
        for name, own in totals.items():
            some = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(some), pa.string()), pa.array(some),
                                              pa.array(own[some])], ["lang", "bucket", "n"])

    known = docs.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    counts = (known.mapInArrow(count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    references = {}
    for name, own in counts.groupby("lang"):
        table = np.zeros(width)
        table[own["bucket"]] = own["n"]
        kinds, words = table[:N_KINDS], table[N_KINDS:]
        if not kinds.sum() or not words.sum():
            continue
        references[name] = Reference(kinds / kinds.sum(), *word_reference(words))
    return references


def divergences(texts: Texts, references: dict[str, Reference]) -> tuple[np.ndarray, np.ndarray]:
    """Distances of each text from each reference: of characters and of words; 0 below the least length."""
    kinds = kind_counts(texts, np.arange(len(texts)), len(texts))
    buckets = word_buckets(texts)
    characters, words = np.zeros((2, len(texts), len(references)))
    for i, reference in enumerate(references.values()):
        characters[:, i] = distance(kinds, reference.kinds)
        where = texts.text_of_word * (WORD_GROUPS + 1) + reference.bins[buckets]
        found = np.bincount(where, minlength=len(texts) * (WORD_GROUPS + 1)).reshape(len(texts), -1)
        words[:, i] = distance(found, reference.words)
    characters[np.diff(texts.offsets) < LEAST_BYTES] = 0
    words[texts.word_counts < LEAST_WORDS] = 0
    return characters, words


def repeated_window_words(texts: Texts, size: int = 5) -> np.ndarray:
    """Words of each text inside a window of ``size`` words that the text has twice or more."""
    first, hashes = texts.windows(texts.word_hashes(), size)
    twice, _ = repeated(hashes, texts.text_of_word[first])
    edge = np.zeros(len(texts.starts) + 1, np.int64)
    edge[:-1] += np.bincount(first[twice], minlength=len(texts.starts))
    ends = np.bincount(first[twice] + size, minlength=len(edge))
    covered = np.cumsum(edge - ends)[:-1] > 0
    return sum_spans(covered.astype(np.int64), texts.words_from)


def duplicate_lines(texts: Texts) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line of it."""
    breaks = np.flatnonzero(texts.data == 0x0A)
    starts = np.unique(np.concatenate([texts.offsets[:-1], breaks + 1]))
    starts = starts[starts < len(texts.data)]
    ends = np.append(starts[1:], len(texts.data))[:len(starts)]
    ends = ends - (texts.data[ends - 1] == 0x0A)
    worded = np.searchsorted(texts.starts, starts) < np.searchsorted(texts.starts, ends)
    starts, ends = starts[worded], ends[worded]
    owners = np.searchsorted(texts.offsets, starts, "right") - 1
    _, before = repeated(hash_spans(BYTE_VALUES[texts.data], starts, ends), owners)
    return np.bincount(owners[before], minlength=len(texts))


def apply_rules(docs: DataFrame, references: dict[str, Reference]) -> DataFrame:
    """Counts and verdict for every row of ``docs``.

    base_failed: fewer than 10 words, or over a fifth of them in repeated windows of five words.
    kept: not base_failed, and near the reference of some language. A null text has no words and
    fails; without references, distances reject nothing. Repeated rows get repeated results, an empty
    table an empty one.
    """
    def make(rows: pa.RecordBatch, texts: Texts) -> dict:
        n = texts.word_counts.astype(np.int64)
        inside = np.zeros(len(texts.data) + 1, np.int64)
        np.cumsum((texts.data & 0xC0) != 0x80, out=inside[1:])
        repeats = repeated_window_words(texts)
        failed = (n < 10) | (100 * repeats > 20 * n)
        characters, words = divergences(texts, references)
        limits = np.array([reference.word_limit for reference in references.values()])
        near = ((characters <= CHARACTER_LIMIT) & (words <= limits)).any(1) if references else ~failed
        return {"doc_id": rows.column("doc_id"), "n_words": n,
                "word_chars": sum_spans(inside[texts.ends] - inside[texts.starts], texts.words_from),
                "n_symbols": sum_spans(SYMBOLS[texts.data].astype(np.int64), texts.offsets),
                "n_dup_lines": duplicate_lines(texts), "n_repeat_words": repeats,
                "base_failed": failed, "kept": ~failed & near,
                "char_distance": characters.min(1, initial=1.0), "word_distance": words.min(1, initial=1.0)}

    return over_texts(docs.select("doc_id", "text"), make,
                      "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                      "n_repeat_words long, base_failed boolean, kept boolean, char_distance double, "
                      "word_distance double")
