"""Language identification with error-correcting output codes.

Each language has a codeword of bits. For each bit, one binary classifier tells from byte
n-grams whether a text's language has a 1 or a 0 there. The language whose codeword agrees best with
all bits wins, so a few wrong bits do not change the answer. Bits that separate the languages well
count for more.

Agreement is a mean over a text's letters, so it does not grow with the text. How far the best
language leads the second is compared with the lead that the language's own texts have. A text
half in another language, in a language never learned or in none leads by far less and is flagged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridline.llm.arrays import LOWER, Texts, over_texts, slices, sum_spans

BUCKETS = 1 << 15
UNKNOWN = "und"
# Three tenths of a text in another language lower its lead to this share of the usual one.
LEAST_CONFIDENCE = 0.4
# Byte trigrams overlap, so three of them carry about the evidence of one.
OVERLAP = 3
LETTERS = np.isin(np.arange(256), [*range(0x61, 0x7B), *range(0x80, 0x100)])


def trigrams(texts: Texts) -> np.ndarray:
    """A bucket for each letter byte and the bytes beside it; BUCKETS for all other bytes.

    Beyond the ends of a text there is white space.
    """
    data = LOWER[texts.data].astype(np.uint32)
    before, after = np.roll(data, 1), np.roll(data, -1)
    full = texts.offsets[1:] > texts.offsets[:-1]
    before[texts.offsets[:-1][full]] = after[texts.offsets[1:][full] - 1] = 0x20
    joined = before | data << np.uint32(8) | after << np.uint32(16)
    buckets = ((joined * np.uint32(0x9E3779B1)) >> np.uint32(17)).astype(np.int32)
    return np.where(LETTERS[data], buckets, np.int32(BUCKETS))


def has_letter(texts: Texts) -> np.ndarray:
    small = LOWER[texts.data]
    found = sum_spans(((small >= 0x61) & (small <= 0x7A)).astype(np.int64), texts.offsets) > 0
    for i in np.flatnonzero(~found & (texts.offsets[1:] > texts.offsets[:-1])):
        lo, hi = texts.offsets[i:i + 2]
        found[i] = any(map(str.isalpha, texts.data[lo:hi].tobytes().decode("utf-8")))
    return found


def codewords(languages: int) -> np.ndarray:
    """One row of -1 and 1 for each language: every split in two for up to six, else random halves."""
    if languages <= 6:
        splits = np.arange(1, 1 << max(languages - 1, 0))
        return np.where(splits[None, :] >> np.arange(languages)[:, None] & 1, 1, -1)
    rng = np.random.default_rng(languages)
    bits = 10 * int(np.ceil(np.log2(languages)))
    halves = np.where(np.arange(languages) % 2, 1, -1)
    return np.stack([rng.permutation(halves) for _ in range(bits)], axis=1)


@dataclass
class LanguageModel:
    """agreement: of each n-gram bucket with each language's codeword, over all bits.

    lead: what an n-gram of each language adds on average to its lead over the next language;
    spread: the standard deviation of that.
    """

    languages: list[str]
    agreement: np.ndarray
    lead: np.ndarray
    spread: np.ndarray

    def predict(self, texts: Texts) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score and ambiguity of each text.

        The score is the text's lead as a share of the usual one, at most 1. A text is ambiguous if
        the lead falls short of LEAST_CONFIDENCE by more than a standard error, which is large
        for short texts.
        """
        lettered = has_letter(texts)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        grams = trigrams(texts)
        n = np.maximum(sum_spans((grams < BUCKETS).astype(np.int64), texts.offsets), 1)
        total = np.stack([sum_spans(own[grams], texts.offsets) for own in self.agreement], axis=1) / n[:, None]
        best = total.argmax(1)
        if len(self.languages) == 1:
            share = error = lettered.astype(float)
        else:
            ranked = np.sort(total, axis=1)
            share = (ranked[:, -1] - ranked[:, -2]) / self.lead[best]
            error = self.spread[best] / self.lead[best] * np.sqrt(OVERLAP / n)
        score = np.where(lettered, np.clip(share, 0, 1), 0.0)
        return ([self.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)], score,
                ~lettered | (share + error < LEAST_CONFIDENCE))


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Count n-grams of all texts by their stated ``lang`` and fit the bit classifiers.

    Every row with a text and a language counts. What reaches the driver is one count for each
    language and bucket, whatever the size of the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for rows, texts in slices(batch):
                langs = pc.dictionary_encode(rows.column("lang"))
                names, code = langs.dictionary.to_pylist(), np.asarray(langs.indices)
                where = np.repeat(code.astype(np.int64) * (BUCKETS + 1), np.diff(texts.offsets)) + trigrams(texts)
                counts = np.bincount(where, minlength=len(names) * (BUCKETS + 1))
                for name, own in zip(names, counts.reshape(len(names), -1)):
                    totals[name] = totals.get(name, 0) + own[:BUCKETS]
        for name, own in totals.items():
            some = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(some), pa.string()), pa.array(some),
                                              pa.array(own[some])], ["lang", "bucket", "n"])

    known = docs.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    counts = (known.mapInArrow(count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(set(counts["lang"].to_pylist()))
    place = {name: i for i, name in enumerate(languages)}
    table = np.full((len(languages), BUCKETS), 0.5)
    rows = np.array([place[x] for x in counts["lang"].to_pylist()], np.int64)
    table[rows, np.asarray(counts["bucket"], dtype=np.int64)] += np.asarray(counts["n"])
    shares = table / table.sum(1, keepdims=True) if languages else table
    codes = codewords(len(languages))
    agreement = np.zeros((len(languages), BUCKETS + 1))
    separation = 0.0
    for bit in codes.T:
        ones, zeros = (shares[bit == side].mean(0) for side in (1, -1))
        odds = np.log(ones / zeros)
        importance = ((ones - zeros) * odds).sum()
        agreement[:, :BUCKETS] += importance * np.outer(bit, odds)
        separation += importance
    agreement /= max(separation, 1e-9)
    lead, spread = np.ones((2, len(languages)))
    for i, own in enumerate(shares if len(languages) > 1 else ()):
        expected = agreement[:, :BUCKETS] @ own
        expected[i] = -np.inf
        ahead = agreement[i, :BUCKETS] - agreement[expected.argmax(), :BUCKETS]
        lead[i] = max(own @ ahead, 1e-9)
        spread[i] = np.sqrt(own @ (ahead - lead[i]) ** 2)
    return LanguageModel(languages, agreement, lead, spread)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score (0 to 1) and ambiguous for every row of ``docs``.

    A text that is null or without a letter is ``und``, with score 0 and ambiguous; so is every text
    if no language was learned. With a single language learned, every text with a letter is in it.
    Repeated rows get repeated results, an empty table an empty one. The prediction sees the text alone.
    """
    def make(rows: pa.RecordBatch, texts: Texts) -> dict:
        names, score, ambiguous = model.predict(texts)
        return {"doc_id": rows.column("doc_id"), "lang_pred": pa.array(names, pa.string()), "score": score,
                "ambiguous": ambiguous}

    return over_texts(docs.select("doc_id", "text"), make,
                      "doc_id long, lang_pred string, score double, ambiguous boolean")


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs``, unchanged, whose language is identified without ambiguity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch):
                yield rows.filter(pa.array(~model.predict(texts)[2]))

    return docs.mapInArrow(run, docs.schema)


def in_part(parts: int, part: int) -> Column:
    """Whether crc32 of doc_id, as text, leaves ``part`` when divided by ``parts``."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part
