"""Texts as flat numpy arrays: words, windows and hashes of a whole Arrow batch at a time.

A batch of texts is one UTF-8 buffer plus offsets. Words are maximal runs of bytes other than
the ASCII white space 0x20 and 0x09-0x0D. Everything here works on such buffers without a
Python loop over words, in slices of bounded size, so memory follows the longest single text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# A worker holds some ten arrays of eight bytes for each byte of a slice.
SLICE_BYTES = 1 << 19
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
PRIME = (1 << 31) - 1
PRIME_BASES = (1_230_917_863, 715_225_741)
_powers: dict[int, np.ndarray] = {}
_prime_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        _powers[base] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values: a bijection in which every input bit moves every output bit."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def prime_powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo the prime 2**31 - 1."""
    have = _prime_powers.get(base)
    if have is None or len(have) < n:
        have, needed = np.ones(1, np.uint64), max(n, SLICE_BYTES + 1)
        while len(have) < needed:
            more = have[:needed - len(have)]
            have = np.append(have, more * np.uint64(pow(base, len(have), PRIME)) % np.uint64(PRIME))
        _prime_powers[base] = have
    return have[:n]


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of values[start:end] for each span; equal spans have equal hashes.

    Joins two polynomials modulo a prime. Modulo a power of two, different spans of a regular
    pattern would share their hash whatever the base is.
    """
    prime, bits = np.uint64(PRIME), np.uint64(31)
    h = (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    for i, base in enumerate(PRIME_BASES):
        terms = (values >> (bits * np.uint64(i)) & prime) * prime_powers(base, len(values))
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((terms & prime) + (terms >> bits), out=sums[1:])
        back = prime_powers(pow(base, -1, PRIME), len(values) + 1)[starts]
        h = mix(h + (sums[ends] - sums[starts]) % prime * back % prime)
    return h


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start+1, ... of every span, one span after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


@dataclass
class Texts:
    """Some whole texts: their bytes one after another, and where each begins (and the end)."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def _edges(self) -> tuple[np.ndarray, np.ndarray]:
        space = SPACE[self.data]
        before = np.ones(len(space) + 1, bool)
        before[1:] = space
        after = before[1:].copy()
        after[:-1] = space[1:]
        after[-1:] = True
        cuts = self.offsets[1:-1]
        before[cuts] = True
        after[cuts[cuts > 0] - 1] = True
        return np.flatnonzero(~space & before[:-1]), np.flatnonzero(~space & after) + 1

    @property
    def starts(self) -> np.ndarray:
        """First byte of each word."""
        return self._edges[0]

    @property
    def ends(self) -> np.ndarray:
        """The byte after each word."""
        return self._edges[1]

    @cached_property
    def words_from(self) -> np.ndarray:
        """For each text the number of words before it; at the end, the number of words."""
        return np.searchsorted(self.starts, self.offsets)

    @cached_property
    def word_counts(self) -> np.ndarray:
        return np.diff(self.words_from)

    @cached_property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), self.word_counts)

    def word_hashes(self, lower: bool = False) -> np.ndarray:
        data = LOWER[self.data] if lower else self.data
        return hash_spans(BYTE_VALUES[data], self.starts, self.ends)

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words inside one text."""
        room = np.maximum(self.word_counts - size + 1, 0)
        first = ragged(self.words_from[:-1], room)
        return first, hash_spans(hashes, first, first + size)


def texts_of(column: pa.Array) -> Texts:
    """The texts of an Arrow string column; a null counts as an empty text."""
    column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(data[offsets[0]:offsets[-1]], offsets - offsets[0])


def slices(batch: pa.RecordBatch, column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Consecutive rows of a batch with their texts, each slice of at most ``limit`` bytes or one row."""
    whole = texts_of(batch.column(column))
    at = 0
    while at < len(whole):
        to = int(np.searchsorted(whole.offsets, whole.offsets[at] + limit, "right")) - 1
        to = min(max(to, at + 1), len(whole))
        lo, hi = whole.offsets[at], whole.offsets[to]
        yield batch.slice(at, to - at), Texts(whole.data[lo:hi], whole.offsets[at:to + 1] - lo)
        at = to


def over_texts(docs: DataFrame, make: Callable[[pa.RecordBatch, Texts], dict], schema: str) -> DataFrame:
    """Apply ``make`` to slices of whole texts; it returns the columns of ``schema`` by name."""
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch):
                made = make(rows, texts)
                yield pa.RecordBatch.from_arrays([pa.array(made[n]) if isinstance(made[n], np.ndarray)
                                                  else made[n] for n in names], names)

    return docs.mapInArrow(run, schema)


def binaries(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Cut an array into binary values of the given numbers of items."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths * data.itemsize, out=offsets[1:])
    data = np.ascontiguousarray(data)
    if offsets[-1] < 1 << 31:
        return pa.Array.from_buffers(pa.binary(), len(lengths),
                                     [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
    return pa.Array.from_buffers(pa.large_binary(), len(lengths),
                                 [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def sum_spans(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of values[offsets[i]:offsets[i + 1]] for each i; an empty span sums to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    full = offsets[1:] > offsets[:-1]
    if full.any():
        sums[full] = np.add.reduceat(values, offsets[:-1][full])
    return sums


def repeated(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key whether its owner has it twice or more, and whether it had it before."""
    order = np.lexsort((np.arange(len(keys)), keys, owners))
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = (keys[order][1:] == keys[order][:-1]) & (owners[order][1:] == owners[order][:-1])
    twice, before = np.zeros((2, len(keys)), bool)
    twice[order] = same[1:] | same[:-1]
    before[order] = same[:-1]
    return twice, before
