"""Byte-level BPE encoding and decoding of whole texts with a given vocabulary.

A text is cut into pieces by the split rule of the vocabulary (``split_pieces``), and each piece
is encoded alone. The encoder never runs the merges over a piece. It looks up, for each
position, every token that starts there (one Aho-Corasick pass over the piece), takes the
longest, and steps back to a shorter one when two neighbours could not stand side by side. Two
tokens are compatible if merging their joined bytes gives those two tokens again; the answer is
remembered for each pair. A sequence in which all neighbours are compatible is the one that the
merges produce, so the ids are exact, and no position is given up twice.

Token ids travel as binary columns of little-endian unsigned 32-bit integers, the layout of
training files.
"""

from __future__ import annotations

import base64
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridline.llm.arrays import BYTE_VALUES, Texts, binaries, hash_spans, ragged, slices

OTHER, LETTER, NUMBER, WHITE = range(4)
# Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F,
               0x205F, 0x3000]
REMEMBERED = 400_000


@lru_cache(1)
def character_kinds() -> np.ndarray:
    kinds = np.zeros(0x110000, np.uint8)
    first = {"L": LETTER, "N": NUMBER}
    kinds[:] = [first.get(unicodedata.category(chr(i))[0], OTHER) for i in range(0x110000)]
    kinds[WHITE_SPACE] = WHITE
    return kinds


def split_pieces(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Byte starts of all pieces, and for each text the number of pieces before it.

    The pieces are the matches of
    ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``
    in each text: runs of letters, numbers or other signs, each with one space before it.
    """
    if not len(texts.data):
        return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    points = np.frombuffer(texts.data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    n = len(points)
    at = np.zeros(n + 1, np.int64)
    np.cumsum(1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000), out=at[1:])
    opens = np.zeros(n + 3, bool)
    opens[np.searchsorted(at, texts.offsets)] = True
    kind = np.full(n + 1, OTHER, np.uint8)
    kind[:n] = character_kinds()[points]
    white = kind == WHITE
    run = opens[:n].copy()
    run[1:] |= kind[1:n] != kind[:n - 1]
    begins = run & white[:n]
    begins |= white[:n] & ~white[1:] & ~opens[1:n + 1]
    spaced = np.zeros(n, bool)
    spaced[1:] = (points[:-1] == 0x20) & ~opens[1:n]
    solid = run & ~white[:n] & ~spaced
    begins |= solid
    quote = np.flatnonzero(solid & (points == 0x27))
    if len(quote):
        ahead = np.zeros(n + 3, np.uint32)
        ahead[:n] = points
        one, two = ahead[quote + 1], ahead[quote + 2]
        inside = ~opens[quote + 1]
        short = inside & np.isin(one, [ord(c) for c in "stmd"])
        pairs = [(ord(a), ord(b)) for a, b in ("re", "ve", "ll")]
        long = inside & ~opens[quote + 2] & np.logical_or.reduce([(one == a) & (two == b) for a, b in pairs])
        begins[quote[short | long] + 1] = False
        after = np.concatenate([quote[short] + 2, quote[long] + 3])
        begins[after[after < n]] = True
    starts = at[:n][begins]
    return starts, np.searchsorted(starts, texts.offsets)


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file: base64 of a token's bytes and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PieceEncoder:
    """Encodes texts piece by piece; ``encode_pieces`` gives the ids of pieces not met lately."""

    def __init__(self) -> None:
        self.known: dict[bytes, array] = {}

    def encode_pieces(self, pieces: list[bytes]) -> list[list[int]]:
        raise NotImplementedError

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and each text's number of ids.

        Equal pieces of a slice are encoded once, and recent pieces are remembered.
        """
        starts, pieces_from = split_pieces(texts)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        ends = np.append(starts[1:], len(texts.data))
        hashes = hash_spans(BYTE_VALUES[texts.data], starts, ends)
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        data = texts.data.tobytes()
        pieces = [data[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
        new = [piece for piece in pieces if piece not in self.known]
        self.known.update(zip(new, (array("I", found) for found in self.encode_pieces(new))))
        found = [self.known[piece] for piece in pieces]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        ids = b"".join(found)
        for piece in new:
            if len(piece) > 64:
                del self.known[piece]
        begins = np.cumsum(counts) - counts
        each = counts[which]
        total = np.zeros(len(each) + 1, np.int64)
        np.cumsum(each, out=total[1:])
        return (np.frombuffer(ids, np.uint32)[ragged(begins[which], each)], np.diff(total[pieces_from]))


class Speller:
    """Decodes with the tokens of one vocabulary; far smaller than what encoding takes."""

    def __init__(self, ranks: dict[bytes, int]):
        lengths = np.zeros(max(ranks.values(), default=-1) + 1, np.int64)
        for token, rank in ranks.items():
            lengths[rank] = len(token)
        self.lengths, self.begins = lengths, np.cumsum(lengths) - lengths
        self.spelled = np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), np.uint8)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids one after another, and the number of bytes of each run of ``counts`` ids."""
        lengths = self.lengths[ids]
        total = np.zeros(len(ids) + 1, np.int64)
        np.cumsum(lengths, out=total[1:])
        cuts = np.append(0, np.cumsum(counts))
        return self.spelled[ragged(self.begins[ids], lengths)], np.diff(total[cuts])


class BytePairCodec(PieceEncoder, Speller):
    """Encodes and decodes with the tokens and merge ranks of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        PieceEncoder.__init__(self)
        Speller.__init__(self, ranks)
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.automaton = ahocorasick.Automaton()
        links: dict[bytes, tuple] = {}
        for token in sorted(ranks, key=len):
            shorter = next((links[token[:k]] for k in range(len(token) - 1, 0, -1) if token[:k] in links), None)
            links[token] = (len(token), ranks[token], shorter)
            self.automaton.add_word(token.decode("latin-1"), links[token])
        self.automaton.make_automaton()
        self.fits: dict[tuple[int, int], bool] = {}

    def merge(self, piece: bytes) -> list[bytes]:
        """The plain merges: join the pair of least rank, the first of equals, until none is left."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            found = [(self.ranks.get(a + b, 1 << 40), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            rank, i = min(found)
            if rank == 1 << 40:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def compatible(self, left: int, right: int) -> bool:
        if len(self.fits) > 4 * REMEMBERED:
            self.fits.clear()
        a, b = self.tokens[left], self.tokens[right]
        fits = self.fits[left, right] = self.merge(a + b) == [a, b]
        return fits

    def encode_pieces(self, pieces: list[bytes]) -> list[list[int]]:
        return [self.encode_piece(piece) for piece in pieces]

    def encode_piece(self, piece: bytes) -> list[int]:
        if (whole := self.ranks.get(piece)) is not None:
            return [whole]
        longest: list = [None] * (len(piece) + 1)
        for end, token in self.automaton.iter(piece.decode("latin-1")):
            longest[end + 1 - token[0]] = token
        dead: set[int] = set()
        out: list[tuple] = []
        fits, at, token = self.fits, 0, longest[0]
        while at < len(piece):
            while token:
                length, rank, shorter = token
                if at + length not in dead and (not out or (
                        fit if (fit := fits.get((out[-1][1], rank))) is not None
                        else self.compatible(out[-1][1], rank))):
                    out.append(token)
                    at += length
                    token = longest[at]
                    break
                token = shorter
            else:
                if not out:
                    raise ValueError("the vocabulary lacks a token for some byte")
                dead.add(at)
                length, _, token = out.pop()
                at -= length
        return [token[1] for token in out]


@lru_cache(2)
def codec(path: str) -> BytePairCodec:
    return BytePairCodec(read_ranks(path))


@lru_cache(2)
def speller(path: str) -> Speller:
    return Speller(read_ranks(path))


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id and the packed token ids of every whole text; a null or empty text has no ids.

    ``ranks_path`` is a vocabulary file that every executor can open. Other columns of ``docs``
    play no part, and repeated rows give repeated results.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(ranks_path)
        for batch in batches:
            for rows, texts in slices(batch):
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), binaries(*coder.encode(texts))],
                                                 ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """The rows of ``encode_texts`` with ``decoded``, the bytes that the ids spell."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = speller(ranks_path)
        for batch in batches:
            for rows, packed in slices(batch, "ids"):
                ids = packed.data.view(np.uint32)
                spelled = binaries(*coder.decode(ids, np.diff(packed.offsets) // 4))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("ids"), spelled],
                                                 ["doc_id", "ids", "decoded"])

    return encoded.mapInArrow(run, "doc_id long, ids binary, decoded binary")
