"""Packing whole documents into training sequences of a fixed number of tokens.

Only lengths matter for packing, and there are no more lengths than the capacity. So the plan is
made once for the counts of equal lengths, on the driver, and its size does not grow with the
corpus. Pieces above a third of the capacity go at most twice into a sequence: from the longest
down, each is matched with the longest other one that fits beside it. All smaller pieces then
fill the gaps, longest first, each in the smallest gap that holds it. Executors number the
pieces of each length and look up their places in the plan.
"""

from __future__ import annotations

import bisect
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridline.llm.arrays import Texts, over_texts
from gridline.llm.bpe import PieceEncoder
from gridline.llm.tables import stored

CAPACITY = 1024
END_ID = 2
# Pieces of one length are numbered in so many separate groups, since most may share a length.
GROUPS = 64


class TokenizerPieces(PieceEncoder):
    """Encodes pieces with a byte-level tokenizer file of the tokenizers library."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True

    def encode_pieces(self, pieces: list[bytes]) -> list[list[int]]:
        texts = [piece.decode("utf-8") for piece in pieces]
        return [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(1)
def tokenizer(path: str) -> TokenizerPieces:
    return TokenizerPieces(path)


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """One row for each piece: doc_id, piece, start, length and the checksum of its ids.

    A document is its ids and the end id; a null or empty text is the end id alone. Only a
    document longer than ``capacity`` is cut, and all its pieces but the first are full.
    """
    def make(rows: pa.RecordBatch, texts: Texts) -> dict:
        ids, counts = tokenizer(tokenizer_path).encode(texts)
        ends = np.cumsum(counts + 1)
        packed = np.full(len(ids) + len(texts), end_id, "<u4")
        packed[np.arange(len(ids)) + np.repeat(np.arange(len(texts)), counts)] = ids
        sizes = counts + 1
        pieces = -(-sizes // capacity)
        document = np.repeat(np.arange(len(texts)), pieces)
        piece = np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        first = sizes - (pieces - 1) * capacity
        start = np.where(piece, first[document] + (piece - 1) * capacity, 0)
        length = np.where(piece, capacity, first[document])
        begin = (ends - sizes)[document] + start
        view = memoryview(packed.tobytes())
        sums = [zlib.crc32(view[4 * a:4 * b]) for a, b in zip(begin.tolist(), (begin + length).tolist())]
        return {"doc_id": rows.column("doc_id").take(pa.array(document)), "piece": piece.astype(np.int32),
                "start": start, "length": length, "ids_crc32": np.array(sums, np.int64)}

    return over_texts(docs.select("doc_id", "text"), make,
                      "doc_id long, piece int, start long, length long, ids_crc32 long")


def plan_sequences(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Places for counts[length] pieces of each length up to ``capacity``.

    Each row is (length, first number, pieces, first sequence, offset): that many pieces of the
    length, from that number on, go to as many consecutive sequences at that offset.
    """
    left, used = counts.astype(np.int64).copy(), np.zeros(capacity + 1, np.int64)
    gaps: dict[int, list[tuple[int, int]]] = {}
    places, sequences = [], 0

    def place(length: int, many: int, first: int, offset: int) -> None:
        places.append((length, int(used[length]), many, first, offset))
        used[length] += many
        left[length] -= many

    for long in range(capacity, capacity // 3, -1):
        while left[long]:
            others = np.flatnonzero(left[capacity // 3 + 1:min(long, capacity - long) + 1])
            other = int(others[-1]) + capacity // 3 + 1 if len(others) else 0
            if other == long and left[long] == 1:
                other = int(others[-2]) + capacity // 3 + 1 if len(others) > 1 else 0
            many = int(left[long] if not other else left[long] // 2 if other == long else min(left[long], left[other]))
            place(long, many, sequences, 0)
            if other:
                place(other, many, sequences, long)
            gaps.setdefault(capacity - long - other, []).append((sequences, many))
            sequences += many
    open_gaps = sorted(gaps)
    for short in range(capacity // 3, 0, -1):
        while left[short]:
            at = bisect.bisect_left(open_gaps, short)
            if at == len(open_gaps):
                many = -(-int(left[short]) // (capacity // short))
                gaps[capacity] = [(sequences, many)]
                open_gaps.append(capacity)
                sequences += many
            gap = open_gaps[at]
            first, room = gaps[gap].pop()
            many = min(room, int(left[short]))
            if many < room:
                gaps[gap].append((first + many, room - many))
            if not gaps[gap]:
                del gaps[gap], open_gaps[at]
            place(short, many, first, capacity - gap)
            if gap > short:
                if gap - short not in gaps:
                    bisect.insort(open_gaps, gap - short)
                gaps.setdefault(gap - short, []).append((first, many))
    return np.array(places, np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """The pieces of ``cut_documents`` with their sequence_id and offset, gapless from 0 in each sequence.

    Every row of ``docs`` is packed, repeated ones each for themselves. An empty table gives no rows.
    """
    pieces = stored(cut_documents(docs, tokenizer_path, capacity, end_id)
                    .withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(GROUPS)).cast("int")), "pieces")
    table = pieces.groupBy("length", "group").count().toPandas().sort_values(["length", "group"])
    counts = np.zeros(capacity + 1, np.int64)
    np.add.at(counts, table["length"].to_numpy(np.int64), table["count"].to_numpy(np.int64))
    plan = plan_sequences(counts, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    before = np.zeros((capacity + 1, GROUPS), np.int64)
    before[table["length"], table["group"]] = table.groupby("length")["count"].cumsum() - table["count"]
    wide = int(counts.max()) + 1
    keys = plan[:, 0] * wide + plan[:, 1]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, group, number = (np.asarray(batch.column(c)).astype(np.int64) for c in ("length", "group", "number"))
            number = number - 1 + before[length, group]
            row = plan[np.searchsorted(keys, length * wide + number, "right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names[:5]), pa.array(row[:, 3] + number - row[:, 1]), pa.array(row[:, 4])], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    order = Window.partitionBy("length", "group").orderBy("doc_id", "piece", "ids_crc32")
    return pieces.withColumn("number", F.row_number().over(order)).mapInArrow(
        look_up, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
