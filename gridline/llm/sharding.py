"""Shards of equal bytes that hold similar documents, from a k-d tree over document metadata.

Documents lie in a space of size class, language and text checksum. A box of that space is split
at the weighted median of its widest dimension, again and again, until each leaf holds one
shard's bytes. Splits are found on the byte counts of small cells, which executors sum up; the
number of cells has a fixed bound. Where a split falls inside a cell, running sums over the
cell's documents place it. Equal texts stay together, unless their copies alone outweigh a
twentieth of a shard: such a group may be divided anywhere.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridline.llm.tables import stored

SHARDS = 40
OVERHEAD = 16
LANGUAGES = 16
PARTS = 256


@dataclass
class Box:
    """Cells (rows of the cell table) with the range of their bytes that lies in the box."""

    cells: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    shards: range


@dataclass
class Tree:
    """What each shard holds: a cell from a number of bytes on."""

    cell: list[int] = field(default_factory=list)
    begin: list[int] = field(default_factory=list)
    shard: list[int] = field(default_factory=list)


def split_boxes(places: np.ndarray, weights: np.ndarray, shards: int) -> Tree:
    """Leaves of the k-d tree over cells at ``places`` (one column for each dimension) with ``weights``."""
    span = np.maximum(np.ptp(places, axis=0), 1) if len(places) else 1
    tree = Tree()
    boxes = [Box(np.arange(len(places)), np.zeros(len(places), np.int64), weights, range(shards))]
    while boxes:
        box = boxes.pop()
        if len(box.shards) == 1 or not len(box.cells):
            tree.cell += box.cells.tolist()
            tree.begin += box.begin.tolist()
            tree.shard += [box.shards[0]] * len(box.cells)
            continue
        own = places[box.cells]
        widest = int(np.argmax(np.ptp(own, axis=0) / span))
        order = np.lexsort([*np.delete(own, widest, axis=1).T, own[:, widest]])
        cells, begin, end = box.cells[order], box.begin[order], box.end[order]
        half = len(box.shards) // 2
        total = np.cumsum(end - begin)
        cut = int(total[-1]) * half // len(box.shards)
        at = min(int(np.searchsorted(total, cut, "right")), len(cells) - 1)
        inside = begin[at] + cut - (total[at - 1] if at else 0)
        boxes.append(Box(cells[:at + 1], begin[:at + 1], np.append(end[:at], inside), box.shards[:half]))
        boxes.append(Box(cells[at:], np.append(inside, begin[at + 1:]), end[at:], box.shards[half:]))
    return tree


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot (gapless from 0 in each shard) of every row.

    size is the text's UTF-8 bytes (none for a null text) plus 16. Repeated rows are placed each
    for itself. The order within a shard is settled by doc_id.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"),
                       F.pmod(F.xxhash64("lang"), F.lit(LANGUAGES)).alias("language"))
    rows = stored(rows, "document-sizes")
    total = rows.agg(F.sum("size")).first()[0] or 0
    heavy = (rows.groupBy("text_crc32", "size").agg(F.sum("size").alias("bytes"))
             .where(F.col("bytes") > total / (20 * shards)).select("text_crc32", "size", F.lit(True).alias("heavy")))
    scatter = F.xxhash64("doc_id", "text_crc32")
    step = F.floor(4 * F.log2("size"))
    placed = (rows.join(F.broadcast(heavy), ["text_crc32", "size"], "left")
              .withColumn("place", F.when(F.col("heavy"), F.shiftrightunsigned(scatter, 1)).otherwise(F.col("text_crc32")))
              .withColumn("part", F.when(F.col("heavy"), PARTS + F.pmod(scatter, F.lit(PARTS)))
                          .otherwise(F.shiftright("text_crc32", 24)))
              .withColumn("cell", ((step * LANGUAGES + F.col("language")) * 2 * PARTS + F.col("part")).cast("long"))
              .drop("heavy", "language", "part"))
    cells = placed.groupBy("cell").agg(F.sum("size").alias("bytes")).toPandas().sort_values("cell")
    number = cells["cell"].to_numpy(np.int64)
    places = np.stack([number // (2 * PARTS * LANGUAGES), number // (2 * PARTS) % LANGUAGES, number % (2 * PARTS)], 1)
    tree = split_boxes(places, cells["bytes"].to_numpy(np.int64), shards)
    leaves = pd.DataFrame({"cell": number[tree.cell], "begin": tree.begin, "shard": tree.shard})
    leaves = leaves.sort_values(["cell", "begin", "shard"]).groupby("cell").agg(list).reset_index()
    spark = docs.sparkSession
    leaves = spark.createDataFrame(leaves, "cell long, begin array<long>, shard array<int>")
    in_cell = Window.partitionBy("cell")
    # A document goes where its middle byte falls.
    last = F.size(F.filter("begin", lambda b: b <= F.col("before") + F.shiftright("size", 1)))
    assigned = stored(
        placed.withColumn("before", F.coalesce(F.sum("size").over(
            in_cell.orderBy("place").rangeBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("number", F.row_number().over(in_cell.orderBy("place", "doc_id")))
        .join(F.broadcast(leaves), "cell")
        .select("doc_id", "size", "text_crc32", "cell", "number", F.element_at("shard", last).alias("shard")), "shards")
    counts = (assigned.groupBy("shard", "cell").agg(F.count("*").alias("rows"), F.min("number").alias("first"))
              .toPandas().sort_values(["shard", "cell"]))
    counts["shift"] = counts.groupby("shard")["rows"].cumsum() - counts["rows"] - counts["first"]
    shifts = spark.createDataFrame(counts[["shard", "cell", "shift"]], "shard int, cell long, shift long")
    return (assigned.join(F.broadcast(shifts), ["shard", "cell"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("number") + F.col("shift")).alias("slot")))
