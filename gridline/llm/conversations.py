"""Repairing the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user's and an
assistant's turn; only the first letter of a role counts. Reading its turns in order, a repair
keeps a turn (free), gives it the role that is due (1), deletes it (2), or inserts an empty turn
of the role that is due (5). Blank turns and repeats must be deleted, and a truncated turn that
stays adds 5. Of the cheapest repairs, the one whose letters (D, I, K, R) sort first is taken:

1. Costs are settled from the last turn backwards, for each turn and each role written last.
2. The edits that lie on a cheapest repair are ranked by their first letter, then by the first
   two, four, eight letters and so on: a rank of twice the length joins the rank of the edit and
   the best rank at the place which the pointer of the present length leads to.
3. The pointers of all lengths, followed from the start, spell out the repair.

Only a few bytes a turn take part in this. The texts then stream past the finished repairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\f\r"
OPENING = 100
MOST_PLACES = 1 << 17

START, SYSTEM, USER, ASSISTANT = range(4)
DUE = np.array([USER, USER, ASSISTANT, USER])
NEVER = 1 << 40
COMPLETE = np.array([0, NEVER, NEVER, 0])
#: The state after keeping a turn of role s, u, a or another in each state, or -1.
KEPT = np.array([[SYSTEM, USER, -1, -1], [-1, USER, -1, -1], [-1, -1, ASSISTANT, -1], [-1, USER, -1, -1]])
SOUND, TRUNCATED, LOST, PAST = range(4)
LETTERS = np.frombuffer(b"\0DIKR", np.uint8)
REROLE, DELETE, INSERT, TRUNCATION = 1, 2, 5, 5


def inspected(turns: DataFrame) -> DataFrame:
    """Every turn without its text: its place, first fault and role letter, and whether it follows illegally."""
    shown = F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE))
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), *_ties(),
        (shown == "").alias("blank"), (~F.substring(shown, -1, 1).isin(".", "!", "?")).alias("truncated"))
    placed = rows.withColumn("initial", F.left("role", F.lit(1)))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "opening", "digest")
    placed = (placed.withColumn("place", F.row_number().over(order))
              .withColumn("pair", F.concat(F.lag("initial").over(order), "initial")))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("place")) > 1
    fault = F.when(F.col("blank"), "blank").when(seen, "duplicate").when(F.col("truncated"), "truncated")
    return placed.select("conv_id", "turn", "place", "initial", fault.alias("fault"),
                         (~F.col("pair").isin("su", "ua", "au")).alias("illegal"))


def _ties() -> list:
    text = F.coalesce("text", F.lit(""))
    return [F.left(text, F.lit(OPENING)).alias("opening"), F.unhex(F.sha2(text, 256)).alias("digest")]


def cheapest_repairs(kinds: np.ndarray, conditions: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Cost and letters of the repair of each conversation, a row of turns each, padded with PAST."""
    kinds, conditions = kinds.T, np.vstack([conditions.T, np.full(len(kinds), PAST, np.int8)])
    n, m = kinds.shape
    nodes = np.arange((n + 1) * m * 4).reshape(n + 1, m, 4)
    cost = np.empty(nodes.shape, np.int64)
    price = np.full((*nodes.shape, 4), NEVER)
    target = np.zeros((*nodes.shape, 4), np.int64)
    for i in range(n, -1, -1):
        here = np.broadcast_to(COMPLETE, (m, 4)).copy()
        if i < n:
            condition = conditions[i][:, None]
            extra = np.where(condition == TRUNCATED, TRUNCATION, 0) + np.where(condition >= LOST, NEVER, 0)
            kept = KEPT[:, kinds[i]].T
            following = cost[i + 1]
            price[i, :, :, 0] = np.where(condition == PAST, NEVER, DELETE) + following
            price[i, :, :, 2] = np.where(kept < 0, NEVER, extra) + np.take_along_axis(following, np.maximum(kept, 0), 1)
            price[i, :, :, 3] = REROLE + extra + following[:, DUE]
            target[i, :, :, 0] = nodes[i + 1]
            target[i, :, :, 2] = np.take_along_axis(nodes[i + 1], np.maximum(kept, 0), 1)
            target[i, :, :, 3] = nodes[i + 1][:, DUE]
            here = np.where(condition == PAST, here, price[i].min(2))
        for _ in range(2):
            here = np.minimum(here, INSERT + here[:, DUE])
        cost[i] = here
        price[i, :, :, 1] = INSERT + here[:, DUE]
        target[i, :, :, 1] = nodes[i][:, DUE]
    total, cost = cost[0, :, START], cost.reshape(-1)
    done = (conditions[..., None] == PAST) & (COMPLETE == 0)
    return total, _least_paths(nodes[0, :, START], price.reshape(-1, 4) == cost[:, None], target.reshape(-1, 4), done.reshape(-1))


def _least_paths(starts: np.ndarray, best: np.ndarray, target: np.ndarray, done: np.ndarray) -> list[bytes]:
    """The letters of the first path in sorting order from each start to a place that is done."""
    best[done], target[done] = [True, False, False, False], np.flatnonzero(done)[:, None]
    rank = np.where(best, np.where(done[:, None], 0, np.arange(1, 5)), NEVER)
    letters = LETTERS[rank.min(1)]
    pointers = []
    while True:
        chosen = rank.argmin(1)[:, None]
        least = np.take_along_axis(rank, chosen, 1)[:, 0]
        pointers.append(np.take_along_axis(target, chosen, 1)[:, 0])
        if done[pointers[-1][starts]].all():
            break
        longer = rank[best] * (int(least.max()) + 1) + least[target[best]]
        rank[best] = np.unique(longer, return_inverse=True)[1]
        target = pointers[-1][target]
    path = starts[:, None]
    for pointer in reversed(pointers[:-1]):
        path = np.stack([path, pointer[path]], 2).reshape(len(starts), -1)
    return [row.tobytes().rstrip(b"\0") for row in letters[path]]


def plan_repairs(turns: DataFrame) -> DataFrame:
    """For each conversation its faults and its cheapest repair.

    Takes conv_id, turn, role and text, and returns conv_id, gaps (turn numbers missing between
    the least and the greatest), blank, duplicate and truncated (turns by their first fault),
    illegal (neighbours that cannot follow each other), cost and audit (the letters of the edits).
    Turns are taken by number, nulls first, then by role and text, so their order is always the
    same. A null text is blank, and a null or unknown role can only be replaced. Repeated rows
    are duplicates. An empty table gives no rows.
    """
    kind = F.position("initial", F.lit("sua")) - 1
    kind = F.when((F.col("initial") == "") | (kind < 0), 3).otherwise(kind)
    condition = F.when(F.col("fault").isin("blank", "duplicate"), LOST).when(F.col("fault") == "truncated", TRUNCATED)
    code = (kind + 4 * F.coalesce(condition, F.lit(SOUND))).cast("tinyint")
    counted = [F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")]
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    found = inspected(turns).groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), *counted, F.count_if("illegal").alias("illegal"),
        F.array_sort(F.collect_list(F.struct("place", code.alias("code")))).alias("turns"))
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal"]

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column("codes")
            counts = np.asarray(codes.value_lengths())
            values, begins = np.asarray(codes.flatten()), np.cumsum(counts) - counts
            cost, audit = np.zeros(len(counts), np.int64), np.full(len(counts), None)
            order = np.argsort(counts, kind="stable")
            while len(order):
                longest = int(counts[order[-1]])
                some = order[-max(1, MOST_PLACES // (longest + 1)):]
                some = some[2 * counts[some] >= longest]
                at = np.arange(longest)
                inside = at < counts[some][:, None]
                code = values[np.where(inside, begins[some][:, None] + at, 0)]
                cost[some], audit[some] = cheapest_repairs(code % 4, np.where(inside, code // 4, PAST).astype(np.int8))
                order = order[:len(order) - len(some)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(cost), pa.array([a.decode() for a in audit], pa.string())],
                [*names, "cost", "audit"])

    kind_of_id = turns.schema["conv_id"].dataType.simpleString()
    return found.select(*names, F.col("turns.code").alias("codes")).mapInArrow(
        solve, f"conv_id {kind_of_id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns that the repairs leave: conv_id, place (from 1), role and text.

    Each conversation passes through one task in order, its repair first, so that task holds
    the letters of the repair and one batch of turns, however long the conversation is.
    """
    text = F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", F.lit(None).cast("string").alias("audit"), "turn",
                        F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    heads = repairs.select("conv_id", "audit", *(F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("turn", "role", "text")))
    ordered = (heads.union(rows).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), F.asc_nulls_first("turn"), "role", *_ties_of_text()))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, audit, at, place, last = None, "", 0, 0, ""
        for batch in batches:
            made = []

            def write(role: str, text: str) -> None:
                nonlocal place, last
                place, last = place + 1, role[:1]
                made.append((conversation, place, role, text))

            def insert() -> None:
                nonlocal at
                while audit[at:at + 1] == "I":
                    write("assistant" if last == "u" else "user", "")
                    at += 1

            for conv_id, repair, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
                if repair is not None:
                    conversation, audit, at, place, last = conv_id, repair, 0, 0, ""
                else:
                    edit = audit[at]
                    at += 1
                    if edit == "K":
                        write(role, text)
                    elif edit == "R":
                        write("assistant" if last == "u" else "user", text)
                insert()
            columns = zip(*made) if made else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types(batch))],
                                             ["conv_id", "place", "role", "text"])

    def types(batch: pa.RecordBatch) -> list[pa.DataType]:
        return [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string()]

    kind_of_id = turns.schema["conv_id"].dataType.simpleString()
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(
        apply, f"conv_id {kind_of_id}, place long, role string, text string")


def _ties_of_text() -> list:
    return [F.left("text", F.lit(OPENING)), F.unhex(F.sha2("text", 256))]


def conversation_digests(turns: DataFrame) -> DataFrame:
    """conv_id and digest: SHA-256 of each conversation's ``role:text`` by place, one a line, in hexadecimal."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running, none_yet = None, None, True
        for batch in batches:
            done = []
            for conv_id, place, role, text in zip(*(batch.column(c).to_pylist() for c in range(4))):
                line = f"{role}:{text}".encode()
                if none_yet or place == 1:
                    if not none_yet:
                        done.append((current, running.hexdigest()))
                    current, running, none_yet = conv_id, sha256(line), False
                else:
                    running.update(b"\n" + line)
            yield out(done, batch.schema.field("conv_id").type)
            kind = batch.schema.field("conv_id").type
        if not none_yet:
            yield out([(current, running.hexdigest())], kind)

    def out(done: list, kind: pa.DataType) -> pa.RecordBatch:
        ids, digests = zip(*done) if done else ([], [])
        return pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(digests, pa.string())], ["conv_id", "digest"])

    kind_of_id = turns.schema["conv_id"].dataType.simpleString()
    return (turns.select("conv_id", "place", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "place").mapInArrow(run, f"conv_id {kind_of_id}, digest string"))
