from collections import defaultdict
from hashlib import sha256
from itertools import product
from random import Random

import pytest

from gridline.llm.conversations import conversation_digests, plan_repairs, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, place long"


def play(rows, letters):
    """Cost and turns after applying the letters to [role, text, fault], or None if they do not fit."""
    rows, out, cost = list(rows), [], 0
    for letter in letters:
        due = "assistant" if out and out[-1][0][:1] == "u" else "user"
        if letter == "I":
            out.append((due, ""))
            cost += 5
            continue
        if not rows:
            return None
        role, text, fault = rows.pop(0)
        if letter == "D":
            cost += 2
        elif fault in ("blank", "duplicate"):
            return None
        else:
            out.append((role if letter == "K" else due, text))
            cost += (letter == "R") + 5 * (fault == "truncated")
    initials = "".join(role[:1] or "?" for role, _ in out)
    body = initials.removeprefix("s")
    if rows or body != "ua" * (len(body) // 2) or (initials and not body):
        return None
    return cost, letters, out


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        shown = (text or "").strip(" \t\n\x0b\f\r")
        fault = ("blank" if not shown else "duplicate" if (role, text) in seen
                 else "truncated" if shown[-1] not in ".!?" else None)
        seen.add((role, text))
        found.append((role or "", text or "", fault))
    return found


def brute(turns):
    rows = faults(turns)
    tried = (play(rows, "".join(letters)) for n in range(len(rows), len(rows) + 3) for letters in product("DIKR", repeat=n))
    return min(x for x in tried if x)


def test_repairs_match_every_possible_edit(spark):
    random = Random(5)
    roles = ["system", "user", "assistant", "user", "assistant", "tool", None]
    texts = ["Fine.", "Yes!", "cut off", " \n", "Why?", None, "Fine."]
    made = {i: [(random.choice(roles), random.choice(texts)) for _ in range(1 + i % 4)] for i in range(120)}
    rows = [(i, t, role, text, 0) for i, turns in made.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, SCHEMA)
    repairs = plan_repairs(turns)
    left = defaultdict(list)
    repaired = repaired_turns(turns, repairs)
    for row in repaired.orderBy("conv_id", "place").collect():
        left[row.conv_id].append((row.role, row.text))
    digests = dict(map(tuple, conversation_digests(repaired).collect()))
    found = {r.conv_id: r for r in repairs.collect()}
    assert len(found) == len(made)
    for i, turns in made.items():
        cost, audit, kept = brute(turns)
        assert (found[i].cost, found[i].audit, left[i]) == (cost, audit, kept), turns
        kinds = [fault for *_, fault in faults(turns)]
        assert [found[i][c] for c in ("blank", "duplicate", "truncated")] == [kinds.count(c) for c in ("blank", "duplicate", "truncated")]
        if kept:
            assert digests[i] == sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
        else:
            assert i not in digests


def test_gaps_order_and_long_conversations(spark):
    long = [(7, t, "user" if t % 2 else "assistant", f"Turn {t}.", 0) for t in range(3000)]
    odd = [(8, None, "user", "First.", 0), (8, 9, "assistant", "Last.", 0), (8, 4, "user", "Then?", 0), (8, 4, "user", "Then?", 0),
           (9, None, None, None, 0), (None, 1, "user", "Hello.", 0), (None, 2, "assistant", "Hello.", 0)]
    turns = spark.createDataFrame(long + odd, SCHEMA)
    found = {r.conv_id: tuple(r)[1:] for r in plan_repairs(turns).collect()}
    assert found[7] == (0, 0, 0, 0, 0, 4, "D" + "K" * 2998 + "D")
    assert found[8] == (4, 0, 1, 0, 2, 4, "DKDK")
    assert found[9] == (0, 1, 0, 0, 0, 2, "D")
    assert found[None] == (0, 0, 0, 0, 0, 0, "KK")


@pytest.mark.parametrize("step", [plan_repairs, lambda turns: repaired_turns(turns, plan_repairs(turns))])
def test_no_conversations(spark, step):
    assert step(spark.createDataFrame([], SCHEMA)).collect() == []
