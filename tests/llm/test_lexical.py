import math
import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from gridline.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def brute(docs, items, k):
    held = {i: Counter(terms(text)) for i, text in docs if terms(text)}
    count, words = len(held), sum(sum(c.values()) for c in held.values())
    df = Counter(t for c in held.values() for t in c)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, c in held.items():
            norm = 50 + 50 * sum(c.values()) * count // words
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * norm)) for t in set(terms(text)) if c[t])
            scores += [(-score, doc_id)] if score else []
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("k", [3, 50])
def test_search_matches_scoring_every_document(spark, odd_texts, monkeypatch, k):
    monkeypatch.setattr(lexical, "ITEMS_AT_ONCE", 7)
    random = Random(3)
    words = ["the", "The", "und", "é", "Ünder", "x2", "42", "漢字", *(f"w{i}" for i in range(200))]
    texts = [" ".join(words[min(int(random.paretovariate(0.5)), 207)] for _ in range(random.choice([1, 8, 60, 700]))) for _ in range(400)]
    docs = list(enumerate(odd_texts + texts + texts[:40]))
    items = [(i, random.choice(texts)[:80]) for i in range(20)] + [(20, None), (21, ""), (22, "absent!"), (23, "x" * 300_000)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = lexical.search_documents(frame.repartition(5), spark.createDataFrame(items, "item_id long, text string"), k)
    assert sorted(map(tuple, found.collect())) == brute(docs, items, k)


def test_bounds_leave_out_most_documents(spark):
    random = Random(4)
    texts = [" ".join(f"w{random.randrange(3000)}" for _ in range(60)) for _ in range(500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = lexical.weighted(docs, lexical.items_of([(0, texts[7])]))
    least = int(lexical.exact_scores(docs.where("doc_id = 7").selectExpr("*", "array(0L) items"), items).first().score)
    left = lexical.not_excluded(lexical.build_index(docs), items, np.array([least])).collect()
    assert [r.doc_id for r in left] == [7]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    for d, i in ((docs.limit(0), items), (docs, items.limit(0))):
        found = lexical.search_documents(d, i)
        assert found.columns == ["item_id", "rank", "doc_id", "score"] and found.collect() == []
