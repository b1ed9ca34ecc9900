from collections import Counter
from random import Random

import numpy as np
import pytest

from gridline.llm import byte_repeats
from gridline.llm.byte_repeats import remove_repeated_bytes, sort_suffixes


def brute(texts, window):
    texts = [(text or "").encode() for text in texts]
    times = Counter(text[i:i + window] for text in texts for i in range(len(text) - window + 1))
    found = []
    for text in texts:
        gone = np.zeros(len(text) + 2, np.int8)
        for i in range(len(text) - window + 1):
            if times[text[i:i + window]] > 1:
                gone[i + 1:i + window + 1] = 1
        kept = bytes(b for b, g in zip(text, gone[1:]) if not g)
        found.append((len(text), int(gone.sum()), int((np.diff(gone) == 1).sum()), kept))
    return found


def made_up_texts(random):
    """Random letters with shared passages, near copies, runs of one letter and short periods."""
    def noise(n, letters="abcdefgh é"):
        return "".join(random.choices(letters, k=n))

    passages = [noise(random.randrange(15, 200)) for _ in range(12)]
    texts = [noise(random.randrange(80)).join(random.choices(passages, k=random.randrange(1, 6))) + noise(30) for _ in range(120)]
    texts += [t[:40] + "!" + t[41:] for t in texts[:30]] + texts[5:15]
    return texts + ["a" * 500, "b" + "a" * 90, "ab" * 150, "abc" * 60 + noise(40), noise(400, "ab")]


@pytest.mark.parametrize("window", [20, 53])
def test_matches_counting_every_string(spark, monkeypatch, window):
    monkeypatch.setattr(byte_repeats, "CUTTINGS_AT_ONCE", 300)
    texts = made_up_texts(Random(window)) + [None, "", "a"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, gone int").repartition(6)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_bytes(docs, window).collect()}
    for i, expected in enumerate(brute(texts, window)):
        assert found[i] == expected, (i, texts[i])


def test_odd_texts_and_repeated_rows(spark, corpus, odd_texts):
    docs = corpus(odd_texts)
    found = {r.doc_id: r for r in remove_repeated_bytes(docs.union(docs.where("doc_id = 5"))).collect()}
    assert len(found) == len(odd_texts)
    for i, text in enumerate(odd_texts):
        size = len((text or "").encode())
        repeats = size >= 200
        assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans) == (size, size * repeats, int(repeats))
    assert remove_repeated_bytes(docs.limit(0)).collect() == []


def test_order_of_suffixes():
    random = Random(1)
    data = np.frombuffer("".join(random.choices("ab", k=3000)).encode(), np.uint8)
    starts = np.array([random.randrange(2900) for _ in range(700)])
    lengths = np.array([random.randrange(100) for _ in starts])
    groups = np.array([random.choice([1, 1, 1, 2, 3]) for _ in starts])
    order, shared = sort_suffixes(data, starts, lengths, groups)
    keys = [(groups[i], data[starts[i]:starts[i] + lengths[i]].tobytes()) for i in order]
    assert keys == sorted(keys)
    for (g, a), (h, b), n in zip(keys, keys[1:], shared[1:]):
        assert n == (-1 if g != h else next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))))
