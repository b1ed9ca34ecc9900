"""Two texts of one regular pattern with two letters swapped, which simple polynomial hashes confuse."""

import os

import numpy as np
import pyarrow as pa
import pytest

from gridline.llm import bpe, packing, rules, substrings
from gridline.llm.arrays import texts_of

PATTERN = "".join("ab"[i.bit_count() % 2] for i in range(4096))
SWAPPED = PATTERN.translate(str.maketrans("ab", "ba"))


@pytest.mark.parametrize("size", [1024, 4096])
def test_pieces_and_lines_stay_apart(size):
    a, b = PATTERN[:size], SWAPPED[:size]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    codec = bpe.codec(path)
    ids, counts = codec.encode(texts_of(pa.array([a, b])))
    alone = [codec.encode(texts_of(pa.array([text])))[0].tolist() for text in (a, b)]
    assert [ids[:counts[0]].tolist(), ids[counts[0]:].tolist()] == alone and alone[0] != alone[1]
    assert np.array_equal(rules.duplicate_lines(texts_of(pa.array([f"{a}\n{b}", f"{a}\n{a}"]))), [0, 1])


def test_words_and_whole_texts_stay_apart(corpus):
    words = " ".join(f"w{i}" for i in range(50))
    docs = corpus([f"{PATTERN[:1024]} {words}", f"{SWAPPED[:1024]} {words}"])
    found = {r["doc_id"]: r["n_removed"] for r in substrings.remove_repeats(docs).collect()}
    assert found == {0: 0, 1: 50}


def test_packed_pieces_stay_apart(corpus):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = packing.pack_documents(corpus([PATTERN[:1024], SWAPPED[:1024]]), path).collect()
    assert len({r["ids_crc32"] for r in rows}) == len(rows) >= 2
