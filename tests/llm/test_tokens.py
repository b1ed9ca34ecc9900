"""Token ids against the tokenizer libraries, round trips and packed sequences."""

import os
import zlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridline.llm import bpe, packing

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MULTI = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
PLAIN = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=bpe.read_ranks(MULTI), special_tokens={})


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from("abstheing'rvlmd  \n\t12.#é漢😀 "), max_size=60))
def test_pieces_encode_like_the_library(library, text):
    import pyarrow as pa

    from gridline.llm.arrays import texts_of
    ids, counts = bpe.codec(MULTI).encode(texts_of(pa.array([text, "x" + text])))
    assert ids[:counts[0]].tolist() == library.encode_ordinary(text)
    assert ids[counts[0]:].tolist() == library.encode_ordinary("x" + text)


def test_round_trip(corpus, odd_texts, library):
    rows = bpe.decode_ids(bpe.encode_texts(corpus(odd_texts), MULTI), MULTI).collect()
    assert len(rows) == len(odd_texts)
    for row in rows:
        text = odd_texts[row["doc_id"]] or ""
        assert bytes(row["decoded"]).decode() == text
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode_ordinary(text)


def test_packing_places_every_token_once(corpus, odd_texts):
    texts = odd_texts + [f"row {i} " * (i % 90) for i in range(400)]
    rows = packing.pack_documents(corpus(texts), PLAIN, capacity=64).toPandas()
    tokenizer = Tokenizer.from_file(PLAIN)
    for doc_id, own in rows.sort_values("piece").groupby("doc_id"):
        ids = np.array(tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [2], "<u4")
        assert own["start"].tolist() == (own["length"].cumsum() - own["length"]).tolist()
        assert own["length"].sum() == len(ids) and (own["length"].iloc[1:] == 64).all()
        for row in own.itertuples():
            assert row.ids_crc32 == zlib.crc32(ids[row.start:row.start + row.length].tobytes())
    rows = rows.sort_values(["sequence_id", "offset"])
    ends = rows.groupby("sequence_id")["length"].cumsum()
    assert (rows["offset"] == ends - rows["length"]).all() and ends.max() <= 64
    assert rows["sequence_id"].nunique() <= 1.05 * rows["length"].sum() / 64 + 1


def test_packing_an_empty_table(corpus):
    assert packing.pack_documents(corpus([]), PLAIN).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 9), min_size=21, max_size=21))
def test_plan_holds_all_pieces(counts):
    counts = np.array([0, *counts[1:]])
    plan = packing.plan_sequences(counts, 20)
    assert np.bincount(plan[:, 0], plan[:, 2], 21).tolist() == counts.tolist()
    filled = {}
    for length, _, many, first, offset in plan.tolist():
        for sequence in range(first, first + many):
            filled.setdefault(sequence, []).append((offset, length))
    for pieces in filled.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 20


def test_decoding_alone_needs_no_encoder():
    import pyarrow as pa

    from gridline.llm.arrays import texts_of
    ids, counts = bpe.codec(MULTI).encode(texts_of(pa.array(["two words", "", "漢字"])))
    spelled, sizes = bpe.speller(MULTI).decode(ids, counts)
    assert not isinstance(bpe.speller(MULTI), bpe.PieceEncoder)
    assert (spelled.tobytes().decode(), sizes.tolist()) == ("two words漢字", [9, 0, 6])


def test_hashing_long_columns_takes_bounded_memory():
    import tracemalloc

    import pyarrow as pa

    from gridline.llm import arrays
    batch = pa.record_batch({"text": ["some words " * 1000] * 400})
    arrays._prime_powers.clear()
    tracemalloc.start()
    try:
        for _, texts in arrays.slices(batch):
            texts.word_hashes()
        assert tracemalloc.get_traced_memory()[1] < 100 << 20
    finally:
        tracemalloc.stop()
