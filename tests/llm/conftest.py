import pytest

ODD_TEXTS = [None, "", " \n\t", "word", "a b c d e", "é 漢字 😀", "same text twice over again " * 9, "x" * 300_000, "One two. " * 20_000]


@pytest.fixture
def corpus(spark):
    """Makes a documents table of the given texts, with a column that no operator knows."""
    def make(texts, lang="en"):
        rows = [(i, text, lang, "n", 1, "extra") for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, ids string")
    return make


@pytest.fixture
def odd_texts():
    """Null, empty and very long texts, other scripts and repeated rows, all made up for the test."""
    return ODD_TEXTS + ODD_TEXTS[3:7]
