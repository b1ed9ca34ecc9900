"""Trained models: accuracy on texts held out, exact counts, and defined results for odd rows."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridline.llm import langid, mixing, quality, rules

WORDS = {"en": "the of and that with from have this are were", "de": "der die und das nicht mit ist auf eine sich",
         "fr": "le les des une dans est pour qui avec sur"}


def sentences(seed, lang, n=40):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS[lang].split()) + rng.choice(["", "", "er", "en"]) for _ in range(n)).capitalize() + "."


@pytest.fixture
def languages(spark):
    rows = [(i, sentences(i, lang), lang) for i, lang in enumerate(["en", "de", "fr"] * 40)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_languages_of_unseen_texts(languages, corpus, odd_texts):
    model = langid.learn_languages(languages.where(~langid.in_part(5, 0)))
    found = langid.predict_languages(languages, model).join(languages, "doc_id").where(langid.in_part(5, 0))
    assert found.where("lang_pred = lang AND NOT ambiguous").count() == found.count() > 10
    odd = {r["doc_id"]: r for r in langid.predict_languages(corpus(odd_texts), model).collect()}
    assert len(odd) == len(odd_texts)
    assert [odd[i]["lang_pred"] for i in range(3)] == ["und"] * 3 and odd[5]["lang_pred"] != "und"
    assert langid.keep_identified(corpus(odd_texts), model).columns == corpus([]).columns
    nothing = langid.learn_languages(languages.limit(0))
    assert {r["lang_pred"] for r in langid.predict_languages(languages, nothing).collect()} == {"und"}


def letter_noise(seed, n):
    """Random consonants, made up for the test."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("bcdfghjklmnpqrstvwxz") for _ in range(rng.randint(2, 9))) for _ in range(n))


def test_texts_of_no_single_learned_language_are_ambiguous(languages, spark):
    """All texts are made up for the test: half and half, languages that were not learned, and noise."""
    halves = [sentences(i, a, 120) + " " + sentences(i + 1, b, 120) for i, (a, b) in enumerate([("en", "de"), ("de", "fr"), ("fr", "en")] * 5)]
    foreign = ["Это простой текст, которого раньше никто не видел. " * 3, "这是一个简单的中文文本" * 9,
               "To jest prosty tekst, którego nikt wcześniej tutaj nie widział. " * 9]
    noise = [letter_noise(i, 60) for i in range(5)]
    docs = spark.createDataFrame(list(enumerate(halves + foreign + noise)), "doc_id long, text string")
    model = langid.learn_languages(languages)
    found = langid.predict_languages(docs, model)
    assert found.where("ambiguous AND score < 0.5").count() == docs.count()
    assert langid.keep_identified(docs, model).isEmpty()
    assert langid.keep_identified(languages, model).count() == languages.count()
    assert langid.predict_languages(docs.limit(0), model).isEmpty()


def test_codewords_differ():
    for n in (1, 2, 4, 6, 7, 40):
        assert len({tuple(row) for row in langid.codewords(n).tolist()}) == n


def test_grades_of_unseen_texts(spark, corpus, odd_texts):
    rng = random.Random(4)
    rows = []
    for i in range(900):
        words = sentences(i, "en").split()
        grade = rng.choice([0, 1, 2, 2, 2])
        if grade == 0:
            words = [w + "###" for w in words]
        if grade == 1:
            words[3] = "nastyword"
        rows.append((i, " ".join(words), grade))
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = quality.learn_grades(docs, docs.where("doc_id % 3 > 0"))
    found = quality.grade_texts(docs, model).join(docs, "doc_id").where("doc_id % 3 = 0")
    assert found.where("kept = (grade = 2)").count() >= 0.97 * found.count()
    means = [r[0] for r in found.groupBy("grade").agg(F.avg("expected_grade").alias("m"), F.first("grade").alias("g")).orderBy("g").select("m").collect()]
    assert means == sorted(means)
    odd = {r["doc_id"]: r["kept"] for r in quality.grade_texts(corpus(odd_texts), model).collect()}
    assert not any(odd[i] for i in range(3)) and len(odd) == len(odd_texts)
    blank = quality.learn_grades(docs, docs.limit(0))
    assert quality.grade_texts(docs, blank).where("kept").count() == 900


def test_rare_toxic_words_lower_the_grade(spark):
    """Insults are made-up words, each in about ten of 600 rated texts."""
    insults = ["zorgface", "blunkhead", "quibber", "mudwit"]
    rng = random.Random(8)
    rows = []
    for i in range(900):
        words = sentences(i, "en", 60).split()
        grade = 1 if i % 14 == 0 else 2
        if grade == 1:
            words[rng.randrange(60)] = rng.choice(insults)
        rows.append((i, " ".join(words), grade))
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = quality.learn_grades(docs, docs.where("doc_id % 3 > 0"))
    kept = quality.grade_texts(docs, model).join(docs, "doc_id").where("doc_id % 3 = 0 AND kept")
    assert kept.where("grade = 1").count() <= 2
    assert kept.where("grade = 2").count() >= 0.98 * docs.where("doc_id % 3 = 0 AND grade = 2").count()
    assert quality.grade_texts(docs.limit(0), model).isEmpty()


def test_rule_counts_match_plain_python(corpus, odd_texts):
    texts = odd_texts + ["a b\na b\n\n\nc | d\na b", "one two three four five six seven eight nine ten $ #", "w x y z v " * 8]
    rows = {r["doc_id"]: r for r in rules.apply_rules(corpus(texts), rules.learn_references(corpus(texts))).collect()}
    for i, text in enumerate(texts):
        text, row = text or "", rows[i]
        words = re.findall("[^\x20\x09-\x0d]+", text)
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        inside = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
        assert (row["n_words"], row["word_chars"]) == (len(words), sum(map(len, words)))
        assert row["n_symbols"] == len(re.findall("[#*$%&|<>]", text))
        assert (row["n_dup_lines"], row["n_repeat_words"]) == (len(lines) - len(set(lines)), len(inside))
        assert row["base_failed"] == (len(words) < 10 or 100 * len(inside) > 20 * len(words))
        assert not (row["kept"] and row["base_failed"])


def test_rules_reject_texts_unlike_any_language(languages, spark):
    junk = spark.createDataFrame([(1000, "KX## | ZQ$$ | " * 3 + " ".join(f"{i}%|{i * 7}#" for i in range(90)))], "doc_id long, text string")
    references = rules.learn_references(languages)
    assert not rules.apply_rules(junk, references).first()["kept"]
    noise = spark.createDataFrame([(i, letter_noise(i, 70 + i).capitalize() + ".") for i in range(30)], "doc_id long, text string")
    assert rules.apply_rules(noise, references).where("kept").isEmpty()
    assert rules.apply_rules(languages, references).where("NOT kept AND NOT base_failed").isEmpty()
    assert rules.apply_rules(noise.limit(0), references).isEmpty()


def test_scores_and_counts(languages, corpus, odd_texts):
    docs = corpus(odd_texts).select("doc_id", "text", "lang").union(languages.select(F.col("doc_id") + 100, "text", "lang"))
    rows = mixing.score_texts(docs, F.col("doc_id") % 7 == 2).collect()
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    tokens = {r["doc_id"]: [*re.findall("[^\x20\x09-\x0d]+", (r["text"] or "").translate(lower)), ""] for r in docs.collect()}
    counts = Counter(w for i, words in tokens.items() if i % 7 != 2 for w in words)
    n, kinds = sum(counts.values()), len(counts)
    assert len(rows) == len(tokens)
    for row in rows:
        words = tokens[row["doc_id"]]
        assert (row["n_tokens"], row["n_known"]) == (len(words), sum(counts[w] > 0 for w in words))
        assert row["train_tokens"] == n
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (n + kinds + 1)) for w in words))
        assert math.isfinite(row["score"]) and row["score"] < 0
    held = [r for r in rows if r["held_out"] and r["doc_id"] >= 100]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_order_of_known_words_counts(spark):
    rng = random.Random(3)
    follows = {w: rng.sample(WORDS["en"].split(), 2) for w in WORDS["en"].split()}
    def prose():
        words = ["the"]
        while len(words) < 60:
            words.append(rng.choice(follows[words[-1]]))
        return words
    texts = [prose() for _ in range(300)]
    salad = [rng.sample(words, len(words)) for words in texts[:40]]
    rows = [(i, " ".join(words), "en") for i, words in enumerate(texts + salad)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in mixing.score_texts(docs, F.expr("doc_id < 40 OR doc_id >= 300")).collect()}
    for i in range(40):
        assert found[i]["n_known"] == found[300 + i]["n_known"] == 61
        assert found[i]["score"] > found[300 + i]["score"] + 10


def test_chances_of_a_byte_add_up_to_one():
    import numpy as np
    mixer = mixing.blank_mixer()
    mixer.counts[:] = np.random.default_rng(1).integers(0, 9, mixer.counts.shape)
    contexts = np.tile(np.arange(mixing.ORDERS, dtype=np.uint32)[:, None], 256)
    steps = mixing.Steps(contexts, np.arange(256), np.full(256, 8), np.ones(256, bool), np.arange(256))
    assert np.exp(mixer.score(steps, 256)).sum() == pytest.approx(1)


def test_memory_of_a_few_texts_does_not_grow_with_the_word_list():
    """Numbered words, made up for the test."""
    import tracemalloc

    import numpy as np
    import pyarrow as pa
    words = pa.array([b"made-up-%08d" % i for i in range(200_000)])
    vocabulary = mixing.code_words(words.slice(0, 9), np.ones((9, 1)), np.array([9.0]), np.array([1.0]))
    tracemalloc.start()
    next(vocabulary.steps(words, np.arange(500), np.array([500])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60e6


def test_late_training_text_still_refines_the_weights():
    """Random counters and steps, made up for the test."""
    import numpy as np
    rng = np.random.default_rng(2)
    mixer = mixing.blank_mixer()
    mixer.counts[:] = rng.integers(0, 9, mixer.counts.shape)
    def steps(code):
        contexts = rng.integers(0, 1 << 32, (mixing.ORDERS, 9000), np.uint32)
        return mixing.Steps(contexts, np.full(9000, code), np.full(9000, 4), np.zeros(9000, bool), np.zeros(9000, np.int64))
    early = [steps(3) for _ in range(9)]
    n, weights = mixing.refined_weights(mixer, early)
    longer, changed = mixing.refined_weights(mixer, early + [steps(12)])
    assert (n, longer) == (81000, 90000)
    assert np.abs(changed - weights).max() > 1e-3
