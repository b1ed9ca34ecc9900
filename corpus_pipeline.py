"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before kept. All stages but the last return the
columns of ``documents``. ``run`` writes each stage's result to the shared work folder and reads
it back, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridline.llm import langid, near_dups, packing, quality, substrings
from gridline.llm.queries import read, vocabulary
from gridline.llm.tables import stored


def identified_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose text is clearly in one of the languages that documents state."""
    return langid.keep_identified(docs, langid.learn_languages(docs))


def top_grade(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents likely to be of the top grade, by a model of the rated ones among them."""
    return quality.keep_top_grade(docs, quality.learn_grades(docs, quality.grades_of(read(spark, root, "labels"))))


def one_of_each_class(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document of least doc_id of each class of near duplicates."""
    first = near_dups.near_duplicates(docs).where("doc_id = class_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages that occur earlier; one of which nothing is left goes."""
    left = substrings.remove_repeats(docs).where("n_removed = 0 OR n_removed < n_words")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The pieces of all documents with their places in training sequences."""
    return packing.pack_documents(docs, vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("language identification", identified_languages),
    ("quality classifier", top_grade),
    ("near duplicates", one_of_each_class),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
