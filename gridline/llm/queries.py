"""Jobs over a corpus folder: each applies one operator to a whole table and returns its full result.

Every job takes ``(spark, corpus_root)``. The folder holds ``documents`` (doc_id, text, lang),
``labels`` (doc_id, quality, toxic), ``embeddings`` (vec_id, embedding) and ``benchmark``
(item_id, text) as Parquet tables.
Vocabularies are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridline.llm import (bpe, byte_repeats, langid, lexical, mixing, near_dups, neighbours, packing, quality, rules,
                          sharding, substrings)


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def graded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Expected quality grade of every document, its probability of the top grade and whether it is kept."""
    docs = read(spark, root, "documents")
    model = quality.learn_grades(docs, quality.grades_of(read(spark, root, "labels")))
    return quality.grade_texts(docs, model)


def byte_pair_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the bytes decoded from them."""
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    decoded = bpe.decode_ids(bpe.encode_texts(read(spark, root, "documents"), path), path)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document by a model of six sevenths of the corpus, beside a word-count baseline."""
    return mixing.score_texts(read(spark, root, "documents"), langid.in_part(7, 2))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of those that state one."""
    docs = read(spark, root, "documents")
    found = langid.predict_languages(docs, langid.learn_languages(docs.where(~langid.in_part(5, 0))))
    return found.select("doc_id", langid.in_part(5, 0).alias("held_out"), "lang_pred", "score", "ambiguous")


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Class of near duplicates of every document and its number of links to others."""
    return near_dups.near_duplicates(read(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document in 40 shards of nearly equal bytes."""
    placed = sharding.shard_documents(read(spark, root, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"),
                         F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def text_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counted properties of every document and whether it passes the quality rules."""
    docs = read(spark, root, "documents")
    return rules.apply_rules(docs, rules.learn_references(docs))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document, how many of them repeat earlier passages, and a digest of the words left."""
    left = substrings.remove_repeats(read(spark, root, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read(spark, root, "embeddings")
    return neighbours.search_index(neighbours.build_index(vectors), vectors.where("vec_id % 20 = 0"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document as pieces placed in training sequences of 1024 tokens."""
    return packing.pack_documents(read(spark, root, "documents"), vocabulary("byte_bpe_50k.json"))


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of every document, how many lie in strings that occur more than once, and a digest of the rest."""
    left = byte_repeats.remove_repeated_bytes(read(spark, root, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, to find leaked test passages."""
    return lexical.search_documents(read(spark, root, "documents"), read(spark, root, "benchmark"))
