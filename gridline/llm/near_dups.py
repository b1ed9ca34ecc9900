"""Near-duplicate documents: all pairs of a given Jaccard similarity of their word shingles.

A document is the set of its runs of five words. Documents with equal sets are one for the
search. A forest of prefix tries finds candidates: each tree orders the documents by its own
minima of hashed shingles, and two documents are candidates if they share a long enough prefix
in some tree. The prefix is shortened until a pair at the similarity limit is found with the
target probability. Candidates are linked into groups, and inside each group every pair of sets
is compared exactly. Groups above a fixed size are compared block by block in separate tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridline.llm.arrays import Texts, hash_spans, mix, over_texts, slices, sum_spans
from gridline.llm.components import connected_components
from gridline.llm.substrings import lists, signed
from gridline.llm.tables import stored

SHINGLE = 5
SIMILARITY = 0.8
TREES = 24
DEEPEST = 12
RECALL = 0.999
BLOCK = 4096


def prefix_length(similarity: float, trees: int, recall: float) -> int:
    """The longest prefix, from the deepest up, at which ``trees`` trees reach the recall."""
    depth = DEEPEST
    while depth > 1 and 1 - (1 - similarity ** depth) ** trees < recall:
        depth -= 1
    return depth


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, and for each text the number before it.

    A text of fewer than five words has one shingle of all its words; without words it has none.
    """
    words = texts.word_hashes()
    first, hashes = texts.windows(words, SHINGLE)
    short = np.flatnonzero((texts.word_counts > 0) & (texts.word_counts < SHINGLE))
    owner = np.concatenate([texts.text_of_word[first], short])
    hashes = np.concatenate([hashes, hash_spans(words, texts.words_from[short], texts.words_from[short + 1])])
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def prefixes(hashes: np.ndarray, begins: np.ndarray, trees: int, depth: int) -> np.ndarray:
    """For each text with shingles one key per tree: a hash of its first ``depth`` minima there."""
    full = begins[:-1][begins[1:] > begins[:-1]]
    seeds = np.random.default_rng(5).integers(1, 1 << 63, (trees, depth, 2), dtype=np.uint64)
    keys = np.zeros((len(full), trees), np.uint64)
    for tree in range(trees):
        for salt, factor in seeds[tree]:
            least = np.minimum.reduceat((hashes ^ salt) * (factor | np.uint64(1)) >> np.uint64(24), full) if len(full) else full
            keys[:, tree] = mix(keys[:, tree] + least + np.uint64(tree + 1))
    return keys


def describe(docs: DataFrame, trees: int, depth: int) -> DataFrame:
    """doc_id, set_key (equal for equal shingle sets) and the prefix of each tree; no row for a text without words."""
    def make(rows: pa.RecordBatch, texts: Texts) -> dict:
        hashes, begins = shingles(texts)
        some = np.flatnonzero(np.diff(begins))
        keys = prefixes(hashes, begins, trees, depth)
        sums = [sum_spans(mix(hashes + np.uint64(salt)), begins)[some] for salt in (1, 2)]
        return {"doc_id": rows.column("doc_id").take(pa.array(some)), "key_a": signed(sums[0]), "key_b": signed(sums[1]),
                "prefixes": lists(signed(keys.ravel()), np.full(len(some), trees))}

    return over_texts(docs.select("doc_id", "text"), make,
                      "doc_id long, key_a long, key_b long, prefixes array<long>")


def compare(rows: pa.Table) -> pa.Table:
    """Exact links inside each candidate group: doc_id, links (copies counted) and root of its linked part."""
    rows = rows.sort_by([("component", "ascending"), ("doc_id", "ascending")]).combine_chunks()
    ids, group, side, copies = (np.asarray(rows[c]) for c in ("doc_id", "component", "side", "copies"))
    parts = [shingles(texts) for batch in rows.to_batches() for _, texts in slices(batch)]
    sizes = np.concatenate([np.diff(begins) for _, begins in parts])
    distinct, shingle = np.unique(np.concatenate([hashes for hashes, _ in parts]), return_inverse=True)
    begins = np.append(0, np.cumsum(sizes))
    flags, links, root = np.zeros(len(distinct), bool), np.zeros(len(ids), np.int64), np.arange(len(ids))
    ends = np.searchsorted(group, group, "right")
    starts = np.searchsorted(group, group)
    mixed = bool(rows["crossed"][0].as_py())
    for i, end in enumerate(ends.tolist()):
        if i + 1 == end:
            continue
        own = shingle[begins[i]:begins[i + 1]]
        flags[own] = True
        shared = np.add.reduceat(flags[shingle[begins[i + 1]:begins[end]]], begins[i + 1:end] - begins[i + 1], dtype=np.int64)
        flags[own] = False
        linked = shared >= SIMILARITY * (sizes[i] + sizes[i + 1:end] - shared) - 1e-9
        if mixed:
            linked &= side[i + 1:end] != side[i]
        linked = np.flatnonzero(linked) + i + 1
        if len(linked):
            links[i] += copies[linked].sum()
            links[linked] += copies[i]
            joined = np.unique(np.append(root[linked], root[i]))
            if len(joined) > 1:
                part = root[starts[i]:end]
                part[np.isin(part, joined)] = joined[0]
    return pa.table({"doc_id": ids, "links": links, "root": ids[root]})


def near_duplicates(docs: DataFrame, trees: int = TREES, recall: float = RECALL) -> DataFrame:
    """doc_id, class_id and n_links of every row of ``docs``.

    n_links counts the other documents whose similarity is 0.8 or more, copies included. Linked
    documents share a class, named by its least doc_id. A text without words is alone in its
    class. doc_id names a document, so a repeated row counts as a copy.
    """
    depth = prefix_length(SIMILARITY, trees, recall)
    described = stored(describe(docs, trees, depth), "shingle-prefixes")
    sets = described.groupBy("key_a", "key_b").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    members = stored(described.select("doc_id", "key_a", "key_b").join(sets, ["key_a", "key_b"])
                     .select("doc_id", "first_id", "copies"), "copies")
    firsts = members.where("doc_id = first_id").select("doc_id", "copies").distinct()
    nodes = (described.join(firsts.select("doc_id"), "doc_id", "left_semi")
             .select("doc_id", F.explode("prefixes").alias("prefix")))
    shared = nodes.groupBy("prefix").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b < last")
    edges = nodes.join(shared, "prefix").select(F.col("doc_id").alias("a"), "b")
    groups = stored(connected_components(edges), "candidate-groups")
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    bundles = max(1, groups.count() // BLOCK)
    placed = (groups.join(blocks, "component").join(firsts, F.col("node") == F.col("doc_id"))
              .withColumn("side", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("low", F.least("side", "other")).withColumn("high", F.greatest("side", "other"))
              .withColumn("bundle", F.when(F.col("blocks") > 1, F.col("component"))
                          .otherwise(-1 - F.pmod(F.xxhash64("component"), F.lit(bundles))))
              .withColumn("crossed", F.col("low") < F.col("high"))
              .select("doc_id", "component", "copies", "side", "low", "high", "bundle", "crossed"))
    texts = docs.select("doc_id", "text")
    links = stored(texts.join(placed, "doc_id").groupBy("bundle", "low", "high")
                   .applyInArrow(compare, "doc_id long, links long, root long"), "links")
    classes = connected_components(links.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("doc_id").agg(F.sum("links").alias("links"))
    found = (members.join(counts.withColumnRenamed("doc_id", "first_id"), "first_id", "left")
             .join(classes.withColumnRenamed("node", "first_id"), "first_id", "left")
             .select("doc_id", F.coalesce("component", "first_id").alias("class_id"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    wordless = docs.select("doc_id").join(members, "doc_id", "left_anti")
    return found.union(wordless.select("doc_id", "doc_id", F.lit(0).cast("long")))
