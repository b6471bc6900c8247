"""Joining texts whose word shingles have a Jaccard similarity above a threshold.

A forest of tries holds the texts' MinHash signatures. Each tree has hash functions
of its own, and a text's path in it is the row of its least hashes, one a level.
Texts under one node share a prefix of their paths and are candidates. Matching
starts with whole paths. Prefixes are shortened until the measured share of links
that meet under some node reaches the target recall; they are never shorter than
what gives this recall to pairs right at the threshold.

Candidates are compared exactly. Small groups of candidates are compared as a whole,
so a pair the forest missed is still found when it is linked through others. Large
ones are cut into blocks, and two blocks are compared only if they meet under a node.
Texts with the same words are one text throughout.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.work import documents, numbered, saved, with_computed
from ledgerflow.operators.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 20
LEVELS = 8
RECALL = 0.995
# Sizes of blocks and cells, in texts; a long text counts once for every thousand words.
BLOCK_TEXTS = 400
CELL_TEXTS = 1500
HASHES_AT_ONCE = 1 << 12


def words(text: str | None) -> list[bytes]:
    """Words between white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().split()


def prefix_length(similarity: float, recall: float, trees: int = TREES) -> int:
    """The longest prefix under which pairs at ``similarity`` meet with probability ``recall``."""
    for length in range(LEVELS, 1, -1):
        if 1 - (1 - similarity ** length) ** trees >= recall:
            return length
    return 1


class Signer:
    """Paths of texts in the trees of the forest."""

    def __init__(self, shingle_words: int, seed: int = 11):
        draw = np.random.default_rng(seed)
        self.width, hashes = shingle_words, TREES * LEVELS
        self.mask = draw.integers(0, 2**64, (hashes, 1), np.uint64)
        self.factor = draw.integers(0, 2**63, (hashes, 1), np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(self, tokens: list[bytes], known: dict[bytes, int]) -> bytes:
        """The text's paths, tree by tree, with two bytes for each level."""
        for w in set(tokens).difference(known):
            known[w] = xxhash.xxh64_intdigest(w)
        hashes = np.fromiter(map(known.__getitem__, tokens), np.uint64, len(tokens))
        shingles = hashes[:max(1, len(hashes) - self.width + 1)].copy()
        for i in range(1, min(self.width, len(hashes))):
            shingles *= np.uint64(0x9E3779B97F4A7C15)
            shingles ^= shingles >> np.uint64(29)
            shingles += hashes[i:i + len(shingles)]
        shingles = np.unique(shingles)
        step = max(1, HASHES_AT_ONCE // len(shingles))
        least = [((shingles ^ self.mask[i:i + step]) * self.factor[i:i + step]).min(axis=1)
                 for i in range(0, len(self.mask), step)]
        return np.concatenate(least).astype("<u2").tobytes()


def common_prefix(one: bytes, other: bytes) -> int:
    """The longest prefix that two texts share in any tree."""
    same = np.frombuffer(one, "<u2") == np.frombuffer(other, "<u2")
    return int(np.logical_and.accumulate(same.reshape(-1, LEVELS), axis=1).sum(axis=1).max())


def signed(docs: DataFrame, signer: Signer) -> DataFrame:
    """``doc_id``, ``same`` (a digest of the words; null without words), ``paths`` and ``size``."""
    def sign(batch: pa.RecordBatch) -> list[list]:
        same, paths, size, known = [], [], [], {}
        for text in batch.column("text").to_pylist():
            tokens = words(text)
            same.append(xxhash.xxh128_digest(b" ".join(tokens)) if tokens else None)
            paths.append(signer.sign(tokens, known) if tokens else None)
            size.append(1 + len(tokens) // 1000)
        return [same, paths, size]

    return with_computed(docs.select("doc_id", "text"), ["doc_id"],
                         "same binary, paths binary, size long", sign)


def under_nodes(texts: DataFrame, length: int) -> DataFrame:
    """``texts`` once for every tree, with the ``node`` that stands for the prefix of this length."""
    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    prefix = F.substr("paths", F.col("tree") * (2 * LEVELS) + 1, F.lit(2 * length))
    return texts.select("*", tree).withColumn("node", F.xxhash64("tree", prefix)).drop("tree", "paths")


def meetings(texts: DataFrame, length: int) -> DataFrame:
    """Texts that are not alone under all their nodes, with the first text of each such node.

    ``doc_id``, ``firsts`` (at most one for each tree) and ``least``, the smallest of them.
    """
    filed = under_nodes(texts.select("doc_id", "paths"), length)
    nodes = filed.groupBy("node").agg(
        F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return saved(filed.join(nodes, "node").groupBy("doc_id").agg(
        F.collect_set("first").alias("firsts"), F.min("first").alias("least")), "meetings")


def recall_by_length(docs: DataFrame, texts: DataFrame, met: DataFrame, shingle_words: int,
                     similarity: float) -> list[float]:
    """Share of the links in ``met`` that also meet under prefixes of 1, 2, ... ``LEVELS``.

    Every text is compared with the least text it meets; pairs below ``similarity``
    don't count. Without any link every share is 1.
    """
    pairs = met.where("doc_id <> least").select("doc_id", "least")
    chosen = pairs.select("doc_id").union(pairs.select("least")).distinct()
    # Written first, so that Spark knows how few they are when it joins the texts.
    paths = saved(texts.select("doc_id", "paths").join(chosen, "doc_id"), "measured-paths")
    ends = saved(paths.join(docs.select("doc_id", "text"), "doc_id"), "measured-texts")
    both = pairs.join(ends, "doc_id").join(
        ends.toDF("least", "least_paths", "least_text"), "least").drop("doc_id", "least")

    def depth(batch: pa.RecordBatch) -> list[list]:
        found = []
        for row in batch.to_pylist():
            alike = similar(shingle_numbers([words(row["text"]), words(row["least_text"])],
                                            shingle_words), similarity)[0, 1]
            found.append(common_prefix(row["paths"], row["least_paths"]) if alike else None)
        return [found]

    depths = dict(with_computed(both, [], "depth int", depth).dropna().groupBy("depth").count().collect())
    links = sum(depths.values())
    return [sum(n for d, n in depths.items() if d >= length) / links if links else 1.0
            for length in range(1, LEVELS + 1)]


def shingle_numbers(texts: list[list[bytes]], width: int) -> list[np.ndarray]:
    """Each text's distinct shingles as numbers; equal numbers mean equal word sequences.

    A text of fewer than ``width`` words is one shingle.
    """
    numbers: dict[bytes, int] = {b"": 0}
    tokens = [np.array([numbers.setdefault(w, len(numbers)) for w in t]
                       + [0] * (width - len(t)), np.int64) for t in texts]
    spans = [len(t) - width + 1 for t in tokens]
    codes = np.concatenate([t[:n] for t, n in zip(tokens, spans)])
    for i in range(1, width):  # numbering pairs of numbers step by step keeps them small and exact
        codes = np.unique(codes * len(numbers) + np.concatenate(
            [t[i:i + n] for t, n in zip(tokens, spans)]), return_inverse=True)[1]
    return [np.unique(c) for c in np.split(codes, np.cumsum(spans)[:-1])]


def similar(shingles: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs of texts reach the threshold, from exact counts of common shingles."""
    n, size = len(shingles), np.array([len(s) for s in shingles])
    columns, spread = np.unique(np.concatenate(shingles), return_inverse=True)
    row = np.repeat(np.arange(n), size)
    shared = np.bincount(spread, minlength=len(columns)) > 1
    place = np.cumsum(shared) - 1
    row, spread = row[shared[spread]], place[spread[shared[spread]]]
    order = np.argsort(spread, kind="stable")
    row, spread, common = row[order], spread[order], np.zeros((n, n), np.float32)
    step = 4096
    cuts = np.searchsorted(spread, np.arange(0, shared.sum() + step, step))
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        part = np.zeros((n, step), np.float32)
        part[row[a:b], spread[a:b] - i * step] = 1
        common += part @ part.T
    # The small margin keeps pairs that are exactly at the threshold.
    return common >= threshold * (size[:, None] + size[None, :] - common) - 1e-3


def _links(group: pd.DataFrame, width: int, threshold: float) -> pd.DataFrame:
    """For the texts of one component (or of two of its blocks): smallest linked text, and links."""
    alike = similar(shingle_numbers([words(t) for t in group["text"]], width), threshold)
    block, (first, second) = group["block"].to_numpy(), group[["first", "second"]].iloc[0]
    if first != second:
        alike &= block[:, None] != block[None, :]
    np.fill_diagonal(alike, False)
    ids, copies = group["doc_id"].to_numpy(), group["copies"].to_numpy()
    root = np.arange(len(ids))
    for _ in count():
        near = np.minimum(root, np.where(alike, root[None, :], len(ids)).min(axis=1))
        near = near[near]
        if (near == root).all():
            break
        root = near
    linked = alike.any(axis=1)
    return pd.DataFrame({"doc_id": ids, "near": ids[root], "links": alike @ copies})[linked]


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL,
                    shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` for every row of ``docs``.

    ``docs`` has a unique ``doc_id`` (a whole number) and ``text``. Two texts
    are linked when the Jaccard similarity of their sets of ``shingle_words``
    consecutive words is at least ``similarity``; a shorter text is one
    shingle. ``n_links`` counts the other rows a row is linked to, copies
    included. ``class_id`` is the smallest ``doc_id`` reachable over links.
    Null and blank texts are linked to nothing. Rows with a null ``doc_id``
    are their own class, null, without links.
    """
    rows = saved(signed(docs, Signer(shingle_words)), "signatures")
    copies = rows.where("same is not null and doc_id is not null").groupBy("same").agg(
        F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"))
    texts = saved(copies.join(rows.select("doc_id", "paths", "size"), "doc_id"), "distinct-texts")

    shortest = length = prefix_length(similarity, recall)
    met = meetings(texts, shortest)
    if shortest < LEVELS:
        shares = recall_by_length(docs, texts, met, shingle_words, similarity)
        length = LEVELS
        while length > shortest and shares[length - 1] < recall:
            length -= 1
        if length > shortest:
            met = meetings(texts, length)

    links = saved(_compared(docs, texts, met, length, shingle_words, similarity), "links")
    classes = connected_components(links.select("doc_id", "near"))
    counted = links.groupBy("doc_id").agg(F.sum("links").alias("links"))
    found = texts.select("same", "doc_id", "copies").join(counted, "doc_id", "left").join(
        classes.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "same", F.coalesce("component", "doc_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.select("doc_id", "same").join(found, "same", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.when(F.col("doc_id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).alias("n_links"))


def _compared(docs: DataFrame, texts: DataFrame, met: DataFrame, length: int, shingle_words: int,
              similarity: float) -> DataFrame:
    """Exact links among the texts that meet under prefixes of ``length``.

    A cell is the unit of work: two blocks of a large group, or many small groups together.
    """
    # A text and the first texts of all its nodes are linked through the least of them. Many texts
    # share these, so about one link for each text is left instead of one for each tree.
    groups = connected_components(met.select("doc_id", "least").union(
        met.select(F.explode("firsts"), "least")).distinct().where("doc_id <> least"))
    members = groups.withColumnRenamed("node", "doc_id").join(
        texts.select("doc_id", "copies", "size"), "doc_id")
    sizes = saved(members.groupBy("component").agg(F.sum("size").alias("total")), "group-sizes")
    total = sizes.agg(F.coalesce(F.sum("total"), F.lit(0))).first()[0]
    zero = F.lit(0).cast("long")
    small = members.join(sizes.where(F.col("total") <= BLOCK_TEXTS), "component").select(
        "doc_id", "copies", "component", zero.alias("block"), zero.alias("first"), zero.alias("second"),
        F.pmod(F.xxhash64("component"), F.lit(total // CELL_TEXTS + 1)).alias("cell"))

    large = members.join(sizes.where(F.col("total") > BLOCK_TEXTS), "component").join(
        met.select("doc_id", "least"), "doc_id")
    # Texts with the same least text lie in one block, or in blocks of their own if they are many.
    shared = large.groupBy("component", "least").agg(F.sum("size").alias("shared"))
    many = F.col("shared") > BLOCK_TEXTS // 2
    part = F.pmod(F.xxhash64(F.when(many, F.col("doc_id")).otherwise(F.col("least"))),
                  F.ceil(F.when(many, F.col("shared")).otherwise(2 * F.col("total")) / BLOCK_TEXTS))
    placed = saved(large.join(shared, ["component", "least"]).select(
        "doc_id", "copies", "component",
        F.xxhash64(F.when(many, F.col("least")), "component", part).alias("block")), "blocks")
    seen = under_nodes(placed.join(texts.select("doc_id", "paths"), "doc_id"), length).select(
        "component", "node", "block").distinct()
    meeting = seen.withColumnRenamed("block", "first").join(
        seen.withColumnRenamed("block", "second"), ["component", "node"]).where(
        "first <= second").select("component", "first", "second").distinct()
    split = meeting.withColumn("block", F.explode(F.array_distinct(F.array("first", "second")))).join(
        placed, ["component", "block"]).select(
        "doc_id", "copies", "component", "block", "first", "second", (-1 - F.col("component")).alias("cell"))
    full = small.union(split).join(docs.select("doc_id", "text"), "doc_id")

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([_links(group.reset_index(drop=True), shingle_words, similarity)
                          for _, group in cell.groupby("component")])

    return full.groupBy("cell", "first", "second").applyInPandas(
        compare, "doc_id long, near long, links long")


def one_of_each(docs: DataFrame, **options) -> DataFrame:
    """One row of each class of near copies, that of the smallest ``doc_id``.

    Rows are told apart by more than their ``doc_id``, which may be null (such a row
    stands for others only if all their ids are null) or repeated.
    """
    rows = numbered(docs, "doc_id")
    found = near_duplicates(rows.select(F.col("key").alias("doc_id"), "row.text"), **options).select(
        F.col("doc_id").alias("key"), "class_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    first = found.join(rows.select("key", "doc_id"), "key").groupBy("class_id").agg(
        F.min(order)["key"].alias("key"))
    copies = found.join(first, "key", "left_anti").select("key")
    return rows.join(copies, "key", "left_anti").select("row.*")


def join_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates(documents(spark, data_dir))
