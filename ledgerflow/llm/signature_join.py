"""Near-duplicate documents by an inverted join over the coordinates of MinHash signatures.

Every text has a signature of ``COORDINATES`` values, and two texts agree in a
coordinate about as often as they are similar. Texts are posted under their
coordinate-value pairs, and two of them are compared only when they meet under at least
``MATCHES``. Three things keep that cheap:

* Pairs that only one text has are dropped, and with them most texts.
* Prefix: a text's pairs are ordered from rare to common. Two texts that share
  ``MATCHES`` pairs share one of those that remain when the last ``MATCHES - 1`` are left
  out, so only these are posted, and the lists of common passages stay short.
* Skip: texts of a list that were already merged are not compared again.

The lists give groups of texts. Inside a group, links are confirmed on the full
shingle sets, again without comparing texts that are linked already.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.work import documents, saved, with_computed
from ledgerflow.operators.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 85  # per cent
# At the least similarity, 24 coordinates fall short of 12 matches once in 100,000 pairs.
COORDINATES = 24
MATCHES = 12
LIST_TEXTS = 10_000
BLOCK_SHINGLES = 1_000_000
LEAST_SHINGLES = 500  # what a text counts for at least, so that a block also has few texts

_draw = np.random.default_rng(23)
_MASKS = _draw.integers(0, 2**64, COORDINATES, np.uint64)
_FACTORS = _draw.integers(0, 2**63, COORDINATES, np.uint64) * np.uint64(2) + np.uint64(1)


def words(text: str | None) -> list[bytes]:
    """Words between white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().split()


def shingles(tokens: list[bytes], known: dict[bytes, int], width: int) -> np.ndarray:
    """The distinct runs of ``width`` words as 64-bit hashes; fewer words are one run.

    ``known`` remembers the hashes of words between calls.
    """
    for w in set(tokens).difference(known):
        known[w] = xxhash.xxh64_intdigest(w)
    hashes = np.fromiter(map(known.__getitem__, tokens), np.uint64, len(tokens))
    runs = hashes[:max(1, len(hashes) - width + 1)].copy()
    for i in range(1, min(width, len(hashes))):
        runs ^= runs >> np.uint64(31)
        runs *= np.uint64(0x9E3779B97F4A7C15)
        runs += hashes[i:i + len(runs)]
    return np.unique(runs ^ runs >> np.uint64(32))


def signature(runs: np.ndarray) -> np.ndarray:
    """The least hash of each coordinate; its last five bits are the coordinate's number."""
    least = np.array([((runs ^ m) * f).min() for m, f in zip(_MASKS, _FACTORS)])
    return (least >> np.uint64(5) << np.uint64(5) | np.arange(COORDINATES, dtype=np.uint64)).view(np.int64)


def digest(tokens: list[bytes]) -> bytes:
    return xxhash.xxh128_digest(b" ".join(tokens))


def signed(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``same`` (digest of the words; null without words), ``n_shingles``, ``signature``."""
    def sign(batch: pa.RecordBatch) -> list[list]:
        same, sizes, signatures, known = [], [], [], {}
        for text in batch.column("text").to_pylist():
            tokens = words(text)
            runs = shingles(tokens, known, width) if tokens else ()
            same.append(digest(tokens) if tokens else None)
            sizes.append(len(runs))
            signatures.append(signature(runs) if tokens else None)
        return [same, sizes, signatures]

    return with_computed(docs.select("doc_id", "text"), ["doc_id"],
                         "same binary, n_shingles long, signature array<long>", sign)


def merged(signatures: list[np.ndarray], confirm: Callable[[int, int], bool] | None = None) -> np.ndarray:
    """For each text the first one of its class, from texts with ``MATCHES`` common coordinates.

    ``confirm`` has the last word on two texts. Every text that joins a class leaves the
    rest, so a class of close copies takes few comparisons.
    """
    lengths = [len(s) for s in signatures]
    values = np.concatenate(signatures)
    table = np.zeros((len(signatures), COORDINATES), np.int64)
    table[np.repeat(np.arange(len(signatures)), lengths), values & 31] = values
    root, rest = np.arange(len(signatures)), np.arange(len(signatures))
    while len(rest) > 1:
        first, rest = rest[0], rest[1:]
        waiting = [first]
        while waiting and len(rest):
            text = waiting.pop()
            held = np.flatnonzero(table[text])
            alike = (table[rest[:, None], held] == table[text, held]).sum(axis=1) >= MATCHES
            if confirm:
                alike[alike] = [confirm(text, other) for other in rest[alike]]
            root[rest[alike]] = first
            waiting += rest[alike].tolist()
            rest = rest[~alike]
    return root


def _edges(group: pd.DataFrame, root: np.ndarray) -> pd.DataFrame:
    ids = group["doc_id"].to_numpy()
    moved = root != np.arange(len(root))
    return pd.DataFrame({"doc_id": ids[moved], "near": ids[root[moved]]})


def _all(parts: list[pd.DataFrame]) -> pd.DataFrame:
    return pd.concat(parts) if parts else pd.DataFrame({"doc_id": [], "near": []}, dtype=np.int64)


def posted(texts: DataFrame) -> DataFrame:
    """Texts that share enough coordinate-value pairs with any others.

    Adds ``posts`` (the shared pairs, rare ones first, each with its number of texts).
    """
    pairs = texts.select("doc_id", "same", "n_shingles", F.explode("signature").alias("value"))
    shared = pairs.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return pairs.join(shared, "value").groupBy("doc_id", "same", "n_shingles").agg(
        F.array_sort(F.collect_list(F.struct("n", "value"))).alias("posts")).where(
        F.size("posts") >= MATCHES)


def candidates(live: DataFrame, list_texts: int) -> DataFrame:
    """Links between texts that match in enough coordinates, as many as hold their groups together.

    Lists of more than ``list_texts`` texts are cut into blocks, and each pair of blocks is
    a task of its own. Every list links its texts to its own first one. A text keeps only the
    link to the least of these, and they are linked to it instead: many texts share those
    links, so about one for each text is left instead of one for each of its lists.
    """
    prefix = F.slice("posts", 1, F.size("posts") - MATCHES + 1)
    lists = live.select("doc_id", F.col("posts.value").alias("signature"), F.explode(prefix).alias("post"))
    rows = lists.select("doc_id", "signature", "post.value", F.ceil(F.col("post.n") / list_texts).alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id"), "blocks")
    bins = live.count() * COORDINATES // (20 * list_texts) + live.sparkSession.sparkContext.defaultParallelism
    whole = rows.where("blocks = 1").select(
        "doc_id", "signature", "value", F.pmod(F.xxhash64("value"), F.lit(bins)).alias("cell"))
    cut = rows.where("blocks > 1").withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).where("block <> other").select(
        "doc_id", "signature", "value",
        F.xxhash64("value", F.least("block", "other"), F.greatest("block", "other")).alias("cell"))

    def merge(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("doc_id")
        counts = cell["value"].map(cell["value"].value_counts())
        return _all([_edges(group, merged(group["signature"].tolist()))
                     for _, group in cell[counts > 1].groupby("value")])

    firsts = whole.union(cut).groupBy("cell").applyInPandas(merge, "doc_id long, near long").groupBy("doc_id").agg(
        F.collect_set("near").alias("nears"), F.min("near").alias("least"))
    return firsts.select(F.explode(F.array_append("nears", F.col("doc_id"))).alias("doc_id"),
                         F.col("least").alias("near")).where("doc_id <> near").distinct()


def confirmed(docs: DataFrame, cells: DataFrame, similarity: int, width: int) -> DataFrame:
    """Links within each ``component`` of a ``cell`` that hold on the full shingle sets."""
    def confirm(cell: pd.DataFrame) -> pd.DataFrame:
        parts, known = [], {}
        for _, group in cell.groupby("component"):
            tokens = [words(t) for t in group["text"]]
            # Rows under a repeated id meet each other's texts; a text belongs to its own digest.
            own = np.array([digest(t) == same for t, same in zip(tokens, group["same"])])
            group = group[own]
            sets = [frozenset(shingles(t, known, width).tolist()) for t, o in zip(tokens, own) if o]

            def alike(a: int, b: int) -> bool:
                one, two = sets[a], sets[b]
                if 100 * min(len(one), len(two)) < similarity * max(len(one), len(two)):
                    return False
                common = len(one & two)
                return 100 * common >= similarity * (len(one) + len(two) - common)

            parts.append(_edges(group, merged(group["signature"].tolist(), alike)))
        return _all(parts)

    return cells.join(docs.select("doc_id", "text"), "doc_id").groupBy("cell").applyInPandas(
        confirm, "doc_id long, near long")


def links(docs: DataFrame, live: DataFrame, similarity: int, width: int, list_texts: int,
          block_shingles: int) -> DataFrame:
    """Confirmed links that hold every class together.

    A group of texts is compared in one task. A large one is cut into blocks, and its
    most typical text, whose pairs are the most common, is added to each. What is then not
    in that text's class is compared with the whole group; close copies are done by then.
    """
    groups = connected_components(candidates(live, list_texts)).withColumnRenamed("node", "doc_id")
    weight = F.greatest("n_shingles", F.lit(LEAST_SHINGLES))
    members = saved(live.join(groups, "doc_id").select(
        "doc_id", "same", "component", weight.alias("weight"), F.col("posts.value").alias("signature"),
        F.aggregate("posts.n", F.lit(0).cast("long"), lambda a, b: a + b).alias("typical")), "group-members")
    sizes = members.groupBy("component").agg(
        F.sum("weight").alias("total"), F.max(F.struct("typical", "doc_id"))["doc_id"].alias("head"))
    sized = members.join(sizes, "component").withColumn("blocks", F.ceil(F.col("total") / block_shingles))
    columns = ["doc_id", "same", "component", "signature"]
    bins = (members.agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0] // block_shingles
            + docs.sparkSession.sparkContext.defaultParallelism)
    block = F.pmod(F.xxhash64("doc_id"), "blocks")
    small = sized.where("blocks = 1").select(*columns, F.pmod(F.xxhash64("component"), F.lit(bins)).alias("cell"))
    large = sized.where("blocks > 1")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")
    parts = large.where("doc_id <> head").select(*columns, block.alias("block")).union(
        large.where("doc_id = head").select(*columns, every))
    found = saved(confirmed(docs, small.union(parts.select(
        *columns, F.xxhash64("component", "block").alias("cell"))), similarity, width), "links")
    if large.isEmpty():
        return found

    classes = connected_components(found).select(F.col("node").alias("doc_id"), F.col("component").alias("class"))
    placed = saved(large.join(classes, "doc_id", "left").withColumn("class", F.coalesce("class", "doc_id")),
                   "large-groups")
    heads = placed.where("doc_id = head").select("component", F.col("class").alias("main")).distinct()
    apart = placed.join(heads, "component").where("class <> main")
    strips = apart.groupBy("component").agg(F.ceil(F.sum("weight") / block_shingles).alias("strips"))
    strip = F.explode(F.sequence(F.lit(0).cast("long"), F.col("strips") - 1)).alias("strip")
    cells = apart.join(strips, "component").select(
        *columns, F.pmod(F.xxhash64("doc_id"), "strips").alias("strip"), every).union(
        placed.join(strips, "component").select(*columns, strip, "blocks").select(
            *columns, "strip", F.pmod(F.xxhash64("doc_id"), "blocks").alias("block"))).distinct()
    rest = confirmed(docs, cells.select(*columns, F.xxhash64("component", "strip", "block").alias("cell")),
                     similarity, width)
    return found.union(saved(rest, "links"))


def near_copies(docs: DataFrame, similarity: int = SIMILARITY, shingle_words: int = SHINGLE_WORDS,
                list_texts: int = LIST_TEXTS, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    ``docs`` has ``doc_id`` (a whole number) and ``text``. A text's shingles are its distinct
    runs of ``shingle_words`` words; a shorter text is one. Two documents are linked when
    their common shingles are at least ``similarity`` per cent of those that either has.
    ``component_id`` is the smallest ``doc_id`` reachable over links, and the document that
    has it is ``kept``.

    Null and blank texts have no shingles and no links. Rows with a null ``doc_id`` are
    kept and linked with nothing. Repeated rows are in one component and kept alike.
    """
    rows = saved(signed(docs, shingle_words), "signatures")
    copies = rows.where("same is not null and doc_id is not null").groupBy("same").agg(
        F.min("doc_id").alias("doc_id"))
    texts = copies.join(rows, ["same", "doc_id"]).select("doc_id", "same", "n_shingles", "signature")
    live = saved(posted(texts), "shared-coordinates")
    classes = connected_components(
        links(docs, live, similarity, shingle_words, list_texts, block_shingles))
    found = copies.join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "same", F.coalesce("component", "doc_id").alias("component"))
    named = rows.select("doc_id", "same", "n_shingles").join(found, "same", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return named.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.col("doc_id").eqNullSafe(component).alias("kept"))


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of near copies of every document."""
    return near_copies(documents(spark, data_dir))
