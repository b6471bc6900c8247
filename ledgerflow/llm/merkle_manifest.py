"""A Merkle manifest of a table: one digest for all rows, and a proof for each of them.

Every row is a leaf. The leaves of a group, in the order of their keys, form a tree
in which up to eight neighbours have one parent; the groups' roots form one more
tree. A parent is the SHA-256 of its children's digests, one after the other. While it
is hashed, a copy of the hash state is kept before each child. Putting another child
in its place then means going on from that copy with the new digest and the children
to its right; what stands to the left is never hashed again.

A task holds the leaves under one node, ``LEVELS`` levels down, with all their parents.
It passes one digest on to the levels above, so a group of any size is climbed in a few
short jobs, and comes back down as the list of siblings on the way to the root.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.work import documents, remainder, saved
from ledgerflow.operators.ordered import join_same

FAN = 8
LEVELS = 4
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(*values: Column) -> Column:
    """SHA-256 (hex) of the values as text, each led by its length in bytes; null is a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t),
                                        F.lit("-")) for t in texts]), 256)


# --- inside one task ---------------------------------------------------------

@dataclass
class Slot:
    """A child's place under its parent: the hash state before it, and the other children."""

    before: object
    left: bytes
    right: bytes

    def __str__(self) -> str:
        return f"{self.left.decode()}|{self.right.decode()}"

    @staticmethod
    def parse(text: str) -> Slot:
        left, right = text.encode().split(b"|")
        return Slot(sha256(left), left, right)


def height(leaves: int) -> int:
    """Number of levels above ``leaves`` nodes."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FAN), levels + 1
    return levels


class Subtree:
    """Neighbouring nodes and ``levels`` levels of parents above them."""

    def __init__(self, digests: list[str], levels: int):
        nodes = [d.encode() for d in digests]
        self.slots: list[list[Slot]] = []
        for _ in range(levels):
            slots, parents = [], []
            for i in range(0, len(nodes), FAN):
                run, state = nodes[i:i + FAN], sha256()
                for k, child in enumerate(run):
                    slots.append(Slot(state.copy(), b"".join(run[:k]), b"".join(run[k + 1:])))
                    state.update(child)
                parents.append(state.hexdigest().encode())
            self.slots.append(slots)
            nodes = parents
        self.top = nodes[0].decode()

    def path(self, node: int) -> list[Slot]:
        """The slots from a node up to the top."""
        return [slots[node // FAN ** k] for k, slots in enumerate(self.slots)]


def folded(path: list[Slot], digest: str) -> str:
    """The top that ``digest`` leads to when it stands at the start of ``path``."""
    node = digest.encode()
    for slot in path:
        state = slot.before.copy()
        state.update(node + slot.right)
        node = state.hexdigest().encode()
    return node.decode()


def proof(path: list[Slot]) -> str:
    """SHA-256 of all siblings on the path, level by level."""
    return sha256(b"".join(slot.left + slot.right for slot in path)).hexdigest()


# --- over the whole table ----------------------------------------------------

def placed(nodes: DataFrame, tree: str, *order: str) -> DataFrame:
    """``nodes`` with their ``place`` (from 0) in the order of their tree, and its ``total``.

    The rows are sorted in ranges over all tasks, and only the ranges' row counts are
    added up, so a tree that holds most of the rows is spread like any other.
    """
    ranges = nodes.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    rows = saved(ranges.select("*", F.spark_partition_id().alias("part"),
                               F.monotonically_increasing_id().alias("line")), "ordered-nodes")
    runs = rows.groupBy(tree, "part").agg(F.min("line").alias("first"), F.count(F.lit(1)).alias("n"))
    own = Window.partitionBy(tree)
    before = F.sum("n").over(own.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select(tree, "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                       F.sum("n").over(own).alias("total"))
    return join_same(rows, runs, [tree, "part"]).select(
        *nodes.columns, (F.col("line") + F.col("shift")).alias("place"), "total")


def _span(levels: int) -> Column:
    """Number of the node that stands ``levels`` levels above a node."""
    return F.floor(F.col("place") / FAN ** levels).cast("long").alias("span")


def _subtree(nodes: pa.Table, levels: int) -> Subtree:
    return Subtree(nodes["digest"].to_pylist(), min(levels, height(nodes["total"][0].as_py())))


def _climb(nodes: DataFrame, levels: int) -> DataFrame:
    """The nodes that stand ``levels`` levels up, with their own place and total."""
    def top(span: pa.Table) -> pa.Table:
        nodes = span.sort_by("place")
        return pa.table({"tree": nodes["tree"][:1], "place": nodes["span"][:1],
                         "total": pa.array([-(-nodes["total"][0].as_py() // FAN ** levels)], pa.int64()),
                         "digest": [_subtree(nodes, levels).top]})

    return nodes.select("tree", "place", "total", "digest", _span(levels)).groupBy(
        "tree", "span").applyInArrow(top, "tree string, place long, total long, digest string")


def _layers(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """``nodes`` and the nodes above them at every ``levels`` levels, up to the trees' roots."""
    layers, most = [nodes], nodes.agg(F.max("total")).first()[0] or 1
    while most > 1 or len(layers) == 1:
        layers.append(saved(_climb(layers[-1], levels), "upper-nodes"))
        most = -(-most // FAN ** levels)
    return layers


def _with_path(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """The nodes of each span, and among them one row with the ``path`` from its top to the root."""
    return nodes.select("*", _span(levels)).unionByName(
        above.withColumnsRenamed({"place": "span"}), allowMissingColumns=True)


def _split(span: pa.Table) -> tuple[pa.Table, str]:
    """The nodes in order, and the path above them."""
    ordered = span.sort_by("place")  # the row with the path has no place and comes last
    return ordered[:-1], ordered["path"][-1].as_py()


def _slots(path: str) -> list[Slot]:
    return [Slot.parse(s) for s in path.split("/") if s]


def _descend(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """``tree``, ``place`` and ``path`` (siblings up to the root) of every node."""
    def paths(span: pa.Table) -> pa.Table:
        nodes, path = _split(span)
        subtree = _subtree(nodes, levels)
        own = ["/".join([*map(str, subtree.path(k)), path]) for k in range(len(nodes))]
        return pa.table({"tree": nodes["tree"], "place": nodes["place"], "path": own})

    return _with_path(nodes.select("tree", "place", "total", "digest"), above, levels).groupBy(
        "tree", "span").applyInArrow(paths, "tree string, place long, path string")


def manifest(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Roots, proofs and folded roots of a table of leaves.

    ``leaves`` has ``tree`` (a text that names the leaf's group), ``key`` (a whole
    number that orders the group), ``digest`` and ``replacement``, both SHA-256 in hex.
    Returns ``key``, ``digest``, ``subroot`` (of the leaf's group), ``root`` (of the groups in
    the order of their names), ``proof`` (digest of all siblings on the way up) and
    ``folded``: the root with the replacement in the leaf's place, all else unchanged.

    A null name or key comes first. Rows with equal keys are ordered by their digest, so
    repeated rows are leaves of their own. An empty table gives an empty result. A task
    holds ``levels`` levels of a tree.
    """
    layers = _layers(placed(leaves, "tree", "key", "digest"), levels)
    subroots = placed(layers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"),
                      "tree", "name")
    upper = _layers(subroots, levels)
    top = upper[-1].first()
    root = top["digest"] if top else ""
    above = upper[-1].select("tree", "place", F.lit("").alias("path"))
    for layer in upper[-2::-1]:
        above = _descend(layer, above, levels)
    above = join_same(subroots.select(F.col("name").alias("tree"), "place", F.col("digest").alias("subroot")),
                      above.select("place", "path"), ["place"]).withColumn("place", F.lit(0).cast("long"))
    roots = above.select("tree", "subroot")
    above = above.drop("subroot")
    for layer in layers[-2:0:-1]:
        above = _descend(layer, above, levels)

    def fold(span: pa.Table) -> pa.Table:
        nodes, path = _split(span)
        subtree, upper = _subtree(nodes, levels), _slots(path)
        paths = [subtree.path(k) + upper for k in range(len(nodes))]
        return pa.table({
            "tree": nodes["tree"], "key": nodes["key"], "digest": nodes["digest"],
            "proof": [proof(p) for p in paths],
            "folded": [folded(p, d) for p, d in zip(paths, nodes["replacement"].to_pylist())]})

    rows = _with_path(layers[0], above, levels).groupBy("tree", "span").applyInArrow(
        fold, "tree string, key long, digest string, proof string, folded string")
    return join_same(rows, roots, ["tree"]).select(
        "key", "digest", "subroot", F.lit(root).alias("root"), "proof", "folded")


def check_documents(docs: DataFrame, tampered: Column, levels: int = LEVELS) -> DataFrame:
    """The manifest of ``docs`` by language, and whether each document still leads to its root.

    ``docs`` has the columns ``COLUMNS``; others are left out of the digests. Where ``tampered``
    is true, the text is checked with its letters A-Z in lower case instead of the
    original. Texts without such letters are unchanged by that and stay verified.
    Nulls in any column are told apart from empty texts.
    """
    letters = "".join(map(chr, range(65, 91)))
    changed = F.translate("text", letters, letters.lower())
    others = [F.col(c) for c in COLUMNS if c != "text"]
    leaves = docs.select(
        F.col("lang").alias("tree"), F.col("doc_id").cast("long").alias("key"),
        row_digest(*others, F.col("text")).alias("digest"),
        F.when(tampered, row_digest(*others, changed)).alias("replacement"))
    return manifest(leaves.withColumn("replacement", F.coalesce("replacement", "digest")), levels).select(
        F.col("key").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root",
        F.col("proof").alias("proof_sha256"), F.col("folded").alias("folded_root"),
        (F.col("folded") == F.col("root")).alias("verified"))


def verify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of the documents, with the text of about a third of them tampered with."""
    return check_documents(documents(spark, data_dir), remainder("doc_id", 3) == 0)
