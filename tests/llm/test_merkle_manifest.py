"""The Merkle manifest against one that is built level by level in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import merkle_manifest as M


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text) -> str:
    values = [None if v is None else str(v) for v in (row["doc_id"], row["source"], row["lang"], row["n_chars"], text)]
    return digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def climb(nodes: list[str], place: int) -> tuple[str, list[str]]:
    """The top above ``nodes``, and the siblings met on the way up from ``place``."""
    siblings = []
    while len(nodes) > 1:
        first = place // 8 * 8
        siblings += [n for k, n in enumerate(nodes[first:first + 8], first) if k != place]
        nodes, place = [digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)], place // 8
    return nodes[0], siblings


def expected(rows, tampered) -> dict:
    trees = {}
    for row in sorted(rows, key=lambda r: r["doc_id"]):
        trees.setdefault(row["lang"], []).append(row)
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    leaves = {n: [leaf(r, r["text"]) for r in trees[n]] for n in names}
    subroots = [climb(leaves[n], 0)[0] for n in names]
    result = {}
    for k, name in enumerate(names):
        root, upper = climb(subroots, k)
        for place, row in enumerate(trees[name]):
            changed = row["text"]
            if row["doc_id"] in tampered and changed is not None:
                changed = "".join(c.lower() if "A" <= c <= "Z" else c for c in changed)
            nodes = list(leaves[name])
            siblings = climb(nodes, place)[1] + upper
            nodes[place] = leaf(row, changed)
            tops = list(subroots)
            tops[k] = climb(nodes, place)[0]
            folded = climb(tops, k)[0]
            result[row["doc_id"]] = (leaves[name][place], subroots[k], root, digest(*siblings), folded, folded == root)
    return result


def check(docs, tampered, levels=M.LEVELS):
    found = {r["doc_id"]: tuple(r)[1:]
             for r in M.check_documents(docs, F.col("doc_id").isin(tampered), levels).collect()}
    assert found == expected(docs.collect(), set(tampered))


# 8, 9 and 65 leaves stand just at and above full levels; one language holds most rows.
@pytest.mark.parametrize("sizes", [[1], [2, 1], [8, 9, 1], [65, 64, 1, 1, 1, 1, 1, 1, 1]])
def test_trees_of_all_shapes(spark, sizes):
    rows = [(100 * k + i, None if i % 5 == 0 else "web", None if k == 1 else f"l{k}é", None if i % 7 == 0 else i,
             None if i % 6 == 1 else "" if i % 6 == 2 else f"Text {i} with Capitals")
            for k, n in enumerate(sizes) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string")
    check(docs.withColumns({c: F.lit(1) for c in ("tree", "place", "total", "path", "part", "digest")}),
          [r[0] for r in rows if r[0] % 3 == 0])


def test_more_leaves_than_one_task_holds(spark):
    docs = spark.range(600).selectExpr("id AS doc_id", "'s' AS source", "if(id < 550, 'a', 'b') AS lang",
                                       "cast(id AS int) AS n_chars", "concat('Text ', id) AS text")
    check(docs, list(range(0, 600, 7)), levels=1)


def test_repeated_rows_null_ids_and_no_rows(spark):
    rows = [(1, "s", "en", 1, "A"), (1, "s", "en", 1, "A"), (None, "s", "en", 1, "A"), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string")
    found = M.check_documents(docs, F.lit(False)).collect()
    assert len(found) == 4 and all(r["verified"] for r in found) and len({r["root"] for r in found}) == 1
    assert not any(r["verified"] for r in M.check_documents(docs.where("doc_id = 1"), F.lit(True)).collect())
    assert M.check_documents(docs.limit(0), F.lit(False)).collect() == []
