"""Connected components, and the account rings built on them."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgerflow.operators.accounts import device_account_rings
from ledgerflow.operators.components import connected_components


def test_random_graph_with_loops_repeats_and_nulls(spark):
    draw = random.Random(5)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(220)]
    parent = list(range(300))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    rows = spark.createDataFrame(links + links[:20] + [(None, 1), (2, None)], "a int, b int")
    found = {r["node"]: r["component"] for r in connected_components(rows).collect()}
    assert found == {i: top(i) for i in {x for link in links for x in link}}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def test_long_chain_of_devices_is_one_ring(spark):
    uses = spark.range(300).select(
        F.format_string("A%04d", "id").alias("account_id"),
        F.explode(F.array(F.concat(F.lit("D"), "id"), F.concat(F.lit("D"), F.col("id") + 1))).alias("device_id"))
    found = device_account_rings(uses).collect()
    assert len(found) == 300 and {(r["ring_id"], r["ring_size"]) for r in found} == {("A0000", 300)}
