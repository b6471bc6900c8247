"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links``.

    ``links`` has two columns of one type, the linked nodes in any order; a
    row with a null is ignored, repeated rows and loops are harmless. In every
    round a node takes the smallest label among itself and its neighbours, then
    the label of that label. The second step doubles the distance a label has
    travelled, so long chains take few rounds. Each round is checkpointed: its
    plan stays short and a lost executor does not repeat earlier rounds.
    """
    checkpoint_dir(links.sparkSession)
    one, two = links.columns
    pairs = links.select(F.col(one).alias("node"), F.col(two).alias("other")).dropna()
    both = pairs.union(pairs.select("other", "node")).distinct().checkpoint()
    labels = both.groupBy("node").agg(F.min("other").alias("other")).select(
        "node", F.least("node", "other").alias("component")).checkpoint()
    while True:
        near = both.join(labels.withColumnRenamed("node", "other"), "other").groupBy("node").agg(
            F.min("component").alias("near"))
        lower = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        far = labels.select(F.col("node").alias("via"), F.col("component").alias("far"))
        moved = lower.join(far, "via").select(
            "node", F.least("via", "far").alias("component"),
            (F.least("via", "far") < F.col("old")).alias("moved")).checkpoint()
        labels = moved.select("node", "component")
        if moved.where("moved").isEmpty():
            return labels
