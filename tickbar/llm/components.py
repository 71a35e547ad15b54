"""Connected components of a large graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbar.llm.storage import saved


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every end of a link (columns ``a`` and ``b``); the root is the component's least node.

    Each round takes the least root among a node's neighbours and then that root's own
    root, so the number of rounds grows with the logarithm of the longest path, not with
    its length. A round is written to the checkpoint folder before the next begins.
    """
    edges = links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct().transform(saved)
    roots = edges.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("root")).transform(saved)
    while True:
        near = edges.join(roots, edges["b"] == roots["node"]).groupBy("a").agg(F.min("root").alias("near"))
        lower = roots.join(near, roots["node"] == near["a"]).select("node", F.col("root").alias("before"), F.least("root", "near").alias("root"))
        jump = roots.select(F.col("node").alias("at"), F.col("root").alias("beyond"))
        moved = lower.join(jump, lower["root"] == jump["at"]).select("node", "before", F.least("root", "beyond").alias("root")).transform(saved)
        roots = moved.select("node", "root")
        if moved.where("root != before").isEmpty():
            return roots
