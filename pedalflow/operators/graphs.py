"""Groups of things that are linked to each other, however long the chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.config import written_table


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): the smallest node that it is connected to.

    A link from a node to itself keeps the node. Every round hands each node the
    smallest root among its neighbours', and then that root's own root, so chains
    shorten by more than one step. Roots only ever fall, and a round that changes
    none is the last.
    """
    both = written_table(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    roots = written_table(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root")), "roots")
    while True:
        near = both.join(roots.select(F.col("a").alias("b"), "root"), "b").groupBy("a").agg(F.min("root").alias("near"))
        lower = roots.join(near, "a").select("a", F.col("root").alias("was"), F.least("root", "near").alias("root"))
        further = roots.select(F.col("a").alias("root"), F.col("root").alias("beyond"))
        now = lower.join(further, "root").select("a", F.least("root", "beyond").alias("root"), "was")
        now = written_table(now, "roots")
        if not now.where("root != was").limit(1).count():
            return now.select(F.col("a").alias("node"), "root")
        roots = now.drop("was")
