"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tradewind.session import checkpoint_dir


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of an undirected edge table to the smallest node it can reach.

    ``edges`` has the columns ``a`` and ``b``, of any one type with an order;
    direction, repeats, loops and null ends do not matter.  Returns ``node`` and ``root``, one row for each
    node that is not the smallest of its component.  Links stay in Spark
    tables throughout; each contraction is checkpointed, so lineage stays
    short and a lost executor costs one step.
    """
    checkpoint_dir(edges.sparkSession)
    links = edges.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    links = links.distinct().checkpoint()
    before = _fingerprint(links)
    while before[0]:
        # Every node hands its larger neighbours to its smallest neighbour ...
        both = links.union(links.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        links = (both.filter("root > node").join(least, "node")
                 .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        # ... then its smaller ones and itself.
        least = links.groupBy("node").agg(F.min("root").alias("least"))
        joined = links.join(least, "node")
        links = (joined.select(F.col("root").alias("node"), F.col("least").alias("root"))
                 .union(least).filter("node <> root").distinct().checkpoint())
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    return links
