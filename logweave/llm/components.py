"""Connected components of an undirected graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for every node of ``edges`` (a, b: long); root is the component's smallest node.

    Alternates two steps until nothing changes: link each node's larger
    neighbours to its smallest neighbour, then its smaller neighbours likewise.
    Every edge ends up pointing at the root after a number of passes that grows
    with the logarithm of the component. A node with very many neighbours costs
    one partial minimum per task and a join that Spark can split.
    """
    links = staged(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct(), "links")
    seen = _fingerprint(links)
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        links = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        links = staged(links.where("u <> v"), "links")
        lowest = links.groupBy("u").agg(F.min("v").alias("m"))
        joined = links.join(lowest, "u")
        links = staged(joined.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
                       .union(lowest.select("u", F.col("m").alias("v"))).distinct(), "links")
        now = _fingerprint(links)
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.max("u")).first())
