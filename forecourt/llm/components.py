"""Connected components of a graph of links, by alternating stars.

Each round joins every node's neighbours to the least of them, first the larger
neighbours, then the smaller ones, until every node points straight at the least
node of its component.  A node with very many links is aggregated before the
shuffle and its join is split by adaptive execution, so no task holds all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.shared import stored


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first())


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component``, the least node reachable, for every node with a link.

    Links have no direction; repeated links and links of a node to itself don't
    matter, except that a node linked only to itself is left out.
    """
    edges = stored(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).where("node > low").distinct(), "links"
    )
    before = _state(edges)
    while True:
        both = edges.union(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.min("low").alias("m")).select("node", F.least("node", "m").alias("m"))
        larger = both.join(least, "node").where("low > node").select(F.col("low").alias("node"), F.col("m").alias("low")).distinct()
        least = larger.groupBy("node").agg(F.min("low").alias("m"))
        smaller = larger.join(least, "node").select(
            F.explode(F.array(F.struct("node", F.col("m").alias("low")), F.struct(F.col("low").alias("node"), F.col("m").alias("low")))).alias("e")
        )
        edges = stored(smaller.select("e.node", "e.low").where("node > low").distinct(), "stars")
        after = _state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select("node", F.col("low").alias("component")).union(roots)
