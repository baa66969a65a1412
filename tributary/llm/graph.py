"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """node, root for every node of ``edges`` (two columns of one ordered type);
    the root is the smallest node of the component.

    Alternates two steps until nothing changes: every node hangs its larger
    neighbours under its smallest one, then its smaller neighbours. The graph
    never grows, and the rounds needed grow with the logarithm of its size.
    Each round is stored, so a lost executor costs one round at most."""
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node != root").distinct()
    links, before = stored(links, "components"), None
    while True:
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = (both.join(least, "node").where("root > node")
                 .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node")
        links = stored(small.select("node", F.col("least").alias("root"))
                       .union(small.select("root", "least").where("root != least")).distinct(), "components")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            break
        before = now
    roots = links.select(F.col("root").alias("node"), "root").distinct()
    return links.union(roots)
