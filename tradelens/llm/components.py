"""Connected components of a link table, by repeated grouping and joining."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Give every end of a link the smallest node that links lead to.

    ``links`` has columns ``a`` and ``b`` of one orderable type; the result has
    ``node`` and ``root``, one row for each node other than a root.  Each round
    hangs the neighbours of a node on its smallest neighbour, first those above
    the node and then those below it, until only stars remain (the number of
    rounds grows with the logarithm of the longest chain).  Nulls and links of
    a node to itself are ignored.
    """
    pairs = stored(_downward(links.select("a", "b")), "components")
    state = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        above = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        above = _downward(above)
        lowest = above.groupBy("a").agg(F.min("b").alias("low"))
        below = above.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = stored(_downward(below.unionByName(lowest.select("a", F.col("low").alias("b")))), "components")
        now = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def _downward(pairs: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
