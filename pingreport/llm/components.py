"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingreport.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (columns ``a`` and ``b``) can reach, as ``node`` and ``component``.

    Links are turned towards smaller neighbours, from both ends in turn, until
    every node points at its component's smallest: the star contraction of
    Kiveris et al., which takes a number of passes that grows with the logarithm of the nodes.
    Each pass is written to the shared folder, so it is not computed again.
    Nodes that only link to themselves are left out.
    """
    now, before = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), None
    while True:
        now = stored(now.distinct(), "components")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = now.union(now.select("b", "a").toDF("a", "b"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        turned = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = turned.groupBy("a").agg(F.min("b").alias("m"))
        now = turned.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.toDF("a", "b")).where("a <> b")
