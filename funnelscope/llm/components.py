"""Connected components of a link table, by alternating star contraction.

Each pass hangs the neighbours of every node under the smallest id it sees,
first the larger neighbours, then the smaller ones.  The number of passes grows
with the logarithm of the longest chain.  Minima are taken by a partial
aggregate before any shuffle, and the joins are plain equi-joins, whose hot
keys adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.sources.store import shared_root


def _hang_under_minimum(pairs: DataFrame) -> DataFrame:
    """pairs (node, other) with, per node, the smallest of itself and its others."""
    low = pairs.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
    return pairs.join(low, "node")


def _links(df: DataFrame) -> DataFrame:
    return df.where("node <> other").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, component): each linked node with the smallest node it can reach.

    links has two long columns, node and other.  Rows with a null or with both
    ends equal link nothing, repeated rows count once, and nodes without a link
    are absent from the result.
    """
    shared_root(links.sparkSession)  # makes sure that a checkpoint folder is set
    now = _links(links.select(F.greatest("node", "other").alias("node"),
                              F.least("node", "other").alias("other"))
                 .where("node is not null and other is not null")).checkpoint()
    state = None
    while True:
        both = now.union(now.select("other", "node"))
        large = _hang_under_minimum(both).where("other > node").select(
            F.col("other").alias("node"), F.col("low").alias("other"))
        small = _hang_under_minimum(_links(large))
        now = _links(small.select(
            F.explode(F.array(F.struct(F.col("node"), F.col("low").alias("other")),
                              F.struct(F.col("other").alias("node"), F.col("low").alias("other"))))
            .alias("link")).select("link.*")).checkpoint()
        seen = tuple(now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)")))
                     .first())
        if seen == state:
            break
        state = seen
    roots = now.select(F.col("other").alias("node")).distinct()
    return now.select("node", F.col("other").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))
