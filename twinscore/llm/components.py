"""Connected components of a large graph, as joins and grouped minimums.

Each round re-hangs every node on the smallest node it can see, first from the
side of the larger neighbours, then from the side of the smaller ones, until
each component is a star around its smallest node.  The number of rounds grows
with the logarithm of the longest chain.  Rounds are checkpointed to the shared
folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinscore.operators.positions import checkpoint_shared


def _signature(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """From undirected links (u, v): every linked ``node`` with its component's smallest node, ``root``.

    Links of a node to itself and links with a null end are ignored.
    """
    pairs = checkpoint_shared(links.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                              .distinct())
    before = _signature(pairs)
    while before[0]:
        both = pairs.union(pairs.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        up = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = up.groupBy("u").agg(F.min("v").alias("m"))
        down = (up.join(least, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                .union(least).distinct())
        pairs = checkpoint_shared(down)
        after = _signature(pairs)
        if after == before:
            break
        before = after
    return (pairs.select(F.col("u").alias("node"), F.col("v").alias("root"))
            .union(pairs.select("v", "v").distinct()))
