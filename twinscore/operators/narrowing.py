"""Exact medians by counting passes, without a sort.

A pass cuts the range in which a group's median must lie into slices and counts
the values in each.  The slice that holds the wanted rank becomes the next range,
until it has one value left.  A pass is one aggregation, of which a few rows per
group come back, so the number of groups has to be small; their sizes don't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Slices of a range, besides its two ends.
SLICES = 254


def medians_by_counting(counts: DataFrame) -> DataFrame:
    """``key`` and ``median`` of groups given as ``key``, ``value`` (double, not NaN) and ``n``, how often it occurs.

    The median of an even number of values is the mean of the middle two.
    """
    spark = counts.sparkSession
    ends = [F.sum("n").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi")]
    sizes = {r["key"]: r for r in counts.groupBy("key").agg(*ends).collect()}
    ranges = {(k, rank): (r["lo"], r["hi"], rank) for k, r in sizes.items() for rank in {(r["n"] - 1) // 2, r["n"] // 2}}
    found = {}
    while ranges:
        found |= {at: lo for at, (lo, hi, _) in ranges.items() if lo == hi}
        ranges = {at: x for at, x in ranges.items() if at not in found}
        if not ranges:
            break
        asked = spark.createDataFrame([(*at, *x) for at, x in ranges.items()],
                                      f"key {dict(counts.dtypes)['key']}, rank long, lo double, hi double, left long")
        value, lo, hi = F.col("value"), F.col("lo"), F.col("hi")
        inner = F.least(F.floor((value - lo) / (hi - lo) * SLICES), F.lit(SLICES - 1)) + 1
        part = F.when(value == lo, 0).when(value == hi, SLICES + 1).otherwise(inner)
        slices = (counts.join(F.broadcast(asked), "key").filter(value.between(lo, hi))
                  .groupBy("key", "rank", part.alias("part")).agg(*ends).collect())
        narrowed = {}
        for r in sorted(slices, key=lambda r: r["part"]):
            at = r["key"], r["rank"]
            left = narrowed.get(at, ranges[at])[2]
            if at not in narrowed or narrowed[at][0] is None:  # not yet reached the rank
                narrowed[at] = (r["lo"], r["hi"], left) if left < r["n"] else (None, None, left - r["n"])
        ranges = narrowed
    middles = [(k, (found[k, (r["n"] - 1) // 2] + found[k, r["n"] // 2]) / 2) for k, r in sizes.items()]
    return spark.createDataFrame(middles, f"key {dict(counts.dtypes)['key']}, median double")
