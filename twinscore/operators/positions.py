"""Global positions in a sort order, and exact quantiles built on them.

``with_global_position`` numbers rows 1..n in a total order without an
un-partitioned window: the rows are range-partitioned and sorted by Spark
(``orderBy`` samples the keys to pick balanced ranges), each row is tagged
with its partition id and its index inside the partition, and the per-partition
row counts (one small row per partition) give each partition's starting offset.
A row id taken before the sort is appended to the keys, so the order is total
and a value held by a third of the rows still splits across many ranges.

The sorted, tagged rows are checkpointed to the cluster's shared checkpoint
folder before counting, so counts and positions come from one materialisation
and a lost executor cannot make them disagree.

``exact_quantiles`` finds, per group, the value at rank ceil(p * n) (or the
linear interpolation between neighbouring ranks).  Rows are first reduced to
counts of distinct values; only these are sorted, and running counts tell which
value covers a wanted rank.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinscore.operators.small import broadcast_if_small
from twinscore.session import shared_dir

PART_SHIFT = 33  # monotonically_increasing_id puts the partition id above bit 33

# ceil(p * n) in floating point can land one rank high when p * n is a whole
# number (9/11 * 77 evaluates to 63.000...01).  Sketch-based quantiles get p
# lowered by this much, which moves no rank that is not a whole number.
APPROX_NUDGE = 1e-12


def approx_fractions(fractions) -> list[float]:
    """Fractions for ``percentile_approx`` so that its rank ceil(p * n) is taken exactly."""
    return [max(0.0, float(p) - APPROX_NUDGE) for p in fractions]


def checkpoint_shared(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and continue from that copy."""
    shared_dir(df.sparkSession, "positions")
    return df.checkpoint(eager=True)


def with_global_position(df: DataFrame, order: Sequence[Column], pos_col: str = "pos",
                         tie_break: bool = True) -> DataFrame:
    """``df`` with ``pos_col`` = 1-based position in ``order`` over the whole frame.

    With ``tie_break`` rows equal on ``order`` are ordered by a row id of the
    input (their relative order is arbitrary), which also lets the range
    partitioner split a long run of equal keys.
    """
    keys = list(order)
    if tie_break:
        df = df.withColumn("_rid", F.monotonically_increasing_id())
        keys.append(F.col("_rid").asc())
    tagged = (df.orderBy(*keys)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright(F.col("_mid"), PART_SHIFT)))
    tagged = checkpoint_shared(tagged)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).orderBy("_part").collect()
    offsets, running = [], 0
    for row in counts:  # one per partition
        offsets.append((row["_part"], running))
        running += row["_n"]
    starts = df.sparkSession.createDataFrame(offsets, "_part long, _start long")
    local = F.col("_mid") - F.shiftleft(F.col("_part"), PART_SHIFT)
    return (tagged.join(F.broadcast(starts), "_part")
            .withColumn(pos_col, F.col("_start") + local + F.lit(1))
            .drop("_mid", "_part", "_start", *(["_rid"] if tie_break else [])))


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                    fractions: dict[str, float], interpolate: bool = False) -> DataFrame:
    """Per group, quantiles of the non-null ``value_col`` values, computed exactly.

    Without ``interpolate``: the value of rank ceil(p * n) among the n values
    ascending (rank at least 1).  With ``interpolate``: the value at position
    p * (n - 1) of the 0-based sorted values, linearly interpolated between
    neighbours.  One output row per group having a non-null value; columns
    ``group_cols`` plus one per fraction name.
    """
    groups = list(group_cols)
    counts = (df.select(*groups, F.col(value_col).alias("_v")).filter("_v is not null")
              .groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_k")))
    tagged = checkpoint_shared(
        counts.orderBy(*[F.col(g).asc_nulls_first() for g in groups], F.col("_v").asc())
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), PART_SHIFT)))
    # Values at or before each one, first within its sorted partition and then within its group.
    running = F.sum("_k").over(Window.partitionBy("_part", *groups).orderBy("_mid"))
    sizes = tagged.groupBy("_part", *groups).agg(F.sum("_k").alias("_size"))
    of_group = Window.partitionBy(*groups)
    starts = sizes.select("_part", *groups, F.sum("_size").over(of_group).alias("_n"),
                          (F.sum("_size").over(of_group.orderBy("_part")) - F.col("_size")).alias("_start"))
    same = F.lit(True)
    for c in ["_part", *groups]:
        same = same & F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}"))
    ranked = (tagged.withColumn("_run", running).alias("l").join(broadcast_if_small(starts).alias("r"), same)
              .select(*[F.col(f"l.{g}").alias(g) for g in groups], "_v", "_k", "_n",
                      (F.col("_start") + F.col("_run")).alias("_last")))

    def value_at(position: Column) -> Column:
        """The value at a 0-based position of the group."""
        return F.max(F.when((position < F.col("_last")) & (position >= F.col("_last") - F.col("_k")), F.col("_v")))

    found, out = [], []
    for name, p in fractions.items():
        # Exact rational arithmetic: p = num / den, positions from integer division.
        frac = Fraction(p).limit_denominator(1_000_000)
        num, den = F.lit(frac.numerator).cast("long"), F.lit(frac.denominator).cast("long")
        if interpolate:
            scaled = num * (F.col("_n") - F.lit(1))
            low = F.floor(scaled / den).cast("long")
            found += [value_at(low).alias(f"{name}_lo"),
                      value_at(F.least(low + F.lit(1), F.col("_n") - F.lit(1))).alias(f"{name}_hi"),
                      F.max((scaled - low * den).cast("double") / den.cast("double")).alias(f"{name}_w")]
            lo = F.col(f"{name}_lo")
            out.append((lo + (F.col(f"{name}_hi") - lo) * F.col(f"{name}_w")).alias(name))
        else:
            rank = F.floor((num * F.col("_n") + den - F.lit(1)) / den).cast("long")
            found.append(value_at(F.greatest(rank, F.lit(1).cast("long")) - F.lit(1)).alias(name))
            out.append(F.col(name))
    return ranked.groupBy(*groups).agg(*found).select(*groups, *out)
