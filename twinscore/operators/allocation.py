"""Fair-share allocation of pool units to claimants, as table jobs.

The dominant share of a claimant in its pool is the greater of cpu/total_cpu
and mem/total_mem (a part is 0 when that capacity is 0).

Fair allocation hands out each pool's n units one at a time to the eligible
claimant (units < max_units) with the lowest share rounded to 12 decimals, ties
by name.  Because a claimant's share never decreases as it receives units,
that greedy sequence is the merge of the claimants' share sequences: expand
each claimant into one candidate item per unit it could take (k = 0 ..
min(max_units, n) - 1, keyed by its share with k units), sort all items by
(pool, share, name, k), and the first n items of each pool are the units given,
in order.  Round-robin allocation is the same with the key (pool, round k,
name).  The sort is a distributed global sort with positions, so a pool holding
a third of all claimants is split across many tasks like any other range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinscore.operators.positions import with_global_position
from twinscore.operators.small import broadcast_if_small

SHARE_DECIMALS = 12


def share(cpu: Column, mem: Column, total_cpu: Column, total_mem: Column) -> Column:
    """Dominant share: greater of cpu/total_cpu and mem/total_mem, a part 0 when its capacity is 0."""
    cpu_part = F.when(total_cpu == 0, F.lit(0.0)).otherwise(cpu / total_cpu)
    mem_part = F.when(total_mem == 0, F.lit(0.0)).otherwise(mem / total_mem)
    return F.greatest(cpu_part, mem_part)


def claimants_in_pools(pools: DataFrame, claimants: DataFrame) -> DataFrame:
    """Claimants (one row per pool and name) with their pool's capacity; unknown pools left out."""
    distinct = claimants.dropDuplicates(["pool", "name"])
    return distinct.join(broadcast_if_small(pools), "pool", "inner")


def dominant_share(pools: DataFrame, claimants: DataFrame) -> DataFrame:
    """Each claimant's cpu share, mem share and dominant share of its pool."""
    c = claimants_in_pools(pools, claimants)
    cpu_share = F.when(F.col("total_cpu") == 0, F.lit(0.0)).otherwise(F.col("cpu") / F.col("total_cpu"))
    mem_share = F.when(F.col("total_mem") == 0, F.lit(0.0)).otherwise(F.col("mem") / F.col("total_mem"))
    return c.select("pool", "name", cpu_share.alias("cpu_share"), mem_share.alias("mem_share"),
                    F.greatest(cpu_share, mem_share).alias("dominant"))


def _share_after(units: Column) -> Column:
    return share(F.col("cpu") + units * F.col("unit_cpu"), F.col("mem") + units * F.col("unit_mem"),
                 F.col("total_cpu"), F.col("total_mem"))


def _candidates(c: DataFrame) -> DataFrame:
    limit = F.least(F.col("max_units"), F.col("n"))
    return (c.filter(limit > 0)
            .withColumn("k", F.explode(F.sequence(F.lit(0), limit - F.lit(1)))))


def _given(c: DataFrame, order: list[Column]) -> DataFrame:
    """Candidate items numbered within their pool in ``order``; the first n per pool are given."""
    items = _candidates(c).select("pool", "name", "k", "n", *[o.alias(f"_o{i}") for i, o in enumerate(order)])
    keys = [F.col("pool").asc()] + [F.col(f"_o{i}").asc() for i in range(len(order))] \
        + [F.col("name").asc(), F.col("k").asc()]
    ranked = with_global_position(items, keys, "_pos", tie_break=False)
    first = ranked.groupBy("pool").agg(F.min("_pos").alias("_first"))
    step = F.col("_pos") - F.col("_first") + F.lit(1)
    return (ranked.join(broadcast_if_small(first), "pool")
            .withColumn("step", step.cast("int"))
            .filter(F.col("step") <= F.col("n"))
            .select("pool", "name", "k", "step"))


def _final(c: DataFrame, given: DataFrame) -> DataFrame:
    units = given.groupBy("pool", "name").agg(F.count(F.lit(1)).cast("int").alias("units"))
    out = c.join(units, ["pool", "name"], "left").withColumn("units", F.coalesce(F.col("units"), F.lit(0)))
    u = F.col("units")
    return out.select("pool", "name", "units",
                      (F.col("cpu") + u * F.col("unit_cpu")).alias("final_cpu"),
                      (F.col("mem") + u * F.col("unit_mem")).alias("final_mem"),
                      _share_after(u).alias("final_share"))


def fair_units(c: DataFrame) -> DataFrame:
    """The fair-allocation units given: one row per (pool, name, k) with its step number."""
    return _given(c, [F.round(_share_after(F.col("k")), SHARE_DECIMALS)])


def fair_allocate(pools: DataFrame, claimants: DataFrame) -> DataFrame:
    """Units, final cpu/mem and final share per claimant under fair (lowest-share-first) allocation."""
    c = claimants_in_pools(pools, claimants)
    return _final(c, fair_units(c))


def rotate_allocate(pools: DataFrame, claimants: DataFrame) -> DataFrame:
    """Units, final cpu/mem and final share per claimant under round-robin allocation in name order."""
    c = claimants_in_pools(pools, claimants)
    return _final(c, _given(c, [F.col("k")]))


def allocation_summary(fair: DataFrame, rotate: DataFrame) -> DataFrame:
    """Fair vs round-robin per claimant: units, final shares and their differences."""
    f = fair.select("pool", "name", F.col("units").alias("fair_units"), F.col("final_share").alias("fair_share"))
    r = rotate.select("pool", "name", F.col("units").alias("rotate_units"),
                      F.col("final_share").alias("rotate_share"))
    j = f.join(r, ["pool", "name"], "inner")
    return j.select("pool", "name", "fair_units", "rotate_units",
                    (F.col("fair_units") - F.col("rotate_units")).cast("int").alias("unit_diff"),
                    "fair_share", "rotate_share",
                    (F.col("fair_share") - F.col("rotate_share")).alias("share_diff"))


def share_timeline(pools: DataFrame, claimants: DataFrame) -> DataFrame:
    """Every claimant's share after each step 0..G of fair allocation (G = units given in the pool).

    Each claimant carries the sorted steps at which it received units (at most
    min(max_units, n) of them); its unit count after step s is the number of
    those steps <= s, so the timeline is one explode per claimant, no join of
    steps against claimants.
    """
    c = claimants_in_pools(pools, claimants)
    given = fair_units(c)
    steps = given.groupBy("pool", "name").agg(F.array_sort(F.collect_list("step")).alias("_steps"))
    per_pool = given.groupBy("pool").agg(F.count(F.lit(1)).cast("int").alias("_g"))
    rows = (c.join(steps, ["pool", "name"], "left")
            .join(per_pool, "pool", "left")
            .withColumn("_steps", F.coalesce(F.col("_steps"), F.array().cast("array<int>")))
            .withColumn("_g", F.coalesce(F.col("_g"), F.lit(0)))
            .withColumn("step", F.explode(F.sequence(F.lit(0), F.col("_g")))))
    held = F.size(F.filter(F.col("_steps"), lambda s: s <= F.col("step")))
    return rows.select("pool", F.col("step").cast("int"), "name",
                       _share_after(held).alias("share"),
                       F.array_contains(F.col("_steps"), F.col("step")).alias("receiver"))
