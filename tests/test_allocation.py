"""Fair and round-robin allocation against a plain step-by-step loop."""

from __future__ import annotations

import random

import pytest

from twinscore.operators import allocation as A

POOL_COLS = "pool string, total_cpu double, total_mem double, unit_cpu double, unit_mem double, n int"
CLAIM_COLS = "pool string, name string, cpu double, mem double, max_units int"


def _share(cpu, mem, tc, tm):
    return max(0.0 if tc == 0 else cpu / tc, 0.0 if tm == 0 else mem / tm)


def loop_fair(pool, claimants):
    """Step-by-step loop: give each unit to the eligible claimant with the lowest share, ties by name."""
    _, tc, tm, uc, um, n = pool
    state = {c[1]: [c[2], c[3], 0, c[4]] for c in claimants}
    steps = []
    for _ in range(n):
        eligible = [(round(_share(s[0], s[1], tc, tm), 12), name) for name, s in state.items() if s[2] < s[3]]
        if not eligible:
            break
        _, who = min(eligible)
        s = state[who]
        s[0] += uc
        s[1] += um
        s[2] += 1
        steps.append(who)
    return {name: s[2] for name, s in state.items()}, steps


def loop_rotate(pool, claimants):
    """Step-by-step loop: claimants in name order take turns, skipping those at their ceiling."""
    n = pool[5]
    units = {c[1]: 0 for c in claimants}
    ceiling = {c[1]: c[4] for c in claimants}
    order = sorted(units)
    given = 0
    while given < n and any(units[x] < ceiling[x] for x in order):
        for name in order:
            if given >= n:
                break
            if units[name] < ceiling[name]:
                units[name] += 1
                given += 1
    return units


def test_golden_pool(spark):
    pools = spark.createDataFrame([("p", 200.0, 800.0, 2.0, 16.0, 15)], POOL_COLS)
    claimants = spark.createDataFrame(
        [("p", "t1", 60.0, 120.0, 30), ("p", "t2", 40.0, 400.0, 30), ("p", "t3", 20.0, 40.0, 30)], CLAIM_COLS)
    got = {r["name"]: r["units"] for r in A.fair_allocate(pools, claimants).collect()}
    assert got == {"t1": 2, "t2": 0, "t3": 13}


def _random_case(seed):
    rng = random.Random(seed)
    pools, claimants = [], []
    for p in range(4):
        name = f"pool{p}"
        total_mem = 0.0 if p == 3 else float(rng.choice([512, 800, 1024]))
        pools.append((name, float(rng.choice([64, 128, 256])), total_mem,
                      float(rng.choice([1, 2, 4])), float(rng.choice([4, 8, 16])), rng.randint(0, 40)))
        for c in range(rng.randint(1, 7)):
            claimants.append((name, f"team-{rng.randint(0, 99):02d}-{c}", float(rng.choice([0, 5, 10, 20])),
                              float(rng.choice([0, 40, 120, 400])), rng.randint(0, 12)))
    claimants.append(("unknown-pool", "orphan", 1.0, 1.0, 5))
    return pools, claimants


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_fair_and_rotate_match_loops(spark, seed):
    pools, claimants = _random_case(seed)
    pdf = spark.createDataFrame(pools, POOL_COLS)
    cdf = spark.createDataFrame(claimants, CLAIM_COLS)
    fair = {(r["pool"], r["name"]): r["units"] for r in A.fair_allocate(pdf, cdf).collect()}
    rot = {(r["pool"], r["name"]): r["units"] for r in A.rotate_allocate(pdf, cdf).collect()}
    timeline = A.share_timeline(pdf, cdf).collect()
    assert ("unknown-pool", "orphan") not in fair
    for pool in pools:
        mine = [c for c in claimants if c[0] == pool[0]]
        want_fair, steps = loop_fair(pool, mine)
        assert {name: fair[(pool[0], name)] for name in want_fair} == want_fair
        want_rot = loop_rotate(pool, mine)
        assert {name: rot[(pool[0], name)] for name in want_rot} == want_rot
        receivers = sorted((r["step"], r["name"]) for r in timeline if r["pool"] == pool[0] and r["receiver"])
        assert [name for _, name in receivers] == steps
        rows = [r for r in timeline if r["pool"] == pool[0]]
        assert len(rows) == (len(steps) + 1) * len(mine)


def test_dominant_share_zero_capacity(spark):
    pools = spark.createDataFrame([("p", 100.0, 0.0, 1.0, 1.0, 3)], POOL_COLS)
    claimants = spark.createDataFrame([("p", "a", 25.0, 50.0, 2)], CLAIM_COLS)
    row = A.dominant_share(pools, claimants).collect()[0]
    assert (row["cpu_share"], row["mem_share"], row["dominant"]) == (0.25, 0.0, 0.25)
