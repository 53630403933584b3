"""Global positions and exact quantiles against sorting in Python."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from twinscore.operators.positions import exact_quantiles, with_global_position


def test_positions_are_total_and_follow_order(spark):
    df = spark.createDataFrame([(i % 3, float(i)) for i in range(50)], "g int, x double")
    rows = with_global_position(df, [F.col("g").asc(), F.col("x").desc()], "pos").collect()
    got = [(r["g"], r["x"]) for r in sorted(rows, key=lambda r: r["pos"])]
    assert got == sorted(((i % 3, float(i)) for i in range(50)), key=lambda t: (t[0], -t[1]))


def _ceil_rank(vals, p):
    s = sorted(vals)
    return s[max(1, math.ceil(p * len(s))) - 1]


def _interpolated(vals, p):
    s = sorted(vals)
    at = p * (len(s) - 1)
    lo = math.floor(at)
    hi = min(lo + 1, len(s) - 1)
    return s[lo] + (s[hi] - s[lo]) * (at - lo)


def test_exact_quantiles_match_python(spark):
    rng = random.Random(11)
    rows = [(g, float(rng.randint(-50, 50)) if rng.random() > 0.1 else None)
            for g in ["a", "b", None] for _ in range(rng.randint(1, 80))]
    rows.append(("only-null", None))
    df = spark.createDataFrame(rows, "g string, v double")
    fr = {"p10": 1 / 11, "p50": 5 / 11, "p90": 9 / 11}
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", fr).collect()}
    interp = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", {"q25": 0.25, "q75": 0.75},
                                                 interpolate=True).collect()}
    assert "only-null" not in got
    for g in ["a", "b", None]:
        vals = [v for k, v in rows if k == g and v is not None]
        for name, p in fr.items():
            assert got[g][name] == _ceil_rank(vals, p)
        assert math.isclose(interp[g]["q25"], _interpolated(vals, 0.25), abs_tol=1e-9)
        assert math.isclose(interp[g]["q75"], _interpolated(vals, 0.75), abs_tol=1e-9)


def test_ranks_are_exact_when_p_times_n_is_whole(spark):
    from fractions import Fraction

    from twinscore.operators.positions import approx_fractions
    df = spark.range(1, 78).select(F.lit("g").alias("g"), F.col("id").cast("double").alias("v"))
    exact = exact_quantiles(df, ["g"], "v", {"p90": Fraction(9, 11)}).collect()[0]["p90"]
    approx = df.agg(F.percentile_approx("v", approx_fractions([Fraction(9, 11)]), 10_000)).collect()[0][0]
    assert exact == 63.0 and approx == [63.0]
