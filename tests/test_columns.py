"""Column expressions on small rows, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from twinscore.functions import columns as C


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_event_time_forms(spark):
    got = _one(spark, C.event_time, ["1772323903787", "2026-03-01T01:35:57.433Z", "2026-03-01 05:32:03.124",
                                     "2026-03-01 05:32:03", "0000-00-00 00:00:00", "", None, "null", "17x2"])
    assert got[:4] == [dt.datetime(2026, 3, 1, 0, 11, 43, 787000), dt.datetime(2026, 3, 1, 1, 35, 57, 433000),
                       dt.datetime(2026, 3, 1, 5, 32, 3, 124000), dt.datetime(2026, 3, 1, 5, 32, 3)]
    assert got[4:] == [None] * 5


def test_local_hour_crosses_daylight_saving(spark):
    got = _one(spark, lambda c: C.local_hour(C.event_time(c)),
               ["2026-03-29 00:30:00", "2026-03-29 01:30:00", "2026-10-25 00:30:00", "2026-10-25 01:30:00"])
    assert got == [0, 2, 1, 1]


def test_truthy_labels(spark):
    got = _one(spark, C.truthy, ["1", "true", "True", " Y ", "yes", "t", "1.0", "0", "false", "N", "no", "0.0",
                                 None, "2"])
    assert got == [True] * 7 + [False] * 7


def test_amount_text(spark):
    got = _one(spark, C.amount, ["123.45", "  10.00 ", "-1.17", "1,946.11", "N/A", "", None, "4181000.00",
                                 "12.345", "7"])
    assert got == [Decimal("123.45"), Decimal("10.00"), Decimal("-1.17"), None, None, None, None,
                   Decimal("4181000.00"), None, Decimal("7.00")]


def test_whole_and_bucket_examples(spark):
    df = spark.createDataFrame([(555.5, 556.0), (777.49, 777.51), (777.7, 777.1), (555.9, 556.2), (-2.5, -3.0)],
                               "a double, b double")
    rows = df.select((C.whole("a") == C.whole("b")).alias("w"), (C.bucket("a") == C.bucket("b")).alias("k")) \
        .collect()
    assert [r["w"] for r in rows] == [True, False, False, True, True]
    assert [r["k"] for r in rows] == [False, True, True, False, False]


def test_strict_greatest_keeps_null(spark):
    df = spark.createDataFrame([(1.0, None), (1.0, 2.0), (None, None)], "a double, b double")
    got = [r[0] for r in df.select(C.strict_greatest(F.col("a"), F.col("b"))).collect()]
    assert got == [None, 2.0, None]
