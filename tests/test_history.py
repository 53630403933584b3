"""Medians of growing history against a plain loop, on runs made up for the tests."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest

from twinscore.operators import history as H


@pytest.mark.parametrize("spread", [0, 3, 10**12])
def test_medians_of_earlier_days(spark, spread):
    r = random.Random(spread)
    # Class "hot" holds most rows; a null is a class of its own.
    rows = [(r.choice(["hot"] * 8 + ["b", None]), r.randrange(12), r.choice([None, *[r.randint(-spread, spread)] * 9]))
            for _ in range(1500)]
    frame = spark.createDataFrame(rows, "c string, day int, value long").selectExpr("struct(c) as class", "day", "value")
    wanted = spark.range(1, 20).selectExpr("int(id) as day", "explode(array('hot', 'b', null, 'new')) as c") \
        .selectExpr("struct(c) as class", "day")
    got = {(r["class"]["c"], r["day"]): r["median"] for r in H.medians_before(frame, wanted.union(wanted)).collect()}
    want = {}
    for c in ["hot", "b", None, "new"]:
        for day in range(1, 20):
            seen = sorted(v for k, d, v in rows if k == c and d < day and v is not None)
            if seen:
                want[c, day] = seen[(len(seen) - 1) // 2]
    assert got == want


def test_forecasts_know_only_earlier_days(spark):
    start = datetime(2026, 3, 1, 23, tzinfo=timezone.utc)

    def run(day, minutes, status="succeeded", kind="etl"):
        return kind, None, start + timedelta(days=day), start + timedelta(days=day, minutes=minutes), status
    runs = [run(0, 40), run(0, 60), run(1, 30), run(1, 50), run(2, 29), run(2, 10, "failed"), run(0, 59, kind="scan")]
    frame = spark.createDataFrame(runs, "job_type string, resource_hint string, started_at timestamp, ended_at timestamp, "
                                        "status string")
    got = {r["job_type"]: tuple(r)[1:] for r in H.eta_accuracy(frame).collect()}
    # The run of 60 minutes ends at midnight, so it is not yet known on the next day.  Forecasts: 40, 40, 40.
    assert got == {"etl": (5, 3, 2, 2 / 3, False), "scan": (1, 0, 0, None, None), "__OVERALL__": (6, 3, 2, 2 / 3, False)}
    assert [tuple(r) for r in H.eta_accuracy(frame.limit(0)).collect()] == [("__OVERALL__", 0, 0, 0, None, None)]
