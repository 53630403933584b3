"""The parity run's tables against plain Python, on rows made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from twinscore.operators import mismatch as N

START = datetime(2026, 3, 1, tzinfo=timezone.utc)
NAN, INF = float("nan"), float("inf")
SCORES = [(1.5, 2.0, 3.0, 3.4), (1.4, 2.0, 500.0, 3.0), (None, 2.0, 7.0, 7.0), (NAN, 1.0, INF, 1.0), (9.0, 30.0, 1.0, 1.0)]


def rows(spark):
    data = [(f"t{i}", "S", START + timedelta(hours=i), *s) for i, s in enumerate(SCORES)] + [("late", "S", None, *SCORES[0])]
    hub = spark.createDataFrame(data, "lifecycle_id string, segment string, event_ts timestamp, a_raw double, b_raw double, "
                                      "a_mt double, b_mt double")
    return N.rounded_scores(hub, START, START + timedelta(hours=5))


def test_tables_of_the_run(spark):
    frame = rows(spark)
    got = {r["lifecycle_id"]: (r["raw_gap"], r["mt_gap"]) for r in frame.collect()}
    assert got == {"t0": (0, 0), "t1": (1, 497), "t2": (None, 0), "t3": (None, None), "t4": (21, 0)}
    assert {(r["score_type"], r["from_gap"]): r["rows"] for r in N.gap_histogram(frame).collect()} == {
        ("raw", -1): 1, ("raw", 0): 1, ("raw", 20): 1, ("mt", -1): 3, ("mt", 490): 1}
    assert {tuple(r) for r in N.incomparable_rows(frame).collect()} == {("raw", 5, 2, 1, 0), ("mt", 5, 1, 0, 0)}
    assert [r["lifecycle_id"] for r in N.matching_examples(frame).collect()] == ["t0"]
    assert [r["lifecycle_id"] for r in N.largest_gaps(frame, "raw_gap").collect()] == ["t4", "t1"]


def test_overall_rows_of_an_empty_period(spark):
    found = N.agreement_by_section(rows(spark).limit(0)).collect()
    assert sorted(tuple(r) for r in found) == [("OVERALL", "ALL", t, 0, 0, 0, None, None) for t in ("mt", "raw")]
