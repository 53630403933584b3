"""Conforming the two feeds and transaction-level overlap, on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from twinscore.operators import hub as H
from twinscore.operators import two_table as W
from twinscore.sources import schemas

UTC = dt.timezone.utc


def _frames(spark):
    th = spark.createDataFrame([("RETAIL ONLINE", 900, 800), ("DEFAULT", 500, 500)], schemas.SEGMENT_THRESHOLDS)
    live = spark.createDataFrame([
        ("t1", 0.95, 0.85, "0", "1772323903787", "Retail Online "),
        ("t1", 0.95, 0.85, "0", "1772323903787", "Retail Online "),
        ("t2", 0.60, 0.60, "yes", "2026-03-01 10:00:00", "Branch"),
        ("t3", float("nan"), 0.99, None, "junk", None),
        ("t4", 0.10, 0.10, "1.0", "2026-03-02T11:00:00Z", "retail online"),
    ], schemas.LIVE_SCORES)
    cand = spark.createDataFrame([
        ("t1", 0.95, 0.85, "N", "1772323903787", "RETAIL ONLINE"),
        ("t2", 0.40, 0.60, "true", "2026-03-01 10:00:00", "Branch"),
        ("t5", 0.99, 0.99, "Y", "2026-03-03 12:00:00", "Retail Online"),
    ], schemas.CANDIDATE_SCORES)
    tags = spark.createDataFrame([
        ("t1", "0", dt.datetime(2026, 3, 5, tzinfo=UTC)),
        ("t1", "1", dt.datetime(2026, 3, 9, tzinfo=UTC)),
        ("t1", None, dt.datetime(2026, 3, 20, tzinfo=UTC)),
        ("t4", "0", dt.datetime(2026, 3, 9, tzinfo=UTC)),
        ("t4", "Y", dt.datetime(2026, 3, 9, tzinfo=UTC)),
        ("t2", "false", dt.datetime(2026, 3, 9, tzinfo=UTC)),
    ], schemas.FRAUD_TAGS)
    return th, live, cand, tags


def test_conform_rules(spark):
    th, live, cand, tags = _frames(spark)
    rows = H.conform_side_tables(live, th, candidate=cand, tags=tags).collect()
    by = {(r["side"], r["lifecycle_id"]): r for r in rows}
    assert len(rows) == 8
    assert by[("B", "t1")]["fraud"] is True  # latest labelled tag wins; the null-label tag is ignored
    assert by[("B", "t4")]["fraud"] is True  # tie on the latest time: true when any is truthy
    assert by[("B", "t2")]["fraud"] is False  # tag overrides the feed's own label
    assert by[("A", "t2")]["fraud"] is True and by[("A", "t1")]["fraud"] is False
    assert by[("B", "t1")]["segment"] == "RETAIL ONLINE" and by[("B", "t1")]["alert"] is True
    assert by[("B", "t2")]["segment"] == "OTHER" and by[("B", "t2")]["alert"] is True  # DEFAULT 500/500
    assert by[("A", "t2")]["alert"] is False
    assert by[("B", "t3")]["raw_x1000"] is None and by[("B", "t3")]["alert"] is False
    assert by[("B", "t3")]["event_ts"] is None


def test_live_feed_required(spark):
    th, _, cand, _ = _frames(spark)
    with pytest.raises(ValueError):
        H.conform_side_tables(None, th, candidate=cand)


def test_overlap_by_transaction(spark):
    th, live, cand, tags = _frames(spark)
    conformed = H.conform_side_tables(live, th, candidate=cand, tags=tags)
    got = {r["segment"]: r.asDict() for r in W.two_table_overlap(conformed).collect()}
    assert got["RETAIL ONLINE"]["both_txns"] == 1 and got["RETAIL ONLINE"]["a_only_txns"] == 1
    assert got["OTHER"]["b_only_txns"] == 1 and got["OTHER"]["a_txns"] == 0
    for r in got.values():
        assert r["a_txns"] == r["both_txns"] + r["a_only_txns"]
        assert r["b_txns"] == r["both_txns"] + r["b_only_txns"]
    fraud = {r["segment"]: r.asDict() for r in W.two_table_fraud_overlap(conformed).collect()}
    assert fraud["RETAIL ONLINE"] == {"segment": "RETAIL ONLINE", "both_txns": 0, "a_only_txns": 1,
                                      "b_only_txns": 1}
    hours = {r["hour_utc"]: r.asDict() for r in W.overlap_by_hour(conformed).collect()}
    assert hours[0]["both_txns"] == 1 and hours[12]["a_only_txns"] == 1 and hours[10]["b_only_txns"] == 1
