"""Event times from text: only the two stated forms, in any session zone; thresholds that name a segment twice."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from twinscore.functions import columns as C
from twinscore.operators import hub as H
from twinscore.operators import parity as P
from twinscore.sources.schemas import SCORED_EVENTS
from twinscore.sources.tables import path_exists

READ = {
    "1772323200000": 1772323200,
    "2026-03-01 00:00:00": 1772323200,
    "2026-03-01T00:00:00.500Z": 1772323200,
}
UNREADABLE = ["99999999999999999", "99999999999999999999999", "12:30:00", "2026-03-01", "2026-03", "", "junk",
              "2026-03-01 00:00:00+05:00", "2026-03-01 00:00:00 Europe/Paris", "2026-02-30 00:00:00", None]


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(spark, request):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_local_hour_has_daylight_saving(spark, zone):
    row = spark.range(1).select(C.local_hour(C.event_time(F.lit("2026-06-01 23:30:00"))).alias("h")).first()
    assert row["h"] == 0


@pytest.mark.parametrize("segment", ["RETAIL ONLINE", "DEFAULT"])
def test_repeated_threshold_rows_are_an_error(spark, segment):
    twice = spark.createDataFrame([(segment, 1, 1), (segment, 2, 2)], "segment string, th_raw_x1000 int, th_mt_x1000 int")
    with pytest.raises(Exception, match="more than one"):
        if segment == "DEFAULT":
            H.default_thresholds(twice)
        else:
            H.build_alert_hub(spark.createDataFrame([], SCORED_EVENTS), twice).collect()


def test_counts_over_no_rows_are_zero(spark):
    none = H.build_alert_hub(spark.createDataFrame([], SCORED_EVENTS), spark.createDataFrame(
        [("RETAIL ONLINE", 1, 1)], "segment string, th_raw_x1000 int, th_mt_x1000 int"), extra=P.PARITY_SOURCE_COLUMNS)
    for report in (P.parity_overall_all_rows, P.parity_overall_exact_rounded, P.parity_overall_whole,
                   P.parity_overall_tolerance, P.parity_overall_nonzero, P.parity_zero_sanity, P.null_audit,
                   P.diff_histogram, P.parity_in_window):
        df = report(none)
        counts = [c for c, t in df.dtypes if t == "bigint"]
        for row in df.collect():
            assert all(row[c] is not None for c in counts), (report.__name__, row)


def test_hot_customers_against_the_rest(spark):
    rows = [("hot", 1.0, 1.0)] * 5 + [("hot", 1.0, None)] + [(None, 2.0, 3.0)] * 2 + [("c", 2.0, 2.0)]
    events = spark.createDataFrame([(c, a, b, a, b) for c, a, b in rows],
                                   "customer_id string, a_raw_x1000 double, b_raw_x1000 double, a_mt_x1000 double, b_mt_x1000 double")
    got = {(r["customer_id"], r["score_type"]): tuple(r)[2:] for r in P.parity_by_customer_hot(events, 0.5).collect()}
    assert got[("hot", "raw")] == (6, 6 / 9, 5, 5, 100.0)
    assert got[(None, "mt")][0] == 3 and got[(None, "mt")][2:4] == (3, 1) and len(got) == 4


def test_file_scheme_paths_exist(tmp_path, spark):
    assert path_exists(spark, f"file:{tmp_path}") and not path_exists(spark, f"file:{tmp_path}/none")
