"""Running summaries of a stream against the same summaries of all its events at once."""

from __future__ import annotations

from collections import Counter

import pytest

from twinscore.operators.hub import build_alert_hub
from twinscore.operators.overlap import hourly_distribution
from twinscore.sources.schemas import SCORED_EVENTS
from twinscore.streaming import hub_stream as S


def _events(spark, rows):
    """Events of (id, time, channel, score of both sides); the other columns are null."""
    names = ["lifecycle_id", "event_received_at", "customer_portfolio_channel", "a_raw_x1000", "b_raw_x1000"]
    return spark.createDataFrame([tuple(dict(zip(names, r)).get(f.name) for f in SCORED_EVENTS) for r in rows], SCORED_EVENTS)


@pytest.mark.parametrize("start, view, summary", [
    (S.start_hourly_distribution_stream, S.LIVE_HOURS, hourly_distribution),
    (S.start_parity_by_segment_stream, S.LIVE_PARITY, S.parity_by_segment_exact),
])
def test_summary_of_few_keys_has_one_state_partition(spark, tmp_path, start, view, summary):
    thresholds = spark.createDataFrame([("RETAIL", 900, 900), ("DEFAULT", 950, 950)],
                                       "segment string, th_raw_x1000 int, th_mt_x1000 int")
    first = _events(spark, [("a", "2024-05-01 10:00:00", " retail", 950.0, 950.0), ("a", "2024-05-01 10:00:00", " retail", 950.0, 950.0),
                            ("b", "2024-05-01 11:00:00", "Retail", 950.0, None), (None, None, None, None, None)])
    late = _events(spark, [("c", "2024-05-01 10:30:00", "RETAIL", 100.0, 950.0), ("d", "no time", "", 950.0, 950.0)])
    before = spark.conf.get(S.SHUFFLE_PARTITIONS)
    landing = str(tmp_path / "landing")
    for part in (first, late, late.limit(0)):  # the stream stops after each and resumes
        part.write.mode("append").parquet(landing)
        query = start(S.events_stream(spark, landing), thresholds, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
        query.awaitTermination()
        assert all(x["numShufflePartitions"] == 1 for p in query.recentProgress for x in p["stateOperators"])
    assert spark.conf.get(S.SHUFFLE_PARTITIONS) == before
    want = summary(build_alert_hub(first.union(late), thresholds))
    assert Counter(spark.table(view).collect()) == Counter(want.collect())


def test_state_partitions_grow_with_the_keys(spark):
    def of(segments, keys_per_segment):
        return S._state_partitions(spark.range(segments), keys_per_segment)

    most = int(spark.conf.get(S.SHUFFLE_PARTITIONS))
    assert [of(3, 25), of(99, 25), of(10_000, 25), of(S.MAX_BROADCAST_ROWS, 0)] == [1, 3, most, most]
