"""Published versions: retention, readers of the version before, failed publications, and the monthly hub."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from twinscore.plans import queries as Q
from twinscore.sources.versions import VersionedResult


def test_newest_versions_stay_and_readers_are_not_disturbed(spark, tmp_path):
    numbers = VersionedResult(spark, "versioned_numbers", keep=2, folder=str(tmp_path))
    staged = numbers.stage(spark.range(100))
    for n in (1, 2):
        numbers.publish(staged.filter(F.col("id") < n), n)
    reader = spark.table("versioned_numbers")
    numbers.publish(staged.filter("id < 3"), 3)
    assert reader.count() == 2 and spark.table("versioned_numbers").count() == 3
    with pytest.raises(Exception, match="made up"):
        numbers.publish(staged.select(F.raise_error(F.lit("made up for the test")).alias("id")), 4)
    assert spark.table("versioned_numbers").count() == 3 and list(numbers.versions) == [2, 3]
    assert len(os.listdir(tmp_path)) == 3
    numbers.clear_staged()
    assert {os.path.join(tmp_path, x) for x in os.listdir(tmp_path)} == set(numbers.versions.values())
    numbers.publish(spark.range(7), 3)
    assert numbers.read(3).count() == 7 and len(os.listdir(tmp_path)) == 2


def test_monthly_hub(spark, sf_dir):
    rows = sorted(Q.publish_hub_versions(spark, sf_dir).collect())
    hub = Q.hub_rows(spark, sf_dir)
    assert [r["is_current"] for r in rows] == [False, True]
    assert (rows[1]["rows"], rows[1]["a_alerts"]) == (hub.count(), hub.filter("a_alert = 1").count())
    current = spark.table("alert_hub_versions")
    assert current.exceptAll(hub).isEmpty() and hub.exceptAll(current).isEmpty()
