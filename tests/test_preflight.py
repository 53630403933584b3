"""The preflight report: exact figures from footers and file listings, and no column read."""

from __future__ import annotations

import os
from datetime import date, timedelta

from pyspark.sql import functions as F

from twinscore.sources.preflight import PlannedRead, preflight_report, stored_partitions


def test_report_of_planned_reads(spark, tmp_path):
    path, day = f"{tmp_path}/rows", date(2026, 4, 1)
    rows = spark.range(1000).select("id", F.date_add(F.lit(day), (F.col("id") % 7).cast("int")).alias("d"))
    rows.repartition(3).write.partitionBy("d").parquet(path)
    reads = [PlannedRead("all", path), PlannedRead("two", path, day + timedelta(1), day + timedelta(2)),
             PlannedRead("late", path, first=day + timedelta(6)), PlannedRead("reversed", path, day + timedelta(2), day),
             PlannedRead("absent", f"{tmp_path}/absent")]
    got = {r["read"]: tuple(r)[1:] for r in preflight_report(spark, reads, rows.schema, "d").collect()}

    def size(*days):
        folders = [f"{path}/d={day + timedelta(n)}" for n in days]
        return sum(os.path.getsize(f"{f}/{x}") for f in folders for x in os.listdir(f) if x.endswith(".parquet")
                   and not x.startswith("."))
    assert got["all"] == (True, True, True, True, 7, 1000, size(*range(7)), day, day + timedelta(6))
    assert got["two"] == (True, True, True, False, 2, 286, size(1, 2), day + timedelta(1), day + timedelta(2))
    assert got["late"][3:6] == (False, 1, 142)
    assert got["reversed"] == (True, True, False, False, 0, 0, 0, None, None)
    assert got["absent"] == (False, False, False, True, 0, 0, 0, None, None)
    other = preflight_report(spark, reads[:1], spark.range(1).schema, "d").first()
    assert other["path_ok"] and not other["schema_ok"]
    plan = stored_partitions(spark, reads[1], "d")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<>" in plan and "PartitionFilters: [isnotnull(d" in plan
