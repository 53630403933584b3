"""Rows with an entry in another table are found by a bitmap of its keys; groups that hold most rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from twinscore.llm import lookups, simhash, urls


@pytest.mark.parametrize("blocks", [lookups.MAX_BLOCKS, 1])
def test_no_row_with_an_entry_is_missed(spark, monkeypatch, blocks):
    monkeypatch.setattr(lookups, "MAX_BLOCKS", blocks)
    rows = spark.range(20_000).select(F.xxhash64("id").alias("k"), "id").union(spark.sql("select null, -1L"))
    keys = rows.filter("id % 10 = 3").select("k").union(spark.sql("select cast(null as bigint)"))
    some, none = lookups.split_by_keys(rows, "k", keys)
    assert some.columns == none.columns == rows.columns
    assert some.filter("id % 10 = 3").count() == 2000 and some.count() < (2600 if blocks > 1 else 4000)
    assert sorted(r["id"] for r in some.union(none).collect()) == list(range(-1, 20_000))
    some, none = lookups.split_by_keys(rows, "k", keys.limit(0))
    assert some.isEmpty() and none.count() == 20_001


def by_fingerprint(frame):
    return simhash.near_duplicate_groups(frame)


def by_host(frame):
    rules = frame.sparkSession.createDataFrame(urls.RULES, "verdict string, host string, path string")
    return urls.judge_urls(frame.withColumn("url", F.concat(F.lit("a://b.net/es/"), F.col("text"))), rules)


@pytest.mark.parametrize("run", [by_fingerprint, by_host])
def test_a_key_of_most_rows_is_not_one_task(docs, run):
    frame = docs(["one and the same text", *map(str, range(50))]).selectExpr("*", "explode(sequence(1, 1 + 99 * int(doc_id = 0)))")
    groups = run(frame)
    assert groups.count() == 150
    final = groups._jdf.queryExecution().executedPlan()
    groups.collect()
    assert "BroadcastHashJoin" in final.toString() and "SortMergeJoin" not in final.toString().split("Initial Plan")[0]
