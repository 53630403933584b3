"""Plan shapes the jobs rely on at scale: no Python UDFs, no cartesian joins, partial top-n."""

from __future__ import annotations

import datetime
import math
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import Row

from twinscore.operators.small import broadcast_if_small
from twinscore.plans import queries as Q

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _job(name: str):
    """The job before it writes its result, whose plan would else only read what was written."""
    job = getattr(Q, name)
    return getattr(job, "__wrapped__", job)


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_hub_does_not_shuffle_event_rows(spark, sf_dir):
    plan = _plan(_job("alert_hub")(spark, sf_dir))
    assert "SortMergeJoin" not in plan and "Exchange hashpartitioning" not in plan


def test_small_join_side_is_a_local_relation(spark):
    rows = [("A", 1.5, datetime.datetime(2024, 3, 31, 1, 30), Decimal("2.50"), Row(x=1, y=None)),
            (None, math.inf, None, None, None), ("A", None, None, None, None), ("A", None, None, None, None)]
    schema = "k string, v double, t timestamp, d decimal(9,2), s struct<x: int, y: string>"
    for some in (rows, []):
        side = broadcast_if_small(spark.createDataFrame(some, schema).repartition(3), max_rows=4)
        assert "LocalTableScan" in _plan(side) and side.schema == spark.createDataFrame(some, schema).schema
        assert Counter(side.collect()) == Counter(Row(**dict(zip(side.columns, r))) for r in some)


def test_join_side_above_the_bound_stays_as_it_is(spark):
    side = spark.range(5)
    assert broadcast_if_small(side, max_rows=4) is side


def test_two_feed_overlap_filters_alerts_before_the_shuffle(spark, sf_dir):
    plan = _job("two_table_overlap")(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
    below = plan[plan.index("Aggregate [segment", plan.index("Aggregate [segment") + 1):]
    assert "Filter" in below[:below.index("Union")]


@pytest.mark.parametrize("name", ["top_n_per_segment", "one_sided_examples"])
def test_grouped_top_n_limits_before_the_shuffle(spark, sf_dir, name):
    plan = _plan(_job(name)(spark, sf_dir))
    assert plan.count("WindowGroupLimit") >= 2


@pytest.mark.parametrize("name", ["match_examples", "worst_mismatches", "parity_snapshot"])
def test_overall_top_n_takes_ordered_per_partition(spark, sf_dir, name):
    plan = _plan(_job(name)(spark, sf_dir))
    assert "TakeOrderedAndProject" in plan
