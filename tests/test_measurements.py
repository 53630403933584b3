"""Measurement unpacking, imputation and statistics against pandas."""

from __future__ import annotations

import math
import statistics

import pandas as pd
import pytest
from pyspark.sql import functions as F

from twinscore.operators import measurements as M
from twinscore.operators.narrowing import medians_by_counting

HEADER = "Level\tT4\tT3\tT3adjusted\tT4adjusted"
# Made-up packed lines: data, blank lines, a repeated header, #N/A, missing level, repeats.
LINES = [HEADER, "6\t12.61\t0.850\t\t", "", "3\t3.68\t1.309\t1.543889\t1.093906", "   ",
         "3\t\t2.0\t1.1\t", "11\t9.88\t\t2.145782\t0.766877", HEADER, "\t9.5\t\t1.0\t1.0",
         "6\t#N/A\t0.5\t2.0\t", "3\t3.68\t1.309\t1.543889\t1.093906", "3\t3.68\t1.309\t1.543889\t1.093906",
         "11\t1e1\t 4.5 \t\t"]


def _lines(spark):
    return spark.createDataFrame(list(enumerate(LINES)), "line_no long, record string")


def test_unpack_drops_blank_header_and_levelless_lines(spark):
    rows = M.read_packed_measurements(_lines(spark)).orderBy("line_no").collect()
    assert [r["line_no"] for r in rows] == [1, 3, 5, 6, 9, 10, 11, 12]
    assert rows[0]["t4"] == 12.61 and rows[0]["t3adjusted"] is None
    assert rows[4]["t4"] is None and rows[4]["t3"] == 0.5
    assert rows[7]["t4"] == 10.0 and rows[7]["t3"] == 4.5
    report = {r["kind"]: r["lines"] for r in M.dropped_line_report(_lines(spark)).collect()}
    assert report == {"data": 8, "blank": 2, "header": 2, "no_level": 1}


def test_impute_keeps_level_means(spark):
    rows = M.read_packed_measurements(_lines(spark))
    before = rows.toPandas()
    after = M.impute_group_mean(rows).toPandas()
    assert len(after) == len(before)
    for col in ["t4", "t3"]:
        want = before.groupby("level")[col].mean()
        got = after.groupby("level")[col].mean()
        for level, value in want.items():
            assert (math.isnan(value) and math.isnan(got[level])) or math.isclose(value, got[level])
    assert after[after.line_no == 5]["t4"].iloc[0] == before[before.level == 3]["t4"].mean()


def test_statistics_match_pandas(spark):
    rows = M.impute_group_mean(M.read_packed_measurements(_lines(spark)))
    pdf = rows.toPandas()
    full = {r["column"]: r for r in M.describe_full(rows).collect()}
    quart = {r["column"]: r for r in M.describe_quartiles(rows).collect()}
    for col in M.FIELDS:
        s = pdf[col].dropna()
        f, q = full[col], quart[col]
        assert f["n"] == len(s) == q["count"]
        if len(s) == 0:
            assert f["mean"] is None and q["q50"] is None
            continue
        assert math.isclose(f["sum"], s.sum()) and math.isclose(f["mean"], s.mean())
        assert math.isclose(f["median"], s.median())
        assert f["mode"] == min(s.mode())
        assert f["unique"] == s.nunique()
        assert math.isclose(f["range"], s.max() - s.min())
        if len(s) > 1:
            assert math.isclose(f["stddev"], s.std()) and math.isclose(f["variance"], s.var())
        for name, p in M.QUARTILES.items():
            assert math.isclose(q[name], s.quantile(p), abs_tol=1e-12)
    cross = M.compare_stats(M.describe_full(rows), M.describe_quartiles(rows)).collect()
    assert len(cross) == 6 * len(M.FIELDS)
    assert all(r["abs_diff"] is None or r["abs_diff"] < 1e-9 for r in cross)
    # A value that only one table has seen shows up.
    damaged = rows.unionByName(rows.limit(1).withColumn("t3", F.lit(-99.0)))
    cross = M.compare_stats(M.describe_full(rows), M.describe_quartiles(damaged)).filter("column = 't3'").collect()
    assert {r["stat"] for r in cross if r["abs_diff"] > 0} >= {"count", "mean", "std", "min"}


@pytest.mark.parametrize("values", [[1.0], [1.0, 2.0], [5.0] * 9 + [7.0], [-1e308, 1e308, 3.0], [2.0 ** -k for k in range(200)],
                                    [0.1 * k for k in range(1000)], [float("-inf"), 1.0, 2.0, float("inf")]])
def test_medians_by_counting(spark, values):
    frame = spark.createDataFrame([(v,) for v in values], "value double").selectExpr("'k' as key", "value", "1L as n")
    assert [tuple(r) for r in medians_by_counting(frame).collect()] == [("k", statistics.median(values))]
    assert medians_by_counting(frame.limit(0)).isEmpty()


def test_duplicate_rows_match_pandas(spark):
    rows = M.read_packed_measurements(_lines(spark))
    got = sorted(tuple(r) for r in M.duplicate_rows(rows).collect())
    pdf = rows.toPandas()[M.FIELDS]
    dup = pdf[pdf.duplicated(keep="first")].copy()
    dup["copy_no"] = dup.groupby(M.FIELDS, dropna=False).cumcount() + 2
    want = sorted(tuple(None if pd.isna(v) else v for v in row) for row in dup.itertuples(index=False))
    assert got == want
