"""Agreement of both sides' whole-number scores over a period: rates, examples, gap histogram and null audit."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinscore.functions import columns as C
from twinscore.operators.hub import BUILD_ALERT_HUB_SQL
from twinscore.operators.positions import checkpoint_shared

# Width of a bin of the gap histogram, in points of the x1000 scores.
BIN = 10


def rounded_scores(hub: DataFrame, lo: datetime, hi: datetime) -> DataFrame:
    """Hub rows with ``lo <= event_ts < hi``: scores as whole numbers, halves away from zero, and both gaps.

    A gap is null unless both scores are finite.
    """
    rows = hub.filter((F.col("event_ts") >= F.lit(lo)) & (F.col("event_ts") < F.lit(hi)))
    scores = ["a_raw", "b_raw", "a_mt", "b_mt"]
    rows = rows.select("lifecycle_id", "segment", "event_ts", *[F.round(c).alias(c) for c in scores])
    infinite = float("inf")
    for t in ("raw", "mt"):
        gap = F.abs(F.col(f"a_{t}") - F.col(f"b_{t}"))
        rows = rows.withColumn(f"{t}_gap", F.when(gap < infinite, gap))  # NaN is not below infinity
    return rows


def agreement_by_section(rows: DataFrame, tol: float = 0.0) -> DataFrame:
    """Rows, comparable rows, matches and mean gap per score type: overall, per segment and per UTC hour.

    One pass gives the cells of segment and hour, which the sections then sum up.
    """
    gaps = F.explode(F.array(*[F.struct(F.lit(t).alias("score_type"), F.col(f"{t}_gap").alias("gap")) for t in ("raw", "mt")]))
    cells = checkpoint_shared(
        rows.select("segment", C.utc_hour("event_ts").cast("string").alias("hour"), gaps.alias("x"))
        .groupBy("segment", "hour", "x.score_type").agg(F.count("*").alias("rows"), F.count("x.gap").alias("comparable"),
                                                        C.count_if(F.col("x.gap") <= tol).alias("matches"),
                                                        F.sum("x.gap").alias("total_gap")))
    both = rows.sparkSession.createDataFrame([("ALL", "raw"), ("ALL", "mt")], "member string, score_type string")
    parts = [("OVERALL", F.lit("ALL")), ("SEGMENT", F.col("segment")), ("HOUR", F.col("hour"))]
    out = None
    for section, member in parts:
        part = cells.groupBy(member.alias("member"), "score_type").agg(
            *[F.sum(c).alias(c) for c in ("rows", "comparable", "matches", "total_gap")])
        if section == "OVERALL":
            part = both.join(part, ["member", "score_type"], "left")
        part = part.select(F.lit(section).alias("section"), "*")
        out = part if out is None else out.unionByName(part)
    counts = {c: F.coalesce(c, F.lit(0)) for c in ("rows", "comparable", "matches")}
    return out.withColumns(counts).select("section", "member", "score_type", *counts,
                                          C.pct(F.col("matches"), F.col("comparable")).alias("match_pct"),
                                          C.ratio(F.col("total_gap"), F.col("comparable")).alias("mean_gap"))


def gap_histogram(rows: DataFrame, width: int = BIN) -> DataFrame:
    """Comparable rows per score type and bin of the gap; exact agreement has a bin of its own, -1."""
    gaps = F.explode(F.array(*[F.struct(F.lit(t).alias("score_type"), F.col(f"{t}_gap").alias("gap")) for t in ("raw", "mt")]))
    start = F.when(F.col("x.gap") == 0, -1).otherwise(F.floor(F.col("x.gap") / width) * width).cast("long")
    return (rows.select(gaps.alias("x")).filter("x.gap is not null")
            .groupBy("x.score_type", start.alias("from_gap")).agg(F.count("*").alias("rows")))


def incomparable_rows(rows: DataFrame) -> DataFrame:
    """Per score type: rows without a comparable pair, and the sides that lack a score."""
    parts = []
    for t in ("raw", "mt"):
        a, b = F.col(f"a_{t}").isNull(), F.col(f"b_{t}").isNull()
        parts.append(rows.agg(F.count("*").alias("rows"), C.count_if(F.col(f"{t}_gap").isNull()).alias("incomparable"),
                              C.count_if(a).alias("a_null"), C.count_if(b).alias("b_null"))
                     .select(F.lit(t).alias("score_type"), "*"))
    return parts[0].unionByName(parts[1])


def matching_examples(rows: DataFrame, n: int = 20, tol: float = 0.0) -> DataFrame:
    """The latest ``n`` rows that agree on both scores."""
    ties = ["lifecycle_id", "a_raw", "a_mt"]
    return rows.filter((F.col("raw_gap") <= tol) & (F.col("mt_gap") <= tol)).orderBy(F.col("event_ts").desc(), *ties).limit(n)


def largest_gaps(rows: DataFrame, gap: str, n: int = 20, tol: float = 0.0) -> DataFrame:
    """The ``n`` rows that differ most in the column ``gap``."""
    return (rows.filter(F.col(gap) > tol)
            .orderBy(F.col(gap).desc(), F.col("event_ts").desc(), "lifecycle_id", "a_raw", "b_raw", "a_mt", "b_mt").limit(n))


# ---- plain-SQL statement (DuckDB) ----------------------------------------------------------------

SCORE_MISMATCH_RUN_SQL = f"""
with h as (select segment, cast(hour(event_ts) as varchar) as hour, round(a_raw) as a_raw, round(b_raw) as b_raw,
                  round(a_mt) as a_mt, round(b_mt) as b_mt
           from ({BUILD_ALERT_HUB_SQL}) where event_ts >= timestamp '1970-01-01' and event_ts < timestamp '2100-01-01'),
     p as (select segment, hour, 'raw' as score_type, abs(a_raw - b_raw) as gap from h
           union all select segment, hour, 'mt', abs(a_mt - b_mt) from h),
     s as (select 'OVERALL' as section, 'ALL' as member, score_type, gap from p
           union all select 'SEGMENT', segment, score_type, gap from p
           union all select 'HOUR', hour, score_type, gap from p)
select section, member, score_type, count(*) as rows, count(gap) filter (where isfinite(gap)) as comparable,
       count(*) filter (where gap = 0) as matches,
       100.0 * count(*) filter (where gap = 0) / nullif(count(gap) filter (where isfinite(gap)), 0) as match_pct,
       avg(gap) filter (where isfinite(gap)) as mean_gap
from s group by all"""
