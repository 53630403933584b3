"""Alert-overlap summaries over the row-level alert hub.

All summaries are single-pass conditional aggregations: each input partition
pre-aggregates (map-side partial aggregation), so the shuffle carries one
small row per segment (or segment-hour) and partition, whatever the skew of
the segments.  The overall row is a second aggregation of the per-segment
rows; both branches share one exchange, so the hub is scanned once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinscore.functions import columns as C
from twinscore.operators.hub import with_hub
from twinscore.operators.ranking import top_n

OVERALL = "__OVERALL__"


def _is(c: str):
    return F.col(c) == F.lit(1)


def any_alert():
    return _is("a_alert") | _is("b_alert")


def overlap_class():
    """'BOTH', 'A_ONLY', 'B_ONLY' for alerted rows, null otherwise."""
    return (F.when(_is("both_alert"), F.lit("BOTH"))
            .when(_is("a_only_alert"), F.lit("A_ONLY"))
            .when(_is("b_only_alert"), F.lit("B_ONLY")))


def with_overall(per_segment: DataFrame, count_cols: list[str]) -> DataFrame:
    """Append an OVERALL row summing ``count_cols`` over the per-segment rows.

    The overall row exists even when there are no segments (counts 0).
    """
    overall = per_segment.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
                                for c in count_cols])
    overall = overall.select(F.lit(OVERALL).alias("segment"), *count_cols)
    return per_segment.select("segment", *count_cols).unionByName(overall)


def summary_by_segment(hub: DataFrame) -> DataFrame:
    """Per segment: rows, alerts of each side, fraud rows and alerted fraud of each side."""
    fraud = _is("fraud")
    return hub.groupBy("segment").agg(
        F.count(F.lit(1)).alias("total_rows"),
        C.count_if(_is("a_alert")).alias("a_alerts"),
        C.count_if(_is("b_alert")).alias("b_alerts"),
        C.count_if(fraud).alias("fraud_rows"),
        C.count_if(_is("a_alert") & fraud).alias("a_fraud_alerts"),
        C.count_if(_is("b_alert") & fraud).alias("b_fraud_alerts"),
    )


def _overlap_counts(hub: DataFrame) -> DataFrame:
    return hub.groupBy("segment").agg(
        F.count(F.lit(1)).alias("total_rows"),
        C.count_if(_is("both_alert")).alias("both_cnt"),
        C.count_if(_is("a_only_alert")).alias("a_only_cnt"),
        C.count_if(_is("b_only_alert")).alias("b_only_cnt"),
    )


def summary_alert_overlap(hub: DataFrame) -> DataFrame:
    """Overlap counts and shares of all rows, per segment plus an OVERALL row."""
    counts = with_overall(_overlap_counts(hub), ["total_rows", "both_cnt", "a_only_cnt", "b_only_cnt"])
    return counts.select(
        "segment", "total_rows", "both_cnt", "a_only_cnt", "b_only_cnt",
        C.ratio(F.col("both_cnt"), F.col("total_rows")).alias("both_share"),
        C.ratio(F.col("a_only_cnt"), F.col("total_rows")).alias("a_only_share"),
        C.ratio(F.col("b_only_cnt"), F.col("total_rows")).alias("b_only_share"),
    )


def overlap_over_alerted(hub: DataFrame) -> DataFrame:
    """Overlap classes as percentages of each segment's alerted rows."""
    agg = hub.groupBy("segment").agg(
        C.count_if(any_alert()).alias("alerted_rows"),
        C.count_if(_is("both_alert")).alias("both_cnt"),
        C.count_if(_is("a_only_alert")).alias("a_only_cnt"),
        C.count_if(_is("b_only_alert")).alias("b_only_cnt"),
    )
    return agg.select(
        "segment", "alerted_rows", "both_cnt", "a_only_cnt", "b_only_cnt",
        C.pct(F.col("both_cnt"), F.col("alerted_rows")).alias("both_pct"),
        C.pct(F.col("a_only_cnt"), F.col("alerted_rows")).alias("a_only_pct"),
        C.pct(F.col("b_only_cnt"), F.col("alerted_rows")).alias("b_only_pct"),
    )


def summary_fraud_in_alerts(hub: DataFrame) -> DataFrame:
    """How alerted fraud splits into BOTH / A_ONLY / B_ONLY, per segment and overall."""
    per_seg = (hub.filter(_is("fraud") & any_alert())
               .groupBy("segment").agg(
                   F.count(F.lit(1)).alias("fraud_alerted"),
                   C.count_if(_is("both_alert")).alias("fraud_both"),
                   C.count_if(_is("a_only_alert")).alias("fraud_a_only"),
                   C.count_if(_is("b_only_alert")).alias("fraud_b_only")))
    counts = with_overall(per_seg, ["fraud_alerted", "fraud_both", "fraud_a_only", "fraud_b_only"])
    return counts.select(
        "segment", "fraud_alerted", "fraud_both", "fraud_a_only", "fraud_b_only",
        C.ratio(F.col("fraud_both"), F.col("fraud_alerted")).alias("both_share"),
        C.ratio(F.col("fraud_a_only"), F.col("fraud_alerted")).alias("a_only_share"),
        C.ratio(F.col("fraud_b_only"), F.col("fraud_alerted")).alias("b_only_share"),
    )


def overlap_pct_of_sides(hub: DataFrame) -> DataFrame:
    """Same-row overlap as a percentage of each side's alerts, per segment."""
    agg = hub.groupBy("segment").agg(
        C.count_if(_is("a_alert")).alias("a_alerts"),
        C.count_if(_is("b_alert")).alias("b_alerts"),
        C.count_if(_is("both_alert")).alias("both_cnt"),
    )
    return agg.select("segment", "a_alerts", "b_alerts", "both_cnt",
                      C.pct(F.col("both_cnt"), F.col("a_alerts")).alias("pct_of_a"),
                      C.pct(F.col("both_cnt"), F.col("b_alerts")).alias("pct_of_b"))


def fraud_overlap_by_segment(hub: DataFrame) -> DataFrame:
    """Per segment, fraud rows caught by each side, by both and by one side only."""
    return (hub.filter(_is("fraud")).groupBy("segment").agg(
        F.count(F.lit(1)).alias("fraud_rows"),
        C.count_if(_is("a_alert")).alias("fraud_a_alert"),
        C.count_if(_is("b_alert")).alias("fraud_b_alert"),
        C.count_if(_is("both_alert")).alias("fraud_both"),
        C.count_if(_is("a_only_alert")).alias("fraud_a_only"),
        C.count_if(_is("b_only_alert")).alias("fraud_b_only")))


def hourly_distribution(hub: DataFrame) -> DataFrame:
    """Segment x local hour counts of overlap classes and of fraud in each (null hour a group)."""
    fraud = _is("fraud")
    return hub.groupBy("segment", "hour_local").agg(
        C.count_if(_is("both_alert")).alias("both_cnt"),
        C.count_if(_is("a_only_alert")).alias("a_only_cnt"),
        C.count_if(_is("b_only_alert")).alias("b_only_cnt"),
        C.count_if(_is("both_alert") & fraud).alias("fraud_both_cnt"),
        C.count_if(_is("a_only_alert") & fraud).alias("fraud_a_only_cnt"),
        C.count_if(_is("b_only_alert") & fraud).alias("fraud_b_only_cnt"),
        C.count_if(any_alert()).alias("any_alert_cnt"),
    )


def overlap_class_by_hour(hub: DataFrame) -> DataFrame:
    """Alerted rows by segment, local hour and class, with the class share of that hour's alerts."""
    counts = (hub.filter(any_alert())
              .groupBy("segment", "hour_local", overlap_class().alias("cls"))
              .agg(F.count(F.lit(1)).alias("rows")))
    # The window runs over the aggregated rows (at most 3 per segment-hour).
    hour_total = F.sum("rows").over(Window.partitionBy("segment", "hour_local"))
    return counts.select("segment", "hour_local", "cls", "rows",
                         C.pct(F.col("rows"), hour_total).alias("pct_of_alerts"))


# ---- second-level reports over the summaries --------------------------------------------


def alert_rates(summary: DataFrame) -> DataFrame:
    """Alert rate and fraud-in-alert rate of each side, from the segment summary."""
    return summary.select(
        "segment",
        C.ratio(F.col("a_alerts"), F.col("total_rows")).alias("a_alert_rate"),
        C.ratio(F.col("b_alerts"), F.col("total_rows")).alias("b_alert_rate"),
        C.ratio(F.col("a_fraud_alerts"), F.col("a_alerts")).alias("a_fraud_in_alert_rate"),
        C.ratio(F.col("b_fraud_alerts"), F.col("b_alerts")).alias("b_fraud_in_alert_rate"),
    )


def alignment_rank(rates: DataFrame, n: int = 5) -> DataFrame:
    """The n best and n worst aligned segments by alert-rate gap plus fraud-capture gap."""
    gaps = rates.select(
        "segment",
        F.coalesce(F.abs(F.col("a_alert_rate") - F.col("b_alert_rate")), F.lit(0.0)).alias("alert_gap"),
        F.coalesce(F.abs(F.col("a_fraud_in_alert_rate") - F.col("b_fraud_in_alert_rate")),
                   F.lit(0.0)).alias("fraud_gap"),
    ).withColumn("gap_score", F.col("alert_gap") + F.col("fraud_gap"))
    cols = ["rank", "segment", "alert_gap", "fraud_gap", "gap_score"]
    best = top_n(gaps, n, [F.col("gap_score").asc(), F.col("segment").asc()])
    worst = top_n(gaps, n, [F.col("gap_score").desc(), F.col("segment").asc()])
    return (best.select(F.lit("best").alias("direction"), *cols)
            .unionByName(worst.select(F.lit("worst").alias("direction"), *cols))
            .withColumn("rank", F.col("rank").cast("int")))


def overlap_snapshot(overlap: DataFrame) -> DataFrame:
    """The overlap summary with the share of alerted rows where the sides disagree."""
    alerted = F.col("both_cnt") + F.col("a_only_cnt") + F.col("b_only_cnt")
    return overlap.select(
        "segment", "total_rows", "both_cnt", "a_only_cnt", "b_only_cnt",
        C.ratio(F.col("a_only_cnt") + F.col("b_only_cnt"), alerted).alias("mismatch_share"))


def top_misaligned(snapshot: DataFrame, n: int = 5) -> DataFrame:
    """The n segments with the highest one-sided share of alerted rows."""
    rows = snapshot.filter((F.col("segment") != F.lit(OVERALL)) & F.col("mismatch_share").isNotNull())
    ranked = top_n(rows, n, [F.col("mismatch_share").desc(), F.col("segment").asc()])
    return ranked.select(F.col("rank").cast("int"), "segment", "a_only_cnt", "b_only_cnt",
                         "mismatch_share")


def unique_fraud_peak(fraud_in_alerts: DataFrame, n: int = 5) -> DataFrame:
    """Segments where alerted fraud is most often caught by one side only."""
    peak = C.strict_greatest(F.col("a_only_share"), F.col("b_only_share"))
    rows = (fraud_in_alerts.filter(F.col("segment") != F.lit(OVERALL))
            .withColumn("peak", peak).filter(F.col("peak").isNotNull()))
    ranked = top_n(rows, n, [F.col("peak").desc(), F.col("segment").asc()])
    return ranked.select(F.col("rank").cast("int"), "segment", "a_only_share", "b_only_share", "peak")


def one_sided_spikes(hourly: DataFrame, n: int = 12) -> DataFrame:
    """The n local hours with the most one-sided alerts over all segments."""
    per_hour = (hourly.filter(F.col("hour_local").isNotNull())
                .groupBy("hour_local")
                .agg(F.sum("a_only_cnt").cast("long").alias("a_only"),
                     F.sum("b_only_cnt").cast("long").alias("b_only"))
                .withColumn("one_sided", F.col("a_only") + F.col("b_only")))
    ranked = top_n(per_hour, n, [F.col("one_sided").desc(), F.col("hour_local").asc()])
    return ranked.select(F.col("rank").cast("int"), "hour_local", "a_only", "b_only", "one_sided")


def _hour_rank(hourly: DataFrame, n: int, share: str, share_expr, count_col: str,
               count_expr) -> DataFrame:
    rows = (hourly.filter(F.col("hour_local").isNotNull())
            .withColumn(count_col, count_expr)
            .filter(F.col(count_col) > F.lit(0))
            .withColumn(share, share_expr))
    ranked = top_n(rows, n, [F.col(share).desc(), F.col("segment").asc(), F.col("hour_local").asc()])
    return ranked.select(F.col("rank").cast("int"), "segment", "hour_local", count_col, share)


def mismatch_hours(hourly: DataFrame, n: int = 20) -> DataFrame:
    """Segment-hours with the largest one-sided share of alerted rows."""
    return _hour_rank(hourly, n, "mismatch_share",
                      C.ratio(F.col("a_only_cnt") + F.col("b_only_cnt"), F.col("any_alert_cnt")),
                      "any_alert_cnt", F.col("any_alert_cnt"))


def fraud_one_sided_hours(hourly: DataFrame, n: int = 20) -> DataFrame:
    """Segment-hours where alerted fraud is most often caught by one side only."""
    alerted = F.col("fraud_both_cnt") + F.col("fraud_a_only_cnt") + F.col("fraud_b_only_cnt")
    return _hour_rank(hourly, n, "share",
                      C.ratio(F.col("fraud_a_only_cnt") + F.col("fraud_b_only_cnt"),
                              F.col("fraud_alerted")),
                      "fraud_alerted", alerted.cast("long"))


def match_hours(hourly: DataFrame, n: int = 10) -> DataFrame:
    """Segment-hours where the sides agree most: the highest BOTH share of alerted rows."""
    return _hour_rank(hourly, n, "both_share",
                      C.ratio(F.col("both_cnt"), F.col("any_alert_cnt")),
                      "any_alert_cnt", F.col("any_alert_cnt"))


# ---- plain-SQL statements (DuckDB) ---------------------------------------------------------------
# Plain-SQL statements of the same summaries over the input tables, for tests.


SUMMARY_BY_SEGMENT_SQL = with_hub("""
select segment, count(*)::bigint as total_rows,
       sum(a_alert)::bigint as a_alerts, sum(b_alert)::bigint as b_alerts,
       sum(fraud)::bigint as fraud_rows,
       sum(case when a_alert = 1 and fraud = 1 then 1 else 0 end)::bigint as a_fraud_alerts,
       sum(case when b_alert = 1 and fraud = 1 then 1 else 0 end)::bigint as b_fraud_alerts
from hub group by segment
""")

SUMMARY_ALERT_OVERLAP_SQL = with_hub("""
, seg as (select segment, count(*)::bigint as total_rows, sum(both_alert)::bigint as both_cnt,
                 sum(a_only_alert)::bigint as a_only_cnt, sum(b_only_alert)::bigint as b_only_cnt
          from hub group by segment),
  allrows as (select * from seg
              union all
              select '__OVERALL__', coalesce(sum(total_rows), 0)::bigint, coalesce(sum(both_cnt), 0)::bigint,
                     coalesce(sum(a_only_cnt), 0)::bigint, coalesce(sum(b_only_cnt), 0)::bigint from seg)
select segment, total_rows, both_cnt, a_only_cnt, b_only_cnt,
       both_cnt::double / nullif(total_rows, 0) as both_share,
       a_only_cnt::double / nullif(total_rows, 0) as a_only_share,
       b_only_cnt::double / nullif(total_rows, 0) as b_only_share
from allrows
""")

OVERLAP_OVER_ALERTED_SQL = with_hub("""
, seg as (select segment,
                 sum(case when a_alert = 1 or b_alert = 1 then 1 else 0 end)::bigint as alerted_rows,
                 sum(both_alert)::bigint as both_cnt, sum(a_only_alert)::bigint as a_only_cnt,
                 sum(b_only_alert)::bigint as b_only_cnt
          from hub group by segment)
select *, 100.0 * both_cnt / nullif(alerted_rows, 0) as both_pct,
       100.0 * a_only_cnt / nullif(alerted_rows, 0) as a_only_pct,
       100.0 * b_only_cnt / nullif(alerted_rows, 0) as b_only_pct
from seg
""")

SUMMARY_FRAUD_IN_ALERTS_SQL = with_hub("""
, seg as (select segment, count(*)::bigint as fraud_alerted, sum(both_alert)::bigint as fraud_both,
                 sum(a_only_alert)::bigint as fraud_a_only, sum(b_only_alert)::bigint as fraud_b_only
          from hub where fraud = 1 and (a_alert = 1 or b_alert = 1) group by segment),
  allrows as (select * from seg
              union all
              select '__OVERALL__', coalesce(sum(fraud_alerted), 0)::bigint, coalesce(sum(fraud_both), 0)::bigint,
                     coalesce(sum(fraud_a_only), 0)::bigint, coalesce(sum(fraud_b_only), 0)::bigint from seg)
select *, fraud_both::double / nullif(fraud_alerted, 0) as both_share,
       fraud_a_only::double / nullif(fraud_alerted, 0) as a_only_share,
       fraud_b_only::double / nullif(fraud_alerted, 0) as b_only_share
from allrows
""")

OVERLAP_PCT_OF_SIDES_SQL = with_hub("""
, seg as (select segment, sum(a_alert)::bigint as a_alerts, sum(b_alert)::bigint as b_alerts,
                 sum(both_alert)::bigint as both_cnt from hub group by segment)
select *, 100.0 * both_cnt / nullif(a_alerts, 0) as pct_of_a, 100.0 * both_cnt / nullif(b_alerts, 0) as pct_of_b
from seg
""")

FRAUD_OVERLAP_BY_SEGMENT_SQL = with_hub("""
select segment, count(*)::bigint as fraud_rows, sum(a_alert)::bigint as fraud_a_alert,
       sum(b_alert)::bigint as fraud_b_alert, sum(both_alert)::bigint as fraud_both,
       sum(a_only_alert)::bigint as fraud_a_only, sum(b_only_alert)::bigint as fraud_b_only
from hub where fraud = 1 group by segment
""")

HOURLY_DISTRIBUTION_BODY = """
select segment, hour_local, sum(both_alert)::bigint as both_cnt, sum(a_only_alert)::bigint as a_only_cnt,
       sum(b_only_alert)::bigint as b_only_cnt,
       sum(both_alert * fraud)::bigint as fraud_both_cnt, sum(a_only_alert * fraud)::bigint as fraud_a_only_cnt,
       sum(b_only_alert * fraud)::bigint as fraud_b_only_cnt,
       sum(case when a_alert = 1 or b_alert = 1 then 1 else 0 end)::bigint as any_alert_cnt
from hub group by segment, hour_local
"""

HOURLY_DISTRIBUTION_SQL = with_hub(HOURLY_DISTRIBUTION_BODY)

OVERLAP_CLASS_BY_HOUR_SQL = with_hub("""
, c as (select segment, hour_local,
               case when both_alert = 1 then 'BOTH' when a_only_alert = 1 then 'A_ONLY' else 'B_ONLY' end as cls,
               count(*)::bigint as rows
        from hub where a_alert = 1 or b_alert = 1 group by 1, 2, 3)
select *, 100.0 * rows / sum(rows) over (partition by segment, hour_local) as pct_of_alerts from c
""")

ALERT_RATES_SQL = with_hub("""
, s as (select segment, count(*) as total_rows, sum(a_alert) as a_alerts, sum(b_alert) as b_alerts,
               sum(a_alert * fraud) as a_fraud_alerts, sum(b_alert * fraud) as b_fraud_alerts
        from hub group by segment)
select segment, a_alerts::double / nullif(total_rows, 0) as a_alert_rate,
       b_alerts::double / nullif(total_rows, 0) as b_alert_rate,
       a_fraud_alerts::double / nullif(a_alerts, 0) as a_fraud_in_alert_rate,
       b_fraud_alerts::double / nullif(b_alerts, 0) as b_fraud_in_alert_rate
from s
""")

ONE_SIDED_SPIKES_SQL = with_hub(f"""
, hd as ({HOURLY_DISTRIBUTION_BODY}),
  ph as (select hour_local, sum(a_only_cnt)::bigint as a_only, sum(b_only_cnt)::bigint as b_only,
                (sum(a_only_cnt) + sum(b_only_cnt))::bigint as one_sided
         from hd where hour_local is not null group by hour_local)
select * from (select row_number() over (order by one_sided desc, hour_local asc)::integer as rank, *
               from ph) where rank <= 12
""")

MISMATCH_HOURS_SQL = with_hub(f"""
, hd as ({HOURLY_DISTRIBUTION_BODY}),
  r as (select segment, hour_local, any_alert_cnt,
               (a_only_cnt + b_only_cnt)::double / any_alert_cnt as mismatch_share
        from hd where hour_local is not null and any_alert_cnt > 0)
select * from (select row_number() over (order by mismatch_share desc, segment, hour_local)::integer as rank, *
               from r) where rank <= 20
""")

MATCH_HOURS_SQL = with_hub(f"""
, hd as ({HOURLY_DISTRIBUTION_BODY}),
  r as (select segment, hour_local, any_alert_cnt, both_cnt::double / any_alert_cnt as both_share
        from hd where hour_local is not null and any_alert_cnt > 0)
select * from (select row_number() over (order by both_share desc, segment, hour_local)::integer as rank, *
               from r) where rank <= 10
""")

FRAUD_ONE_SIDED_HOURS_SQL = with_hub(f"""
, hd as ({HOURLY_DISTRIBUTION_BODY}),
  r as (select segment, hour_local,
               (fraud_both_cnt + fraud_a_only_cnt + fraud_b_only_cnt)::bigint as fraud_alerted,
               (fraud_a_only_cnt + fraud_b_only_cnt)::double
                 / (fraud_both_cnt + fraud_a_only_cnt + fraud_b_only_cnt) as share
        from hd where hour_local is not null and fraud_both_cnt + fraud_a_only_cnt + fraud_b_only_cnt > 0)
select * from (select row_number() over (order by share desc, segment, hour_local)::integer as rank, *
               from r) where rank <= 20
""")
