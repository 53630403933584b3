"""Transaction-grain and money reports over the alert hub.

``channel_snapshot`` first collapses repeated rows to one record per
(segment, transaction), a high-cardinality aggregation that spreads evenly
over the cluster, then aggregates per segment.  The hour reports aggregate the
rows directly.  ``hourly_matrix`` zero-fills missing hours by generating the
24 hours for each segment present in the (already small) aggregate and
looking the counts up in a per-segment hour map: no cross join, no second scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinscore.functions import columns as C
from twinscore.operators.hub import with_hub
from twinscore.operators.overlap import OVERALL

MONEY = "decimal(38,2)"


def _money_sum(cond: Column) -> Column:
    """Sum of amount over rows where ``cond`` holds, nulls skipped, 0 when none."""
    return F.coalesce(F.sum(F.when(cond, F.col("amount"))), F.lit(0)).cast(MONEY)


def _jaccard(both: Column, a: Column, b: Column) -> Column:
    return C.ratio(both, a + b - both)


def channel_snapshot(hub: DataFrame) -> DataFrame:
    """Per segment and side: transaction-level alerts, fraud, fraud value and Jaccard overlaps."""
    txn = hub.groupBy("segment", "lifecycle_id").agg(
        F.max("a_alert").alias("a"), F.max("b_alert").alias("b"),
        F.max("fraud").alias("f"), F.max("amount").alias("amt"))
    a, b, f = F.col("a") == 1, F.col("b") == 1, F.col("f") == 1

    def value(flag: Column) -> Column:
        return F.coalesce(F.sum(F.when(flag & f, F.col("amt"))), F.lit(0)).cast(MONEY)
    seg = txn.groupBy("segment").agg(
        F.count(F.lit(1)).alias("txns"),
        C.count_if(f).alias("fraud_txns"),
        C.count_if(a).alias("A__alerted"), C.count_if(b).alias("B__alerted"),
        C.count_if(a & f).alias("A__fraud_alerted"), C.count_if(b & f).alias("B__fraud_alerted"),
        value(a).alias("A__value"), value(b).alias("B__value"),
        C.count_if(a & b).alias("both"), C.count_if(a | b).alias("either"),
        C.count_if(a & b & f).alias("both_f"), C.count_if((a | b) & f).alias("either_f"))
    seg = seg.withColumn("jaccard_alerts", C.ratio(F.col("both"), F.col("either"))) \
             .withColumn("jaccard_fraud", C.ratio(F.col("both_f"), F.col("either_f")))
    long = seg.selectExpr(
        "segment", "txns", "fraud_txns", "jaccard_alerts", "jaccard_fraud",
        "stack(2, 'A', A__alerted, A__fraud_alerted, A__value, "
        "'B', B__alerted, B__fraud_alerted, B__value) "
        "as (side, alerted_txns, fraud_alerted_txns, fraud_value)")
    return long.select("segment", "side", "txns", "alerted_txns", "fraud_txns", "fraud_alerted_txns",
                       "fraud_value", "jaccard_alerts", "jaccard_fraud")


def _slice_metrics(rows: DataFrame, keys: list[Column]) -> DataFrame:
    a, b, f = F.col("a_alert") == 1, F.col("b_alert") == 1, F.col("fraud") == 1
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        C.count_if(a).alias("a_alerts"), C.count_if(b).alias("b_alerts"),
        C.count_if(F.col("both_alert") == 1).alias("both_cnt"),
        C.count_if(a & f).alias("a_fraud_alerts"), C.count_if(b & f).alias("b_fraud_alerts"),
        _money_sum(a & f).alias("a_fraud_value"), _money_sum(b & f).alias("b_fraud_value"))


SLICE_COLUMNS = ["rows", "a_alerts", "b_alerts", "both_cnt", "jaccard", "a_fraud_alerts",
                 "b_fraud_alerts", "a_fraud_value", "b_fraud_value"]


def _with_jaccard(df: DataFrame) -> DataFrame:
    return df.withColumn("jaccard", _jaccard(F.col("both_cnt"), F.col("a_alerts"), F.col("b_alerts")))


def hourly_matrix(hub: DataFrame) -> DataFrame:
    """Every segment (with a timed row) x every UTC hour 0-23, zero-filled.

    The counts (at most 24 rows per segment) are folded into one hour -> counts
    map per segment and expanded over the 24 hours, so the zero-filled matrix
    comes from the aggregate itself: one scan, no join.
    """
    timed = hub.filter(F.col("event_ts").isNotNull())
    counts = _slice_metrics(timed, [F.col("segment"), C.utc_hour("event_ts").alias("hour_utc")])
    metrics = [c for c in counts.columns if c not in ("segment", "hour_utc")]
    per_seg = counts.groupBy("segment").agg(
        F.map_from_entries(F.collect_list(F.struct("hour_utc", F.struct(*metrics)))).alias("_m"))
    full = (per_seg.select("segment", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_utc"), "_m")
            .select("segment", "hour_utc", F.try_element_at(F.col("_m"), F.col("hour_utc")).alias("_v")))
    zero_long = ["rows", "a_alerts", "b_alerts", "both_cnt", "a_fraud_alerts", "b_fraud_alerts"]
    cols = [F.coalesce(F.col(f"_v.{c}"), F.lit(0)).cast("long").alias(c) for c in zero_long]
    cols += [F.coalesce(F.col(f"_v.{c}"), F.lit(0)).cast(MONEY).alias(c) for c in ["a_fraud_value", "b_fraud_value"]]
    full = full.select("segment", "hour_utc", *cols)
    return _with_jaccard(full).select("segment", F.col("hour_utc").cast("int"), *SLICE_COLUMNS)


def time_slice(hub: DataFrame) -> DataFrame:
    """Segment x UTC date x UTC hour slices that have rows (null times left out)."""
    timed = hub.filter(F.col("event_ts").isNotNull())
    counts = _slice_metrics(timed, [F.col("segment"), C.utc_date("event_ts").alias("event_date"),
                                    C.utc_hour("event_ts").alias("hour_utc")])
    return _with_jaccard(counts).select("segment", "event_date", "hour_utc", *SLICE_COLUMNS)


def fraud_metrics(hub: DataFrame) -> DataFrame:
    """Value detection rate and false-positive ratio of each side, per segment and overall."""
    f = F.col("fraud") == 1
    aggs = [C.count_if(f).alias("fraud_rows"), _money_sum(f).alias("fraud_value")]
    for side in ("a", "b"):
        al = F.col(f"{side}_alert") == 1
        aggs += [C.count_if(al).alias(f"{side}__alerts"),
                 C.count_if(al & f).alias(f"{side}__fraud_alerts"),
                 _money_sum(al & f).alias(f"{side}__caught")]
    per_seg = hub.groupBy("segment").agg(*aggs)
    sums = [c for c in per_seg.columns if c != "segment"]
    overall = per_seg.agg(*[F.sum(c).alias(c) for c in sums]).select(F.lit(OVERALL).alias("segment"), *sums)
    wide = per_seg.unionByName(overall)
    long = wide.selectExpr(
        "segment", "fraud_rows", "fraud_value",
        "stack(2, 'A', a__alerts, a__fraud_alerts, a__caught, 'B', b__alerts, b__fraud_alerts, b__caught) "
        "as (side, alerts, fraud_alerts, caught_value)")
    return long.select(
        "segment", "side",
        F.coalesce(F.col("alerts"), F.lit(0)).cast("long").alias("alerts"),
        F.coalesce(F.col("fraud_alerts"), F.lit(0)).cast("long").alias("fraud_alerts"),
        F.coalesce(F.col("fraud_rows"), F.lit(0)).cast("long").alias("fraud_rows"),
        F.coalesce(F.col("fraud_value"), F.lit(0)).cast(MONEY).alias("fraud_value"),
        F.coalesce(F.col("caught_value"), F.lit(0)).cast(MONEY).alias("caught_value"),
        C.ratio(F.col("caught_value"), F.col("fraud_value")).alias("vdr"),
        C.ratio(F.col("alerts") - F.col("fraud_alerts"), F.col("fraud_alerts")).alias("fpr"))


# ---- plain-SQL statements (DuckDB) ---------------------------------------------------------------

def _slice_sql(keys: str, where: str = "event_ts is not null") -> str:
    return f"""
select {keys}, count(*)::bigint as rows, sum(a_alert)::bigint as a_alerts, sum(b_alert)::bigint as b_alerts,
       sum(both_alert)::bigint as both_cnt, sum(a_alert * fraud)::bigint as a_fraud_alerts,
       sum(b_alert * fraud)::bigint as b_fraud_alerts,
       coalesce(sum(case when a_alert = 1 and fraud = 1 then amount end), 0)::decimal(38,2) as a_fraud_value,
       coalesce(sum(case when b_alert = 1 and fraud = 1 then amount end), 0)::decimal(38,2) as b_fraud_value
from hub where {where} group by all"""


CHANNEL_SNAPSHOT_SQL = with_hub("""
, t as (select segment, lifecycle_id, max(a_alert) as a, max(b_alert) as b, max(fraud) as f, max(amount) as amt
        from hub group by 1, 2),
  s as (select segment, count(*)::bigint as txns, sum(f)::bigint as fraud_txns,
               sum(a)::bigint as a_al, sum(b)::bigint as b_al, sum(a * f)::bigint as a_fa, sum(b * f)::bigint as b_fa,
               coalesce(sum(case when a = 1 and f = 1 then amt end), 0)::decimal(38,2) as a_v,
               coalesce(sum(case when b = 1 and f = 1 then amt end), 0)::decimal(38,2) as b_v,
               sum(a * b)::double / nullif(sum(case when a = 1 or b = 1 then 1 else 0 end), 0) as ja,
               sum(a * b * f)::double / nullif(sum(case when (a = 1 or b = 1) and f = 1 then 1 else 0 end), 0) as jf
        from t group by 1)
select segment, 'A' as side, txns, a_al as alerted_txns, fraud_txns, a_fa as fraud_alerted_txns,
       a_v as fraud_value, ja as jaccard_alerts, jf as jaccard_fraud from s
union all
select segment, 'B', txns, b_al, fraud_txns, b_fa, b_v, ja, jf from s""")

HOURLY_MATRIX_SQL = with_hub(f"""
, c as ({_slice_sql("segment, cast(hour(event_ts) as integer) as hour_utc")}),
  spine as (select s.segment, h.hour_utc from (select distinct segment from c) s
            cross join (select cast(range as integer) as hour_utc from range(24)) h)
select spine.segment, spine.hour_utc, coalesce(rows, 0)::bigint as rows, coalesce(a_alerts, 0)::bigint as a_alerts,
       coalesce(b_alerts, 0)::bigint as b_alerts, coalesce(both_cnt, 0)::bigint as both_cnt,
       both_cnt::double / nullif(a_alerts + b_alerts - both_cnt, 0) as jaccard,
       coalesce(a_fraud_alerts, 0)::bigint as a_fraud_alerts, coalesce(b_fraud_alerts, 0)::bigint as b_fraud_alerts,
       coalesce(a_fraud_value, 0)::decimal(38,2) as a_fraud_value, coalesce(b_fraud_value, 0)::decimal(38,2) as b_fraud_value
from spine left join c using (segment, hour_utc)""")

TIME_SLICE_SQL = with_hub(f"""
, c as ({_slice_sql("segment, cast(event_ts as date) as event_date, cast(hour(event_ts) as integer) as hour_utc")})
select *, both_cnt::double / nullif(a_alerts + b_alerts - both_cnt, 0) as jaccard from c""")

FRAUD_METRICS_SQL = with_hub("""
, s as (select segment, sum(fraud) as fraud_rows,
               coalesce(sum(case when fraud = 1 then amount end), 0) as fraud_value,
               sum(a_alert) as a_alerts, sum(a_alert * fraud) as a_fa,
               coalesce(sum(case when a_alert = 1 and fraud = 1 then amount end), 0) as a_cv,
               sum(b_alert) as b_alerts, sum(b_alert * fraud) as b_fa,
               coalesce(sum(case when b_alert = 1 and fraud = 1 then amount end), 0) as b_cv
        from hub group by 1),
  w as (select * from s union all
        select '__OVERALL__', sum(fraud_rows), sum(fraud_value), sum(a_alerts), sum(a_fa), sum(a_cv),
               sum(b_alerts), sum(b_fa), sum(b_cv) from s)
select segment, 'A' as side, a_alerts::bigint as alerts, a_fa::bigint as fraud_alerts, fraud_rows::bigint as fraud_rows,
       fraud_value::decimal(38,2) as fraud_value, a_cv::decimal(38,2) as caught_value,
       a_cv::double / nullif(fraud_value::double, 0) as vdr, (a_alerts - a_fa)::double / nullif(a_fa, 0) as fpr
from w
union all
select segment, 'B', b_alerts::bigint, b_fa::bigint, fraud_rows::bigint, fraud_value::decimal(38,2),
       b_cv::decimal(38,2), b_cv::double / nullif(fraud_value::double, 0), (b_alerts - b_fa)::double / nullif(b_fa, 0)
from w""")
