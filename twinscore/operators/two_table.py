"""Transaction-level overlap between the separate candidate and live feeds.

Both feeds arrive conformed and unioned (``hub.conform_side_tables``).  One
aggregation keyed by (segment, lifecycle_id) over that union yields, per
transaction, whether each side alerted, alerted on fraud, and its earliest
alerted time: the intersection and both differences come out of that single
shuffle instead of an inner join plus two anti joins.  Repeated rows collapse
in the same step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinscore.functions import columns as C
from twinscore.operators.hub import with_hub


def _side(name: str) -> Column:
    return F.col("side") == F.lit(name)


def pair_flags(conformed: DataFrame) -> DataFrame:
    """One row per alerted (segment, lifecycle_id) with each side's alert, fraud-alert and first alert time.

    Rows without an alert are left out before the shuffle.
    """
    alerted = F.col("alert")
    fraud_alerted = alerted & F.col("fraud")
    return conformed.filter(alerted).groupBy("segment", "lifecycle_id").agg(
        F.max(_side("A") & alerted).alias("a"),
        F.max(_side("B") & alerted).alias("b"),
        F.max(_side("A") & fraud_alerted).alias("af"),
        F.max(_side("B") & fraud_alerted).alias("bf"),
        F.min(F.when(_side("A") & alerted, F.col("event_ts"))).alias("a_ts"),
        F.min(F.when(_side("B") & alerted, F.col("event_ts"))).alias("b_ts"))


def two_table_overlap(conformed: DataFrame) -> DataFrame:
    """Per segment: transactions alerted by A, by B, by both and by one side only."""
    a, b = F.col("a"), F.col("b")
    out = pair_flags(conformed).filter(a | b).groupBy("segment").agg(
        C.count_if(a).alias("a_txns"), C.count_if(b).alias("b_txns"),
        C.count_if(a & b).alias("both_txns"),
        C.count_if(a & ~b).alias("a_only_txns"), C.count_if(~a & b).alias("b_only_txns"))
    return out.select("segment", "a_txns", "b_txns", "both_txns", "a_only_txns", "b_only_txns",
                      C.ratio(F.col("both_txns"), F.col("a_txns")).alias("overlap_vs_a"),
                      C.ratio(F.col("both_txns"), F.col("b_txns")).alias("overlap_vs_b"))


def two_table_fraud_overlap(conformed: DataFrame) -> DataFrame:
    """Per segment: transactions whose fraud alerts come from both, only A or only B."""
    af, bf = F.col("af"), F.col("bf")
    return pair_flags(conformed).filter(af | bf).groupBy("segment").agg(
        C.count_if(af & bf).alias("both_txns"),
        C.count_if(af & ~bf).alias("a_only_txns"),
        C.count_if(~af & bf).alias("b_only_txns"))


def two_table_side_summary(conformed: DataFrame) -> DataFrame:
    """Per segment and side: rows, transactions, alerted rows and alerted fraud rows."""
    return conformed.groupBy("segment", "side").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("lifecycle_id").alias("txns"),
        C.count_if(F.col("alert")).alias("alerted_rows"),
        C.count_if(F.col("alert") & F.col("fraud")).alias("fraud_alerted_rows"))


def overlap_by_hour(conformed: DataFrame) -> DataFrame:
    """UTC hour of day of shared and one-sided alerted transactions, with fraud in each.

    A transaction's hour is that of its earliest alerted row on the class side
    (B for BOTH and B_ONLY, A for A_ONLY); null when no such time parses.
    """
    a, b = F.col("a"), F.col("b")
    pairs = pair_flags(conformed).filter(a | b)
    cls_b = b  # BOTH and B_ONLY take the live side's time and fraud
    hour = C.utc_hour(F.when(cls_b, F.col("b_ts")).otherwise(F.col("a_ts")))
    fraud = F.when(cls_b, F.col("bf")).otherwise(F.col("af"))
    both, a_only, b_only = a & b, a & ~b, ~a & b
    return pairs.groupBy(hour.alias("hour_utc")).agg(
        C.count_if(both).alias("both_txns"), C.count_if(a_only).alias("a_only_txns"),
        C.count_if(b_only).alias("b_only_txns"),
        C.count_if(both & fraud).alias("fraud_both"), C.count_if(a_only & fraud).alias("fraud_a_only"),
        C.count_if(b_only & fraud).alias("fraud_b_only"))


def mismatch_features(hub: DataFrame, features: DataFrame) -> DataFrame:
    """For transactions only the live side alerts on, per feature how often the sides' values differ.

    A side's value of a feature is the largest non-null value recorded for
    (transaction, side, feature).  The feature rows are first semi-joined to
    the transactions of interest, then aggregated by (transaction, feature) on
    the same hash partitioning, then per feature with partial aggregation.
    """
    txns = hub.filter(F.col("b_only_alert") == 1).select("lifecycle_id").distinct()
    feats = features.filter(F.col("side").isin("candidate", "live"))
    wanted = feats.join(txns, "lifecycle_id", "left_semi")
    per_txn = wanted.groupBy("lifecycle_id", "feature").agg(
        F.max(F.when(F.col("side") == "candidate", F.col("value"))).alias("av"),
        F.max(F.when(F.col("side") == "live", F.col("value"))).alias("bv"))
    ap, bp = F.col("av").isNotNull(), F.col("bv").isNotNull()
    out = per_txn.filter(ap | bp).groupBy("feature").agg(
        C.count_if(ap | bp).alias("txns"),
        C.count_if(ap & bp).alias("both_present"),
        C.count_if(ap & bp & (F.col("av") != F.col("bv"))).alias("differ"),
        C.count_if(~ap & bp).alias("a_missing"),
        C.count_if(ap & ~bp).alias("b_missing"))
    return out.select("feature", "txns", "both_present", "differ",
                      C.ratio(F.col("differ"), F.col("both_present")).alias("differ_rate"),
                      "a_missing", "b_missing")


def mismatch_case_file(hub: DataFrame, features: DataFrame) -> DataFrame:
    """Every transaction that only the live side alerts, with both sides' value of each feature and a finding.

    A transaction without any value has one row, NO_FEATURES.  Only alerted or
    fraudulent rows of the hub are shuffled.
    """
    live_only = F.col("b_only_alert") == 1
    cases = (hub.filter(live_only | (F.col("fraud") == 1)).groupBy("lifecycle_id")
             .agg(F.max(F.when(live_only, F.greatest("b_raw_margin", "b_mt_margin"))).alias("live_margin"),
                  F.max("fraud").alias("fraud"), F.max("b_only_alert").alias("_case"))
             .filter("_case = 1").drop("_case"))
    a, b = F.col("candidate_value"), F.col("live_value")
    values = (features.filter(F.col("side").isin("candidate", "live"))
              .select("lifecycle_id", "feature", "side", C.nan_to_null("value").alias("value")).filter("value is not null"))
    sides = (cases.join(values, "lifecycle_id", "left").groupBy("lifecycle_id", "feature", "live_margin", "fraud")
             .agg(F.max(F.when(_side("candidate"), F.col("value"))).alias("candidate_value"),
                  F.max(F.when(_side("live"), F.col("value"))).alias("live_value")))
    finding = (F.when(a.isNull() & b.isNull(), "NO_FEATURES").when(a.isNull(), "CANDIDATE_MISSING")
               .when(b.isNull(), "LIVE_MISSING").when(a == b, "SAME").otherwise("DIFFERENT"))
    return sides.select("lifecycle_id", "feature", a, b, finding.alias("finding"), "live_margin", "fraud")


def join_side_feeds(conformed: DataFrame) -> DataFrame:
    """Every live score with the candidate score that was current at its time, and candidate scores without a live one.

    Both feeds go through one window per transaction, a handful of rows each.
    """
    a = _side("A") & F.col("event_ts").isNotNull()
    order = [F.col(c).asc_nulls_first() for c in ("event_ts", "side", "raw_x1000", "mt_x1000")]
    txn = Window.partitionBy("lifecycle_id")
    current = F.last(F.when(a, F.struct("event_ts", "raw_x1000", "mt_x1000")), ignorenulls=True).over(
        txn.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = conformed.withColumn("_live", F.max(_side("B")).over(txn)).withColumn("_a", current)
    live = _side("B")
    status = F.when(~live, "CANDIDATE_ONLY").when(F.col("_a").isNull(), "LIVE_ONLY").otherwise("PAIRED")

    def of_live(c):
        return F.when(live, F.col(c))
    own = F.struct("event_ts", "raw_x1000", "mt_x1000")
    return (rows.filter(live | ~F.col("_live"))
            .withColumn("_a", F.when(~live, own).when(F.col("event_ts").isNotNull(), F.col("_a")))
            .select("lifecycle_id", "segment", "fraud", F.col("_a.event_ts").alias("a_event_ts"),
                    F.col("_a.raw_x1000").alias("a_raw"), F.col("_a.mt_x1000").alias("a_mt"),
                    of_live("event_ts").alias("b_event_ts"), of_live("raw_x1000").alias("b_raw"),
                    of_live("mt_x1000").alias("b_mt"), status.alias("status")))


def feature_name_check(features: DataFrame) -> DataFrame:
    """For each candidate feature, the live feature that has the same values, whatever its name.

    Values meet within their transaction, so a common value makes no large group.
    """
    values = (features.select("lifecycle_id", "side", "feature", C.nan_to_null("value").alias("value"))
              .filter("value is not null").groupBy("lifecycle_id", "side", "feature").agg(F.max("value").alias("value")))
    candidate, live = (values.filter(_side(s)).select("lifecycle_id", F.col("feature").alias(f"{s}_feature"),
                                                      F.col("value").alias(s)) for s in ("candidate", "live"))
    agreeing = (candidate.join(live, "lifecycle_id").groupBy("candidate_feature", "live_feature")
                .agg(F.count("*").alias("shared"), C.count_if(F.col("candidate") == F.col("live")).alias("agreeing")))
    first = F.row_number().over(Window.partitionBy("candidate_feature").orderBy(F.col("agreeing").desc(), "live_feature"))
    best = agreeing.filter("agreeing > 0").withColumn("_r", first).filter("_r = 1").drop("_r")
    found = candidate.select("candidate_feature").distinct().join(best, "candidate_feature", "left")
    rest = live.select("live_feature").distinct().join(best, "live_feature", "left_anti")
    finding = (F.when(F.col("candidate_feature").isNull(), "LIVE_ONLY").when(F.col("live_feature").isNull(), "UNMATCHED")
               .when(F.col("live_feature") == F.col("candidate_feature"), "SAME_NAME").otherwise("RENAMED"))
    return (found.unionByName(rest, allowMissingColumns=True)
            .select("candidate_feature", "live_feature", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("shared", "agreeing")],
                    C.ratio(F.col("agreeing"), F.col("shared")).alias("agree_rate"), finding.alias("finding")))


# ---- plain-SQL statements (DuckDB) ---------------------------------------------------------------

def _truthy_sql(x: str) -> str:
    return (f"coalesce(lower(trim({x})) in ('1', 'true', 't', 'yes', 'y') "
            f"or try_cast(trim({x}) as double) = 1, false)")


def _ts_sql(x: str) -> str:
    return (f"case when regexp_full_match({x}, '[0-9]+') then make_timestamp(try_cast({x} as bigint) * 1000) "
            f"else try_cast({x} as timestamp) end")


def _x1000_sql(x: str) -> str:
    return f"(case when isnan({x}) then null else {x} end) * 1000.0"


CONFORMED_SIDES_SQL = f"""
with tl as (select lifecycle_id, tagged_at, {_truthy_sql('fraud_label')} as v
            from fraud_tags where fraud_label is not null),
     tg as (select tl.lifecycle_id, bool_or(tl.v) as tag_fraud
            from tl join (select lifecycle_id, max(tagged_at) as mt from tl group by 1) m
              on tl.lifecycle_id = m.lifecycle_id and tl.tagged_at = m.mt
            group by 1),
     s as (select 'A' as side, lifecycle_id, channel, event_received_at, {_x1000_sql('raw_score')} as raw_x1000,
                  {_x1000_sql('mt_score')} as mt_x1000, {_truthy_sql('fraud_label')} as fraud
           from candidate_scores
           union all
           select 'B', l.lifecycle_id, l.channel, l.event_received_at, {_x1000_sql('l.shadow_score')},
                  {_x1000_sql('l.mt_score_live')}, coalesce(tg.tag_fraud, {_truthy_sql('l.fraud_label_live')})
           from live_scores l left join tg on tg.lifecycle_id = l.lifecycle_id),
     th as (select * from segment_thresholds where segment <> 'DEFAULT'),
     d as (select th_raw_x1000 as dr, th_mt_x1000 as dm from segment_thresholds where segment = 'DEFAULT'),
     conf as (select s.side, s.lifecycle_id,
                     case when th.segment is not null then th.segment else 'OTHER' end as segment,
                     {_ts_sql('s.event_received_at')} as event_ts, s.raw_x1000, s.mt_x1000, s.fraud,
                     coalesce(s.raw_x1000 >= coalesce(th.th_raw_x1000, d.dr)
                              and s.mt_x1000 >= coalesce(th.th_mt_x1000, d.dm), false) as alert
              from s left join th on th.segment = upper(trim(s.channel)) left join d on true)
"""

CONFORM_SIDE_TABLES_SQL = CONFORMED_SIDES_SQL + "select * from conf"

_PAIRS_SQL = """
, p as (select segment, lifecycle_id, bool_or(side = 'A' and alert) as a, bool_or(side = 'B' and alert) as b,
               bool_or(side = 'A' and alert and fraud) as af, bool_or(side = 'B' and alert and fraud) as bf,
               min(case when side = 'A' and alert then event_ts end) as a_ts,
               min(case when side = 'B' and alert then event_ts end) as b_ts
        from conf group by 1, 2)
"""

TWO_TABLE_OVERLAP_SQL = CONFORMED_SIDES_SQL + _PAIRS_SQL + """
select segment, count(*) filter (where a)::bigint as a_txns, count(*) filter (where b)::bigint as b_txns,
       count(*) filter (where a and b)::bigint as both_txns, count(*) filter (where a and not b)::bigint as a_only_txns,
       count(*) filter (where b and not a)::bigint as b_only_txns,
       count(*) filter (where a and b)::double / nullif(count(*) filter (where a), 0) as overlap_vs_a,
       count(*) filter (where a and b)::double / nullif(count(*) filter (where b), 0) as overlap_vs_b
from p where a or b group by segment"""

TWO_TABLE_FRAUD_OVERLAP_SQL = CONFORMED_SIDES_SQL + _PAIRS_SQL + """
select segment, count(*) filter (where af and bf)::bigint as both_txns,
       count(*) filter (where af and not bf)::bigint as a_only_txns,
       count(*) filter (where bf and not af)::bigint as b_only_txns
from p where af or bf group by segment"""

OVERLAP_BY_HOUR_SQL = CONFORMED_SIDES_SQL + _PAIRS_SQL + """
select cast(hour(case when b then b_ts else a_ts end) as integer) as hour_utc,
       count(*) filter (where a and b)::bigint as both_txns, count(*) filter (where a and not b)::bigint as a_only_txns,
       count(*) filter (where b and not a)::bigint as b_only_txns,
       count(*) filter (where a and b and bf)::bigint as fraud_both,
       count(*) filter (where a and not b and af)::bigint as fraud_a_only,
       count(*) filter (where b and not a and bf)::bigint as fraud_b_only
from p where a or b group by 1"""

MISMATCH_FEATURES_SQL = with_hub("""
, t as (select distinct lifecycle_id from hub where b_only_alert = 1),
  f as (select lifecycle_id, feature, max(case when side = 'candidate' then value end) as av,
               max(case when side = 'live' then value end) as bv
        from txn_features where side in ('candidate', 'live') and lifecycle_id in (select lifecycle_id from t)
        group by 1, 2)
select feature, count(*) filter (where av is not null or bv is not null)::bigint as txns,
       count(*) filter (where av is not null and bv is not null)::bigint as both_present,
       count(*) filter (where av <> bv)::bigint as differ,
       count(*) filter (where av <> bv)::double / nullif(count(*) filter (where av is not null and bv is not null), 0)
         as differ_rate,
       count(*) filter (where av is null and bv is not null)::bigint as a_missing,
       count(*) filter (where av is not null and bv is null)::bigint as b_missing
from f group by feature""")

MISMATCH_CASE_FILE_SQL = with_hub("""
, t as (select lifecycle_id, max(greatest(b_raw_margin, b_mt_margin)) filter (where b_only_alert = 1) as live_margin,
               max(fraud) as fraud from hub group by 1 having max(b_only_alert) = 1),
  f as (select lifecycle_id, feature, max(value) filter (where side = 'candidate') as candidate_value,
               max(value) filter (where side = 'live') as live_value
        from txn_features where side in ('candidate', 'live') and not isnan(value) group by 1, 2)
select t.lifecycle_id, feature, candidate_value, live_value,
       case when candidate_value is null and live_value is null then 'NO_FEATURES'
            when candidate_value is null then 'CANDIDATE_MISSING' when live_value is null then 'LIVE_MISSING'
            when candidate_value = live_value then 'SAME' else 'DIFFERENT' end as finding, live_margin, fraud
from t left join f on t.lifecycle_id = f.lifecycle_id""")


JOIN_SIDE_FEEDS_SQL = CONFORMED_SIDES_SQL + """
, b as (select *, row_number() over () as n from conf where side = 'B'),
  p as (select b.n, a.event_ts, a.raw_x1000, a.mt_x1000,
               row_number() over (partition by b.n order by a.event_ts desc, a.raw_x1000 desc nulls last,
                                                            a.mt_x1000 desc nulls last) as r
        from b join conf a on a.side = 'A' and a.lifecycle_id = b.lifecycle_id and a.event_ts <= b.event_ts)
select b.lifecycle_id, b.segment, b.fraud, p.event_ts as a_event_ts, p.raw_x1000 as a_raw, p.mt_x1000 as a_mt,
       b.event_ts as b_event_ts, b.raw_x1000 as b_raw, b.mt_x1000 as b_mt,
       case when p.n is null then 'LIVE_ONLY' else 'PAIRED' end as status
from b left join p on p.n = b.n and p.r = 1
union all
select lifecycle_id, segment, fraud, event_ts, raw_x1000, mt_x1000, null, null, null, 'CANDIDATE_ONLY'
from conf where side = 'A' and lifecycle_id not in (select lifecycle_id from b)"""

FEATURE_NAME_CHECK_SQL = """
with v as (select lifecycle_id, side, feature, max(value) as value from txn_features
           where value is not null and not isnan(value) group by all),
     p as (select c.feature as candidate_feature, l.feature as live_feature, count(*) as shared,
                  count(*) filter (where c.value = l.value) as agreeing
           from v c join v l using (lifecycle_id) where c.side = 'candidate' and l.side = 'live' group by all),
     b as (select * from p where agreeing > 0
           qualify row_number() over (partition by candidate_feature order by agreeing desc, live_feature) = 1),
     f as (select c.feature as candidate_feature, b.* exclude (candidate_feature)
           from (select distinct feature from v where side = 'candidate') c left join b on b.candidate_feature = c.feature
           union all select null, feature, null, null from (select distinct feature from v where side = 'live')
           where feature not in (select live_feature from b))
select candidate_feature, live_feature, coalesce(shared, 0) as shared, coalesce(agreeing, 0) as agreeing,
       agreeing / shared as agree_rate,
       case when candidate_feature is null then 'LIVE_ONLY' when live_feature is null then 'UNMATCHED'
            when candidate_feature = live_feature then 'SAME_NAME' else 'RENAMED' end as finding
from f"""
