"""What the order of scores tells: how well they rank fraud, and thresholds that alert equally many rows.

Both work on counts of rows per distinct score.  Rows below a score are summed
first over whole-numbered parts of the score range and then within a part, so that
no task has to hold all scores of a segment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinscore.operators.hub import BUILD_ALERT_HUB_SQL, OTHER_SEGMENT
from twinscore.operators.positions import checkpoint_shared

OVERALL = "__OVERALL__"


def sums_below(counts: DataFrame, keys: Sequence[str], value: str, sums: Sequence[str]) -> DataFrame:
    """``counts`` with ``below_<c>`` per column of ``sums``: its sum over the same ``keys`` and smaller ``value``.

    ``value`` occurs once per key and is not null.
    """
    earlier = Window.unboundedPreceding, -1
    rows = counts.withColumn("_part", F.floor(value))
    parts = rows.groupBy(*keys, "_part").agg(*[F.sum(c).alias(c) for c in sums])
    over = Window.partitionBy(*keys).orderBy("_part").rowsBetween(*earlier)
    starts = parts.select(*keys, "_part", *[F.coalesce(F.sum(c).over(over), F.lit(0)).alias(f"_{c}") for c in sums])
    within = Window.partitionBy(*keys, "_part").orderBy(value).rowsBetween(*earlier)
    return (rows.withColumns({f"below_{c}": F.coalesce(F.sum(c).over(within), F.lit(0)) for c in sums})
            .join(starts, [*keys, "_part"])
            .select(*counts.columns, *[(F.col(f"below_{c}") + F.col(f"_{c}")).alias(f"below_{c}") for c in sums]))


def _score_pairs(hub: DataFrame) -> DataFrame:
    """Both sides' scores per row and score type, with the type's threshold."""
    pairs = [F.struct(F.lit(t).alias("score_type"), F.col(f"a_{t}").alias("a"), F.col(f"b_{t}").alias("b"),
                      F.col(f"th_{t}").alias("th")) for t in ("raw", "mt")]
    return hub.select("segment", "fraud", F.explode(F.array(*pairs)).alias("x")).select("segment", "fraud", "x.*")


def score_auc(hub: DataFrame) -> DataFrame:
    """Per segment, side and score type: the share of (fraud, other) pairs in which the fraud row scores higher.

    Equal scores count one half.  Only rows that both sides have scored take part.
    """
    pairs = _score_pairs(hub)
    both = pairs.filter("a is not null and b is not null and not isnan(a) and not isnan(b)")
    keys = ["segment", "side", "score_type"]
    sides = F.explode(F.array(*[F.struct(F.lit(s.upper()).alias("side"), F.col(s).alias("score")) for s in "ab"]))
    counts = (both.select("segment", "score_type", "fraud", sides.alias("x")).select("segment", "score_type", "fraud", "x.*")
              .groupBy(*keys, "score").agg(F.count_if(F.col("fraud") == 1).alias("frauds"), F.count("*").alias("n"))
              .select(*keys, "score", "frauds", (F.col("n") - F.col("frauds")).alias("others")))
    counts = checkpoint_shared(counts)
    overall = (counts.groupBy("side", "score_type", "score").agg(F.sum("frauds").alias("frauds"), F.sum("others").alias("others"))
               .withColumn("segment", F.lit(OVERALL)))
    # Twice the pairs won, so that halves stay whole.
    won = F.col("frauds").cast("decimal(38,0)") * (2 * F.col("below_others") + F.col("others")).cast("decimal(38,0)")
    totals = (sums_below(counts.unionByName(overall), keys, "score", ["others"])
              .groupBy(*keys).agg(F.sum("frauds").alias("fraud_rows"), F.sum("others").alias("other_rows"),
                                  F.sum(won.cast("double")).alias("won")))
    grid = (hub.select("segment").distinct().union(hub.sparkSession.createDataFrame([(OVERALL,)], "segment string"))
            .selectExpr("segment", "explode(array('A', 'B')) as side")
            .selectExpr("*", "explode(array('raw', 'mt')) as score_type"))
    return grid.join(totals, keys, "left").select(
        *keys, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("fraud_rows", "other_rows")],
        F.try_divide("won", 2.0 * F.col("fraud_rows") * F.col("other_rows")).alias("auc"))


def matched_thresholds(hub: DataFrame) -> DataFrame:
    """Per segment and score type: the candidate's lowest threshold that alerts no more rows than the live side has now."""
    pairs = _score_pairs(hub.filter(F.col("segment") != OTHER_SEGMENT))
    keys = ["segment", "score_type"]
    alerted = (F.col("b") >= F.col("th")) & ~F.isnan("b")
    live = pairs.groupBy(*keys).agg(F.first("th").alias("live_threshold"), F.count_if(alerted).alias("live_alerts"),
                                    F.count_if(alerted & (F.col("fraud") == 1)).alias("live_fraud"))
    counts = checkpoint_shared(pairs.filter("a is not null and not isnan(a)").groupBy(*keys, F.col("a").alias("score"))
                               .agg(F.count("*").alias("n"), F.count_if(F.col("fraud") == 1).alias("frauds")))
    totals = counts.groupBy(*keys).agg(F.sum("n").alias("all_n"), F.sum("frauds").alias("all_frauds"))
    reached = (sums_below(counts, keys, "score", ["n", "frauds"]).join(F.broadcast(totals), keys)
               .join(F.broadcast(live), keys)  # two rows per segment
               .filter("all_n - below_n <= live_alerts"))
    matched = reached.groupBy(*keys).agg(F.min("score").alias("matched_threshold"),
                                         F.max(F.expr("all_n - below_n")).alias("matched_alerts"),
                                         F.max(F.expr("all_frauds - below_frauds")).alias("matched_fraud"))
    return live.join(matched, keys, "left").select(
        *keys, "live_threshold", "live_alerts", "live_fraud", "matched_threshold",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("matched_alerts", "matched_fraud")])


# ---- plain-SQL statements (DuckDB) ---------------------------------------------------------------

_PAIRS_SQL = f"""
with hub as ({BUILD_ALERT_HUB_SQL}),
     p as (select segment, fraud, 'raw' as score_type, a_raw as a, b_raw as b, th_raw as th from hub
           union all select segment, fraud, 'mt', a_mt, b_mt, th_mt from hub)"""

SCORE_AUC_SQL = _PAIRS_SQL + """,
     v as (select segment, score_type, fraud, unnest(['A', 'B']) as side, unnest([a, b]) as s
           from p where a is not null and b is not null and not isnan(a) and not isnan(b)),
     w as (select * from v union all select * replace ('__OVERALL__' as segment) from v),
     c as (select segment, side, score_type, s, count(*) filter (where fraud = 1) as f,
                  count(*) filter (where fraud <> 1) as o from w group by all),
     r as (select *, coalesce(sum(o) over (partition by segment, side, score_type order by s
                                           rows between unbounded preceding and 1 preceding), 0) as less from c),
     t as (select segment, side, score_type, sum(f) as f, sum(o) as o, sum(f * (less + o / 2.0)) as won from r group by all),
     g as (select * from (select distinct segment from hub union select '__OVERALL__')
           cross join (select unnest(['A', 'B']) as side) cross join (select unnest(['raw', 'mt']) as score_type))
select g.*, coalesce(f, 0)::bigint as fraud_rows, coalesce(o, 0)::bigint as other_rows, won / nullif(f * o, 0) as auc
from g left join t using (segment, side, score_type)"""

MATCHED_THRESHOLDS_SQL = _PAIRS_SQL + """,
     q as (select * replace (case when not isnan(a) then a end as a, case when not isnan(b) then b end as b)
           from p where segment <> 'OTHER'),
     l as (select segment, score_type, first(th) as th, count(*) filter (where b >= th) as n,
                  count(*) filter (where b >= th and fraud = 1) as f from q group by all),
     m as (select l.*, (select min(x.a) from (select distinct segment, score_type, a from q) x
                        where x.segment = l.segment and x.score_type = l.score_type
                          and (select count(*) from q where q.segment = x.segment and q.score_type = x.score_type
                                                        and q.a >= x.a) <= l.n) as t from l)
select segment, score_type, th as live_threshold, n as live_alerts, f as live_fraud, t as matched_threshold,
       (select count(*) from q where q.segment = m.segment and q.score_type = m.score_type and q.a >= m.t) as matched_alerts,
       (select count(*) from q where q.segment = m.segment and q.score_type = m.score_type and q.a >= m.t and fraud = 1)
       as matched_fraud
from m"""
