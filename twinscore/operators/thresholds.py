"""Candidate alerts under moved thresholds, and fraud caught by the time its labels are known."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinscore.functions import columns as C
from twinscore.operators.hub import OTHER_SEGMENT, with_hub

# Moves of the candidate's thresholds, on the x1000 scale.
SHIFTS = [-50, -25, -10, -5, -1, 0, 1, 5, 10, 25, 50]

# Days after an event at which its fraud label is looked up.
MATURITY_DAYS = [7, 14, 21, 28, 35, 42]


def threshold_what_if(hub: DataFrame, shifts: Sequence[int] = tuple(SHIFTS)) -> DataFrame:
    """Per segment and shift of the candidate's thresholds: its alerts, fraud caught, and overlap with the live side.

    A row that alerts at one shift alerts at every lower one, so rows are
    counted once, by the highest shift at which they alert; the few counts are
    then summed per shift.
    """
    def alerts(shift: int):
        return (C.ge_false_on_null(F.col("a_raw"), F.col("th_raw") + shift)
                | C.ge_false_on_null(F.col("a_mt"), F.col("th_mt") + shift))
    highest = F.lit(None).cast("int")
    for shift in sorted(shifts):
        highest = F.when(alerts(shift), F.lit(shift)).otherwise(highest)
    live, fraud = F.col("b_alert") == 1, F.col("fraud") == 1
    counts = (hub.filter(F.col("segment") != OTHER_SEGMENT).groupBy("segment", highest.alias("highest"))
              .agg(F.count("*").alias("n"), C.count_if(live).alias("live"), C.count_if(fraud).alias("fraud"),
                   F.sum(F.when(fraud, F.col("amount"))).alias("value")))
    hit = F.col("highest") >= F.col("shift")

    def total(name: str, where=None):
        kept = F.col(name) if where is None else F.when(where, F.col(name))
        return F.coalesce(F.sum(kept), F.lit(0))
    out = (counts.withColumn("shift", F.explode(F.array(*[F.lit(s) for s in shifts]))).groupBy("segment", "shift")
           .agg(total("n", hit).alias("a_alerts"), total("live").alias("b_alerts"),
                total("live", hit).alias("both_alerts"), total("fraud", hit).alias("a_fraud_alerts"),
                total("value", hit).cast("decimal(38,2)").alias("a_fraud_value")))
    return out.withColumn("jaccard", C.ratio(F.col("both_alerts"),
                                             F.col("a_alerts") + F.col("b_alerts") - F.col("both_alerts")))


def fraud_label_maturity(hub: DataFrame, tags: DataFrame, days: Sequence[int] = tuple(MATURITY_DAYS)) -> DataFrame:
    """Per number of days after the event: transactions labelled by then, and labelled fraud that each side caught.

    The latest label up to that time counts; of labels of one time, a truthy one.
    """
    txns = (hub.groupBy("lifecycle_id").agg(F.min("event_ts").alias("ts"), F.max("a_alert").alias("a"),
                                            F.max("b_alert").alias("b")).filter("ts is not null"))
    labels = (tags.filter("fraud_label is not null")
              .select("lifecycle_id", "tagged_at", C.truthy("fraud_label").alias("fraud")))
    age = F.unix_micros("tagged_at") - F.unix_micros("ts")
    known = (labels.join(txns, "lifecycle_id").groupBy("lifecycle_id", "a", "b")
             .agg(*[F.max(F.when(age <= F.lit(d * 86_400_000_000), F.struct("tagged_at", "fraud"))).alias(f"d{d}")
                    for d in days]))
    counts = []
    for d in days:
        fraud = F.col(f"d{d}.fraud")
        counts.append(F.struct(F.lit(d).alias("days"), F.count(f"d{d}").alias("tagged"),
                               C.count_if(fraud).alias("known_fraud"), C.count_if(fraud & (F.col("a") == 1)).alias("a_caught"),
                               C.count_if(fraud & (F.col("b") == 1)).alias("b_caught")))
    return (known.agg(F.array(*counts).alias("rows")).select(F.inline("rows"))
            .withColumn("a_rate", C.ratio(F.col("a_caught"), F.col("known_fraud")))
            .withColumn("b_rate", C.ratio(F.col("b_caught"), F.col("known_fraud"))))


# ---- plain-SQL statements (DuckDB) ---------------------------------------------------------------

THRESHOLD_WHAT_IF_SQL = with_hub("""
, s as (select unnest([-50, -25, -10, -5, -1, 0, 1, 5, 10, 25, 50]) as shift),
  r as (select segment, shift, b_alert = 1 as b, fraud = 1 as f, amount,
               coalesce(a_raw >= th_raw + shift, false) or coalesce(a_mt >= th_mt + shift, false) as a
        from hub, s where segment <> 'OTHER')
select segment, shift, count(*) filter (where a) as a_alerts, count(*) filter (where b) as b_alerts,
       count(*) filter (where a and b) as both_alerts, count(*) filter (where a and f) as a_fraud_alerts,
       coalesce(sum(amount) filter (where a and f), 0) as a_fraud_value,
       count(*) filter (where a and b) / nullif(count(*) filter (where a or b), 0) as jaccard
from r group by 1, 2""")

FRAUD_LABEL_MATURITY_SQL = with_hub("""
, t as (select lifecycle_id, min(event_ts) as ts, max(a_alert) as a, max(b_alert) as b from hub group by 1
        having min(event_ts) is not null),
  d as (select unnest([7, 14, 21, 28, 35, 42]) as days),
  l as (select distinct lifecycle_id, tagged_at::timestamp as tagged_at,
               coalesce(lower(trim(fraud_label)) in ('1', 'true', 't', 'yes', 'y')
                        or try_cast(trim(fraud_label) as double) = 1, false) as fraud
        from fraud_tags where fraud_label is not null),
  k as (select days, t.lifecycle_id, a, b, arg_max(fraud, (tagged_at, fraud)) as fraud
        from t join l using (lifecycle_id), d where tagged_at <= ts + days * interval 24 hour group by all)
select d.days, count(k.days) as tagged, count(*) filter (where fraud) as known_fraud,
       count(*) filter (where fraud and a = 1) as a_caught, count(*) filter (where fraud and b = 1) as b_caught,
       count(*) filter (where fraud and a = 1) / nullif(count(*) filter (where fraud), 0) as a_rate,
       count(*) filter (where fraud and b = 1) / nullif(count(*) filter (where fraud), 0) as b_rate
from d left join k on k.days = d.days group by 1""")
