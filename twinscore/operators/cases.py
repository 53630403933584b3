"""Investigation cases: a customer's alerts that follow each other within a day.

Alerts of one customer in the same slot of ``gap_hours`` always belong together.  So
alerts are first summed up per slot, and cases are cut between the slots: a customer
with very many alerts costs one row per slot in the windows, not one per alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinscore.operators.hub import BUILD_ALERT_HUB_SQL
from twinscore.operators.positions import checkpoint_shared

GAP_HOURS = 24


def alert_cases(hub: DataFrame, gap_hours: int = GAP_HOURS) -> DataFrame:
    """One row per case: its span, transactions of each side, first alerts, who raised it, and fraud."""
    gap = gap_hours * 3_600_000_000
    micros, customer = F.unix_micros("event_ts"), F.struct("customer_id").alias("_c")  # nulls are one customer
    alerts = (hub.filter("event_ts is not null and (a_alert = 1 or b_alert = 1)")
              .groupBy(customer, F.floor(micros / gap).alias("_slot"), "lifecycle_id")
              .agg(F.min("event_ts").alias("start"), F.max("event_ts").alias("end"), F.max("a_alert").alias("a"),
                   F.max("b_alert").alias("b"), F.min(F.when(F.col("a_alert") == 1, F.col("event_ts"))).alias("a_first"),
                   F.min(F.when(F.col("b_alert") == 1, F.col("event_ts"))).alias("b_first"), F.max("fraud").alias("fraud")))
    alerts = checkpoint_shared(alerts)
    in_order = Window.partitionBy("_c").orderBy("_slot")
    slots = alerts.groupBy("_c", "_slot").agg(F.min("start").alias("first"), F.max("end").alias("last"))
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    opened = F.when(pause.isNull() | (pause > gap), F.col("first"))
    cases = slots.withColumn("case_start", opened).select(
        "_c", "_slot", F.last("case_start", ignorenulls=True).over(in_order).alias("case_start"))
    per_txn = (alerts.join(cases, ["_c", "_slot"]).groupBy("_c", "case_start", "lifecycle_id")
               .agg(F.max("end").alias("end"), F.max("a").alias("a"), F.max("b").alias("b"), F.min("a_first").alias("a_first"),
                    F.min("b_first").alias("b_first"), F.max("fraud").alias("fraud")))
    found = per_txn.groupBy("_c", "case_start").agg(
        F.max("end").alias("case_end"), F.count("*").alias("txns"), F.sum("a").cast("long").alias("a_txns"),
        F.sum("b").cast("long").alias("b_txns"), F.min("a_first").alias("a_first"), F.min("b_first").alias("b_first"),
        F.max("fraud").alias("fraud"))
    raised = F.when(F.col("b_txns") == 0, "A_ONLY").when(F.col("a_txns") == 0, "B_ONLY").otherwise("BOTH")
    return found.select("_c.customer_id", "case_start", "case_end", "txns", "a_txns", "b_txns", "a_first", "b_first",
                        raised.alias("raised_by"), (F.col("fraud") == 1).cast("int").alias("fraud"))


# ---- plain-SQL statement (DuckDB) ----------------------------------------------------------------

ALERT_CASES_SQL = f"""
with h as (select * from ({BUILD_ALERT_HUB_SQL}) where event_ts is not null and (a_alert = 1 or b_alert = 1)),
     o as (select *, case when event_ts - lag(event_ts) over w <= interval 24 hours then 0 else 1 end as opens
           from h window w as (partition by customer_id order by event_ts)),
     c as (select *, sum(opens) over (partition by customer_id order by event_ts rows unbounded preceding) as k from o)
select customer_id, min(event_ts) as case_start, max(event_ts) as case_end, count(distinct lifecycle_id) as txns,
       count(distinct lifecycle_id) filter (where a_alert = 1) as a_txns,
       count(distinct lifecycle_id) filter (where b_alert = 1) as b_txns,
       min(event_ts) filter (where a_alert = 1) as a_first, min(event_ts) filter (where b_alert = 1) as b_first,
       case when max(b_alert) = 0 then 'A_ONLY' when max(a_alert) = 0 then 'B_ONLY' else 'BOTH' end as raised_by,
       max(case when fraud = 1 then 1 else 0 end)::int as fraud
from c group by customer_id, k"""
