"""The row-level alert hub and the canonical two-feed shape.

``build_alert_hub`` turns the joined score table (both sides' scores on one row)
into one row per scored event with its segment, event time, local hour,
per-segment thresholds, alert flags, overlap class flags, pre-rounded agreement
flags, fraud, money amount and signed margins.  Every single-table report reads
these rows.

``conform_side_tables`` brings the separate candidate and live feeds, plus
optional later fraud confirmations, to one shape with side, segment, time,
scaled scores, fraud and alert; the two-feed reports read it.

Both are narrow per-row projections.  The thresholds, a handful of rows, are
broadcast once their number is proven small, so the event rows are not shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinscore.functions import columns as C
from twinscore.operators.small import broadcast_if_small

DEFAULT_SEGMENT = "DEFAULT"
OTHER_SEGMENT = "OTHER"

HUB_COLUMNS = [
    "lifecycle_id", "customer_id", "segment", "event_ts", "hour_local",
    "a_raw", "a_mt", "b_raw", "b_mt", "th_raw", "th_mt",
    "a_alert", "b_alert", "both_alert", "a_only_alert", "b_only_alert",
    "raw_round_match", "mt_round_match", "fraud", "fraud_type", "amount", "decision",
    "a_raw_margin", "a_mt_margin", "b_raw_margin", "b_mt_margin",
]

CONFORMED_COLUMNS = ["side", "lifecycle_id", "segment", "event_ts", "raw_x1000", "mt_x1000",
                     "fraud", "alert"]


def segment_lookup(thresholds: DataFrame) -> DataFrame:
    """Named segments (every thresholds row but DEFAULT): ``_seg_key, _known, th_raw, th_mt``.

    Broadcast when within the row bound.  A segment with two rows is an error,
    because event rows would match both.
    """
    once = F.count(F.lit(1)) == 1
    repeated = F.raise_error(F.concat(F.lit("segment_thresholds has more than one row for "), F.col("segment")))
    named = (thresholds.filter(F.col("segment") != F.lit(DEFAULT_SEGMENT)).groupBy("segment")
             .agg(F.when(once, F.lit(True)).otherwise(repeated).alias("_known"),
                  F.first("th_raw_x1000").cast("int").alias("th_raw"),
                  F.first("th_mt_x1000").cast("int").alias("th_mt"))
             .withColumnRenamed("segment", "_seg_key"))
    return broadcast_if_small(named)


def default_thresholds(thresholds: DataFrame) -> tuple[int | None, int | None]:
    """(th_raw, th_mt) of the DEFAULT row, or (None, None) when there is none; two such rows are an error."""
    n, raw, mt = (thresholds.filter(F.col("segment") == F.lit(DEFAULT_SEGMENT))
                  .agg(F.count(F.lit(1)), F.first("th_raw_x1000"), F.first("th_mt_x1000")).first())
    if n > 1:
        raise ValueError("segment_thresholds has more than one DEFAULT row")
    return raw, mt


def attach_segment(df: DataFrame, text_col: str, thresholds: DataFrame) -> DataFrame:
    """Add ``segment`` (canonical name, or OTHER) and its thresholds ``th_raw, th_mt``.

    The segment is the trimmed upper-cased text when it names a thresholds row
    other than DEFAULT; every other value (unknown, empty, null) is OTHER with
    null thresholds.
    """
    return (df.withColumn("_seg_key", C.canon_text(text_col))
            .join(segment_lookup(thresholds), on="_seg_key", how="left")
            .withColumn("segment", F.when(F.col("_known"), F.col("_seg_key")).otherwise(F.lit(OTHER_SEGMENT)))
            .drop("_seg_key", "_known"))


ROUNDED_COLUMNS = ["a_raw_x1000_rounded", "a_mt_x1000_rounded",
                   "b_raw_x1000_rounded", "b_mt_x1000_rounded"]


def build_alert_hub(events: DataFrame, thresholds: DataFrame,
                    extra: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One row per scored event (repeats kept) with alerts, overlap flags and margins.

    A side alerts when its raw score reaches the raw threshold or its mt score
    reaches the mt threshold; a comparison with a null is false, so OTHER rows
    (no thresholds) never alert.  ``extra`` names source columns to carry along
    unchanged (for example the pre-rounded scores).
    """
    base = attach_segment(events, "customer_portfolio_channel", thresholds)
    ts = C.event_time("event_received_at")
    a_raw, a_mt = F.col("a_raw_x1000"), F.col("a_mt_x1000")
    b_raw, b_mt = F.col("b_raw_x1000"), F.col("b_mt_x1000")
    th_raw, th_mt = F.col("th_raw"), F.col("th_mt")
    a_alert = C.ge_false_on_null(a_raw, th_raw) | C.ge_false_on_null(a_mt, th_mt)
    b_alert = C.ge_false_on_null(b_raw, th_raw) | C.ge_false_on_null(b_mt, th_mt)
    return base.select(
        "lifecycle_id", "customer_id", "segment",
        ts.alias("event_ts"),
        C.local_hour(ts).alias("hour_local"),
        a_raw.alias("a_raw"), a_mt.alias("a_mt"), b_raw.alias("b_raw"), b_mt.alias("b_mt"),
        th_raw, th_mt,
        C.flag(a_alert).alias("a_alert"),
        C.flag(b_alert).alias("b_alert"),
        C.flag(a_alert & b_alert).alias("both_alert"),
        C.flag(a_alert & ~b_alert).alias("a_only_alert"),
        C.flag(~a_alert & b_alert).alias("b_only_alert"),
        C.flag(C.exact_match(F.col("a_raw_x1000_rounded"), F.col("b_raw_x1000_rounded")))
        .alias("raw_round_match"),
        C.flag(C.exact_match(F.col("a_mt_x1000_rounded"), F.col("b_mt_x1000_rounded")))
        .alias("mt_round_match"),
        F.coalesce(F.col("flag_fraud"), F.lit(0)).cast("int").alias("fraud"),
        "fraud_type",
        C.amount("tran_amt").alias("amount"),
        "decision",
        (a_raw - th_raw).alias("a_raw_margin"),
        (a_mt - th_mt).alias("a_mt_margin"),
        (b_raw - th_raw).alias("b_raw_margin"),
        (b_mt - th_mt).alias("b_mt_margin"),
        *extra,
    )


def latest_tag_fraud(tags: DataFrame) -> DataFrame:
    """Per transaction, the fraud verdict of its latest labelled tag.

    Tags with a null label are ignored.  Ties on the latest ``tagged_at`` are
    true when any of them is truthy: the struct maximum orders by time, then by
    the 0/1 verdict.  Columns ``lifecycle_id, tag_fraud``.
    """
    labelled = tags.filter(F.col("fraud_label").isNotNull())
    latest = (labelled
              .groupBy("lifecycle_id")
              .agg(F.max(F.struct(F.col("tagged_at"),
                                  C.truthy("fraud_label").cast("int").alias("v"))).alias("t")))
    return latest.select("lifecycle_id", (F.col("t.v") == F.lit(1)).alias("tag_fraud"))


def _side_rows(df: DataFrame, side: str, raw: str, mt: str) -> DataFrame:
    return df.select(
        F.lit(side).alias("side"), "lifecycle_id",
        F.col("channel").alias("_channel"),
        C.event_time("event_received_at").alias("event_ts"),
        (C.nan_to_null(raw) * F.lit(1000.0)).alias("raw_x1000"),
        (C.nan_to_null(mt) * F.lit(1000.0)).alias("mt_x1000"),
        "fraud")


def conform_side_tables(live: DataFrame | None, thresholds: DataFrame,
                        candidate: DataFrame | None = None,
                        tags: DataFrame | None = None) -> DataFrame:
    """Candidate (side A) and live (side B) feeds in one canonical shape.

    The live feed is required; the candidate feed and the fraud tags are
    optional (reports over a missing side come out empty for it).  Live-side
    fraud comes from the latest labelled tag of the transaction when it has
    one, else from the feed's own label.  Thresholds are the segment's row, or
    the DEFAULT row for segments without one; a side alerts when both its raw
    and mt scores reach their thresholds.
    """
    if live is None:
        raise ValueError("the live feed is required")
    b = live.withColumn("fraud", C.truthy("fraud_label_live"))
    if tags is not None:
        b = (b.join(latest_tag_fraud(tags), on="lifecycle_id", how="left")
             .withColumn("fraud", F.coalesce(F.col("tag_fraud"), F.col("fraud")))
             .drop("tag_fraud"))
    rows = _side_rows(b, "B", "shadow_score", "mt_score_live")
    if candidate is not None:
        a = candidate.withColumn("fraud", C.truthy("fraud_label"))
        rows = _side_rows(a, "A", "raw_score", "mt_score").unionByName(rows)
    d_raw, d_mt = default_thresholds(thresholds)
    seg = attach_segment(rows, "_channel", thresholds)
    th_raw = F.coalesce(F.col("th_raw"), F.lit(d_raw).cast("int"))
    th_mt = F.coalesce(F.col("th_mt"), F.lit(d_mt).cast("int"))
    alert = F.coalesce((F.col("raw_x1000") >= th_raw) & (F.col("mt_x1000") >= th_mt),
                       F.lit(False))
    return seg.select("side", "lifecycle_id", "segment", "event_ts", "raw_x1000", "mt_x1000",
                      F.col("fraud").cast(T.BooleanType()).alias("fraud"),
                      alert.alias("alert"))


# ---- plain-SQL statements (DuckDB) ---------------------------------------------------------------
# The same hub written as plain SQL over the input tables; tests compare the
# DataFrame jobs with it.  ``with_hub(body)`` prefixes a query with the hub as a CTE.

ALERT_HUB_SQL = """
select e.lifecycle_id, e.customer_id,
       case when t.segment is not null then e.seg_key else 'OTHER' end as segment,
       e.event_ts,
       cast(hour(timezone('Europe/London', timezone('UTC', e.event_ts))) as integer) as hour_local,
       e.a_raw_x1000 as a_raw, e.a_mt_x1000 as a_mt, e.b_raw_x1000 as b_raw, e.b_mt_x1000 as b_mt,
       cast(t.th_raw_x1000 as integer) as th_raw, cast(t.th_mt_x1000 as integer) as th_mt,
       case when coalesce(e.a_raw_x1000 >= t.th_raw_x1000, false)
              or coalesce(e.a_mt_x1000 >= t.th_mt_x1000, false) then 1 else 0 end as a_alert,
       case when coalesce(e.b_raw_x1000 >= t.th_raw_x1000, false)
              or coalesce(e.b_mt_x1000 >= t.th_mt_x1000, false) then 1 else 0 end as b_alert,
       case when coalesce(e.a_raw_x1000_rounded = e.b_raw_x1000_rounded, false) then 1 else 0 end
           as raw_round_match,
       case when coalesce(e.a_mt_x1000_rounded = e.b_mt_x1000_rounded, false) then 1 else 0 end
           as mt_round_match,
       cast(coalesce(e.flag_fraud, 0) as integer) as fraud,
       e.fraud_type,
       case when regexp_full_match(trim(e.tran_amt), '-?[0-9]+(\\.[0-9]{1,2})?')
            then try_cast(trim(e.tran_amt) as decimal(18,2)) end as amount,
       e.decision,
       e.a_raw_x1000 - t.th_raw_x1000 as a_raw_margin,
       e.a_mt_x1000 - t.th_mt_x1000 as a_mt_margin,
       e.b_raw_x1000 - t.th_raw_x1000 as b_raw_margin,
       e.b_mt_x1000 - t.th_mt_x1000 as b_mt_margin,
       e.a_raw_x1000_rounded, e.a_mt_x1000_rounded, e.b_raw_x1000_rounded, e.b_mt_x1000_rounded,
       e.flag_fraud, e.actual_fraud_reason
from (select *,
             upper(trim(customer_portfolio_channel)) as seg_key,
             case when regexp_full_match(event_received_at, '[0-9]+')
                  then case when try_cast(event_received_at as bigint) <= 253402300799999
                            then make_timestamp(try_cast(event_received_at as bigint) * 1000) end
                  when regexp_full_match(event_received_at,
                       '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?Z?')
                  then try_cast(rtrim(event_received_at, 'Z') as timestamp) end as event_ts
      from scored_events) e
left join (select * from segment_thresholds where segment <> 'DEFAULT') t
       on t.segment = e.seg_key
"""

ALERT_HUB_FLAGS_SQL = f"""
select h.*,
       case when a_alert = 1 and b_alert = 1 then 1 else 0 end as both_alert,
       case when a_alert = 1 and b_alert = 0 then 1 else 0 end as a_only_alert,
       case when a_alert = 0 and b_alert = 1 then 1 else 0 end as b_only_alert
from ({ALERT_HUB_SQL}) h
"""


def with_hub(body: str) -> str:
    """``body`` prefixed with the alert hub as CTE ``hub`` (extra CTEs may follow with a comma)."""
    return f"with hub as ({ALERT_HUB_FLAGS_SQL})\n{body}"


BUILD_ALERT_HUB_SQL = with_hub("select " + ", ".join(HUB_COLUMNS) + " from hub")
