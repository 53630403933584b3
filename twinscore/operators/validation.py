"""Does a re-run of the candidate simulation give the scores that were recorded beside the live ones?

Both tables are brought to one shape and reduced to one row per transaction in
a single aggregation, so no join is needed and repeated rows do not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinscore.functions import columns as C

# Largest difference of scores that are still equal, on the x1000 scale.
TOLERANCE = 1e-6


def aligned_scores(rerun: DataFrame, recorded: DataFrame) -> DataFrame:
    """Rows of both tables as lifecycle_id, is_rerun, raw, mt on the x1000 scale; NaN becomes null."""
    def side(df: DataFrame, is_rerun: bool, raw: Column, mt: Column) -> DataFrame:
        return df.select("lifecycle_id", F.lit(is_rerun).alias("is_rerun"), raw.alias("raw"), mt.alias("mt"))
    return (side(rerun, True, C.nan_to_null("raw_score") * F.lit(1000.0), C.nan_to_null("mt_score") * F.lit(1000.0))
            .unionByName(side(recorded, False, C.nan_to_null("a_raw_x1000"), C.nan_to_null("a_mt_x1000"))))


def best_scores(aligned: DataFrame) -> DataFrame:
    """Per transaction the greatest scores of each table, and which tables have it."""
    again = F.col("is_rerun")
    return aligned.groupBy("lifecycle_id").agg(
        F.max(F.when(again, F.col("raw"))).alias("rerun_raw"), F.max(F.when(again, F.col("mt"))).alias("rerun_mt"),
        F.max(F.when(~again, F.col("raw"))).alias("recorded_raw"),
        F.max(F.when(~again, F.col("mt"))).alias("recorded_mt"),
        F.max(again).alias("in_rerun"), F.max(~again).alias("in_recorded"))


def rerun_status(best: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Status per transaction: found in one table only, MISMATCH, MATCH, or INCOMPLETE where scores are missing."""
    raw, mt = (F.abs(F.col(f"rerun_{k}") - F.col(f"recorded_{k}")) for k in ("raw", "mt"))
    apart = F.coalesce(raw > tolerance, F.lit(False)) | F.coalesce(mt > tolerance, F.lit(False))
    status = (F.when(~F.col("in_recorded"), "RERUN_ONLY").when(~F.col("in_rerun"), "RECORDED_ONLY")
              .when(apart, "MISMATCH").when(raw.isNotNull() & mt.isNotNull(), "MATCH").otherwise("INCOMPLETE"))
    return best.select("lifecycle_id", "rerun_raw", "rerun_mt", "recorded_raw", "recorded_mt", status.alias("status"))


# ---- plain-SQL statement (DuckDB) ----------------------------------------------------------------

RERUN_VALIDATION_SQL = """
with n as (select lifecycle_id, max(raw_score) filter (where not isnan(raw_score)) * 1000 as rerun_raw,
                  max(mt_score) filter (where not isnan(mt_score)) * 1000 as rerun_mt from candidate_scores group by 1),
     o as (select lifecycle_id, max(a_raw_x1000) filter (where not isnan(a_raw_x1000)) as recorded_raw,
                  max(a_mt_x1000) filter (where not isnan(a_mt_x1000)) as recorded_mt from scored_events group by 1)
select coalesce(n.lifecycle_id, o.lifecycle_id) as lifecycle_id, rerun_raw, rerun_mt, recorded_raw, recorded_mt,
       case when o.lifecycle_id is null then 'RERUN_ONLY' when n.lifecycle_id is null then 'RECORDED_ONLY'
            when coalesce(abs(rerun_raw - recorded_raw) > 1e-6, false)
              or coalesce(abs(rerun_mt - recorded_mt) > 1e-6, false) then 'MISMATCH'
            when rerun_raw is not null and rerun_mt is not null and recorded_raw is not null
              and recorded_mt is not null then 'MATCH'
            else 'INCOMPLETE' end as status
from n full join o on n.lifecycle_id = o.lifecycle_id"""
