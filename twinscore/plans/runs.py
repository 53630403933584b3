"""Report runs: build the row-level tables once, then write every summary.

A run materialises its row-level table (the alert hub, or the conformed
feeds) as parquet first and reads the summaries from that copy: the raw input
is parsed once, the lineage is cut (a lost executor reruns one summary, not
the whole chain), and each summary scans only the narrow columns it needs.
Every output is replaced on each run (see ``sources.sinks``).  A run returns a manifest with one row
per written table: name, path and row count, counted from the written files.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinscore.functions import columns as C
from twinscore.operators import diagnostics as D
from twinscore.operators import hub as H
from twinscore.operators import measurements as M
from twinscore.operators import mismatch as N
from twinscore.operators import overlap as O
from twinscore.operators import two_table as W
from twinscore.operators import validation as V
from twinscore.session import shared_dir
from twinscore.sources.sinks import publish_csv, publish_table
from twinscore.sources.versions import VersionedResult
from twinscore.sources.tables import read_optional_table, read_required_table, read_table

log = logging.getLogger(__name__)


def _manifest(spark: SparkSession, written: list[tuple[str, str, str]]) -> DataFrame:
    parts = []
    for name, path, fmt in written:
        reader = spark.read.option("header", True).csv if fmt == "csv" else spark.read.parquet
        parts.append(reader(path).agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table"), F.lit(path).alias("path"),
                             F.lit(fmt).alias("format"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def portfolio_summary_run(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Hub from scored events, then per-segment, overlap, fraud-in-alerts, diagnostics and hourly tables."""
    hub_path = publish_table(H.build_alert_hub(read_table(spark, base_dir, "scored_events"),
                                               read_table(spark, base_dir, "segment_thresholds")),
                             "analysis_rows_alerts", out_dir)
    hub = spark.read.parquet(hub_path)
    written = [("analysis_rows_alerts", hub_path, "parquet")]
    for name, df in [("summary_by_segment", O.summary_by_segment(hub)),
                     ("summary_alert_overlap", O.summary_alert_overlap(hub)),
                     ("summary_fraud_in_alerts", O.summary_fraud_in_alerts(hub)),
                     ("diagnostics_mismatch", D.diagnostics_mismatch(hub)),
                     ("hourly_distribution", O.hourly_distribution(hub))]:
        written.append((name, publish_table(df, name, out_dir), "parquet"))
    return _manifest(spark, written)


def two_table_overlap_report(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Conform the two feeds with fraud tags, then write side summaries, overlaps and hours as CSV."""
    conformed = H.conform_side_tables(read_required_table(spark, base_dir, "live_scores"),
                                      read_table(spark, base_dir, "segment_thresholds"),
                                      candidate=read_optional_table(spark, base_dir, "candidate_scores"),
                                      tags=read_optional_table(spark, base_dir, "fraud_tags"))
    rows_path = publish_table(conformed, "conformed_sides", out_dir)
    rows = spark.read.parquet(rows_path)
    written = [("conformed_sides", rows_path, "parquet")]
    for name, df in [("side_summary", W.two_table_side_summary(rows)),
                     ("two_table_overlap", W.two_table_overlap(rows)),
                     ("two_table_fraud_overlap", W.two_table_fraud_overlap(rows)),
                     ("overlap_by_hour", W.overlap_by_hour(rows))]:
        written.append((name, publish_csv(df, name, out_dir), "csv"))
    return _manifest(spark, written)


def single_table_overlap_report(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Alerts per segment on the joined table, then overlap, fraud, margin and hourly CSV tables."""
    hub_path = publish_table(H.build_alert_hub(read_table(spark, base_dir, "scored_events"),
                                               read_table(spark, base_dir, "segment_thresholds")),
                             "alert_rows", out_dir)
    hub = spark.read.parquet(hub_path)
    written = [("alert_rows", hub_path, "parquet")]
    for name, df in [("overlap_pct_of_sides", O.overlap_pct_of_sides(hub)),
                     ("fraud_overlap_by_segment", O.fraud_overlap_by_segment(hub)),
                     ("margin_summary", D.margin_summary(hub)),
                     ("hourly_distribution", O.hourly_distribution(hub))]:
        written.append((name, publish_csv(df, name, out_dir), "csv"))
    return _manifest(spark, written)


def measurement_cleaning_report(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Unpack lines, report dropped lines, impute by level, write statistics, cross-check and repeats."""
    lines = read_table(spark, base_dir, "measurement_lines")
    dropped_path = publish_table(M.dropped_line_report(lines), "line_report", out_dir)
    for row in spark.read.parquet(dropped_path).collect():
        log.info("measurement lines %s: %d", row["kind"], row["lines"])
    rows_path = publish_table(M.impute_group_mean(M.read_packed_measurements(lines)), "measurements_imputed", out_dir)
    rows = spark.read.parquet(rows_path)
    full_path = publish_table(M.describe_full(rows), "describe_full", out_dir)
    quart_path = publish_table(M.describe_quartiles(rows), "describe_quartiles", out_dir)
    written = [("line_report", dropped_path, "parquet"), ("measurements_imputed", rows_path, "parquet"),
               ("describe_full", full_path, "parquet"), ("describe_quartiles", quart_path, "parquet")]
    cross = M.compare_stats(spark.read.parquet(full_path), spark.read.parquet(quart_path))
    written.append(("compare_stats", publish_table(cross, "compare_stats", out_dir), "parquet"))
    dups = M.duplicate_rows(M.read_packed_measurements(lines))
    written.append(("duplicate_rows", publish_table(dups, "duplicate_rows", out_dir), "parquet"))
    return _manifest(spark, written)


def rerun_validation(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Compare a re-run's scores with the recorded ones; the view ``rerun_row_counts`` holds the rows after each step."""
    rerun, recorded = read_table(spark, base_dir, "candidate_scores"), read_table(spark, base_dir, "scored_events")
    aligned = V.aligned_scores(rerun, recorded)
    aligned_path = publish_table(aligned, "rerun_aligned", out_dir)
    best = V.best_scores(spark.read.parquet(aligned_path))
    result = spark.read.parquet(publish_table(V.rerun_status(best), "rerun_validation", out_dir))
    extracted = [(f"extracted_{name}", df.count()) for name, df in [("rerun", rerun), ("recorded", recorded)]]
    sides = result.agg(F.count_if(F.col("status") != "RECORDED_ONLY"), F.count_if(F.col("status") != "RERUN_ONLY"),
                       F.count("*")).first()
    steps = [*extracted, ("aligned", spark.read.parquet(aligned_path).count()), ("evaluated_rerun", sides[0]),
             ("evaluated_recorded", sides[1]), ("joined", sides[2])]
    publish_table(spark.createDataFrame(steps, "step string, rows long"), "rerun_row_counts", out_dir)
    for step, rows in steps:
        log.info("re-run validation, %s: %d rows", step, rows)
    return result


def run_in_shared_dir(run, spark: SparkSession, base_dir: str) -> DataFrame:
    """Run ``run`` with a fresh output folder under the cluster's shared checkpoint folder."""
    return run(spark, base_dir, shared_dir(spark, run.__name__))


def publish_hub_versions(spark: SparkSession, base_dir: str, out_dir: str, keep: int = 2) -> DataFrame:
    """Publish the alert hub as the view ``alert_hub_versions`` after every month of loaded events.

    Each month is turned into hub rows once and staged; a version holds all months
    so far.  Returned: the versions left, with their rows and alerts.
    """
    events, thresholds = read_table(spark, base_dir, "scored_events"), read_table(spark, base_dir, "segment_thresholds")
    month = F.trunc(C.utc_date("loaded_at"), "month")
    hub = VersionedResult(spark, "alert_hub_versions", keep, out_dir)
    loaded = None
    for (first,) in events.filter("loaded_at is not null").select(month.alias("m")).distinct().orderBy("m").collect():
        rows = hub.stage(H.build_alert_hub(events.filter(month == F.lit(first)), thresholds))
        loaded = rows if loaded is None else loaded.unionByName(rows)
        hub.publish(loaded, first)
    hub.clear_staged()
    left = spark.createDataFrame([], "version date, rows long, a_alerts long, b_alerts long, is_current boolean")
    for version in hub.versions:
        left = left.unionByName(hub.read(version).agg(
            F.lit(version).alias("version"), F.count("*").alias("rows"), C.count_if(F.col("a_alert") == 1).alias("a_alerts"),
            C.count_if(F.col("b_alert") == 1).alias("b_alerts"), F.lit(version == list(hub.versions)[-1]).alias("is_current")))
    return left


# The period that a parity run covers unless it is given another one: all of it.
FIRST, LAST = datetime(1970, 1, 1, tzinfo=timezone.utc), datetime(2100, 1, 1, tzinfo=timezone.utc)


def score_mismatch_run(spark: SparkSession, base_dir: str, out_dir: str, lo: datetime = FIRST, hi: datetime = LAST,
                       tol: float = 0.0) -> DataFrame:
    """Compare whole-number scores over a period and publish every table of the parity report.

    The row-level scores are staged once for all of them.  Returned: agreement
    overall, per segment and per hour.
    """
    hub = H.build_alert_hub(read_table(spark, base_dir, "scored_events"), read_table(spark, base_dir, "segment_thresholds"))
    rows = spark.read.parquet(publish_table(N.rounded_scores(hub, lo, hi), "parity_rows", out_dir))
    rates = spark.read.parquet(publish_table(N.agreement_by_section(rows, tol), "parity_rates", out_dir))
    for section in ("OVERALL", "SEGMENT", "HOUR"):
        publish_table(rates.filter(F.col("section") == section), f"parity_rates_{section.lower()}", out_dir)
    publish_table(N.matching_examples(rows, tol=tol), "parity_matches", out_dir)
    for gap in ("raw_gap", "mt_gap"):
        publish_table(N.largest_gaps(rows, gap, tol=tol), f"parity_largest_{gap}", out_dir)
    publish_table(N.gap_histogram(rows), "parity_gap_histogram", out_dir)
    publish_table(N.incomparable_rows(rows), "parity_null_audit", out_dir)
    widest = rows.withColumn("gap", F.greatest("raw_gap", "mt_gap")).filter("gap is not null")
    publish_csv(N.largest_gaps(widest, "gap", 5000, -1.0), "parity_extract", out_dir)
    return rates
