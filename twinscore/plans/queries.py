"""Named jobs over a folder of input tables.

Each function takes a session and the folder holding the input tables, reads
what it needs with declared schemas and returns the result DataFrame.  Small
configuration tables are read, and exact rankings sorted, while it is built.
The operators do the work; these functions only wire inputs to them.
"""

from __future__ import annotations

from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from twinscore.operators import allocation as A
from twinscore.operators import cases as K
from twinscore.operators import diagnostics as D
from twinscore.operators import examples as E
from twinscore.operators import history as Y
from twinscore.operators import hub as H
from twinscore.operators import measurements as M
from twinscore.operators import overlap as O
from twinscore.operators import parity as P
from twinscore.operators import score_ranks as S
from twinscore.operators import thresholds as L
from twinscore.operators import two_table as W
from twinscore.operators import txn_grain as T
from twinscore.operators.positions import checkpoint_shared
from twinscore.plans import runs as R
from twinscore.sources.deliveries import read_deliveries
from twinscore.sources.schemas import SCORED_EVENTS
from twinscore.sources.sinks import publish_csv, publish_table
from twinscore.sources.tables import (declared_schema_matches, read_optional_table, read_required_table,
                                      read_table, table_path)


def _published(job):
    """Let a job write its result as the table of its name, replacing the last one, and return what was written."""
    @wraps(job)
    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        return spark.read.parquet(publish_table(job(spark, base_dir), job.__name__))
    return run


def _exported(job):
    """Let a job export its result as a CSV folder of its name, replacing the last one."""
    @wraps(job)
    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        result = checkpoint_shared(job(spark, base_dir))
        publish_csv(result, job.__name__)
        return result
    return run


def hub_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row-level alert hub from the joined score table and the segment thresholds."""
    return H.build_alert_hub(read_table(spark, base_dir, "scored_events"),
                             read_table(spark, base_dir, "segment_thresholds"))


@_published
def alert_hub(spark: SparkSession, base_dir: str) -> DataFrame:
    return hub_rows(spark, base_dir)


def hub_from_deliveries(spark: SparkSession, base_dir: str, deliveries: list[str]) -> DataFrame:
    """The alert hub of scores that arrive as CSV deliveries under differing column names."""
    return H.build_alert_hub(read_deliveries(spark, deliveries), read_table(spark, base_dir, "segment_thresholds"))


# Segments that analysts most often ask for.
EXTRACT_SEGMENTS = ["RETAIL ONLINE", "BUSINESS ONLINE", "WEALTH ONLINE"]


@_published
def segment_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.segment_extract(read_table(spark, base_dir, "scored_events"), EXTRACT_SEGMENTS)


def threshold_what_if(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.threshold_what_if(hub_rows(spark, base_dir))


def fraud_label_maturity(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.fraud_label_maturity(hub_rows(spark, base_dir), read_table(spark, base_dir, "fraud_tags"))


def mismatch_case_file(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.mismatch_case_file(hub_rows(spark, base_dir), read_table(spark, base_dir, "txn_features"))


def worst_by_score_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.worst_by_score_type(H.build_alert_hub(read_table(spark, base_dir, "scored_events"),
                                                   read_table(spark, base_dir, "segment_thresholds"),
                                                   extra=["actual_fraud_reason"]))


@_published
def summary_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.summary_by_segment(hub_rows(spark, base_dir))


@_published
def summary_alert_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.summary_alert_overlap(hub_rows(spark, base_dir))


def overlap_over_alerted(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.overlap_over_alerted(hub_rows(spark, base_dir))


@_published
def summary_fraud_in_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.summary_fraud_in_alerts(hub_rows(spark, base_dir))


@_exported
def overlap_pct_of_sides(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.overlap_pct_of_sides(hub_rows(spark, base_dir))


@_exported
def fraud_overlap_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.fraud_overlap_by_segment(hub_rows(spark, base_dir))


@_published
def hourly_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.hourly_distribution(hub_rows(spark, base_dir))


def overlap_class_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.overlap_class_by_hour(hub_rows(spark, base_dir))


def alert_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.alert_rates(O.summary_by_segment(hub_rows(spark, base_dir)))


def alignment_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.alignment_rank(alert_rates(spark, base_dir))


def overlap_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.overlap_snapshot(O.summary_alert_overlap(hub_rows(spark, base_dir)))


def top_misaligned(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.top_misaligned(overlap_snapshot(spark, base_dir))


def unique_fraud_peak(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.unique_fraud_peak(O.summary_fraud_in_alerts(hub_rows(spark, base_dir)))


def one_sided_spikes(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.one_sided_spikes(O.hourly_distribution(hub_rows(spark, base_dir)))


def mismatch_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.mismatch_hours(O.hourly_distribution(hub_rows(spark, base_dir)))


def fraud_one_sided_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.fraud_one_sided_hours(O.hourly_distribution(hub_rows(spark, base_dir)))


def match_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.match_hours(O.hourly_distribution(hub_rows(spark, base_dir)))


def score_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alert hub rows that also carry the pre-rounded scores and the raw fraud flag."""
    return H.build_alert_hub(read_table(spark, base_dir, "scored_events"),
                             read_table(spark, base_dir, "segment_thresholds"),
                             extra=P.PARITY_SOURCE_COLUMNS)


def parity_overall_all_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.parity_overall_all_rows(score_rows(spark, base_dir))


def parity_overall_exact_rounded(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.parity_overall_exact_rounded(score_rows(spark, base_dir))


def parity_overall_whole(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.parity_overall_whole(score_rows(spark, base_dir))


def parity_overall_tolerance(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.parity_overall_tolerance(score_rows(spark, base_dir))


def parity_overall_nonzero(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.parity_overall_nonzero(score_rows(spark, base_dir))


def parity_zero_sanity(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.parity_zero_sanity(score_rows(spark, base_dir))


def null_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.null_audit(score_rows(spark, base_dir))


def parity_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.parity_by_segment(score_rows(spark, base_dir))


def parity_by_segment_bucket(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.parity_by_segment_bucket(score_rows(spark, base_dir))


def parity_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.parity_by_hour(score_rows(spark, base_dir))


def parity_by_hour_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.parity_by_hour_alerts(score_rows(spark, base_dir))


def parity_fraud_only(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.parity_fraud_only(score_rows(spark, base_dir))


def parity_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.parity_by_day(score_rows(spark, base_dir))


def parity_by_decision(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.parity_by_decision(score_rows(spark, base_dir))


def diff_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.diff_bands(score_rows(spark, base_dir))


def diff_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.diff_histogram(score_rows(spark, base_dir))


def parity_segment_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.parity_segment_gap(score_rows(spark, base_dir))


def parity_segment_gap_nonzero(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.parity_segment_gap_nonzero(score_rows(spark, base_dir))


def mismatch_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.mismatch_by_hour(score_rows(spark, base_dir))


def parity_in_window(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.parity_in_window(score_rows(spark, base_dir))


@_published
def diagnostics_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.diagnostics_mismatch(hub_rows(spark, base_dir))


def margin_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.margin_quantiles(hub_rows(spark, base_dir))


def parity_by_customer_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.parity_by_customer_hot(read_table(spark, base_dir, "scored_events"))


def margin_quantiles_true_deciles(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.margin_quantiles_true_deciles(hub_rows(spark, base_dir))


@_exported
def margin_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.margin_summary(hub_rows(spark, base_dir))


def near_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.near_threshold(hub_rows(spark, base_dir))


def diagnostics_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.diagnostics_rank(hub_rows(spark, base_dir))


def match_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.match_examples(hub_rows(spark, base_dir))


def worst_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.worst_mismatches(hub_rows(spark, base_dir))


def latest_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.latest_mismatches(score_rows(spark, base_dir))


def top_n_per_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.top_n_per_segment(hub_rows(spark, base_dir))


def both_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.both_examples(hub_rows(spark, base_dir))


def one_sided_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.one_sided_examples(hub_rows(spark, base_dir))


def fraud_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.fraud_examples(hub_rows(spark, base_dir))


def worst_deficit(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.worst_deficit(hub_rows(spark, base_dir))


def segment_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.segment_examples(hub_rows(spark, base_dir))


@_exported
def parity_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.parity_snapshot(hub_rows(spark, base_dir))


def channel_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.channel_snapshot(hub_rows(spark, base_dir))


def hourly_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.hourly_matrix(hub_rows(spark, base_dir))


def time_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.time_slice(hub_rows(spark, base_dir))


def fraud_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.fraud_metrics(hub_rows(spark, base_dir))


# ---- two feeds ------------------------------------------------------------------------------


def conformed_sides(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidate and live feeds with fraud tags in one canonical shape (live feed required)."""
    return H.conform_side_tables(read_required_table(spark, base_dir, "live_scores"),
                                 read_table(spark, base_dir, "segment_thresholds"),
                                 candidate=read_optional_table(spark, base_dir, "candidate_scores"),
                                 tags=read_optional_table(spark, base_dir, "fraud_tags"))


@_exported
def two_table_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.two_table_overlap(conformed_sides(spark, base_dir))


@_exported
def two_table_fraud_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.two_table_fraud_overlap(conformed_sides(spark, base_dir))


@_exported
def overlap_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.overlap_by_hour(conformed_sides(spark, base_dir))


def mismatch_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.mismatch_features(hub_rows(spark, base_dir), read_table(spark, base_dir, "txn_features"))


# ---- measurements ---------------------------------------------------------------------------


def score_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.score_auc(hub_rows(spark, base_dir))


def matched_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.matched_thresholds(hub_rows(spark, base_dir))


def alert_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.alert_cases(hub_rows(spark, base_dir))


def feature_name_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.feature_name_check(read_table(spark, base_dir, "txn_features"))


@_published
def join_side_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.join_side_feeds(conformed_sides(spark, base_dir))


def packed_measurements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed measurement rows; the view ``measurement_line_report`` tells how many lines were dropped and why."""
    lines = read_table(spark, base_dir, "measurement_lines")
    publish_table(M.dropped_line_report(lines), "measurement_line_report")
    return M.read_packed_measurements(lines)


def _measurements(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.read_packed_measurements(read_table(spark, base_dir, "measurement_lines"))


def impute_group_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.impute_group_mean(_measurements(spark, base_dir))


def describe_full(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.describe_full(impute_group_mean(spark, base_dir))


def describe_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.describe_quartiles(impute_group_mean(spark, base_dir))


def compare_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = checkpoint_shared(impute_group_mean(spark, base_dir))
    return M.compare_stats(M.describe_full(rows), M.describe_quartiles(rows))


def duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.duplicate_rows(_measurements(spark, base_dir))


# ---- allocation -----------------------------------------------------------------------------


def _pools(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "pools"), read_table(spark, base_dir, "claimants")


def dominant_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.dominant_share(*_pools(spark, base_dir))


def fair_allocate(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.fair_allocate(*_pools(spark, base_dir))


def rotate_allocate(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.rotate_allocate(*_pools(spark, base_dir))


def allocation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    pools, claimants = _pools(spark, base_dir)
    return A.allocation_summary(A.fair_allocate(pools, claimants), A.rotate_allocate(pools, claimants))


def share_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.share_timeline(*_pools(spark, base_dir))


# ---- jobs and tables ------------------------------------------------------------------------


def eta_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    return Y.eta_accuracy(read_table(spark, base_dir, "job_runs"))


# ---- report runs (write their tables under the session's shared folder) ----------------------


def portfolio_summary_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.run_in_shared_dir(R.portfolio_summary_run, spark, base_dir)


def two_table_overlap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.run_in_shared_dir(R.two_table_overlap_report, spark, base_dir)


def single_table_overlap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.run_in_shared_dir(R.single_table_overlap_report, spark, base_dir)


def measurement_cleaning_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.run_in_shared_dir(R.measurement_cleaning_report, spark, base_dir)


def rerun_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.run_in_shared_dir(R.rerun_validation, spark, base_dir)


def publish_hub_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.run_in_shared_dir(R.publish_hub_versions, spark, base_dir)


def score_mismatch_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.run_in_shared_dir(R.score_mismatch_run, spark, base_dir)
