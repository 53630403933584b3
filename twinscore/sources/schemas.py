"""Declared schemas of every input table.

Reading with a declared schema skips inference, pins types (a column that drifts
to another type in one file fails loudly instead of silently changing a result)
and lets the scan prune to the columns a job uses.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I, L, TS = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCORED_EVENTS = _struct(
    ("lifecycle_id", S), ("customer_id", S), ("event_received_at", S), ("loaded_at", TS),
    ("customer_portfolio_channel", S),
    ("a_raw_x1000", D), ("a_mt_x1000", D), ("b_raw_x1000", D), ("b_mt_x1000", D),
    ("a_raw_x1000_rounded", D), ("a_mt_x1000_rounded", D),
    ("b_raw_x1000_rounded", D), ("b_mt_x1000_rounded", D),
    ("flag_fraud", I), ("fraud_type", S), ("actual_fraud_reason", S),
    ("tran_amt", S), ("decision", S),
)

CANDIDATE_SCORES = _struct(
    ("lifecycle_id", S), ("raw_score", D), ("mt_score", D), ("fraud_label", S),
    ("event_received_at", S), ("channel", S),
)

LIVE_SCORES = _struct(
    ("lifecycle_id", S), ("shadow_score", D), ("mt_score_live", D), ("fraud_label_live", S),
    ("event_received_at", S), ("channel", S),
)

FRAUD_TAGS = _struct(("lifecycle_id", S), ("fraud_label", S), ("tagged_at", TS))

TXN_FEATURES = _struct(("lifecycle_id", S), ("side", S), ("feature", S), ("value", D))

SEGMENT_THRESHOLDS = _struct(("segment", S), ("th_raw_x1000", I), ("th_mt_x1000", I))

MEASUREMENT_LINES = _struct(("line_no", L), ("record", S))

POOLS = _struct(
    ("pool", S), ("total_cpu", D), ("total_mem", D), ("unit_cpu", D), ("unit_mem", D), ("n", I),
)

CLAIMANTS = _struct(("pool", S), ("name", S), ("cpu", D), ("mem", D), ("max_units", I))

JOB_INPUT = _struct(("uri", S), ("format", S))

JOB_REQUESTS = _struct(
    ("job_id", L), ("submitted_at", TS), ("job_type", S), ("submitted_by", S), ("team", S),
    ("inputs", T.ArrayType(JOB_INPUT, True)), ("priority", S), ("qos", S),
    ("deadline", TS), ("resource_hint", S), ("measured_input_gb", D),
)

JOB_RUNS = _struct(
    ("run_id", L), ("job_type", S), ("resource_hint", S), ("input_gb", D), ("partitions", I),
    ("started_at", TS), ("ended_at", TS), ("status", S),
)

DOCUMENTS = _struct(("doc_id", L), ("text", S), ("lang", S), ("source", S), ("n_chars", L))

LINEITEM = _struct(
    ("l_orderkey", L), ("l_partkey", L), ("l_suppkey", L), ("l_linenumber", I),
    ("l_quantity", D), ("l_extendedprice", D), ("l_discount", D), ("l_tax", D),
    ("l_returnflag", S), ("l_linestatus", S), ("l_shipdate", T.TimestampNTZType()),
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "scored_events": SCORED_EVENTS,
    "candidate_scores": CANDIDATE_SCORES,
    "live_scores": LIVE_SCORES,
    "fraud_tags": FRAUD_TAGS,
    "txn_features": TXN_FEATURES,
    "segment_thresholds": SEGMENT_THRESHOLDS,
    "measurement_lines": MEASUREMENT_LINES,
    "pools": POOLS,
    "claimants": CLAIMANTS,
    "job_requests": JOB_REQUESTS,
    "job_runs": JOB_RUNS,
    "documents": DOCUMENTS,
    "lineitem": LINEITEM,
}
