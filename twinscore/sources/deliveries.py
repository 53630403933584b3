"""Score deliveries that arrive as CSV files under differing column names.

Each wanted column has an ordered list of accepted names; the first that a
delivery has is used, wherever it stands.  Missing columns read as null, but a
delivery without transaction ids is refused.

Texts may hold line breaks, so Spark reads each file in one task: deliver large
tables in many files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinscore.sources.schemas import SCORED_EVENTS

# Names under which columns of scored_events arrive besides their own.
OTHER_NAMES = {
    "flag_fraud": ["is_fraud"],
    "customer_portfolio_channel": ["channel"],
    "a_raw_x1000": ["a_raw_score_X1000"],
    "a_mt_x1000": ["a_mt_score_X1000"],
    "b_raw_x1000": ["b_raw_score_X1000"],
    "b_mt_x1000": ["b_mt_score_X1000"],
}

REQUIRED = ["lifecycle_id"]

# Quotes inside quoted texts are doubled; backslashes, blanks and line breaks stand for themselves.
# An unquoted empty field is null, a quoted one is empty text.
CSV_FORMAT = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "lineSep": "\n",
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
              "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
_NULL = "\u0001"  # stands for an unquoted empty field while reading, which Spark would else confuse with empty text


def read_delivery(spark: SparkSession, path: str, schema: T.StructType = SCORED_EVENTS,
                  other_names: Mapping[str, Sequence[str]] = OTHER_NAMES,
                  required: Sequence[str] = tuple(REQUIRED)) -> DataFrame:
    """One delivery (a file or folder of CSV files with equal headers) with the columns of ``schema``."""
    header = spark.read.options(**CSV_FORMAT).csv(path).columns
    found = {f.name: next((n for n in [f.name, *other_names.get(f.name, [])] if n in header), None) for f in schema}
    missing = [c for c in required if found[c] is None]
    if missing:
        raise ValueError(f"delivery {path} has no column for {', '.join(missing)}")
    types = {found[f.name]: f.dataType for f in schema if found[f.name]}
    stored = T.StructType([T.StructField(n, types.get(n, T.StringType())) for n in header])
    rows = spark.read.options(**CSV_FORMAT, nullValue=_NULL, enforceSchema="false").schema(stored).csv(path)
    return rows.select(*[(F.col(f"`{found[f.name]}`") if found[f.name] else F.lit(None).cast(f.dataType)).alias(f.name)
                         for f in schema])


def read_deliveries(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """All deliveries together, repeats kept."""
    first, *rest = [read_delivery(spark, p) for p in paths]
    for other in rest:
        first = first.unionByName(other)
    return first
