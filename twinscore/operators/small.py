"""Size-checked broadcasting of small join sides.

A side is broadcast only after its row count is proven under a bound: the rows
are collected (at most ``max_rows + 1`` of them) and shipped as a local
relation.  Above the bound the original DataFrame is returned and Spark plans an
ordinary shuffle join (AQE may still convert it, and splits skewed keys).

The rows are collected as an Arrow table, which Spark keeps as a local relation.
A list of Python rows would be an RDD instead, read again by Python workers in
every job that joins it, and in every micro-batch of a stream.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default bound on rows shipped to every executor; a few MB at most for the
# narrow lookup tables this is used on.
MAX_BROADCAST_ROWS = 100_000


def collect_bounded(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> pa.Table | None:
    """All rows of ``df`` when there are at most ``max_rows``, else None."""
    rows = df.limit(max_rows + 1).toArrow()
    return rows if rows.num_rows <= max_rows else None


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` as a broadcast local relation when it has at most ``max_rows`` rows.

    Otherwise ``df`` unchanged, so the join falls back to a shuffle join.
    Collecting first also freezes the small side: it is computed once, not once
    per consumer.
    """
    rows = collect_bounded(df, max_rows)
    if rows is None:
        return df
    spark = df.sparkSession
    return F.broadcast(spark.createDataFrame(rows, schema=df.schema))
