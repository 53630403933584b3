"""What a heavy job is about to read, answered before it runs and without reading stored column data.

Partition values come from folder names, sizes from file listings and row counts
from Parquet footers: the plan asks for no column of the files, so Spark opens
nothing but their footers, in parallel, and only those of the partitions that a
read covers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinscore.sources.tables import path_exists


@dataclass(frozen=True)
class PlannedRead:
    """A read of the partitioned Parquet table at ``path``, from date ``first`` to ``last`` (None: no bound)."""
    name: str
    path: str
    first: date | None = None
    last: date | None = None


def same_columns(stored: T.StructType, declared: T.StructType) -> bool:
    """True when both have the same column names and types, in any order."""
    return sorted((f.name, f.dataType.simpleString()) for f in stored) == sorted(
        (f.name, f.dataType.simpleString()) for f in declared)


def stored_partitions(spark: SparkSession, read: PlannedRead, partition: str) -> DataFrame:
    """``day``, ``rows`` and ``bytes`` of every stored partition that ``read`` covers."""
    table = spark.read.parquet(read.path)
    if read.first is not None:
        table = table.filter(F.col(partition) >= F.lit(read.first))
    if read.last is not None:
        table = table.filter(F.col(partition) <= F.lit(read.last))
    return (table.groupBy(F.col(partition).alias("day"), F.col("_metadata.file_path").alias("file"))
            .agg(F.count("*").alias("rows"), F.max("_metadata.file_size").alias("bytes"))  # a file may be read in parts
            .groupBy("day").agg(F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes")))


def preflight_report(spark: SparkSession, reads: Sequence[PlannedRead], declared: T.StructType,
                     partition: str) -> DataFrame:
    """One row per planned read: its checks, partitions, rows, bytes, and first and last date.

    ``path_ok``: the table exists; ``schema_ok``: it has the ``declared`` columns;
    ``range_ok``: the read covers a stored date; ``filter_missing``: it reads the
    whole table.  Rows whose date is null lie in no dated partition and count only
    where all is read.
    """
    parts = []
    for read in reads:
        found = path_exists(spark, read.path)
        schema_ok = found and same_columns(spark.read.parquet(read.path).schema, declared)
        held = (stored_partitions(spark, read, partition) if found and partition in spark.read.parquet(read.path).columns
                else spark.createDataFrame([], "day date, rows long, bytes long"))
        parts.append(held.agg(F.count("day").alias("partitions"), F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
                              F.coalesce(F.sum("bytes"), F.lit(0)).alias("input_bytes"), F.min("day").alias("first_date"),
                              F.max("day").alias("last_date"))
                     .select(F.lit(read.name).alias("read"), F.lit(found).alias("path_ok"),
                             F.lit(schema_ok).alias("schema_ok"), (F.col("partitions") > 0).alias("range_ok"),
                             F.lit(read.first is None and read.last is None).alias("filter_missing"), "partitions", "rows",
                             "input_bytes", "first_date", "last_date"))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report
