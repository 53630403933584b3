"""Reading input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from twinscore.sources.schemas import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one parquet file or folder per table)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet scan with a declared schema; filters and projections push into the scan."""
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    return read_parquet(spark, table_path(base_dir, name), TABLE_SCHEMAS[name])


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (a path without a scheme: the default one)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_optional_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame | None:
    """Read ``name`` when it exists, else None; for inputs a job may run without."""
    path = table_path(base_dir, name)
    if not path_exists(spark, path):
        return None
    return read_table(spark, base_dir, name)


def read_required_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``name`` and fail with a clear message when it is missing."""
    path = table_path(base_dir, name)
    if not path_exists(spark, path):
        raise FileNotFoundError(f"required input table {name!r} not found at {path}")
    return read_table(spark, base_dir, name)


def declared_schema_matches(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """True when the stored schema of ``path`` has exactly the declared names and types."""
    stored = spark.read.parquet(path).schema
    return [(f.name, f.dataType) for f in stored] == [(f.name, f.dataType) for f in schema]
