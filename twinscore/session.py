"""Spark session settings and the shared folder used for checkpoints and staging."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time (all event times are UTC),
# adaptive execution for runtime coalescing and skew-join splitting.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "twinscore",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster leave ``master`` as None so spark-submit decides.  Size
    ``shuffle_partitions`` to the data: about one partition per 128-256 MB of
    shuffled data at the widest stage; AQE coalesces small ones at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's shared checkpoint directory.

    The cluster names its shared folder in ``spark.checkpoint.dir``.  When the
    setting is missing, a local session (tests, a laptop) gets a fresh folder
    under the system temp dir and the setting is filled in; a cluster session
    without the setting is an error, because a machine-local folder is not
    visible to executors and does not survive their loss.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder (HDFS, S3, ...) "
                "for checkpoints and staged tables")
        base = tempfile.mkdtemp(prefix="twinscore-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    path = os.path.join(base, f"{purpose}-{uuid.uuid4().hex[:12]}")
    if _is_local(spark) and "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
