"""Versions of a published result: the newest ones are kept, superseded and staged data is removed.

Every version has a folder of its own.  The view that readers use turns to a new
version only when it is written whole, so a failed publication changes nothing,
and readers who opened the version before it still find all its rows.  Storage is
freed when a version drops out of the newest ones.  A ``VersionedResult`` removes
nothing but folders that it has made itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from twinscore.session import shared_dir


class VersionedResult:
    """A result published again and again under the view ``name``, of which ``keep`` versions stay."""

    def __init__(self, spark: SparkSession, name: str, keep: int = 2, folder: str | None = None):
        if keep < 1:
            raise ValueError("at least the current version has to stay")
        self.spark, self.name, self.keep = spark, name, keep
        self.versions: dict[object, str] = {}
        self._folder = folder or shared_dir(spark, name)
        self._staged: list[str] = []

    def _write(self, df: DataFrame) -> str:
        path = f"{self._folder}/{self.name}-{uuid.uuid4().hex}"
        try:
            df.write.parquet(path)
        except Exception:
            self._remove(path)
            raise
        return path

    def _remove(self, path: str) -> None:
        """Remove a folder that ``_write`` made."""
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)

    def stage(self, df: DataFrame) -> DataFrame:
        """Store rows that coming versions are built from, until ``clear_staged``."""
        self._staged.append(self._write(df))
        return self.spark.read.parquet(self._staged[-1])

    def clear_staged(self) -> None:
        while self._staged:
            self._remove(self._staged.pop())

    def publish(self, df: DataFrame, version: object) -> None:
        """Write ``df`` as the current ``version``, then remove the versions beyond the newest ``keep``.

        Publishing a version again replaces it.
        """
        path = self._write(df)
        self.spark.sql(f"create or replace view `{self.name}` as select * from parquet.`{path}`")
        replaced = self.versions.pop(version, None)
        self.versions[version] = path
        beyond = list(self.versions)[:-self.keep]
        for old in [replaced, *[self.versions.pop(v) for v in beyond]]:
            if old is not None:
                self._remove(old)

    def read(self, version: object) -> DataFrame:
        return self.spark.read.parquet(self.versions[version])
