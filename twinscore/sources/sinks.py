"""Publishing results: summary tables and CSV exports under stable names, replaced as a whole.

Every write goes to a folder of its own.  A catalog view with the result's name
then turns to it in one step, so readers see the old result or the new one,
never a missing or half-written table, and a failed write changes nothing.
Folders of earlier results stay until their owner clears them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from twinscore.session import shared_dir


def _new_folder(df: DataFrame, name: str, folder: str | None) -> str:
    return shared_dir(df.sparkSession, name) if folder is None else f"{folder}/{name}-{uuid.uuid4().hex[:12]}"


def publish_table(df: DataFrame, name: str, folder: str | None = None) -> str:
    """Write ``df`` as Parquet and let the view ``name`` show it; returns the path written.

    ``folder`` is where results are kept (default: the cluster's shared folder).
    """
    path = f"{_new_folder(df, name, folder)}/data"
    df.write.parquet(path)
    df.sparkSession.sql(f"create or replace view `{name}` as select * from parquet.`{path}`")
    return path


def publish_csv(df: DataFrame, name: str, folder: str | None = None) -> str:
    """Export ``df`` as a CSV folder with one file and a header, shown by the view ``name``; returns its path.

    One task writes the file, so this is for results of bounded size (summaries, top-n extracts).
    """
    path = f"{_new_folder(df, name, folder)}/data"
    df.coalesce(1).write.option("header", True).csv(path)
    table = f"{name}_csv_{uuid.uuid4().hex[:12]}"
    df.sparkSession.catalog.createTable(table, path=path, source="csv", schema=df.schema, header="true")
    df.sparkSession.sql(f"create or replace view `{name}` as select * from `{table}`")
    return path
