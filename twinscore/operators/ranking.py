"""Top-n with a rank column, overall or per group.

Overall top-n is a per-task top-n merged on one task (n rows per input
partition).  Per group, ``row_number() <= n`` over a window is planned by
Spark as a partial ``WindowGroupLimit`` in every input partition before the
shuffle, so at most ``n`` rows per group and partition cross the network and a
hot group never lands whole in one task.  Ordering keys must be total (end
with enough columns to break every tie) for a repeatable result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Spark inserts the partial group limit only up to this n
# (spark.sql.optimizer.windowGroupLimitThreshold).
GROUP_LIMIT_MAX_N = 1000


def top_n(df: DataFrame, n: int, order: Sequence[Column],
          partition_by: Sequence[str | Column] = (), rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order`` (per ``partition_by`` group), ranked 1..n.

    Without groups this is ``orderBy(...).limit(n)``, planned as a per-task
    top-n (TakeOrderedAndProject) whose n-row result is then ranked; with
    groups, ``row_number() <= n`` with the partial group limit before the
    shuffle (applied by Spark for n up to GROUP_LIMIT_MAX_N).
    """
    window = Window.orderBy(*order)
    if not partition_by:
        return df.orderBy(*order).limit(n).withColumn(rank_col, F.row_number().over(window))
    # Above GROUP_LIMIT_MAX_N Spark ranks each whole group without the partial
    # limit: still exact, but a hot group is then ranked in one task.
    window = Window.partitionBy(*partition_by).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(window))
            .filter(F.col(rank_col) <= F.lit(n)))


def tie_breakers(columns: Sequence[str], first: Sequence[str] = ()) -> list[Column]:
    """Ascending, nulls-first keys: ``first`` in order, then the remaining ``columns``."""
    rest = [c for c in columns if c not in first]
    return [F.col(c).asc_nulls_first() for c in list(first) + rest]
