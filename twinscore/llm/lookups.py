"""Finding the few large rows that have an entry in another table, without shuffling the rest.

The keys of the other table are marked in a bitmap of bounded size, which goes to
every task.  Rows whose mark is missing surely have no entry and stay where they
are.  Only the others, a few false ones among them, have to meet the table itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The bitmap is sent in blocks of 4 KB, 32 MB at most.
BLOCK_BITS = 1 << 15
MAX_BLOCKS = 1 << 13

# Bits per key, as long as the bound allows.
BITS_PER_KEY = 32


def split_by_keys(rows: DataFrame, key: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` that may have their ``key`` in ``keys``, and those that surely have not.

    ``key`` is a column of both, a long that is spread evenly, such as a hash.
    A null key has no entry.  ``keys`` should be stored, as it is read twice.  With
    more keys than the bitmap can tell apart, more rows count as possible ones.
    """
    blocks = min(MAX_BLOCKS, keys.count() * BITS_PER_KEY // BLOCK_BITS + 1)
    slot = F.pmod(F.col(key), F.lit(blocks * BLOCK_BITS))
    marks = (keys.filter(F.col(key).isNotNull()).groupBy(F.floor(slot / BLOCK_BITS).alias("_block"))
             .agg(F.bitmap_construct_agg(slot % BLOCK_BITS).alias("_bits")))
    held = F.conv(F.hex(F.substring("_bits", (slot % BLOCK_BITS / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    mark = F.coalesce(F.floor(held / F.pow(F.lit(2), slot % 8)) % 2 == 1, F.lit(False))
    marked = (rows.withColumn("_block", F.floor(slot / BLOCK_BITS)).join(F.broadcast(marks), "_block", "left")
              .withColumn("_marked", mark))
    return tuple(marked.filter(F.col("_marked") == side).select(*rows.columns) for side in (True, False))
