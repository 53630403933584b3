"""Documents in shards of equal row counts, laid out along a Hilbert curve over their metadata.

Each metadata column is quantised into 2**BITS bins of about equal population.
The bins of a row are a cell of a grid; the Hilbert curve visits neighbouring
cells one after another, so a run of rows along the curve spans a small range
in every column, and a reader that filters on any of them skips most files.
The rows are ranked along the curve and the ranking is cut into runs.

Text columns are binned by their first bytes, which keeps their order.

Everything runs in the SQL engine.  Defined results: null metadata sorts first;
rows of one cell follow by id, checksum and size, so copies stay together;
a null text has size 8 and checksum 0; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinscore.llm.texts import read_texts
from twinscore.operators.positions import with_global_position

SHARDS = 24
BITS = 4
DIMENSIONS = ["lang", "source", "n_chars"]

# Bytes stored with each text besides the text itself.
ROW_BYTES = 8


def _as_number(df: DataFrame, name: str) -> Column:
    """An order-preserving number: the value, or the first six bytes of a text."""
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, T.NumericType):
        return c.cast("double")
    return F.conv(F.rpad(F.substring(F.hex(F.encode(c.cast("string"), "utf-8")), 1, 12), 12, "0"), 16, 10).cast("double")


def bin_edges(df: DataFrame, dimensions: Sequence[str], bits: int = BITS) -> dict[str, list[float]]:
    """Upper edges of the bins of each column, 2**bits - 1 at most."""
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    row = df.agg(*[F.percentile_approx(_as_number(df, d), shares, 10_000).alias(f"q{i}")
                   for i, d in enumerate(dimensions)]).first()
    return {d: sorted(set(row[i] or [])) for i, d in enumerate(dimensions)}


def hilbert_index(bins: Sequence[Column], bits: int = BITS) -> Column:
    """Position along the Hilbert curve of the cell given by one bin number per dimension.

    The curve is followed from the coarsest bit down.  Each step's bits name one
    of the 2**n sub-cubes; the entry corner and the direction kept so far turn
    the curve's basic shape (a Gray code) into that sub-cube's orientation.
    """
    n = len(bins)
    size = 1 << n
    gray = [i ^ i >> 1 for i in range(size)]
    rank = F.array(*[F.lit(gray.index(i)) for i in range(size)])
    entry = F.array(*[F.lit(gray[2 * ((i - 1) // 2)] if i else 0) for i in range(size)])
    ones = [(~i & i + 1).bit_length() - 1 for i in range(size)]  # trailing one bits
    turn = F.array(*[F.lit(0 if i == 0 else ones[i] % n if i % 2 else ones[i - 1] % n) for i in range(size)])

    def rotate_left(x: Column, k: Column) -> Column:
        both = x * F.lit(size + 1)  # the bits twice, side by side
        return F.call_function("shiftright", both, F.lit(n) - k % F.lit(n)).bitwiseAND(F.lit(size - 1))

    def step(state: Column, level: Column) -> Column:
        cell = F.lit(0)
        for i, b in enumerate(bins):
            bit = F.call_function("shiftright", b, level).bitwiseAND(F.lit(1))
            cell = cell + bit * F.lit(1 << i)
        turned = rotate_left(cell.bitwiseXOR(state["e"]), F.lit(2 * n - 1) - state["d"])
        w = F.get(rank, turned)
        return F.struct((state["h"] * F.lit(size) + w).cast("long").alias("h"),
                        state["e"].bitwiseXOR(rotate_left(F.get(entry, w), state["d"] + F.lit(1))).alias("e"),
                        ((state["d"] + F.get(turn, w) + F.lit(1)) % F.lit(n)).alias("d"))

    start = F.struct(F.lit(0).cast("long").alias("h"), F.lit(0).alias("e"), F.lit(0).alias("d"))
    return F.aggregate(F.array(*[F.lit(i) for i in reversed(range(bits))]), start, step, lambda s: s["h"])


def shard_documents(docs: DataFrame, shards: int = SHARDS, dimensions: Sequence[str] = tuple(DIMENSIONS),
                    bits: int = BITS, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Per row: the id, ``size``, ``text_crc32``, ``curve``, ``shard`` (0 to shards - 1) and ``slot`` in the shard."""
    edges = bin_edges(docs, dimensions, bits)
    binned = []
    for d in dimensions:
        number = F.coalesce(_as_number(docs, d), F.lit(float("-inf")))
        binned.append(sum([(number > F.lit(e)).cast("int") for e in edges[d]], F.lit(0)))
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col), (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"),
                       *[b.alias(f"_b{i}") for i, b in enumerate(binned)])
    placed = rows.select(id_col, "size", "text_crc32",
                         hilbert_index([F.col(f"_b{i}") for i in range(len(binned))], bits).alias("curve"))
    ranked = with_global_position(placed, [F.col(c).asc() for c in ("curve", id_col, "text_crc32", "size")], "_pos")
    total = ranked.count()
    at = F.col("_pos") - 1
    shard = F.floor(at * shards / F.lit(max(total, 1)).cast("decimal(20,0)")).cast("int")
    first = F.ceil(F.col("shard") * F.lit(total).cast("decimal(20,0)") / shards).cast("long")
    return ranked.withColumn("shard", shard).withColumn("slot", at - first).drop("_pos")


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, dimensions: Sequence[str] = tuple(DIMENSIONS),
                 bits: int = BITS, text_col: str = "text", id_col: str = "doc_id") -> None:
    """Write ``docs`` to the new folder ``path`` as Parquet, one folder per shard, in the order of their slots.

    A file holds a run along the curve, so a filter on any of ``dimensions`` skips
    most files.  Rows equal in id and text are written alike, each in its slot.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    places = shard_documents(docs, shards, dimensions, bits, text_col, id_col).select(
        F.struct(id_col, "text_crc32", "size").alias("_key"), "shard", "slot")  # a null id equals a null id
    size = (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long")
    keyed = docs.withColumn("_key", F.struct(F.col(id_col), F.crc32(text).alias("text_crc32"), size.alias("size")))
    (keyed.dropDuplicates(["_key"]).join(places, "_key").drop("_key")
     .repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document."""
    return (shard_documents(read_texts(spark, base_dir))
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
