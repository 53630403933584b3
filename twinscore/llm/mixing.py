"""Mixing sources to target weights that change in the course of training.

Every source has a schedule of weights over the training time from 0 to 1.  The
integrals of the schedules share out all words, and no source is read more than
``max_repeats`` times: what exceeds that goes to the others by weight.  The
documents of a source stand in a fixed random order.  A document's copy is due
when the words that its source has asked for reach the middle of the copy, so
inverting the cumulative demand gives its position in training.  Sorting by
position gives the training order.

All of it runs in the SQL engine.  A source's order is cut into runs of bounded
size, whose words are summed first, so a source may hold most documents.  Weights
and targets are computed over a table with one row per source.

Defined results: a null or blank text has no words and is never taken; null
sources are one source, the last in order; repeated rows are taken like others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinscore.llm.texts import SPACE, read_texts
from twinscore.operators.positions import checkpoint_shared
from twinscore.operators.small import broadcast_if_small

MAX_REPEATS = 3

# Weights as (time, weight) points joined by lines, dealt to the sources in turn.
# Their integrals are 5, 2 and 1: the heaviest sources come early, the lightest late.
SCHEDULES = [[(0.0, 7.5), (1.0, 2.5)], [(0.0, 2.0), (1.0, 2.0)], [(0.0, 0.5), (1.0, 1.5)]]

# Documents of a source that are put in order together.
RUN_ROWS = 10_000


def count_words(text: str) -> Column:
    """Runs without ASCII white space; a null text has none."""
    bare = F.btrim(F.col(text), F.lit(" \t\n\x0b\f\r"))
    return F.when(F.length(bare) > 0, F.size(F.split(bare, SPACE + "+"))).otherwise(0).cast("long")


def _segments(schedule: Sequence[tuple[float, float]]) -> list[tuple[float, ...]]:
    """Start, length, weights at both ends, and the schedule's integral before, per straight piece."""
    out, before = [], 0.0
    for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]):
        if t1 <= t0 or min(w0, w1) < 0:
            raise ValueError("a schedule needs ascending times and weights of 0 or more")
        out.append((t0, t1 - t0, w0, w1, before))
        before += (t1 - t0) * (w0 + w1) / 2
    return out


def source_targets(sized: DataFrame, source_col: str, schedules: Sequence = SCHEDULES,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: its words, documents, schedule, and ``target``, the words that the mix asks of it.

    If the sources are taken by ascending ratio of limit and weight, then the
    most words per weight that any of them would leave to itself and the later
    ones is what all sources below their limit get.
    """
    spark = sized.sparkSession
    dealt = spark.createDataFrame(
        [(k, sum(n * (a + b) / 2 for _, n, a, b, _ in _segments(s)), _segments(s)) for k, s in enumerate(schedules)],
        "_k long, _weight double, _segments array<struct<start double, length double, w0 double, w1 double, before double>>")
    sources = (sized.groupBy(source_col).agg(F.sum("size").alias("source_size"), F.count("*").alias("_docs"))
               .withColumn("_rank", F.row_number().over(Window.orderBy(F.col(source_col).asc_nulls_last())) - 1)
               .withColumn("_k", F.col("_rank") % len(schedules)).join(F.broadcast(dealt), "_k"))
    limit = max_repeats * F.col("source_size")
    order = Window.orderBy(limit / F.col("_weight"), "_rank")
    before = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("source_size").over(Window.partitionBy()) - before
    per_weight = left / F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    target = F.least(F.max("_level").over(Window.partitionBy()) * F.col("_weight"), limit.cast("double"))
    return (sources.withColumn("_level", per_weight).withColumn("target", target)
            .select(source_col, "_rank", "source_size", "_docs", "_weight", "_segments", "target"))


def _time_of(share: Column) -> Column:
    """Training time at which a source's demand reaches a ``share`` of its target."""
    area = share * F.col("_weight")
    piece = F.element_at(F.filter("_segments", lambda s: s["before"] <= area), -1)
    rest = area - piece["before"]
    slope = (piece["w1"] - piece["w0"]) / piece["length"]
    root = F.sqrt(F.greatest(piece["w0"] * piece["w0"] + 2 * slope * rest, F.lit(0.0)))
    return piece["start"] + F.coalesce(F.try_divide(2 * rest, piece["w0"] + root), F.lit(0.0))


def mix_sources(docs: DataFrame, schedules: Sequence = SCHEDULES, max_repeats: int = MAX_REPEATS,
                source_col: str = "source", text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Per document: the id, ``_key`` (a hash of id and text), ``size`` in words, ``source_size``, ``target``,
    ``positions`` of its copies in training, and ``taken``, their words.  Documents are sorted by their first position.
    """
    sized = checkpoint_shared(docs.select(id_col, source_col, F.xxhash64(id_col, text_col).alias("_key"),
                                          count_words(text_col).alias("size")))
    sources = broadcast_if_small(checkpoint_shared(source_targets(sized, source_col, schedules, max_repeats))
                                 .withColumnRenamed(source_col, "_source"))
    rows = (sized.join(sources, F.col(source_col).eqNullSafe(F.col("_source")))
            .withColumn("_run", F.pmod("_key", F.floor(F.col("_docs") / RUN_ROWS) + 1)))
    earlier = Window.unboundedPreceding, -1
    runs = (rows.groupBy("_rank", "_run").agg(F.sum("size").alias("_words"))
            .select("_rank", "_run", F.coalesce(F.sum("_words").over(
                Window.partitionBy("_rank").orderBy("_run").rowsBetween(*earlier)), F.lit(0)).alias("_start")))
    within = F.sum("size").over(Window.partitionBy("_rank", "_run").orderBy("_key", "size").rowsBetween(*earlier))
    middle = F.col("_start") + F.coalesce("_within", F.lit(0)) + F.col("size") / 2
    copies = F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda k: F.col("_middle") + k * F.col("source_size"))
    due = F.filter(copies, lambda words: (F.col("size") > 0) & (words < F.col("target")))
    return (rows.withColumn("_within", within).join(runs, ["_rank", "_run"]).withColumn("_middle", middle)
            .withColumn("positions", F.transform(due, lambda words: _time_of(words / F.col("target"))))
            .select(id_col, "_key", "size", "source_size", "target", "positions",
                    (F.col("size") * F.size("positions")).alias("taken"))
            .orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "_key"))


def training_order(docs: DataFrame, schedules: Sequence = SCHEDULES, max_repeats: int = MAX_REPEATS,
                   source_col: str = "source", text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The mixed corpus: every taken copy of ``docs`` with its ``position`` in training, in that order."""
    mixed = mix_sources(docs.dropDuplicates([id_col, text_col]), schedules, max_repeats, source_col, text_col, id_col)
    return (docs.dropDuplicates([id_col, text_col]).withColumn("_key", F.xxhash64(id_col, text_col))
            .join(mixed.select("_key", F.explode("positions").alias("position")), "_key").drop("_key").orderBy("position"))


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the mix takes every document: doc_id, size, source_size, target, taken, and its first position."""
    return mix_sources(read_texts(spark, base_dir)).select("doc_id", "size", "source_size", "target", "taken",
                                                           F.get("positions", F.lit(0)).alias("position"))
