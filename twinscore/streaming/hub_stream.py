"""Structured Streaming versions of the alert hub and its running summaries.

Scored events arrive as files in a landing folder, in arrival (``loaded_at``)
order; rows may arrive up to days after their event time.  Every job keeps its
progress in a checkpoint folder, so a stopped job resumes where it left off
and no input file is processed twice.

* ``start_alert_hub_stream``: per-row hub transformation (stateless), appended
  to a parquet table through the file sink, whose commit log makes the output
  exactly-once: readers of the table see each input row once, also after a
  restart in the middle of a batch.
* ``start_hourly_distribution_stream`` and ``start_parity_by_segment_stream``:
  running aggregations keyed by (segment, local hour) and by segment.  The key
  space is bounded (segments x 25 hour values), so no watermark is needed: a
  late row simply updates its own hour's counts in the state store.  Each
  micro-batch publishes the complete, small aggregate under the result's name, so
  readers always find a whole result, and a batch replayed after a failure gives
  the same one again.  State partitions follow the number of keys, as every
  micro-batch has to open, commit and publish each of them, however few rows it holds.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from twinscore.functions import columns as C
from twinscore.operators.hub import build_alert_hub
from twinscore.operators.overlap import hourly_distribution
from twinscore.operators.small import MAX_BROADCAST_ROWS
from twinscore.sources.schemas import SCORED_EVENTS
from twinscore.sources.sinks import publish_table

# Views that show the running summaries.
LIVE_HOURS = "live_hourly_distribution"
LIVE_PARITY = "live_parity_by_segment"

# Keys of a running summary that share a state partition; updating them takes less than opening it.
KEYS_PER_PARTITION = 1000

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def events_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Scored events arriving as parquet files in ``landing_dir`` (declared schema, oldest first)."""
    reader = spark.readStream.schema(SCORED_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def start_alert_hub_stream(events: DataFrame, thresholds: DataFrame, output_path: str,
                           checkpoint_path: str, available_now: bool = True,
                           interval: str | None = None) -> StreamingQuery:
    """Append hub rows for every arriving event to the parquet table at ``output_path``."""
    hub = build_alert_hub(events, thresholds)
    writer = (hub.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_path))
    return _trigger(writer, available_now, interval).start(output_path)


def _publish_each_batch(name: str, folder: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        publish_table(batch, name, folder)
    return write


def parity_by_segment_exact(hub_rows: DataFrame) -> DataFrame:
    """Per segment: rows, comparable raw pairs, exact raw matches and the match rate."""
    a, b = F.col("a_raw"), F.col("b_raw")
    agg = hub_rows.groupBy("segment").agg(
        F.count(F.lit(1)).alias("total_rows"),
        C.count_if(C.both_present(a, b)).alias("comparable_rows"),
        C.count_if(C.exact_match(a, b)).alias("exact_match_count"))
    return agg.withColumn("exact_match_rate_pct",
                          C.pct(F.col("exact_match_count"), F.col("comparable_rows")))


def _state_partitions(thresholds: DataFrame, keys_per_segment: int) -> int:
    """Partitions for a running summary's keys, at most the session's number of shuffle partitions."""
    most = int(thresholds.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    segments = thresholds.count() + 1  # OTHER has no thresholds
    if segments > MAX_BROADCAST_ROWS:  # then the events are shuffled too, to join their thresholds
        return most
    return min(most, math.ceil(segments * keys_per_segment / KEYS_PER_PARTITION))


def _start_complete(result: DataFrame, name: str, output_path: str, checkpoint_path: str,
                    available_now: bool, interval: str | None, partitions: int) -> StreamingQuery:
    """Start publishing ``result``, with its state in that many partitions.

    A restarted query keeps the number of partitions that its checkpoint has.
    """
    writer = (result.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint_path)
              .foreachBatch(_publish_each_batch(name, output_path)))
    conf = result.sparkSession.conf
    of_session = conf.get(SHUFFLE_PARTITIONS)
    conf.set(SHUFFLE_PARTITIONS, partitions)
    try:  # the query runs with a copy of the settings at its start
        return _trigger(writer, available_now, interval).start()
    finally:
        conf.set(SHUFFLE_PARTITIONS, of_session)


def start_hourly_distribution_stream(events: DataFrame, thresholds: DataFrame, output_path: str,
                                     checkpoint_path: str, available_now: bool = True,
                                     interval: str | None = None) -> StreamingQuery:
    """Keep segment x local-hour overlap counts current in the view LIVE_HOURS, stored under ``output_path``."""
    result = hourly_distribution(build_alert_hub(events, thresholds))
    return _start_complete(result, LIVE_HOURS, output_path, checkpoint_path, available_now, interval,
                           _state_partitions(thresholds, keys_per_segment=25))


def start_parity_by_segment_stream(events: DataFrame, thresholds: DataFrame, output_path: str,
                                   checkpoint_path: str, available_now: bool = True,
                                   interval: str | None = None) -> StreamingQuery:
    """Keep per-segment exact raw-score agreement current in the view LIVE_PARITY, stored under ``output_path``."""
    result = parity_by_segment_exact(build_alert_hub(events, thresholds))
    return _start_complete(result, LIVE_PARITY, output_path, checkpoint_path, available_now, interval,
                           _state_partitions(thresholds, keys_per_segment=1))
