"""Duration forecasts from growing run history, and how often they came true.

A run's forecast is the median duration of similar runs that had ended before
the day on which it started, so every class of jobs needs an exact median for
every day.  Durations are first counted per class, day and value.  The medians of
all days are then searched together, a few binary digits of the value at a time:
a digit's running counts over the days tell where the wanted rank lies on each
day, and only values that share the digits found so far are looked at again.
Each step works on groups of at most one row per day or per digit, so a class
that holds most of the history is spread like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinscore.functions import columns as C
from twinscore.operators.positions import checkpoint_shared
from twinscore.operators.small import broadcast_if_small

CLASS = ["job_type", "resource_hint"]
OVERALL = "__OVERALL__"

# A forecast is a hit when the run took from 75 % to 125 % of it; the promise is 75 % hits.
LOW_PERCENT, HIGH_PERCENT = 75, 125
TARGET = 0.75

# Binary digits of a value that are searched at a time.
DIGITS = 10


def medians_before(history: DataFrame, wanted: DataFrame, value: str = "value") -> DataFrame:
    """Per (``class``, ``day``) of ``wanted``, the ``median`` of the values of that class on earlier days.

    The median is the value of rank ceil(n / 2) of n.  ``value`` is a whole
    number, ``day`` an int.  Days without earlier values are left out, and null
    values count as none.  ``class`` may be a struct, whose nulls equal each other.
    """
    counts = checkpoint_shared(history.filter(F.col(value).isNotNull()).groupBy("class", "day", F.col(value).alias("v"))
                               .agg(F.count("*").alias("n")))
    least, most = counts.agg(F.min("v"), F.max("v")).first()
    earlier = Window.orderBy("day").rangeBetween(Window.unboundedPreceding, -1)

    def known_before(rows, asked, keys):
        """``asked`` with ``before``, the sum of ``n`` over ``rows`` of the same keys and earlier days."""
        return (rows.unionByName(asked.withColumn("n", F.lit(0).cast("long")), allowMissingColumns=True)
                .withColumn("before", F.sum("n").over(earlier.partitionBy(*keys))).filter("asked and before > 0"))

    days = wanted.select("class", "day", F.lit(True).alias("asked")).distinct()
    live = (known_before(counts.groupBy("class", "day").agg(F.sum("n").alias("n")), days, ["class"])
            .select("class", "day", "asked", F.expr("(before - 1) div 2").alias("rank"), F.lit(0).cast("long").alias("high")))
    if least is None:
        return live.select("class", "day", F.col("high").alias("median"))
    steps = -(-(most - least).bit_length() // DIGITS)
    for step in reversed(range(steps)):
        live = checkpoint_shared(live)
        part = F.shiftright(F.col("v") - least, step * DIGITS)
        held = (counts.withColumn("part", part).withColumn("high", F.shiftright("part", DIGITS))
                .join(live.select("class", "high").distinct(), ["class", "high"])
                .groupBy("class", "high", "part", "day").agg(F.sum("n").alias("n")))
        asked = live.join(held.select("class", "high", "part").distinct(), ["class", "high"])
        upto = F.sum("before").over(Window.partitionBy("class", "day").orderBy("part"))
        live = (known_before(held, asked, ["class", "high", "part"]).withColumn("upto", upto)
                .filter("rank < upto and rank >= upto - before")
                .select("class", "day", "asked", (F.col("rank") - F.col("upto") + F.col("before")).alias("rank"),
                        F.col("part").alias("high")))
    return live.select("class", "day", (F.col("high") + least).alias("median"))


def eta_accuracy(runs: DataFrame, low: int = LOW_PERCENT, high: int = HIGH_PERCENT, target: float = TARGET) -> DataFrame:
    """Hit rate of the duration forecasts per job type and overall.

    Finished runs are those that succeeded and have an end.  A run without a
    start counts as finished but has no forecast.
    """
    def day(c):
        return F.floor(F.unix_seconds(c) / 86400).cast("int")

    done = (runs.filter("status = 'succeeded' and ended_at is not null")
            .select("job_type", F.struct(*CLASS).alias("class"), day("started_at").alias("day"), day("ended_at").alias("end"),
                    (F.unix_micros("ended_at") - F.unix_micros("started_at")).alias("value")))
    medians = medians_before(done.select("class", F.col("end").alias("day"), "value"), done.filter("day is not null"))
    judged = done.join(broadcast_if_small(medians), ["class", "day"], "left")
    hit = (100 * F.col("value")).between(low * F.col("median"), high * F.col("median"))
    per_type = judged.groupBy("job_type").agg(F.count("*").alias("runs"), F.count("median").alias("forecast_runs"),
                                              C.count_if(hit).alias("hits"))
    per_type = checkpoint_shared(per_type)
    overall = per_type.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in per_type.columns[1:]])
    rate = C.ratio(F.col("hits"), F.col("forecast_runs"))
    return (per_type.unionByName(overall.select(F.lit(OVERALL).alias("job_type"), "*"))
            .withColumn("hit_rate", rate).withColumn("target_met", rate >= target))


# ---- plain-SQL statement (DuckDB) ----------------------------------------------------------------

ETA_ACCURACY_SQL = """
with h as (select job_type, resource_hint, started_at, ended_at, epoch_us(ended_at) - epoch_us(started_at) as d
           from job_runs where status = 'succeeded' and ended_at is not null),
     f as (select a.*, (select list_sort(list(b.d))[(count(*) + 1) // 2] from h b
                        where b.job_type is not distinct from a.job_type
                          and b.resource_hint is not distinct from a.resource_hint
                          and b.ended_at < date_trunc('day', a.started_at)) as forecast from h a),
     t as (select job_type, count(*) as runs, count(forecast) as forecast_runs,
                  count(*) filter (where 4 * d between 3 * forecast and 5 * forecast) as hits from f group by job_type),
     u as (select * from t union all
           select '__OVERALL__', coalesce(sum(runs), 0), coalesce(sum(forecast_runs), 0), coalesce(sum(hits), 0) from t)
select job_type, runs::bigint as runs, forecast_runs::bigint as forecast_runs, hits::bigint as hits,
       hits / nullif(forecast_runs, 0) as hit_rate, hits / nullif(forecast_runs, 0) >= 0.75 as target_met from u"""
