"""Cleaning and descriptive statistics for the packed measurement file.

The file packs one tab-separated record per line (Level, T4, T3, T3adjusted,
T4adjusted), with blank lines between records and the header line repeated
now and then.  ``read_packed_measurements`` unpacks it into typed rows;
``impute_group_mean`` fills missing T3/T4 with the mean of the same level;
the statistics tables describe each column; ``duplicate_rows`` reports the
repeats.

Group means are one partial aggregation per level, shipped back to the rows as
a size-checked broadcast (levels are few and large, so a window per level
would put a whole level in one task).  Medians, modes and quartiles are exact.
The two statistics tables are computed in different ways, as each checks the
other: one from counts of the values, narrowed down to the median; the other
from Spark's own aggregates and a distributed global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinscore.operators.narrowing import medians_by_counting
from twinscore.operators.positions import checkpoint_shared, exact_quantiles
from twinscore.operators.small import broadcast_if_small

# Header text of the packed file; a line equal to it is not data.
HEADER = "Level\tT4\tT3\tT3adjusted\tT4adjusted"
FIELDS = ["level", "t4", "t3", "t3adjusted", "t4adjusted"]
# A decimal number as written in the file: optional sign, digits, optional fraction.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _number(field: Column) -> Column:
    text = F.trim(field)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Each line with ``kind``: 'blank', 'header', 'no_level' or 'data', and parsed fields."""
    record = F.col("record")
    parts = F.split(record, "\t")
    parsed = lines.select("line_no", "record",
                          *[_number(F.get(parts, i)).alias(name) for i, name in enumerate(FIELDS)])
    kind = (F.when(record.rlike(r"^\s*$"), F.lit("blank"))
            .when(F.trim(record) == F.lit(HEADER), F.lit("header"))
            .when(F.col("level").isNull(), F.lit("no_level"))
            .otherwise(F.lit("data")))
    return parsed.withColumn("kind", kind)


def read_packed_measurements(lines: DataFrame) -> DataFrame:
    """Typed measurement rows: blank, header and level-less lines dropped, repeats kept."""
    return classify_lines(lines).filter(F.col("kind") == "data").select("line_no", *FIELDS)


def dropped_line_report(lines: DataFrame) -> DataFrame:
    """How many lines were dropped, by reason (blank, header, no_level), plus kept data lines."""
    return classify_lines(lines).groupBy("kind").agg(F.count(F.lit(1)).alias("lines"))


def impute_group_mean(rows: DataFrame, key: str = "level", cols: tuple[str, ...] = ("t4", "t3")) -> DataFrame:
    """Fill nulls in ``cols`` with the mean of the non-null values of the same ``key``."""
    means = rows.groupBy(F.col(key).alias("_key")).agg(*[F.avg(c).alias(f"_mean_{c}") for c in cols])
    out = rows.join(broadcast_if_small(means), on=F.col(key).eqNullSafe(F.col("_key")), how="left")
    for c in cols:
        out = out.withColumn(c, F.coalesce(F.col(c), F.col(f"_mean_{c}")))
    return out.select(*rows.columns)


def _long_values(rows: DataFrame, cols: list[str]) -> DataFrame:
    parts = ", ".join(f"'{c}', `{c}`" for c in cols)
    return rows.selectExpr(f"stack({len(cols)}, {parts}) as (column, value)") \
        .filter(F.col("value").isNotNull())


def _moments(rows: DataFrame, cols: list[str]) -> DataFrame:
    """n, mean, stddev, min and max per column, in one pass."""
    aggs = []
    for c in cols:
        x = F.col(c)
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"), F.stddev_samp(x).alias(f"{c}__sd"),
                 F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    wide = rows.agg(*aggs)
    names = ["n", "mean", "sd", "min", "max"]
    parts = ", ".join(f"'{c}', " + ", ".join(f"`{c}__{n}`" for n in names) for c in cols)
    return wide.selectExpr(f"stack({len(cols)}, {parts}) as (column, {', '.join(names)})")


def _columns_frame(rows: DataFrame, cols: list[str]) -> DataFrame:
    names = ", ".join(f"('{c}')" for c in cols)
    return rows.sparkSession.sql(f"select * from values {names} as t(column)")


QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def describe_full(rows: DataFrame, cols: list[str] = FIELDS) -> DataFrame:
    """Per column: n, sum, mean, median, mode, stddev, variance, min, max, range, unique.

    Everything follows from how often each value occurs: the spread in a second
    pass around the mean, the median by counting passes.  ``describe_quartiles``
    goes another way, so that each table checks the other.
    """
    cols = list(cols)
    counts = checkpoint_shared(_long_values(rows, cols).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")))
    value, n = F.col("value"), F.col("n")
    totals = counts.groupBy("column").agg(F.sum("n").alias("n"), F.sum(value * n).alias("sum"), F.min("value").alias("min"),
                                          F.max("value").alias("max"), F.count("*").alias("unique"))
    totals = checkpoint_shared(totals.withColumn("mean", F.col("sum") / F.col("n")))  # one row per column
    squares = (counts.join(F.broadcast(totals.select("column", "mean")), "column")
               .groupBy("column").agg(F.sum(n * (value - F.col("mean")) * (value - F.col("mean"))).alias("_squares")))
    first = F.row_number().over(Window.partitionBy("column").orderBy(F.col("n").desc(), "value"))
    modes = counts.withColumn("_r", first).filter("_r = 1").select("column", F.col("value").alias("mode"))
    medians = medians_by_counting(counts.withColumnRenamed("column", "key")).withColumnRenamed("key", "column")
    stats = _columns_frame(rows, cols)
    for part in (totals, squares, modes, medians):
        stats = stats.join(part, "column", "left")
    variance = F.try_divide("_squares", F.col("n") - 1)
    return stats.select("column", F.coalesce("n", F.lit(0)).alias("n"), "sum", "mean", "median", "mode",
                        F.sqrt(variance).alias("stddev"), variance.alias("variance"), "min", "max",
                        (F.col("max") - F.col("min")).alias("range"), "unique")


def describe_quartiles(rows: DataFrame, cols: list[str] = FIELDS) -> DataFrame:
    """Per column: count, mean, std, min, linear-interpolated quartiles, max."""
    cols = list(cols)
    quartiles = exact_quantiles(_long_values(rows, cols), ["column"], "value", QUARTILES, interpolate=True)
    return (_columns_frame(rows, cols).join(_moments(rows, cols), "column", "left").join(quartiles, "column", "left")
            .select("column", F.col("n").cast("long").alias("count"), "mean", F.col("sd").alias("std"), "min",
                    "q25", "q50", "q75", "max"))


COMPARED_STATS = [("count", "n", "count"), ("mean", "mean", "mean"), ("std", "stddev", "std"),
                  ("min", "min", "min"), ("max", "max", "max"), ("median", "median", "q50")]


def compare_stats(full: DataFrame, quartiles: DataFrame) -> DataFrame:
    """Per column and shared statistic: both tables' values and their absolute difference."""
    joined = full.alias("f").join(quartiles.alias("q"), "column")
    parts = ", ".join(f"'{s}', cast(f.`{fc}` as double), cast(q.`{qc}` as double)"
                      for s, fc, qc in COMPARED_STATS)
    long = joined.selectExpr("column", f"stack({len(COMPARED_STATS)}, {parts}) "
                                       "as (stat, full_value, quartile_value)")
    return long.withColumn("abs_diff", F.abs(F.col("full_value") - F.col("quartile_value")))


# Copies that one task lists at a time.
COPIES_CHUNK = 100_000


def duplicate_rows(rows: DataFrame, cols: list[str] = FIELDS) -> DataFrame:
    """Every second and later copy of a row repeating another in all ``cols`` (null equals null).

    A row with very many copies is listed in chunks that spread over the tasks.
    """
    counts = rows.groupBy(*cols).agg(F.count(F.lit(1)).cast("int").alias("_k")).filter(F.col("_k") > 1)
    chunks = counts.withColumn("_from", F.explode(F.sequence(F.lit(2), "_k", F.lit(COPIES_CHUNK))))
    last = F.least(F.col("_k"), F.col("_from") + F.lit(COPIES_CHUNK - 1))
    return (chunks.repartition(*cols, "_from")
            .select(*cols, F.explode(F.sequence("_from", last)).alias("copy_no")))


# ---- plain-SQL statements (DuckDB) ---------------------------------------------------------------

_NUM = "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _field_sql(i: int) -> str:
    f = f"trim(coalesce(string_split(record, chr(9))[{i + 1}], ''))"
    return f"case when regexp_matches({f}, {_NUM}) then try_cast({f} as double) end"


PACKED_ROWS_SQL = f"""
select line_no, {', '.join(f'{_field_sql(i)} as {name}' for i, name in enumerate(FIELDS))}
from measurement_lines
where not regexp_matches(record, '^\\s*$') and trim(record) <> 'Level' || chr(9) || 'T4' || chr(9) || 'T3'
      || chr(9) || 'T3adjusted' || chr(9) || 'T4adjusted'
"""

READ_PACKED_MEASUREMENTS_SQL = f"select * from ({PACKED_ROWS_SQL}) where level is not null"

IMPUTE_GROUP_MEAN_SQL = f"""
with r as ({READ_PACKED_MEASUREMENTS_SQL})
select line_no, level, coalesce(t4, avg(t4) over (partition by level)) as t4,
       coalesce(t3, avg(t3) over (partition by level)) as t3, t3adjusted, t4adjusted
from r"""

DUPLICATE_ROWS_SQL = f"""
with r as ({READ_PACKED_MEASUREMENTS_SQL}),
     g as (select level, t4, t3, t3adjusted, t4adjusted, count(*) as k from r group by all having count(*) > 1)
select level, t4, t3, t3adjusted, t4adjusted, cast(c.copy_no as integer) as copy_no
from g, unnest(range(2, k + 1)) as c(copy_no)"""

_STATS_SQL = f"""
with r as ({IMPUTE_GROUP_MEAN_SQL}),
     l as (select "column", value from (unpivot r on level, t4, t3, t3adjusted, t4adjusted
                                        into name "column" value value) where value is not null),
     cols as (select * from (values ('level'), ('t4'), ('t3'), ('t3adjusted'), ('t4adjusted')) t("column")),
     m as (select "column", count(*) as n, sum(value) as s, avg(value) as mean, stddev_samp(value) as sd,
                  var_samp(value) as v, min(value) as mn, max(value) as mx, count(distinct value) as u,
                  quantile_cont(value, 0.25) as q25, quantile_cont(value, 0.5) as q50,
                  quantile_cont(value, 0.75) as q75
           from l group by 1),
     c as (select "column", value, count(*) as cnt from l group by 1, 2),
     mo as (select "column", value as mode
            from (select *, row_number() over (partition by "column" order by cnt desc, value) as rn from c)
            where rn = 1),
     st as (select cols."column", coalesce(m.n, 0)::bigint as n, m.* exclude ("column", n), mo.mode
            from cols left join m using ("column") left join mo using ("column"))
"""

DESCRIBE_FULL_SQL = _STATS_SQL + """
select "column", n, s as sum, mean, q50 as median, mode, sd as stddev, v as variance, mn as min, mx as max,
       mx - mn as range, u::bigint as unique from st"""

DESCRIBE_QUARTILES_SQL = _STATS_SQL + """
select "column", n as count, mean, sd as std, mn as min, q25, q50, q75, mx as max from st"""

COMPARE_STATS_SQL = _STATS_SQL + """
, f as (select "column", count(value) as n, sum(value) / count(value) as mean, sqrt(var_samp(value)) as sd,
               quantile_disc(value, 0.0) as mn, quantile_disc(value, 1.0) as mx, median(value) as md
        from cols left join l using ("column") group by 1),
  pairs as (select f."column", unnest([{'s': 'count', 'a': f.n::double, 'b': st.n::double}, {'s': 'mean', 'a': f.mean, 'b': st.mean},
                                      {'s': 'std', 'a': f.sd, 'b': st.sd}, {'s': 'min', 'a': f.mn, 'b': st.mn},
                                      {'s': 'max', 'a': f.mx, 'b': st.mx}, {'s': 'median', 'a': f.md, 'b': st.q50}]) as x
           from f join st using ("column"))
select "column", x.s as stat, x.a::double as full_value, x.b::double as quartile_value, abs(x.a - x.b)::double as abs_diff
from pairs"""
