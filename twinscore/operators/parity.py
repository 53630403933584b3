"""Score-parity reports: how often the candidate and live scores agree.

Pairs are raw = (a_raw, b_raw) and mt = (a_mt, b_mt) on the x1000 scale; a pair
is comparable when both values are present.  Percentages are 100 * count /
divisor, unrounded, null when the divisor is 0.

Reports with one row per score type aggregate both types in the same pass
(wide, map-side partial aggregation), then unpivot the few result rows with
``stack``: the input is read once and never doubled before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinscore.functions import columns as C
from twinscore.operators.hub import with_hub

KINDS = ("raw", "mt")
PARITY_SOURCE_COLUMNS = ["a_raw_x1000_rounded", "a_mt_x1000_rounded",
                         "b_raw_x1000_rounded", "b_mt_x1000_rounded", "flag_fraud"]

# Gap bin labels of the histogram, in bin order (bounds in _histogram_bin).
HISTOGRAM_BINS = ["<= tol", "1-5", "6-10", "11-25", "26-50", "51+"]

Metrics = Callable[[Column, Column, str], dict[str, Column]]


def pair(kind: str) -> tuple[Column, Column]:
    return F.col(f"a_{kind}"), F.col(f"b_{kind}")


def rounded_pair(kind: str) -> tuple[Column, Column]:
    return F.col(f"a_{kind}_x1000_rounded"), F.col(f"b_{kind}_x1000_rounded")


def gap(a: Column, b: Column) -> Column:
    return F.abs(a - b)


def per_score_type(df: DataFrame, keys: Sequence[str], metrics: Metrics,
                   shared: dict[str, Column] | None = None,
                   kinds: Sequence[str] = KINDS) -> DataFrame:
    """Aggregate ``metrics`` for every score type in one pass, one output row per type.

    ``metrics(a, b, kind)`` returns named aggregate expressions for one pair;
    ``shared`` aggregates are the same for every type (such as the row count).
    Result columns: keys, score_type, shared names, metric names.
    """
    shared = shared or {}
    aggs = [expr.alias(name) for name, expr in shared.items()]
    names: list[str] = []
    for kind in kinds:
        a, b = pair(kind)
        m = metrics(a, b, kind)
        names = list(m)
        aggs += [expr.alias(f"{kind}__{name}") for name, expr in m.items()]
    wide = df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)
    parts = ", ".join(f"'{kind}', " + ", ".join(f"`{kind}__{n}`" for n in names) for kind in kinds)
    stack = f"stack({len(kinds)}, {parts}) as (score_type, {', '.join(names)})"
    return wide.selectExpr(*[f"`{k}`" for k in keys], *[f"`{s}`" for s in shared], stack)


def _total() -> dict[str, Column]:
    return {"total_rows": F.count(F.lit(1))}


def _comparable(a: Column, b: Column) -> Column:
    return C.count_if(C.both_present(a, b))


def _exact(a: Column, b: Column) -> Column:
    return C.count_if(C.exact_match(a, b))


# ---- overall reports -----------------------------------------------------------------------


def parity_overall_all_rows(df: DataFrame) -> DataFrame:
    """Exact matches over all rows (rows with a null count as non-matching)."""
    out = per_score_type(df, [], lambda a, b, k: {"match_count": _exact(a, b)}, _total())
    return out.select("score_type", "total_rows", "match_count",
                      C.pct(F.col("match_count"), F.col("total_rows")).alias("match_rate_pct"))


def parity_overall_exact_rounded(df: DataFrame) -> DataFrame:
    """Exact agreement over comparable pairs, and agreement of the pre-rounded columns."""
    def metrics(a, b, kind):
        ra, rb = rounded_pair(kind)
        return {"comparable": _comparable(a, b), "exact_match": _exact(a, b),
                "rounded_comparable": _comparable(ra, rb), "rounded_match": _exact(ra, rb)}
    out = per_score_type(df, [], metrics, _total())
    return out.select("score_type", "total_rows", "comparable", "exact_match",
                      C.pct(F.col("exact_match"), F.col("comparable")).alias("exact_pct"),
                      "rounded_comparable", "rounded_match",
                      C.pct(F.col("rounded_match"), F.col("rounded_comparable")).alias("rounded_pct"))


def parity_overall_whole(df: DataFrame) -> DataFrame:
    """Agreement after rounding each score to a whole number (halves away from zero)."""
    def metrics(a, b, kind):
        return {"comparable": _comparable(a, b),
                "whole_match": C.count_if(C.exact_match(C.whole(a), C.whole(b)))}
    out = per_score_type(df, [], metrics)
    return out.select("score_type", "comparable", "whole_match",
                      C.pct(F.col("whole_match"), F.col("comparable")).alias("whole_pct"))


def parity_overall_tolerance(df: DataFrame, tol: float = 0.000001) -> DataFrame:
    """Agreement within ``tol`` and by the pre-rounded columns, with the null audit.

    Both rates divide by the rows where the (unrounded) pair is comparable.
    """
    def metrics(a, b, kind):
        ra, rb = rounded_pair(kind)
        return {"null_rows": C.count_if(~C.both_present(a, b)),
                "tol_match": C.count_if(C.both_present(a, b) & (gap(a, b) <= F.lit(tol))),
                "rounded_match": _exact(ra, rb)}
    out = per_score_type(df, [], metrics, {"n": F.count(F.lit(1))})
    den = F.col("n") - F.col("null_rows")
    return out.select("score_type", "n", "null_rows", "tol_match",
                      C.pct(F.col("tol_match"), den).alias("tol_pct"), "rounded_match",
                      C.pct(F.col("rounded_match"), den).alias("rounded_pct"))


def _zero_pair(a: Column, b: Column) -> Column:
    return C.both_present(a, b) & (a == F.lit(0.0)) & (b == F.lit(0.0))


def parity_overall_nonzero(df: DataFrame) -> DataFrame:
    """Exact agreement leaving out pairs where both scores are exactly zero."""
    def metrics(a, b, kind):
        return {"comparable": _comparable(a, b), "zero_pairs": C.count_if(_zero_pair(a, b)),
                "match": C.count_if(C.exact_match(a, b) & ~_zero_pair(a, b))}
    out = per_score_type(df, [], metrics)
    match_pct = C.pct(F.col("match"), F.col("nonzero_comparable"))
    return (out.withColumn("nonzero_comparable", F.col("comparable") - F.col("zero_pairs"))
            .select("score_type", "comparable", "zero_pairs", "nonzero_comparable", "match",
                    match_pct.alias("match_pct"), (F.lit(100.0) - match_pct).alias("mismatch_pct")))


def parity_zero_sanity(df: DataFrame) -> DataFrame:
    """Raw-pair sanity counters on whole values: both zero, one zero, neither, not comparable."""
    a, b = pair("raw")
    wa, wb = C.whole(a), C.whole(b)
    ok = C.both_present(a, b)
    za, zb = wa == F.lit(0), wb == F.lit(0)
    out = df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        C.count_if(~ok).alias("null_rows"),
        C.count_if(ok & za & zb).alias("both_zero"),
        C.count_if(ok & (za != zb)).alias("one_zero"),
        C.count_if(ok & ~za & ~zb).alias("neither_zero"),
        C.count_if(ok & ~za & ~zb & (wa == wb)).alias("nonzero_match"),
    )
    return out.withColumn("nonzero_match_pct", C.pct(F.col("nonzero_match"), F.col("neither_zero")))


def null_audit(df: DataFrame) -> DataFrame:
    """Rows that cannot be compared because a score is missing, per score type."""
    def metrics(a, b, kind):
        return {"null_rows": C.count_if(~C.both_present(a, b)),
                "a_null": C.count_if(a.isNull()), "b_null": C.count_if(b.isNull())}
    out = per_score_type(df, [], metrics, _total())
    return out.select("score_type", "total_rows", "null_rows", "a_null", "b_null",
                      C.pct(F.col("null_rows"), F.col("total_rows")).alias("null_pct"))


# ---- grouped reports -----------------------------------------------------------------------


def _exact_by(df: DataFrame, keys: Sequence[str], rows_name: str = "total_rows") -> DataFrame:
    def metrics(a, b, kind):
        return {"comparable": _comparable(a, b), "exact_match": _exact(a, b)}
    out = per_score_type(df, keys, metrics, {rows_name: F.count(F.lit(1))})
    return out.select(*keys, "score_type", rows_name, "comparable", "exact_match",
                      C.pct(F.col("exact_match"), F.col("comparable")).alias("exact_pct"))


def parity_by_segment(df: DataFrame) -> DataFrame:
    """Per segment exact agreement and agreement after rounding to whole numbers."""
    def metrics(a, b, kind):
        return {"comparable": _comparable(a, b), "exact_match": _exact(a, b),
                "rounded_match": C.count_if(C.exact_match(C.whole(a), C.whole(b)))}
    out = per_score_type(df, ["segment"], metrics, _total())
    return out.select("segment", "score_type", "total_rows", "comparable", "exact_match",
                      C.pct(F.col("exact_match"), F.col("comparable")).alias("exact_pct"),
                      "rounded_match",
                      C.pct(F.col("rounded_match"), F.col("comparable")).alias("rounded_pct"))


def parity_by_segment_bucket(df: DataFrame) -> DataFrame:
    """Per segment share of pairs in the same integer bucket (fraction dropped)."""
    def metrics(a, b, kind):
        return {"comparable": _comparable(a, b),
                "bucket_match": C.count_if(C.exact_match(C.bucket(a), C.bucket(b)))}
    out = per_score_type(df, ["segment"], metrics, _total())
    return out.select("segment", "score_type", "total_rows", "comparable", "bucket_match",
                      C.pct(F.col("bucket_match"), F.col("comparable")).alias("bucket_pct"))


def _raw_exact(df: DataFrame, keys: Sequence[str], rows_name: str) -> DataFrame:
    a, b = pair("raw")
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(rows_name),
                                _comparable(a, b).alias("comparable"),
                                _exact(a, b).alias("exact_match"))
    return out.withColumn("exact_pct", C.pct(F.col("exact_match"), F.col("comparable")))


def parity_by_hour(df: DataFrame) -> DataFrame:
    """Exact raw agreement per segment and local hour (null hour a group)."""
    return _raw_exact(df, ["segment", "hour_local"], "total_rows")


def parity_by_hour_alerts(df: DataFrame) -> DataFrame:
    """Exact raw agreement per segment and local hour over rows either side alerts on."""
    alerted = (F.col("a_alert") == 1) | (F.col("b_alert") == 1)
    return _raw_exact(df.filter(alerted), ["segment", "hour_local"], "alerted_rows")


def parity_fraud_only(df: DataFrame) -> DataFrame:
    """Exact raw agreement per segment over rows flagged as fraud."""
    return _raw_exact(df.filter(F.col("flag_fraud") == 1), ["segment"], "fraud_rows")


def parity_by_day(df: DataFrame) -> DataFrame:
    """Daily (UTC) exact agreement, raw and mt; a null date is a group."""
    return _exact_by(df.withColumn("event_date", C.utc_date("event_ts")), ["event_date"])


def parity_by_decision(df: DataFrame) -> DataFrame:
    """Exact agreement per recorded decision (as stored; null a group)."""
    return _exact_by(df, ["decision"])


def diff_bands(df: DataFrame) -> DataFrame:
    """Per segment share of comparable raw pairs within 0.5, 1, 2, 5 points, and beyond 5."""
    a, b = pair("raw")
    g = gap(a, b)
    out = (df.filter(C.both_present(a, b)).groupBy("segment")
           .agg(F.count(F.lit(1)).alias("comparable"),
                C.count_if(g <= 0.5).alias("w05"), C.count_if(g <= 1.0).alias("w1"),
                C.count_if(g <= 2.0).alias("w2"), C.count_if(g <= 5.0).alias("w5"),
                C.count_if(g > 5.0).alias("o5")))
    n = F.col("comparable")
    return out.select("segment", "comparable",
                      C.pct(F.col("w05"), n).alias("pct_within_0p5"),
                      C.pct(F.col("w1"), n).alias("pct_within_1"),
                      C.pct(F.col("w2"), n).alias("pct_within_2"),
                      C.pct(F.col("w5"), n).alias("pct_within_5"),
                      C.pct(F.col("o5"), n).alias("pct_over_5"))


def _histogram_bin(g: Column, tol: float) -> list[Column]:
    return [g <= F.lit(tol),
            (g > F.lit(tol)) & (g <= 5.0),
            (g > 5.0) & (g <= 10.0),
            (g > 10.0) & (g <= 25.0),
            (g > 25.0) & (g <= 50.0),
            g > 50.0]


def diff_histogram(df: DataFrame, tol: float = 0.0) -> DataFrame:
    """Histogram of comparable gaps in six fixed bins, raw and mt; every bin present."""
    aggs, parts = [], []
    for kind in KINDS:
        a, b = pair(kind)
        ok = C.both_present(a, b)
        for i, cond in enumerate(_histogram_bin(gap(a, b), tol)):
            aggs.append(C.count_if(ok & cond).alias(f"{kind}_{i}"))
            parts.append(f"'{kind}', '{HISTOGRAM_BINS[i]}', `{kind}_{i}`")
    wide = df.agg(*aggs)
    return wide.selectExpr(f"stack({len(parts)}, {', '.join(parts)}) as (score_type, bin, rows)")


def parity_segment_gap(df: DataFrame) -> DataFrame:
    """Per segment exact agreement and mean absolute gap over comparable pairs."""
    def metrics(a, b, kind):
        ok = C.both_present(a, b)
        return {"comparable": _comparable(a, b), "match": _exact(a, b),
                "mean_gap": F.avg(F.when(ok, gap(a, b)))}
    out = per_score_type(df, ["segment"], metrics, _total())
    match_pct = C.pct(F.col("match"), F.col("comparable"))
    return out.select("segment", "score_type", "total_rows", "comparable",
                      match_pct.alias("match_pct"), (F.lit(100.0) - match_pct).alias("mismatch_pct"),
                      "mean_gap")


def parity_segment_gap_nonzero(df: DataFrame) -> DataFrame:
    """Per segment agreement without both-zero pairs; mean gap over all comparable pairs."""
    def metrics(a, b, kind):
        ok = C.both_present(a, b)
        nz = ok & ~_zero_pair(a, b)
        return {"nonzero_comparable": C.count_if(nz),
                "match": C.count_if(nz & (a == b)),
                "mismatch": C.count_if(nz & (a != b)),
                "mean_gap": F.avg(F.when(ok, gap(a, b)))}
    out = per_score_type(df, ["segment"], metrics, _total())
    return out.select("segment", "score_type", "total_rows", "nonzero_comparable", "match",
                      "mismatch", C.pct(F.col("match"), F.col("nonzero_comparable")).alias("match_pct"),
                      "mean_gap")


def mismatch_by_hour(df: DataFrame) -> DataFrame:
    """Per UTC hour: share of rows not comparable-and-equal (raw, mt) and mean gaps."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for kind in KINDS:
        a, b = pair(kind)
        aggs += [C.count_if(~C.exact_match(a, b)).alias(f"{kind}_mis"),
                 F.avg(F.when(C.both_present(a, b), gap(a, b))).alias(f"{kind}_mean_gap")]
    out = df.groupBy(C.utc_hour("event_ts").alias("hour_utc")).agg(*aggs)
    return out.select("hour_utc", "rows",
                      C.pct(F.col("raw_mis"), F.col("rows")).alias("raw_mismatch_pct"),
                      C.pct(F.col("mt_mis"), F.col("rows")).alias("mt_mismatch_pct"),
                      "raw_mean_gap", "mt_mean_gap")


WINDOW_LO = datetime(2026, 4, 1, tzinfo=timezone.utc)
WINDOW_HI = datetime(2026, 4, 15, tzinfo=timezone.utc)


def parity_in_window(df: DataFrame, lo: datetime = WINDOW_LO, hi: datetime = WINDOW_HI,
                     tol: float = 0.0) -> DataFrame:
    """Agreement within ``tol`` over events with lo <= event_ts < hi; null times are out."""
    rows = df.filter((F.col("event_ts") >= F.lit(lo)) & (F.col("event_ts") < F.lit(hi)))

    def metrics(a, b, kind):
        ok = C.both_present(a, b)
        return {"has_null": C.count_if(~ok), "match": C.count_if(ok & (gap(a, b) <= F.lit(tol)))}
    out = per_score_type(rows, [], metrics, {"rows": F.count(F.lit(1))})
    return out.select("score_type", "rows", "has_null", "match",
                      (F.col("rows") - F.col("match") - F.col("has_null")).alias("mismatch"),
                      C.pct(F.col("match"), F.col("rows")).alias("match_pct"))


def parity_by_customer_hot(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Exact agreement of each customer holding at least ``min_share`` of all rows, and of all others together.

    Counts are taken per customer first, so a hot customer is one partial row
    per task.  At most 1 / min_share customers are hot; the others are summed
    without a key.
    """
    kinds = {"raw": ("a_raw_x1000", "b_raw_x1000"), "mt": ("a_mt_x1000", "b_mt_x1000")}
    counts = [F.count(F.lit(1)).alias("total_rows")]
    for k, (a, b) in kinds.items():
        counts += [C.count_if(C.both_present(F.col(a), F.col(b))).alias(f"{k}_comparable"),
                   C.count_if(C.exact_match(F.col(a), F.col(b))).alias(f"{k}_exact")]
    names = ["total_rows", *(f"{k}_{x}" for k in kinds for x in ("comparable", "exact"))]
    by_customer = events.groupBy("customer_id").agg(*counts)
    total = events.count()
    is_hot = F.col("customer_id").isNotNull() & (C.ratio(F.col("total_rows"), F.lit(total)) >= F.lit(min_share))
    hot = by_customer.filter(is_hot)
    others = (by_customer.filter(~is_hot).agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names])
              .select(F.lit(None).cast("string").alias("customer_id"), *names))
    parts = ", ".join(f"'{k}', {k}_comparable, {k}_exact" for k in kinds)
    return (hot.unionByName(others)
            .selectExpr("customer_id", "total_rows", f"stack({len(kinds)}, {parts}) as (score_type, comparable, exact_match)")
            .select("customer_id", "score_type", "total_rows",
                    C.ratio(F.col("total_rows"), F.lit(total)).alias("row_share"), "comparable", "exact_match",
                    C.pct(F.col("exact_match"), F.col("comparable")).alias("exact_pct")))


# ---- plain-SQL statements (DuckDB) ---------------------------------------------------------------
# Plain-SQL statements of the same reports.  Per-type reports are written once with
# {a}/{b} (scores) and {ra}/{rb} (pre-rounded scores) and unioned over the types.

def _typed(template: str, kinds: Sequence[str] = KINDS) -> str:
    parts = [template.format(kind=k, a=f"a_{k}", b=f"b_{k}", ra=f"a_{k}_x1000_rounded",
                             rb=f"b_{k}_x1000_rounded") for k in kinds]
    return "\nunion all\n".join(parts)


def _with_rows(body: str) -> str:
    return with_hub(body)


PARITY_OVERALL_ALL_ROWS_SQL = _with_rows(_typed("""
select '{kind}' as score_type, count(*)::bigint as total_rows,
       count(*) filter (where {a} = {b})::bigint as match_count,
       100.0 * count(*) filter (where {a} = {b}) / nullif(count(*), 0) as match_rate_pct
from hub"""))

PARITY_OVERALL_EXACT_ROUNDED_SQL = _with_rows(_typed("""
select '{kind}' as score_type, count(*)::bigint as total_rows,
       count(*) filter (where {a} is not null and {b} is not null)::bigint as comparable,
       count(*) filter (where {a} = {b})::bigint as exact_match,
       100.0 * count(*) filter (where {a} = {b})
         / nullif(count(*) filter (where {a} is not null and {b} is not null), 0) as exact_pct,
       count(*) filter (where {ra} is not null and {rb} is not null)::bigint as rounded_comparable,
       count(*) filter (where {ra} = {rb})::bigint as rounded_match,
       100.0 * count(*) filter (where {ra} = {rb})
         / nullif(count(*) filter (where {ra} is not null and {rb} is not null), 0) as rounded_pct
from hub"""))

PARITY_OVERALL_WHOLE_SQL = _with_rows(_typed("""
select '{kind}' as score_type,
       count(*) filter (where {a} is not null and {b} is not null)::bigint as comparable,
       count(*) filter (where round({a}) = round({b}))::bigint as whole_match,
       100.0 * count(*) filter (where round({a}) = round({b}))
         / nullif(count(*) filter (where {a} is not null and {b} is not null), 0) as whole_pct
from hub"""))

PARITY_OVERALL_TOLERANCE_SQL = _with_rows(_typed("""
select '{kind}' as score_type, count(*)::bigint as n,
       count(*) filter (where {a} is null or {b} is null)::bigint as null_rows,
       count(*) filter (where abs({a} - {b}) <= 0.000001)::bigint as tol_match,
       100.0 * count(*) filter (where abs({a} - {b}) <= 0.000001)
         / nullif(count(*) - count(*) filter (where {a} is null or {b} is null), 0) as tol_pct,
       count(*) filter (where {ra} = {rb})::bigint as rounded_match,
       100.0 * count(*) filter (where {ra} = {rb})
         / nullif(count(*) - count(*) filter (where {a} is null or {b} is null), 0) as rounded_pct
from hub"""))

PARITY_OVERALL_NONZERO_SQL = _with_rows(_typed("""
select '{kind}' as score_type, comparable, zero_pairs, comparable - zero_pairs as nonzero_comparable,
       match, 100.0 * match / nullif(comparable - zero_pairs, 0) as match_pct,
       100.0 - 100.0 * match / nullif(comparable - zero_pairs, 0) as mismatch_pct
from (select count(*) filter (where {a} is not null and {b} is not null)::bigint as comparable,
             count(*) filter (where {a} = 0 and {b} = 0)::bigint as zero_pairs,
             count(*) filter (where {a} = {b} and not ({a} = 0 and {b} = 0))::bigint as match
      from hub)"""))

PARITY_ZERO_SANITY_SQL = _with_rows("""
, w as (select round(a_raw) as wa, round(b_raw) as wb from hub)
select count(*)::bigint as total_rows,
       count(*) filter (where wa is null or wb is null)::bigint as null_rows,
       count(*) filter (where wa = 0 and wb = 0)::bigint as both_zero,
       count(*) filter (where (wa = 0) <> (wb = 0))::bigint as one_zero,
       count(*) filter (where wa <> 0 and wb <> 0)::bigint as neither_zero,
       count(*) filter (where wa <> 0 and wb <> 0 and wa = wb)::bigint as nonzero_match,
       100.0 * count(*) filter (where wa <> 0 and wb <> 0 and wa = wb)
         / nullif(count(*) filter (where wa <> 0 and wb <> 0), 0) as nonzero_match_pct
from w""")

NULL_AUDIT_SQL = _with_rows(_typed("""
select '{kind}' as score_type, count(*)::bigint as total_rows,
       count(*) filter (where {a} is null or {b} is null)::bigint as null_rows,
       count(*) filter (where {a} is null)::bigint as a_null,
       count(*) filter (where {b} is null)::bigint as b_null,
       100.0 * count(*) filter (where {a} is null or {b} is null) / nullif(count(*), 0) as null_pct
from hub"""))


def _exact_by_sql(key: str, key_expr: str, rows_name: str = "total_rows") -> str:
    return _with_rows(_typed(f"""
select {key_expr} as {key}, '{{kind}}' as score_type, count(*)::bigint as {rows_name},
       count(*) filter (where {{a}} is not null and {{b}} is not null)::bigint as comparable,
       count(*) filter (where {{a}} = {{b}})::bigint as exact_match,
       100.0 * count(*) filter (where {{a}} = {{b}})
         / nullif(count(*) filter (where {{a}} is not null and {{b}} is not null), 0) as exact_pct
from hub group by 1"""))


PARITY_BY_DAY_SQL = _exact_by_sql("event_date", "cast(event_ts as date)")
PARITY_BY_DECISION_SQL = _exact_by_sql("decision", "decision")

PARITY_BY_SEGMENT_SQL = _with_rows(_typed("""
select segment, '{kind}' as score_type, count(*)::bigint as total_rows,
       count(*) filter (where {a} is not null and {b} is not null)::bigint as comparable,
       count(*) filter (where {a} = {b})::bigint as exact_match,
       100.0 * count(*) filter (where {a} = {b})
         / nullif(count(*) filter (where {a} is not null and {b} is not null), 0) as exact_pct,
       count(*) filter (where round({a}) = round({b}))::bigint as rounded_match,
       100.0 * count(*) filter (where round({a}) = round({b}))
         / nullif(count(*) filter (where {a} is not null and {b} is not null), 0) as rounded_pct
from hub group by segment"""))

PARITY_BY_SEGMENT_BUCKET_SQL = _with_rows(_typed("""
select segment, '{kind}' as score_type, count(*)::bigint as total_rows,
       count(*) filter (where {a} is not null and {b} is not null)::bigint as comparable,
       count(*) filter (where trunc({a}) = trunc({b}))::bigint as bucket_match,
       100.0 * count(*) filter (where trunc({a}) = trunc({b}))
         / nullif(count(*) filter (where {a} is not null and {b} is not null), 0) as bucket_pct
from hub group by segment"""))


def _raw_exact_sql(keys: str, rows_name: str, where: str = "true") -> str:
    return _with_rows(f"""
select {keys}, count(*)::bigint as {rows_name},
       count(*) filter (where a_raw is not null and b_raw is not null)::bigint as comparable,
       count(*) filter (where a_raw = b_raw)::bigint as exact_match,
       100.0 * count(*) filter (where a_raw = b_raw)
         / nullif(count(*) filter (where a_raw is not null and b_raw is not null), 0) as exact_pct
from hub where {where} group by {keys}""")


PARITY_BY_HOUR_SQL = _raw_exact_sql("segment, hour_local", "total_rows")
PARITY_BY_HOUR_ALERTS_SQL = _raw_exact_sql("segment, hour_local", "alerted_rows",
                                           "a_alert = 1 or b_alert = 1")
PARITY_FRAUD_ONLY_SQL = _raw_exact_sql("segment", "fraud_rows", "flag_fraud = 1")

DIFF_BANDS_SQL = _with_rows("""
select segment, count(*)::bigint as comparable,
       100.0 * count(*) filter (where abs(a_raw - b_raw) <= 0.5) / count(*) as pct_within_0p5,
       100.0 * count(*) filter (where abs(a_raw - b_raw) <= 1) / count(*) as pct_within_1,
       100.0 * count(*) filter (where abs(a_raw - b_raw) <= 2) / count(*) as pct_within_2,
       100.0 * count(*) filter (where abs(a_raw - b_raw) <= 5) / count(*) as pct_within_5,
       100.0 * count(*) filter (where abs(a_raw - b_raw) > 5) / count(*) as pct_over_5
from hub where a_raw is not null and b_raw is not null group by segment""")

DIFF_HISTOGRAM_SQL = _with_rows("""
, g as (select 'raw' as score_type, abs(a_raw - b_raw) as gap from hub where a_raw is not null and b_raw is not null
        union all
        select 'mt', abs(a_mt - b_mt) from hub where a_mt is not null and b_mt is not null),
  bins as (select * from (values ('<= tol', 0), ('1-5', 1), ('6-10', 2), ('11-25', 3), ('26-50', 4), ('51+', 5))
           t(bin, i)),
  types as (select * from (values ('raw'), ('mt')) t(score_type)),
  labelled as (select score_type,
                      case when gap <= 0 then 0 when gap <= 5 then 1 when gap <= 10 then 2
                           when gap <= 25 then 3 when gap <= 50 then 4 else 5 end as i
               from g)
select t.score_type, b.bin, count(l.i)::bigint as rows
from types t cross join bins b left join labelled l on l.score_type = t.score_type and l.i = b.i
group by t.score_type, b.bin""")

PARITY_SEGMENT_GAP_SQL = _with_rows(_typed("""
select segment, '{kind}' as score_type, count(*)::bigint as total_rows,
       count(*) filter (where {a} is not null and {b} is not null)::bigint as comparable,
       100.0 * count(*) filter (where {a} = {b})
         / nullif(count(*) filter (where {a} is not null and {b} is not null), 0) as match_pct,
       100.0 - 100.0 * count(*) filter (where {a} = {b})
         / nullif(count(*) filter (where {a} is not null and {b} is not null), 0) as mismatch_pct,
       avg(abs({a} - {b})) as mean_gap
from hub group by segment"""))

PARITY_SEGMENT_GAP_NONZERO_SQL = _with_rows(_typed("""
select segment, '{kind}' as score_type, count(*)::bigint as total_rows,
       count(*) filter (where {a} is not null and {b} is not null and not ({a} = 0 and {b} = 0))::bigint
         as nonzero_comparable,
       count(*) filter (where {a} = {b} and not ({a} = 0 and {b} = 0))::bigint as match,
       count(*) filter (where {a} <> {b})::bigint as mismatch,
       100.0 * count(*) filter (where {a} = {b} and not ({a} = 0 and {b} = 0))
         / nullif(count(*) filter (where {a} is not null and {b} is not null
                                   and not ({a} = 0 and {b} = 0)), 0) as match_pct,
       avg(abs({a} - {b})) as mean_gap
from hub group by segment"""))

MISMATCH_BY_HOUR_SQL = _with_rows("""
select cast(hour(event_ts) as integer) as hour_utc, count(*)::bigint as rows,
       100.0 * count(*) filter (where a_raw is null or b_raw is null or a_raw <> b_raw) / count(*)
         as raw_mismatch_pct,
       100.0 * count(*) filter (where a_mt is null or b_mt is null or a_mt <> b_mt) / count(*)
         as mt_mismatch_pct,
       avg(abs(a_raw - b_raw)) as raw_mean_gap, avg(abs(a_mt - b_mt)) as mt_mean_gap
from hub group by 1""")

PARITY_IN_WINDOW_SQL = _with_rows(_typed("""
select '{kind}' as score_type, count(*)::bigint as rows,
       count(*) filter (where {a} is null or {b} is null)::bigint as has_null,
       count(*) filter (where abs({a} - {b}) <= 0)::bigint as match,
       (count(*) - count(*) filter (where abs({a} - {b}) <= 0)
         - count(*) filter (where {a} is null or {b} is null))::bigint as mismatch,
       100.0 * count(*) filter (where abs({a} - {b}) <= 0) / nullif(count(*), 0) as match_pct
from hub where event_ts >= timestamp '2026-04-01 00:00:00' and event_ts < timestamp '2026-04-15 00:00:00'"""))
