"""Margin diagnostics for one-sided alerts.

For a row only one side alerts on, *above* is how far the alerting side sits
over its thresholds (the greater of its raw and mt margins, null when either is
null) and *deficit* how far the other side falls short (the greater of
threshold minus score over raw and mt, null when any part is null).

Quantile columns named p10/p50/p90 sit at fractions 1/11, 5/11 and 9/11: the
value of rank ceil(p * n) among the n non-null values.  The distribution
reports use ``percentile_approx`` (a mergeable sketch: bounded memory per group
and partial aggregation before the shuffle, rank error 1/ACCURACY of n);
``diagnostics_rank`` is defined exactly and uses the sort-based exact quantile.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinscore.functions import columns as C
from twinscore.operators.hub import with_hub
from twinscore.operators.positions import approx_fractions, checkpoint_shared, exact_quantiles

QUANTILES = {"p10": Fraction(1, 11), "p50": Fraction(5, 11), "p90": Fraction(9, 11)}
ACCURACY = 10_000
CLASSES = (("A_ONLY", "a", "b"), ("B_ONLY", "b", "a"))


def above(side: str) -> Column:
    return C.strict_greatest(F.col(f"{side}_raw_margin"), F.col(f"{side}_mt_margin"))


def deficit(other: str) -> Column:
    return C.strict_greatest(-F.col(f"{other}_raw_margin"), -F.col(f"{other}_mt_margin"))


def best_margin(side: str) -> Column:
    """Greater of the side's non-null raw and mt margins; null when both are null."""
    return F.greatest(F.col(f"{side}_raw_margin"), F.col(f"{side}_mt_margin"))


def _in_class(cls: str) -> Column:
    flag = "a_only_alert" if cls == "A_ONLY" else "b_only_alert"
    return F.col(flag) == F.lit(1)


def _approx(x: Column) -> Column:
    return F.percentile_approx(x, approx_fractions(QUANTILES.values()), ACCURACY)


def _stack_classes(wide: DataFrame, keys: list[str], label: str, names: list[str],
                   classes: list[str]) -> DataFrame:
    parts = ", ".join(f"'{c}', " + ", ".join(f"`{c}__{n}`" for n in names) for c in classes)
    expr = f"stack({len(classes)}, {parts}) as ({label}, {', '.join(names)})"
    return wide.selectExpr(*[f"`{k}`" for k in keys], expr)


def diagnostics_mismatch(hub: DataFrame) -> DataFrame:
    """Per segment and one-sided class: rows and quantiles of above and deficit."""
    aggs, names = [], ["rows", "above_q", "deficit_q"]
    for cls, side, other in CLASSES:
        inc = _in_class(cls)
        aggs += [C.count_if(inc).alias(f"{cls}__rows"),
                 _approx(F.when(inc, above(side))).alias(f"{cls}__above_q"),
                 _approx(F.when(inc, deficit(other))).alias(f"{cls}__deficit_q")]
    wide = hub.filter((F.col("a_only_alert") == 1) | (F.col("b_only_alert") == 1)) \
        .groupBy("segment").agg(*aggs)
    long = _stack_classes(wide, ["segment"], "cls", names, [c for c, _, _ in CLASSES])
    cols = [F.col(f"{q}_q")[i].alias(f"{q}_{p}") for q in ("above", "deficit")
            for i, p in enumerate(QUANTILES)]
    return long.filter(F.col("rows") > 0).select("segment", "cls", "rows", *cols)


def margin_quantiles(hub: DataFrame) -> DataFrame:
    """Per segment and side, quantiles of the best margin over that side's alerted rows."""
    aggs = []
    for side in ("a", "b"):
        inc = F.col(f"{side}_alert") == F.lit(1)
        aggs += [C.count_if(inc).alias(f"{side.upper()}__rows"),
                 _approx(F.when(inc, best_margin(side))).alias(f"{side.upper()}__q")]
    wide = hub.filter((F.col("a_alert") == 1) | (F.col("b_alert") == 1)).groupBy("segment").agg(*aggs)
    long = _stack_classes(wide, ["segment"], "side", ["rows", "q"], ["A", "B"])
    cols = [F.col("q")[i].alias(f"margin_{p}") for i, p in enumerate(QUANTILES)]
    return long.filter(F.col("rows") > 0).select("segment", "side", "rows", *cols)


DECILES = {"margin_p10": 1 / 11, "margin_p50": 5 / 11, "margin_p90": 9 / 11,
           "true_p10": 0.1, "true_p50": 0.5, "true_p90": 0.9}


def margin_quantiles_true_deciles(hub: DataFrame) -> DataFrame:
    """Exact best-margin quantiles per segment and alerting side, at 1/11-based and at true fractions."""
    sides = None
    for side in ("a", "b"):
        part = (hub.filter(F.col(f"{side}_alert") == 1)
                .select("segment", F.lit(side.upper()).alias("side"), best_margin(side).alias("margin")))
        sides = part if sides is None else sides.unionByName(part)
    rows = sides.groupBy("segment", "side").agg(F.count(F.lit(1)).alias("rows"))
    return (rows.join(exact_quantiles(sides, ["segment", "side"], "margin", DECILES), ["segment", "side"], "left")
            .select("segment", "side", "rows", *DECILES))


def margin_summary(hub: DataFrame) -> DataFrame:
    """Per segment and one-sided class: count, mean, min and max best margin of the alerting side."""
    aggs, names = [], ["rows", "with_margin", "mean_margin", "min_margin", "max_margin"]
    for cls, side, _ in CLASSES:
        inc = _in_class(cls)
        m = F.when(inc, best_margin(side))
        aggs += [C.count_if(inc).alias(f"{cls}__rows"),
                 F.count(m).alias(f"{cls}__with_margin"),
                 F.avg(m).alias(f"{cls}__mean_margin"),
                 F.min(m).alias(f"{cls}__min_margin"),
                 F.max(m).alias(f"{cls}__max_margin")]
    wide = hub.filter((F.col("a_only_alert") == 1) | (F.col("b_only_alert") == 1)) \
        .groupBy("segment").agg(*aggs)
    long = _stack_classes(wide, ["segment"], "cls", names, [c for c, _, _ in CLASSES])
    return long.filter(F.col("rows") > 0).select("segment", "cls", F.col("rows").cast("long"),
                                                 F.col("with_margin").cast("long"),
                                                 "mean_margin", "min_margin", "max_margin")


def near_threshold(hub: DataFrame, band: float = 5.0) -> DataFrame:
    """Per segment and one-sided class: rows where the other side's margins are both within ``band``."""
    aggs = []
    for cls, _, other in CLASSES:
        inc = _in_class(cls)
        raw, mt = F.col(f"{other}_raw_margin"), F.col(f"{other}_mt_margin")
        near = raw.isNotNull() & mt.isNotNull() & (F.abs(raw) <= band) & (F.abs(mt) <= band)
        aggs += [C.count_if(inc).alias(f"{cls}__rows"), C.count_if(inc & near).alias(f"{cls}__near_rows")]
    wide = hub.filter((F.col("a_only_alert") == 1) | (F.col("b_only_alert") == 1)) \
        .groupBy("segment").agg(*aggs)
    long = _stack_classes(wide, ["segment"], "cls", ["rows", "near_rows"], [c for c, _, _ in CLASSES])
    return long.filter(F.col("rows") > 0).select(
        "segment", "cls", "rows", "near_rows", C.ratio(F.col("near_rows"), F.col("rows")).alias("near_share"))


def diagnostics_rank(hub: DataFrame) -> DataFrame:
    """Segments ranked by the summed exact 9/11-quantile deficit of both one-sided classes."""
    one_sided = hub.filter((F.col("a_only_alert") == 1) | (F.col("b_only_alert") == 1))
    # The one-sided rows are a small share of the hub; materialise them once so the
    # quantiles and the segment list below do not each rescan the input.
    rows = checkpoint_shared(one_sided.select(
        "segment",
        F.when(F.col("a_only_alert") == 1, F.lit("A_ONLY")).otherwise(F.lit("B_ONLY")).alias("cls"),
        F.when(F.col("a_only_alert") == 1, deficit("b")).otherwise(deficit("a")).alias("deficit")))
    q = exact_quantiles(rows, ["segment", "cls"], "deficit", {"p90": QUANTILES["p90"]})
    per_seg = q.groupBy("segment").agg(
        F.max(F.when(F.col("cls") == "A_ONLY", F.col("p90"))).alias("a_only_deficit_p90"),
        F.max(F.when(F.col("cls") == "B_ONLY", F.col("p90"))).alias("b_only_deficit_p90"))
    segments = rows.select("segment").distinct()
    table = segments.join(per_seg, "segment", "left").withColumn(
        "total", F.coalesce(F.col("a_only_deficit_p90"), F.lit(0.0))
        + F.coalesce(F.col("b_only_deficit_p90"), F.lit(0.0)))
    # One row per segment (segments are bounded by the thresholds table).
    rank = F.row_number().over(Window.orderBy(F.col("total").desc(), F.col("segment").asc()))
    return table.select(rank.cast("int").alias("rank"), "segment", "a_only_deficit_p90",
                        "b_only_deficit_p90", "total")


# ---- plain-SQL statements (DuckDB) ---------------------------------------------------------------
# Quantiles as the value of rank ceil(k * n / 11) among the sorted non-null values,
# in integer arithmetic.

def _sg(x: str, y: str) -> str:
    return f"(case when {x} is null or {y} is null then null else greatest({x}, {y}) end)"


def _q(table: str, keys: list[str], col: str, k: int, outer: str) -> str:
    match = " and ".join(f"q.{c} is not distinct from {outer}.{c}" for c in keys)
    return (f"(select q.{col} from (select *, row_number() over (partition by {', '.join(keys)} order by {col}) as rn,"
            f" count(*) over (partition by {', '.join(keys)}) as n from {table} where {col} is not null) q"
            f" where {match} and q.rn = greatest(1, ({k} * q.n + 10) // 11))")


_ONE_SIDED_SQL = f"""
, r as (select segment, case when a_only_alert = 1 then 'A_ONLY' else 'B_ONLY' end as cls,
               case when a_only_alert = 1 then {_sg('a_raw_margin', 'a_mt_margin')}
                    else {_sg('b_raw_margin', 'b_mt_margin')} end as above,
               case when a_only_alert = 1 then {_sg('-b_raw_margin', '-b_mt_margin')}
                    else {_sg('-a_raw_margin', '-a_mt_margin')} end as deficit
        from hub where a_only_alert = 1 or b_only_alert = 1)"""

DIAGNOSTICS_MISMATCH_SQL = with_hub(_ONE_SIDED_SQL + f"""
, c as (select segment, cls, count(*)::bigint as rows from r group by 1, 2)
select c.segment, c.cls, c.rows,
       {_q('r', ['segment', 'cls'], 'above', 1, 'c')} as above_p10,
       {_q('r', ['segment', 'cls'], 'above', 5, 'c')} as above_p50,
       {_q('r', ['segment', 'cls'], 'above', 9, 'c')} as above_p90,
       {_q('r', ['segment', 'cls'], 'deficit', 1, 'c')} as deficit_p10,
       {_q('r', ['segment', 'cls'], 'deficit', 5, 'c')} as deficit_p50,
       {_q('r', ['segment', 'cls'], 'deficit', 9, 'c')} as deficit_p90
from c""")

MARGIN_QUANTILES_SQL = with_hub("""
, m as (select segment, 'A' as side, greatest(a_raw_margin, a_mt_margin) as margin from hub where a_alert = 1
        union all
        select segment, 'B', greatest(b_raw_margin, b_mt_margin) from hub where b_alert = 1),
  c as (select segment, side, count(*)::bigint as rows from m group by 1, 2)
""" + f"""select c.segment, c.side, c.rows,
       {_q('m', ['segment', 'side'], 'margin', 1, 'c')} as margin_p10,
       {_q('m', ['segment', 'side'], 'margin', 5, 'c')} as margin_p50,
       {_q('m', ['segment', 'side'], 'margin', 9, 'c')} as margin_p90
from c""")

MARGIN_SUMMARY_SQL = with_hub("""
, m as (select segment, case when a_only_alert = 1 then 'A_ONLY' else 'B_ONLY' end as cls,
               case when a_only_alert = 1 then greatest(a_raw_margin, a_mt_margin)
                    else greatest(b_raw_margin, b_mt_margin) end as margin
        from hub where a_only_alert = 1 or b_only_alert = 1)
select segment, cls, count(*)::bigint as rows, count(margin)::bigint as with_margin, avg(margin) as mean_margin,
       min(margin) as min_margin, max(margin) as max_margin
from m group by 1, 2""")

NEAR_THRESHOLD_SQL = with_hub("""
, m as (select segment, case when a_only_alert = 1 then 'A_ONLY' else 'B_ONLY' end as cls,
               case when a_only_alert = 1 then abs(b_raw_margin) <= 5 and abs(b_mt_margin) <= 5
                    else abs(a_raw_margin) <= 5 and abs(a_mt_margin) <= 5 end as near
        from hub where a_only_alert = 1 or b_only_alert = 1)
select segment, cls, count(*)::bigint as rows, count(*) filter (where near)::bigint as near_rows,
       count(*) filter (where near)::double / count(*) as near_share
from m group by 1, 2""")

DIAGNOSTICS_RANK_SQL = with_hub(_ONE_SIDED_SQL + f"""
, s as (select distinct segment from r),
  t as (select s.segment,
               {_q('(select * from r where cls = \'A_ONLY\')', ['segment'], 'deficit', 9, 's')} as a_only_deficit_p90,
               {_q('(select * from r where cls = \'B_ONLY\')', ['segment'], 'deficit', 9, 's')} as b_only_deficit_p90
        from s)
select cast(row_number() over (order by coalesce(a_only_deficit_p90, 0) + coalesce(b_only_deficit_p90, 0) desc,
                               segment) as integer) as rank,
       segment, a_only_deficit_p90, b_only_deficit_p90,
       coalesce(a_only_deficit_p90, 0) + coalesce(b_only_deficit_p90, 0) as total
from t""")
