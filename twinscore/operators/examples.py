"""Example-row extracts: matches, mismatches, one-sided alerts, samples.

Every extract is a top-n in a total order: the report's own measure first,
then lifecycle_id, event_ts and the remaining output columns ascending with
nulls first, so results repeat exactly.  Top-n runs as a partial limit in each
input partition (see ``ranking.top_n``): at most n rows per group and
partition are shuffled, however hot a segment or class is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinscore.functions import columns as C
from twinscore.operators.diagnostics import above, deficit
from twinscore.operators.hub import with_hub
from twinscore.operators.overlap import any_alert, overlap_class
from twinscore.operators.ranking import tie_breakers, top_n

ROW_COLUMNS = ["lifecycle_id", "segment", "event_ts", "a_raw", "b_raw", "a_mt", "b_mt"]
FIRST_TIES = ["lifecycle_id", "event_ts"]
CLASS_ORDER = ["BOTH", "A_ONLY", "B_ONLY"]


def _latest() -> Column:
    return F.col("event_ts").desc_nulls_last()


def _ranked(df: DataFrame, n: int, measure: list[Column], out_cols: list[str],
            partition_by: list[str] = ()) -> DataFrame:
    order = measure + tie_breakers(out_cols, FIRST_TIES)
    return top_n(df, n, order, partition_by).withColumn("rank", F.col("rank").cast("int"))


def _gaps(df: DataFrame) -> DataFrame:
    raw_gap = F.abs(F.col("a_raw") - F.col("b_raw"))
    mt_gap = F.abs(F.col("a_mt") - F.col("b_mt"))
    return (df.withColumn("raw_gap", raw_gap).withColumn("mt_gap", mt_gap)
            .withColumn("gap", F.greatest(F.coalesce(F.col("raw_gap"), F.lit(0.0)),
                                          F.coalesce(F.col("mt_gap"), F.lit(0.0)))))


def match_examples(hub: DataFrame, n: int = 20) -> DataFrame:
    """The n latest rows whose raw scores are present and equal."""
    rows = hub.filter(C.exact_match(F.col("a_raw"), F.col("b_raw"))).select(*ROW_COLUMNS)
    return _ranked(rows, n, [_latest()], ROW_COLUMNS).select("rank", *ROW_COLUMNS)


def worst_mismatches(hub: DataFrame, n: int = 20) -> DataFrame:
    """The n rows with the largest raw or mt gap (a null gap counts 0)."""
    cols = ROW_COLUMNS + ["raw_gap", "mt_gap", "gap"]
    rows = _gaps(hub.select(*ROW_COLUMNS)).filter(F.col("gap") > 0)
    return _ranked(rows, n, [F.col("gap").desc()], cols).select("rank", *cols)


def worst_by_score_type(rows: DataFrame, n: int = 20) -> DataFrame:
    """The n largest differences of raw scores and of mt scores, each ranked on its own.

    ``rows`` are hub rows that also carry ``actual_fraud_reason``.
    """
    pairs = F.array(*[F.struct(F.lit(k).alias("score_type"), F.col(f"a_{k}").alias("a_score"),
                               F.col(f"b_{k}").alias("b_score")) for k in ("raw", "mt")])
    cols = ["lifecycle_id", "event_ts", "customer_id", "segment", "a_score", "b_score", "diff", "gap", "amount",
            "fraud", "fraud_type", "actual_fraud_reason"]
    apart = (rows.select("*", F.inline(pairs)).withColumn("diff", F.col("a_score") - F.col("b_score"))
             .withColumn("gap", F.abs("diff")).filter("gap > 0").select("score_type", *cols))
    return _ranked(apart, n, [F.col("gap").desc()], cols, ["score_type"]).select("score_type", "rank", *cols)


def segment_extract(events: DataFrame, segments: list[str]) -> DataFrame:
    """Events of the listed segments (case and surrounding blanks do not matter), with the canonical ``segment``."""
    wanted = sorted({s.strip().upper() for s in segments} - {""})
    return (events.select(C.canon_text("customer_portfolio_channel").alias("segment"), "*")
            .filter(F.col("segment").isin(wanted)))


def mismatch_reason() -> Column:
    """Space-joined tokens naming what disagrees: RAW, MT, RAW_ROUNDED, MT_ROUNDED."""
    def differs(a: str, b: str) -> Column:
        return F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    tokens = [F.when(differs("a_raw", "b_raw"), F.lit("RAW")),
              F.when(differs("a_mt", "b_mt"), F.lit("MT")),
              F.when(differs("a_raw_x1000_rounded", "b_raw_x1000_rounded"), F.lit("RAW_ROUNDED")),
              F.when(differs("a_mt_x1000_rounded", "b_mt_x1000_rounded"), F.lit("MT_ROUNDED"))]
    return F.concat_ws(" ", *tokens)


def latest_mismatches(rows: DataFrame, n: int = 20) -> DataFrame:
    """The n latest rows where any pair disagrees, with signed diffs and the reason.

    ``rows`` are hub rows that also carry the four pre-rounded scores.
    """
    cols = ROW_COLUMNS + ["raw_diff", "mt_diff", "reason"]
    out = (rows.select(*ROW_COLUMNS,
                       (F.col("a_raw") - F.col("b_raw")).alias("raw_diff"),
                       (F.col("a_mt") - F.col("b_mt")).alias("mt_diff"),
                       mismatch_reason().alias("reason"))
           .filter(F.col("reason") != F.lit("")))
    return _ranked(out, n, [_latest()], cols).select("rank", *cols)


def top_n_per_segment(hub: DataFrame, n: int = 5) -> DataFrame:
    """Per segment, the top n rows of four kinds over the raw pair.

    exact_match / whole_match: latest first.  exact_mismatch (null counts as a
    value) / whole_mismatch: largest gap first (null gap last), then latest.
    A row belongs to up to two kinds; it is exploded once per kind, so the
    table is read in one pass.
    """
    a, b = F.col("a_raw"), F.col("b_raw")
    both = C.both_present(a, b)
    whole_eq = C.whole(a) == C.whole(b)
    kinds = F.array_compact(F.array(
        F.when(C.exact_match(a, b), F.lit("exact_match")),
        F.when(~a.eqNullSafe(b), F.lit("exact_mismatch")),
        F.when(both & whole_eq, F.lit("whole_match")),
        F.when(both & ~whole_eq, F.lit("whole_mismatch"))))
    is_mismatch = F.col("kind").endswith("_mismatch")
    rows = (hub.select(*ROW_COLUMNS, F.explode(kinds).alias("kind"))
            .withColumn("_gap", F.when(is_mismatch, F.abs(a - b))))
    measure = [F.col("_gap").desc_nulls_last(), _latest()]
    ranked = _ranked(rows, n, measure, ROW_COLUMNS, ["segment", "kind"])
    return ranked.select("kind", "rank", *ROW_COLUMNS)


def both_examples(hub: DataFrame, n: int = 20, seed: int = 7) -> DataFrame:
    """A repeatable pseudo-random sample of n rows both sides alert on.

    Rows are ordered by a seeded hash of their values, so the choice depends
    only on the values and the seed, never on input order.
    """
    cols = ROW_COLUMNS + ["fraud"]
    rows = hub.filter(F.col("both_alert") == 1).select(*cols)
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return top_n(rows, n, [key.asc()] + tie_breakers(cols, FIRST_TIES)).select(*cols)


def _one_sided(hub: DataFrame, measure_of, name: str, extra: list[str]) -> DataFrame:
    a_only = F.col("a_only_alert") == 1
    rows = hub.filter(a_only | (F.col("b_only_alert") == 1)).select(
        F.when(a_only, F.lit("A_ONLY")).otherwise(F.lit("B_ONLY")).alias("cls"),
        F.when(a_only, measure_of("a", "b")).otherwise(measure_of("b", "a")).alias(name),
        *extra, *ROW_COLUMNS)
    return rows.filter(F.col(name).isNotNull())


def one_sided_examples(hub: DataFrame, n: int = 20) -> DataFrame:
    """Per one-sided class, the n rows whose alerting side is furthest above its thresholds."""
    rows = _one_sided(hub, lambda side, other: above(side), "above", [])
    cols = ["above"] + ROW_COLUMNS
    ranked = _ranked(rows, n, [F.col("above").desc()], cols, ["cls"])
    return ranked.select("cls", "above", "rank", *ROW_COLUMNS)


def fraud_examples(hub: DataFrame, n: int = 20) -> DataFrame:
    """Per one-sided class, the n fraud rows with the strongest alerting margin."""
    rows = _one_sided(hub.filter(F.col("fraud") == 1), lambda side, other: above(side), "above",
                      ["amount"])
    cols = ["above", "amount"] + ROW_COLUMNS
    ranked = _ranked(rows, n, [F.col("above").desc()], cols, ["cls"])
    return ranked.select("cls", "above", "amount", "rank", *ROW_COLUMNS)


def worst_deficit(hub: DataFrame, n: int = 20) -> DataFrame:
    """Per one-sided class, the n rows where the other side falls furthest short."""
    rows = _one_sided(hub, lambda side, other: deficit(other), "deficit", [])
    cols = ["deficit"] + ROW_COLUMNS
    ranked = _ranked(rows, n, [F.col("deficit").desc()], cols, ["cls"])
    return ranked.select("cls", "deficit", "rank", *ROW_COLUMNS)


def segment_examples(hub: DataFrame, seg: str = "RETAIL ONLINE", n: int = 50) -> DataFrame:
    """Alerted rows of one segment: BOTH, then A_ONLY, then B_ONLY, latest first; first n."""
    rows = (hub.filter((F.col("segment") == F.lit(seg)) & any_alert())
            .select(overlap_class().alias("cls"), *ROW_COLUMNS))
    cls_order = F.array_position(F.array(*[F.lit(c) for c in CLASS_ORDER]), F.col("cls"))
    ranked = _ranked(rows, n, [cls_order.asc(), _latest()], ROW_COLUMNS)
    return ranked.select("cls", "rank", *ROW_COLUMNS)


def parity_snapshot(hub: DataFrame, n: int = 5000) -> DataFrame:
    """Presentation extract: the n rows with the largest gap, with MATCH / MISMATCH status."""
    cols = ROW_COLUMNS + ["raw_gap", "mt_gap", "status", "decision", "amount"]
    status = F.when(C.exact_match(F.col("a_raw"), F.col("b_raw"))
                    & C.exact_match(F.col("a_mt"), F.col("b_mt")), F.lit("MATCH")) \
        .otherwise(F.lit("MISMATCH"))
    rows = _gaps(hub.select(*ROW_COLUMNS, "decision", "amount")).withColumn("status", status)
    ranked = _ranked(rows, n, [F.col("gap").desc()], cols)
    return ranked.select("rank", *cols)


# ---- plain-SQL statements (DuckDB) ---------------------------------------------------------------
# The same extracts as ranked SQL over the hub, with the same total tie order.

def _ties_sql(cols: list[str]) -> str:
    rest = [c for c in cols if c not in FIRST_TIES]
    return ", ".join(f"{c} asc nulls first" for c in FIRST_TIES + rest)


def _strict_greatest_sql(x: str, y: str) -> str:
    return f"(case when {x} is null or {y} is null then null else greatest({x}, {y}) end)"


def _ranked_sql(source: str, measure: str, out_cols: list[str], n: int, partition: str = "",
                lead: list[str] = ()) -> str:
    over = (f"partition by {partition} " if partition else "") + f"order by {measure}, {_ties_sql(out_cols)}"
    cols = ", ".join(list(lead) + ["rank"] + [c for c in out_cols if c not in lead])
    return f"""
, src as ({source})
select {cols} from (select *, cast(row_number() over ({over}) as integer) as rank from src) where rank <= {n}"""


_ROWS = ", ".join(ROW_COLUMNS)
_GAPS = "abs(a_raw - b_raw) as raw_gap, abs(a_mt - b_mt) as mt_gap"
_GAP = "greatest(coalesce(abs(a_raw - b_raw), 0), coalesce(abs(a_mt - b_mt), 0))"
_ABOVE_A = _strict_greatest_sql("a_raw_margin", "a_mt_margin")
_ABOVE_B = _strict_greatest_sql("b_raw_margin", "b_mt_margin")
_DEFICIT_A = _strict_greatest_sql("-a_raw_margin", "-a_mt_margin")
_DEFICIT_B = _strict_greatest_sql("-b_raw_margin", "-b_mt_margin")
_CLS = "case when a_only_alert = 1 then 'A_ONLY' else 'B_ONLY' end"

MATCH_EXAMPLES_SQL = with_hub(_ranked_sql(f"select {_ROWS} from hub where a_raw = b_raw",
                                          "event_ts desc nulls last", ROW_COLUMNS, 20))

WORST_MISMATCHES_SQL = with_hub(_ranked_sql(
    f"select {_ROWS}, {_GAPS}, {_GAP} as gap from hub where {_GAP} > 0",
    "gap desc", ROW_COLUMNS + ["raw_gap", "mt_gap", "gap"], 20))

LATEST_MISMATCHES_SQL = with_hub(_ranked_sql(
    f"""select {_ROWS}, a_raw - b_raw as raw_diff, a_mt - b_mt as mt_diff,
           concat_ws(' ', case when a_raw <> b_raw then 'RAW' end, case when a_mt <> b_mt then 'MT' end,
                     case when a_raw_x1000_rounded <> b_raw_x1000_rounded then 'RAW_ROUNDED' end,
                     case when a_mt_x1000_rounded <> b_mt_x1000_rounded then 'MT_ROUNDED' end) as reason
        from hub where a_raw <> b_raw or a_mt <> b_mt or a_raw_x1000_rounded <> b_raw_x1000_rounded
                    or a_mt_x1000_rounded <> b_mt_x1000_rounded""",
    "event_ts desc nulls last", ROW_COLUMNS + ["raw_diff", "mt_diff", "reason"], 20))

TOP_N_PER_SEGMENT_SQL = with_hub(_ranked_sql(
    f"""select 'exact_match' as kind, {_ROWS}, cast(null as double) as g from hub where a_raw = b_raw
        union all select 'exact_mismatch', {_ROWS}, abs(a_raw - b_raw) from hub where a_raw is distinct from b_raw
        union all select 'whole_match', {_ROWS}, null from hub where round(a_raw) = round(b_raw)
        union all select 'whole_mismatch', {_ROWS}, abs(a_raw - b_raw) from hub where round(a_raw) <> round(b_raw)""",
    "g desc nulls last, event_ts desc nulls last", ["kind"] + ROW_COLUMNS, 5, "segment, kind", ["kind"]))

ONE_SIDED_EXAMPLES_SQL = with_hub(_ranked_sql(
    f"""select * from (select {_CLS} as cls, case when a_only_alert = 1 then {_ABOVE_A} else {_ABOVE_B} end as above,
                       {_ROWS} from hub where a_only_alert = 1 or b_only_alert = 1) where above is not null""",
    "above desc", ["cls", "above"] + ROW_COLUMNS, 20, "cls", ["cls", "above"]))

FRAUD_EXAMPLES_SQL = with_hub(_ranked_sql(
    f"""select * from (select {_CLS} as cls, case when a_only_alert = 1 then {_ABOVE_A} else {_ABOVE_B} end as above,
                       amount, {_ROWS} from hub where (a_only_alert = 1 or b_only_alert = 1) and fraud = 1)
        where above is not null""",
    "above desc", ["cls", "above", "amount"] + ROW_COLUMNS, 20, "cls", ["cls", "above", "amount"]))

WORST_DEFICIT_SQL = with_hub(_ranked_sql(
    f"""select * from (select {_CLS} as cls,
                       case when a_only_alert = 1 then {_DEFICIT_B} else {_DEFICIT_A} end as deficit,
                       {_ROWS} from hub where a_only_alert = 1 or b_only_alert = 1) where deficit is not null""",
    "deficit desc", ["cls", "deficit"] + ROW_COLUMNS, 20, "cls", ["cls", "deficit"]))

SEGMENT_EXAMPLES_SQL = with_hub(_ranked_sql(
    f"""select case when both_alert = 1 then 'BOTH' when a_only_alert = 1 then 'A_ONLY' else 'B_ONLY' end as cls,
               {_ROWS} from hub where segment = 'RETAIL ONLINE' and (a_alert = 1 or b_alert = 1)""",
    "case cls when 'BOTH' then 1 when 'A_ONLY' then 2 else 3 end, event_ts desc nulls last",
    ["cls"] + ROW_COLUMNS, 50, "", ["cls"]))

PARITY_SNAPSHOT_SQL = with_hub(_ranked_sql(
    f"""select {_ROWS}, {_GAPS},
               case when a_raw = b_raw and a_mt = b_mt then 'MATCH' else 'MISMATCH' end as status,
               decision, amount, {_GAP} as gap from hub""",
    "gap desc", ROW_COLUMNS + ["raw_gap", "mt_gap", "status", "decision", "amount"], 5000))

WORST_BY_SCORE_TYPE_SQL = with_hub("""
, p as (select 'raw' as score_type, a_raw as a_score, b_raw as b_score, * from hub
        union all select 'mt', a_mt, b_mt, * from hub),
  r as (select *, a_score - b_score as diff, abs(a_score - b_score) as gap from p where a_score <> b_score)
select * from (
  select score_type, row_number() over (partition by score_type order by gap desc, lifecycle_id, event_ts nulls first,
             customer_id, segment, a_score, b_score, amount nulls first, fraud, fraud_type nulls first,
             actual_fraud_reason nulls first) as rank,
         lifecycle_id, event_ts, customer_id, segment, a_score, b_score, diff, gap, amount, fraud, fraud_type,
         actual_fraud_reason
  from r) where rank <= 20""")

SEGMENT_EXTRACT_SQL = """
select upper(trim(customer_portfolio_channel)) as segment, *
from scored_events
where upper(trim(customer_portfolio_channel)) in ('RETAIL ONLINE', 'BUSINESS ONLINE', 'WEALTH ONLINE')"""
