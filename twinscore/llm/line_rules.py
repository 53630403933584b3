"""Rules for text quality, with lines removed that many documents of a host repeat.

Row rules reject a text that is too short or that repeats itself.  Across
documents, every line is normalised (lower case, runs of white space as one
space, digits as 0) and hashed, and the distinct documents of a host that hold
it are counted.  Lines above the limit are boilerplate and count as removed; a
document that keeps too little of its text is rejected.

Copies of one document repeat all its lines, which makes none of them
boilerplate.  Lines above the limit that follow each other are therefore taken
as one run, and the run has to stand between different neighbours in most of its
documents, as menus and notices do.  It also has to begin or end with a line that
mostly has different lines on that side.  Copies with a few edited lines have no
such line, unless all are edited at the same place.

All of it runs in the SQL engine.  Defined results: a null text has no words
and is rejected; null hosts are one host; repeated rows are judged alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinscore.llm.lookups import split_by_keys
from twinscore.llm.texts import SPACE, read_texts
from twinscore.session import shared_dir

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# A line in more documents of a host than this is boilerplate.
LINE_LIMIT = 10

# A document that keeps less than this share of its line characters is depleted.
MIN_REMAINING = 0.2

_POSITION_BITS = 26
_POSITION = (1 << _POSITION_BITS) - 1


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words, all long.

    n_repeat_words counts the words inside three-word windows that the text
    holds more than once.  Windows are hashed, sorted together with their
    positions, and compared with their neighbours in that order.  The row number
    in its expression is always met; it keeps Spark from moving a later filter
    below these steps, which would repeat them many times over in one expression.
    """
    t = f"coalesce(`{text_col}`, '')"
    words = docs.withColumn("_w", F.expr(
        rf"filter(split({t}, '{SPACE}+'), x -> x <> '')".replace("\\", "\\\\")))
    windows = words.withColumn("_h", F.expr(
        "if(size(_w) < 3, array(), transform(sequence(0, size(_w) - 3), i -> xxhash64(_w[i], _w[i + 1], _w[i + 2])))"))
    ordered = windows.withColumn("_s", F.expr(
        f"if(size(array_distinct(_h)) = size(_h), array(), "
        f"sort_array(transform(_h, (h, i) -> shiftleft(h, {_POSITION_BITS}) | i)))"))
    here, before, after = (f"_h[cast({x} & {_POSITION} as int)]" for x in ("x", "get(_s, k - 1)", "get(_s, k + 1)"))
    repeated = ordered.withColumn("_r", F.expr(
        f"sort_array(transform(filter(_s, (x, k) -> coalesce({here} = {before}, false) or coalesce({here} = {after}, "
        f"false)), x -> x & {_POSITION}))"))
    lines = repeated.withColumn("_l", F.expr(rf"filter(split({t}, '\n'), x -> x rlike '[^\x20\x09-\x0D]')"
                                             .replace("\\x", "\\\\x")))
    return lines.withColumns({
        "n_words": F.expr("cast(size(_w) as bigint)"),
        "word_chars": F.expr(rf"cast(length(regexp_replace({t}, '{SPACE}+', '')) as bigint)".replace("\\", "\\\\")),
        "n_symbols": F.expr(f"cast(length(regexp_replace({t}, '[^#*$%&|<>]+', '')) as bigint)"),
        "n_dup_lines": F.expr("cast(size(_l) - size(array_distinct(_l)) as bigint)"),
        "n_repeat_words": F.when(F.monotonically_increasing_id() >= 0, F.expr(
            "aggregate(transform(_r, (x, k) -> least(3, coalesce(get(_r, k + 1) - x, 3))), 0L, (a, x) -> a + x)")),
    }).drop("_w", "_h", "_s", "_r", "_l")


def base_failed(min_words: int = MIN_WORDS, max_repeated_percent: int = MAX_REPEATED_PERCENT):
    """True where a text is too short or repeats itself."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))


def _row_key(text_col: str, id_col: str):
    return F.xxhash64(id_col, text_col)


def _hashed_lines(docs: DataFrame, host_col: str, text_col: str, id_col: str) -> DataFrame:
    """Per document its ``_key`` and ``_l``: number, hash and length of every line that is not blank."""
    numbered = F.expr(rf"filter(transform(split(`{text_col}`, '\n'), (x, i) -> struct(i as place, x as line)), "
                      r"x -> x.line rlike '[^\x20\x09-\x0D]')".replace("\\x", "\\\\x"))
    held = docs.select(_row_key(text_col, id_col).alias("_key"), F.col(host_col).alias("_host"), numbered.alias("_lines"))
    return held.select("_key", F.transform("_lines", lambda x: F.struct(
        x["place"].alias("place"), F.xxhash64("_host", F.trim(F.regexp_replace(F.regexp_replace(
            F.lower(x["line"]), SPACE + "+", " "), "[0-9]", "0"))).alias("h"), F.length(x["line"]).alias("n"))).alias("_l"))


def _frequent_places(lines: DataFrame, frequent: DataFrame) -> DataFrame:
    """Where documents hold ``frequent`` lines: ``_key``, place ``i``, ``h``, and the lines ``before`` and ``after``."""
    return (lines.select("_key", F.explode(F.expr(
        "transform(_l, (x, i) -> struct(i, x.h as h, get(_l, i - 1).h as before, get(_l, i + 1).h as after))")).alias("x"))
            .select("_key", "x.*").join(frequent, "h").dropDuplicates(["_key", "i"]))  # of repeated rows


def _edges(held: DataFrame) -> DataFrame:
    """Per frequent line, whether it mostly ``opens`` or ``closes`` a block: has different lines on that side."""
    return (held.groupBy("_key", "h").agg(F.min_by("before", "i").alias("before"), F.min_by("after", "i").alias("after"))
            .groupBy("h").agg(*[(2 * F.countDistinct(c) > F.count(c)).alias(e)
                                for c, e in (("before", "opens"), ("after", "closes"))]))


def _boilerplate(held: DataFrame, edges: DataFrame, line_limit: int) -> DataFrame:
    """Hashes ``h`` of the frequent lines that belong to a block between different neighbours."""
    run = Window.partitionBy("_key", "run")
    beside = F.xxhash64(F.coalesce(F.min_by("before", "i").over(run), F.lit(0)),
                        F.coalesce(F.max_by("after", "i").over(run), F.lit(0)))
    return (held.join(edges, "h")
            .withColumn("run", F.col("i") - F.row_number().over(Window.partitionBy("_key").orderBy("i")))
            .withColumn("block", F.min_by("opens", "i").over(run) | F.max_by("closes", "i").over(run))
            .withColumn("beside", beside)
            .groupBy("_key", "h").agg(F.max("block").alias("block"), F.min_by("beside", "i").alias("beside"))
            .groupBy("h").agg(F.count("*").alias("docs"), F.count_if("block").alias("blocks"),
                              F.countDistinct("beside").alias("settings"))
            .filter((F.col("docs") > line_limit) & (2 * F.least("blocks", "settings") > F.col("docs"))).select("h"))


def boilerplate_places(docs: DataFrame, host_col: str = "source", text_col: str = "text", id_col: str = "doc_id",
                       line_limit: int = LINE_LIMIT, min_remaining: float = MIN_REMAINING) -> DataFrame:
    """Documents with boilerplate: ``_key``, the numbers ``_removed`` of those lines, and ``_depleted``.

    A depleted document keeps less than ``min_remaining`` of its line
    characters.  Each step is written to the shared folder first: its size is
    then known, and Spark broadcasts it if it is small.
    """
    folder = shared_dir(docs.sparkSession, "lines")

    def stored(frame, name):
        frame.write.parquet(f"{folder}/{name}")
        return docs.sparkSession.read.parquet(f"{folder}/{name}")

    lines = stored(_hashed_lines(docs, host_col, text_col, id_col), "hashes")
    frequent = stored(lines.select(F.explode(F.array_distinct("_l.h")).alias("h")).groupBy("h").agg(F.count("*").alias("n"))
                      .filter(F.col("n") > line_limit).select("h"), "frequent")
    held = _frequent_places(lines, frequent)
    boilerplate = stored(_boilerplate(held, stored(_edges(held), "edges"), line_limit), "boilerplate")
    total = F.aggregate("_l", F.lit(0).cast("long"), lambda a, x: a + x["n"])
    removed = F.aggregate("_x", F.lit(0).cast("long"), lambda a, x: a + x["n"])
    return stored(lines.select("_key", total.alias("total"), F.explode("_l").alias("x"))
                  .select("_key", "total", "x.*").join(boilerplate, "h")
                  .groupBy("_key").agg(F.collect_set(F.struct("place", "n")).alias("_x"), F.first("total").alias("total"))
                  .select("_key", F.col("_x.place").alias("_removed"),
                          (F.col("total") - removed < min_remaining * F.col("total")).alias("_depleted")), "removed")


def judge_documents(docs: DataFrame, host_col: str = "source", text_col: str = "text", id_col: str = "doc_id",
                    line_limit: int = LINE_LIMIT, min_remaining: float = MIN_REMAINING) -> DataFrame:
    """``docs`` with their text statistics, ``base_failed``, ``kept``, and ``clean_text``, the text without boilerplate.

    Only texts with boilerplate are shuffled, to meet the numbers of its lines.
    """
    places = boilerplate_places(docs, host_col, text_col, id_col, line_limit, min_remaining)
    some, none = split_by_keys(docs.withColumn("_key", _row_key(text_col, id_col)), "_key", places)
    found = some.join(places.hint("merge"), "_key", "left").withColumn("_lines", F.expr(
        rf"if(_removed is null, null, split(`{text_col}`, '\n'))"))
    cleaned = found.withColumn("clean_text", F.expr(
        "if(_removed is null, `%s`, array_join(transform(array_except(sequence(0, size(_lines) - 1), _removed), "
        r"i -> _lines[i]), '\n'))" % text_col)).drop("_lines", "_removed")
    whole = none.withColumns({"_depleted": F.lit(False), "clean_text": F.col(text_col)})
    parts = [text_statistics(part, text_col).withColumn("base_failed", base_failed())
             .withColumn("kept", ~F.col("base_failed") & ~F.coalesce("_depleted", F.lit(False))).drop("_key", "_depleted")
             for part in (cleaned, whole)]
    return parts[0].unionByName(parts[1])


def document_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    docs = read_texts(spark, base_dir).select("doc_id", "source", "text")
    return judge_documents(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                        "n_repeat_words", "base_failed", "kept")
