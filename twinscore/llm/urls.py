"""URLs judged by allow and block rules on hosts and paths.

A URL is expanded into every host suffix and every leading directory of its
path.  Expansions meet the rules on a short prefix of their SHA-256 digest; the
full digest then confirms the match, and the longest rule wins (of two equally
long ones, the blocking one).  Many URLs share a host and directory, so each
such pair is expanded once and its verdict joined back: a host that holds a
third of all rows costs one expansion.  The verdicts are stored before the join, so
that Spark knows their size and broadcasts them, or splits a pair with very many rows.

Everything runs in the SQL engine.  Defined results: a null URL, or one without
``://``, has empty host and path, no rule, and the default verdict; repeated
rows each get their verdict; without rules every URL gets the default.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinscore.llm.texts import read_texts
from twinscore.session import shared_dir

DEFAULT_VERDICT = "allow"
PREFIX_DIGITS = 8

# Verdict, host, directory.  A rule covers its host with all subdomains.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _rule_table(rules: DataFrame) -> DataFrame:
    """Rules with their digests, one per host and directory; a path that does not end in ``/`` is an error."""
    path = F.when(F.col("path").endswith("/"), F.col("path")).otherwise(
        F.raise_error(F.concat(F.lit("rule path must end in /: "), F.col("path"))))
    text = F.concat("host", path)
    return (rules.select(text.alias("rule"), "verdict").groupBy("rule").agg(F.max("verdict").alias("verdict"))
            .withColumn("digest", F.sha2("rule", 256)).withColumn("short", F.substring("digest", 1, PREFIX_DIGITS)))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = DEFAULT_VERDICT) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (null where none fits) and ``verdict``.

    ``rules`` has the columns verdict (allow or block), host and path.
    """
    url = F.col(url_col)
    parsed = pages.drop("rule", "verdict").withColumns({"host": host_of(url), "path": path_of(url)})
    keyed = parsed.withColumn("_dir", F.regexp_extract("path", "(?s)^(.*/)", 1))
    places = keyed.select("host", "_dir").filter("_dir <> ''").distinct()
    labels, folders = F.split("host", r"\."), F.split("_dir", "/")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    parents = F.transform(F.sequence(F.lit(1), F.size(folders) - 1),
                          lambda i: F.concat(F.array_join(F.slice(folders, 1, i), "/"), F.lit("/")))
    wide = (places.select("host", "_dir", F.explode(suffixes).alias("h"), parents.alias("p"))
            .select("host", "_dir", "h", F.explode("p").alias("p"))
            .select("host", "_dir", F.sha2(F.concat("h", "p"), 256).alias("full"))
            .withColumn("short", F.substring("full", 1, PREFIX_DIGITS)))
    found = (wide.join(_rule_table(rules), "short").filter("full = digest")
             .groupBy("host", "_dir")
             .agg(F.max(F.struct(F.length("rule").alias("n"), "verdict", "rule")).alias("best"))
             .select("host", "_dir", "best.rule", "best.verdict"))
    folder = shared_dir(pages.sparkSession, "urls")
    found.write.parquet(f"{folder}/verdicts")
    return (keyed.join(pages.sparkSession.read.parquet(f"{folder}/verdicts"), ["host", "_dir"], "left")
            .select(*parsed.columns, "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict of every page's URL: page_id, host, path, rule, verdict."""
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    return judge_urls(read_texts(spark, base_dir, "pages").select("page_id", "url"), rules).drop("url")
