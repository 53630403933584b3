"""From raw documents to token ids: a training corpus in five stages.

Each stage takes the documents that the one before it kept, and is written as
Parquet before the next one starts, so a lost executor repeats one stage at
most.  A stage takes (spark, docs, base_dir), where ``base_dir`` holds the
tables it learns from (``labels``, ``benchmark``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinscore.llm.decontamination import without_leaks
from twinscore.llm.line_rules import judge_documents
from twinscore.llm.quality import ACCEPT, fit_quality, score_quality, training_labels
from twinscore.llm.simhash import one_of_each_group
from twinscore.llm.texts import read_texts
from twinscore.llm.tokens import encode_texts, read_ranks
from twinscore.session import shared_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the compression classifier takes for good text."""
    model = fit_quality(docs, training_labels(read_texts(spark, base_dir, "labels")))
    return score_quality(docs, model).filter(F.col("score") >= ACCEPT).select(*docs.columns)


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that are long enough, do not repeat themselves, and are not mostly boilerplate, without its lines."""
    clean = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    return judge_documents(docs).filter("kept").select(*[clean.get(c, F.col(c)).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, read_texts(spark, base_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of each document; they are decoded again to make sure that they give its text."""
    return encode_texts(docs, read_ranks(), keep=["doc_id", "lang", "source"])


STAGES = [
    ("quality classifier", drop_low_quality),
    ("quality rules", drop_rule_breakers),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    folder = shared_dir(spark, "corpus")
    docs = read_texts(spark, base_dir)
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
