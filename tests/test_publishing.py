"""Published results replace the last ones; CSV deliveries keep every value."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from twinscore.sources.deliveries import CSV_FORMAT, read_delivery, read_deliveries
from twinscore.sources.schemas import SCORED_EVENTS
from twinscore.sources.sinks import publish_csv, publish_table


@pytest.mark.parametrize("publish", [publish_table, publish_csv])
def test_second_result_replaces_the_first(spark, tmp_path, publish):
    publish(spark.range(5), "published_numbers", str(tmp_path))
    path = publish(spark.range(10, 12), "published_numbers", str(tmp_path))
    assert sorted(r["id"] for r in spark.table("published_numbers").collect()) == [10, 11]
    if publish is publish_csv:
        assert spark.read.text(path).first()["value"] == "id"


def events(spark):
    # Made-up texts with everything that CSV could change.
    texts = ['a "quoted", text', "back\\slash\\", "two\nlines\r\nthree", "  blanks  ", "", None, '"', "\\N", "#x", "é"]
    nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in SCORED_EVENTS if f.name not in ("lifecycle_id", "decision")]
    rows = spark.createDataFrame([(f"t{i}", t) for i, t in enumerate(texts)], "lifecycle_id string, decision string")
    return rows.select("*", *nulls).select(*SCORED_EVENTS.names).withColumn("a_raw_x1000", F.lit(0.1 + 0.2))


def test_delivery_keeps_values(spark, tmp_path):
    rows = events(spark)
    rows.write.options(**CSV_FORMAT).csv(f"{tmp_path}/same")
    assert sorted(read_delivery(spark, f"{tmp_path}/same").collect()) == sorted(rows.collect())


def test_delivery_columns_are_found_by_name(spark, tmp_path):
    rows = events(spark).select(F.col("a_raw_x1000").alias("a_raw_score_X1000"), F.lit("x").alias("unknown"), "lifecycle_id")
    rows.write.options(**CSV_FORMAT).csv(f"{tmp_path}/renamed")
    got = read_deliveries(spark, [f"{tmp_path}/renamed"] * 2)
    assert got.columns == SCORED_EVENTS.names and got.count() == 20
    assert got.filter("a_raw_x1000 > 0.3 and decision is null").count() == 20
    rows.drop("lifecycle_id").write.options(**CSV_FORMAT).csv(f"{tmp_path}/without_ids")
    with pytest.raises(ValueError, match="lifecycle_id"):
        read_delivery(spark, f"{tmp_path}/without_ids")
