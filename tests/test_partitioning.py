"""The panel and the effect estimates do not depend on how Spark partitions the work."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from basketlens import api
from basketlens.operators import cleaning
from basketlens.plans.datasets import complete_lines
from tests.compare import spark_rows


@pytest.mark.parametrize("partitions", [1, 7, 200])
def test_panel_is_independent_of_shuffle_partitions(spark, sf0001, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    baseline = spark_rows(api.clean_panel(spark, complete_lines(spark, sf0001, "dataset1")).panel)
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        build = api.clean_panel(spark, complete_lines(spark, sf0001, "dataset1").repartition(partitions))
        assert spark_rows(build.panel) == baseline
        did = spark_rows(api.did(spark, build.study_panel(), dataset="d"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    reference = spark_rows(api.did(spark, api.clean_panel(spark, complete_lines(spark, sf0001, "dataset1")).study_panel(),
                                   dataset="d"))
    assert did == reference


def test_repeated_lines_are_looked_for_in_small_parts(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "LINES_A_TASK", 100)
    lines = spark.range(2000).selectExpr("id % 1500 as line_id", "id % 1500 * 2 as value")
    kept = cleaning.dedupe_lines(lines).withColumn("part", F.spark_partition_id()).collect()
    assert sorted((r.line_id, r.value) for r in kept) == [(i, 2 * i) for i in range(1500)]
    assert max(Counter(r.part for r in kept).values()) < 150
    assert cleaning.dedupe_lines(lines.limit(0)).count() == 0
