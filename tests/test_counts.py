"""Tests that counts per key are exact and keys per task stay bounded as the table grows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from clickmart.operators import counts
from clickmart.quality.violations import violations_unique
from tests.comparing import assert_same_rows, track_rows_shuffled


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(counts, "ROWS_PER_TASK", 1000)


@pytest.mark.parametrize("size", [10_000, 40_000])
def test_duplicate_keys_per_partition_stay_bounded(spark, size):
    duplicates_df = violations_unique(
        spark.range(size).selectExpr("id DIV 2 AS key"), "key"
    )
    partition_counts_df = (
        duplicates_df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    total_keys, max_keys_per_partition = partition_counts_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_keys == size / 2
    assert max_keys_per_partition < 1000


def test_hot_keys_are_aggregated_before_shuffle(spark):
    key_expr = "CASE WHEN id < 3000 THEN string(id DIV 2) WHEN id % 2 = 0 THEN 'robot' END AS key"
    skewed_df = spark.range(200_000, numPartitions=4).selectExpr(key_expr)
    with track_rows_shuffled(spark) as get_rows_shuffled:
        actual = counts.count_by(skewed_df, ["key"], "count").toArrow()
    assert get_rows_shuffled() < 10_000
    assert_same_rows(actual, skewed_df.groupBy("key").count())
