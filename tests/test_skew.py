"""Test that skew-safe operators match native Spark results and spread hot keys across partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    median,
    ntile,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from clickmart.operators import components, joins, windows
from clickmart.queries.definitions import load_sql_definition
from clickmart.queries.registry import all_queries
from clickmart.sources.scratch import materialize
from tests.building import table
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    assert_same_rows,
    get_physical_plan,
)

ROW_COUNT = 30_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Build a DataFrame with many ties, where a hot key and null each hold a third of the rows."""
    return materialize(
        spark.range(ROW_COUNT, numPartitions=8).selectExpr(
            "id",
            "CASE id % 3 WHEN 0 THEN 'robot' WHEN 1 THEN string(id % 500) END AS key",
            "nullif(abs(hash(id)) % 50, 0) AS value",
        )
    )


def max_partition_rows(df) -> int:
    partition_counts = (
        df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    return partition_counts.agg(F.max("count")).first()[0]


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_native_window(skewed, keys):
    def preceding_window(*order_by):
        return (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    preceding = preceding_window("id")
    following = preceding_window(desc("id"))
    sparse_col = when(col("id") % 4001 == 0, struct("id", "value"))
    actual = windows.SlicedWindow(skewed, keys, ["id"]).running(
        skewed,
        a=windows.sum_before("value"),
        b=windows.sum_after("value"),
        c=windows.max_before(sparse_col),
        d=windows.min_after(sparse_col),
    )
    expected = skewed.withColumns(
        {
            "a": coalesce(F.sum("value").over(preceding), lit(0)),
            "b": coalesce(F.sum("value").over(following), lit(0)),
            "c": F.max(sparse_col).over(preceding),
            "d": F.min(sparse_col).over(following),
        }
    )
    select_exprs = ["id", "a", "b", "c.id AS c", "d.id AS d"]
    assert_same_rows(
        actual.selectExpr(*select_exprs), expected.selectExpr(*select_exprs)
    )


def test_sliced_window_splits_hot_key_into_small_slices(skewed):
    sliced = windows.SlicedWindow(skewed, ["key"], ["value", "id"]).sliced(skewed)
    assert (
        sliced.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
        < ROW_COUNT / 8
    )


@pytest.mark.parametrize(
    ("size", "keys"), [(1, []), (3, []), (1002, []), (ROW_COUNT, ["key"])]
)
def test_ntile_matches_builtin(skewed, size, keys):
    df = skewed.filter(col("id") < size)
    tile = ntile(4).over(Window.partitionBy(*keys).orderBy("value", "id"))
    actual = windows.with_ntile(df, "tile", 4, ["value", "id"], keys)
    assert_same_rows(actual, df.withColumn("tile", tile))


def test_running_count_matches_row_number_with_many_slices(skewed, configured):
    configured("spark.sql.shuffle.partitions", 2000)
    window = windows.SlicedWindow(skewed, [], ["value", "id"])
    configured("spark.sql.shuffle.partitions", 4)
    actual = window.running(skewed, before=windows.sum_before(lit(1)))
    row_number = F.row_number().over(Window.orderBy("value", "id"))
    assert_same_rows(actual, skewed.withColumn("before", row_number - 1))


def test_median_matches_builtin(skewed):
    expected = skewed.groupBy("key").agg(median("value").alias("median"))
    assert_same_rows(windows.exact_median(skewed, ["key"], "value"), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup = table(
        spark, [("robot", 1), ("robot", 2), (None, 3), ("4", 4)], "key string, x int"
    )
    assert_same_rows(
        joins.salted_join(skewed, lookup, ["key"], how),
        joins.null_safe_join(skewed, lookup, ["key"], how),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_selective_join_is_exact_despite_prefilter_false_positives(
    skewed, configured, monkeypatch, how
):
    configured("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "SUMMARY_WORDS", 4)
    lookup = skewed.filter("id < 300").groupBy("key").count()
    assert_same_rows(
        joins.lookup_join(skewed, lookup, ["key"], how, selective=True),
        joins.null_safe_join(skewed, lookup, ["key"], how),
    )


def test_salted_join_spreads_hot_key_across_partitions(skewed, configured):
    configured("spark.sql.autoBroadcastJoinThreshold", -1)
    configured("spark.sql.adaptive.enabled", False)
    configured("spark.sql.shuffle.partitions", 16)
    lookup = skewed.groupBy("key").count()
    assert (
        max_partition_rows(joins.null_safe_join(skewed, lookup, ["key"]))
        >= ROW_COUNT / 3
    )
    assert (
        max_partition_rows(joins.salted_join(skewed, lookup, ["key"])) < ROW_COUNT / 10
    )


def test_lookup_join_salts_only_above_broadcast_threshold(skewed, configured):
    lookup = skewed.groupBy("key").count()
    assert "_salt" not in get_physical_plan(joins.lookup_join(skewed, lookup, ["key"]))
    configured("spark.sql.autoBroadcastJoinThreshold", 100)
    assert "_salt" in get_physical_plan(joins.lookup_join(skewed, lookup, ["key"]))


@pytest.mark.parametrize(
    "name",
    [
        "customers_with_sessions",
        "customer_kpis",
        "segment_mix",
        "incremental_stage_replace_sessions",
        "ordered_funnel",
        "skipped_late_events",
        "stream_abandoned_checkouts",
    ],
)
def test_queries_match_sql_with_auto_broadcast_disabled(
    spark, odd_dir, configured, name
):
    configured("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_matches_sql(
        all_queries()[name](spark, odd_dir), load_sql_definition(name), odd_dir
    )


def test_connected_components_on_chain_and_star_graphs(spark):
    nodes = random.Random(0).sample(range(1000), 1000)
    chain = nodes[:300]
    star = nodes[300:998]
    pair = nodes[998:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star), tuple(pair)]
    labels = components.connected_components(table(spark, edges, "a int, b int"))
    groups = labels.groupBy("component").agg(sort_array(collect_list("node"))).collect()
    assert sorted(members for _, members in groups) == sorted(
        map(sorted, (chain, star, pair))
    )


def test_results_are_consistent_after_executor_loss(spark, skewed, configured):
    """Read half of the partitions, drop all shuffle output, then read the other half."""
    configured("spark.sql.adaptive.enabled", False)
    configured("spark.sql.autoBroadcastJoinThreshold", -1)
    window = windows.SlicedWindow(skewed, ["key"], ["id"])
    running_totals = window.running(skewed, before=windows.sum_before("value"))
    result = joins.salted_join(running_totals, skewed.groupBy("key").count(), ["key"])

    sc, rdd = spark.sparkContext, result.rdd
    rows_before_loss = sc.runJob(rdd, list, [0, 1])
    spark_env = sc._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_rows(result, map(tuple, rows_before_loss + sc.runJob(rdd, list, [2, 3])))
