"""Tests for table storage: batches, shards, the catalog and scratch folders."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, input_file_name
from pyspark.sql.types import StructType

from clickmart.operators.extract import filter_funnel_events, flatten_events
from clickmart.sources import catalog, inputs, parquet, scratch, tables
from tests.building import table
from tests.comparing import (
    assert_rows,
    assert_same_rows,
    get_physical_plan,
    track_rows_shuffled,
)

KEY_VALUE_SCHEMA = "key string, value int"


@pytest.fixture
def keyed(spark, tmp_path):
    keyed_table = tables.KeyedTable(
        spark, str(tmp_path), StructType.fromDDL(KEY_VALUE_SCHEMA), ["key"]
    )
    keyed_table.replace(table(spark, [("a", 1), ("b", 1), (None, 1)], KEY_VALUE_SCHEMA))
    return keyed_table


def test_read_returns_latest_version_per_key(spark, keyed):
    keyed.upsert(table(spark, [("a", 2), (None, 2)], KEY_VALUE_SCHEMA))
    keyed.upsert(table(spark, [("a", None), ("c", 3)], KEY_VALUE_SCHEMA))
    assert_rows(keyed.read(), [("a", None), ("b", 1), ("c", 3), (None, 2)])
    assert_rows(keyed.read(as_of=1), [("a", 2), ("b", 1), (None, 2)])
    assert_rows(
        keyed.rows_for(table(spark, [(None, 0), ("z", 0)], KEY_VALUE_SCHEMA)),
        [(None, 2)],
    )


def test_upsert_skips_already_committed_batch_number(spark, keyed):
    keyed.upsert(table(spark, [("a", 2)], KEY_VALUE_SCHEMA), number=1)
    keyed.upsert(table(spark, [("a", 3)], KEY_VALUE_SCHEMA), number=1)
    assert_rows(keyed.read().filter("key = 'a'"), [("a", 2)])


def test_failed_write_leaves_table_unchanged(spark, keyed):
    failing_df = spark.range(2).selectExpr(
        "'a' AS key", "int(raise_error('lost')) AS value"
    )
    with pytest.raises(PySparkException, match="lost"):
        keyed.replace(failing_df)
    assert keyed.read().count() == 3


def test_files_without_success_marker_are_ignored_and_overwritten(spark, keyed):
    writer = table(spark, [("half", 9)], KEY_VALUE_SCHEMA).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{keyed.folder}/batch=1/kind=upsert"
    )
    assert keyed.read().count() == 3
    keyed.upsert(table(spark, [("c", 2)], KEY_VALUE_SCHEMA))
    assert_rows(keyed.read().filter("value > 1"), [("c", 2)])


def test_repeated_upserts_trigger_compaction(spark, keyed, monkeypatch):
    monkeypatch.setattr(tables, "MIN_OVERRIDES", 2)
    for value in (2, 3, 4):
        keyed.upsert(
            table(spark, [(None, value), (str(value), value)], KEY_VALUE_SCHEMA)
        )
    assert [batch[:2] for batch in keyed.batches()] == [
        (2, tables.COMPACTED),
        (3, tables.UPSERT),
    ]
    assert_rows(
        keyed.read(), [("a", 1), ("b", 1), (None, 4), ("2", 2), ("3", 3), ("4", 4)]
    )
    assert [path.rsplit("batch=")[-1] for path in keyed.superseded()] == [
        "0/kind=full",
        "1/kind=upsert",
        "2/kind=upsert",
    ]
    assert keyed.superseded(as_of=1) == []


def test_small_upsert_does_not_compact_large_table(spark, keyed, monkeypatch):
    monkeypatch.setattr(tables, "MIN_OVERRIDES", 1)
    keyed.replace(
        spark.range(20_000).selectExpr("md5(string(id)) AS key", "1 AS value")
    )
    keyed.upsert(table(spark, [("a", 2)], KEY_VALUE_SCHEMA))
    assert [batch.kind for batch in keyed.batches()] == [tables.FULL, tables.UPSERT]


def test_upsert_deletes_replaced_keys_without_new_rows(spark, keyed):
    keys_df = table(spark, [("a",), ("b",), (None,)], "key string")
    keyed.upsert(table(spark, [("a", 2)], KEY_VALUE_SCHEMA), replacing=keys_df)
    assert_rows(keyed.read(), [("a", 2)])
    assert_rows(keyed.rows_for(keys_df), [("a", 2)])
    keyed.upsert(table(spark, [("b", 3)], KEY_VALUE_SCHEMA))
    keyed.compact()
    assert_rows(keyed.read(), [("a", 2), ("b", 3)])


@pytest.mark.parametrize("partitions", [2, 4, 9])
def test_merge_and_read_shuffle_only_incremental_rows(
    spark, tmp_path, configured, partitions
):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("value").cast("int").alias("value"))

    def make_rows(num_rows):
        return spark.range(0, num_rows, 1, 2).selectExpr(
            "nullif(string(id), '0') key", "1 value"
        )

    configured("spark.sql.autoBroadcastJoinThreshold", -1)
    shuffled_counts = []
    for size in (5_000, 50_000):
        keyed_table = tables.KeyedTable(
            spark, f"{tmp_path}/{size}", StructType.fromDDL(KEY_VALUE_SCHEMA), ["key"]
        )
        configured("spark.sql.shuffle.partitions", 4)
        keyed_table.replace(make_rows(size))
        configured("spark.sql.shuffle.partitions", partitions)
        with track_rows_shuffled(spark) as get_shuffled_count:
            keyed_table.merge(make_rows(100), sum_by_key)
            keyed_table.merge(make_rows(100), sum_by_key)
            assert keyed_table.read().agg(count("*"), F.sum("value")).first() == (
                size,
                size + 200,
            )
        shuffled_counts.append(get_shuffled_count())
    assert 0 < shuffled_counts[0] == shuffled_counts[1] < 5_000 / 2


def test_scan_prunes_shards_outside_date_range(spark, sample_dir, tmp_path, configured):
    configured("spark.sql.maxMetadataStringLength", 2000)
    export_df = inputs.event_export(spark, sample_dir)
    shards_dir = tmp_path / "shards"
    parquet.write_event_shards(export_df, str(shards_dir))
    # Add a corrupt file to the shard just before the date range, so reading that shard would fail.
    (shards_dir / "event_date=20201031" / "broken.parquet").write_text("not Parquet")

    november_df = parquet.scan_event_shards(
        spark, str(shards_dir), "20201101", "20201130"
    )
    flattened_df = flatten_events(filter_funnel_events(november_df))
    expected_df = export_df.filter(col("event_date").startswith("202011"))
    assert_same_rows(flattened_df, flatten_events(filter_funnel_events(expected_df)))
    assert "PushedFilters: [In(event_name" in get_physical_plan(flattened_df)
    assert "string_value" not in get_physical_plan(flattened_df).split("ReadSchema")[1]


@pytest.mark.parametrize("buckets", [None, 4])
def test_write_clustered_overwrites_table_and_splits_hot_key(
    spark, tmp_path, configured, buckets
):
    configured("spark.sql.adaptive.coalescePartitions.enabled", False)
    namespace = f"clustered_{buckets}".lower()
    catalog.create_namespace(spark, namespace, str(tmp_path))
    key_expr = "if(id < 3000, 'robot', nullif(string(id), '3000')) AS key"
    skewed_df = spark.range(4000).selectExpr("id", key_expr)
    for input_df in (skewed_df.limit(5), skewed_df):
        stored_df = catalog.write_clustered(
            input_df, f"{namespace}.rows", ["key"], "id", buckets
        )
    assert_same_rows(stored_df, skewed_df)
    assert (
        stored_df.filter("key = 'robot'").select(input_file_name()).distinct().count()
        > 1
    )
    assert ("Exchange" in get_physical_plan(stored_df.groupBy("key").count())) == (
        buckets is None
    )


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    scratch_dir = Path(scratch.create_scratch_folder(spark))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_dir.parent == Path(checkpoint_dir)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )
