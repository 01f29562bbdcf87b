"""Tests for multiline CSV records in files read as multiple input splits."""

from clickmart.sources import csv_extracts
from clickmart.sources.scratch import TempTables
from tests.comparing import assert_rows, get_physical_plan


def test_multiline_reassembly_partitions_by_reader_without_shuffling_file_paths(
    spark, tmp_path, configured, monkeypatch
):
    configured("spark.sql.files.maxPartitionBytes", 1000)
    # Synthetic test records.
    records = [f'{i},"one\ntwo\nthree"' if i % 3 else "0,x" for i in range(200)]
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text("\n".join(["number,text", *records]))
    plans = []
    with TempTables(spark) as temp_tables:
        original_store = temp_tables.store

        def capture_plan_and_store(df):
            plans.append(get_physical_plan(df))
            return original_store(df)

        monkeypatch.setattr(temp_tables, "store", capture_plan_and_store)
        actual_df = csv_extracts.LandedExtracts(
            spark, str(tmp_path), temp_tables
        ).records()
        expected = [(name, record) for name in ("a.csv", "b.csv") for record in records]
        assert_rows(actual_df.select("extract", "line_text"), expected)
    (reassembly_plan,) = (plan.splitlines() for plan in plans if "collect_list" in plan)
    shuffle_sort_nodes = [
        node for node in reassembly_plan if "- Exchange " in node or "- Sort " in node
    ]
    assert any(
        "- Exchange " in node and "reader" in node for node in shuffle_sort_nodes
    )
    assert not any("file_name" in node for node in shuffle_sort_nodes)
