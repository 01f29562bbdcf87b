"""End-to-end tests that invoke the CLI as a scheduler would."""

import pytest

from clickmart.cli import main
from clickmart.queries.registry import all_queries
from clickmart.schemas import ORDERS
from clickmart.sources import inputs
from clickmart.sources.parquet import write_event_shards
from tests.building import SHOP_EVENTS, at, make_event, table
from tests.comparing import assert_rows


def run(command: str) -> int:
    return main(command.split())


def test_warehouse_lifecycle_commands(spark, tmp_path, capsys):
    table(spark, SHOP_EVENTS[:6]).createOrReplaceTempView("history")
    table(spark, [make_event(1, "purchase", "u9", 9, "-1")]).write.parquet(
        f"{tmp_path}/late"
    )
    warehouse = f"--warehouse {tmp_path}/warehouse"
    target = f"--target {tmp_path}/out"
    all_sources = f"--raw table:history {tmp_path}/late"

    assert run(f"refresh --raw table:history {warehouse}") == 0
    assert run(f"refresh --raw {tmp_path}/late --load-no 1 {warehouse}") == 0
    assert run(f"check {all_sources} {warehouse} {target}") == 0
    assert run(f"backfill {all_sources} {warehouse} --days 20240101 null") == 0
    assert run(f"check {all_sources} {warehouse} {target}") == 1
    assert run(f"release {all_sources} --keep-flawed {target}/releases") == 1
    assert run(f"history {warehouse}") == 0
    assert run(f"compact {warehouse}") == 0
    assert run(f"publish {warehouse} {target}") == 0
    assert (
        spark.read.parquet(f"{tmp_path}/out/dashboard/kpi_summary")
        .first()
        .total_revenue
        == 49.5
    )

    capsys.readouterr()
    assert run(f"superseded {warehouse}") == 0
    assert len(capsys.readouterr().out.split()) == 7


def test_rebuild_is_idempotent(spark, sample_dir, tmp_path, capsys):
    write_event_shards(inputs.event_export(spark, sample_dir), f"{tmp_path}/export")
    date_range = "--first-day 20201101 --last-day 20201107"
    outputs = []
    for _ in range(2):
        assert (
            run(
                f"rebuild --export {tmp_path}/export {date_range} --target {tmp_path}/out"
            )
            == 0
        )
        outputs.append(capsys.readouterr().out)
    assert outputs[0] == outputs[1]
    assert "desktop" in outputs[0]
    assert spark.read.parquet(f"{tmp_path}/out/quality/schema_test_suite").count() == 26


def test_stream_and_query_commands_write_output(spark, sample_dir, tmp_path):
    table(spark, SHOP_EVENTS).write.parquet(f"{tmp_path}/landing")
    assert (
        run(f"stream stage --landing {tmp_path}/landing --target {tmp_path}/live") == 0
    )
    assert spark.read.parquet(f"{tmp_path}/live/stage_events").count() == len(
        SHOP_EVENTS
    )
    assert (
        run(f"query funnel_stages --data {sample_dir} --output {tmp_path}/stages") == 0
    )
    assert spark.read.parquet(f"{tmp_path}/stages").count() == 5


def test_extract_load_and_reconcile_end_to_end(spark, sample_dir, tmp_path):
    export_df = inputs.event_export(spark, sample_dir).filter(
        "length(traffic_source.source) <= 100"
    )
    write_event_shards(export_df, f"{tmp_path}/export")
    table(spark, [(1, "nobody", at(0), 5)], ORDERS).write.parquet(f"{tmp_path}/book")
    date_range = "--first-day 20201101 --last-day 20201130"
    target = f"--target {tmp_path}"
    table_args = f"--table shell.events --location {tmp_path}/raw"

    assert run(f"extract --export {tmp_path}/export {date_range} {target}") == 0
    assert run(f"load --landing {tmp_path}/extracts {table_args} {target}") == 0
    ingest_command = f"hand-over --export {tmp_path}/export {date_range} {target}/both --table both.events"
    assert run(ingest_command) == 0
    assert spark.table("both.events").count() == spark.table("shell.events").count()
    assert (
        run(f"reconcile --raw {tmp_path}/raw/events --orders {tmp_path}/book {target}")
        == 0
    )
    purchase_count = (
        spark.table("shell.events").filter("event_name = 'purchase'").count()
    )
    findings = spark.read.parquet(f"{tmp_path}/order_reconciliation").groupBy("finding")
    assert_rows(
        findings.sum("tracked_events"), [("missing", 0), ("unmatched", purchase_count)]
    )


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        run("query --help")
    help_text = capsys.readouterr().out
    assert all(f"  {name}\n" in help_text for name in all_queries())
