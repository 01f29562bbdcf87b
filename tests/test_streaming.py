"""Test that streaming results are independent of arrival order, batch boundaries and failures."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from clickmart.queries.definitions import load_sql_definition
from clickmart.schemas import RAW_EVENTS
from clickmart.sources import inputs
from clickmart.sources.tables import BatchTable
from clickmart.streaming import checkouts, events, marts, monitors
from clickmart.streaming.job import read_landing_stream, replay_as_stream
from tests.building import SHOP_EVENTS, make_event, table
from tests.comparing import assert_matches_sql, assert_rows


@pytest.mark.parametrize(
    ("name", "job", "needs_history"),
    [
        ("stream_drop_resent_events", events.drop_resent_events, True),
        ("stream_fact_sessions", marts.maintain_sessions, True),
        ("stream_dim_customers", marts.maintain_customers, True),
        ("stream_hourly_funnel", monitors.watch_hourly_funnel, False),
        ("stream_load_quality", monitors.watch_load_quality, False),
        ("stream_abandoned_checkouts", checkouts.watch_abandoned_checkouts, False),
    ],
)
def test_job_handles_out_of_order_events_and_failure_before_commit(
    spark, odd_dir, tmp_path, monkeypatch, name, job, needs_history
):
    loads = inputs.raw_event_loads(spark, odd_dir)
    loads.repartition(3).write.parquet(f"{tmp_path}/landing")
    if needs_history:
        job = partial(job, history=inputs.raw_events(spark, odd_dir))

    def build_job():
        return job(
            read_landing_stream(spark, f"{tmp_path}/landing", loads.schema, 1),
            f"{tmp_path}/target",
        )

    original_write = BatchTable._write

    def write_then_fail(self, rows, kind, number):
        original_write(self, rows, kind, number)
        if number == 2:
            raise RuntimeError("lost before the progress was saved")

    with monkeypatch.context() as patch:
        patch.setattr(BatchTable, "_write", write_then_fail)
        with pytest.raises(StreamingQueryException, match="lost before"):
            build_job().drain()
    resumed_job = build_job()
    resumed_job.drain()
    assert_matches_sql(resumed_job.read(), load_sql_definition(name), odd_dir)


def test_ambiguous_events_are_quarantined_once(spark, odd_dir, tmp_path):
    export_df = inputs.event_export(spark, odd_dir).filter(
        col("event_name") == "purchase"
    )
    flattened_df = replay_as_stream(
        export_df, "event_date", events.extract_events, str(tmp_path)
    )
    quarantined_count = spark.read.parquet(
        f"{tmp_path}/target/ambiguous_events"
    ).count()
    assert 0 < quarantined_count == export_df.count() - flattened_df.count()


def test_abandoned_checkouts_update_as_events_arrive(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    stream = read_landing_stream(spark, f"{tmp_path}/landing", RAW_EVENTS)
    job = checkouts.watch_abandoned_checkouts(stream, f"{tmp_path}/target")
    steps = [
        (
            [
                make_event(30, "begin_checkout"),
                make_event(29, "purchase"),
                make_event(90.01, "purchase"),
            ],
            [(1,)],
        ),
        ([make_event(90, "purchase", session=2)], []),
        ([make_event(91, "begin_checkout")], [(1,)]),
    ]
    (query,) = job.start("0 seconds")
    try:
        for batch, expected in steps:
            table(spark, batch).coalesce(1).write.mode("append").parquet(
                f"{tmp_path}/landing"
            )
            query.processAllAvailable()
            assert_rows(job.read().select("session_id"), expected)
    finally:
        query.stop()


def test_state_partition_count_ignores_session_shuffle_partitions(
    spark, odd_dir, tmp_path, configured
):
    configured("spark.sql.shuffle.partitions", 500)
    loads = inputs.raw_event_loads(spark, odd_dir)
    replay_as_stream(loads, "load_no", monitors.watch_load_quality, str(tmp_path))
    state_store_dirs = tmp_path.glob("target/progress/load_quality/state/0/[0-9]*")
    assert len(list(state_store_dirs)) == monitors.STATE_PARTITIONS
    assert spark.conf.get("spark.sql.shuffle.partitions") == "500"


def test_jobs_can_share_target_directory(spark, tmp_path):
    table(spark, SHOP_EVENTS).write.parquet(f"{tmp_path}/landing")
    stream = read_landing_stream(spark, f"{tmp_path}/landing", RAW_EVENTS)
    for build_job in (marts.maintain_sessions, marts.maintain_customers):
        job = build_job(stream, f"{tmp_path}/live", history=table(spark, []))
        job.drain()
        assert job.read().count() == 6


def test_purchase_interval_lookup_prunes_unrelated_day_partitions(
    spark, tmp_path, configured
):
    configured("spark.sql.autoBroadcastJoinThreshold", -1)
    for batch in ([make_event(0, "purchase")], [make_event(7200, "begin_checkout")]):
        for partition_dir in tmp_path.glob("target/purchase_covers/*/*/day=*"):
            # Add a corrupt file so the job fails if it scans this partition.
            (partition_dir / "broken.parquet").write_text("not Parquet")
        table(spark, batch).write.mode("append").parquet(f"{tmp_path}/landing")
        stream = read_landing_stream(spark, f"{tmp_path}/landing", RAW_EVENTS)
        job = checkouts.watch_abandoned_checkouts(stream, f"{tmp_path}/target")
        job.drain()
    assert list(tmp_path.rglob("broken.parquet"))
    assert_rows(job.read().select("session_id"), [(1,)])


def test_stream_uses_isolated_session_with_inherited_config(spark, tmp_path):
    stream_session = read_landing_stream(spark, str(tmp_path), RAW_EVENTS).sparkSession
    assert stream_session.conf.get("spark.sql.session.timeZone") == "Pacific/Chatham"
    stream_session.conf.set("spark.sql.shuffle.partitions", 77)
    assert spark.conf.get("spark.sql.shuffle.partitions") != "77"
