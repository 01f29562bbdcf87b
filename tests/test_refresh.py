"""Test incremental runs, full refreshes, backfills and crash recovery."""

import pytest
from pyspark.sql.functions import col, explode, lit, sequence, unix_seconds

from clickmart.operators.incremental import upsert_by_key
from clickmart.operators.marts import build_marts
from clickmart.operators.staging import stage_events
from clickmart.plans import history, refresh
from clickmart.quality.lateness import incremental_session_drift
from clickmart.sources import tables
from clickmart.sources.scratch import materialize
from clickmart.sources.warehouse import Warehouse
from tests.building import SHOP_EVENTS, at, make_event, table
from tests.comparing import (
    assert_rows,
    assert_same_rows,
    get_physical_plan,
    track_rows_read,
    track_rows_shuffled,
)

INITIAL_EVENTS = [row for row in SHOP_EVENTS if row["event_time"] <= at(5)]
LATE_EVENTS = [
    make_event(4, "purchase", "u2", 2, "8.00"),
    make_event(11, session=7),
    make_event(None, event_date=None),
]


class SimulatedCrash(Exception):
    """Raised to simulate a Spark application crash."""


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def assert_built_from(warehouse: Warehouse, events: list[dict]) -> None:
    staged = stage_events(table(warehouse.spark, events))
    expected = {"stage_events": staged, **build_marts(staged)._asdict()}
    for name, actual in warehouse.models().items():
        assert_same_rows(actual, expected[name])


def test_appends_only_events_strictly_after_watermark(spark, warehouse):
    refresh.stage_load(warehouse.staging, table(spark, INITIAL_EVENTS))
    for load_no, load in enumerate([SHOP_EVENTS, LATE_EVENTS, SHOP_EVENTS], start=1):
        refresh.stage_load(warehouse.staging, table(spark, load), load_no)
    assert_rows(
        warehouse.staging.read().groupBy("load_no").count(), [(None, 7), (1, 6)]
    )


@pytest.mark.parametrize("first", [[], [make_event(None)]])
def test_stages_entire_load_when_no_watermark_exists(spark, warehouse, first):
    refresh.stage_load(warehouse.staging, table(spark, first))
    refresh.stage_load(warehouse.staging, table(spark, LATE_EVENTS), 1)
    assert warehouse.staging.read().count() == len(first) + len(LATE_EVENTS)


@pytest.mark.parametrize("min_overrides", [0, 16])
@pytest.mark.parametrize(
    ("key", "survivors"), [("session_id", 9), ("user_pseudo_id", 10)]
)
def test_upsert_by_key_replaces_existing_events(
    spark, warehouse, monkeypatch, key, survivors, min_overrides
):
    monkeypatch.setattr(tables, "MIN_OVERRIDES", min_overrides)
    refresh.stage_load(
        warehouse.staging,
        table(spark, [*INITIAL_EVENTS, make_event(0, user=None, session=None)]),
    )
    before = warehouse.staging.read()
    refresh.stage_load(warehouse.staging, table(spark, SHOP_EVENTS), 1, replace_key=key)
    after = warehouse.staging.read()
    assert after.count() == survivors
    assert_same_rows(after, upsert_by_key(before, after.filter("load_no = 1"), key))


@pytest.mark.parametrize("failing", ["sessions", "customers", "runs"])
def test_failed_run_is_not_visible_and_completes_on_retry(
    spark, warehouse, monkeypatch, failing
):
    def simulate_crash(*_):
        raise SimulatedCrash

    refresh.refresh_marts(warehouse, table(spark, INITIAL_EVENTS))
    monkeypatch.setattr(getattr(warehouse, failing), "_write", simulate_crash)
    with pytest.raises(SimulatedCrash):
        refresh.refresh_marts(warehouse, table(spark, SHOP_EVENTS), load_no=1)

    restarted = Warehouse(spark, warehouse.root)
    assert_built_from(restarted, INITIAL_EVENTS)
    for _ in range(2):
        refresh.refresh_marts(restarted, table(spark, SHOP_EVENTS), load_no=1)
    assert_built_from(restarted, SHOP_EVENTS)
    log_columns = [
        "run_no",
        "load_no",
        "admitted_events",
        "sessions_inserted",
        "sessions_updated",
    ]
    assert_rows(
        restarted.runs.read().select(*log_columns),
        [(0, None, 7, 3, 0), (1, 1, 6, 3, 2)],
    )


def test_full_refresh_resets_data_and_load_history(spark, warehouse):
    refresh.refresh_marts(warehouse, table(spark, LATE_EVENTS), load_no=1)
    refresh.refresh_marts(warehouse, table(spark, INITIAL_EVENTS), full_refresh=True)
    assert_built_from(warehouse, INITIAL_EVENTS)
    assert len(warehouse.superseded()) == 4
    refresh.refresh_marts(warehouse, table(spark, SHOP_EVENTS), load_no=1)
    assert_built_from(warehouse, SHOP_EVENTS)


def test_backfill_matches_full_build_and_preserves_watermark(spark, warehouse):
    next_day_events = [make_event(1440, "purchase", "u2", 2, "1.00")]
    refresh.refresh_marts(warehouse, table(spark, SHOP_EVENTS + next_day_events))
    all_events = SHOP_EVENTS + next_day_events + LATE_EVENTS
    for _ in range(2):
        refresh.backfill_days(warehouse, table(spark, all_events), [20240101, None])
        assert_built_from(warehouse, all_events)

    first_batch, second_batch = warehouse.sessions.batches()[1:]
    assert_rows(
        warehouse.sessions.read_batch(first_batch).select("session_id"),
        [(1,), (2,), (7,)],
    )
    assert warehouse.sessions.read_batch(second_batch).isEmpty()
    rewritten = warehouse.staging.read_batch(warehouse.staging.batches()[-1])
    assert rewritten.filter(col("event_date") == 20240102).isEmpty()

    new_event = make_event(1441, event_date=20240101)
    refresh.refresh_marts(
        warehouse, table(spark, [make_event(600), new_event]), load_no=1
    )
    assert_built_from(warehouse, [*all_events, new_event])


def test_backfill_applies_corrected_events(spark, warehouse):
    refresh.refresh_marts(warehouse, table(spark, SHOP_EVENTS))
    corrected = [*SHOP_EVENTS[:-1], make_event(9, "purchase", "u6", 6, "7.00")]
    refresh.backfill_days(warehouse, table(spark, corrected), [20240101])
    assert_built_from(warehouse, corrected)


def test_backfill_removes_stale_row_after_session_id_correction(spark, warehouse):
    refresh.refresh_marts(warehouse, table(spark, SHOP_EVENTS))
    corrected = [*SHOP_EVENTS[:-1], SHOP_EVENTS[-1] | {"session_id": 66}]
    refresh.backfill_days(warehouse, table(spark, corrected), [20240101])
    assert_built_from(warehouse, corrected)


@pytest.mark.parametrize("min_overrides", [1, 16])
def test_backfill_run_log_is_unaffected_by_compaction(
    spark, warehouse, monkeypatch, min_overrides
):
    monkeypatch.setattr(tables, "MIN_OVERRIDES", min_overrides)
    refresh.refresh_marts(warehouse, table(spark, INITIAL_EVENTS))
    refresh.refresh_marts(warehouse, table(spark, SHOP_EVENTS + LATE_EVENTS), load_no=1)
    for _ in range(2):
        refresh.backfill_days(
            warehouse, table(spark, SHOP_EVENTS + LATE_EVENTS), [20240101, None]
        )
        assert_built_from(warehouse, SHOP_EVENTS + LATE_EVENTS)
    refresh.refresh_marts(warehouse, table(spark, SHOP_EVENTS + LATE_EVENTS), load_no=1)
    assert (warehouse.staging.batches()[0].kind == tables.COMPACTED) == (
        min_overrides == 1
    )
    log_columns = [
        "run_no",
        "load_no",
        "admitted_events",
        "sessions_inserted",
        "sessions_updated",
    ]
    assert_rows(
        warehouse.runs.read().select(*log_columns),
        [(0, None, 7, 3, 0), (1, 1, 7, 4, 2), (2, None, 2, 0, 2), (3, None, 0, 0, 0)],
    )


def test_small_updates_avoid_shuffling_full_staging_table(spark, warehouse, configured):
    configured("spark.sql.autoBroadcastJoinThreshold", -1)
    session_ids = explode(sequence(lit(100).cast("long"), lit(20_099)))
    existing_df = materialize(
        table(spark, [make_event(-1440)]).withColumn("session_id", session_ids)
    )
    late_df, new_df = (
        table(spark, [make_event(minute, session=100)]) for minute in (-2880, 0)
    )
    refresh.catch_up_sessions(warehouse, [(None, existing_df)])
    with track_rows_shuffled(spark) as rows_shuffled:
        refresh.restage_days(warehouse.staging, existing_df.union(late_df), [20231230])
        refresh.update_sessions(warehouse)
        refresh.stage_load(warehouse.staging, new_df, 1, replace_key="session_id")
        assert warehouse.staging.read().count() == 20_000
        assert incremental_session_drift(
            existing_df, late_df.withColumn("load_no", lit(1))
        ).isEmpty()
    assert rows_shuffled() < 500


def test_incremental_run_scans_history_only_to_rebuild_dimensions(spark, warehouse):
    event_count = 5_000
    refresh.refresh_marts(warehouse, table(spark, [make_event(0)] * event_count))
    with track_rows_read(spark) as rows_read:
        refresh.refresh_marts(
            Warehouse(spark, warehouse.root), table(spark, [make_event(1)]), load_no=1
        )
    assert rows_read() < 2.5 * event_count
    assert_rows(
        warehouse.runs.read().select("staged_rows"),
        [(event_count,), (event_count + 1,)],
    )


def test_run_log_handles_nulls_duplicates_and_empty_loads(spark, warehouse):
    null_event = make_event(None, None, None, None, event_date=None)
    duplicates = [make_event(1, "purchase", revenue=2, traffic_source="search")] * 2
    guest_event = make_event(2, user=None, session=None)
    for load_no, load in enumerate(
        [[], [null_event] * 2, duplicates, [], [null_event, *duplicates, guest_event]]
    ):
        refresh.refresh_marts(warehouse, table(spark, load), load_no)
    assert_built_from(warehouse, [null_event, null_event, *duplicates, guest_event])
    first_watermark, second_watermark = (at(minute).timestamp() for minute in (1, 2))
    assert_rows(
        warehouse.runs.read().withColumn("high_water", unix_seconds("high_water")),
        [
            (0, 0, 0, 0, 0, None, 0, 0, 0, 0, 0),
            (1, 1, 2, 1, 0, None, 2, 1, 1, 1, 0),
            (2, 2, 2, 1, 0, first_watermark, 4, 2, 2, 2, 4),
            (3, 3, 0, 0, 0, first_watermark, 4, 2, 2, 2, 4),
            (4, 4, 1, 0, 1, second_watermark, 5, 2, 2, 2, 4),
        ],
    )


def test_revenue_read_prunes_unused_session_columns(spark, warehouse):
    refresh.catch_up_sessions(
        warehouse,
        [(None, table(spark, INITIAL_EVENTS)), (1, table(spark, SHOP_EVENTS))],
    )
    sessions = warehouse.sessions
    sessions.upsert(
        sessions.read().limit(0), replacing=table(spark, [(2,)], "session_id long")
    )
    for as_of in range(3):
        revenue = sessions.read_columns(["session_revenue"], as_of)
        assert_same_rows(
            revenue, sessions.read(as_of).select("session_id", "session_revenue")
        )
        assert "customer_id" not in get_physical_plan(revenue)


def test_backfill_compares_restaged_days_once(spark, warehouse):
    event_count = 5_000
    events = [make_event(1)] * event_count
    refresh.refresh_marts(warehouse, table(spark, events))
    with track_rows_read(spark) as rows_read:
        refresh.backfill_days(
            warehouse, table(spark, [*events, make_event(0)]), [20240101]
        )
    # Allow two scans each for the watermark, dimensions and comparison, plus one for sessions.
    assert rows_read() < 7.5 * event_count


def test_backfill_logs_null_duplicate_and_deleted_sessions(spark, warehouse):
    refresh.refresh_marts(warehouse, table(spark, SHOP_EVENTS))
    late_events = [make_event(0, user=None, session=None), make_event(0, session=7)] * 2
    corrected = [*SHOP_EVENTS[:-1], SHOP_EVENTS[-1] | {"session_id": 66}, *late_events]
    for days in ([20240101], []):
        refresh.backfill_days(warehouse, table(spark, corrected), days)
    assert_built_from(warehouse, corrected)
    log_columns = [
        "run_no",
        "load_no",
        "admitted_events",
        "sessions_inserted",
        "sessions_updated",
    ]
    assert_rows(
        warehouse.runs.read().select(*log_columns),
        [(0, None, 13, 6, 0), (1, None, 4, 1, 3), (2, None, 0, 0, 0)],
    )


def test_customer_history_adds_scd2_version_only_on_change(spark, warehouse):
    loads = [
        [make_event(0), make_event(0, user=None)],
        [
            make_event(1),
            make_event(1, "purchase", None, revenue=5),
            make_event(1, user="u2"),
        ],
        [make_event(0, "purchase", revenue=9), make_event(2, country="Peru")],
    ]
    for load_no, load in enumerate(loads):
        refresh.refresh_marts(warehouse, table(spark, load), load_no)
    history.catch_up_customer_history(warehouse)
    history.update_customer_history(warehouse, warehouse.customers.read(0), 2)
    assert_rows(
        warehouse.customer_history.read(),
        [
            ("u1", 0, 2, None, 0, 0),
            ("u1", 2, None, "Peru", 0, 0),
            (None, 0, 1, None, 0, 0),
            (None, 1, None, None, 5, 1),
            ("u2", 1, None, None, 0, 0),
        ],
    )


def test_update_sessions_processes_all_pending_loads(spark, warehouse):
    for load_no, load in enumerate([SHOP_EVENTS[:1], INITIAL_EVENTS, SHOP_EVENTS]):
        refresh.stage_load(warehouse.staging, table(spark, load), load_no)
    for _ in range(2):
        refresh.update_sessions(warehouse)
    expected = build_marts(warehouse.staging.read()).fact_sessions
    assert_same_rows(warehouse.sessions.read().drop("last_load_no"), expected)


def test_uninitialised_warehouse_rejects_mart_reads_and_backfills(spark, warehouse):
    with pytest.raises(LookupError, match="refresh"):
        warehouse.marts()
    with pytest.raises(LookupError, match="refresh"):
        refresh.backfill_days(warehouse, table(spark, SHOP_EVENTS), [20240101])
    assert not warehouse.staging.batches()
