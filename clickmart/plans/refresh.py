"""Warehouse refresh jobs: daily incremental runs, full refreshes and late-event backfills.

Every run has two phases. The first writes a single batch to staging. The second derives everything
else from that batch, so a later run can complete an interrupted one with `finish_pending_runs`.
"""

import logging
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from clickmart.functions.ratios import count_sum, money_sum
from clickmart.operators import marts
from clickmart.operators.incremental import (
    find_changed_sessions,
    collect_distinct_values,
    filter_events_by_sessions,
    filter_newer_than,
    event_date_filter,
)
from clickmart.operators.joins import combine_aggregates
from clickmart.operators.staging import stage_events
from clickmart.schemas import CHANNEL
from clickmart.session import run_concurrently
from clickmart.sources.scratch import TempTables
from clickmart.sources.tables import APPEND, COMPACTED, FULL, UPSERT, Batch
from clickmart.sources.warehouse import DAYS, StagingTable, Warehouse

log = logging.getLogger(__name__)


def refresh_marts(
    warehouse: Warehouse,
    raw: DataFrame,
    load_no: int | None = None,
    full_refresh: bool = False,
) -> None:
    """Stage the new events in `raw`, upsert their sessions and rebuild the dimensions.

    With `full_refresh`, or if the warehouse is empty, all tables are built from `raw` alone.
    Incremental runs first complete any interrupted run, and skip an already processed `load_no`.
    """
    if not full_refresh:
        finish_pending_runs(warehouse)
        if load_no is not None and _is_load_processed(warehouse, load_no):
            log.info("Load %s is in %s already", load_no, warehouse.root)
            return
    high_water_mark = None if full_refresh else _get_logged_high_water_mark(warehouse)
    stage_load(
        warehouse.staging,
        raw,
        load_no,
        full_refresh=full_refresh,
        high_water=high_water_mark,
    )
    _finish_run(warehouse, warehouse.staging.changes()[-1], load_no)


def backfill_days(
    warehouse: Warehouse, raw_log_df: DataFrame, days: Sequence[int | None]
) -> None:
    """Backfill late-arriving events in one run: call `restage_days`, then update the marts.

    Only sessions whose events changed are rebuilt.
    """
    finish_pending_runs(warehouse)
    restage_days(warehouse.staging, raw_log_df, days)
    _finish_run(warehouse, warehouse.staging.changes()[-1], load_no=None)


def iter_loads(loads_df: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Yield `(load_no, events)` for each load in `loads_df`, in ascending order."""
    for load_no in collect_distinct_values(loads_df, "load_no"):
        yield load_no, loads_df.filter(col("load_no") == load_no).drop("load_no")


def stage_load(
    staging: StagingTable,
    raw: DataFrame,
    load_no: int | None = None,
    *,
    full_refresh: bool = False,
    replace_key: str | None = None,
    high_water: int | None = None,
) -> None:
    """Clean the events in `raw` newer than the high-water mark and stage them as one batch.

    Events are appended by default. If `replace_key` is set, they replace the staged rows with the
    same value in that column, so a session that spans loads loses its earlier events.
    Pass `high_water`, if known, to avoid computing it from the table.
    """
    if full_refresh or not staging.batches():
        staging.replace(_stage_with_load_no(raw, load_no))
        return
    high_water_mark = staging.high_water() if high_water is None else high_water
    new_events_df = _stage_with_load_no(
        filter_newer_than(raw, high_water_mark), load_no
    )
    if replace_key is None:
        staging.append(new_events_df)
    else:
        staging.replace_keys(new_events_df, replace_key)


def restage_days(
    staging: StagingTable, raw_log_df: DataFrame, days: Sequence[int | None]
) -> None:
    """Overwrite only the given event dates in staging with their events from the full raw log.

    The new rows have a null load number. The log must still contain all previously staged events;
    deleting events requires a full refresh.
    """
    if not staging.batches():
        raise LookupError(
            f"Nothing is staged in {staging.folder}; refresh the warehouse first."
        )
    staging.replace_days(
        _stage_with_load_no(raw_log_df.filter(event_date_filter(days)), None)
    )


def update_sessions(warehouse: Warehouse, as_of: int | None = None) -> None:
    """Apply staging batches up to `as_of` (default: all) to the session table. Idempotent.

    Appended events are merged into the existing session rows, so older events aren't read.
    For restaged days, changed sessions are rebuilt from all their staged events, or deleted if no
    events remain.
    """
    staging = warehouse.staging
    sessions = warehouse.sessions
    last_applied_no = sessions.last_number()
    for batch in staging.changes(as_of):
        batch_no = batch.number
        if batch_no <= last_applied_no:
            continue
        if batch.kind == APPEND:
            sessions.merge(
                _to_partials_with_load_no(staging.read_batch(batch)),
                _merge_sessions_with_load_no,
                batch_no,
            )
        elif batch.kind == DAYS:
            with TempTables(warehouse.spark) as temp_tables:
                affected_ids_df = temp_tables.store(
                    _get_affected_session_ids(staging, batch)
                )
                events_df = filter_events_by_sessions(
                    staging.read(batch_no), affected_ids_df
                )
                sessions.upsert(
                    _merge_sessions_with_load_no(_to_partials_with_load_no(events_df)),
                    batch_no,
                    replacing=affected_ids_df,
                )
        else:
            sessions.replace(
                _merge_sessions_with_load_no(
                    _to_partials_with_load_no(staging.read(batch_no))
                ),
                batch_no,
            )


def catch_up_sessions(
    warehouse: Warehouse, loads: Iterable[tuple[int | None, DataFrame]]
) -> None:
    """Run `stage_load` and `update_sessions` for each load in order.

    The steps write to different tables, so each load is staged while the previous one is upserted.
    """
    for load_no, raw_df in loads:
        run_concurrently(
            warehouse.spark,
            partial(update_sessions, warehouse, warehouse.staging.last_number()),
            partial(stage_load, warehouse.staging, raw_df, load_no),
        )
    update_sessions(warehouse)


def finish_pending_runs(warehouse: Warehouse) -> None:
    """Write the marts and then the run log entry for each staging batch that has no entry yet.

    The load number is read from the staged rows, so it is null if the batch is empty.
    """
    last_finished_run = warehouse.runs.last_number()
    for batch in warehouse.staging.changes():
        if batch.number > last_finished_run:
            staged_row = warehouse.staging.read_batch(batch).select("load_no").first()
            _finish_run(warehouse, batch, staged_row and staged_row.load_no)


def _finish_run(warehouse: Warehouse, batch: Batch, load_no: int | None) -> None:
    staged_df = warehouse.staging.read(batch.number)

    def rebuild_traffic(temp_tables: TempTables) -> DataFrame:
        # A single scan of staging provides both the channels and the row count.
        channel_counts_df = temp_tables.store(staged_df.groupBy(*CHANNEL).count())
        warehouse.traffic.replace(marts.dim_traffic(channel_counts_df), batch.number)
        return channel_counts_df

    with TempTables(warehouse.spark) as temp_tables:
        high_water, channel_counts_df, *_ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.staging.high_water(batch.number),
            lambda: rebuild_traffic(temp_tables),
            lambda: update_sessions(warehouse, batch.number),
            lambda: warehouse.customers.replace(
                marts.dim_customers(staged_df), batch.number
            ),
        )
        log_entry_df = _compute_run_metrics(
            warehouse, batch, channel_counts_df
        ).withColumns(
            {
                "run_no": lit(batch.number),
                "load_no": lit(load_no).cast("int"),
                "high_water": timestamp_micros(lit(high_water).cast("long")),
            }
        )
        warehouse.runs.append(log_entry_df, batch.number)
    log.info("Finished run %s (%s) in %s", batch.number, batch.kind, warehouse.root)


def _compute_run_metrics(
    warehouse: Warehouse, batch: Batch, channel_counts_df: DataFrame
) -> DataFrame:
    """Return a single row with the table totals after a run and the run's change counts."""
    _, customers_df, traffic_df = warehouse.marts(batch.number)
    sessions_df = warehouse.sessions.read_columns(["session_revenue"], batch.number)
    metric_dfs = [
        channel_counts_df.agg(count_sum("count").alias("staged_rows")),
        sessions_df.agg(
            count("*").alias("session_rows"),
            money_sum("session_revenue").alias("revenue"),
        ),
        customers_df.agg(count("*").alias("customer_rows")),
        traffic_df.agg(count("*").alias("traffic_rows")),
    ]
    if batch.kind == FULL:
        return combine_aggregates(*metric_dfs).selectExpr(
            "*",
            "staged_rows AS admitted_events",
            "session_rows AS sessions_inserted",
            "0 AS sessions_updated",
        )
    affected_count_df = _get_refreshed_sessions(warehouse, batch).agg(
        count("*").alias("touched")
    )
    previous_run_df = warehouse.runs.read_batch(
        warehouse.runs.batches()[-1]
    ).selectExpr("staged_rows AS staged_before", "session_rows AS sessions_before")
    return combine_aggregates(
        *metric_dfs, affected_count_df, previous_run_df
    ).selectExpr(
        "*",
        "staged_rows - staged_before AS admitted_events",
        "session_rows - sessions_before AS sessions_inserted",
        "touched - (session_rows - sessions_before) AS sessions_updated",
    )


def _is_load_processed(warehouse: Warehouse, load_no: int) -> bool:
    """Return whether this load was logged in or after the last full build."""
    matches_load = col("load_no") == load_no
    is_full_build = expr("admitted_events = staged_rows")
    last_run_cols = [
        F.max(when(condition, col("run_no")))
        for condition in (matches_load, is_full_build)
    ]
    # The log has only one row per run, so coalesce to avoid a shuffle.
    last_load_run, last_build_run = (
        warehouse.runs.read().coalesce(1).agg(*last_run_cols).first()
    )
    return last_load_run is not None and last_load_run >= last_build_run


def _get_logged_high_water_mark(warehouse: Warehouse) -> int | None:
    """Return the last run's high-water mark, if it was logged for the current state of staging."""
    staging_batches = warehouse.staging.batches()
    log_batches = warehouse.runs.batches()
    if not staging_batches or not log_batches or staging_batches[-1].kind == COMPACTED:
        return None
    log_entry_df = warehouse.runs.read_batch(log_batches[-1]).filter(
        col("run_no") == staging_batches[-1].number
    )
    row = log_entry_df.select(unix_micros("high_water")).first()
    return row and row[0]


def _stage_with_load_no(raw: DataFrame, load_no: int | None) -> DataFrame:
    return stage_events(raw).withColumn("load_no", lit(load_no).cast("int"))


def _get_affected_session_ids(staging: StagingTable, batch: Batch) -> DataFrame:
    """Return the IDs of the sessions whose events changed in a staging batch."""
    batch_df = staging.read_batch(batch)
    if batch.kind != DAYS:
        return batch_df.select("session_id").distinct()
    replaced_df = staging.read(batch.number - 1).filter(
        event_date_filter(staging.days(batch))
    )
    return find_changed_sessions(replaced_df, batch_df)


def _get_refreshed_sessions(warehouse: Warehouse, batch: Batch) -> DataFrame:
    """Return one row per session affected by a batch that `update_sessions` has already applied.

    An upsert batch contains exactly these sessions, including deleted ones, so reading it avoids
    comparing their events again in `_get_affected_session_ids`.
    """
    session_batch = warehouse.sessions.changes(batch.number)[-1]
    if session_batch.kind == UPSERT:
        return warehouse.sessions.read_batch(session_batch)
    return _get_affected_session_ids(warehouse.staging, batch)


def _to_partials_with_load_no(staged_df: DataFrame) -> DataFrame:
    return marts.session_parts(staged_df, col("load_no").alias("last_load_no"))


def _merge_sessions_with_load_no(parts: DataFrame) -> DataFrame:
    return marts.merge_sessions(parts, F.max("last_load_no").alias("last_load_no"))
