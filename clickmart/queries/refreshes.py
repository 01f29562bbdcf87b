"""Queries that build a warehouse from historical events and apply incremental loads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, isnotnull, lit

from clickmart.functions.ratios import money_sum
from clickmart.operators.incremental import (
    collect_distinct_values,
    event_date_filter,
    with_high_water_status,
)
from clickmart.operators.joins import lookup_join, union_by_name
from clickmart.operators.marts import dim_customers
from clickmart.plans.history import update_customer_history
from clickmart.plans.refresh import (
    backfill_days,
    catch_up_sessions,
    iter_loads,
    refresh_marts,
    stage_load,
)
from clickmart.schemas import MONEY
from clickmart.sources import inputs
from clickmart.sources.scratch import materialize, create_scratch_folder
from clickmart.sources.warehouse import Warehouse


def _create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_scratch_folder(spark))


def _runs(spark: SparkSession, data_dir: str) -> list[tuple[int | None, DataFrame]]:
    """Return `(load_no, events)` per run: historical events first, then each incremental load."""
    loads = iter_loads(inputs.raw_event_loads(spark, data_dir))
    return [(None, inputs.raw_events(spark, data_dir)), *loads]


def _run_daily_refreshes(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = _create_scratch_warehouse(spark)
    for load_no, events in _runs(spark, data_dir):
        refresh_marts(warehouse, events, load_no)
    return warehouse


def full_refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all four tables from the full event log and summarise each stored table."""
    warehouse = _create_scratch_warehouse(spark)
    refresh_marts(warehouse, inputs.read_all_events(spark, data_dir), full_refresh=True)
    models = warehouse.models()

    def summarise_table(name: str, key: str, revenue: Column) -> DataFrame:
        return models[name].agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(key).alias("distinct_keys"),
            revenue.cast(MONEY).alias("revenue"),
        )

    return union_by_name(
        [
            summarise_table("stage_events", "session_id", F.sum("purchase_revenue")),
            summarise_table("fact_sessions", "session_id", F.sum("session_revenue")),
            summarise_table("dim_customers", "customer_id", F.sum("lifetime_value")),
            summarise_table("dim_traffic", "traffic_sk", lit(None)),
        ]
    )


def incremental_stage_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each load's events past the high-water mark and return the staging table."""
    staging = _create_scratch_warehouse(spark).staging
    for load_no, events in _runs(spark, data_dir):
        stage_load(staging, events, load_no)
    return staging.read()


def incremental_stage_replace_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace staged rows by `session_id` with each load's new events and return the table."""
    staging = _create_scratch_warehouse(spark).staging
    for load_no, events in _runs(spark, data_dir):
        stage_load(staging, events, load_no, replace_key="session_id")
    return staging.read()


def incremental_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each load into the session table and return each row with its last updating load."""
    warehouse = _create_scratch_warehouse(spark)
    catch_up_sessions(warehouse, _runs(spark, data_dir))
    return warehouse.sessions.read()


def incremental_refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial build and one daily refresh per load, and return the run log."""
    return _run_daily_refreshes(spark, data_dir).runs.read().orderBy("run_no")


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all versions of each customer's country, LTV and order count across daily runs."""
    warehouse = _create_scratch_warehouse(spark)
    for run_no, (load_no, events) in enumerate(_runs(spark, data_dir)):
        stage_load(warehouse.staging, events, load_no)
        staged_batch = warehouse.staging.read_batch(warehouse.staging.changes()[-1])
        update_customer_history(
            warehouse, dim_customers(staged_batch), run_no, additive=True
        )
    return warehouse.customer_history.read()


def resume_refresh_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: stop a run after staging, restart it, then replay the same load.

    All incremental loads are combined into one. Returns the sessions with their customer's
    lifetime value and order count.
    """
    root = create_scratch_folder(spark)
    load = inputs.raw_event_loads(spark, data_dir).drop("load_no")
    refresh_marts(Warehouse(spark, root), inputs.raw_events(spark, data_dir))
    stage_load(Warehouse(spark, root).staging, load, load_no=1)
    for _attempt in ("restart", "repeat"):
        refresh_marts(Warehouse(spark, root), load, load_no=1)

    sessions, customers, _ = Warehouse(spark, root).marts()
    customer_metrics = customers.filter(isnotnull("customer_id")).drop("main_country")
    return lookup_join(sessions, customer_metrics, ["customer_id"], "left")


def backfill_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run daily refreshes, backfill days with skipped events, and compare before/after totals."""
    flagged_events = with_high_water_status(
        inputs.raw_events(spark, data_dir), inputs.raw_event_loads(spark, data_dir)
    )
    skipped_events = flagged_events.filter("NOT admitted").select(
        "event_date", "session_id"
    )
    sessions_by_day = skipped_events.distinct().groupBy("event_date")
    session_counts = materialize(
        sessions_by_day.agg(count("*").alias("sessions_refreshed"))
    )
    days = collect_distinct_values(session_counts, "event_date")
    warehouse = _run_daily_refreshes(spark, data_dir)

    def get_daily_totals(suffix: str) -> DataFrame:
        return (
            warehouse.staging.read()
            .filter(event_date_filter(days))
            .groupBy("event_date")
            .agg(
                count("*").alias(f"rows_{suffix}"),
                money_sum("purchase_revenue").alias(f"revenue_{suffix}"),
            )
        )

    totals_before = get_daily_totals("before")
    backfill_days(warehouse, inputs.read_all_events(spark, data_dir), days)

    metric_cols = (
        "rows_before",
        "rows_after",
        "revenue_before",
        "revenue_after",
        "sessions_refreshed",
    )
    per_day = union_by_name(
        [totals_before, get_daily_totals("after"), session_counts]
    ).groupBy("event_date")
    return per_day.agg(*[F.max(name).alias(name) for name in metric_cols]).fillna(
        0, metric_cols
    )
