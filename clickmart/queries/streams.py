"""Queries that replay stored loads through each streaming job, restarting it halfway through."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clickmart.sources import inputs
from clickmart.sources.scratch import create_scratch_folder
from clickmart.streaming import checkouts, events, marts, monitors
from clickmart.streaming.job import StreamJob, replay_as_stream


def _replay_loads(
    spark: SparkSession, data_dir: str, job: Callable[..., StreamJob]
) -> DataFrame:
    return replay_as_stream(
        inputs.raw_event_loads(spark, data_dir),
        "load_no",
        job,
        create_scratch_folder(spark),
    )


def _replay_after_history(
    spark: SparkSession, data_dir: str, job: Callable[..., StreamJob]
) -> DataFrame:
    return _replay_loads(
        spark, data_dir, partial(job, history=inputs.raw_events(spark, data_dir))
    )


def stream_extract_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and flatten funnel events as the daily export shards arrive."""
    export = inputs.event_export(spark, data_dir)
    return replay_as_stream(
        export, "event_date", events.extract_events, create_scratch_folder(spark)
    )


def stream_stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming events and append them to staging exactly once."""
    return _replay_loads(spark, data_dir, events.stage_arrivals)


def stream_drop_resent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming events against historical events and earlier loads."""
    return _replay_after_history(spark, data_dir, events.drop_resent_events)


def stream_fact_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the session fact table from historical events and update it with each load."""
    return _replay_after_history(spark, data_dir, marts.maintain_sessions)


def stream_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from historical events and update it with each load."""
    return _replay_after_history(spark, data_dir, marts.maintain_customers)


def stream_hourly_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate funnel event counts and revenue by hour and device."""
    return _replay_loads(spark, data_dir, monitors.watch_hourly_funnel)


def stream_load_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each load for missing ids, unexpected values and missing funnel stages."""
    return _replay_loads(spark, data_dir, monitors.watch_load_quality)


def stream_abandoned_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checkouts with no purchase in the following hour."""
    return _replay_loads(spark, data_dir, checkouts.watch_abandoned_checkouts)
