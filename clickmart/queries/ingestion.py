"""Ingest the nested export and CSV extracts as flat events."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from clickmart.functions.params import SESSION_PARAM, EventParam
from clickmart.operators import extract
from clickmart.plans import end_to_end, ingest
from clickmart.sources import inputs, parquet
from clickmart.sources.csv_extracts import unpack_extracts
from clickmart.sources.scratch import create_scratch_folder

FIRST_DAY, LAST_DAY = "20201101", "20201130"

# The event parameters that analysts request most, keyed by output column name.
COMMON_PARAMS = {
    "session_id": SESSION_PARAM,
    "page_location": EventParam("page_location", "string_value"),
    "engagement_time_msec": EventParam("engagement_time_msec", "int_value"),
    "event_value": EventParam("value", "double_value"),
}


def _write_daily_shards(spark: SparkSession, data_dir: str) -> str:
    shards_dir = f"{create_scratch_folder(spark)}/event_export"
    parquet.write_event_shards(inputs.event_export(spark, data_dir), shards_dir)
    return shards_dir


def extract_funnel_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard the export by day, and extract one month's funnel events from it as flat CSV."""
    shards_dir = _write_daily_shards(spark, data_dir)
    return ingest.extract_to_csv(
        spark, shards_dir, FIRST_DAY, LAST_DAY, create_scratch_folder(spark)
    )


def event_param_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every exported event with its session id, page, engagement time and value."""
    return extract.event_param_lookup(
        inputs.event_export(spark, data_dir), COMMON_PARAMS
    )


def shards_to_channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on one month of the export to build the channel and device report."""
    shards_dir = _write_daily_shards(spark, data_dir)
    target_dir = create_scratch_folder(spark)
    return end_to_end.run_channel_report_pipeline(
        spark, shards_dir, FIRST_DAY, LAST_DAY, target_dir
    )


def load_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the archived CSV extracts and load the valid files into a new raw table."""
    scratch_dir = create_scratch_folder(spark)
    landing_dir = f"{scratch_dir}/landing"
    table_name = f"raw_{uuid.uuid4().hex}.events"
    line_end = unpack_extracts(inputs.extract_lines(spark, data_dir), landing_dir)
    ingest.load_extracts(
        spark,
        landing_dir,
        table_name,
        f"{scratch_dir}/quarantine",
        location=f"{scratch_dir}/raw",
        line_end=line_end,
    )
    return spark.table(table_name)


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every archived line that prevents its file from loading, with the reason."""
    return ingest.quarantine_bad_lines(
        inputs.extract_lines(spark, data_dir), create_scratch_folder(spark)
    )
