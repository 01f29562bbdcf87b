"""Readers for the input tables in a data folder, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from clickmart import schemas
from clickmart.sources.parquet import read_table


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flattened event history."""
    return read_table(spark, f"{data_dir}/raw_events.parquet", schemas.RAW_EVENTS)


def raw_event_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the numbered incremental loads that follow the event history."""
    return read_table(
        spark, f"{data_dir}/raw_event_loads.parquet", schemas.LOADED_EVENTS
    )


def read_all_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event history and all incremental loads, without load numbers."""
    incremental_events = raw_event_loads(spark, data_dir).drop("load_no")
    return raw_events(spark, data_dir).unionByName(incremental_events)


def event_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the nested event export from the analytics service."""
    return read_table(spark, f"{data_dir}/event_export.parquet", schemas.EVENT_EXPORT)


def extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived CSV extracts, one row per line."""
    return read_table(spark, f"{data_dir}/extract_lines.parquet", schemas.EXTRACT_LINES)


def shop_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the orders recorded by the shop's order system."""
    return read_table(spark, f"{data_dir}/shop_orders.parquet", schemas.ORDERS)
