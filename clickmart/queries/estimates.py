"""Sketch-based estimates over the event history."""

from pyspark.sql import DataFrame, SparkSession

from clickmart.operators.marts import dim_customers
from clickmart.queries.layers import load_staged_events
from clickmart.reports import estimates
from clickmart.sources.parquet import materialize_table
from clickmart.sources.scratch import create_scratch_folder


def approx_funnel_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and sessions per funnel stage and traffic medium."""
    return estimates.approx_funnel_reach(load_staged_events(spark, data_dir))


def approx_rolling_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize daily user sketches and estimate daily, weekly and 30-day active users."""
    sketches = estimates.build_daily_user_sketches(load_staged_events(spark, data_dir))
    stored_sketches = materialize_table(
        sketches, create_scratch_folder(spark), "daily_users"
    )
    return estimates.estimate_rolling_users(stored_sketches)


def approx_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of paying customers' lifetime value per country."""
    return estimates.approx_value_percentiles(
        dim_customers(load_staged_events(spark, data_dir))
    )


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely bots and shared ids: users with at least 0.01% of all events."""
    heavy_users = estimates.find_heavy_users(load_staged_events(spark, data_dir))
    return heavy_users.withColumnRenamed("events", "approx_events")
