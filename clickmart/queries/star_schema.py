"""Queries that build the staging table and the star schema marts, and join the marts."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from clickmart.operators import marts
from clickmart.plans.refresh import stage_load
from clickmart.queries.layers import build_lazy_marts, load_staged_events
from clickmart.reports.customers import customer_channels
from clickmart.session import run_concurrently
from clickmart.sources import inputs
from clickmart.sources.catalog import create_namespace, write_clustered
from clickmart.sources.parquet import materialize_table
from clickmart.sources.scratch import materialize, create_scratch_folder
from clickmart.sources.warehouse import Warehouse


def _materialize_mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    mart = getattr(build_lazy_marts(spark, data_dir), name)
    return materialize_table(mart, create_scratch_folder(spark), name)


def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all raw events and write them to the staging table."""
    staging = Warehouse(spark, create_scratch_folder(spark)).staging
    stage_load(staging, inputs.raw_events(spark, data_dir), full_refresh=True)
    return staging.read().drop("load_no")


def fact_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the session fact table: customer, channel, device, funnel flags and revenue."""
    return _materialize_mart(spark, data_dir, "fact_sessions")


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the customer dimension: country, lifetime value and order count."""
    return _materialize_mart(spark, data_dir, "dim_customers")


def dim_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the traffic dimension: each source and medium pair with its surrogate key."""
    return _materialize_mart(spark, data_dir, "dim_traffic")


def fact_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the session fact table keyed by user and session id."""
    return marts.fact_user_sessions(load_staged_events(spark, data_dir))


def customer_modal_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most frequent country and whether it differs from the dimension."""
    return marts.customer_modal_country(load_staged_events(spark, data_dir))


def sessions_with_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each session to its traffic source and medium."""
    sessions, _, traffic = build_lazy_marts(spark, data_dir)
    return marts.join_sessions_with_traffic(sessions, traffic)


def customers_with_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join customers to their sessions; customers without a session appear once."""
    sessions, customers, _ = build_lazy_marts(spark, data_dir)
    materialized_dfs = run_concurrently(
        spark, lambda: materialize(customers), lambda: materialize(sessions)
    )
    return marts.customers_with_sessions(*materialized_dfs)


def write_clustered_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table clustered by customer and channel, then aggregate it by those keys."""
    sessions, customers, _ = build_lazy_marts(spark, data_dir)
    namespace = f"marts_{uuid.uuid4().hex}"
    create_namespace(spark, namespace, create_scratch_folder(spark))
    clustered_sessions = write_clustered(
        sessions,
        f"{namespace}.fact_sessions",
        ["customer_id", "traffic_sk"],
        "session_id",
    )
    return customer_channels(customers, clustered_sessions)
