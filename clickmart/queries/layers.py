"""Build the staging and mart layers from a data folder, as inputs to the queries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clickmart.operators.marts import Marts, build_marts
from clickmart.operators.staging import stage_events
from clickmart.session import run_concurrently
from clickmart.sources import inputs
from clickmart.sources.scratch import materialize


def load_staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the event history."""
    return stage_events(inputs.raw_events(spark, data_dir))


def build_lazy_marts(spark: SparkSession, data_dir: str) -> Marts:
    """Build lazy marts for a single use, so Spark computes only the tables and columns it needs."""
    return build_marts(load_staged_events(spark, data_dir))


def build_materialized_marts(spark: SparkSession, data_dir: str) -> Marts:
    """Build and materialize the marts so they can be reused without recomputation."""
    write_tasks = [
        partial(materialize, mart) for mart in build_lazy_marts(spark, data_dir)
    ]
    return Marts(*run_concurrently(spark, *write_tasks))


def get_all_layers(
    spark: SparkSession, data_dir: str, marts: Marts
) -> dict[str, DataFrame]:
    """Return the raw table, staged events and the given marts, keyed by table name."""
    raw = inputs.raw_events(spark, data_dir)
    return {"raw_events": raw, "stage_events": stage_events(raw), **marts._asdict()}
