"""Streaming aggregates, upserted into target tables as they change.

State is limited to one row per hour and device, or per load, so no watermark is needed and
late-arriving rows are always counted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, isnotnull, isnull, when

from clickmart.functions.ratios import money_sum
from clickmart.functions.utc import utc_hour
from clickmart.operators.marts import stage_flag
from clickmart.operators.staging import stage_events
from clickmart.quality.checks import FAIL, PASS, WARN
from clickmart.schemas import DEVICES, FUNNEL_STAGES
from clickmart.sources.tables import KeyedTable
from clickmart.streaming.job import StreamJob, batch_sink

STATE_PARTITIONS = 4
"""Kept low: only partial aggregates reach the state store, and each partition writes files in
every micro-batch."""

_STAGE_EVENTS = (
    "session_starts",
    "view_item",
    "add_to_cart",
    "begin_checkout",
    "purchases",
)


def aggregate_hourly_funnel(raw: DataFrame) -> DataFrame:
    """Aggregate funnel event counts and revenue by UTC hour and device (batch or streaming)."""
    stage_counts = [
        F.sum(stage_flag(stage)).alias(name)
        for stage, name in zip(FUNNEL_STAGES, _STAGE_EVENTS)
    ]
    return (
        stage_events(raw.filter(isnotnull("event_time")))
        .groupBy(utc_hour("event_time").alias("hour_start"), "device_category")
        .agg(*stage_counts, money_sum("purchase_revenue").alias("total_revenue"))
    )


def check_load_quality(loads_df: DataFrame) -> DataFrame:
    """Count nulls, unexpected values and missing funnel stages per `load_no` (batch or streaming).

    Null session IDs only produce a warning; any other violation fails the load.
    """
    failure_counts = {
        "null_users": count_if(isnull("user_pseudo_id")),
        "null_names": count_if(isnull("event_name")),
        "unknown_names": count_if(~col("event_name").isin(*FUNNEL_STAGES)),
        "missing_stages": sum(1 - F.max(stage_flag(stage)) for stage in FUNNEL_STAGES),
        "unknown_devices": count_if(~col("device_category").isin(*DEVICES)),
    }
    metrics_df = (
        stage_events(loads_df)
        .groupBy("load_no")
        .agg(
            F.count("*").alias("event_count"),
            count_if(isnull("session_id")).alias("null_sessions"),
            *[count.alias(name) for name, count in failure_counts.items()],
        )
    )
    status = when(greatest(*failure_counts) > 0, FAIL).when(
        col("null_sessions") > 0, WARN
    )
    return metrics_df.withColumn("status", status.otherwise(PASS))


def watch_hourly_funnel(raw: DataFrame, target: str) -> StreamJob:
    """Build a job that upserts funnel aggregates into the `hourly_funnel` table."""
    key_columns = ["hour_start", "device_category"]
    return _build_upsert_job(
        aggregate_hourly_funnel(raw), target, "hourly_funnel", key_columns
    )


def watch_load_quality(loads_df: DataFrame, target: str) -> StreamJob:
    """Build a job that upserts data quality results into the `load_quality` table."""
    return _build_upsert_job(
        check_load_quality(loads_df), target, "load_quality", ["load_no"]
    )


def _build_upsert_job(
    agg_df: DataFrame, target: str, table_name: str, key_columns: Sequence[str]
) -> StreamJob:
    schema = agg_df.schema.toNullable()
    table = KeyedTable(
        agg_df.sparkSession, f"{target}/{table_name}", schema, key_columns
    )

    def upsert_batch(batch_df: DataFrame, batch_number: int) -> None:
        if batch_number > table.last_number():
            table.upsert(batch_df, batch_number)
        else:
            # This batch was already written before a failure. Run a no-op write, because Spark
            # only commits its state if the batch is recomputed.
            batch_df.write.format("noop").mode("append").save()

    spark_conf = {"spark.sql.shuffle.partitions": STATE_PARTITIONS}
    return StreamJob(
        [batch_sink(agg_df, target, table_name, upsert_batch)],
        table.read,
        [table],
        spark_conf,
    )
