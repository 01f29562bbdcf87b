"""Streaming jobs that incrementally update data marts.

Each micro-batch is merged into the stored rows with matching keys. The target table is the only
state, so sessions and customers can always be updated by late-arriving events.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import TimestampType

from clickmart.operators.marts import (
    to_customer_partials,
    merge_customers,
    merge_sessions,
    session_parts,
)
from clickmart.operators.staging import stage_events
from clickmart.schemas import CUSTOMERS, SESSIONS, extend_schema
from clickmart.sources.tables import KeyedTable
from clickmart.streaming.job import StreamJob, batch_sink

Transform = Callable[[DataFrame], DataFrame]

LIVE_CUSTOMERS = extend_schema(CUSTOMERS, last_seen=TimestampType())


def maintain_sessions(raw: DataFrame, target: str, history: DataFrame) -> StreamJob:
    """Build a job that updates the session fact table, backfilled from `history`."""
    table = KeyedTable(
        raw.sparkSession, f"{target}/fact_sessions", SESSIONS, ["session_id"]
    )
    return _build_incremental_job(table, raw, history, session_parts, merge_sessions)


def maintain_customers(raw: DataFrame, target: str, history: DataFrame) -> StreamJob:
    """Build a job that updates the customer dimension, backfilled from `history`.

    The table has an additional `last_seen` column with each customer's latest event time.
    """

    def to_partials(staged_df: DataFrame) -> DataFrame:
        return to_customer_partials(staged_df, col("event_time").alias("last_seen"))

    def merge_partials(partials_df: DataFrame) -> DataFrame:
        return merge_customers(partials_df, F.max("last_seen").alias("last_seen"))

    table = KeyedTable(
        raw.sparkSession, f"{target}/dim_customers", LIVE_CUSTOMERS, ["customer_id"]
    )
    return _build_incremental_job(table, raw, history, to_partials, merge_partials)


def _build_incremental_job(
    table: KeyedTable,
    raw: DataFrame,
    history: DataFrame,
    to_partials: Transform,
    merge_partials: Transform,
) -> StreamJob:
    if not table.batches():
        table.replace(merge_partials(to_partials(stage_events(history))), number=0)

    def merge_batch(batch_df: DataFrame, batch_number: int) -> None:
        table.merge(batch_df, merge_partials, batch_number)

    target, table_name = table.folder.rsplit("/", 1)
    writer = batch_sink(to_partials(stage_events(raw)), target, table_name, merge_batch)
    return StreamJob([writer], table.read, [table])
