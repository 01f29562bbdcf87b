"""Streaming detection of abandoned checkouts.

Matching checkouts to purchases is a range join per user, which would explode for high-volume bots.
Instead, time is split into buckets (the `cell` column) the size of the wait window. A checkout
converts if and only if it is no later than the last purchase in its own bucket, or within the wait
window before the first purchase in the next. Purchases are therefore aggregated to one row per user
and bucket, and each checkout joins to at most one row. Both tables are partitioned by the bucket's
day, so a micro-batch finds its buckets through partition pruning.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_micros
from pyspark.sql.types import BooleanType, LongType, StringType

from clickmart.functions.utc import DAY, MINUTE, period_index
from clickmart.journeys.visits import VISIT_KEYS, visit_events
from clickmart.operators.extract import filter_funnel_events
from clickmart.operators.incremental import day_pruning_filter
from clickmart.operators.joins import lookup_join, union_by_name
from clickmart.schemas import make_struct
from clickmart.sources.scratch import TempTables
from clickmart.sources.tables import KeyedTable
from clickmart.streaming.job import StreamJob, batch_sink

USER_BUCKET_KEY = ("customer_id", "cell")

PURCHASE_COVERAGE = make_struct(
    customer_id=StringType(),
    cell=LongType(),
    until=LongType(),
    since=LongType(),
    day=LongType(),
)
"""A checkout in the bucket is converted if it is at or before `until`, or at or after `since`."""

CHECKOUTS = make_struct(
    customer_id=StringType(),
    session_id=LongType(),
    at=LongType(),
    cell=LongType(),
    abandoned=BooleanType(),
    day=LongType(),
)


def watch_abandoned_checkouts(
    raw: DataFrame, target: str, wait_minutes: int = 60
) -> StreamJob:
    """Track visits whose user made no purchase within `wait_minutes` after the latest checkout.

    A late-arriving purchase retracts an entry, and a later checkout in the same visit can restore it.
    `wait_minutes` must stay the same for the lifetime of `target`.
    """
    spark = raw.sparkSession
    wait_micros = wait_minutes * MINUTE
    coverage_table = KeyedTable(
        spark, f"{target}/purchase_covers", PURCHASE_COVERAGE, USER_BUCKET_KEY, ["day"]
    )
    checkouts_table = KeyedTable(
        spark, f"{target}/checkouts", CHECKOUTS, VISIT_KEYS, ["day"]
    )
    day_col = period_index(col("cell") * wait_micros, DAY).alias("day")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_coverage = _build_partial_coverage(
            batch_df.filter("event_name = 'purchase'"), wait_micros
        ).select("*", day_col)
        new_checkouts = batch_df.filter("event_name = 'begin_checkout'").select(
            "*", day_col
        )
        partition_filter = day_pruning_filter(
            union_by_name([new_coverage, new_checkouts]), "day"
        )
        coverage_table.merge(new_coverage, _merge_coverage, batch_id, partition_filter)

        affected_buckets = new_coverage.select(*USER_BUCKET_KEY).distinct()
        previously_abandoned = (
            checkouts_table.versions().filter(partition_filter).filter("abandoned")
        )
        checkouts_to_recheck = lookup_join(
            previously_abandoned,
            affected_buckets,
            USER_BUCKET_KEY,
            "left_semi",
            store=False,
            selective=True,
        )
        # A visit whose latest checkout is outside the affected partitions keeps its status.
        latest_checkouts = (
            union_by_name(
                [
                    new_checkouts,
                    checkouts_table.rows_for(
                        union_by_name([new_checkouts, checkouts_to_recheck])
                    ),
                ]
            )
            .groupBy(*VISIT_KEYS)
            .agg(*[F.max(name).alias(name) for name in ("at", "cell", "day")])
            .filter(partition_filter)
        )
        with TempTables(spark) as temp_tables:
            latest_checkouts = temp_tables.store(latest_checkouts)
            matching_coverage = coverage_table.rows_for(
                latest_checkouts, partition_filter
            )
            joined = lookup_join(
                latest_checkouts,
                matching_coverage.drop("day"),
                USER_BUCKET_KEY,
                "left",
                store=False,
            )
            is_converted = (col("at") <= col("until")) | (col("at") >= col("since"))
            checkouts_table.upsert(
                joined.withColumn("abandoned", ~is_converted.eqNullSafe(True)), batch_id
            )

    def read_abandoned_checkouts() -> DataFrame:
        abandoned = checkouts_table.read().filter("abandoned")
        return abandoned.select(
            *VISIT_KEYS, timestamp_micros("at").alias("checkout_time")
        )

    events = visit_events(
        filter_funnel_events(raw, ["begin_checkout", "purchase"]), "event_name"
    )
    events = events.withColumn("cell", period_index(col("at"), wait_micros))
    return StreamJob(
        [batch_sink(events, target, "checkouts", process_batch)],
        read_abandoned_checkouts,
        [coverage_table, checkouts_table],
    )


def _build_partial_coverage(purchases: DataFrame, wait_micros: int) -> DataFrame:
    current_bucket = purchases.selectExpr("customer_id", "cell", "at AS until")
    previous_bucket = purchases.selectExpr(
        "customer_id", "cell - 1 AS cell", f"at - {wait_micros} AS since"
    )
    return union_by_name([current_bucket, previous_bucket])


def _merge_coverage(parts: DataFrame) -> DataFrame:
    by_bucket = parts.groupBy(*USER_BUCKET_KEY, "day")
    return by_bucket.agg(F.max("until").alias("until"), F.min("since").alias("since"))
