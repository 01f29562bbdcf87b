"""Sessionization: group a user's events into visits by session id or by inactivity gap.

Times are epoch microseconds in a column called `at` throughout this package.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lag,
    lit,
    row_number,
    timestamp_micros,
    unix_micros,
    when,
)

from clickmart.functions.ratios import money_sum
from clickmart.functions.utc import MINUTE, period_index
from clickmart.operators.joins import lookup_join
from clickmart.sources.scratch import materialize

VISIT_KEYS = ("customer_id", "session_id")


def user_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `customer_id`, `at` and `columns` from events with a non-null user and timestamp."""
    valid_events = events.filter(isnotnull("user_pseudo_id") & isnotnull("event_time"))
    return valid_events.select(
        col("user_pseudo_id").alias("customer_id"),
        unix_micros("event_time").alias("at"),
        *columns,
    )


def visit_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the `user_events` that also have a non-null `session_id`."""
    return user_events(events.filter(isnotnull("session_id")), "session_id", *columns)


def sessionize_by_inactivity(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Split each user's events into visits at inactivity gaps longer than `gap_minutes`.

    Events are pre-aggregated into time buckets as wide as the gap, since a bucket cannot span two
    visits. Window size is then bounded by the number of buckets, even for high-volume bots.
    """
    max_gap = gap_minutes * MINUTE
    session_buckets = materialize(
        user_events(events, "session_id", "purchase_revenue")
        .groupBy(*VISIT_KEYS, period_index(col("at"), max_gap).alias("cell"))
        .agg(
            F.min("at").alias("first_at"),
            F.max("at").alias("last_at"),
            count("*").alias("event_count"),
            count_if(isnull("session_id")).alias("events_without_id"),
            F.sum("purchase_revenue").alias("revenue"),
        )
    )
    aggregates = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("event_count").alias("event_count"),
        F.sum("events_without_id").alias("events_without_id"),
        money_sum("revenue").alias("revenue"),
    ]
    bucket_window = Window.partitionBy("customer_id").orderBy("cell")
    gap = col("first_at") - lag("last_at").over(bucket_window)
    visit_starts = (
        session_buckets.groupBy("customer_id", "cell")
        .agg(*aggregates)
        .withColumn("opens", when(coalesce(gap > max_gap, lit(True)), col("cell")))
        .select(
            "customer_id",
            "cell",
            F.max("opens").over(bucket_window).alias("opening_cell"),
        )
    )
    visits = (
        lookup_join(session_buckets, visit_starts, ["customer_id", "cell"])
        .groupBy("customer_id", "opening_cell")
        .agg(*aggregates, count_distinct("session_id").alias("session_ids"))
    )
    visit_no = row_number().over(
        Window.partitionBy("customer_id").orderBy("opening_cell")
    )
    return visits.select(
        "customer_id",
        visit_no.cast("long").alias("visit_no"),
        timestamp_micros("first_at").alias("start_time"),
        timestamp_micros("last_at").alias("end_time"),
        "event_count",
        "session_ids",
        "events_without_id",
        "revenue",
    )
