"""Star schema with a session fact table and customer and traffic dimensions.

Session and customer rows are built by merging (min, max or sum) per-event partial aggregates with
the same schema. Hot keys are therefore reduced before the shuffle, and new events can be merged
into existing rows with the same aggregation used for a full rebuild.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    isnotnull,
    lit,
    struct,
    when,
)

from clickmart.functions.keys import traffic_key
from clickmart.functions.utc import utc_day
from clickmart.operators.joins import lookup_join
from clickmart.schemas import CHANNEL, FUNNEL_STAGES, MONEY


class Marts(NamedTuple):
    """A snapshot of the three reporting tables."""

    fact_sessions: DataFrame
    dim_customers: DataFrame
    dim_traffic: DataFrame


def build_marts(staged_events: DataFrame) -> Marts:
    """Build all three marts from the same staged events."""
    return Marts(
        fact_sessions(staged_events),
        dim_customers(staged_events),
        dim_traffic(staged_events),
    )


def stage_flag(stage: str) -> Column:
    """Return 1 if `event_name` equals `stage`, otherwise 0."""
    return equal_null("event_name", lit(stage)).cast("int")


def session_parts(
    staged_events: DataFrame,
    *extra_cols: Column | str,
    stages: Sequence[str] = FUNNEL_STAGES,
) -> DataFrame:
    """Map each event to a partial session aggregate, appending `extra_cols`."""
    return staged_events.select(
        "session_id",
        col("user_pseudo_id").alias("customer_id"),
        traffic_key(),
        "device_category",
        *[stage_flag(stage).alias(f"is_{stage}") for stage in stages],
        col("purchase_revenue").alias("session_revenue"),
        *extra_cols,
    )


def merge_sessions(
    parts: DataFrame, *extra_aggs: Column, key: Sequence[str] = ("session_id",)
) -> DataFrame:
    """Merge partial session aggregates by `key`, appending `extra_aggs`."""
    aggregations = {
        "customer_id": F.min("customer_id"),
        "traffic_sk": F.min("traffic_sk"),
        "device_category": F.max("device_category"),
        **{name: F.max(name) for name in parts.columns if name.startswith("is_")},
        "session_revenue": F.sum("session_revenue").cast(MONEY),
    }
    agg_exprs = [
        expr.alias(name) for name, expr in aggregations.items() if name not in key
    ]
    return parts.groupBy(*key).agg(*agg_exprs, *extra_aggs)


def fact_sessions(
    staged_events: DataFrame, stages: Sequence[str] = FUNNEL_STAGES
) -> DataFrame:
    """Build one row per session id, with a 0/1 flag per stage and total revenue.

    Events with a null id are grouped into one row. Customer, channel key and device are aggregated
    independently. Users sharing a session id share one row, attributed to the lowest customer id.
    """
    return merge_sessions(session_parts(staged_events, stages=stages))


def fact_user_sessions(staged_events: DataFrame) -> DataFrame:
    """Build the session fact at user and session grain, separating users who share a session id."""
    return merge_sessions(
        session_parts(staged_events), key=("session_id", "customer_id")
    )


def build_dated_sessions(staged_events: DataFrame) -> DataFrame:
    """Build sessions that have an id and a timestamp, with their UTC start date as `session_day`."""
    parts = session_parts(staged_events.filter(isnotnull("session_id")), "event_time")
    sessions = merge_sessions(parts, utc_day(F.min("event_time")).alias("session_day"))
    return sessions.filter(isnotnull("session_day"))


def to_customer_partials(
    staged_events: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Map each event to a partial customer aggregate, appending `extra_cols`."""
    return staged_events.select(
        col("user_pseudo_id").alias("customer_id"),
        col("country").alias("main_country"),
        col("purchase_revenue").alias("lifetime_value"),
        stage_flag("purchase").alias("total_orders"),
        *extra_cols,
    )


def merge_customers(parts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge partial customer aggregates by `customer_id`, appending `extra_aggs`."""
    return parts.groupBy("customer_id").agg(
        F.max("main_country").alias("main_country"),
        F.sum("lifetime_value").cast(MONEY).alias("lifetime_value"),
        F.sum("total_orders").alias("total_orders"),
        *extra_aggs,
    )


def dim_customers(staged_events: DataFrame) -> DataFrame:
    """Build one row per user with the alphabetically last country, revenue and purchase count."""
    return merge_customers(to_customer_partials(staged_events))


def dim_traffic(staged_events: DataFrame) -> DataFrame:
    """Return each distinct source/medium pair with its surrogate key."""
    return staged_events.select(*CHANNEL).distinct().select(traffic_key(), *CHANNEL)


def customer_modal_country(staged_events: DataFrame) -> DataFrame:
    """Return each user's most frequent country and whether it differs from `main_country`.

    Ties go to the alphabetically first country.
    """
    country_counts = staged_events.groupBy(
        col("user_pseudo_id").alias("customer_id"), "country"
    ).count()
    sort_key = struct((-col("count")).alias("fewer"), "country")
    customers = country_counts.groupBy("customer_id").agg(
        F.min(when(isnotnull("country"), sort_key)).alias("mode"),
        F.max("country").alias("main_country"),
    )
    return customers.select(
        "customer_id",
        col("mode.country").alias("modal_country"),
        coalesce(-col("mode.fewer"), lit(0)).alias("country_events"),
        (~equal_null("mode.country", "main_country")).alias("differs"),
    )


def join_sessions_with_traffic(sessions: DataFrame, traffic: DataFrame) -> DataFrame:
    """Join sessions to the source and medium of every channel with a matching `traffic_sk`."""
    return lookup_join(
        sessions, traffic.filter(isnotnull("traffic_sk")), ["traffic_sk"]
    )


def customers_with_sessions(customers: DataFrame, sessions: DataFrame) -> DataFrame:
    """Left join customers to sessions. Customers without sessions appear once, with nulls.

    A plain left join can't split a bot's sessions across tasks, so matched and unmatched customers
    are computed separately. Both inputs are read twice.
    """
    identified_customers = customers.filter(isnotnull("customer_id"))
    matched_df = lookup_join(sessions, identified_customers, ["customer_id"])
    unmatched_df = customers.join(
        sessions.select("customer_id").distinct(), "customer_id", "left_anti"
    )
    return unmatched_df.unionByName(matched_df, allowMissingColumns=True)
