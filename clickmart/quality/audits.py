"""Audits that measure known data quality issues in the event log and the marts built on it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    count_if,
    desc,
    first,
    get,
    isnotnull,
    lower,
    min_by,
    posexplode_outer,
    row_number,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from clickmart.functions.keys import earliest, traffic_key
from clickmart.functions.ratios import fraction, money_sum
from clickmart.operators.counts import count_by
from clickmart.operators.joins import combine_aggregates
from clickmart.operators.marts import Marts, merge_sessions, session_parts
from clickmart.schemas import CHANNEL, EVENT_COLUMNS, MONEY


def revenue_reconciliation(staged: DataFrame, marts: Marts) -> DataFrame:
    """Sum revenue per layer and reconcile session revenue against purchase event revenue."""
    purchase_revenue = when(col("event_name") == "purchase", col("purchase_revenue"))
    totals = combine_aggregates(
        staged.agg(
            money_sum(purchase_revenue).alias("purchase_event_revenue"),
            money_sum("purchase_revenue").alias("staged_revenue"),
        ),
        marts.fact_sessions.agg(money_sum("session_revenue").alias("session_revenue")),
        marts.dim_customers.agg(money_sum("lifetime_value").alias("customer_revenue")),
    )
    difference = (col("session_revenue") - col("purchase_event_revenue")).cast(MONEY)
    return totals.withColumns({"difference": difference, "reconciled": difference == 0})


def shared_session_ids(events: DataFrame) -> DataFrame:
    """Find session ids shared by multiple users and the revenue the fact table misattributes."""
    per_user = (
        events.dropna(subset=["session_id", "user_pseudo_id"])
        .groupBy("session_id", "user_pseudo_id")
        .agg(count("*").alias("events"), money_sum("purchase_revenue").alias("amount"))
    )
    miscredited_revenue = F.sum("amount") - min_by("amount", "user_pseudo_id")
    sessions = per_user.groupBy("session_id").agg(
        count("*").alias("user_count"),
        F.min("user_pseudo_id").alias("credited_customer"),
        F.sum("events").alias("event_count"),
        money_sum("amount").alias("revenue"),
        miscredited_revenue.cast(MONEY).alias("miscredited_revenue"),
    )
    return sessions.filter(col("user_count") > 1)


def duplicate_event_audit(raw: DataFrame) -> DataFrame:
    """Measure how much exact duplicates inflate event counts and revenue per day and event name."""
    distinct_events = count_by(raw, EVENT_COLUMNS, "copies")
    duplicate_count = col("copies") - 1
    return distinct_events.groupBy("event_date", "event_name").agg(
        F.sum("copies").alias("event_count"),
        count("*").alias("distinct_events"),
        F.sum(duplicate_count).alias("surplus_events"),
        money_sum(duplicate_count * col("purchase_revenue")).alias("surplus_revenue"),
    )


def session_channel_audit(staged: DataFrame) -> DataFrame:
    """Report the sessions and revenue attributed to a different channel, per entry channel.

    The fact table keeps a session's minimum channel key, which may not be its entry channel's.
    """
    partial_sessions = session_parts(
        staged.filter(isnotnull("session_id")), "event_time", *CHANNEL
    )
    sessions = merge_sessions(
        partial_sessions, earliest("event_time", *CHANNEL).alias("entry")
    )
    is_reassigned = col("traffic_sk") != traffic_key()
    return (
        sessions.select("traffic_sk", "session_revenue", "entry.*")
        .groupBy(*CHANNEL)
        .agg(
            count("*").alias("sessions"),
            money_sum("session_revenue").alias("revenue"),
            count_if(is_reassigned).alias("reassigned_sessions"),
            money_sum(when(is_reassigned, col("session_revenue"))).alias(
                "reassigned_revenue"
            ),
        )
    )


def channel_spelling_audit(staged: DataFrame) -> DataFrame:
    """Find channels that are split or double-counted in reports, as input for the cleaning rules.

    `is_variant` flags a channel that differs from a more frequent one, its preferred spelling,
    only in case or surrounding spaces. `shares_key` flags a surrogate key collision, where
    multiple channels join to the same sessions.
    """
    channels = staged.groupBy(*CHANNEL).agg(count("*").alias("event_count"))
    variant_window = Window.partitionBy(
        *[lower(trim(name)) for name in CHANNEL]
    ).orderBy(desc("event_count"), *CHANNEL)
    return (
        channels.select("*", traffic_key())
        .select(
            *channels.columns,
            first("traffic_source").over(variant_window).alias("preferred_source"),
            first("traffic_medium").over(variant_window).alias("preferred_medium"),
            (row_number().over(variant_window) > 1).alias("is_variant"),
            (count("*").over(Window.partitionBy("traffic_sk")) > 1).alias("shares_key"),
        )
        .filter("is_variant OR shares_key")
    )


def event_tracking_audit(export: DataFrame) -> DataFrame:
    """Report coverage, duplicate keys and value types per event name and parameter key."""
    entries = transform(
        array_compact("event_params"),
        lambda entry: struct(
            entry["key"].alias("param_key"),
            *[
                entry["value"][f"{value_type}_value"]
                .isNotNull()
                .alias(f"has_{value_type}")
                for value_type in ("string", "int", "double")
            ],
        ),
    )
    # Sorting makes an event's duplicate keys adjacent, so finding them needs no shuffle by event.
    # An event without entries keeps one row, with a null position, to count towards coverage.
    exploded = export.select("event_name", sort_array(entries).alias("entries")).select(
        "*", posexplode_outer("entries").alias("position", "entry")
    )
    position = col("position")

    def matches_previous_key(offset: int) -> Column:
        previous_key = get("entries", position - offset)["param_key"]
        return (position >= offset) & previous_key.eqNullSafe(col("entry.param_key"))

    has_value = col("entry.has_string") | col("entry.has_int") | col("entry.has_double")
    key_stats = exploded.groupBy(
        "event_name", col("entry.param_key").alias("param_key")
    ).agg(
        count_if(position.isNull() | (position == 0)).alias("events"),
        count_if(position.isNotNull() & ~matches_previous_key(1)).alias(
            "events_with_key"
        ),
        count_if(matches_previous_key(1) & ~matches_previous_key(2)).alias(
            "events_repeating_key"
        ),
        count_if("entry.has_string").alias("string_values"),
        count_if("entry.has_int").alias("int_values"),
        count_if("entry.has_double").alias("double_values"),
        count_if(~has_value).alias("empty_values"),
    )
    events_per_name = F.sum("events").over(Window.partitionBy("event_name"))
    return key_stats.select(
        "event_name",
        "param_key",
        "events_with_key",
        "events_repeating_key",
        fraction("events_with_key", events_per_name).alias("coverage"),
        "string_values",
        "int_values",
        "double_values",
        "empty_values",
    ).filter(col("events_with_key") > 0)
