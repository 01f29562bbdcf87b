"""Measure the late-arriving data that incremental loads miss, to help decide when to backfill."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    row_number,
    unix_micros,
    when,
)

from clickmart.functions.ratios import count_sum, money_sum, percent
from clickmart.functions.utc import HOUR, period_index
from clickmart.operators.incremental import (
    filter_events_by_sessions,
    filter_duplicate_candidates,
    with_high_water_status,
)
from clickmart.operators.joins import union_by_name
from clickmart.operators.marts import fact_sessions
from clickmart.operators.staging import stage_events
from clickmart.schemas import EVENT_COLUMNS, SESSIONS
from clickmart.sources.scratch import materialize


def skipped_late_events(history: DataFrame, loads: DataFrame) -> DataFrame:
    """Report the rows dropped by the high-water mark filter and the revenue lost, per load.

    A skipped row that was already delivered counts as `resent` and loses no revenue. Duplicates
    share an event date, so only dates with a skipped row are read from the history.
    """
    flagged_loads = with_high_water_status(history, loads)
    is_skipped = ~col("admitted")
    event_time = col("event_time")
    high_water_mark = col("mark")
    load_stats = flagged_loads.groupBy("load_no", "mark").agg(
        count("*").alias("received"),
        count_if("admitted").alias("admitted"),
        count_if(event_time < high_water_mark).alias("late"),
        count_if(event_time == high_water_mark).alias("at_mark"),
        count_if(is_skipped & event_time.isNull()).alias("untimed"),
    )
    losses = (
        _count_skipped_deliveries(history, flagged_loads)
        .groupBy("load_no")
        .agg(
            count_sum("resent").alias("resent"),
            money_sum("revenue").alias("lost_revenue"),
        )
    )
    return load_stats.join(losses, "load_no", "left").fillna(
        0, ["resent", "lost_revenue"]
    )


def _count_skipped_deliveries(
    history: DataFrame, flagged_loads: DataFrame
) -> DataFrame:
    """Count `new` and `resent` rows per skipped event and load, with the new rows' `revenue`."""
    is_skipped = ~col("admitted")
    deliveries = (
        filter_duplicate_candidates(
            union_by_name([history, flagged_loads]), flagged_loads.filter(is_skipped)
        )
        .groupBy(*EVENT_COLUMNS, "load_no", "mark")
        .agg(count_if(is_skipped).alias("skipped"))
    )
    # One row per event and delivery; history rows have a null load number and sort first.
    arrival_window = Window.partitionBy(*EVENT_COLUMNS).orderBy(
        asc_nulls_first("load_no")
    )
    new_count = when(row_number().over(arrival_window) == 1, col("skipped")).otherwise(
        0
    )
    skipped_counts = deliveries.withColumn("new", new_count).filter("skipped > 0")
    return skipped_counts.selectExpr(
        "*", "skipped - new AS resent", "new * purchase_revenue AS revenue"
    )


def late_arrival_profile(history: DataFrame, loads: DataFrame) -> DataFrame:
    """Bucket skipped events by how many hours they lag their load's high-water mark.

    A lookback window of `lookback_hours` would recover the new events in that bucket and all
    earlier ones: `recovered_pct` of the new skipped events with a timestamp. It would also
    duplicate the `resent_events`, which were already delivered.
    """
    lag_micros = unix_micros("mark") - unix_micros("event_time")
    hourly_stats = (
        _count_skipped_deliveries(history, with_high_water_status(history, loads))
        .filter(lag_micros >= 0)
        .groupBy((period_index(lag_micros, HOUR) + 1).alias("lookback_hours"))
        .agg(
            count_sum("new").alias("event_count"),
            money_sum("revenue").alias("revenue"),
            count_sum("resent").alias("resent_events"),
        )
    )
    # One row per hour is left, so the window needs no partitioning.
    cumulative_window = Window.orderBy("lookback_hours")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    event_count = F.sum("event_count")
    return hourly_stats.withColumn(
        "recovered_pct",
        percent(event_count.over(cumulative_window), event_count.over(total_window)),
    )


def incremental_session_drift(history: DataFrame, loads: DataFrame) -> DataFrame:
    """Return the drift left by one incremental run per load (see `find_session_drift`).

    Only sessions with a skipped event can differ, so only those are built.
    """
    flagged_loads = with_high_water_status(history, loads)
    affected_sessions = (
        flagged_loads.filter("NOT admitted").select("session_id").distinct()
    )
    all_events = union_by_name(
        [history.withColumn("admitted", lit(True)), flagged_loads]
    )
    events = materialize(
        filter_events_by_sessions(
            all_events.select(*EVENT_COLUMNS, "admitted"), affected_sessions
        )
    )
    staged = stage_events(events)
    return find_session_drift(
        fact_sessions(staged.filter("admitted")), fact_sessions(staged)
    )


def find_session_drift(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Find sessions that differ between the stored fact table and a full rebuild.

    `drift` is 'missing' for a session only in the rebuild, 'surplus' for one only in the stored
    table, and otherwise lists the differing columns. `revenue_gap` is rebuilt minus stored revenue.
    """
    combined = union_by_name(
        table.select(*SESSIONS.names, lit(sign).alias("sign"))
        for table, sign in ((stored, -1), (rebuilt, 1))
    )
    mismatched_columns = [
        when((count(name) == 1) | (F.min(name) != F.max(name)), name)
        for name in SESSIONS.names[1:]
    ]
    drift = (
        when(F.sum("sign") > 0, "missing")
        .when(F.sum("sign") < 0, "surplus")
        .otherwise(concat_ws(", ", *mismatched_columns))
    )
    revenue_gap = money_sum(col("sign") * col("session_revenue"))
    sessions = combined.groupBy("session_id").agg(
        drift.alias("drift"), revenue_gap.alias("revenue_gap")
    )
    return sessions.filter(col("drift") != "")
