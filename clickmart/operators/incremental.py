"""Incremental load operations: high-water mark filtering and upserts by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    coalesce,
    col,
    collect_set,
    isnull,
    lit,
    pmod,
    shiftright,
    timestamp_micros,
    try_sum,
    unix_micros,
    xxhash64,
)

from clickmart.operators.joins import lookup_join, union_by_name
from clickmart.schemas import EVENT_COLUMNS
from clickmart.sources.scratch import materialize

MAX_LISTED_VALUES = 100_000
_DAY_BUCKETS = 4096


def get_high_water_mark(events: DataFrame) -> int | None:
    """Return the maximum `event_time` in epoch microseconds, or None if no event has one."""
    return events.agg(unix_micros(F.max("event_time"))).first()[0]


def filter_newer_than(events: DataFrame, high_water_mark: int | None) -> DataFrame:
    """Return events strictly after the mark from `get_high_water_mark`, or all if it is None."""
    if high_water_mark is None:
        return events
    return events.filter(col("event_time") > timestamp_micros(lit(high_water_mark)))


def upsert_by_key(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Upsert `batch` into `target`, replacing all rows with matching keys. Nulls never match."""
    batch_keys = batch.select(key).dropna().distinct()
    return lookup_join(
        target, batch_keys, [key], "left_anti", selective=True
    ).unionByName(batch)


def collect_distinct_values(df: DataFrame, column: str) -> list:
    """Collect the distinct values of a date or batch column, ascending with nulls first.

    Only use this for columns with one value per partition directory or job run, which Spark lists
    anyway. More than `MAX_LISTED_VALUES` values indicate an unsuitable column and raise ValueError.
    """
    values = [
        row[0] for row in df.select(column).distinct().take(MAX_LISTED_VALUES + 1)
    ]
    if len(values) > MAX_LISTED_VALUES:
        raise ValueError(f"{column} has more than {MAX_LISTED_VALUES} distinct values.")
    return sorted(values, key=lambda value: (value is not None, value))


def event_date_filter(days: Sequence[int | None]) -> Column:
    """Build a null-safe predicate for `event_date` in `days` that prunes partitions and files."""
    matches_day = col("event_date").isin([day for day in days if day is not None])
    return matches_day | isnull("event_date") if None in days else matches_day


def day_pruning_filter(df: DataFrame, day_col: str) -> Column:
    """Build a filter on the integer `day_col` that keeps all days in `df` and prunes most others.

    The predicate uses a min/max range and modulo buckets, so its size is bounded for any input.
    """
    bucket = pmod(col(day_col), lit(_DAY_BUCKETS))
    stats = df.agg(
        F.min(day_col), F.max(day_col), collect_set(bucket), bool_or(isnull(day_col))
    )
    min_day, max_day, buckets, has_nulls = stats.first()
    predicate = col(day_col).between(min_day, max_day) & bucket.isin(buckets)
    return predicate | isnull(day_col) if has_nulls else predicate


def filter_events_by_sessions(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Filter events to a relatively small set of distinct `session_id`s, with null-safe matching."""
    return lookup_join(events, sessions, ["session_id"], "left_semi", selective=True)


def filter_duplicate_candidates(
    df: DataFrame, events: DataFrame, store: bool = True
) -> DataFrame:
    """Prefilter `df` to possible duplicates of `events` ahead of an exact comparison.

    There are no false negatives: only rows with a different date or hash are excluded. `store` is
    passed to `lookup_join`.
    """
    pruned_df = df.filter(day_pruning_filter(events, "event_date"))
    fingerprint = xxhash64(*EVENT_COLUMNS).alias("fingerprint")
    event_hashes = events.select(fingerprint).distinct()
    hashed_df = pruned_df.select("*", fingerprint)
    return lookup_join(
        hashed_df, event_hashes, ["fingerprint"], "left_semi", store
    ).drop("fingerprint")


def with_high_water_status(history: DataFrame, loads: DataFrame) -> DataFrame:
    """Add each load's high-water `mark` and an `admitted` flag for the rows that pass it.

    The mark is the latest event time across the history and all earlier loads, matching what
    staging would contain if the loads ran sequentially.
    """
    all_events = history.select("event_time").unionByName(
        loads.select("load_no", "event_time"), allowMissingColumns=True
    )
    latest_per_load = all_events.groupBy("load_no").agg(
        F.max("event_time").alias("latest")
    )
    prior_loads_window = Window.orderBy(asc_nulls_first("load_no")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    high_water_marks = latest_per_load.select(
        "load_no", F.max("latest").over(prior_loads_window).alias("mark")
    )
    is_after_mark = coalesce(col("event_time") > col("mark"), isnull("mark"))
    return lookup_join(loads, materialize(high_water_marks), ["load_no"]).withColumn(
        "admitted", is_after_mark
    )


def find_changed_sessions(old_events: DataFrame, new_events: DataFrame) -> DataFrame:
    """Return the session ids, including null, whose events differ between two snapshots.

    Row counts detect inserted events and sums of row hashes detect updated ones, which avoids
    shuffling the events themselves.
    """
    # Hash the null flags too: xxhash64 skips nulls and would miss a value moving between columns.
    row_hash = shiftright(xxhash64(*EVENT_COLUMNS, *map(isnull, EVENT_COLUMNS)), 16)
    deltas = union_by_name(
        events.select(
            "session_id", lit(sign).alias("rows"), (row_hash * sign).alias("content")
        )
        for events, sign in ((old_events, -1), (new_events, 1))
    )
    # A session whose checksum overflows is treated as changed.
    has_changed = (F.sum("rows") != 0) | ~try_sum("content").eqNullSafe(0)
    sessions = deltas.groupBy("session_id").agg(has_changed.alias("differs"))
    return sessions.filter("differs").select("session_id")
