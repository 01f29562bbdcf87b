"""Fast metrics on a large event log, using fixed-size summaries to avoid shuffling the log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    pmod,
    unix_date,
    when,
    xxhash64,
)

from clickmart.functions.utc import utc_day
from clickmart.operators.extract import filter_funnel_events
from clickmart.operators.joins import lookup_join
from clickmart.schemas import MONEY
from clickmart.sources.scratch import materialize

HLL_PRECISION = 14
"""2**14 registers: 8 KB per sketch and a standard error of 0.8%."""

KLL_SKETCH_SIZE = 2048
"""Quantile sketches of this size have a normalised rank error of at most about 0.15%."""


def _distinct_sketch(column: str) -> Column:
    # Hash the values first, because the sketch ignores empty strings.
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), HLL_PRECISION)


def approx_funnel_reach(staged: DataFrame) -> DataFrame:
    """Count events and estimate distinct users and sessions per funnel stage and traffic medium."""
    return (
        filter_funnel_events(staged)
        .groupBy("event_name", "traffic_medium")
        .agg(
            count("*").alias("event_count"),
            hll_sketch_estimate(_distinct_sketch("user_pseudo_id")).alias(
                "approx_users"
            ),
            hll_sketch_estimate(_distinct_sketch("session_id")).alias(
                "approx_sessions"
            ),
        )
    )


def build_daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build an HLL sketch of `users` per UTC `event_day`, to store and merge over any period."""
    return (
        events.dropna(subset=["user_pseudo_id", "event_time"])
        .groupBy(utc_day("event_time").alias("event_day"))
        .agg(_distinct_sketch("user_pseudo_id").alias("users"))
    )


def estimate_rolling_users(
    sketches: DataFrame, periods: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct users over trailing N-day windows from `build_daily_user_sketches`."""
    # There is one row per calendar day, so the window needs no partitioning.
    day_window = Window.orderBy(unix_date("event_day"))

    def rolling_user_count(days: int) -> Column:
        merged = hll_union_agg("users").over(day_window.rangeBetween(1 - days, 0))
        return hll_sketch_estimate(merged).alias(f"users_{days}d")

    return sketches.select("event_day", *map(rolling_user_count, periods))


def approx_value_percentiles(
    customers: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of paying customers' lifetime value per country.

    Each estimate is an observed value. Sketches store doubles, which lose cent precision on very
    large values, so a second pass sketches the offsets from the first estimate. Offsets are exact
    for values near that estimate.
    """
    payers = customers.filter(isnotnull("customer_id") & (col("lifetime_value") > 0))
    value = col("lifetime_value")
    payers = materialize(payers.select("main_country", value))

    def estimate_percentile(amount: Column, percentile: int) -> Column:
        sketch = kll_sketch_agg_double(amount.cast("double"), KLL_SKETCH_SIZE)
        return kll_sketch_get_quantile_double(sketch, lit(percentile / 100))

    def refine_percentile(percentile: int) -> Column:
        estimate = col(f"p{percentile}")
        base = estimate.cast("decimal(30,2)")
        candidate = when(value.cast("double") == estimate, value)
        refined = F.max(base) + estimate_percentile(value - base, percentile).cast(
            "decimal(31,2)"
        )
        clamped = least(greatest(refined, F.min(candidate)), F.max(candidate))
        return clamped.cast(MONEY).alias(f"p{percentile}")

    estimates = payers.groupBy("main_country").agg(
        *[
            estimate_percentile(value, percentile).alias(f"p{percentile}")
            for percentile in percentiles
        ]
    )
    by_country = lookup_join(payers, materialize(estimates), ["main_country"]).groupBy(
        "main_country"
    )
    return by_country.agg(
        count("*").alias("customers"), *map(refine_percentile, percentiles)
    )


def find_heavy_users(events: DataFrame, one_in: int = 10_000) -> DataFrame:
    """Find heavy hitters: users with at least 1/`one_in` of all events that have a user id.

    A first pass counts events per hash bucket. At most `one_in` buckets can reach the threshold,
    which bounds the broadcast size. A second pass computes exact counts for their users only.
    """
    bucket = pmod(xxhash64("user_pseudo_id"), lit(8 * one_in)).alias("bucket")
    user_events = events.filter(isnotnull("user_pseudo_id")).select(
        col("user_pseudo_id").alias("customer_id"), bucket
    )
    bucket_counts = user_events.groupBy("bucket").count()
    is_heavy = col("count") * one_in >= col("total_events")
    total = bucket_counts.agg(F.sum("count")).scalar()
    heavy_buckets = (
        bucket_counts.withColumn("total_events", total).filter(is_heavy).drop("count")
    )
    return (
        user_events.join(broadcast(heavy_buckets), "bucket")
        .groupBy("customer_id", "total_events")
        .count()
        .filter(is_heavy)
        .select("customer_id", col("count").alias("events"), "total_events")
    )
