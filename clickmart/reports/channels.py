"""Conversion and revenue by traffic channel and device.

Sessions are aggregated by channel key before joining the traffic dimension, so both sides of each
join are dimension-sized. If channels share a surrogate key, its sessions count under each of them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_last,
    greatest,
    isnotnull,
    least,
    lit,
    month,
    sqrt,
    trunc,
    when,
    year,
)

from clickmart.functions.measures import funnel_measures, session_totals
from clickmart.functions.ratios import fraction, percent, rounded_ratio
from clickmart.operators.marts import Marts, build_marts, build_dated_sessions
from clickmart.schemas import CHANNEL, DEVICES, MONEY


def _aggregate_by_channel(marts: Marts, *extra_group_cols: str) -> DataFrame:
    totals = marts.fact_sessions.groupBy("traffic_sk", *extra_group_cols).agg(
        *session_totals()
    )
    channel_totals = totals.join(marts.dim_traffic, "traffic_sk")
    return channel_totals.select(*CHANNEL, *extra_group_cols, *funnel_measures())


def channel_performance(marts: Marts) -> DataFrame:
    """Return funnel measures per source and medium."""
    return _aggregate_by_channel(marts)


def channel_device_performance(marts: Marts) -> DataFrame:
    """Return funnel measures per source, medium and device, highest session count first."""
    report = _aggregate_by_channel(marts, "device_category")
    return report.orderBy(desc("total_sessions"), *CHANNEL, "device_category")


def channel_device_matrix(marts: Marts, devices: Sequence[str] = DEVICES) -> DataFrame:
    """Pivot sessions, conversion rate and revenue by `devices`, with one row per channel."""
    measures_by_suffix = {
        "sessions": "total_sessions",
        "conversion_pct": "conversion_rate_pct",
        "revenue": "total_revenue",
    }
    pivot_cols = [
        F.max(when(col("device_category") == device, col(measure))).alias(
            f"{device}_{suffix}"
        )
        for device in devices
        for suffix, measure in measures_by_suffix.items()
    ]
    return (
        _aggregate_by_channel(marts, "device_category")
        .groupBy(*CHANNEL)
        .agg(*pivot_cols)
    )


def conversion_by_source(marts: Marts) -> DataFrame:
    """Return sessions, purchases and conversion rate (`cvr`) per source, highest rate first."""
    totals = marts.fact_sessions.groupBy("traffic_sk").agg(*session_totals())
    # If two channels of one source share a key, sessions count once but purchases count twice.
    channel_counts = marts.dim_traffic.groupBy("traffic_sk", "traffic_source").count()
    return (
        totals.join(channel_counts, "traffic_sk")
        .groupBy("traffic_source")
        .agg(
            F.sum("total_sessions").alias("total_sessions"),
            F.sum(col("purchases") * col("count")).alias("purchases"),
        )
        .withColumn("cvr", rounded_ratio("purchases", "total_sessions", places=4))
        .orderBy(desc_nulls_last("cvr"), "traffic_source")
    )


def device_breakdown(marts: Marts) -> DataFrame:
    """Return funnel measures and the share of total purchases and revenue per device."""
    device_totals = marts.fact_sessions.groupBy("device_category").agg(
        *session_totals()
    )
    # An unpartitioned window is safe here: there is only one row per device.
    global_window = Window.partitionBy()
    return device_totals.select(
        "device_category",
        *funnel_measures(),
        percent("purchases", F.sum("purchases").over(global_window)).alias(
            "purchase_share_pct"
        ),
        percent("total_revenue", F.sum("total_revenue").over(global_window)).alias(
            "revenue_share_pct"
        ),
    )


def conversion_intervals(marts: Marts, z: float = 1.96) -> DataFrame:
    """Return the conversion rate and Wilson score interval (default 95%) per channel and device.

    `verdict` is 'above' or 'below' only if the whole interval lies on that side of the overall
    rate, and 'unclear' otherwise, to avoid basing budget decisions on small samples.
    """
    sessions_with_id = marts.fact_sessions.filter(isnotnull("session_id"))
    totals = sessions_with_id.groupBy("traffic_sk", "device_category").agg(
        *session_totals()
    )
    # An unpartitioned window is safe here: there is only one row per channel key and device.
    global_window = Window.partitionBy()
    overall_rate = fraction(
        F.sum("purchases").over(global_window),
        F.sum("total_sessions").over(global_window),
    )

    sessions = col("total_sessions")
    purchases = col("purchases")
    rate = purchases / sessions
    centre = (purchases + z**2 / 2) / (sessions + z**2)
    margin = z * sqrt(purchases * (1 - rate) + z**2 / 4) / (sessions + z**2)
    # Use the equivalent score test: unlike the interval bounds, it is exact at rates of 0 and 1.
    rate_diff = rate - col("usual")
    variance = col("usual") * (1 - col("usual")) / sessions
    verdict = (
        when(rate_diff**2 <= z**2 * variance, "unclear")
        .when(rate_diff > 0, "above")
        .otherwise("below")
    )
    return (
        totals.withColumn("usual", overall_rate)
        .join(marts.dim_traffic, "traffic_sk")
        .select(
            *CHANNEL,
            "device_category",
            sessions,
            purchases,
            rate.alias("conversion"),
            greatest(centre - margin, lit(0.0)).alias("conversion_low"),
            least(centre + margin, lit(1.0)).alias("conversion_high"),
            verdict.alias("verdict"),
        )
    )


def monthly_channel_trend(staged_events: DataFrame) -> DataFrame:
    """Return funnel measures per channel and UTC month, with month-over-month changes.

    Changes are null if the channel had no sessions in the previous calendar month.
    """
    sessions = build_dated_sessions(staged_events).withColumn(
        "month_start", trunc("session_day", "month")
    )
    monthly_totals = _aggregate_by_channel(
        build_marts(staged_events)._replace(fact_sessions=sessions), "month_start"
    )
    month_index = year("month_start") * 12 + month("month_start")
    prev_month_window = (
        Window.partitionBy(*CHANNEL).orderBy(month_index).rangeBetween(-1, -1)
    )

    def compute_monthly_change(measure: str) -> Column:
        return col(measure) - F.max(measure).over(prev_month_window)

    return monthly_totals.withColumns(
        {
            "sessions_change": compute_monthly_change("total_sessions"),
            "purchases_change": compute_monthly_change("purchases"),
            "revenue_change": compute_monthly_change("total_revenue").cast(MONEY),
        }
    )
