"""Reports across all dimensions at once: channel, device, country and LTV band.

Sessions without a customer or a channel are excluded. To avoid skew from hot keys, data is
pre-aggregated to the grain of each join, first per customer and then per channel key.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    inline,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
)

from clickmart.functions.keys import earliest
from clickmart.functions.measures import funnel_measures, session_totals, summed_totals
from clickmart.functions.ratios import fraction, money_sum, percent
from clickmart.operators.bands import LTV_BANDS, with_ltv_band
from clickmart.operators.joins import lookup_join, union_by_name
from clickmart.operators.marts import (
    Marts,
    to_customer_partials,
    fact_sessions,
    merge_customers,
)
from clickmart.schemas import CHANNEL
from clickmart.sources.scratch import materialize

SLICERS = ("traffic_source", "device_category", "main_country", "ltv_segment")

Slicers = Mapping[str, Sequence[str | None]]
"""Maps dimension columns to their selected members, where None selects null."""


def _aggregate_by_customer_segment(marts: Marts) -> DataFrame:
    """Aggregate sessions by customer, channel key and device, adding country and LTV band."""
    totals = marts.fact_sessions.groupBy(
        "customer_id", "traffic_sk", "device_category"
    ).agg(*session_totals())
    return totals.join(
        with_ltv_band(marts.dim_customers.drop("total_orders")), "customer_id"
    )


def _aggregate_by_segment(marts: Marts) -> DataFrame:
    """Aggregate sessions by channel, device, country and LTV band."""
    grain = ("traffic_sk", "device_category", "main_country", "ltv_segment")
    totals = _aggregate_by_customer_segment(marts).groupBy(*grain).agg(*summed_totals())
    return totals.join(marts.dim_traffic, "traffic_sk")


def restrict_marts_to_period(
    marts: Marts, staged: DataFrame, start_date: int, end_date: int
) -> Marts:
    """Rebuild sessions from events in an inclusive yyyymmdd range, leaving dimensions unchanged."""
    period_events = staged.filter(col("event_date").between(start_date, end_date))
    return marts._replace(fact_sessions=fact_sessions(period_events))


def slice_metrics(
    marts: Marts, by: Sequence[str], slicers: Slicers | None = None
) -> DataFrame:
    """Compute funnel measures grouped `by` the given dimensions and filtered by `slicers`.

    Both accept the columns in `SLICERS` and `traffic_medium`. Use `restrict_marts_to_period` to
    filter by date.
    """
    segments = _apply_slicers(_aggregate_by_segment(marts), slicers or {})
    return segments.groupBy(*by).agg(*summed_totals()).select(*by, *funnel_measures())


def _apply_slicers(df: DataFrame, slicers: Slicers) -> DataFrame:
    for column, members in slicers.items():
        is_selected = col(column).isin(
            [member for member in members if member is not None]
        )
        df = df.filter(is_selected | isnull(column) if None in members else is_selected)
    return df


def select_customers(marts: Marts, slicers: Slicers) -> DataFrame:
    """Filter customers with the same slicers as `slice_metrics`.

    LTV bands are assigned before filtering. Channel and device slicers select customers with at
    least one session that matches all of them.
    """
    if unknown := set(slicers) - {*SLICERS, *CHANNEL}:
        raise ValueError(f"There is no slicer on {', '.join(sorted(unknown))}.")

    def get_slicers(*columns: str) -> Slicers:
        return {column: slicers[column] for column in columns if column in slicers}

    customers = _apply_slicers(
        with_ltv_band(marts.dim_customers), get_slicers("main_country", "ltv_segment")
    )
    sessions = _apply_slicers(marts.fact_sessions, get_slicers("device_category"))
    if get_slicers(*CHANNEL):
        channels = (
            _apply_slicers(marts.dim_traffic, get_slicers(*CHANNEL))
            .select("traffic_sk")
            .dropna()
        )
        sessions = lookup_join(sessions, channels, ["traffic_sk"], "left_semi")
    if not get_slicers("device_category", *CHANNEL):
        return customers
    return customers.join(
        sessions.select("customer_id").distinct(), "customer_id", "left_semi"
    )


def customer_page(
    marts: Marts, slicers: Slicers | None = None, top: int = 200
) -> DataFrame:
    """Build the data for the dashboard's three customer visuals from one `select_customers` result.

    'distribution' has a row per LTV band, 'scatter' one per order count and lifetime value, and
    'top' one per highest-value customer. Every row has a `customers` count and their `total_value`.
    """
    customers = materialize(select_customers(marts, slicers or {}))
    totals = [
        count("*").alias("customers"),
        money_sum("lifetime_value").alias("total_value"),
    ]
    ltv_order = [desc("lifetime_value"), asc_nulls_last("customer_id")]
    # The unpartitioned window runs on at most `top` rows.
    rank = row_number().over(Window.orderBy(*ltv_order))
    top_customers = (
        customers.orderBy(*ltv_order).limit(top).withColumn("top_rank", rank)
    )
    scatter_cols = ["total_orders", "lifetime_value"]
    detail_cols = [
        "ltv_segment",
        *scatter_cols,
        "top_rank",
        "customer_id",
        "main_country",
    ]
    visuals = {
        "distribution": customers.groupBy("ltv_segment"),
        "scatter": customers.groupBy(scatter_cols),
        "top": top_customers.groupBy(detail_cols),
    }
    page = union_by_name(
        grouped.agg(lit(name).alias("visual"), *totals)
        for name, grouped in visuals.items()
    )
    return page.select("visual", *detail_cols, "customers", "total_value")


def slicer_cube(marts: Marts, slicers: Sequence[str] = SLICERS) -> DataFrame:
    """Compute funnel measures for every combination of slicer values, with all subtotals.

    `rolled_up` is the grouping id: one bit per rolled-up slicer, with the first slicer as the most
    significant bit. It distinguishes subtotals from null dimension values.
    """
    rolled_up = grouping_id().cast("int").alias("rolled_up")
    cube = _aggregate_by_segment(marts).cube(*slicers).agg(rolled_up, *summed_totals())
    return cube.select("rolled_up", *slicers, *funnel_measures())


def segment_mix(marts: Marts) -> DataFrame:
    """Compute the customer LTV band distribution for each traffic source, device and country."""

    def member_struct(dimension: str) -> Column:
        return struct(lit(dimension).alias("dimension"), col(dimension).alias("member"))

    # Collapse to one row per join key, so channels that share a key don't double-count sessions.
    sources = marts.dim_traffic.groupBy("traffic_sk").agg(
        collect_set(member_struct("traffic_source")).alias("sources")
    )
    members = concat(
        "sources",
        array(member_struct("device_category"), member_struct("main_country")),
    )
    band_counts = (
        lookup_join(_aggregate_by_customer_segment(marts), sources, ["traffic_sk"])
        .select(inline(members), "ltv_segment", "customer_id", "total_sessions")
        .groupBy("dimension", "member", "ltv_segment")
        .agg(
            count_distinct("customer_id").alias("customers"),
            F.sum("total_sessions").alias("sessions"),
        )
    )
    member_total = F.sum("customers").over(Window.partitionBy("dimension", "member"))
    return band_counts.withColumn(
        "customer_share_pct", percent("customers", member_total)
    )


def acquisition_channel_value(staged: DataFrame) -> DataFrame:
    """Compute customer counts and lifetime value per first-touch acquisition channel."""
    partials = to_customer_partials(staged, "event_time", *CHANNEL)
    customers = merge_customers(
        partials, earliest("event_time", *CHANNEL).alias("first")
    ).select(
        "customer_id",
        "lifetime_value",
        "total_orders",
        *[f"first.{name}" for name in CHANNEL],
    )
    # The null customer is included when assigning LTV bands and filtered out afterwards.
    users = with_ltv_band(customers).filter(isnotnull("customer_id"))
    channels = users.groupBy(*CHANNEL).agg(
        count("*").alias("customers"),
        count_if(col("total_orders") >= 1).alias("buyers"),
        count_if(col("total_orders") >= 2).alias("repeat_buyers"),
        count_if(col("ltv_segment") == LTV_BANDS[-1]).alias("vip_customers"),
        money_sum("lifetime_value").alias("total_value"),
    )
    return channels.withColumn("avg_ltv", fraction("total_value", "customers"))
