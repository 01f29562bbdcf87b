"""Customer lifetime value (LTV) reports: segments, rankings and per-customer metrics.

A customer's session revenue may differ from their LTV, because a session id shared by multiple
users is attributed to only one of them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
)

from clickmart.functions.measures import funnel_measures, session_totals, summed_totals
from clickmart.functions.ratios import fraction, money_sum, percent, rounded_ratio
from clickmart.operators.bands import with_ltv_band
from clickmart.operators.joins import lookup_join, union_by_name
from clickmart.operators.marts import Marts
from clickmart.operators.windows import SlicedWindow, sum_after
from clickmart.schemas import CUSTOMERS, MONEY
from clickmart.sources.scratch import materialize


def with_session_totals(customers: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add session totals and the session row count (`session_rows`) to each customer.

    Sessions are pre-aggregated to one row per customer, so bots cannot skew the join.
    """
    totals = sessions.groupBy("customer_id").agg(
        count("*").alias("session_rows"), *session_totals()
    )
    return customers.join(totals, "customer_id", "left")


def performance_by(
    customers: DataFrame,
    sessions: DataFrame,
    *group_cols: str,
    per_customer: bool = False
) -> DataFrame:
    """Return average LTV, funnel measures and average order value per customer group.

    Customer averages are weighted by session count (1 for customers without sessions), which
    favours frequent visitors. Set `per_customer` to weight all customers equally.
    """
    return _aggregate_performance(
        with_session_totals(customers, sessions), group_cols, per_customer
    )


def _aggregate_performance(
    customer_totals: DataFrame, group_cols: Sequence[str], per_customer: bool
) -> DataFrame:
    weight = lit(1) if per_customer else coalesce("session_rows", lit(1))

    def weighted_avg(column: str) -> Column:
        return rounded_ratio(F.sum(col(column).cast(MONEY) * weight), F.sum(weight))

    group_totals = customer_totals.groupBy(*group_cols).agg(
        weighted_avg("lifetime_value").alias("avg_ltv"),
        weighted_avg("total_orders").alias("avg_total_orders"),
        *summed_totals(),
    )
    avg_order_value = rounded_ratio("total_revenue", "purchases").alias(
        "avg_order_value"
    )
    return group_totals.select(
        *group_cols, "avg_ltv", "avg_total_orders", *funnel_measures(), avg_order_value
    )


def ltv_segments(marts: Marts) -> DataFrame:
    """Return each customer's lifetime value and LTV segment."""
    return with_ltv_band(marts.dim_customers.select("customer_id", "lifetime_value"))


def ltv_segment_performance(marts: Marts, per_customer: bool = False) -> DataFrame:
    """Return the `performance_by` measures per LTV segment, in segment order."""
    # Join before the segments are materialized, while customers are still partitioned by id.
    customer_totals = with_session_totals(
        marts.dim_customers.drop("main_country"), marts.fact_sessions
    )
    report = _aggregate_performance(
        with_ltv_band(customer_totals), ["ltv_segment", "ltv_sort"], per_customer
    )
    return report.coalesce(1).sortWithinPartitions("ltv_sort")


def ltv_distribution(marts: Marts) -> DataFrame:
    """Return the customer count, LTV range and share of total LTV per segment."""
    segment_stats = (
        ltv_segments(marts)
        .groupBy("ltv_sort", "ltv_segment")
        .agg(
            count("*").alias("customers"),
            F.min("lifetime_value").alias("min_value"),
            F.max("lifetime_value").alias("max_value"),
            money_sum("lifetime_value").alias("total_value"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per segment.
    total_ltv = F.sum("total_value").over(Window.partitionBy())
    share = percent("total_value", total_ltv)
    return segment_stats.withColumn("value_share_pct", share).orderBy("ltv_sort")


def ltv_vs_orders(marts: Marts) -> DataFrame:
    """Count customers by order count and lifetime value."""
    grouped = marts.dim_customers.groupBy("total_orders", "lifetime_value")
    return grouped.agg(count("*").alias("customers"))


def _top_customers_by_ltv(customers: DataFrame, n: int) -> DataFrame:
    return customers.orderBy(
        desc("lifetime_value"), asc_nulls_last("customer_id")
    ).limit(n)


def top_customers(marts: Marts, n: int = 200) -> DataFrame:
    """Return the top `n` customers by LTV with sessions, purchases, revenue and conversion rate."""
    top_n = _top_customers_by_ltv(marts.dim_customers, n)
    # At most n rows are broadcast. Union them back in to keep customers without a session.
    matched_sessions = marts.fact_sessions.join(broadcast(top_n), "customer_id")
    totals = (
        union_by_name([top_n, matched_sessions])
        .groupBy(*CUSTOMERS.names)
        .agg(*session_totals())
    )
    report = totals.select(
        *CUSTOMERS.names,
        "total_sessions",
        col("purchases").alias("total_purchases"),
        "total_revenue",
        percent("purchases", "total_sessions").alias("conversion_rate_pct"),
    )
    return _top_customers_by_ltv(report, n)


def top_repeat_customers(marts: Marts, min_orders: int = 2, n: int = 20) -> DataFrame:
    """Return the top `n` customers by LTV with at least `min_orders` purchase events."""
    return _top_customers_by_ltv(
        marts.dim_customers.filter(col("total_orders") >= min_orders), n
    )


def customer_kpis(marts: Marts) -> DataFrame:
    """Return each customer's purchase frequency, average order value, revenue share and rank.

    Most customers tie at zero revenue, so ranks are computed per distinct revenue and joined back.
    """
    customers = materialize(
        with_session_totals(marts.dim_customers, marts.fact_sessions)
        .fillna(0, ["total_sessions", "purchases", "total_revenue"])
        .select(
            "customer_id",
            "lifetime_value",
            "total_orders",
            "total_sessions",
            col("purchases").alias("total_purchases"),
            "total_revenue",
        )
    )
    rank_lookup = SlicedWindow(customers, [], ["total_revenue"]).running(
        customers.groupBy("total_revenue").count(), richer=sum_after("count")
    )
    overall_revenue = customers.agg(F.sum("total_revenue")).scalar()
    return lookup_join(customers, rank_lookup.drop("count"), ["total_revenue"]).select(
        *customers.columns,
        fraction("total_purchases", "total_sessions").alias("purchase_frequency"),
        fraction("total_revenue", "total_purchases").alias("avg_order_value"),
        fraction("total_revenue", overall_revenue).alias("revenue_share"),
        (col("richer") + 1).alias("revenue_rank"),
    )


def customer_channels(customers: DataFrame, sessions: DataFrame) -> DataFrame:
    """Aggregate sessions by customer and channel key, and join the customer attributes."""
    totals = sessions.groupBy("customer_id", "traffic_sk").agg(*session_totals())
    return totals.join(customers, "customer_id").select(
        "customer_id",
        "traffic_sk",
        "main_country",
        "lifetime_value",
        "total_sessions",
        "purchases",
        "total_revenue",
    )
