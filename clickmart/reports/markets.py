"""Reports by market, defined as the customer's `main_country`.

The unpartitioned windows here all run on aggregates with one row per country.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    isnotnull,
    isnull,
    lit,
    row_number,
    sqrt,
    try_divide,
    when,
)

from clickmart.functions.ratios import fraction, money_sum, percent
from clickmart.functions.utc import DAY
from clickmart.operators.joins import null_safe_join
from clickmart.operators.marts import Marts
from clickmart.operators.windows import exact_median
from clickmart.reports.customers import performance_by, with_session_totals
from clickmart.sources.scratch import materialize


def country_performance(marts: Marts, per_customer: bool = False) -> DataFrame:
    """Return the `performance_by` report per country, sorted by revenue descending."""
    report = performance_by(
        marts.dim_customers,
        marts.fact_sessions,
        "main_country",
        per_customer=per_customer,
    )
    return report.orderBy(
        desc_nulls_last("total_revenue"), asc_nulls_last("main_country")
    )


def revenue_by_country(marts: Marts) -> DataFrame:
    """Rank countries by revenue, with their share and cumulative share of the total."""
    countries = (
        with_session_totals(marts.dim_customers, marts.fact_sessions)
        .groupBy("main_country")
        .agg(money_sum("total_revenue").alias("total_revenue"))
    )
    rank_window = Window.orderBy(desc("total_revenue"), asc_nulls_last("main_country"))
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    revenue = F.sum("total_revenue")
    return countries.select(
        "main_country",
        row_number().over(rank_window).alias("revenue_rank"),
        "total_revenue",
        percent("total_revenue", revenue.over(full_window)).alias("share_pct"),
        percent(revenue.over(rank_window), revenue.over(full_window)).alias(
            "cumulative_share_pct"
        ),
    )


def market_flags(
    marts: Marts,
    min_sessions: int = 10,
    min_ltv: float = 9.5,
    niche_share: Decimal = Decimal("0.01"),
) -> DataFrame:
    """Flag countries in `country_performance` for review.

    `zero_conversion`: at least `min_sessions` sessions and no purchases. `high_value_niche`: an
    average lifetime value of at least `min_ltv` with less than `niche_share` of all sessions.
    """
    countries = performance_by(marts.dim_customers, marts.fact_sessions, "main_country")
    sessions = col("total_sessions")
    is_niche = sessions < F.sum(sessions).over(Window.partitionBy()) * lit(niche_share)
    return countries.fillna(0, ["purchases"]).select(
        "main_country",
        "total_sessions",
        "purchases",
        "avg_ltv",
        ((sessions >= min_sessions) & (col("purchases") == 0)).alias("zero_conversion"),
        ((col("avg_ltv") >= min_ltv) & is_niche).alias("high_value_niche"),
    )


def repeat_purchase_by_country(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute each country's one-time buyer index and median days to a second order.

    Orders are deduplicated by customer and purchase time, so a purchase tracked twice counts once.
    """
    orders = (
        events.filter(col("event_name") == "purchase")
        .selectExpr("user_pseudo_id AS customer_id", "unix_micros(event_time) AS at")
        .dropna()
        .distinct()
    )
    # Spark also applies this limit before the shuffle, so no task receives all of a bot's orders.
    order_no = row_number().over(Window.partitionBy("customer_id").orderBy("at"))
    first_two_orders = orders.withColumn("order_no", order_no).filter(
        col("order_no") <= 2
    )
    intervals = first_two_orders.groupBy("customer_id").agg(
        when(count("*") == 2, F.max("at") - F.min("at")).alias("wait")
    )
    buyers = materialize(
        intervals.join(customers, "customer_id").select("main_country", "wait")
    )

    countries = buyers.groupBy("main_country").agg(
        count("*").alias("buyers"), count_if(isnull("wait")).alias("one_time_buyers")
    )
    medians = exact_median(buyers, ["main_country"], "wait")
    window = Window.partitionBy()
    overall_share = fraction(
        F.sum("one_time_buyers").over(window), F.sum("buyers").over(window)
    )
    return null_safe_join(countries, medians, ["main_country"], "left").select(
        *countries.columns,
        fraction(fraction("one_time_buyers", "buyers"), overall_share).alias(
            "one_time_index"
        ),
        (col("median") / DAY).alias("median_days_to_second"),
    )


def market_funnel_gaps(marts: Marts) -> DataFrame:
    """Compare actual and expected session counts per country and funnel step.

    The expected rate is the step's conversion rate over all eligible sessions with the same channel
    and device. Every session is eligible for an item view, item views for checkout, and checkouts
    for purchase. Add-to-cart is excluded because its tracking is unreliable. A strongly negative
    `z_score` marks the step at which a market needs an audit.
    """
    strata = ["traffic_sk", "device_category", "step"]
    count_cols = ["eligible", "reached"]
    sums = [F.sum(name).alias(name) for name in count_cols]
    steps = marts.fact_sessions.filter(isnotnull("session_id")).selectExpr(
        "*",
        """stack(3, 'view_item', 1, is_view_item,
            'begin_checkout', is_view_item, is_begin_checkout,
            'purchase', is_begin_checkout, is_purchase) AS (step, eligible, reached)""",
    )
    per_customer = (
        steps.filter("eligible = 1").groupBy("customer_id", *strata).agg(*sums)
    )
    with_country = per_customer.join(marts.dim_customers, "customer_id")
    per_country = with_country.groupBy("main_country", *strata).agg(*sums)
    # Each window partition has one row per country.
    reached, eligible = (
        F.sum(name).over(Window.partitionBy(strata)) for name in reversed(count_cols)
    )
    expected = col("eligible") * col("chance")
    stddev = sqrt(F.sum(expected * (1 - col("chance"))))
    return (
        per_country.withColumn("chance", reached / eligible)
        .groupBy("main_country", "step")
        .agg(
            F.sum("eligible").alias("eligible_sessions"),
            F.sum("reached").alias("reached_sessions"),
            F.sum(expected).alias("expected_sessions"),
            try_divide(F.sum("reached") - F.sum(expected), stddev).alias("z_score"),
        )
    )
