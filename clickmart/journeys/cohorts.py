"""Cohort retention and lifetime value (LTV) band migration.

Events are pre-aggregated to one row per user and week or month, so per-user windows and arrays are
bounded by the number of periods, even for high-volume bots.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    datediff,
    explode,
    first,
    isnull,
    lag,
    lead,
    trunc,
    when,
)

from clickmart.functions.ratios import fraction, money_sum
from clickmart.functions.utc import utc_day
from clickmart.journeys.visits import user_events
from clickmart.operators.bands import with_ltv_band
from clickmart.schemas import MONEY


def _revenue_per_period(events: DataFrame, unit: str) -> DataFrame:
    """Sum each user's `revenue` per UTC week or month in which they have an event."""
    period = trunc(utc_day("event_time"), unit).alias("period")
    return (
        user_events(events, period, "purchase_revenue")
        .groupBy("customer_id", "period")
        .agg(money_sum("purchase_revenue").alias("revenue"))
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute retention and cumulative revenue per user by weekly cohort and week offset."""
    user_weeks = _revenue_per_period(events, "week").withColumn(
        "cohort_week", F.min("period").over(Window.partitionBy("customer_id"))
    )
    week_no = (datediff("period", "cohort_week") / 7).cast("int").alias("week_no")
    cohort_totals = user_weeks.groupBy("cohort_week", week_no).agg(
        count("*").alias("active_users"), money_sum("revenue").alias("revenue")
    )
    cohort_window = Window.partitionBy("cohort_week").orderBy("week_no")
    cohort_users = first("active_users").over(cohort_window)
    return cohort_totals.select(
        "cohort_week",
        "week_no",
        cohort_users.alias("cohort_users"),
        "active_users",
        fraction("active_users", cohort_users).alias("retention"),
        "revenue",
        fraction(F.sum("revenue").over(cohort_window), cohort_users).alias(
            "value_per_user"
        ),
    )


def ltv_band_migration(events: DataFrame) -> DataFrame:
    """Count customers per month by previous LTV band (or 'New') and current LTV band."""
    active_months = _revenue_per_period(events, "month")
    all_months = active_months.agg(collect_set("period")).scalar()
    period_window = Window.partitionBy("customer_id").orderBy("period")
    intervals = active_months.withColumns(
        {
            "lifetime_value": F.sum("revenue").over(period_window).cast(MONEY),
            "next_active": lead("period").over(period_window),
            "months": all_months,
        }
    )
    # Forward-fill LTV until the user's next active month, so inactive users still get a band.
    covered_months = F.filter(
        "months",
        lambda month: (month >= col("period"))
        & (isnull("next_active") | (month < col("next_active"))),
    )
    month_revenue = when(col("month_start") == col("period"), col("revenue"))
    monthly_ltv = intervals.withColumn("month_start", explode(covered_months)).select(
        "customer_id", "month_start", "lifetime_value", month_revenue.alias("revenue")
    )
    month_window = Window.partitionBy("customer_id").orderBy("month_start")
    return (
        with_ltv_band(monthly_ltv, within=["month_start"])
        .withColumn(
            "from_segment", lag("ltv_segment", default="New").over(month_window)
        )
        .groupBy("month_start", "from_segment", col("ltv_segment").alias("to_segment"))
        .agg(count("*").alias("customers"), money_sum("revenue").alias("revenue"))
    )
