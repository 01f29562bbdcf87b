"""Purchase funnel reports. Stages are counted independently, so a later stage may be larger."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
    unix_date,
    when,
)

from clickmart.functions.measures import STAGE_TOTALS, funnel_measures, session_totals
from clickmart.functions.ratios import money_sum, percent, rounded_ratio
from clickmart.operators.marts import (
    Marts,
    build_dated_sessions,
    merge_sessions,
    session_parts,
)
from clickmart.reports.estimates import find_heavy_users
from clickmart.schemas import FUNNEL_STAGES, STAGE_FLAGS

_STAGE_COUNTS = (
    "sessions",
    "viewed_item",
    "added_to_cart",
    "began_checkout",
    "purchased",
)


def dataset_overview(staged: DataFrame) -> DataFrame:
    """Return one row with the event count, distinct sessions and users, revenue and date range."""
    return staged.agg(
        count("*").alias("event_count"),
        count_distinct("session_id").alias("session_count"),
        count_distinct("user_pseudo_id").alias("user_count"),
        money_sum("purchase_revenue").alias("total_revenue"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )


def funnel_counts(marts: Marts) -> DataFrame:
    """Return one row with the number of session ids that reach each stage."""
    sessions_with_id = marts.fact_sessions.filter(isnotnull("session_id"))
    stage_counts = [count_if(col(flag) == 1) for flag in STAGE_FLAGS]
    return sessions_with_id.agg(*stage_counts).toDF(*_STAGE_COUNTS)


def funnel_stages(marts: Marts) -> DataFrame:
    """Return each stage's sessions, share of session starts and drop-off from the prior stage."""
    counts = [col(name) for name in _STAGE_COUNTS]
    steps = zip(FUNNEL_STAGES, counts, [lit(None), *counts])
    stage_structs = [
        struct(
            lit(stage_no).alias("stage_no"),
            lit(stage).alias("stage"),
            sessions.alias("sessions"),
            percent(sessions, counts[0]).alias("share_of_starts_pct"),
            percent(prev_sessions - sessions, prev_sessions).alias("drop_off_pct"),
        )
        for stage_no, (stage, sessions, prev_sessions) in enumerate(steps, start=1)
    ]
    return funnel_counts(marts).select(inline(array(*stage_structs)))


def funnel_summary(marts: Marts) -> DataFrame:
    """Return one row with stage totals, per-step and overall conversion rates, and revenue."""
    session_starts = F.sum("is_session_start").alias("session_starts")
    return marts.fact_sessions.agg(session_starts, *session_totals()).select(
        "total_sessions",
        "session_starts",
        *STAGE_TOTALS,
        percent("view_item", "total_sessions").alias("view_rate_pct"),
        percent("add_to_cart", "view_item").alias("add_to_cart_rate_pct"),
        percent("begin_checkout", "add_to_cart").alias("checkout_rate_pct"),
        percent("purchases", "begin_checkout").alias("purchase_rate_pct"),
        percent("purchases", "total_sessions").alias("overall_conversion_pct"),
        "total_revenue",
    )


def kpi_summary(marts: Marts) -> DataFrame:
    """Return the headline KPIs. An order here is a purchasing session, not a purchase event."""
    return marts.fact_sessions.agg(*session_totals()).select(
        "total_revenue",
        "total_sessions",
        "purchases",
        percent("purchases", "total_sessions").alias("conversion_rate_pct"),
        rounded_ratio("total_revenue", "purchases").alias("avg_order_value"),
        rounded_ratio("total_revenue", "total_sessions").alias("revenue_per_session"),
    )


def checkout_without_cart(marts: Marts) -> DataFrame:
    """Count checkout sessions with no add-to-cart, the reason checkouts can outnumber carts."""
    skipped_cart = (col("is_begin_checkout") == 1) & (col("is_add_to_cart") == 0)
    return marts.fact_sessions.agg(
        count_if(skipped_cart).alias("sessions_checkout_no_cart")
    )


def daily_funnel_trend(staged: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Compute funnel measures by UTC session start date, with a trailing conversion rate."""
    daily_totals = (
        build_dated_sessions(staged).groupBy("session_day").agg(*session_totals())
    )
    # The aggregate has one row per calendar day, so the window needs no partitioning.
    window = Window.orderBy(unix_date("session_day")).rangeBetween(1 - trailing_days, 0)
    rate = percent(
        F.sum("purchases").over(window), F.sum("total_sessions").over(window)
    )
    return daily_totals.select(
        "session_day",
        *funnel_measures(),
        rate.alias(f"conversion_{trailing_days}d_pct"),
    )


def robot_impact(staged: DataFrame, one_in: int = 100) -> DataFrame:
    """Compute funnel measures for the visitor groups 'robots', 'others' and 'all'.

    A bot is a user with at least 1/`one_in` of the events, so there are at most `one_in` bots.
    Each group's sessions are built from its own events, so 'others' is the funnel with bot traffic
    excluded. A session id shared by bots and other users counts in both groups, and once in 'all'.
    """
    bots = find_heavy_users(staged, one_in).selectExpr(
        "customer_id AS user_pseudo_id", "events"
    )
    groups = array(lit("all"), when(isnotnull("events"), "robots").otherwise("others"))
    flagged_events = staged.join(broadcast(bots), "user_pseudo_id", "left")
    partials = session_parts(flagged_events, explode(groups).alias("visitors"))
    sessions = merge_sessions(partials, key=("visitors", "session_id"))
    totals = sessions.groupBy("visitors").agg(*session_totals())
    return totals.select("visitors", *funnel_measures())
