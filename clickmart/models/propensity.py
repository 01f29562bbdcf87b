"""Purchase propensity per visit, predicted from features available when the visit starts."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    lit,
    log1p,
    sqrt,
    when,
)

from clickmart.functions.keys import earliest
from clickmart.functions.utc import MINUTE, midnight_micros, period_index
from clickmart.journeys.visits import VISIT_KEYS, visit_events
from clickmart.models.logistic import with_probability
from clickmart.operators.extract import filter_funnel_events
from clickmart.operators.joins import union_by_name
from clickmart.operators.marts import stage_flag
from clickmart.operators.windows import SlicedWindow, max_before, sum_before
from clickmart.schemas import CHANNEL, FUNNEL_STAGES
from clickmart.sources.scratch import materialize

CONTEXT_COLUMNS = ("device_category", "country", *CHANNEL)
ACTIONS = FUNNEL_STAGES[1:]

HISTORY_STEP = 30 * MINUTE
"""Time bucket for aggregating actions to limit history size. Actions count from the bucket's end."""


def build_visit_profiles(staged_events: DataFrame) -> DataFrame:
    """Return each visit's start time (`at`), initial context and strictly earlier user activity.

    Only `first_purchase` uses data from after the visit starts.
    """
    events = visit_events(
        staged_events, "event_name", *CONTEXT_COLUMNS, lit(False).alias("is_action")
    )
    purchased_at = when(col("event_name") == "purchase", col("at"))
    visits = (
        events.groupBy(*VISIT_KEYS, "is_action")
        .agg(
            earliest("at", *CONTEXT_COLUMNS).alias("first"),
            F.min(purchased_at).alias("first_purchase"),
        )
        .select("*", *[f"first.{name}" for name in ("at", *CONTEXT_COLUMNS)])
        .drop("first")
    )
    bucket_end = (period_index(col("at"), HISTORY_STEP) + 1) * HISTORY_STEP - 1
    actions = (
        filter_funnel_events(events)
        .groupBy("customer_id", bucket_end.alias("at"), lit(True).alias("is_action"))
        .agg(*[F.sum(stage_flag(stage)).alias(stage) for stage in FUNNEL_STAGES])
    )

    def get_action_time(action: str) -> Column:
        return when(col(action) > 0, col("at"))

    timeline = materialize(union_by_name([visits, actions]))
    # Visits sort before actions on timestamp ties, so only strictly earlier actions are included.
    profiles = SlicedWindow(
        timeline, ["customer_id"], ["at", "is_action", "session_id"]
    ).running(
        timeline,
        **{f"past_{stage}": sum_before(stage) for stage in FUNNEL_STAGES},
        last_cart=max_before(get_action_time("add_to_cart")),
        last_purchase=max_before(get_action_time("purchase")),
    )
    return profiles.filter("NOT is_action").drop("is_action", *FUNNEL_STAGES)


def session_purchase_propensity(
    staged_events: DataFrame, cutoff_date: date
) -> DataFrame:
    """Train on events before `cutoff_date` (UTC) and score the visits starting on or after it."""
    cutoff_micros = midnight_micros(cutoff_date)
    visits = materialize(build_visit_profiles(staged_events))
    purchased_before_cutoff = coalesce(
        col("first_purchase") < cutoff_micros, lit(False)
    )
    train_df = visits.filter(col("at") < cutoff_micros).withColumn(
        "label", purchased_before_cutoff.cast("int")
    )

    past_sessions = col("past_session_start")
    last_cart = col("last_cart")
    has_open_cart = coalesce(last_cart > col("last_purchase"), last_cart.isNotNull())
    numeric_features = {
        "returning": greatest(*[f"past_{stage}" for stage in FUNNEL_STAGES]) > 0,
        "open_cart": has_open_cart,
        **{f"log_{stage}": log1p(f"past_{stage}") for stage in FUNNEL_STAGES},
        # Per-visit rates distinguish high-intent shoppers from bots with high counts of every event.
        **{
            f"rate_{action}": sqrt(log1p(col(f"past_{action}") / (past_sessions + 1)))
            for action in ACTIONS
        },
    }
    scoring_df = visits.filter(col("at") >= cutoff_micros)
    return with_probability(
        train_df, scoring_df, "label", numeric_features, CONTEXT_COLUMNS, shrinkage=15
    ).select(
        *VISIT_KEYS,
        isnotnull("first_purchase").cast("int").alias("purchased"),
        col("probability").alias("score"),
    )
