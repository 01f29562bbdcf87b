"""Next-period revenue forecast for existing customers."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, isnotnull, log1p, struct, when

from clickmart.functions.ratios import money_sum
from clickmart.functions.utc import DAY, midnight_micros
from clickmart.journeys.visits import user_events
from clickmart.models.logistic import with_probability
from clickmart.schemas import FUNNEL_STAGES
from clickmart.sources.scratch import materialize


def _snapshot_aggregate(cutoff_date: date, horizon: timedelta) -> Column:
    """Aggregate a user's activity before `cutoff_date` and spend over the following `horizon`."""
    event_micros = col("at")
    cutoff_micros = midnight_micros(cutoff_date)
    before_cutoff = event_micros < cutoff_micros
    in_horizon = ~before_cutoff & (
        event_micros < midnight_micros(cutoff_date + horizon)
    )
    return struct(
        *[
            count_if(before_cutoff & (col("event_name") == name)).alias(name)
            for name in FUNNEL_STAGES
        ],
        ((cutoff_micros - F.max(when(before_cutoff, event_micros))) / DAY).alias(
            "idle_days"
        ),
        money_sum(when(before_cutoff, col("purchase_revenue"))).alias("past_value"),
        money_sum(when(in_horizon, col("purchase_revenue"))).alias("actual_value"),
    )


def customer_value_forecast(
    events: DataFrame, cutoff_date: date, horizon_days: int = 30
) -> DataFrame:
    """Predict revenue for `horizon_days` from `cutoff_date` (UTC) for each user seen before it.

    The model is trained on a snapshot taken one horizon earlier. The prediction is the probability
    of spending times the mean spend of paying users. `actual_value` is included for evaluation.
    """
    horizon = timedelta(days=horizon_days)
    train_snapshot = _snapshot_aggregate(cutoff_date - horizon, horizon)
    current_snapshot = _snapshot_aggregate(cutoff_date, horizon)
    users = materialize(
        user_events(events, "event_name", "purchase_revenue")
        .groupBy("customer_id")
        .agg(train_snapshot.alias("earlier"), current_snapshot.alias("now"))
        .filter(isnotnull("now.idle_days"))
    )
    has_spend = col("actual_value") > 0
    train_df = users.select("earlier.*").filter(isnotnull("idle_days"))
    mean_spend = train_df.filter(has_spend).agg(avg("actual_value")).first()[0] or 0
    scored_df = with_probability(
        train_df.withColumn("label", has_spend.cast("int")),
        users.select("customer_id", "now.*"),
        "label",
        {name: log1p(name) for name in (*FUNNEL_STAGES, "idle_days")},
    )
    return scored_df.select(
        "customer_id",
        "past_value",
        "actual_value",
        (col("probability") * float(mean_spend)).alias("predicted_value"),
    )
