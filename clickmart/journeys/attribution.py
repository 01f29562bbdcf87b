"""Attribution of revenue and conversions to marketing channels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    struct,
    substr,
    when,
)

from clickmart.functions.keys import earliest
from clickmart.functions.ratios import fraction, money_sum
from clickmart.journeys.markov import FAILURE, START, SUCCESS, removal_effects
from clickmart.journeys.paths import count_transitions
from clickmart.journeys.visits import VISIT_KEYS, visit_events
from clickmart.operators.joins import union_by_name
from clickmart.operators.marts import stage_flag
from clickmart.operators.windows import SlicedWindow, max_before, sum_after, sum_before
from clickmart.schemas import CHANNEL
from clickmart.sources.scratch import materialize

# Prefix every medium so its name cannot collide with the start state or a terminal state.
_MEDIUM_PREFIX = "medium:"


def revenue_attribution(staged: DataFrame) -> DataFrame:
    """Compute revenue per channel under first-touch, last-touch and linear attribution.

    A purchase's touchpoints are all visits its user started at or before it. Two window passes over
    the user's timeline avoid joining purchases to visits: a forward pass counts the touchpoints,
    and a backward pass gives each visit the sum of its shares of all later purchases.
    """
    events = visit_events(staged, *CHANNEL, "event_name", "purchase_revenue")
    visits = events.groupBy(*VISIT_KEYS).agg(earliest("at", *CHANNEL).alias("first"))
    visits = visits.select(
        *VISIT_KEYS,
        "first.at",
        lit(False).alias("is_purchase"),
        struct(*[f"first.{name}" for name in CHANNEL]).alias("channel"),
    )
    purchases = (
        events.filter(col("event_name") == "purchase")
        .groupBy("customer_id", "at", lit(True).alias("is_purchase"))
        .agg(money_sum("purchase_revenue").alias("revenue"))
    )
    timeline = materialize(union_by_name([visits, purchases]))
    is_visit = ~col("is_purchase")
    # A purchase sorts after every visit that starts at the same timestamp.
    window = SlicedWindow(
        timeline, ["customer_id"], ["at", "is_purchase", "session_id"]
    )
    with_touches = window.running(
        window.sliced(timeline),
        touches=sum_before(is_visit.cast("int")),
        last_touch=max_before(when(is_visit, struct("at", "session_id", "channel"))),
    )
    attributed = window.running(
        with_touches,
        later_revenue=sum_after("revenue"),
        later_shares=sum_after(fraction("revenue", "touches")),
    )
    first_touch_revenue = when(col("touches") == 0, col("later_revenue"))
    channel = coalesce("channel", "last_touch.channel")
    return attributed.groupBy(*[channel[name].alias(name) for name in CHANNEL]).agg(
        money_sum(first_touch_revenue).alias("first_touch_revenue"),
        money_sum("revenue").alias("last_touch_revenue"),
        F.sum(when(is_visit, col("later_shares"))).alias("linear_revenue"),
    )


def medium_transitions(staged: DataFrame) -> DataFrame:
    """Count Markov chain transitions between the mediums of each user's consecutive visits.

    A path begins at `START` and ends in `SUCCESS` after each visit with a purchase. Any visits
    after a user's last purchase form a path that ends in `FAILURE`.
    """
    events = visit_events(
        staged.filter(isnotnull("traffic_medium")),
        "traffic_medium",
        stage_flag("purchase").alias("bought"),
    )
    visits = events.groupBy(*VISIT_KEYS).agg(
        F.min(struct("at", "traffic_medium")).alias("first"),
        (F.max("bought") == 1).alias("bought"),
    )
    visits = materialize(visits.select(*VISIT_KEYS, "first.*", "bought"))
    with_previous = SlicedWindow(visits, ["customer_id"], ["at", "session_id"]).running(
        visits,
        previous=max_before(struct("at", "session_id", "traffic_medium", "bought")),
    )
    prev_medium = when(~col("previous.bought"), col("previous.traffic_medium"))
    pairs = with_previous.groupBy(
        prev_medium.alias("continued"), "traffic_medium", "bought"
    ).count()

    prev_state = coalesce(concat(lit(_MEDIUM_PREFIX), "continued"), lit(START))
    state = concat(lit(_MEDIUM_PREFIX), "traffic_medium")
    count = col("count")
    # Count every non-converting visit as a failure, then subtract those followed by another visit.
    return count_transitions(
        pairs,
        (prev_state, state, count),
        (state, when(col("bought"), SUCCESS).otherwise(FAILURE), count),
        (prev_state, lit(FAILURE), when(prev_state != START, -count)),
    )


def channel_removal_effect(staged: DataFrame) -> DataFrame:
    """Compute the share of conversions lost without each medium and attribute proportionally."""
    transitions = materialize(medium_transitions(staged))
    conversions = when(col("to_step") == SUCCESS, col("transitions"))
    mediums = (
        transitions.filter(col("from_step") != START)
        .groupBy(col("from_step").alias("state"))
        .agg(
            F.sum("transitions").alias("visits"),
            F.sum(conversions).alias("conversions"),
        )
    )
    # Only one row per medium remains, so an unpartitioned window is safe.
    global_window = Window.partitionBy()
    weight = fraction("removal_effect", F.sum("removal_effect").over(global_window))
    return mediums.join(removal_effects(transitions), "state", "left").select(
        substr("state", lit(len(_MEDIUM_PREFIX) + 1)).alias("traffic_medium"),
        "visits",
        "removal_effect",
        (F.sum("conversions").over(global_window) * weight).alias(
            "credited_conversions"
        ),
    )
