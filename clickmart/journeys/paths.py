"""Path analysis: ordered funnels, step transitions and cart lookback."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_size,
    avg,
    coalesce,
    col,
    count_if,
    element_at,
    get,
    inline,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
    timestamp_micros,
    when,
)

from clickmart.functions.ratios import fraction
from clickmart.functions.utc import SECOND
from clickmart.journeys.visits import VISIT_KEYS, visit_events
from clickmart.operators.extract import filter_funnel_events
from clickmart.operators.joins import lookup_join, union_by_name
from clickmart.operators.windows import SlicedWindow, max_before
from clickmart.schemas import FUNNEL_STAGES
from clickmart.sources.scratch import materialize

ENTRY, EXIT = "(entry)", "(exit)"


def _funnel_steps(events: DataFrame, stages: Sequence[str]) -> DataFrame:
    """Return the funnel events of all visits with a 1-based `stage_no`."""
    stage_no = array_position(lit(list(stages)), col("event_name")).cast("int")
    return visit_events(
        filter_funnel_events(events, stages), stage_no.alias("stage_no")
    )


def ordered_funnel(
    events: DataFrame, stages: Sequence[str] = FUNNEL_STAGES
) -> DataFrame:
    """Count visits reaching each stage in order and in any order, with mean time between stages.

    A visit reaches a stage at its first matching event at or after reaching the previous stage. In
    most visits the stages' first events are already in order, so one aggregation is enough. Only
    out-of-order visits need event-level matching.
    """
    steps = _funnel_steps(events, stages)
    stage_numbers = range(1, len(stages) + 1)
    first_times = [F.min(when(col("stage_no") == n, col("at"))) for n in stage_numbers]
    visits = materialize(
        steps.groupBy(*VISIT_KEYS).agg(array(*first_times).alias("firsts"))
    )
    is_ordered = array_compact("firsts") == sort_array(array_compact("firsts"))
    out_of_order = lookup_join(
        steps, visits.filter(~is_ordered).select(*VISIT_KEYS), VISIT_KEYS, "left_semi"
    )

    stage_no = col("stage_no")
    all_stages = events.sparkSession.range(1, stage_numbers.stop).selectExpr(
        "int(id) AS stage_no"
    )
    first_event_stages = _stages_from_first_events(
        visits.withColumn("in_turn", is_ordered)
    )
    matched_stages = _match_stages_in_order(
        materialize(out_of_order.distinct()), stage_numbers
    )
    return (
        union_by_name([all_stages, first_event_stages, matched_stages])
        .groupBy(stage_no, element_at(lit(list(stages)), stage_no).alias("stage"))
        .agg(
            count_if("reached").alias("visits_in_order"),
            F.count("first").alias("visits_any_order"),
            (avg("wait") / SECOND).alias("avg_seconds"),
        )
        .orderBy(stage_no)
    )


def _stages_from_first_events(visits: DataFrame) -> DataFrame:
    """Return one row per visit and observed stage.

    A stage is `reached` if the visit is in order (`in_turn`) and no earlier stage is missing.
    """
    stage_no = col("index") + 1
    has_prior_stages = (
        array_size(array_compact(F.slice("firsts", 1, stage_no))) == stage_no
    )
    elapsed = col("first") - get("firsts", col("index") - 1)
    return (
        visits.select("firsts", "in_turn", posexplode("firsts").alias("index", "first"))
        .filter(isnotnull("first"))
        .withColumn("reached", col("in_turn") & has_prior_stages)
        .withColumns({"stage_no": stage_no, "wait": when(col("reached"), elapsed)})
        .select("stage_no", "first", "reached", "wait")
    )


def _match_stages_in_order(steps: DataFrame, stage_numbers: Sequence[int]) -> DataFrame:
    """Return one row per visit and `reached` stage, with the `wait` since the previous stage.

    Each stage takes one join and one min aggregation, so an oversized session is never sorted or
    collected into an array.
    """
    reached = []
    for stage_no in stage_numbers:
        candidates = steps.filter(col("stage_no") == stage_no)
        if reached:
            prev_stage = reached[-1].select(*VISIT_KEYS, col("at").alias("since"))
            candidates = lookup_join(candidates, prev_stage, VISIT_KEYS).filter(
                "at >= since"
            )
        else:
            candidates = candidates.withColumn("since", lit(None).cast("long"))
        first_matches = candidates.groupBy(*VISIT_KEYS, "stage_no").agg(
            F.min("at").alias("at"), F.min(col("at") - col("since")).alias("wait")
        )
        reached.append(materialize(first_matches))
    return union_by_name(reached).select("stage_no", lit(True).alias("reached"), "wait")


def funnel_transitions(
    events: DataFrame, stages: Sequence[str] = FUNNEL_STAGES
) -> DataFrame:
    """Count transitions between consecutive steps of a visit, from '(entry)' to '(exit)'.

    Timestamp ties are broken by funnel order, and duplicate events count as separate steps.
    """
    steps = _funnel_steps(events, stages)
    with_previous = SlicedWindow(steps, VISIT_KEYS, ["at", "stage_no"]).running(
        steps.groupBy(*steps.columns).count(),
        previous=max_before(struct("at", "stage_no")),
    )
    step_names = lit([ENTRY, *stages])
    prev_step = get(step_names, coalesce("previous.stage_no", lit(0))).alias("previous")
    pairs = with_previous.groupBy(
        prev_step, get(step_names, "stage_no").alias("step")
    ).agg(F.count("*").alias("arrivals"), F.sum(col("count") - 1).alias("repeats"))
    prev_step = col("previous")
    step = col("step")
    arrivals = col("arrivals")
    # Exits from a stage are its incoming transitions minus its onward transitions.
    transitions = count_transitions(
        pairs,
        (prev_step, step, arrivals),
        (step, step, col("repeats")),
        (step, lit(EXIT), arrivals),
        (prev_step, lit(EXIT), when(prev_step != ENTRY, -arrivals)),
    )
    total_outgoing = F.sum("transitions").over(Window.partitionBy("from_step"))
    return transitions.withColumn("share", fraction("transitions", total_outgoing))


def count_transitions(
    df: DataFrame, *edges: tuple[Column, Column, Column]
) -> DataFrame:
    """Sum (from, to, signed count) edges over all rows, keeping those with a positive total."""
    edge_structs = [
        struct(
            source.alias("from_step"),
            target.alias("to_step"),
            count.alias("transitions"),
        )
        for source, target, count in edges
    ]
    return (
        df.select(inline(array(*edge_structs)))
        .groupBy("from_step", "to_step")
        .agg(F.sum("transitions").alias("transitions"))
        .filter(col("transitions") > 0)
    )


def checkout_cart_lookback(events: DataFrame) -> DataFrame:
    """Return visits with a checkout but no cart event, with the user's latest prior cart event.

    This is an as-of join, implemented as one ordered pass over the union of carts and checkouts.
    """
    steps = visit_events(
        filter_funnel_events(events, ["add_to_cart", "begin_checkout"]),
        (col("event_name") == "add_to_cart").alias("is_cart"),
    )
    visits = steps.groupBy(*VISIT_KEYS).agg(
        F.min("at").alias("at"), F.max("is_cart").alias("is_cart")
    )
    carts = steps.filter("is_cart").groupBy("customer_id", "at", "is_cart")
    carts = carts.agg(F.min("session_id").alias("session_id"))
    timeline = materialize(visits.filter("NOT is_cart").unionByName(carts))
    # Checkouts sort first on timestamp ties, so only a strictly earlier cart can match.
    window = SlicedWindow(timeline, ["customer_id"], ["at", "is_cart", "session_id"])
    cart = when(col("is_cart"), struct("at", "session_id"))
    checkouts = window.running(timeline, cart=max_before(cart)).filter("NOT is_cart")
    return checkouts.select(
        *VISIT_KEYS,
        timestamp_micros("at").alias("checkout_time"),
        timestamp_micros("cart.at").alias("cart_time"),
        col("cart.session_id").alias("cart_session_id"),
    )
