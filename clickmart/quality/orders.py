"""Reconcile tracked purchases against the shop's order system."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from clickmart.functions.ratios import count_sum, money_sum
from clickmart.functions.utc import MINUTE
from clickmart.operators.joins import union_by_name
from clickmart.operators.windows import SlicedWindow, max_before, min_after, sum_before
from clickmart.schemas import MONEY
from clickmart.sources.scratch import TempTables, materialize


def reconcile_orders(
    events: DataFrame, orders: DataFrame, tolerance_minutes: int = 30
) -> DataFrame:
    """Return one row per order and per unmatched purchase, each with a `finding`.

    `orders` has a unique `order_id`, `customer_id`, `order_time` and `order_amount`. Events have
    no order id, so a user's purchases and orders are matched within the time tolerance: first by
    equal amount, then regardless of amount. Any remaining purchase, along with its exact
    duplicates, counts as a duplicate of the nearest order with the same amount. The findings are:

    - 'missing': the order was never tracked.
    - 'doubled': it was tracked more than once.
    - 'misvalued': it was tracked once, with a different amount.
    - 'matched': it was tracked once, with the correct amount.
    - 'unmatched': a purchase has no matching order, or no user or timestamp to match on.

    `difference` is tracked minus ordered amount, and sums to the total gap between the systems.
    """
    purchases = (
        events.filter(col("event_name") == "purchase")
        .withColumnRenamed("user_pseudo_id", "customer_id")
        .withColumn("amount", col("purchase_revenue"))
        .groupBy("customer_id", unix_micros("event_time").alias("at"), "amount")
        .agg(
            count("*").alias("tracked_events"),
            money_sum("purchase_revenue").alias("tracked"),
        )
    )
    order_records = orders.selectExpr(
        "customer_id",
        "unix_micros(order_time) AS at",
        "order_amount AS amount",
        "order_id",
    )
    assigned = _assign_orders(
        union_by_name([order_records, purchases]), tolerance_minutes * MINUTE
    )

    is_order = isnull("tracked_events")
    unmatched_at = when(isnull("order_id"), col("at")).alias("unmatched_at")
    totals = assigned.groupBy("order_id", "customer_id", unmatched_at).agg(
        timestamp_micros(F.max(when(is_order, col("at")))).alias("order_time"),
        F.max(when(is_order, col("amount"))).cast(MONEY).alias("order_amount"),
        timestamp_micros(F.min(when(~is_order, col("at")))).alias("tracked_time"),
        count_sum("tracked_events").alias("tracked_events"),
        money_sum("tracked").alias("tracked_revenue"),
    )
    difference = (col("tracked_revenue") - coalesce("order_amount", lit(0))).cast(MONEY)
    finding = (
        when(isnull("order_id"), "unmatched")
        .when(col("tracked_events") == 0, "missing")
        .when(col("tracked_events") > 1, "doubled")
        .when(difference != 0, "misvalued")
        .otherwise("matched")
    )
    return totals.drop("unmatched_at").withColumns(
        {"difference": difference, "finding": finding}
    )


def _assign_orders(timeline: DataFrame, tolerance_micros: int) -> DataFrame:
    """Fill in the `order_id` of each purchase that matches an order."""
    with TempTables(timeline.sparkSession) as temp_tables:
        timeline = temp_tables.store(
            timeline.withColumn("is_purchase", isnotnull("tracked_events"))
        )
        has_match_keys = isnotnull("customer_id") & isnotnull("at")
        unmatched, matched_dfs = timeline.filter(has_match_keys), []
        for keys in (["customer_id", "amount"], ["customer_id"]):
            match_results = _match_one_to_one(
                unmatched, keys, tolerance_micros, temp_tables
            )
            unmatched = match_results.filter("NOT paired").select(timeline.columns)
            matched_dfs.append(match_results.filter("paired").select(timeline.columns))
        assigned = _assign_nearest_order(
            union_by_name([*matched_dfs, unmatched]), tolerance_micros
        )
        return materialize(
            assigned.select(timeline.columns).union(timeline.filter(~has_match_keys))
        )


def _match_one_to_one(
    df: DataFrame, keys: list[str], tolerance_micros: int, temp_tables: TempTables
) -> DataFrame:
    """Match orders and purchases one-to-one within `keys`, and flag both as `paired`.

    Uses bracket matching: an order opens a bracket and a purchase closes it, so matching rows are
    adjacent at the same depth however many orders are open. A purchase matches the preceding
    order, falling back to an unmatched order after it.
    """
    timestamp = col("at")
    is_purchase = col("is_purchase")
    sort_cols = ["at", "is_purchase", "order_id", "amount"]
    with_open_count = SlicedWindow(df, keys, sort_cols).running(
        df, depth=sum_before(when(is_purchase, -1).otherwise(1))
    )
    with_depth = temp_tables.store(
        with_open_count.withColumn("depth", col("depth") - is_purchase.cast("int"))
    )
    window = SlicedWindow(with_depth, [*keys, "depth"], sort_cols)

    row_struct = struct(*sort_cols)
    with_neighbours = window.running(
        window.sliced(with_depth),
        before=max_before(row_struct),
        after=min_after(row_struct),
    )
    previous_gap = timestamp - col("before.at")
    next_gap = col("after.at") - timestamp
    is_in_order_match = coalesce(
        when(is_purchase, previous_gap).otherwise(next_gap) <= tolerance_micros,
        lit(False),
    )

    row_struct = struct(*sort_cols, "in_turn")
    with_neighbours = window.running(
        with_neighbours.withColumn("in_turn", is_in_order_match),
        earlier=max_before(row_struct),
        later=min_after(row_struct),
    )
    fallback_gap = when(is_purchase & ~col("later.in_turn"), next_gap).when(
        ~is_purchase & ~col("earlier.in_turn"), previous_gap
    )
    is_fallback_match = coalesce(fallback_gap <= tolerance_micros, lit(False))
    matched_order = when(col("in_turn"), col("before")).when(
        is_fallback_match, col("after")
    )
    match_columns = {
        "order_id": coalesce("order_id", matched_order["order_id"]),
        "paired": col("in_turn") | is_fallback_match,
    }
    return temp_tables.store(
        with_neighbours.withColumns(match_columns).select(*df.columns, "paired")
    )


def _assign_nearest_order(df: DataFrame, tolerance_micros: int) -> DataFrame:
    """Assign unmatched purchases to the nearest same-amount order; ties go to the earlier one."""
    timestamp = col("at")
    order_struct = when(~col("is_purchase"), struct("at", "order_id"))
    with_neighbours = SlicedWindow(
        df, ["customer_id", "amount"], [timestamp, "is_purchase", "order_id"]
    ).running(df, earlier=max_before(order_struct), later=min_after(order_struct))
    previous_gap = timestamp - col("earlier.at")
    next_gap = col("later.at") - timestamp
    min_gap = least(previous_gap, next_gap)
    nearest_order_id = when(previous_gap == min_gap, col("earlier.order_id")).otherwise(
        col("later.order_id")
    )
    matched_order_id = when(min_gap <= tolerance_micros, nearest_order_id)
    return with_neighbours.withColumn(
        "order_id", coalesce("order_id", matched_order_id)
    )
