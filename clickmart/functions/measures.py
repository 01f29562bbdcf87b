"""Funnel measures shared by all reports.

The totals are additive, so a report pre-aggregates sessions to a few rows per join key with
`session_totals`, joins those, and rolls them up with `summed_totals`. This avoids join skew.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from clickmart.functions.ratios import count_sum, percent
from clickmart.schemas import MONEY

STAGE_TOTALS = {
    "view_item": "is_view_item",
    "add_to_cart": "is_add_to_cart",
    "begin_checkout": "is_begin_checkout",
    "purchases": "is_purchase",
}


def session_totals() -> list[Column]:
    """Return aggregates over session rows. The null-id row is summed but not counted."""
    return [
        count("session_id").alias("total_sessions"),
        *[F.sum(flag).alias(name) for name, flag in STAGE_TOTALS.items()],
        F.sum("session_revenue").cast(MONEY).alias("total_revenue"),
    ]


def summed_totals() -> list[Column]:
    """Return aggregates that roll up the output of `session_totals`."""
    return [
        count_sum("total_sessions").alias("total_sessions"),
        *[F.sum(name).alias(name) for name in STAGE_TOTALS],
        F.sum("total_revenue").cast(MONEY).alias("total_revenue"),
    ]


def funnel_measures() -> list[Column | str]:
    """Return the totals and the conversion rate in report column order."""
    conversion_rate = percent("purchases", "total_sessions").alias(
        "conversion_rate_pct"
    )
    return ["total_sessions", *STAGE_TOTALS, conversion_rate, "total_revenue"]
