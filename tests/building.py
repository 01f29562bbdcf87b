"""Builders for small, handwritten event tables. All users and orders are synthetic."""

from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickmart.schemas import RAW_EVENTS

START = datetime(2024, 1, 1, 10, tzinfo=UTC)


def at(offset_minutes: float) -> datetime:
    """Return the timestamp `offset_minutes` after `START`."""
    return START + timedelta(minutes=offset_minutes)


def make_event(
    offset_minutes, name="view_item", user="u1", session=1, revenue=None, **extra_fields
) -> dict:
    """Build a raw event `offset_minutes` after `START`, with a matching `event_date`."""
    event_time = None if offset_minutes is None else at(offset_minutes)
    return {
        "event_date": int((event_time or START).strftime("%Y%m%d")),
        "event_time": event_time,
        "event_name": name,
        "user_pseudo_id": user,
        "session_id": session,
        "purchase_revenue": None if revenue is None else Decimal(revenue),
        **extra_fields,
    }


def table(
    spark: SparkSession, rows: list, schema: StructType | str = RAW_EVENTS
) -> DataFrame:
    """Create a DataFrame from dicts or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _make_attributes(device, country, source, medium) -> dict:
    return {
        "device_category": device,
        "country": country,
        "traffic_source": source,
        "traffic_medium": medium,
    }


_SEARCH_ATTRIBUTES = _make_attributes("desktop", "Canada", "search", "organic")

SHOP_EVENTS = [
    make_event(0, "session_start", **_SEARCH_ATTRIBUTES),
    make_event(1, "view_item", **_SEARCH_ATTRIBUTES),
    make_event(2, "add_to_cart", **_SEARCH_ATTRIBUTES),
    make_event(3, "begin_checkout", **_SEARCH_ATTRIBUTES),
    make_event(
        10,
        "purchase",
        revenue="30.00",
        **_make_attributes("mobile", "Spain", "(direct)", "(none)")
    ),
    make_event(11, "purchase", revenue="20.50", **_SEARCH_ATTRIBUTES),
    make_event(
        0,
        "session_start",
        "u2",
        2,
        **_make_attributes("(not set)", "(not set)", "<Other>", "<Other>")
    ),
    make_event(
        4,
        "begin_checkout",
        "u2",
        2,
        **_make_attributes(None, None, "(data deleted)", "(data deleted)")
    ),
    make_event(
        5,
        "session_start",
        "u3",
        3,
        **_make_attributes("tablet", "India", "search", "cpc")
    ),
    make_event(
        6,
        "purchase",
        "u4",
        3,
        "100.00",
        **_make_attributes("tablet", "India", "search", "cpc")
    ),
    make_event(
        7,
        "view_item",
        "u5",
        None,
        **_make_attributes("mobile", "Japan", None, "referral")
    ),
    make_event(
        8,
        "view_item",
        "u5",
        5,
        "5.00",
        **_make_attributes("mobile", "Japan", "search", "organic")
    ),
    make_event(
        9,
        "purchase",
        "u6",
        6,
        "-7.00",
        **_make_attributes("mobile", "Peru", "search", "organic")
    ),
]
"""Covers a complete funnel, placeholder values, a session ID shared by two users, a null session
ID, revenue on a non-purchase event and a refund."""
