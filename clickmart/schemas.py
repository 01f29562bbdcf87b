"""Event log constants and the schemas of all stored tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The purchase funnel stages in order, and the device categories that the tracker reports.
FUNNEL_STAGES = (
    "session_start",
    "view_item",
    "add_to_cart",
    "begin_checkout",
    "purchase",
)
DEVICES = ("desktop", "mobile", "tablet")

STAGE_FLAGS = tuple(f"is_{stage}" for stage in FUNNEL_STAGES)
CHANNEL = ("traffic_source", "traffic_medium")

AMOUNT = DecimalType(18, 2)
"""Data type for the monetary amount of a single event."""

MONEY = DecimalType(28, 2)
"""Data type for sums of monetary amounts."""


def make_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of `schema` with `fields` appended."""
    return StructType([*schema, *make_struct(**fields)])


RAW_EVENTS = make_struct(
    event_date=IntegerType(),
    event_time=TimestampType(),
    event_name=StringType(),
    user_pseudo_id=StringType(),
    session_id=LongType(),
    device_category=StringType(),
    operating_system=StringType(),
    country=StringType(),
    city=StringType(),
    traffic_source=StringType(),
    traffic_medium=StringType(),
    purchase_revenue=AMOUNT,
    total_item_quantity=IntegerType(),
)
EVENT_COLUMNS = tuple(RAW_EVENTS.names)

# Maximum length, in code points, of each string column in the raw table.
TEXT_LIMITS = {
    "event_name": 50,
    "user_pseudo_id": 100,
    "device_category": 50,
    "operating_system": 50,
    "country": 100,
    "city": 100,
    "traffic_source": 100,
    "traffic_medium": 100,
}

LOADED_EVENTS = StructType([StructField("load_no", IntegerType()), *RAW_EVENTS])

_PARAM_VALUE = make_struct(
    string_value=StringType(), int_value=LongType(), double_value=DoubleType()
)

EVENT_EXPORT = make_struct(
    event_date=StringType(),
    event_timestamp=LongType(),
    event_name=StringType(),
    user_pseudo_id=StringType(),
    event_params=ArrayType(make_struct(key=StringType(), value=_PARAM_VALUE)),
    device=make_struct(category=StringType(), operating_system=StringType()),
    geo=make_struct(country=StringType(), city=StringType()),
    traffic_source=make_struct(source=StringType(), medium=StringType()),
    ecommerce=make_struct(
        purchase_revenue=DoubleType(), total_item_quantity=LongType()
    ),
)

EXTRACT_LINES = make_struct(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)

ORDERS = make_struct(
    order_id=LongType(),
    customer_id=StringType(),
    order_time=TimestampType(),
    order_amount=AMOUNT,
)

SESSIONS = make_struct(
    session_id=LongType(),
    customer_id=StringType(),
    traffic_sk=StringType(),
    device_category=StringType(),
    **dict.fromkeys(STAGE_FLAGS, IntegerType()),
    session_revenue=MONEY,
)

CUSTOMERS = make_struct(
    customer_id=StringType(),
    main_country=StringType(),
    lifetime_value=MONEY,
    total_orders=LongType(),
)

TRAFFIC = make_struct(
    traffic_sk=StringType(), traffic_source=StringType(), traffic_medium=StringType()
)
