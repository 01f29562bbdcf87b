"""Input tables full of awkward rows. Every value, the corrupt ones too, is made up for the tests.

Values come from small pools and times lie on a coarse grid, so ties, exact copies, shared ids and
gaps of exactly 30 or 60 minutes are common.
"""

import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from clickmart import schemas
from clickmart.functions.keys import NULL_KEY_PART
from clickmart.functions.utc import DAY, MINUTE

NOVEMBER_FIRST = 18567 * DAY

# U+FF5E sorts before the emoji by code point, but after it in UTF-16.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "NULL",
    "(not set)",
    "(Not Set)",
    'a "b", c',
    "\\",
    '"',
    "～",
    "😀",
]
LINE_BREAKS = ["two\nlines", "two\r\nlines"]
EVENT_NAMES = [
    *schemas.FUNNEL_STAGES * 4,
    None,
    "",
    "Purchase",
    "purchase ",
    "page_view",
]
DEVICES = [*schemas.DEVICES * 5, None, "", "(not set)", "Mobile", "smart tv"]
COUNTRIES = [*["Aland", "Borduria", "Costaguana"] * 9, *EDGE_CASE_STRINGS, *LINE_BREAKS]
CHANNELS = [
    *[
        ("search", "organic"),
        ("blog", "referral"),
        ("(direct)", "(none)"),
        ("ads", "cpc"),
    ]
    * 4,
    ("<Other>", "<Other>"),
    ("(data deleted)", "referral"),
    ("a-b", "c"),
    ("a", "b-c"),
    ("mail", None),
    ("mail", NULL_KEY_PART),
    (None, None),
    (None, "start"),
    ("", ""),
    ("NULL", "success"),
    ('say "hi",\n', "failure"),
]
AMOUNTS = [None, "0", "0.01", "-7.50", "19.99", "100", "33.33", "250.05"]

# Valid and invalid field values for each CSV column.
VALID_FIELDS = {
    "event_date": ["20201101", "+7", "-2147483648", "000000000000000000001", ""],
    "event_time": [
        "2020-11-05 08:30:12.25 UTC",
        "2020-02-29 23:59:59",
        "1969-12-31 23:59:59.999999",
        "2020-09-27 03:00:00",
        "",
    ],
    "session_id": ["9223372036854775807", "-5", "12", ""],
    "purchase_revenue": ["1.005", "-1.005", "+3", "9999999999999999.994", "0.004", ""],
    "total_item_quantity": ["2147483647", "0", ""],
}
VALID_STRINGS = [
    *EDGE_CASE_STRINGS[1:],
    '""',
    '"a"',
    ",",
    "😀" * 50,
    " padded ",
    "a\rb",
    "a\nb",
    "#",
]
INVALID_FIELDS = {
    "event_date": ["2020-11-05", " 1", "1.0", "2147483648", "٣", "+"],
    "event_time": [
        "2020-11-31 10:15:00",
        "2020-11-05 24:00:00",
        "2020-11-05 08:30:60",
        "2020-11-05T08:30:12",
        "2020-11-05 08:30:12.1234567",
        "2020-11-05 08:30:12 CET",
        "2020-11-05",
    ],
    "session_id": ["4.81E+09", "9223372036854775808", "1\n"],
    "purchase_revenue": ["1e3", "NaN", "9999999999999999.995", "1,5", ".", "9" * 50],
    "total_item_quantity": ["3000000000", "two"],
    "event_name": ["x" * 51],
    "city": ["😀" * 101],
}


def write(output_dir: Path, seed: int, events: int) -> str:
    """Write the input tables with about `events` historical rows and return the output directory."""
    rng = random.Random(seed)
    history = _generate_events(rng, events, days=[-18600, -45, -20, -1, 0, 3, 29])
    tables = {
        "raw_events": (history, schemas.RAW_EVENTS),
        "raw_event_loads": (_generate_loads(rng, history), schemas.LOADED_EVENTS),
        "event_export": (
            [_to_nested_event(rng, event) for event in history],
            schemas.EVENT_EXPORT,
        ),
        "extract_lines": (_lines(rng, files=events // 25), schemas.EXTRACT_LINES),
        "shop_orders": (_generate_orders(rng, history), schemas.ORDERS),
    }
    for name, (rows, schema) in tables.items():
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _generate_events(rng: random.Random, count: int, days: list[int]) -> list[dict]:
    users = [
        *EDGE_CASE_STRINGS,
        *["robot"] * (count // 30),
        *(f"{n}.{n}" for n in range(count // 10)),
    ]
    rows = []
    while len(rows) < count:
        day = rng.choice(days)
        session = {
            "event_date": 20201101 + day,
            "user_pseudo_id": rng.choice(users),
            "session_id": rng.choice(
                [None, 2**63 - 1, *rng.sample(range(-9, count), 9)] * 2
            ),
            **_generate_attributes(rng),
        }
        event_time = NOVEMBER_FIRST + day * DAY + rng.choice([0, 60, 90, 1380]) * MINUTE
        event_names = rng.choice([schemas.FUNNEL_STAGES, ["session_start"], []])
        for name in [
            *event_names,
            *rng.choices(EVENT_NAMES, k=rng.choice([0, 1, 3, 8])),
        ]:
            event_time += rng.choice(
                [0, 0, 1, 10 * MINUTE, 30 * MINUTE, 60 * MINUTE, -30 * MINUTE]
            )
            amount = (
                rng.choice(AMOUNTS)
                if name == "purchase" or rng.random() < 0.03
                else None
            )
            row = session | (_generate_attributes(rng) if rng.random() < 0.1 else {})
            row |= {
                "event_time": event_time,
                "event_name": name,
                "purchase_revenue": amount and Decimal(amount),
                "total_item_quantity": rng.choice([None, 1, 2]),
            }
            if rng.random() < 0.15:
                row[rng.choice(list(row))] = None
            rows += [row] * rng.choice([1, 1, 1, 1, 1, 2, 3])
    return rows


def _generate_attributes(rng: random.Random) -> dict:
    source, medium = rng.choice(CHANNELS)
    return {
        "device_category": rng.choice(DEVICES),
        "operating_system": rng.choice(EDGE_CASE_STRINGS),
        "country": rng.choice(COUNTRIES),
        "city": rng.choice(EDGE_CASE_STRINGS),
        "traffic_source": source,
        "traffic_medium": medium,
    }


def _generate_loads(rng: random.Random, history: list[dict]) -> list[dict]:
    """Generate three loads with overlapping times and duplicates; the second has no newer events."""
    seen, rows = list(history), []
    for load_no, days in ((-1, [29, 30]), (4, [3]), (9, [30, 31])):
        timestamped_rows = [row for row in seen if row["event_time"] is not None]
        latest = sorted(timestamped_rows, key=lambda row: row["event_time"])[-1:]
        load = _generate_events(rng, len(history) // 4, days) + rng.sample(
            seen, len(seen) // 20
        )
        load += latest + [row | {"city": "at the mark"} for row in latest]
        rows += [row | {"load_no": load_no} for row in load]
        seen += load
    return rows


def _generate_orders(rng: random.Random, history: list[dict]) -> list[dict]:
    """Generate orders for purchase events, with missing orders, duplicates and amount mismatches."""
    purchases = [row for row in history if row["event_name"] == "purchase"]
    time_offsets = [0, 1, MINUTE, -MINUTE, 30 * MINUTE, 30 * MINUTE + 1]
    return [
        {
            "order_id": 2**40 + index,
            "customer_id": row["user_pseudo_id"],
            "order_time": row["event_time"]
            and row["event_time"] - rng.choice(time_offsets),
            "order_amount": rng.choice(
                [row["purchase_revenue"]] * 4 + [None, Decimal(7)]
            ),
        }
        for index, row in enumerate(rng.choices(purchases, k=len(purchases) // 2))
    ]


def _to_nested_event(rng: random.Random, event: dict) -> dict:
    def make_param(key: str | None, **value) -> dict:
        return {"key": key, "value": value or None}

    def maybe_inject(edge_cases, default):
        return rng.choice(edge_cases) if rng.random() < 0.08 else default

    session_param = make_param("ga_session_id", int_value=event["session_id"])
    extra_params = [
        None,
        session_param,
        make_param(None, int_value=1),
        make_param("GA_SESSION_ID", int_value=2),
        make_param("page_location", string_value=""),
        make_param("page_location", string_value="/cart", int_value=3),
        make_param(
            "page_location",
            string_value=f"/goods/{event['operating_system']}?{event['city']}",
        ),
        make_param("page_location", string_value=f"/goods/{event['country']}#top?"),
        make_param("engagement_time_msec", string_value="7"),
        make_param("engagement_time_msec", int_value=7),
        make_param("value", double_value=1.5),
        make_param("value"),
    ]
    params = [
        *maybe_inject([[]], [session_param]),
        *rng.choices(extra_params, k=rng.randrange(4)),
    ]
    rng.shuffle(params)
    amount = event["purchase_revenue"]
    edge_case_amounts = [
        1.005,
        -2.675,
        1e-7,
        12345678.9,
        1e16,
        float("inf"),
        float("nan"),
    ]
    return {
        "event_date": maybe_inject(
            ["2020111", "20201115x", "20201201"], str(event["event_date"])
        ),
        "event_timestamp": event["event_time"],
        "event_name": event["event_name"],
        "user_pseudo_id": event["user_pseudo_id"],
        "event_params": maybe_inject([None], params),
        "device": maybe_inject(
            [None], {"category": event["device_category"], "operating_system": ""}
        ),
        "geo": maybe_inject(
            [None], {"country": event["country"], "city": event["city"]}
        ),
        "traffic_source": {
            "source": maybe_inject(["s" * 100, "s" * 101], event["traffic_source"]),
            "medium": event["traffic_medium"],
        },
        "ecommerce": {
            "purchase_revenue": maybe_inject(
                edge_case_amounts, None if amount is None else float(amount)
            ),
            "total_item_quantity": maybe_inject([2**31], event["total_item_quantity"]),
        },
    }


def _lines(rng: random.Random, files: int) -> list[dict]:
    def make_record(**overrides: str) -> str:
        values = [
            overrides.get(name, rng.choice(VALID_FIELDS.get(name, VALID_STRINGS)))
            for name in schemas.EVENT_COLUMNS
        ]
        return ",".join(
            (
                '"' + value.replace('"', '""') + '"'
                if set(value) & set('",\r\n') or rng.random() < 0.3
                else value
            )
            for value in values
        )

    bad_records = [
        make_record(**{name: value})
        for name, values in INVALID_FIELDS.items()
        for value in values
    ]
    bad_records += [
        "",
        "1,2",
        make_record() + ",",
        '"' + "," * 12,
        ',,a"b' + "," * 10,
        ',,"a"b' + "," * 10,
    ]
    bad_records += [
        ",".join(schemas.EVENT_COLUMNS),
        make_record(session_id="x", total_item_quantity="y"),
    ]
    rng.shuffle(bad_records)
    rows = []
    for index in range(files):
        records = [make_record() for _ in range(rng.choice([0, 3, 20]))] + bad_records[
            index : index + 1
        ]
        rng.shuffle(records)
        file_name = rng.choice(["_{}.csv", "a b/{}.csv", "é%{}=*.csv"]).format(index)
        for line_no, text in enumerate(
            [rng.choice(["a,b", "", '"open']), *records], start=1
        ):
            rows.append({"file_name": file_name, "line_no": line_no, "line_text": text})
    rng.shuffle(rows)
    return rows
