"""Test schema rules and data quality checks against known defects, and order reconciliation."""

from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import explode, lit

from clickmart.operators.marts import build_marts
from clickmart.operators.staging import stage_events
from clickmart.plans import release, verify
from clickmart.quality.checks import WARN
from clickmart.quality.orders import reconcile_orders
from clickmart.quality.profile import profile_columns
from clickmart.quality.report import quality_report
from clickmart.quality.schema_tests import AcceptedValues, schema_test_suite
from clickmart.quality.violations import violations_relationship
from clickmart.queries.quality import order_backend_reconciliation
from clickmart.schemas import SESSIONS
from clickmart.sources.scratch import materialize
from tests.building import SHOP_EVENTS, at, make_event, table
from tests.comparing import assert_matches_sql, assert_rows

COLLIDING_KEYS = [("a-b", "c"), ("a", "b-c")]


def build_layers(spark, events):
    raw = table(spark, events)
    staged = stage_events(raw)
    marts = {
        name: materialize(mart) for name, mart in build_marts(staged)._asdict().items()
    }
    return {"raw_events": raw, "stage_events": staged, **marts}


@pytest.fixture(scope="module")
def sound(spark):
    """Build all layers from one complete, valid session."""
    return build_layers(spark, SHOP_EVENTS[:6])


def test_quality_gate_raises_on_failures(spark, tmp_path):
    results = verify.run_suites(build_layers(spark, SHOP_EVENTS), str(tmp_path))
    assert_rows(
        verify.summarise_quality_results(results),
        [
            ("schema_test_suite", 23, 1, 2, 26, False),
            ("quality_report", 17, 2, 5, 24, False),
        ],
    )
    with pytest.raises(verify.QualityGateError, match="7 failed.*negative revenue"):
        verify.enforce_quality_gate(results)
    exported = spark.read.csv(f"{tmp_path}/quality_report_csv", header=True)
    assert [int(row.check_no) for row in exported.collect()] == list(range(1, 25))


def test_quality_gate_passes_with_warnings(spark, sound, tmp_path):
    null_session_events = sound["stage_events"].withColumn("session_id", lit(None))
    results = verify.run_suites(
        {**sound, "stage_events": null_session_events}, str(tmp_path)
    )
    verify.enforce_quality_gate(results)
    assert_rows(
        verify.summarise_quality_results(results),
        [
            ("schema_test_suite", 25, 1, 0, 26, True),
            ("quality_report", 24, 0, 0, 24, True),
        ],
    )


def test_invalid_fact_rows_fail_key_flag_and_relationship_rules(spark, sound):
    # Synthetic invalid rows that the pipeline would never produce.
    invalid_rows = [(1, "ghost", None, "mobile", 2, 0, 0, 0, 0, Decimal(0))] * 2
    tables = sound | {
        "fact_sessions": sound["fact_sessions"].union(
            table(spark, invalid_rows, SESSIONS)
        )
    }
    failed = schema_test_suite(tables).filter("failures > 0")
    assert_rows(
        failed.select("test_name", "column_name", "failures"),
        [
            ("unique", "session_id", 1),
            ("not_null", "traffic_sk", 2),
            ("accepted_values", "is_session_start", 1),
            ("relationships", "customer_id", 2),
        ],
    )
    report = quality_report(tables, run_at=datetime(2024, 1, 2, tzinfo=UTC))
    assert_rows(
        report.filter("status <> 'PASS'").select("check_no", "value", "run_at"),
        [
            (n, value, "2024-01-02 00:00:00")
            for n, value in ((7, 66.67), (15, 2), (18, 2), (19, 2))
        ],
    )


def test_schema_suite_accepts_custom_rules_and_severities(sound):
    rule = AcceptedValues("raw_events", "country", ["Canada"], severity=WARN)
    assert_rows(
        schema_test_suite(sound, [rule]),
        [("raw_events", "country", "accepted_values", 1, "WARN")],
    )


def test_orphan_detection_handles_null_and_duplicate_parent_keys(spark):
    child = table(spark, [(1,), (2,), (2,), (None,)], "parent_id int")
    parent = table(spark, [(1,), (1,), (None,)], "id int")
    assert_rows(violations_relationship(child, "parent_id", parent, "id"), [(2,), (2,)])


def test_report_and_profile_expose_nulls_when_rate_rounds_to_zero(spark, sound):
    raw = table(spark, [make_event(0, user=None), *[make_event(0)] * 29_999])
    report = quality_report(sound | {"raw_events": raw}).filter("check_no = 13")
    note = "percent of rows without user_pseudo_id: 1 of 30000"
    assert_rows(report.select("status", "value", "note"), [("PASS", 0.0, note)])
    null_thresholds = {"raw": {"user_pseudo_id": 0, "city": 99.5}}
    assert_rows(
        profile_columns(
            {"raw": raw.select("user_pseudo_id", "city", "event_time")}, null_thresholds
        ),
        [
            ("raw", "user_pseudo_id", 30_000, 1, 1, 0.0, 0.0, True, True),
            ("raw", "city", 30_000, 30_000, 0, 100.0, 99.5, True, False),
            ("raw", "event_time", 30_000, 0, 1, 0.0, None, None, None),
        ],
    )


def test_only_passing_runs_are_published(spark, tmp_path):
    colliding_events = [
        make_event(0, traffic_source=a, traffic_medium=b) for a, b in COLLIDING_KEYS
    ]
    runs = [
        (SHOP_EVENTS, False),
        (SHOP_EVENTS[:6], True),
        (SHOP_EVENTS, False),
        (SHOP_EVENTS + colliding_events, True),
    ]
    for events, quarantine in runs:
        release.publish_tested_marts(table(spark, events), str(tmp_path), quarantine)
    releases = release.ReleaseStore(spark, str(tmp_path))
    assert_rows(
        releases.runs.read(),
        [
            (1, 13, 0, 0, 2, 5, False, None, 0, 0, 0),
            (2, 6, 0, 0, 0, 0, True, 2, 1, 1, 50.5),
            (3, 13, 0, 0, 2, 5, False, 2, 1, 1, 50.5),
            (4, 11, 4, -7, 0, 0, True, 4, 4, 5, 155.5),
        ],
    )
    quarantined = spark.read.parquet(f"{releases.folder(4)}/quarantined_events")
    expected = [
        "not_null session_id",
        "negative purchase_revenue",
        *["unique traffic_sk"] * 2,
    ]
    assert_rows(quarantined.select(explode("reasons")), zip(expected))


def test_reconciliation_matches_purchases_to_orders(spark):
    order_amount = Decimal(10)
    orders = [
        ("exact", "u1", at(0), order_amount),
        ("twice", "u1", at(100), order_amount),
        ("out of reach", "u1", at(115.01), order_amount),
        ("booked later", "u1", at(210), order_amount),
        ("too far", "u1", at(300), order_amount),
        ("guest", None, at(0), order_amount),
        ("untimed", "u2", None, order_amount),
        ("first of two", "u3", at(0), order_amount),
        ("a minute later", "u3", at(1), Decimal(25)),
        *[
            (f"burst {n}", "u4", at(minute), order_amount)
            for n, minute in enumerate((0, 0, 1, 5))
        ],
    ]
    purchases = [
        make_event(0, "purchase", revenue=10),
        make_event(101, "purchase", revenue=10),
        make_event(105, "purchase", revenue=10),
        make_event(200, "purchase", revenue=4),
        make_event(310.01, "purchase", revenue=10),
        make_event(0, "purchase", user=None, revenue=3),
        make_event(None, "purchase", user="u2", revenue=2),
        make_event(300, "view_item", revenue=10),
        make_event(0.75, "purchase", "u3", revenue=10),
        make_event(1.75, "purchase", "u3", revenue=25),
        *[
            make_event(minute, "purchase", "u4", revenue=10)
            for minute in (2, 2.5, 3, 4)
        ],
    ]
    order_schema = "order_id string, customer_id string, order_time timestamp, order_amount decimal(18,2)"
    findings = reconcile_orders(
        table(spark, purchases), table(spark, orders, order_schema), 10
    )
    assert_rows(
        findings.select("order_id", "finding", "difference"),
        [
            *[(order[0], "matched", 0) for order in (orders[0], *orders[7:])],
            ("twice", "doubled", 10),
            ("booked later", "misvalued", -6),
            *[
                (order_id, "missing", -10)
                for order_id in ("out of reach", "too far", "guest", "untimed")
            ],
            *[(None, "unmatched", amount) for amount in (10, 3, 2)],
        ],
    )


def test_reconciliation_counts_each_order_and_purchase_once(spark, odd_dir):
    totals = order_backend_reconciliation(spark, odd_dir).selectExpr(
        "count(order_id) AS orders",
        "sum(tracked_events) AS purchases",
        "sum(difference) AS gap",
        "count(DISTINCT finding) AS findings",
    )
    expected_sql = """
        SELECT (SELECT count(*) FROM shop_orders) AS orders, count(*) AS purchases,
            sum(purchase_revenue) - (SELECT sum(order_amount) FROM shop_orders) AS gap,
            5 AS findings
        FROM raw_events WHERE event_name = 'purchase'
    """
    assert_matches_sql(totals, expected_sql, odd_dir)
