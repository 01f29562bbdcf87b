"""Test that releases avoid per-event key hashing and redundant metric computation."""

import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from clickmart.operators.marts import build_marts
from clickmart.operators.staging import CLEANED_COLUMNS, stage_events
from clickmart.plans.release import (
    ReleaseStore,
    publish_tested_marts,
    with_failure_reasons,
)
from clickmart.quality.checks import run_checks
from clickmart.quality.report import check_event_coverage, quality_report
from clickmart.quality.schema_tests import collect_key_failures, schema_test_suite
from clickmart.schemas import FUNNEL_STAGES
from clickmart.sources.scratch import materialize
from tests.building import SHOP_EVENTS, make_event, table
from tests.comparing import (
    assert_rows,
    assert_same_rows,
    get_physical_plan,
    track_rows_read,
    track_rows_shuffled,
)

# Synthetic edge cases: duplicates, an unknown event name and an all-null event.
EDGE_CASE_EVENTS = [
    *SHOP_EVENTS,
    *SHOP_EVENTS[:3],
    make_event(1, "scroll"),
    make_event(None, None, None, None, event_date=None),
]


def build_layers(raw) -> dict:
    staged = stage_events(raw)
    return {"raw_events": raw, "stage_events": staged, **build_marts(staged)._asdict()}


def test_detects_key_collisions_without_hashing_every_event(spark):
    channels = [
        ("a-b", "c"),
        ("a", "b-c"),
        ("a", None),
        ("(direct)", "x-y"),
        ("Direct-x", "y"),
    ]
    events = [
        make_event(0, session=session_id, traffic_source=source, traffic_medium=medium)
        for session_id, (source, medium) in enumerate(channels)
    ]
    validated_df = with_failure_reasons(table(spark, events))
    key_collision = ["unique traffic_sk"]
    reasons = {row.session_id: row.reasons for row in validated_df.collect()}
    assert reasons == {
        0: key_collision,
        1: key_collision,
        2: [],
        3: key_collision,
        4: key_collision,
    }
    assert "md5(" not in get_physical_plan(validated_df)


def test_release_avoids_redundant_scans_and_shuffles(spark, tmp_path):
    event_count = 10_000
    session_ids = explode(sequence(lit(1).cast("long"), lit(event_count)))
    raw = materialize(
        table(spark, SHOP_EVENTS[:1]).withColumn("session_id", session_ids)
    )
    with track_rows_read(spark) as rows_read:
        publish_tested_marts(raw, str(tmp_path))
    # Allow at most eight scans of events and six of sessions, which have the same row count.
    assert rows_read() < 14.5 * event_count
    with track_rows_shuffled(spark) as rows_shuffled:
        publish_tested_marts(raw, str(tmp_path))
    # Allow one shuffle to build the sessions and one to validate their key.
    assert rows_shuffled() < 2.9 * event_count


@pytest.mark.parametrize(
    ("events", "quarantine"),
    [(EDGE_CASE_EVENTS, True), (EDGE_CASE_EVENTS, False), ([], True)],
)
def test_release_report_excludes_quarantined_events(
    spark, tmp_path, events, quarantine
):
    raw = table(spark, events)
    releases = ReleaseStore(spark, str(tmp_path))
    publish_tested_marts(raw, releases.target, quarantine)
    accepted_df = (
        with_failure_reasons(raw).filter("size(reasons) = 0").drop("reasons")
        if quarantine
        else raw
    )
    stored_report = spark.read.parquet(f"{releases.folder(1)}/quality/quality_report")
    assert_same_rows(
        stored_report.drop("run_at"),
        quality_report(build_layers(accepted_df)).drop("run_at"),
    )
    assert_rows(releases.runs.read().select("kept_events"), [(accepted_df.count(),)])
    assert_same_rows(
        stage_events(raw).drop(*CLEANED_COLUMNS), raw.drop(*CLEANED_COLUMNS)
    )


def test_reusing_schema_results_preserves_null_duplicate_and_orphan_counts(spark):
    tables = build_layers(table(spark, EDGE_CASE_EVENTS))
    tables["fact_sessions"] = materialize(
        tables["fact_sessions"].union(tables["fact_sessions"])
    )
    tables["dim_customers"] = tables["dim_customers"].filter(
        "customer_id IS DISTINCT FROM 'u1'"
    )
    tables["fact_sessions"] = tables["fact_sessions"].replace("u2", None, "customer_id")
    report = quality_report(
        tables, tested=collect_key_failures(schema_test_suite(tables))
    )
    key_checks = report.filter(
        col("check_name").isin("pk_uniqueness", "referential_integrity")
    )
    assert [row.value for row in key_checks.collect()] == [7, 1, 0, 4, 0]
    assert_same_rows(report.drop("run_at"), quality_report(tables).drop("run_at"))


@pytest.mark.parametrize(
    ("names", "count", "missing"),
    [
        ([], 0, FUNNEL_STAGES),
        ([None, None, "scroll", "scroll", "purchase"], 3, FUNNEL_STAGES[:4]),
    ],
)
def test_event_coverage_counts_null_as_one_distinct_name(spark, names, count, missing):
    raw = table(spark, [make_event(0, name) for name in names])
    result = run_checks(check_event_coverage({"raw_events": raw}))
    note = f"distinct event names; missing stages: {', '.join(missing)}"
    assert_rows(result.select("status", "value", "note"), [("FAIL", count, note)])
