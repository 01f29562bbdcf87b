"""Data quality queries: test suites, rule violations and event log audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clickmart.operators.joins import union_by_name
from clickmart.operators.marts import fact_sessions
from clickmart.operators.staging import stage_events
from clickmart.plans import verify
from clickmart.quality import audits, lateness, schema_tests, violations
from clickmart.quality.orders import reconcile_orders
from clickmart.quality.profile import profile_columns
from clickmart.quality.schema_tests import (
    RULES,
    AcceptedValues,
    NotNull,
    Relationship,
    Unique,
)
from clickmart.queries.layers import (
    get_all_layers,
    build_lazy_marts,
    load_staged_events,
    build_materialized_marts,
)
from clickmart.sources import inputs
from clickmart.sources.scratch import materialize, create_scratch_folder


def _get_materialized_layers(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    return get_all_layers(spark, data_dir, build_materialized_marts(spark, data_dir))


def schema_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 26 schema tests on staging and the marts, returning failures and status per test."""
    return schema_tests.schema_test_suite(_get_materialized_layers(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 24 quality checks on the raw table and the marts, and export the results as CSV."""
    return verify.write_quality_report(
        _get_materialized_layers(spark, data_dir), create_scratch_folder(spark)
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both quality suites and summarise the results.

    Findings are only logged; use `verify.enforce_quality_gate` to raise on them.
    """
    results = verify.run_suites(
        _get_materialized_layers(spark, data_dir), create_scratch_folder(spark)
    )
    verify.log_findings(results)
    return verify.summarise_quality_results(results)


def warehouse_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls and distinct values per column in every layer, using unrounded thresholds."""
    return profile_columns(
        get_all_layers(spark, data_dir, build_lazy_marts(spark, data_dir))
    )


def violations_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate values of each mart's key and of the staging replace key (`session_id`)."""
    models = get_all_layers(spark, data_dir, build_lazy_marts(spark, data_dir))
    return union_by_name(
        violations.violations_unique(models[rule.model], rule.column).select(
            lit(rule.model).alias("model"),
            lit(rule.column).alias("column_name"),
            col(rule.column).cast("string").alias("key_value"),
            "occurrences",
        )
        for rule in (Unique("stage_events", "session_id"), *RULES)
        if isinstance(rule, Unique)
    )


def violations_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged events with a null session id, user or event name, once per null column."""
    required_cols = [
        rule.column
        for rule in RULES
        if isinstance(rule, NotNull) and rule.model == "stage_events"
    ]
    return violations.violations_not_null(
        load_staged_events(spark, data_dir), required_cols
    )


def violations_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each unexpected event name, device and flag value."""
    models = get_all_layers(spark, data_dir, build_lazy_marts(spark, data_dir))
    rules = [rule for rule in RULES if isinstance(rule, AcceptedValues)]
    return union_by_name(
        violations.violations_accepted_values(
            models[model],
            {rule.column: rule.values for rule in rules if rule.model == model},
        ).select(lit(model).alias("model"), "*")
        for model in dict.fromkeys(rule.model for rule in rules)
    )


def violations_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions whose foreign keys are missing from stale dimensions.

    Sessions are built from all events, and dimensions from historical events only.
    """
    stale_marts = build_lazy_marts(spark, data_dir)._asdict()
    rules = [rule for rule in RULES if isinstance(rule, Relationship)]
    sessions = fact_sessions(stage_events(inputs.read_all_events(spark, data_dir)))
    sessions = materialize(
        sessions.select("session_id", *[rule.column for rule in rules])
    )
    return union_by_name(
        violations.violations_relationship(
            sessions, rule.column, stale_marts[rule.parent], rule.parent_column
        ).select(
            "session_id",
            lit(rule.column).alias("column_name"),
            col(rule.column).alias("missing_value"),
        )
        for rule in rules
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that revenue matches across all layers and comes only from purchase events."""
    return audits.revenue_reconciliation(
        load_staged_events(spark, data_dir), build_lazy_marts(spark, data_dir)
    )


def skipped_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the late events and revenue that incremental staging drops from each load."""
    return lateness.skipped_late_events(
        inputs.raw_events(spark, data_dir), inputs.raw_event_loads(spark, data_dir)
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the skipped events that each additional hour of lookback would recover."""
    return lateness.late_arrival_profile(
        inputs.raw_events(spark, data_dir), inputs.raw_event_loads(spark, data_dir)
    )


def incremental_session_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions that are missing or differ after incremental runs versus a full refresh."""
    return lateness.incremental_session_drift(
        inputs.raw_events(spark, data_dir), inputs.raw_event_loads(spark, data_dir)
    )


def order_backend_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile backend orders with tracked purchases.

    Reports untracked orders, duplicates, amount mismatches and purchases with no matching order.
    """
    return reconcile_orders(
        inputs.raw_events(spark, data_dir), inputs.shop_orders(spark, data_dir)
    )


def shared_session_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session ids shared by multiple users, with the misattributed revenue."""
    return audits.shared_session_ids(inputs.raw_events(spark, data_dir))


def duplicate_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much exact duplicate events inflate daily counts and revenue."""
    return audits.duplicate_event_audit(inputs.raw_events(spark, data_dir))


def session_channel_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per entry channel, the sessions that the fact table attributes to another channel."""
    return audits.session_channel_audit(load_staged_events(spark, data_dir))


def channel_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return channels with spelling variants or surrogate key collisions."""
    return audits.channel_spelling_audit(load_staged_events(spark, data_dir))


def event_tracking_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the parameters of each exported event type, with their completeness and data types."""
    return audits.event_tracking_audit(inputs.event_export(spark, data_dir))
