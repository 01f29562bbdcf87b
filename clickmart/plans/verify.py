"""Run both data quality suites on a warehouse and enforce the quality gate for a scheduler."""

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, count_if, lit
from pyspark.sql.types import DoubleType, StringType

from clickmart.quality.checks import ERROR, FAIL, PASS, WARN
from clickmart.quality.report import Failures, quality_report
from clickmart.quality.schema_tests import collect_key_failures, schema_test_suite
from clickmart.schemas import make_struct
from clickmart.sources.csv_exports import export_csv
from clickmart.sources.parquet import materialize_table, read_table

log = logging.getLogger(__name__)

_REPORTED_VALUES_SCHEMA = make_struct(
    check_name=StringType(), table_name=StringType(), value=DoubleType()
)


class QualityGateError(Exception):
    """Raised when at least one schema test or quality check fails."""


def write_quality_report(
    tables: Mapping[str, DataFrame],
    target: str,
    run_at: datetime | None = None,
    tested: Failures | None = None,
) -> DataFrame:
    """Check the raw table and the marts, and write the report under `target` as Parquet and CSV."""
    report_df = materialize_table(
        quality_report(tables, run_at, tested), target, "quality_report"
    )
    export_csv(report_df, target, "quality_report_csv")
    return report_df


def run_suites(tables: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Run both suites, write their results, and return them as (suite, subject, status) rows.

    `tables` must contain `raw_events`, `stage_events` and the three marts, keyed by name. Both
    suites check for duplicate and orphaned keys, so the report reuses the schema test results.
    """
    test_results_df = materialize_table(
        schema_test_suite(tables), target, "schema_test_suite"
    )
    report_df = write_quality_report(
        tables, target, tested=collect_key_failures(test_results_df)
    )

    def select_results(df: DataFrame, suite: str, *subject_cols: str) -> DataFrame:
        return df.select(
            lit(suite).alias("suite"),
            concat_ws(" ", *subject_cols).alias("subject"),
            "status",
        )

    return select_results(
        test_results_df, "schema_test_suite", "test_name", "model", "column_name"
    ).unionByName(
        select_results(report_df, "quality_report", "check_name", "table_name", "note")
    )


def read_reported_row_count(spark: SparkSession, target: str, table: str) -> DataFrame:
    """Read a table's `row_count` from the quality report under `target`, as a single row."""
    report_df = read_table(spark, f"{target}/quality_report", _REPORTED_VALUES_SCHEMA)
    row_count_df = report_df.filter(
        (col("check_name") == "row_count") & (col("table_name") == table)
    )
    return row_count_df.select(col("value").cast("long").alias("row_count"))


def summarise_quality_results(results_df: DataFrame) -> DataFrame:
    """Count passes, warnings and failures per suite. A suite is `ok` if it has no failures."""
    status = col("status")
    counts_df = results_df.groupBy("suite").agg(
        count_if(status == PASS).alias("passed"),
        count_if(status == WARN).alias("warned"),
        count_if(status.isin(ERROR, FAIL)).alias("failed"),
        count("*").alias("total"),
    )
    return counts_df.withColumn("ok", col("failed") == 0)


def log_findings(results_df: DataFrame) -> list[str]:
    """Log every warning and failure from `run_suites` and return the failed subjects."""
    findings = sorted(results_df.filter(col("status") != PASS).collect())
    for finding in findings:
        log.warning("%s in %s: %s", finding.status, finding.suite, finding.subject)
    return [finding.subject for finding in findings if finding.status != WARN]


def enforce_quality_gate(results_df: DataFrame) -> None:
    """Raise `QualityGateError` if the results of `run_suites` contain any failures."""
    failures = log_findings(results_df)
    if failures:
        raise QualityGateError(f"{len(failures)} failed: {'; '.join(failures)}")
