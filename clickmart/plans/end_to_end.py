"""End-to-end pipeline from the nested export to the channel and device report."""

from pyspark.sql import DataFrame, SparkSession

from clickmart.plans.ingest import extract_to_raw
from clickmart.plans.publish import export_analysis_reports
from clickmart.plans.refresh import refresh_marts
from clickmart.plans.verify import run_suites
from clickmart.reports.channels import channel_device_performance
from clickmart.session import run_concurrently
from clickmart.sources.warehouse import Warehouse

_REPORT = "channel_device_performance"


def run_channel_report_pipeline(
    spark: SparkSession, export_dir: str, start_date: str, end_date: str, target: str
) -> DataFrame:
    """Rebuild every layer under `target` from a date range of the export and return the report.

    Writes the `raw`, `warehouse`, `quality` and `reports` directories. Failed tests and checks are
    recorded in `quality` but don't block the report.
    """
    raw_df = extract_to_raw(spark, export_dir, start_date, end_date, f"{target}/raw")
    warehouse = Warehouse(spark, f"{target}/warehouse")
    refresh_marts(warehouse, raw_df, full_refresh=True)
    _, reports = run_concurrently(
        spark,
        lambda: run_suites(
            {"raw_events": raw_df, **warehouse.models()}, f"{target}/quality"
        ),
        lambda: export_analysis_reports(
            warehouse.marts(),
            f"{target}/reports",
            {_REPORT: channel_device_performance},
        ),
    )
    return reports[_REPORT]
