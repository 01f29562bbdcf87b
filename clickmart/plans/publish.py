"""Publish one version of the marts as CSV exports, analysis reports and dashboard tables."""

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame

from clickmart.operators.marts import Marts
from clickmart.reports import channels, customers, funnel, markets
from clickmart.schemas import STAGE_FLAGS
from clickmart.session import run_concurrently
from clickmart.sources.csv_exports import export_csv, read_export
from clickmart.sources.parquet import materialize_table

T = TypeVar("T")
Report = Callable[[Marts], DataFrame]


class DashboardTable(NamedTuple):
    """A report and the dashboard page that shows it."""

    page: int
    report: Report


ANALYSIS_REPORTS: dict[str, Report] = {
    "funnel_summary": funnel.funnel_summary,
    "channel_device_performance": channels.channel_device_performance,
    "country_performance": markets.country_performance,
    "ltv_segment_performance": customers.ltv_segment_performance,
    "top_customers": customers.top_customers,
}

DASHBOARD = {
    "kpi_summary": DashboardTable(1, funnel.kpi_summary),
    "funnel_stages": DashboardTable(1, funnel.funnel_stages),
    "device_breakdown": DashboardTable(1, channels.device_breakdown),
    "revenue_by_country": DashboardTable(1, markets.revenue_by_country),
    "channel_performance": DashboardTable(2, channels.channel_performance),
    "channel_device_matrix": DashboardTable(2, channels.channel_device_matrix),
    "ltv_distribution": DashboardTable(3, customers.ltv_distribution),
    "ltv_vs_orders": DashboardTable(3, customers.ltv_vs_orders),
    "top_customers": DashboardTable(3, customers.top_customers),
}


def export_marts(marts: Marts, target: str) -> dict[str, str]:
    """Overwrite one CSV directory per mart under `target` and return the paths by mart name."""

    def export_mart(name: str) -> str:
        return export_csv(getattr(marts, name), target, name, bare=STAGE_FLAGS)

    return _run_jobs_concurrently(marts, marts._asdict(), export_mart)


def export_analysis_reports(
    marts: Marts, target: str, reports: Mapping[str, Report] = ANALYSIS_REPORTS
) -> dict[str, DataFrame]:
    """Overwrite one CSV directory per report under `target` and return the reports read back."""

    def export_report(name: str) -> DataFrame:
        report_df = reports[name](marts)
        return read_export(
            report_df.sparkSession,
            export_csv(report_df, target, name),
            report_df.schema,
        )

    return _run_jobs_concurrently(marts, reports, export_report)


def refresh_dashboard(marts: Marts, target: str) -> dict[str, DataFrame]:
    """Overwrite the `DASHBOARD` tables under `target` and return the materialized tables."""

    def materialize_report(name: str) -> DataFrame:
        return materialize_table(DASHBOARD[name].report(marts), target, name)

    return _run_jobs_concurrently(marts, DASHBOARD, materialize_report)


def _run_jobs_concurrently(
    marts: Marts, names: Mapping[str, object], job: Callable[[str], T]
) -> dict[str, T]:
    spark = marts.fact_sessions.sparkSession
    return dict(
        zip(names, run_concurrently(spark, *[partial(job, name) for name in names]))
    )
