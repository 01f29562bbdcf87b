"""Queries that run exports and dashboard refreshes and report on the written output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, lit

from clickmart.functions.ratios import count_sum, money_sum
from clickmart.operators.joins import union_by_name
from clickmart.plans import publish, release
from clickmart.queries.layers import build_lazy_marts, build_materialized_marts
from clickmart.schemas import MONEY
from clickmart.sources import inputs
from clickmart.sources.csv_exports import read_records
from clickmart.sources.scratch import create_scratch_folder


def export_marts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the three marts as CSV and return all records from the written files."""
    folders = publish.export_marts(
        build_lazy_marts(spark, data_dir), create_scratch_folder(spark)
    )
    return union_by_name(
        read_records(spark, folder).select(lit(name).alias("table_name"), "record")
        for name, folder in folders.items()
    )


def export_analysis_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five standard reports as CSV and return control totals from the written files."""

    def summarise_report(name: str, df: DataFrame) -> DataFrame:
        purchases_col = "purchases" if "purchases" in df.columns else "total_purchases"
        return df.agg(
            lit(name).alias("report_name"),
            count("*").alias("row_count"),
            sum(count_if(isnull(column)) for column in df.columns).alias("null_cells"),
            count_sum("total_sessions").alias("total_sessions"),
            count_sum(purchases_col).alias("purchases"),
            money_sum("total_revenue").alias("total_revenue"),
        )

    reports = publish.export_analysis_reports(
        build_materialized_marts(spark, data_dir), create_scratch_folder(spark)
    )
    return union_by_name(summarise_report(name, df) for name, df in reports.items())


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nine dashboard tables and return the page, row count and revenue of each."""

    def summarise_table(name: str, df: DataFrame) -> DataFrame:
        revenue = F.sum("total_revenue") if "total_revenue" in df.columns else lit(None)
        return df.agg(
            lit(name).alias("table_name"),
            lit(publish.DASHBOARD[name].page).alias("page"),
            count("*").alias("row_count"),
            revenue.cast(MONEY).alias("revenue"),
        )

    tables = publish.refresh_dashboard(
        build_materialized_marts(spark, data_dir), create_scratch_folder(spark)
    )
    return union_by_name(summarise_table(name, df) for name, df in tables.items())


def publish_tested_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three quality-gated builds and return the log of what is published after each.

    The builds use historical events, all events without quarantine, and all events with invalid
    ones quarantined, in that order.
    """
    target = create_scratch_folder(spark)
    all_events = inputs.read_all_events(spark, data_dir)
    release.publish_tested_marts(inputs.raw_events(spark, data_dir), target)
    release.publish_tested_marts(all_events, target, quarantine=False)
    release.publish_tested_marts(all_events, target)
    return release.ReleaseStore(spark, target).runs.read().orderBy("run_no")
