"""Ingestion jobs: extract events from the nested export and load CSV extracts."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, lit, sort_array

from clickmart.functions.raw_types import has_four_digit_year
from clickmart.operators.csv_records import (
    find_rejected_lines,
    find_rejected_records,
    parse_records,
)
from clickmart.operators.extract import (
    ambiguous_events,
    filter_funnel_events,
    cast_to_raw_schema,
    flatten_events,
)
from clickmart.operators.joins import lookup_join
from clickmart.schemas import FUNNEL_STAGES
from clickmart.session import run_concurrently
from clickmart.sources.catalog import create_raw_table
from clickmart.sources.csv_extracts import LandedExtracts, write_extract
from clickmart.sources.parquet import materialize_table, scan_event_shards
from clickmart.sources.scratch import TempTables

log = logging.getLogger(__name__)


def extract_to_csv(
    spark: SparkSession,
    export_dir: str,
    start_date: str,
    end_date: str,
    target: str,
    stages: Sequence[str] = FUNNEL_STAGES,
) -> DataFrame:
    """Write the flattened funnel events for a date range as CSV and return them.

    Under `target`, `extracts` is the landing directory for `load_extracts`, and `ambiguous_events`
    holds the events that specify their session ID more than once.
    """
    events_df = filter_funnel_events(
        scan_event_shards(spark, export_dir, start_date, end_date), stages
    )
    flattened_df = flatten_events(events_df)
    extract_name = f"{start_date}-{end_date}"
    run_concurrently(
        spark,
        lambda: write_extract(flattened_df, f"{target}/extracts", extract_name),
        lambda: materialize_table(
            ambiguous_events(events_df), f"{target}/ambiguous_events", extract_name
        ),
    )
    return flattened_df


def extract_to_raw(
    spark: SparkSession, export_dir: str, start_date: str, end_date: str, target: str
) -> DataFrame:
    """Write the funnel events for a date range directly to a raw table, skipping the CSV step.

    Overwrites `raw_events` and the quarantine tables `ambiguous_events` and `misfit_events` under
    `target`. Returns `raw_events`.
    """
    events_df = filter_funnel_events(
        scan_event_shards(spark, export_dir, start_date, end_date)
    )
    valid_df, invalid_df = cast_to_raw_schema(flatten_events(events_df))
    raw_df, *_ = run_concurrently(
        spark,
        lambda: materialize_table(valid_df, target, "raw_events"),
        lambda: materialize_table(
            ambiguous_events(events_df), target, "ambiguous_events"
        ),
        lambda: materialize_table(invalid_df, target, "misfit_events"),
    )
    return raw_df


def quarantine_bad_lines(lines_df: DataFrame, target: str) -> DataFrame:
    """Write invalid lines and their reasons to `rejected_lines` under `target` and return them."""
    return materialize_table(find_rejected_lines(lines_df), target, "rejected_lines")


def load_extracts(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    quarantine_dir: str,
    *,
    location: str | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Append every valid extract in `landing_dir` to the raw `table`, creating it if needed.

    One invalid record rejects its whole extract. Rows are not deduplicated, so loading a directory
    twice duplicates them. Returns a report of the rejected extracts, which is also written under
    `quarantine_dir` along with their invalid lines. See `create_raw_table` for `location` and
    `LandedExtracts` for `line_end`.
    """
    create_raw_table(spark, table, location)
    with TempTables(spark) as temp_tables:
        extracts = LandedExtracts(spark, landing_dir, temp_tables, line_end)
        records_df = extracts.records()
        rejected_lines_df = extracts.numbered(find_rejected_records(records_df))
        by_extract = materialize_table(
            rejected_lines_df, quarantine_dir, "rejected_lines"
        ).groupBy("extract")
        report_df = by_extract.agg(
            count("*").alias("bad_lines"),
            sort_array(collect_set("reason")).alias("reasons"),
        )
        rejected_extracts_df = materialize_table(
            report_df, quarantine_dir, "refused_extracts"
        )
        accepted_df = lookup_join(
            records_df, rejected_extracts_df, ["extract"], "left_anti", selective=True
        )
        parse_records(accepted_df).write.insertInto(table)
    if rejected_count := rejected_extracts_df.count():
        log.warning(
            "%s extracts were kept out of %s; see %s",
            rejected_count,
            table,
            quarantine_dir,
        )
    return rejected_extracts_df


def ingest_via_csv(
    export_df: DataFrame, start_date: str, end_date: str, target: str, table: str
) -> DataFrame:
    """Append the funnel events for a date range to the raw `table` via CSV files.

    Invalid events are quarantined first so they don't cause the whole extract to be rejected.
    `extracts` and the quarantine tables are written to `<target>/<start_date>-<end_date>`. If
    `table` doesn't exist, it is created at `<target>/raw`. Returns the table after the load.
    """
    spark = export_df.sparkSession
    batch_dir = f"{target}/{start_date}-{end_date}"
    events_df = filter_funnel_events(
        export_df.filter(col("event_date").between(start_date, end_date))
    )
    flattened_df = flatten_events(events_df)
    has_valid_year = has_four_digit_year("event_time")
    valid_df, invalid_df = cast_to_raw_schema(flattened_df.filter(has_valid_year))
    invalid_df = invalid_df.unionByName(
        flattened_df.filter(~has_valid_year).withColumn("reason", lit("event_time"))
    )
    run_concurrently(
        spark,
        lambda: write_extract(valid_df, f"{batch_dir}/extracts", "events"),
        lambda: materialize_table(
            ambiguous_events(events_df), batch_dir, "ambiguous_events"
        ),
        lambda: materialize_table(invalid_df, batch_dir, "misfit_events"),
    )
    load_extracts(
        spark, f"{batch_dir}/extracts", table, batch_dir, location=f"{target}/raw"
    )
    return spark.table(table)
