"""Run the clickstream jobs from a shell or a scheduler."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from clickmart.operators.joins import union_by_name
from clickmart.plans import (
    end_to_end,
    history,
    ingest,
    publish,
    refresh,
    release,
    verify,
)
from clickmart.quality.orders import reconcile_orders
from clickmart.queries.registry import all_queries
from clickmart.schemas import EVENT_EXPORT, LOADED_EVENTS, ORDERS, RAW_EVENTS
from clickmart.sources.parquet import materialize_table, read_table
from clickmart.sources.warehouse import Warehouse
from clickmart.streaming import checkouts, events, marts, monitors
from clickmart.streaming.job import read_landing_stream

log = logging.getLogger("clickmart")

STREAMS = {
    "extract": events.extract_events,
    "stage": events.stage_arrivals,
    "hourly-funnel": monitors.watch_hourly_funnel,
    "load-quality": monitors.watch_load_quality,
    "abandoned-checkouts": checkouts.watch_abandoned_checkouts,
}
STREAMS_AFTER_HISTORY = {
    "drop-resent": events.drop_resent_events,
    "sessions": marts.maintain_sessions,
    "customers": marts.maintain_customers,
}

_CLI_OPTIONS = {
    "export": {"help": "folder of the nested export, partitioned by event_date"},
    "first-day": {"help": "first shard to read, yyyymmdd"},
    "last-day": {"help": "last shard to read, yyyymmdd"},
    "landing": {"help": "folder in which files arrive"},
    "table": {"help": "raw table in the catalog, namespace.name"},
    "raw": {
        "nargs": "+",
        "help": "raw events: Parquet paths, or table:NAME for a catalog table",
    },
    "orders": {"help": f"Parquet table of {', '.join(ORDERS.names)}"},
    "warehouse": {"help": "root folder of staging and the marts"},
    "target": {"help": "folder for the results"},
    "data": {"help": "folder of the input tables"},
}


def _read_raw_events(spark: SparkSession, sources: Sequence[str]) -> DataFrame:
    return union_by_name(
        (
            spark.table(source.removeprefix("table:"))
            if source.startswith("table:")
            else read_table(spark, source, RAW_EVENTS)
        )
        for source in sources
    )


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Extract the funnel events in a date range from the export to CSV."""
    ingest.extract_to_csv(
        spark, args.export, args.first_day, args.last_day, args.target
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load CSV extracts into the raw table, accepting or rejecting each as a whole."""
    rejected = ingest.load_extracts(
        spark, args.landing, args.table, args.target, location=args.location
    )
    rejected.show(truncate=False)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Stage new raw events and refresh the marts."""
    warehouse = Warehouse(spark, args.warehouse)
    refresh.refresh_marts(
        warehouse, _read_raw_events(spark, args.raw), args.load_no, args.full_refresh
    )
    warehouse.runs.read().orderBy("run_no", ascending=False).show(truncate=False)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Restage the given days from the full raw log to pick up late-arriving events."""
    refresh.backfill_days(
        Warehouse(spark, args.warehouse), _read_raw_events(spark, args.raw), args.days
    )


def _update_history(spark: SparkSession, args: Namespace) -> None:
    """Update the customer history with the changes from runs since the last update."""
    history.catch_up_customer_history(Warehouse(spark, args.warehouse))


def _release(spark: SparkSession, args: Namespace) -> None:
    """Build and test the marts, and publish them if they pass; otherwise exit with status 1."""
    if not release.publish_tested_marts(
        _read_raw_events(spark, args.raw), args.target, not args.keep_flawed
    ):
        raise verify.QualityGateError("the marts were not published")


def _load_raw(spark: SparkSession, args: Namespace) -> None:
    """Load a date range of the export into the raw table via CSV, quarantining invalid rows."""
    export = read_table(spark, args.export, EVENT_EXPORT)
    ingest.ingest_via_csv(
        export, args.first_day, args.last_day, args.target, args.table
    )


def _check(spark: SparkSession, args: Namespace) -> None:
    """Run the schema tests and quality checks; exit with status 1 if any fails."""
    tables = {
        "raw_events": _read_raw_events(spark, args.raw),
        **Warehouse(spark, args.warehouse).models(),
    }
    results = verify.run_suites(tables, args.target)
    verify.summarise_quality_results(results).show()
    verify.enforce_quality_gate(results)


def _reconcile(spark: SparkSession, args: Namespace) -> None:
    """Reconcile tracked purchases with the shop's orders and write a finding for each."""
    findings = reconcile_orders(
        _read_raw_events(spark, args.raw), spark.read.parquet(args.orders)
    )
    materialized = materialize_table(findings, args.target, "order_reconciliation")
    materialized.groupBy("finding").agg(count("*"), F.sum("difference")).show()


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Write the mart exports, analysis reports and dashboard tables for the last completed run."""
    version = Warehouse(spark, args.warehouse).marts()
    publish.export_marts(version, f"{args.target}/marts")
    publish.export_analysis_reports(version, f"{args.target}/reports")
    publish.refresh_dashboard(version, f"{args.target}/dashboard")


def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Run the full pipeline from the nested export to the channel and device report."""
    report = end_to_end.run_channel_report_pipeline(
        spark, args.export, args.first_day, args.last_day, args.target
    )
    report.show(truncate=False)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the session table's upserts to speed up reports after large loads."""
    Warehouse(spark, args.warehouse).sessions.compact()


def _list_superseded(spark: SparkSession, args: Namespace) -> None:
    """List the warehouse directories that are no longer needed."""
    for path in Warehouse(spark, args.warehouse).superseded():
        print(path)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on incoming Parquet files."""
    schema = EVENT_EXPORT if args.job == "extract" else LOADED_EVENTS
    stream = read_landing_stream(spark, args.landing, schema, args.files_per_batch)
    if args.job in STREAMS:
        job = STREAMS[args.job](stream, args.target)
    else:
        empty_events = spark.createDataFrame([], RAW_EVENTS).limit(0)
        historical_events = (
            _read_raw_events(spark, args.history) if args.history else empty_events
        )
        job = STREAMS_AFTER_HISTORY[args.job](stream, args.target, historical_events)
    if args.every is None:
        job.drain()
    else:
        job.start(args.every)
        spark.streams.awaitAnyTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a registered query on a data directory."""
    result = all_queries()[args.name](spark, args.data)
    if args.output is None:
        result.show(truncate=False)
    else:
        result.write.parquet(args.output)


def _format_query_catalogue() -> str:
    summaries = {
        name: query.__doc__.splitlines()[0] for name, query in all_queries().items()
    }
    return "queries:\n" + "\n".join(
        f"  {name}\n      {text}" for name, text in summaries.items()
    )


def _parse_day(text: str) -> int | None:
    return None if text == "null" else int(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clickmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *required: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        for option in required:
            sub.add_argument(f"--{option}", required=True, **_CLI_OPTIONS[option])
        return sub

    add_command("extract", _extract, "export", "first-day", "last-day", "target")

    sub = add_command("load", _load, "landing", "table", "target")
    sub.add_argument(
        "--location", help="folder for the namespace; needed without a metastore"
    )

    sub = add_command("refresh", _refresh, "raw", "warehouse")
    sub.add_argument(
        "--load-no", type=int, help="number of this delivery, for the run log"
    )
    sub.add_argument(
        "--full-refresh", action="store_true", help="rebuild everything from --raw"
    )

    sub = add_command("backfill", _backfill, "raw", "warehouse")
    sub.add_argument(
        "--days", required=True, nargs="+", type=_parse_day, help="yyyymmdd, or null"
    )

    sub = add_command("release", _release, "raw", "target")
    sub.add_argument("--keep-flawed", action="store_true", help="quarantine no events")

    add_command(
        "hand-over", _load_raw, "export", "first-day", "last-day", "target", "table"
    )
    add_command("history", _update_history, "warehouse")
    add_command("check", _check, "raw", "warehouse", "target")
    add_command("reconcile", _reconcile, "raw", "orders", "target")
    add_command("publish", _publish, "warehouse", "target")
    add_command("rebuild", _rebuild, "export", "first-day", "last-day", "target")
    add_command("compact", _compact, "warehouse")
    add_command("superseded", _list_superseded, "warehouse")

    sub = add_command("stream", _stream, "landing", "target")
    sub.add_argument("job", choices=[*STREAMS, *STREAMS_AFTER_HISTORY])
    sub.add_argument("--history", **_CLI_OPTIONS["raw"])
    sub.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    sub.add_argument(
        "--files-per-batch", type=int, help="most files in one micro-batch"
    )

    sub = add_command("query", _query, "data")
    sub.add_argument("name", choices=all_queries(), metavar="name", help="see below")
    sub.epilog, sub.formatter_class = (
        _format_query_catalogue(),
        argparse.RawDescriptionHelpFormatter,
    )
    sub.add_argument(
        "--output", help="new Parquet folder for the result; else it is shown"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(SparkSession.builder.appName("clickmart").getOrCreate(), args)
    except verify.QualityGateError as exc:
        log.error("Quality gate closed: %s", exc)
        return 1
    return 0
