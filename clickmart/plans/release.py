"""Write-audit-publish for the marts: build a version, test it, and publish it only if it passes.

Each run writes to its own `run=<number>` directory, which later runs never modify. Publishing is a
single small write of the run number, so readers switch to all three new marts atomically.
"""

import logging
import operator
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import BooleanType, IntegerType, LongType

from clickmart import schemas
from clickmart.functions.ratios import money_sum
from clickmart.operators.joins import lookup_join, combine_aggregates
from clickmart.operators.marts import Marts, build_marts, dim_traffic
from clickmart.operators.staging import CLEANED_COLUMNS, stage_events
from clickmart.plans.verify import (
    summarise_quality_results,
    read_reported_row_count,
    run_suites,
)
from clickmart.quality.schema_tests import RULES
from clickmart.quality.violations import violations_unique
from clickmart.session import run_concurrently
from clickmart.sources.files import glob_paths
from clickmart.sources.parquet import materialize_table, read_table
from clickmart.sources.scratch import materialize
from clickmart.sources.tables import BatchTable

log = logging.getLogger(__name__)

RELEASE_LOG = schemas.make_struct(
    run_no=IntegerType(),
    kept_events=LongType(),
    quarantined_events=LongType(),
    quarantined_revenue=schemas.MONEY,
    failed_tests=LongType(),
    failed_checks=LongType(),
    published=BooleanType(),
    live_run=IntegerType(),
    live_sessions=LongType(),
    live_customers=LongType(),
    live_revenue=schemas.MONEY,
)

_MART_SCHEMAS = dict(
    zip(Marts._fields, (schemas.SESSIONS, schemas.CUSTOMERS, schemas.TRAFFIC))
)


class ReleaseStore:
    """Tracks the runs under a target directory and which one is live."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark, self.target = spark, target
        self.runs = BatchTable(spark, f"{target}/runs", RELEASE_LOG)
        self.published = BatchTable(spark, f"{target}/published", RELEASE_LOG[:1])

    def folder(self, run_no: int) -> str:
        """Return the directory for a run's quarantined events, layers and `quality` results."""
        return f"{self.target}/run={run_no}"

    def next_run(self) -> int:
        """Return the next unused run number, accounting for interrupted runs."""
        run_dirs = glob_paths(self.spark, f"{self.target}/run=*")
        started_runs = (int(run_dir.rpartition("=")[2]) for run_dir in run_dirs)
        return max(0, self.runs.last_number(), *started_runs) + 1

    def live_run(self) -> int | None:
        """Return the latest published run number, or None if nothing has been published."""
        return run_no if (run_no := self.published.last_number()) > 0 else None

    def live_marts(self) -> Marts:
        """Read the marts of the latest published run."""
        if (run_no := self.live_run()) is None:
            raise LookupError(f"No run in {self.target} has passed its tests yet.")
        run_dir = self.folder(run_no)
        mart_schemas = _MART_SCHEMAS.items()
        return Marts(
            *(
                read_table(self.spark, f"{run_dir}/{name}", schema)
                for name, schema in mart_schemas
            )
        )


def publish_tested_marts(
    raw_df: DataFrame, target: str, quarantine: bool = True
) -> bool:
    """Build all layers from `raw_df`, test them, and publish the marts if nothing fails.

    With `quarantine`, invalid events (see `with_failure_reasons`) are quarantined first. Returns
    whether the run was published; its metrics are appended to `ReleaseStore.runs` either way.
    """
    spark = raw_df.sparkSession
    releases = ReleaseStore(raw_df.sparkSession, target)
    run_no = releases.next_run()
    run_dir = releases.folder(run_no)

    def materialize_tables(**tables: DataFrame) -> dict[str, DataFrame]:
        write_jobs = [
            partial(materialize_table, df, run_dir, name) for name, df in tables.items()
        ]
        return dict(zip(tables, run_concurrently(spark, *write_jobs)))

    if quarantine:
        validated_df = _validate_events(raw_df)
    else:
        validated_df = raw_df.selectExpr(
            "*", "CAST(array() AS array<string>) AS reasons", "false AS flawed"
        )
    valid_df = validated_df.filter("NOT flawed").drop("reasons", "flawed")
    tables = materialize_tables(
        stage_events=stage_events(valid_df),
        quarantined_events=validated_df.filter("flawed").drop("flawed"),
    )
    # Staging preserves the valid events' raw columns, so reuse it to avoid revalidating `raw_df`.
    tables["raw_events"] = tables["stage_events"].drop(*CLEANED_COLUMNS)
    tables |= materialize_tables(**build_marts(tables["stage_events"])._asdict())
    summary_df = summarise_quality_results(run_suites(tables, f"{run_dir}/quality"))
    failure_counts = dict(summary_df.select("suite", "failed").collect())
    passed = not any(failure_counts.values())
    if passed:
        releases.published.replace(spark.sql(f"SELECT {run_no} AS run_no"), run_no)
    else:
        log.warning("Run %s is withheld; see %s/quality", run_no, run_dir)

    outcome = {
        "run_no": run_no,
        "failed_tests": failure_counts["schema_test_suite"],
        "failed_checks": failure_counts["quality_report"],
        "published": passed,
        "live_run": releases.live_run(),
    }
    metrics_df = combine_aggregates(
        read_reported_row_count(spark, f"{run_dir}/quality", "raw_events").toDF(
            "kept_events"
        ),
        tables["quarantined_events"].agg(
            count("*").alias("quarantined_events"),
            money_sum("purchase_revenue").alias("quarantined_revenue"),
        ),
        *_compute_live_metrics(releases),
    )
    log_entry_df = metrics_df.withColumns(
        {name: lit(value) for name, value in outcome.items()}
    )
    releases.runs.append(log_entry_df, run_no)
    return passed


def with_failure_reasons(raw_df: DataFrame) -> DataFrame:
    """Add a `reasons` column listing the tests each raw event would fail after cleaning.

    Covers the staging rules, negative revenue, and surrogate key collisions between channels.
    """
    return _validate_events(raw_df).drop("flawed")


def _validate_events(raw_df: DataFrame) -> DataFrame:
    """Add `reasons` (see `with_failure_reasons`) and a `flawed` flag that is cheap to filter on.

    Surrogate keys are computed once per channel; events are only joined to the colliding channels.
    """
    cleaned_df = stage_events(raw_df.select("*", struct("*").alias("event")))
    channels_df = materialize(dim_traffic(stage_events(raw_df)))
    collisions_df = channels_df.join(
        violations_unique(channels_df, "traffic_sk"), "traffic_sk"
    )
    staging_rules = [rule for rule in RULES if rule.model == "stage_events"]
    failure_conditions = {
        **{f"{rule.test_name} {rule.column}": rule.offends() for rule in staging_rules},
        "negative purchase_revenue": col("purchase_revenue") < 0,
        "unique traffic_sk": isnotnull("occurrences"),
    }
    reasons = array_compact(
        array(
            *(when(condition, name) for name, condition in failure_conditions.items())
        )
    )
    is_invalid = coalesce(reduce(operator.or_, failure_conditions.values()), lit(False))
    joined_df = lookup_join(
        cleaned_df, materialize(collisions_df), schemas.CHANNEL, "left"
    )
    return joined_df.select(
        "event.*", reasons.alias("reasons"), is_invalid.alias("flawed")
    )


def _compute_live_metrics(releases: ReleaseStore) -> list[DataFrame]:
    if releases.live_run() is None:
        return [
            releases.spark.sql(
                "SELECT 0 live_sessions, 0 live_customers, 0 live_revenue"
            )
        ]
    sessions_df, customers_df, _ = releases.live_marts()
    revenue = money_sum("session_revenue").alias("live_revenue")
    return [
        sessions_df.agg(count("*").alias("live_sessions"), revenue),
        customers_df.agg(count("*").alias("live_customers")),
    ]
