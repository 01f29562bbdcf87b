"""Data quality checks on the raw table and the marts.

Each `check_*` function defines one or more checks; `checks.run_checks` evaluates any selection.
Unlike the schema tests, these count a null key as a duplicate and a null foreign key as an orphan.
"""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    format_string,
    isnull,
    lit,
    size,
    when,
)

from clickmart.functions.ratios import count_sum, percent
from clickmart.quality.checks import WARN, Check, run_checks
from clickmart.quality.schema_tests import Relationship, Rule, Unique
from clickmart.schemas import FUNNEL_STAGES

Tables = Mapping[str, DataFrame]
Failures = Mapping[Rule, int]

_FACT_TABLE = "fact_sessions"

CHECKED_TABLES = ("raw_events", "fact_sessions", "dim_customers", "dim_traffic")

# Maximum allowed percentage of nulls per column.
NULL_LIMITS = {
    "fact_sessions": {
        "session_id": 0,
        "customer_id": 0,
        "traffic_sk": 5,
        "session_revenue": 0,
    },
    "dim_customers": {"customer_id": 0, "lifetime_value": 1},
    "dim_traffic": {"traffic_sk": 0, "traffic_source": 10},
    "raw_events": {"user_pseudo_id": 0, "event_name": 0},
}

PRIMARY_KEYS = {
    "fact_sessions": "session_id",
    "dim_customers": "customer_id",
    "dim_traffic": "traffic_sk",
}


def quality_report(
    tables: Tables, run_at: datetime | None = None, tested: Failures | None = None
) -> DataFrame:
    """Run all checks and return the results with the UTC run timestamp (by default, now).

    If the schema tests have run on the same tables, pass the output of `collect_key_failures` as
    `tested`. The report is the same, but the keys aren't shuffled a second time.
    """
    checks = [
        *check_row_counts(tables),
        *check_null_rates(tables),
        *check_pk_uniqueness(tables, tested=tested),
        *check_referential_integrity(tables, tested),
        *check_purchase_without_checkout(tables),
        *check_funnel_direction(tables),
        *check_negative_revenue(tables),
        *check_revenue_without_purchase(tables),
        *check_event_coverage(tables),
    ]
    run_timestamp = (
        (run_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%d %H:%M:%S")
    )
    return run_checks(checks).withColumn("run_at", lit(run_timestamp))


def check_row_counts(
    tables: Tables, table_names: Sequence[str] = CHECKED_TABLES
) -> list[Check]:
    """Check that no table is empty."""
    return [
        Check(
            "row_count",
            table_name,
            tables[table_name],
            count("*"),
            "rows",
            threshold="> 0",
        )
        for table_name in table_names
    ]


def check_null_rates(
    tables: Tables, limits: Mapping[str, Mapping[str, float]] = NULL_LIMITS
) -> list[Check]:
    """Check that each column's null percentage, rounded to two decimals, is within its limit."""
    return [
        Check(
            "null_rate",
            table_name,
            tables[table_name],
            coalesce(percent(count_if(isnull(column)), count("*")), lit(0)),
            format_string(
                f"percent of rows without {column}: %d of %d",
                count_if(isnull(column)),
                count("*"),
            ),
            threshold=f"<= {limit}",
        )
        for table_name, column_limits in limits.items()
        for column, limit in column_limits.items()
    ]


def check_pk_uniqueness(
    tables: Tables,
    keys: Mapping[str, str] = PRIMARY_KEYS,
    tested: Failures | None = None,
) -> list[Check]:
    """Check for duplicate or null primary keys, or only nulls if `tested` shows no duplicates."""

    def build_check(table_name: str, key: str) -> Check:
        if tested and tested.get(Unique(table_name, key)) == 0:
            df = tables[table_name]
            value = count_if(isnull(key))
        else:
            df = tables[table_name].select(key)
            value = count("*") - count_distinct(key)
        return Check(
            "pk_uniqueness",
            table_name,
            df,
            value,
            f"rows with a repeated or null {key}",
        )

    return [build_check(table_name, key) for table_name, key in keys.items()]


def check_referential_integrity(
    tables: Tables, tested: Failures | None = None
) -> list[Check]:
    """Check that every session matches a row in each dimension.

    Orphan counts in `tested` exclude null keys, so those are added when a count is reused.
    """

    def build_check(dimension: str) -> Check:
        key = PRIMARY_KEYS[dimension]
        rule = Relationship(_FACT_TABLE, key, dimension, key)
        if tested and rule in tested:
            df = tables[_FACT_TABLE]
            value = count_if(isnull(key)) + tested[rule]
        else:
            key_counts = tables[_FACT_TABLE].groupBy(key).count()
            df = key_counts.join(tables[dimension], key, "left_anti")
            value = count_sum("count")
        note = f"sessions without a row in {dimension}"
        return Check("referential_integrity", _FACT_TABLE, df, value, note, WARN)

    return [build_check("dim_customers"), build_check("dim_traffic")]


def check_purchase_without_checkout(tables: Tables) -> list[Check]:
    """Warn about sessions with a purchase but no checkout."""
    violation_count = count_if(
        (col("is_purchase") == 1) & (col("is_begin_checkout") == 0)
    )
    note = "purchasing sessions without a checkout"
    return [
        Check(
            "funnel_logic",
            _FACT_TABLE,
            tables[_FACT_TABLE],
            violation_count,
            note,
            WARN,
        )
    ]


def check_funnel_direction(tables: Tables) -> list[Check]:
    """Check that purchasing sessions do not outnumber checkout sessions."""
    difference = count_sum("is_begin_checkout") - count_sum("is_purchase")
    note = "checkout sessions minus purchasing sessions"
    return [
        Check(
            "funnel_logic",
            _FACT_TABLE,
            tables[_FACT_TABLE],
            difference,
            note,
            threshold=">= 0",
        )
    ]


def check_negative_revenue(tables: Tables) -> list[Check]:
    """Check that no session has negative revenue."""
    violation_count = count_if(col("session_revenue") < 0)
    note = "sessions with negative revenue"
    return [
        Check("revenue_sanity", _FACT_TABLE, tables[_FACT_TABLE], violation_count, note)
    ]


def check_revenue_without_purchase(tables: Tables) -> list[Check]:
    """Warn about sessions with revenue but no purchase."""
    violation_count = count_if((col("session_revenue") > 0) & (col("is_purchase") == 0))
    note = "sessions with revenue but no purchase"
    return [
        Check(
            "revenue_sanity",
            _FACT_TABLE,
            tables[_FACT_TABLE],
            violation_count,
            note,
            WARN,
        )
    ]


def check_event_coverage(
    tables: Tables, stages: Sequence[str] = FUNNEL_STAGES
) -> list[Check]:
    """Check that every funnel stage occurs in the raw table.

    The reported value is the number of distinct event names, including null.
    """
    event_name = col("event_name")
    missing_exprs = [
        when(count_if(event_name == stage) == 0, stage)
        for stage in dict.fromkeys(stages)
    ]
    missing_stages = array_compact(array(*missing_exprs))
    missing_summary = when(
        size(missing_stages) > 0, array_join(missing_stages, ", ")
    ).otherwise("none")
    return [
        Check(
            "event_coverage",
            "raw_events",
            tables["raw_events"],
            count_distinct(event_name) + (count_if(isnull(event_name)) > 0).cast("int"),
            concat(lit("distinct event names; missing stages: "), missing_summary),
            threshold=f"all {len(stages)} stages occur",
            passes=size(missing_stages) == 0,
        )
    ]
