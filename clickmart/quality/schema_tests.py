"""Define and evaluate column constraints on staging and the marts."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull, when

from clickmart.functions.ratios import count_sum
from clickmart.quality.checks import ERROR, WARN, Check, run_checks
from clickmart.quality.violations import find_orphan_keys, violations_unique
from clickmart.schemas import DEVICES, FUNNEL_STAGES, STAGE_FLAGS


@dataclass(frozen=True)
class Rule:
    """A constraint on one column of a model, with the status to report when it is violated."""

    test_name: ClassVar[str]
    model: str
    column: str
    severity: str = field(default=ERROR, kw_only=True)


@dataclass(frozen=True)
class NotNull(Rule):
    """Counts one failure per row where the column is null."""

    test_name = "not_null"

    def offends(self) -> Column:
        return isnull(self.column)


@dataclass(frozen=True)
class AcceptedValues(Rule):
    """Counts one failure per distinct non-null value not in `values`."""

    test_name = "accepted_values"
    values: Sequence

    def offends(self) -> Column:
        return ~col(self.column).isin(*self.values)


@dataclass(frozen=True)
class Unique(Rule):
    """Counts one failure per non-null value that occurs in multiple rows."""

    test_name = "unique"


@dataclass(frozen=True)
class Relationship(Rule):
    """Counts one failure per row whose non-null key is not in `parent_column` of `parent`."""

    test_name = "relationships"
    parent: str
    parent_column: str


RULES = (
    # Some trackers never send a session id, so a null in staging is only a warning.
    NotNull("stage_events", "session_id", severity=WARN),
    NotNull("stage_events", "user_pseudo_id"),
    NotNull("stage_events", "event_name"),
    AcceptedValues("stage_events", "event_name", FUNNEL_STAGES),
    AcceptedValues("stage_events", "device_category", DEVICES),
    Unique("fact_sessions", "session_id"),
    NotNull("fact_sessions", "session_id"),
    NotNull("fact_sessions", "customer_id"),
    NotNull("fact_sessions", "traffic_sk"),
    NotNull("fact_sessions", "session_revenue"),
    AcceptedValues("fact_sessions", "device_category", DEVICES),
    *[AcceptedValues("fact_sessions", flag, (0, 1)) for flag in STAGE_FLAGS],
    Relationship("fact_sessions", "customer_id", "dim_customers", "customer_id"),
    Relationship("fact_sessions", "traffic_sk", "dim_traffic", "traffic_sk"),
    Unique("dim_customers", "customer_id"),
    NotNull("dim_customers", "customer_id"),
    NotNull("dim_customers", "lifetime_value"),
    NotNull("dim_customers", "total_orders"),
    Unique("dim_traffic", "traffic_sk"),
    NotNull("dim_traffic", "traffic_sk"),
    NotNull("dim_traffic", "traffic_source"),
    NotNull("dim_traffic", "traffic_medium"),
)


def schema_test_suite(
    models: Mapping[str, DataFrame], rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return one row per rule with its failure count and status."""
    violating_rows = _find_violating_rows(models, rules)

    def build_failure_metric(rule: Rule) -> tuple[DataFrame, Column]:
        table = models[rule.model]
        match rule:
            case NotNull():
                return violating_rows[rule.model], count_if(rule.offends())
            case AcceptedValues():
                invalid_value = when(rule.offends(), col(rule.column))
                return violating_rows[rule.model], count_distinct(invalid_value)
            case Unique():
                return violations_unique(table, rule.column), count("*")
            case Relationship(parent=parent, parent_column=parent_column):
                orphan_keys = find_orphan_keys(
                    table, rule.column, models[parent], parent_column
                )
                return orphan_keys, count_sum("occurrences")
        raise TypeError(f"Unknown kind of rule: {rule!r}")

    checks = [
        Check(
            rule.test_name,
            rule.model,
            *build_failure_metric(rule),
            note=rule.column,
            severity=rule.severity,
        )
        for rule in rules
    ]
    return run_checks(checks).select(
        col("table_name").alias("model"),
        col("note").alias("column_name"),
        col("check_name").alias("test_name"),
        col("value").cast("long").alias("failures"),
        "status",
    )


def collect_key_failures(results: DataFrame) -> dict[Rule, int]:
    """Collect `schema_test_suite` failure counts for the declared unique and relationship rules."""
    failure_counts = {
        (row.model, row.column_name, row.test_name): row.failures
        for row in results.collect()
    }
    key_rules = [rule for rule in RULES if isinstance(rule, Unique | Relationship)]
    return {
        rule: failure_counts[rule.model, rule.column, rule.test_name]
        for rule in key_rules
    }


def _find_violating_rows(
    models: Mapping[str, DataFrame], rules: Sequence[Rule]
) -> dict[str, DataFrame]:
    """Filter each model to rows that violate any row-level rule, so those rules share one scan."""
    conditions_by_model: dict[str, list[Column]] = {}
    for rule in rules:
        if isinstance(rule, NotNull | AcceptedValues):
            conditions_by_model.setdefault(rule.model, []).append(rule.offends())
    return {
        name: models[name].filter(reduce(operator.or_, conditions))
        for name, conditions in conditions_by_model.items()
    }
