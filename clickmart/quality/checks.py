"""Aggregate-based data quality checks. Checks on the same DataFrame share a single scan."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when

from clickmart.operators.joins import union_by_name

PASS = "PASS"
WARN = "WARN"
FAIL = "FAIL"
ERROR = "ERROR"

RESULT_COLUMNS = (
    "check_no",
    "check_name",
    "table_name",
    "status",
    "value",
    "threshold",
    "note",
)


@dataclass(frozen=True, eq=False)
class Check:
    """Aggregate `rows` to a `value`, and report `severity` unless it meets the `threshold`.

    The threshold is a SQL comparison operator and operand, such as '<= 5'. If the value alone
    can't determine the status, the boolean aggregate `passes` does and the threshold is a label.
    """

    name: str
    table: str
    rows: DataFrame
    value: Column
    note: Column | str
    severity: str = FAIL
    threshold: str = "= 0"
    passes: Column | None = None


def run_checks(checks: Sequence[Check]) -> DataFrame:
    """Return one row per check, in input order and numbered from 1, even for empty tables."""
    checks_by_input = defaultdict(dict)
    for check_no, check in enumerate(checks, start=1):
        checks_by_input[check.rows][check_no] = check
    results = union_by_name(
        _evaluate_checks(df, check_group) for df, check_group in checks_by_input.items()
    )
    return results.coalesce(1).sortWithinPartitions("check_no")


def _evaluate_checks(df: DataFrame, checks: Mapping[int, Check]) -> DataFrame:
    agg_exprs, results = [], []
    for check_no, check in checks.items():
        value_col, note_col, passes_col = (
            f"{prefix}_{check_no}" for prefix in ("value", "note", "passes")
        )
        agg_exprs += [check.value.alias(value_col), lit(check.note).alias(note_col)]
        if check.passes is None:
            passed = expr(f"{value_col} {check.threshold}")
        else:
            passed = col(passes_col)
            agg_exprs.append(check.passes.alias(passes_col))
        status = when(passed, PASS).otherwise(check.severity)
        fields = [
            check_no,
            check.name,
            check.table,
            status,
            col(value_col).cast("double"),
        ]
        fields += [check.threshold, col(note_col).cast("string")]
        results.append(struct(*map(lit, fields)))
    return df.agg(*agg_exprs).select(inline(array(*results))).toDF(*RESULT_COLUMNS)
