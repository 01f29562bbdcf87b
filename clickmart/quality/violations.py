"""Find the rows or values that violate a constraint so they can be fixed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from clickmart.operators.counts import count_by
from clickmart.operators.joins import lookup_join


def _count_occurrences(table: DataFrame, column: str) -> DataFrame:
    return (
        table.filter(isnotnull(column))
        .groupBy(column)
        .agg(count("*").alias("occurrences"))
    )


def violations_unique(table: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values with their `occurrences`."""
    value_counts = count_by(table.filter(isnotnull(column)), [column], "occurrences")
    return value_counts.filter(col("occurrences") > 1)


def violations_not_null(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null value in `columns`, with `column_name` naming the column."""
    null_columns = array_compact(array(*[when(isnull(name), name) for name in columns]))
    violating_rows = table.filter(" OR ".join(f"`{name}` IS NULL" for name in columns))
    return violating_rows.select(explode(null_columns).alias("column_name"), "*")


def violations_accepted_values(
    table: DataFrame, accepted: Mapping[str, Sequence]
) -> DataFrame:
    """Return each column's non-null values not in `accepted`, as strings, with `occurrences`."""

    def build_violation_expr(name: str) -> Column:
        value = col(name)
        violation = struct(
            lit(name).alias("column_name"), value.cast("string").alias("bad_value")
        )
        return when(~value.isin(*accepted[name]), violation)

    violation_exprs = [build_violation_expr(name) for name in accepted]
    return (
        table.filter(coalesce(*violation_exprs).isNotNull())
        .select(inline(array_compact(array(*violation_exprs))))
        .groupBy("column_name", "bad_value")
        .agg(count("*").alias("occurrences"))
    )


def find_orphan_keys(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return non-null foreign keys missing from `parent`, with their `occurrences` in `child`."""
    parent_keys = parent.select(col(parent_column).alias(column)).distinct()
    return _count_occurrences(child, column).join(parent_keys, column, "left_anti")


def violations_relationship(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return the child rows whose non-null foreign key has no matching parent row."""
    orphan_keys = find_orphan_keys(child, column, parent, parent_column).select(column)
    return lookup_join(child, orphan_keys, [column], "left_semi")
