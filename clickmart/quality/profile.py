"""Column profiling: row counts, distinct counts and null rates."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from clickmart.functions.ratios import count_sum, percent
from clickmart.operators.joins import union_by_name
from clickmart.quality.report import NULL_LIMITS, Tables


def profile_columns(
    tables: Tables, limits: Mapping[str, Mapping[str, float]] = NULL_LIMITS
) -> DataFrame:
    """Compute row, null and exact distinct counts for every column, even in empty tables.

    For columns with a null rate limit, `over_limit` compares the unrounded percentage against it.
    `hidden_by_rounding` flags a violation that passes the quality report, which rounds first.
    """
    counts = union_by_name(
        _profile_table(table_name, df, limits.get(table_name, {}))
        for table_name, df in tables.items()
    )
    null_pct = coalesce(percent("null_rows", "total_rows"), lit(0.0))
    over_limit = col("null_rows") * 100 > col("limit") * col("total_rows")
    return counts.select(
        *counts.drop("limit").columns,
        null_pct.alias("null_pct"),
        col("limit").cast("double").alias("limit_pct"),
        over_limit.alias("over_limit"),
        (over_limit & (null_pct <= col("limit"))).alias("hidden_by_rounding"),
    )


def _profile_table(
    table_name: str, df: DataFrame, limits: Mapping[str, float]
) -> DataFrame:
    """Profile all columns in one scan, with each task aggregating by value before the shuffle."""

    def to_string_expr(column: str, dtype: str) -> str:
        # Local timestamp strings are ambiguous when daylight saving time ends.
        return (
            f"string(unix_micros(`{column}`))"
            if dtype == "timestamp"
            else f"string(`{column}`)"
        )

    string_exprs = ", ".join(
        to_string_expr(*name_and_type) for name_and_type in df.dtypes
    )
    unpivoted = df.selectExpr(f"posexplode(array({string_exprs})) AS (place, cell)")
    value_counts = unpivoted.groupBy("place", "cell").count()
    results = []
    for column_index, column in enumerate(df.columns):
        is_current_column = col("place") == column_index
        limit = limits.get(column)
        metrics = {
            "table_name": lit(table_name),
            "column_name": lit(column),
            "total_rows": count_sum(when(is_current_column, col("count"))),
            "null_rows": count_sum(
                when(is_current_column & isnull("cell"), col("count"))
            ),
            "distinct_values": count_if(is_current_column & isnotnull("cell")),
            "limit": lit(None if limit is None else Decimal(str(limit))).cast(
                "decimal(15,12)"
            ),
        }
        results.append(
            struct(*(metric.alias(name) for name, metric in metrics.items()))
        )
    return value_counts.agg(array(*results).alias("results")).select(inline("results"))
