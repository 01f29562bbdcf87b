"""Helpers for comparing Spark results with each other and with DuckDB."""

import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "raw_events",
    "raw_event_loads",
    "event_export",
    "extract_lines",
    "shop_orders",
)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that a small DataFrame has exactly these rows, including duplicates, in any order."""
    assert Counter(map(tuple, df.collect())) == Counter(expected)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order, within floating-point tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    schema = pa.schema([field.with_nullable(True) for field in actual.schema])
    # Sort by non-float columns first so that rounding differences can't reorder the rows.
    fields = sorted(schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in fields]
    actual, expected = (
        table.cast(schema).sort_by(sort_keys) for table in (actual, expected)
    )
    for field in fields:
        mismatches = _find_mismatch_indices(actual[field.name], expected[field.name])
        assert not mismatches, (
            f"{field.name} differs in {len(mismatches)} rows, first in "
            f"{actual.take(mismatches[:1]).to_pylist()} != {expected.take(mismatches[:1]).to_pylist()}"
        )


def _find_mismatch_indices(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> list[int]:
    if actual.equals(expected):
        return []
    if not pa.types.is_floating(actual.type):
        return [
            i for i, (left, right) in enumerate(zip(actual, expected)) if left != right
        ]
    is_close = np.isclose(
        actual.to_numpy(), expected.to_numpy(), rtol=1e-11, atol=1e-9, equal_nan=True
    )
    nulls_match = actual.is_null().to_numpy() == expected.is_null().to_numpy()
    return np.flatnonzero(~(is_close & nulls_match)).tolist()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns and rows as a DuckDB query result."""
    assert_same_rows(df, run_sql(sql, data_dir))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text (the final adaptive plan once `df` has been collected)."""
    return df._jdf.queryExecution().executedPlan().toString()


def track_rows_shuffled(
    spark: SparkSession,
) -> AbstractContextManager[Callable[[], int]]:
    """Yield a function that counts the rows shuffled by this thread's jobs in the `with` block."""
    return _track_stage_metric(spark, "shuffleWriteRecords")


def track_rows_read(spark: SparkSession) -> AbstractContextManager[Callable[[], int]]:
    """Like `track_rows_shuffled`, but count the rows read from files."""
    return _track_stage_metric(spark, "inputRecords")


@contextmanager
def _track_stage_metric(
    spark: SparkSession, metric: str
) -> Iterator[Callable[[], int]]:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex

    def get_metric_total() -> int:
        tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
        jvm_sc.listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
        # Spark evicts skipped stages from the status store early, so some may be missing.
        stage_ids = filter(
            tracker.getStageInfo,
            {stage_id for job in jobs for stage_id in job.stageIds},
        )
        stages = map(jvm_sc.statusStore().lastStageAttempt, stage_ids)
        return sum(getattr(stage, metric)() for stage in stages)

    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield get_metric_total
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
