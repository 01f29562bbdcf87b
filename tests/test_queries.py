"""Support for comparing registered queries to their SQL on sample, edge-case and empty tables."""

import tomllib
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from clickmart.queries.registry import all_queries
from tests.comparing import assert_same_rows

QUERIES = all_queries()
RESULT_SHAPES = tomllib.loads(
    Path(__file__).with_name("result_shapes.toml").read_text()
)
DATA_DIR_FIXTURES = ("sample_dir", "odd_dir", "empty_dir")
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
    "InArrow",
)


def assert_scalable(plan: str) -> None:
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize(
    "other",
    [
        {"key": ["a", "a"], "x": [1.0, None]},
        {"key": ["a", None], "x": [1.0001, None]},
        {"key": ["a", None], "x": [1.0, float("nan")]},
        {"key": ["a"], "x": [1.0]},
    ],
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows(
            pa.table({"key": ["a", None], "x": [1.0, None]}), pa.table(other)
        )
