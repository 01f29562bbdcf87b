"""Tests that operator results are unchanged when every text-reading task fails once and is retried."""

import pytest
from pyspark import TaskContext

from clickmart.llm import blocks, queries
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.simhash_groups,
        queries.token_records,
        queries.context_tree_scores,
        queries.secret_scan,
        queries.personal_data_scan,
        queries.bpe_round_trip,
        queries.repeated_passages,
        queries.exact_repeat_removal,
    ],
)
def test_task_retries_do_not_change_results(
    spark, sample_dir, monkeypatch, tmp_path, query
):
    expected = query(spark, sample_dir).toArrow()
    read_blocks = blocks._blocks

    def fail_first_attempt(batches, block_bytes):
        """Fail the first task attempt after it has emitted rows and written to its files."""
        yield from read_blocks(batches, block_bytes)
        if (task := TaskContext.get()).attemptNumber() == 0:
            (tmp_path / f"lost-{task.taskAttemptId()}").touch()
            raise OSError("a failure that is made up for the test")

    monkeypatch.setattr(blocks, "_blocks", fail_first_attempt)
    assert_same_rows(query(spark, sample_dir).toArrow(), expected)
    assert any(tmp_path.iterdir())
