"""Tests for the duplicate event audit on an event log too large for a single task."""

from pyspark.sql.functions import explode, lit, sequence

from clickmart.quality.audits import duplicate_event_audit
from tests.building import make_event, table
from tests.comparing import assert_rows


def test_audit_parallelism_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr("clickmart.operators.counts.ROWS_PER_TASK", 1000)
    events_df = table(
        spark,
        [make_event(0, user=None), *[make_event(1, "purchase", revenue="2.00")] * 3],
    )
    raw_df = events_df.withColumn("session_id", explode(sequence(lit(1), lit(10_000))))
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "audit")
    try:
        assert_rows(
            duplicate_event_audit(raw_df),
            [
                (20240101, "view_item", 10_000, 10_000, 0, 0),
                (20240101, "purchase", 30_000, 10_000, 20_000, 40_000),
            ],
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("audit"))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert max(stage.numTasks for stage in stages) >= 40
