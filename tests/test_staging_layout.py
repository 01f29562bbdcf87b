"""Test the file layout of daily loads in the staging table."""

from pyspark.sql.functions import explode, lit, sequence

from clickmart.plans.refresh import stage_load
from clickmart.sources.warehouse import Warehouse
from tests.building import make_event, table


def test_single_day_load_writes_multiple_files_only_when_large(spark, tmp_path):
    staging = Warehouse(spark, str(tmp_path)).staging
    session_ids = explode(sequence(lit(1).cast("long"), lit(300_000)))
    stage_load(staging, table(spark, [make_event(0)]))
    stage_load(
        staging,
        table(spark, [make_event(1, session=session_id) for session_id in range(50)]),
        1,
    )
    stage_load(
        staging, table(spark, [make_event(2)]).withColumn("session_id", session_ids), 2
    )
    small_batch, large_batch = map(staging.read_batch, staging.batches()[1:])
    assert (small_batch.count(), large_batch.count()) == (50, 300_000)
    assert len(small_batch.inputFiles()) == 1
    assert len(large_batch.inputFiles()) > 1
