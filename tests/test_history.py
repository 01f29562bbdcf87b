"""Tests for incrementally updating customer history from each load."""

from pyspark.sql.functions import explode, lit, sequence

from clickmart.plans.history import update_customer_history
from clickmart.schemas import CUSTOMERS
from clickmart.sources.warehouse import Warehouse
from tests.building import table
from tests.comparing import assert_rows, track_rows_shuffled


def test_incremental_load_does_not_shuffle_full_history(spark, tmp_path, configured):
    configured("spark.sql.autoBroadcastJoinThreshold", -1)
    warehouse = Warehouse(spark, str(tmp_path))
    ids = explode(sequence(lit(1), lit(20_000)).cast("array<string>"))
    initial_df = table(spark, [(None, "Peru", 1, 1)], CUSTOMERS).withColumn(
        "customer_id", ids
    )
    update_customer_history(warehouse, initial_df, 0, additive=True)
    loads = {
        1: [("1", "Chile", 2, 1), ("2", None, 0, 0), (None, None, 0, 0)],
        2: [("1", "Spain", -3, 0), (None, None, 5, 1)],
    }
    with track_rows_shuffled(spark) as get_rows_shuffled:
        for run_no in (1, 2, 2):
            incremental_df = table(spark, loads[run_no], CUSTOMERS)
            update_customer_history(warehouse, incremental_df, run_no, additive=True)
    assert get_rows_shuffled() < 500
    assert_rows(
        warehouse.customer_history.read().filter(
            "customer_id IS NULL OR customer_id IN ('1', '2')"
        ),
        [
            ("1", 0, 1, "Peru", 1, 1),
            ("1", 1, 2, "Peru", 3, 2),
            ("1", 2, None, "Spain", 0, 2),
            ("2", 0, None, "Peru", 1, 1),
            (None, 1, 2, None, 0, 0),
            (None, 2, None, None, 5, 1),
        ],
    )
