"""Maintain SCD Type 2 history for the customer dimension, which is overwritten on every run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from clickmart.operators.joins import null_safe_join, split_by_bloom_filter
from clickmart.operators.marts import merge_customers
from clickmart.schemas import CUSTOMERS
from clickmart.sources.scratch import TempTables
from clickmart.sources.tables import KeyedTable
from clickmart.sources.warehouse import Warehouse


def update_customer_history(
    warehouse: Warehouse,
    customers_df: DataFrame,
    run_no: int,
    *,
    additive: bool = False,
) -> None:
    """Insert a version for each new or changed customer and close the previous version.

    Only those versions are written, in a single upsert. Runs must be recorded in order; recording a
    run again is a no-op. Customers dropped by a full refresh keep their last version.

    With `additive`, `customers_df` covers only the events since the last recorded run and is merged
    into the current versions. This avoids shuffling older events and unaffected customers.
    """
    history = warehouse.customer_history
    if run_no <= history.last_number():
        return
    if not additive or not history.batches():
        _upsert_versions(
            history, history.read().filter("valid_to_run IS NULL"), customers_df, run_no
        )
        return
    with TempTables(warehouse.spark) as temp_tables:
        updates_df = temp_tables.store(customers_df.select(*CUSTOMERS.names))
        current_df = temp_tables.store(
            _get_current_versions(history, updates_df.select("customer_id"))
        )
        merged_df = merge_customers(
            current_df.select(*CUSTOMERS.names).union(updates_df)
        )
        _upsert_versions(history, current_df, merged_df, run_no)


def _get_current_versions(history: KeyedTable, customer_ids_df: DataFrame) -> DataFrame:
    """Return the latest version of each given customer that exists in `history`."""
    candidates_df, _ = split_by_bloom_filter(
        history.versions(), customer_ids_df, ["customer_id"]
    )
    matched_df = null_safe_join(
        candidates_df, customer_ids_df, ["customer_id"], "left_semi"
    )
    latest_version = F.max(struct("valid_from_run", *CUSTOMERS.names[1:])).alias("last")
    return (
        matched_df.groupBy("customer_id")
        .agg(latest_version)
        .select("customer_id", "last.*")
    )


def _upsert_versions(
    history: KeyedTable, current_df: DataFrame, customers_df: DataFrame, run_no: int
) -> None:
    attributes = struct(*CUSTOMERS.names[1:])
    joined_df = null_safe_join(
        customers_df.select("customer_id", attributes.alias("now")),
        current_df.select("customer_id", "valid_from_run", attributes.alias("before")),
        ["customer_id"],
        "left",
    )
    versions_df = joined_df.filter("NOT now <=> before").selectExpr(
        "customer_id",
        f"stack(2, valid_from_run, {run_no:d}, before, {run_no:d}, NULL, now)"
        " AS (valid_from_run, valid_to_run, held)",
    )
    history.upsert(versions_df.filter("held IS NOT NULL").select("*", "held.*"), run_no)


def catch_up_customer_history(warehouse: Warehouse) -> None:
    """Call `update_customer_history` for every completed run since the last recorded one."""
    last_recorded_run = warehouse.customer_history.last_number()
    for run in warehouse.runs.batches():
        if run.number > last_recorded_run:
            update_customer_history(
                warehouse, warehouse.customers.read(run.number), run.number
            )
