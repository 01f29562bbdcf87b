"""Warehouse tables: staging, the three marts and the run log.

Run n writes batch n of every table, then commits by writing its log entry. Readers use the log, so
they see consistent marts from a completed run even if the next is in progress or failed partway.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType, LongType, StringType, TimestampType

from clickmart import schemas
from clickmart.operators.incremental import get_high_water_mark, event_date_filter
from clickmart.operators.joins import lookup_join
from clickmart.operators.marts import Marts
from clickmart.sources.files import glob_paths
from clickmart.sources.tables import Batch, BatchTable, KeyedTable

DAYS = "days"
_KEY_PREFIX = "by-"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

TRACKED_SESSIONS = schemas.extend_schema(schemas.SESSIONS, last_load_no=IntegerType())

CUSTOMER_HISTORY = schemas.make_struct(
    customer_id=StringType(),
    valid_from_run=IntegerType(),
    valid_to_run=IntegerType(),
    **{field.name: field.dataType for field in schemas.CUSTOMERS[1:]},
)

RUN_LOG = schemas.make_struct(
    run_no=IntegerType(),
    load_no=IntegerType(),
    admitted_events=LongType(),
    sessions_inserted=LongType(),
    sessions_updated=LongType(),
    high_water=TimestampType(),
    staged_rows=LongType(),
    session_rows=LongType(),
    customer_rows=LongType(),
    traffic_rows=LongType(),
    revenue=schemas.MONEY,
)


class StagingTable(BatchTable):
    """Cleaned events with their load number, partitioned by `event_date`."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark, folder, schemas.LOADED_EVENTS, partition_by=["event_date"]
        )

    def high_water(self, as_of: int | None = None) -> int | None:
        """Return the high-water mark in epoch microseconds, or None if no row has a timestamp.

        A load only accepts rows newer than all previous ones, so the search stops at the latest
        load with a timestamp instead of scanning the whole table.
        """
        timestamps = []
        for batch in reversed(self.batches(as_of)):
            max_timestamp = get_high_water_mark(self.read_batch(batch))
            if max_timestamp is not None:
                timestamps.append(max_timestamp)
                if batch.kind != DAYS:
                    break
        return max(timestamps, default=None)

    def replace_days(self, rows: DataFrame) -> None:
        """Overwrite the `event_date` partitions present in `rows`, including the null partition."""
        self._write(rows, DAYS, None)

    def replace_keys(self, rows: DataFrame, key: str) -> None:
        """Delete the rows whose `key` appears in `rows`, then insert `rows`. Nulls never match."""
        self._write(rows, _KEY_PREFIX + self.schema[key].name, None)

    def days(self, batch: Batch) -> list[int | None]:
        """List the event dates written by a batch, parsed from its partition folder names."""
        folders = glob_paths(self.spark, f"{batch.path}/event_date=*")
        partition_values = (folder.rpartition("=")[2] for folder in folders)
        return [
            None if value == _NULL_PARTITION else int(value)
            for value in partition_values
        ]

    def _current_rows(self, batches: list[Batch]) -> DataFrame:
        """Return current rows, pruning overwritten days and joining only possibly replaced rows."""
        rows = self._scan(batches)
        for batch in batches:
            if batch.kind == DAYS:
                is_replaced = (col("batch") < batch.number) & event_date_filter(
                    self.days(batch)
                )
                rows = rows.filter(~is_replaced.eqNullSafe(True))
        for kind in sorted(
            {batch.kind for batch in batches if batch.kind.startswith(_KEY_PREFIX)}
        ):
            key = kind.removeprefix(_KEY_PREFIX)
            updates = self._scan([batch for batch in batches if batch.kind == kind])
            latest = (
                updates.dropna(subset=key)
                .groupBy(key)
                .agg(F.max("batch").alias("valid_from"))
            )
            rows = lookup_join(rows, latest, [key], "left", store=False, selective=True)
            rows = rows.filter("valid_from IS NULL OR batch >= valid_from").drop(
                "valid_from"
            )
        return rows


class Warehouse:
    """Stateless access to the tables under a warehouse root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.staging = StagingTable(spark, f"{root}/stage_events")
        self.sessions = KeyedTable(
            spark, f"{root}/fact_sessions", TRACKED_SESSIONS, ["session_id"]
        )
        self.customers = BatchTable(spark, f"{root}/dim_customers", schemas.CUSTOMERS)
        self.traffic = BatchTable(spark, f"{root}/dim_traffic", schemas.TRAFFIC)
        self.runs = BatchTable(spark, f"{root}/runs", RUN_LOG)
        self.customer_history = KeyedTable(
            spark,
            f"{root}/customer_history",
            CUSTOMER_HISTORY,
            ["customer_id", "valid_from_run"],
        )

    def finished_run(self) -> int:
        """Return the number of the latest run that wrote all its tables."""
        run_no = self.runs.last_number()
        if run_no < 0:
            raise LookupError(
                f"No finished run in {self.root}; refresh the warehouse first."
            )
        return run_no

    def marts(self, run_no: int | None = None) -> Marts:
        """Read the marts as of `run_no` (default: the latest completed run)."""
        run_no = self.finished_run() if run_no is None else run_no
        return Marts(
            self.sessions.read(run_no).drop("last_load_no"),
            self.customers.read(run_no),
            self.traffic.read(run_no),
        )

    def models(self) -> dict[str, DataFrame]:
        """Return the staging table and marts by name, as of the latest completed run."""
        run_no = self.finished_run()
        staged = self.staging.read(run_no).drop("load_no")
        return {"stage_events": staged, **self.marts(run_no)._asdict()}

    def superseded(self) -> list[str]:
        """List the folders no longer needed by the latest completed run or any later run."""
        run_no = self.finished_run()
        tables = (self.staging, self.sessions, self.customers, self.traffic)
        return [path for table in tables for path in table.superseded(run_no)]
