"""Helpers to start, drain and replay streaming jobs."""

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from clickmart.operators.incremental import collect_distinct_values
from clickmart.sources.tables import BatchTable

_start_lock = Lock()


@dataclass(frozen=True)
class StreamJob:
    """A job's configured stream writers and a `read` callback that returns their current output.

    Checkpoints and tables are stored under one target folder. Rebuilding the job with the same
    folder resumes it with exactly-once semantics. `tables` are exposed for maintenance between
    runs, and `settings` override the session configuration for the job's streams.
    """

    writers: Sequence[DataStreamWriter]
    read: Callable[[], DataFrame]
    tables: Sequence[BatchTable] = ()
    settings: Mapping[str, object] = field(default_factory=dict)

    def start(self, interval: str = "1 minute") -> list[StreamingQuery]:
        """Start the streaming queries, polling for new files every `interval`."""
        return [
            self._start(writer.trigger(processingTime=interval))
            for writer in self.writers
        ]

    def drain(self) -> None:
        """Process all available data, then stop."""
        queries = []
        try:
            for writer in self.writers:
                queries.append(self._start(writer.trigger(availableNow=True)))
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        # A stream copies the session config on start, so the original can be restored immediately.
        conf = writer._spark.conf
        with _start_lock, ExitStack() as stack:
            for key, value in self.settings.items():
                stack.callback(conf.set, key, conf.get(key))
                conf.set(key, value)
            return writer.start()


def read_landing_stream(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in a landing folder as a stream.

    Uses a separate session with the same config, so a job's `settings` don't affect other queries.
    """
    stream_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - stream_session.conf.getAll.items():
        stream_session.conf.set(key, value)
    reader = stream_session.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def file_sink(rows: DataFrame, target: str, name: str) -> DataStreamWriter:
    """Build an exactly-once append sink for the Parquet table `name` under `target`."""
    return rows.writeStream.format("parquet").options(
        path=f"{target}/{name}", checkpointLocation=f"{target}/progress/{name}"
    )


def batch_sink(
    rows: DataFrame,
    target: str,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Pass micro-batches to `process_batch`, numbered from 1 to reserve 0 for the initial load.

    After a failure, Spark retries a micro-batch with the same number, which `BatchTable` skips if
    already committed. Checkpoints are stored under `name`, so jobs can share a `target`.
    """
    return (
        rows.writeStream.outputMode("update")
        .option("checkpointLocation", f"{target}/progress/{name}")
        .foreachBatch(lambda batch, batch_id: process_batch(batch, batch_id + 1))
    )


def replay_as_stream(
    rows: DataFrame,
    load_col: str,
    build_job: Callable[[DataFrame, str], StreamJob],
    folder: str,
) -> DataFrame:
    """Replay stored rows through a streaming job, simulating arrival in `load_col` order.

    The job processes the first half of the loads and stops. A new job then resumes from the
    checkpoint to process the rest. Returns the job's output table.
    """
    spark = rows.sparkSession
    landing = f"{folder}/landing"
    load_ids = collect_distinct_values(rows, load_col)
    in_first_half = col(load_col).isin(load_ids[: len(load_ids) // 2]).eqNullSafe(True)
    for batch in (rows.filter(in_first_half), rows.filter(~in_first_half)):
        batch.write.mode("append").parquet(landing)
        job = build_job(
            read_landing_stream(spark, landing, rows.schema), f"{folder}/target"
        )
        job.drain()
    return job.read()
