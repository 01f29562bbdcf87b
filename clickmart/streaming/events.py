"""Append-only event streams. They use no watermark, so late-arriving rows are always kept."""

from pyspark.sql import DataFrame

from clickmart.operators.extract import (
    ambiguous_events,
    filter_funnel_events,
    flatten_events,
)
from clickmart.operators.incremental import filter_duplicate_candidates
from clickmart.operators.joins import null_safe_join
from clickmart.operators.staging import stage_events
from clickmart.schemas import EVENT_COLUMNS, RAW_EVENTS
from clickmart.sources.parquet import read_table
from clickmart.sources.tables import BatchTable
from clickmart.streaming.job import StreamJob, batch_sink, file_sink


def extract_events(export: DataFrame, target: str) -> StreamJob:
    """Flatten incoming funnel events and quarantine those with an ambiguous session."""
    events = filter_funnel_events(export)
    flat_events = flatten_events(events)
    return StreamJob(
        [
            file_sink(flat_events, target, "funnel_events"),
            file_sink(ambiguous_events(events), target, "ambiguous_events"),
        ],
        lambda: read_table(
            export.sparkSession, f"{target}/funnel_events", flat_events.schema
        ),
    )


def stage_arrivals(raw: DataFrame, target: str) -> StreamJob:
    """Clean incoming events and append them to a staging table partitioned by `event_date`."""
    staged = stage_events(raw)
    return StreamJob(
        [file_sink(staged, target, "stage_events").partitionBy("event_date")],
        lambda: read_table(raw.sparkSession, f"{target}/stage_events", staged.schema),
    )


def drop_resent_events(raw: DataFrame, target: str, history: DataFrame) -> StreamJob:
    """Deduplicate incoming events and append those not already in the static `history`.

    Duplicates can arrive at any time, so streaming state could never be evicted. Events are checked
    against the stored table instead, reading only the dates present in each micro-batch.
    """
    table = BatchTable(
        raw.sparkSession, f"{target}/new_events", RAW_EVENTS, ["event_date"]
    )

    def process_batch(batch: DataFrame, batch_number: int) -> None:
        incoming = batch.select(*EVENT_COLUMNS)
        existing = history.select(*EVENT_COLUMNS).unionByName(table.read())
        existing = filter_duplicate_candidates(
            existing, incoming, store=False
        ).distinct()
        table.append(
            null_safe_join(incoming.distinct(), existing, EVENT_COLUMNS, "left_anti"),
            batch_number,
        )

    return StreamJob(
        [batch_sink(raw, target, "new_events", process_batch)], table.read, [table]
    )
