"""Parquet tables updated in atomic, numbered batches.

Plain Parquet has no MERGE or transactions. Each change is a regular Spark write to its own folder,
`batch=<number>/kind=<kind>`, and is committed once Spark writes the `_SUCCESS` marker. Write cost
therefore scales with the change rather than the table, and readers never see partial writes.
Writes are idempotent per batch number, which makes restarts safe.

A table supports one writer at a time. Committed batches are never deleted: `superseded` lists the
ones that a storage retention policy can safely remove.
"""

import re
from collections.abc import Callable, Sequence
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr, lit, max_by, pmod, struct, xxhash64
from pyspark.sql.types import BooleanType, LongType, StringType, StructType

from clickmart.operators.joins import (
    null_safe_join,
    split_by_bloom_filter,
    union_by_name,
)
from clickmart.schemas import extend_schema
from clickmart.sources.catalog import read_bucketed, write_bucketed
from clickmart.sources.files import create_marker, glob_paths, get_folder_size

FULL, APPEND, UPSERT = "full", "append", "upsert"

COMPACTED = "compacted"
"""Batch kind for a snapshot that rewrites all rows without changing them."""

MIN_OVERRIDES = 16
MIN_OVERRIDE_SHARE = 0.2
"""Compaction runs once batches that override older rows reach this count and share of table bytes.

This keeps compaction cost proportional to the size of the changes, regardless of table size.
"""

_SNAPSHOT_KINDS = (FULL, COMPACTED)
_BUCKETS_MARKER = "_BUCKETS_"
_UNFILTERED_BYTES = 64 << 20
_COMMITTED_BATCH_PATTERN = re.compile(r"(.*/batch=(\d+)/kind=([^/]+))/_SUCCESS")


class Batch(NamedTuple):
    """A committed write."""

    number: int
    kind: str
    path: str


class BatchTable:
    """A table that supports overwrites, appends and reads as of any batch."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.partition_by = list(partition_by)
        self._stored_schema = schema
        # Batches are immutable, so cache them to avoid relisting the large snapshot on every read.
        self._open = lru_cache(maxsize=8)(self._open_folders)

    def batches(self, as_of: int | None = None) -> list[Batch]:
        """List the batches a read needs, oldest first: the latest snapshot and all later ones."""
        return self._since_last(_SNAPSHOT_KINDS, as_of)

    def changes(self, as_of: int | None = None) -> list[Batch]:
        """List the batches from the latest full overwrite onwards, excluding compactions."""
        return [
            batch
            for batch in self._since_last([FULL], as_of)
            if batch.kind != COMPACTED
        ]

    def last_number(self) -> int:
        """Return the latest batch number, or -1 if the table was never written."""
        return max((batch.number for batch in self._finished()), default=-1)

    def superseded(self, as_of: int | None = None) -> list[str]:
        """List the folders no longer needed to read batch `as_of` or any later batch."""
        required = self.batches(as_of)
        committed = self._finished()
        return [
            batch.path
            for batch in committed[: committed.index(required[0]) if required else 0]
        ]

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table as of batch `as_of` (default: latest). An unwritten table is empty."""
        return self._current_rows(self.batches(as_of)).select(*self.schema.names)

    def read_batch(self, batch: Batch) -> DataFrame:
        """Read the rows written by a single batch."""
        return self._scan([batch]).select(*self.schema.names)

    def replace(self, rows: DataFrame, number: int | None = None) -> None:
        """Overwrite the table with `rows` as batch `number` (default: next)."""
        self._write(rows, FULL, number)

    def append(self, rows: DataFrame, number: int | None = None) -> None:
        """Append `rows` as batch `number` (default: next)."""
        self._write(rows, APPEND, number)

    def compact(self) -> None:
        """Rewrite the table as one batch under the latest number, so reads are plain scans."""
        batches = self.batches()
        if len(batches) > 1:
            self._save(self._current_rows(batches), COMPACTED, batches[-1].number)

    def _current_rows(self, batches: list[Batch]) -> DataFrame:
        return self._scan(batches)

    def _finished(self) -> list[Batch]:
        markers = glob_paths(self.spark, f"{self.folder}/batch=*/kind=*/_SUCCESS")
        matches = map(_COMMITTED_BATCH_PATTERN.fullmatch, markers)
        batches = [Batch(int(match[2]), match[3], match[1]) for match in matches]
        return sorted(
            batches, key=lambda batch: (batch.number, batch.kind in _SNAPSHOT_KINDS)
        )

    def _since_last(self, kinds: Sequence[str], as_of: int | None) -> list[Batch]:
        batches = [
            batch
            for batch in self._finished()
            if as_of is None or batch.number <= as_of
        ]
        start = max(
            (i for i, batch in enumerate(batches) if batch.kind in kinds), default=0
        )
        return batches[start:]

    def _scan(self, batches: Sequence[Batch]) -> DataFrame:
        """Read all rows written by `batches`, including each row's `batch` number."""
        if len(batches) > 1 and batches[0].kind in _SNAPSHOT_KINDS:
            return self._scan(batches[:1]).unionByName(self._scan(batches[1:]))
        return self._open(*[batch.path for batch in batches])

    def _open_folders(self, *paths: str) -> DataFrame:
        schema = extend_schema(self._stored_schema, batch=LongType(), kind=StringType())
        reader = self.spark.read.schema(schema)
        if paths:
            reader = reader.option("basePath", self.folder)
        return reader.parquet(*paths)

    def _write(self, rows: DataFrame, kind: str, number: int | None) -> None:
        last_number = self.last_number()
        if number is None:
            number = last_number + 1
        if number <= last_number:
            return
        self._save(rows, kind, number)
        if self._is_worth_compacting():
            self.compact()

    def _is_worth_compacting(self) -> bool:
        batches = self.batches()
        overrides = [
            batch for batch in batches if batch.kind not in (*_SNAPSHOT_KINDS, APPEND)
        ]
        if len(overrides) < MIN_OVERRIDES:
            return False
        sizes = {batch: get_folder_size(self.spark, batch.path) for batch in batches}
        return sum(map(sizes.get, overrides)) >= MIN_OVERRIDE_SHARE * sum(
            sizes.values()
        )

    def _save(self, rows: DataFrame, kind: str, number: int) -> None:
        if self.partition_by:
            # Rebalance to limit files per partition while splitting skewed ones across tasks.
            # Changes mostly hit one partition, so salt them across all cores (small ones coalesce).
            keys = self.partition_by
            if kind not in _SNAPSHOT_KINDS:
                num_cores = lit(self.spark.sparkContext.defaultParallelism)
                rows = rows.withColumn("_lot", pmod(xxhash64(*rows.columns), num_cores))
                keys = [*keys, "_lot"]
            rows = rows.hint("rebalance", *keys)
        self._writer(rows).parquet(
            self._path(kind, number), partitionBy=self.partition_by
        )

    def _path(self, kind: str, number: int) -> str:
        return f"{self.folder}/batch={number}/kind={kind}"

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        # Overwrite mode only ever replaces partial output from an uncommitted attempt.
        return (
            rows.to(self._stored_schema)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        )


class KeyedTable(BatchTable):
    """A table with one row per key, updated by upserts. Key matching is null-safe.

    Snapshots are bucketed and sorted by key, so merges and reads shuffle only the keys joined to
    them. The few rows with a null in their key are processed with the incremental batches, because
    bucketed joins require plain equality. Partitioned tables use pruning instead of bucketing.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, folder, schema, partition_by)
        self.key = list(key)
        self._stored_schema = extend_schema(schema, _deleted=BooleanType())
        self._has_null_key = expr(" OR ".join(f"`{name}` IS NULL" for name in key))
        self._open_buckets = lru_cache(maxsize=2)(self._read_buckets)

    def upsert(
        self,
        rows: DataFrame,
        number: int | None = None,
        replacing: DataFrame | None = None,
    ) -> None:
        """Insert or update `rows` by key. Keys must be unique within `rows`.

        Keys in `replacing` must be distinct, and are deleted if they have no match in `rows`.
        """
        if replacing is not None:
            tombstones = replacing.selectExpr(
                *self.key, "true AS _deleted", "0 AS batch"
            )
            rows = self._newest(
                union_by_name([rows.withColumn("batch", lit(1)), tombstones])
            )
        self._write(rows, UPSERT, number)

    def merge(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        number: int | None = None,
        within: Column | None = None,
    ) -> None:
        """Aggregate `updates` and matching stored rows with `merge_fn`, then upsert the result."""
        self.upsert(
            merge_fn(self.rows_for(updates, within).unionByName(updates)), number
        )

    def read_columns(
        self, columns: Sequence[str], as_of: int | None = None
    ) -> DataFrame:
        """Like `read`, but read only the key and `columns`.

        A `select` after `read` would still scan and shuffle every column of the upserted rows.
        """
        schema = StructType([self.schema[name] for name in (*self.key, *columns)])
        return KeyedTable(self.spark, self.folder, schema, self.key).read(as_of)

    def versions(self) -> DataFrame:
        """Scan current and outdated row versions without deduplicating, to find keys by value."""
        return self._scan(self.batches()).select(*self.schema.names)

    def rows_for(
        self, lookup_keys: DataFrame, within: Column | None = None
    ) -> DataFrame:
        """Return the current rows whose key appears in `lookup_keys`.

        `within` prunes the scan, and must be true for every version of those rows.
        """
        keys = lookup_keys.select(*self.key).distinct()
        batches = self.batches()
        bucketed, unbucketed = self._join_buckets(batches, keys, "left_semi")
        if within is not None:
            unbucketed = unbucketed.filter(within)
        unbucketed_batches = batches[len(bucketed) :]
        if (
            sum(get_folder_size(self.spark, batch.path) for batch in unbucketed_batches)
            > _UNFILTERED_BYTES
        ):
            typed_keys = keys.to(StructType([self.schema[name] for name in self.key]))
            unbucketed, _ = split_by_bloom_filter(unbucketed, typed_keys, self.key)
        unbucketed = null_safe_join(unbucketed, keys, self.key, "left_semi")
        return self._live(union_by_name([unbucketed, *bucketed]))

    def _current_rows(self, batches: list[Batch]) -> DataFrame:
        if len(batches) <= 1:
            return self._scan(batches).filter("_deleted IS NULL")
        changed_keys = self._scan(batches[1:]).select(*self.key)
        unchanged, unbucketed = self._join_buckets(batches, changed_keys, "left_anti")
        return union_by_name([self._live(unbucketed), *unchanged]).select(
            *self.schema.names
        )

    def _join_buckets(
        self, batches: list[Batch], keys: DataFrame, how: str
    ) -> tuple[list[DataFrame], DataFrame]:
        """Return the bucketed rows (if any) joined to `keys`, and all other row versions."""
        markers = batches and glob_paths(
            self.spark, f"{batches[0].path}/{_BUCKETS_MARKER}*"
        )
        if not markers:
            return [], self._scan(batches)
        num_buckets = int(markers[0].rpartition(_BUCKETS_MARKER)[2])
        if num_buckets != self._new_buckets():
            keys = keys.repartition(num_buckets, *self.key)
        joined = self._open_buckets(batches[0], num_buckets).join(keys, self.key, how)
        null_key_rows = self._scan(batches[:1]).filter(self._has_null_key)
        return [joined], null_key_rows.union(self._scan(batches[1:]))

    def _read_buckets(self, batch: Batch, num_buckets: int) -> DataFrame:
        rows = read_bucketed(self.spark, self.schema, batch.path, self.key, num_buckets)
        return rows.filter(~self._has_null_key).withColumn(
            "batch", lit(batch.number).cast("long")
        )

    def _new_buckets(self) -> int:
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def _save(self, rows: DataFrame, kind: str, number: int) -> None:
        if kind not in _SNAPSHOT_KINDS or self.partition_by:
            super()._save(rows, kind, number)
            return
        path = self._path(kind, number)
        num_buckets = self._new_buckets()
        writer = self._writer(rows.repartition(num_buckets, *self.key))
        write_bucketed(self.spark, writer, path, self.key, num_buckets)
        # If the job stops before this marker is written, the batch is read as unbucketed.
        create_marker(self.spark, f"{path}/{_BUCKETS_MARKER}{num_buckets}")

    def _newest(self, versions: DataFrame) -> DataFrame:
        latest = max_by(struct(*self._stored_schema.names), "batch").alias("newest")
        return versions.groupBy(*self.key).agg(latest).select("newest.*")

    def _live(self, versions: DataFrame) -> DataFrame:
        return self._newest(versions).filter("_deleted IS NULL").drop("_deleted")
