"""Scratch folders on storage shared by all executors.

They are created under the session's checkpoint folder, so their data survives executor loss.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from clickmart.sources.files import resolve_hadoop_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickmart-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted when the application exits."""
    folder = f"{_checkpoint_folder(spark).rstrip('/')}/clickmart-{uuid.uuid4().hex}"
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and read them back from scratch storage to truncate their lineage.

    Unlike `checkpoint`, Parquet supports column pruning and gives the planner an accurate size.
    """
    return _write_and_reload(create_scratch_folder(rows.sparkSession), rows)


def _write_and_reload(folder: str, rows: DataFrame) -> DataFrame:
    rows.write.mode("append").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


class TempTables:
    """Context manager that stores a job's intermediate results and deletes them on exit.

    Call `materialize` on any result that is needed after the `with` block ends.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.drop(*self._folders)

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` in a new scratch folder managed by this instance."""
        folder = create_scratch_folder(self._spark)
        table = _write_and_reload(folder, rows)
        self._folders[table] = folder
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables created by `store`. They must not be read afterwards."""
        for table in tables:
            file_system, hadoop_path = resolve_hadoop_path(
                self._spark, self._folders.pop(table)
            )
            file_system.delete(hadoop_path, True)
            file_system.cancelDeleteOnExit(hadoop_path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup immediately after each action in the block.

    Otherwise the files remain until garbage collection, and a job with several large steps needs
    disk space for all of them. The setting is session-wide while active but doesn't affect results.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF).lower() == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, False)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger JVM garbage collection so Spark can free unused shuffle files before a large step.

    Spark only detects unused shuffles during garbage collection, by default every 30 minutes.
    """
    spark._jvm.System.gc()
