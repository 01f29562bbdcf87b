"""Helpers for creating a Spark session and running independent Spark actions concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def local_session(
    cores: int | str = "*", memory: str = "4g", partitions: int = 8, attempts: int = 1
) -> SparkSession:
    """Get or create a local session for development and tests, with up to `attempts` runs per task.

    These settings do not affect results. On a cluster, use the session that `spark-submit` sets up.
    """
    settings = {
        "spark.driver.memory": memory,
        # Tune GC for batch throughput over short pauses, and size the metaspace for generated code.
        "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -Xmn1g -XX:MetaspaceSize=256m",
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": False,
        "spark.ui.showConsoleProgress": False,
        # Partition even small inputs across all cores.
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        # Reduce the fixed overhead that dominates small jobs on a local disk.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": 1000,
        "spark.sql.codegen.cache.maxEntries": 2000,
        "spark.sql.artifact.isolation.enabled": False,
        "spark.python.sql.dataFrameDebugging.enabled": False,
    }
    builder = SparkSession.builder.master(f"local[{cores},{attempts}]").appName(
        "clickmart"
    )
    return builder.config(map=settings).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently, so one job's stragglers don't leave the cluster idle.

    Waits for all of them, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
