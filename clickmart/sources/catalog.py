"""Create, read and write named tables in the Spark session catalog."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from clickmart.schemas import RAW_EVENTS, TEXT_LIMITS
from clickmart.sources.files import qualify_path


def _execute_create(
    spark: SparkSession, statement: str, name: str, location: str | None
) -> None:
    if location is None:
        spark.sql(statement, {"name": name})
    else:
        spark.sql(
            f"{statement} LOCATION :at",
            {"name": name, "at": qualify_path(spark, location)},
        )


def create_namespace(
    spark: SparkSession, namespace: str, location: str | None = None
) -> None:
    """Create a namespace if it does not exist, at `location` or in the default warehouse."""
    _execute_create(
        spark, "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name)", namespace, location
    )


def create_raw_table(
    spark: SparkSession, table: str, location: str | None = None
) -> None:
    """Create the typed raw event table `namespace.name` and its namespace if they do not exist.

    With a `location`, this is an external table at `<location>/<name>` that includes any existing
    files. Its data then persists across applications even without a metastore.
    """
    namespace, _, name = table.rpartition(".")
    if namespace:
        create_namespace(spark, namespace, location)
    column_types = {field.name: field.dataType.simpleString() for field in RAW_EVENTS}
    column_types |= {
        column: f"varchar({limit})" for column, limit in TEXT_LIMITS.items()
    }
    columns = ", ".join(
        f"{column} {data_type}" for column, data_type in column_types.items()
    )
    statement = (
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({columns}) USING parquet"
    )
    _execute_create(spark, statement, table, location and f"{location}/{name}")


def write_clustered(
    df: DataFrame,
    table: str,
    keys: Sequence[str],
    row_key: str,
    num_buckets: int | None = None,
) -> DataFrame:
    """Overwrite `table` with `df`, clustered by `keys`, and return the saved table.

    Files hold evenly sized, sorted key ranges, so lookups skip most files using their statistics
    and partial aggregation reduces the data before a shuffle. The unique `row_key` lets a hot key
    span several files.

    With `num_buckets`, the table is also hash-bucketed on the first key, which avoids a shuffle
    when joining on it. Spark reads each bucket in one task, so use this only for keys without skew.
    """
    sort_cols = [*keys, row_key]
    if num_buckets is None:
        writer = (
            df.repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
            .write.clusterBy(*keys)
        )
    else:
        bucket = pmod(F.hash(keys[0]), lit(num_buckets))
        writer = df.repartitionByRange(bucket, *sort_cols).write.bucketBy(
            num_buckets, keys[0]
        )
        writer = writer.sortBy(*keys)
    writer.saveAsTable(table, format="parquet", mode="overwrite")
    return df.sparkSession.table(table)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name, since Spark supports bucketing only for catalog tables.

    The table is dropped on exit, but its external data files remain.
    """
    name = f"clickmart_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_bucketed(
    spark: SparkSession,
    writer: DataFrameWriter,
    path: str,
    keys: Sequence[str],
    num_buckets: int,
) -> None:
    """Use `writer` to write Parquet files to `path`, bucketed and sorted by `keys`."""
    with _temporary_table_name(spark) as name:
        bucketed_writer = writer.bucketBy(num_buckets, *keys).sortBy(*keys)
        bucketed_writer.saveAsTable(
            name, format="parquet", path=qualify_path(spark, path)
        )


def read_bucketed(
    spark: SparkSession,
    schema: StructType,
    path: str,
    keys: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read the output of `write_bucketed` so that a join on all `keys` does not shuffle it."""
    columns = ", ".join(f"`{column}`" for column in keys)
    statement = (
        f"CREATE TABLE IDENTIFIER(:name) ({schema.toDDL()}) USING parquet "
        f"CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {num_buckets} BUCKETS"
    )
    with _temporary_table_name(spark) as name:
        _execute_create(spark, statement, name, path)
        return spark.table(name)
