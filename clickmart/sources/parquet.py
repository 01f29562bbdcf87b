"""Read and write plain Parquet tables and the date-partitioned nested event export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from clickmart.schemas import EVENT_EXPORT


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with an explicit schema, returning columns in schema order."""
    return (
        spark.read.schema(schema)
        .parquet(path)
        .selectExpr(*map("`{}`".format, schema.names))
    )


def materialize_table(rows: DataFrame, target: str, name: str) -> DataFrame:
    """Create or overwrite the table `name` under `target` with `rows`, then read it back."""
    path = f"{target}/{name}"
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_event_shards(export: DataFrame, path: str) -> None:
    """Write the nested export to a new folder, partitioned by `event_date`.

    Rebalancing keeps the file count per day low while splitting skewed days across many tasks.
    """
    export.hint("rebalance", "event_date").write.partitionBy("event_date").parquet(path)


def scan_event_shards(
    spark: SparkSession, path: str, start_date: str, end_date: str
) -> DataFrame:
    """Read the partitions in an inclusive yyyymmdd date range, pruning all others."""
    events = read_table(spark, path, EVENT_EXPORT)
    return events.filter(col("event_date").between(start_date, end_date))
