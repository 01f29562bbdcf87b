"""Row counts for high-cardinality keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, pmod, xxhash64

from clickmart.operators.joins import SALT_BUCKETS

ROWS_PER_TASK = 500_000
"""Approximate maximum number of rows per task. Does not affect results."""


def count_by(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Count the rows for each combination of `keys`, including nulls, as the column `name`.

    Spark sizes aggregation tasks by compressed bytes, which is a poor proxy for key cardinality.
    This function first counts rows per hash bucket and derives the partition count from the total.
    Buckets containing a hot key are still partially aggregated before the shuffle.
    """
    keys_df = df.select(*keys)
    count_expr = count("*").alias(name)
    keys = keys_df.columns
    key_hash = xxhash64(*keys_df.columns)
    bucket = pmod(key_hash, lit(SALT_BUCKETS))
    bucket_sizes = dict(keys_df.groupBy(bucket).count().collect())
    total_rows = sum(bucket_sizes.values())
    if total_rows <= ROWS_PER_TASK:
        return keys_df.groupBy(*keys).agg(count_expr)
    skew_threshold = ROWS_PER_TASK + 2 * total_rows / SALT_BUCKETS
    is_hot = bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold]
    )
    num_partitions = max(
        math.ceil(total_rows / ROWS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    partition_id = pmod(key_hash, lit(num_partitions)).cast("int")
    repartitioned_df = (
        keys_df.filter(~is_hot)
        .withColumn("_task", partition_id)
        .repartitionById(num_partitions, "_task")
    )
    hot_counts = keys_df.filter(is_hot).groupBy(*keys).agg(count_expr)
    return (
        repartitioned_df.groupBy("_task", *keys)
        .agg(count_expr)
        .drop("_task")
        .union(hot_counts)
    )
