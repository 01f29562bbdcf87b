"""Join and union helpers that handle skewed keys."""

import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from clickmart.sources.scratch import materialize

SALT_BUCKETS = 4096
"""Number of hash buckets used to measure key skew. Bounds the size of the hot bucket table."""

SUMMARY_WORDS = 1 << 22
"""Maximum Bloom filter size in 64-bit words, suitable for up to about 50 million keys."""


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_aggregates(*aggregate_dfs: DataFrame) -> DataFrame:
    """Combine single-row aggregates into one row, computing them concurrently."""
    combined_df = union_by_name(aggregate_dfs)
    return combined_df.agg(*[F.max(name).alias(name) for name in combined_df.columns])


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join on shared key columns using null-safe equality."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    store: bool = True,
    selective: bool = False,
) -> DataFrame:
    """Join `rows` (many per key) to `lookup_df` (few per key) with `null_safe_join` semantics.

    A lookup within `spark.sql.autoBroadcastJoinThreshold` is broadcast to avoid shuffling `rows`;
    a larger one uses `salted_join`. A lookup derived from large tables is materialized first to get
    its actual size, unless `store` is False, as it should be in a continuously running job.
    When few rows will match, set `selective` to shuffle only `split_by_bloom_filter` candidates.
    Filter out the lookup's null keys if they must not match.
    """
    threshold = _parse_byte_size(
        rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    )
    if store and _estimate_size_bytes(lookup_df) > threshold > 0:
        lookup_df = materialize(lookup_df)
    if _estimate_size_bytes(lookup_df) <= threshold:
        return null_safe_join(rows, broadcast(lookup_df), keys, how)
    if not selective:
        return salted_join(rows, lookup_df, keys, how)
    candidates_df, unmatched_df = split_by_bloom_filter(rows, lookup_df, keys)
    joined_df = salted_join(candidates_df, lookup_df, keys, how)
    return (
        union_by_name([joined_df, unmatched_df])
        if how in ("left", "left_anti")
        else joined_df
    )


def split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without a shuffle, into possible `lookup_df` matches and definite non-matches.

    Each key sets three bits in one word of a broadcast Bloom filter. A very large lookup raises the
    false positive rate, but the filter's size stays bounded and there are no false negatives. The
    join keys must have the same types on both sides.
    """
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    word_index = f"pmod({key_hash}, {SUMMARY_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {n}) & 63))" for n in (32, 40, 48)
    )
    grouped_masks = lookup_df.selectExpr(
        f"{word_index} AS _word", f"{bitmask} AS _bits"
    ).groupBy("_word")
    bloom_filter = broadcast(grouped_masks.agg(bit_or("_bits").alias("_bits")))
    might_contain = expr(f"{word_index} = _word AND ({bitmask}) & ~_bits = 0")
    return rows.join(bloom_filter, might_contain, "left_semi"), rows.join(
        bloom_filter, might_contain, "left_anti"
    )


def _parse_byte_size(setting: str) -> int:
    """Parse a Spark size setting such as '-1', '256k' or '10MB' into bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** " kmgtp".index(unit)


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for `rows`, based on its source files and ignoring filters."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Shuffle join with `null_safe_join` semantics, salting hot keys in `rows` to reduce skew.

    A hash bucket with n times the average row count is split across n salts, and its lookup rows
    are replicated to each, which at worst roughly doubles the lookup. The salt is a hash of the row
    and its input partition, so exact duplicates are spread too and task retries are deterministic.
    """
    bucket = pmod(xxhash64(*keys), lit(SALT_BUCKETS))
    bucket_sizes = rows.groupBy(bucket.alias("_bucket")).count()
    avg_size = bucket_sizes.agg(ceil(F.sum("count") / SALT_BUCKETS)).scalar()
    hot_buckets = bucket_sizes.select(
        "_bucket", floor(col("count") / avg_size).alias("_salts")
    )
    hot_buckets = broadcast(hot_buckets.filter(col("_salts") > 1))
    num_salts = coalesce("_salts", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        bucketed_df = df.withColumn("_bucket", bucket).join(
            hot_buckets, "_bucket", "left"
        )
        return bucketed_df.select(*df.columns, salt.alias("_salt"))

    salted_rows = with_salt(
        rows, pmod(xxhash64(spark_partition_id(), *rows.columns), num_salts)
    )
    replicated_lookup = with_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return null_safe_join(salted_rows, replicated_lookup, [*keys, "_salt"], how).drop(
        "_salt"
    )
