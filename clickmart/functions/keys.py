"""Surrogate keys and sort keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, isnull, lit, md5, struct

from clickmart.schemas import CHANNEL

# Placeholder for null in a surrogate key. Keys stored elsewhere depend on this value.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*columns: str) -> Column:
    """Return the hex MD5 hash of the values joined by hyphens; never null.

    ('a-b', 'c') and ('a', 'b-c') collide, so a key may match several dimension rows.
    """
    parts = [coalesce(col(name).cast("string"), lit(NULL_KEY_PART)) for name in columns]
    return md5(concat_ws("-", *parts))


def traffic_key() -> Column:
    """Return the surrogate key for a row's traffic source and medium."""
    return surrogate_key(*CHANNEL).alias("traffic_sk")


def earliest(*columns: str) -> Column:
    """Aggregate to a struct of `columns` from the first row when ordered by them, nulls last."""
    fields = []
    for name in columns:
        fields += [isnull(name).alias(f"no_{name}"), name]
    return F.min(struct(*fields))
