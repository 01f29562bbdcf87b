"""Document table columns, readers and DataFrame helpers shared by all operators."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, max_by, struct, to_json, transform

from clickmart.operators.joins import lookup_join
from clickmart.sources.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the document corpus from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (`item_id`, `text`) that must not leak into the corpus."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once instead of per element inside a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append the fields of a struct as columns, replacing existing columns of the same name."""
    temp_col = f"fields_{uuid.uuid4().hex}"
    df = df.select("*", struct_col.alias(temp_col))
    return (
        df.drop(*df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null `doc_id`, keeping the row whose text sorts last.

    If there are no duplicates, only the ids are shuffled.
    """
    valid_docs = docs.filter(col("doc_id").isNotNull())
    duplicate_ids = (
        valid_docs.groupBy("doc_id").count().filter(col("count") > 1).select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return valid_docs
    duplicate_ids = materialize(duplicate_ids)
    rows = valid_docs.select("doc_id", struct("*").alias("row"))
    unique_rows, duplicate_rows = (
        lookup_join(rows, duplicate_ids, ["doc_id"], how, store=False)
        for how in ("left_anti", "left_semi")
    )
    max_row = max_by("row", struct("row.text", to_json("row"))).alias("row")
    return unique_rows.union(duplicate_rows.groupBy("doc_id").agg(max_row)).select(
        "row.*"
    )
