"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last return only the `documents` columns. Empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, when

from clickmart.llm.bpe import encode_and_decode
from clickmart.llm.credentials import find_secrets
from clickmart.llm.decontamination import find_contamination
from clickmart.llm.documents import DOCUMENT_COLUMNS, read_benchmark, read_documents
from clickmart.llm.quality import judge_quality
from clickmart.llm.simhash import drop_near_duplicates
from clickmart.llm.tokens import resolve_tokenizer_path
from clickmart.sources.scratch import TempTables, materialize, releasing_shuffles


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules. Null and empty texts always fail."""
    return (
        judge_quality(docs, carry=DOCUMENT_COLUMNS)
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping one row with the lowest ID per group and all null-ID rows."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=3
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark. Null texts never match.

    The whole document is dropped because a benchmark item's answer often appears near the match.
    """
    flagged_df = find_contamination(docs, read_benchmark(spark, sf_dir))
    return flagged_df.filter("NOT contaminated").select(*DOCUMENT_COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a marker and recompute `n_chars`. Rows without secrets are unchanged."""
    n_chars = when(size("secrets") > 0, length("redacted_text")).otherwise(
        col("n_chars")
    )
    redacted_df = find_secrets(docs).withColumns(
        {"text": col("redacted_text"), "n_chars": n_chars}
    )
    return redacted_df.select(*DOCUMENT_COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as packed `token_ids` and flag whether they decode back to the original.

    Null texts produce no tokens.
    """
    tokenized_df = encode_and_decode(docs, resolve_tokenizer_path())
    round_trips = (col("decoded") == coalesce("text", lit(""))).alias("round_trips")
    return tokenized_df.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", round_trips
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    *upstream_stages, (_, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    previous_outputs = []
    with releasing_shuffles(spark), TempTables(spark) as temp_tables:
        for _, stage in upstream_stages:
            docs = temp_tables.store(stage(spark, docs, sf_dir))
            temp_tables.drop(*previous_outputs)
            previous_outputs = [docs]
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline on a data directory and write the result as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the token ids")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
