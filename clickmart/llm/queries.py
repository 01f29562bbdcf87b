"""Corpus operators exposed as `query(spark, data_dir)` reports over the full `documents` table.

Large outputs, such as texts and token ids, are reported as digests for comparison across runs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from clickmart.llm import credentials, labelers
from clickmart.llm.bpe import encode_and_decode
from clickmart.llm.decontamination import find_contamination
from clickmart.llm.documents import read_benchmark, read_documents
from clickmart.llm.exact_repeats import remove_repeats
from clickmart.llm.passages import find_repeated_passages
from clickmart.llm.patterns import Rule
from clickmart.llm.personal_data import find_personal_data, train_span_classifier
from clickmart.llm.quality import judge_quality
from clickmart.llm.records import read_token_records, write_token_records
from clickmart.llm.scoring import score_documents
from clickmart.llm.simhash import near_duplicate_groups
from clickmart.llm.spans import format_spans
from clickmart.llm.tokens import resolve_tokenizer_path
from clickmart.sources.scratch import create_scratch_folder

END_OF_DOCUMENT_ID = 0
FOLDS, HELD_OUT_FOLD = 7, 2


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word-level 10-gram overlap with the benchmark."""
    contamination_df = find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        size("spans").cast("long").alias("n_spans"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's fingerprint and the minimum id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token records, read them back, and summarize each document."""
    folder = create_scratch_folder(spark)
    docs = read_documents(spark, data_dir)
    write_token_records(docs, folder, resolve_tokenizer_path(), END_OF_DOCUMENT_ID)
    records_df = read_token_records(spark, folder)
    return records_df.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def context_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with language models trained on six of seven folds."""
    is_held_out = crc32(col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD
    scores_df = score_documents(read_documents(spark, data_dir), learn=~is_held_out)
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), *scores_df.drop("doc_id").columns
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets and linked credential parts in each document."""
    secrets_df = credentials.find_secrets(read_documents(spark, data_dir))
    return secrets_df.select("doc_id", *_span_report("secrets", credentials.BASE_RULES))


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document, using a classifier trained on the same corpus."""
    docs = read_documents(spark, data_dir)
    pii_df = find_personal_data(docs, train_span_classifier(docs))
    return pii_df.select("doc_id", *_span_report("personal_data", labelers.BASE_RULES))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document and decode it again."""
    return encode_and_decode(
        read_documents(spark, data_dir), resolve_tokenizer_path()
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's statistics, distance from its stratum, and quality filter result."""
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    quality_df = judge_quality(read_documents(spark, data_dir))
    return quality_df.select("doc_id", *stat_cols, "base_failed", "kept", "distance")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report passages of 50 or more words with at least an 80% match in an earlier document."""
    return find_repeated_passages(read_documents(spark, data_dir))


def exact_repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 100-byte substrings seen earlier in the corpus."""
    removed_bytes = aggregate(
        "spans", lit(0), lambda acc, span: acc + (span.end - span.start)
    )
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        removed_bytes.cast("long").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _span_report(spans_col: str, base_rules: Sequence[Rule]) -> list[Column]:
    """Build report columns: a count per base kind, a digest of base spans, and all spans as text."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span.kind.isin(*kinds))

    base_kinds = [rule.kind for rule in base_rules]
    return [
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans_col).alias("spans"),
    ]
