"""Builders for small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ka lo mi ne su ra ti vo be da fu gi ho ju pe wa zé ño".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two  WORDS",
    "nul\0inside and hard spaces\u0085here\x1cand there",
    "İstanbul ÄÖÜ ß ǅ Σς 𝒳 😀😀 日本語の文 é",
    "it's\n\n\n  they'll 'S 12 345,6 !!'s \n",
    "a" * 700,
    "ab " * 300,
    "ab " * 300,
]

CLASHING_COLUMNS = """text_1 row count key kind start end seed shard spans secrets item_ids n_words n_hit
    token_ids n_tokens decoded fingerprint component_id score kept stratum distance personal_data
    candidates passages source_doc_id _salt _bucket a.b""".split()
"""Column names that collide with those the operators create, plus one that needs quoting."""


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(rng: random.Random, count: int) -> str:
    """Generate `count` random words, split into sentences and lines."""
    parts, capitalize_next = [], True
    for word in words(rng, count):
        separator = rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 7, 2])[0]
        parts.append((word.capitalize() if capitalize_next else word) + separator)
        capitalize_next = "." in separator
    return "".join(parts).strip()


def table(texts, ids=None, langs=None, sources=None) -> pa.Table:
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(langs or ["en"] * len(texts), pa.string()),
        "source": pa.array(sources or ["web"] * len(texts), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    return pa.table(columns)


def make_documents(spark: SparkSession, texts, **columns) -> DataFrame:
    """Create a documents DataFrame with three partitions. IDs start at 0 unless `ids` is given."""
    return spark.createDataFrame(table(texts, **columns)).repartition(3)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("*", *[f"'other' AS `{name}`" for name in CLASHING_COLUMNS])


def read_texts(data_dir: str, table_name: str = "documents") -> dict[int, str]:
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table["text"].to_pylist()))


def collect_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
