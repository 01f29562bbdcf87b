"""Detect near-duplicate documents with SimHash (Charikar, 2002)."""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count
from xxhash import xxh64_intdigest

from clickmart.llm.arrays import as_list
from clickmart.llm.blocks import TextBlock, block_column, utf8
from clickmart.llm.documents import deduplicate_by_id
from clickmart.llm.pigeonhole import spanning_edges
from clickmart.operators.components import connected_components
from clickmart.operators.joins import lookup_join
from clickmart.sources.scratch import TempTables, materialize

HASH_SEED = 42


def fingerprint(text: Column | str = "text", shingle_words: int = 3) -> Column:
    """Compute SimHash as a long whose bits are those set in over half the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Repeated shingles count each time. A
    text shorter than `shingle_words` is a single shingle; null or a text with no words returns zero.
    """

    def hash_text(raw: bytes) -> bytes:
        words = raw.lower().split()
        shifted = [words[shift:] for shift in range(min(shingle_words, len(words)))]
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def hash_blocks(blocks: Iterator[TextBlock]) -> Iterator[pa.Array]:
        for block in blocks:
            yield pa.array(
                np.frombuffer(b"".join(map(hash_text, as_list(block.texts))), "<i8")
            )

    return block_column(hash_blocks, "long", utf8(text))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id`, the minimum id in the connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. They are
    deduplicated before the search, so a group of exact duplicates of any size costs one row.

    Null and empty texts have fingerprint zero, which is matched like any other. Rows with a null id
    are dropped, and the rest are deduplicated by id, keeping the maximum text. Other columns are
    ignored. Empty input returns an empty result.
    """
    deduped_df = deduplicate_by_id(docs.select("doc_id", "text"))
    fingerprints_df = materialize(
        deduped_df.select(
            "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    with TempTables(docs.sparkSession) as temp_tables:
        by_fingerprint = fingerprints_df.groupBy("fingerprint")
        nodes_df = temp_tables.store(
            by_fingerprint.agg(F.min("doc_id").alias("least"), count("*").alias("n"))
        )
        components_df = connected_components(spanning_edges(nodes_df, max_distance))
        labeled_df = nodes_df.join(
            components_df, col("fingerprint") == col("node"), "left"
        )
        duplicates_df = temp_tables.store(
            labeled_df.filter((col("n") > 1) | col("node").isNotNull()).select(
                "fingerprint",
                "least",
                coalesce("component", "fingerprint").alias("component"),
            )
        )
        min_ids_df = duplicates_df.groupBy("component").agg(
            F.min("least").alias("component_id")
        )
        mapping_df = lookup_join(
            duplicates_df, temp_tables.store(min_ids_df), ["component"], store=False
        )
        mapping_df = materialize(mapping_df.select("fingerprint", "component_id"))
    joined_df = lookup_join(
        fingerprints_df, mapping_df, ["fingerprint"], "left", store=False
    )
    component_id = coalesce("component_id", "doc_id").alias("component_id")
    return joined_df.select("doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the minimum id in each of the `near_duplicate_groups`, with all columns.

    Rows with a null id belong to no group and are always kept.
    """
    groups_df = near_duplicate_groups(docs, shingle_words, max_distance)
    duplicates_df = groups_df.filter(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    deduped_df = deduplicate_by_id(docs).join(
        materialize(duplicates_df), "doc_id", "left_anti"
    )
    return docs.filter(col("doc_id").isNull()).unionByName(deduped_df)
