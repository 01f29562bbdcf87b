"""Tests for the bucketed seed shuffle, using in-memory counts as the reference."""

from collections import Counter

import numpy as np
import pyarrow as pa

from clickmart.llm import buckets


def test_skewed_seed_is_split_across_buckets_and_flagged_in_every_row(
    spark, monkeypatch
):
    monkeypatch.setattr(buckets, "BUCKET_SEEDS", 1000)
    # Seed 7 is a hot key: it fills two partitions and occurs once in the last partition.
    # All other seeds occur once or twice.
    seed_expr = "xxhash64(CASE WHEN id < 4000 OR id = 7999 THEN 7 ELSE 10 + id % 3000 END) AS seed"
    docs = spark.range(0, 8000, 1, 4).selectExpr(
        "id AS doc_id", "binary('') AS text", seed_expr
    )

    def extract_seeds(block):
        return pa.record_batch(
            {name: block.column(name) for name in ("seed", "doc_id")}
        )

    def add_bucket_size(bucket):
        return pa.table(
            bucket.append_column("peers", pa.array(np.full(len(bucket), len(bucket))))
        )

    schema = "seed long, doc_id long, crowded boolean, peers long"
    rows = buckets.map_recurring_seeds(
        docs, extract_seeds, 8000, add_bucket_size, schema
    ).collect()
    seeds = {row.doc_id: row.seed for row in docs.collect()}
    counts = Counter(seeds.values())
    expected = [
        (doc_id, seed, counts[seed] > 2)
        for doc_id, seed in seeds.items()
        if counts[seed] > 1
    ]
    assert sorted((row.doc_id, row.seed, row.crowded) for row in rows) == sorted(
        expected
    )
    assert max(row.peers for row in rows) <= 1000
