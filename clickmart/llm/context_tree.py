"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions, and each of the 255 possible decisions has a
context tree over the preceding bytes. A node averages its own Krichevsky-Trofimov (KT) estimate and
the product of its children. Estimates depend only on counts, so byte n-gram counts fully determine
the model.

Weights are computed bottom-up, one context byte at a time, then predictions propagate top-down.
Each step groups by parent context. The alphabet limits a set of siblings to 65,536 rows, so
frequent contexts cannot cause task skew.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, lit, pmod, shiftright, xxhash64

from clickmart.llm.arrays import as_list, byte_windows, concat_ranges
from clickmart.llm.blocks import TextBlock
from clickmart.llm.features import FeatureExtractor
from clickmart.sources.scratch import TempTables, materialize

END_OF_TEXT = b"\xff"
"""Terminates each text and pads its initial context. This byte never occurs in valid UTF-8."""

CROWN_DEPTH, MAX_DEPTH = 2, 6
"""The top `CROWN_DEPTH` levels of a tree are small enough to be weighted in a single step."""

_GRAMS_PER_GROUP = 20_000
_NODE_SCHEMA = "node long, zeros double, ones double, log_weighted double"
_MIXTURE_SCHEMA = "node long, zero double, one double, rest double"


def byte_grams(depth: int) -> FeatureExtractor:
    """Return an extractor that packs each byte and the preceding `depth` bytes into a long.

    ASCII letters are lowercased, and the end-of-text marker also gets an n-gram. The predicted byte
    is the most significant, followed by the context bytes from most to least recent.
    """
    if not CROWN_DEPTH < depth <= MAX_DEPTH:
        raise ValueError(
            f"The depth must lie between {CROWN_DEPTH + 1} and {MAX_DEPTH}."
        )

    def extract(block: TextBlock) -> tuple[pa.Array, np.ndarray]:
        padded = (END_OF_TEXT * depth).join([b"", *as_list(block.texts), b""]).lower()
        ngrams = byte_windows(padded)[: len(padded) - depth] & 256 ** (depth + 1) - 1
        row_indices = np.arange(len(block) + 1)
        padding_starts = block.offsets[1:] + depth * row_indices[:-1] + 1
        ngrams = np.delete(
            ngrams, concat_ranges(padding_starts, np.full(len(block), depth - 1))
        )
        return pa.array(ngrams.view(np.int64)), block.offsets + row_indices

    return FeatureExtractor("long", extract)


def gram_probabilities(counts_df: DataFrame, depth: int) -> DataFrame:
    """Return `key`, `occurrences` and `log10_probability` for materialized `byte_grams` counts.

    A byte's probability is the product of its eight decision probabilities under the trees, given
    all `learned` counts.
    """
    spark = counts_df.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_groups = max(counts_df.count() // _GRAMS_PER_GROUP, 4 * n_partitions)

    def group_by_context(df: DataFrame, key: Column, context_bytes: int) -> GroupedData:
        group = pmod(xxhash64(key % 256**context_bytes), lit(n_groups))
        return df.withColumn("group", group).groupBy("group")

    with TempTables(spark) as temp_tables:
        nodes_df, key, steps = counts_df, "key", []
        for node_depth in range(depth, CROWN_DEPTH, -1):
            siblings = group_by_context(nodes_df, shiftright(key, 8), node_depth - 1)
            steps.append((siblings, node_depth))
            parents_df = siblings.applyInArrow(
                lambda rows: _weight_parents(rows, depth), _NODE_SCHEMA
            )
            nodes_df, key = temp_tables.store(parents_df), "node"
        trees = nodes_df.withColumn(
            "tree", shiftright("node", 8 * CROWN_DEPTH)
        ).groupBy("tree")
        mixtures_df = trees.applyInArrow(_weight_top_levels, _MIXTURE_SCHEMA)
        for siblings, node_depth in reversed(steps):
            cogrouped = siblings.cogroup(
                group_by_context(mixtures_df, col("node"), node_depth - 1)
            )
            if node_depth < depth:
                mixtures_df = cogrouped.applyInArrow(
                    _propagate_mixtures, _MIXTURE_SCHEMA
                )
        schema = "key long, occurrences long, log10_probability double"
        return materialize(
            cogrouped.applyInArrow(
                lambda ngrams, mixtures: _predict(ngrams, mixtures, depth), schema
            )
        )


@dataclass(frozen=True)
class _Level:
    """Nodes at one depth. Each key packs the decision, then the context, oldest byte last."""

    keys: np.ndarray
    counts: np.ndarray
    """Counts of zero bits and one bits for each node."""
    log_weighted: np.ndarray


@dataclass(frozen=True)
class _Ancestors:
    """The ancestors of a set of nodes. Each predicts `mixed + rest * descendant's prediction`."""

    level: _Level
    of_node: np.ndarray
    mixed: np.ndarray
    rest: np.ndarray


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.array(list(map(math.lgamma, distinct.tolist())))[inverse].reshape(
        values.shape
    )


def _log_kt_estimate(counts: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of any sequence with the given counts."""
    log_terms = _log_gamma(counts + 0.5) - math.lgamma(0.5)
    return log_terms.sum(axis=1) - _log_gamma(counts.sum(axis=1) + 1)


def _next_bit_probabilities(counts: np.ndarray) -> np.ndarray:
    return (counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 1)


def _weight_ancestors(level: _Level, steps: int) -> _Ancestors:
    """Compute weights bottom-up for `steps` levels, dropping the oldest context byte each time."""
    size = len(level.keys)
    ancestor_idx = np.arange(size)
    mixture = np.zeros((size, 2))
    residual = np.ones((size, 1))
    for _ in range(steps):
        keys, parent_idx = np.unique(level.keys >> 8, return_inverse=True)
        sum_by_parent = partial(np.bincount, parent_idx)
        counts = np.column_stack(
            [sum_by_parent(bit_counts) for bit_counts in level.counts.T]
        )
        log_kt = _log_kt_estimate(counts)
        log_children = sum_by_parent(level.log_weighted)
        log_total = np.logaddexp(log_kt, log_children)
        ancestor_idx = parent_idx[ancestor_idx]
        child_weight = np.exp(log_children - log_total)[ancestor_idx, None]
        mixture = (
            np.exp(log_kt - log_total)[:, None] * _next_bit_probabilities(counts)
        )[ancestor_idx] + child_weight * mixture
        level, residual = (
            _Level(keys, counts, log_total - math.log(2)),
            residual * child_weight,
        )
    return _Ancestors(level, ancestor_idx, mixture, residual)


def _build_leaves(ngrams: pa.Table, depth: int) -> tuple[_Level, np.ndarray]:
    """Return the leaf nodes, and each n-gram's decision indices into the flattened leaf counts."""
    target_byte, context = np.divmod(ngrams["key"].to_numpy()[:, None], 256**depth)
    bit_prefixes = (target_byte | 256) >> np.arange(7, -1, -1)
    keys, leaf_idx = np.unique(
        bit_prefixes >> 1 << 8 * depth | context, return_inverse=True
    )
    flat_idx = 2 * leaf_idx.reshape(bit_prefixes.shape) + (bit_prefixes & 1)
    train_counts = np.repeat(ngrams["learned"].to_numpy(), 8)
    counts = np.bincount(flat_idx.ravel(), train_counts, 2 * len(keys)).reshape(-1, 2)
    return _Level(keys, counts, _log_kt_estimate(counts)), flat_idx


def _to_level(nodes: pa.Table) -> _Level:
    counts = np.column_stack([nodes["zeros"], nodes["ones"]])
    return _Level(nodes["node"].to_numpy(), counts, nodes["log_weighted"].to_numpy())


def _weight_parents(rows: pa.Table, depth: int) -> pa.Table:
    """Compute weighted parent nodes from child nodes, or from n-grams via their leaf nodes."""
    children = (
        _to_level(rows)
        if "node" in rows.column_names
        else _build_leaves(rows, depth)[0]
    )
    parents = _weight_ancestors(children, 1).level
    columns = [parents.keys, *parents.counts.T, parents.log_weighted]
    return pa.table(columns, ["node", "zeros", "ones", "log_weighted"])


def _to_mixture_table(
    level: _Level, mixture: np.ndarray, residual: np.ndarray
) -> pa.Table:
    return pa.table(
        [level.keys, *mixture.T, residual[:, 0]], ["node", "zero", "one", "rest"]
    )


def _weight_top_levels(nodes: pa.Table) -> pa.Table:
    root = _weight_ancestors(level := _to_level(nodes), CROWN_DEPTH)
    return _to_mixture_table(level, root.mixed, root.rest)


def _compose_parent_mixtures(
    level: _Level, above: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Derive each node's root mixture and residual weight from its parent's values in `above`."""
    parents = _weight_ancestors(level, 1)
    above = above.sort_by("node").take(parents.of_node)
    mixture = np.column_stack([above["zero"], above["one"]])
    residual = np.c_[above["rest"]]
    return mixture + residual * parents.mixed, residual * parents.rest


def _propagate_mixtures(nodes: pa.Table, above: pa.Table) -> pa.Table:
    level = _to_level(nodes)
    return _to_mixture_table(level, *_compose_parent_mixtures(level, above))


def _predict(ngrams: pa.Table, above: pa.Table, depth: int) -> pa.Table:
    leaves, flat_idx = _build_leaves(ngrams, depth)
    mixture, residual = _compose_parent_mixtures(leaves, above)
    root_probs = mixture + residual * _next_bit_probabilities(leaves.counts)
    log10_probs = pa.array(np.log10(root_probs).ravel()[flat_idx].sum(axis=1))
    return ngrams.select(["key", "occurrences"]).append_column(
        "log10_probability", log10_probs
    )
