"""Connected components of a graph of any size and diameter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from clickmart.operators.joins import lookup_join
from clickmart.sources.scratch import TempTables, materialize

_PASSES_BY_VALUE = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with a representative of its `component`.

    Each iteration merges every node into the node with the lowest hash among itself and its
    neighbours. This roughly halves even a long chain, so the iteration count is logarithmic in the
    size of the largest component (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). The first iterations use the lowest node id instead, which collapses a star
    centred on that node in one step.
    """
    with TempTables(edges.sparkSession) as temp_tables:
        edges = temp_tables.store(edges.select("a", "b"))
        merge_history = []
        while not merge_history or not edges.isEmpty():
            merge_history.append(
                temp_tables.store(_find_merge_targets(edges, seed=len(merge_history)))
            )
            previous_edges, edges = edges, temp_tables.store(
                _contract_edges(edges, merge_history[-1])
            )
            temp_tables.drop(previous_edges)
        labels = merge_history.pop().withColumnRenamed("target", "component")
        for merge_targets in reversed(merge_history):
            target_labels = temp_tables.store(
                labels.withColumnRenamed("node", "target")
            )
            labels = lookup_join(
                merge_targets, target_labels, ["target"], "left", store=False
            )
            labels = labels.select(
                "node", coalesce("component", "target").alias("component")
            )
        return materialize(labels)


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Return the `target` that each `node` merges into."""
    use_hash = lit(seed >= _PASSES_BY_VALUE)
    sort_keys = [
        struct(
            when(use_hash, xxhash64(lit(seed), endpoint)), col(endpoint).alias("target")
        )
        for endpoint in "ab"
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*sort_keys).alias("best")
    )
    return candidates.groupBy("node").agg(F.min("best")["target"].alias("target"))


def _contract_edges(edges: DataFrame, merge_targets: DataFrame) -> DataFrame:
    """Map endpoints to their merge targets, dropping self-loops and duplicate edges."""
    for endpoint in "ab":
        joined_df = lookup_join(
            edges,
            merge_targets.withColumnRenamed("node", endpoint),
            [endpoint],
            store=False,
        )
        edges = joined_df.withColumn(endpoint, col("target")).drop("target")
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()
