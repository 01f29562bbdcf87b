"""Removal effects in an absorbing Markov chain whose paths end in success or failure.

Let N[a, b] be the expected number of visits to state b on a path from a, divided by b's outgoing
transition count. A path from the start reaches state m with probability N[start, m] / N[m, m], and
then succeeds with probability N[m, success]. Their product is the success probability lost by
removing m.

Only the required entries of N are computed (Erisman and Tinney, 1975). Each pass eliminates all
states of lower degree than their neighbours: a long tail of rare states is eliminated at once, and
hubs are eliminated last, when few edges remain. Back substitution over the passes then gives their
entries. The result is exact; the number of passes is roughly the size of the largest clique.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from clickmart.functions.ratios import fraction
from clickmart.operators.joins import lookup_join
from clickmart.sources.scratch import TempTables, materialize

START = "start"
SUCCESS = "success"
FAILURE = "failure"

_EDGE_KEYS = ["from_step", "to_step"]


def removal_effects(transitions: DataFrame) -> DataFrame:
    """Compute the `removal_effect` of each intermediate `state`.

    Expects materialized (from_step, to_step, transitions) rows. The effects are null if no path
    succeeds.
    """
    # N[b, a] is computed for each edge (a, b), so add zero-weight edges to get N[start, m] and
    # N[m, success].
    weighted_edges = transitions.selectExpr(
        f"""stack(3, from_step, to_step, double(transitions),
            from_step, '{START}', 0D, '{SUCCESS}', from_step, 0D) AS (from_step, to_step, x)"""
    )
    with TempTables(transitions.sparkSession) as temp_tables:
        edges, passes = temp_tables.store(_sum_by_edge(weighted_edges)), []
        while not edges.filter(_is_intermediate_state("from_step")).isEmpty():
            passes.append(
                temp_tables.store(_find_elimination_paths(edges, seed=len(passes)))
            )
            previous, edges = edges, temp_tables.store(
                _eliminate_states(edges, passes[-1])
            )
            temp_tables.drop(previous)

        outcome_weights = dict(
            edges.filter(col("from_step") == START).select("to_step", "x").collect()
        )
        num_paths = sum(outcome_weights.values()) or 1.0
        success_prob = outcome_weights.get(SUCCESS, 0.0) / num_paths
        base_entries = {
            (START, START): 1 / num_paths,
            (START, SUCCESS): success_prob,
            (SUCCESS, SUCCESS): 1.0,
        }
        rows = ", ".join(
            f"('{a}', '{b}', {x!r}D)" for (a, b), x in base_entries.items()
        )
        visits = temp_tables.store(
            edges.sparkSession.sql(f"VALUES {rows}").toDF(*_EDGE_KEYS, "x")
        )
        for paths in reversed(passes):
            previous, visits = visits, temp_tables.store(
                _back_substitute(visits, paths)
            )
            temp_tables.drop(previous, paths)
        return materialize(_compute_effects(visits, success_prob))


def _is_intermediate_state(column: str) -> Column:
    return ~col(column).isin(START, SUCCESS, FAILURE)


def _sum_by_edge(terms: DataFrame) -> DataFrame:
    return terms.groupBy(_EDGE_KEYS).agg(F.sum("x").alias("x"))


def _find_elimination_paths(edges: DataFrame, seed: int) -> DataFrame:
    """Return all two-hop paths through each state (`via`) of lower degree than its neighbours."""
    edges = edges.filter("from_step <> to_step")
    endpoints = edges.select(explode(array(*_EDGE_KEYS)).alias("via")).filter(
        _is_intermediate_state("via")
    )
    ranks = endpoints.groupBy("via").agg(
        struct(count("*"), xxhash64("via", lit(seed)), "via").alias("rank")
    )
    ranked = edges
    for key in _EDGE_KEYS:
        ranked = lookup_join(ranked, ranks.toDF(key, f"{key}_rank"), [key])
    higher_degree = ranked.select(
        greatest("from_step_rank", "to_step_rank")["via"].alias("via")
    )
    out_edges = edges.toDF("via", "to_step", "leaving").filter(
        _is_intermediate_state("via")
    )
    to_eliminate = ranks.select("via").join(
        higher_degree.distinct(), "via", "left_anti"
    )
    total = F.sum("leaving").over(Window.partitionBy("via"))
    out_edges = lookup_join(out_edges, to_eliminate, ["via"], "left_semi").withColumn(
        "total", total
    )
    return lookup_join(edges.toDF("from_step", "via", "entering"), out_edges, ["via"])


def _is_restart_edge() -> Column:
    return (col("from_step") == SUCCESS) & (col("to_step") == START)


def _eliminate_states(edges: DataFrame, paths: DataFrame) -> DataFrame:
    """Remove the `via` states, replacing the two-hop paths through them with direct edges."""
    eliminated = paths.filter(_is_restart_edge()).select("via")
    for key in _EDGE_KEYS:
        edges = lookup_join(edges, eliminated.toDF(key), [key], "left_anti")
    return _sum_by_edge(
        edges.union(paths.selectExpr(*_EDGE_KEYS, "entering * leaving / total"))
    )


def _back_substitute(visits: DataFrame, paths: DataFrame) -> DataFrame:
    """Extend N to the eliminated `via` states, using N[to_step, from_step] for each path."""
    joined = paths.join(
        visits.toDF("to_step", "from_step", "x"), _EDGE_KEYS, "left"
    ).fillna(0.0, "x")
    terms = joined.withColumn("own", _is_restart_edge().cast("double")).selectExpr(
        """stack(3, via, from_step, leaving * x / total, to_step, via, x * entering / total,
            via, via, (own + leaving * x * entering / total) / total)"""
    )
    return _sum_by_edge(visits.union(terms))


def _compute_effects(visits: DataFrame, success_prob: float) -> DataFrame:
    def get_entry(condition: str) -> Column:
        return F.sum(when(expr(condition), col("x")))

    state = when(col("from_step") == START, col("to_step")).otherwise(col("from_step"))
    by_state = (
        visits.withColumn("state", state)
        .filter(_is_intermediate_state("state"))
        .groupBy("state")
    )
    hitting_prob = get_entry(f"from_step = '{START}'") / get_entry(
        "from_step = to_step"
    )
    lost_success_prob = hitting_prob * get_entry(f"to_step = '{SUCCESS}'")
    return by_state.agg(
        fraction(lost_success_prob, lit(success_prob)).alias("removal_effect")
    )
