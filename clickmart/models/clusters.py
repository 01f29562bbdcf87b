"""Behavioural customer segmentation using k-means.

Most customers share a few feature vectors, so clustering runs on distinct points weighted by count.
MLlib's initialisation ignores weights and doesn't accept initial centroids, so it often converges
to a poor local optimum on such data. This module fits many k-means++ runs in parallel, with each
iteration processing all points in Spark. Only centroids are collected to the driver.
"""

import json
import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    count,
    count_distinct,
    expr,
    from_json,
    greatest,
    isnotnull,
    lit,
    ln,
    log1p,
    max_by,
    posexplode,
    shiftrightunsigned,
    size,
    stddev_pop,
    struct,
    when,
    xxhash64,
)

from clickmart.functions.ratios import money_sum
from clickmart.operators.marts import stage_flag
from clickmart.sources.scratch import materialize

FEATURE_COLUMNS = ("sessions", "views", "total_orders", "lifetime_value")

NUM_RESTARTS = 30
MAX_MISPLACED = 0.01
TOLERANCE = 1e-4
"""A run has converged when the fraction of customers that would change cluster is at most
`MAX_MISPLACED` and an iteration's relative cost reduction is at most `TOLERANCE`."""

Centres = list[list[float]]


@dataclass
class _KMeansRun:
    """State of one run: the `centres` used to assign points and the resulting cluster `means`."""

    means: Centres = field(default_factory=list)
    centres: Centres = field(default_factory=list)
    clusters: list[Row] = field(default_factory=list)
    cost: float = math.inf
    settled: bool = False


def build_customer_profiles(events: DataFrame) -> DataFrame:
    """Aggregate events into the `FEATURE_COLUMNS` for each user."""
    return (
        events.filter(isnotnull("user_pseudo_id"))
        .groupBy(F.col("user_pseudo_id").alias("customer_id"))
        .agg(
            count_distinct("session_id").alias("sessions"),
            F.sum(stage_flag("view_item")).alias("views"),
            F.sum(stage_flag("purchase")).alias("total_orders"),
            money_sum("purchase_revenue").alias("lifetime_value"),
        )
    )


def customer_behaviour_clusters(events: DataFrame, k: int = 4) -> DataFrame:
    """Return user profiles with a `cluster_no`, numbered from 1 by ascending mean lifetime value.

    Distances are computed on log-transformed, standardised features.
    """
    profiles = materialize(build_customer_profiles(events))
    features_df = profiles.withColumn("point", _standardise_features(profiles))
    points = materialize(
        features_df.groupBy("point").agg(
            count("*").alias("weight"),
            F.sum("lifetime_value").cast("double").alias("value"),
        )
    )
    k = min(k, points.count())
    if not k:
        return profiles.withColumn("cluster_no", lit(None).cast("int"))
    best_run = _fit_kmeans(points, k)
    sorted_clusters = sorted(
        best_run.clusters, key=lambda cluster: (cluster.value, cluster.mean)
    )
    cluster_order = lit([cluster.cluster for cluster in sorted_clusters])
    cluster_no = array_position(
        cluster_order, _find_nearest_centre("centres", k)[1]
    ).cast("int")
    features_df = features_df.withColumn(
        "centres", _nested_literal(best_run.centres, "array<array<double>>")
    )
    return features_df.select(*profiles.columns, cluster_no.alias("cluster_no"))


def _standardise_features(profiles: DataFrame) -> Column:
    log_features = [
        log1p(greatest(F.col(name).cast("double"), lit(0.0)))
        for name in FEATURE_COLUMNS
    ]
    stats = profiles.agg(
        *[struct(avg(col), stddev_pop(col)) for col in log_features]
    ).first()
    return array(
        *[
            (col - mean) / stddev if stddev and stddev > 1e-12 else lit(0.0)
            for col, (mean, stddev) in zip(log_features, stats)
        ]
    )


def _weighted_centroid() -> Column:
    weighted_sums = [
        F.sum(F.col("point")[n] * F.col("weight")) for n in range(len(FEATURE_COLUMNS))
    ]
    return array(*[total / F.sum("weight") for total in weighted_sums]).alias("mean")


def _nested_literal(value: object, schema: str) -> Column:
    """Encode a nested value as a single literal so iterations reuse the same generated code."""
    return from_json(lit(json.dumps(value)), schema)


def _find_nearest_centre(centres_col: str, k: int) -> tuple[Column, Column]:
    """Return the squared distance to the nearest of up to `k` centroids, and its 1-based index."""
    dimensions = range(len(FEATURE_COLUMNS))
    distance_exprs = [
        " + ".join(
            f"pow(point[{n}] - get({centres_col}, {index})[{n}], 2)" for n in dimensions
        )
        for index in range(k)
    ]
    distances = f"array({', '.join(distance_exprs)})"
    return expr(f"array_min({distances})"), expr(
        f"array_position({distances}, array_min({distances}))"
    )


def _replicate_per_run(points: DataFrame, runs: list[_KMeansRun]) -> DataFrame:
    """Replicate each point per run, adding the run's index (`start`), `centres` and `means`."""
    states = [{"centres": run.centres, "means": run.means} for run in runs]
    schema = "array<struct<centres: array<array<double>>, means: array<array<double>>>>"
    indexed_states = posexplode(_nested_literal(states, schema)).alias("start", "state")
    return points.select("*", indexed_states).select(
        *points.columns, "start", "state.*"
    )


def _fit_kmeans(points: DataFrame, k: int) -> _KMeansRun:
    """Run Lloyd's algorithm. Each iteration lowers the cost, so no iteration limit is needed."""
    runs = [_KMeansRun() for _ in range(NUM_RESTARTS)]
    while active_runs := [run for run in runs if not run.settled]:
        if initialising_runs := [run for run in active_runs if len(run.means) < k]:
            _sample_next_centre(points, initialising_runs, k)
        else:
            _reassign_points(points, active_runs, k)
    return min(runs, key=lambda run: round(run.cost, 6))


def _sample_next_centre(points: DataFrame, runs: list[_KMeansRun], k: int) -> None:
    """Sample a centroid per run, with probability proportional to weight times squared distance."""
    sampling_weight = F.col("weight") * coalesce(
        _find_nearest_centre("means", k)[0], lit(1.0)
    )
    random_bits = shiftrightunsigned(xxhash64("point", "start", size("means")), 12)
    sampled_point = max_by("point", sampling_weight / -ln((random_bits + 0.5) / 2**52))
    samples = _replicate_per_run(points, runs).groupBy("start").agg(sampled_point)
    for run_index, point in samples.collect():
        runs[run_index].means.append(point)


def _reassign_points(points: DataFrame, runs: list[_KMeansRun], k: int) -> None:
    """Assign points to their nearest mean and update the centroids of unconverged runs."""
    distance, cluster = _find_nearest_centre("means", k)
    weight = F.col("weight")
    cluster_stats = (
        _replicate_per_run(points, runs)
        .withColumns(
            {
                "distance": distance,
                "cluster": cluster,
                "was": _find_nearest_centre("centres", k)[1],
            }
        )
        .groupBy("start", "cluster")
        .agg(
            _weighted_centroid(),
            (F.sum("value") / F.sum(weight)).alias("value"),
            F.sum(weight * F.col("distance")).alias("cost"),
            F.sum(weight).alias("customers"),
            F.sum(when(F.col("was") == F.col("cluster"), 0).otherwise(weight)).alias(
                "moved"
            ),
        )
        .collect()
    )
    for run_index, run in enumerate(runs):
        clusters = sorted(row for row in cluster_stats if row.start == run_index)
        cost, num_customers, num_reassigned = (
            sum(row[name] for row in clusters)
            for name in ("cost", "customers", "moved")
        )
        run.settled = (
            len(run.clusters) == k
            and num_reassigned <= MAX_MISPLACED * num_customers
            and (not num_reassigned or run.cost - cost <= TOLERANCE * cost)
        )
        run.cost = cost
        if not run.settled:
            run.centres, run.clusters = run.means, clusters
            run.means = [row.mean for row in clusters]
