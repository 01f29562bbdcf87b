"""Test model accuracy on held-out data and check for future data leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, unix_micros, when

from clickmart.functions.utc import DAY, midnight_micros
from clickmart.models import clusters, forecast, propensity
from clickmart.queries import models
from clickmart.queries.definitions import load_sql_definition
from clickmart.queries.layers import load_staged_events
from tests.building import make_event, table
from tests.comparing import assert_matches_sql, assert_rows, assert_same_rows

CUTOFF_DATE = models.TRAINING_CUTOFF
CUTOFF_MICROS = midnight_micros(CUTOFF_DATE)


def area_under_curve(scores: pd.Series, is_positive: pd.Series) -> float:
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def best_kmeans_inertia(points: np.ndarray) -> float:
    """Return the lowest inertia found by standard k-means over 1,000 random initialisations."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(1000):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(25):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        inertias.append(distances.min(axis=1).sum())
    return min(inertias)


def perturb_future_events(events, start_micros: int):
    """Turn every event at or after `start_micros` into a high-value purchase."""
    is_future = unix_micros("event_time") >= start_micros
    return events.withColumns(
        {
            "event_name": when(is_future, "purchase").otherwise(col("event_name")),
            "purchase_revenue": when(is_future, 999).otherwise(col("purchase_revenue")),
        }
    )


def test_propensity_meets_auc_and_calibration_targets(spark, large_dir):
    visits = models.session_purchase_propensity(spark, large_dir).toArrow().to_pandas()
    assert visits.score.between(0, 1).all()
    assert area_under_curve(visits.score, visits.purchased == 1) >= 0.74
    assert visits.score.mean() == pytest.approx(visits.purchased.mean(), rel=0.2)


def test_propensity_scores_all_holdout_visits_without_leakage(spark, odd_dir):
    holdout_visits_sql = f"""
        SELECT customer_id, session_id, (count(*) FILTER (stage_no = 5) > 0)::INTEGER AS purchased
        FROM ({load_sql_definition("visit_events")})
        GROUP BY ALL HAVING epoch_us(min(event_time)) >= {CUTOFF_MICROS}
    """
    events = load_staged_events(spark, odd_dir)
    scored = propensity.session_purchase_propensity(events, CUTOFF_DATE)
    assert_matches_sql(scored.drop("score"), holdout_visits_sql, odd_dir)

    start_micros = CUTOFF_MICROS + 3 * DAY
    rescored = propensity.session_purchase_propensity(
        perturb_future_events(events, start_micros), CUTOFF_DATE
    )
    started_visits = propensity.build_visit_profiles(events).where(
        col("at") <= start_micros
    )
    before, after = (
        scores.join(started_visits, ["customer_id", "session_id"], "left_semi")
        .drop("purchased")
        .toArrow()
        for scores in (scored, rescored)
    )
    assert before.num_rows > 0
    assert_same_rows(after, before)


def test_forecast_meets_auc_and_total_value_targets(spark, large_dir):
    users = models.customer_value_forecast(spark, large_dir).toArrow().to_pandas()
    assert (
        np.isfinite(users.predicted_value).all() and (users.predicted_value >= 0).all()
    )
    assert area_under_curve(users.predicted_value, users.actual_value > 0) >= 0.85
    assert users.predicted_value.sum() == pytest.approx(
        float(users.actual_value.sum()), rel=0.5
    )


def test_forecast_covers_all_known_users_without_leakage(spark, odd_dir):
    known_users_sql = f"""
        SELECT
            user_pseudo_id AS customer_id,
            coalesce(sum(purchase_revenue) FILTER (day < 0), 0) AS past_value,
            coalesce(sum(purchase_revenue) FILTER (day >= 0 AND day < 30), 0) AS actual_value
        FROM (SELECT *, (epoch_us(event_time) - {CUTOFF_MICROS}) / {DAY} AS day FROM raw_events)
        WHERE user_pseudo_id IS NOT NULL
        GROUP BY ALL HAVING min(day) < 0
    """
    events = load_staged_events(spark, odd_dir)
    predicted = forecast.customer_value_forecast(events, CUTOFF_DATE)
    assert_matches_sql(predicted.drop("predicted_value"), known_users_sql, odd_dir)
    perturbed = forecast.customer_value_forecast(
        perturb_future_events(events, CUTOFF_MICROS), CUTOFF_DATE
    )
    assert_same_rows(perturbed.drop("actual_value"), predicted.drop("actual_value"))


@pytest.mark.parametrize(
    "names", [[], ["view_item"], ["purchase"], ["view_item", "purchase"]]
)
def test_propensity_handles_empty_or_minimal_training_data(spark, names):
    training_events = [make_event(0, name, user=name) for name in names]
    events = table(spark, [*training_events, make_event(1440)])
    cutoff_date = make_event(1440)["event_time"].date()
    (visit,) = propensity.session_purchase_propensity(events, cutoff_date).collect()
    assert 0 < visit.score < 1


@pytest.mark.parametrize("folder", ["odd_dir", "large_dir"])
def test_clusters_are_compact_converged_and_ordered_by_value(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    result = models.customer_behaviour_clusters(spark, data_dir)
    features_sql = """
        SELECT
            user_pseudo_id AS customer_id,
            count(DISTINCT session_id) AS sessions,
            count(*) FILTER (event_name = 'view_item') AS views,
            count(*) FILTER (event_name = 'purchase') AS total_orders,
            coalesce(sum(purchase_revenue), 0) AS lifetime_value
        FROM raw_events WHERE user_pseudo_id IS NOT NULL GROUP BY ALL
    """
    assert_matches_sql(result.drop("cluster_no"), features_sql, data_dir)
    assert_valid_clusters(result)


def test_clustering_isolates_rare_high_value_group(spark):
    """Cluster 60 distinct high-value buyers among thousands of duplicated feature vectors."""
    rng = np.random.default_rng(0)
    activity = rng.integers(0, 3, (12_000, 1)) + rng.uniform(0.5, 1.7, (12_000, 4))
    features = np.expm1(activity * [1, 1, 0.9, 3]).astype(int) + [1, 0, 0, 0]
    assert len(np.unique(features, axis=0)) > 8000
    features = np.vstack(
        [features, features, [[1, 0, 3000, 10**15 + n] for n in range(60)]]
    )
    users = spark.createDataFrame(
        pd.DataFrame(features, columns=clusters.FEATURE_COLUMNS).reset_index()
    )
    events = users.selectExpr(
        "*", "explode(sequence(0, greatest(sessions, views + total_orders) - 1)) AS n"
    ).selectExpr(
        "string(index) AS user_pseudo_id",
        "n % sessions AS session_id",
        "CASE WHEN n < views THEN 'view_item' WHEN n < views + total_orders THEN 'purchase' END"
        " AS event_name",
        "CAST(if(n = 0, lifetime_value, 0) AS decimal(18,2)) AS purchase_revenue",
    )
    result = clusters.customer_behaviour_clusters(events)
    assert result.where("total_orders = 3000").select(
        "cluster_no"
    ).distinct().collect() == [(4,)]
    assert_valid_clusters(result)


def assert_valid_clusters(result):
    users = result.toArrow().to_pandas()
    features = users[list(clusters.FEATURE_COLUMNS)].astype(float)
    points = np.log1p(features.clip(lower=0))
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(users.cluster_no).mean()
    distances = ((points.values[:, None] - centroids.values[None]) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(users)), users.cluster_no - 1]
    assert list(centroids.index) == [1, 2, 3, 4]
    assert (
        features.lifetime_value.groupby(users.cluster_no).mean().is_monotonic_increasing
    )
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.99
    target_inertia = 0.35 * (points.values**2).sum()
    if assigned_distances.sum() > target_inertia:
        best_inertia = best_kmeans_inertia(points.values)
        assert (
            best_inertia > target_inertia
        ), "a split within the goal exists but was missed"
        assert assigned_distances.sum() <= 1.001 * best_inertia


def test_cluster_count_does_not_exceed_distinct_points(spark):
    events = [
        make_event(0, user="a"),
        make_event(0, user="b"),
        make_event(0, "purchase", "c", revenue=5),
    ]
    result = clusters.customer_behaviour_clusters(table(spark, events))
    assert_rows(
        result.select("customer_id", "cluster_no"), [("a", 1), ("b", 1), ("c", 2)]
    )


def test_near_duplicate_points_get_separate_clusters(spark):
    amounts = ["0", "100.00", "100.01", "100.02"]
    events = table(
        spark, [make_event(0, "purchase", amount, revenue=amount) for amount in amounts]
    )
    result = clusters.customer_behaviour_clusters(events)
    assert_rows(result.select("customer_id", "cluster_no"), zip(amounts, range(1, 5)))
