"""Train and apply machine learning models on the event history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickmart.models import clusters, forecast, propensity
from clickmart.queries.layers import load_staged_events

TRAINING_CUTOFF = date(2020, 11, 1)


def session_purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict purchase probability for visits from November 2020 on, training on earlier data."""
    return propensity.session_purchase_propensity(
        load_staged_events(spark, data_dir), TRAINING_CUTOFF
    )


def customer_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast November 2020 revenue for every customer seen before the training cutoff."""
    return forecast.customer_value_forecast(
        load_staged_events(spark, data_dir), TRAINING_CUTOFF
    )


def customer_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by sessions, views, orders and value."""
    return clusters.customer_behaviour_clusters(load_staged_events(spark, data_dir))
