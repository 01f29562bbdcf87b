"""Visits, paths, attribution and cohorts over the event history."""

from pyspark.sql import DataFrame, SparkSession

from clickmart.journeys import attribution, cohorts, identity, paths, visits
from clickmart.operators.marts import dim_customers
from clickmart.queries.layers import load_staged_events


def sessionize_by_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize with a 30-minute inactivity timeout, for missing, stale or shared session ids."""
    return visits.sessionize_by_inactivity(load_staged_events(spark, data_dir))


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a strict funnel that requires stages in time order, with the time between them."""
    return paths.ordered_funnel(load_staged_events(spark, data_dir))


def funnel_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transitions between funnel stages, including skips, loops, entries and exits."""
    return paths.funnel_transitions(load_staged_events(spark, data_dir))


def checkout_cart_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each checkout without a cart to the user's most recent prior cart."""
    return paths.checkout_cart_lookback(load_staged_events(spark, data_dir))


def revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per channel using first-touch, last-touch and linear attribution."""
    return attribution.revenue_attribution(load_staged_events(spark, data_dir))


def channel_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of conversions that would be lost by removing each traffic medium."""
    return attribution.channel_removal_effect(load_staged_events(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and cumulative value for weekly cohorts of new users."""
    return cohorts.cohort_retention(load_staged_events(spark, data_dir))


def ltv_band_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month customer migration between lifetime value bands."""
    return cohorts.ltv_band_migration(load_staged_events(spark, data_dir))


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users linked by shared session ids to show the extent of possible misattribution."""
    events = load_staged_events(spark, data_dir)
    return identity.linked_user_groups(events, dim_customers(events))
