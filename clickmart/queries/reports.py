"""Funnel, channel, market and customer reports over historical events."""

from pyspark.sql import DataFrame, SparkSession

from clickmart.queries.ingestion import event_param_lookup
from clickmart.queries.layers import build_lazy_marts, load_staged_events
from clickmart.reports import channels, customers, funnel, markets, pages, segments


def funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that reach each of the five funnel stages."""
    return funnel.funnel_counts(build_lazy_marts(spark, data_dir))


def funnel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funnel totals, step conversion rates and revenue in one row."""
    return funnel.funnel_summary(build_lazy_marts(spark, data_dir))


def funnel_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funnel chart data: sessions, share of session starts and drop-off per stage."""
    return funnel.funnel_stages(build_lazy_marts(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headline KPIs: revenue, sessions, conversion, order value and revenue per session."""
    return funnel.kpi_summary(build_lazy_marts(spark, data_dir))


def checkout_without_cart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that began a checkout but have no add-to-cart event."""
    return funnel.checkout_without_cart(build_lazy_marts(spark, data_dir))


def daily_funnel_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily funnel measures with a trailing seven-day conversion rate."""
    return funnel.daily_funnel_trend(load_staged_events(spark, data_dir))


def robot_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the funnel with and without suspected bots (users with at least 1% of all events)."""
    return funnel.robot_impact(load_staged_events(spark, data_dir))


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the event log: event, session and user counts, revenue and date range."""
    return funnel.dataset_overview(load_staged_events(spark, data_dir))


def conversion_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions, purchases and conversion rate per traffic source, highest rate first."""
    return channels.conversion_by_source(build_lazy_marts(spark, data_dir))


def channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funnel measures per source and medium."""
    return channels.channel_performance(build_lazy_marts(spark, data_dir))


def channel_device_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funnel measures per source, medium and device."""
    return channels.channel_device_performance(build_lazy_marts(spark, data_dir))


def channel_device_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot channel measures by device: desktop, mobile and tablet."""
    return channels.channel_device_matrix(build_lazy_marts(spark, data_dir))


def channel_conversion_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag channel and device pairs that convert significantly above or below the overall rate."""
    return channels.conversion_intervals(build_lazy_marts(spark, data_dir))


def monthly_channel_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly funnel measures per channel, with month-over-month changes."""
    return channels.monthly_channel_trend(load_staged_events(spark, data_dir))


def device_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funnel measures and the share of purchases and revenue per device."""
    return channels.device_breakdown(build_lazy_marts(spark, data_dir))


def country_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer value, funnel measures and order value per country."""
    return markets.country_performance(build_lazy_marts(spark, data_dir))


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by revenue and report revenue concentration."""
    return markets.revenue_by_country(build_lazy_marts(spark, data_dir))


def market_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag markets with traffic but no purchases, and small markets with high-value customers."""
    return markets.market_flags(build_lazy_marts(spark, data_dir))


def repeat_purchase_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of one-time buyers and the time to repeat purchase per country."""
    return markets.repeat_purchase_by_country(
        load_staged_events(spark, data_dir),
        build_lazy_marts(spark, data_dir).dim_customers,
    )


def ltv_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to a lifetime value (LTV) quartile."""
    return customers.ltv_segments(build_lazy_marts(spark, data_dir))


def ltv_segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer value, funnel measures and order value per LTV segment."""
    return customers.ltv_segment_performance(build_lazy_marts(spark, data_dir))


def ltv_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count, LTV range and share of total LTV per segment."""
    return customers.ltv_distribution(build_lazy_marts(spark, data_dir))


def ltv_vs_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by order count and lifetime value for a scatter plot."""
    return customers.ltv_vs_orders(build_lazy_marts(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 200 customers by LTV with their sessions, purchases and revenue."""
    return customers.top_customers(build_lazy_marts(spark, data_dir))


def top_repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 customers by LTV among those with at least two orders."""
    return customers.top_repeat_customers(build_lazy_marts(spark, data_dir))


def customer_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's purchase frequency, average order value, revenue share and rank."""
    return customers.customer_kpis(build_lazy_marts(spark, data_dir))


def segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each source, device and country by LTV segment."""
    return segments.segment_mix(build_lazy_marts(spark, data_dir))


def slicer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funnel measures for every combination of source, device, country and LTV segment."""
    return segments.slicer_cube(build_lazy_marts(spark, data_dir))


def slice_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return November 2020 metrics by country and source for High and VIP customers.

    Includes only organic and referral traffic on mobile and tablet.
    """
    november_marts = segments.restrict_marts_to_period(
        build_lazy_marts(spark, data_dir),
        load_staged_events(spark, data_dir),
        20201101,
        20201130,
    )
    slicers = {
        "device_category": ["mobile", "tablet"],
        "traffic_medium": ["organic", "referral"],
        "ltv_segment": ["High", "VIP"],
    }
    return segments.slice_metrics(
        november_marts, ["main_country", "traffic_source"], slicers
    )


def slice_customer_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the customer page to unpaid channels and two countries, allowing nulls in both."""
    slicers = {
        "main_country": ["Veldovia", "North Pellavia", None],
        "traffic_medium": ["organic", "referral", None],
    }
    return segments.customer_page(build_lazy_marts(spark, data_dir), slicers)


def market_funnel_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where each market underperforms in the funnel, adjusted for channel and device mix."""
    return markets.market_funnel_gaps(build_lazy_marts(spark, data_dir))


def landing_page_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the visits that bounce, view a product, check out and purchase per landing page."""
    return pages.landing_page_performance(event_param_lookup(spark, data_dir))


def products_viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten co-viewed products for each product page."""
    return pages.products_viewed_together(
        event_param_lookup(spark, data_dir), marker="/goods/"
    )


def acquisition_channel_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare first-touch acquisition channels by buyers, repeat buyers and customer value."""
    return segments.acquisition_channel_value(load_staged_events(spark, data_dir))
