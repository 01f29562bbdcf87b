"""Tests for staging, marts and selected reports on a dataset small enough to verify by hand."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws

from clickmart.operators import marts
from clickmart.operators.bands import with_ltv_band
from clickmart.operators.staging import stage_events
from clickmart.reports import customers, funnel, markets, segments
from clickmart.schemas import STAGE_FLAGS
from tests.building import SHOP_EVENTS, make_event, table
from tests.comparing import assert_rows, assert_same_rows


@pytest.fixture(scope="module")
def staged(spark):
    return stage_events(table(spark, SHOP_EVENTS))


@pytest.fixture(scope="module")
def shop(staged):
    return marts.build_marts(staged)


def test_stage_events_is_idempotent(staged):
    assert_same_rows(stage_events(staged), staged)


def test_fact_sessions(shop):
    flags = concat_ws("", *STAGE_FLAGS)
    assert_rows(
        shop.fact_sessions.select(
            "session_id", "customer_id", "device_category", flags, "session_revenue"
        ),
        [
            (1, "u1", "mobile", "11111", Decimal("50.50")),
            (2, "u2", None, "10010", 0),
            (3, "u3", "tablet", "10001", 100),
            (5, "u5", "mobile", "01000", 5),
            (6, "u6", "mobile", "00001", -7),
            (None, "u5", "mobile", "01000", 0),
        ],
    )


def test_fact_sessions_supports_custom_funnel_stages(staged):
    sessions_df = marts.fact_sessions(staged, stages=["purchase", "refund"])
    assert sessions_df.agg(F.sum("is_purchase"), F.sum("is_refund")).first() == (3, 0)


def test_dim_customers(shop):
    assert_rows(
        shop.dim_customers,
        [
            ("u1", "Spain", Decimal("50.50"), 2),
            ("u2", None, 0, 0),
            ("u3", "India", 0, 0),
            ("u4", "India", 100, 1),
            ("u5", "Japan", 5, 0),
            ("u6", "Peru", -7, 1),
        ],
    )


def test_dim_traffic(shop):
    assert_rows(
        shop.dim_traffic.drop("traffic_sk"),
        [
            ("search", "organic"),
            ("search", "cpc"),
            ("Direct", "Unknown"),
            ("Unknown", "Unknown"),
            (None, "referral"),
        ],
    )


def test_modal_country_can_differ_from_main_country(staged):
    assert_rows(
        marts.customer_modal_country(staged).filter("differs"),
        [("u1", "Canada", 5, True)],
    )


def test_funnel_reports(shop):
    assert_rows(funnel.funnel_counts(shop), [(3, 2, 1, 2, 3)])
    assert_rows(funnel.checkout_without_cart(shop), [(1,)])


def test_ltv_banding_assigns_remainder_to_lowest_bands(shop):
    assert_rows(
        customers.ltv_segments(shop).select("customer_id", "ltv_segment"),
        [
            ("u6", "Low"),
            ("u2", "Low"),
            ("u3", "Mid"),
            ("u5", "Mid"),
            ("u1", "High"),
            ("u4", "VIP"),
        ],
    )
    banded_df = with_ltv_band(shop.dim_customers, labels=["lower", "upper"])
    assert_rows(banded_df.groupBy("ltv_segment").count(), [("lower", 3), ("upper", 3)])


def test_top_customers_includes_customer_without_sessions(shop):
    top_customers_df = customers.top_customers(shop, n=1)
    assert_rows(top_customers_df, [("u4", "India", 100, 1, 0, None, None, None)])


def test_market_thresholds_are_configurable(shop):
    flags_df = markets.market_flags(
        shop, min_sessions=1, min_ltv=50.5, niche_share=Decimal("0.21")
    )
    assert_rows(
        flags_df.filter("zero_conversion").select("main_country"), [(None,), ("Japan",)]
    )
    assert_rows(
        flags_df.filter("high_value_niche").select("main_country"), [("Spain",)]
    )


def test_period_filter_applies_to_sessions_but_not_customers(spark):
    rows = [
        make_event(0, country="Chile"),
        make_event(1440, "purchase", revenue=9, country="Peru"),
    ]
    events_df = stage_events(table(spark, rows))
    first_day_marts = segments.restrict_marts_to_period(
        marts.build_marts(events_df), events_df, 20240101, 20240101
    )
    metrics_df = segments.slice_metrics(
        first_day_marts, ["ltv_segment"], {"main_country": ["Peru"]}
    )
    assert_rows(metrics_df, [("Low", 1, 1, 0, 0, 0, 0.0, 0)])


def test_avg_ltv_is_session_weighted_by_default(spark):
    events = [
        make_event(0, revenue=30),
        make_event(1, session=2),
        make_event(2, user="u2", session=3),
    ]
    two_customer_marts = marts.build_marts(stage_events(table(spark, events)))
    assert markets.country_performance(two_customer_marts).first().avg_ltv == 20
    assert (
        markets.country_performance(two_customer_marts, per_customer=True)
        .first()
        .avg_ltv
        == 15
    )
