"""Tests for journeys and reports on small event datasets with hand-calculated results."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from clickmart.journeys import attribution, cohorts, paths, visits
from clickmart.operators.marts import build_marts
from clickmart.operators.staging import stage_events
from clickmart.quality import audits, lateness
from clickmart.reports import channels, funnel, markets, pages, segments
from clickmart.schemas import LOADED_EVENTS
from tests.building import SHOP_EVENTS, make_event, table
from tests.comparing import assert_rows

MINUTES_PER_DAY = 1440
MINUTES_PER_MICROSECOND = 1 / 60_000_000
PAGE_EVENTS_SCHEMA = """user_pseudo_id string, session_id long, event_timestamp long, event_name string,
    page_location string"""


@pytest.fixture
def staged(spark):
    return lambda *events: stage_events(table(spark, list(events)))


def test_gap_of_exactly_30_minutes_does_not_split_visit(staged):
    events_df = staged(
        make_event(0),
        make_event(30, session=2),
        make_event(30, session=None),
        make_event(60 + MINUTES_PER_MICROSECOND, revenue=4),
    )
    result_df = visits.sessionize_by_inactivity(events_df).drop(
        "customer_id", "start_time", "end_time"
    )
    assert_rows(result_df, [(1, 3, 2, 1, 0), (2, 1, 1, 0, 4)])


def test_ordered_funnel_accepts_equal_timestamps_but_not_earlier_ones(staged):
    events_df = staged(
        make_event(0, "view_item"),
        make_event(1, "session_start"),
        make_event(3, "view_item"),
        make_event(3, "add_to_cart"),
        make_event(3 - MINUTES_PER_MICROSECOND, "begin_checkout"),
        make_event(9, "purchase"),
    )
    assert_rows(
        paths.ordered_funnel(events_df).drop("stage"),
        [
            (1, 1, 1, None),
            (2, 1, 1, 120),
            (3, 1, 1, 0),
            (4, 0, 1, None),
            (5, 0, 1, None),
        ],
    )


def test_transitions_break_ties_by_funnel_order_and_keep_self_loops(staged):
    events_df = staged(
        make_event(0, "purchase"),
        make_event(0),
        make_event(0),
        make_event(0, "session_start"),
    )
    assert_rows(
        paths.funnel_transitions(events_df),
        [
            ("(entry)", "session_start", 1, 1),
            ("session_start", "view_item", 1, 1),
            ("view_item", "view_item", 1, 0.5),
            ("view_item", "purchase", 1, 0.5),
            ("purchase", "(exit)", 1, 1),
        ],
    )


def test_session_starting_at_purchase_time_gets_last_touch_credit(staged):
    events_df = staged(
        make_event(0, session=9, traffic_source="first"),
        make_event(5, "purchase", session=1, revenue=30, traffic_source="buying"),
        make_event(5, session=2, traffic_source="tied"),
        make_event(5 + MINUTES_PER_MICROSECOND, session=3, traffic_source="later"),
    )
    assert_rows(
        attribution.revenue_attribution(events_df).drop("traffic_medium"),
        [
            ("first", 30, 0, 10),
            ("buying", 0, 0, 10),
            ("tied", 0, 30, 10),
            ("later", 0, 0, 0),
        ],
    )


def test_weekly_cohorts_start_on_monday_at_midnight(staged):
    next_monday = 7 * MINUTES_PER_DAY - 600
    events_df = staged(
        make_event(0, revenue=6),
        make_event(next_monday - MINUTES_PER_MICROSECOND, user="u2"),
        make_event(next_monday, user="u3"),
        make_event(next_monday + 7 * MINUTES_PER_DAY, revenue=4),
    )
    assert_rows(
        cohorts.cohort_retention(events_df),
        [
            (date(2024, 1, 1), 0, 2, 2, 1, 6, 3),
            (date(2024, 1, 1), 2, 2, 1, 0.5, 4, 5),
            (date(2024, 1, 8), 0, 1, 1, 1, 0, 0),
        ],
    )


def test_ltv_band_migration_includes_inactive_customer_after_empty_month(staged):
    events_df = staged(
        make_event(0, revenue=5),
        make_event(0, user="u2"),
        make_event(70 * MINUTES_PER_DAY, user="u2", revenue=9),
    )
    january = date(2024, 1, 1)
    march = date(2024, 3, 1)
    assert_rows(
        cohorts.ltv_band_migration(events_df),
        [
            (january, "New", "Low", 1, 0),
            (january, "New", "Mid", 1, 5),
            (march, "Mid", "Low", 1, 0),
            (march, "Low", "Mid", 1, 9),
        ],
    )


def test_purchase_is_credited_to_buyer_sharing_session_id_with_robot(staged):
    events_df = staged(
        *[make_event(0, user="a robot")] * 3,
        make_event(1, "purchase", "buyer", revenue=20),
    )
    result_df = funnel.robot_impact(events_df, one_in=2)
    assert_rows(
        result_df.select(
            "visitors", "total_sessions", "view_item", "purchases", "total_revenue"
        ),
        [("all", 1, 1, 1, 20), ("robots", 1, 1, 0, 0), ("others", 1, 0, 1, 20)],
    )


def test_duplicate_late_events_are_not_recovered_but_cause_session_drift(spark):
    history_df = table(
        spark, [make_event(0, "purchase", revenue=5), make_event(120, session=2)]
    )
    incoming_events = [
        make_event(0, "purchase", revenue=5),
        make_event(60, "purchase", session=3, revenue=7),
        make_event(60 + MINUTES_PER_MICROSECOND, "add_to_cart", session=2),
        make_event(120, session=2, city="at the mark"),
        make_event(121, session=4),
    ]
    loads_df = table(
        spark, [row | {"load_no": 1} for row in incoming_events], LOADED_EVENTS
    )
    profile_df = lateness.late_arrival_profile(history_df, loads_df)
    assert_rows(profile_df, [(1, 2, 0, 0, 66.67), (2, 1, 7, 0, 100), (3, 0, 0, 1, 100)])
    drift_df = lateness.incremental_session_drift(history_df, loads_df)
    assert_rows(
        drift_df,
        [(1, "session_revenue", 5), (2, "is_add_to_cart", 0), (3, "missing", 7)],
    )


def test_conversion_verdict_requires_sufficient_sample_size(staged):
    outcomes = (
        [("good", "purchase")] * 10
        + [("bad", "view_item")] * 11
        + [("lucky", "purchase")]
    )
    events = [
        make_event(0, event_name, session=session_id, traffic_source=source)
        for session_id, (source, event_name) in enumerate(outcomes)
    ]
    result_df = channels.conversion_intervals(build_marts(staged(*events)), z=2)
    bounds = [
        F.round(col_name, 4) for col_name in ("conversion_low", "conversion_high")
    ]
    assert_rows(
        result_df.select("traffic_source", *bounds, "verdict"),
        [
            ("good", 0.7143, 1, "above"),
            ("bad", 0, 0.2667, "below"),
            ("lucky", 0.2, 1, "unclear"),
        ],
    )


def test_month_over_month_change_is_null_after_inactive_month(staged):
    events_df = staged(
        make_event(-600 - MINUTES_PER_MICROSECOND, "purchase", revenue=3),
        make_event(-600),
        make_event(-600, session=2),
        make_event(0, session=3),
        make_event(70 * MINUTES_PER_DAY, session=4),
    )
    trend_cols = [
        "month_start",
        "sessions_change",
        "purchases_change",
        "revenue_change",
    ]
    assert_rows(
        channels.monthly_channel_trend(events_df).select(trend_cols),
        [
            (date(2023, 12, 1), None, None, None),
            (date(2024, 1, 1), 1, -1, -3),
            (date(2024, 3, 1), None, None, None),
        ],
    )


def test_channel_audit_flags_spelling_variants_and_key_collisions(staged):
    channel_pairs = [("mail", "cpc")] * 2 + [
        ("Mail ", "CPC"),
        ("a-b", "c"),
        ("a", "b-c"),
        ("x", "y"),
    ]
    events_df = staged(
        *(
            make_event(0, traffic_source=source, traffic_medium=medium)
            for source, medium in channel_pairs
        )
    )
    assert_rows(
        audits.channel_spelling_audit(events_df),
        [
            ("Mail ", "CPC", 1, "mail", "cpc", True, False),
            ("a-b", "c", 1, "a-b", "c", False, True),
            ("a", "b-c", 1, "a", "b-c", False, True),
        ],
    )


def test_customer_page_slicers_match_null_and_preserve_global_bands(staged):
    """Customers are banded by value as {u6, u2}, {u3, u5}, {u1} and {u4}; u4 has no attributed session."""
    slicers = {
        "main_country": ["Spain", "India", None],
        "traffic_medium": ["Unknown", "organic"],
    }
    assert_rows(
        segments.customer_page(build_marts(staged(*SHOP_EVENTS)), slicers, top=1),
        [
            ("distribution", "Low", None, None, None, None, None, 1, 0),
            ("distribution", "High", None, None, None, None, None, 1, 50.5),
            ("scatter", None, 0, 0, None, None, None, 1, 0),
            ("scatter", None, 2, 50.5, None, None, None, 1, 50.5),
            ("top", "High", 2, 50.5, 1, "u1", "Spain", 1, 50.5),
        ],
    )
    with pytest.raises(ValueError, match="city"):
        segments.select_customers(build_marts(staged()), {"city": ["Lima"]})


def test_market_funnel_gaps_use_comparable_sessions_as_baseline(staged):
    events_df = staged(
        make_event(0, country="A"),
        make_event(0, "session_start", "u2", 2, country="B"),
        make_event(0, "session_start", "u3", 3, country="C", device_category="tablet"),
    )
    assert_rows(
        markets.market_funnel_gaps(build_marts(events_df)),
        [
            ("A", "view_item", 1, 1, 0.5, 1),
            ("B", "view_item", 1, 0, 0.5, -1),
            ("C", "view_item", 1, 0, 0, None),
            ("A", "begin_checkout", 1, 0, 0, None),
        ],
    )


def test_landing_page_is_first_page_with_non_empty_path(spark):
    events = [
        ("u1", 1, 0, "purchase", "?only=query"),
        ("u1", 1, 1, "scroll", "/b"),
        ("u1", 1, 1, "scroll", "/a#top"),
        ("u2", 1, 5, "view_item", "/a?x=1"),
        ("u2", 1, 6, "view_item", "/a?x=2"),
        ("u3", 1, 5, "scroll", None),
        ("u3", 1, None, "purchase", "/c"),
    ]
    assert_rows(
        pages.landing_page_performance(table(spark, events, PAGE_EVENTS_SCHEMA)),
        [("/a", 2, 1, 1, 0, 0, 1, 50), (None, 1, 0, 0, 0, 0, 0, 0)],
    )


def test_products_viewed_together_matches_brute_force_jaccard_with_robots(spark):
    rng = random.Random(0)
    product_pages = [f"/goods/{product_id}" for product_id in range(60)]
    view_counts = [60, 45, 30, *[2] * 30]
    pages_by_user = {
        str(user): rng.sample(product_pages, count)
        for user, count in enumerate(view_counts)
    }
    events = [
        (user, 1, 0, "view_item", page)
        for user, user_pages in pages_by_user.items()
        for page in user_pages
    ]
    viewers = {
        page: {user for user in pages_by_user if page in pages_by_user[user]}
        for page in product_pages
    }
    expected = []
    for page, users in viewers.items():
        candidates = [
            (-len(users & other_users) / len(users | other_users), other)
            for other, other_users in viewers.items()
        ]
        top_matches = sorted(
            candidate for candidate in candidates if candidate[1] != page
        )[:3]
        expected += [
            (page, rank, other, len(users & viewers[other]), -neg_jaccard)
            for rank, (neg_jaccard, other) in enumerate(top_matches, 1)
        ]
    result_df = pages.products_viewed_together(
        table(spark, events, PAGE_EVENTS_SCHEMA), "goods", per_page=3
    )
    assert_rows(result_df, expected)
