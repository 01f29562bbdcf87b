"""Tests comparing sketch estimates and the Markov model with exact, brute-force results."""

from collections import Counter
from decimal import Decimal
from itertools import groupby

import numpy as np
import pytest

from clickmart.journeys import markov
from clickmart.journeys.attribution import channel_removal_effect
from clickmart.queries import estimates, journeys
from clickmart.queries.definitions import load_sql_definition
from clickmart.reports.estimates import approx_value_percentiles
from clickmart.schemas import CUSTOMERS
from tests.building import make_event, table
from tests.comparing import assert_rows, run_sql


@pytest.fixture(params=["odd_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_estimates_close(actual_df, expected_table, num_key_cols: int) -> None:
    """Assert that keys match and every estimate is within 5% or 2 of the exact value."""
    actual = {row[:num_key_cols]: row[num_key_cols:] for row in actual_df.collect()}
    expected = [tuple(row.values()) for row in expected_table.to_pylist()]
    assert len(actual) == len(expected)
    for row in expected:
        assert actual[row[:num_key_cols]] == pytest.approx(
            row[num_key_cols:], rel=0.05, abs=2
        )


def test_approx_funnel_reach_is_within_tolerance(spark, data_dir):
    exact_sql = f"""
        SELECT event_name, traffic_medium, count(*) AS events,
            count(DISTINCT user_pseudo_id) AS users, count(DISTINCT session_id) AS sessions
        FROM ({load_sql_definition("stage_events")})
        JOIN ({load_sql_definition("stage_names")}) ON event_name = stage
        GROUP BY ALL
    """
    assert_estimates_close(
        estimates.approx_funnel_reach(spark, data_dir), run_sql(exact_sql, data_dir), 3
    )


def test_approx_rolling_users_are_within_tolerance(spark, data_dir):
    exact_sql = """
        WITH seen AS (
            SELECT DISTINCT make_timestamp(epoch_us(event_time))::DATE AS day, user_pseudo_id AS id
            FROM raw_events WHERE event_time IS NOT NULL AND user_pseudo_id IS NOT NULL
        )
        SELECT
            last_day,
            count(DISTINCT id) FILTER (day = last_day) AS daily,
            count(DISTINCT id) FILTER (day > last_day - 7) AS weekly,
            count(DISTINCT id) AS monthly
        FROM (SELECT DISTINCT day AS last_day FROM seen)
        JOIN seen ON day BETWEEN last_day - 29 AND last_day
        GROUP BY ALL
    """
    assert_estimates_close(
        estimates.approx_rolling_users(spark, data_dir), run_sql(exact_sql, data_dir), 1
    )


def test_approx_value_percentiles_are_within_rank_tolerance(spark, data_dir):
    exact_sql = f"""
        SELECT main_country, list(lifetime_value ORDER BY lifetime_value) AS amounts
        FROM ({load_sql_definition("dim_customers")})
        WHERE customer_id IS NOT NULL AND lifetime_value > 0
        GROUP BY ALL
    """
    values_by_country = dict(
        row.values() for row in run_sql(exact_sql, data_dir).to_pylist()
    )
    actual = estimates.approx_value_percentiles(spark, data_dir).collect()
    assert {row.main_country for row in actual} == set(values_by_country)
    for row in actual:
        sorted_values = values_by_country[row.main_country]
        count = len(sorted_values)
        assert row.customers == count
        for percentile in (25, 50, 75, 90, 99):
            ranks = [
                n
                for n, value in enumerate(sorted_values, 1)
                if value == row[f"p{percentile}"]
            ]
            assert any(
                abs(n - percentile / 100 * count) <= 0.01 * count + 1 for n in ranks
            )


def conversion_probability(transitions: Counter, removed_state: object = None) -> float:
    """Solve the Markov chain for conversion probability, ignoring transitions from `removed_state`."""
    states = list(dict.fromkeys(source for source, _ in transitions))
    coefficients = np.eye(len(states))
    success_probs = np.zeros(len(states))
    for (source, target), count in transitions.items():
        if source != removed_state:
            probability = count / sum(
                n for (state, _), n in transitions.items() if state == source
            )
            if target in states:
                coefficients[states.index(source), states.index(target)] -= probability
            elif target == ("success",):
                success_probs[states.index(source)] += probability
    return np.linalg.solve(coefficients, success_probs)[states.index(("start",))]


def test_removal_effects_match_brute_force(spark, data_dir):
    visits = f"""
        SELECT
            customer_id,
            first(traffic_medium ORDER BY event_time, traffic_medium) AS medium,
            bool_or(event_name = 'purchase') AS bought
        FROM ({load_sql_definition("visit_events")})
        WHERE traffic_medium IS NOT NULL
        GROUP BY customer_id, session_id
        ORDER BY customer_id, min(event_time), session_id
    """
    visits, transitions = run_sql(visits, data_dir).to_pylist(), Counter()
    for _, customer_visits in groupby(visits, key=lambda visit: visit["customer_id"]):
        state = ("start",)
        for visit in customer_visits:
            transitions[state, visit["medium"]] += 1
            state = visit["medium"]
            if visit["bought"]:
                transitions[state, ("success",)] += 1
                state = ("start",)
        if state != ("start",):
            transitions[state, ("failure",)] += 1

    visit_counts = Counter(visit["medium"] for visit in visits)
    effects = {
        m: 1
        - conversion_probability(transitions, m) / conversion_probability(transitions)
        for m in visit_counts
    }
    attribution_scale = sum(bool(visit["bought"]) for visit in visits) / sum(
        effects.values()
    )
    actual = {
        row[0]: row[1:]
        for row in journeys.channel_removal_effect(spark, data_dir).collect()
    }
    assert set(actual) == set(visit_counts)
    for medium, effect in effects.items():
        assert actual[medium] == pytest.approx(
            (visit_counts[medium], effect, effect * attribution_scale), abs=1e-8
        )


def test_removal_effect_is_null_without_purchases(spark):
    events_df = table(spark, [make_event(0, traffic_medium="cpc")])
    assert_rows(channel_removal_effect(events_df), [("cpc", 1, None, None)])


def collect_removal_effects(spark, transitions: Counter) -> dict[str, float]:
    labels = {
        ("start",): markov.START,
        ("success",): markov.SUCCESS,
        ("failure",): markov.FAILURE,
    }
    edges = [
        (labels.get(a, a), labels.get(b, b), count)
        for (a, b), count in transitions.items()
    ]
    transitions_df = table(
        spark, edges, "from_step string, to_step string, transitions long"
    )
    return dict(markov.removal_effects(transitions_df).collect())


def test_removal_effects_with_non_converting_state_and_high_probability_cycle(spark):
    transitions = Counter(
        {(("start",), "a"): 90, (("start",), "dead end"): 10, ("a", "a"): 7}
    )
    transitions.update(
        {("a", "b"): 10**6 + 2, ("b", "a"): 10**6, ("b", ("success",)): 2}
    )
    transitions.update(
        {
            ("a", ("success",)): 8,
            ("a", ("failure",)): 80,
            ("dead end", ("failure",)): 10,
        }
    )
    expected = {
        state: 1
        - conversion_probability(transitions, state)
        / conversion_probability(transitions)
        for state in ("a", "b", "dead end")
    }
    assert collect_removal_effects(spark, transitions) == pytest.approx(
        expected, abs=1e-9
    )


def test_removal_effects_with_one_hub_and_many_rare_states(spark):
    """Paths start at the hub, then loop through a rare state or convert with equal probability."""
    rare_states = [f"rare {i}" for i in range(5000)]
    transitions = Counter({(("start",), "hub"): 5000, ("hub", ("success",)): 5000})
    transitions.update(
        edge for state in rare_states for edge in (("hub", state), (state, "hub"))
    )
    assert collect_removal_effects(spark, transitions) == pytest.approx(
        {"hub": 1} | dict.fromkeys(rare_states, 1 / 5001)
    )


def test_percentiles_distinguish_values_beyond_double_precision(spark):
    base_amount = Decimal("99999999999999999.90")
    rows = [
        (str(cents), "B", base_amount + Decimal(cents) / 100, 1)
        for cents in range(1, 101)
    ]
    rows.append(("sole", "A", base_amount, 1))
    expected = [
        base_amount + Decimal(percentile) / 100 for percentile in (25, 50, 75, 90, 99)
    ]
    actual_df = approx_value_percentiles(table(spark, rows, CUSTOMERS))
    assert_rows(actual_df, [("A", 1, *[base_amount] * 5), ("B", 100, *expected)])
