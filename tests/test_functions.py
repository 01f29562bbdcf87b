"""Tests for exact ratios, UTC arithmetic and key functions."""

import hashlib
import math
import random
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import unix_micros

from clickmart.functions.keys import NULL_KEY_PART, earliest, traffic_key
from clickmart.functions.ratios import percent, rounded_ratio
from clickmart.functions.utc import HOUR, midnight_micros, utc_day, utc_hour
from tests.building import table


def test_percent_rounds_half_away_from_zero(spark):
    cases = [
        (23, 160, 14.38),
        (7, 224, 3.13),
        (-7, 224, -3.13),
        (7, -224, -3.13),
        (1, 0, None),
    ]
    df = table(spark, cases, "part long, whole long, expected double")
    for actual, expected in df.select(percent("part", "whole"), "expected").collect():
        assert actual == expected


def test_ratios_are_exact_near_rounding_boundaries_and_for_large_amounts(spark):
    rng = random.Random(0)
    cases = [(Decimal("9" * 26 + ".99"), 7)]
    for _ in range(300):
        denominator = 2 * rng.randrange(1, 10 ** rng.randrange(1, 13))
        midpoint_cents = denominator * (2 * rng.randrange(-999, 999) + 1) // 2
        cases.append(
            (Decimal(midpoint_cents + rng.choice([-1, 0, 1])) / 100, denominator)
        )
    df = table(spark, cases, "amount decimal(28,2), whole long")
    for amount, denominator, actual in df.select(
        "*", rounded_ratio("amount", "whole")
    ).collect():
        expected_cents = math.floor(
            abs(Fraction(amount)) * 100 / denominator + Fraction(1, 2)
        )
        assert actual == math.copysign(expected_cents / 100, amount)


def test_rounded_ratio_rejects_too_many_decimal_places(spark):
    with pytest.raises(ValueError, match="places"):
        rounded_ratio("a", "b", places=6)


def test_day_and_hour_truncation_uses_utc_including_before_epoch(spark):
    df = table(
        spark, [(datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),)], "time timestamp"
    )
    assert df.select(utc_day("time"), unix_micros(utc_hour("time"))).first() == (
        date(1969, 12, 31),
        -HOUR,
    )
    assert midnight_micros(date(1970, 1, 2)) == 24 * HOUR


def test_traffic_key_uses_placeholder_for_null(spark):
    df = table(spark, [("é", None)], "traffic_source string, traffic_medium string")
    expected = hashlib.md5(f"é-{NULL_KEY_PART}".encode()).hexdigest()
    assert df.select(traffic_key()).first().traffic_sk == expected


def test_earliest_sorts_nulls_last(spark):
    df = table(
        spark, [(None, "a"), (1, None), (1, "z"), (2, "a")], "time int, source string"
    )
    actual = df.agg(earliest("time", "source")).first()[0]
    assert (actual.time, actual.source) == (1, "z")
