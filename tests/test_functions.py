"""Tests for money and time expressions, checked against Python's exact arithmetic and datetime."""

import math
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import (
    INFINITY,
    NAN,
    utc_timestamp,
    make_event,
    make_df,
    make_stored_events_df,
    values,
)
from tillstream.functions.money import format_dollars, rounded_ratio, to_money
from tillstream.functions.times import format_timestamp, parse_timestamp
from tillstream.operators.events import price_events, with_report_time, with_event_time


def evaluate_expression(spark, rows, schema, expression) -> list:
    return make_df(spark, rows, schema).select(expression).toArrow()[0].to_pylist()


def round_to_cents(number: float) -> Decimal:
    return Decimal(repr(number)).quantize(Decimal("0.01"), ROUND_HALF_UP)


amounts = st.one_of(
    st.floats(-1e15, 1e15),
    st.integers(-(10**15), 10**15).map(lambda cents: cents / 100),
    st.integers(-(10**9), 10**9).map(lambda cents: (cents * 10 + 5) / 1000),
)


@settings(max_examples=15, deadline=None, database=None)
@given(numbers=st.lists(amounts, min_size=50, max_size=200))
def test_to_money_rounds_shortest_decimal_repr_half_up(spark, numbers):
    actual = evaluate_expression(
        spark, zip(numbers), "x double", to_money(F.col("x")).exact
    )
    assert actual == [round_to_cents(number) for number in numbers]


def test_to_money_returns_null_for_null_and_non_finite_values(spark):
    numbers = [None, NAN, INFINITY, -INFINITY]
    assert (
        evaluate_expression(spark, zip(numbers), "x double", to_money(F.col("x")))
        == [None] * 4
    )


def test_rounded_ratio_avoids_double_rounding(spark):
    pairs = [(1, 4), (-1, 4), (1, -4), ("2499999.99", 10_000_000), (0, -3), (2, 3)]
    rows = [(Decimal(a), Decimal(b)) for a, b in [*pairs, (1, 0)]]
    ratio = rounded_ratio(F.col("a"), F.col("b"), 1)
    *actual, zero_division_result = evaluate_expression(
        spark, rows, "a decimal(38,2), b decimal(38,2)", ratio
    )
    for (a, b), result in zip(pairs, actual):
        exact = Fraction(a) / Fraction(b)
        assert result * 10 == math.copysign(
            math.floor(abs(exact) * 10 + Fraction(1, 2)), exact
        )
    assert zero_division_result is None


def test_format_dollars(spark):
    rows = zip([1234.5, -1234567.89, 0.0, 1e27])
    actual = evaluate_expression(
        spark, rows, "x double", format_dollars(to_money(F.col("x")))
    )
    assert actual == ["$1,234.50", "$-1,234,567.89", "$0.00", f"$1{',000' * 9}.00"]


@pytest.mark.parametrize(
    "quantity, price, discount, expected",
    [
        (3, 10.05, 10.0, (30.15, 3.01, 27.14)),
        (2, 149.99, 5.0, (299.98, 15.0, 284.98)),
        (2, 15.0, 14.45, (30.0, 4.33, 25.67)),
        (-3, 10.05, 10.0, (-30.15, -3.01, -27.14)),
        (1, 2.675, None, (2.68, 0.0, 2.68)),
        (1, 10.0, 120.0, (10.0, 12.0, -2.0)),
        (1, 10.0, NAN, (10.0, None, None)),
        (None, 10.0, 0.0, (None, None, None)),
        (1, INFINITY, 0.0, (None, None, None)),
        (4, 2.0**90, 25.0, (2.0**92, 2.0**90, 3 * 2.0**90)),
        (2**31 - 1, 1e300, 0.0, (None, None, None)),
    ],
)
def test_price_events(spark, quantity, price, discount, expected):
    event = make_event(
        quantity=quantity, unit_price=price, discount_percentage=discount
    )
    priced_df = price_events(make_stored_events_df(spark, event).drop("total_amount"))
    assert values(priced_df, "base_amount", "discount_amount", "total_amount") == [
        expected
    ]


def test_parse_timestamp_converts_iso_8601_to_utc(spark):
    expected = {
        "2024-01-01T10:30:45.123456+00:00": utc_timestamp("10:30:45.123456"),
        "2024-01-01T05:30:45.123-05:00": utc_timestamp("10:30:45.123"),
        "2024-01-01T16:00:45+0530": utc_timestamp("10:30:45"),
        "2024-01-01T17:30:45+07": utc_timestamp("10:30:45"),
        "2024-01-01T10:30:45.123456789Z": utc_timestamp("10:30:45.123456"),
        "  2024-01-01 10:30:45  ": utc_timestamp("10:30:45"),
        "2024-03-10T02:30:00": utc_timestamp("02:30:00", "2024-03-10"),
        "2024-02-29": utc_timestamp("00:00:00", "2024-02-29"),
        "2024-02": utc_timestamp("00:00:00", "2024-02-01"),
        "2024": utc_timestamp("00:00:00"),
    }
    actual = evaluate_expression(
        spark, zip(expected), "text string", parse_timestamp(F.col("text"))
    )
    assert dict(zip(expected, actual)) == expected


def test_parse_timestamp_is_stricter_than_cast(spark):
    invalid_timestamps = [
        None,
        "",
        "now",
        "10:30:45",
        "2024-1-1",
        "2023-02-29",
        "2024-01-01T24:00:00Z",
        "2024-01-01T10:30:45Z\n",
        "2024-01-01T10:30:45 Europe/Paris",
        "2024-1-1T1:3:4.12345678901+00:00",
        "2024-01-01T10:30:45.123GMT+00:00",
        "2024-01-01T10:30:45.12345 +00:00",
        "+2024-01-1T10:30:45.123456+00:00",
    ]
    actual = evaluate_expression(
        spark, zip(invalid_timestamps), "text string", parse_timestamp(F.col("text"))
    )
    assert actual == [None] * len(invalid_timestamps)


def test_event_date_and_formatted_timestamp_use_report_time_zone(spark):
    events_df = make_stored_events_df(
        spark, make_event(timestamp="2024-03-09T19:30:00.9Z")
    )
    for time_zone, expected_date, expected_text in [
        ("UTC", date(2024, 3, 9), "2024-03-09 19:30:00"),
        ("Asia/Jakarta", date(2024, 3, 10), "2024-03-10 02:30:00"),
    ]:
        event_time_df = with_event_time(events_df, time_zone)
        formatted_df = event_time_df.select(
            "event_date", format_timestamp("event_timestamp", time_zone)
        )
        assert values(formatted_df) == [(expected_date, expected_text)]


def test_event_date_handles_last_microsecond_before_epoch(spark):
    event_time_df = with_event_time(
        make_stored_events_df(
            spark, make_event(timestamp="1969-12-31T23:59:59.999999Z")
        )
    )
    assert values(event_time_df, "event_date") == [(date(1969, 12, 31),)]


def test_report_time_defaults_to_current_timestamp(spark):
    assert values(with_report_time(spark.range(1), utc_timestamp("08:00:00"))) == [
        (utc_timestamp("08:00:00"), 0)
    ]
    assert (
        with_report_time(spark.range(1))
        .where("timestamp = current_timestamp()")
        .count()
        == 1
    )
