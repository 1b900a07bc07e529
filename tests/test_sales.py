"""Tests for sales metrics, using small datasets with hand-computed results."""

import statistics
from datetime import date

import pytest

from tests.builders import utc_timestamp, make_purchases_df, make_sale, values
from tillstream.operators.baskets import compute_association_rules
from tillstream.operators.sales import (
    daily_revenue_trend,
    discount_impact,
    revenue_spikes,
    window_totals,
)


def make_hourly_sales(hour: int, totals_by_day: dict[int, float | None]) -> list[dict]:
    return [
        make_sale(total, f"{hour:02}:30:00", f"2024-03-{day:02}")
        for day, total in totals_by_day.items()
    ]


def test_spike_requires_seven_baseline_days_with_nonzero_variance_in_two_week_lookback(
    spark,
):
    baseline = {day: 10.0 + day % 4 for day in range(2, 16, 2)}
    events = [
        *make_hourly_sales(1, {1: 9999.0, **baseline, 16: 50.0}),
        *make_hourly_sales(2, {**baseline, 2: None, 16: 50.0}),
        *make_hourly_sales(3, {**dict.fromkeys(baseline, 0.1), 16: 50.0}),
        *make_hourly_sales(4, {**baseline, 16: 13.0}),
    ]
    mean = statistics.fmean(baseline.values())
    stddev = statistics.stdev(baseline.values())
    z_score = pytest.approx((50 - mean) / stddev)
    assert values(revenue_spikes(make_purchases_df(spark, *events))) == [
        (utc_timestamp("01:00:00", "2024-03-16"), 50.0, 7, pytest.approx(mean), z_score)
    ]


def test_revenue_trend_treats_days_without_sales_as_zero(spark):
    trend_df = daily_revenue_trend(
        make_purchases_df(spark, *make_hourly_sales(2, {4: 7.0, 10: 14.0, 11: 35.0}))
    )
    assert values(trend_df.drop("product_category")) == [
        (date(2024, 3, 4), 7.0, 7.0, 1.0, 7.0),
        (date(2024, 3, 10), 14.0, 14.0, 3.0, 21.0),
        (date(2024, 3, 11), 35.0, 21.0, 7.0, 56.0),
    ]


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    events = [
        make_sale(1.0),
        make_sale(2.0, "10:00:59.999999", event_id=None),
        make_sale(4.0, "10:01:00"),
    ]
    assert values(
        window_totals(
            make_purchases_df(spark, *events, make_sale(8.0, timestamp="soon"))
        )
    ) == [
        (utc_timestamp("10:00:00"), utc_timestamp("10:01:00"), 3.0, 1),
        (utc_timestamp("10:01:00"), utc_timestamp("10:02:00"), 4.0, 1),
    ]


def test_discount_total_is_zero_for_very_large_full_price_sale(spark):
    impact_df = discount_impact(
        make_purchases_df(spark, make_sale(1e26, quantity=2, unit_price=5e25))
    )
    assert values(impact_df, "gross_total", "net_total", "discount_total") == [
        (1e26, 1e26, 0.0)
    ]


@pytest.mark.parametrize("block_size", [1, 256])
def test_association_rules_count_pairs_once_per_basket_and_exclude_guest(
    spark, block_size
):
    baskets = {("ann", 1): "aab", ("ann", 2): "abc", ("", 1): "a", ("bo", 1): "c"}
    baskets["guest", 1] = "ac"
    events = [
        make_sale(1.0, day=f"2024-01-0{day}", customer_id=customer, product_id=product)
        for (customer, day), products in baskets.items()
        for product in products
    ]
    assert values(
        compute_association_rules(
            make_purchases_df(spark, *events), "guest", block_size=block_size
        )
    ) == [
        ("a", "b", 2, 3, 2, 0.5, 2 / 3, 4 / 3),
        ("b", "a", 2, 2, 3, 0.5, 1.0, 4 / 3),
    ]
