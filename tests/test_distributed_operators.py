"""Test the operators that split large groups against naive reference implementations."""

import math
import random
from fractions import Fraction

import pytest

from tests.builders import make_df, values
from tests.comparison import assert_same_table
from tests.odd_tables import generate_edge_case_rows
from tillstream.operators.cumulative import Running, with_running_aggregates
from tillstream.operators.customers import find_hot_customers, customer_running_total
from tillstream.operators.events import as_purchases
from tillstream.operators.ranking import exact_quantiles
from tillstream.schema import STORED_EVENT_SCHEMA


@pytest.mark.parametrize("block_bits", [(), (0,), (3,), (2, 2)])
def test_running_aggregates_are_independent_of_block_size(spark, block_bits):
    rng = random.Random(2)
    choices = [None, "a", "b"], range(-60, 60), [None, -3, 5, 8]
    rows = [(row_id, *map(rng.choice, choices)) for row_id in range(200)]
    aggregates = {
        "total": Running.total("value"),
        "total_before": Running.total("value", before=True),
        "highest_before": Running.highest("value", before=True),
        "lowest": Running.lowest("value"),
    }
    df = make_df(
        spark, rows, "number int, series string, position bigint, value bigint"
    )
    result_df = with_running_aggregates(
        df, "position", aggregates, by=["series"], block_bits=block_bits
    )

    def aggregate(agg_func, series, last_position):
        window_values = [
            v
            for _, s, p, v in rows
            if s == series and p <= last_position and v is not None
        ]
        return agg_func(window_values) if window_values else None

    assert values(result_df, "number", *aggregates) == [
        (
            row_id,
            aggregate(sum, s, p),
            aggregate(sum, s, p - 1),
            aggregate(max, s, p - 1),
            aggregate(min, s, p),
        )
        for row_id, s, p, _ in rows
    ]


def test_previous_value_crosses_block_boundaries_and_preserves_nulls(spark):
    rows = [(-9, "a"), (3, None), (4, "b"), (7, "c"), (2**50, "d")]
    df = make_df(spark, rows, "position bigint, value string")
    result_df = with_running_aggregates(
        df, "position", {"before": Running.previous("value")}, block_bits=(2, 8)
    )
    assert [previous for *_, previous in values(result_df)] == [
        None,
        "a",
        None,
        "b",
        "c",
    ]


@pytest.mark.parametrize("bucket_width", [1, 7, 10**6])
def test_quantiles_are_exact(spark, bucket_width):
    rng = random.Random(3)
    groups = {
        "one": [5],
        "hundred": list(range(100)),
        "tied": [rng.choice([-4, 0, 0, 0, 9]) for _ in range(57)],
        "wide": [rng.randrange(-(2**62), 2**62) for _ in range(333)],
    }
    rows = [
        (name, value)
        for name, group_values in groups.items()
        for value in [*group_values, None]
    ]
    probabilities = {
        "least": 0.0,
        "p07": 0.07,
        "median": 0.5,
        "p99": 0.99,
        "greatest": 1.0,
    }
    df = make_df(spark, [*rows, ("empty", None)], "name string, value bigint")

    def compute_quantile(group_values, probability):
        return sorted(group_values)[
            max(1, math.ceil(Fraction(str(probability)) * len(group_values))) - 1
        ]

    assert values(
        exact_quantiles(df, ["name"], "value", probabilities, bucket_width)
    ) == [
        (
            name,
            *(
                compute_quantile(group_values, probability)
                for probability in probabilities.values()
            ),
        )
        for name, group_values in sorted(groups.items())
    ]


def test_hot_key_handling_does_not_change_customer_running_totals(spark):
    events_df = make_df(
        spark, generate_edge_case_rows()["purchase_events"], STORED_EVENT_SCHEMA
    )
    hot_customers = find_hot_customers(events_df, more_than=100)
    assert len(hot_customers) == 1
    assert_same_table(
        customer_running_total(as_purchases(events_df), hot_customers).toArrow(),
        customer_running_total(as_purchases(events_df)).toArrow(),
    )
