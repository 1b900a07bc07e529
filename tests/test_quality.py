"""Tests for event-level validation rules, using synthetic invalid events."""

import json
from decimal import Decimal

from tests.builders import (
    NAN,
    make_event,
    make_df,
    records,
    make_sale,
    make_stored_events_df,
    values,
)
from tillstream.functions.rules import ValidationLimits
from tillstream.operators import quality
from tillstream.operators.duplicates import find_duplicate_ids, first_deliveries
from tillstream.operators.quality import quality_scorecard, validate
from tillstream.operators.repair import repair
from tillstream.schema import PRICE_BAND_SCHEMA

VALIDATION_CASES = [
    (make_event(), ""),
    (make_event(discount_percentage=0, total_amount=40), ""),
    (make_event(discount_percentage=None, total_amount=40.0), ""),
    (make_event(coupon="unknown fields do no harm"), ""),
    (make_event(event_id=7), ""),
    (make_event(total_amount=36.01), ""),
    (make_event(timestamp="2024-01-15T23:30:45.123456-05:00"), ""),
    (make_event(event_id=None), "required"),
    (make_event(quantity="2"), "required,type"),
    (make_event(quantity=2.0), "required,type"),
    (make_event(total_amount="NaN"), "type"),
    (make_event(unit_price="-Infinity"), "type"),
    (make_event(location="online"), "type"),
    (make_event(total_amount=36.02), "amount"),
    (make_event(total_amount=1e300), "amount"),
    (make_event(quantity=0, total_amount=0), "range"),
    (make_event(currency="usd"), "range"),
    (make_event(timestamp="2024"), "timestamp"),
    (make_event(timestamp="2024-01-01T10:00:00"), "timestamp"),
    (make_event(timestamp="2024-02-30T10:00:00Z"), "timestamp"),
    (
        make_event(customer_id=None, is_new_customer=1, quantity=-2, timestamp=""),
        "required,type,amount,range,timestamp",
    ),
    ("{oops", "required,type"),
    (None, "required,type"),
    ("{}", "required"),
]


def make_quarantine_df(spark, *payloads):
    records_df = records(spark, *payloads)
    return (
        validate(records_df)
        .where("violations <> ''")
        .select(*records_df.columns, "violations")
    )


def test_validate_reports_expected_violations(spark):
    validated_df = validate(
        records(spark, *(payload for payload, _ in VALIDATION_CASES))
    )
    actual = values(validated_df, "record_offset", "violations")
    assert actual == list(enumerate(violations for _, violations in VALIDATION_CASES))


def test_validation_limits_are_configurable(spark):
    lenient_limits = ValidationLimits(
        required_fields=(), currency="EUR", amount_tolerance=Decimal("1")
    )
    purchase = make_event(event_id=None, currency="EUR", total_amount=37.0)
    assert values(validate(records(spark, purchase), lenient_limits), "violations") == [
        ("",)
    ]
    assert values(
        quality_scorecard(make_stored_events_df(spark, purchase), lenient_limits),
        "clean_count",
    ) == [(1,)]


def test_duplicate_variant_count_depends_only_on_payload(spark):
    pairs = {
        "batch": ({"batch_id": 1}, {"batch_id": 2}),
        "nan": ({"unit_price": NAN}, {"unit_price": NAN}),
        "zero": ({"unit_price": 0.0}, {"unit_price": -0.0}),
        "location": ({"location": None}, {"location": {"country": None, "city": None}}),
        "shifted": (
            {"currency": None, "payment_method": "x"},
            {"currency": "x", "payment_method": None},
        ),
    }
    events = [
        make_event(event_id=name, **overrides)
        for name, pair in pairs.items()
        for overrides in pair
    ]
    actual = dict(
        values(
            find_duplicate_ids(make_stored_events_df(spark, *events)),
            "event_id",
            "variant_count",
        )
    )
    assert actual == {"batch": 1, "nan": 1, "zero": 1, "location": 2, "shifted": 2}


def test_deduplication_is_idempotent(spark):
    events = [
        make_event(batch_id=2),
        make_event(batch_id=1, quantity=3),
        *[make_event(event_id=None)] * 2,
    ]
    deduplicated_df = first_deliveries(make_stored_events_df(spark, *events))
    assert values(deduplicated_df, "event_id", "quantity") == [
        (None, 2),
        (None, 2),
        ("purchase_1", 3),
    ]
    assert values(first_deliveries(deduplicated_df)) == values(deduplicated_df)


def test_repair_restores_event_and_lists_applied_repairs(spark):
    renamed_event = {
        **make_event(total_amount=None, currency=None),
        "totalAmount": 36.0,
        "Currency": "USD",
    }
    string_typed_event = make_event(
        quantity="2", unit_price="20.0", total_amount="36", discount_percentage="10"
    )
    repairable_cases = [
        (renamed_event, "renamed_field"),
        (string_typed_event, "retyped_value"),
        (make_event(quantity=2.0, is_new_customer="yes"), "retyped_value"),
        (make_event(timestamp="2024-01-01 10:00:00"), "timestamp_layout"),
        (
            make_event(timestamp="2024-01-01 10:00:00Z", quantity="2"),
            "retyped_value,timestamp_layout",
        ),
    ]
    repaired_df = repair(
        make_quarantine_df(spark, *(payload for payload, _ in repairable_cases))
    )
    actual = values(repaired_df, "record_offset", "value", "violations", "repairs")
    assert [(json.loads(value), *outcome) for _, value, *outcome in actual] == [
        (make_event(), "", repairs) for _, repairs in repairable_cases
    ]


def test_repair_leaves_ambiguous_records_unchanged(spark):
    ambiguous_cases = [
        (make_event(quantity=2.5), "required,type"),
        (make_event(unit_price="$20"), "required,type"),
        (make_event(unit_price="20d"), "required,type"),
        (make_event(unit_price="20.000"), "required,type"),
        (make_event(total_amount=None), "required"),
        (make_event(total_amount=40.0), "amount"),
        (make_event(total_amount=40.0, discount_percentage="ten"), "type"),
        (make_event(location="Paris, FR"), "type"),
        (make_event(location="Paris, FR", quantity="2"), "required,type"),
        (make_event(is_new_customer="maybe"), "type"),
        (make_event(quantity="2", totalAmount=99.0), "required,type"),
        (make_event(timestamp="2024-01-01"), "timestamp"),
        (json.dumps(make_event())[:-1], "required,type"),
    ]
    quarantine_df = make_quarantine_df(
        spark, *(payload for payload, _ in ambiguous_cases)
    )
    assert values(
        repair(quarantine_df), "record_offset", "value", "violations", "repairs"
    ) == [
        (*row, violations, "")
        for row, (_, violations) in zip(
            values(quarantine_df, "record_offset", "value"),
            ambiguous_cases,
            strict=True,
        )
    ]


def test_missing_fields_are_listed_in_order(spark):
    complete_event = make_event(customer_id="", location=None)
    events_df = make_stored_events_df(
        spark, make_event(currency=None, event_id=None), complete_event
    )
    assert values(quality.required_fields(events_df), "missing_fields") == [
        ("event_id,currency",)
    ]


def test_amount_tolerance_is_one_cent_at_any_magnitude(spark):
    events = [
        make_event(total_amount=total) for total in (35.98, 35.99, 36.014, 36.015, NAN)
    ]
    events += [make_sale(1e27), make_sale(1e27, quantity=2)]
    mismatches_df = quality.amount_mismatches(make_stored_events_df(spark, *events))
    assert values(
        mismatches_df, "recorded_amount", "expected_amount", "difference"
    ) == [
        (35.98, 36.0, -0.02),
        (36.02, 36.0, 0.02),
        (1e27, 2e27, -1e27),
    ]


def test_range_bounds_are_inclusive(spark):
    boundary_event = make_event(quantity=5, unit_price=80.0, discount_percentage=25.0)
    out_of_range_event = make_event(
        quantity=6, unit_price=80.01, discount_percentage=-1.0, total_amount=0.0
    )
    bands_df = make_df(spark, [("Books", 10.0, 80.0)], PRICE_BAND_SCHEMA)
    violations_df = quality.range_violations(
        make_stored_events_df(spark, boundary_event, out_of_range_event), bands_df
    )
    assert [name for (name,) in values(violations_df, "violation")] == [
        "discount_out_of_range",
        "price_out_of_band",
        "quantity_too_high",
        "total_not_positive",
    ]


def test_timestamp_violations_distinguish_bad_format_from_invalid_date(spark):
    inputs = [
        None,
        "2024-01-01T10:00:00+01:00",
        "2024-01-01 10:00:00Z",
        "2024-02-30T10:00:00Z",
    ]
    violations_df = quality.timestamp_violations(
        make_stored_events_df(spark, *(make_event(timestamp=ts) for ts in inputs))
    )
    assert values(violations_df, "timestamp", "problem") == list(
        zip(inputs[2:], ["format", "impossible"])
    )


def test_distribution_check_flags_50_percent_discounted_share_and_category_coverage(
    spark,
):
    events_df = make_stored_events_df(
        spark,
        make_event(),
        make_event(product_category="Toys", discount_percentage=NAN),
    )
    bands_df = make_df(
        spark, [("Books", 10.0, 80.0), ("Food", 5.0, 9.0)], PRICE_BAND_SCHEMA
    )
    assert values(quality.distribution_check(events_df, bands_df)) == [
        (2, 2, 1, False, 1, 0.5, False)
    ]
