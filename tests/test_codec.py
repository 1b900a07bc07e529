"""Test the event codec against Python's JSON parser. All corrupt payloads are synthetic."""

import json
import math
import random
from collections import Counter

import pytest
from pyspark.sql.types import StructType

from tests.builders import make_event, make_df, records, make_stored_events_df, values
from tests.comparison import assert_same_table
from tests.odd_tables import generate_edge_case_rows
from tillstream.functions.payloads import SENTINEL_FIELD
from tillstream.operators.codec import decode_events, encode_events
from tillstream.operators.drift import schema_drift
from tillstream.operators.quality import type_violations
from tillstream.schema import EVENT_FIELDS, STORED_EVENT_SCHEMA

FIELDS = ["event_id", "quantity", "unit_price", "location", "is_new_customer"]

TOKENS = [
    *("null", "true", "7", "-1", "2147483648", "2.5", "2.0", "[]", "[1]", "{}"),
    *(
        '""',
        '"7"',
        '"true"',
        '"NaN"',
        '"-Infinity"',
        '"+INF"',
        '"nan"',
        '"{}"',
        '"\'7"',
    ),
    *(
        '"a\\"b\\\\"',
        '"\\u00e9\\n"',
        '"}"',
        '{"city":"Paris"}',
        '{"country":7,"area":null}',
    ),
]

MALFORMED_PAYLOADS = [
    *(
        " ",
        "plain text",
        "7",
        "null",
        "[]",
        '[{"event_id":"a"}]',
        "{",
        "}",
        "{,}",
        "{1}",
        "{{}",
    ),
    *(
        '{"event_id":"a"} trailing',
        '{"event_id":"a"}{"event_id":"b"}',
        '{"event_id":"a"}}',
    ),
    *('{"event_id":"a",}', "{'event_id':'a'}", '{"event_id":"a","unit_price":NaN}'),
    *('{"event_id":"a","location":{"city":"x"}', '{"quantity":1,"event_id":"a\\qb"}'),
    *(
        '{"quantity":1,"event_id":"line\nbreak"}',
        '{"event_id":"a","quantity":01}',
        "{} {}",
    ),
    b'{"event_id":"\xff"}',
    *(
        f'{{"event_id":"f","{SENTINEL_FIELD}":{spoofed_value}}} junk }}'
        for spoofed_value in ("true", "42")
    ),
]


def parse(payload: str) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        document = json.loads(payload, parse_constant=reject_constant)
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def expected_field_value(name: str, value: object) -> object:
    if value is None:
        return None
    if name == "quantity":
        return value if type(value) is int and -(2**31) <= value < 2**31 else None
    if name == "unit_price":
        is_number = type(value) in (int, float) or value in (
            "NaN",
            "Infinity",
            "-Infinity",
        )
        return float(value) if is_number else None
    if name == "is_new_customer":
        return value if isinstance(value, bool) else None
    if name == "location":
        if not isinstance(value, dict):
            return None
        return {
            key: expected_field_value(key, value.get(key))
            for key in ("country", "city")
        }
    return value if isinstance(value, str) else json.dumps(value, separators=(",", ":"))


@pytest.fixture(scope="module")
def payloads() -> list[str]:
    """Generate JSON payloads with random values and some duplicate keys, truncating about 20%."""
    rng = random.Random(1)
    texts = []
    for _ in range(3000):
        names = rng.choices([*FIELDS, "Quantity", "extra"], k=rng.randrange(7))
        padding = rng.choice(["", " ", "\n\t"])
        members = ",".join(
            f'{padding}"{name}"{padding}:{padding}{rng.choice(TOKENS)}'
            for name in names
        )
        text = f"{padding}{{{members}{padding}}}{padding}"
        texts.append(text[: rng.randint(1, len(text))] if rng.random() < 0.2 else text)
    return texts


def test_decoded_fields_match_reference_parser(spark, payloads):
    decoded_rows = values(
        decode_events(records(spark, *payloads), FIELDS), "record_offset", *FIELDS
    )
    for payload, (_, *actual) in zip(payloads, decoded_rows, strict=True):
        document = parse(payload) or {}
        expected = [expected_field_value(name, document.get(name)) for name in FIELDS]
        assert repr(actual) == repr(expected), payload


def test_type_violations_match_reference_parser(spark, payloads):
    expected = []
    for offset, document in enumerate(map(parse, payloads)):
        if document is None:
            expected.append((offset, "payload", "unparseable"))
            continue
        for name in FIELDS:
            value = expected_field_value(name, document.get(name))
            if value is None and document.get(name) is not None:
                expected.append((offset, name, "wrong_type"))
            elif isinstance(value, float) and not math.isfinite(value):
                expected.append((offset, name, "not_finite"))
    violations_df = type_violations(records(spark, *payloads))
    assert values(violations_df, "record_offset", "field_name", "problem") == sorted(
        expected
    )


def test_schema_drift_counts_match_reference_parser(spark, payloads):
    json_types = {
        list: "array",
        bool: "boolean",
        dict: "object",
        str: "string",
        type(None): None,
    }
    type_counts_by_path: dict[str, Counter] = {}
    for document in filter(None, map(parse, payloads)):
        location = (
            document["location"] if isinstance(document.get("location"), dict) else {}
        )
        values_by_path = {
            **document,
            **{f"location.{name}": value for name, value in location.items()},
        }
        for path, value in values_by_path.items():
            type_counts_by_path.setdefault(path, Counter())[
                json_types.get(type(value), "number")
            ] += 1
    expected = [
        (
            path,
            type_counts.total(),
            type_counts[None],
            ",".join(sorted(filter(None, type_counts))),
        )
        for path, type_counts in sorted(type_counts_by_path.items())
    ]
    drift_df = schema_drift(records(spark, *payloads, *MALFORMED_PAYLOADS))
    assert (
        values(drift_df, "field_path", "record_count", "null_count", "value_types")
        == expected
    )


def test_empty_and_malformed_payloads_decode_to_null_fields(spark):
    decoded_df = decode_events(
        records(spark, None, b"", *MALFORMED_PAYLOADS), with_faults=True
    )
    expected_problems = ["empty"] * 2 + ["unparseable"] * len(MALFORMED_PAYLOADS)
    assert values(decoded_df, "faults.payload", *EVENT_FIELDS) == [
        (problem, *[None] * len(EVENT_FIELDS)) for problem in expected_problems
    ]


def test_double_overflow_is_reported_as_not_finite(spark):
    records_df = records(
        spark, '{"unit_price":1e999}', '{"unit_price":-1e999,"location":1}'
    )
    assert values(
        type_violations(records_df), "record_offset", "field_name", "problem"
    ) == [
        (0, "unit_price", "not_finite"),
        (1, "location", "wrong_type"),
        (1, "unit_price", "not_finite"),
    ]


def test_preserves_numeric_literals_in_string_fields(spark):
    literals = ["1.50", "1e3", "12345678.90", "0.12345678901234567890", "-0", "1E999"]
    literals += ['[1.50,"2.50 \\" 3",{"a":-1e-7}]']
    template = (
        '{"location":{"city":%s},"quantity":-0,"product_id":"2.50","event_id":%s}'
    )
    decoded_df = decode_events(
        records(spark, *(template % (text, text) for text in literals))
    )
    columns = "record_offset", "event_id", "location.city", "product_id", "quantity"
    expected = [(offset, text, text, "2.50", 0) for offset, text in enumerate(literals)]
    assert values(decoded_df, *columns) == expected


def test_decodes_with_custom_schema(spark):
    schema = StructType.fromDDL("points bigint, tags array<string>")
    records_df = records(
        spark, {"points": 2**40, "tags": ["a"]}, {"points": "many", "tags": ["b"]}
    )
    decoded_df = decode_events(records_df, schema=schema)
    assert values(decoded_df, "points", "tags") == [(None, ["b"]), (2**40, ["a"])]


def test_encode_decode_round_trip(spark):
    events_df = make_df(
        spark, generate_edge_case_rows()["purchase_events"], STORED_EVENT_SCHEMA
    ).drop("batch_id")
    decoded_df = decode_events(encode_events(events_df).select("value"))
    assert_same_table(decoded_df.drop("value").toArrow(), events_df.toArrow())


def test_encoded_event_matches_wire_format(spark):
    purchase = make_event(
        product_name="青空 \U0001f4da", currency=None, unit_price=float("inf")
    )
    [(key, value)] = values(
        encode_events(make_stored_events_df(spark, purchase)), "key", "value"
    )
    assert key == b"customer_1"
    assert list(json.loads(value).items()) == list(
        {**purchase, "unit_price": "Infinity"}.items()
    )
    assert purchase["product_name"].encode() in value


def test_key_is_null_only_for_null_or_empty_customer_id(spark):
    events_df = make_stored_events_df(
        spark, *[make_event(customer_id=customer_id) for customer_id in (None, "", " ")]
    )
    assert values(encode_events(events_df), "key") == [(None,), (None,), (b" ",)]
