"""Generate a small synthetic dataset with corrupt rows, nulls, ties, duplicates and edge cases."""

import json
import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import (
    INFINITY,
    NAN,
    make_arrow_table,
    utc_timestamp,
    make_event,
    make_record,
)
from tillstream.sources.tables import SCHEMAS, table_path

_START = utc_timestamp("00:00:00", "2026-03-07")

_EDGE_CASE_VALUES = {
    "event_id": [None, "", " ", "stuck", "stuck", "Stuck"],
    "timestamp": [
        None,
        "",
        "soon",
        "10:30:45",
        "2026",
        "2026-03",
        "2026-03-08",
        " 2026-03-08 02:30:00 ",
        "2026-03-08T23:59:59.999999-08:00",
        "2026-03-09T00:00:00+05:30",
        "2026-02-30T00:00:00Z",
        "2026-03-08T24:00:00Z",
        "2026-03-08T12:00:00+18:01",
        "2000-01-01T00:00:00.000000+00:00",
        "1970-01-01T00:00:00+01:00",
        "2026-03-08T12:00:00.123456789Z",
        "2026-03-08T12:00:00+0100",
        "2026-03-08T12:00:00+01",
    ],
    "customer_id": [None, "", "Guest", "gäst"],
    "customer_segment": [None, "", "premium"],
    "product_id": [None, ""],
    "product_category": [None, None, "", "Café", "Café", "\U0001f4da", "Ａ", "books"],
    "product_name": [None, 'a "quoted"\nname \\ }', "x" * 20_000],
    "quantity": [None, 0, -1, 6, 2**31 - 1],
    "unit_price": [None, 0.0, -5.0, 1.005, 80.0, 80.001, NAN, INFINITY],
    "total_amount": [
        None,
        None,
        0.0,
        -0.004,
        -36.0,
        2.675,
        -1.005,
        1e17,
        NAN,
        -INFINITY,
    ],
    "currency": [None, "usd", "EUR"],
    "payment_method": [None, "Cash"],
    "location": [
        None,
        {"country": None, "city": None},
        {"country": None, "city": "Paris"},
    ],
    "discount_percentage": [None, -5.0, 25.0, 25.005, 100.0, 120.0, NAN, INFINITY],
    "is_new_customer": [None, False],
}
_WRONG_TYPE_VALUES = {
    "event_id": [7],
    "quantity": ["2", 2.0, 2**31, True],
    "unit_price": ["20.0", [20.0]],
    "total_amount": ["36.0", {}],
    "location": ["online", []],
    "is_new_customer": ["true", 1],
    "Currency": ["USD", None],
}
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"{}",
    b"[]",
    b"null",
    b'{"event_id": "cut',
    b'{"event_id": "\xff"}',
]


def write_tables(data_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write every table to ``data_dir``, leaving those missing from ``rows_by_table`` empty."""
    for name, schema in SCHEMAS.items():
        table = make_arrow_table(rows_by_table.get(name, []), schema)
        pq.write_table(table, table_path(str(data_dir), name), row_group_size=100)
    return str(data_dir)


def generate_edge_case_rows(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    batch_ids = [-1025, -1, 0, 1, 2, 5, 1023, 1024, 1025, 2**40, *[3] * 5]
    events = [
        {"batch_id": rng.choice(batch_ids), **_random_event(rng)} for _ in range(400)
    ]
    events += [{"batch_id": 7, **make_event(total_amount=None, product_category=None)}]
    events += [
        {"batch_id": 8, **make_event(total_amount=sign * 5.0)} for sign in (1, -1)
    ]
    events += [
        {"batch_id": 9, **make_event(product_category=f"c{n}")} for n in range(25)
    ]
    topic_records = _random_topic_records(rng)
    return {
        "purchase_events": events + rng.choices(events, k=60),
        "pending_purchases": events[:150] + events[:20],
        "topic_records": topic_records,
        "publish_log": _random_publish_log(rng, topic_records),
        "consumer_offsets": _random_commits(rng, topic_records),
        "price_bands": [
            {"product_category": category, "min_price": 10.0, "max_price": 80.0}
            for category in ("Books", "Food", "Unsold")
        ],
        "allowed_values": [
            {"field_name": "payment_method", "allowed_value": "PayPal"},
            {"field_name": "city", "allowed_value": "Paris"},
            {"field_name": "product_category", "allowed_value": "books"},
        ],
    }


def _random_event(rng: random.Random) -> dict:
    event_time = _START + timedelta(
        days=rng.randrange(4), minutes=10 * rng.randrange(20)
    )
    base_event = make_event(
        event_id=f"purchase_{rng.randrange(600)}",
        timestamp=(
            event_time - timedelta(microseconds=rng.choice([0, 0, 0, 1]))
        ).isoformat(),
        customer_id=rng.choice(["guest", f"customer_{rng.randrange(12)}"]),
        customer_segment=rng.choice(["Budget", "Premium", "Regular"]),
        product_id=f"product_{rng.randrange(14)}",
        product_category=rng.choice(["Books", "Food"]),
    )
    return {**base_event, **_sample_overrides(rng, _EDGE_CASE_VALUES, 0.12)}


def _sample_overrides(
    rng: random.Random, choices: dict[str, list], probability: float
) -> dict:
    return {
        name: rng.choice(values)
        for name, values in choices.items()
        if rng.random() < probability
    }


def _random_payload(rng: random.Random) -> dict | bytes | None:
    if rng.random() < 0.06:
        return rng.choice(_MALFORMED_PAYLOADS)
    fields = {
        name: value for name, value in _random_event(rng).items() if rng.random() > 0.01
    }
    for name, value in fields.items():
        if isinstance(value, float) and not math.isfinite(value):
            fields[name] = json.dumps(value)
    return {**fields, **_sample_overrides(rng, _WRONG_TYPE_VALUES, 0.03)}


def _random_topic_records(rng: random.Random) -> list[dict]:
    next_offsets = {0: 0, 1: 2**16 - 20, 7: 2**33}
    topic_records = []
    for _ in range(400):
        partition = rng.choice([0, 0, 1, 7])
        time_since_start = timedelta(
            days=rng.choice([0, 1, 2, 5]), seconds=5 * rng.randrange(900)
        )
        topic_records.append(
            make_record(
                _random_payload(rng),
                partition_id=partition,
                record_offset=next_offsets[partition],
                arrived_at=_START + time_since_start,
                key=rng.choice(
                    [None, b"", b"guest", b"guest", b"\xff", b"p%d" % partition]
                ),
            )
        )
        next_offsets[partition] += rng.choice([1] * 20 + [2, 3, 200_000])
    return topic_records


def _random_publish_log(rng: random.Random, topic_records: list[dict]) -> list[dict]:
    log_entries = []
    for record in rng.sample(topic_records, 350):
        acknowledged = {
            "log_level": rng.choice(["info"] * 9 + ["INFO"]),
            "partition_id": rng.choice([record["partition_id"]] * 19 + [None]),
            "record_offset": record["record_offset"] + rng.choice([0] * 9 + [1]),
        }
        failed = {
            "log_level": "error",
            "error_text": rng.choice([None, "", "timeout", "refused"]),
        }
        for outcome in rng.choice(
            [[acknowledged], [failed] * 2, [failed, acknowledged]]
        ):
            delay = timedelta(seconds=rng.choice([0, 0, 10, -10, 10.000001]))
            log_entries.append(
                {
                    "producer_id": rng.choice([0, 0, 1]),
                    "logged_at": record["arrived_at"] + delay,
                    "event_id": rng.choice([None, "stuck", "other"]),
                    **outcome,
                }
            )
    return log_entries + rng.choices(log_entries, k=40)


def _random_commits(rng: random.Random, topic_records: list[dict]) -> list[dict]:
    return [
        {
            "consumer_group": rng.choice(["audit", "Audit", "report"]),
            "partition_id": record["partition_id"] or 99,
            "next_offset": record["record_offset"] + rng.choice([-500, 0, 1, 2**34]),
            "committed_at": _START + timedelta(seconds=rng.randrange(2)),
        }
        for record in rng.sample(topic_records, 20)
    ]
