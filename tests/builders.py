"""Test data builders. All events, customers and amounts are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream.functions.money import cast_money_columns_to_double
from tillstream.operators.events import as_purchases
from tillstream.schema import STORED_EVENT_SCHEMA, TOPIC_RECORD_SCHEMA
from tillstream.sources.files import Folder
from tillstream.sources.topics import FolderTopic
from tillstream.streaming.job import StreamJob

NAN, INFINITY = float("nan"), float("inf")

VALID_EVENT = {
    "event_id": "purchase_1",
    "timestamp": "2024-01-01T10:00:00Z",
    "customer_id": "customer_1",
    "customer_segment": "Regular",
    "product_id": "product_books_1",
    "product_category": "Books",
    "product_name": "Atlas",
    "quantity": 2,
    "unit_price": 20.0,
    "total_amount": 36.0,
    "currency": "USD",
    "payment_method": "PayPal",
    "order_source": "Web",
    "location": {"country": "FR", "city": "Paris"},
    "discount_percentage": 10.0,
    "is_new_customer": True,
    "device_type": "Tablet",
}


def utc_timestamp(time: str, day: str = "2024-01-01") -> datetime:
    return datetime.fromisoformat(f"{day}T{time}").replace(tzinfo=UTC)


def make_event(**overrides) -> dict:
    return {**VALID_EVENT, **overrides}


def make_sale(
    amount: float | None, time: str = "10:00:00", day: str = "2024-01-01", **overrides
) -> dict:
    """Build a valid event with the given total amount and timestamp."""
    pricing = {
        "quantity": 1,
        "unit_price": amount,
        "total_amount": amount,
        "discount_percentage": 0,
    }
    return make_event(**{**pricing, "timestamp": f"{day}T{time}Z", **overrides})


def make_record(payload: Mapping | str | bytes | None, **overrides) -> dict:
    if isinstance(payload, Mapping):
        payload = json.dumps(payload)
    value = payload.encode() if isinstance(payload, str) else payload
    return {
        "partition_id": 0,
        "arrived_at": utc_timestamp("12:00:00"),
        "value": value,
        **overrides,
    }


def make_records(items: Iterable, start_offset: int = 0) -> list[dict]:
    """Build records with consecutive offsets from payloads or :func:`make_record` results."""
    rows = [
        item if isinstance(item, dict) and "value" in item else make_record(item)
        for item in items
    ]
    return [
        {"record_offset": offset, **row}
        for offset, row in enumerate(rows, start_offset)
    ]


def make_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: Iterable, schema: StructType | str) -> DataFrame:
    """Build a DataFrame from mappings or from tuples in schema order."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(row_dicts, struct_type), struct_type)


def records(spark: SparkSession, *items) -> DataFrame:
    return make_df(spark, make_records(items), TOPIC_RECORD_SCHEMA)


def make_stored_events_df(spark: SparkSession, *events: Mapping) -> DataFrame:
    return make_df(
        spark, [{"batch_id": 0, **row} for row in events], STORED_EVENT_SCHEMA
    )


def make_purchases_df(spark: SparkSession, *events: Mapping) -> DataFrame:
    return as_purchases(make_stored_events_df(spark, *events))


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with money as floats and timestamps in UTC."""
    selected_df = cast_money_columns_to_double(df.select(*columns or df.columns))
    table = selected_df.orderBy(*range(1, len(selected_df.columns) + 1)).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


class FakeTopic:
    """A directory-backed topic that tests append to one file at a time."""

    def __init__(self, spark: SparkSession, path: Path):
        path.mkdir()
        self.path = path
        self.topic = FolderTopic(Folder(spark, path))
        self._files = 0
        self._next_offset = 0

    def add(self, *items) -> None:
        staging_path = self.path / "_unfinished"
        pq.write_table(
            make_arrow_table(
                make_records(items, self._next_offset), TOPIC_RECORD_SCHEMA
            ),
            staging_path,
        )
        staging_path.rename(self.path / f"{self._files}.parquet")
        self._files += 1
        self._next_offset += len(items)

    def run(self, job: StreamJob, *items) -> DataFrame:
        """Append the items and run the job until it has processed them."""
        self.add(*items)
        return job.run(self.topic.subscribe("earliest", job.checkpoint))


def delete_last_commit(job: StreamJob) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the batch was written."""
    commits_dir = job.checkpoint / "commits"
    (commits_dir / max(filter(str.isdigit, commits_dir.names()), key=int)).remove()
