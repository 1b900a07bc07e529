"""Event-level queries for decoding, encoding, pricing and timestamp parsing."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.money import cast_money_columns_to_double
from tillstream.operators import codec, events
from tillstream.plans.sql import DECODED_CTE, PENDING_CTE, STORED_CTE
from tillstream.schema import EVENT_FIELDS, POSITION_COLUMNS
from tillstream.sources.tables import read_table


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode topic records into typed events, keeping every record and nulling malformed values."""
    decoded = codec.decode_events(read_table(spark, data_dir, "topic_records"))
    return decoded.select(*POSITION_COLUMNS, *EVENT_FIELDS)


DECODE_EVENTS_SQL = f"""
WITH {DECODED_CTE}
SELECT partition_id, record_offset, event_id, timestamp, customer_id, customer_segment,
       doc ->> 'product_id' AS product_id, product_category, doc ->> 'product_name' AS product_name,
       quantity, unit_price, total_amount, currency, doc ->> 'payment_method' AS payment_method,
       doc ->> 'order_source' AS order_source, location, discount_percentage, is_new_customer,
       doc ->> 'device_type' AS device_type
FROM decoded
"""


def encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each stored event as a keyed JSON record for republishing."""
    encoded = codec.encode_events(read_table(spark, data_dir, "purchase_events"))
    return encoded.select("batch_id", "event_id", "key", "value")


def event_time(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    """Parse each stored event's timestamp string into an event timestamp and date."""
    parsed = events.with_event_time(
        read_table(spark, data_dir, "purchase_events"), zone
    )
    return parsed.select(
        "batch_id", "event_id", "timestamp", "event_timestamp", "event_date"
    )


EVENT_TIME_SQL = f"""
WITH {STORED_CTE}
SELECT batch_id, event_id, timestamp, event_timestamp, event_date FROM stored
"""


def price_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the base amount, discount and total for each pending purchase."""
    priced = events.price_events(read_table(spark, data_dir, "pending_purchases"))
    input_columns = ["event_id", "quantity", "unit_price", "discount_percentage"]
    return cast_money_columns_to_double(
        priced.select(*input_columns, "base_amount", "discount_amount", "total_amount")
    )


PRICE_EVENTS_SQL = f"""
WITH {PENDING_CTE}
SELECT event_id, quantity, unit_price, discount_percentage, base::DOUBLE AS base_amount,
       (base - priced)::DOUBLE AS discount_amount, priced::DOUBLE AS total_amount
FROM pending
"""
