"""Schemas for purchase events, topic records and supporting tables."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The wire format of a purchase event, in JSON field order. All fields are nullable.
EVENT_SCHEMA = _struct(
    event_id=StringType(),
    timestamp=StringType(),
    customer_id=StringType(),
    customer_segment=StringType(),
    product_id=StringType(),
    product_category=StringType(),
    product_name=StringType(),
    quantity=IntegerType(),
    unit_price=DoubleType(),
    total_amount=DoubleType(),
    currency=StringType(),
    payment_method=StringType(),
    order_source=StringType(),
    location=_struct(country=StringType(), city=StringType()),
    discount_percentage=DoubleType(),
    is_new_customer=BooleanType(),
    device_type=StringType(),
)
EVENT_FIELDS = tuple(EVENT_SCHEMA.fieldNames())

STORED_EVENT_SCHEMA = StructType(
    [StructField("batch_id", LongType()), *EVENT_SCHEMA.fields]
)
PENDING_PURCHASE_SCHEMA = StructType(
    [field for field in EVENT_SCHEMA if field.name != "total_amount"]
)

TOPIC_RECORD_SCHEMA = _struct(
    partition_id=LongType(),
    record_offset=LongType(),
    arrived_at=TimestampType(),
    key=BinaryType(),
    value=BinaryType(),
)
POSITION_COLUMNS = ("partition_id", "record_offset")
ARRIVAL_ORDER = ("arrived_at", *POSITION_COLUMNS)

# DDL schema of a decoded event with its arrival time, partition and offset.
DELIVERED_EVENT_SCHEMA = ", ".join(
    f"{field.name} {field.dataType.simpleString()}"
    for field in (*(TOPIC_RECORD_SCHEMA[name] for name in ARRIVAL_ORDER), *EVENT_SCHEMA)
)

PUBLISH_LOG_SCHEMA = _struct(
    producer_id=LongType(),
    logged_at=TimestampType(),
    log_level=StringType(),
    event_id=StringType(),
    partition_id=LongType(),
    record_offset=LongType(),
    error_text=StringType(),
)
CONSUMER_COMMIT_SCHEMA = _struct(
    consumer_group=StringType(),
    partition_id=LongType(),
    next_offset=LongType(),
    committed_at=TimestampType(),
)
PRICE_BAND_SCHEMA = _struct(
    product_category=StringType(), min_price=DoubleType(), max_price=DoubleType()
)
ALLOWED_VALUE_SCHEMA = _struct(field_name=StringType(), allowed_value=StringType())
