"""Derived columns for individual events: timestamps, amounts and pricing."""

from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.evaluation import prevent_filter_pushdown
from tillstream.functions.money import base_amount, line_total, subtract, to_money
from tillstream.functions.times import to_local_date, parse_timestamp, report_timestamp
from tillstream.operators.codec import decode_events


def with_event_time(events: DataFrame, zone: str = "UTC") -> DataFrame:
    """Add ``event_timestamp`` and its ``event_date`` in ``zone``; both are null if parsing fails."""
    timestamped = events.withColumn("event_timestamp", _event_timestamp())
    return timestamped.withColumn("event_date", to_local_date("event_timestamp", zone))


def with_amount(events: DataFrame) -> DataFrame:
    """Add ``amount``: the recorded total as an exact decimal, or null if it is not finite."""
    return events.withColumn("amount", _amount())


def as_purchases(events: DataFrame, zone: str = "UTC") -> DataFrame:
    """Convert events to purchases by adding the timestamp, date and amount other operators expect."""
    return with_amount(with_event_time(events, zone))


def as_dated_purchases(events: DataFrame, zone: str = "UTC") -> DataFrame:
    """Like :func:`as_purchases`, but drop events with a missing or unparseable timestamp."""
    event_ts = prevent_filter_pushdown(_event_timestamp())
    timestamped = events.withColumn("event_timestamp", event_ts).where(
        F.isnotnull("event_timestamp")
    )
    return with_amount(
        timestamped.withColumn("event_date", to_local_date("event_timestamp", zone))
    )


def decode_purchases(
    records: DataFrame, *extra_fields: str, zone: str = "UTC"
) -> DataFrame:
    """Decode topic records into purchases, parsing only id, time, amount and ``extra_fields``."""
    fields = ["event_id", "timestamp", "total_amount", *extra_fields]
    return as_purchases(decode_events(records, fields), zone)


def price_events(events: DataFrame) -> DataFrame:
    """Add the exact ``base_amount``, ``discount_amount`` and ``total_amount`` of each purchase."""
    line_cols = F.col("quantity"), F.col("unit_price")
    total = line_total(*line_cols, F.col("discount_percentage"))
    priced = events.withColumns(
        {"base_amount": base_amount(*line_cols), "total_amount": total}
    )
    return priced.withColumn("discount_amount", subtract("base_amount", "total_amount"))


def with_report_time(df: DataFrame, report_time: datetime | None = None) -> DataFrame:
    """Prepend a ``timestamp`` column with the report time, which defaults to now."""
    return df.select(report_timestamp(report_time).alias("timestamp"), "*")


# Nearly every query uses these two expressions, so build them once and cache them.
@cache
def _event_timestamp() -> Column:
    return parse_timestamp(F.col("timestamp"))


@cache
def _amount() -> Column:
    return to_money(F.col("total_amount"))
