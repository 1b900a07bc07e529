"""Streaming jobs that incrementally update customer tables from the topic."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillstream.functions.money import cast_money_columns_to_double
from tillstream.operators.customers import (
    filter_attributable,
    customer_sessions,
    customer_totals,
)
from tillstream.operators.events import decode_purchases
from tillstream.streaming.job import ROCKSDB_STATE_CONF, AppendJob, UpsertJob
from tillstream.streaming.watermarks import with_shifted_watermark, restore_timestamps


class CustomerTotalsJob(UpsertJob):
    """Upsert each customer's spend, purchase count and latest segment."""

    spark_options = ROCKSDB_STATE_CONF
    key = ("customer_id",)
    columns = (
        "customer_id string, purchase_count bigint, total_spent double, "
        "first_purchase timestamp, last_purchase timestamp, latest_segment string"
    )

    def transform(self, records: DataFrame) -> DataFrame:
        purchases = decode_purchases(records, "customer_id", "customer_segment")
        return cast_money_columns_to_double(customer_totals(purchases))


@dataclass
class SessionsJob(AppendJob):
    """Write each shopping session once, when the watermark has passed its end."""

    gap: str = "30 minutes"
    lateness: str = "10 minutes"

    # Merge sessions locally before the shuffle to reduce skew from high-volume customers.
    spark_options = {
        **ROCKSDB_STATE_CONF,
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    }
    columns = (
        "customer_id string, session_start timestamp, session_end timestamp, event_count bigint, "
        "session_total double"
    )

    def transform(self, records: DataFrame) -> DataFrame:
        # Events without a customer must not advance the watermark.
        purchases = filter_attributable(decode_purchases(records, "customer_id"))
        watermarked = with_shifted_watermark(
            purchases, "event_timestamp", self.lateness
        )
        sessions = cast_money_columns_to_double(
            customer_sessions(watermarked, self.gap)
        )
        return restore_timestamps(sessions, "session_start", "session_end")
