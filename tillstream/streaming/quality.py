"""Streaming jobs for validation, price alerts and deduplication."""

import time
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.rules import DEFAULT_LIMITS, ValidationLimits
from tillstream.functions.times import MICROS_PER_SECOND
from tillstream.operators.codec import decode_events
from tillstream.operators.quality import price_alerts, validate
from tillstream.operators.ranking import first_per_group
from tillstream.schema import (
    ARRIVAL_ORDER,
    DELIVERED_EVENT_SCHEMA,
    EVENT_FIELDS,
    POSITION_COLUMNS,
)
from tillstream.streaming.job import AppendJob, PerBatchJob


@dataclass
class ValidationJob(AppendJob):
    """Write valid events and quarantine invalid records with their raw payload and violations.

    The two outputs are the partitions ``destination=valid`` and ``destination=quarantine`` of one
    table. They are committed atomically, so a failure cannot leave a record in both or in neither.
    """

    limits: ValidationLimits = DEFAULT_LIMITS

    partitioned_by = ("destination",)
    columns = f"{DELIVERED_EVENT_SCHEMA}, violations string, key binary, value binary, destination string"

    def transform(self, records: DataFrame) -> DataFrame:
        is_invalid = F.col("violations") != ""
        return validate(records, self.limits).select(
            *ARRIVAL_ORDER,
            *EVENT_FIELDS,
            "violations",
            F.when(is_invalid, F.col("key")).alias("key"),
            F.when(is_invalid, F.col("value")).alias("value"),
            F.when(is_invalid, "quarantine").otherwise("valid").alias("destination"),
        )

    def valid_events(self) -> DataFrame:
        valid_df = self.result().where(F.col("destination") == "valid")
        return valid_df.select(*ARRIVAL_ORDER, *EVENT_FIELDS)

    def quarantine(self) -> DataFrame:
        """Return the quarantined records with their raw payload, for repair and republishing."""
        quarantined_df = self.result().where(F.col("destination") == "quarantine")
        return quarantined_df.select(*ARRIVAL_ORDER, "key", "value", "violations")


@dataclass
class PriceAlertJob(AppendJob):
    """Append an alert for each event priced outside its band or sold in an unknown category."""

    price_bands: DataFrame = field(kw_only=True)

    columns = (
        "partition_id bigint, record_offset bigint, event_id string, product_category string, "
        "unit_price double, alert string, band_limit double"
    )

    def transform(self, records: DataFrame) -> DataFrame:
        event_columns = ["event_id", "product_category", "unit_price"]
        alerts_df = price_alerts(
            decode_events(records, event_columns), self.price_bands
        )
        return alerts_df.select(
            *POSITION_COLUMNS, *event_columns, "alert", "band_limit"
        )


@dataclass
class DeduplicationJob(PerBatchJob):
    """Deduplicate records by event id, keeping all records that have no id.

    Each batch is anti-joined against the job's own output within the ``memory`` lookback window, so
    each id is stored once and no separate state store is needed. The window is measured in
    processing time and ends at the previous batch, so late records are not dropped and ids do not
    expire while the job is paused. Duplicates are removed within each task first, which limits skew
    when a stuck producer keeps resending an event.
    """

    memory: str = "10 minutes"

    columns = DELIVERED_EVENT_SCHEMA

    def transform(self, records: DataFrame) -> DataFrame:
        return decode_events(records).select(*ARRIVAL_ORDER, *EVENT_FIELDS)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_batch_id = self.table.latest_id(before=batch_id)
        batch_timestamps = dict(
            []
            if previous_batch_id is None
            else self.table.partition(previous_batch_id).note()
        )

        dedup_key = F.coalesce(
            F.concat(F.lit("id "), "event_id"), F.concat_ws(" ", *POSITION_COLUMNS)
        )
        deduplicated_df = first_per_group(
            batch_df.withColumn("identity", dedup_key), ["identity"], ARRIVAL_ORDER
        )
        seen_df = self.table.read(list(batch_timestamps)).where(F.isnotnull("event_id"))
        new_df = deduplicated_df.join(
            seen_df.select(dedup_key.alias("identity")), "identity", "left_anti"
        )

        now = time.time()
        recent_batches = [
            entry
            for entry in batch_timestamps.items()
            if now - entry[1] <= self._memory_seconds
        ]
        self.table.write(
            batch_id, new_df.drop("identity"), note=[*recent_batches, (batch_id, now)]
        )

    @cached_property
    def _memory_seconds(self) -> float:
        interval_sql = "SELECT unix_micros(timestamp_micros(0) + CAST(? AS INTERVAL))"
        return (
            self.spark.sql(interval_sql, [self.memory]).first()[0] / MICROS_PER_SECOND
        )
