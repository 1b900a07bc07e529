"""Producer job that prices, encodes and publishes pending purchases to the topic."""

import logging
import secrets
from dataclasses import dataclass, field
from functools import cached_property
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.money import cast_money_columns_to_double
from tillstream.logs import fields
from tillstream.operators.codec import encode_events
from tillstream.operators.events import price_events
from tillstream.schema import POSITION_COLUMNS
from tillstream.sources.files import Folder
from tillstream.sources.topics import Topic
from tillstream.streaming.job import PerBatchJob, cached

log = logging.getLogger(__name__)


@dataclass
class PublishJob(PerBatchJob):
    """Price pending purchases and publish them as JSON, keyed by customer.

    The job outputs a log with one entry per message, which has the columns of ``publish_log`` and
    can be reconciled with the topic. Oversized messages are logged as errors and the rest are still
    sent. If an entire delivery fails, all its messages are logged as errors and the job terminates;
    the next run retries that batch. ``published`` counts the records published in this run.
    """

    topic: Topic = field(kw_only=True)
    published: int = field(default=0, init=False)

    columns = (
        "producer_id bigint, logged_at timestamp, log_level string, event_id string, "
        "partition_id bigint, record_offset bigint, error_text string, value_bytes bigint"
    )

    @classmethod
    def read(cls, output: Folder) -> DataFrame:
        """Read the publish log for all batches, including failed attempts."""
        reader = output.spark.read.schema(cls.columns).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*([output.path] if output.exists() else []))

    @cached_property
    def producer_id(self) -> int:
        """Random id persisted with the checkpoint, the scope in which batch ids are unique."""
        id_file = self.checkpoint / "producer_id"
        if not id_file.exists():
            id_file.write_text(str(secrets.randbits(63)))
        return int(id_file.read_text())

    def transform(self, pending: DataFrame) -> DataFrame:
        return encode_events(
            cast_money_columns_to_double(price_events(pending))
        ).select("event_id", "key", "value")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.partition(batch_id).exists():
            return
        delivery_id = f"{self.producer_id}-{batch_id:010d}"
        limit = self.topic.max_value_bytes
        within_limit = F.col("value_bytes") <= limit
        # Null out oversized values, keeping only their size.
        messages = batch_df.withColumn("value_bytes", F.length("value").cast("long"))
        messages = messages.withColumn("value", F.when(within_limit, F.col("value")))
        # Cached rows may be recomputed after executor loss and must then get the same offsets.
        if _has_deterministic_order(batch_df):
            messages = self.topic.route(messages, within_limit)
        with cached(messages):
            try:
                delivery = self.topic.publish(messages.where(within_limit), delivery_id)
            except Exception as exc:
                self._log_failure(messages, batch_id, exc)
                raise
            size_error = self._errors(
                ~within_limit, f"The value is larger than {limit} bytes"
            )
            self.table.write(
                batch_id,
                self._lines(
                    delivery.with_positions(messages, within_limit), size_error
                ),
            )
        self.published += delivery.count
        metrics = {
            "batch_id": batch_id,
            "records": delivery.count,
            "in_run": self.published,
        }
        log.info(
            "Batch %(batch_id)d: %(records)d records published, %(in_run)d in this run",
            metrics,
            extra=fields(**metrics),
        )

    def _log_failure(self, messages: DataFrame, batch_id: int, exc: Exception) -> None:
        reason = f"{type(exc).__name__}: {exc}".splitlines()[0]
        context = fields(batch_id=batch_id, error=reason)
        log.error(
            "Batch %d failed and does not count as published", batch_id, extra=context
        )
        failed_messages = messages.withColumns(
            {name: F.lit(None).cast("long") for name in POSITION_COLUMNS}
        )
        log_entries = self._lines(failed_messages, self._errors(F.lit(True), reason))
        (self.output / f"failed/{batch_id}-{uuid4().hex}").write_once(log_entries)

    def _errors(self, is_failed: Column, reason: str) -> Column:
        """Return ``reason`` for rows that match ``is_failed`` and have no offset, else null."""
        return F.when(is_failed & F.isnull("record_offset"), reason)

    def _lines(self, messages: DataFrame, error: Column) -> DataFrame:
        return messages.select(
            F.lit(self.producer_id).cast("long").alias("producer_id"),
            F.current_timestamp().alias("logged_at"),
            F.when(error.isNull(), "info").otherwise("error").alias("log_level"),
            "event_id",
            *POSITION_COLUMNS,
            error.cast("string").alias("error_text"),
            "value_bytes",
        )


def _has_deterministic_order(df: DataFrame) -> bool:
    """Check whether a retried task yields the same rows in the same order (e.g. no shuffle)."""
    level = df._jdf.queryExecution().toRdd().outputDeterministicLevel()
    return level.toString() == "DETERMINATE"
