"""Jobs that archive topic records to tables before the broker's retention period expires."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillstream.operators.codec import decode_events
from tillstream.operators.events import with_event_time
from tillstream.schema import ARRIVAL_ORDER, DELIVERED_EVENT_SCHEMA, EVENT_FIELDS
from tillstream.streaming.job import AppendJob, PerBatchJob


@dataclass
class ArchiveJob(AppendJob):
    """Archive every record as a decoded event in a table partitioned by event date.

    Late events are appended to their date partition without overwriting data. Rows are rebalanced
    by date before writing, splitting only large partitions, to limit the files added per batch.
    """

    zone: str = "UTC"

    partitioned_by = ("event_date",)
    columns = f"{DELIVERED_EVENT_SCHEMA}, event_timestamp timestamp, event_date date"

    def transform(self, records: DataFrame) -> DataFrame:
        events = decode_events(records).select(*ARRIVAL_ORDER, *EVENT_FIELDS)
        return with_event_time(events, self.zone).hint("rebalance", "event_date")


class BatchArchiveJob(PerBatchJob):
    """Archive every record as a decoded event, partitioned by micro-batch id.

    The table has the same columns as ``purchase_events``, so it supports all per-batch analyses.
    """

    columns = DELIVERED_EVENT_SCHEMA

    def transform(self, records: DataFrame) -> DataFrame:
        return decode_events(records).select(*ARRIVAL_ORDER, *EVENT_FIELDS)
