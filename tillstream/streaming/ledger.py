"""Ledger table that persists the running total across restarts."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions import money
from tillstream.functions.money import MONEY_TYPE
from tillstream.operators.codec import decode_events
from tillstream.operators.events import with_amount
from tillstream.schema import ARRIVAL_ORDER
from tillstream.sources.files import Folder
from tillstream.sources.outputs import HistoryTable
from tillstream.streaming.job import PerBatchJob

_ENTRY_SCHEMA = (
    "first_arrival timestamp, last_arrival timestamp, record_count bigint, "
    f"batch_total {MONEY_TYPE}, running_total {MONEY_TYPE}, "
    "partitions array<struct<partition_id: bigint, record_count: bigint, first_offset: bigint, "
    f"last_offset: bigint, partition_total: {MONEY_TYPE}>>"
)


class Ledger(HistoryTable):
    """One entry per non-empty micro-batch: batch total, running total and cumulative offsets.

    Each entry depends only on the latest entry with a lower batch id. Recording a batch is
    therefore idempotent, and a restarted process needs only that entry to resume.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder, _ENTRY_SCHEMA)

    def enter(self, batch_id: int, purchases: DataFrame) -> DataFrame | None:
        """Write and return the entry for a batch of decoded records, or None if it is empty."""
        new_records = purchases.selectExpr(
            "partition_id",
            "1L AS record_count",
            "record_offset AS first_offset",
            "record_offset AS last_offset",
            "amount AS partition_total",
            "true AS is_new",
            "arrived_at",
            "amount",
        )
        combined = new_records.unionByName(
            self.coverage(before=batch_id), allowMissingColumns=True
        )
        partitions = combined.groupBy("partition_id").agg(*_partition_aggregates())
        summary = (
            partitions.coalesce(1).agg(*_batch_aggregates()).where("record_count > 0")
        )
        arrow_table = summary.toArrow()
        if not arrow_table.num_rows:
            return None
        entry = self.folder.spark.createDataFrame(arrow_table, summary.schema)
        self.write(batch_id, entry)
        return entry

    def balance(self) -> DataFrame:
        """Return a single row with the ``running_total`` as of this call."""
        return self.latest().agg(
            money.total_or_zero("running_total").alias("running_total")
        )

    def coverage(self, before: int | None = None) -> DataFrame:
        """Return the cumulative record count, offset range and amount per topic partition."""
        return self.latest(before).select(F.inline("partitions"))


# Every micro-batch needs these expressions, so they are built once.
@cache
def _partition_aggregates() -> tuple[Column, ...]:
    cumulative_stats = F.struct(
        "partition_id",
        F.sum("record_count").alias("record_count"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        money.total_or_zero("partition_total").alias("partition_total"),
    )
    return (
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
        F.count("is_new").alias("new_records"),
        money.total("amount").alias("amount"),
        cumulative_stats.alias("so_far"),
    )


@cache
def _batch_aggregates() -> tuple[Column, ...]:
    return (
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"),
        F.sum("new_records").alias("record_count"),
        money.total_or_zero("amount").alias("batch_total"),
        money.total("so_far.partition_total").alias("running_total"),
        F.array_sort(F.collect_list("so_far")).alias("partitions"),
    )


class RunningTotalJob(PerBatchJob):
    """Maintain a ledger of the running total, with one entry per non-empty micro-batch."""

    @classmethod
    def open_table(cls, output: Folder) -> Ledger:
        return Ledger(output)

    def transform(self, records: DataFrame) -> DataFrame:
        amounts = with_amount(decode_events(records, ["total_amount"]))
        return amounts.select(*ARRIVAL_ORDER, "amount")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.enter(batch_id, batch_df)
