"""Simulate a worst-case consumer crash and recovery by replaying retained records."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tillstream.sources.files import Folder, scratch_space, work_folder
from tillstream.streaming.consumer import ReportJob
from tillstream.streaming.replay import Deliveries, bucket_by_arrival_time


class PlannedStop(Exception):
    """Raised to fail a run after a batch is written but before it is committed."""


@dataclass
class _InterruptedReportJob(ReportJob):
    last_batch_id: int = 0

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        super().write_batch(batch_df, batch_id)
        if batch_id == self.last_batch_id:
            raise PlannedStop(f"after the output of batch {batch_id}")


def simulate_restart(records: DataFrame, location: str | None = None) -> DataFrame:
    """Consume the records across a crash and restart, and return a ledger summary per partition.

    The first run processes the first half of the time range. It crashes after writing its last batch
    but before committing it to the checkpoint, which would make a non-idempotent sink double-count.
    The second run recovers from the output and checkpoint alone: it reprocesses that batch, then
    consumes the remaining records. The checkpoint and output are stored under ``location``, which
    must be new or empty and defaults to a new work folder.
    """
    spark = records.sparkSession
    base_dir = Folder(spark, location) if location else work_folder(spark, "drill")
    if base_dir.names():
        raise FileExistsError(
            f"The drill starts from nothing, but {base_dir.path} is not empty"
        )

    consumer = ReportJob(base_dir / "output", base_dir / "checkpoint", console=None)
    with scratch_space(spark) as scratch_dir:
        # Use four buckets so the first run has one committed and one uncommitted batch.
        replay_topic = Deliveries(
            records, bucket_by_arrival_time(records, 4), scratch_dir
        )
        _run_until_crash(
            consumer,
            replay_topic,
            [number for number in replay_topic.waiting() if number < 2],
        )
        total_at_stop = consumer.ledger.balance().scalar()

        for number in replay_topic.waiting():
            replay_topic.make(number)
        consumer.run(replay_topic.topic.subscribe("earliest", consumer.checkpoint))
    totals = {
        "total_at_stop": total_at_stop,
        "running_total": consumer.ledger.balance().scalar(),
    }
    return consumer.ledger.coverage().withColumns(totals)


def _run_until_crash(
    consumer: ReportJob, replay_topic: Deliveries, delivery_numbers: Sequence[int]
) -> None:
    """Run a job that uses the consumer's output and checkpoint and crashes before its last commit."""
    failing_job = _InterruptedReportJob(
        consumer.output,
        consumer.checkpoint,
        console=None,
        last_batch_id=len(delivery_numbers) - 1,
    )
    try:
        with replay_topic.followed_by(failing_job) as query:
            replay_topic.feed(query, delivery_numbers)
    except StreamingQueryException as exc:
        if PlannedStop.__name__ not in str(exc):
            raise
