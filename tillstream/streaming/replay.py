"""Replay retained records through a streaming job in their original arrival order.

Reading a week of records at once produces a single micro-batch with no late data. A replay splits
the records into numbered groups (deliveries) and publishes them one at a time, so watermarks and
running totals advance as they originally did.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.times import DAY, period_number
from tillstream.session import session_options
from tillstream.sources.files import Folder, scratch_space
from tillstream.sources.topics import FolderTopic, StartPosition
from tillstream.streaming.job import SKIP_NO_DATA_BATCHES_CONF, StreamJob

# Records are usually clustered by time, so each delivery ends up in only a few files. Small row
# groups let many tasks read those files in parallel.
_ROW_GROUP_BYTES = 1 << 20

_POLL_SECONDS = 0.05


def replay(
    records: DataFrame,
    job: StreamJob,
    delivery_col: Column | None = None,
    start: StartPosition = "earliest",
    flush: bool = False,
) -> DataFrame:
    """Run a job on the records, one micro-batch per ``delivery_col`` value, and return its result.

    By default, records are grouped by UTC arrival date. ``flush`` appends an empty batch so that
    windows behind the final watermark are finalized.
    """
    delivery_number = (
        period_number("arrived_at", DAY) if delivery_col is None else delivery_col
    )
    with scratch_space(records.sparkSession) as scratch_dir:
        replay_topic = Deliveries(records, delivery_number, scratch_dir)
        with replay_topic.followed_by(job, start) as query:
            replay_topic.feed(query, replay_topic.waiting())
            if flush:
                with _await_batch(query):
                    (replay_topic.topic.folder / "end").write_once(records.limit(0))
    return job.result()


class Deliveries:
    """A file-based topic in ``base_dir`` that receives ``records`` one numbered delivery at a time.

    Each delivery is staged as a directory with one file per write task. The whole directory is moved
    into the topic at once, so it is read as a single micro-batch regardless of size.
    """

    def __init__(self, records: DataFrame, number: Column, base_dir: Folder):
        self.topic = FolderTopic((base_dir / "topic").create())
        self._waiting = base_dir / "waiting"
        writer = records.withColumn("delivery", number).write.partitionBy("delivery")
        writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            self._waiting.path
        )

    def waiting(self) -> list[int]:
        """Return the pending delivery numbers in ascending order."""
        return self._waiting.numbers("delivery")

    def make(self, number: int) -> None:
        (self._waiting / f"delivery={number}").move_to(
            self.topic.folder / f"delivery-{number}"
        )

    @contextmanager
    def followed_by(
        self, job: StreamJob, start: StartPosition = "earliest"
    ) -> Iterator[StreamingQuery]:
        """Run a job on this topic until the context exits, with no-data micro-batches disabled."""
        records = self.topic.subscribe(start, job.checkpoint)
        with session_options(job.spark, SKIP_NO_DATA_BATCHES_CONF, override=True):
            query = replace(job, trigger=job.trigger or "0 seconds").start(records)
        try:
            yield query
        finally:
            query.stop()

    def feed(self, query: StreamingQuery, delivery_numbers: Sequence[int]) -> None:
        """Publish deliveries one at a time, waiting for the running query to process each one."""
        for number in delivery_numbers:
            with _await_batch(query):
                self.make(number)


def bucket_by_arrival_time(records: DataFrame, num_buckets: int) -> Column:
    """Return zero-based delivery numbers that split the arrival time range into equal-width buckets."""
    arrival_micros = F.unix_micros("arrived_at")
    min_micros, span_micros = records.agg(
        F.min(arrival_micros), F.max(arrival_micros) - F.min(arrival_micros)
    ).first()
    scaled_elapsed = (arrival_micros - F.lit(min_micros)) * num_buckets
    boundary_flags = [
        (scaled_elapsed >= (span_micros or 0) * i).cast("int")
        for i in range(1, num_buckets)
    ]
    return sum(boundary_flags, F.lit(0))


@contextmanager
def _await_batch(query: StreamingQuery) -> Iterator[None]:
    """On exit, block until the query completes the batch for the data published in the context."""

    def get_last_completed_batch_id() -> int:
        completed_batches = (
            progress
            for progress in query.recentProgress
            if "addBatch" in progress.durationMs
        )
        return max((progress.batchId for progress in completed_batches), default=-1)

    previous_batch_id = get_last_completed_batch_id()
    yield
    while not query.awaitTermination(_POLL_SECONDS):
        last_progress = query.lastProgress
        if (
            last_progress
            and last_progress.batchId > previous_batch_id
            and get_last_completed_batch_id() > previous_batch_id
        ):
            return
