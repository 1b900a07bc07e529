"""Base classes for streaming jobs: output and checkpoint folders, triggers and query lifecycle.

A job implements ``transform`` and inherits its sink from a base class: :class:`AppendJob` for
append-only rows, :class:`SnapshotJob` for a small, fully refreshed table, :class:`UpsertJob` for a
large table in which each batch updates a few rows, and :class:`PerBatchJob` for output stored by
micro-batch id.
"""

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from threading import Event
from typing import ClassVar, Self

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillstream.logs import fields
from tillstream.session import session_options
from tillstream.sources.files import Folder, work_folder
from tillstream.sources.outputs import (
    BatchTable,
    HistoryTable,
    KeyedTable,
    SnapshotTable,
)

log = logging.getLogger(__name__)

# For state with a row per event id, customer or record, which would not fit on the heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# By default, Spark runs an extra, empty micro-batch whenever the watermark advances.
SKIP_NO_DATA_BATCHES_CONF = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

_POLL_SECONDS = 0.2


@dataclass
class StreamJob(ABC):
    """A streaming query and the table it maintains in ``output``.

    With a ``trigger`` such as ``"10 seconds"`` it runs until stopped. Without one it processes all
    available data and terminates. In both cases, the next run resumes from ``checkpoint``.
    """

    output: Folder
    checkpoint: Folder
    trigger: str | None = None

    output_mode: ClassVar[str] = "append"
    spark_options: ClassVar[Mapping[str, str]] = {}

    @property
    def spark(self) -> SparkSession:
        return self.output.spark

    @classmethod
    def temporary(cls, spark: SparkSession, **kwargs) -> Self:
        """Create a job with its own temporary folders, which last until the application exits."""
        folder = work_folder(spark, cls.__name__)
        return cls(folder / "output", folder / "checkpoint", **kwargs)

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame to write to the sink."""

    @abstractmethod
    def attach_sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure the sink on ``writer``."""

    @classmethod
    @abstractmethod
    def read(cls, output: Folder) -> DataFrame:
        """Read the output written so far by a job of this type, even if it is still running."""

    def result(self) -> DataFrame:
        return self.read(self.output)

    def start(self, *streams: DataFrame) -> StreamingQuery:
        # A new checkpoint restarts batch ids at 0, so new batches would be mistaken for replays.
        if not (self.checkpoint / "metadata").exists() and self.output.names():
            raise FileExistsError(
                f"{self.output.path} holds the output of another checkpoint than "
                f"{self.checkpoint.path}; use that checkpoint or an empty output folder"
            )
        writer = self.transform(*streams).writeStream.outputMode(self.output_mode)
        writer = self.attach_sink(writer).option(
            "checkpointLocation", self.checkpoint.path
        )
        # Name the query after the checkpoint, which identifies the job across runs.
        writer = writer.queryName(self.checkpoint.path)
        trigger_options = (
            {"processingTime": self.trigger} if self.trigger else {"availableNow": True}
        )
        with session_options(self.spark, self.spark_options):
            return writer.trigger(**trigger_options).start()

    def run(self, *streams: DataFrame, stop: Event | None = None) -> DataFrame:
        """Run until the query terminates or ``stop`` is set, and return :meth:`result`.

        Stopping waits for the in-flight micro-batch to finish. Failures are logged and re-raised.
        """
        name = type(self).__name__
        context = fields(job=name, output=self.output.path)
        query = self.start(*streams)
        log.info("%s started, writing to %s", name, self.output.path, extra=context)
        try:
            while not query.awaitTermination(_POLL_SECONDS):
                if stop is not None and stop.is_set():
                    _await_end_of_batch(query)
                    break
        except StreamingQueryException:
            log.exception("%s failed", name, extra=context)
            raise
        finally:
            query.stop()
        log.info("%s stopped", name, extra=context)
        return self.result()


def _await_end_of_batch(query: StreamingQuery) -> None:
    def get_progress_timestamp() -> str | None:
        progress = query.lastProgress
        return progress and progress.timestamp

    initial_timestamp = get_progress_timestamp()
    while query.status["isTriggerActive"] and query.status["isDataAvailable"]:
        if (
            query.awaitTermination(_POLL_SECONDS)
            or get_progress_timestamp() != initial_timestamp
        ):
            return


class AppendJob(StreamJob):
    """Append finalized rows to a Parquet table exactly once, using Spark's built-in file sink."""

    columns: ClassVar[str]
    partitioned_by: ClassVar[tuple[str, ...]] = ()

    def attach_sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        writer = writer.format("parquet").option("path", self.output.path)
        return (
            writer.partitionBy(*self.partitioned_by) if self.partitioned_by else writer
        )

    @classmethod
    def read(cls, output: Folder) -> DataFrame:
        return output.spark.read.schema(cls.columns).parquet(output.path)


class PerBatchJob(StreamJob):
    """Pass each micro-batch to :meth:`write_batch`, which must be idempotent."""

    columns: ClassVar[str]

    @classmethod
    def open_table(cls, output: Folder) -> BatchTable:
        return HistoryTable(output, cls.columns)

    @cached_property
    def table(self) -> BatchTable:
        return self.open_table(self.output)

    def attach_sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.foreachBatch(self.write_batch)

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        if not self.table.write(batch_id, self.finish(rows)):
            drain_batch(rows)

    def finish(self, rows: DataFrame) -> DataFrame:
        """Apply final transformations that require a batch DataFrame, such as ranking."""
        return rows

    @classmethod
    def read(cls, output: Folder) -> DataFrame:
        return cls.open_table(output).current()


class SnapshotJob(PerBatchJob):
    """Write the complete aggregation result after each micro-batch."""

    output_mode = "complete"

    @classmethod
    def open_table(cls, output: Folder) -> SnapshotTable:
        return SnapshotTable(output, cls.columns)


class UpsertJob(PerBatchJob):
    """Upsert the aggregate rows changed by each micro-batch, matching on ``key``."""

    output_mode = "update"
    key: ClassVar[tuple[str, ...]]

    @classmethod
    def open_table(cls, output: Folder) -> KeyedTable:
        return KeyedTable(output, cls.columns, cls.key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the block so that reusing it does not re-read the source."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def drain_batch(rows: DataFrame) -> None:
    """Write a replayed micro-batch to the noop sink. Spark commits state only as rows are read."""
    rows.write.format("noop").mode("append").save()
