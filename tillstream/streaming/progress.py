"""Micro-batch progress metrics, used to check whether a job keeps up with its trigger interval."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Condition

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from tillstream.functions.money import safe_divide
from tillstream.sources.files import Folder

_PROGRESS_SCHEMA = (
    "run_id string, batch_id bigint, started_at timestamp, input_rows bigint, "
    "processing_ms bigint, sink_ms bigint, state_rows bigint, dropped_as_late bigint"
)
_LAST_EVENT_TIMEOUT_SECONDS = 60


class _ProgressListener(StreamingQueryListener):
    """Write one JSON metrics record per micro-batch for queries with the given name."""

    def __init__(self, query_name: str, folder: Folder):
        self._query_name = query_name
        self._folder = folder
        self._running: set[str] = set()
        self._ended = Condition()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self._query_name:
            self._running.add(str(event.runId))

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        run_id = str(event.progress.runId)
        if run_id not in self._running or "addBatch" not in progress.durationMs:
            return
        state_operators = progress.stateOperators
        metrics = {
            "run_id": run_id,
            "batch_id": progress.batchId,
            "started_at": progress.timestamp,
            "input_rows": sum(source.numInputRows for source in progress.sources),
            "processing_ms": progress.durationMs["triggerExecution"],
            "sink_ms": progress.durationMs["addBatch"],
            "state_rows": sum(op.numRowsTotal for op in state_operators),
            "dropped_as_late": sum(
                op.numRowsDroppedByWatermark for op in state_operators
            ),
        }
        (self._folder / f"{run_id}-{progress.batchId}.json").write_text(
            json.dumps(metrics)
        )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        with self._ended:
            self._running.discard(str(event.runId))
            self._ended.notify_all()

    def await_last_event(self) -> None:
        """Wait for termination events, which are asynchronous and may arrive after a query ends."""
        with self._ended:
            self._ended.wait_for(lambda: not self._running, _LAST_EVENT_TIMEOUT_SECONDS)


@contextmanager
def record_progress(checkpoint: Folder, folder: Folder) -> Iterator[None]:
    """Within the block, write batch metrics for the job using ``checkpoint`` to ``folder``."""
    listener = _ProgressListener(checkpoint.path, folder.create())
    folder.spark.streams.addListener(listener)
    try:
        yield
    finally:
        listener.await_last_event()
        folder.spark.streams.removeListener(listener)


def read_progress(folder: Folder, trigger_seconds: float = 10) -> DataFrame:
    """Read batch metrics, adding throughput and whether each batch met the trigger interval."""
    metrics = folder.spark.read.schema(_PROGRESS_SCHEMA).json(folder.path)
    return metrics.withColumns(
        {
            "rows_per_second": safe_divide(
                F.col("input_rows") * 1000, F.col("processing_ms")
            ),
            "keeps_up": F.col("processing_ms") <= trigger_seconds * 1000,
        }
    )
