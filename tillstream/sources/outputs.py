"""Parquet tables that a stream writes one micro-batch at a time.

After a failure, Spark replays the last micro-batch to the sink. To keep writes idempotent, each
batch goes to its own partition directory and is skipped if that directory already exists.
"""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.ranking import first_per_group
from tillstream.sources.files import Folder


class BatchTable:
    """A table partitioned by ``batch_id``, whose other ``columns`` are given as DDL."""

    def __init__(self, folder: Folder, columns: str):
        self.folder = folder
        self.columns = columns
        self._written: list[int] = []

    def write(self, batch_id: int, df: DataFrame) -> bool:
        """Write a batch unless it already exists, and return whether it was written."""
        is_new = self.partition(batch_id).write_once(df.drop("batch_id"))
        if is_new:
            self._written.append(batch_id)
        return is_new

    def expire(self, keep: int) -> None:
        """Delete all but this instance's last ``keep`` batches. Other runs' batches are kept."""
        while len(self._written) > keep:
            self.partition(self._written.pop(0)).remove()

    def current(self) -> DataFrame:
        """Return the current state of the table for downstream readers."""
        return self.read()

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), including the ``batch_id`` column."""
        spark = self.folder.spark
        schema = f"{self.columns}, batch_id bigint"
        if batch_ids is None:
            paths = [self.folder.path] if self.folder.exists() else []
        else:
            paths = [self.partition(batch_id).path for batch_id in batch_ids]
        if not paths:
            return spark.createDataFrame([], schema).limit(0)
        return (
            spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )

    def batch_ids(self) -> list[int]:
        return self.folder.numbers("batch_id")

    def latest_id(self, before: int | None = None) -> int | None:
        """Return the highest stored batch ID, or the highest below ``before`` if given."""
        if before is not None and self.partition(before - 1).exists():
            return before - 1
        return max(
            (n for n in self.batch_ids() if before is None or n < before), default=None
        )

    def latest(self, before: int | None = None) -> DataFrame:
        """Return the batch selected by :meth:`latest_id`, or an empty DataFrame if none exists."""
        batch_id = self.latest_id(before)
        return self.read([] if batch_id is None else [batch_id]).drop("batch_id")

    def partition(self, batch_id: int) -> Folder:
        return self.folder / f"batch_id={batch_id}"


class HistoryTable(BatchTable):
    """A table that retains every batch, partitioned by nested batch ID ranges.

    Each directory has at most 100 entries, so the cost of finding the latest batch stays bounded
    as the history grows.
    """

    _RANGES = {"millions": 1_000_000, "ten_thousands": 10_000, "hundreds": 100}

    def write(self, batch_id: int, df: DataFrame, note: object = None) -> bool:
        return self.partition(batch_id).write_once(df.drop("batch_id"), note)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        return super().read(batch_ids).drop(*self._RANGES)

    def batch_ids(self) -> list[int]:
        return sorted(self._newest_first(self.folder, math.inf))

    def latest_id(self, before: int | None = None) -> int | None:
        if before is not None and self.partition(before - 1).exists():
            return before - 1
        return next(
            self._newest_first(self.folder, math.inf if before is None else before),
            None,
        )

    def partition(self, batch_id: int) -> Folder:
        range_path = "/".join(
            f"{column}={batch_id // size}" for column, size in self._RANGES.items()
        )
        return self.folder / f"{range_path}/batch_id={batch_id}"

    def _newest_first(
        self, folder: Folder, before: float, depth: int = 0
    ) -> Iterator[int]:
        column, size = [*self._RANGES.items(), ("batch_id", 1)][depth]
        for value in reversed(folder.numbers(column)):
            if value * size >= before:
                continue
            if size == 1:
                yield value
            else:
                yield from self._newest_first(
                    folder / f"{column}={value}", before, depth + 1
                )


class SnapshotTable(BatchTable):
    """A table in which each batch writes a full snapshot.

    The last ``kept_versions`` snapshots are retained for in-progress reads.
    """

    def __init__(self, folder: Folder, columns: str, kept_versions: int = 10):
        super().__init__(folder, columns)
        self._kept_versions = kept_versions

    def write(self, batch_id: int, df: DataFrame) -> bool:
        is_new = super().write(batch_id, df)
        self.expire(self._kept_versions)
        return is_new

    def current(self) -> DataFrame:
        return self.latest()


class KeyedTable(BatchTable):
    """A merge-on-read upsert table with one current row per key.

    Each batch writes only its changes, so write cost is independent of table size. Reads select
    the latest row per key. Every ``compact_every`` batches, the changes are compacted into a
    snapshot to keep reads cheap.
    """

    def __init__(
        self, folder: Folder, columns: str, key: Sequence[str], compact_every: int = 100
    ):
        super().__init__(folder / "changes", columns)
        self._snapshots = SnapshotTable(folder / "snapshots", columns, kept_versions=2)
        self._key = key
        self._compact_every = compact_every

    def write(self, batch_id: int, df: DataFrame) -> bool:
        """Upsert a batch with at most one row per key, unless the batch already exists."""
        is_new = super().write(batch_id, df)
        if (batch_id + 1) % self._compact_every == 0:
            self._snapshots.write(batch_id, self.current())
            self.expire(keep=self._compact_every)
        return is_new

    def current(self) -> DataFrame:
        snapshot_id = self._snapshots.latest_id()
        change_ids = [
            n for n in self.batch_ids() if snapshot_id is None or n > snapshot_id
        ]
        snapshot_ids = [] if snapshot_id is None else [snapshot_id]
        merged_df = self.read(change_ids).unionByName(
            self._snapshots.read(snapshot_ids)
        )
        if len(change_ids) + len(snapshot_ids) > 1:
            merged_df = first_per_group(merged_df, self._key, [F.desc("batch_id")])
        return merged_df.drop("batch_id")
