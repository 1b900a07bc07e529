"""Topic abstraction for producers and consumers, backed by Kafka or by a folder of Parquet files.

Both implementations return records matching :data:`tillstream.schema.TOPIC_RECORD_SCHEMA`, so jobs
are independent of the backend.
"""

import json
import logging
from bisect import bisect_left
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal, Protocol

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.functions.evaluation import prevent_filter_pushdown
from tillstream.logs import fields
from tillstream.operators.joins import broadcast_if_small
from tillstream.schema import POSITION_COLUMNS, TOPIC_RECORD_SCHEMA
from tillstream.sources.files import Folder
from tillstream.sources.tables import stream_parquet

log = logging.getLogger(__name__)

# Explicit offsets are passed as a DataFrame with partition_id and start_offset columns.
StartPosition = Literal["earliest", "latest"] | DataFrame

START_OFFSETS = "partition_id bigint, start_offset bigint"

# Default maximum record size accepted by a Kafka broker.
MAX_VALUE_BYTES = 1_000_000

_RECORDS_CHANGED_MESSAGE = "The records changed while they were being published"


@dataclass(frozen=True)
class Delivery:
    """Result of a publish: the published rows, with their partitions and offsets if available."""

    records: DataFrame
    count: int
    # Offset ranges assigned to each task. Set only if this publish wrote to a folder topic.
    runs: DataFrame | None = None

    def with_positions(self, df: DataFrame, is_sent: Column) -> DataFrame:
        """Add the partition and offset to rows matching ``is_sent``, and nulls to the rest.

        Offsets of routed rows are derived from ``runs`` to avoid reading the records back.
        """
        if self.runs is not None and _is_routed(df):
            return _with_offsets(df, self.runs, is_sent)
        return self.records.unionByName(df.where(~is_sent), allowMissingColumns=True)


class Topic(Protocol):
    max_value_bytes: int

    def records(self) -> DataFrame:
        """Read all records currently in the topic as a batch DataFrame."""

    def subscribe(self, start: StartPosition, checkpoint: Folder) -> DataFrame:
        """Stream records from ``start`` for the job that owns ``checkpoint``.

        ``start`` applies only to the job's first run; later runs resume from the checkpoint.
        """

    def route(self, df: DataFrame, should_send: Column) -> DataFrame:
        """Assign partitions to rows matching ``should_send`` before :meth:`publish`.

        No rows are dropped. This optional step is for DataFrames that will be cached and whose row
        order is deterministic across task retries.
        """

    def publish(self, records: DataFrame, delivery_id: str) -> Delivery:
        """Append rows with ``key`` and ``value`` columns to the topic, raising on failure.

        ``delivery_id`` must be stable across retries of the same records. A value larger than
        ``max_value_bytes`` fails the delivery.
        """


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's Kafka connector on the classpath."""

    spark: SparkSession
    bootstrap_servers: str
    name: str
    acks: str = "1"
    retries: int = 3
    max_value_bytes: int = MAX_VALUE_BYTES
    fail_on_data_loss: bool = False
    # Caps the size of a catch-up batch. Remaining records are deferred to the next batch.
    max_records_per_batch: int | None = None
    # Splits the read of a hot partition across multiple tasks.
    max_records_per_task: int = 1_000_000
    client_options: Mapping[str, str] = field(default_factory=dict)

    def records(self) -> DataFrame:
        reader = self.spark.read.format("kafka").options(
            **self.read_options("earliest")
        )
        return from_kafka_columns(reader.load())

    def subscribe(self, start: StartPosition, checkpoint: Folder) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.read_options(start)
        )
        return from_kafka_columns(reader.load())

    def route(self, df: DataFrame, should_send: Column) -> DataFrame:
        """Return ``df`` unchanged, since Kafka assigns partitions and offsets itself."""
        return df

    def publish(self, records: DataFrame, delivery_id: str) -> Delivery:
        """Publish with at-least-once semantics: a retried task or batch resends its records.

        Spark's connector does not report the assigned partitions and offsets, so both are null.
        """
        observation = Observation()
        observed = records.select("key", "value").observe(
            observation, F.count("*").alias("records")
        )
        observed.write.format("kafka").options(**self.write_options()).save()
        published = records.withColumns(
            {name: F.lit(None).cast("long") for name in POSITION_COLUMNS}
        )
        return Delivery(published, observation.get["records"])

    def read_options(self, start: StartPosition) -> dict[str, str]:
        options = {
            **self._connection(),
            "subscribe": self.name,
            "startingOffsets": self._starting_offsets(start),
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
            "maxRecordsPerPartition": str(self.max_records_per_task),
        }
        if self.max_records_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.max_records_per_batch)
        return options

    def write_options(self) -> dict[str, str]:
        return {
            "topic": self.name,
            "kafka.acks": str(self.acks),
            "kafka.retries": str(self.retries),
            **self._connection(),
        }

    def _connection(self) -> dict[str, str]:
        settings = {"bootstrap.servers": self.bootstrap_servers, **self.client_options}
        return {f"kafka.{name}": str(value) for name, value in settings.items()}

    def _starting_offsets(self, start: StartPosition) -> str:
        """Build ``startingOffsets``. Explicit offsets must be JSON listing every partition."""
        if isinstance(start, str):
            return _require_named_position(start)
        offsets = {str(row.partition_id): row.start_offset for row in start.collect()}
        return json.dumps({self.name: offsets}, sort_keys=True)


def from_kafka_columns(records: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the topic record schema."""
    return records.select(
        F.col("partition").cast("long").alias("partition_id"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("arrived_at"),
        "key",
        "value",
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files in a folder. Concurrent publishers are not supported.

    The topic partition is stored as a column rather than mapped to a file, so a hot key can still
    be written and read in parallel.
    """

    folder: Folder
    partitions: int = 8
    retries: int = 3
    max_value_bytes: int = MAX_VALUE_BYTES
    max_files_per_batch: int | None = None

    def records(self) -> DataFrame:
        reader = self.folder.spark.read.schema(TOPIC_RECORD_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self._path())

    def end_offsets(self) -> DataFrame:
        """Return each partition's next offset, as a start position that skips existing records."""
        next_offset = (F.max("record_offset") + 1).alias("start_offset")
        return self.records().groupBy("partition_id").agg(next_offset)

    def subscribe(self, start: StartPosition, checkpoint: Folder) -> DataFrame:
        spark = self.folder.spark
        stream = stream_parquet(
            spark, self._path(), TOPIC_RECORD_SCHEMA, self.max_files_per_batch
        )
        offsets_dir = checkpoint / "start_offsets"
        if not offsets_dir.exists():
            self._save_start(start, offsets_dir)
        if not offsets_dir.names():
            return stream
        start_offsets = broadcast_if_small(
            spark.read.schema(START_OFFSETS).parquet(offsets_dir.path)
        )
        in_range = F.isnull("start_offset") | (
            F.col("record_offset") >= F.col("start_offset")
        )
        return (
            stream.join(start_offsets, "partition_id", "left")
            .where(in_range)
            .drop("start_offset")
        )

    def route(self, df: DataFrame, should_send: Column) -> DataFrame:
        """Assign topic partitions by key hash and number each task's rows in partition order."""
        partition = F.pmod(
            F.xxhash64(F.coalesce("key", "value")), F.lit(self.partitions)
        )
        row_in_task = F.monotonically_increasing_id() - F.shiftleft(
            F.col("_task").cast("long"), 33
        )
        # The generator stops Spark from evaluating the task id before the task runs.
        routed = df.withColumn(
            "partition_id", prevent_filter_pushdown(F.when(should_send, partition))
        )
        # Sort by partition, then input order. The key is unique as a spilling sort is not stable.
        partition_order = F.coalesce("partition_id", F.lit(self.partitions))
        sort_key = F.shiftleft(partition_order, 33) + F.monotonically_increasing_id()
        ordered = (
            routed.withColumn("_order", sort_key)
            .sortWithinPartitions("_order")
            .drop("_order")
        )
        return ordered.withColumn("_task", F.spark_partition_id()).withColumn(
            "_row", row_in_task
        )

    def publish(self, records: DataFrame, delivery_id: str) -> Delivery:
        """Publish the records atomically, with exactly-once semantics.

        The cost is independent of topic size. ``records`` is evaluated twice and each task must
        produce the same rows both times, so cache it if it is expensive or nondeterministic.
        """
        routed = records if _is_routed(records) else self.route(records, F.lit(True))
        segment = self.folder / delivery_id
        failures = 0
        count = None
        offset_ranges = None
        while not segment.exists():
            try:
                count, offset_ranges = self._append(routed, delivery_id)
            except (OSError, Py4JJavaError, PySparkException) as exc:
                failures += 1
                if failures > self.retries:
                    raise
                context = fields(delivery=delivery_id, failures=failures)
                log.warning(
                    "Writing %s is tried again: %s", segment.path, exc, extra=context
                )
        schema = StructType(
            [*TOPIC_RECORD_SCHEMA, *records.drop(*TOPIC_RECORD_SCHEMA.names).schema]
        )
        published = self.folder.spark.read.schema(schema).parquet(segment.path)
        return Delivery(
            published, published.count() if count is None else count, offset_ranges
        )

    def _append(self, routed: DataFrame, delivery_id: str) -> tuple[int, DataFrame]:
        """Append each record once to its key's partition, using the next available offsets.

        A first pass over only the routing columns counts records per task and partition. Each task
        is then assigned its own offset ranges, which avoids shuffling the payloads.
        """
        entry_count = self._journal_length()
        end_offsets = self._ends_after(entry_count)
        task_counts = Counter()
        ranges = []
        for task, partition, size in sorted(
            routed.groupBy("_task", "partition_id").count().collect()
        ):
            ranges.append(
                (
                    task,
                    partition,
                    end_offsets[partition] - task_counts[task],
                    end_offsets[partition],
                    size,
                )
            )
            end_offsets[partition] += size
            task_counts[task] += size
        columns = ["_task", "partition_id", "_shift", "_first", "_size"]
        table = pa.table(
            [pa.array([row[i] for row in ranges], pa.int64()) for i in range(5)],
            columns,
        )
        ranges_df = self.folder.spark.createDataFrame(table)

        observation = Observation()
        with (self.folder / delivery_id).staging() as staging:
            self._placed(routed, ranges_df).observe(
                observation, F.count("*")
            ).write.parquet(staging.path)
            if list(observation.get.values()) != [task_counts.total()]:
                raise OSError(_RECORDS_CHANGED_MESSAGE)
            self._journal(entry_count).write_text(
                json.dumps([delivery_id, list(end_offsets.items())])
            )
        return task_counts.total(), ranges_df

    def _placed(self, routed: DataFrame, offset_ranges: DataFrame) -> DataFrame:
        too_large = F.length("value") > self.max_value_bytes
        size_error = F.raise_error(
            f"A value is larger than {self.max_value_bytes} bytes"
        )
        checked_offset = F.when(too_large, size_error).otherwise(F.col("record_offset"))
        records = _with_offsets(routed, offset_ranges, F.lit(True))
        return records.withColumns(
            {"record_offset": checked_offset, "arrived_at": F.current_timestamp()}
        )

    def _journal(self, index: int) -> Folder:
        """Return a journal entry's file, holding a delivery id and its post-commit end offsets."""
        return self.folder / f"_journal/{index}"

    def _journal_length(self) -> int:
        """Count journal entries by binary search to avoid a directory listing."""
        bound = 1
        while self._journal(bound - 1).exists():
            bound *= 2
        return bisect_left(
            range(bound), True, key=lambda index: not self._journal(index).exists()
        )

    def _ends_after(self, entry_count: int) -> Counter:
        """Return each partition's next offset. Only an externally populated folder is scanned."""
        for index in reversed(range(entry_count)):
            delivery_id, end_offsets = json.loads(self._journal(index).read_text())
            if (self.folder / delivery_id).exists():
                return Counter(dict(end_offsets))
        return Counter(
            dict(self.end_offsets().collect()) if self.folder.names() else {}
        )

    def _save_start(self, start: StartPosition, offsets_dir: Folder) -> None:
        """Persist the start offsets once, so "latest" does not skip records added between runs."""
        if not isinstance(start, str):
            offsets_dir.write_once(start.select("partition_id", "start_offset"))
        elif _require_named_position(start) == "latest":
            offsets_dir.write_once(self.end_offsets())
        else:
            offsets_dir.create()

    def _path(self) -> str:
        return (self.folder if self.folder.exists() else self.folder.create()).path


def _is_routed(df: DataFrame) -> bool:
    return {"_task", "_row"} <= set(df.columns)


def _with_offsets(
    routed: DataFrame, offset_ranges: DataFrame, is_sent: Column
) -> DataFrame:
    offset = F.col("_row") + F.col("_shift")
    in_range = (offset - F.col("_first")).between(0, F.col("_size") - 1)
    checked_offset = F.when(in_range, offset).when(
        is_sent, F.raise_error(_RECORDS_CHANGED_MESSAGE)
    )
    return (
        routed.join(offset_ranges, ["_task", "partition_id"], "left")
        .withColumn("record_offset", checked_offset)
        .drop("_task", "_row", "_shift", "_first", "_size")
    )


def _require_named_position(start: str) -> str:
    if start not in ("earliest", "latest"):
        raise ValueError(
            f"A stream starts at 'earliest', 'latest' or given offsets, not {start!r}"
        )
    return start
