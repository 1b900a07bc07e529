"""Streaming jobs that monitor record delivery."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.money import coalesce_zero, sum_or_zero
from tillstream.functions.times import micros_between
from tillstream.operators.delivery import filter_acknowledgements, find_hot_positions
from tillstream.operators.joins import broadcast_if_small
from tillstream.schema import ARRIVAL_ORDER, POSITION_COLUMNS, PUBLISH_LOG_SCHEMA
from tillstream.streaming.job import ROCKSDB_STATE_CONF, AppendJob, SnapshotJob
from tillstream.streaming.watermarks import with_shifted_watermark, restore_timestamps


class ReadPositionsJob(SnapshotJob):
    """Track the record count, offset range and bytes consumed from each partition."""

    columns = (
        "partition_id bigint, record_count bigint, first_offset bigint, last_offset bigint, "
        "value_bytes bigint"
    )

    def transform(self, records: DataFrame) -> DataFrame:
        return records.groupBy("partition_id").agg(
            F.count("*").alias("record_count"),
            F.min("record_offset").alias("first_offset"),
            F.max("record_offset").alias("last_offset"),
            sum_or_zero(F.length("value")).alias("value_bytes"),
        )

    def losses(self, start_offsets: DataFrame) -> DataFrame:
        """Return per-partition read statistics and lost offset counts since ``start_offsets``."""
        expected_count = F.col("last_offset") - F.col("start_offset") + 1
        return start_offsets.join(self.result(), "partition_id", "left").select(
            "partition_id",
            "start_offset",
            coalesce_zero("record_count").alias("record_count"),
            "first_offset",
            "last_offset",
            coalesce_zero("value_bytes").alias("value_bytes"),
            coalesce_zero(expected_count - F.col("record_count")).alias("lost_offsets"),
        )


@dataclass
class DeliveryMatchJob(AppendJob):
    """Confirm delivery with a stream-stream join of acknowledgements and topic records.

    An acknowledgement matches the record at the same partition and offset if their timestamps are
    within ``tolerance_seconds``. This bound lets Spark evict state as the watermark advances.

    A stuck logger can repeat an acknowledgement indefinitely and skew the join. Such hot keys are
    salted: acknowledgements are spread across salt buckets (the ``lane`` column) and the record is
    replicated to each. Bucket counts are computed from the publish log ``backlog`` on the first run
    and saved with the checkpoint. All other keys use a single bucket.
    """

    tolerance_seconds: int = 10
    lateness: str = "10 minutes"
    backlog: DataFrame | None = None
    lines_per_lane: int = 10_000

    spark_options = ROCKSDB_STATE_CONF
    columns = (
        "partition_id bigint, record_offset bigint, producer_id bigint, event_id string, "
        "arrived_at timestamp, ack_delay_us bigint"
    )

    def transform(self, records: DataFrame, publish_log: DataFrame) -> DataFrame:
        salt_counts = self._lanes()
        num_salts = F.coalesce("lanes", F.lit(1))
        acks = filter_acknowledgements(publish_log).drop("log_level", "error_text")
        acks = acks.join(salt_counts, list(POSITION_COLUMNS), "left")
        acks = acks.withColumn("lane", (F.rand() * num_salts).cast("int")).drop("lanes")
        arrivals = records.select(*ARRIVAL_ORDER).join(
            salt_counts, list(POSITION_COLUMNS), "left"
        )
        arrivals = arrivals.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
        ).drop("lanes")
        acks = with_shifted_watermark(acks, "logged_at", self.lateness)
        arrivals = with_shifted_watermark(arrivals, "arrived_at", self.lateness)

        tolerance = F.lit(timedelta(seconds=self.tolerance_seconds))
        within_tolerance = acks.logged_at.between(
            arrivals.arrived_at - tolerance, arrivals.arrived_at + tolerance
        )
        key_conditions = [
            acks[name] == arrivals[name] for name in (*POSITION_COLUMNS, "lane")
        ]
        matches = acks.join(arrivals, [*key_conditions, within_tolerance]).select(
            *(acks[name] for name in POSITION_COLUMNS),
            "producer_id",
            "event_id",
            "arrived_at",
            micros_between("arrived_at", "logged_at").alias("ack_delay_us"),
        )
        return restore_timestamps(matches, "arrived_at")

    def _lanes(self) -> DataFrame:
        """Return salt counts per hot key, fixed across runs because join state depends on them."""
        salt_dir = self.checkpoint / "lanes"
        backlog = self.backlog or self.spark.createDataFrame(
            [], PUBLISH_LOG_SCHEMA
        ).limit(0)
        hot_positions = find_hot_positions(backlog, self.lines_per_lane)
        salt_dir.write_once(hot_positions)
        return broadcast_if_small(
            self.spark.read.schema(hot_positions.schema).parquet(salt_dir.path)
        )
