"""Daily totals of valid events, deduplicated by event id across the full history."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions import money
from tillstream.functions.money import MONEY_TYPE, sum_or_zero
from tillstream.functions.rules import ISO_TIMESTAMP_PATTERN, ValidationLimits
from tillstream.operators.events import as_purchases
from tillstream.operators.quality import validate
from tillstream.operators.ranking import first_per_group
from tillstream.schema import ARRIVAL_ORDER
from tillstream.sources.files import Folder
from tillstream.sources.outputs import SnapshotTable
from tillstream.streaming.job import (
    ROCKSDB_STATE_CONF,
    PerBatchJob,
    cached,
    drain_batch,
)

_COUNTED_EVENT_SCHEMA = (
    f"event_id string, event_date date, amount {MONEY_TYPE}, batch_id bigint"
)


@dataclass
class ValidatedStatsJob(PerBatchJob):
    """Maintain daily totals of valid events, counting only the earliest record per event id.

    The state store holds the earliest record per id, so the cost of a batch depends on its own size
    and not on the length of the history. Counted records are also written to ``counted``,
    partitioned by the micro-batch that first saw their id. When a record with an earlier arrival
    supersedes a counted one, only that partition is scanned for the record to retract.
    """

    limits: ValidationLimits = ValidationLimits(timestamp_layout=ISO_TIMESTAMP_PATTERN)
    zone: str = "UTC"

    output_mode = "update"
    spark_options = ROCKSDB_STATE_CONF

    @classmethod
    def open_table(cls, output: Folder) -> SnapshotTable:
        return SnapshotTable(
            output / "daily",
            f"event_date date, daily_total {MONEY_TYPE}, transaction_count bigint, "
            "duplicate_count bigint",
        )

    def transform(self, records: DataFrame) -> DataFrame:
        """Emit one row per event id in the batch, plus one row with a null id per affected date."""
        valid_df = validate(records, self.limits).where(F.col("violations") == "")
        # In a streaming query, current_timestamp() is fixed per micro-batch, so it identifies the batch.
        batch_timestamp_ms = F.unix_millis(F.current_timestamp())
        purchases_df = as_purchases(valid_df, self.zone).withColumn(
            "batch", batch_timestamp_ms
        )
        grouped_purchases = purchases_df.groupingSets(
            [["event_id"], ["event_date"]], "event_id", "event_date"
        )
        state_df = grouped_purchases.agg(
            F.count("*").alias("valid_count"),
            F.min(F.struct(*ARRIVAL_ORDER, "event_date", "amount", "batch")).alias(
                "first"
            ),
            F.min("batch").alias("first_seen"),
            F.max("batch").alias("last_seen"),
        )
        return state_df.withColumns(
            {
                "counts_now": F.col("first.batch") == batch_timestamp_ms,
                "replaces": F.col("first_seen") != F.col("last_seen"),
            }
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.partition(batch_id).exists():
            drain_batch(batch_df)
            return
        amount = F.col("first.amount").cast(MONEY_TYPE).alias("amount")
        with cached(batch_df) as updates_df:
            counted_df = updates_df.where(
                F.isnotnull("event_id") & F.col("counts_now")
            ).select("event_id", "first.event_date", amount, "replaces", "first_seen")
            # A retried batch appends duplicate rows, which is safe because lookups deduplicate them.
            history_df = counted_df.drop("replaces").withColumn(
                "batch_id", F.lit(batch_id).cast("long")
            )
            history_df.write.parquet(
                (self.output / "counted").path, "append", ["first_seen"]
            )
            valid_counts_df = updates_df.where(F.isnull("event_id")).select(
                "event_date", "valid_count"
            )
            self.table.write(
                batch_id, self._totals_after(batch_id, counted_df, valid_counts_df)
            )

    def _totals_after(
        self, batch_id: int, counted_df: DataFrame, valid_counts_df: DataFrame
    ) -> DataFrame:
        previous_totals_df = self.table.latest(before=batch_id).select(
            "event_date",
            F.col("daily_total").alias("amount"),
            F.col("transaction_count").alias("events"),
            (F.col("transaction_count") + F.col("duplicate_count")).alias(
                "valid_count"
            ),
        )
        combined_df = previous_totals_df.unionByName(
            self._bookings(batch_id, counted_df), allowMissingColumns=True
        )
        combined_df = combined_df.unionByName(valid_counts_df, allowMissingColumns=True)
        return combined_df.groupBy("event_date").agg(
            money.total_or_zero("amount").alias("daily_total"),
            sum_or_zero("events").alias("transaction_count"),
            (F.max("valid_count") - sum_or_zero("events")).alias("duplicate_count"),
        )

    def _bookings(self, batch_id: int, counted_df: DataFrame) -> DataFrame:
        """Return additions for newly counted records and retractions for the ones they supersede."""
        additions_df = counted_df.select(
            "event_date", "amount", F.lit(1).alias("events")
        )
        replacements_df = counted_df.where("replaces")
        partition_values = [
            row.first_seen
            for row in replacements_df.select("first_seen").distinct().collect()
        ]
        if not partition_values:
            return additions_df
        partition_paths = [
            f"{self.output.path}/counted/first_seen={first_seen}"
            for first_seen in partition_values
        ]
        history_df = self.spark.read.schema(_COUNTED_EVENT_SCHEMA).parquet(
            *partition_paths
        )
        prior_versions_df = history_df.where(F.col("batch_id") < batch_id).join(
            replacements_df, "event_id", "semi"
        )
        superseded_df = first_per_group(
            prior_versions_df, ["event_id"], [F.desc("batch_id")]
        )
        return additions_df.union(
            superseded_df.select("event_date", money.negate("amount"), F.lit(-1))
        )
