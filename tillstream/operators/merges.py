"""Idempotent merges of new events into stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions import money
from tillstream.operators.codec import decode_events
from tillstream.operators.joins import salted_join, compute_salt
from tillstream.operators.sales import daily_partial_aggregates, finalize_daily_stats
from tillstream.schema import (
    ARRIVAL_ORDER,
    EVENT_FIELDS,
    POSITION_COLUMNS,
    STORED_EVENT_SCHEMA,
)
from tillstream.sources.files import Folder, materialize
from tillstream.sources.outputs import BatchTable


def backfill(events_table: Folder, records: DataFrame) -> DataFrame:
    """Append the topic events missing from the events table as a single new batch.

    Returns each record's ``merge_action``: ``inserted`` for the first record of a new id,
    ``repeat`` for its duplicates, ``already_stored``, or ``no_id`` if there is no id to match on.
    If a run fails while committing its files, the next run appends only the events that are still
    missing.
    """
    existing = events_table.spark.read.schema(STORED_EVENT_SCHEMA).parquet(
        events_table.path
    )
    next_batch_id = existing.agg(F.coalesce(F.max("batch_id") + 1, F.lit(0))).scalar()
    is_insert = F.col("merge_action") == "inserted"

    # Materialize the actions before appending; recomputing them afterwards would change the result.
    merge_actions = materialize(
        classify_merge_actions(existing, records).select(
            *POSITION_COLUMNS,
            "event_id",
            "merge_action",
            F.when(is_insert, next_batch_id).alias("batch_id"),
            F.when(is_insert, F.struct(*EVENT_FIELDS)).alias("event"),
        )
    )
    merge_actions.where(is_insert).select("batch_id", "event.*").write.parquet(
        events_table.path, "append"
    )
    return merge_actions.drop("event")


def classify_merge_actions(existing: DataFrame, records: DataFrame) -> DataFrame:
    """Decode records and label each with the ``merge_action`` that :func:`backfill` would take."""
    salted = records.withColumn("lane", compute_salt(*POSITION_COLUMNS))
    incoming = decode_events(salted, ["event_id"]).where(F.isnotnull("event_id"))
    incoming_ids = incoming.groupBy("event_id").agg(
        F.min(F.struct(*ARRIVAL_ORDER)).alias("first"),
        F.collect_set("lane").alias("lanes"),
    )
    new_ids = incoming_ids.join(
        existing.select("event_id").distinct(), "event_id", "left_anti"
    )

    action = (
        F.when(F.isnull("event_id"), "no_id")
        .when(F.isnull("first"), "already_stored")
        .when(F.col("first") == F.struct(*ARRIVAL_ORDER), "inserted")
        .otherwise("repeat")
    )
    joined = salted_join(decode_events(salted), new_ids, ["event_id"], "left")
    return joined.select(*POSITION_COLUMNS, *EVENT_FIELDS, action.alias("merge_action"))


class DailyStatsTable:
    """A versioned table of daily statistics, upserted from numbered batches of purchases.

    Merges are incremental: they read the new purchases and the table, never earlier purchases. Each
    writes a new version, a few rows per year, which also marks the batch as applied.
    """

    def __init__(self, folder: Folder):
        self._versions = BatchTable(
            folder,
            f"event_date date, daily_total {money.MONEY_TYPE}, transaction_count bigint, "
            "amount_count bigint, max_transaction_amount double, "
            "min_transaction_amount double, merge_action string",
        )

    def merge(self, batch_id: int, purchases: DataFrame) -> None:
        """Upsert a batch, skipping it if already applied. New batch ids must be increasing."""
        applied_ids = self._versions.batch_ids()
        if batch_id in applied_ids:
            return
        if applied_ids and batch_id < applied_ids[-1]:
            raise ValueError(
                f"Delivery {batch_id} comes after delivery {applied_ids[-1]} was applied"
            )
        existing = self._versions.latest().withColumn("merge_action", F.lit("kept"))
        incoming = daily_partial_aggregates(purchases).withColumn(
            "merge_action", F.lit("inserted")
        )
        is_matched = F.count("*") > 1
        merged = (
            existing.unionByName(incoming)
            .groupBy("event_date")
            .agg(
                money.total("daily_total").alias("daily_total"),
                F.sum("transaction_count").alias("transaction_count"),
                F.sum("amount_count").alias("amount_count"),
                F.max("max_transaction_amount").alias("max_transaction_amount"),
                F.min("min_transaction_amount").alias("min_transaction_amount"),
                F.when(is_matched, "updated")
                .otherwise(F.min("merge_action"))
                .alias("merge_action"),
            )
        )
        self._versions.write(batch_id, merged)

    def read(self) -> DataFrame:
        """Return each date's statistics and its ``merge_action`` from the latest merge."""
        return finalize_daily_stats(self._versions.latest(), "merge_action")
