"""Duplicate ID detection and deduplication, kept separate because distinct purchases can share an ID."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.operators.ranking import first_per_group
from tillstream.schema import EVENT_FIELDS


def find_duplicate_ids(events: DataFrame) -> DataFrame:
    """Return duplicated event IDs. A ``variant_count`` of 1 indicates redelivery of one event."""
    events_with_id = events.where(F.isnotnull("event_id"))
    variants = events_with_id.groupBy("event_id", *_fingerprint()).agg(
        F.count("*").alias("copies"),
        F.min("batch_id").alias("first"),
        F.max("batch_id").alias("last"),
    )
    id_stats = variants.groupBy("event_id").agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("variant_count"),
        F.min("first").alias("first_batch_id"),
        F.max("last").alias("last_batch_id"),
    )
    return id_stats.where(F.col("row_count") > 1)


def _fingerprint() -> list[Column]:
    """Return a 128-bit hash of the event's content to avoid shuffling long strings."""
    columns = [*EVENT_FIELDS, "location.country", "location.city"]
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = [*columns, *[F.isnull(column) for column in columns]]
    return [F.xxhash64(F.lit(seed), *hash_inputs) for seed in (1, 2)]


def first_deliveries(events: DataFrame) -> DataFrame:
    """Deduplicate by event ID, preferring the earliest batch. All rows with a null ID are kept."""
    events_with_id = events.where(F.isnotnull("event_id"))
    sort_columns = (
        "batch_id",
        "timestamp",
        "customer_id",
        "product_id",
        "total_amount",
    )
    deduplicated = first_per_group(
        events_with_id, ["event_id"], [F.asc_nulls_last(name) for name in sort_columns]
    )
    return deduplicated.unionByName(events.where(F.isnull("event_id")))
