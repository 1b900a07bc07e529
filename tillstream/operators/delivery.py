"""Topic health metrics: message loss, consumer lag and partition skew."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.money import coalesce_zero, safe_divide, sum_or_zero
from tillstream.operators.codec import decode_events
from tillstream.operators.cumulative import Running, with_running_aggregates
from tillstream.operators.joins import broadcast_if_small
from tillstream.schema import POSITION_COLUMNS
from tillstream.sources.files import materialize


def filter_acknowledgements(publish_log: DataFrame) -> DataFrame:
    """Return the log entries that acknowledge a write at a topic partition and offset."""
    has_position = F.isnotnull("partition_id") & F.isnotnull("record_offset")
    return publish_log.where((F.col("log_level") == "info") & has_position)


def find_hot_positions(publish_log: DataFrame, lines_per_lane: int) -> DataFrame:
    """Return positions whose acks exceed one salt bucket, with the bucket count in ``lanes``."""
    num_buckets = F.ceil(F.count("*") / lines_per_lane).cast("int").alias("lanes")
    return (
        filter_acknowledgements(publish_log)
        .groupBy(*POSITION_COLUMNS)
        .agg(num_buckets)
        .where(F.col("lanes") > 1)
    )


def reconcile(publish_log: DataFrame, records: DataFrame) -> DataFrame:
    """Return the positions where the producer log and the topic disagree.

    A position is ``lost`` if it was acknowledged but has no record, ``unacknowledged`` if it has a
    record but no acknowledgement, and a ``mismatch`` if the logged and stored event IDs differ.
    """
    logged = filter_acknowledgements(publish_log).groupBy(*POSITION_COLUMNS)
    logged = logged.agg(
        F.min("event_id").alias("logged_event_id"), F.lit(True).alias("logged")
    )
    stored = decode_events(records, ["event_id"]).select(
        *POSITION_COLUMNS,
        F.col("event_id").alias("stored_event_id"),
        F.lit(True).alias("stored")
    )
    status = (
        F.when(F.isnull("stored"), "lost")
        .when(F.isnull("logged"), "unacknowledged")
        .when(~F.equal_null("logged_event_id", "stored_event_id"), "mismatch")
    )
    compared = logged.join(stored, list(POSITION_COLUMNS), "full").select(
        *POSITION_COLUMNS, status.alias("status"), "logged_event_id", "stored_event_id"
    )
    return compared.where(F.isnotnull("status"))


def offset_gaps(records: DataFrame) -> DataFrame:
    """Return the missing offset ranges between consecutive records in each partition."""
    with_previous = with_running_aggregates(
        records.select(*POSITION_COLUMNS, "arrived_at"),
        "record_offset",
        {
            "offset_before": Running.highest("record_offset", before=True),
            "arrived_before": Running.previous("arrived_at"),
        },
        by=["partition_id"],
        block_bits=(16,),
    )
    gaps = with_previous.select(
        "partition_id",
        (F.col("offset_before") + 1).alias("gap_start"),
        (F.col("record_offset") - 1).alias("gap_end"),
        (F.col("record_offset") - F.col("offset_before") - 1).alias("missing_count"),
        "arrived_before",
        F.col("arrived_at").alias("arrived_after"),
    )
    return gaps.where(F.col("missing_count") > 0)


def latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest ``committed_offset`` per group and partition, even if it was a rewind."""
    latest_offset = F.max(F.struct("committed_at", "next_offset"))["next_offset"]
    return commits.groupBy("consumer_group", "partition_id").agg(
        latest_offset.alias("committed_offset")
    )


def resume_offsets(
    commits: DataFrame, records: DataFrame, consumer_group: str
) -> DataFrame:
    """Return a group's ``start_offset`` per partition, using the earliest if it has no commit."""
    committed = latest_commits(commits.where(F.col("consumer_group") == consumer_group))
    earliest_offsets = records.groupBy("partition_id").agg(
        F.min("record_offset").alias("earliest")
    )
    return earliest_offsets.join(committed, "partition_id", "left").select(
        "partition_id", F.coalesce("committed_offset", "earliest").alias("start_offset")
    )


def consumer_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Compute the record lag and oldest pending arrival time per consumer group and partition.

    Committed offsets split each partition into a few ranges. Records are counted per range in one
    pass, and consumer groups are compared with those ranges rather than with every record.
    """
    committed = materialize(latest_commits(commits))
    boundaries = committed.groupBy("partition_id").agg(
        F.collect_set("committed_offset").alias("cuts")
    )
    range_start = F.array_max(
        F.filter("cuts", lambda boundary: boundary <= F.col("record_offset"))
    )
    offset_ranges = (
        records.join(broadcast_if_small(boundaries), "partition_id", "left")
        .groupBy("partition_id", range_start.alias("stretch"))
        .agg(
            F.count("*").alias("records"),
            F.max("record_offset").alias("last_offset"),
            F.min("arrived_at").alias("oldest"),
        )
    )
    with_groups = offset_ranges.withColumn(
        "groups", committed.agg(F.collect_set("consumer_group")).scalar()
    )
    ranges_per_group = with_groups.withColumn("consumer_group", F.explode("groups"))

    join_keys = ["consumer_group", "partition_id"]
    is_pending = F.coalesce(
        F.col("last_offset") >= F.col("committed_offset"), F.lit(True)
    )
    return (
        ranges_per_group.join(committed, join_keys, "left")
        .groupBy(*join_keys, "committed_offset")
        .agg(
            (F.max("last_offset") + 1).alias("end_offset"),
            sum_or_zero(F.when(is_pending, F.col("records"))).alias("lag_records"),
            F.min(F.when(is_pending, F.col("oldest"))).alias("oldest_waiting"),
        )
    )


def consumer_rewinds(commits: DataFrame) -> DataFrame:
    """Return the commits that moved a consumer group's offset backwards, causing redelivery.

    If several commits share a timestamp, the highest offset is used.
    """
    group_keys = ["consumer_group", "partition_id"]
    offset_changes = with_running_aggregates(
        commits.groupBy(*group_keys, "committed_at").agg(
            F.max("next_offset").alias("to_offset")
        ),
        F.unix_micros("committed_at"),
        {"from_offset": Running.previous("to_offset")},
        by=group_keys,
        block_bits=(32,),
    )
    rewound_offsets = (F.col("from_offset") - F.col("to_offset")).alias(
        "rewound_offsets"
    )
    rewinds = offset_changes.select(
        *group_keys, "committed_at", "from_offset", "to_offset", rewound_offsets
    )
    return rewinds.where(F.col("rewound_offsets") > 0)


def partition_balance(records: DataFrame) -> DataFrame:
    """Compute load and key statistics per partition, including split keys and miskeyed records."""
    expected_key = F.nullif(F.col("customer_id"), F.lit("")).cast("binary")
    key_stats = (
        decode_events(records, ["customer_id"])
        .groupBy("key", "partition_id")
        .agg(
            F.count("*").alias("records"),
            F.sum(F.length("value")).alias("bytes"),
            F.count_if(~F.col("key").eqNullSafe(expected_key)).alias("miskeyed"),
        )
    )
    # In both windows, each window partition has at most one row per topic partition.
    key_stats = key_stats.withColumn(
        "homes", F.count("*").over(Window.partitionBy("key"))
    )
    has_key = F.isnotnull("key")
    return key_stats.groupBy("partition_id").agg(
        F.sum("records").alias("record_count"),
        safe_divide(
            F.sum("records"), F.sum(F.sum("records")).over(Window.partitionBy())
        ).alias("record_share"),
        sum_or_zero("bytes").alias("value_bytes"),
        sum_or_zero(F.when(~has_key, F.col("records"))).alias("null_key_count"),
        F.count("key").alias("distinct_keys"),
        coalesce_zero(F.max(F.when(has_key, F.col("records")))).alias("top_key_count"),
        F.count_if(has_key & (F.col("homes") > 1)).alias("split_keys"),
        F.sum("miskeyed").alias("miskeyed_count"),
    )


def publish_outages(publish_log: DataFrame, min_failures: int = 3) -> DataFrame:
    """Return each producer's periods of consecutive errors, with their recovery times.

    Errors belong to the same outage if and only if they share the same next success, so they are
    grouped by that success. Duplicate log entries are counted once.
    """
    log_level = F.col("log_level")
    errors = publish_log.where(log_level == "error").distinct()
    error_counts = errors.groupBy("producer_id", "logged_at", "error_text").count()

    status_by_timestamp = (
        publish_log.where(log_level.isin("info", "error"))
        .groupBy("producer_id", "logged_at")
        .agg(
            F.bool_or(log_level == "info").alias("succeeded"),
            F.bool_or(log_level == "error").alias("failed"),
        )
    )
    recoveries = with_running_aggregates(
        status_by_timestamp,
        -F.unix_micros("logged_at"),
        {
            "recovered_at": Running.lowest(
                F.when(F.col("succeeded"), F.col("logged_at"))
            )
        },
        by=["producer_id"],
        block_bits=(24,),
    ).where("failed")

    outage_errors = (
        error_counts.join(recoveries, ["producer_id", "logged_at"])
        .groupBy("producer_id", "recovered_at", "error_text")
        .agg(
            F.sum("count").alias("count"),
            F.min("logged_at").alias("first"),
            F.max("logged_at").alias("last"),
        )
    )
    frequency_sort_key = F.when(
        F.isnotnull("error_text"), F.struct(-F.col("count"), "error_text")
    )
    outages = outage_errors.groupBy("producer_id", "recovered_at").agg(
        F.min("first").alias("started_at"),
        F.max("last").alias("ended_at"),
        F.sum("count").alias("failed_count"),
        F.min_by("error_text", frequency_sort_key).alias("top_error"),
    )
    return outages.where(F.col("failed_count") >= min_failures).select(
        "producer_id",
        "started_at",
        "ended_at",
        "failed_count",
        "recovered_at",
        "top_error",
    )
