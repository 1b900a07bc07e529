"""Queries that run a producer, consumer or merge job and return its output."""

import sys
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.money import (
    cast_money_columns_to_double,
    total,
    total_or_zero,
)
from tillstream.operators.batches import batch_totals
from tillstream.operators.codec import decode_events, encode_events
from tillstream.operators.compaction import TARGET_FILE_BYTES, EventArchive
from tillstream.operators.delivery import filter_acknowledgements, partition_balance
from tillstream.operators.events import decode_purchases, with_amount, with_event_time
from tillstream.operators.merges import DailyStatsTable, backfill
from tillstream.operators.report import combine_summaries
from tillstream.plans.inputs import read_purchases
from tillstream.plans.sql import (
    DAILY_AGGREGATES,
    DECODED_CTE,
    PENDING_CTE,
    STORED_CTE,
    footer_sql,
)
from tillstream.schema import POSITION_COLUMNS
from tillstream.sources.files import materialize, work_folder
from tillstream.sources.tables import read_table, stream_table
from tillstream.sources.topics import FolderTopic
from tillstream.streaming.archive import ArchiveJob, BatchArchiveJob
from tillstream.streaming.consumer import ReportJob
from tillstream.streaming.producer import PublishJob
from tillstream.streaming.progress import read_progress, record_progress
from tillstream.streaming.recovery import simulate_restart
from tillstream.streaming.replay import bucket_by_arrival_time, replay
from tillstream.streaming.sales import CategoryTotalsJob


def _publish_pending(spark: SparkSession, data_dir: str) -> FolderTopic:
    topic = FolderTopic(work_folder(spark, "topic"))
    PublishJob.temporary(spark, topic=topic).run(
        stream_table(spark, data_dir, "pending_purchases")
    )
    return topic


def publish_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish pending purchases and return the decoded records from the topic."""
    event_fields = ["event_id", "timestamp", "customer_id", "total_amount"]
    published = decode_events(_publish_pending(spark, data_dir).records(), event_fields)
    return published.select(
        "partition_id", F.col("key").cast("string").alias("record_key"), *event_fields
    )


def producer_send_log(
    spark: SparkSession, data_dir: str, max_value_bytes: int = 1024
) -> DataFrame:
    """Run the producer and return its send log joined to the topic records."""
    topic = FolderTopic(work_folder(spark, "topic"), max_value_bytes=max_value_bytes)
    job = PublishJob.temporary(spark, topic=topic)
    send_log = job.run(stream_table(spark, data_dir, "pending_purchases"))
    topic_records = decode_events(topic.records(), ["event_id"]).select(
        *POSITION_COLUMNS,
        F.col("key").cast("string").alias("record_key"),
        F.col("event_id").alias("stored_event_id"),
    )
    # Failed sends have no partition or offset, so their null keys would skew the join.
    acknowledged = filter_acknowledgements(send_log).join(
        topic_records, list(POSITION_COLUMNS), "left"
    )
    return send_log.where(F.col("log_level") == "error").unionByName(acknowledged, True)


def keyed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish stored events keyed by customer and return the load per partition."""
    topic = FolderTopic(work_folder(spark, "topic"))
    topic.publish(
        encode_events(read_table(spark, data_dir, "purchase_events")), "stored-events"
    )
    return partition_balance(topic.records())


def consume_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consumer on the topic and aggregate the daily summaries from its reports."""
    job = ReportJob.temporary(spark, console=None)
    return cast_money_columns_to_double(
        combine_summaries(job.run(stream_table(spark, data_dir, "topic_records")))
    )


CONSUME_AND_REPORT_SQL = f"""
WITH {DECODED_CTE}
SELECT event_date, sum(amount)::DOUBLE AS daily_total, count(event_id) AS transaction_count,
       coalesce(sum(sum(amount)) OVER (), 0)::DOUBLE AS running_total,
       {footer_sql("coalesce(sum(sum(amount)) OVER (), 0)")} AS footer
FROM decoded GROUP BY event_date
"""


def live_console_report(
    spark: SparkSession, data_dir: str, batches: int = 2, trigger: str = "10 seconds"
) -> DataFrame:
    """Replay records to a consumer starting at the latest offset and print each report.

    Reports are written to stderr and their rows are returned. To consume from a broker
    continuously, use the ``consume`` command, which runs the same job.
    """
    job = ReportJob.temporary(
        spark, trigger=trigger, console=partial(print, file=sys.stderr)
    )
    records = read_table(spark, data_dir, "topic_records")
    reports = replay(
        records, job, bucket_by_arrival_time(records, batches), start="latest"
    )
    return cast_money_columns_to_double(
        reports.select("batch_id", *reports.drop("batch_id", "report_time").columns)
    )


def stream_progress_metrics(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Measure consumer micro-batch durations in a replay to compare with the trigger interval."""
    metrics_dir = work_folder(spark, "progress")
    records = read_table(spark, data_dir, "topic_records")
    job = ReportJob.temporary(spark, console=None)
    with record_progress(job.checkpoint, metrics_dir):
        replay(records, job, bucket_by_arrival_time(records, batches))
    return read_progress(metrics_dir).drop("run_id")


def checkpoint_resume(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Restart the consumer mid-stream to show recovery without data loss or double counting."""
    return cast_money_columns_to_double(
        simulate_restart(read_table(spark, data_dir, "topic_records"), location)
    )


CHECKPOINT_RESUME_SQL = f"""
WITH {DECODED_CTE},
halves AS (
    SELECT *, 2 * epoch_us(arrived_at)
              < epoch_us(min(arrived_at) OVER ()) + epoch_us(max(arrived_at) OVER ()) AS early
    FROM decoded
)
SELECT partition_id, count(*) AS record_count, min(record_offset) AS first_offset,
       max(record_offset) AS last_offset, coalesce(sum(amount), 0)::DOUBLE AS partition_total,
       coalesce(sum(sum(amount) FILTER (early)) OVER (), 0)::DOUBLE AS total_at_stop,
       coalesce(sum(sum(amount)) OVER (), 0)::DOUBLE AS running_total
FROM halves GROUP BY partition_id
"""


def publish_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price and publish pending purchases, then compute daily category totals from the topic."""
    topic = _publish_pending(spark, data_dir)
    job = CategoryTotalsJob.temporary(spark)
    totals = job.run(topic.subscribe("earliest", job.checkpoint))
    grand_total = totals.agg(total_or_zero("category_total")).scalar()
    return cast_money_columns_to_double(totals.withColumn("running_total", grand_total))


PUBLISH_TO_REPORT_SQL = f"""
WITH {PENDING_CTE}
SELECT event_date, product_category, sum(priced)::DOUBLE AS category_total,
       count(event_id) AS transaction_count, count(*) AS record_count,
       coalesce(sum(sum(priced)) OVER (), 0)::DOUBLE AS running_total
FROM pending GROUP BY event_date, product_category
"""


def micro_batch_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive topic events in one micro-batch per arrival date and return per-batch totals."""
    events = replay(
        read_table(spark, data_dir, "topic_records"), BatchArchiveJob.temporary(spark)
    )
    return cast_money_columns_to_double(batch_totals(with_amount(events)))


MICRO_BATCH_SINK_SQL = f"""
WITH {DECODED_CTE}
SELECT row_number() OVER (ORDER BY arrived_at::DATE) - 1 AS batch_id,
       coalesce(sum(amount), 0)::DOUBLE AS batch_total, count(*) AS event_count
FROM decoded GROUP BY arrived_at::DATE
"""


def archive_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic to a table partitioned by event date and summarise its contents."""
    archive = ArchiveJob.temporary(spark).run(
        stream_table(spark, data_dir, "topic_records")
    )
    grouped = with_amount(archive).groupBy("event_date", "partition_id")
    return cast_money_columns_to_double(
        grouped.agg(
            F.count("*").alias("record_count"),
            F.min("record_offset").alias("first_offset"),
            F.max("record_offset").alias("last_offset"),
            total("amount").alias("amount_total"),
        )
    )


ARCHIVE_TOPIC_SQL = f"""
WITH {DECODED_CTE}
SELECT event_date, partition_id, count(*) AS record_count, min(record_offset) AS first_offset,
       max(record_offset) AS last_offset, sum(amount)::DOUBLE AS amount_total
FROM decoded GROUP BY event_date, partition_id
"""


def compact_archive(
    spark: SparkSession,
    data_dir: str,
    deliveries: int = 4,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Append stored events to a date-partitioned archive in batches, then compact small files."""
    events = with_event_time(read_table(spark, data_dir, "purchase_events"))
    archive = EventArchive(work_folder(spark, "archive"), events.schema)
    for delivery_id in range(deliveries):
        archive.append(
            delivery_id,
            events.where(F.pmod("batch_id", F.lit(deliveries)) == delivery_id),
        )
    stats_before = materialize(
        archive.file_counts().toDF("event_date", "files_before", "bytes_before")
    )
    archive.compact(target_bytes)
    stats_after = archive.file_counts().select(
        "event_date", F.col("files").alias("files_after")
    )

    by_date = with_amount(archive.read()).groupBy("event_date")
    summary = by_date.agg(
        F.count("*").alias("row_count"),
        F.count("event_id").alias("transaction_count"),
        F.count_distinct("batch_id").alias("batch_count"),
        total("amount").alias("amount_total"),
    )
    for stats in (stats_before, stats_after):
        file_stats = stats.withColumnRenamed("event_date", "date")
        summary = summary.join(file_stats, F.equal_null("event_date", "date")).drop(
            "date"
        )
    return cast_money_columns_to_double(summary)


def archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missed events into a copy of the events table and return the merge actions."""
    working_copy = work_folder(spark, "backfill") / "purchase_events"
    working_copy.write_once(read_table(spark, data_dir, "purchase_events"))
    return backfill(working_copy, read_table(spark, data_dir, "topic_records"))


ARCHIVE_BACKFILL_SQL = f"""
WITH {DECODED_CTE},
actions AS (
    SELECT partition_id, record_offset, event_id,
           CASE WHEN event_id IS NULL THEN 'no_id'
                WHEN event_id IN (SELECT event_id FROM purchase_events) THEN 'already_stored'
                WHEN row_number() OVER (PARTITION BY event_id
                                        ORDER BY arrived_at, partition_id, record_offset) = 1
                THEN 'inserted' ELSE 'repeat' END AS merge_action
    FROM decoded
)
SELECT *, CASE WHEN merge_action = 'inserted'
               THEN (SELECT coalesce(max(batch_id) + 1, 0) FROM purchase_events) END AS batch_id
FROM actions
"""


def daily_stats_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily statistics table from stored events, then merge in the topic events."""
    table = DailyStatsTable(work_folder(spark, "daily-stats"))
    table.merge(0, read_purchases(spark, data_dir))
    table.merge(1, decode_purchases(read_table(spark, data_dir, "topic_records")))
    return cast_money_columns_to_double(table.read())


DAILY_STATS_MERGE_SQL = f"""
WITH {STORED_CTE}, {DECODED_CTE}
SELECT event_date, {DAILY_AGGREGATES},
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
            ELSE 'kept' END AS merge_action
FROM (SELECT event_date, event_id, amount, false AS is_new FROM stored
      UNION ALL SELECT event_date, event_id, amount, true FROM decoded)
GROUP BY event_date
"""
