"""Queries that run a streaming job over the retained topic records and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.money import cast_money_columns_to_double
from tillstream.functions.times import to_local_date
from tillstream.operators.codec import decode_events
from tillstream.operators.delivery import resume_offsets
from tillstream.operators.repair import repair
from tillstream.plans import sql
from tillstream.plans.quality import TYPE_CHECK_SQL
from tillstream.plans.sql import DAILY_AGGREGATES, DECODED_CTE
from tillstream.schema import POSITION_COLUMNS
from tillstream.sources.files import Folder, materialize
from tillstream.sources.tables import read_table, stream_table, table_path
from tillstream.sources.topics import FolderTopic
from tillstream.streaming.customers import CustomerTotalsJob, SessionsJob
from tillstream.streaming.delivery import DeliveryMatchJob, ReadPositionsJob
from tillstream.streaming.ledger import RunningTotalJob
from tillstream.streaming.quality import DeduplicationJob, PriceAlertJob, ValidationJob
from tillstream.streaming.replay import replay
from tillstream.streaming.sales import (
    ClosedWindowsJob,
    DailyStatsJob,
    LeaderboardJob,
    SlidingTotalsJob,
)
from tillstream.streaming.validated_stats import ValidatedStatsJob

_VALIDATED = f"""{DECODED_CTE},
mistyped AS (SELECT DISTINCT partition_id, record_offset, 'type' AS rule FROM ({TYPE_CHECK_SQL})),
validated AS (
    SELECT *, concat_ws(',', CASE WHEN {sql.IS_MISSING_REQUIRED_FIELD} THEN 'required' END, rule,
                        CASE WHEN {sql.IS_MISPRICED} THEN 'amount' END,
                        CASE WHEN {sql.IS_OUT_OF_RANGE} THEN 'range' END,
                        CASE WHEN timestamp IS NOT NULL
                              AND (event_timestamp IS NULL OR NOT {sql.HAS_FULL_TIMESTAMP})
                             THEN 'timestamp' END) AS violations
    FROM decoded LEFT JOIN mistyped USING (partition_id, record_offset)
)"""

_CLOSED_MINUTES = """
SELECT date_trunc('minute', event_timestamp) AS window_start,
       window_start + INTERVAL 1 MINUTE AS window_end, sum(amount)::DOUBLE AS window_total,
       count(event_id) AS window_count
FROM kept GROUP BY window_start
HAVING window_end <= (SELECT max(event_timestamp) FROM decoded) - INTERVAL 10 MINUTE"""


def _stream_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "topic_records")


def topic_source(
    spark: SparkSession, data_dir: str, consumer_group: str = "audit"
) -> DataFrame:
    """Resume from a consumer group's commits and count delivered records and lost offsets."""
    topic = FolderTopic(Folder(spark, table_path(data_dir, "topic_records")))
    commits_df = read_table(spark, data_dir, "consumer_offsets")
    start_offsets_df = materialize(
        resume_offsets(commits_df, topic.records(), consumer_group)
    )
    job = ReadPositionsJob.temporary(spark)
    job.run(topic.subscribe(start_offsets_df, job.checkpoint))
    return job.losses(start_offsets_df)


TOPIC_SOURCE_SQL = """
WITH saved AS (
    SELECT partition_id,
           first(next_offset ORDER BY committed_at DESC, next_offset DESC) AS resume_at
    FROM consumer_offsets WHERE consumer_group = 'audit' GROUP BY partition_id
),
offered AS (
    SELECT *,
           coalesce(resume_at, min(record_offset) OVER (PARTITION BY partition_id)) AS start_offset,
           CASE WHEN record_offset >= start_offset THEN record_offset END AS delivered
    FROM topic_records LEFT JOIN saved USING (partition_id)
)
SELECT partition_id, start_offset, count(delivered) AS record_count, min(delivered) AS first_offset,
       max(delivered) AS last_offset,
       coalesce(sum(octet_length(value)) FILTER (delivered IS NOT NULL), 0)::BIGINT AS value_bytes,
       coalesce(last_offset - start_offset + 1 - record_count, 0) AS lost_offsets
FROM offered GROUP BY partition_id, start_offset
"""


def streaming_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative day-to-date statistics, updated incrementally from the topic."""
    return cast_money_columns_to_double(
        DailyStatsJob.temporary(spark)
        .run(_stream_topic(spark, data_dir))
        .drop("timestamp")
    )


STREAMING_DAILY_STATS_SQL = f"""
WITH {DECODED_CTE}
SELECT event_date, {DAILY_AGGREGATES} FROM decoded GROUP BY event_date
"""


def streaming_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running total ledger, using one micro-batch per arrival date."""
    ledger_df = replay(
        read_table(spark, data_dir, "topic_records"), RunningTotalJob.temporary(spark)
    )
    arrival_date = to_local_date("first_arrival").alias("arrival_date")
    return cast_money_columns_to_double(
        ledger_df.select(arrival_date, "record_count", "batch_total", "running_total")
    )


STREAMING_RUNNING_TOTAL_SQL = f"""
WITH {DECODED_CTE}
SELECT arrived_at::DATE AS arrival_date, count(*) AS record_count,
       coalesce(sum(amount), 0)::DOUBLE AS batch_total,
       coalesce(sum(sum(amount)) OVER (ORDER BY arrival_date), 0)::DOUBLE AS running_total
FROM decoded GROUP BY arrival_date
"""


def streaming_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog's totals for one-minute windows closed by the 10-minute watermark."""
    closed_windows_df = ClosedWindowsJob.temporary(spark).run(
        _stream_topic(spark, data_dir)
    )
    return cast_money_columns_to_double(closed_windows_df.drop("timestamp"))


STREAMING_WINDOW_TOTALS_SQL = (
    f"WITH {DECODED_CTE}, kept AS (SELECT * FROM decoded) {_CLOSED_MINUTES}"
)


def watermark_late_data(
    spark: SparkSession,
    data_dir: str,
    length: str = "1 minute",
    lateness: str = "10 minutes",
) -> DataFrame:
    """Return window totals using one micro-batch per arrival date, which drops very late events."""
    job = ClosedWindowsJob.temporary(spark, length=length, lateness=lateness)
    closed_windows_df = replay(
        read_table(spark, data_dir, "topic_records"), job, flush=True
    )
    return cast_money_columns_to_double(closed_windows_df.drop("timestamp"))


# Spark filters late events using the watermark that closed windows in the previous batch.
WATERMARK_LATE_DATA_SQL = f"""
WITH {DECODED_CTE},
batches AS (
    SELECT arrived_at::DATE AS day,
           max(max(event_timestamp)) OVER (ORDER BY day
               ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) - INTERVAL 10 MINUTE AS watermark
    FROM decoded GROUP BY day
),
kept AS (
    SELECT * FROM decoded JOIN batches ON day = arrived_at::DATE
    WHERE watermark IS NULL OR date_trunc('minute', event_timestamp) + INTERVAL 1 MINUTE > watermark
)
{_CLOSED_MINUTES}
"""


def streaming_sliding_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per category over one-hour windows that slide every 10 minutes."""
    return cast_money_columns_to_double(
        SlidingTotalsJob.temporary(spark).run(_stream_topic(spark, data_dir))
    )


STREAMING_SLIDING_TOTALS_SQL = f"""
WITH {DECODED_CTE},
overlapping AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, event_timestamp)
              - to_minutes(unnest([0, 10, 20, 30, 40, 50])) AS window_start
    FROM decoded WHERE event_timestamp IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, product_category,
       sum(amount)::DOUBLE AS window_total, count(event_id) AS window_count
FROM overlapping GROUP BY window_start, product_category
"""


def streaming_category_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live leaderboard of each day's top 20 categories by revenue."""
    return cast_money_columns_to_double(
        LeaderboardJob.temporary(spark).run(_stream_topic(spark, data_dir))
    )


STREAMING_CATEGORY_RANKING_SQL = f"""
WITH {DECODED_CTE}
SELECT event_date,
       row_number() OVER (PARTITION BY event_date ORDER BY sum(amount) DESC NULLS LAST,
                          product_category NULLS LAST)::INTEGER AS category_rank,
       product_category, sum(amount)::DOUBLE AS category_total, count(event_id) AS transaction_count
FROM decoded GROUP BY event_date, product_category QUALIFY category_rank <= 20
"""


def streaming_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend, purchase count and latest segment per customer, upserted as events arrive."""
    return cast_money_columns_to_double(
        CustomerTotalsJob.temporary(spark).run(_stream_topic(spark, data_dir))
    )


STREAMING_CUSTOMER_TOTALS_SQL = f"""
WITH {DECODED_CTE}
SELECT customer_id, count(*) AS purchase_count, coalesce(sum(amount), 0)::DOUBLE AS total_spent,
       min(event_timestamp) AS first_purchase, max(event_timestamp) AS last_purchase,
       last(customer_segment ORDER BY event_timestamp, partition_id, record_offset)
           FILTER (customer_segment IS NOT NULL) AS latest_segment
FROM decoded WHERE customer_id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY customer_id
"""


def streaming_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed customer sessions, using a 30-minute inactivity gap."""
    return cast_money_columns_to_double(
        SessionsJob.temporary(spark).run(_stream_topic(spark, data_dir))
    )


STREAMING_CUSTOMER_SESSIONS_SQL = f"""
WITH {DECODED_CTE},
paced AS (
    SELECT *, event_timestamp - lag(event_timestamp) OVER (PARTITION BY customer_id
              ORDER BY event_timestamp) > INTERVAL 30 MINUTE AS after_pause
    FROM decoded WHERE customer_id IS NOT NULL AND event_timestamp IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_id
                                                  ORDER BY event_timestamp) AS visit
    FROM paced
)
SELECT customer_id, min(event_timestamp) AS session_start,
       max(event_timestamp) + INTERVAL 30 MINUTE AS session_end, count(*) AS event_count,
       coalesce(sum(amount), 0)::DOUBLE AS session_total
FROM numbered GROUP BY customer_id, visit
HAVING session_end <= (SELECT max(event_timestamp) FROM paced) - INTERVAL 10 MINUTE
"""


def validate_and_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each record and return its violations and destination (valid or quarantine)."""
    routed_df = ValidationJob.temporary(spark).run(_stream_topic(spark, data_dir))
    return routed_df.select(*POSITION_COLUMNS, "event_id", "violations", "destination")


VALIDATE_AND_QUARANTINE_SQL = f"""
WITH {_VALIDATED}
SELECT partition_id, record_offset, event_id, violations,
       CASE WHEN violations = '' THEN 'valid' ELSE 'quarantine' END AS destination
FROM validated
"""


def repair_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair quarantined records and return each record's remaining violations."""
    job = ValidationJob.temporary(spark)
    job.run(_stream_topic(spark, data_dir))
    event_fields = ["event_id", "total_amount"]
    repaired_df = decode_events(repair(job.quarantine()), event_fields)
    return repaired_df.select(
        *POSITION_COLUMNS, *event_fields, "quarantined_for", "violations", "repairs"
    )


def validated_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals of valid events, deduplicated by event ID."""
    return cast_money_columns_to_double(
        ValidatedStatsJob.temporary(spark).run(_stream_topic(spark, data_dir))
    )


VALIDATED_DAILY_STATS_SQL = f"""
WITH {_VALIDATED},
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY event_id
                                 ORDER BY arrived_at, partition_id, record_offset) = 1 AS counts
    FROM validated
    WHERE violations IN ('', 'timestamp') AND event_timestamp IS NOT NULL
      AND {sql.HAS_ISO_TIMESTAMP}
)
SELECT event_date, coalesce(sum(amount) FILTER (counts), 0)::DOUBLE AS daily_total,
       count(*) FILTER (counts) AS transaction_count,
       count(*) FILTER (NOT counts) AS duplicate_count
FROM ordered GROUP BY event_date
"""


def streaming_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered records by event ID, keeping all records that have no ID."""
    deduplicated_df = DeduplicationJob.temporary(spark).run(
        _stream_topic(spark, data_dir)
    )
    return deduplicated_df.select(
        "event_id", *POSITION_COLUMNS, "customer_id", "total_amount"
    )


def streaming_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for events priced outside their category's band or in an unknown category."""
    job = PriceAlertJob.temporary(
        spark, price_bands=read_table(spark, data_dir, "price_bands")
    )
    return job.run(_stream_topic(spark, data_dir))


STREAMING_PRICE_ALERTS_SQL = f"""
WITH {DECODED_CTE}
SELECT partition_id, record_offset, event_id, product_category, unit_price,
       CASE WHEN min_price IS NULL THEN 'unknown_category'
            WHEN unit_price < min_price THEN 'too_low'
            WHEN unit_price > max_price THEN 'too_high' END AS alert,
       CASE alert WHEN 'too_low' THEN min_price WHEN 'too_high' THEN max_price END AS band_limit
FROM decoded LEFT JOIN price_bands USING (product_category)
WHERE product_category IS NOT NULL AND isfinite(unit_price) AND alert IS NOT NULL
"""


def streaming_delivery_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries confirmed by joining producer acknowledgements to topic records."""
    job = DeliveryMatchJob.temporary(
        spark, backlog=read_table(spark, data_dir, "publish_log")
    )
    return job.run(
        _stream_topic(spark, data_dir), stream_table(spark, data_dir, "publish_log")
    )


STREAMING_DELIVERY_MATCH_SQL = """
SELECT partition_id, record_offset, producer_id, event_id,
       make_timestamp(epoch_us(topic.arrived_at)) AS arrived_at,
       epoch_us(logged_at) - epoch_us(topic.arrived_at) AS ack_delay_us
FROM publish_log JOIN topic_records topic USING (partition_id, record_offset)
WHERE log_level = 'info' AND abs(ack_delay_us) <= 10000000
"""
