"""Queries about the health of the topic, its producers and its consumers."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.money import cast_money_columns_to_double
from tillstream.operators import delivery, lateness
from tillstream.plans.inputs import read_dated_purchases
from tillstream.plans.sql import DECODED_CTE, STORED_CTE
from tillstream.sources.tables import read_table


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the publish log with the topic to find lost, unacknowledged or mismatched rows."""
    return delivery.reconcile(
        read_table(spark, data_dir, "publish_log"),
        read_table(spark, data_dir, "topic_records"),
    )


DELIVERY_RECONCILIATION_SQL = f"""
WITH {DECODED_CTE},
acknowledged AS (
    SELECT partition_id, record_offset, min(event_id) AS logged_event_id, count(*) AS lines
    FROM publish_log
    WHERE log_level = 'info' AND partition_id IS NOT NULL AND record_offset IS NOT NULL GROUP BY ALL
)
SELECT partition_id, record_offset,
       CASE WHEN arrived_at IS NULL THEN 'lost' WHEN lines IS NULL THEN 'unacknowledged'
            WHEN logged_event_id IS DISTINCT FROM event_id THEN 'mismatch' END AS status,
       logged_event_id, event_id AS stored_event_id
FROM acknowledged FULL JOIN decoded USING (partition_id, record_offset) WHERE status IS NOT NULL
"""


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing offsets, which consumers skip silently."""
    return delivery.offset_gaps(read_table(spark, data_dir, "topic_records"))


OFFSET_GAPS_SQL = f"""
WITH {DECODED_CTE}
SELECT partition_id, record_offset + 1 AS gap_start, lead(record_offset) OVER onward - 1 AS gap_end,
       gap_end - record_offset AS missing_count, arrived_at AS arrived_before,
       lead(arrived_at) OVER onward AS arrived_after
FROM payloads WINDOW onward AS (PARTITION BY partition_id ORDER BY record_offset)
QUALIFY missing_count > 0
"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag for each consumer group and partition."""
    commits = read_table(spark, data_dir, "consumer_offsets")
    return delivery.consumer_lag(commits, read_table(spark, data_dir, "topic_records"))


CONSUMER_LAG_SQL = f"""
WITH {DECODED_CTE},
latest AS (
    SELECT consumer_group, partition_id, next_offset AS committed_offset FROM consumer_offsets
    QUALIFY row_number() OVER (PARTITION BY consumer_group, partition_id
                               ORDER BY committed_at DESC, next_offset DESC) = 1
),
offered AS (
    SELECT *, unnest((SELECT list(DISTINCT consumer_group) FROM latest)) AS consumer_group
    FROM payloads
)
SELECT consumer_group, partition_id, committed_offset, max(record_offset) + 1 AS end_offset,
       count(*) FILTER (committed_offset IS NULL OR record_offset >= committed_offset)
           AS lag_records,
       min(arrived_at) FILTER (committed_offset IS NULL OR record_offset >= committed_offset)
           AS oldest_waiting
FROM offered LEFT JOIN latest USING (consumer_group, partition_id) GROUP BY ALL
"""


def consumer_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits that rewound a consumer group's offset in a partition, causing redelivery."""
    return delivery.consumer_rewinds(read_table(spark, data_dir, "consumer_offsets"))


CONSUMER_REWINDS_SQL = """
WITH positions AS (
    SELECT consumer_group, partition_id, make_timestamp(epoch_us(committed_at)) AS committed_at,
           max(next_offset) AS to_offset
    FROM consumer_offsets GROUP BY ALL
)
SELECT consumer_group, partition_id, committed_at,
       lag(to_offset) OVER (PARTITION BY consumer_group, partition_id ORDER BY committed_at)
           AS from_offset,
       to_offset, from_offset - to_offset AS rewound_offsets
FROM positions QUALIFY rewound_offsets > 0
"""


def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partition skew and whether each customer key maps to a single partition."""
    return delivery.partition_balance(read_table(spark, data_dir, "topic_records"))


PARTITION_BALANCE_SQL = f"""
WITH {DECODED_CTE},
keyed AS (
    SELECT *, count(key) OVER (PARTITION BY key, partition_id) AS key_records,
           count(DISTINCT partition_id) OVER (PARTITION BY key) AS homes
    FROM decoded
)
SELECT partition_id, count(*) AS record_count, count(*) / sum(count(*)) OVER () AS record_share,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes,
       count(*) - count(key) AS null_key_count, count(DISTINCT key) AS distinct_keys,
       max(key_records) AS top_key_count, count(DISTINCT key) FILTER (homes > 1) AS split_keys,
       count(*) FILTER (key IS DISTINCT FROM encode(nullif(customer_id, ''))) AS miskeyed_count
FROM keyed GROUP BY partition_id
"""


def publish_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive send failures for each producer, with their recovery times."""
    return delivery.publish_outages(read_table(spark, data_dir, "publish_log"))


PUBLISH_OUTAGES_SQL = """
WITH lines AS (
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(logged_at)) AS logged_at)
    FROM publish_log WHERE log_level IN ('info', 'error')
),
runs AS (
    SELECT *, count(*) FILTER (log_level = 'info') OVER (
        PARTITION BY producer_id ORDER BY logged_at, log_level
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run
    FROM lines
),
weighed AS (
    SELECT *, count(error_text) OVER (PARTITION BY producer_id, run, log_level, error_text) AS alike
    FROM runs
)
SELECT producer_id, min(logged_at) AS started_at,
       max(logged_at) FILTER (log_level = 'error') AS ended_at,
       count(*) FILTER (log_level = 'error') AS failed_count,
       min(logged_at) FILTER (log_level = 'info') AS recovered_at,
       first(error_text ORDER BY alike DESC, error_text) FILTER (log_level = 'error') AS top_error
FROM weighed GROUP BY producer_id, run HAVING failed_count >= 3
"""


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's hourly throughput and ingestion latency."""
    return lateness.ingest_latency(read_table(spark, data_dir, "topic_records"))


INGEST_LATENCY_SQL = f"""
WITH {DECODED_CTE},
arrivals AS (
    SELECT date_trunc('hour', arrived_at) AS hour_start,
           epoch_us(arrived_at) - epoch_us(event_timestamp) AS delay,
           count(*) OVER (PARTITION BY time_bucket(INTERVAL 10 SECOND, arrived_at)) AS together
    FROM decoded
)
SELECT hour_start, count(*) AS record_count, max(together) AS peak_records,
       list(delay ORDER BY delay NULLS LAST)[(count(delay) + 1) // 2] AS median_delay_us,
       list(delay ORDER BY delay NULLS LAST)[(95 * count(delay) + 99) // 100] AS p95_delay_us,
       max(delay) AS max_delay_us, count(*) FILTER (delay > 600000000) AS late_count
FROM arrivals GROUP BY hour_start
"""


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the events and revenue that windowed aggregations would drop per watermark delay."""
    return cast_money_columns_to_double(
        lateness.late_event_audit(read_dated_purchases(spark, data_dir))
    )


LATE_EVENT_AUDIT_SQL = f"""
WITH {STORED_CTE},
marked AS (
    SELECT event_date, amount, date_trunc('minute', event_timestamp) + INTERVAL 1 MINUTE AS closes,
           max(event_timestamp) OVER (
               ORDER BY batch_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
    FROM stored WHERE event_timestamp IS NOT NULL
),
choices AS (SELECT *, unnest([1, 10, 60, 1440]) AS lateness_minutes FROM marked),
judged AS (SELECT *, closes <= high_mark - to_minutes(lateness_minutes) AS late FROM choices)
SELECT event_date, lateness_minutes, count(*) AS event_count, count(*) FILTER (late) AS late_count,
       count(DISTINCT closes) FILTER (late) AS late_windows,
       coalesce(sum(amount) FILTER (late), 0)::DOUBLE AS late_total
FROM judged GROUP BY event_date, lateness_minutes
"""
