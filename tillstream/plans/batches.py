"""Queries about the micro-batches in which the stored events were delivered."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.money import cast_money_columns_to_double
from tillstream.operators import batches, report
from tillstream.operators.events import decode_purchases, with_report_time
from tillstream.plans.inputs import REPORT_TIME, read_purchases
from tillstream.plans.sql import DECODED_CTE, STORED_CTE, footer_sql
from tillstream.sources.files import write_table
from tillstream.sources.tables import read_table

_TOTALS = f"""{STORED_CTE},
totals AS (
    SELECT batch_id, coalesce(sum(amount), 0) AS total, count(*) AS event_count,
           sum(total) OVER (ORDER BY batch_id) AS running
    FROM stored GROUP BY batch_id
)"""

_CATEGORIES = """
categories AS (
    SELECT batch_id, product_category, sum(amount) AS total, total::DOUBLE AS category_total,
           count(event_id) AS transaction_count,
           row_number() OVER (PARTITION BY batch_id ORDER BY total DESC NULLS LAST,
                              product_category NULLS LAST)::INTEGER AS category_rank
    FROM stored GROUP BY batch_id, product_category
)"""


def _rounded_ratio_sql(dividend: str, divisor: str, places: int) -> str:
    numerator, denominator = (
        f"abs(({expr}) * 100)::HUGEINT" for expr in (dividend, divisor)
    )
    scaled_ratio = f"({numerator} * {2 * 10**places} + {denominator}) // nullif(2 * {denominator}, 0)"
    return f"(sign({dividend}) * sign({divisor}) * ({scaled_ratio}))::DOUBLE / {10**places}"


def _load_category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return batches.category_breakdown(read_purchases(spark, data_dir))


def batch_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total amount and event count for each batch."""
    return cast_money_columns_to_double(
        batches.batch_totals(read_purchases(spark, data_dir))
    )


BATCH_TOTALS_SQL = f"""
WITH {_TOTALS}
SELECT batch_id, total::DOUBLE AS batch_total, event_count FROM totals
"""


def running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running total after each batch. The total never resets."""
    return cast_money_columns_to_double(
        batches.running_total(read_purchases(spark, data_dir))
    )


RUNNING_TOTAL_SQL = f"""
WITH {_TOTALS}
SELECT batch_id, total::DOUBLE AS batch_total, running::DOUBLE AS running_total FROM totals
"""


def report_stamp(
    spark: SparkSession, data_dir: str, report_time: datetime | None = REPORT_TIME
) -> DataFrame:
    """Return running totals with a report timestamp to distinguish stored snapshots."""
    return with_report_time(running_total(spark, data_dir), report_time)


REPORT_STAMP_SQL = (
    f"SELECT TIMESTAMP '2026-04-06' AS timestamp, * FROM ({RUNNING_TOTAL_SQL})"
)


def skip_empty_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each range of empty batches, which produced no report, with its running total."""
    return cast_money_columns_to_double(
        batches.find_empty_batch_ranges(read_purchases(spark, data_dir))
    )


SKIP_EMPTY_BATCHES_SQL = f"""
WITH {_TOTALS}
SELECT batch_id + 1 AS first_batch_id, lead(batch_id) OVER (ORDER BY batch_id) - 1 AS last_batch_id,
       last_batch_id - batch_id AS skipped_batches, running::DOUBLE AS running_total
FROM totals QUALIFY skipped_batches > 0
"""


def batch_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's average event amount and event count change from the previous batch."""
    return cast_money_columns_to_double(
        batches.batch_trend(read_purchases(spark, data_dir))
    )


BATCH_TREND_SQL = f"""
WITH {_TOTALS}
SELECT batch_id, event_count, total::DOUBLE AS batch_total,
       {_rounded_ratio_sql("total", "event_count", 2)} AS avg_amount,
       event_count - lag(event_count) OVER (ORDER BY batch_id) AS count_change
FROM totals
"""


def batch_daily_summary(
    spark: SparkSession, data_dir: str, report_time: datetime | None = REPORT_TIME
) -> DataFrame:
    """Return totals per batch and date, with the running total across all dates."""
    return cast_money_columns_to_double(
        batches.batch_daily_summary(read_purchases(spark, data_dir), report_time)
    )


BATCH_DAILY_SUMMARY_SQL = f"""
WITH {_TOTALS}
SELECT batch_id, '2026-04-06 00:00:00' AS timestamp, event_date, sum(amount)::DOUBLE AS daily_total,
       running::DOUBLE AS running_total, count(event_id) AS transaction_count
FROM stored JOIN totals USING (batch_id) GROUP BY batch_id, event_date, running
"""


def day_to_date_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount and day-to-date total per batch and date, flagging late revisions."""
    return cast_money_columns_to_double(
        batches.day_to_date_totals(read_purchases(spark, data_dir))
    )


DAY_TO_DATE_TOTALS_SQL = f"""
WITH {STORED_CTE},
days AS (
    SELECT batch_id, event_date, coalesce(sum(amount), 0) AS total, count(event_id) AS ids
    FROM stored GROUP BY ALL
)
SELECT batch_id, event_date, total::DOUBLE AS batch_amount,
       (sum(total) OVER same_date)::DOUBLE AS day_to_date_total,
       (sum(ids) OVER same_date)::BIGINT AS day_to_date_count,
       coalesce(max(event_date) OVER earlier > event_date, false) AS is_revision
FROM days
WINDOW same_date AS (PARTITION BY event_date ORDER BY batch_id),
       earlier AS (ORDER BY batch_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def trigger_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic to rebuild the summaries a 10-second trigger would have produced."""
    purchases = decode_purchases(read_table(spark, data_dir, "topic_records"))
    return cast_money_columns_to_double(batches.replay_triggers(purchases))


TRIGGER_REPLAY_SQL = f"""
WITH {DECODED_CTE},
days AS (
    SELECT time_bucket(INTERVAL 10 SECOND, arrived_at) AS opened, event_date, sum(amount) AS total,
           count(event_id) AS transaction_count
    FROM decoded GROUP BY ALL
)
SELECT dense_rank() OVER (ORDER BY opened) - 1 AS batch_id,
       strftime(opened + INTERVAL 10 SECOND, '%Y-%m-%d %H:%M:%S') AS report_time, event_date,
       total::DOUBLE AS daily_total,
       coalesce(sum(total) OVER (ORDER BY opened), 0)::DOUBLE AS running_total, transaction_count
FROM days
"""


def category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total amount and transaction count per batch and category."""
    return cast_money_columns_to_double(_load_category_breakdown(spark, data_dir))


CATEGORY_BREAKDOWN_SQL = f"""
WITH {STORED_CTE}, {_CATEGORIES}
SELECT batch_id, product_category, category_total, transaction_count FROM categories
"""


def category_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 categories by amount in each batch."""
    return cast_money_columns_to_double(
        batches.category_ranking(_load_category_breakdown(spark, data_dir))
    )


CATEGORY_RANKING_SQL = f"""
WITH {STORED_CTE}, {_CATEGORIES}
SELECT batch_id, category_rank, product_category, category_total, transaction_count
FROM categories WHERE category_rank <= 20
"""


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's percentage of the batch total."""
    return cast_money_columns_to_double(
        batches.category_share(_load_category_breakdown(spark, data_dir))
    )


CATEGORY_SHARE_SQL = f"""
WITH {_TOTALS}, {_CATEGORIES}
SELECT batch_id, product_category, category_total,
       {_rounded_ratio_sql("categories.total * 100", "totals.total", 1)} AS share_percent
FROM categories JOIN totals USING (batch_id)
"""


def leading_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's top category and whether it changed from the previous batch."""
    return cast_money_columns_to_double(
        batches.leading_category(_load_category_breakdown(spark, data_dir))
    )


LEADING_CATEGORY_SQL = f"""
WITH {STORED_CTE}, {_CATEGORIES}
SELECT batch_id, product_category, category_total,
       lag(product_category) OVER (ORDER BY batch_id) AS previous_category,
       CASE WHEN row_number() OVER (ORDER BY batch_id) > 1
            THEN previous_category IS DISTINCT FROM product_category END AS leader_changed
FROM categories WHERE category_rank = 1
"""


def new_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first batch each category appears in, with its totals for that batch."""
    return cast_money_columns_to_double(
        batches.new_categories(_load_category_breakdown(spark, data_dir))
    )


NEW_CATEGORIES_SQL = f"""
WITH {STORED_CTE}, {_CATEGORIES}
SELECT batch_id, product_category, category_total, transaction_count
FROM categories WHERE product_category IS NOT NULL
QUALIFY batch_id = min(batch_id) OVER (PARTITION BY product_category)
"""


def batch_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten earliest events in each batch."""
    return batches.batch_preview(read_purchases(spark, data_dir))


BATCH_PREVIEW_SQL = f"""
WITH {STORED_CTE}
SELECT batch_id,
       row_number() OVER (PARTITION BY batch_id ORDER BY event_timestamp, event_id, customer_id,
                          product_category, total_amount)::INTEGER AS line_no,
       event_id, customer_id, product_category, total_amount,
       strftime(event_timestamp, '%Y-%m-%d %H:%M:%S') AS event_time
FROM stored QUALIFY line_no <= 10
"""


def batch_report(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Write the full report for every stored batch to a table and return the report lines."""
    lines = report.build_stored_reports(read_purchases(spark, data_dir))
    written = write_table(report.sort_report_lines(lines), table)
    return cast_money_columns_to_double(
        written.select(
            "batch_id", "section", "line_no", "label", "amount", "transaction_count"
        )
    )


BATCH_REPORT_SQL = f"""
WITH {_TOTALS}, {_CATEGORIES}
SELECT batch_id, 'summary' AS section,
       row_number() OVER (PARTITION BY batch_id ORDER BY event_date)::INTEGER AS line_no,
       event_date::VARCHAR AS label, sum(amount)::DOUBLE AS amount,
       count(event_id) AS transaction_count
FROM stored GROUP BY batch_id, event_date
UNION ALL
SELECT batch_id, 'details',
       row_number() OVER (PARTITION BY batch_id
                          ORDER BY event_timestamp, event_id, amount)::INTEGER AS line_no,
       event_id, amount::DOUBLE, NULL
FROM stored QUALIFY line_no <= 10
UNION ALL
SELECT batch_id, 'categories', category_rank, product_category, category_total, transaction_count
FROM categories WHERE category_rank <= 20
UNION ALL
SELECT batch_id, 'footer', 1, {footer_sql("running")}, running::DOUBLE, NULL
FROM totals
"""
