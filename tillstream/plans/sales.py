"""Revenue queries by time, product and location."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.money import cast_money_columns_to_double
from tillstream.operators import baskets, sales, sketches
from tillstream.operators.events import with_report_time
from tillstream.plans.inputs import REPORT_TIME, read_dated_purchases, read_purchases
from tillstream.plans.sql import DAILY_AGGREGATES, STORED_CTE
from tillstream.sources.tables import read_table


def daily_stats(
    spark: SparkSession, data_dir: str, report_time: datetime | None = REPORT_TIME
) -> DataFrame:
    """Return the daily transaction count and total, mean, maximum and minimum purchase amounts."""
    return cast_money_columns_to_double(
        with_report_time(
            sales.daily_stats(read_purchases(spark, data_dir)), report_time
        )
    )


DAILY_STATS_SQL = f"""
WITH {STORED_CTE}
SELECT TIMESTAMP '2026-04-06' AS timestamp, event_date, {DAILY_AGGREGATES}
FROM stored GROUP BY event_date
"""


def tumbling_totals(
    spark: SparkSession, data_dir: str, report_time: datetime | None = REPORT_TIME
) -> DataFrame:
    """Aggregate revenue and transaction counts in one-minute tumbling event-time windows."""
    return cast_money_columns_to_double(
        with_report_time(
            sales.window_totals(read_dated_purchases(spark, data_dir)), report_time
        )
    )


TUMBLING_TOTALS_SQL = f"""
WITH {STORED_CTE}
SELECT TIMESTAMP '2026-04-06' AS timestamp, date_trunc('minute', event_timestamp) AS window_start,
       window_start + INTERVAL 1 MINUTE AS window_end, sum(amount)::DOUBLE AS window_total,
       count(event_id) AS window_count
FROM stored WHERE event_timestamp IS NOT NULL GROUP BY window_start
"""


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily category revenue with its change, 7-day moving average and cumulative total."""
    return cast_money_columns_to_double(
        sales.daily_revenue_trend(read_dated_purchases(spark, data_dir))
    )


DAILY_REVENUE_TREND_SQL = f"""
WITH {STORED_CTE},
days AS (
    SELECT product_category, event_date, coalesce(sum(amount), 0) AS total
    FROM stored WHERE event_date IS NOT NULL GROUP BY ALL
)
SELECT today.product_category, today.event_date, today.total::DOUBLE AS daily_total,
       (today.total - coalesce(sum(past.total) FILTER (past.event_date = today.event_date - 1), 0)
       )::DOUBLE AS day_change,
       (sum(past.total) FILTER (past.event_date > today.event_date - 7))::DOUBLE / 7
           AS week_average,
       sum(past.total)::DOUBLE AS cumulative_total
FROM days today JOIN days past
  ON past.product_category IS NOT DISTINCT FROM today.product_category
 AND past.event_date <= today.event_date
GROUP BY today.product_category, today.event_date, today.total
"""


def revenue_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours with a revenue z-score above 3 relative to the same hour in the prior 14 days."""
    return cast_money_columns_to_double(
        sales.revenue_spikes(read_dated_purchases(spark, data_dir))
    )


REVENUE_SPIKES_SQL = f"""
WITH {STORED_CTE},
hours AS (
    SELECT date_trunc('hour', event_timestamp) AS hour_start, sum(amount) AS total
    FROM stored WHERE event_timestamp IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
)
SELECT this.hour_start, this.total::DOUBLE AS hour_total, count(*) AS baseline_hours,
       sum(past.total)::DOUBLE / count(*) AS baseline_mean,
       (hour_total - baseline_mean) / stddev_samp(past.total) AS z_score
FROM hours this JOIN hours past
  ON hour(past.hour_start) = hour(this.hour_start)
 AND date_diff('day', past.hour_start, this.hour_start) BETWEEN 1 AND 14
GROUP BY this.hour_start, this.total
HAVING count(*) >= 7 AND min(past.total) < max(past.total) AND z_score > 3
"""


def dimension_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a revenue cube over segment, payment method, order source and device type."""
    return cast_money_columns_to_double(
        sales.dimension_breakdown(read_purchases(spark, data_dir))
    )


DIMENSION_BREAKDOWN_SQL = f"""
WITH {STORED_CTE}
SELECT concat_ws(',', CASE WHEN grouping(customer_segment) = 0 THEN 'customer_segment' END,
                      CASE WHEN grouping(payment_method) = 0 THEN 'payment_method' END,
                      CASE WHEN grouping(order_source) = 0 THEN 'order_source' END,
                      CASE WHEN grouping(device_type) = 0 THEN 'device_type' END) AS grouped_by,
       customer_segment, payment_method, order_source, device_type,
       sum(amount)::DOUBLE AS amount_total, amount_total / nullif(count(amount), 0) AS avg_amount,
       count(event_id) AS transaction_count
FROM stored GROUP BY CUBE (customer_segment, payment_method, order_source, device_type)
HAVING count(*) > 0
"""


def location_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue and distinct customer counts by city, by country and overall."""
    return cast_money_columns_to_double(
        sales.location_rollup(read_purchases(spark, data_dir))
    )


LOCATION_ROLLUP_SQL = f"""
WITH {STORED_CTE},
places AS (
    SELECT ['city', 'country', 'all'][grouping(country) + grouping(city) + 1] AS rollup_level,
           country, city, coalesce(sum(amount), 0)::DOUBLE AS amount_total,
           count(event_id) AS transaction_count, count(DISTINCT customer_id) AS customer_count
    FROM (SELECT *, location.country AS country, location.city AS city FROM stored)
    GROUP BY ROLLUP (country, city) HAVING count(*) > 0
)
SELECT place.*, place.amount_total / nullif(parent.amount_total, 0) AS parent_share
FROM places place LEFT JOIN places parent
  ON place.rollup_level = 'country' AND parent.rollup_level = 'all'
  OR place.rollup_level = 'city' AND parent.rollup_level = 'country'
     AND place.country IS NOT DISTINCT FROM parent.country
"""


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each category."""
    return cast_money_columns_to_double(
        sales.top_products(read_purchases(spark, data_dir))
    )


TOP_PRODUCTS_SQL = f"""
WITH {STORED_CTE}
SELECT product_category,
       row_number() OVER (PARTITION BY product_category ORDER BY coalesce(sum(amount), 0) DESC,
                          product_id)::INTEGER AS product_rank,
       product_id, coalesce(sum(amount), 0)::DOUBLE AS product_total,
       coalesce(sum(quantity), 0)::BIGINT AS units, count(event_id) AS transaction_count
FROM stored WHERE product_category IS NOT NULL AND product_id IS NOT NULL
GROUP BY product_category, product_id QUALIFY product_rank <= 10
"""


def bought_together(
    spark: SparkSession,
    data_dir: str,
    guest_account: str = "customer_7",
    min_baskets: int = 2,
) -> DataFrame:
    """Compute support, confidence and lift for product pairs in each customer's daily baskets."""
    return baskets.compute_association_rules(
        read_dated_purchases(spark, data_dir), guest_account, min_baskets
    )


BOUGHT_TOGETHER_SQL = f"""
WITH {STORED_CTE},
items AS (
    SELECT customer_id, event_date, product_id, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM stored WHERE customer_id <> 'customer_7' AND product_id || event_date IS NOT NULL
    GROUP BY customer_id, event_date, product_id
),
overall AS (SELECT count(DISTINCT (customer_id, event_date)) AS n FROM items)
SELECT one.product_id, other.product_id AS other_product_id, count(*) AS pair_baskets,
       one.baskets AS product_baskets, other.baskets AS other_baskets,
       pair_baskets / (SELECT n FROM overall) AS support, pair_baskets / one.baskets AS confidence,
       confidence * (SELECT n FROM overall) / other.baskets AS lift
FROM items one JOIN items other USING (customer_id, event_date)
WHERE one.product_id <> other.product_id
GROUP BY one.product_id, other.product_id, one.baskets, other.baskets HAVING count(*) >= 2
"""


def high_value_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases whose amount exceeds the 99th percentile for their category."""
    return cast_money_columns_to_double(
        sales.high_value_purchases(read_purchases(spark, data_dir))
    )


HIGH_VALUE_PURCHASES_SQL = f"""
WITH {STORED_CTE},
thresholds AS (
    SELECT product_category, list_sort(list(amount))[(99 * count(*) + 99) // 100] AS cut
    FROM stored WHERE amount IS NOT NULL GROUP BY product_category
)
SELECT batch_id, event_id, customer_id, product_category, amount::DOUBLE AS amount,
       cut::DOUBLE AS threshold
FROM stored JOIN thresholds USING (product_category) WHERE stored.amount > cut
"""


def discount_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross revenue, net revenue and discount totals per day and category."""
    return cast_money_columns_to_double(
        sales.discount_impact(read_purchases(spark, data_dir))
    )


DISCOUNT_IMPACT_SQL = f"""
WITH {STORED_CTE}
SELECT event_date, product_category, count(*) AS event_count,
       count(*) FILTER (isfinite(discount_percentage) AND discount_percentage > 0)
           AS discounted_count,
       sum(base)::DOUBLE AS gross_total, sum(amount)::DOUBLE AS net_total,
       (sum(base) - sum(amount))::DOUBLE AS discount_total,
       discount_total / nullif(gross_total, 0) AS discount_rate
FROM stored WHERE base IS NOT NULL AND amount IS NOT NULL GROUP BY event_date, product_category
"""


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile purchase amounts per day and category."""
    return cast_money_columns_to_double(
        sketches.amount_percentiles(read_purchases(spark, data_dir))
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which customers and products each account for at least 0.5% of all events."""
    return sketches.hot_keys(read_table(spark, data_dir, "purchase_events"))


APPROX_HOT_KEYS_SQL = """
SELECT field_name, field_value, count(*) AS estimated_count,
       (SELECT count(*) FROM purchase_events) AS total_rows
FROM (SELECT 'customer_id' AS field_name, customer_id AS field_value FROM purchase_events
      UNION ALL SELECT 'product_id', product_id FROM purchase_events)
WHERE field_value IS NOT NULL GROUP BY field_name, field_value
HAVING count(*) * 200 >= (SELECT count(*) FROM purchase_events)
"""
