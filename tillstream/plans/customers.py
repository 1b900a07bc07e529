"""Queries about customers over time."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.money import cast_money_columns_to_double
from tillstream.operators import customers, sketches
from tillstream.plans.inputs import read_dated_purchases
from tillstream.plans.sql import STORED_CTE
from tillstream.sources.files import write_table
from tillstream.sources.tables import read_table

_HISTORY = f"""{STORED_CTE},
history AS (
    SELECT *, min(event_date) OVER (PARTITION BY customer_id) AS first_date
    FROM stored WHERE customer_id IS NOT NULL AND event_timestamp IS NOT NULL
)"""


def customer_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase with the customer's cumulative spend and previous purchase time."""
    hot_customers = customers.find_hot_customers(
        read_table(spark, data_dir, "purchase_events")
    )
    return cast_money_columns_to_double(
        customers.customer_running_total(
            read_dated_purchases(spark, data_dir), hot_customers
        )
    )


CUSTOMER_RUNNING_TOTAL_SQL = f"""
WITH {_HISTORY}
SELECT customer_id, event_id, event_timestamp, amount::DOUBLE AS amount,
       count(*) OVER so_far AS purchases_to_date,
       coalesce(sum(history.amount) OVER so_far, 0)::DOUBLE AS running_total,
       max(event_timestamp) OVER earlier AS previous_purchase
FROM history
WINDOW so_far AS (PARTITION BY customer_id ORDER BY event_timestamp),
       earlier AS (PARTITION BY customer_id ORDER BY epoch_us(event_timestamp)
                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def new_customer_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of new and returning customers, and of those wrongly flagged as new."""
    return cast_money_columns_to_double(
        customers.new_customer_mix(read_dated_purchases(spark, data_dir))
    )


NEW_CUSTOMER_MIX_SQL = f"""
WITH {_HISTORY}
SELECT event_date, count(DISTINCT customer_id) FILTER (event_date = first_date) AS new_customers,
       count(DISTINCT customer_id) FILTER (event_date > first_date) AS returning_customers,
       coalesce(sum(amount) FILTER (event_date = first_date), 0)::DOUBLE AS new_total,
       coalesce(sum(amount) FILTER (event_date > first_date), 0)::DOUBLE AS returning_total,
       count(DISTINCT customer_id) FILTER (is_new_customer) AS flagged_new,
       count(DISTINCT customer_id) FILTER (is_new_customer AND event_date > first_date)
           AS wrongly_flagged
FROM history GROUP BY event_date
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly retention and spend for cohorts defined by week of first purchase."""
    return cast_money_columns_to_double(
        customers.cohort_retention(read_dated_purchases(spark, data_dir))
    )


COHORT_RETENTION_SQL = f"""
WITH {_HISTORY},
members AS (SELECT *, date_trunc('week', first_date)::DATE AS cohort_week FROM history),
sizes AS (SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM members GROUP BY ALL)
SELECT cohort_week, ((event_date - cohort_week) // 7)::INTEGER AS week_number, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       coalesce(sum(amount), 0)::DOUBLE AS week_total
FROM members JOIN sizes USING (cohort_week) GROUP BY cohort_week, week_number, cohort_size
"""


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Write daily HyperLogLog sketches and estimate daily and 7-day customer counts from them."""
    daily_sketches = write_table(
        sketches.customer_sketches(read_dated_purchases(spark, data_dir)), table
    )
    return sketches.estimate_distinct_customers(daily_sketches)
