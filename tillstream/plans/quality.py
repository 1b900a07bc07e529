"""Data quality queries for purchase events."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.money import cast_money_columns_to_double
from tillstream.operators import drift, duplicates, quality
from tillstream.plans import sql
from tillstream.plans.inputs import read_purchases
from tillstream.plans.sql import DECODED_CTE, STORED_CTE
from tillstream.sources.files import write_table
from tillstream.sources.tables import read_table


def required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with missing required fields, along with the names of those fields."""
    incomplete = quality.required_fields(read_table(spark, data_dir, "purchase_events"))
    return incomplete.select("batch_id", "event_id", "customer_id", "missing_fields")


REQUIRED_FIELDS_SQL = f"""
SELECT batch_id, event_id, customer_id,
       concat_ws(',', CASE WHEN event_id IS NULL THEN 'event_id' END,
                      CASE WHEN timestamp IS NULL THEN 'timestamp' END,
                      CASE WHEN customer_id IS NULL THEN 'customer_id' END,
                      CASE WHEN product_category IS NULL THEN 'product_category' END,
                      CASE WHEN quantity IS NULL THEN 'quantity' END,
                      CASE WHEN unit_price IS NULL THEN 'unit_price' END,
                      CASE WHEN total_amount IS NULL THEN 'total_amount' END,
                      CASE WHEN currency IS NULL THEN 'currency' END) AS missing_fields
FROM purchase_events WHERE {sql.IS_MISSING_REQUIRED_FIELD}
"""


def type_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find topic records with an unparseable payload, a type mismatch or a non-finite number."""
    return quality.type_violations(read_table(spark, data_dir, "topic_records"))


TYPE_CHECK_SQL = f"""
WITH {DECODED_CTE},
typed AS (
    SELECT partition_id, record_offset, doc,
           unnest(['quantity', 'unit_price', 'total_amount', 'discount_percentage', 'location',
                   'is_new_customer']) AS field_name,
           unnest([quantity, unit_price, total_amount, discount_percentage,
                   CASE WHEN location IS NOT NULL THEN 0 END, is_new_customer::INTEGER]) AS number
    FROM decoded
)
SELECT partition_id, record_offset, 'payload' AS field_name,
       CASE WHEN octet_length(value) > 0 THEN 'unparseable' ELSE 'empty' END AS problem
FROM decoded WHERE doc IS NULL
UNION ALL
SELECT partition_id, record_offset, field_name,
       CASE WHEN number IS NULL THEN 'wrong_type' ELSE 'not_finite' END
FROM typed WHERE number IS NULL AND (doc ->> field_name) IS NOT NULL OR NOT isfinite(number)
"""


def amount_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events whose total differs from quantity times discounted price by more than a cent."""
    mismatches = quality.amount_mismatches(
        read_table(spark, data_dir, "purchase_events")
    )
    amount_columns = ["recorded_amount", "expected_amount", "difference"]
    return cast_money_columns_to_double(
        mismatches.select("batch_id", "event_id", *amount_columns)
    )


AMOUNT_CONSISTENCY_SQL = f"""
WITH {STORED_CTE}
SELECT batch_id, event_id, amount::DOUBLE AS recorded_amount, priced::DOUBLE AS expected_amount,
       (amount - priced)::DOUBLE AS difference
FROM stored WHERE {sql.IS_MISPRICED}
"""


def range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events with an out-of-range number, a price outside its band or a non-USD currency."""
    violations = quality.range_violations(
        read_table(spark, data_dir, "purchase_events"),
        read_table(spark, data_dir, "price_bands"),
    )
    return violations.select("batch_id", "event_id", "violation")


RANGE_CHECK_SQL = """
SELECT * FROM (
    SELECT batch_id, event_id, unnest([
        CASE WHEN quantity <= 0 THEN 'quantity_not_positive' END,
        CASE WHEN quantity > 5 THEN 'quantity_too_high' END,
        CASE WHEN isfinite(unit_price) AND unit_price <= 0 THEN 'price_not_positive' END,
        CASE WHEN isfinite(total_amount) AND total_amount <= 0 THEN 'total_not_positive' END,
        CASE WHEN isfinite(discount_percentage) AND discount_percentage NOT BETWEEN 0 AND 25
             THEN 'discount_out_of_range' END,
        CASE WHEN isfinite(unit_price) AND unit_price NOT BETWEEN min_price AND max_price
             THEN 'price_out_of_band' END,
        CASE WHEN currency <> 'USD' THEN 'currency_not_usd' END]) AS violation
    FROM purchase_events LEFT JOIN price_bands USING (product_category)
) WHERE violation IS NOT NULL
"""


def timestamp_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events whose timestamp is not a valid, full ISO-8601 datetime with a UTC offset."""
    violations = quality.timestamp_violations(
        read_table(spark, data_dir, "purchase_events")
    )
    return violations.select("batch_id", "event_id", "timestamp", "problem")


TIMESTAMP_CHECK_SQL = f"""
WITH {STORED_CTE}
SELECT batch_id, event_id, timestamp,
       CASE WHEN {sql.HAS_FULL_TIMESTAMP} THEN 'impossible' ELSE 'format' END AS problem
FROM stored WHERE timestamp IS NOT NULL AND (problem = 'format' OR event_timestamp IS NULL)
"""


def value_list_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each categorical value that is not in its field's allowed values."""
    return quality.allowed_value_violations(
        read_table(spark, data_dir, "purchase_events"),
        read_table(spark, data_dir, "allowed_values"),
        read_table(spark, data_dir, "price_bands"),
    )


VALUE_LIST_CHECK_SQL = """
WITH seen AS (
    SELECT batch_id,
           unnest(['customer_segment', 'product_category', 'payment_method', 'order_source',
                   'country', 'city', 'device_type']) AS field_name,
           unnest([customer_segment, product_category, payment_method, order_source,
                   location.country, location.city, device_type]) AS field_value
    FROM purchase_events
),
listed AS (
    SELECT field_name, allowed_value AS field_value FROM allowed_values
    UNION SELECT 'product_category', product_category FROM price_bands
)
SELECT field_name, field_value, count(*) AS row_count, min(batch_id) AS first_batch_id,
       max(batch_id) AS last_batch_id
FROM seen ANTI JOIN listed USING (field_name, field_value)
WHERE field_value IS NOT NULL GROUP BY field_name, field_value
"""


def distribution_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check table-level category coverage and the share of discounted events."""
    return quality.distribution_check(
        read_table(spark, data_dir, "purchase_events"),
        read_table(spark, data_dir, "price_bands"),
    )


DISTRIBUTION_CHECK_SQL = """
WITH counts AS (
    SELECT count(*) AS row_count, (SELECT count(*) FROM price_bands) AS expected_categories,
           count(DISTINCT product_category) FILTER (min_price IS NOT NULL) AS found_categories,
           count(*) FILTER (isfinite(discount_percentage) AND discount_percentage > 0) AS discounted
    FROM purchase_events LEFT JOIN price_bands USING (product_category)
)
SELECT row_count, expected_categories, found_categories,
       found_categories >= 0.7 * expected_categories AS coverage_ok, discounted AS discounted_count,
       discounted / nullif(row_count, 0) AS discounted_share,
       discounted * 10 > row_count AND discounted * 2 < row_count AS discount_ok
FROM counts
"""


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate event IDs, distinguishing redeliveries from ID collisions."""
    return duplicates.find_duplicate_ids(read_table(spark, data_dir, "purchase_events"))


DUPLICATE_IDS_SQL = """
WITH variants AS (
    SELECT * EXCLUDE (batch_id), count(*) AS copies, min(batch_id) AS low, max(batch_id) AS high
    FROM purchase_events WHERE event_id IS NOT NULL GROUP BY ALL
)
SELECT event_id, sum(copies)::BIGINT AS row_count, count(*) AS variant_count,
       min(low) AS first_batch_id, max(high) AS last_batch_id
FROM variants GROUP BY event_id HAVING row_count > 1
"""


def deduplicate_events(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Write and return a deduplicated copy of the events, keeping the first delivery per ID."""
    deduplicated = duplicates.first_deliveries(
        read_table(spark, data_dir, "purchase_events")
    )
    return write_table(deduplicated, table).select(
        "batch_id", "event_id", "timestamp", "customer_id", "product_id", "total_amount"
    )


DEDUPLICATE_EVENTS_SQL = """
SELECT batch_id, event_id, timestamp, customer_id, product_id, total_amount FROM purchase_events
QUALIFY event_id IS NULL OR row_number() OVER (
    PARTITION BY event_id ORDER BY batch_id, timestamp, customer_id, product_id, total_amount) = 1
"""


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each batch against the five quality rules to show when invalid data was ingested."""
    return quality.quality_scorecard(read_table(spark, data_dir, "purchase_events"))


QUALITY_SCORECARD_SQL = f"""
WITH {STORED_CTE},
flags AS (
    SELECT batch_id, {sql.IS_MISSING_REQUIRED_FIELD} AS missing, {sql.IS_NOT_FINITE} AS non_finite,
           {sql.IS_MISPRICED} AS mismatch, {sql.IS_OUT_OF_RANGE} AS out_of_range,
           count(event_id) OVER (PARTITION BY event_id) > 1 AS duplicate
    FROM stored
)
SELECT batch_id, count(*) AS row_count, count(*) FILTER (missing) AS missing_count,
       count(*) FILTER (non_finite) AS non_finite_count,
       count(*) FILTER (mismatch) AS mismatch_count,
       count(*) FILTER (out_of_range) AS range_count,
       count(*) FILTER (duplicate) AS duplicate_count,
       count(*) FILTER (NOT (missing OR non_finite OR mismatch OR out_of_range OR duplicate))
           AS clean_count
FROM flags GROUP BY batch_id
"""


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down reported daily revenue into invalid, clean and duplicate event totals."""
    return cast_money_columns_to_double(
        quality.revenue_bridge(read_purchases(spark, data_dir))
    )


REVENUE_BRIDGE_SQL = f"""
WITH {STORED_CTE},
judged AS (
    SELECT *, {sql.IS_MISSING_REQUIRED_FIELD} OR {sql.IS_NOT_FINITE} OR {sql.IS_MISPRICED}
              OR {sql.IS_OUT_OF_RANGE} OR event_timestamp IS NULL
              OR NOT {sql.HAS_FULL_TIMESTAMP} AS invalid
    FROM stored
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY event_id, invalid
                                 ORDER BY batch_id, event_timestamp, amount) AS delivery
    FROM judged
)
SELECT event_date, coalesce(sum(amount), 0)::DOUBLE AS reported_total,
       coalesce(sum(amount) FILTER (invalid), 0)::DOUBLE AS invalid_total,
       coalesce(sum(amount) FILTER (NOT invalid AND delivery = 1), 0)::DOUBLE AS clean_total,
       coalesce(sum(amount) FILTER (NOT invalid AND delivery > 1), 0)::DOUBLE AS repeat_total
FROM ordered GROUP BY event_date
"""


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload fields to detect schema drift: new fields, renames and type changes."""
    return drift.schema_drift(read_table(spark, data_dir, "topic_records"))


SCHEMA_DRIFT_SQL = f"""
WITH {DECODED_CTE},
paths AS (
    SELECT arrived_at, field.key AS field_path, field.type FROM payloads, json_each(doc) field
    UNION ALL
    SELECT arrived_at, 'location.' || field.key, field.type
    FROM payloads, json_each(doc, '$.location') field WHERE json_type(doc, '$.location') = 'OBJECT'
),
kinds AS (
    SELECT *, CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                   WHEN type = 'VARCHAR' THEN 'string'
                   WHEN type <> 'NULL' THEN lower(type) END AS kind
    FROM paths
)
SELECT field_path, field_path IN {drift.KNOWN_PATHS} AS is_known, count(*) AS record_count,
       count(*) - count(kind) AS null_count,
       coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind), '') AS value_types,
       min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM kinds GROUP BY field_path
"""
