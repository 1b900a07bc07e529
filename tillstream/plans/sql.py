"""Building blocks of the DuckDB statements that stand beside the queries.

They hold money in decimals only, so they say nothing about amounts of 10**25 and more.
"""


def _money_sql(number: str) -> str:
    return f"TRY_CAST(CAST({number} AS VARCHAR) AS DECIMAL(28, 2))"


def footer_sql(total: str) -> str:
    return f"""format('RUNNING TOTAL: ${{}}{{:,}}{{}}', if({total} < 0, '-', ''),
                      trunc(abs({total}))::HUGEINT, right(({total})::VARCHAR, 3))"""


def _json_number_sql(field: str) -> str:
    return f"""CASE WHEN json_type(doc, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                      OR (doc ->> '{field}') IN ('NaN', 'Infinity', '-Infinity')
                    THEN CAST(doc ->> '{field}' AS DOUBLE) END AS {field}"""


_LOCAL_TIME_PATTERN = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]((0\d|1[0-7])(:?[0-5]\d)?|18(:?00)?))"

_TIME_COLUMNS = rf"""
    CASE WHEN regexp_full_match(trim(timestamp), '{_LOCAL_TIME_PATTERN}{_UTC_OFFSET_PATTERN}')
         THEN make_timestamp(epoch_us(TRY_CAST(trim(timestamp) AS TIMESTAMPTZ)))
         WHEN regexp_full_match(trim(timestamp), '{_LOCAL_TIME_PATTERN}|\d{{4}}(-\d\d){{0,2}}')
         THEN TRY_CAST(trim(timestamp) || '0000-01-01'[length(trim(timestamp)) + 1:] AS TIMESTAMP)
    END AS event_timestamp,
    CAST(event_timestamp AS DATE) AS event_date"""

_PRICE_COLUMNS = f"""
    quantity * {_money_sql("unit_price")} AS base,
    round(base * (100 - {_money_sql("coalesce(discount_percentage, 0)")}) * 0.01, 2) AS priced"""

_DERIVED_COLUMNS = (
    f"{_TIME_COLUMNS}, {_PRICE_COLUMNS}, {_money_sql('total_amount')} AS amount"
)

# Common table expressions. Each adds event_timestamp, event_date, the undiscounted base and the
# priced total to its rows, and the first two also the recorded amount.
STORED_CTE = f"stored AS (SELECT *, {_DERIVED_COLUMNS} FROM purchase_events)"

DECODED_CTE = f"""
payloads AS (
    SELECT * REPLACE (make_timestamp(epoch_us(arrived_at)) AS arrived_at),
           decode(value, 'replace') AS text,
           CASE WHEN encode(text) = value AND json_valid(text) AND regexp_matches(text, '^\\s*[{{]')
                THEN text END AS doc
    FROM topic_records
),
fields AS (
    SELECT *, doc ->> 'event_id' AS event_id, doc ->> 'timestamp' AS timestamp,
           doc ->> 'customer_id' AS customer_id, doc ->> 'customer_segment' AS customer_segment,
           doc ->> 'product_category' AS product_category, doc ->> 'currency' AS currency,
           CASE WHEN json_type(doc, '$.quantity') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(doc ->> 'quantity' AS INTEGER) END AS quantity,
           {_json_number_sql("unit_price")},
           {_json_number_sql("total_amount")},
           {_json_number_sql("discount_percentage")},
           CASE WHEN json_type(doc, '$.location') = 'OBJECT'
                THEN struct_pack(country := doc ->> '$.location.country',
                                 city := doc ->> '$.location.city') END AS location,
           CASE WHEN json_type(doc, '$.is_new_customer') = 'BOOLEAN'
                THEN (doc ->> 'is_new_customer') = 'true' END AS is_new_customer
    FROM payloads
),
decoded AS (SELECT *, {_DERIVED_COLUMNS} FROM fields)"""

PENDING_CTE = (
    f"pending AS (SELECT *, {_TIME_COLUMNS}, {_PRICE_COLUMNS} FROM pending_purchases)"
)

DAILY_AGGREGATES = """
    sum(amount)::DOUBLE AS daily_total, count(event_id) AS transaction_count,
    sum(amount)::DOUBLE / nullif(count(amount), 0) AS avg_transaction_amount,
    max(amount)::DOUBLE AS max_transaction_amount, min(amount)::DOUBLE AS min_transaction_amount"""

# The validation rules, as conditions on a row of stored or decoded.
IS_MISSING_REQUIRED_FIELD = """(event_id IS NULL OR timestamp IS NULL OR customer_id IS NULL
    OR product_category IS NULL OR quantity IS NULL OR unit_price IS NULL OR total_amount IS NULL
    OR currency IS NULL)"""
IS_NOT_FINITE = """coalesce(NOT isfinite(unit_price) OR NOT isfinite(total_amount)
    OR NOT isfinite(discount_percentage), false)"""
IS_MISPRICED = "coalesce(abs(amount - priced) > 0.01, false)"
IS_OUT_OF_RANGE = """coalesce(quantity <= 0 OR isfinite(unit_price) AND unit_price <= 0
    OR isfinite(total_amount) AND total_amount <= 0 OR currency <> 'USD', false)"""
HAS_FULL_TIMESTAMP = r"regexp_full_match(timestamp, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')"
HAS_ISO_TIMESTAMP = r"regexp_full_match(timestamp, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')"
