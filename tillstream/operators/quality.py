"""Data quality checks that report and flag invalid events without modifying or removing them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions import money, rules
from tillstream.functions.evaluation import prevent_filter_pushdown
from tillstream.functions.money import (
    is_finite,
    coalesce_zero,
    safe_divide,
    sum_or_zero,
)
from tillstream.functions.rules import DEFAULT_LIMITS, ValidationLimits, any_violated
from tillstream.operators.codec import decode_events
from tillstream.operators.joins import broadcast_if_small
from tillstream.schema import POSITION_COLUMNS

# Fields restricted to a list of allowed values, mapped to their column paths in an event.
CATEGORICAL_FIELDS = {
    "customer_segment": "customer_segment",
    "product_category": "product_category",
    "payment_method": "payment_method",
    "order_source": "order_source",
    "country": "location.country",
    "city": "location.city",
    "device_type": "device_type",
}

_TYPED_FIELDS = ("quantity", *rules.FRACTIONAL_FIELDS, "location", "is_new_customer")


def validate(
    records: DataFrame, limits: ValidationLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Decode topic records and add ``violations``, which is empty for a valid event.

    Otherwise it is a comma-separated list of violated rules: ``required``, ``type``, ``amount``,
    ``range`` and ``timestamp``. Supports batch and streaming DataFrames.
    """
    decode_errors = [F.col("faults")[name] for name in ("payload", *_TYPED_FIELDS)]
    violations = rules.violated_rule_names(
        {
            "required": any_violated(rules.missing_fields(limits).values()),
            "type": F.coalesce(*decode_errors).isNotNull(),
            "amount": rules.amount_mismatch(limits),
            "range": any_violated(rules.invalid_value_rules(limits).values()),
            "timestamp": rules.timestamp_error(limits).isNotNull(),
        }
    )
    events = decode_events(records, with_faults=True)
    return events.withColumn("violations", prevent_filter_pushdown(violations)).drop(
        "faults"
    )


def required_fields(
    events: DataFrame, limits: ValidationLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return events that lack required fields, with the field names in ``missing_fields``."""
    missing = rules.missing_fields(limits)
    incomplete = events.where(any_violated(missing.values()))
    return incomplete.withColumn("missing_fields", rules.violated_rule_names(missing))


def type_violations(records: DataFrame) -> DataFrame:
    """Return one row per malformed payload, type mismatch or non-finite number in topic records."""
    decode_errors = decode_events(records, _TYPED_FIELDS, with_faults=True).select(
        *POSITION_COLUMNS, "faults.*"
    )
    field_errors = decode_errors.unpivot(
        list(POSITION_COLUMNS), None, "field_name", "problem"
    )
    return field_errors.where(F.isnotnull("problem"))


def amount_mismatches(
    events: DataFrame, limits: ValidationLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return events whose total does not match quantity, price and discount, with the difference."""
    mismatches = events.where(rules.amount_mismatch(limits)).withColumns(
        {
            "recorded_amount": money.to_money(F.col("total_amount")),
            "expected_amount": rules.expected_amount(),
        }
    )
    return mismatches.withColumn(
        "difference", money.subtract("recorded_amount", "expected_amount")
    )


def range_violations(
    events: DataFrame, price_bands: DataFrame, limits: ValidationLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return one row per event and violated limit, with the rule name in ``violation``."""
    checks = {**rules.invalid_value_rules(limits), **rules.anomaly_rules(limits)}
    with_bands = events.join(
        broadcast_if_small(price_bands), "product_category", "left"
    )
    violation = F.explode(F.split(rules.violated_rule_names(checks), ","))
    return with_bands.where(any_violated(checks.values())).withColumn(
        "violation", violation
    )


def price_alerts(events: DataFrame, price_bands: DataFrame) -> DataFrame:
    """Return events priced outside their category's band, or whose category has no band.

    Adds ``alert`` and the ``band_limit`` that was crossed. Supports batch and streaming DataFrames.
    """
    price = F.col("unit_price")
    min_price = F.col("min_price")
    max_price = F.col("max_price")
    priced = events.where(F.isnotnull("product_category") & is_finite(price))
    alert = F.when(min_price.isNull(), "unknown_category")
    with_bands = priced.join(
        broadcast_if_small(price_bands), "product_category", "left"
    )
    with_alerts = with_bands.withColumns(
        {
            "alert": alert.when(price < min_price, "too_low").when(
                price > max_price, "too_high"
            ),
            "band_limit": F.when(price < min_price, min_price).when(
                price > max_price, max_price
            ),
        }
    )
    return with_alerts.where(F.isnotnull("alert"))


def timestamp_violations(events: DataFrame) -> DataFrame:
    """Return events whose timestamp is not a full date, time and offset, with the ``problem``."""
    return events.withColumn("problem", rules.timestamp_error()).where(
        F.isnotnull("problem")
    )


def allowed_value_violations(
    events: DataFrame, allowed_values: DataFrame, price_bands: DataFrame
) -> DataFrame:
    """Return disallowed categorical values with their row counts and first and last batch ids."""
    categories = price_bands.select(F.lit("product_category"), "product_category")
    allowed = allowed_values.select(
        "field_name", F.col("allowed_value").alias("field_value")
    )
    categoricals = events.select(
        "batch_id",
        *[F.col(path).alias(name) for name, path in CATEGORICAL_FIELDS.items()],
    )
    field_values = categoricals.unpivot("batch_id", None, "field_name", "field_value")
    value_counts = field_values.groupBy("field_name", "field_value").agg(
        F.count("*").alias("row_count"),
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
    )
    disallowed = value_counts.join(
        allowed.union(categories), ["field_name", "field_value"], "left_anti"
    )
    return disallowed.where(F.isnotnull("field_value"))


def distribution_check(
    events: DataFrame,
    price_bands: DataFrame,
    min_coverage_percent: int = 70,
    discounted_share_bounds: tuple[float, float] = (0.1, 0.5),
) -> DataFrame:
    """Check category coverage and the share of discounted events, returning one summary row."""
    category_counts = events.groupBy("product_category").agg(
        F.count("*").alias("rows"),
        F.count_if(rules.is_discounted()).alias("discounted"),
    )
    known_categories = price_bands.select(
        "product_category", F.lit(True).alias("known")
    )
    counts = category_counts.join(known_categories, "product_category", "full").agg(
        sum_or_zero("rows").alias("row_count"),
        F.count("known").alias("expected_categories"),
        F.count_if(F.col("known") & F.isnotnull("rows")).alias("found_categories"),
        sum_or_zero("discounted").alias("discounted_count"),
    )
    coverage_ok = (
        F.col("found_categories") * 100
        >= F.col("expected_categories") * min_coverage_percent
    )
    share = safe_divide(F.col("discounted_count"), F.col("row_count"))
    min_share, max_share = discounted_share_bounds
    return counts.select(
        "row_count",
        "expected_categories",
        "found_categories",
        coverage_ok.alias("coverage_ok"),
        "discounted_count",
        share.alias("discounted_share"),
        F.coalesce((share > min_share) & (share < max_share), F.lit(False)).alias(
            "discount_ok"
        ),
    )


def quality_scorecard(
    events: DataFrame, limits: ValidationLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Count, per batch, the events that violate each rule and those that pass all rules.

    Joining events to per-id counts would skew one task if a producer kept resending an id. Counting
    the ids that occur exactly once avoids that join: all remaining rows with an id are duplicates.
    """
    checks = _stored_event_rules(limits)
    flagged = events.withColumns(checks).withColumn(
        "sound", ~any_violated(map(F.col, checks))
    )
    batch_counts = flagged.groupBy("batch_id").agg(
        F.count("*").alias("row_count"),
        F.count("event_id").alias("with_id"),
        F.count_if(F.col("sound") & F.isnull("event_id")).alias("sound_without_id"),
        *[F.count_if(name).alias(name) for name in checks],
    )
    id_counts = flagged.groupBy("event_id").agg(
        F.count("*").alias("rows"),
        F.min("batch_id").alias("batch_id"),
        F.min("sound").alias("sound"),
    )
    unique_ids = id_counts.where(F.isnotnull("event_id") & (F.col("rows") == 1))
    unique_counts = unique_ids.groupBy("batch_id").agg(
        F.count("*").alias("single"), F.count_if("sound").alias("sound_single")
    )
    return batch_counts.join(unique_counts, "batch_id", "left").select(
        "batch_id",
        "row_count",
        *checks,
        (F.col("with_id") - coalesce_zero("single")).alias("duplicate_count"),
        (F.col("sound_without_id") + coalesce_zero("sound_single")).alias(
            "clean_count"
        ),
    )


def revenue_bridge(
    purchases: DataFrame, limits: ValidationLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Break down each date's reported revenue into invalid, duplicate and clean totals.

    Reports include every event, so this shows what validation and deduplication would remove.
    Among valid events with the same id, the first one delivered counts as clean.
    """
    checks = [
        *_stored_event_rules(limits).values(),
        rules.timestamp_error(limits).isNotNull(),
    ]
    valid_id = F.when(~any_violated(checks), F.col("event_id")).alias("valid_id")
    id_totals = purchases.groupBy(valid_id, "event_date").agg(
        money.total("amount").alias("total"),
        F.min(F.struct("batch_id", "event_timestamp", "amount")).alias("first"),
    )
    # Pre-aggregation limits the window to one row per id and date, even for heavily duplicated ids.
    is_first = F.row_number().over(Window.partitionBy("valid_id").orderBy("first")) == 1
    is_valid = F.isnotnull("valid_id")
    daily_totals = (
        id_totals.withColumn(
            "clean", F.when(is_valid & is_first, F.col("first.amount"))
        )
        .groupBy("event_date")
        .agg(
            money.total_or_zero("total").alias("reported_total"),
            money.total_or_zero(F.when(~is_valid, F.col("total"))).alias(
                "invalid_total"
            ),
            money.total_or_zero("clean").alias("clean_total"),
        )
    )
    duplicate_total = money.subtract(
        money.subtract("reported_total", "invalid_total"), "clean_total"
    )
    return daily_totals.withColumn("repeat_total", duplicate_total)


def _stored_event_rules(limits: ValidationLimits) -> dict[str, Column]:
    """Return the row-level violation conditions for decoded events, keyed by scorecard column."""
    return {
        "missing_count": any_violated(rules.missing_fields(limits).values()),
        "non_finite_count": rules.has_non_finite_number(),
        "mismatch_count": rules.amount_mismatch(limits),
        "range_count": any_violated(rules.invalid_value_rules(limits).values()),
    }
