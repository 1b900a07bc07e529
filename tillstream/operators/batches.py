"""Per-micro-batch metrics and batch-over-batch trends.

These operators take purchases with a ``batch_id``. Each aggregates them first, so a catch-up
batch that contains much of the table adds no extra cost after the scan.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions import money
from tillstream.functions.times import (
    format_timestamp,
    period_number,
    period_start,
    report_timestamp,
)
from tillstream.operators.cumulative import Running, with_running_aggregates
from tillstream.operators.ranking import first_per_group, top_per_group

TOP_CATEGORIES_LIMIT = 20
PREVIEW_EVENTS_LIMIT = 10


def sales_aggregates(
    total_alias: str, count_alias: str = "transaction_count"
) -> list[Column]:
    """Return the total and count aggregates. Events with a null ID contribute only to the total."""
    return [
        money.total("amount").alias(total_alias),
        F.count("event_id").alias(count_alias),
    ]


def batch_totals(purchases: DataFrame) -> DataFrame:
    """Compute the total amount and event count per batch."""
    return purchases.groupBy("batch_id").agg(
        money.total_or_zero("amount").alias("batch_total"),
        F.count("*").alias("event_count"),
    )


def running_total(purchases: DataFrame) -> DataFrame:
    """Compute each batch's total and the running total through that batch."""
    totals = batch_totals(purchases).drop("event_count")
    return with_running_aggregates(
        totals, "batch_id", {"running_total": Running.amount("batch_total")}
    )


def batch_trend(purchases: DataFrame) -> DataFrame:
    """Compute each batch's average amount and its change in event count from the previous batch."""
    aggregates = {"previous_count": Running.previous("event_count")}
    return with_running_aggregates(
        batch_totals(purchases), "batch_id", aggregates
    ).select(
        "batch_id",
        "event_count",
        "batch_total",
        money.rounded_mean("batch_total", "event_count").alias("avg_amount"),
        (F.col("event_count") - F.col("previous_count")).alias("count_change"),
    )


def find_empty_batch_ranges(purchases: DataFrame) -> DataFrame:
    """Return ranges of consecutive empty batches, with the running total during each range."""
    aggregates = {
        "previous_id": Running.highest("batch_id", before=True),
        "running_total": Running.amount("batch_total", before=True),
    }
    gaps = with_running_aggregates(
        batch_totals(purchases), "batch_id", aggregates
    ).select(
        (F.col("previous_id") + 1).alias("first_batch_id"),
        (F.col("batch_id") - 1).alias("last_batch_id"),
        (F.col("batch_id") - F.col("previous_id") - 1).alias("skipped_batches"),
        "running_total",
    )
    return gaps.where(F.col("skipped_batches") > 0)


def batch_daily_summary(
    purchases: DataFrame, report_time: datetime | None = None, time_zone: str = "UTC"
) -> DataFrame:
    """Compute totals per batch and event date, with the running total across all dates."""
    aggregates = {"running_total": Running.amount("daily_total")}
    return with_running_aggregates(
        _aggregate_by_batch_and_date(purchases), "batch_id", aggregates
    ).select(
        "batch_id",
        format_timestamp(report_timestamp(report_time), time_zone).alias("timestamp"),
        "event_date",
        "daily_total",
        money.zero_if_null("running_total").alias("running_total"),
        "transaction_count",
    )


def day_to_date_totals(purchases: DataFrame) -> DataFrame:
    """Compute each batch's contribution to an event date and that date's cumulative total.

    ``is_revision`` flags late-arriving events: an earlier batch already contained a later date.
    """
    max_date_aggregate = {"newest_date": Running.highest("event_date", before=True)}
    day_to_date_aggregates = {
        "day_to_date_total": Running.amount("daily_total"),
        "day_to_date_count": Running.total("transaction_count"),
    }
    daily_totals = with_running_aggregates(
        _aggregate_by_batch_and_date(purchases), "batch_id", max_date_aggregate
    )
    return with_running_aggregates(
        daily_totals, "batch_id", day_to_date_aggregates, by=["event_date"]
    ).select(
        "batch_id",
        "event_date",
        money.zero_if_null("daily_total").alias("batch_amount"),
        money.zero_if_null("day_to_date_total").alias("day_to_date_total"),
        "day_to_date_count",
        F.coalesce(F.col("newest_date") > F.col("event_date"), F.lit(False)).alias(
            "is_revision"
        ),
    )


def replay_triggers(purchases: DataFrame, trigger_seconds: int = 10) -> DataFrame:
    """Simulate a consumer's daily summaries for the given trigger interval, using ``arrived_at``.

    Intervals with no arrivals produce no report and are not assigned a batch ID.
    """
    interval = period_number("arrived_at", trigger_seconds).alias("interval")
    daily_totals = purchases.groupBy(interval, "event_date").agg(
        *sales_aggregates("daily_total")
    )
    is_batch_start = (
        F.row_number().over(Window.partitionBy("interval").orderBy("event_date")) == 1
    )
    aggregates = {
        "batches": Running.total("opens_batch"),
        "running_total": Running.amount("daily_total"),
    }
    flagged_totals = daily_totals.withColumn("opens_batch", is_batch_start.cast("long"))
    return with_running_aggregates(flagged_totals, "interval", aggregates).select(
        (F.col("batches") - 1).alias("batch_id"),
        format_timestamp(period_start(F.col("interval") + 1, trigger_seconds)).alias(
            "report_time"
        ),
        "event_date",
        "daily_total",
        money.zero_if_null("running_total").alias("running_total"),
        "transaction_count",
    )


def category_breakdown(purchases: DataFrame, by: str = "batch_id") -> DataFrame:
    """Compute the total and transaction count per category within each batch or ``by`` group."""
    return purchases.groupBy(by, "product_category").agg(
        *sales_aggregates("category_total")
    )


def category_ranking(
    breakdown: DataFrame, by: str = "batch_id", limit: int = TOP_CATEGORIES_LIMIT
) -> DataFrame:
    """Return the top categories of a :func:`category_breakdown` by total, breaking ties by name."""
    order_by = [
        F.desc_nulls_last("category_total"),
        F.asc_nulls_last("product_category"),
    ]
    return top_per_group(breakdown, [by], order_by, limit, "category_rank").select(
        by, "category_rank", "product_category", "category_total", "transaction_count"
    )


def category_share(breakdown: DataFrame, by: str = "batch_id") -> DataFrame:
    """Compute each category's percentage of its batch total, rounded to one decimal place."""
    with_group_total = breakdown.withColumn(
        "whole", money.total("category_total", Window.partitionBy(by))
    )
    share = money.percentage("category_total", "whole", places=1)
    return with_group_total.select(
        by, "product_category", "category_total", share.alias("share_percent")
    )


def leading_category(breakdown: DataFrame) -> DataFrame:
    """Return each batch's top category and whether it changed from the previous batch."""
    # Wrap the category in a struct to distinguish a null category from having no previous batch.
    aggregates = {"previous": Running.previous(F.struct("product_category"))}
    top_categories = with_running_aggregates(
        category_ranking(breakdown, limit=1), "batch_id", aggregates
    )
    previous_category = F.col("previous.product_category")
    has_changed = F.when(
        F.isnotnull("previous"),
        ~previous_category.eqNullSafe(F.col("product_category")),
    )
    return top_categories.select(
        "batch_id",
        "product_category",
        "category_total",
        previous_category.alias("previous_category"),
        has_changed.alias("leader_changed"),
    )


def new_categories(breakdown: DataFrame) -> DataFrame:
    """Return each category's metrics from the batch in which it first appears."""
    categorized = breakdown.where(F.isnotnull("product_category"))
    return first_per_group(categorized, ["product_category"], ["batch_id"])


def batch_preview(
    purchases: DataFrame, limit: int = PREVIEW_EVENTS_LIMIT, time_zone: str = "UTC"
) -> DataFrame:
    """Return the earliest ``limit`` events in each batch."""
    preview_columns = ["event_id", "customer_id", "product_category", "total_amount"]
    order_by = [
        F.asc_nulls_last(name) for name in ("event_timestamp", *preview_columns)
    ]
    return top_per_group(purchases, ["batch_id"], order_by, limit, "line_no").select(
        "batch_id",
        "line_no",
        *preview_columns,
        format_timestamp("event_timestamp", time_zone).alias("event_time")
    )


def _aggregate_by_batch_and_date(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("batch_id", "event_date").agg(
        *sales_aggregates("daily_total")
    )
