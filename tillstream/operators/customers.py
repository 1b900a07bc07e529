"""Customer metrics over time. Purchases with a null customer ID or timestamp are excluded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions import money
from tillstream.functions.money import safe_divide
from tillstream.operators.cumulative import Running, with_running_aggregates
from tillstream.operators.joins import (
    find_hot_key_hashes,
    is_hot_key,
    salted_join,
    compute_salt,
)
from tillstream.sources.files import materialize


def filter_attributable(purchases: DataFrame) -> DataFrame:
    """Return purchases with a non-null customer ID and event timestamp."""
    return purchases.where(F.isnotnull("customer_id") & F.isnotnull("event_timestamp"))


def find_hot_customers(events: DataFrame, more_than: int = 50_000) -> list[int]:
    """Return the hashed IDs of customers with too many events for a single task."""
    return find_hot_key_hashes(events, ["customer_id"], more_than)


def customer_running_total(
    purchases: DataFrame, hot_key_hashes: Sequence[int] | None = None
) -> DataFrame:
    """Return each purchase with the customer's running count, spend and previous purchase time.

    A typical customer is processed in one task. Hot customers, such as a shared guest account, are
    distributed across tasks to avoid skew. ``hot_key_hashes`` defaults to the output of
    :func:`find_hot_customers` and does not affect the result.
    """
    df = filter_attributable(purchases).select(
        "customer_id", "event_id", "event_timestamp", "amount"
    )
    hot_key_hashes = (
        find_hot_customers(purchases) if hot_key_hashes is None else hot_key_hashes
    )
    if hot_key_hashes:
        is_hot = is_hot_key(["customer_id"], hot_key_hashes)
        running_totals = _running_totals_by_window(df.where(~is_hot))
        running_totals = running_totals.unionByName(
            _running_totals_by_join(df.where(is_hot))
        )
    else:
        running_totals = _running_totals_by_window(df)
    return running_totals.withColumn(
        "running_total", money.zero_if_null("running_total")
    )


def _running_totals_by_window(purchases: DataFrame) -> DataFrame:
    customer_window = Window.partitionBy("customer_id").orderBy("micros")
    preceding_window = customer_window.rangeBetween(Window.unboundedPreceding, -1)
    with_micros = purchases.withColumn("micros", F.unix_micros("event_timestamp"))
    return with_micros.withColumns(
        {
            "purchases_to_date": F.count("*").over(customer_window),
            "running_total": money.total("amount", customer_window),
            "previous_purchase": F.max("event_timestamp").over(preceding_window),
        }
    ).drop("micros")


def _running_totals_by_join(purchases: DataFrame) -> DataFrame:
    """Aggregate per timestamp and join back, salting to handle skew from a stuck clock."""
    join_keys = ["customer_id", "event_timestamp"]
    salted = materialize(
        purchases.withColumn("lane", compute_salt(F.monotonically_increasing_id()))
    )
    timestamp_totals = salted.groupBy(*join_keys).agg(
        F.count("*").alias("count"),
        money.total("amount").alias("spent"),
        F.collect_set("lane").alias("lanes"),
    )
    aggregates = {
        "purchases_to_date": Running.total("count"),
        "running_total": Running.amount("spent"),
        "previous_purchase": Running.highest("event_timestamp", before=True),
    }
    running_totals = with_running_aggregates(
        timestamp_totals,
        F.unix_micros("event_timestamp"),
        aggregates,
        by=["customer_id"],
        block_bits=(26,),
    )
    return salted_join(
        salted, running_totals.select(*join_keys, *aggregates, "lanes"), join_keys
    )


def customer_totals(purchases: DataFrame) -> DataFrame:
    """Compute each customer's total spend, first and last purchase time and latest segment.

    Expects decoded records. Supports batch and streaming, and is independent of record order.
    """
    segment_update = F.struct(
        "event_timestamp", "partition_id", "record_offset", "customer_segment"
    )
    latest_update = F.max(F.when(F.isnotnull("customer_segment"), segment_update))
    return (
        filter_attributable(purchases)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("purchase_count"),
            money.total_or_zero("amount").alias("total_spent"),
            F.min("event_timestamp").alias("first_purchase"),
            F.max("event_timestamp").alias("last_purchase"),
            latest_update["customer_segment"].alias("latest_segment"),
        )
    )


def customer_sessions(purchases: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Sessionize each customer's purchases, splitting on inactivity longer than ``gap``.

    A session ends ``gap`` after its last purchase. Supports batch input and watermarked streams.
    """
    sessions = (
        filter_attributable(purchases)
        .groupBy("customer_id", F.session_window("event_timestamp", gap))
        .agg(
            F.count("*").alias("event_count"),
            money.total_or_zero("amount").alias("session_total"),
        )
    )
    return sessions.select(
        "customer_id",
        F.col("session_window.start").alias("session_start"),
        F.col("session_window.end").alias("session_end"),
        "event_count",
        "session_total",
    )


def new_customer_mix(purchases: DataFrame) -> DataFrame:
    """Report daily new and returning customers, their revenue, and incorrect new-customer flags."""
    daily_spend = (
        filter_attributable(purchases)
        .groupBy("customer_id", "event_date")
        .agg(
            money.total("amount").alias("spent"),
            F.bool_or("is_new_customer").alias("flagged"),
        )
    )
    first_purchase_date = F.min("event_date").over(Window.partitionBy("customer_id"))
    is_new, spent = F.col("is_new"), F.col("spent")
    return (
        daily_spend.withColumn("is_new", F.col("event_date") == first_purchase_date)
        .groupBy("event_date")
        .agg(
            F.count_if(is_new).alias("new_customers"),
            F.count_if(~is_new).alias("returning_customers"),
            money.total_or_zero(F.when(is_new, spent)).alias("new_total"),
            money.total_or_zero(F.when(~is_new, spent)).alias("returning_total"),
            F.count_if("flagged").alias("flagged_new"),
            F.count_if(F.col("flagged") & ~is_new).alias("wrongly_flagged"),
        )
    )


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute weekly retention and spend for cohorts defined by first purchase week."""
    week_start = F.date_sub("event_date", F.weekday("event_date")).alias("week")
    by_week = filter_attributable(purchases).groupBy("customer_id", week_start)
    weekly_spend = by_week.agg(money.total("amount").alias("spent"))
    cohorts = weekly_spend.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
    )
    week_number = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_number")
    )
    activity = cohorts.groupBy("cohort_week", week_number).agg(
        F.count("*").alias("active_customers"),
        money.total_or_zero("spent").alias("week_total"),
    )
    # Every customer is active in their first week, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_week"))
    return activity.withColumn("cohort_size", cohort_size).select(
        "cohort_week",
        "week_number",
        "cohort_size",
        "active_customers",
        safe_divide(F.col("active_customers"), F.col("cohort_size")).alias("retention"),
        "week_total",
    )
