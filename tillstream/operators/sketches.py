"""Aggregations that use fixed-size sketches to avoid shuffling every distinct value."""

import math
from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions import money
from tillstream.operators.customers import filter_attributable

# 2**14 registers: about 8 kB per sketch and a standard error of 0.8%.
_SKETCH_BITS = 14

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def customer_sketches(purchases: DataFrame) -> DataFrame:
    """Compute the ``event_count`` and a HyperLogLog ``sketch`` of customer IDs for each date.

    Sketches can be stored and later merged over any date range without rereading the events.
    """
    # Hash the IDs first: the sketch ignores the empty string, which is a valid customer ID.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), _SKETCH_BITS)
    by_date = filter_attributable(purchases).groupBy("event_date")
    return by_date.agg(F.count("*").alias("event_count"), sketch.alias("sketch"))


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers for each date and for the 7-day window ending on that date."""
    day_offsets = F.explode(F.sequence(F.lit(0), F.lit(6))).alias("days_ahead")
    is_same_day = F.col("days_ahead") == 0
    merged_sketches = (
        sketches.select("*", day_offsets)
        .groupBy(F.date_add("event_date", "days_ahead").alias("event_date"))
        .agg(
            F.sum(F.when(is_same_day, F.col("event_count"))).alias("event_count"),
            F.hll_union_agg(F.when(is_same_day, F.col("sketch"))).alias("day"),
            F.hll_union_agg("sketch").alias("week"),
        )
    )
    return merged_sketches.where(F.isnotnull("event_count")).select(
        "event_date",
        "event_count",
        F.hll_sketch_estimate("day").alias("daily_customers"),
        F.hll_sketch_estimate("week").alias("weekly_customers"),
    )


def estimate_customers_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row with the estimated distinct ``customers`` in an inclusive date range."""
    in_range = sketches.where(F.col("event_date").between(start_date, end_date))
    return in_range.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers")
    )


def amount_percentiles(
    purchases: DataFrame,
    percentiles: Mapping[str, float] = PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate amount percentiles per date and category, with rank error up to ``1 / accuracy``."""
    amount = money.as_double("amount")
    # Drop all-null groups after aggregating; filtering rows first would evaluate the amount twice.
    aggregated = purchases.groupBy("event_date", "product_category").agg(
        F.count("amount").alias("amount_count"),
        F.percentile_approx(amount, list(percentiles.values()), accuracy).alias(
            "found"
        ),
    )
    return aggregated.where(F.col("amount_count") > 0).select(
        "event_date",
        "product_category",
        "amount_count",
        *[F.col("found")[index].alias(name) for index, name in enumerate(percentiles)],
    )


def hot_keys(
    events: DataFrame,
    fields: Sequence[str] = ("customer_id", "product_id"),
    min_share: float = 0.005,
) -> DataFrame:
    """Return each field's values that occur in at least ``min_share`` of rows, with their counts.

    The first pass counts rows in a fixed number of hash buckets. A hot key always falls in a hot
    bucket, and each field has at most ``1 / min_share`` hot buckets, so the second pass computes
    exact counts only for the few values in those buckets.
    """
    num_buckets = 256 * math.ceil(1 / min_share)
    values = events.select(*fields).unpivot(
        [], list(fields), "field_name", "field_value"
    )
    values = values.withColumn(
        "bucket", F.pmod(F.xxhash64("field_value"), F.lit(num_buckets))
    )

    def is_hot(count_column: str) -> Column:
        return F.col(count_column) >= F.col("total_rows") * F.lit(
            Decimal(str(min_share))
        )

    counts = values.groupBy("field_name", "bucket").count()
    counts = counts.withColumn(
        "total_rows", F.sum("count").over(Window.partitionBy("field_name"))
    )
    hot_buckets = counts.where(is_hot("count")).drop("count")

    candidates = values.join(F.broadcast(hot_buckets), ["field_name", "bucket"])
    candidate_counts = candidates.groupBy("field_name", "field_value").agg(
        F.count("*").alias("estimated_count"), F.max("total_rows").alias("total_rows")
    )
    return candidate_counts.where(
        F.isnotnull("field_value") & is_hot("estimated_count")
    )
