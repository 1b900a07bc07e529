"""Revenue aggregations by time, product, location and customer segment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions import money
from tillstream.functions.money import is_finite, safe_divide, sum_or_zero
from tillstream.functions.rules import is_discounted
from tillstream.functions.times import HOUR, period_number, period_start
from tillstream.operators.batches import sales_aggregates
from tillstream.operators.joins import broadcast_if_small
from tillstream.operators.ranking import exact_quantiles, top_per_group
from tillstream.sources.files import materialize

DIMENSIONS = ("customer_segment", "payment_method", "order_source", "device_type")


def daily_partial_aggregates(purchases: DataFrame) -> DataFrame:
    """Compute partial aggregates (sum, counts, min and max) for each date.

    Unlike a mean, these can be merged with the aggregates of events that arrive later.
    """
    return purchases.groupBy("event_date").agg(
        *sales_aggregates("daily_total"),
        F.count("amount").alias("amount_count"),
        F.max(money.as_double("amount")).alias("max_transaction_amount"),
        F.min(money.as_double("amount")).alias("min_transaction_amount"),
    )


def finalize_daily_stats(
    partial_aggregates: DataFrame, *extra_columns: str
) -> DataFrame:
    """Derive daily statistics from the output of :func:`daily_partial_aggregates`."""
    return partial_aggregates.select(
        "event_date",
        "daily_total",
        "transaction_count",
        money.mean("daily_total", "amount_count").alias("avg_transaction_amount"),
        "max_transaction_amount",
        "min_transaction_amount",
        *extra_columns,
    )


def daily_stats(purchases: DataFrame) -> DataFrame:
    """Compute the daily purchase total, count, mean, max and min for batch or streaming input."""
    return finalize_daily_stats(daily_partial_aggregates(purchases))


def window_totals(
    purchases: DataFrame,
    length: str = "1 minute",
    slide: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute revenue and transaction count per event-time window for batch or streaming input.

    Uses tumbling windows by default, or sliding windows if ``slide`` is shorter than ``length``.
    """
    totals = purchases.groupBy(F.window("event_timestamp", length, slide), *by).agg(
        *sales_aggregates("window_total", "window_count")
    )
    return totals.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *by,
        "window_total",
        "window_count",
    )


def daily_revenue_trend(purchases: DataFrame) -> DataFrame:
    """Compute daily revenue per category with its change, 7-day moving average and running total.

    Days without sales count as 0. Each window partition has at most one row per calendar day.
    """
    grouped = purchases.where(F.isnotnull("event_date")).groupBy(
        "product_category", "event_date"
    )
    date_window = Window.partitionBy("product_category").orderBy(
        F.unix_date("event_date")
    )
    previous_day_total = money.total_or_zero(
        "daily_total", date_window.rangeBetween(-1, -1)
    )
    rolling_week_total = money.total("daily_total", date_window.rangeBetween(-6, 0))
    return grouped.agg(money.total_or_zero("amount").alias("daily_total")).withColumns(
        {
            "day_change": money.subtract("daily_total", previous_day_total),
            "week_average": money.mean(rolling_week_total, F.lit(7)),
            "cumulative_total": money.total("daily_total", date_window),
        }
    )


def revenue_spikes(
    purchases: DataFrame,
    baseline_days: int = 14,
    min_samples: int = 7,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Detect hourly revenue spikes by z-score against the same UTC hour on preceding days."""
    hour = period_number("event_timestamp", HOUR).alias("hour")
    hourly_totals = (
        purchases.groupBy(hour).agg(money.total("amount").alias("hour_total")).dropna()
    )
    same_hour_window = Window.partitionBy(F.pmod("hour", F.lit(24))).orderBy("hour")
    baseline_window = same_hour_window.rangeBetween(-24 * baseline_days, -24)
    with_baseline = hourly_totals.withColumns(
        {
            "baseline_hours": F.count("*").over(baseline_window),
            "baseline_sum": money.total("hour_total", baseline_window),
            "deviation": F.stddev_samp(money.as_double("hour_total")).over(
                baseline_window
            ),
        }
    )
    mean = money.mean("baseline_sum", "baseline_hours")
    scored = with_baseline.select(
        period_start(F.col("hour"), HOUR).alias("hour_start"),
        "hour_total",
        "baseline_hours",
        mean.alias("baseline_mean"),
        safe_divide(money.as_double("hour_total") - mean, F.col("deviation")).alias(
            "z_score"
        ),
    )
    return scored.where(
        (F.col("baseline_hours") >= min_samples) & (F.col("z_score") > z_threshold)
    )


def dimension_breakdown(
    purchases: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Compute revenue for every combination of dimensions, with the grouping set in ``grouped_by``.

    Events are pre-aggregated because a cube replicates each input row once per grouping set.
    """
    pre_aggregated = purchases.groupBy(*dimensions).agg(
        *sales_aggregates("total", "transactions"), F.count("amount").alias("amounts")
    )
    grouped_by = F.concat_ws(
        ",", *[F.when(F.grouping(name) == 0, name) for name in dimensions]
    )
    cube = pre_aggregated.cube(*dimensions).agg(
        grouped_by.alias("grouped_by"),
        money.total("total").alias("amount_total"),
        money.mean(money.total("total"), F.sum("amounts")).alias("avg_amount"),
        F.sum("transactions").alias("transaction_count"),
    )
    return cube.select(
        "grouped_by", *dimensions, "amount_total", "avg_amount", "transaction_count"
    )


def location_rollup(purchases: DataFrame) -> DataFrame:
    """Roll up revenue and distinct customers by city, by country and overall, with each row's share
    of its parent level's revenue."""
    customer_totals = purchases.groupBy(
        F.col("location.country").alias("country"),
        F.col("location.city").alias("city"),
        "customer_id",
    ).agg(*sales_aggregates("total", "transactions"))
    level = F.when(F.grouping("city") == 0, "city").when(
        F.grouping("country") == 0, "country"
    )
    location_totals = customer_totals.rollup("country", "city").agg(
        level.otherwise("all").alias("rollup_level"),
        money.total_or_zero("total").alias("amount_total"),
        F.sum("transactions").alias("transaction_count"),
        F.count_distinct("customer_id").alias("customer_count"),
    )
    parent_key = F.when(F.col("rollup_level") == "city", F.col("country"))
    parent_total = money.total(
        "amount_total", Window.partitionBy("rollup_level", parent_key)
    )
    share = F.when(
        F.col("rollup_level") != "all", money.fraction_of("amount_total", parent_total)
    )
    return location_totals.select(
        "rollup_level",
        "country",
        "city",
        "amount_total",
        "transaction_count",
        "customer_count",
        share.alias("parent_share"),
    )


def top_products(purchases: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top products by revenue in each category, breaking ties by product ID."""
    valid = purchases.where(F.isnotnull("product_category") & F.isnotnull("product_id"))
    products = valid.groupBy("product_category", "product_id").agg(
        money.total_or_zero("amount").alias("product_total"),
        sum_or_zero("quantity").alias("units"),
        F.count("event_id").alias("transaction_count"),
    )
    order_by = [F.desc("product_total"), "product_id"]
    return top_per_group(
        products, ["product_category"], order_by, limit, "product_rank"
    ).select(
        "product_category",
        "product_rank",
        "product_id",
        "product_total",
        "units",
        "transaction_count",
    )


def high_value_purchases(purchases: DataFrame, quantile: float = 0.99) -> DataFrame:
    """Return purchases whose amount exceeds the exact ``quantile`` for their category."""
    purchases = purchases.withColumn("amount", money.as_double("amount"))
    thresholds = exact_quantiles(
        purchases,
        ["product_category"],
        "amount",
        {"threshold": quantile},
        bucket_width=100,
    )
    joined = purchases.join(
        broadcast_if_small(materialize(thresholds)), "product_category"
    )
    return joined.where(F.col("amount") > F.col("threshold")).select(
        "batch_id", "event_id", "customer_id", "product_category", "amount", "threshold"
    )


def discount_impact(purchases: DataFrame) -> DataFrame:
    """Compare gross (list price) and net (recorded) revenue per date and category."""
    quantity = F.col("quantity")
    unit_price = F.col("unit_price")
    priced = purchases.where(
        quantity.isNotNull() & is_finite(unit_price) & is_finite(F.col("total_amount"))
    )
    totals = priced.groupBy("event_date", "product_category").agg(
        F.count("*").alias("event_count"),
        F.count_if(is_discounted()).alias("discounted_count"),
        money.total(money.base_amount(quantity, unit_price)).alias("gross_total"),
        money.total("amount").alias("net_total"),
    )
    discount = money.subtract("gross_total", "net_total")
    return totals.withColumns(
        {
            "discount_total": discount,
            "discount_rate": money.fraction_of(discount, "gross_total"),
        }
    )
