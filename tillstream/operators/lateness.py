"""Ingestion latency metrics and audits of the late events a watermark would drop."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions import money
from tillstream.functions.money import sum_or_zero
from tillstream.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    period_number,
    period_start,
)
from tillstream.operators.codec import decode_events
from tillstream.operators.cumulative import Running, with_running_aggregates
from tillstream.operators.events import with_event_time
from tillstream.operators.ranking import exact_quantiles
from tillstream.sources.files import materialize


def ingest_latency(
    records: DataFrame, trigger_seconds: int = 10, late_after_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Compute throughput, peak records per trigger and exact delay percentiles by arrival hour."""
    # Decoding is expensive, so materialize the few columns needed by the two passes below.
    arrivals = materialize(
        with_event_time(decode_events(records, ["timestamp"])).select(
            period_number("arrived_at", HOUR).alias("hour"),
            period_number("arrived_at", trigger_seconds).alias("interval"),
            micros_between("event_timestamp", "arrived_at").alias("delay"),
        )
    )
    interval_stats = arrivals.groupBy("hour", "interval").agg(
        F.count("*").alias("records"),
        F.max("delay").alias("longest"),
        F.count_if(F.col("delay") > late_after_seconds * MICROS_PER_SECOND).alias(
            "late"
        ),
    )
    hourly_stats = interval_stats.groupBy("hour").agg(
        F.sum("records").alias("record_count"),
        F.max("records").alias("peak_records"),
        F.max("longest").alias("max_delay_us"),
        F.sum("late").alias("late_count"),
    )
    quantiles = {"median_delay_us": 0.5, "p95_delay_us": 0.95}
    delays = exact_quantiles(
        arrivals, ["hour"], "delay", quantiles, bucket_width=MICROS_PER_SECOND
    )
    return hourly_stats.join(delays, "hour", "left").select(
        period_start(F.col("hour"), HOUR).alias("hour_start"),
        "record_count",
        "peak_records",
        *quantiles,
        "max_delay_us",
        "late_count",
    )


def late_event_audit(
    purchases: DataFrame, lateness_minutes: Sequence[int] = (1, 10, 60, 1440)
) -> DataFrame:
    """Summarize the events that one-minute windows would drop, per date and allowed lateness.

    An event is dropped if its window ends at or before the watermark when its batch arrives. The
    watermark is the maximum event time of all earlier batches minus the allowed lateness.
    """
    timestamped = purchases.where(F.isnotnull("event_timestamp"))
    minute = period_number("event_timestamp", MINUTE).alias("minute")
    window_totals = timestamped.groupBy("batch_id", "event_date", minute).agg(
        F.count("*").alias("events"), money.total("amount").alias("amount")
    )
    running_max = {"newest_minute": Running.highest("minute", before=True)}
    window_totals = with_running_aggregates(
        window_totals, "batch_id", running_max, block_bits=(6,)
    )

    scenarios = window_totals.withColumn(
        "lateness_minutes", F.explode(F.lit(list(lateness_minutes)))
    )
    is_late = F.col("minute") + 1 <= F.col("newest_minute") - F.col("lateness_minutes")
    return scenarios.groupBy("event_date", "lateness_minutes").agg(
        F.sum("events").alias("event_count"),
        sum_or_zero(F.when(is_late, F.col("events"))).alias("late_count"),
        F.count_distinct(F.when(is_late, F.col("minute"))).alias("late_windows"),
        money.total_or_zero(F.when(is_late, F.col("amount"))).alias("late_total"),
    )
