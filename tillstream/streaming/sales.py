"""Streaming jobs that maintain sales aggregates from the topic."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.money import MONEY_TYPE, cast_money_columns_to_double
from tillstream.operators.batches import (
    TOP_CATEGORIES_LIMIT,
    category_breakdown,
    category_ranking,
    sales_aggregates,
)
from tillstream.operators.events import decode_purchases, with_report_time
from tillstream.operators.sales import daily_stats, window_totals
from tillstream.streaming.job import AppendJob, SnapshotJob, UpsertJob
from tillstream.streaming.watermarks import with_shifted_watermark, restore_timestamps


@dataclass
class DailyStatsJob(SnapshotJob):
    """Maintain exact running statistics per date. With no watermark, late events always count."""

    zone: str = "UTC"

    columns = (
        "timestamp timestamp, event_date date, daily_total double, "
        "transaction_count bigint, avg_transaction_amount double, "
        "max_transaction_amount double, min_transaction_amount double"
    )

    def transform(self, records: DataFrame) -> DataFrame:
        return cast_money_columns_to_double(
            with_report_time(daily_stats(decode_purchases(records, zone=self.zone)))
        )


@dataclass
class CategoryTotalsJob(UpsertJob):
    """Upsert the sales total, transaction count and record count per date and category."""

    zone: str = "UTC"

    key = ("event_date", "product_category")
    columns = (
        f"event_date date, product_category string, category_total {MONEY_TYPE}, "
        "transaction_count bigint, record_count bigint"
    )

    def transform(self, records: DataFrame) -> DataFrame:
        grouped_purchases = decode_purchases(
            records, "product_category", zone=self.zone
        ).groupBy(*self.key)
        return grouped_purchases.agg(
            *sales_aggregates("category_total"), F.count("*").alias("record_count")
        )


@dataclass
class LeaderboardJob(SnapshotJob):
    """Maintain a leaderboard of each day's top categories."""

    zone: str = "UTC"
    limit: int = TOP_CATEGORIES_LIMIT

    columns = (
        "event_date date, category_rank int, product_category string, "
        "category_total double, transaction_count bigint"
    )

    def transform(self, records: DataFrame) -> DataFrame:
        purchases_df = decode_purchases(records, "product_category", zone=self.zone)
        return category_breakdown(purchases_df, by="event_date")

    def finish(self, batch_df: DataFrame) -> DataFrame:
        return cast_money_columns_to_double(
            category_ranking(batch_df, by="event_date", limit=self.limit)
        )


@dataclass
class ClosedWindowsJob(AppendJob):
    """Append each event-time window's totals once, after the watermark passes the window's end.

    The watermark lags the latest event time by ``lateness``. Closed windows are evicted from the
    state store, and late events for them are dropped.
    """

    length: str = "1 minute"
    lateness: str = "10 minutes"

    columns = (
        "timestamp timestamp, window_start timestamp, window_end timestamp, "
        "window_total double, window_count bigint"
    )

    def transform(self, records: DataFrame) -> DataFrame:
        watermarked_df = with_shifted_watermark(
            decode_purchases(records), "event_timestamp", self.lateness
        )
        totals_df = cast_money_columns_to_double(
            window_totals(watermarked_df, self.length)
        )
        return with_report_time(
            restore_timestamps(totals_df, "window_start", "window_end")
        )


@dataclass
class SlidingTotalsJob(UpsertJob):
    """Upsert revenue per category and sliding window until the watermark closes the window."""

    length: str = "1 hour"
    slide: str = "10 minutes"
    lateness: str = "10 minutes"

    key = ("window_start", "product_category")
    columns = (
        "window_start timestamp, window_end timestamp, product_category string, "
        "window_total double, window_count bigint"
    )

    def transform(self, records: DataFrame) -> DataFrame:
        purchases_df = decode_purchases(records, "product_category")
        watermarked_df = with_shifted_watermark(
            purchases_df, "event_timestamp", self.lateness
        )
        totals_df = window_totals(
            watermarked_df, self.length, self.slide, by=["product_category"]
        )
        return restore_timestamps(
            cast_money_columns_to_double(totals_df), "window_start", "window_end"
        )
