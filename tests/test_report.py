"""Tests for stored-event and streaming reports, using two sample batches with hand-computed results."""

from datetime import date
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    utc_timestamp,
    delete_last_commit,
    make_purchases_df,
    make_sale,
    values,
)
from tillstream.operators import batches, sales
from tillstream.operators.report import (
    sort_report_lines,
    render_report,
    build_stored_reports,
)
from tillstream.streaming.consumer import ReportJob

DAY = date(2025, 6, 26)
AMOUNTS = {
    1: {
        "Electronics": [6611.35, 2166.30, 2321.64, 509.59, 4983.68],
        "Sports": [887.79, 200.00, 177.71],
        "Clothing": [599.44],
    },
    2: {
        "Home": [272.83, 1000.00, 1000.00, 987.88],
        "Clothing": [522.28, 300.00, 293.14],
        "Sports": [789.18, 286.46],
        "Books": [100.00, 124.88],
    },
}


def make_batch(batch_id: int) -> list[dict]:
    category_amounts = [
        (category, amount)
        for category, amounts in AMOUNTS[batch_id].items()
        for amount in amounts
    ]
    return [
        make_sale(
            amount,
            f"07:1{batch_id}:{index:02}",
            str(DAY),
            batch_id=batch_id,
            product_category=category,
        )
        for index, (category, amount) in enumerate(category_amounts)
    ]


@pytest.fixture
def sample(spark):
    return make_purchases_df(spark, *make_batch(1), *make_batch(2))


def test_batch_summary_aggregates_per_batch_and_daily_stats_per_day(sample):
    assert values(batches.batch_daily_summary(sample, utc_timestamp("07:15:00"))) == [
        (1, "2024-01-01 07:15:00", DAY, 18457.50, 18457.50, 9),
        (2, "2024-01-01 07:15:00", DAY, 5676.65, 24134.15, 11),
    ]
    assert values(sales.daily_stats(sample)) == [
        (DAY, 24134.15, 20, 24134.15 / 20, 6611.35, 100.0)
    ]


def test_category_metrics_and_trend_across_batches(sample):
    breakdown_df = batches.category_breakdown(sample)
    assert values(
        batches.category_share(breakdown_df), "batch_id", "share_percent"
    ) == [
        *((1, share) for share in (3.2, 6.9, 89.9)),
        *((2, share) for share in (4.0, 18.9, 19.6, 57.4)),
    ]
    assert values(batches.leading_category(breakdown_df)) == [
        (1, "Electronics", 16592.56, None, None),
        (2, "Home", 3260.71, "Electronics", True),
    ]
    new_categories_df = batches.new_categories(breakdown_df).where("batch_id = 2")
    assert values(new_categories_df, "product_category") == [("Books",), ("Home",)]
    assert values(batches.batch_trend(sample)) == [
        (1, 9, 18457.50, 2050.83, None),
        (2, 11, 5676.65, 516.06, 2),
    ]


def test_render_report(spark):
    purchases_df = make_purchases_df(
        spark,
        make_sale(1200.5),
        make_sale(34.0, event_id=None, product_category="Food"),
    )
    report_df = build_stored_reports(
        purchases_df, utc_timestamp("10:00:05"), "Asia/Jakarta"
    )
    assert render_report(report_df, 0).replace("=" * 80, "==") == "\n".join(
        [
            "==",
            "PURCHASE REPORT - BATCH 0",
            "==",
            "",
            "DAILY AGGREGATION SUMMARY:",
            "+-------------------+----------+-----------+-------------+-----------------+",
            "|Timestamp          |Date      |Daily_Total|Running_Total|Transaction_Count|",
            "+-------------------+----------+-----------+-------------+-----------------+",
            "|2024-01-01 17:00:05|2024-01-01|1234.50    |1234.50      |1                |",
            "+-------------------+----------+-----------+-------------+-----------------+",
            "",
            "BATCH DETAILS:",
            "+----------+-----------+----------------+------------+-------------------+",
            "|event_id  |customer_id|product_category|total_amount|event_time         |",
            "+----------+-----------+----------------+------------+-------------------+",
            "|purchase_1|customer_1 |Books           |1200.50     |2024-01-01 17:00:00|",
            "|NULL      |customer_1 |Food            |34.00       |2024-01-01 17:00:00|",
            "+----------+-----------+----------------+------------+-------------------+",
            "",
            "CATEGORY BREAKDOWN:",
            "+----------------+--------------+-----------------+",
            "|product_category|category_total|transaction_count|",
            "+----------------+--------------+-----------------+",
            "|Books           |1200.50       |1                |",
            "|Food            |34.00         |0                |",
            "+----------------+--------------+-----------------+",
            "",
            "==",
            "RUNNING TOTAL: $1,234.50",
            "==",
            "",
        ]
    )
    with pytest.raises(LookupError):
        render_report(report_df, 1)


def test_consumer_preserves_running_total_across_restarts_replays_and_empty_batches(
    feed, folder
):
    printed = []

    def make_consumer() -> ReportJob:
        return ReportJob(
            folder / "output", folder / "checkpoint", console=printed.append
        )

    feed.run(make_consumer(), *make_batch(1))
    feed.run(make_consumer())
    assert len(printed) == 1
    rows_before_replay = values(feed.run(make_consumer(), *make_batch(2)))
    delete_last_commit(make_consumer())
    report_df = feed.run(make_consumer())

    assert values(report_df) == rows_before_replay
    assert values(report_df.where("section = 'footer'"), "batch_id", "label") == [
        (0, "RUNNING TOTAL: $18,457.50"),
        (2, "RUNNING TOTAL: $24,134.15"),
    ]
    assert report_df.where("batch_id = 2 AND section = 'details'").count() == 10
    assert len(printed) == 3 and printed[1] == printed[2]
    assert values(make_consumer().ledger.coverage()) == [(0, 20, 0, 19, 24134.15)]


def test_written_reports_preserve_section_order(sample, tmp_path):
    sort_report_lines(build_stored_reports(sample)).write.parquet(
        str(tmp_path / "reports")
    )
    lines = pq.read_table(tmp_path / "reports").to_pylist()
    for batch_id in AMOUNTS:
        sections = (line["section"] for line in lines if line["batch_id"] == batch_id)
        assert [name for name, _ in groupby(sections)] == [
            "summary",
            "details",
            "categories",
            "footer",
        ]


def test_report_prints_every_date_in_batch(feed, folder):
    printed = []
    days = [f"2024-01-{day:02}" for day in range(1, 26)]
    job = ReportJob(folder / "output", folder / "checkpoint", console=printed.append)
    feed.run(job, *(make_sale(1.0, day=day) for day in days))
    assert all(f"|{day}|1.00 " in printed[0] for day in days)


def test_spark_job_count_per_micro_batch_is_bounded(spark, feed, folder):
    job = ReportJob(folder / "output", folder / "checkpoint", console=None)
    feed.run(job, *make_batch(1))
    feed.add(*make_batch(2))
    query = job.start(feed.topic.subscribe("earliest", job.checkpoint))
    query.awaitTermination()
    assert (
        0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup(query.runId)) <= 7
    )


def test_categories_are_ranked_by_amount_and_then_by_name(spark):
    amount_by_category = {
        "Toys": 5.0,
        "Books": 5.0,
        None: 9.0,
        "Food": None,
        "Home": -1.0,
    }
    events = [
        make_sale(amount, product_category=category)
        for category, amount in amount_by_category.items()
    ]
    ranking_df = batches.category_ranking(
        batches.category_breakdown(make_purchases_df(spark, *events))
    )
    assert values(ranking_df, "category_rank", "product_category") == list(
        enumerate([None, "Books", "Toys", "Home", "Food"], 1)
    )


def test_batch_preview_returns_earliest_events(spark):
    events = [
        make_sale(1.0, timestamp=None),
        make_sale(2.0, "10:00:01.9"),
        make_sale(3.0, "09:00:00"),
    ]
    preview_df = batches.batch_preview(make_purchases_df(spark, *events), limit=2)
    assert values(preview_df, "line_no", "total_amount", "event_time") == [
        (1, 3.0, "2024-01-01 09:00:00"),
        (2, 2.0, "2024-01-01 10:00:01"),
    ]


def test_running_total_is_unchanged_across_empty_batches(spark):
    events = [
        make_sale(float(batch_id), batch_id=batch_id) for batch_id in (1, 2, 6, 8)
    ]
    empty_ranges_df = batches.find_empty_batch_ranges(make_purchases_df(spark, *events))
    assert values(empty_ranges_df) == [(3, 5, 3, 3.0), (7, 7, 1, 9.0)]


def test_running_total_includes_finite_amounts_of_any_magnitude(spark):
    amounts = {1: [1e26, 1.0], 2: [1e300, 0.1, -1e300, 0.2], 3: [-1e26]}
    events = [
        make_sale(amount, batch_id=batch_id)
        for batch_id in amounts
        for amount in amounts[batch_id]
    ]
    assert values(batches.running_total(make_purchases_df(spark, *events))) == [
        (1, 1e26, 1e26),
        (2, 0.3, 1e26),
        (3, -1e26, 1.3),
    ]
