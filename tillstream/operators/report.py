"""Micro-batch reports as DataFrames and console text, for both live and stored batches."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillstream.functions import money
from tillstream.functions.times import format_timestamp, report_timestamp
from tillstream.operators.batches import (
    PREVIEW_EVENTS_LIMIT,
    category_ranking,
    sales_aggregates,
)
from tillstream.operators.cumulative import Running, with_running_aggregates
from tillstream.operators.ranking import top_per_group

SECTIONS = ("summary", "details", "categories", "footer")

REPORT_LINE_SCHEMA = (
    f"section string, line_no int, label string, amount {money.MONEY_TYPE}, transaction_count bigint, "
    "customer_id string, product_category string, event_time string, report_time string"
)

_DETAIL_COLUMNS = ("amount", "customer_id", "product_category")
_SEPARATOR = "=" * 80


def build_stored_reports(
    purchases: DataFrame, report_time: datetime | None = None, zone: str = "UTC"
) -> DataFrame:
    """Build each batch's report, one row per line: ``batch_id`` plus :data:`REPORT_LINE_SCHEMA`.

    A line's ``label`` is the date in the summary, the event id in the details, the category in the
    ranking and the full text in the footer. The purchases are scanned twice: once for the details,
    and once for the totals by date and category from which the other sections are derived.
    """
    partial_aggs = _pre_aggregate(purchases).repartition("batch_id")
    daily_totals = with_running_aggregates(
        _summary_lines(partial_aggs),
        "batch_id",
        {"running_total": Running.amount("amount")},
    )
    return _lines(partial_aggs, daily_totals, purchases, report_time, zone)


def build_live_report(
    purchases: DataFrame,
    running_total: Column,
    report_time: datetime | None = None,
    zone: str = "UTC",
) -> DataFrame:
    """Like :func:`build_stored_reports`, but for a single batch with a known ``running_total``.

    The aggregation runs in parallel, then a single task formats the few resulting rows.
    """
    partial_aggs = _pre_aggregate(purchases).coalesce(1)
    daily_totals = _summary_lines(partial_aggs).withColumn(
        "running_total", running_total
    )
    earliest_events = purchases.orderBy(*_detail_order()).limit(PREVIEW_EVENTS_LIMIT)
    return _lines(
        partial_aggs, daily_totals, earliest_events, report_time, zone
    ).coalesce(1)


def _pre_aggregate(purchases: DataFrame) -> DataFrame:
    grouped = purchases.groupBy("batch_id", "event_date", "product_category")
    return grouped.agg(*sales_aggregates("amount"))


def _lines(
    partial_aggs: DataFrame,
    daily_totals: DataFrame,
    events: DataFrame,
    report_time: datetime | None,
    zone: str,
) -> DataFrame:
    section_dfs = (
        _summary_and_footer_lines(daily_totals),
        _detail_lines(events, zone).withColumn("section", F.lit("details")),
        _category_lines(partial_aggs).withColumn("section", F.lit("categories")),
    )
    lines = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), section_dfs
    )
    return lines.select(
        "batch_id",
        "section",
        "line_no",
        "label",
        "amount",
        "transaction_count",
        "customer_id",
        "product_category",
        "event_time",
        format_timestamp(report_timestamp(report_time), zone).alias("report_time"),
    )


def sort_report_lines(lines: DataFrame) -> DataFrame:
    """Repartition by batch and sort each report by section and line number for writing."""
    section_number = F.array_position(F.lit(list(SECTIONS)), F.col("section"))
    return lines.repartition("batch_id").sortWithinPartitions(
        "batch_id", section_number, "line_no"
    )


def _summary_lines(partial_aggs: DataFrame) -> DataFrame:
    daily_totals = partial_aggs.groupBy("batch_id", "event_date").agg(
        *_rollup_aggregates("amount")
    )
    date_window = Window.partitionBy("batch_id").orderBy(F.asc_nulls_last("event_date"))
    return daily_totals.withColumn("line_no", F.row_number().over(date_window))


def _detail_order() -> list[Column]:
    return [
        F.asc_nulls_last(name)
        for name in ("event_timestamp", "event_id", *_DETAIL_COLUMNS)
    ]


def _detail_lines(purchases: DataFrame, zone: str) -> DataFrame:
    earliest_events = top_per_group(
        purchases, ["batch_id"], _detail_order(), PREVIEW_EVENTS_LIMIT, "line_no"
    )
    return earliest_events.select(
        "batch_id",
        "line_no",
        F.col("event_id").alias("label"),
        *_DETAIL_COLUMNS,
        format_timestamp("event_timestamp", zone).alias("event_time"),
    )


def _category_lines(partial_aggs: DataFrame) -> DataFrame:
    category_totals = partial_aggs.groupBy("batch_id", "product_category").agg(
        *_rollup_aggregates("category_total")
    )
    return category_ranking(category_totals).withColumnsRenamed(
        {
            "category_rank": "line_no",
            "product_category": "label",
            "category_total": "amount",
        }
    )


def _summary_and_footer_lines(daily_totals: DataFrame) -> DataFrame:
    """Return the summary lines, plus a footer derived from each batch's first summary line."""
    sections = F.expr("if(line_no = 1, array('summary', 'footer'), array('summary'))")
    is_footer = F.col("section") == "footer"
    total = money.zero_if_null("running_total")
    footer = F.concat(F.lit("RUNNING TOTAL: "), money.format_dollars(total))
    return daily_totals.withColumn("section", F.explode(sections)).withColumns(
        {
            "label": F.when(is_footer, footer).otherwise(
                F.col("event_date").cast("string")
            ),
            "amount": F.when(is_footer, total).otherwise(F.col("amount")),
            "transaction_count": F.when(~is_footer, F.col("transaction_count")),
        }
    )


def _rollup_aggregates(total_col: str) -> list[Column]:
    transaction_count = F.sum("transaction_count").alias("transaction_count")
    return [money.total("amount").alias(total_col), transaction_count]


def combine_summaries(lines: DataFrame) -> DataFrame:
    """Aggregate the summaries of multiple reports by date and attach the latest report's footer."""
    latest_footer = lines.where(F.col("section") == "footer").agg(
        F.max_by(F.struct("amount", "label"), "batch_id")
    )
    summaries = lines.where(F.col("section") == "summary")
    by_date = summaries.groupBy(F.col("label").cast("date").alias("event_date"))
    combined = by_date.agg(*_rollup_aggregates("daily_total")).withColumn(
        "last", latest_footer.scalar()
    )
    return combined.withColumns(
        {"running_total": F.col("last.amount"), "footer": F.col("last.label")}
    ).drop("last")


def render_report(lines: DataFrame, batch_id: int) -> str:
    """Render the full report for one batch as text."""
    batch_lines = lines.where(F.col("batch_id") == batch_id).withColumn(
        "amount", money.format_amount("amount")
    )
    rows = sorted(batch_lines.toLocalIterator(), key=lambda row: row.line_no)
    if not rows:
        raise LookupError(f"There is no report of batch {batch_id}")
    summary, details, categories, (footer,) = (
        [row for row in rows if row.section == section] for section in SECTIONS
    )
    return "\n\n".join(
        [
            f"{_SEPARATOR}\nPURCHASE REPORT - BATCH {batch_id}\n{_SEPARATOR}",
            _render_summary(summary, footer),
            _render_table(
                "BATCH DETAILS",
                (
                    "event_id",
                    "customer_id",
                    "product_category",
                    "total_amount",
                    "event_time",
                ),
                [
                    (
                        row.label,
                        row.customer_id,
                        row.product_category,
                        row.amount,
                        row.event_time,
                    )
                    for row in details
                ],
            ),
            _render_table(
                "CATEGORY BREAKDOWN",
                ("product_category", "category_total", "transaction_count"),
                [(row.label, row.amount, row.transaction_count) for row in categories],
            ),
            f"{_SEPARATOR}\n{footer.label}\n{_SEPARATOR}\n",
        ]
    )


def _render_summary(summary: Sequence[Row], footer: Row) -> str:
    return _render_table(
        "DAILY AGGREGATION SUMMARY",
        ("Timestamp", "Date", "Daily_Total", "Running_Total", "Transaction_Count"),
        [
            (
                row.report_time,
                row.label,
                row.amount,
                footer.amount,
                row.transaction_count,
            )
            for row in summary
        ],
    )


def _render_table(
    title: str, header: Sequence[str], rows: Sequence[Sequence[object]]
) -> str:
    cells = [
        header,
        *(["NULL" if value is None else str(value) for value in row] for row in rows),
    ]
    widths = [max(map(len, column)) for column in zip(*cells)]
    border = "+" + "+".join("-" * width for width in widths) + "+"
    header_line, *body_lines = (
        "|" + "|".join(map(str.ljust, row, widths)) + "|" for row in cells
    )
    return "\n".join([f"{title}:", border, header_line, border, *body_lines, border])
