"""Publish purchase events, consume them from a topic and analyse the stored data."""

import argparse
import inspect
import signal
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import fields
from datetime import datetime
from functools import partial
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.money import cast_money_columns_to_double
from tillstream.logs import configure_logging
from tillstream.operators.events import as_purchases
from tillstream.operators.merges import DailyStatsTable, backfill
from tillstream.plans import catalog
from tillstream.schema import PENDING_PURCHASE_SCHEMA
from tillstream.session import open_session
from tillstream.settings import Settings
from tillstream.sources.files import Folder
from tillstream.sources.tables import read_table, stream_parquet, stream_table
from tillstream.streaming import archive, customers, delivery, quality, sales
from tillstream.streaming.consumer import ReportJob
from tillstream.streaming.job import StreamJob
from tillstream.streaming.ledger import RunningTotalJob
from tillstream.streaming.producer import PublishJob
from tillstream.streaming.progress import record_progress
from tillstream.streaming.validated_stats import ValidatedStatsJob

JOBS: dict[str, type[StreamJob]] = {
    "report": ReportJob,
    "running-total": RunningTotalJob,
    "daily-stats": sales.DailyStatsJob,
    "category-totals": sales.CategoryTotalsJob,
    "leaderboard": sales.LeaderboardJob,
    "window-totals": sales.ClosedWindowsJob,
    "sliding-totals": sales.SlidingTotalsJob,
    "customer-totals": customers.CustomerTotalsJob,
    "sessions": customers.SessionsJob,
    "validate": quality.ValidationJob,
    "validated-stats": ValidatedStatsJob,
    "deduplicate": quality.DeduplicationJob,
    "price-alerts": quality.PriceAlertJob,
    "archive": archive.ArchiveJob,
    "batch-archive": archive.BatchArchiveJob,
    "read-positions": delivery.ReadPositionsJob,
    "delivery-match": delivery.DeliveryMatchJob,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(_format_overview())
        return
    overrides = {
        setting.name: getattr(args, setting.name, None) for setting in fields(Settings)
    }
    try:
        settings = Settings.load(args.settings, **overrides)
    except (OSError, ValueError) as exc:
        parser.error(str(exc))
    configure_logging(settings.log_level, settings.log_json)
    args.run(open_session(f"tillstream {args.command}", settings.spark), settings, args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillstream", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(
            name,
            parents=[*parents, _build_settings_parser()],
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        return subparser

    publish_parser = add_command("publish", _publish, _build_job_parser())
    publish_parser.add_argument(
        "--pending", required=True, help="Parquet file or folder of purchases"
    )

    add_command("consume", _consume, _build_job_parser())

    stream_parser = add_command(
        "stream", _stream, _build_job_parser(), _build_parameter_parser()
    )
    stream_parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="see the list command"
    )
    stream_parser.add_argument(
        "--data", default=".", help="data folder with price_bands or publish_log"
    )

    show_parser = add_command("show", _show)
    show_parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="see the list command"
    )
    show_parser.add_argument(
        "--output", required=True, help="folder of the job's table"
    )

    query_parser = add_command("query", _query, _build_parameter_parser())
    query_parser.add_argument(
        "name", choices=catalog(), metavar="QUERY", help="see the list command"
    )
    query_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    query_parser.add_argument(
        "--output", help="new folder for the result; default: show its first rows"
    )
    query_parser.add_argument(
        "--report-time", type=datetime.fromisoformat, help="default: now"
    )

    backfill_parser = add_command("backfill", _backfill)
    backfill_parser.add_argument(
        "--events", required=True, help="folder of stored events to add to"
    )

    merge_parser = add_command("merge-daily", _merge_daily)
    merge_parser.add_argument(
        "--events", required=True, help="Parquet file or folder of new events"
    )
    merge_parser.add_argument(
        "--delivery", required=True, type=int, help="their number; must rise"
    )
    merge_parser.add_argument(
        "--output", required=True, help="folder of the daily table"
    )

    subparsers.add_parser("list", help="Show the streaming jobs and the queries.")
    return parser


def _build_settings_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    group = parser.add_argument_group("settings")
    group.add_argument(
        "--settings", metavar="FILE", help="TOML file with any of the following"
    )
    for setting in fields(Settings):
        if setting.metadata:
            value_type = setting.metadata["kind"]
            group.add_argument(
                "--" + setting.name.replace("_", "-"),
                help=f"{setting.metadata['description']} (default: {setting.default})",
                **(
                    {"action": argparse.BooleanOptionalAction}
                    if value_type is bool
                    else {"type": value_type}
                ),
            )
    return parser


def _build_job_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("--output", required=True, help="folder of the job's table")
    parser.add_argument(
        "--checkpoint", required=True, help="folder of its progress and state"
    )
    parser.add_argument(
        "--once", action="store_true", help="work off what is there, then end"
    )
    parser.add_argument(
        "--progress", help="folder in which to record each micro-batch's timings"
    )
    return parser


def _build_parameter_parser() -> argparse.ArgumentParser:
    def parameter(text: str) -> tuple[str, str | int]:
        name, value = text.split("=", 1)
        return name, int(value) if value.isdigit() else value

    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--with",
        dest="parameters",
        metavar="NAME=VALUE",
        type=parameter,
        action="append",
        default=[],
        help="a parameter of the job or query, such as lateness='5 minutes'",
    )
    return parser


def _publish(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Price pending purchases and publish them to the topic, keyed by customer."""
    job = _make_job(PublishJob, spark, settings, args, topic=settings.open_topic(spark))
    _run(
        job,
        args,
        stream_parquet(
            spark, args.pending, PENDING_PURCHASE_SCHEMA, settings.batch_limit
        ),
    )
    print(f"Published {job.published} records")


def _consume(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Consume the topic and print a report for each micro-batch."""
    job = _make_job(
        ReportJob, spark, settings, args, console=partial(print, flush=True)
    )
    _run(job, args, _subscribe(job, settings))


def _stream(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Run a streaming job on the topic."""
    job_class = JOBS[args.job]
    parameters = dict(args.parameters)
    extra_streams = []
    if job_class is quality.PriceAlertJob:
        parameters["price_bands"] = read_table(spark, args.data, "price_bands")
    if job_class is delivery.DeliveryMatchJob:
        parameters["backlog"] = read_table(spark, args.data, "publish_log")
        extra_streams.append(stream_table(spark, args.data, "publish_log"))
    job = _make_job(job_class, spark, settings, args, **parameters)
    _run(job, args, _subscribe(job, settings), *extra_streams)


def _show(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Show the first rows of a streaming job's output table, even while the job is running."""
    cast_money_columns_to_double(JOBS[args.job].read(Folder(spark, args.output))).show(
        truncate=40
    )


def _query(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Run one of the named queries on a data folder."""
    query = catalog()[args.name]
    common_kwargs = _filter_supported_kwargs(
        query, zone=settings.zone, report_time=args.report_time
    )
    result_df = query(spark, args.data, **{**common_kwargs, **dict(args.parameters)})
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def _backfill(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    """Backfill an events table with missing events from the topic."""
    actions_df = backfill(
        Folder(spark, args.events), settings.open_topic(spark).records()
    )
    actions_df.groupBy("merge_action").count().orderBy("merge_action").show()


def _merge_daily(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    """Merge a delivery of events into a table of daily statistics."""
    table = DailyStatsTable(Folder(spark, args.output))
    table.merge(
        args.delivery, as_purchases(spark.read.parquet(args.events), settings.zone)
    )
    table.read().groupBy("merge_action").count().orderBy("merge_action").show()


def _make_job(
    kind: type[StreamJob],
    spark: SparkSession,
    settings: Settings,
    args: argparse.Namespace,
    **parameters: object,
) -> StreamJob:
    return kind(
        Folder(spark, args.output),
        Folder(spark, args.checkpoint),
        trigger=None if args.once else settings.trigger,
        **{**_filter_supported_kwargs(kind, zone=settings.zone), **parameters},
    )


def _filter_supported_kwargs(target: Callable, **kwargs: object) -> dict[str, object]:
    supported_params = inspect.signature(target).parameters
    return {name: value for name, value in kwargs.items() if name in supported_params}


def _subscribe(job: StreamJob, settings: Settings) -> DataFrame:
    topic = settings.open_topic(job.spark)
    return topic.subscribe(settings.start_position(job.spark), job.checkpoint)


def _run(job: StreamJob, args: argparse.Namespace, *streams: DataFrame) -> None:
    with ExitStack() as stack:
        if args.progress:
            stack.enter_context(
                record_progress(job.checkpoint, Folder(job.spark, args.progress))
            )
        job.run(*streams, stop=stack.enter_context(_stop_on_signal()))


@contextmanager
def _stop_on_signal() -> Iterator[Event]:
    """Yield a stop event set on SIGINT (Ctrl+C) or SIGTERM, so the in-flight batch can finish."""
    stop_event = Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _format_overview() -> str:
    def format_section(title: str, entries: dict[str, Callable]) -> str:
        lines = [
            f"  {name:28} {entry.__doc__.splitlines()[0]}"
            for name, entry in entries.items()
        ]
        return "\n".join([title, *lines])

    return f"{format_section('Streaming jobs:', JOBS)}\n\n{format_section('Queries:', catalog())}"
