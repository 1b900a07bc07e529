"""Multi-batch tests for streaming jobs: restarts, batch replays, late events and bounded state."""

import time
from datetime import date
from threading import Event

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    make_arrow_table,
    utc_timestamp,
    make_event,
    delete_last_commit,
    make_df,
    make_record,
    records,
    make_sale,
    values,
)
from tests.comparison import STATEMENTS, assert_matches_sql, assert_same_table, run_sql
from tests.odd_tables import generate_edge_case_rows, write_tables
from tillstream.functions.money import cast_money_columns_to_double
from tillstream.operators.delivery import find_hot_positions
from tillstream.plans import jobs, streams
from tillstream.schema import PRICE_BAND_SCHEMA, PUBLISH_LOG_SCHEMA
from tillstream.sources.tables import read_table, stream_parquet, stream_table
from tillstream.streaming.archive import ArchiveJob
from tillstream.streaming.consumer import ReportJob
from tillstream.streaming.customers import CustomerTotalsJob, SessionsJob
from tillstream.streaming.delivery import DeliveryMatchJob
from tillstream.streaming.ledger import RunningTotalJob
from tillstream.streaming.progress import read_progress, record_progress
from tillstream.streaming.quality import DeduplicationJob, PriceAlertJob, ValidationJob
from tillstream.streaming.recovery import simulate_restart
from tillstream.streaming.replay import replay
from tillstream.streaming.sales import (
    ClosedWindowsJob,
    DailyStatsJob,
    LeaderboardJob,
    SlidingTotalsJob,
)
from tillstream.streaming.validated_stats import ValidatedStatsJob


def make(kind, folder, **parameters):
    return kind(folder / "output", folder / "checkpoint", **parameters)


def progress_recorder(folder):
    return record_progress(folder / "checkpoint", folder / "progress")


def state_rows(folder) -> list[int]:
    metrics = values(read_progress(folder / "progress"), "batch_id", "state_rows")
    return [row_count for _, row_count in metrics]


@pytest.mark.parametrize(
    "kind, query",
    [
        (DailyStatsJob, "streaming_daily_stats"),
        (LeaderboardJob, "streaming_category_ranking"),
        (CustomerTotalsJob, "streaming_customer_totals"),
        (ValidationJob, "validate_and_quarantine"),
        (ValidatedStatsJob, "validated_daily_stats"),
        (PriceAlertJob, "streaming_price_alerts"),
    ],
)
def test_results_are_unaffected_by_batching_restarts_and_replay(
    spark, feed, folder, tmp_path, kind, query
):
    rows = generate_edge_case_rows(seed=1)
    topic_records = rows["topic_records"]
    bands_df = make_df(spark, rows["price_bands"], PRICE_BAND_SCHEMA)
    parameters = {"price_bands": bands_df} if kind is PriceAlertJob else {}

    feed.run(make(kind, folder, **parameters), *topic_records[2::3])
    feed.run(make(kind, folder, **parameters), *topic_records[1::3])
    delete_last_commit(make(kind, folder, **parameters))
    result_df = feed.run(make(kind, folder, **parameters), *topic_records[0::3])

    expected = run_sql(STATEMENTS[query], write_tables(tmp_path, rows))
    assert_same_table(
        cast_money_columns_to_double(result_df).select(expected.column_names).toArrow(),
        expected,
    )


def test_earlier_duplicate_replaces_counted_record(feed, folder):
    for day in (3, 2, 1):
        duplicate = make_record(
            make_sale(10.0 * day, day=f"2024-01-0{day}"),
            arrived_at=utc_timestamp(f"1{day}:00:00"),
        )
        daily_df = feed.run(make(ValidatedStatsJob, folder), duplicate)
    assert values(daily_df) == [
        (date(2024, 1, 1), 10.0, 1, 0),
        (date(2024, 1, 2), 0.0, 0, 1),
        (date(2024, 1, 3), 0.0, 0, 1),
    ]


def test_replacement_scans_only_batch_where_id_first_appeared(feed, folder, tmp_path):
    feed.run(make(ValidatedStatsJob, folder), make_sale(1.0, event_id="other"))
    for path in tmp_path.glob("output/counted/*/*.parquet"):
        path.write_text("made-up damage, which would fail any reader")
    feed.run(make(ValidatedStatsJob, folder), make_sale(2.0))
    daily_df = feed.run(
        make(ValidatedStatsJob, folder),
        make_record(make_sale(4.0), arrived_at=utc_timestamp("09:00:00")),
    )
    assert values(daily_df) == [(date(2024, 1, 1), 5.0, 2, 1)]


def test_daily_totals_accept_iso_timestamp_variants_rejected_by_validator(
    spark, folder
):
    suffixes = {1.0: "Z", 2.0: ".123456789Z", 4.0: "+0100", 8.0: "+01"}
    sales = [
        make_sale(amount, event_id=suffix, timestamp=f"2024-01-01T10:00:00{suffix}")
        for amount, suffix in suffixes.items()
    ]
    daily_df = replay(records(spark, *sales), make(ValidatedStatsJob, folder / "daily"))
    assert values(daily_df) == [(date(2024, 1, 1), 15.0, 4, 0)]
    routed_df = replay(records(spark, *sales), make(ValidationJob, folder / "routed"))
    assert values(routed_df.where("destination = 'valid'"), "total_amount") == [(1.0,)]


@pytest.mark.parametrize(
    "kind, start",
    [
        (ClosedWindowsJob, "window_start"),
        (SlidingTotalsJob, "window_start"),
        (SessionsJob, "session_start"),
    ],
)
def test_pre_epoch_events_are_not_dropped_as_late(feed, folder, kind, start):
    result_df = feed.run(
        make(kind, folder), make_sale(1.0, "20:00:00", "1969-12-31"), make_sale(2.0)
    )
    assert (utc_timestamp("20:00:00", "1969-12-31"),) in values(result_df, start)


@pytest.mark.parametrize("kind", [DailyStatsJob, ClosedWindowsJob])
def test_results_include_processing_timestamp(feed, folder, kind):
    start_time = time.time()
    result_df = feed.run(make(kind, folder), make_sale(1.0), make_sale(2.0, "11:00:00"))
    [(processed_at,)] = values(result_df, "timestamp")
    assert start_time <= processed_at.timestamp() <= time.time()


def test_running_total_continues_after_restarts_and_empty_batches(feed, folder):
    feed.run(make(RunningTotalJob, folder), make_sale(1.0))
    feed.run(make(RunningTotalJob, folder))
    feed.run(make(RunningTotalJob, folder), make_sale(2.0), make_sale(None))
    delete_last_commit(make(RunningTotalJob, folder))
    ledger_df = feed.run(make(RunningTotalJob, folder), make_sale(4.0))
    assert values(ledger_df, "batch_id", "record_count", "running_total") == [
        (0, 1, 1.0),
        (2, 2, 3.0),
        (3, 1, 7.0),
    ]


def test_session_ending_within_watermark_millisecond_is_emitted_in_next_run(
    feed, folder
):
    first_batch = [make_sale(1.0, "10:00:00.000200"), make_sale(2.0, "10:40:00.000700")]
    assert feed.run(make(SessionsJob, folder), *first_batch).isEmpty()
    sessions_df = feed.run(make(SessionsJob, folder), make_sale(4.0, "10:40:00.001"))
    assert values(sessions_df, "session_end", "session_total") == [
        (utc_timestamp("10:30:00.000200"), 1.0)
    ]


def test_late_events_are_counted_until_window_closes(spark, folder):
    batches = [
        [
            make_sale(1.0, "10:00:10"),
            make_sale(2.0, "10:30:00"),
            make_sale(64.0, timestamp=None),
        ],
        [make_sale(4.0, "10:00:59.999999")],
        [make_sale(8.0, "10:00:30"), make_sale(16.0, "10:25:00")],
        [make_sale(32.0, "11:00:00")],
    ]
    topic_records = [
        make_record(sale, arrived_at=utc_timestamp("12:00:00", f"2024-01-0{day}"))
        for day, batch in enumerate(batches, 1)
        for sale in batch
    ]
    with progress_recorder(folder):
        closed_windows_df = replay(
            records(spark, *topic_records), make(ClosedWindowsJob, folder), flush=True
        )

    assert values(
        closed_windows_df, "window_start", "window_total", "window_count"
    ) == [
        (utc_timestamp("10:00:00"), 5.0, 2),
        (utc_timestamp("10:25:00"), 16.0, 1),
        (utc_timestamp("10:30:00"), 2.0, 1),
    ]
    progress_df = read_progress(folder / "progress")
    assert values(
        progress_df, "batch_id", "input_rows", "state_rows", "dropped_as_late"
    ) == [
        (0, 3, 2, 0),
        (1, 1, 1, 0),
        (2, 2, 2, 1),
        (3, 1, 3, 0),
        (4, 0, 1, 0),
    ]


def test_open_windows_survive_a_restart(feed, folder):
    assert feed.run(
        make(ClosedWindowsJob, folder), make_sale(1.0, "10:00:10")
    ).isEmpty()
    closed_windows_df = feed.run(
        make(ClosedWindowsJob, folder),
        make_sale(2.0, "10:00:20"),
        make_sale(4.0, "10:11:00"),
    )
    assert values(closed_windows_df, "window_end", "window_total") == [
        (utc_timestamp("10:01:00"), 3.0)
    ]


def test_sliding_windows_are_updated_then_evicted_from_state(feed, folder):
    with progress_recorder(folder):
        feed.run(make(SlidingTotalsJob, folder), make_sale(1.0, "10:05:00"))
        second_batch = [make_sale(2.0, "10:15:00"), make_sale(4.0, "20:00:00")]
        totals_df = feed.run(make(SlidingTotalsJob, folder), *second_batch)
    ordered_totals = [
        total for _, total in values(totals_df, "window_start", "window_total")
    ]
    assert ordered_totals == [1.0, *[3.0] * 5, 2.0, *[4.0] * 6]
    assert state_rows(folder)[-1] == 6


def test_session_spans_restarts_and_is_emitted_after_closing(feed, folder):
    with progress_recorder(folder):
        anonymous_sale = make_sale(9.0, "23:00:00", customer_id=None)
        assert feed.run(
            make(SessionsJob, folder), make_sale(1.0, "10:00:00"), anonymous_sale
        ).isEmpty()
        second_batch = [
            make_sale(2.0, "10:30:00"),
            make_sale(4.0, "11:00:00.000001"),
            make_sale(8.0, "11:10:00"),
        ]
        sessions_df = feed.run(make(SessionsJob, folder), *second_batch)
    assert values(sessions_df) == [
        ("customer_1", utc_timestamp("10:00:00"), utc_timestamp("11:00:00"), 2, 3.0)
    ]
    assert state_rows(folder)[-1] == 1


def test_deduplicates_across_restarts_and_keeps_all_null_ids(feed, folder):
    first_batch = [
        make_event(event_id=event_id) for event_id in ("a", "a", None, None, "", "0 2")
    ]
    feed.run(make(DeduplicationJob, folder), *first_batch)
    delete_last_commit(make(DeduplicationJob, folder))
    old_record = make_record(
        make_event(event_id="b", timestamp=None),
        arrived_at=utc_timestamp("00:00:00", "2020-01-01"),
    )
    deduplicated_df = feed.run(
        make(DeduplicationJob, folder), make_event(event_id="a"), old_record
    )
    assert [event_id for (event_id,) in values(deduplicated_df, "event_id")] == [
        None,
        None,
        "",
        "0 2",
        "a",
        "b",
    ]


def test_deduplication_state_expires_but_not_from_downtime_alone(feed, folder):
    for event_id in "aabca":
        job = make(DeduplicationJob, folder, memory="1 millisecond")
        deduplicated_df = feed.run(job, make_event(event_id=event_id))
    assert values(deduplicated_df, "batch_id", "event_id") == [
        (0, "a"),
        (2, "b"),
        (3, "c"),
        (4, "a"),
    ]


def test_deduplication_keeps_one_intact_record_per_id(spark, tmp_path):
    data_dir = write_tables(tmp_path, generate_edge_case_rows())
    deduplicated = streams.streaming_deduplicate(spark, data_dir).toArrow()
    source = run_sql(STATEMENTS["decode_events"], data_dir).select(
        deduplicated.column_names
    )
    ids = source["event_id"].to_pylist()
    expected_ids = [*set(ids) - {None}, *[None] * ids.count(None)]
    assert sorted(deduplicated["event_id"].to_pylist(), key=repr) == sorted(
        expected_ids, key=repr
    )
    intact_rows = set(map(repr, deduplicated.to_pylist())) & set(
        map(repr, source.to_pylist())
    )
    assert len(intact_rows) == deduplicated.num_rows


def test_late_event_is_archived_in_its_event_date_partition(feed, folder):
    feed.run(make(ArchiveJob, folder), make_sale(1.0), make_sale(2.0, day="2024-01-02"))
    delete_last_commit(make(ArchiveJob, folder))
    archive_df = feed.run(make(ArchiveJob, folder), make_sale(4.0), b"made-up junk")
    assert values(archive_df, "event_date", "total_amount") == [
        (None, None),
        (date(2024, 1, 1), 1.0),
        (date(2024, 1, 1), 4.0),
        (date(2024, 1, 2), 2.0),
    ]
    assert "event_date=2024-01-01" in (folder / "output").names()


def test_archive_combines_small_input_files_into_one_per_date(feed, folder):
    for _ in range(3):
        feed.add(make_sale(1.0), make_sale(2.0, day="2024-01-02"))
    assert len(feed.run(make(ArchiveJob, folder)).inputFiles()) == 2


def test_record_joins_acknowledgement_only_within_time_bound(
    spark, feed, folder, tmp_path
):
    (tmp_path / "log").mkdir()
    job = make(DeliveryMatchJob, folder)
    topic_stream = feed.topic.subscribe("earliest", job.checkpoint)
    log_stream = stream_parquet(spark, tmp_path / "log", PUBLISH_LOG_SCHEMA)
    log_rows = [
        {
            "log_level": "info",
            "partition_id": 0,
            "record_offset": offset,
            "logged_at": utc_timestamp(logged_at),
        }
        for offset, logged_at in enumerate(["12:00:10", "13:00:11"])
    ]
    with progress_recorder(folder):
        feed.add(make_record(None, arrived_at=utc_timestamp("12:00:00")))
        assert job.run(topic_stream, log_stream).isEmpty()
        feed.add(make_record(None, arrived_at=utc_timestamp("13:00:00")))
        pq.write_table(
            make_arrow_table(log_rows, PUBLISH_LOG_SCHEMA),
            tmp_path / "log" / "0.parquet",
        )
        assert values(
            job.run(topic_stream, log_stream), "record_offset", "ack_delay_us"
        ) == [(0, 10_000_000)]
    assert state_rows(folder)[-1] == 2


def test_delivery_match_handles_skewed_join_keys(spark, folder, tmp_path):
    data_dir = write_tables(tmp_path, generate_edge_case_rows())
    backlog_df = read_table(spark, data_dir, "publish_log")
    assert not find_hot_positions(backlog_df, lines_per_lane=1).isEmpty()
    inputs = [
        stream_table(spark, data_dir, name) for name in ("topic_records", "publish_log")
    ]
    matches_df = make(
        DeliveryMatchJob, folder, backlog=backlog_df, lines_per_lane=1
    ).run(*inputs)
    assert_matches_sql(matches_df, STATEMENTS["streaming_delivery_match"], data_dir)


def test_graceful_stop_commits_in_flight_batch(feed, folder):
    stop_event = Event()

    def slow_console(report: str) -> None:
        stop_event.set()
        time.sleep(1)

    feed.add(make_sale(5.0))
    job = make(ReportJob, folder, trigger="1 hour", console=slow_console)
    job.run(feed.topic.subscribe("earliest", job.checkpoint), stop=stop_event)
    assert (job.checkpoint / "commits" / "0").exists()


def test_rejects_output_folder_owned_by_another_checkpoint(feed, folder):
    feed.run(make(ArchiveJob, folder), make_sale(1.0))
    with pytest.raises(FileExistsError):
        feed.run(
            ArchiveJob(folder / "output", folder / "other-checkpoint"), make_sale(2.0)
        )


def test_consumer_reads_each_record_once_and_prints_each_batch(spark, tmp_path, capsys):
    topic_records = [
        make_record(
            make_sale(amount),
            record_offset=offset,
            arrived_at=utc_timestamp(f"1{offset}:00:00"),
        )
        for offset, amount in enumerate([1.0, 2.0, 4.0])
    ]
    data_dir = write_tables(tmp_path, {"topic_records": topic_records})

    progress_df = jobs.stream_progress_metrics(spark, data_dir).where(
        "rows_per_second > 0"
    )
    assert values(progress_df, "batch_id", "input_rows") == [(0, 1), (1, 2)]

    footers_df = jobs.live_console_report(spark, data_dir).where("section = 'footer'")
    assert values(footers_df, "batch_id", "amount") == [(0, 1.0), (1, 7.0)]
    assert "RUNNING TOTAL: $7.00" in capsys.readouterr().err


def test_simulated_restart_replays_exactly_one_batch(spark, folder):
    topic_records = [
        make_record(make_sale(2.0**hour), arrived_at=utc_timestamp(f"0{hour}:00:00"))
        for hour in range(5)
    ]
    with record_progress(folder / "drill" / "checkpoint", folder / "progress"):
        result_df = simulate_restart(
            records(spark, *topic_records), (folder / "drill").path
        )
    assert values(result_df) == [(0, 5, 0, 4, 31.0, 3.0, 31.0)]

    completed_batches = values(
        read_progress(folder / "progress"), "batch_id", "input_rows", "run_id"
    )
    assert [batch[:2] for batch in completed_batches] == [(0, 1), (1, 1), (2, 3)]
    first_run_id, replay_run_id, last_run_id = (
        run_id for *_, run_id in completed_batches
    )
    assert first_run_id != replay_run_id == last_run_id


def test_progress_recorder_ignores_other_jobs(feed, folder):
    with progress_recorder(folder):
        feed.run(make(ArchiveJob, folder / "other"), make_sale(1.0))
    assert read_progress(folder / "progress").isEmpty()
