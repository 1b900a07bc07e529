"""End-to-end CLI tests, from publishing pending purchases to printing a report."""

import json
import logging
import os
import signal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    make_arrow_table,
    utc_timestamp,
    make_event,
    make_record,
    make_sale,
    values,
)
from tests.odd_tables import write_tables
from tillstream import cli
from tillstream.logs import JsonFormatter, fields
from tillstream.schema import PUBLISH_LOG_SCHEMA
from tillstream.settings import Settings
from tillstream.sources.topics import KafkaTopic
from tillstream.streaming.ledger import Ledger


@pytest.fixture
def run(spark, tmp_path, monkeypatch, capsys):
    """Return a CLI runner that uses the test SparkSession and expands ``~`` to ``tmp_path``."""
    monkeypatch.setattr(cli, "open_session", lambda *_: spark)
    monkeypatch.setattr(cli, "configure_logging", lambda *_: None)

    def run_command(command: str, *extra_args: str) -> str:
        cli.main([*command.replace("~", str(tmp_path)).split(), *extra_args])
        return capsys.readouterr().out

    return run_command


def test_publish_then_consume(run, tmp_path):
    write_tables(
        tmp_path, {"pending_purchases": [make_event(), make_event(quantity=100)]}
    )
    publish_command = (
        "publish --pending ~/pending_purchases.parquet --output ~/sent --checkpoint ~/p"
    )
    consume_command = "consume --start earliest --output ~/reports --checkpoint ~/c --progress ~/timings"
    common_args = " --topic-folder ~/topic --once"

    assert run(publish_command + common_args) == "Published 2 records\n"
    assert "RUNNING TOTAL: $1,836.00" in run(consume_command + common_args)
    assert run(publish_command + common_args) == "Published 0 records\n"
    assert run(consume_command + common_args) == ""
    assert len(list((tmp_path / "timings").glob("*.json"))) == 1


def test_sigint_stops_consumer_after_current_batch(run, feed, tmp_path, monkeypatch):
    original_enter = Ledger.enter

    def enter_with_sigint(*args):
        os.kill(os.getpid(), signal.SIGINT)
        return original_enter(*args)

    monkeypatch.setattr(Ledger, "enter", enter_with_sigint)
    feed.add(make_sale(5.0))
    output = run(
        "consume --topic-folder ~/topic --start earliest --output ~/o --checkpoint ~/c"
    )
    assert "RUNNING TOTAL: $5.00" in output
    assert (tmp_path / "c" / "commits" / "0").exists()


def test_streaming_job_accepts_parameters_and_starting_offsets(
    spark, run, feed, tmp_path
):
    feed.add(
        make_sale(1.0),
        make_sale(2.0, "10:20:00"),
        make_sale(4.0, "10:40:00"),
        make_sale(8.0, "11:10:00"),
    )
    command = "stream window-totals --topic-folder ~/topic --output ~/o --checkpoint ~/c --once"
    run(command, "--start", '{"0": 1}', "--with", "length=1 hour")
    assert values(spark.read.parquet(str(tmp_path / "o")), "window_total") == [(6.0,)]
    assert " 6.0|" in run("show window-totals --output ~/o")


def test_delivery_match_restarts_after_join_key_becomes_skewed(
    spark, run, feed, tmp_path
):
    log_entry = {
        "log_level": "info",
        "partition_id": 0,
        "record_offset": 0,
        "logged_at": utc_timestamp("12:00:01"),
    }
    (tmp_path / "publish_log.parquet").mkdir()
    feed.add(make_sale(1.0))
    for num_rows in (1, 25_000):
        log_table = make_arrow_table([log_entry] * num_rows, PUBLISH_LOG_SCHEMA)
        pq.write_table(
            log_table, tmp_path / "publish_log.parquet" / f"{num_rows}.parquet"
        )
        command = "stream delivery-match --data ~ --topic-folder ~/topic --start earliest --once"
        run(f"{command} --output ~/o --checkpoint ~/c")
    assert spark.read.parquet(str(tmp_path / "o")).count() == 25_001


def test_query_backfill_and_merge_daily_commands(spark, run, tmp_path):
    topic_records = [make_record(make_event(event_id="missed"), record_offset=0)]
    write_tables(
        tmp_path,
        {"purchase_events": [make_event(batch_id=0)], "topic_records": topic_records},
    )
    output = run(
        "query batch_daily_summary --data ~ --report-time 2030-01-02T03:04:05Z"
    )
    assert "2030-01-02 03:04:05" in output

    spark.read.parquet(f"{tmp_path}/purchase_events.parquet").write.parquet(
        f"{tmp_path}/events"
    )
    assert "inserted" in run(
        "backfill --events ~/events --topic-folder ~/topic_records.parquet"
    )
    assert "inserted" in run(
        "merge-daily --events ~/events --delivery 1 --output ~/daily"
    )
    assert values(spark.read.parquet(f"{tmp_path}/daily"), "daily_total") == [(72.0,)]


def test_list_command_prints_names_and_descriptions(run):
    output = run("list")
    assert "Write each shopping session once" in output and "revenue_forecast" in output


def test_flags_override_settings_file(spark):
    settings_path = Path(__file__).parents[1] / "settings.example.toml"
    topic = Settings.load(settings_path, acks="all", retries=None).open_topic(spark)
    assert isinstance(topic, KafkaTopic)
    assert (topic.acks, topic.retries, topic.client_options["linger.ms"]) == (
        "all",
        3,
        "50",
    )


def test_unknown_setting_raises(tmp_path):
    (tmp_path / "settings.toml").write_text('triger = "1 second"')
    with pytest.raises(ValueError, match="triger"):
        Settings.load(tmp_path / "settings.toml")


def test_json_logs_include_structured_fields():
    log_record = logging.makeLogRecord(
        {"levelname": "INFO", "msg": "%d records", "args": (3,)}
    )
    vars(log_record).update(fields(batch_id=7))
    actual = json.loads(JsonFormatter().format(log_record))
    assert (actual["message"], actual["batch_id"]) == ("3 records", 7)
