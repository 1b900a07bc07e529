"""Tests for publishing and subscribing to topics."""

import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import functions as F

from tests.builders import (
    make_arrow_table,
    utc_timestamp,
    make_event,
    delete_last_commit,
    make_df,
    values,
)
from tests.comparison import assert_matches_sql
from tests.odd_tables import generate_edge_case_rows, write_tables
from tillstream.operators.delivery import offset_gaps, reconcile
from tillstream.plans.jobs import keyed_publish, producer_send_log, publish_purchases
from tillstream.plans.sql import PENDING_CTE
from tillstream.schema import (
    PENDING_PURCHASE_SCHEMA,
    POSITION_COLUMNS,
    TOPIC_RECORD_SCHEMA,
)
from tillstream.sources.files import Folder
from tillstream.sources.outputs import HistoryTable
from tillstream.sources.tables import stream_parquet
from tillstream.sources.topics import (
    START_OFFSETS,
    FolderTopic,
    KafkaTopic,
    from_kafka_columns,
)
from tillstream.streaming.archive import BatchArchiveJob
from tillstream.streaming.producer import PublishJob


def test_publishes_all_purchases_partitioned_by_customer(spark, tmp_path):
    data_dir = write_tables(tmp_path, generate_edge_case_rows())
    published_df = publish_purchases(spark, data_dir)
    expected_sql = f"""WITH {PENDING_CTE}
        SELECT nullif(customer_id, '') AS record_key, event_id, timestamp, customer_id,
               priced::DOUBLE AS total_amount FROM pending"""
    assert_matches_sql(published_df.drop("partition_id"), expected_sql, data_dir)
    key_partitions_df = (
        published_df.dropna(subset="record_key")
        .select("record_key", "partition_id")
        .distinct()
    )
    assert (
        key_partitions_df.count()
        == key_partitions_df.select("record_key").distinct().count()
    )


def test_keyed_publish_has_no_split_keys_or_miskeyed_records(spark, tmp_path):
    rows = generate_edge_case_rows()
    partition_stats_df = keyed_publish(spark, write_tables(tmp_path, rows))
    totals_df = partition_stats_df.agg(
        *map(F.sum, ["record_count", "split_keys", "miskeyed_count"])
    )
    assert values(totals_df) == [(len(rows["purchase_events"]), 0, 0)]


def test_publish_assigns_contiguous_offsets_and_is_idempotent(spark, folder):
    topic = FolderTopic(folder, partitions=3)
    ids_df = spark.range(50)
    messages_df = ids_df.selectExpr(
        "binary(string(id % 9)) AS key", "binary(string(id)) AS value"
    )
    assert [
        topic.publish(messages_df, name).count for name in ("first", "second", "first")
    ] == [50] * 3
    topic_df = topic.records()
    assert (
        topic_df.count()
        == topic_df.select("partition_id", "record_offset").distinct().count()
        == 100
    )
    assert offset_gaps(topic_df).isEmpty()


def test_folder_topic_retries_failed_write(spark, folder, monkeypatch):
    move_to = Folder.move_to
    failures = [OSError("made-up outage")] * 2

    def flaky_move_to(source: Folder, target: Folder) -> None:
        if failures:
            raise failures.pop()
        move_to(source, target)

    monkeypatch.setattr(Folder, "move_to", flaky_move_to)
    messages_df = make_df(spark, [(None, b"{}")], "key binary, value binary")
    with pytest.raises(OSError):
        FolderTopic(folder, retries=0).publish(messages_df, "only")
    assert FolderTopic(folder).records().isEmpty()
    assert FolderTopic(folder, retries=1).publish(messages_df, "only").count == 1
    assert FolderTopic(folder).records().count() == 1


def test_publish_does_not_read_previously_published_records(spark, folder, tmp_path):
    messages_df = make_df(spark, [(b"key", b"{}")] * 2, "key binary, value binary")
    for delivery_id in range(5):
        delivery = FolderTopic(folder).publish(messages_df, f"delivery-{delivery_id}")
        assert values(delivery.records, "record_offset") == [
            (2 * delivery_id,),
            (2 * delivery_id + 1,),
        ]
        for path in tmp_path.glob("*/*.parquet"):
            path.write_text("made-up damage, which would fail any reader")


def test_publish_rejects_records_that_change_between_passes(spark, folder):
    random_key_udf = F.udf(lambda _: os.urandom(8), "binary").asNondeterministic()
    messages_df = spark.range(500, numPartitions=1).select(
        random_key_udf("id").alias("key"), F.lit(b"{}")
    )
    with pytest.raises(PySparkException, match="The records changed"):
        FolderTopic(folder, retries=0).publish(messages_df.toDF("key", "value"), "only")
    assert FolderTopic(folder).records().isEmpty()


def make_pending_stream(spark, folder, *batches):
    folder.mkdir()
    for batch_index, events in enumerate(batches):
        pq.write_table(
            make_arrow_table(events, PENDING_PURCHASE_SCHEMA),
            folder / f"{batch_index}.parquet",
        )
    return stream_parquet(spark, folder, PENDING_PURCHASE_SCHEMA, max_files_per_batch=1)


def test_failed_publish_is_logged_and_retried(spark, folder, tmp_path, monkeypatch):
    def simulate_outage(*args):
        raise ConnectionError("made-up outage")

    pending_stream = make_pending_stream(
        spark, tmp_path / "pending", [make_event()] * 3
    )
    topic = FolderTopic(folder / "topic")
    job = PublishJob(folder / "log", folder / "checkpoint", topic=topic)
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="outage"
    ):
        patched.setattr(FolderTopic, "publish", simulate_outage)
        job.run(pending_stream)
    expected_errors = [("error", None, "ConnectionError: made-up outage")] * 3
    assert job.published == 0
    assert (
        values(job.result(), "log_level", "record_offset", "error_text")
        == expected_errors
    )

    job.run(pending_stream)
    delete_last_commit(job)
    log_rows = values(
        job.run(pending_stream), "log_level", "record_offset", "error_text"
    )
    assert log_rows == [
        *expected_errors,
        *(("info", offset, None) for offset in range(3)),
    ]
    assert job.published == topic.records().count() == 3


def test_producer_log_reconciles_with_topic(spark, folder, tmp_path):
    oversized_event = make_event(event_id="large", product_name="x" * 1000)
    batches = [oversized_event, make_event(event_id=None)], [
        make_event(event_id="b", customer_id=None)
    ]
    topic = FolderTopic(folder / "topic", max_value_bytes=1000)
    job = PublishJob(folder / "log", folder / "checkpoint", topic=topic)
    log_df = job.run(make_pending_stream(spark, tmp_path / "pending", *batches))
    levels = values(log_df, "event_id", "log_level")
    assert levels == [(None, "info"), ("b", "info"), ("large", "error")]
    assert job.published == 2 and reconcile(log_df, topic.records()).isEmpty()

    (topic.folder / topic.folder.names()[0]).remove()
    assert values(reconcile(log_df, topic.records()), "status") == [("lost",)]


def test_send_log_covers_every_send_and_matches_stored_records(spark, tmp_path):
    rows = generate_edge_case_rows()
    log_rows = producer_send_log(spark, write_tables(tmp_path, rows)).collect()
    expected_counts = Counter(
        purchase["event_id"] for purchase in rows["pending_purchases"]
    )
    assert Counter(row.event_id for row in log_rows) == expected_counts
    outcomes = {
        (row.log_level, row.value_bytes > 1024, row.record_offset is None)
        for row in log_rows
    }
    assert outcomes == {("info", False, False), ("error", True, True)}
    assert all(
        row.stored_event_id == row.event_id for row in log_rows if not row.error_text
    )


def make_mixed_purchases() -> list[dict]:
    """Build 40 publishable purchases with null, empty and duplicate IDs, plus 2 oversized ones."""
    keys = [None, "", *"abcdefgh"]
    small_events = [
        make_event(event_id=f"e{n}" if n else None, customer_id=keys[n % 10])
        for n in range(20)
    ]
    return [
        *small_events[:7],
        make_event(event_id="large", product_name="x" * 1000),
        *small_events[7:],
    ] * 2


def make_size_limited_producer(folder) -> PublishJob:
    topic = FolderTopic(folder / "topic", max_value_bytes=1000)
    return PublishJob(folder / "log", folder / "checkpoint", topic=topic)


def assert_mixed_purchases_are_logged(job: PublishJob) -> None:
    log_df = job.result()
    topic_df = job.topic.records()
    rejected_rows = values(
        log_df.where("log_level = 'error'"), "event_id", *POSITION_COLUMNS
    )
    assert rejected_rows == [("large", None, None)] * 2
    assert values(log_df.where("log_level = 'info'"), *POSITION_COLUMNS) == values(
        topic_df, *POSITION_COLUMNS
    )
    assert (
        topic_df.count() == 40
        and offset_gaps(topic_df).isEmpty()
        and reconcile(log_df, topic_df).isEmpty()
    )


@pytest.mark.parametrize(
    "shuffled, cache_lost", [(False, False), (False, True), (True, True)]
)
def test_logging_reads_topic_only_if_send_order_is_nondeterministic(
    spark, folder, tmp_path, monkeypatch, shuffled, cache_lost
):
    original_write = HistoryTable.write
    files_read = []

    def spy_on_write(table, batch_id, log_df):
        if cache_lost:
            spark.catalog.clearCache()
        files_read.extend(log_df.inputFiles())
        return original_write(table, batch_id, log_df)

    monkeypatch.setattr(HistoryTable, "write", spy_on_write)
    pending_stream = make_pending_stream(
        spark, tmp_path / "pending", make_mixed_purchases()
    )
    job = make_size_limited_producer(folder)
    job.run(pending_stream.repartition(3, "event_id") if shuffled else pending_stream)
    assert_mixed_purchases_are_logged(job)
    assert bool(files_read) == shuffled


def test_crash_recovery_logs_batch_without_republishing(
    spark, folder, tmp_path, monkeypatch
):
    def simulate_crash(*args):
        raise OSError("made-up crash")

    pending_stream = make_pending_stream(
        spark, tmp_path / "pending", make_mixed_purchases()
    )
    job = make_size_limited_producer(folder)
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="crash"
    ):
        patched.setattr(HistoryTable, "write", simulate_crash)
        job.run(pending_stream)
    job.run(pending_stream)
    assert_mixed_purchases_are_logged(job)


def get_consumed_offsets(feed, folder, start_position) -> list[tuple]:
    job = BatchArchiveJob(folder / "output", folder / "checkpoint")
    archive_df = job.run(feed.topic.subscribe(start_position, job.checkpoint))
    return [offset for (offset,) in values(archive_df, "record_offset")]


def test_latest_skips_existing_records_but_reads_those_added_between_runs(feed, folder):
    feed.add(make_event(), make_event())
    assert get_consumed_offsets(feed, folder, "latest") == []
    feed.add(make_event())
    assert get_consumed_offsets(feed, folder, "latest") == [2]


def test_subscription_starts_at_explicit_offsets(spark, feed, folder):
    feed.add(make_event(), make_event(), make_event())
    assert get_consumed_offsets(
        feed, folder, make_df(spark, [(0, 1)], START_OFFSETS)
    ) == [1, 2]


def test_rejects_unknown_start_position(feed, folder):
    with pytest.raises(ValueError, match="newest"):
        get_consumed_offsets(feed, folder, "newest")


def test_kafka_options(spark):
    topic = KafkaTopic(
        spark,
        "broker:9092",
        "sales",
        max_records_per_batch=500,
        client_options={"linger.ms": 5},
    )
    connection_options = {
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.linger.ms": "5",
    }
    assert topic.write_options() == {
        **connection_options,
        "topic": "sales",
        "kafka.acks": "1",
        "kafka.retries": "3",
    }
    assert topic.read_options("latest") == {
        **connection_options,
        "subscribe": "sales",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "500",
        "maxRecordsPerPartition": "1000000",
    }
    offset_options = topic.read_options(
        make_df(spark, [(0, 7), (1, 2**33)], START_OFFSETS)
    )
    assert json.loads(offset_options["startingOffsets"]) == {
        "sales": {"0": 7, "1": 2**33}
    }


def test_kafka_rows_map_to_topic_record_schema(spark):
    kafka_df = make_df(
        spark,
        [(b"k", b"v", "sales", 3, 9, utc_timestamp("10:00:00"), 0)],
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int",
    )
    topic_df = from_kafka_columns(kafka_df)
    assert topic_df.schema == TOPIC_RECORD_SCHEMA
    assert values(topic_df) == [(3, 9, utc_timestamp("10:00:00"), b"k", b"v")]
