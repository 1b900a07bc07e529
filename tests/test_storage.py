"""Tests for folders, output tables and merges, with a focus on idempotent writes."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import (
    utc_timestamp,
    make_event,
    make_df,
    make_purchases_df,
    make_record,
    records,
    make_sale,
    make_stored_events_df,
    values,
)
from tillstream.operators.compaction import EventArchive
from tillstream.operators.events import with_event_time
from tillstream.operators.merges import DailyStatsTable, backfill
from tillstream.session import session_options
from tillstream.sources.files import Folder, materialize, scratch_space, shared_folder
from tillstream.sources.outputs import (
    BatchTable,
    HistoryTable,
    KeyedTable,
    SnapshotTable,
)


def test_failed_write_leaves_no_partial_output(spark, folder):
    table = BatchTable(folder, "id bigint")
    with pytest.raises(PySparkException):
        table.write(0, spark.range(3).where(F.assert_true(F.col("id") < 2).isNull()))
    assert folder.names() == [] and values(table.read()) == []

    assert table.write(0, spark.range(1))
    assert not table.write(0, spark.range(5))
    assert values(table.read()) == [(0, 0)]


@pytest.mark.parametrize("kind", [BatchTable, HistoryTable])
def test_latest_id_handles_gaps_in_batch_ids(spark, folder, kind):
    table = kind(folder / "table", "id bigint")
    assert table.latest_id() is None and values(table.latest()) == []
    for batch_id in (2, 9, 10):
        table.write(batch_id, spark.range(batch_id, batch_id + 1))
    assert [table.latest_id(before) for before in (2, 9, 10, None)] == [None, 2, 9, 10]


def test_latest_id_avoids_listing_all_partitions(spark, tmp_path, monkeypatch):
    for batch_id in range(10_000):
        partition_path = f"millions=0/ten_thousands=0/hundreds={batch_id // 100}"
        (tmp_path / partition_path / f"batch_id={batch_id}").mkdir(parents=True)
    listed, list_names = [], Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda self: listed.extend(list_names(self)) or list_names(self),
    )
    assert (
        HistoryTable(Folder(spark, tmp_path), "id bigint").latest_id(before=10_500)
        == 9_999
    )
    assert len(listed) <= 202


def test_retention_preserves_snapshots_from_earlier_runs(spark, folder):
    SnapshotTable(folder, "id bigint").write(0, spark.range(1))
    table = SnapshotTable(folder, "id bigint", kept_versions=2)
    for batch_id in range(4):
        table.write(batch_id, spark.range(batch_id, batch_id + 1))
    assert table.batch_ids() == [0, 2, 3]
    assert values(table.current()) == [(3,)]


def test_compaction_preserves_upserts(spark, folder):
    schema = "name string, score int"
    table = KeyedTable(folder, schema, ["name"], compact_every=2)
    expected = {}
    for batch_id, changes in enumerate(
        [{"a": 1, None: 1}, {"b": 2}, {None: 3}, {}, {"a": 5}]
    ):
        table.write(batch_id, make_df(spark, changes.items(), schema))
        expected.update(changes)
        assert sorted(values(table.current()), key=str) == sorted(
            expected.items(), key=str
        )
    assert (folder / "changes").numbers("batch_id") == [2, 3, 4]


def test_scratch_space_uses_shared_folder(spark):
    shared_path = shared_folder(spark).path.removeprefix("file:")
    assert all(shared_path in path for path in materialize(spark.range(3)).inputFiles())
    with scratch_space(spark) as scratch:
        assert scratch.exists()
    assert not scratch.exists()


def test_shared_folder_falls_back_to_warehouse_without_checkpoint_dir(spark, tmp_path):
    context = SimpleNamespace(
        getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    settings = {"spark.sql.warehouse.dir": str(tmp_path)}
    session = SimpleNamespace(
        conf=settings, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
    )
    assert shared_folder(session).path == f"file:{tmp_path}/tillstream-work"


def test_session_options_respect_user_config_and_are_restored(spark):
    user_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.streaming.minBatchesToRetain"
    with session_options(spark, {user_key: "3", unset_key: "3"}):
        assert (spark.conf.get(user_key), spark.conf.get(unset_key)) == ("8", "3")
    with session_options(spark, {user_key: "3"}, override=True):
        assert spark.conf.get(user_key) == "3"
    assert (spark.conf.get(user_key), spark.conf.get(unset_key, None)) == ("8", None)


def test_backfill_is_idempotent(spark, folder):
    table = folder / "events"
    stored_event = make_event(event_id="old", batch_id=4)
    table.write_once(make_stored_events_df(spark, stored_event, stored_event))
    missing_event = make_event(event_id="", quantity=5)
    topic_df = records(
        spark,
        make_event(event_id="old"),
        make_event(event_id=""),
        make_record(missing_event, arrived_at=utc_timestamp("11:00:00")),
        make_event(event_id=None),
    )
    assert values(
        backfill(table, topic_df), "record_offset", "merge_action", "batch_id"
    ) == [
        (0, "already_stored", None),
        (1, "repeat", None),
        (2, "inserted", 5),
        (3, "no_id", None),
    ]
    assert backfill(table, topic_df).where("merge_action = 'inserted'").isEmpty()
    expected_df = make_stored_events_df(
        spark, stored_event, stored_event, {**missing_event, "batch_id": 5}
    )
    assert values(spark.read.parquet(table.path)) == values(expected_df)


def test_daily_stats_merge_is_idempotent(spark, folder):
    DailyStatsTable(folder).merge(
        1, make_purchases_df(spark, make_sale(10.0), make_sale(None))
    )
    updates_df = make_purchases_df(
        spark, make_sale(20.0), make_sale(7.0, day="2024-01-02")
    )
    for _ in range(2):
        DailyStatsTable(folder).merge(3, updates_df)
    assert values(DailyStatsTable(folder).read()) == [
        (date(2024, 1, 1), 30.0, 3, 15.0, 20.0, 10.0, "updated"),
        (date(2024, 1, 2), 7.0, 1, 7.0, 7.0, 7.0, "inserted"),
    ]
    with pytest.raises(ValueError, match="Delivery 2"):
        DailyStatsTable(folder).merge(2, updates_df)


@pytest.fixture
def dated_events(spark):
    sales = [
        make_sale(1.0),
        make_sale(1.0),
        make_sale(2.0, timestamp=None),
        make_sale(4.0, day="2024-01-02"),
    ]
    return with_event_time(make_stored_events_df(spark, *sales))


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(
    folder, dated_events
):
    archive = EventArchive(folder, dated_events.schema)
    archive.compact()
    second_batch_df = dated_events.where("total_amount < 4")
    for batch_id, events_df in [
        (1, dated_events),
        (2, second_batch_df),
        (2, second_batch_df),
    ]:
        archive.append(batch_id, events_df)
    untouched_files = {
        path for path in archive.read().inputFiles() if "2024-01-02" in path
    }

    archive.compact()
    files = set(archive.read().inputFiles())
    assert len(files) == 3 and untouched_files < files and archive.superseded() == []
    archive.compact()
    archive.append(2, second_batch_df)
    assert set(archive.read().inputFiles()) == files
    assert values(archive.read()) == values(dated_events.union(second_batch_df))


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    folder, dated_events, monkeypatch
):
    def open_archive() -> EventArchive:
        return EventArchive(folder, dated_events.schema)

    def move_one_and_fail(
        source: Folder, target: Folder, move_to=Folder.move_to
    ) -> None:
        move_to(source, target)
        raise OSError("made-up outage")

    for batch_id in range(2):
        open_archive().append(batch_id, dated_events)
    expected = values(dated_events.union(dated_events))
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(Folder, "move_to", move_one_and_fail)
        open_archive().compact()
    assert values(open_archive().read()) == expected

    open_archive().compact()
    assert values(open_archive().read()) == expected
    assert values(open_archive().file_counts(), "files") == [(1,)] * 3
    assert len(open_archive().superseded()) == 6
