from dataclasses import replace
from datetime import datetime, timedelta
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from coldshelf import ParquetDatabase
from coldshelf.errors import InvalidJob
from coldshelf.rehearsal.faults import (
    FaultInjectingDatabase,
    Fault,
    make_failing_action,
)
from coldshelf.session import create_literal_df
from coldshelf.streaming import feed, monitors
from coldshelf.streaming.archive import StreamArchiver
from coldshelf.streaming.feed import ARRIVAL, drain, read_feed, with_arrival_time
from tests import edge
from tests.support import ids, ids_by_table, row_multiset


class MicroBatchSource:
    """A file-based streaming source that reads each delivered file as a separate micro-batch."""

    def __init__(self, rows, folder):
        folder.mkdir()
        self._rows, self._folder = rows, folder
        self.stream = read_feed(
            rows.sparkSession, folder, rows.schema, files_per_batch=1
        )

    def deliver(self, *keys):
        self._add(self._rows.filter(self._rows.id.isin(*keys)))

    def deliver_versions(self, *rows):
        self._add(
            create_literal_df(
                self._rows.sparkSession,
                [(a, b, edge.at(t)) for a, b, t in rows],
                self._rows.schema,
            )
        )

    def in_batches_of(self, files_per_batch):
        return read_feed(
            self._rows.sparkSession, self._folder, self._rows.schema, files_per_batch
        )

    def _add(self, rows):
        rows.coalesce(1).write.mode("append").parquet(str(self._folder))


@pytest.fixture
def inbox(edge_database, tmp_path):
    return lambda name: MicroBatchSource(
        edge_database.read(name), tmp_path / f"{name}_inbox"
    )


@pytest.fixture
def streamer(archive, tmp_path):
    return StreamArchiver(archive, edge.POLICIES, edge.WINDOW, tmp_path / "job")


def test_copy_commits_each_batch_exactly_once_across_restarts(streamer, archive, inbox):
    orders = inbox("orders")
    orders.deliver(8, 1)
    orders.deliver(2, 3, 4)
    drain(streamer.copy("orders", orders.stream))
    orders.deliver(4, 5, 6, 7)
    drain(streamer.copy("orders", orders.stream))
    assert (archive.table("orders").version, ids(archive.read("orders"))) == (
        3,
        [2, 3, 4, 5, 8],
    )


@pytest.mark.parametrize("files", [1, 2, 3])
def test_copy_upserts_duplicate_and_updated_ids_regardless_of_batch_size(
    streamer, archive, inbox, files
):
    orders, in_window = inbox("orders"), "2025-08-01"
    orders.deliver_versions((1, 9, in_window), (2, 9, in_window), (3, 9, in_window))
    orders.deliver_versions((1, 9, in_window), (2, 7, in_window), (2, 5, in_window))
    orders.deliver_versions((1, None, in_window), (3, 1, "2020-01-01"))
    drain(streamer.copy("orders", orders.in_batches_of(files)))
    assert row_multiset(archive.read("orders").select("id", "shop_id")) == {
        (1, None): 1,
        (2, 5): 1,
        (3, 9): 1,
    }


def test_null_key_fails_batch_before_any_write(streamer, archive, inbox):
    orders = inbox("orders")
    orders.deliver_versions((1, 9, "2025-08-01"), (None, 9, "2020-01-01"))
    orders.deliver_versions((2, 9, "2025-08-01"), (None, 9, "2025-08-01"))
    with pytest.raises(StreamingQueryException, match="null key"):
        drain(streamer.copy("orders", orders.stream))
    assert ids(archive.read("orders")) == [1]


def test_with_arrival_time_supports_non_file_sources(spark):
    assert (
        dict(with_arrival_time(spark.readStream.format("rate").load()).dtypes)[ARRIVAL]
        == "timestamp"
    )


def test_apply_writes_ignores_stale_write_after_restart(streamer, archive, inbox):
    writes = inbox("activity")
    in_window = "2025-08-01"
    writes.deliver_versions((1, 5, in_window), (1, 3, in_window), (2, 1, in_window))
    writes.deliver_versions((1, 4, in_window), (2, 2, in_window), (2, 2, in_window))
    fault = Fault(
        "activity", "upsert", make_failing_action(RuntimeError("stop")), after=True
    )
    with pytest.raises(StreamingQueryException):
        failing_streamer = replace(
            streamer, archive=FaultInjectingDatabase(archive, fault)
        )
        drain(failing_streamer.apply_writes("activity", writes.stream, ["user_id"]))
    drain(streamer.apply_writes("activity", writes.stream, ["user_id"]))
    assert row_multiset(archive.read("activity").select("id", "user_id")) == {
        (1, 5): 1,
        (2, 2): 1,
    }


def test_child_move_between_parent_copy_and_delete_recovers_from_failure(
    streamer, live, inbox
):
    live.table("items").append_once(live.read("items").filter("id = 13"), "a repeat")
    items = inbox("items")
    items.deliver(11, 12, 17)
    items.deliver(13, 14, 18)
    items.deliver(13, 16)
    assert streamer.copy_parents("orders", live) == 5
    fault = Fault(
        "items", "delete", make_failing_action(RuntimeError("stop"), on_call=2)
    )
    with pytest.raises(StreamingQueryException):
        drain(streamer.move("items", items.stream, FaultInjectingDatabase(live, fault)))
    drain(streamer.move("items", items.stream, live))

    batches = map(streamer.moved_batches.read, (1, 2, 3))
    assert [(batch["moved"], batch["deleted"]) for batch in batches] == [
        (1, 1),
        (2, 3),
        (1, 0),
    ]
    assert streamer.delete_parents("orders", live) == 4
    assert ids_by_table(live, ["orders", "items"]) == {
        "orders": [1, 4, 6, 7],
        "items": [11, 15, 16, 17, 18],
    }
    assert ids(streamer.archive.read("items")) == [12, 13, 14]


def test_move_skips_children_of_unarchived_parents(
    spark, streamer, live, archive, inbox
):
    archive.table("orders").overwrite(live.read("orders").filter("id < 3"))
    items = inbox("items")
    items.deliver(*edge.ALL_IDS["items"])
    drain(streamer.move("items", items.stream, live))
    assert ids(archive.read("items")) == [12]


def test_move_records_each_batch(streamer, live, inbox):
    activity = inbox("activity")
    activity.deliver(21, 23)
    activity.deliver(22)
    drain(streamer.move("activity", activity.stream, live))
    assert [
        streamer.moved_batches.read(batch_number)["deleted"] for batch_number in (1, 2)
    ] == [0, 1]
    assert ids(live.read("activity")) == [21, 23]


def test_move_does_not_delete_row_updated_after_delivery(spark, streamer, live, inbox):
    activity = inbox("activity")
    activity.deliver(22)
    live.table("activity").update(spark.range(22, 23), {"user_id": 2})
    drain(streamer.move("activity", activity.stream, live))
    assert streamer.moved_batches.read(1) == {"batch_id": 0, "moved": 1, "deleted": 0}
    assert ids(live.read("activity").filter("user_id = 2")) == [22]


def test_move_records_batch_despite_failure_after_delete(streamer, live, inbox):
    activity = inbox("activity")
    activity.deliver(22)
    fault = Fault(
        "activity", "delete", make_failing_action(RuntimeError("stop")), after=True
    )
    with pytest.raises(StreamingQueryException):
        drain(
            streamer.move(
                "activity", activity.stream, FaultInjectingDatabase(live, fault)
            )
        )
    drain(streamer.move("activity", activity.stream, live))
    assert streamer.moved_batches.read(1) == {"batch_id": 0, "moved": 1, "deleted": 1}
    assert (ids(live.read("activity")), ids(streamer.archive.read("activity"))) == (
        [21, 23],
        [22],
    )


def test_move_rejects_parent_table(streamer, live, inbox):
    with pytest.raises(InvalidJob):
        streamer.move("orders", inbox("orders").stream, live)


def test_move_rejects_same_source_and_target_database(streamer, archive, inbox):
    with pytest.raises(InvalidJob, match="same database"):
        streamer.move("activity", inbox("activity").stream, archive)


def test_unmatched_children_are_buffered_for_later_run(
    streamer, archive, edge_database, inbox
):
    items = inbox("items")
    orders_df = edge_database.read("orders")
    items.deliver(*edge.ALL_IDS["items"])
    drain(
        streamer.copy_children(
            "items", items.stream, orders_df.filter("id NOT IN (1, 3)")
        )
    )
    assert ids(archive.read("items")) == [12, 15]
    assert ids(streamer.holding.read("items")) == [11, 13, 14, 17, 18]

    streamer.release_held("items", orders_df)
    assert ids(archive.read("items")) == edge.IN_WINDOW["items"]
    assert ids(streamer.holding.read("items")) == [17, 18]


def test_buffered_row_does_not_overwrite_newer_version(
    streamer, archive, edge_database, inbox
):
    items = inbox("items")
    orders_df = edge_database.read("orders")
    items.deliver_versions((13, 3, None), (14, 2, None))
    items.deliver_versions((13, 2, None), (14, 3, None))
    drain(streamer.copy_children("items", items.stream, orders_df.filter("id != 3")))
    streamer.release_held("items", orders_df)
    assert row_multiset(archive.read("items")) == {(13, 2, None): 1, (14, 3, None): 1}


def test_compacts_small_files_of_buffered_rows(streamer, edge_database, inbox):
    items = inbox("items")
    for key in (11, 12, 13):
        items.deliver(key)
    with mock.patch.object(feed, "BATCHES_PER_MERGE", 3):
        drain(
            streamer.copy_children(
                "items", items.stream, edge_database.read("orders").limit(0)
            )
        )
    holding_table = streamer.holding.table("items")
    assert (len(holding_table.files), ids(holding_table.rows)) == (1, [11, 12, 13])


def test_copy_family_buffers_child_across_restarts_until_parent_arrives(
    streamer, archive, inbox
):
    orders, items = inbox("orders"), inbox("items")
    orders.deliver(2)
    items.deliver(11, 13, 17)
    drain(streamer.copy_family("items", items.stream, orders.stream))
    assert ids_by_table(archive, ["orders", "items"]) == {"orders": [2], "items": []}

    orders.deliver(1, 3)
    items.deliver(12)
    drain(streamer.copy_family("items", items.stream, orders.stream))
    assert ids_by_table(archive, ["orders", "items"]) == {
        "orders": [2, 3],
        "items": [12, 13],
    }
    assert ids(streamer.holding.read("items")) == [17]


def test_copy_family_batch_replay_is_idempotent(streamer, archive, inbox):
    orders, items = inbox("orders"), inbox("items")
    items.deliver(13, 15)
    drain(streamer.copy_family("items", items.stream, orders.stream))
    orders.deliver(3)
    items.deliver(13, 14, 17)
    fault = Fault(
        "items", "upsert", make_failing_action(RuntimeError("stop")), after=True
    )
    with pytest.raises(StreamingQueryException):
        failing_streamer = replace(
            streamer, archive=FaultInjectingDatabase(archive, fault)
        )
        drain(failing_streamer.copy_family("items", items.stream, orders.stream))
    drain(streamer.copy_family("items", items.stream, orders.stream))
    assert (ids(archive.read("items")), ids(streamer.holding.read("items"))) == (
        [13, 14],
        [15, 17],
    )


def test_late_write_merges_adjacent_sessions(spark, tmp_path):
    start = datetime(2025, 7, 1, 0, 10)
    session_gap = timedelta(minutes=30)
    writes_df = create_literal_df(
        spark,
        [
            (i, 1, "error1" if i else "active", start + i * session_gap)
            for i in range(3)
        ],
        "id bigint, scheduler_id bigint, status string, written_at timestamp_ntz",
    )
    source = MicroBatchSource(writes_df, tmp_path / "writes")
    views_db = ParquetDatabase(spark, tmp_path / "views")

    def deliver_and_get_sessions(*write_ids):
        source.deliver(*write_ids)
        drain(
            monitors.run_stretches(
                source.stream, session_gap, views_db, tmp_path / "job"
            )
        )
        return list(row_multiset(views_db.read(monitors.SESSIONS_VIEW)).elements())

    assert len(deliver_and_get_sessions(0, 2)) == 2
    assert deliver_and_get_sessions(1, 2) == [(1, start, start + 2 * session_gap, 3, 2)]
