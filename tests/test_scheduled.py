import time
from dataclasses import replace
from datetime import datetime, timedelta
from unittest import mock

import pytest

from coldshelf import Batching, Pace, ParquetDatabase
from coldshelf.files import Folder
from coldshelf.operators import history
from coldshelf.pace import throttle_polling
from coldshelf.plans.control import (
    PROGRESS_LOG,
    PROGRESS_SCHEMA,
    SCHEDULES,
    ControlTables,
    ProgressWriter,
)
from coldshelf.plans.lease import Lease
from coldshelf.plans.ledger import COPY, StepState
from coldshelf.plans.scheduled import PollResult, ScheduleWorker, drain_queue
from coldshelf.rehearsal.faults import (
    FaultInjectingDatabase,
    Fault,
    SimulatedCrash,
    make_failing_action,
)
from coldshelf.session import create_literal_df
from coldshelf.streaming import monitors
from coldshelf.streaming.feed import drain
from tests import edge
from tests.support import get_file_mtimes, ids, ids_by_table, row_multiset

NOW = datetime(2026, 10, 1)

# Dummy endpoint and credentials for testing.
ENDPOINT = {
    "host": "'db.invalid'",
    "port": "4401",
    "user_name": "'ann'",
    "pass": "'made-up-secret'",
}


@pytest.fixture
def control(spark, tmp_path) -> ControlTables:
    """Create control tables where schedule 5 (a move) is due first, then 6 (a copy with an earlier start date)."""
    schedules_df = create_literal_df(
        spark,
        [
            (1, datetime(2026, 1, 1), "completed", "2020-01-01", "2030-01-01", 1, 0),
            (2, datetime(2026, 1, 2), None, "2020-01-01", "2030-01-01", 1, 1),
            (3, datetime(2026, 1, 3), None, "last month", "2030-01-01", 1, 0),
            (4, datetime(2027, 1, 1), None, "2020-01-01", "2030-01-01", 1, 0),
            (5, datetime(2026, 2, 1), "pending", "2025-07-01", "2026-07-01", 1, None),
            (
                6,
                datetime(2026, 2, 1),
                None,
                "2025-01-01",
                "2025-12-31 23:59:59",
                None,
                0,
            ),
        ],
        "id bigint, start_time timestamp_ntz, status string, start_date string, end_date string,"
        " delete_source_rows int, test_connection int",
    ).selectExpr(
        "*",
        "bigint(NULL) AS process_id",
        "2 AS batch_size",
        "9 AS sleep_time",
        "start_time AS updated_at",
        *(
            f"{value} AS {side}_{name}"
            for side in ("src", "dest")
            for name, value in (
                ENDPOINT | {"db_name": f"'{side}'", "ca_cert": "''"}
            ).items()
        ),
    )
    database = ParquetDatabase(spark, tmp_path / "control")
    database.table(SCHEDULES).overwrite(schedules_df.coalesce(1))
    return ControlTables(database)


def _get_schedule_status(control, schedule_id):
    return control.database.read(SCHEDULES).filter(f"id = {schedule_id}").first().status


def _make_worker(control, archiver, minutes=0, **options):
    current_time = NOW + timedelta(minutes=minutes)
    return ScheduleWorker(
        control, lambda _: archiver, clock=lambda: current_time, **options
    )


def test_polls_run_due_schedules_in_order(control, archiver, tmp_path):
    poll_results = [_make_worker(control, archiver).poll() for _ in range(3)]
    assert [result.scheduler_id for result in poll_results] == [5, 6, None]
    assert (_get_schedule_status(control, 5), _get_schedule_status(control, 4)) == (
        "completed",
        None,
    )
    assert ids_by_table(archiver.live, edge.ALL_IDS) == edge.all_ids_except(
        edge.IN_WINDOW
    )
    order_reports_df = control.reports().filter("table_name = 'orders'")
    assert set(
        row_multiset(order_reports_df.select("scheduler_id", "converted_rows"))
    ) == {(5, 5), (6, 1)}
    assert not any(
        b"made-up-secret" in file.read_bytes()
        for file in get_file_mtimes(tmp_path / "ledger")
    )


def test_schedule_with_failed_table_is_retried_on_next_poll(control, archiver):
    failing_db = FaultInjectingDatabase(
        archiver.live, Fault("activity", "open", make_failing_action(OSError()))
    )
    _make_worker(
        control, replace(archiver, live=failing_db), tables=["activity"]
    ).poll()
    assert (_get_schedule_status(control, 5), control.reports().first().status) == (
        "running",
        "error3",
    )
    _make_worker(control, archiver, tables=["activity"]).poll()
    assert (_get_schedule_status(control, 5), control.reports().first().status) == (
        "completed",
        "completed",
    )


def test_worker_with_recent_progress_log_entry_is_not_replaced(
    spark, control, archiver
):
    control.mark(5, status="running", process_id=77)
    progress_df = create_literal_df(
        spark, [(1, 5, "shops", "active", 4, None, None, None, NOW)], PROGRESS_SCHEMA
    )
    control.database.table(PROGRESS_LOG).overwrite(progress_df)
    assert (
        _make_worker(control, archiver, minutes=29, tables=["shops"]).poll().run is None
    )
    assert (
        _make_worker(control, archiver, minutes=31, tables=["shops"]).poll().run
        is not None
    )


def test_lease_is_renewed_while_held_and_available_after_release(spark, tmp_path):
    first_lease, second_lease = (
        Lease(Folder(spark, tmp_path), holder, timedelta(seconds=1.5), datetime.now)
        for holder in (1, 2)
    )
    assert first_lease.acquire()
    with first_lease.kept():
        time.sleep(2)
        assert not second_lease.acquire()
    assert second_lease.acquire()


def test_endpoints_are_read_from_schedule(control):
    source, destination = control.endpoints(5)
    assert (source.url, source.password) == (
        "jdbc:mysql://db.invalid:4401/src",
        "made-up-secret",
    )
    assert repr(destination) == "jdbc:mysql://db.invalid:4401/dest"


def test_interrupted_queue_drain_resumes_saved_plan_and_matches_polling(
    control, archiver
):
    crashing_db = FaultInjectingDatabase(
        archiver.live, Fault("orders", "delete", make_failing_action(SimulatedCrash()))
    )
    with pytest.raises(SimulatedCrash):
        drain_queue(
            control, replace(archiver, live=crashing_db), "orders", NOW, "drain"
        )
    assert _get_schedule_status(control, 5) == "pending"

    report_df = drain_queue(control, archiver, "orders", NOW, "drain")
    assert set(row_multiset(report_df.drop("comments"))) == {
        (5, 1, 5, 4, 3),
        (6, 2, 1, 1, 3),
    }
    assert ids_by_table(archiver.live, edge.ALL_IDS) == edge.all_ids_except(
        edge.IN_WINDOW
    )
    assert ids_by_table(archiver.archive, edge.ALL_IDS) == {
        name: edge.BEFORE_CUTOFF[name] + edge.IN_WINDOW[name] for name in edge.ALL_IDS
    }
    assert control.next_due(NOW) is None


def test_run_uses_schedule_rate_limit_and_picks_up_changes_while_throttled(
    control, archiver
):
    sleep_snapshots = []

    def record_and_update_rate_limit(seconds):
        progress_df = (
            control.database.read(PROGRESS_LOG)
            .orderBy("id")
            .select("status", *history.COUNT_COLUMNS)
        )
        sleep_snapshots.append(
            (
                seconds,
                ids(archiver.archive.read("orders")),
                list(map(tuple, progress_df.collect())),
            )
        )
        control.retune(5, Pace(10, 0))

    throttled_archiver = replace(
        archiver,
        batching=Batching(lambda: control.pace(5), sleep=record_and_update_rate_limit),
    )
    _make_worker(
        control, throttled_archiver, tables=edge.POLICIES.family("orders")
    ).poll().run.require_completed()
    assert sleep_snapshots == [
        (9, [2, 3], [("active", 5, None, None), ("processing", None, 2, 2)])
    ]
    assert archiver.archive.table("orders").version == 2
    assert (
        ids(archiver.live.read("orders"))
        == edge.all_ids_except(edge.IN_WINDOW)["orders"]
    )


def test_multi_batch_commit_sleeps_once_per_batch():
    batching = Batching(lambda: Pace(1000, 2), max_commits=10, sleep=mock.Mock())
    batching.rest_after(batching.commit_rows(1_000_000))
    assert batching.sleep.call_args_list == [mock.call(2)] * 100


@pytest.mark.parametrize("rows", [1000, 10**9])
def test_removing_rate_limit_stops_throttling_after_current_sleep(rows):
    sleep_durations = []
    Batching(
        lambda: Pace(4000, 0) if sleep_durations else Pace(500, 1),
        sleep=sleep_durations.append,
    ).rest_after(rows)
    assert sleep_durations == [1]


@pytest.mark.parametrize(
    ("retuned", "expected"),
    [(Pace(400, 1), [2, 1, 1, 0.25]), (Pace(300, 9), [2, 9, 9, 9])],
)
def test_updated_rate_limit_applies_to_remaining_delay(retuned, expected):
    sleep_durations = []
    Batching(
        lambda: retuned if sleep_durations else Pace(100, 2),
        sleep=sleep_durations.append,
    ).rest_after(1000)
    assert sleep_durations == expected


@pytest.mark.parametrize(("rows", "seconds"), [(1, 2), (100, 2), (250, 5)])
def test_fixed_rate_delay_is_proportional_to_rows_and_at_least_one_interval(
    rows, seconds
):
    sleep_durations = []
    Batching(lambda: Pace(100, 2), sleep=sleep_durations.append).rest_after(rows)
    assert sum(sleep_durations) == seconds


def test_reports_and_monitors_read_progress_log_of_real_runs(
    spark, control, archiver, tmp_path
):
    tables = ["activity", "shops"]
    batched_archiver = replace(archiver, batching=Batching(lambda: Pace(3)))
    disk_full_fault = Fault(
        "shops", "publish", make_failing_action(OSError("disk full"), on_call=2)
    )
    _make_worker(control, batched_archiver, tables=tables).poll()
    _make_worker(
        control,
        replace(
            batched_archiver,
            archive=FaultInjectingDatabase(archiver.archive, disk_full_fault),
        ),
        tables=tables,
    ).poll()

    log_table = control.database.table(PROGRESS_LOG)
    assert ids(log_table.rows) == list(range(1, log_table.count() + 1))
    outcomes_df = history.run_outcomes(
        control.database.read(SCHEDULES), log_table.rows, tables
    ).filter("scheduler_id > 4")
    assert set(row_multiset(outcomes_df)) == {
        (5, 2, 0, "completed", False),
        (6, 1, 1, "failed", False),
    }
    assert (6, "shops", 4, 3, 4, "error1", "OSError: disk full") in row_multiset(
        history.current_report(log_table.rows).drop("updated_at")
    )

    views_db = ParquetDatabase(spark, tmp_path / "views")
    progress_stream = spark.readStream.schema(log_table.schema).parquet(
        f"{log_table.folder.uri}/*/*.parquet"
    )
    drain(monitors.run_progress(progress_stream, views_db, tmp_path / "job"))
    assert set(
        row_multiset(
            views_db.read(monitors.PROGRESS_VIEW).filter("table_name = 'shops'")
        )
    ) == {
        (5, "shops", 1, "completed", 4, 4, 1.0),
        (6, "shops", 1, "error1", 4, 3, 0.75),
    }


def test_interleaved_progress_writers_assign_unique_ids_and_compact_files(control):
    first_writer = ProgressWriter(control, 5)
    second_writer = ProgressWriter(control, 6)
    with mock.patch("coldshelf.plans.control.WRITES_PER_MERGE", 4):
        for writer in (first_writer, second_writer, second_writer, first_writer):
            writer(StepState("orders", COPY, "active"))
    log_table = control.database.table(PROGRESS_LOG)
    assert sorted(log_table.rows.select("id", "scheduler_id").collect()) == [
        (1, 5),
        (2, 6),
        (3, 6),
        (4, 5),
    ]
    assert len(log_table.files) == 1


def test_crashed_run_is_taken_over_only_after_lease_expires(control, archiver):
    crashing_db = FaultInjectingDatabase(
        archiver.archive,
        Fault("activity", "upsert", make_failing_action(SimulatedCrash()), after=True),
    )
    with pytest.raises(SimulatedCrash):
        _make_worker(
            control,
            replace(archiver, archive=crashing_db),
            tables=["activity"],
            process_id=1,
        ).poll()
    assert _make_worker(
        control, archiver, minutes=5, tables=["activity"], process_id=2
    ).poll() == PollResult(5)

    run = (
        _make_worker(control, archiver, minutes=60, tables=["activity"], process_id=3)
        .poll()
        .run
    )
    assert (run.attempt, _get_schedule_status(control, 5)) == (2, "completed")
    assert (
        ids(archiver.live.read("activity")),
        ids(archiver.archive.read("activity")),
    ) == ([21, 23], [22])


def test_rate_limit_is_polled_once_per_interval():
    get_pace = throttle_polling(
        mock.Mock(side_effect=[Pace(1), Pace(2)]), every_seconds=5
    )
    with mock.patch("coldshelf.pace.time", monotonic=mock.Mock(side_effect=[0, 4, 5])):
        assert [get_pace().batch_size for _ in range(3)] == [1, 1, 2]
