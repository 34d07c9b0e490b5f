"""Recovery drills that inject faults into jobs on a working copy to show how they recover."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from coldshelf.functions.rows import zero_if_null
from coldshelf.operators.census import census
from coldshelf.operators.selection import ROW_COUNT
from coldshelf.operators.unions import union_labelled
from coldshelf.plans.archive import ArchiveJob
from coldshelf.plans.control import PROGRESS_LOG, SCHEDULES, ControlTables
from coldshelf.plans.ledger import COPY, DELETE, RunLog
from coldshelf.plans.scheduled import ScheduleWorker
from coldshelf.queries import shop
from coldshelf.queries.shop import (
    ARCHIVE_TABLE_NAMES,
    CALLS,
    ITEMS,
    LOGS,
    ORDERS,
    SHOP_USERS,
    Workspace,
)
from coldshelf.queries.streams import create_replays, create_stream_archiver
from coldshelf.rehearsal.faults import (
    FaultInjectingDatabase,
    Fault,
    SimulatedCrash,
    make_failing_action,
)
from coldshelf.session import run_concurrently
from coldshelf.sources.base import Database
from coldshelf.streaming.feed import drain

_INJECTED_FAILURE_MESSAGE = "the drill stops the job here"


def _build_phase_report(workspace: Workspace, run_log: RunLog) -> DataFrame:
    """Return each step of a run with its processed row count and its target table's current row count."""
    counts_by_phase = {
        COPY: census(workspace.archive.read_all()),
        DELETE: census(workspace.live.read_all()),
    }
    phase_rows = when(col("phase") == COPY, col("converted_rows")).otherwise(
        col("deleted_rows")
    )
    steps_df = run_log.steps().join(
        union_labelled(counts_by_phase, "phase"), ["table_name", "phase"], "left"
    )
    return steps_df.withColumns(
        {"phase_rows": phase_rows, "table_rows": zero_if_null(ROW_COUNT)}
    )


def archive_guarded_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a move with a write failure on the logs and a read failure on the calls.

    Shows that a failure does not stop the other tables, and that the orders stay live because a
    child table failed. Returns the status and error for each table and phase.
    """
    workspace = Workspace(spark, data_dir, shop.TRANSACTIONAL, ARCHIVE_TABLE_NAMES)
    write_fault = Fault(
        LOGS, "publish", make_failing_action(OSError("the archive refuses the write"))
    )
    read_fault = Fault(
        CALLS, "open", make_failing_action(OSError("the table cannot be read"))
    )
    archiver = replace(
        workspace.archiver,
        live=FaultInjectingDatabase(workspace.live, read_fault),
        archive=FaultInjectingDatabase(workspace.archive, write_fault),
    )
    run_log = archiver.run(ArchiveJob("guarded", shop.WINDOW, move=True))
    report_df = _build_phase_report(workspace, run_log).fillna({"error_msg": ""})
    return report_df.select(
        "table_name", "phase", "status", "phase_rows", "table_rows", "error_msg"
    )


def archive_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a move that crashes twice and report which attempt completed each step.

    The first attempt crashes after writing the logs, and the second before deleting the orders. The
    third completes, and the fourth is a no-op.
    """
    workspace = Workspace(spark, data_dir, shop.ORDER_FAMILY, ARCHIVE_TABLE_NAMES)
    job = ArchiveJob("resumed", shop.WINDOW, move=True)
    crash_after_upsert = Fault(
        LOGS, "upsert", make_failing_action(SimulatedCrash()), after=True
    )
    crash_before_delete = Fault(ORDERS, "delete", make_failing_action(SimulatedCrash()))
    with suppress(SimulatedCrash):
        replace(
            workspace.archiver,
            archive=FaultInjectingDatabase(workspace.archive, crash_after_upsert),
        ).run(job)
    with suppress(SimulatedCrash):
        replace(
            workspace.archiver,
            live=FaultInjectingDatabase(workspace.live, crash_before_delete),
        ).run(job)
    workspace.archiver.run(job).require_completed()
    report_df = _build_phase_report(workspace, workspace.archiver.run(job))
    return report_df.select(
        "table_name", "phase", "attempt", "phase_rows", "table_rows"
    )


def _union_live_and_archive(workspace: Workspace, name: str) -> DataFrame:
    return union_labelled(
        {"live": workspace.live.read(name), "archive": workspace.archive.read(name)},
        "store",
    )


def archive_run_takeover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live and archived orders after a worker failover on the oldest due schedule.

    The first worker crashes just after writing to the archive. Once its lease expires, a second
    worker resumes the run from the ledger and produces the same result as an uninterrupted run.
    """
    workspace = Workspace(
        spark, data_dir, [ORDERS], {ORDERS: ARCHIVE_TABLE_NAMES[ORDERS]}
    )
    control = ControlTables(workspace.database("control", [SCHEDULES, PROGRESS_LOG]))
    crash_after_upsert = Fault(
        ORDERS, "upsert", make_failing_action(SimulatedCrash()), after=True
    )
    failing_archiver = replace(
        workspace.archiver,
        archive=FaultInjectingDatabase(workspace.archive, crash_after_upsert),
    )
    first_worker = ScheduleWorker(
        control, lambda _: failing_archiver, process_id=1, clock=lambda: shop.NOW
    )
    with suppress(SimulatedCrash):
        first_worker.poll()
    ScheduleWorker(
        control,
        lambda _: workspace.archiver,
        process_id=2,
        clock=lambda: shop.NOW + first_worker.patience,
    ).poll()
    return _union_live_and_archive(workspace, ORDERS)


def _interrupt_and_restart(
    build_writer: Callable[[Database], DataStreamWriter],
    database: Database,
    fault: Fault,
) -> None:
    try:
        drain(build_writer(FaultInjectingDatabase(database, fault)))
    except StreamingQueryException as error:
        if _INJECTED_FAILURE_MESSAGE not in str(error):
            raise
    drain(build_writer(database))


def stream_move_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live and archived calls after restarting a failed streaming move.

    The move fails between a commit and its delete. The interrupted micro-batch is replayed, and
    every call still ends up in exactly one store.
    """
    workspace = Workspace(spark, data_dir, [CALLS])
    feed = create_replays(workspace, [CALLS])[CALLS]
    archiver = create_stream_archiver(workspace, shop.WINDOW)
    feed.deliver()
    delete_fault = Fault(
        CALLS,
        "delete",
        make_failing_action(RuntimeError(_INJECTED_FAILURE_MESSAGE), on_call=2),
    )
    _interrupt_and_restart(
        lambda live: archiver.move(CALLS, feed.stream, live),
        workspace.live,
        delete_fault,
    )
    return _union_live_and_archive(workspace, CALLS)


def stream_move_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move both child tables as streams and report which store holds each order, item and log.

    Streaming spreads the move of the largest tables over time. Orders are copied first and deleted
    last, and the logs stream is interrupted once between a commit and its delete.
    """
    workspace = Workspace(spark, data_dir, shop.ORDER_FAMILY, ARCHIVE_TABLE_NAMES)
    feeds = create_replays(workspace, [ITEMS, LOGS])
    archiver = create_stream_archiver(workspace, shop.WINDOW)
    delete_fault = Fault(
        LOGS,
        "delete",
        make_failing_action(RuntimeError(_INJECTED_FAILURE_MESSAGE), on_call=2),
    )

    def move_child_table(name: str) -> None:
        table_archiver = replace(archiver, folder=workspace.folder / "jobs" / name)
        feeds[name].deliver()
        _interrupt_and_restart(
            lambda live: table_archiver.move(name, feeds[name].stream, live),
            workspace.live,
            delete_fault,
        )

    archiver.copy_parents(ORDERS, workspace.live)
    run_concurrently(spark, move_child_table, feeds)
    archiver.delete_parents(ORDERS, workspace.live)
    combined_df = union_labelled(
        {name: _union_live_and_archive(workspace, name) for name in shop.ORDER_FAMILY}
    )
    return shop.count_copies(
        combined_df.select("store", "table_name", "id", "order_id", "created_at")
    )


def stream_append_keyless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the keyless role grants from a stream that replays one already written micro-batch.

    The append is idempotent, so the replay adds no rows. Duplicates in the source table are
    preserved and counted in `copies`.
    """
    workspace = Workspace(spark, data_dir)
    feed = create_replays(workspace, [SHOP_USERS])[SHOP_USERS]
    archiver = create_stream_archiver(workspace, shop.WINDOW)
    feed.deliver()
    failing_action = make_failing_action(
        RuntimeError(_INJECTED_FAILURE_MESSAGE), on_call=2
    )
    _interrupt_and_restart(
        lambda archive: replace(archiver, archive=archive).copy(
            SHOP_USERS, feed.stream
        ),
        workspace.archive,
        Fault(SHOP_USERS, "append_once", failing_action, after=True),
    )
    return shop.count_copies(workspace.archive.read(SHOP_USERS))
