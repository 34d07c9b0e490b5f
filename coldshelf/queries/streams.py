"""Streaming jobs run on shop tables replayed in batches, with a restart before the last batch."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from coldshelf.operators.joins import join_lookup
from coldshelf.plans.control import PROGRESS_LOG
from coldshelf.queries import shop
from coldshelf.queries.shop import ITEMS, LOGS, ORDERS, POLICIES, Workspace
from coldshelf.rehearsal.replay import TableReplay
from coldshelf.scope import Scope
from coldshelf.streaming import monitors
from coldshelf.streaming.archive import StreamArchiver
from coldshelf.streaming.feed import drain

NUM_DELIVERIES = 3
ORDER_WRITES = "order_writes"
SESSION_GAP = timedelta(minutes=30)


def create_replays(
    workspace: Workspace, names: Iterable[str]
) -> dict[str, TableReplay]:
    """Create a streaming replay for each named input table."""

    def create_replay(name: str) -> TableReplay:
        return TableReplay(
            workspace.given.read(name),
            workspace.folder / "feeds" / name,
            NUM_DELIVERIES,
        )

    return workspace.given.for_tables(create_replay, names)


def create_stream_archiver(workspace: Workspace, scope: Scope) -> StreamArchiver:
    return StreamArchiver(workspace.archive, POLICIES, scope, workspace.folder / "job")


def _run_with_restart(
    replays: dict[str, TableReplay], create_writer: Callable[[], DataStreamWriter]
) -> None:
    """Run a streaming query on all but the last batch, then deliver that batch and restart the query."""
    for num_deliveries in (NUM_DELIVERIES - 1, None):
        for replay in replays.values():
            replay.deliver(num_deliveries)
        drain(create_writer())


def archive_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream orders in the archive window into the archive and return the archived orders.

    Commits once per micro-batch, spreading the load over time. Despite a mid-stream restart, the
    result matches a single batch copy.
    """
    workspace = Workspace(
        spark, data_dir, archive={ORDERS: shop.ARCHIVE_TABLE_NAMES[ORDERS]}
    )
    replays = create_replays(workspace, [ORDERS])
    archiver = create_stream_archiver(workspace, shop.WINDOW)
    _run_with_restart(replays, lambda: archiver.copy(ORDERS, replays[ORDERS].stream))
    return workspace.archive.read(ORDERS)


def stream_apply_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the application's change feed and return the archived orders with their applied `write_id`.

    Keeps an archive current without reading the live database. The latest version of each order is
    retained despite late, duplicate or out-of-order events and a mid-stream restart.
    """
    workspace = Workspace(
        spark, data_dir, archive={ORDERS: shop.ARCHIVE_TABLE_NAMES[ORDERS]}
    )
    replays = create_replays(workspace, [ORDER_WRITES])
    archiver = create_stream_archiver(workspace, Scope())
    writes = replays[ORDER_WRITES].stream
    _run_with_restart(
        replays,
        lambda: archiver.apply_writes(ORDERS, writes, ["written_at", "write_id"]),
    )
    applied_writes = archiver.applied_writes.read(ORDERS).select("id", "write_id")
    return workspace.archive.read(ORDERS).join(applied_writes, "id", "left")


def stream_children_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and return streamed log rows whose order is in the window and belongs to a listed shop.

    Rows with no matching order are neither archived nor dropped; they are buffered for a later run.
    """
    workspace = Workspace(spark, data_dir)
    replays = create_replays(workspace, [LOGS])
    archiver = create_stream_archiver(workspace, shop.LISTED_WINDOW)
    orders = workspace.given.read(ORDERS)
    _run_with_restart(
        replays, lambda: archiver.copy_children(LOGS, replays[LOGS].stream, orders)
    )
    return workspace.archive.read(LOGS)


def stream_order_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the order and item streams and return the items with their order's shop and timestamp.

    Items may arrive before or after their order. Early items are buffered across restarts until the
    order is committed, so the archive never contains orphans.
    """
    workspace = Workspace(spark, data_dir)
    replays = create_replays(workspace, [ORDERS, ITEMS])
    archiver = create_stream_archiver(workspace, shop.WINDOW)
    _run_with_restart(
        replays,
        lambda: archiver.copy_family(
            ITEMS, replays[ITEMS].stream, replays[ORDERS].stream
        ),
    )
    orders = workspace.archive.read(ORDERS).selectExpr(
        "id AS order_id", "shop_id", "created_at AS order_created_at"
    )
    return join_lookup(workspace.archive.read(ITEMS), orders, ["order_id"], "left")


def stream_retention_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain streaming row counts per timestamped table and month, with purge and trim previews.

    Shows how many rows a purge would delete at any time, without rescanning the tables.
    """
    workspace = Workspace(spark, data_dir)
    replays = create_replays(workspace, [ORDERS, shop.CALLS, shop.ACTIVITY])
    views = workspace.database("views")
    streams = {name: replay.stream for name, replay in replays.items()}
    _run_with_restart(
        replays,
        lambda: monitors.retention_census(
            streams, POLICIES, shop.CUTOFF, views, workspace.folder / "job"
        ),
    )
    return views.read(monitors.CENSUS_VIEW)


def stream_run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the current attempt for each run and table from the stream of ledger writes.

    Provides a live view of running jobs. Late, duplicate or out-of-order writes do not change
    the result.
    """
    workspace = Workspace(spark, data_dir)
    replays = create_replays(workspace, [PROGRESS_LOG])
    views = workspace.database("views")
    writes = replays[PROGRESS_LOG].stream
    _run_with_restart(
        replays, lambda: monitors.run_progress(writes, views, workspace.folder / "job")
    )
    return views.read(monitors.PROGRESS_VIEW)


def stream_run_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each run's writes so that gaps reveal stalls, failed workers and restarts.

    A session ends after more than 30 minutes of inactivity. A late write can merge two
    sessions.
    """
    workspace = Workspace(spark, data_dir)
    replays = create_replays(workspace, [PROGRESS_LOG])
    views = workspace.database("views")
    writes = replays[PROGRESS_LOG].stream
    _run_with_restart(
        replays,
        lambda: monitors.run_stretches(
            writes, SESSION_GAP, views, workspace.folder / "job"
        ),
    )
    return views.read(monitors.SESSIONS_VIEW)
