"""Scheduled runs, and reports from the control database's schedules and progress log."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, max_by

from coldshelf.operators import history, schedules
from coldshelf.plans.archive import ArchiveJob
from coldshelf.plans.batches import Batching
from coldshelf.plans.control import (
    PROGRESS_LOG,
    REPORTS,
    SCHEDULES,
    ControlTables,
    ProgressWriter,
)
from coldshelf.plans.scheduled import ScheduleWorker, drain_queue
from coldshelf.queries import shop
from coldshelf.queries.shop import (
    ARCHIVE_TABLE_NAMES,
    ITEMS,
    ORDERS,
    POLICIES,
    Workspace,
)

# Tables included in a run, in the order used by the resume plan.
RUN_TABLES = (
    ORDERS,
    shop.ACTIVITY,
    shop.CALLS,
    ITEMS,
    shop.LOGS,
    shop.SHOP_USERS,
    shop.SHOPS,
)


def archive_scheduled_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the oldest due schedule over all tables and return a per-table report.

    Follows the steps of a cron-triggered worker: claim the schedule, copy or move its window, store
    the report, and close the schedule only if every table completed.
    """
    workspace = Workspace(spark, data_dir, shop.ALL_TABLES, ARCHIVE_TABLE_NAMES)
    control = ControlTables(workspace.database("control", [SCHEDULES]))
    ScheduleWorker(
        control, lambda scheduler_id: workspace.archiver, clock=lambda: shop.NOW
    ).poll()
    return control.reports().select(
        "scheduler_id",
        "table_name",
        "target_total_rows",
        "deleted_rows",
        "dest_total_rows",
    )


def archive_progress_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the window in up to four commits per table and summarize the progress log.

    Supports monitoring of long runs: each table logs its target row count before copying starts and
    its progress after every commit. Returns the latest counts and the number of log writes per
    table and status.
    """
    workspace = Workspace(spark, data_dir, RUN_TABLES, ARCHIVE_TABLE_NAMES)
    control = ControlTables(workspace.database("control"))
    archiver = replace(
        workspace.archiver,
        batching=Batching(max_commits=4),
        on_progress=ProgressWriter(control, 1),
    )
    archiver.run(ArchiveJob("watched", shop.WINDOW))
    grouped = control.database.read(PROGRESS_LOG).groupBy("table_name", "status")
    return grouped.agg(
        *(max_by(name, "id").alias(name) for name in history.COUNT_COLUMNS),
        count("*").alias("writes"),
    )


def schedule_queue_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all due schedules and report the rows selected by and remaining after each run.

    Used to catch up after an outage. Windows can overlap and a move removes rows that later runs
    would select, but the tables are written only twice regardless of queue length.
    """
    workspace = Workspace(spark, data_dir, [ORDERS, ITEMS])
    control = ControlTables(workspace.database("control", [SCHEDULES]))
    report_df = drain_queue(control, workspace.archiver, ORDERS, shop.NOW, "drain")
    return report_df.withColumnsRenamed(
        {ORDERS: "order_rows", ITEMS: "item_rows", "live_rows": "live_orders"}
    )


def schedule_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each schedule into a job spec with a validation `verdict` that blocks invalid jobs.

    Operators enter windows as free text, so input errors should surface here rather than halfway
    through a run.
    """
    specs_df = schedules.parse_job_specs(shop.read_table(spark, data_dir, SCHEDULES))
    return specs_df.select(
        "scheduler_id", "window_start", "window_end", "batch_size", "is_move", "verdict"
    )


def schedule_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each unfinished schedule would currently select per transactional table.

    Useful for planning maintenance windows. Schedules are counted independently, so overlapping
    schedules count the same rows.
    """
    tables = shop.read_tables(spark, data_dir, [SCHEDULES, *shop.TRANSACTIONAL])
    return schedules.count_backlog(tables[SCHEDULES], tables, POLICIES)


def _read_schedules_and_orders(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return list(
        shop.read_tables(
            spark, data_dir, [SCHEDULES, ORDERS, ARCHIVE_TABLE_NAMES[ORDERS]]
        ).values()
    )


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time ranges not covered by any completed run, with their live order counts.

    Identifies windows that still need scheduling, such as the day missed when an end date is
    assumed to cover the whole day although the window ends at 00:00.
    """
    gaps_df = schedules.find_coverage_gaps(
        *_read_schedules_and_orders(spark, data_dir), POLICIES[ORDERS]
    )
    return gaps_df.withColumnsRenamed(
        {"live_rows": "live_orders", "unarchived_rows": "unarchived_orders"}
    )


def late_rows_after_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live orders updated since the start of the last completed run that covers them.

    Although their window is marked completed, the archived copy is stale, or missing if `archived`
    is false.
    """
    tables = _read_schedules_and_orders(spark, data_dir)
    return schedules.changed_since_last_run(*tables, POLICIES[ORDERS], "updated_at")


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the progress log into a stored report with the latest state per run and table.

    Gives operators one row per table instead of one per write. A restart resets the counts, and a
    count mismatch never masks the write failure that caused it.
    """
    workspace = Workspace(spark, data_dir)
    reports_table = workspace.database("control").table(REPORTS)
    reports_table.overwrite(history.current_report(workspace.given.read(PROGRESS_LOG)))
    return reports_table.rows


def run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's actual outcome and flag schedules that were closed without completing.

    The outcome is derived from per-table statuses, since a schedule may be marked `completed` even
    though some tables failed or never ran.
    """
    tables = shop.read_tables(spark, data_dir, [SCHEDULES, PROGRESS_LOG])
    return history.run_outcomes(tables[SCHEDULES], tables[PROGRESS_LOG], RUN_TABLES)


def resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the remaining steps, in order, for each run that started but did not finish.

    Shows operators what a restart will do. The last step of a move is always to delete its orders.
    """
    tables = shop.read_tables(spark, data_dir, [SCHEDULES, PROGRESS_LOG])
    return history.remaining_steps(
        tables[SCHEDULES], tables[PROGRESS_LOG], RUN_TABLES, ORDERS
    )


def ledger_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attempt count, row count and throughput of past transfers per table and outcome.

    Identifies tables that are slow or fail often and may benefit from batch size tuning.
    """
    return history.throughput(shop.read_table(spark, data_dir, PROGRESS_LOG))
