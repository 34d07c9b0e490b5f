"""Archive runs driven by the `schedules` table of a control database."""

from __future__ import annotations

import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from coldshelf.errors import DatabaseError
from coldshelf.operators.joins import matching
from coldshelf.operators.schedules import (
    get_due_transfers,
    simulate_queue,
    build_queue_report,
)
from coldshelf.plans.archive import ArchiveJob, Archiver
from coldshelf.plans.control import SCHEDULES, ControlTables, ProgressWriter
from coldshelf.plans.lease import Lease
from coldshelf.plans.ledger import RunLog
from coldshelf.policy import Kind, TablePolicy
from coldshelf.scope import Bound, Scope, Selection
from coldshelf.sources.parquet import ParquetDatabase
from coldshelf.status import RUNNING, Outcome, Status

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PollResult:
    """The outcome of a poll: no schedule was due, another worker holds it, or this worker ran it."""

    scheduler_id: int | None = None
    run: RunLog | None = None

    def __str__(self) -> str:
        if self.scheduler_id is None:
            return "no schedule is due"
        state = self.run.outcome if self.run else "with another worker"
        return f"schedule {self.scheduler_id} is {state}"


@dataclass(frozen=True)
class ScheduleWorker:
    """Runs the oldest due schedule each time it is polled, for instance by cron.

    Attributes:
        archiver_for: Returns the archiver for a schedule ID. All workers must share its ledger.
        tables: The tables to archive; all of them if empty.
        patience: The heartbeat timeout after which another worker may take over a run.
    """

    control: ControlTables
    archiver_for: Callable[[int], Archiver]
    tables: Sequence[str] = ()
    process_id: int = field(default_factory=os.getpid)
    patience: timedelta = timedelta(minutes=30)
    clock: Callable[[], datetime] = datetime.now

    def poll(self) -> PollResult:
        """Run or resume the oldest due schedule, unless an active worker holds it.

        Schedules run in order, since a move changes the input of later ones. Progress is written
        to the control database. A schedule is marked completed only if every table completed;
        otherwise the next poll retries it.
        """
        spec = self.control.next_due(self.clock())
        if spec is None:
            return PollResult()
        scheduler_id = spec.scheduler_id
        run_id = f"schedule-{spec.scheduler_id}"
        archiver = self.archiver_for(scheduler_id)
        lease_folder = archiver.ledger.run_folder(run_id) / "lease"
        lease = Lease(lease_folder, self.process_id, self.patience, self.clock)
        # External workers do not acquire a lease, so progress writes are their only liveness signal.
        is_external = spec.process_id and not lease_folder.exists()
        stale_cutoff = self.clock() - self.patience
        external_active = is_external and self.control.has_progress_after(
            scheduler_id, stale_cutoff
        )
        if external_active or not lease.acquire():
            log.info("schedule %d is being run by another worker", scheduler_id)
            return PollResult(scheduler_id)

        with lease.kept():
            if spec.process_id:
                log.warning(
                    "taking over schedule %d from worker %d",
                    scheduler_id,
                    spec.process_id,
                )
            self._mark(scheduler_id, RUNNING)
            scope = Scope.between(spec.window_start, spec.window_end)
            tracked_archiver = replace(
                archiver,
                on_progress=ProgressWriter(self.control, scheduler_id, self.clock),
            )
            run = tracked_archiver.run(
                ArchiveJob(run_id, scope, self.tables, move=spec.is_move)
            )
            self.control.store_report(scheduler_id, run)
            if run.outcome == Outcome.COMPLETED:
                self._mark(scheduler_id, Status.COMPLETED)
        return PollResult(scheduler_id, run)

    def test_connections(self) -> dict[int, bool]:
        """Run the due connection tests. Passing tests are marked completed; failing tests stay open."""
        results, scheduler_id = {}, None
        while (
            scheduler_id := self.control.next_connection_test(
                self.clock(), scheduler_id
            )
        ) is not None:
            try:
                self.archiver_for(scheduler_id).check_connections()
            except DatabaseError as error:
                log.error(
                    "the connection test of schedule %d failed: %s", scheduler_id, error
                )
                results[scheduler_id] = False
            else:
                self._mark(scheduler_id, Status.COMPLETED)
                results[scheduler_id] = True
        return results

    def _mark(self, scheduler_id: int, status: str) -> None:
        values = {
            "status": status,
            "process_id": self.process_id,
            "updated_at": self.clock(),
        }
        self.control.mark(scheduler_id, **values)


def drain_queue(
    control: ControlTables, archiver: Archiver, parent: str, now: Bound, run_id: str
) -> DataFrame:
    """Batch all due schedules into one copy and one move, equivalent to running them sequentially.

    A row is archived if any queued window covers it, and is deleted from the live database if one of
    those is a move. The plan is computed once and checkpointed in the ledger, so an interrupted drain
    resumes with the same plan. Full tables are copied once, not once per schedule.

    Returns:
        The result of `build_queue_report` for the dated table `parent`.
    """
    spark = archiver.live.spark
    policies = archiver.policies
    policies.require_dated(parent)
    plan_db = ParquetDatabase(spark, archiver.ledger.run_folder(run_id) / "plan")

    def load_or_compute(name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        table = plan_db.table(name)
        if not table.exists:
            table.overwrite(compute())
        return table.rows

    tables = archiver.live.read_all(policies.transactional())
    dated_names = [name for name in tables if policies[name].kind == Kind.DATED]
    queue_df = load_or_compute(
        "queue", lambda: get_due_transfers(control.database.read(SCHEDULES), now)
    )
    outcomes = plan_db.for_tables(
        lambda name: load_or_compute(
            f"fates_{name}",
            lambda: simulate_queue(queue_df, tables[name], policies[name]),
        ),
        dated_names,
    )
    report_df = load_or_compute(
        "report",
        lambda: build_queue_report(
            queue_df, outcomes[parent], tables, policies, parent
        ),
    )

    def build_selection(moved: bool) -> Selection:
        def select(name: str, df: DataFrame, policy: TablePolicy) -> DataFrame:
            selected_df = outcomes[name].filter(col("last_turn").isNotNull() == moved)
            return matching(df, selected_df.select(*policy.key))

        return Selection(f"the plan of {run_id}", select)

    if not queue_df.isEmpty():
        copy_job = ArchiveJob(f"{run_id}-copy", build_selection(moved=False))
        move_job = ArchiveJob(
            f"{run_id}-move", build_selection(moved=True), list(tables), move=True
        )
        for job in (copy_job, move_job):
            archiver.run(job).require_completed()
        completed_ids_df = queue_df.select(col("scheduler_id").alias("id"))
        control.database.table(SCHEDULES).update(
            completed_ids_df, {"status": Status.COMPLETED}
        )
    return report_df
