"""A durable log of each run's progress, used to resume interrupted runs.

Every state change is one small JSON file. A run's files have sequence numbers, and each number can
be written only once, so a worker that has been replaced fails on its next write.
"""

from __future__ import annotations

import json
import os
import re
import threading
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, fields, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when

from coldshelf.errors import ConcurrentChange, InvalidJob, VerificationFailed
from coldshelf.files import Folder, Journal, literal_glob
from coldshelf.status import FAILURE_STATUSES, Outcome, Status

COPY, DELETE = "copy", "delete"

REPORT_SCHEMA = (
    "run_id string, table_name string, target_total_rows bigint, converted_rows bigint,"
    " evicted_rows bigint, deleted_rows bigint, source_total_rows bigint, dest_total_rows bigint,"
    " status string, error_msg string, waiting_for string, updated_at timestamp_ntz, run_outcome string"
)
_EVENT_SCHEMA = f"id bigint, phase string, attempt int, {REPORT_SCHEMA}"


@dataclass(frozen=True)
class StepState:
    """The state of one phase, `copy` or `delete`, of one table.

    Attributes:
        attempt: The attempt that recorded this state.
        evicted_rows: Number of selected rows superseded by a later row with the same unique key. They stay live.
        waiting_for: The reason a pending delete is blocked.
        copy_path: Path to the copied rows, from which the delete reads its keys.
        live_version: The live table's version after the step, if there were no concurrent writes.
        earlier_rows: Number of rows moved before the table had to be recopied.
        earlier_paths: Paths to the copies made before the table had to be recopied.
    """

    table_name: str
    phase: str
    status: str = Status.PENDING
    attempt: int = 0
    target_total_rows: int = 0
    converted_rows: int = 0
    evicted_rows: int = 0
    deleted_rows: int = 0
    source_total_rows: int | None = None
    dest_total_rows: int | None = None
    error_msg: str | None = None
    waiting_for: str | None = None
    copy_path: str | None = None
    live_version: int | None = None
    earlier_rows: int = 0
    earlier_paths: Sequence[str] = ()

    @property
    def completed(self) -> bool:
        return self.status == Status.COMPLETED


class Ledger:
    """Stores run logs in a folder with one subfolder per run."""

    def __init__(self, spark: SparkSession, location: str | os.PathLike):
        self.spark = spark
        self.folder = Folder(spark, location)

    def run_folder(self, run_id: str) -> Folder:
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", run_id):
            raise InvalidJob(
                f"the run id {run_id!r} must be letters, digits, '_', '.' and '-'"
            )
        return self.folder / run_id

    def progress_log(self) -> DataFrame:
        """Return the steps of all runs in the progress log format that `coldshelf.operators.history` reads.

        `scheduler_id` holds the run id. A single-commit step only knows its target row count when it
        finishes, so that count is backfilled into its start event here.
        """
        options = {"recursiveFileLookup": True, "pathGlobFilter": "[0-9]*.json"}
        reader = self.spark.read.schema(_EVENT_SCHEMA).options(**options)
        events_df = reader.json(literal_glob(self.folder.uri)).filter(
            col("status") != Status.PENDING
        )
        step_window = Window.partitionBy("run_id", "table_name", "phase", "attempt")
        is_finished = col("status") != Status.ACTIVE
        return events_df.select(
            "id",
            col("run_id").alias("scheduler_id"),
            "table_name",
            "status",
            F.max("target_total_rows").over(step_window).alias("target_total_rows"),
            *(
                when(is_finished, col(name)).alias(name)
                for name in ("converted_rows", "dest_total_rows")
            ),
            "error_msg",
            col("updated_at").alias("written_at"),
        )

    def open(
        self, run_id: str, job: str, planned_steps: Iterable[tuple[str, str]]
    ) -> RunLog:
        """Start the next attempt of a run consisting of the (table, phase) pairs in `planned_steps`."""
        return RunLog(self.spark, self.run_folder(run_id), run_id, job, planned_steps)


class RunLog:
    """The step states of one run, restored from earlier attempts and updated by the current one."""

    def __init__(
        self,
        spark: SparkSession,
        folder: Folder,
        run_id: str,
        job: str,
        planned_steps: Iterable[tuple[str, str]],
    ):
        self.spark = spark
        self.folder = folder
        self.run_id = run_id
        self._job = job
        self._journal = Journal(folder / "steps")
        self._lock = threading.Lock()
        self._steps = {
            (table, phase): StepState(table, phase) for table, phase in planned_steps
        }
        self._updated: dict[str, str] = {}
        self._last = self._journal.last_number()
        for event_id in range(1, self._last + 1):
            self._apply(self._journal.read(event_id))
        self.attempt = 1 + max(
            (step.attempt for step in self._steps.values()), default=0
        )

    def __contains__(self, table_and_phase: tuple[str, str]) -> bool:
        return table_and_phase in self._steps

    def step(self, table: str, phase: str) -> StepState:
        return self._steps.get((table, phase), StepState(table, phase))

    def record(self, step: StepState) -> None:
        with self._lock:
            event = {
                "id": self._last + 1,
                "run_id": self.run_id,
                "job": self._job,
                "updated_at": datetime.now(UTC).replace(tzinfo=None).isoformat(),
                **asdict(replace(step, attempt=self.attempt)),
            }
            if not self._journal.write(event["id"], event):
                raise ConcurrentChange(
                    f"another worker has taken over the run {self.run_id}"
                )
            self._last += 1
            self._apply(event)

    def settled(self, key: str, value: int) -> int:
        """Store `value` under `key` if absent and return the stored value, so all attempts use the same one."""
        decisions_folder = self.folder / "decisions"
        decisions_folder.create(key, str(value))
        return int(decisions_folder.read_text(key))

    @property
    def outcome(self) -> Outcome:
        if any(step.status in FAILURE_STATUSES for step in self._steps.values()):
            return Outcome.FAILED
        all_completed = all(step.completed for step in self._steps.values())
        return Outcome.COMPLETED if all_completed else Outcome.UNFINISHED

    def overtaken_tables(self) -> list[str]:
        """Return the tables whose delete found that live or archived data no longer matches what was copied."""
        delete_steps = (step for step in self._steps.values() if step.phase == DELETE)
        return [
            step.table_name
            for step in delete_steps
            if step.status == Status.COUNTS_DISAGREE
        ]

    def problems(self) -> list[str]:
        """Return one message for each incomplete step."""
        return [
            f"{step.phase} of {step.table_name}: {step.error_msg or step.waiting_for or step.status}"
            for step in self._steps.values()
            if not step.completed
        ]

    def require_completed(self) -> RunLog:
        if problems := self.problems():
            raise VerificationFailed(
                f"run {self.run_id} is {self.outcome}: {'; '.join(problems)}"
            )
        return self

    def require_no_failure(self) -> RunLog:
        """Like `require_completed`, but allow deletes that were intentionally deferred."""
        return self.require_completed() if self.outcome == Outcome.FAILED else self

    def write_report(self) -> None:
        """Write the report for the current state. An existing report is not overwritten."""
        tables = dict.fromkeys(table for table, _ in self._steps)
        lines = "".join(json.dumps(self._report_row(table)) + "\n" for table in tables)
        self.folder.create(self._report_name, lines)

    def report(self) -> DataFrame:
        """Read the stored report: one row per table, covering its copy and delete phases."""
        path = literal_glob((self.folder / self._report_name).uri)
        return self.spark.read.schema(REPORT_SCHEMA).json(path)

    def steps(self) -> DataFrame:
        """Return the latest stored state for each table and phase."""
        events_df = self.spark.read.schema(_EVENT_SCHEMA).json(
            literal_glob(self._journal.folder.uri)
        )
        latest = max_by(struct("*"), "id").alias("latest")
        return events_df.groupBy("table_name", "phase").agg(latest).select("latest.*")

    @property
    def _report_name(self) -> str:
        return f"report-{self._last:010d}.json"

    def _apply(self, event: dict) -> None:
        if event["job"] != self._job:
            raise InvalidJob(
                f"the run {self.run_id} was started as another job: {event['job']}"
            )
        step = StepState(
            **{
                field.name: event[field.name]
                for field in fields(StepState)
                if field.name in event
            }
        )
        self._steps[step.table_name, step.phase] = step
        self._updated[step.table_name] = event["updated_at"]

    def _report_row(self, table: str) -> dict:
        copy = self.step(table, COPY)
        delete = self.step(table, DELETE)
        current_step = delete if copy.completed and (table, DELETE) in self else copy
        source_count_step = copy if delete.source_total_rows is None else delete
        return {
            "run_id": self.run_id,
            "table_name": table,
            "target_total_rows": copy.earlier_rows + copy.target_total_rows,
            "converted_rows": copy.earlier_rows + copy.converted_rows,
            "evicted_rows": copy.evicted_rows,
            "deleted_rows": copy.earlier_rows + delete.deleted_rows,
            "source_total_rows": source_count_step.source_total_rows,
            "dest_total_rows": copy.dest_total_rows,
            "status": current_step.status,
            "error_msg": current_step.error_msg,
            "waiting_for": current_step.waiting_for,
            "updated_at": self._updated.get(table),
            "run_outcome": self.outcome,
        }
