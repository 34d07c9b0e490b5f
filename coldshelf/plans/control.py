"""The control database: scheduled runs, their progress log and their reports."""

from __future__ import annotations

import threading
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from coldshelf.errors import ConcurrentChange, InvalidJob
from coldshelf.functions.rows import typed_literals, zero_if_null
from coldshelf.functions.times import timestamp_ntz_literal
from coldshelf.operators.history import RUN_TABLE_KEY
from coldshelf.operators.schedules import get_due_transfers, is_due, parse_job_specs
from coldshelf.pace import DEFAULT_BATCH_SIZE, Pace
from coldshelf.plans.ledger import REPORT_SCHEMA, RunLog, StepState
from coldshelf.scope import Bound, parse_bound
from coldshelf.session import create_literal_df
from coldshelf.sources.base import Database
from coldshelf.sources.connection import Endpoint
from coldshelf.status import FAILURE_STATUSES, Status

SCHEDULES = "schedules"
PROGRESS_LOG = "process_log"
REPORTS = "run_reports"

# Compaction interval for the progress log. In a Parquet database, each write adds a small file.
WRITES_PER_MERGE = 64

_SCHEDULE_SCHEMA = (
    "id bigint, process_id bigint, start_time timestamp_ntz, batch_size int, sleep_time int,"
    " status string, start_date string, end_date string, delete_source_rows int,"
    " test_connection int, created_at timestamp_ntz, updated_at timestamp_ntz"
)
PROGRESS_SCHEMA = (
    "id bigint, scheduler_id bigint, table_name string, status string, target_total_rows bigint,"
    " converted_rows bigint, dest_total_rows bigint, error_msg string, written_at timestamp_ntz"
)
_REPORT_SCHEMA = f"scheduler_id bigint, {REPORT_SCHEMA}"


@dataclass(frozen=True)
class ControlTables:
    """Reads and updates the tables that operators and workers use to coordinate."""

    database: Database

    def submit(
        self,
        start: Bound,
        end: Bound,
        due_at: Bound,
        throttle: Pace,
        move: bool = False,
    ) -> int:
        """Schedule a run over a time window and return the schedule id.

        The table is created on first use. The schedule has no endpoints, so no password is stored.
        """
        start = parse_bound(start)
        end = parse_bound(end)
        now = datetime.now()
        if start > end:
            raise InvalidJob("the window ends before it starts")
        values = {
            "start_date": start.isoformat(" ", "seconds"),
            "end_date": end.isoformat(" ", "seconds"),
            "start_time": parse_bound(due_at),
            "status": Status.PENDING,
            "delete_source_rows": int(move),
            "test_connection": 0,
            "created_at": now,
            "updated_at": now,
            **_throttle_columns(throttle),
        }
        table = self.database.table(SCHEDULES)
        schema = table.schema if table.exists else StructType.fromDDL(_SCHEDULE_SCHEMA)

        def build_schedule_df(scheduler_id: int) -> DataFrame:
            columns = typed_literals(
                dict.fromkeys(schema.names) | values | {"id": scheduler_id}, schema
            )
            return self.database.spark.range(1, numPartitions=1).withColumns(columns)

        next_id = 1 + (
            table.rows.agg(zero_if_null(F.max("id"))).first()[0] if table.exists else 0
        )
        # Ids are never reused, because the ledger retains the run of a deleted schedule.
        while not table.append_once(build_schedule_df(next_id), "submit", next_id):
            next_id += 1
        return next_id

    def retune(self, scheduler_id: int, throttle: Pace) -> None:
        """Update a schedule's throttle settings. An active run picks them up between batches."""
        self.mark(
            scheduler_id, updated_at=datetime.now(), **_throttle_columns(throttle)
        )

    def next_due(self, now: Bound) -> Row | None:
        """Return the spec of the oldest unfinished transfer that is due."""
        return (
            get_due_transfers(self.database.read(SCHEDULES), now)
            .orderBy("turn")
            .first()
        )

    def next_connection_test(
        self, now: Bound, after_id: int | None = None
    ) -> int | None:
        """Return the lowest id above `after_id` among due schedules that only request a connection test."""
        due_df = parse_job_specs(self.database.read(SCHEDULES)).filter(
            col("is_test") & is_due(now)
        )
        candidates_df = (
            due_df
            if after_id is None
            else due_df.filter(col("scheduler_id") > after_id)
        )
        return candidates_df.agg(F.min("scheduler_id")).first()[0]

    def pace(self, scheduler_id: int) -> Pace:
        """Return a schedule's current batch size and pause. Invalid values fall back to the defaults."""
        size, pause = self._values(scheduler_id, "batch_size", "sleep_time")
        return Pace(
            size if size and size > 0 else DEFAULT_BATCH_SIZE, max(pause or 0, 0)
        )

    def endpoints(
        self, scheduler_id: int, dialect: str = "mysql"
    ) -> tuple[Endpoint, Endpoint]:
        """Return a schedule's live and archive endpoints. The default port is used if none is set."""

        def build_endpoint(prefix: str) -> Endpoint:
            settings = ("host", "port", "db_name", "user_name", "pass", "ca_cert")
            host, port, db_name, *credentials = self._values(
                scheduler_id, *(f"{prefix}_{name}" for name in settings)
            )
            if not host:
                raise InvalidJob(f"schedule {scheduler_id} does not name its databases")
            return Endpoint(
                f"jdbc:{dialect}://{host}{f':{port}' if port else ''}/{db_name}",
                *credentials,
            )

        return build_endpoint("src"), build_endpoint("dest")

    def mark(self, scheduler_id: int, **values) -> None:
        key_df = create_literal_df(self.database.spark, [(scheduler_id,)], "id bigint")
        self.database.table(SCHEDULES).update(key_df, values)

    def has_progress_after(self, scheduler_id: int, since: datetime) -> bool:
        """Return whether the progress log exists and has an entry for the schedule after `since`."""
        table = self.database.table(PROGRESS_LOG)
        is_recent = (col("scheduler_id") == scheduler_id) & (
            col("written_at") > timestamp_ntz_literal(since)
        )
        return table.exists and not table.rows.filter(is_recent).isEmpty()

    def reports(self) -> DataFrame:
        table = self.database.table(REPORTS)
        return (
            table.rows
            if table.exists
            else create_literal_df(self.database.spark, [], _REPORT_SCHEMA)
        )

    def store_report(self, scheduler_id: int, run_log: RunLog) -> None:
        report_df = run_log.report().select(
            lit(scheduler_id).cast("long").alias("scheduler_id"), "*"
        )
        self.database.table(REPORTS).upsert(report_df, RUN_TABLE_KEY)

    def _values(self, scheduler_id: int, *columns: str) -> Row:
        """Return the given columns of one schedule, with null for any that the table does not have."""
        schedules_df = self.database.read(SCHEDULES)
        projection = (
            col(name) if name in schedules_df.columns else lit(None) for name in columns
        )
        if (
            row := schedules_df.filter(col("id") == scheduler_id)
            .select(*projection)
            .first()
        ) is None:
            raise InvalidJob(f"no such schedule: {scheduler_id}")
        return row


class ProgressWriter:
    """An `Archiver.on_progress` callback that appends a scheduled run's steps to the progress log.

    Each write is committed before the run continues. Ids increase across runs, and existing rows are never modified.
    """

    def __init__(
        self,
        control: ControlTables,
        scheduler_id: int,
        clock: Callable[[], datetime] = datetime.now,
    ):
        self._database = control.database
        self._scheduler_id = scheduler_id
        self._clock = clock
        self._lock, table = threading.Lock(), self._database.table(PROGRESS_LOG)
        self._last_id = (
            max(table.rows.agg(zero_if_null(F.max("id"))).first()[0], 0)
            if table.exists
            else 0
        )
        self._targets: dict[str, int] = {}

    def __call__(self, step: StepState) -> None:
        """Log a step. A null count means "unchanged", so a target count is written only when it is new."""
        name = step.table_name
        target_count = step.target_total_rows
        if step.status == Status.ACTIVE:
            self._targets[name], counts = target_count, (target_count, None, None)
        elif step.status in FAILURE_STATUSES:
            counts = None, None, None
        else:
            target_count = (
                None if target_count == self._targets.get(name) else target_count
            )
            counts = target_count, step.converted_rows, step.dest_total_rows
        with self._lock:
            while not self._append(
                self._scheduler_id, name, step.status, *counts, step.error_msg
            ):
                pass
            if self._last_id % WRITES_PER_MERGE == 0:
                with suppress(ConcurrentChange):
                    self._database.table(PROGRESS_LOG).merge_small_files(["id"])

    def _append(self, *values: object) -> bool:
        """Append one entry. Return False if a concurrent writer took the next id or modified the log."""
        self._last_id += 1
        entry_df = create_literal_df(
            self._database.spark,
            [(self._last_id, *values, self._clock())],
            PROGRESS_SCHEMA,
        )
        with suppress(ConcurrentChange):
            return self._database.table(PROGRESS_LOG).append_once(
                entry_df, "progress", self._last_id
            )
        return False


def _throttle_columns(throttle: Pace) -> dict[str, int]:
    if throttle.pause_seconds != int(throttle.pause_seconds):
        raise InvalidJob("the pause of a schedule is a whole number of seconds")
    return {
        "batch_size": throttle.batch_size,
        "sleep_time": int(throttle.pause_seconds),
    }
