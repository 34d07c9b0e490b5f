"""Build library objects from parsed CLI options and output command results."""

from __future__ import annotations

import argparse
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from coldshelf.errors import InvalidJob
from coldshelf.files import Folder
from coldshelf.pace import Pace
from coldshelf.plans.archive import Archiver
from coldshelf.plans.batches import Batching
from coldshelf.plans.ledger import Ledger, RunLog
from coldshelf.policy import Policies
from coldshelf.scope import Scope
from coldshelf.sources.base import Database
from coldshelf.sources.connection import Endpoint
from coldshelf.sources.jdbc import JdbcDatabase
from coldshelf.sources.parquet import ParquetDatabase
from coldshelf.status import Outcome

SUCCESS, FAILURE, UNUSABLE = 0, 1, 2

_MAX_DISPLAY_ROWS = 1000


@dataclass
class Context:
    """Execution context for a single command invocation."""

    spark: SparkSession
    options: argparse.Namespace

    def __post_init__(self):
        # Validate the output path up front, so a job doesn't modify tables and then fail to save its result.
        self._output = (
            self.new_folder(self.options.output) if self.options.output else None
        )

    @cached_property
    def policies(self) -> Policies:
        source = self.options.policies
        return (
            Policies.from_toml(_read_file(source))
            if "." in source
            else Policies.preset(source)
        )

    @cached_property
    def requested_policies(self) -> Policies:
        """The policies of the declared tables selected by `--tables`."""
        return self.policies.only(
            self.policies.requested(list(self.policies), self.options.tables)
        )

    @cached_property
    def window(self) -> Scope:
        return Scope.between(
            self.options.start_date, self.options.end_date, self.options.tenants
        )

    def pace(self, defaults: Pace) -> Pace:
        """Return the throttle settings from the CLI options, using `defaults` for any that are unset."""
        overrides = {
            "batch_size": self.options.batch_size,
            "pause_seconds": self.options.pause,
        }
        return replace(
            defaults,
            **{name: value for name, value in overrides.items() if value is not None},
        )

    def database(
        self, role: str = "database", get_pace: Callable[[], Pace] | None = None
    ) -> Database:
        options = vars(self.options)
        if not options[role].startswith("jdbc:"):
            return ParquetDatabase(self.spark, options[role])
        password_file = options[f"{role}_password_file"]
        password = _read_file(password_file).rstrip("\n") if password_file else None
        endpoint = Endpoint(
            options[role], options[f"{role}_user"], password, options[f"{role}_ca"]
        )
        return self.relational(endpoint, get_pace or self._fixed_pace())

    def relational(
        self, endpoint: Endpoint, get_pace: Callable[[], Pace]
    ) -> JdbcDatabase:
        return JdbcDatabase(
            self.spark,
            endpoint,
            get_pace,
            self.options.connections,
            self.options.text_key_chars,
        )

    def sides(
        self, get_pace: Callable[[], Pace] | None = None
    ) -> tuple[Database, Database]:
        return self.database("live", get_pace), self.database("archive", get_pace)

    def archiver(self, get_pace: Callable[[], Pace] | None = None) -> Archiver:
        """Build an archiver that copies each table in one commit, unless throttled by `get_pace` or the options."""
        options, (live, archive) = self.options, self.sides(get_pace)
        is_throttled = (
            get_pace or options.batch_size is not None or options.pause is not None
        )
        batching = (
            Batching(get_pace or self._fixed_pace(), options.max_commits)
            if is_throttled
            else None
        )
        return Archiver(live, archive, self.policies, self.ledger(archive), batching)

    def ledger(self, database: Database) -> Ledger:
        """Return the ledger at `--ledger`, defaulting to the `_ledger` directory of a Parquet `database`."""
        if self.options.ledger:
            return Ledger(self.spark, self.options.ledger)
        if isinstance(database, ParquetDatabase):
            return Ledger(self.spark, database.folder / "_ledger")
        raise InvalidJob("name a folder for the record of runs with --ledger")

    def new_folder(self, location: str) -> Folder:
        folder = Folder(self.spark, location)
        if folder.exists():
            raise InvalidJob(f"{location} already exists")
        return folder

    def announce_run(self) -> str:
        """Return the run ID, printing it before any work starts so that a killed run can be resumed."""
        run_id = self.options.run_id or _generate_unique_name()
        print(
            f"run {run_id}: to resume it, repeat this command with --run-id {run_id}",
            flush=True,
        )
        return run_id

    def keep_report_beside(self, database: Database) -> None:
        """Make `show` save the report even without `--output`, as it is the only record of the deleted rows."""
        if not self._output and not isinstance(database, ParquetDatabase):
            raise InvalidJob(
                "name a new folder for the report of what is deleted with --output"
            )
        self._output = (
            self._output or database.folder / "_reports" / _generate_unique_name()
        )
        print(f"the whole report goes to {self._output.uri}", flush=True)

    def show(self, df: DataFrame) -> None:
        """Write `df` to the output directory, if any, and print its first rows unless `--output` is set."""
        if self._output:
            df.write.parquet(self._output.uri)
        if not self.options.output:
            df.show(_MAX_DISPLAY_ROWS, truncate=False)

    def show_run(self, run: RunLog) -> int:
        self.show(run.report().drop("run_id", "run_outcome"))
        print(f"run {run.run_id}: {run.outcome}")
        return SUCCESS if run.outcome == Outcome.COMPLETED else FAILURE

    def _fixed_pace(self) -> Callable[[], Pace]:
        pace = self.pace(Pace())
        return lambda: pace


def _generate_unique_name() -> str:
    return f"{datetime.now():%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:6]}"


def _read_file(path: str) -> str:
    try:
        return Path(path).read_text(encoding="utf-8")
    except OSError as error:
        raise InvalidJob(f"cannot read {path}: {error.strerror}") from None
