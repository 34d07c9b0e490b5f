"""Copy or move a slice of the live database into the archive.

No transaction spans the two databases, so safety depends on the order of the steps. Parents are
copied before their children. Every copy is verified by reading it back from the archive. Only then
are the copied rows deleted, children before their parents. An interruption at any point may leave
rows in both databases but never loses any, and rerunning the same job resumes from the ledger.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from coldshelf.errors import ConcurrentChange, VerificationFailed, format_error
from coldshelf.operators.compare import require_transferred, find_unchanged_keys
from coldshelf.operators.joins import KeySet, matching, without
from coldshelf.operators.selection import PARENT_MONTH, select_slice, with_parent_month
from coldshelf.operators.unions import union_all
from coldshelf.operators.upserts import deduplicate_with_counts
from coldshelf.plans.batches import Batching
from coldshelf.plans.ledger import COPY, DELETE, Ledger, RunLog, StepState
from coldshelf.plans.periods import sync_child_partitions
from coldshelf.plans.transfer import Transfer, WriteFailed, writing
from coldshelf.policy import Kind, Policies
from coldshelf.scope import Scope, Selection
from coldshelf.scratch import materialize
from coldshelf.session import run_concurrently
from coldshelf.sources.base import Database, Table, require_separate_databases
from coldshelf.sources.staging import stage_in_scratch
from coldshelf.status import FAILURE_STATUSES, Outcome, Status

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ArchiveJob:
    """Specification of an archive job.

    Attributes:
        run_id: Identifies the run in the ledger. Rerunning a job with the same id resumes it.
        tables: The tables to archive; all tables if empty.
        move: Whether to delete the copied rows of transactional tables from the live database.
        allow_orphans: Whether a parent may be deleted even if one of its children cannot be,
            because that child is not in `tables` or has no key to delete by.
    """

    run_id: str
    scope: Scope | Selection
    tables: Sequence[str] = ()
    move: bool = False
    allow_orphans: bool = False

    def __str__(self) -> str:
        tables = ",".join(sorted(self.tables)) or "all tables"
        return f"{'move' if self.move else 'copy'} {tables} in {self.scope}"


@dataclass(frozen=True)
class Archiver:
    """Runs archive jobs from one database to another.

    Attributes:
        batching: Batching settings. If None, each table is copied in a single commit.
        on_progress: Called when a table starts, commits a batch, fails, or completes all its phases.
    """

    live: Database
    archive: Database
    policies: Policies
    ledger: Ledger
    batching: Batching | None = None
    on_progress: Callable[[StepState], None] | None = None

    def run(self, job: ArchiveJob) -> RunLog:
        """Run one attempt of a job and write its report.

        An invalid job raises `InvalidJob` before anything is written. A table that fails is
        recorded as failed while the others continue, so check the `outcome` of the returned log.
        """
        return _ArchiveAttempt(self, job).run()

    def check_connections(self) -> None:
        """Raise if either database is unreachable."""
        for database in (self.live, self.archive):
            log.debug(
                "%s holds %d tables", database.location, len(database.table_names())
            )

    def copied_rows(self, run_log: RunLog, name: str) -> DataFrame:
        """Return the rows that a run wrote to a keyed archive table."""
        return self.archive.table(name).read_written(run_log.step(name, COPY).copy_path)


class _ArchiveAttempt:
    def __init__(self, archiver: Archiver, job: ArchiveJob):
        self.archiver = archiver
        self.job = job
        self.policies = archiver.policies
        self.live = archiver.live
        self.archive = archiver.archive
        self.spark = archiver.live.spark
        require_separate_databases(self.live, self.archive)
        archiver.check_connections()
        available = self.live.table_names()
        self.names = self.policies.requested(available, job.tables)

        required = self.policies.with_parents(self.names)
        self.keys: dict[str, tuple[str, ...]] = {
            name: self.policies[name].key for name in required
        }
        schemas = self.live.for_tables(
            self._inspect, (name for name in required if name in available)
        )
        self.policies.check(
            available, {name: s for name, s in schemas.items() if s is not None}
        )

        deletable = (
            n for n in self.names if self.policies[n].transactional and self.keys[n]
        )
        self.moved = list(deletable) if job.move else []
        planned_steps = [(name, COPY) for name in self.names] + [
            (name, DELETE) for name in self.moved
        ]
        self.log = archiver.ledger.open(job.run_id, str(job), planned_steps)
        self._key_sets: dict[str, KeySet] = {}

    def _inspect(self, name: str) -> StructType | None:
        """Return a table's schema, or None if it is unreadable, which fails its copy but not the whole run."""
        try:
            table = self.live.table(name)
            if name not in self.policies:
                self.keys[name] = table.default_key
            return table.schema
        except Exception as error:
            log.warning("cannot inspect %s: %s", name, format_error(error))
            return None

    def run(self) -> RunLog:
        self._reopen_outdated_families()
        for names in self.policies.write_order(self.names):
            self._run_phase(COPY, self._copy, names)
        for names in self.policies.delete_order(self.moved):
            self._run_phase(DELETE, self._delete, names)
        self.log.write_report()
        level = logging.ERROR if self.log.outcome == Outcome.FAILED else logging.INFO
        log.log(
            level,
            "run %s, attempt %d: %s",
            self.job.run_id,
            self.log.attempt,
            self.log.outcome,
        )
        return self.log

    def _run_phase(
        self, phase: str, step_fn: Callable[[StepState], StepState], names: list[str]
    ) -> None:
        def run_step(name: str) -> None:
            previous = self.log.step(name, phase)
            step = StepState(name, phase, Status.ACTIVE)
            step = replace(
                step,
                earlier_rows=previous.earlier_rows,
                earlier_paths=previous.earlier_paths,
            )
            try:
                step = step_fn(step)
            except WriteFailed as error:
                step = replace(
                    step,
                    status=Status.WRITE_FAILED,
                    error_msg=format_error(error.__cause__),
                )
            except VerificationFailed as error:
                step = replace(
                    step, status=Status.COUNTS_DISAGREE, error_msg=str(error)
                )
            except Exception as error:
                step = replace(
                    step, status=Status.OTHER_FAILURE, error_msg=format_error(error)
                )
            self._report(step)
            log.info(
                "%s of %s: %s",
                phase,
                name,
                step.error_msg or step.waiting_for or step.status,
            )

        remaining = [name for name in names if not self.log.step(name, phase).completed]
        parallelism = min(self.live.tables_at_once, self.archive.tables_at_once)
        run_concurrently(self.spark, run_step, remaining, parallelism)

    def _report(self, step: StepState) -> None:
        self.log.record(step)
        last_phase = DELETE if step.table_name in self.moved else COPY
        should_notify = step.status in FAILURE_STATUSES or step.phase == (
            last_phase if step.completed else COPY
        )
        if self.archiver.on_progress and should_notify:
            self.archiver.on_progress(step)

    def _reopen_outdated_families(self) -> None:
        """Reset the steps of each table hierarchy with a stale copy, so its remaining rows are reprocessed."""
        stale_tables = [name for name in self.names if self._is_outdated(name)]
        roots = {self.policies.root(name) for name in stale_tables}
        affected_tables = [
            name for name in self.names if self.policies.root(name) in roots
        ]
        # Reset the stale tables last, so the next attempt still detects them if this one is interrupted.
        for name in sorted(affected_tables, key=lambda name: name in stale_tables):
            copy = self.log.step(name, COPY)
            delete = self.log.step(name, DELETE)
            if copy.status != Status.PENDING:
                moved_count = copy.earlier_rows + delete.deleted_rows
                paths = (
                    [*copy.earlier_paths, copy.copy_path]
                    if copy.copy_path
                    else copy.earlier_paths
                )
                self.log.record(
                    StepState(name, COPY, earlier_rows=moved_count, earlier_paths=paths)
                )
            if name in self.moved:
                self.log.record(StepState(name, DELETE))

    def _is_outdated(self, name: str) -> bool:
        """Return whether live rows differ from their copy, or a copy that is still needed is missing."""
        if name in self.log.overtaken_tables():
            return True
        copy = self.log.step(name, COPY)
        dependent_steps = [
            (name, DELETE),
            *((child, COPY) for child in self.policies.children(name)),
        ]
        if copy.copy_path and any(
            s in self.log and not self.log.step(*s).completed for s in dependent_steps
        ):
            try:
                self._copied(name)
            except AnalysisException:
                return True
        return False

    def _copied(self, name: str) -> DataFrame:
        return self.archiver.copied_rows(self.log, name)

    def _copied_keys(self, name: str) -> KeySet:
        """Return a table's copied keys, used both to select its child rows and to delete its own."""
        return self._key_sets.get(name) or KeySet(
            self._copied(name).select(*self.keys[name])
        )

    def _ever_copied_keys(self, name: str) -> DataFrame:
        """Return the keys in the table's current copy and in this run's earlier copies that still exist."""
        table = self.archive.table(name)
        copies = [self._copied(name)]
        for path in self.log.step(name, COPY).earlier_paths:
            with suppress(AnalysisException):
                copies.append(table.read_written(path))
        return union_all(copies).select(*self.keys[name])

    def _keys_selected_now(self, name: str) -> DataFrame:
        tables = self.live.read_all(self.policies.lineage(name))
        return select_slice(tables, self.policies, name, self.job.scope).select(
            *self.keys[name]
        )

    def _slice(self, table: Table) -> DataFrame:
        """Select the rows to copy. Children are filtered by copied parents, so none precedes its parent."""
        name = table.name
        df = table.rows
        policy = self.policies[table.name]
        if policy.kind == Kind.DATED:
            return table.pruned(self.job.scope.select(name, df, policy), policy.key)
        if policy.kind != Kind.CHILD:
            return df
        if self.log.step(policy.parent, COPY).completed:
            parent_keys = self._copied_keys(policy.parent)
        else:
            parent_keys = KeySet(
                self._parents(policy.parent).select(*self.keys[policy.parent])
            )
        return parent_keys.renamed(policy.foreign_key).matching(df)

    def _parents(self, name: str) -> DataFrame:
        if self.log.step(name, COPY).completed:
            return self._copied(name).drop(PARENT_MONTH)
        return self._slice(self.live.table(name))

    def _placed(self, name: str, df: DataFrame) -> DataFrame:
        """Add the parent's month to `df` if the archive table is partitioned by it."""
        if not self.policies[name].parent or not self.archive.table(
            name
        ).needs_parent_month(df):
            return df
        ancestor_dfs = {
            table: self._parents(table) for table in self.policies.lineage(name)[1:]
        }
        return with_parent_month({**ancestor_dfs, name: df}, self.policies, name)

    def _copy(self, step: StepState) -> StepState:
        name = step.table_name
        policy = self.policies[step.table_name]
        source = self.live.table(name)
        selected_df = self._placed(name, source.stable(self._slice(source)))
        transfer = Transfer(
            source, self.archive, self.log, step, self._report, self.archiver.batching
        )
        if self.keys[name]:
            upsert_df = (
                deduplicate_with_counts(selected_df) if policy.repeats else selected_df
            )
            self._key_sets[name] = transfer.upsert(
                upsert_df, self.keys[name], policy.unique
            )
            with writing():
                sync_child_partitions(
                    self.archive, self.policies, name, self._key_sets[name]
                )
        else:
            transfer.append(selected_df)
        step = replace(transfer.step, live_version=source.version)
        count_diff = step.target_total_rows - step.converted_rows - step.evicted_rows
        return _finalize_step(
            step, count_diff, f"{count_diff} rows are not in the archive exactly once"
        )

    def _delete(self, step: StepState) -> StepState:
        name = step.table_name
        self._report(step)
        if blocked_reason := self._obstacle(name):
            return replace(step, status=Status.PENDING, waiting_for=blocked_reason)
        copy = self.log.step(name, COPY)
        copied = self._copied_keys(name)
        key = self.keys[name]
        if copy.attempt != self.log.attempt:
            require_transferred(copied, self.archive.read(name), key, name)
        table = self.live.table(name)
        unchanged = _is_version_unchanged(table, copy)
        keys = (
            copied.rows
            if unchanged
            else materialize(find_unchanged_keys(table.rows, self._copied(name), key))
        )
        keys = self._childless(name, self._of_selected_parents(name, keys))
        keys_to_delete = (
            copied.implied_by(self._filter(name)) if keys is copied.rows else keys
        )
        with writing():
            try:
                if keys is not copied.rows or copy.earlier_paths:
                    self._reunite(name, table)
                table.delete(keys_to_delete, at_most=copy.converted_rows)
            except ConcurrentChange as error:
                raise VerificationFailed(f"{error} during the delete") from error

        table_after = self.live.table(name)
        remaining_count = table_after.count()
        if unchanged and table_after.version == table.version:
            deleted_count = copy.source_total_rows - remaining_count
        else:
            deleted_count = (
                copy.converted_rows - copied.matching(table_after.rows).count()
            )
        step = replace(
            copy,
            phase=DELETE,
            deleted_rows=deleted_count,
            source_total_rows=remaining_count,
        )
        step = replace(step, live_version=table.version if unchanged else None)
        count_diff = copy.converted_rows - deleted_count
        return _finalize_step(
            step,
            count_diff,
            f"{count_diff} rows, or their families, have changed since their copy",
        )

    def _filter(self, name: str) -> Column | None:
        """Return the predicate that selected a table's slice, or None if it was not a simple filter."""
        scope = self.job.scope
        policy = self.policies[name]
        return (
            scope.condition(policy)
            if isinstance(scope, Scope) and policy.kind == Kind.DATED
            else None
        )

    def _obstacle(self, name: str) -> str | None:
        """Return the reason a table's delete is blocked, or None if it can proceed."""
        for table in self.policies.lineage(name):
            if table in self.names and not self.log.step(table, COPY).completed:
                return f"the copy of {table} is not verified"
        for child in self.policies.children(name):
            if child in self.moved:
                if not self.log.step(child, DELETE).completed:
                    return f"its child {child} has not been moved"
            elif child in self.names and not self.log.step(child, COPY).completed:
                return f"the copy of its child {child} is not verified"
            elif not self.job.allow_orphans:
                reason = (
                    "has no key to delete by"
                    if child in self.names
                    else "is not in the job"
                )
                return f"its child {child} {reason} and would be orphaned"
        return None

    def _of_selected_parents(self, name: str, keys: DataFrame) -> DataFrame:
        """Exclude from `keys` the rows whose parents have left the slice since they were copied."""
        ancestors = self.policies.lineage(name)[1:]
        if all(
            _is_version_unchanged(self.live.table(table), self.log.step(table, COPY))
            for table in ancestors
        ):
            return keys
        return materialize(matching(keys, self._keys_selected_now(name)))

    def _reunite(self, name: str, table: Table) -> None:
        """Restore the children of rows that stay live because they left the slice after the child delete."""
        if set(self.policies.children(name)) & set(self.moved):
            live_keys = matching(
                table.rows.select(*self.keys[name]), self._ever_copied_keys(name)
            )
            self._return_children(
                name, without(live_keys, self._keys_selected_now(name))
            )

    def _return_children(self, name: str, parents_df: DataFrame) -> None:
        staged_parents = stage_in_scratch(
            parents_df.select(*self.keys[name]), self.keys[name]
        )
        for child in self.policies.children(name) if staged_parents.row_count else ():
            if child not in self.moved:
                continue
            key = self.keys[child]
            table = self.live.table(child)
            foreign_keys = staged_parents.keys.renamed(self.policies[child].foreign_key)
            archived_df = matching(
                foreign_keys.matching(self.archive.read(child)),
                self._ever_copied_keys(child),
            )
            live_keys = matching(table.rows.select(*key), archived_df.select(*key))
            restored_count = table.upsert(
                without(archived_df, live_keys).to(table.schema), key
            ).offered_rows
            if restored_count:
                step = self.log.step(child, DELETE)
                self.log.record(
                    replace(step, deleted_rows=step.deleted_rows - restored_count)
                )
            self._return_children(child, foreign_keys.matching(table.rows))

    def _childless(self, name: str, keys: DataFrame) -> DataFrame:
        """Exclude from `keys` the parents of any child rows added since the copy."""
        for child in self.policies.children(name):
            if child not in self.moved:
                continue
            table = self.live.table(child)
            if not _is_version_unchanged(table, self.log.step(child, DELETE)):
                foreign_keys = table.rows.select(
                    *self.policies[child].foreign_key
                ).toDF(*keys.columns)
                keys = without(
                    keys, materialize(matching(foreign_keys, keys).distinct())
                )
        return keys


def _is_version_unchanged(table: Table, step: StepState) -> bool:
    return table.version is not None and table.version == step.live_version


def _finalize_step(step: StepState, count_diff: int, error_msg: str) -> StepState:
    if count_diff:
        return replace(step, status=Status.COUNTS_DISAGREE, error_msg=error_msg)
    return replace(step, status=Status.COMPLETED, error_msg="")
