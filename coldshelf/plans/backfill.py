"""Multi-run moves: backfilling a large backlog, and moving a slice under concurrent writes."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from coldshelf.errors import ConcurrentChange, InvalidJob
from coldshelf.operators.census import preview_delete
from coldshelf.operators.unions import union_labelled
from coldshelf.plans.archive import ArchiveJob, Archiver
from coldshelf.scope import Bound, Scope


def backfill(archiver: Archiver, run_id: str, bounds: Sequence[Bound]) -> DataFrame:
    """Move the transactional rows between consecutive `bounds`, one window at a time.

    Windows are inclusive at both ends, so a row on a shared bound is moved with the earlier window.
    Each move is a separate run in the ledger, so completed windows are skipped on resume.

    Returns:
        The reports of the moves, numbered from 1 in `run_no`.
    """
    windows = [Scope.between(start, end) for start, end in pairwise(bounds)]
    if not windows or any(window.start >= window.end for window in windows):
        raise InvalidJob("a backfill needs at least two bounds, in rising order")
    reports = {}
    for run_no, window in enumerate(windows, 1):
        job = ArchiveJob(
            f"{run_id}-{run_no}", window, archiver.policies.transactional(), move=True
        )
        reports[run_no] = archiver.run(job).require_completed().report()
    return union_labelled(reports, "run_no")


def move_with_retries(
    archiver: Archiver, run_id: str, scope: Scope, max_attempts: int = 10
) -> DataFrame:
    """Move a slice under concurrent writes, retrying until none of it remains in the live database.

    A move never deletes a row that has changed since it was copied or a parent with a new child, and
    a parent that leaves the slice keeps its children. No change is therefore lost, and each retry
    only has to move those few remaining rows. Rows that arrive after a run has copied their table
    are handled by an additional run.

    Returns:
        The reports of the runs, numbered from 1 in `run_no`.
    """
    names = archiver.policies.transactional()
    reports = {}
    if unique_key_tables := [name for name in names if archiver.policies[name].unique]:
        raise InvalidJob(
            f"a further run could evict rows of {unique_key_tables[0]} that are no longer live"
        )
    for _ in range(max_attempts):
        run_no = len(reports) + 1
        run_log = archiver.run(
            ArchiveJob(f"{run_id}-{run_no}", scope, names, move=True)
        )
        if run_log.overtaken_tables():
            continue
        reports[run_no] = run_log.require_completed().report()
        remaining_counts_df = preview_delete(
            archiver.live.read_all(names), archiver.policies, scope
        )
        if remaining_counts_df.filter("row_count > 0").isEmpty():
            return union_labelled(reports, "run_no")
    raise ConcurrentChange(f"the slice is still changing after {max_attempts} attempts")
