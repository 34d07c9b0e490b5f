"""The recurring retention job: move old rows to a month-partitioned archive and expire its oldest rows."""

from __future__ import annotations

from coldshelf.errors import InvalidJob
from coldshelf.plans import periods
from coldshelf.plans.archive import ArchiveJob, Archiver
from coldshelf.plans.ledger import RunLog
from coldshelf.scope import Bound, Scope, parse_bound


def run_retention_cycle(
    archiver: Archiver, run_id: str, move_before: Bound, expire_before: Bound
) -> RunLog:
    """Move rows strictly older than `move_before`, then expire archived rows older than `expire_before`.

    Missing archive tables are created with monthly partitions, which existing tables must already have.
    The move repartitions the archived children of a parent whose month has changed, and nothing expires
    unless the move completes. Rerunning an interrupted cycle with the same `run_id` gives the same result.
    """
    archive = archiver.archive
    policies = archiver.policies
    names = archiver.policies.transactional()
    if parse_bound(expire_before) > parse_bound(move_before):
        raise InvalidJob(
            "rows cannot expire from the archive before they are old enough to be moved"
        )
    policies.require_keys(names)
    live_dfs = archiver.live.read_checked(policies, names)
    archived_names = archive.table_names()
    periods.open_monthly_tables(archive, policies, set(names) & set(archived_names))
    for name in set(names) - set(archived_names):
        periods.create_monthly_table(archive, policies, name, live_dfs[name].schema)

    run_log = archiver.run(
        ArchiveJob(run_id, Scope.before(move_before), names, move=True)
    ).require_completed()
    periods.expire_months(archive, policies, expire_before)
    return run_log
