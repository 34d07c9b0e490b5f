"""Jobs that reconcile the live and archive databases: repair, orphan sweep, restore and dump loading."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.types import StructType

from coldshelf.errors import InvalidJob, VerificationFailed
from coldshelf.operators.compare import (
    DIFFERS,
    MISSING,
    SAME,
    VERDICT,
    with_copy_verdict,
)
from coldshelf.operators.joins import KeySet, matching, without
from coldshelf.operators.selection import (
    PARENT_MONTH,
    select_slice,
    with_parent_month,
    deduplicate_by_key,
)
from coldshelf.operators.upserts import get_latest_across_keys
from coldshelf.plans.archive import ArchiveJob, Archiver
from coldshelf.plans.ledger import RunLog
from coldshelf.plans.periods import sync_child_partitions
from coldshelf.policy import Policies
from coldshelf.scope import Scope, Selection
from coldshelf.scratch import materialize, materialize_with_totals
from coldshelf.session import create_literal_df
from coldshelf.sources.base import Database
from coldshelf.sources.dump import read_dump


def _select_deduplicated_slices(
    database: Database, policies: Policies, scope: Scope
) -> dict[str, DataFrame]:
    """Return the rows in `scope` for each transactional table, deduplicated by key."""
    names = policies.transactional()
    policies.require_keys(names)
    tables = database.read_checked(policies.only(names), names)

    def deduplicate_slice(name: str) -> DataFrame:
        df = database.table(name).stable(select_slice(tables, policies, name, scope))
        return deduplicate_by_key(df, policies[name])

    return database.for_tables(deduplicate_slice, names)


def repair_archive(
    live: Database, archive: Database, policies: Policies, scope: Scope
) -> DataFrame:
    """Upsert only missing and changed rows into the archive, with the same result as copying `scope`.

    Returns:
        Per table: `inserted_rows`, `replaced_rows`, `unchanged_rows` and `dest_total_rows`.
    """
    slices = _select_deduplicated_slices(live, policies, scope)

    def repair_table(name: str) -> tuple:
        source_df, key = slices[name], policies[name].key
        source_df = get_latest_across_keys(source_df, policies[name].unique, key)
        verdict = col(VERDICT)
        table = archive.table(name)
        if table.needs_parent_month(source_df):
            source_df = with_parent_month(slices, policies, name)
        compared_df = with_copy_verdict(
            source_df, table.rows if table.exists else source_df.limit(0), key
        )
        changes_df, totals = materialize_with_totals(
            compared_df.filter(verdict != SAME).select(*key, VERDICT),
            inserted=count_if(verdict == MISSING),
            replaced=count_if(verdict == DIFFERS),
        )
        changed_count = totals["inserted"] + totals["replaced"]
        if changed_count or not table.exists:
            table.upsert(
                matching(source_df, changes_df.drop(VERDICT)),
                key,
                policies[name].unique,
                checked=True,
            )
        sync_child_partitions(archive, policies, name, KeySet(source_df.select(*key)))

        table = archive.table(name)
        compared_df = with_copy_verdict(source_df, table.rows, key)
        row_count, mismatch_count = compared_df.agg(
            count("*"), count_if(verdict != SAME)
        ).first()
        if mismatch_count:
            raise VerificationFailed(
                f"{mismatch_count} rows of {name} still differ after the repair"
            )
        return (
            name,
            totals["inserted"],
            totals["replaced"],
            row_count - changed_count,
            table.count(),
        )

    results = []
    for names in policies.write_order(slices):
        results += archive.for_tables(repair_table, names).values()
    return create_literal_df(
        live.spark,
        results,
        "table_name string, inserted_rows bigint, replaced_rows bigint, unchanged_rows bigint,"
        " dest_total_rows bigint",
    )


def restore(
    live: Database, archive: Database, policies: Policies, scope: Scope
) -> dict[str, DataFrame]:
    """Insert archived rows in `scope` into the live tables, parents first, never overwriting live rows.

    Returns:
        Per table, the selected archived rows with a boolean `restored` column.
    """
    slices = _select_deduplicated_slices(archive, policies, scope)

    def restore_table(name: str) -> DataFrame:
        key = list(policies[name].key)
        table = live.table(name)
        live_keys_df = (
            table.rows.select(*key).distinct().withColumn("restored", lit(False))
        )
        archived_df = slices[name].drop(*{PARENT_MONTH} - set(table.schema.names))
        compared_df = materialize(
            archived_df.join(live_keys_df, key, "left").fillna({"restored": True})
        )
        table.upsert(compared_df.filter("restored").drop("restored"), key, checked=True)
        return compared_df

    results = {}
    for names in policies.write_order(slices):
        results |= live.for_tables(restore_table, names)
    return results


def sweep_orphans(archiver: Archiver, parent: str, run_id: str) -> RunLog:
    """Move live child rows to the archive if their parent exists only in the archive."""
    policy = archiver.policies.require_dated(parent)
    archived_df = archiver.archive.read(parent).select(*policy.key, policy.time)
    archive_only_df = materialize(
        without(archived_df, archiver.live.read(parent).select(*policy.key))
    )
    selection = Selection(
        f"{parent} that are only archived", lambda name, df, policy: archive_only_df
    )
    children = [name for name in archiver.policies.family(parent) if name != parent]
    if not children:
        raise InvalidJob(f"{parent} has no child tables")
    return archiver.run(ArchiveJob(run_id, selection, children, move=True))


def load_dump(
    archive: Database,
    name: str,
    dump_path: str | os.PathLike,
    schema: StructType,
    quarantine: Database,
) -> None:
    """Append a text dump to a table, routing invalid records to the quarantine table of the same name.

    The load is idempotent: reloading the same dump adds no rows to either table.
    """
    valid_df, invalid_df = read_dump(archive.spark, dump_path, schema)
    writer_id = f"dump {os.fspath(dump_path)}"
    quarantine.table(name).append_once(invalid_df, writer_id)
    archive.table(name).append_once(valid_df, writer_id)
