"""Bootstrap an archive by splitting a large database at a cutoff."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, least

from coldshelf.errors import InvalidJob, VerificationFailed
from coldshelf.files import Folder, Journal
from coldshelf.functions.rows import fingerprint, total
from coldshelf.operators.census import preview_delete, row_counts
from coldshelf.operators.joins import coalesce_if_small
from coldshelf.operators.unions import union_labelled
from coldshelf.plans.purge import delete_slice
from coldshelf.policy import Policies
from coldshelf.scope import Bound, Scope
from coldshelf.scratch import scratch_folder
from coldshelf.session import run_concurrently, create_literal_df
from coldshelf.sources.base import Database

# Journal entries: the split has claimed the empty archive, and the clone has completed.
_STARTED, _CLONED = 1, 2

_SPLIT_REPORT_SCHEMA = "table_name string, rows_before bigint, live_rows bigint, archive_rows bigint, both_rows bigint"

RowCounts = dict[str, int]


def split_database(
    live: Database,
    archive: Database,
    policies: Policies,
    cutoff: Bound,
    checkpoint_dir: str | os.PathLike | None = None,
) -> DataFrame:
    """Clone `live` into the empty `archive`, then delete older rows from `live` and newer rows from `archive`.

    Both bounds are exclusive, so rows at the cutoff stay on both sides, as do rows with a null timestamp.
    Every step is validated against precomputed row counts, so concurrent writes are not allowed.

    Args:
        checkpoint_dir: The directory that stores those counts. Reuse it to resume an interrupted split.

    Returns:
        Per table: `rows_before`, the remaining `live_rows` and `archive_rows`, and the `both_rows`
        retained on both sides.
    """
    spark = live.spark
    databases = {"live": live, "archive": archive}
    scopes = {"live": Scope.before(cutoff), "archive": Scope.after(cutoff)}
    journal = Journal(Folder(spark, checkpoint_dir or scratch_folder(spark)))
    job = {
        side: f"{databases[side].location} without {scope}"
        for side, scope in scopes.items()
    }
    if not journal.last_number():
        if archive.table_names():
            raise InvalidJob("a database can only be split into an empty archive")
        journal.write(_STARTED, job)
    if (recorded_job := journal.read(_STARTED)) != job:
        raise InvalidJob(f"this split was started as another job: {recorded_job}")
    if journal.last_number() < _CLONED:
        journal.write(_CLONED, _clone_tables(live, archive, policies, scopes))
    expected = journal.read(_CLONED)

    def delete_and_verify(side: str) -> RowCounts:
        delete_slice(databases[side], policies, scopes[side])
        return _verify_row_counts(databases[side], expected[side], "after deleting")

    retained, archived = run_concurrently(spark, delete_and_verify, databases).values()
    overlap = live.for_tables(
        lambda name: _count_common_rows(live.read(name), archive.read(name)), retained
    )
    report_rows = [
        (name, count, retained[name], archived[name], overlap[name])
        for name, count in expected["before"].items()
    ]
    for name, count in expected["before"].items():
        if retained[name] + archived[name] - overlap[name] != count:
            raise VerificationFailed(
                f"the two sides do not add up to the {count} rows of {name}"
            )
    return create_literal_df(spark, report_rows, _SPLIT_REPORT_SCHEMA)


def _count_common_rows(live_df: DataFrame, archive_df: DataFrame) -> int:
    """Count common rows, treating duplicates as `INTERSECT ALL` does. Only row hashes are shuffled."""
    hashes = {
        side: df.select(fingerprint(df.schema).alias("row"))
        for side, df in enumerate((live_df, archive_df))
    }
    overlap = least(count_if(col("side") == 0), count_if(col("side") == 1)).alias(
        "rows"
    )
    return (
        coalesce_if_small(union_labelled(hashes, "side"))
        .groupBy("row")
        .agg(overlap)
        .agg(total("rows"))
        .first()[0]
    )


def _clone_tables(
    live: Database, archive: Database, policies: Policies, scopes: dict[str, Scope]
) -> dict[str, RowCounts]:
    """Copy every table in full. Return the row counts `before` the split and those expected on each side."""
    tables = live.read_checked(policies, live.table_names())
    initial_counts = row_counts(tables)

    def copy_table(name: str) -> None:
        if policies[name].key and not policies[name].repeats:
            archive.table(name).upsert(tables[name], policies[name].key)
        else:
            archive.table(name).append_once(tables[name], "split")

    def count_remaining_rows(side: str) -> RowCounts:
        delete_counts = dict(preview_delete(tables, policies, scopes[side]).collect())
        return {
            name: count - delete_counts.get(name, 0)
            for name, count in initial_counts.items()
        }

    archive.for_tables(copy_table, tables)
    _verify_row_counts(archive, initial_counts, "after cloning")
    return {
        "before": initial_counts,
        **run_concurrently(live.spark, count_remaining_rows, scopes),
    }


def _verify_row_counts(
    database: Database, expected: RowCounts, phase: str
) -> RowCounts:
    actual = row_counts(database.read_all(expected))
    for name, expected_count in expected.items():
        if actual[name] != expected_count:
            raise VerificationFailed(
                f"{name} in {database.location} has {actual[name]} rows {phase}, not {expected_count}"
            )
    return actual
